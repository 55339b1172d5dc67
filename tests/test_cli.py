"""End-to-end CLI tests, from feed files on disk to published reports."""

from pathlib import Path
from xml.etree import ElementTree

import pytest

from tallyshelf.cli import DELIVERY_FAILED, QUERIES, main
from tallyshelf.schemas import BOOKS, SALES
from tallyshelf.sources.warehouse import (
    FACT,
    LOG_HEADERS,
    REJECTED_LINES,
    STAGING,
    Warehouse,
)
from tests.support import (
    TRUNCATED_LINE,
    book,
    read_part_files,
    build_file_lines,
    rows,
    sale,
    values,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return main([str(arg) for arg in args])


def write_feed_file(path, feed, records):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        b"".join(
            line["line_bytes"] + b"\n" for line in build_file_lines(feed, 0, records)
        )
    )


def write_drop(drop_dir, books, sales):
    write_feed_file(drop_dir / "books.txt", BOOKS, books)
    write_feed_file(drop_dir / "sales.txt", SALES, sales)


def test_pipeline_produces_reports_from_generated_feeds(tmp_path, capsys):
    inbox = tmp_path / "inbox"
    warehouse_dir = tmp_path / "warehouse"
    assert (
        run(
            "generate",
            "--output",
            inbox / "1",
            "--sales",
            200,
            "--run-date",
            "2025-03-01",
        )
        == 0
    )
    assert (
        run(
            "run",
            "--input",
            inbox,
            "--output",
            warehouse_dir,
            "--encoding",
            "utf-8",
            "--run-date",
            "2025-03-01",
        )
        == 0
    )
    assert (
        "drop 1: loaded (10 books staged, 200 sales staged)" in capsys.readouterr().out
    )
    edition_dir = warehouse_dir / "reports" / "edition-000001"
    for report_name in ("flat", "client", "book", "country"):
        assert (
            len(
                list(
                    ElementTree.fromstring(
                        read_part_files(edition_dir / report_name)
                    ).iter("SalesId")
                )
            )
            == 200
        )


def test_pipeline_steps_run_individually(spark, tmp_path, capsys):
    write_drop(tmp_path / "drop", [book()], [sale("1", client_name="Żółw"), sale("-2")])
    warehouse_args = ["--warehouse", tmp_path / "warehouse"]
    input_args = [
        "--input",
        tmp_path / "drop",
        "--drop-id",
        5,
        "--run-date",
        "2025-01-08",
    ]

    assert run("check", *input_args, *warehouse_args) == 0
    assert run("load-books", *input_args, *warehouse_args) == 0
    assert run("load-sales", *input_args, *warehouse_args) == DELIVERY_FAILED
    assert (
        "drop 5: invalid (2 sales staged, broke sales_non_negative_id)"
        in capsys.readouterr().out
    )
    assert run("publish", *warehouse_args, "--user", "night shift") == DELIVERY_FAILED
    assert run("show-log", *warehouse_args) == 0
    assert "night shift" in capsys.readouterr().out
    assert run("sql", *warehouse_args, "SELECT sum(brutto_value) FROM sales_fact") == 0
    assert "49.20" in capsys.readouterr().out
    assert run("purge-log", *warehouse_args) == 0
    assert run("reports", *warehouse_args) == 0
    assert "edition-000002" in capsys.readouterr().out
    assert run("list-obsolete", *warehouse_args) == 0
    assert [
        line[-14:] for line in capsys.readouterr().out.split() if "edition" in line
    ] == ["edition-000001"]

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert rows(warehouse.read(FACT), "sales_id", "client_name", "batch_id") == [
        ("-2", "Shop", 5),
        ("1", "Żółw", 5),
    ]
    assert warehouse.read(LOG_HEADERS).isEmpty()


def test_rejected_drop_does_not_block_later_drops(spark, tmp_path, capsys):
    write_drop(tmp_path / "inbox" / "1", [book()], [sale("1"), TRUNCATED_LINE])
    write_drop(tmp_path / "inbox" / "2", [book()], [sale("2")])
    args = [
        "--input",
        tmp_path / "inbox",
        "--warehouse",
        tmp_path / "warehouse",
        "--run-date",
        "2025-01-08",
    ]
    assert run("run", *args) == DELIVERY_FAILED
    assert "drop 1: rejected" in capsys.readouterr().out
    assert run("check", *args) == DELIVERY_FAILED

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert rows(warehouse.read(FACT), "sales_id") == [("2",)]
    assert rows(
        warehouse.read(REJECTED_LINES), "file_name", "line_no", "line_bytes"
    ) == [("sales.txt", 3, TRUNCATED_LINE)]


def test_no_file_is_skipped_silently(spark, tmp_path, capsys, caplog):
    inbox = tmp_path / "inbox"
    for dir_name in ("1", "2", "week 3"):
        write_drop(inbox / dir_name, [book()], [sale(dir_name)])
    write_feed_file(inbox / "1" / "Sales_2.txt", SALES, [sale("12")])
    write_feed_file(inbox / "1" / "SALES[3].txt", SALES, [sale("13")])
    write_feed_file(inbox / "1" / "_sales.txt", SALES, [sale("14")])
    write_feed_file(inbox / "2" / "returns.txt", SALES, [sale("22")])
    assert (
        run("run", "--input", inbox, "--warehouse", tmp_path / "warehouse")
        == DELIVERY_FAILED
    )
    assert (
        "drop 2: rejected (0 books staged, 0 sales staged, returns.txt belongs to"
        in capsys.readouterr().out
    )
    assert (
        "week 3 belongs to no drop" in caplog.text
        and "_sales.txt is hidden" in caplog.text
    )
    assert values(
        Warehouse(spark, str(tmp_path / "warehouse")).read(FACT), "sales_id"
    ) == ["1", "12", "13"]


def test_incremental_runs_clear_staging_and_fact_can_be_rebuilt_from_staging(
    spark, tmp_path, capsys
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse_args = ["--warehouse", tmp_path / "warehouse"]
    for week in ("1", "2"):
        write_drop(tmp_path / "inbox" / week, [book()], [sale(week)])
        assert (
            run(
                "run",
                "--input",
                tmp_path / "inbox",
                *warehouse_args,
                "--only-new",
                "--clear-staging",
            )
            == 0
        )
        assert capsys.readouterr().out.count("loaded") == 1
        assert values(warehouse.read(STAGING[SALES]), "sales_id") == [week]
    assert run("compact", *warehouse_args, "--most-writes", 1) == 0
    assert (
        values(warehouse.read(FACT), "sales_id"),
        len(warehouse.read(FACT).inputFiles()),
    ) == (["1", "2"], 1)

    assert (
        run("drop-table", *warehouse_args, "sales_fact")
        == run("publish", *warehouse_args)
        == run("clear-staging", *warehouse_args)
        == 0
    )
    assert (
        values(warehouse.read(FACT), "sales_id") == ["2"]
        and warehouse.read(STAGING[BOOKS]).isEmpty()
    )


def test_query_writes_result_as_parquet(spark, small_dir, tmp_path):
    assert (
        run(
            "query",
            "feeds_not_empty",
            "--input",
            small_dir,
            "--result",
            tmp_path / "result",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "batch_id",
        "feed",
        "row_count",
        "passed",
    ]


@pytest.mark.parametrize(
    "mistake", [[], ["--encoding", "utf-16"], ["--encoding", "no such thing"]]
)
def test_missing_inbox_or_invalid_encoding_is_usage_error(tmp_path, mistake):
    with pytest.raises(SystemExit, match="2"):
        run(
            "run",
            "--input",
            tmp_path / "missing",
            "--warehouse",
            tmp_path / "warehouse",
            *mistake,
        )
    assert not (tmp_path / "warehouse").exists()


def test_documentation_lists_every_query():
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in documentation] == []
