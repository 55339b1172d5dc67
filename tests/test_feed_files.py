"""Tests for reading, exporting and generating feed files."""

import csv
import gzip
import io
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyshelf.operators.deliveries import Deliveries
from tallyshelf.operators.diagnostics import find_gross_price_mismatches
from tallyshelf.operators.generate import (
    generate_books,
    generate_clients,
    generate_sales,
)
from tallyshelf.operators.lines import parse_feed_rows, parse_lines
from tallyshelf.operators.validation import violations
from tallyshelf.plans import feeds
from tallyshelf.schemas import BOOKS, CLIENT_KEY, SALES
from tallyshelf.sources import feed_files
from tallyshelf.sources.editions import get_current_edition
from tests.support import (
    to_multiset,
    batch,
    book,
    build_file_lines,
    read_rows,
    rows,
    sale,
    stored,
)


@pytest.mark.parametrize("split_bytes", ["61", "128m"])
def test_read_lines_preserves_bytes_and_line_numbers_across_file_splits(
    spark, configure, tmp_path, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    # Synthetic content with invalid UTF-8 bytes, lone CRs, empty lines and a byte order mark.
    body = b"".join(
        b"%d\t\xb3\x81\r%s\r\n" % (n, b"x" * (n % 70)) + b"\n" * (n % 7 == 0)
        for n in range(40)
    )
    files = {
        (3, "sales 1+%.txt"): body + b"cut",
        (3, "sales/a.txt"): b"\xef\xbb\xbfh\nx\n",
        (12, "sales.txt"): b"h",
    }
    inbox = tmp_path / "in box"
    for (drop_id, name), content in {
        **files,
        (3, "books.txt"): b"other feed\n",
    }.items():
        (inbox / str(drop_id) / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox / str(drop_id) / name).write_bytes(content)
    (inbox / "12" / "sales.txt.gz").write_bytes(gzip.compress(body))

    expected = [
        (drop_id, name, line_no, line)
        for (drop_id, name), content in {**files, (12, "sales.txt.gz"): body}.items()
        for line_no, line in enumerate(
            content.removesuffix(b"\n").split(b"\n"), start=1
        )
    ]
    assert rows(
        feed_files.read_lines(spark, feed_files.find_drops(spark, str(inbox)), SALES)
    ) == sorted(expected)


def test_find_drops_raises_on_empty_or_missing_inbox(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        feed_files.find_drops(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        feed_files.find_drops(spark, str(tmp_path / "misspelt"), drop_id=1)


@pytest.mark.parametrize("encoding", ["cp1250", "iso-8859-2", "utf-8"])
def test_decoding_matches_python_codecs(dataset, encoding):
    title = bytes(byte for byte in range(256) if byte not in b"\t\n") + " Żółw".encode()
    lines_df = dataset(
        books_file_lines=build_file_lines(BOOKS, 1, [b"1\t" + title + b"\t" * 7])
    ).read("books_file_lines")
    assert rows(parse_feed_rows(lines_df, BOOKS, encoding), "title", "vat") == [
        (title.decode(encoding, "replace"), "")
    ]


def test_parse_lines_preserves_session_config_and_rejects_utf16(spark, dataset):
    original_conf = spark.conf.getAll
    parse_lines(dataset().read("books_file_lines"), BOOKS)
    assert spark.conf.getAll == original_conf
    with pytest.raises(ValueError, match="ASCII"):
        parse_lines(dataset().read("books_file_lines"), BOOKS, "utf-16")


def test_parse_lines_reports_leftmost_error_per_line(dataset):
    records = [
        book(genre="", title='"' + "ż" * 99),
        b"",
        b"  ",
        book(title=" ", vat="1" * 51),
        book(descr=" " * 101),
    ]
    lines_df = dataset(books_file_lines=build_file_lines(BOOKS, 1, records)).read(
        "books_file_lines"
    )
    assert rows(
        parse_lines(lines_df, BOOKS), "line_no", "field_count", "reason", "column_name"
    ) == [
        (2, 9, None, None),
        (4, 1, "field_count", None),
        (5, 9, "blank", "title"),
        (6, 9, "too_wide", "descr"),
    ]


def _read_csv_records(export_dir, rows_per_file):
    records = []
    for path in export_dir.glob("part-*"):
        content = path.read_bytes().decode()
        header, *body = csv.reader(io.StringIO(content, newline=""), delimiter="\t")
        rewritten = io.StringIO()
        csv.writer(rewritten, delimiter="\t").writerows([header, *body])
        assert (
            header == SALES.columns
            and len(body) <= rows_per_file
            and content == rewritten.getvalue()
        )
        records += body
    return records


def test_exports_match_csv_module_output(spark, hostile_dir, tmp_path):
    source_rows = read_rows(hostile_dir, "sales_feed")
    sales_df = spark.read.parquet(f"{hostile_dir}/sales_feed.parquet").repartition(3)

    feed_files.write_feed(sales_df, SALES, str(tmp_path / "all"), rows_per_file=50)
    assert to_multiset(_read_csv_records(tmp_path / "all", 50)) == to_multiset(
        [row[name] or "" for name in SALES.columns] for row in source_rows
    )

    edition_dir = feed_files.export_batches(
        sales_df.where("batch_id IN (1, 4)"), SALES, str(tmp_path), rows_per_file=7
    )
    for batch_id in (1, 4):
        expected = [
            [row[name] or "" for name in SALES.columns]
            for row in source_rows
            if row["batch_id"] == batch_id
        ]
        assert to_multiset(
            _read_csv_records(Path(edition_dir, f"batch_id={batch_id}"), 7)
        ) == to_multiset(expected)


def test_export_limits_file_size(spark, dataset, tmp_path):
    data = dataset(
        sales_feed=[
            sale(str(n), client_name="x" * (4000 * (n % 2))) for n in range(1000)
        ]
    )
    edition_dir = feed_files.export_batches(
        data.read("sales_feed"), SALES, str(tmp_path), bytes_per_file=200_000
    )
    file_sizes = [
        path.stat().st_size for path in Path(edition_dir, "batch_id=1").glob("part-*")
    ]
    assert max(file_sizes) < 205_000 and len(file_sizes) <= 12
    assert len(_read_csv_records(Path(edition_dir, "batch_id=1"), 1000)) == 1000


def test_write_feed_adds_header_to_every_file_for_in_memory_input(spark, tmp_path):
    sales_df = spark.createDataFrame(
        pa.Table.from_pylist([sale(str(n)) for n in range(20)])
    )
    feed_files.write_feed(sales_df, SALES, str(tmp_path / "feed"))
    assert len(_read_csv_records(tmp_path / "feed", 20)) == 20


def test_export_replaces_previous_export(spark, dataset, tmp_path):
    header_like_row = {name: name for name in SALES.columns} | {"batch_id": 2}
    for records in ([sale()], [header_like_row]):
        feed_files.export_batches(
            dataset(sales_feed=records).read("sales_feed"), SALES, str(tmp_path)
        )
    assert rows(
        feed_files.read_exported_records(
            spark, get_current_edition(spark, str(tmp_path))
        )
    ) == [(2, SALES.header)]


def test_generated_feeds_pass_validation_and_cover_value_ranges(spark, dataset):
    books_df = generate_books(spark, 300, seed=5).withColumn(
        "batch_id", lit(1).cast("bigint")
    )
    sales_df = generate_sales(spark, 10_000, 300, 40, date(2025, 1, 8), seed=5)
    sales_df = sales_df.withColumn("batch_id", lit(1).cast("bigint"))
    assert violations(
        Deliveries(
            dataset(feed_batches=[batch(1)]).read("feed_batches"), books_df, sales_df
        )
    ).isEmpty()
    assert find_gross_price_mismatches(books_df).isEmpty()

    books_pdf = books_df.toPandas()
    sales_pdf = sales_df.toPandas()
    assert sorted(map(int, books_pdf.book_id)) == list(range(1, 301))
    assert books_pdf[["author", "genre", "country", "vat"]].nunique().tolist() == [
        10,
        7,
        2,
        1,
    ]
    assert all(10 <= Decimal(price) <= 50 for price in books_pdf.netto_value)
    assert sorted(sales_pdf.row_no) == list(range(1, 10_001))
    assert (sales_pdf.sale_date.min(), sales_pdf.sale_date.max()) == (
        "2024-01-09",
        "2025-01-07",
    )
    assert set(sales_pdf.quantity_sold) == {str(n) for n in range(1, 11)} and set(
        sales_pdf.book_id
    ) == set(books_pdf.book_id)
    assert rows(sales_df.select(*CLIENT_KEY).distinct()) == rows(
        generate_clients(spark, 40, seed=5)
    )


def test_generated_rows_depend_only_on_seed(spark):
    def generate_first_sales(row_count, seed):
        return rows(
            generate_sales(spark, row_count, 9, 4, date(2025, 1, 1), seed).where(
                "row_no <= 20"
            )
        )

    assert (
        generate_first_sales(20, seed=1)
        == generate_first_sales(1000, seed=1)
        != generate_first_sales(20, seed=2)
    )


def test_generator_queries_derive_row_counts_from_fact_table(spark, dataset):
    data_dir = dataset(
        sales_fact=[
            stored(str(n), book_id=f"b{n % 3}", client_nip=str(n % 5))
            for n in range(400)
        ]
    ).folder
    sales_df = feeds.generate_sales_feed(spark, data_dir)
    clients = rows(feeds.generate_clients(spark, data_dir))
    assert rows(feeds.generate_books_feed(spark, data_dir), "book_id") == [
        ("1",),
        ("2",),
        ("3",),
    ]
    assert rows(sales_df.select("book_id").distinct()) == [("1",), ("2",), ("3",)]
    assert (sales_df.count(), len(clients)) == (400, 5) and rows(
        sales_df.select(*CLIENT_KEY).distinct()
    ) == clients
