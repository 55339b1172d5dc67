"""Tests for the table store, temporary storage and the catalog database."""

from datetime import date
from types import SimpleNamespace

import pytest

from tallyshelf.schemas import LONG, TEXT, schema
from tallyshelf.session import create_control_df
from tallyshelf.sources.catalog import CORE_TABLES, Database
from tallyshelf.sources.dataset import Dataset
from tallyshelf.sources.files import Location
from tallyshelf.sources.scratch import materialized, get_checkpoint_dir
from tallyshelf.sources.store import TableStore, Table
from tallyshelf.sources.warehouse import FACT, Warehouse
from tests.support import rows, sale, stored, values, write_parquet

TABLE_SCHEMA = schema(kind=TEXT, n=LONG)
UNPARTITIONED_TABLE = Table("plain", TABLE_SCHEMA)
PARTITIONED_TABLE = Table("by_kind", TABLE_SCHEMA, partition_by="kind")


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "a store"))


@pytest.fixture
def frame(spark):
    return lambda *records: create_control_df(
        spark,
        [dict(zip(TABLE_SCHEMA.names, record)) for record in records],
        TABLE_SCHEMA,
    )


def test_update_commits_atomically(store, frame):
    with store.update() as txn:
        txn.replace(UNPARTITIONED_TABLE, frame(("a", 1)))
        txn.replace(PARTITIONED_TABLE, frame(("b", 2)))
        assert rows(txn.read(UNPARTITIONED_TABLE)) == [("a", 1)]
        assert not store.snapshot().has(UNPARTITIONED_TABLE)
    assert rows(store.read(UNPARTITIONED_TABLE)) + rows(
        store.read(PARTITIONED_TABLE)
    ) == [("a", 1), ("b", 2)]


def test_failed_write_rolls_back_transaction(store, frame):
    with store.update() as txn:
        txn.replace(UNPARTITIONED_TABLE, frame(("a", 1)))
    with pytest.raises(Exception, match="disk full"), store.update() as txn:
        txn.clear(UNPARTITIONED_TABLE)
        txn.append(
            UNPARTITIONED_TABLE,
            frame(("b", 2)).selectExpr("kind", "bigint(raise_error('disk full')) AS n"),
        )
    assert rows(store.read(UNPARTITIONED_TABLE)) == [("a", 1)]


def test_old_snapshots_and_existing_dataframes_stay_readable(store, frame):
    with store.update() as txn:
        txn.replace(UNPARTITIONED_TABLE, frame(("a", 1)))
    existing_df = store.read(UNPARTITIONED_TABLE)
    with store.update() as txn:
        txn.clear(UNPARTITIONED_TABLE)
    assert (
        rows(existing_df)
        == rows(store.snapshot(1).read(UNPARTITIONED_TABLE))
        == [("a", 1)]
    )
    assert (
        store.read(UNPARTITIONED_TABLE).isEmpty()
        and store.read(UNPARTITIONED_TABLE).schema == TABLE_SCHEMA
    )


def test_finds_latest_version_after_many_commits(store):
    for version in range(1, 70):
        with store.update() as txn:
            txn.notes["number"] = version
        assert store.version() == version


def test_materialized_files_are_deleted_on_exit(spark, frame):
    with materialized(frame(("a", 1)), "test") as df:
        assert rows(df) == [("a", 1)]
    assert not any(Location(spark, path).exists() for path in df.inputFiles())


def test_second_concurrent_commit_fails(store):
    with pytest.raises(FileExistsError), store.update() as slow_txn:
        slow_txn.notes["by"] = "slow"
        with store.update() as fast_txn:
            fast_txn.notes["by"] = "fast"
    assert store.snapshot().notes == {"by": "fast"}


def test_supports_arbitrary_string_partition_values(store, frame):
    records = [(kind, n) for n, kind in enumerate(["", "007", "7", "../x", "ż" * 300])]
    with store.update() as txn:
        txn.replace(PARTITIONED_TABLE, frame(*records))
    assert rows(store.read(PARTITIONED_TABLE)) == sorted(records)
    assert rows(
        txn.read(PARTITIONED_TABLE, PARTITIONED_TABLE.partitions_of(frame(("", 9))))
    ) == [("", 0)]


def test_partition_overwrite_keeps_other_partitions_and_rejects_out_of_scope_rows(
    store, frame
):
    with store.update() as first_txn:
        first_txn.replace(PARTITIONED_TABLE, frame(("1", 1), ("2", 2), ("3", 3)))
    with store.update() as second_txn:
        second_txn.replace_partitions(PARTITIONED_TABLE, frame(("2", 20)), {"2", "3"})
        with pytest.raises(ValueError, match="outside"):
            second_txn.replace_partitions(PARTITIONED_TABLE, frame(("1", 10)), {"2"})
    assert rows(store.read(PARTITIONED_TABLE)) == [("1", 1), ("2", 20)]
    assert second_txn.folders(PARTITIONED_TABLE, {"1"}) == first_txn.folders(
        PARTITIONED_TABLE, {"1"}
    )
    assert second_txn.partitions_changed_since(first_txn, PARTITIONED_TABLE) == {
        "2",
        "3",
    }


def test_append_merging_compacts_folders_without_losing_rows(store, frame):
    folder_counts = []
    with store.update() as txn:
        txn.create(UNPARTITIONED_TABLE)
        for n in range(17):
            txn.append_merging(UNPARTITIONED_TABLE, frame(("a", n)))
            folder_counts.append(len(txn.folders(UNPARTITIONED_TABLE)))
    assert folder_counts == [1, 2, 3, 1, 2, 3, 4, 2, 3, 4, 5, 3, 4, 5, 6, 1, 2]
    assert values(store.read(UNPARTITIONED_TABLE), "n") == list(range(17))


def test_only_unreferenced_folders_are_obsolete(store, frame):
    with store.update() as first_txn:
        first_txn.replace(UNPARTITIONED_TABLE, frame(("a", 1)))
        first_txn.replace(PARTITIONED_TABLE, frame(("1", 1), ("2", 2)))
    assert store.obsolete_folders() == []
    with store.update() as second_txn:
        second_txn.replace(UNPARTITIONED_TABLE, frame(("a", 2)))
        second_txn.replace_partitions(PARTITIONED_TABLE, frame(("2", 20)), {"2"})
    assert store.obsolete_folders() == first_txn.folders(
        UNPARTITIONED_TABLE
    ) + first_txn.folders(PARTITIONED_TABLE, {"2"})


def test_reopening_warehouse_preserves_rows(spark, dataset):
    warehouse = dataset(
        sales_fact=[stored("1"), stored("2", date(2024, 5, 5))]
    ).warehouse(FACT)
    reopened = Warehouse(spark, warehouse.root)
    assert reopened.version() == 1
    assert rows(reopened.read(FACT), "sales_id", "batch_id") == [
        ("1", None),
        ("2", None),
    ]
    assert values(reopened.snapshot().read(FACT, {"202405"}), "sales_id") == ["2"]


def test_only_large_unsplittable_files_are_repartitioned(spark, tmp_path):
    def count_partitions(row_count, file_name):
        folder = tmp_path / f"{row_count}-{len(file_name)}"
        write_parquet(folder / file_name, "sales_feed", [sale()] * row_count)
        df = Dataset(spark, str(folder)).read_spread("sales_feed")
        assert df.count() == row_count
        return df.selectExpr("spark_partition_id()").distinct().count()

    if spark.sparkContext.defaultParallelism < 4:
        pytest.skip("spreading needs idle cores")
    assert count_partitions(100_000, "sales_feed.parquet") == 4
    assert count_partitions(1_000, "sales_feed.parquet") == 1
    assert count_partitions(100_000, "sales_feed.parquet/part-0.parquet") == 1


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_catalog_setup_is_idempotent(spark, dataset, tmp_path):
    database = Database(spark, "setup_test", str(tmp_path / "it's here"))
    database.ensure_tables()
    database.insert("sales_fact", dataset(sales_fact=[stored()]).read("sales_fact"))
    database.ensure_tables()
    assert {name: database.read(name).schema for name in CORE_TABLES} == CORE_TABLES
    assert database.read("sales_fact").count() == 1

    database.drop_table("sales_fact")
    database.drop_table("sales_fact")
    assert not database.has_table("sales_fact") and database.has_table("error_logs")
    database.ensure_tables()
    assert database.read("sales_fact").isEmpty()
