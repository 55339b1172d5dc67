"""Tests for the jobs' disk usage and their shuffle volume when no table is small enough to broadcast."""

import gzip
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2, substring
from tallyshelf.operators.deliveries import Deliveries
from tallyshelf.operators.joins import bloom_filtered_join, skew_join
from tallyshelf.operators.reconcile import find_unloaded_sales
from tallyshelf.operators.upsert import compute_net_changes, prepare_load
from tallyshelf.operators.validation import classify_sales
from tallyshelf.plans.fact import reconcile_feeds_to_fact, upsert_with_quarantine
from tallyshelf.plans.streams import stream_upsert_sales
from tallyshelf.schemas import BOOKS, SALES
from tallyshelf.session import create_control_df
from tallyshelf.sources.dataset import SCHEMAS, Dataset
from tallyshelf.sources.warehouse import FACT
from tests.support import (
    to_multiset,
    batch,
    book,
    drop,
    measured,
    rows,
    sale,
    stored,
    write_tables,
)

ROW_COUNT = 60_000
RESENT_ROW_COUNT = 3_000


def generate_sequential_rows(spark, table, template_row, start_id, count):
    """Return ``count`` copies of a row, with sequential sales ids starting at ``start_id``."""
    template_df = (
        create_control_df(spark, [template_row], SCHEMAS[table])
        .drop("sales_id")
        .hint("broadcast")
    )
    ids_df = spark.range(start_id, start_id + count, numPartitions=2).selectExpr(
        "string(id) AS sales_id"
    )
    return ids_df.crossJoin(template_df)


def get_total_file_size(directory, pattern="part-*"):
    return sum(
        path.stat().st_size
        for path in Path(str(directory).removeprefix("file:")).rglob(pattern)
    )


@pytest.fixture(scope="module")
def bulk_dir(tmp_path_factory):
    """A fact table, a large batch that updates a few of its sales, and a small batch that updates a few others."""
    first_batch = [
        sale(str(n), client_name="First")
        for n in range(ROW_COUNT - RESENT_ROW_COUNT, 2 * ROW_COUNT - RESENT_ROW_COUNT)
    ]
    second_batch = [
        sale(str(n), 2, client_name="Second") for n in range(RESENT_ROW_COUNT)
    ]
    return write_tables(
        tmp_path_factory.mktemp("bulk"),
        feed_batches=[batch(1), batch(2)],
        books_feed=[book(), book(batch_id=2)],
        sales_fact=[stored(str(n)) for n in range(ROW_COUNT)],
        sales_feed=first_batch + second_batch,
    )


@pytest.fixture
def bulk(spark, bulk_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    return Dataset(spark, bulk_dir)


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    }


def get_remaining_shuffle_bytes(spark, baseline_files):
    """Return the total size of shuffle files not in ``baseline_files``, after waiting briefly for Spark's cleanup."""
    deadline = time.monotonic() + 3
    while list_shuffle_files(spark) - baseline_files and time.monotonic() < deadline:
        time.sleep(0.1)
    return sum(
        path.stat().st_size for path in list_shuffle_files(spark) - baseline_files
    )


def clients(fact_df):
    return dict(fact_df.groupBy("client_name").count().collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filtered_join_matches_skew_join_with_null_and_duplicate_keys(spark, how):
    left_df = spark.range(9_000).selectExpr(
        "nullif(id % 3, 2) AS a", "string(nullif(id % 4000, 7)) AS b", "id"
    )
    right_df = spark.range(3_000).selectExpr(
        "nullif(id % 4, 3) AS a", "string(nullif(id % 1000, 7)) AS b", "id AS n"
    )
    join_args = left_df, right_df, ["a", "b"], how, "id > n"
    assert to_multiset(bloom_filtered_join(*join_args).collect()) == to_multiset(
        skew_join(*join_args).collect()
    )


def test_warehouse_table_is_smaller_than_default_parquet(bulk, warehouse, tmp_path):
    fact_df = bulk.read("sales_fact")
    fact_df.write.parquet(str(tmp_path / "default"))
    assert warehouse.save("copy", fact_df).count() == ROW_COUNT
    assert get_total_file_size(f"{warehouse.root}/copy") < 0.7 * get_total_file_size(
        tmp_path / "default"
    )


def test_reconciliation_shuffle_volume_is_bounded(spark, bulk, tmp_path):
    with measured(spark, tmp_path) as metrics:
        assert reconcile_feeds_to_fact(spark, bulk.folder).collect() == []
    assert metrics["shuffled"] < 8 * ROW_COUNT


def test_reconciliation_respects_column_boundaries_and_accepts_any_catalogue_match(
    dataset,
):
    data = dataset(
        books_feed=[book(), book("2"), book("2", country="XA")],
        sales_feed=[
            sale("1", client_name="a,b", client_nip="c"),
            sale("2", book_id="2"),
            sale("3", book_id="2"),
        ],
        sales_fact=[
            stored("1", client_name="a", client_nip="b,c"),
            stored("2", book_id="2"),
            stored("3", book_id="2", country="XB"),
        ],
    )
    unloaded_df = find_unloaded_sales(*data.feeds(), data.warehouse(FACT).read(FACT))
    assert rows(unloaded_df, "sales_id", "cause") == [
        ("1", "rolled_back"),
        ("3", "key_conflict"),
    ]


def test_streaming_upsert_does_not_shuffle_non_conflicting_rows_by_id(
    spark, bulk, tmp_path
):
    with measured(spark, tmp_path) as metrics:
        fact_df = stream_upsert_sales(spark, bulk.folder)
    assert clients(fact_df) == {
        "Shop": ROW_COUNT - 2 * RESENT_ROW_COUNT,
        "First": ROW_COUNT,
        "Second": RESENT_ROW_COUNT,
    }
    assert metrics["shuffled"] < 7 * ROW_COUNT


def test_upsert_with_quarantine_does_not_shuffle_non_conflicting_rows_by_id(
    spark, bulk, tmp_path
):
    with measured(spark, tmp_path) as metrics:
        outcome_counts = rows(
            upsert_with_quarantine(spark, bulk.folder).groupBy("outcome").count()
        )
    assert outcome_counts == [
        ("inserted", ROW_COUNT - RESENT_ROW_COUNT),
        ("replaced", 2 * RESENT_ROW_COUNT),
    ]
    assert metrics["shuffled"] < 7.5 * ROW_COUNT


def test_classify_sales_preserves_raw_padded_and_null_ids(dataset):
    oversized_id = "1" + " " * 50
    sales = [
        sale(None),
        sale("2 ", book_id=None),
        sale("3", book_id=oversized_id),
        sale("4 ", book_id="1 "),
    ]
    classified_df = classify_sales(
        dataset(
            feed_batches=[batch(1)], books_feed=[book()], sales_feed=sales
        ).deliveries()
    )
    assert rows(
        classified_df, "sales_id", "reason", "sent.sales_id", "sent.book_id"
    ) == [
        ("", "sales_non_negative_id", None, "1"),
        ("2", "sales_book_exists", "2 ", None),
        ("3", "unfit", "3", oversized_id),
        ("4", None, None, None),
    ]


def test_classify_sales_shuffles_only_duplicates_to_flag_them(spark, bulk, tmp_path):
    original = bulk.deliveries()
    deliveries = Deliveries(
        original.batches, original.books, original.sales.union(original.only([2]).sales)
    )
    with measured(spark, tmp_path) as metrics:
        reason_counts = rows(classify_sales(deliveries).groupBy("reason").count())
    assert reason_counts == [
        (None, ROW_COUNT),
        ("sales_unique_id", 2 * RESENT_ROW_COUNT),
    ]
    assert metrics["shuffled"] < 2.75 * ROW_COUNT


def test_net_changes_shuffle_full_rows_only_for_conflicting_ids(spark, bulk):
    # Use long, incompressible names so that shuffling full rows costs measurably more than shuffling ids.
    sales_df = bulk.read("sales_feed").withColumn(
        "client_name", substring(sha2("sales_id", 256), 1, 50)
    )
    fact_df = bulk.read("sales_fact").withColumn("client_name", sha2("sales_id", 256))
    writes_df = prepare_load(sales_df, bulk.read("books_feed")).writes
    baseline_files = list_shuffle_files(spark)
    counts_df = compute_net_changes(fact_df, writes_df).agg(
        F.count("before"), F.count("after")
    )
    assert rows(counts_df) == [(2 * RESENT_ROW_COUNT, ROW_COUNT + RESENT_ROW_COUNT)]
    assert get_remaining_shuffle_bytes(spark, baseline_files) < 80 * ROW_COUNT
