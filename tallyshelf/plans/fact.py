"""Plans that build the typed fact table, upsert batches into it and track its history."""

from dataclasses import asdict
from statistics import median_high

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import BooleanType

from tallyshelf.jobs.upsert import apply_load, upsert_batches, upsert_sound_rows
from tallyshelf.operators import history
from tallyshelf.operators.fact import find_cast_failures, fit_pairs, find_key_conflicts
from tallyshelf.operators.reconcile import find_unloaded_sales
from tallyshelf.operators.upsert import apply_writes, prepare_load
from tallyshelf.schemas import FACT_SCHEMA, LONG, MONEY_TOTAL, schema
from tallyshelf.session import create_control_df
from tallyshelf.sources.dataset import Dataset
from tallyshelf.sources.store import TableStore, Table
from tallyshelf.sources.warehouse import FACT, Warehouse

_VERDICT_SCHEMA = schema(
    batch_id=LONG,
    staged_rows=LONG,
    orphan_rows=LONG,
    unfit_pairs=LONG,
    conflicting_ids=LONG,
    committed=BooleanType(),
    deleted_rows=LONG,
    inserted_rows=LONG,
)


def build_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert staged sales to typed fact rows, enriched with the book's country and tax rate and a month key."""
    return fit_pairs(*Dataset(spark, data_dir).feeds())


def fact_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values that cannot be cast to the fact schema and would cause their batch to roll back."""
    return find_cast_failures(*Dataset(spark, data_dir).feeds())


def fact_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale IDs that would violate the fact table's primary key."""
    dataset = Dataset(spark, data_dir)
    return find_key_conflicts(dataset.read("sales_feed"), dataset.read("books_feed"))


def upsert_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all batches and return the stored fact table, with the ID of the batch that wrote each row."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(FACT, root=output_dir)
    with warehouse.update() as update:
        upsert_batches(update, *dataset.feeds())
    return warehouse.read(FACT)


def upsert_next_week(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the month-partitioned fact table, then upsert the latest batch separately, as the weekly load does."""
    dataset = Dataset(spark, data_dir)
    (latest_batch_id,) = dataset.read("sales_feed").agg(F.max("batch_id")).first()
    is_backfill = col("batch_id") < latest_batch_id
    is_latest = col("batch_id") == latest_batch_id
    with dataset.warehouse(FACT, root=output_dir).update() as backfill:
        upsert_batches(
            backfill, *[feed_df.filter(is_backfill) for feed_df in dataset.feeds()]
        )
        if not backfill.is_partitioned(FACT):
            backfill.replace(FACT, backfill.read(FACT).hint("rebalance", "sale_month"))

    with Warehouse(spark, backfill.root).update() as incremental:
        upsert_batches(
            incremental,
            dataset.read("sales_feed").filter(is_latest),
            dataset.read("books_feed").filter(is_latest),
        )
    previous_df = backfill.read(FACT).selectExpr(
        "sales_id", "sale_month AS old_month", "brutto_value AS old_gross"
    )
    return incremental.read(FACT).join(previous_df, "sales_id", "left")


def reconcile_feeds_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sales whose latest delivered version is not in the loaded fact table, so they can be resent."""
    dataset = Dataset(spark, data_dir)
    load = prepare_load(*dataset.feeds())
    return find_unloaded_sales(
        *dataset.feeds(),
        apply_writes(dataset.read("sales_fact"), load.writes),
        load.matched
    )


def upsert_all_or_nothing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Commit or roll back each batch atomically and return per-batch counts that account for every staged row."""
    dataset = Dataset(spark, data_dir)
    load = prepare_load(*dataset.feeds())
    with dataset.warehouse(FACT, root=output_dir).update() as update:
        counts_by_batch = {
            batch_id: counts.asDict()
            for batch_id, counts in apply_load(update, load).items()
        }
    zero_counts = {"deleted_rows": 0, "inserted_rows": 0}
    batch_summaries = [
        {
            **asdict(verdict),
            "committed": verdict.committed,
            **counts_by_batch.get(verdict.batch_id, zero_counts),
        }
        for verdict in load.verdicts
    ]
    return create_control_df(spark, batch_summaries, _VERDICT_SCHEMA)


def upsert_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the valid rows of each batch, quarantine the rest and return each sale's outcome."""
    dataset = Dataset(spark, data_dir)
    with dataset.warehouse(FACT, root=output_dir).update() as update:
        return upsert_sound_rows(update, dataset.deliveries())


def upsert_month_partitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition the fact table by month, upsert all batches and report which partitions were rewritten."""
    dataset = Dataset(spark, data_dir)
    table = Table("sales_by_month", FACT_SCHEMA, partition_by="sale_month")
    store = TableStore(spark, output_dir)
    with store.update() as initial:
        initial.replace(
            table, dataset.read("sales_fact").hint("rebalance", "sale_month")
        )
    with store.update() as final:
        upsert_batches(final, *dataset.feeds(), table)

    def sum_after_upsert(column: str):
        return F.sum(when(col("at_end"), col(column)).otherwise(0)).cast(MONEY_TOTAL)

    return (
        initial.read(table)
        .withColumn("at_end", lit(False))
        .union(final.read(table).withColumn("at_end", lit(True)))
        .groupBy("sale_month")
        .agg(
            count_if(~col("at_end")).alias("rows_before"),
            count_if("at_end").alias("rows_after"),
            sum_after_upsert("netto_value").alias("net_after"),
            sum_after_upsert("brutto_value").alias("gross_after"),
        )
        .withColumn(
            "changed",
            table.partition().isin(
                list(final.partitions_changed_since(initial, table))
            ),
        )
    )


def upsert_change_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a change data capture (CDC) log of each committed batch's fact table changes for downstream systems."""
    dataset = Dataset(spark, data_dir)
    changes_df = history.build_change_log(
        dataset.read("sales_fact"), prepare_load(*dataset.feeds()).writes
    )
    return TableStore(spark, output_dir).save("sales_changes", changes_df)


def fact_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save every version of each sale (SCD Type 2), so the fact table can be queried as of any batch."""
    dataset = Dataset(spark, data_dir)
    versions_df = history.versions(
        dataset.read("sales_fact"), prepare_load(*dataset.feeds()).writes
    )
    return TableStore(spark, output_dir).save("sales_history", versions_df)


def fact_as_of_batch(
    spark: SparkSession, data_dir: str, batch_id: int | None = None
) -> DataFrame:
    """Return the fact table as of ``batch_id`` (inclusive), which defaults to the median batch in the sales feed."""
    dataset = Dataset(spark, data_dir)
    if batch_id is None:
        batch_rows = dataset.read("sales_feed").select("batch_id").distinct().collect()
        batch_id = median_high([row.batch_id for row in batch_rows] or [0])
    load = prepare_load(
        *[feed_df.filter(col("batch_id") <= batch_id) for feed_df in dataset.feeds()]
    )
    return apply_writes(dataset.read("sales_fact"), load.writes).drop("batch_id")


def month_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how late-arriving sales and corrections change the totals of closed months."""
    dataset = Dataset(spark, data_dir)
    writes_df = prepare_load(*dataset.feeds()).writes
    return history.compute_restatements(
        dataset.read("sales_fact"), writes_df, dataset.read("feed_batches")
    )
