"""Fact table history: the per-batch change log, row versions (SCD Type 2) and monthly restatements.

``fact`` is always the fact table before ``writes`` are applied.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    expr,
    isnull,
    lag,
    lead,
    struct,
    when,
)

from tallyshelf.functions.text import month_key
from tallyshelf.operators.upsert import FactWrites, compute_row_transitions
from tallyshelf.schemas import FACT_COLUMNS, MONEY_TOTAL


def explode_signed_rows() -> Column:
    """Explode a change into its before (``sign`` -1) and after (``sign`` 1) images. Either ``row`` may be null."""
    return expr(
        "inline(array(struct(-1 AS sign, before AS row), struct(1 AS sign, after AS row)))"
    )


def build_change_log(fact: DataFrame, writes: FactWrites) -> DataFrame:
    """Return one row per batch and id: ``insert``, ``update``, ``delete`` or ``unchanged``, with the new values.

    Replaying the log on ``fact`` in batch order reproduces the fact table after the load.
    """
    change_type = (
        when(isnull("before"), "insert")
        .when(isnull("after"), "delete")
        .when(expr("before = after"), "unchanged")
        .otherwise("update")
    )
    return (
        compute_row_transitions(fact, writes)
        .filter("before IS NOT NULL OR after IS NOT NULL")
        .select(
            "batch_id",
            change_type.alias("change_type"),
            "sales_id",
            *[f"after.{name}" for name in FACT_COLUMNS if name != "sales_id"],
            col("before.sale_month").alias("old_month"),
            col("before.brutto_value").alias("old_gross"),
        )
    )


def versions(fact: DataFrame, writes: FactWrites) -> DataFrame:
    """Return every version of each sale, valid from ``from_batch`` (inclusive) to ``to_batch`` (exclusive).

    Existing rows have a null ``from_batch`` and current rows a null ``to_batch``. Resending an unchanged row does
    not create a new version. Both windows share one shuffle, and each sale has at most one row per batch.
    """
    existing_rows = fact.select("sales_id", struct(*FACT_COLUMNS).alias("row"))
    version_window = Window.partitionBy("sales_id").orderBy(asc_nulls_first("batch_id"))
    return (
        writes.rows()
        .unionByName(existing_rows, allowMissingColumns=True)
        .withColumn("before", lag("row").over(version_window))
        .filter("row IS DISTINCT FROM before")
        .select(
            "row",
            count("row").over(version_window).cast("int").alias("version_no"),
            col("batch_id").alias("from_batch"),
            lead("batch_id").over(version_window).alias("to_batch"),
        )
        .filter("row IS NOT NULL")
        .select("row.*", "version_no", "from_batch", "to_batch")
    )


def fact_as_of(history: DataFrame, batch_id: int) -> DataFrame:
    """Return a snapshot of the fact table immediately after a batch, given the output of ``versions``."""
    started = isnull("from_batch") | (col("from_batch") <= batch_id)
    not_ended = isnull("to_batch") | (col("to_batch") > batch_id)
    return history.filter(started & not_ended).select(*FACT_COLUMNS)


def compute_restatements(
    fact: DataFrame, writes: FactWrites, batches: DataFrame
) -> DataFrame:
    """Compute how each batch in ``batches`` changes the totals of months that ended before it was delivered."""
    open_months = batches.select(
        "batch_id", month_key("delivered_at").alias("open_month")
    )
    return (
        compute_row_transitions(fact, writes)
        .select("batch_id", explode_signed_rows())
        .join(open_months, "batch_id")
        .filter("row.sale_month < open_month")
        .groupBy("batch_id", "row.country", "row.sale_month")
        .agg(
            F.sum("sign").alias("rows_delta"),
            F.sum(expr("sign * row.netto_value")).cast(MONEY_TOTAL).alias("net_delta"),
            F.sum(expr("sign * row.brutto_value"))
            .cast(MONEY_TOTAL)
            .alias("gross_delta"),
        )
        .filter("rows_delta != 0 OR net_delta != 0 OR gross_delta != 0")
    )
