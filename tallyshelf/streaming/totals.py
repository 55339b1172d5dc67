"""Incremental weekly sales totals that account for late-arriving sales and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, nullif, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from tallyshelf.functions.evaluation import evaluate_all_once
from tallyshelf.functions.text import to_date, to_number, rtrim_column
from tallyshelf.operators.history import explode_signed_rows
from tallyshelf.schemas import LONG, MONEY, TEXT, MONEY_TOTAL, schema
from tallyshelf.sources.scratch import materialized
from tallyshelf.sources.store import TableStore, Table, Transaction
from tallyshelf.streaming.sink import start_stream

# Versions of a sale are compared by these fields in order, and only the maximum is counted.
_VERSION_SCHEMA = schema(batch_id=LONG, sale_date=DateType(), gross=MONEY)

COUNTED_SALES = Table(
    "counted_sales",
    schema(sales_id=TEXT, before=_VERSION_SCHEMA, after=_VERSION_SCHEMA),
)
WEEKLY_TOTALS = Table(
    "weekly_totals", schema(week_start=DateType(), sale_count=LONG, gross=MONEY_TOTAL)
)


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy("sales_id").agg(
        max_by("before", "after").alias("before"), F.max("after").alias("after")
    )


def _update_weekly_totals(update: Transaction, arrived: DataFrame) -> None:
    latest_versions = arrived.groupBy("sales_id").agg(
        F.max(struct(*_VERSION_SCHEMA.names)).alias("after")
    )
    with materialized(latest_versions, "best-versions") as latest_versions:
        history = update.read(COUNTED_SALES).join(
            latest_versions, "sales_id", "left_semi"
        )
        stored_versions = history.groupBy("sales_id").agg(
            F.max("after").alias("before")
        )
        changes = latest_versions.join(stored_versions, "sales_id", "left").filter(
            "before IS NULL OR after > before"
        )
        changes = update.append_merging(COUNTED_SALES, changes, _get_latest_changes)
    adjustments = (
        changes.select(explode_signed_rows())
        .filter("row IS NOT NULL")
        .selectExpr("trunc(row.sale_date, 'week')", "sign", "sign * row.gross")
    )
    totals = (
        update.read(WEEKLY_TOTALS)
        .union(adjustments)
        .groupBy("week_start")
        .agg(F.sum("sale_count").alias("sale_count"), F.sum("gross").alias("gross"))
    )
    update.replace(WEEKLY_TOTALS, totals.filter("sale_count > 0"))


def total_arrivals(
    sales: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``WEEKLY_TOTALS``, counting each sale id once. Weeks start on Monday.

    There is no watermark because late data is always accepted. When a sale is superseded by a higher version, the
    old amount is retracted from its week and the new amount is added to the new version's week.
    """
    typed_columns = evaluate_all_once(
        nullif(rtrim_column("sales_id"), lit("")).alias("sales_id"),
        "batch_id",
        to_date("sale_date").alias("sale_date"),
        to_number("brutto_value", "decimal(18,2)").alias("gross"),
    )
    valid_sales = sales.select(typed_columns).dropna()
    return start_stream(
        "totals",
        valid_sales,
        store,
        [COUNTED_SALES, WEEKLY_TOTALS],
        _update_weekly_totals,
        every,
    )
