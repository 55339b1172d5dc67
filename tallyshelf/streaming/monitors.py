"""Streaming monitors for resent ids and late-arriving records in the sales feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    datediff,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, IntegerType

from tallyshelf.functions.text import to_date, rtrim_columns
from tallyshelf.operators.joins import skew_join
from tallyshelf.schemas import LONG, SALES, TEXT, schema
from tallyshelf.sources.scratch import materialized
from tallyshelf.sources.store import TableStore, Table, Transaction
from tallyshelf.streaming.sink import start_stream
from tallyshelf.streaming.waiting import StreamFactory

# Occurrence count per sale version and batch. A version is identified by a hash of the sale's fields.
SIGHTINGS = Table(
    "sale_sightings",
    schema(sales_id=TEXT, batch_id=LONG, version=BinaryType(), copies=LONG),
)
# A row is appended each time an id is resent. The row with the highest row_count is current.
RESEND_TALLIES = Table(
    "resend_tallies",
    schema(
        sales_id=TEXT,
        row_count=LONG,
        batches=LONG,
        first_batch=LONG,
        last_batch=LONG,
        versions=LONG,
    ),
)
LATENESS = Table(
    "sale_lateness",
    schema(
        batch_id=LONG,
        lateness=TEXT,
        row_count=LONG,
        min_delay=IntegerType(),
        max_delay=IntegerType(),
    ),
)

# Inclusive upper bound of each lateness bucket, in days from sale to delivery.
_DELAY_LIMITS = {"future": 0, "on_time": 7, "late": 365}


def _aggregate_sightings(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("sales_id", "batch_id", "version").agg(
        F.sum("copies").alias("copies")
    )


def _get_latest_tallies(tallies: DataFrame) -> DataFrame:
    metrics = struct(*RESEND_TALLIES.schema.names[1:])
    return (
        tallies.groupBy("sales_id")
        .agg(F.max(metrics).alias("figures"))
        .select("sales_id", "figures.*")
    )


def _update_resend_tallies(update: Transaction, arrived: DataFrame) -> None:
    history = update.read(SIGHTINGS)
    arrived = update.append_merging(
        SIGHTINGS, _aggregate_sightings(arrived), _aggregate_sightings
    )
    sightings = arrived.union(
        skew_join(history, arrived.select("sales_id"), ["sales_id"], "left_semi")
    )
    tallies = sightings.groupBy("sales_id").agg(
        F.sum("copies").alias("row_count"),
        count_distinct("batch_id").alias("batches"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        count_distinct("version").alias("versions"),
    )
    update.append_merging(
        RESEND_TALLIES, tallies.filter("row_count > 1"), _get_latest_tallies
    )


def track_resends(
    sales: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Track row and distinct version counts for duplicate ids. Read the results with ``get_resent_sales``.

    History is stored in a table rather than as a set in per-key state, so an id can have any number of versions.
    Each micro-batch looks up its ids in that table once and writes only the changed rows.
    """
    version_hash = unhex(sha2(to_json(array(*SALES.columns)), 256))
    sales_with_id = sales.withColumns(rtrim_columns(SALES.columns)).filter(
        "sales_id != ''"
    )
    sightings = sales_with_id.select(
        "sales_id", "batch_id", version_hash.alias("version"), lit(1).alias("copies")
    )
    return start_stream(
        "resends",
        sightings,
        store,
        [SIGHTINGS, RESEND_TALLIES],
        _update_resend_tallies,
        every,
    )


def get_resent_sales(store: TableStore) -> DataFrame:
    """Return the latest counts for each id received more than once."""
    return _get_latest_tallies(store.read(RESEND_TALLIES))


def track_lateness(
    sales: DataFrame,
    batches: StreamFactory,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain sale counts per registered batch and lateness bucket in ``LATENESS``.

    State is one count per batch and sale date, so a batch registered after its sales arrive is still fully counted.
    """
    delay = col("delay")
    lateness = when(isnull(delay), "unreadable")
    for bucket, max_days in _DELAY_LIMITS.items():
        lateness = lateness.when(delay <= max_days, bucket)

    def write_lateness_counts(update: Transaction, daily_counts: DataFrame) -> None:
        with materialized(daily_counts, "sale-days") as daily_counts:
            counts = (
                daily_counts.join(batches(), "batch_id")
                .withColumn("delay", datediff(col("delivered_at").cast("date"), "day"))
                .groupBy(
                    "batch_id", lateness.otherwise("over_a_year").alias("lateness")
                )
                .agg(F.sum("count"), F.min(delay), F.max(delay))
            )
            update.replace(LATENESS, counts.toDF(*LATENESS.schema.names))

    daily_counts = sales.groupBy("batch_id", to_date("sale_date").alias("day")).count()
    return start_stream(
        "lateness",
        daily_counts,
        store,
        [LATENESS],
        write_lateness_counts,
        every,
        output_mode="complete",
    )
