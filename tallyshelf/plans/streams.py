"""Streaming jobs. Each processes all currently available files and returns a result read from its output tables.

Given the ``output_dir`` of an earlier run, a job resumes from that run and reads only new files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from tallyshelf.operators.lines import LINE_KEY
from tallyshelf.sources.dataset import Dataset
from tallyshelf.sources.store import TableStore
from tallyshelf.sources.warehouse import REJECTED_LINES
from tallyshelf.streaming.enrichment import ENRICHED_SALES, enrich_arrivals
from tallyshelf.streaming.fact import LIVE_FACT, upsert_arrivals
from tallyshelf.streaming.monitors import (
    LATENESS,
    get_resent_sales,
    track_lateness,
    track_resends,
)
from tallyshelf.streaming.staging import STAGED_LINES, stage_arrivals
from tallyshelf.streaming.totals import WEEKLY_TOTALS, total_arrivals
from tallyshelf.streaming.validation import VIOLATIONS, validate_arrivals


def stream_load_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage incoming sales lines and count the staged and quarantined lines per file."""
    dataset = Dataset(spark, data_dir)
    store = TableStore(spark, output_dir)
    stage_arrivals(dataset.stream("sales_file_lines"), store).awaitTermination()
    return (
        store.read(STAGED_LINES)
        .select(*LINE_KEY)
        .unionByName(store.read(REJECTED_LINES), allowMissingColumns=True)
        .groupBy("drop_id", "file_name")
        .agg(
            count_if(isnull("reason")).alias("staged_rows"),
            count("reason").alias("quarantined_rows"),
            F.max("line_no").alias("last_line_no"),
        )
    )


def stream_validate_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming sales against the data-quality rules and update the violations table."""
    dataset = Dataset(spark, data_dir)
    store = TableStore(spark, output_dir)
    read_books = partial(dataset.read, "books_feed")
    read_batches = partial(dataset.read, "feed_batches")
    validate_arrivals(
        dataset.stream("sales_feed"), read_books, read_batches, store
    ).awaitTermination()
    return store.read(VIOLATIONS)


def stream_join_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich sales by joining the sales and books streams, regardless of which side arrives first."""
    dataset = Dataset(spark, data_dir)
    store = TableStore(spark, output_dir)
    enrich_arrivals(
        dataset.stream("sales_feed"), dataset.stream("books_feed"), store
    ).awaitTermination()
    return store.read(ENRICHED_SALES)


def stream_upsert_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a stream of sales into the fact table, handling out-of-order batches."""
    dataset = Dataset(spark, data_dir)
    store = TableStore(spark, output_dir)
    with store.update() as update:
        update.create(LIVE_FACT, adopt=dataset.path("sales_fact"))
    upsert_arrivals(
        dataset.stream("sales_feed"), partial(dataset.read, "books_feed"), store
    ).awaitTermination()
    return store.read(LIVE_FACT)


def stream_weekly_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update weekly sales totals, including late-arriving sales and corrections."""
    dataset = Dataset(spark, data_dir)
    store = TableStore(spark, output_dir)
    total_arrivals(dataset.stream("sales_feed"), store).awaitTermination()
    return store.read(WEEKLY_TOTALS)


def stream_resent_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track sale ids that are sent more than once, and whether their content changes."""
    dataset = Dataset(spark, data_dir)
    store = TableStore(spark, output_dir)
    track_resends(dataset.stream("sales_feed"), store).awaitTermination()
    return get_resent_sales(store)


def stream_late_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the delay between sale date and delivery date for each batch."""
    dataset = Dataset(spark, data_dir)
    store = TableStore(spark, output_dir)
    track_lateness(
        dataset.stream("sales_feed"), partial(dataset.read, "feed_batches"), store
    ).awaitTermination()
    return store.read(LATENESS)
