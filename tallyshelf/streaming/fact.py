"""Streaming upserts of new and corrected sales into the fact table."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from tallyshelf.jobs.upsert import replace_sales
from tallyshelf.operators.deliveries import is_in_ids
from tallyshelf.operators.fact import trim_sales, with_book, cast_to_fact_schema
from tallyshelf.operators.joins import bloom_filtered_join
from tallyshelf.operators.upsert import contested_ids, keep_latest_batch
from tallyshelf.schemas import FACT_COLUMNS, FACT_SCHEMA, LONG, SALES, schema
from tallyshelf.sources.scratch import materialized
from tallyshelf.sources.store import TableStore, Table, Transaction
from tallyshelf.streaming.sink import start_stream
from tallyshelf.streaming.waiting import StreamFactory, ready_rows

# batch_id is the batch of the retained row; copies is the number of valid sale-book pairs for the id in that batch.
LIVE_FACT = Table(
    "live_sales_fact",
    schema(FACT_SCHEMA, batch_id=LONG, copies=LONG),
    partition_by="sale_month",
)
EARLY_SALES = Table(
    "early_sales", schema(SALES.schema, batch_id=LONG), partition_by="batch_id"
)


def _deduplicate_sales(candidates: DataFrame) -> DataFrame:
    """Return the maximum row of each id's latest batch, with ``copies`` summed over that batch."""
    per_batch = candidates.groupBy("sales_id", "batch_id").agg(
        F.max(struct(*FACT_COLUMNS)).alias("row"), F.sum("copies").alias("copies")
    )
    return keep_latest_batch(per_batch).select("row.*", "batch_id", "copies")


def _upsert_sales(update: Transaction, sales: DataFrame, books: DataFrame) -> None:
    valid_sales = with_book(trim_sales(sales).filter("fit"), books)
    candidates = cast_to_fact_schema(
        valid_sales.filter("fit_listings > 0")
    ).withColumnRenamed("fit_listings", "copies")
    fact = update.read(LIVE_FACT)
    with ExitStack() as stack:
        candidates = stack.enter_context(
            materialized(candidates.select(*LIVE_FACT.schema.names), "claims")
        )
        # When the candidate set is small, this semi join keeps unaffected fact rows out of every shuffle.
        matched_fact = fact.join(
            candidates.select("sales_id").distinct(), "sales_id", "left_semi"
        )
        conflict_ids = stack.enter_context(
            materialized(
                contested_ids(matched_fact, candidates).select("sales_id"), "contested"
            )
        )
        inserts = bloom_filtered_join(
            candidates, conflict_ids, ["sales_id"], "left_anti"
        )
        conflicts = bloom_filtered_join(
            candidates.union(fact.filter("batch_id IS NOT NULL")),
            conflict_ids,
            ["sales_id"],
            "left_semi",
        )
        replace_sales(
            update,
            LIVE_FACT,
            conflict_ids,
            inserts.unionByName(_deduplicate_sales(conflicts)),
        )


def upsert_arrivals(
    sales: DataFrame, books: StreamFactory, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert valid sale-book pairs from the stream into ``LIVE_FACT``. Invalid rows are skipped without a rollback.

    Incoming rows are deduplicated together with the stored row for the same id, so an older batch never overwrites
    a newer one and the result is independent of arrival order. Sales whose batch has no catalogue yet are buffered
    until the first micro-batch after it is stored. To start from an existing fact table, create the table first.
    """

    def upsert_micro_batch(update: Transaction, micro_batch: DataFrame) -> None:
        catalogues = books()
        with ready_rows(update, EARLY_SALES, micro_batch, catalogues) as (
            ready_sales,
            batch_ids,
        ):
            _upsert_sales(
                update, ready_sales, catalogues.filter(is_in_ids("batch_id", batch_ids))
            )

    return start_stream(
        "fact", sales, store, [LIVE_FACT, EARLY_SALES], upsert_micro_batch, every
    )
