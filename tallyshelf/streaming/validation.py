"""Streaming validation of sales against the data quality rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tallyshelf.functions.text import rtrim_column
from tallyshelf.operators.deliveries import Deliveries
from tallyshelf.operators.rules import SALE_ROW_RULES, SALES_UNIQUE_ID
from tallyshelf.operators.validation import violations
from tallyshelf.schemas import LONG, SALES, TEXT, schema
from tallyshelf.sources.store import TableStore, Table, Transaction
from tallyshelf.streaming.sink import start_stream
from tallyshelf.streaming.waiting import StreamFactory, ready_rows

UNLISTED_SALES = Table(
    "unlisted_sales", schema(SALES.schema, batch_id=LONG), partition_by="batch_id"
)
CHECKED_IDS = Table(
    "checked_ids",
    schema(batch_id=LONG, sales_id=TEXT, copies=LONG),
    partition_by="batch_id",
)
VIOLATIONS = Table(
    "violations",
    schema(batch_id=LONG, rule_name=TEXT, bad_value=TEXT, bad_rows=LONG),
    partition_by="batch_id",
)


def _record_ids_and_count_duplicates(
    update: Transaction, sales: DataFrame, partitions: set[str]
) -> DataFrame:
    """Record the ids in ``sales`` and return the number of new uniqueness violations per batch and id."""
    join_keys = ["batch_id", "sales_id"]
    seen_ids = update.read(CHECKED_IDS, partitions)
    id_counts = sales.groupBy(
        "batch_id", rtrim_column("sales_id").alias("sales_id")
    ).agg(count("*").alias("copies"))
    id_counts = update.append(CHECKED_IDS, id_counts)
    prior_counts = (
        seen_ids.join(id_counts, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(F.sum("copies").alias("before"))
    )
    # The first occurrence also becomes a violation once a duplicate arrives.
    new_violation_count = expr("copies + if(before = 1, 1, 0)")
    duplicates = id_counts.join(prior_counts, join_keys, "left").filter(
        "copies > 1 OR before > 0"
    )
    return duplicates.select(
        "batch_id", lit(SALES_UNIQUE_ID.name), "sales_id", new_violation_count
    )


def validate_arrivals(
    sales: DataFrame,
    books: StreamFactory,
    batches: StreamFactory,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``VIOLATIONS`` as the result of the seven sale rules over all rows received for registered batches.

    Six rules are row-level, so their counts are additive. For uniqueness, incoming ids are checked against those
    already seen in their batch, which detects duplicates however far apart they arrive. Unaffected batches are
    neither read nor rewritten. Register a batch once its catalogue is stored: its sales are buffered until the
    first micro-batch after registration.
    """
    row_rules = [rule for rule in SALE_ROW_RULES if rule is not SALES_UNIQUE_ID]

    def validate_micro_batch(update: Transaction, micro_batch: DataFrame) -> None:
        registered_batches = batches()
        with ready_rows(update, UNLISTED_SALES, micro_batch, registered_batches) as (
            ready_sales,
            batch_ids,
        ):
            affected_partitions = set(map(str, batch_ids))
            row_violations = violations(
                Deliveries(registered_batches, books(), ready_sales).only(batch_ids),
                row_rules,
            )
            totals = (
                update.read(VIOLATIONS, affected_partitions)
                .union(row_violations.select(*VIOLATIONS.schema.names))
                .union(
                    _record_ids_and_count_duplicates(
                        update, ready_sales, affected_partitions
                    )
                )
                .groupBy("batch_id", "rule_name", "bad_value")
                .agg(F.sum("bad_rows").alias("bad_rows"))
            )
            update.replace_partitions(VIOLATIONS, totals, affected_partitions)

    return start_stream(
        "validation",
        sales,
        store,
        [UNLISTED_SALES, CHECKED_IDS, VIOLATIONS],
        validate_micro_batch,
        every,
    )
