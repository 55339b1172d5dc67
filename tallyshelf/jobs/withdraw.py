"""Roll back published batches from the fact table."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from tallyshelf.functions.text import rtrim_column
from tallyshelf.jobs.publish import refresh_reports
from tallyshelf.jobs.upsert import replace_sales
from tallyshelf.operators.deliveries import Deliveries, is_in_ids
from tallyshelf.operators.joins import bloom_prefilter, bloom_filtered_join
from tallyshelf.operators.upsert import apply_writes, prepare_load
from tallyshelf.schemas import FACT_COLUMNS
from tallyshelf.sources.scratch import materialize
from tallyshelf.sources.store import Snapshot
from tallyshelf.sources.warehouse import (
    FACT,
    ORIGINAL_FACT,
    PUBLISHED_BATCHES,
    Warehouse,
)

WITHDRAWN = "withdrawn"


def _compute_corrections(
    snapshot: Snapshot, withdrawn: Deliveries, remaining: Deliveries
) -> DataFrame:
    """Return each sales id in the withdrawn batches with its row ``before`` and ``after`` replaying the others."""
    affected_df = withdrawn.sales.groupBy(rtrim_column("sales_id").alias("id")).agg(
        F.max("batch_id").alias("withdrawn_batch")
    )
    affected_df = materialize(affected_df, "withdrawn-ids")
    sales_df = bloom_filtered_join(
        remaining.sales.withColumn("id", rtrim_column("sales_id")),
        affected_df,
        ["id"],
        "left_semi",
    )
    ids_df = affected_df.withColumnRenamed("id", "sales_id")
    original_df = materialize(
        bloom_filtered_join(
            snapshot.read(ORIGINAL_FACT), ids_df, ["sales_id"], "left_semi"
        ),
        "original-rows",
    )
    # Any subset of a committed batch also commits, so the replay cannot be rolled back.
    replayed_df = apply_writes(
        original_df, prepare_load(sales_df, remaining.books).writes
    )
    before_df = snapshot.read(FACT).select(
        "sales_id", struct(*FACT_COLUMNS).alias("before")
    )
    after_df = replayed_df.select(
        "sales_id", struct(*FACT_COLUMNS).alias("after"), "batch_id"
    )
    return ids_df.join(
        bloom_prefilter(before_df, ids_df, ["sales_id"]), "sales_id", "left"
    ).join(after_df, "sales_id", "left")


def withdraw_batches(
    warehouse: Warehouse, deliveries: Deliveries, batch_ids: Collection[int]
) -> DataFrame:
    """Roll back the given batches as if they had never been applied, and prevent later runs from reapplying them.

    Only the affected sales ids are replayed, from the original fact table and the other committed batches.
    ``deliveries`` must still contain every committed batch. Batches that are not in the fact table are skipped, so
    the operation is idempotent. Existing reports are refreshed.

    Returns one row per changed sale, with its ``action`` (``removed``, ``restored`` or ``reverted``), the highest
    ``withdrawn_batch`` that contained it, its new values and its ``old_gross``.
    """
    with warehouse.update() as update:
        published_df = update.read(PUBLISHED_BATCHES)
        committed_ids = {
            row.batch_id
            for row in published_df.filter("committed").select("batch_id").collect()
        }
        if missing_ids := committed_ids.difference(deliveries.batch_ids()):
            raise ValueError(
                f"the published batches {sorted(missing_ids)} are needed to repair the fact"
            )
        withdrawn_ids = committed_ids.intersection(batch_ids)
        corrections_df = _compute_corrections(
            update,
            deliveries.only(withdrawn_ids),
            deliveries.only(committed_ids - withdrawn_ids),
        )
        corrections_df = materialize(corrections_df, "repairs")
        if withdrawn_ids:
            replace_sales(
                update,
                FACT,
                corrections_df,
                corrections_df.filter("after IS NOT NULL").select(
                    "after.*", "batch_id"
                ),
            )
            is_retained = ~is_in_ids("batch_id", withdrawn_ids)
            cause = when(is_retained, col("cause")).otherwise(WITHDRAWN)
            updated_batches_df = published_df.withColumns(
                {"committed": col("committed") & is_retained, "cause": cause}
            )
            update.replace(PUBLISHED_BATCHES, updated_batches_df)
    if warehouse.current_reports():
        with warehouse.update() as update:
            refresh_reports(warehouse, update)

    action = (
        when(isnull("after"), "removed")
        .when(isnull("before"), "restored")
        .otherwise("reverted")
    )
    return corrections_df.filter("before IS DISTINCT FROM after").select(
        action.alias("action"),
        "withdrawn_batch",
        "sales_id",
        *[f"after.{col_name}" for col_name in FACT_COLUMNS[1:]],
        "batch_id",
        col("before.brutto_value").alias("old_gross"),
    )
