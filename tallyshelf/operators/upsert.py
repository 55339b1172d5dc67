"""Delete-and-insert upsert of staged batches into the fact table.

A batch deletes the fact rows for *all* its sale ids, then inserts its joined sale-listing pairs. Unlike a merge,
this removes the existing row of a sale that is resent without a known book. A batch with a pair that does not fit
the fact schema, or with multiple pairs for one id, rolls back and changes nothing.

Whether a batch commits depends only on that batch, never on the fact table. All batches are therefore evaluated
in one pass, without a loop, and the last committed batch that contains an id determines its row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count_if,
    expr,
    isnull,
    lag,
    lead,
    some,
    struct,
)

from tallyshelf.operators.deliveries import is_in_ids
from tallyshelf.operators.fact import trim_sales, with_book, cast_to_fact_schema
from tallyshelf.operators.joins import bloom_prefilter, bloom_filtered_join
from tallyshelf.schemas import FACT_COLUMNS, SALES
from tallyshelf.sources.scratch import materialize

# The columns of ``with_book(trim_sales(sales), books)`` that a load requires.
MATCHED_COLUMNS = (
    "batch_id",
    *SALES.columns,
    "fit",
    "listings",
    "fit_listings",
    "terms",
)


def keep_latest_batch(df: DataFrame) -> DataFrame:
    """Keep the row with the highest ``batch_id`` per ``sales_id``. The input must be unique on those two columns."""
    next_batch = lead("batch_id").over(
        Window.partitionBy("sales_id").orderBy("batch_id")
    )
    return (
        df.withColumn("next_batch", next_batch)
        .filter("next_batch IS NULL")
        .drop("next_batch")
    )


@dataclass(frozen=True)
class BatchVerdict:
    """The commit or rollback decision for one batch. Orphan sales (no matching book) never block a commit."""

    batch_id: int
    staged_rows: int
    orphan_rows: int
    unfit_pairs: int
    conflicting_ids: int

    @property
    def committed(self) -> bool:
        return not (self.unfit_pairs or self.conflicting_ids)

    @property
    def cause(self) -> str | None:
        """The rollback reason, or None if the batch commits."""
        counts = {
            "rows that cannot be stored": self.unfit_pairs,
            "repeated sale ids": self.conflicting_ids,
        }
        return (
            "; ".join(f"{reason}: {count}" for reason, count in counts.items() if count)
            or None
        )


@dataclass(frozen=True)
class FactWrites:
    """The inserts and deletes that a set of batches applies to the fact table.

    ``inserts`` holds fact rows with their ``batch_id``. ``deletes`` holds the ``batch_id`` and ``sales_id`` of ids
    that a batch removes without reinserting. An id appears at most once per batch across the two.
    ``keys`` has the ``batch_id`` and ``sales_id`` of both, possibly with duplicates, and is far cheaper to compute.
    """

    inserts: DataFrame
    deletes: DataFrame
    keys: DataFrame

    def rows(self, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
        """Return each write as ``batch_id``, ``sales_id`` and ``row``, a struct of ``columns`` (null for a delete)."""
        inserts = self.inserts.select(
            "batch_id", "sales_id", struct(*columns).alias("row")
        )
        return inserts.unionByName(self.deletes, allowMissingColumns=True)


@dataclass(frozen=True)
class LoadPlan:
    """The verdict for each batch, in load order, and the writes of the committed batches.

    ``matched`` is a materialized table with the ``MATCHED_COLUMNS`` of all sales, whether or not their batch commits.
    """

    verdicts: list[BatchVerdict]
    writes: FactWrites
    matched: DataFrame


def _compute_batch_stats(matched: DataFrame) -> DataFrame:
    """Compute the ``BatchVerdict`` counts per batch, with a separate row for each id that matches no listing."""
    return (
        matched.groupBy("batch_id", "sales_id")
        .agg(
            F.count("*").alias("rows"),
            count_if(col("listings") == 0).alias("orphans"),
            F.sum("listings").alias("pairs"),
            F.sum(expr("listings - if(fit, fit_listings, 0)")).alias("unfit"),
        )
        .groupBy("batch_id", expr("if(pairs = 0, sales_id, NULL)").alias("sales_id"))
        .agg(
            F.sum("rows").alias("staged_rows"),
            F.sum("orphans").alias("orphan_rows"),
            F.sum("unfit").alias("unfit_pairs"),
            count_if(col("pairs") > 1).alias("conflicting_ids"),
        )
    )


def prepare_load(sales: DataFrame, books: DataFrame) -> LoadPlan:
    """Validate the types and keys of every batch in ``sales``, and compute the writes of the valid batches."""
    return prepare_load_from_matched(
        materialize(
            with_book(trim_sales(sales), books).select(*MATCHED_COLUMNS),
            "matched-sales",
        )
    )


def prepare_load_from_matched(matched: DataFrame) -> LoadPlan:
    """Like ``prepare_load``, but from a materialized table with the ``MATCHED_COLUMNS``; no feed is read or joined."""
    stats = materialize(_compute_batch_stats(matched), "load-tally")
    batch_totals = stats.groupBy("batch_id").sum(
        "staged_rows", "orphan_rows", "unfit_pairs", "conflicting_ids"
    )
    verdicts = [BatchVerdict(*row) for row in sorted(batch_totals.collect())]

    is_committed = is_in_ids(
        "batch_id", [verdict.batch_id for verdict in verdicts if verdict.committed]
    )
    sales = matched.filter(is_committed)
    writes = FactWrites(
        inserts=cast_to_fact_schema(sales.filter("listings > 0")).select(
            "batch_id", *FACT_COLUMNS
        ),
        deletes=stats.filter(is_committed).select("batch_id", "sales_id").dropna(),
        keys=sales.select("batch_id", "sales_id"),
    )
    return LoadPlan(verdicts, writes, matched)


def contested_ids(fact: DataFrame, keys: DataFrame) -> DataFrame:
    """Return ids in ``keys`` that are duplicated or ``stored`` in the fact table, with their first and last batch.

    Most staged sales are new; this key-only pass finds the rest. Callers materialize the result so that Spark
    knows its size: while it is small, full rows can be joined to it without a shuffle.
    """
    all_keys = keys.select("batch_id", "sales_id").unionByName(
        fact.select("sales_id"), allowMissingColumns=True
    )
    id_stats = all_keys.groupBy("sales_id").agg(
        F.count("*").alias("mentions"),
        some(isnull("batch_id")).alias("stored"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
    )
    return id_stats.filter("mentions > 1").drop("mentions")


def compute_row_transitions(
    fact: DataFrame, writes: FactWrites, columns: Sequence[str] = FACT_COLUMNS
) -> DataFrame:
    """For each write, return the id's fact row immediately ``before`` and ``after`` the batch, or null if absent.

    An id has at most one write per batch, so the window size is bounded by the number of batches.
    """
    existing = fact.select("sales_id", struct(*columns).alias("row"))
    affected = existing.join(
        writes.keys.select("sales_id").distinct(), "sales_id", "left_semi"
    )
    versions = writes.rows(columns).unionByName(affected, allowMissingColumns=True)
    version_window = Window.partitionBy("sales_id").orderBy(asc_nulls_first("batch_id"))
    return versions.select(
        "batch_id",
        "sales_id",
        lag("row").over(version_window).alias("before"),
        col("row").alias("after"),
    ).filter("batch_id IS NOT NULL")


def _get_latest_writes(
    fact: DataFrame, writes: FactWrites
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Resolve ``FactWrites.rows`` to one write per id.

    Returns the writes of new ids that occur once, the latest write of each of the ``contested_ids``, and the
    subset of those ids that already exist in the fact table.
    """
    conflicts = materialize(
        contested_ids(fact, writes.keys).filter("last_batch IS NOT NULL"),
        "contested-ids",
    )
    ids = conflicts.select("sales_id")
    unique, conflicting = (
        bloom_filtered_join(writes.rows(), ids, ["sales_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return (
        unique,
        keep_latest_batch(conflicting),
        conflicts.filter("stored").select("sales_id"),
    )


def apply_writes(fact: DataFrame, writes: FactWrites) -> DataFrame:
    """Return the fact rows after applying the writes, with the ``batch_id`` that wrote each. No table is modified."""
    unique, latest, replaced_ids = _get_latest_writes(fact, writes)
    upserts = (
        unique.unionByName(latest).filter("row IS NOT NULL").select("row.*", "batch_id")
    )
    return upserts.unionByName(
        bloom_filtered_join(fact, replaced_ids, ["sales_id"], "left_anti"),
        allowMissingColumns=True,
    )


def compute_net_changes(fact: DataFrame, writes: FactWrites) -> DataFrame:
    """Return the ids whose row differs once all batches are applied, with the ``before`` and ``after`` rows."""
    unique, latest, replaced_ids = _get_latest_writes(fact, writes)
    before = bloom_prefilter(fact, replaced_ids, ["sales_id"]).select(
        "sales_id", struct(*FACT_COLUMNS).alias("before")
    )
    changes = latest.join(before, "sales_id", "left").unionByName(
        unique, allowMissingColumns=True
    )
    return changes.withColumnRenamed("row", "after").filter(
        "before IS DISTINCT FROM after"
    )


def summarize_batch_changes(
    fact: DataFrame, writes: FactWrites, conflicts: DataFrame
) -> DataFrame:
    """Compute deleted rows, inserted rows and the change in gross for each batch that changes the fact table.

    Replaced rows count as deleted. ``conflicts`` is the result of ``contested_ids``; only those ids can have a row
    deleted, so only their writes are sorted.
    """
    ids = conflicts.select("sales_id")
    inserts, deletes = (
        df.join(ids, "sales_id", "left_semi") for df in (writes.inserts, writes.deletes)
    )
    replaced = compute_row_transitions(
        fact, FactWrites(inserts, deletes, ids), ["brutto_value"]
    ).filter("before IS NOT NULL")
    return (
        writes.inserts.selectExpr("batch_id", "true AS inserted", "brutto_value")
        .union(replaced.selectExpr("batch_id", "false", "-before.brutto_value"))
        .groupBy("batch_id")
        .agg(
            count_if(~col("inserted")).alias("deleted_rows"),
            count_if("inserted").alias("inserted_rows"),
            F.sum("brutto_value").alias("gross_change"),
        )
    )
