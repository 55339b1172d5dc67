"""End-to-end ingestion, from feed files to reports.

Staging, validation, the upsert and recording each drop's outcome run in one transaction, so they commit atomically
even if the job crashes. The drops are marked as published, exactly as if ``publish`` had processed them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyshelf.functions.encoding import FEED_ENCODING
from tallyshelf.jobs.audit_log import RunStamp
from tallyshelf.jobs.load import (
    DropResult,
    UnknownFiles,
    stage_drops,
    clear_staging_table,
)
from tallyshelf.jobs.publish import (
    FAILED_VALIDATION,
    admitted_load,
    apply_and_record,
    refresh_reports,
)
from tallyshelf.operators.deliveries import is_in_ids
from tallyshelf.operators.validation import check_sales
from tallyshelf.schemas import BOOKS, SALES
from tallyshelf.session import create_control_df, releasing_shuffles
from tallyshelf.sources.store import Transaction
from tallyshelf.sources.warehouse import OPEN_RUN_KEY, PROCESSED_DROPS, Warehouse

FEED_REJECTED = "a feed was rejected"

_FEEDS = (BOOKS, SALES)
_STATUS_BY_CAUSE = {
    None: "committed",
    FEED_REJECTED: "rejected",
    FAILED_VALIDATION: "refused",
}


def processed_drops(warehouse: Warehouse) -> set[int]:
    """Return the ids of drops processed by previous runs, regardless of outcome."""
    return {
        row.drop_id
        for row in warehouse.read(PROCESSED_DROPS).select("drop_id").collect()
    }


def _record_outcomes(
    update: Transaction,
    results: Sequence[DropResult],
    failure_reasons: Mapping[int, str],
) -> None:
    update.notes["runs"] = run_no = update.notes.get("runs", 0) + 1
    rows = [
        {
            "drop_id": result.drop_id,
            "run_no": run_no,
            "outcome": _STATUS_BY_CAUSE.get(
                failure_reasons.get(result.drop_id), "rolled_back"
            ),
            **{
                f"{feed.name}_staged": check.staged_rows
                for feed, check in result.intakes.items()
            },
        }
        for result in results
    ]
    unchanged_df = update.read(PROCESSED_DROPS).filter(
        ~is_in_ids("drop_id", [result.drop_id for result in results])
    )
    update.replace(
        PROCESSED_DROPS,
        unchanged_df.union(
            create_control_df(update.spark, rows, PROCESSED_DROPS.schema)
        ),
    )


def ingest_feeds(
    warehouse: Warehouse,
    drops_df: DataFrame,
    book_lines: DataFrame,
    sale_lines: DataFrame,
    encoding: str = FEED_ENCODING,
    gate: bool = False,
    stamp: RunStamp = RunStamp(),
    unknown_files: UnknownFiles | None = None,
    only_new: bool = False,
    clear_staging: bool = False,
) -> list[tuple[DropResult, str | None]]:
    """Stage and validate the drops, append failures to the audit log and upsert into the fact table.

    With ``only_new``, previously processed drops are skipped. With ``clear_staging``, each accepted feed overwrites
    its staging table once the previous drop is processed, so only the last accepted drop remains staged.

    Returns each processed drop's result with the reason it was not committed to the fact table, or None if it was.
    """
    if only_new:
        drops_df = drops_df.filter(~is_in_ids("drop_id", processed_drops(warehouse)))
    with releasing_shuffles(warehouse.spark), warehouse.update() as update:
        staged = stage_drops(
            update,
            drops_df,
            {BOOKS: book_lines, SALES: sale_lines},
            encoding,
            unknown_files,
        )
        if not staged.times:
            return []
        checked_sales_df = check_sales(staged.deliveries(update, _FEEDS))
        results = staged.validate(update, _FEEDS, stamp, checked_sales_df)
        accepted_findings = {
            result.drop_id: result.findings
            for result in results
            if result.status() != "rejected"
        }
        failure_reasons = dict.fromkeys(
            staged.times.keys() - accepted_findings.keys(), FEED_REJECTED
        )
        failure_reasons |= apply_and_record(
            update,
            admitted_load(checked_sales_df, accepted_findings, gate),
            accepted_findings,
            gate,
        )
        _record_outcomes(update, results, failure_reasons)
        update.notes.setdefault(OPEN_RUN_KEY, None)
        for feed in _FEEDS:
            if clear_staging and staged.accepted[feed]:
                clear_staging_table(update, feed, keep=[max(staged.accepted[feed])])
    return [(result, failure_reasons.get(result.drop_id)) for result in results]


def ingest_feeds_and_refresh_reports(
    warehouse: Warehouse, *input_dfs: DataFrame, **options
) -> list[tuple[DropResult, str | None]]:
    """Run ``ingest_feeds`` with the given arguments, then refresh the reports."""
    results = ingest_feeds(warehouse, *input_dfs, **options)
    with warehouse.update() as update:
        refresh_reports(warehouse, update)
    return results
