"""Load drops of feed files into staging, validate them and log failures.

Each feed is decoded once, into a pending write that is checked before any of it is staged. A single line that
violates the staging constraints rejects that feed for the drop, leaving its previously staged rows unchanged. Rows
that only fail validation remain staged. All drops in a run share the same few passes and are committed atomically.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, length, lit, when

from tallyshelf.functions.encoding import FEED_ENCODING
from tallyshelf.jobs.audit_log import Findings, RunStamp, log_failures
from tallyshelf.operators.deliveries import Deliveries, is_in_ids
from tallyshelf.operators.lines import parse_lines, rejected_lines
from tallyshelf.operators.rules import BOOKS_SUITE, RULES
from tallyshelf.operators.validation import find_first_failures
from tallyshelf.schemas import BATCHES_SCHEMA, BOOKS, LONG, SALES, TEXT, Feed, schema
from tallyshelf.session import create_control_df, run_concurrently
from tallyshelf.sources.store import PendingWrite, Snapshot, Table, Transaction
from tallyshelf.sources.warehouse import (
    OPEN_RUN_KEY,
    PUBLISHED_BATCHES,
    REJECTED_LINES,
    STAGED_DROP_KEYS,
    STAGING,
    Warehouse,
)

log = logging.getLogger(__name__)

UnknownFiles = Mapping[int, Sequence[str]]


@dataclass(frozen=True)
class FileLoadStats:
    """Line statistics for one file. Bad lines are data lines that violate the staging constraints."""

    file_name: str
    data_lines: int
    bad_lines: int
    first_bad_line: int | None


@dataclass(frozen=True)
class FeedCheckResult:
    """Staging constraint results for one feed of a drop. The drop's ``unknown_files`` might belong to this feed."""

    files: Sequence[FileLoadStats] = ()
    unknown_files: Sequence[str] = ()

    @property
    def data_lines(self) -> int:
        return sum(file.data_lines for file in self.files)

    @property
    def objections(self) -> list[str]:
        """The reasons the feed was rejected, if any."""
        line_errors = [
            f"bad lines in {file.file_name}: {file.bad_lines}"
            for file in self.files
            if file.bad_lines
        ]
        return line_errors + [
            f"{name} belongs to neither feed" for name in self.unknown_files
        ]

    @property
    def accepted(self) -> bool:
        return not self.objections

    @property
    def staged_rows(self) -> int:
        return self.data_lines if self.accepted else 0


@dataclass(frozen=True)
class DropResult:
    """The result of loading one drop."""

    drop_id: int
    intakes: Mapping[Feed, FeedCheckResult]
    findings: Findings

    def status(self, *feeds: Feed) -> str:
        """Return ``rejected`` if any of ``feeds`` (default: all) was rejected, otherwise ``invalid`` or ``loaded``."""
        if not all(self.intakes[feed].accepted for feed in feeds or self.intakes):
            return "rejected"
        return "loaded" if self.findings.passed else "invalid"


@dataclass(frozen=True)
class _PendingFeed:
    """One feed's data for a set of drops, decoded and checked but not yet staged."""

    feed: Feed
    times: Mapping[int, str]
    draft: PendingWrite
    intakes: Mapping[int, FeedCheckResult]

    @property
    def accepted(self) -> list[int]:
        return [drop_id for drop_id, check in self.intakes.items() if check.accepted]


def _get_delivery_times(drops_df: DataFrame) -> dict[int, str]:
    return {
        row.drop_id: row.delivered_at.isoformat() for row in sorted(drops_df.collect())
    }


def _get_staged_drops(snapshot: Snapshot, feed: Feed) -> dict[int, str]:
    """Return delivery times for drops whose latest delivery of the feed is staged. Empty feeds count as staged."""
    return {
        int(drop_id): time
        for drop_id, time in snapshot.notes.get(STAGED_DROP_KEYS[feed], {}).items()
    }


def _parse_lines(
    lines: DataFrame, feed: Feed, drop_ids: Collection[int], encoding: str
) -> DataFrame:
    parsed_df = parse_lines(
        lines.filter(is_in_ids("drop_id", drop_ids)), feed, encoding
    )
    return parsed_df.withColumn("bad_line", when(isnotnull("reason"), col("line_no")))


def _check_constraints(
    parsed_df: DataFrame, feed: Feed, drop_ids: Collection[int], unknown: UnknownFiles
) -> dict[int, FeedCheckResult]:
    file_stats_df = parsed_df.groupBy("drop_id", "file_name").agg(
        count("*"), count("bad_line"), F.min("bad_line")
    )
    stats_by_drop: dict[int, list[FileLoadStats]] = {
        drop_id: [] for drop_id in drop_ids
    }
    for drop_id, *stats in sorted(file_stats_df.collect()):
        stats_by_drop[drop_id].append(FileLoadStats(*stats))
    check_results = {
        drop_id: FeedCheckResult(stats_by_drop[drop_id], unknown.get(drop_id, ()))
        for drop_id in drop_ids
    }
    for drop_id, check in check_results.items():
        if not check.accepted:
            log.warning(
                "drop %d: %s rejected (%s)",
                drop_id,
                feed.name,
                "; ".join(check.objections),
            )
    return check_results


def _prepare_feed(
    update: Transaction,
    feed: Feed,
    lines: DataFrame,
    times: Mapping[int, str],
    encoding: str,
    unknown: UnknownFiles | None,
) -> _PendingFeed:
    staging_table = STAGING[feed]
    annotated_table = Table(
        staging_table.name,
        schema(staging_table.schema, file_name=TEXT, bad_line=LONG),
        staging_table.partition_by,
    )
    pending_write = update.draft(
        annotated_table, _parse_lines(lines, feed, times, encoding)
    )
    return _PendingFeed(
        feed,
        times,
        pending_write,
        _check_constraints(pending_write.rows, feed, times, unknown or {}),
    )


def _stage_feed(update: Transaction, pending: _PendingFeed) -> None:
    """Overwrite the partitions of accepted drops. A rejected drop keeps its existing rows but cannot be published."""
    update.adopt_partitions(
        STAGING[pending.feed], pending.draft, set(map(str, pending.accepted))
    )
    other_drops = {
        drop_id: time
        for drop_id, time in _get_staged_drops(update, pending.feed).items()
        if drop_id not in pending.times
    }
    update.notes[STAGED_DROP_KEYS[pending.feed]] = other_drops | {
        drop_id: pending.times[drop_id] for drop_id in pending.accepted
    }


def clear_staging_table(
    update: Transaction, feed: Feed, keep: Collection[int] = ()
) -> None:
    """Remove all drops except those in ``keep`` from the feed's staging table."""
    staging_table = STAGING[feed]
    update.clear_partitions(
        staging_table, update.partitions(staging_table).keys() - set(map(str, keep))
    )
    staged_drops = _get_staged_drops(update, feed)
    update.notes[STAGED_DROP_KEYS[feed]] = {
        drop_id: time for drop_id, time in staged_drops.items() if drop_id in keep
    }


def clear_published_drops(warehouse: Warehouse) -> None:
    """Remove committed drops from both staging tables, keeping those that still need to be published or fixed."""
    with warehouse.update() as update:
        committed_ids = {
            row.batch_id
            for row in update.read(PUBLISHED_BATCHES)
            .filter("committed")
            .select("batch_id")
            .collect()
        }
        for feed, staging_table in STAGING.items():
            clear_staging_table(
                update,
                feed,
                keep={
                    *_get_staged_drops(update, feed),
                    *map(int, update.partitions(staging_table)),
                }
                - committed_ids,
            )


def _build_deliveries(
    snapshot: Snapshot,
    times: Mapping[int, str],
    books_drop_ids: Collection[int],
    sales_drop_ids: Collection[int],
) -> Deliveries:
    batch_rows = [
        {"batch_id": drop_id, "delivered_at": time} for drop_id, time in times.items()
    ]
    books_df, sales_df = (
        snapshot.read(
            STAGING[feed], {str(drop_id) for drop_id in drop_ids}
        ).withColumnRenamed("drop_id", "batch_id")
        for feed, drop_ids in ((BOOKS, books_drop_ids), (SALES, sales_drop_ids))
    )
    return Deliveries(
        create_control_df(snapshot.spark, batch_rows, BATCHES_SCHEMA),
        books_df,
        sales_df,
    )


def get_staged_deliveries(snapshot: Snapshot) -> Deliveries:
    """Return the drops whose latest deliveries of both feeds are staged, as batches ready to publish."""
    books_drops = _get_staged_drops(snapshot, BOOKS)
    sales_drops = _get_staged_drops(snapshot, SALES)
    times = {
        drop_id: time for drop_id, time in sales_drops.items() if drop_id in books_drops
    }
    return _build_deliveries(snapshot, times, times, times)


@dataclass(frozen=True)
class StagingResult:
    """The result of ``stage_drops``: the constraint check results and accepted drop ids for each feed."""

    times: Mapping[int, str]
    intakes: Mapping[Feed, Mapping[int, FeedCheckResult]]
    accepted: Mapping[Feed, Sequence[int]]

    def deliveries(self, snapshot: Snapshot, feeds: Sequence[Feed]) -> Deliveries:
        """Return the drops in which any of ``feeds`` was accepted. A feed rejected in this run has no rows."""
        accepted_times = {
            drop_id: self.times[drop_id]
            for feed in feeds
            for drop_id in self.accepted[feed]
        }
        return _build_deliveries(
            snapshot,
            accepted_times,
            self.accepted.get(BOOKS, list(accepted_times)),
            self.accepted.get(SALES, []),
        )

    def validate(
        self,
        update: Transaction,
        feeds: Sequence[Feed],
        stamp: RunStamp,
        checked_sales_df: DataFrame | None = None,
    ) -> list[DropResult]:
        """Validate the ``deliveries`` and log failures. Pass ``checked_sales_df`` to reuse a ``check_sales`` result."""
        deliveries = self.deliveries(update, feeds)
        failures_df = find_first_failures(
            deliveries, RULES if SALES in feeds else BOOKS_SUITE, checked_sales_df
        )
        # Rejected sales feeds are not validated, even if the same drop's books feed is.
        failures_df = failures_df.filter(
            (col("suite") == BOOKS.name)
            | is_in_ids("batch_id", self.accepted.get(SALES, []))
        )
        findings = log_failures(update, failures_df, deliveries.batches, stamp)
        return [
            DropResult(
                drop_id,
                {feed: checks[drop_id] for feed, checks in self.intakes.items()},
                findings.get(drop_id, Findings()),
            )
            for drop_id in self.times
        ]


def stage_drops(
    update: Transaction,
    drops_df: DataFrame,
    lines: Mapping[Feed, DataFrame],
    encoding: str = FEED_ENCODING,
    unknown_files: UnknownFiles | None = None,
) -> StagingResult:
    """Stage the feeds in ``lines`` that pass the staging constraints. Drops with ``unknown_files`` are rejected."""
    times = _get_delivery_times(drops_df)
    tasks = [
        partial(_prepare_feed, update, feed, df, times, encoding, unknown_files)
        for feed, df in lines.items()
    ]
    pending_feeds = run_concurrently(update.spark, *tasks)
    for pending in pending_feeds:
        _stage_feed(update, pending)
    _mark_unpublished(
        update, [drop_id for pending in pending_feeds for drop_id in pending.accepted]
    )
    check_results = {pending.feed: pending.intakes for pending in pending_feeds}
    return StagingResult(
        times,
        check_results,
        {pending.feed: pending.accepted for pending in pending_feeds},
    )


def _mark_unpublished(update: Transaction, drop_ids: Sequence[int]) -> None:
    """Reset the publish state of reloaded drops so they are republished, and revalidated by an interrupted run."""
    for drop_id in drop_ids:
        (update.notes.get(OPEN_RUN_KEY) or {}).pop(str(drop_id), None)
    if update.folders(PUBLISHED_BATCHES):
        update.replace(
            PUBLISHED_BATCHES,
            update.read(PUBLISHED_BATCHES).filter(~is_in_ids("batch_id", drop_ids)),
        )


def load_books(
    warehouse: Warehouse,
    drops_df: DataFrame,
    book_lines: DataFrame,
    encoding: str = FEED_ENCODING,
    stamp: RunStamp = RunStamp(),
    unknown_files: UnknownFiles | None = None,
) -> list[DropResult]:
    """Stage each drop's catalogue and validate it with the books suite. Reloading a drop overwrites its rows."""
    with warehouse.update() as update:
        return stage_drops(
            update, drops_df, {BOOKS: book_lines}, encoding, unknown_files
        ).validate(update, [BOOKS], stamp)


def load_sales(
    warehouse: Warehouse,
    drops_df: DataFrame,
    sale_lines: DataFrame,
    book_lines: DataFrame | None = None,
    encoding: str = FEED_ENCODING,
    stamp: RunStamp = RunStamp(),
    unknown_files: UnknownFiles | None = None,
) -> list[DropResult]:
    """Stage each drop's sales, then run both validation suites on its sales and catalogue.

    The catalogue is staged from ``book_lines`` if given; otherwise ``load_books`` must already have staged it.
    """
    lines = (
        {SALES: sale_lines}
        if book_lines is None
        else {BOOKS: book_lines, SALES: sale_lines}
    )
    with warehouse.update() as update:
        return stage_drops(update, drops_df, lines, encoding, unknown_files).validate(
            update, [SALES], stamp
        )


def load_feeds(
    warehouse: Warehouse,
    drops_df: DataFrame,
    book_lines: DataFrame,
    sale_lines: DataFrame,
    encoding: str = FEED_ENCODING,
    stamp: RunStamp = RunStamp(),
    unknown_files: UnknownFiles | None = None,
) -> list[DropResult]:
    """Combine ``load_books`` and ``load_sales`` in a single run, logging each failed suite once."""
    lines = {BOOKS: book_lines, SALES: sale_lines}
    with warehouse.update() as update:
        return stage_drops(update, drops_df, lines, encoding, unknown_files).validate(
            update, [BOOKS, SALES], stamp
        )


def refresh_staging(
    warehouse: Warehouse,
    feed: Feed,
    drops_df: DataFrame,
    lines: DataFrame,
    encoding: str = FEED_ENCODING,
) -> dict[int, FeedCheckResult]:
    """Treat each drop as a full refresh, overwriting the staging table with the last accepted drop.

    Every drop is checked and reported, but only that one is written. If none is accepted, staging is unchanged.
    """
    times = _get_delivery_times(drops_df)
    check_results = _check_constraints(
        _parse_lines(lines, feed, times, encoding), feed, times, {}
    )
    if accepted_ids := [
        drop_id for drop_id, check in check_results.items() if check.accepted
    ]:
        latest_id = max(accepted_ids)
        with warehouse.update() as update:
            update.replace(
                STAGING[feed], _parse_lines(lines, feed, [latest_id], encoding)
            )
            update.notes[STAGED_DROP_KEYS[feed]] = {latest_id: times[latest_id]}
            _mark_unpublished(update, [latest_id])
    return check_results


def build_file_load_report(
    results: Sequence[DropResult], feed: Feed, lines: DataFrame
) -> DataFrame:
    """Return one row per file of a newly loaded feed, with its size, line counts and drop status.

    The size includes one newline byte per line. The catalogue's status is independent of the sales feed.
    """
    drop_rows, file_rows = [], []
    for result in results:
        check = result.intakes[feed]
        failed_rule = (
            getattr(result.findings, f"{feed.name}_rule") if check.accepted else None
        )
        status = (
            "loaded"
            if feed is BOOKS and check.accepted and not failed_rule
            else result.status(feed)
        )
        drop_rows.append(
            {"drop_id": result.drop_id, "status": status, "failed_rule": failed_rule}
        )
        file_rows += [
            {
                "drop_id": result.drop_id,
                **asdict(file),
                "staged_rows": file.data_lines * check.accepted,
            }
            for file in check.files
        ]
    key_cols = ["drop_id", "file_name"]
    metric_cols = ["data_lines", "bad_lines", "first_bad_line", "staged_rows"]
    file_schema = schema(
        drop_id=LONG, file_name=TEXT, **dict.fromkeys(metric_cols, LONG)
    )
    return (
        lines.groupBy(*key_cols)
        .agg(F.sum(length("line_bytes") + 1).alias("byte_count"))
        .join(
            create_control_df(lines.sparkSession, file_rows, file_schema),
            key_cols,
            "left",
        )
        .join(
            create_control_df(
                lines.sparkSession,
                drop_rows,
                schema(drop_id=LONG, status=TEXT, failed_rule=TEXT),
            ),
            "drop_id",
        )
        .fillna(0, ["data_lines", "bad_lines", "staged_rows"])
        .select(
            lit(feed.name).alias("feed"),
            *key_cols,
            "byte_count",
            *metric_cols,
            "status",
            "failed_rule",
        )
    )


def quarantine_lines(
    warehouse: Warehouse, lines: Mapping[Feed, DataFrame], encoding: str = FEED_ENCODING
) -> DataFrame:
    """Quarantine and return every line that would fail a load, with its raw bytes and rejection reason.

    Existing quarantined rows for the same feeds and drops are overwritten. Other drops are unaffected.
    """
    partitions = REJECTED_LINES.partitions_of(reduce(DataFrame.union, lines.values()))
    is_checked_feed = col("feed").isin([feed.name for feed in lines])
    rejected_dfs = [
        rejected_lines(parse_lines(df, feed, encoding), feed)
        for feed, df in lines.items()
    ]
    with warehouse.update() as update:
        other_feed_df = update.read(REJECTED_LINES, partitions).filter(~is_checked_feed)
        quarantine_df = reduce(DataFrame.union, rejected_dfs, other_feed_df).hint(
            "rebalance", "drop_id"
        )
        update.replace_partitions(REJECTED_LINES, quarantine_df, partitions)
    return update.read(REJECTED_LINES, partitions).filter(is_checked_feed)
