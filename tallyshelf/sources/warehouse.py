"""Definitions of the tables that the jobs maintain, and the warehouse that stores them alongside the reports."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import BooleanType, IntegerType

from tallyshelf.schemas import (
    BOOKS,
    FACT_SCHEMA,
    LINES_SCHEMA,
    LOG_DETAILS_SCHEMA,
    LOG_HEADERS_SCHEMA,
    LONG,
    SALES,
    TEXT,
    MONEY_TOTAL,
    schema,
)
from tallyshelf.sources.editions import get_current_edition, list_editions
from tallyshelf.sources.store import TableStore, Table

STAGING = {
    feed: Table(
        f"{feed.name}_staging",
        schema(schema(drop_id=LONG), feed.schema),
        partition_by="drop_id",
    )
    for feed in (BOOKS, SALES)
}

# In these tables batch_id identifies the delivery that wrote the row. It is null for rows adopted from external files.
FACT = Table(
    "sales_fact", schema(FACT_SCHEMA, batch_id=LONG), partition_by="sale_month"
)
# The initial rows of the fact table, retained so that they can be restored when a batch is withdrawn.
ORIGINAL_FACT = Table("original_sales_fact", FACT_SCHEMA)
LOG_HEADERS = Table(
    "error_logs", schema(LOG_HEADERS_SCHEMA, batch_id=LONG, rule_name=TEXT)
)
LOG_DETAILS = Table("error_log_details", LOG_DETAILS_SCHEMA)

REJECTED_LINES = Table(
    "rejected_lines",
    schema(
        schema(feed=TEXT),
        LINES_SCHEMA,
        field_count=IntegerType(),
        reason=TEXT,
        column_name=TEXT,
    ),
    partition_by="drop_id",
)
QUARANTINED_SALES = Table(
    "quarantined_sales",
    schema(SALES.schema, batch_id=LONG, reason=TEXT),
    partition_by="batch_id",
)
PUBLISHED_BATCHES = Table(
    "published_batches",
    schema(
        batch_id=LONG,
        books_rule=TEXT,
        sales_rule=TEXT,
        log_details=LONG,
        committed=BooleanType(),
        cause=TEXT,
        fact_rows=LONG,
        fact_gross=MONEY_TOTAL,
    ),
)
# The outcome of each drop processed end to end in a single run. Retained after the drop's staged rows are removed.
PROCESSED_DROPS = Table(
    "processed_drops",
    schema(
        drop_id=LONG,
        run_no=IntegerType(),
        outcome=TEXT,
        books_staged=LONG,
        sales_staged=LONG,
    ),
)

# Metadata key for the per-batch findings of the publishing run in progress. The value is null once the run finishes.
OPEN_RUN_KEY = "open_publishing_run"
# Metadata key, per feed, for the delivery time of each drop whose latest delivery of that feed is staged.
STAGED_DROP_KEYS = {feed: f"staged_{feed.name}" for feed in STAGING}

TABLES = (
    *STAGING.values(),
    FACT,
    ORIGINAL_FACT,
    LOG_HEADERS,
    LOG_DETAILS,
    REJECTED_LINES,
    QUARANTINED_SALES,
    PUBLISHED_BATCHES,
    PROCESSED_DROPS,
)


class Warehouse(TableStore):
    """A table store containing the staging tables, the fact table and the audit log.

    Opening a warehouse creates any missing tables and leaves existing ones unchanged. ``adopt`` maps tables to
    external Parquet paths that provide their initial rows, and applies only to newly created tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        adopt: Mapping[Table, str] | None = None,
    ):
        super().__init__(spark, root)
        external_paths = dict(adopt or {})
        with self.update() as txn:
            if not txn.has(FACT):
                txn.create(ORIGINAL_FACT, external_paths.get(FACT))
            for table in TABLES:
                txn.create(table, external_paths.get(table))

    def drop_table(self, name: str) -> None:
        """Drop a table if it exists. It is recreated the next time the warehouse is opened.

        Related metadata is also removed: after the fact table is dropped, no delivery is considered published.
        """
        with self.update() as txn:
            txn.drop(name)
            for feed, staging_table in STAGING.items():
                if name == staging_table.name:
                    txn.notes.pop(STAGED_DROP_KEYS[feed], None)
            if name == FACT.name:
                txn.drop(ORIGINAL_FACT.name)
                txn.clear(PUBLISHED_BATCHES)
                txn.clear(PROCESSED_DROPS)
                txn.notes.pop(OPEN_RUN_KEY, None)

    def register_views(self) -> None:
        """Register the current snapshot of each table as a temporary view with the same name."""
        snapshot = self.snapshot()
        for table in TABLES:
            snapshot.read(table).createOrReplaceTempView(table.name)

    @property
    def reports_folder(self) -> str:
        return f"{self.root}/reports"

    def current_reports(self) -> str | None:
        """Return the folder of the latest complete reports, or ``None`` if there are none."""
        return get_current_edition(self.spark, self.reports_folder)

    def obsolete_folders(self) -> list[str]:
        """Return the unreferenced table folders and all report editions except the current one."""
        stale_editions = set(
            list_editions(self.spark, self.reports_folder).values()
        ) - {self.current_reports()}
        return super().obsolete_folders() + sorted(stale_editions)
