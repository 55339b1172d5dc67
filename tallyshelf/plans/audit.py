"""Plans that append to, purge and query the audit log."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tallyshelf.jobs.audit_log import log_failures, purge_log
from tallyshelf.operators.audit import log_entries, log_summary, recurring_values
from tallyshelf.operators.validation import find_first_failures
from tallyshelf.sources.dataset import Dataset
from tallyshelf.sources.warehouse import LOG_DETAILS, LOG_HEADERS


def audit_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the batches' validation failures to the audit log and return a summary row per log header."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(LOG_HEADERS, LOG_DETAILS, root=output_dir)
    deliveries = dataset.deliveries()
    with warehouse.update() as update:
        log_failures(update, find_first_failures(deliveries), deliveries.batches)
    snapshot = warehouse.snapshot()
    return log_summary(snapshot.read(LOG_HEADERS), snapshot.read(LOG_DETAILS))


def audit_purge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Purge log entries before ``cutoff``, then all entries, and return metrics for both tables at each stage."""
    warehouse = Dataset(spark, data_dir).warehouse(
        LOG_HEADERS, LOG_DETAILS, root=output_dir
    )
    snapshots = {"before": warehouse.snapshot()}
    for stage, stage_cutoff in (("after_cutoff", cutoff), ("after_full", None)):
        with warehouse.update() as update:
            purge_log(update, stage_cutoff)
        snapshots[stage] = warehouse.snapshot()
    metrics = [
        count("*").alias("row_count"),
        count_distinct("error_log_id").alias("log_ids"),
        F.min("error_log_id").alias("min_id"),
        F.max("error_log_id").alias("max_id"),
    ]
    metric_dfs = [
        snapshot.read(table).select(
            lit(stage).alias("stage"), lit(table.name).alias("table_name"), *metrics
        )
        for stage, snapshot in snapshots.items()
        for table in (LOG_HEADERS, LOG_DETAILS)
    ]
    return reduce(DataFrame.union, metric_dfs)


def audit_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log headers joined to their invalid values."""
    dataset = Dataset(spark, data_dir)
    return log_entries(dataset.read("error_logs"), dataset.read("error_log_details"))


def audit_recurring_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that fail the same check in multiple loads."""
    dataset = Dataset(spark, data_dir)
    return recurring_values(
        dataset.read("error_logs"), dataset.read("error_log_details")
    )
