"""DuckDB SQL equivalents of the plans in ``plans.audit``."""

from tallyshelf.plans.terms_sql import FEED_SOURCE_CTES, union_all
from tallyshelf.plans.validation_sql import VALIDATION_CTES

# Summary of the log after the append. Excludes the message, user and host, which vary between runs.
APPENDED_LOG_FIGURES = f"""
WITH {FEED_SOURCE_CTES}, {VALIDATION_CTES},
new_details AS (
    SELECT *, dense_rank() OVER (ORDER BY batch_id, suite)
        + (SELECT coalesce(max(error_log_id), 0) FROM error_logs) AS error_log_id
    FROM failures
),
headers AS (
    SELECT error_log_id, error_date, NULL AS batch_id, NULL AS rule_name FROM error_logs
    UNION SELECT error_log_id, delivered_at, batch_id, rule_name FROM new_details JOIN batches USING (batch_id)
),
details AS (
    SELECT error_log_id, bad_value FROM new_details
    UNION ALL SELECT error_log_id, error_description FROM error_log_details
)
SELECT headers.*, count(bad_value) AS detail_rows, min(bad_value) AS first_value, max(bad_value) AS last_value
FROM headers LEFT JOIN details USING (error_log_id) GROUP BY ALL"""

_RETENTION_FILTERS = {
    "before": "true",
    "after_cutoff": "error_log_id IN (SELECT error_log_id FROM error_logs WHERE error_date >= '2024-01-01')",
    "after_full": "false",
}

AUDIT_PURGE = union_all(
    f"""SELECT '{stage}' AS stage, '{table}' AS table_name, count(*) AS row_count,
        count(DISTINCT error_log_id) AS log_ids, min(error_log_id) AS min_id, max(error_log_id) AS max_id
    FROM {table} WHERE {retention_filter}"""
    for stage, retention_filter in _RETENTION_FILTERS.items()
    for table in ("error_logs", "error_log_details")
)

AUDIT_READ = """
SELECT error_log_id, h.error_description AS message, error_date, username, hostname,
    d.error_description AS bad_value, count(d.error_description) OVER (PARTITION BY error_log_id) AS detail_rows
FROM error_logs h LEFT JOIN error_log_details d USING (error_log_id)"""

AUDIT_RECURRING_VALUES = """
SELECT h.error_description AS message, d.error_description AS bad_value,
    count(DISTINCT error_log_id) AS failures, min(error_date) AS first_seen, max(error_date) AS last_seen,
    max(error_log_id) AS last_log_id
FROM error_logs h JOIN error_log_details d USING (error_log_id) GROUP BY ALL HAVING failures > 1"""
