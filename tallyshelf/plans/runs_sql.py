"""DuckDB reference queries for the jobs in ``plans.runs``."""

from tallyshelf.plans.fact_sql import rows_equal, upsert_ctes
from tallyshelf.plans.terms_sql import FEED_SOURCE_CTES, FILE_SOURCE_CTES
from tallyshelf.plans.validation_sql import VALIDATION_CTES
from tallyshelf.schemas import FACT_COLUMNS

# Defines the `findings` CTE: one validation summary row per listed batch.
FINDINGS_CTES = f"""{VALIDATION_CTES},
findings AS (
    SELECT batch_id, min(rule_name) FILTER (suite = 'books') AS books_rule,
        min(rule_name) FILTER (suite = 'sales') AS sales_rule, count(*) FILTER (suite = 'books') AS books_values,
        count(bad_value) AS all_values, count(DISTINCT suite) AS failed_suites
    FROM batches LEFT JOIN failures USING (batch_id) GROUP BY batch_id
)"""

_IS_LISTED_BATCH = "batch_id IN (SELECT batch_id FROM batches)"
_IS_COMMITTED_BATCH = (
    "(batch_id IN (FROM committed) OR batch_id NOT IN (SELECT batch_id FROM sales))"
)

LOAD_BOOKS_JOB = f"""
WITH {FILE_SOURCE_CTES}, {FINDINGS_CTES}
SELECT batch_id AS drop_id, CASE WHEN books_rule IS NULL THEN 'loaded' ELSE 'invalid' END AS status,
    (SELECT count(*) FROM books b WHERE b.batch_id = f.batch_id) AS staged_rows, books_rule AS failed_rule,
    books_values AS bad_values
FROM findings f WHERE batch_id NOT IN (FROM rejected_books)
UNION ALL SELECT batch_id, 'rejected', 0, NULL, 0 FROM batches WHERE batch_id IN (FROM rejected_books)"""

LOAD_SALES_JOB = f"""
WITH {FILE_SOURCE_CTES}, {FINDINGS_CTES}
SELECT batch_id AS drop_id, CASE WHEN failed_suites = 0 THEN 'loaded' ELSE 'invalid' END AS status,
    (SELECT count(*) FROM sales s WHERE s.batch_id = f.batch_id) AS staged_rows, books_rule, sales_rule,
    all_values AS bad_values
FROM findings f WHERE batch_id NOT IN (FROM rejected_sales)
UNION ALL SELECT batch_id, 'rejected', 0, NULL, NULL, 0 FROM batches WHERE batch_id IN (FROM rejected_sales)"""

PUBLISH_JOB = f"""
WITH {FEED_SOURCE_CTES}, {FINDINGS_CTES}, {upsert_ctes(_IS_LISTED_BATCH)},
sizes AS (
    SELECT d.batch_id, count(*) AS n, sum(brutto_value) AS gross
    FROM batches d JOIN lives l
        ON coalesce(l.batch_id <= d.batch_id, true) AND coalesce(l.ended > d.batch_id, true)
    GROUP BY ALL
)
SELECT batch_id, books_rule, sales_rule, all_values AS log_details, {_IS_COMMITTED_BATCH} AS committed,
    coalesce(n, 0) AS fact_rows, coalesce(gross, 0)::DECIMAL(28,2) AS fact_gross
FROM findings LEFT JOIN sizes USING (batch_id)"""

_IS_VALID_BATCH = "batch_id IN (SELECT batch_id FROM findings WHERE failed_suites = 0)"
PUBLISH_GATED_JOB = f"WITH {FEED_SOURCE_CTES}, {FINDINGS_CTES}, {upsert_ctes(_IS_VALID_BATCH)} SELECT * FROM final_fact"

FEEDS_TO_REPORTS_JOB = f"""
WITH {FILE_SOURCE_CTES}, {upsert_ctes("batch_id NOT IN (FROM rejected_books)")}
SELECT * EXCLUDE (batch_id), batch_id AS drop_id FROM final_fact"""

RESUME_PUBLISH_JOB = f"""
WITH {FEED_SOURCE_CTES}, {FINDINGS_CTES}, {upsert_ctes(_IS_LISTED_BATCH)},
live AS (SELECT batch_id, count(*) AS n, sum(brutto_value) AS gross FROM final_fact GROUP BY ALL)
SELECT batch_id, failed_suites AS log_headers, all_values AS log_details, {_IS_COMMITTED_BATCH} AS committed,
    coalesce(n, 0) AS live_sales, coalesce(gross, 0)::DECIMAL(28,2) AS live_gross
FROM findings LEFT JOIN live USING (batch_id)"""

REBUILD_FACT_JOB = f"WITH {FEED_SOURCE_CTES}, {upsert_ctes(_IS_LISTED_BATCH)} SELECT * FROM final_fact WHERE batch_id IS NOT NULL"


def _drop_row_count(table: str) -> str:
    return f"(SELECT count(*) FROM {table} f WHERE f.batch_id = d.batch_id)"


def _remaining_row_count(feed: str) -> str:
    last_accepted_batch = f"(SELECT max(batch_id) FROM batches WHERE batch_id NOT IN (FROM rejected_{feed}))"
    return f"CASE WHEN batch_id = {last_accepted_batch} THEN {_drop_row_count(feed)} ELSE 0 END"


CLEAR_STAGING_JOB = f"""
WITH {FILE_SOURCE_CTES}, {upsert_ctes("batch_id NOT IN (FROM rejected_books)")},
runs AS (
    SELECT batch_id,
        CASE WHEN row_number() OVER (ORDER BY batch_id) <= count(*) OVER () // 2 THEN 1 ELSE 2 END AS run_no
    FROM batches
)
SELECT batch_id AS drop_id, run_no,
    CASE WHEN batch_id IN (FROM rejected_books UNION FROM rejected_sales) THEN 'rejected'
        WHEN {_IS_COMMITTED_BATCH} THEN 'committed' ELSE 'rolled_back' END AS outcome,
    {_drop_row_count("books")} AS books_staged, {_drop_row_count("sales")} AS sales_staged,
    {_remaining_row_count("books")} AS books_left, {_remaining_row_count("sales")} AS sales_left,
    {_drop_row_count("final_fact")} AS live_sales
FROM runs d"""

WITHDRAW_BATCHES_JOB = f"""
WITH {FEED_SOURCE_CTES}, {FINDINGS_CTES}, {upsert_ctes(_IS_LISTED_BATCH)}, repaired AS (WITH {upsert_ctes(_IS_VALID_BATCH)} FROM final_fact),
named AS (
    SELECT sales_id, max(batch_id) AS withdrawn_batch FROM sales
    WHERE batch_id IN (FROM committed) AND NOT {_IS_VALID_BATCH} GROUP BY ALL
)
SELECT CASE WHEN n.sales_id IS NULL THEN 'removed' WHEN o.sales_id IS NULL THEN 'restored'
        ELSE 'reverted' END AS action,
    withdrawn_batch, w.sales_id, {", ".join(f"n.{name}" for name in FACT_COLUMNS[1:])}, n.batch_id,
    o.brutto_value AS old_gross
FROM named w LEFT JOIN final_fact o ON o.sales_id = w.sales_id LEFT JOIN repaired n ON n.sales_id = w.sales_id
WHERE coalesce(o.sales_id, n.sales_id) IS NOT NULL AND ({rows_equal("o", "n")}) IS NOT TRUE"""
