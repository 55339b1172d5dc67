"""DuckDB SQL equivalents of the plans in ``plans.fact``."""

from tallyshelf.plans.terms_sql import (
    FACT_COLUMN_LIST,
    FEED_SOURCE_CTES,
    PAIR_FIELDS,
    PAIRS_CTE,
    BOOK_JOIN_CONDITION,
    RAW_SALE_BOOK_JOIN,
    fact_cast_error,
    gross_mismatch,
    is_id,
    to_money,
    net_mismatch,
    trim,
    union_all,
)
from tallyshelf.schemas import FACT_COLUMNS


def upsert_ctes(batch_filter: str = "true") -> str:
    """Return CTEs that upsert the batches matching ``batch_filter``.

    Defines ``committed`` (the committed batch IDs), ``lives`` (every row version of the fact table, with the batch
    that wrote it and, in ``ended``, the batch that replaced or deleted it) and ``final_fact`` (the current rows).
    """
    return f"""{PAIRS_CTE},
committed AS (
    SELECT DISTINCT batch_id FROM sales WHERE {batch_filter}
    EXCEPT SELECT batch_id FROM pairs GROUP BY batch_id, sales_id HAVING count(*) > 1 OR NOT bool_and(fit)
),
written AS (
    SELECT {FACT_COLUMN_LIST}, NULL::BIGINT AS batch_id FROM sales_fact
    UNION ALL SELECT {FACT_COLUMN_LIST}, batch_id FROM pairs WHERE batch_id IN (FROM committed)
),
lives AS (
    SELECT w.*, min(s.batch_id) FILTER (w.batch_id IS NULL OR s.batch_id > w.batch_id) AS ended
    FROM written w LEFT JOIN (FROM sales WHERE batch_id IN (FROM committed)) s ON s.sales_id = w.sales_id
    GROUP BY ALL
),
final_fact AS (SELECT {FACT_COLUMN_LIST}, batch_id FROM lives WHERE ended IS NULL)"""


def rows_equal(left_alias: str, right_alias: str) -> str:
    return " AND ".join(
        f"{left_alias}.{name} = {right_alias}.{name}" for name in FACT_COLUMNS
    )


# Defines the `removed` (rows only in the stored fact table) and `added` (rows only in `final_fact`) CTEs.
FACT_DIFF_CTES = f"""
removed AS (SELECT {FACT_COLUMN_LIST} FROM sales_fact EXCEPT SELECT {FACT_COLUMN_LIST} FROM final_fact),
added AS (SELECT {FACT_COLUMN_LIST} FROM final_fact EXCEPT SELECT {FACT_COLUMN_LIST} FROM sales_fact)"""

BUILD_SALES_FACT = f"WITH {FEED_SOURCE_CTES}, {PAIRS_CTE} SELECT batch_id, {FACT_COLUMN_LIST} FROM pairs WHERE fit"

FACT_CAST_FAILURES = f"WITH {FEED_SOURCE_CTES}\n" + union_all(
    f"""SELECT s.batch_id, {trim("s.sales_id")} AS sales_id, '{name}' AS column_name,
        {fact_cast_error(alias, feed, name)} AS problem, {trim(f"{alias}.{name}")} AS bad_value
    FROM {RAW_SALE_BOOK_JOIN} WHERE problem IS NOT NULL"""
    for alias, feed, name in PAIR_FIELDS
)

FACT_KEY_CONFLICTS = f"""
WITH {FEED_SOURCE_CTES}, paired AS (SELECT *, (SELECT count(*) FROM books b WHERE {BOOK_JOIN_CONDITION}) AS n FROM sales s)
SELECT batch_id, sales_id, sum(n)::BIGINT AS pairs, count(*) AS sale_rows,
    CASE WHEN sale_rows = 1 THEN 'repeated_book' WHEN sale_rows = pairs THEN 'repeated_sale'
        ELSE 'both' END AS cause
FROM paired WHERE n > 0 GROUP BY batch_id, sales_id HAVING pairs > 1"""

UPSERT_SALES = f"WITH {FEED_SOURCE_CTES}, {upsert_ctes()} SELECT * FROM final_fact"

UPSERT_NEXT_WEEK = f"""
WITH {FEED_SOURCE_CTES}, {upsert_ctes()}, newest AS (SELECT max(batch_id) FROM sales),
last_week AS (FROM lives WHERE coalesce(batch_id < (FROM newest), true) AND coalesce(ended = (FROM newest), true))
SELECT f.*, o.sale_month AS old_month, o.brutto_value AS old_gross
FROM final_fact f LEFT JOIN last_week o USING (sales_id)"""

RECONCILE_FEEDS_TO_FACT = f"""
WITH {FEED_SOURCE_CTES}, {upsert_ctes()},
sent AS (
    SELECT sales_id, batch_id, count(*) AS sent_rows, sum({to_money("brutto_value")})::DECIMAL(28,2) AS sent_gross
    FROM sales GROUP BY sales_id, batch_id QUALIFY batch_id = max(batch_id) OVER (PARTITION BY sales_id)
),
paired AS (
    SELECT p.sales_id, p.batch_id, count(*) AS n, bool_and(fit) AS all_fit,
        bool_or(fit AND {rows_equal("p", "f")}) AS loaded
    FROM pairs p LEFT JOIN final_fact f ON f.sales_id = p.sales_id GROUP BY ALL
)
SELECT s.sales_id, s.batch_id AS last_batch, CASE WHEN f.sales_id IS NULL THEN 'missing' ELSE 'outdated' END AS state,
    CASE WHEN n IS NULL THEN 'no_book' WHEN NOT all_fit THEN 'unfit' WHEN n > 1 THEN 'key_conflict'
        ELSE 'rolled_back' END AS cause,
    sent_rows, sent_gross, f.brutto_value AS fact_gross, f.batch_id AS fact_batch
FROM sent s LEFT JOIN paired USING (sales_id, batch_id) LEFT JOIN final_fact f ON f.sales_id = s.sales_id
WHERE loaded IS NOT TRUE"""

UPSERT_ALL_OR_NOTHING = f"""
WITH {FEED_SOURCE_CTES}, {upsert_ctes()},
orphans AS (FROM sales s WHERE NOT EXISTS (FROM books b WHERE {BOOK_JOIN_CONDITION})),
conflicts AS (SELECT batch_id FROM pairs GROUP BY batch_id, sales_id HAVING count(*) > 1)
SELECT batch_id, staged_rows,
    (SELECT count(*) FROM orphans o WHERE o.batch_id = d.batch_id) AS orphan_rows,
    (SELECT count(*) FROM pairs p WHERE p.batch_id = d.batch_id AND NOT fit) AS unfit_pairs,
    (SELECT count(*) FROM conflicts c WHERE c.batch_id = d.batch_id) AS conflicting_ids,
    batch_id IN (FROM committed) AS committed,
    (SELECT count(*) FROM lives l WHERE l.ended = d.batch_id) AS deleted_rows,
    (SELECT count(*) FROM lives l WHERE l.batch_id = d.batch_id) AS inserted_rows
FROM (SELECT batch_id, count(*) AS staged_rows FROM sales GROUP BY ALL) d"""

UPSERT_CHANGE_LOG = f"""
WITH {FEED_SOURCE_CTES}, {upsert_ctes()}
SELECT coalesce(n.batch_id, o.ended) AS batch_id,
    CASE WHEN o.sales_id IS NULL THEN 'insert' WHEN n.sales_id IS NULL THEN 'delete'
        WHEN {rows_equal("o", "n")} THEN 'unchanged' ELSE 'update' END AS change_type,
    coalesce(n.sales_id, o.sales_id) AS sales_id, {", ".join(f"n.{name}" for name in FACT_COLUMNS[1:])},
    o.sale_month AS old_month, o.brutto_value AS old_gross
FROM (FROM lives WHERE batch_id IS NOT NULL) n FULL JOIN (FROM lives WHERE ended IS NOT NULL) o
    ON o.sales_id = n.sales_id AND o.ended = n.batch_id"""

UPSERT_WITH_QUARANTINE = f"""
WITH {FEED_SOURCE_CTES}, {PAIRS_CTE},
judged AS (
    SELECT batch_id, sales_id, book_id, CASE
        WHEN count(*) OVER (PARTITION BY batch_id, sales_id) > 1 THEN 'sales_unique_id'
        WHEN NOT {is_id("sales_id")} THEN 'sales_non_negative_id'
        WHEN sale_date >= strftime(delivered_at, '%Y-%m-%d') THEN 'sales_date_in_past'
        WHEN NOT EXISTS (FROM books b WHERE {BOOK_JOIN_CONDITION}) THEN 'sales_book_exists'
        WHEN EXISTS (FROM books b WHERE {BOOK_JOIN_CONDITION} AND b.netto_value <> s.unit_price) THEN 'sales_price_matches'
        WHEN {net_mismatch("s")} THEN 'sales_net_reconciles'
        WHEN EXISTS (FROM books b WHERE {BOOK_JOIN_CONDITION} AND {gross_mismatch("s", "b")}) THEN 'sales_gross_reconciles'
        WHEN (SELECT count(*) FROM books b WHERE {BOOK_JOIN_CONDITION}) > 1 THEN 'repeated_book'
        WHEN EXISTS (FROM pairs p WHERE p.batch_id = s.batch_id AND p.sales_id = s.sales_id AND NOT fit)
            THEN 'unfit'
    END AS reason
    FROM sales s JOIN batches USING (batch_id)
)
SELECT *, CASE
    WHEN reason IS NOT NULL THEN 'quarantined'
    WHEN sales_id IN (SELECT sales_id FROM sales_fact) THEN 'replaced'
    WHEN batch_id > min(batch_id) OVER (PARTITION BY sales_id, reason) THEN 'replaced'
    ELSE 'inserted' END AS outcome
FROM judged"""

UPSERT_MONTH_PARTITIONS = f"""
WITH {FEED_SOURCE_CTES}, {upsert_ctes()}, {FACT_DIFF_CTES},
at_start AS (SELECT sale_month, count(*) AS n_before FROM sales_fact GROUP BY ALL),
at_end AS (
    SELECT sale_month, count(*) AS n_after, sum(netto_value) AS net, sum(brutto_value) AS gross
    FROM final_fact GROUP BY ALL
)
SELECT sale_month, coalesce(n_before, 0) AS rows_before, coalesce(n_after, 0) AS rows_after,
    coalesce(net, 0)::DECIMAL(28,2) AS net_after, coalesce(gross, 0)::DECIMAL(28,2) AS gross_after,
    sale_month IN (SELECT sale_month FROM removed UNION SELECT sale_month FROM added) AS changed
FROM at_start FULL JOIN at_end USING (sale_month)"""

FACT_VERSION_HISTORY = f"""
WITH {FEED_SOURCE_CTES}, {upsert_ctes()},
marked AS (
    SELECT *, NOT EXISTS (FROM lives o WHERE o.ended = n.batch_id AND {rows_equal("o", "n")}) AS starts
    FROM lives n
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY sales_id ORDER BY batch_id NULLS FIRST) AS version
    FROM marked
)
SELECT {FACT_COLUMN_LIST}, version::INTEGER AS version_no, first(batch_id ORDER BY batch_id NULLS FIRST) AS from_batch,
    last(ended ORDER BY batch_id NULLS FIRST) AS to_batch
FROM numbered GROUP BY ALL"""

_MIDDLE_BATCH = "(SELECT list(DISTINCT batch_id ORDER BY batch_id)[count(DISTINCT batch_id) // 2 + 1] FROM sales)"
FACT_AS_OF_BATCH = f"WITH {FEED_SOURCE_CTES}, {upsert_ctes(f'batch_id <= {_MIDDLE_BATCH}')} SELECT {FACT_COLUMN_LIST} FROM final_fact"

MONTH_RESTATEMENTS = f"""
WITH {FEED_SOURCE_CTES}, {upsert_ctes()},
movements AS (
    SELECT batch_id, country, sale_month, 1 AS n, netto_value, brutto_value FROM lives
    UNION ALL SELECT ended, country, sale_month, -1, -netto_value, -brutto_value FROM lives
)
SELECT batch_id, country, sale_month, sum(n)::BIGINT AS rows_delta, sum(netto_value)::DECIMAL(28,2) AS net_delta,
    sum(brutto_value)::DECIMAL(28,2) AS gross_delta
FROM movements JOIN batches USING (batch_id) WHERE sale_month < strftime(delivered_at, '%Y%m')
GROUP BY ALL HAVING rows_delta <> 0 OR net_delta <> 0 OR gross_delta <> 0"""
