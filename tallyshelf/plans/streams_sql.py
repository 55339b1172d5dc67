"""DuckDB reference queries for the final results of the jobs in ``plans.streams``."""

from tallyshelf.plans.terms_sql import (
    FACT_COLUMN_LIST,
    FEED_SOURCE_CTES,
    PAIRS_CTE,
    SALES_COLUMN_LIST,
    BOOK_JOIN_CONDITION,
    day,
    number,
    parsed_lines,
)
from tallyshelf.plans.validation_sql import VALIDATION_CTES
from tallyshelf.schemas import FACT_COLUMNS, SALES

STREAM_LOAD_SALES = f"""
WITH {parsed_lines(SALES)}
SELECT drop_id, file_name, count(*) - count(reason) AS staged_rows, count(reason) AS quarantined_rows,
    max(line_no) AS last_line_no
FROM sales_lines GROUP BY drop_id, file_name"""

STREAM_VALIDATE_SALES = f"""
WITH {FEED_SOURCE_CTES}, {VALIDATION_CTES} SELECT batch_id, rule_name, bad_value, bad_rows FROM violations WHERE rule_no > 4"""

STREAM_JOIN_FEEDS = f"""
WITH {FEED_SOURCE_CTES}
SELECT s.batch_id, sales_id, s.book_id, unit_price, country, vat, b.netto_value AS book_price,
    unit_price = b.netto_value AS price_matches
FROM sales s JOIN books b ON {BOOK_JOIN_CONDITION}"""

STREAM_UPSERT_SALES = f"""
WITH {FEED_SOURCE_CTES}, {PAIRS_CTE},
winners AS (
    SELECT {FACT_COLUMN_LIST}, batch_id, count(*) OVER (PARTITION BY sales_id, batch_id) AS copies FROM pairs WHERE fit
    QUALIFY row_number() OVER (
        PARTITION BY sales_id ORDER BY batch_id DESC, {", ".join(f"{name} DESC" for name in FACT_COLUMNS)}
    ) = 1
)
SELECT * FROM winners
UNION ALL SELECT {FACT_COLUMN_LIST}, NULL, NULL FROM sales_fact WHERE sales_id NOT IN (SELECT sales_id FROM winners)"""

STREAM_WEEKLY_TOTALS = f"""
WITH {FEED_SOURCE_CTES},
counted AS (
    SELECT {day("sale_date")} AS sold_on, {number("brutto_value")} AS amount FROM sales
    WHERE sales_id <> '' AND sold_on IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sales_id ORDER BY batch_id DESC, sold_on DESC, amount DESC) = 1
)
SELECT sold_on - (isodow(sold_on) - 1)::INTEGER AS week_start, count(*) AS sale_count,
    sum(round(amount, 2))::DECIMAL(28,2) AS gross
FROM counted GROUP BY ALL"""

STREAM_RESENT_SALES = f"""
WITH {FEED_SOURCE_CTES}
SELECT sales_id, count(*) AS row_count, count(DISTINCT batch_id) AS batches, min(batch_id) AS first_batch,
    max(batch_id) AS last_batch, count(DISTINCT ({SALES_COLUMN_LIST})) AS versions
FROM sales WHERE sales_id <> '' GROUP BY sales_id HAVING count(*) > 1"""

STREAM_LATE_SALES = f"""
WITH delays AS (
    SELECT batch_id, (delivered_at::DATE - {day("sale_date")})::INTEGER AS delay
    FROM sales_feed JOIN feed_batches USING (batch_id)
)
SELECT batch_id,
    CASE WHEN delay IS NULL THEN 'unreadable' WHEN delay <= 0 THEN 'future' WHEN delay <= 7 THEN 'on_time'
        WHEN delay <= 365 THEN 'late' ELSE 'over_a_year' END AS lateness,
    count(*) AS row_count, min(delay) AS min_delay, max(delay) AS max_delay
FROM delays GROUP BY ALL"""
