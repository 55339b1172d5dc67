"""DuckDB SQL equivalents of the plans in ``plans.catalogue``."""

from tallyshelf.plans.terms_sql import (
    FEED_SOURCE_CTES,
    BOOK_JOIN_CONDITION,
    day,
    is_number,
    number,
)
from tallyshelf.schemas import BOOKS

# Defines the `sole` CTE: trimmed rows whose book ID is non-blank and unique within its batch.
UNIQUE_LISTINGS = "sole AS (FROM books WHERE book_id <> '' QUALIFY count(*) OVER (PARTITION BY batch_id, book_id) = 1)"

_DETAIL_COLUMNS = BOOKS.columns[1:]
_VALUE_SETS = ", ".join(
    f"list(DISTINCT {name} ORDER BY {name}) AS {name}" for name in _DETAIL_COLUMNS
)
_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN n.{name} <> o.{name} THEN '{name}' END" for name in _DETAIL_COLUMNS
)

CATALOGUE_CHANGES = f"""
WITH {FEED_SOURCE_CTES},
steps AS (
    SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS previous_batch
    FROM (SELECT DISTINCT batch_id FROM books) QUALIFY previous_batch IS NOT NULL
),
sets AS (SELECT batch_id AS listed_in, book_id, {_VALUE_SETS} FROM books WHERE book_id <> '' GROUP BY ALL)
SELECT batch_id, previous_batch, book_id,
    CASE WHEN o.title IS NULL THEN 'added' WHEN n.title IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    nullif(concat_ws(',', {_CHANGED_COLUMNS}), '') AS changed_columns
FROM (FROM steps JOIN sets ON listed_in = batch_id) n
    FULL JOIN (FROM steps JOIN sets ON listed_in = previous_batch) o USING (batch_id, previous_batch, book_id)
WHERE change_type <> 'changed' OR changed_columns IS NOT NULL"""

CATALOGUE_PRICE_HISTORY = f"""
WITH {FEED_SOURCE_CTES}, {UNIQUE_LISTINGS},
priced AS (
    SELECT book_id, batch_id, {number("netto_value", "DECIMAL(18,6)")} AS net_price,
        {number("vat", "DECIMAL(18,6)")} AS rate
    FROM sole WHERE {is_number("netto_value")} AND {is_number("vat")}
),
marked AS (
    SELECT *, coalesce(net_price <> lag(net_price) OVER w OR rate <> lag(rate) OVER w, true) AS starts
    FROM priced WINDOW w AS (PARTITION BY book_id ORDER BY batch_id)
),
numbered AS (
    SELECT *, (count(*) FILTER (starts) OVER (PARTITION BY book_id ORDER BY batch_id))::INTEGER AS version_no
    FROM marked
)
SELECT book_id, version_no, net_price, rate AS vat, min(batch_id) AS from_batch,
    lead(min(batch_id)) OVER (PARTITION BY book_id ORDER BY version_no) AS to_batch, count(*) AS listings
FROM numbered GROUP BY book_id, version_no, net_price, rate"""

PRICE_AT_SALE_DATE = f"""
WITH {FEED_SOURCE_CTES}, {UNIQUE_LISTINGS},
priced AS (
    SELECT book_id, delivered_at, batch_id AS list_batch, {number("netto_value", "DECIMAL(18,6)")} AS list_price
    FROM sole JOIN batches USING (batch_id) WHERE list_price IS NOT NULL
),
readable AS (
    SELECT batch_id, sales_id, book_id, {day("sale_date")} AS sold_on,
        {number("unit_price", "DECIMAL(18,6)")} AS price, row_number() OVER () AS sale_no
    FROM sales WHERE sold_on IS NOT NULL AND price IS NOT NULL
)
SELECT batch_id, sales_id, s.book_id, sold_on AS sale_date, price AS unit_price, list_batch, list_price,
    price = list_price AS price_agrees
FROM readable s LEFT JOIN priced p ON p.book_id = s.book_id AND delivered_at::DATE > sold_on
QUALIFY row_number() OVER (PARTITION BY sale_no ORDER BY delivered_at, list_batch) = 1"""

ORPHAN_SALES_RECOVERY = f"""
WITH {FEED_SOURCE_CTES}, {UNIQUE_LISTINGS},
orphans AS (
    SELECT *, row_number() OVER () AS sale_no FROM sales s WHERE NOT EXISTS (FROM books b WHERE {BOOK_JOIN_CONDITION})
)
SELECT s.batch_id, sales_id, book_id,
    CASE WHEN b.batch_id > s.batch_id THEN 'listed_later' WHEN b.batch_id < s.batch_id THEN 'withdrawn'
        ELSE 'unknown' END AS status,
    b.batch_id AS source_batch, country, vat
FROM orphans s LEFT JOIN sole b USING (book_id)
QUALIFY row_number() OVER (
    PARTITION BY sale_no ORDER BY b.batch_id < s.batch_id, abs(b.batch_id - s.batch_id)
) = 1"""

UNSOLD_BOOKS = f"""
WITH {FEED_SOURCE_CTES}
SELECT book_id, min(title) FILTER (batch_id = (SELECT max(batch_id) FROM books)) AS title,
    min(batch_id) AS first_batch, count(DISTINCT batch_id) AS batches
FROM books
WHERE book_id <> '' AND book_id NOT IN (SELECT book_id FROM sales UNION SELECT book_id FROM sales_fact)
GROUP BY book_id HAVING max(batch_id) = (SELECT max(batch_id) FROM books)"""
