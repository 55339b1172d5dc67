"""DuckDB SQL reference queries for ``plans.analytics``."""

from tallyshelf.plans.catalogue_sql import UNIQUE_LISTINGS
from tallyshelf.plans.terms_sql import FEED_SOURCE_CTES, is_integer

_NET_SUM = "sum(netto_value)::DECIMAL(28,2)"
_GROSS_SUM = "sum(brutto_value)::DECIMAL(28,2)"
_CLIENT_COUNT = "count(DISTINCT (client_name, client_nip))"

VAT_SUMMARY = f"""
SELECT country, sale_month, vat, count(*) AS sale_count, {_NET_SUM} AS net, {_GROSS_SUM} AS gross,
    (gross - net)::DECIMAL(28,2) AS tax, round(net * vat, 2)::DECIMAL(28,2) AS tax_on_total,
    (tax - tax_on_total)::DECIMAL(28,2) AS tax_gap
FROM sales_fact GROUP BY country, sale_month, vat"""

SALES_ROLLUP = f"""
WITH dated AS (
    SELECT *, year(sale_date)::INTEGER AS sale_year, month(sale_date)::INTEGER AS month_no,
        CASE WHEN {is_integer("quantity_sold")} THEN TRY_CAST(quantity_sold AS BIGINT) END AS quantity
    FROM sales_fact
)
SELECT CASE grouping(country, sale_year, month_no) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'country'
        ELSE 'all' END AS level,
    country, sale_year, month_no, count(*) AS sale_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    count(*) - count(quantity) AS unreadable_quantities, {_NET_SUM} AS net, {_GROSS_SUM} AS gross,
    {_CLIENT_COUNT} AS client_count, count(DISTINCT book_id) AS book_count
FROM dated GROUP BY ROLLUP (country, sale_year, month_no) HAVING count(*) > 0"""

TOP_BOOKS_BY_COUNTRY = f"""
WITH totals AS (
    SELECT country, sale_month, book_id, {_NET_SUM} AS net, count(*) AS sale_count, {_CLIENT_COUNT} AS client_count
    FROM sales_fact GROUP BY ALL
)
SELECT country, sale_month,
    (row_number() OVER (PARTITION BY country, sale_month ORDER BY net DESC, book_id))::INTEGER AS place,
    book_id, net, sale_count, client_count
FROM totals QUALIFY place <= 10"""

CLIENT_STATEMENTS = f"""
WITH months AS (
    SELECT client_name, client_nip, sale_month, count(*) AS sale_count, count(DISTINCT book_id) AS book_count,
        {_GROSS_SUM} AS gross
    FROM sales_fact GROUP BY ALL
)
SELECT *, (sum(gross) OVER w)::DECIMAL(28,2) AS running_gross, lag(sale_month) OVER w AS previous_month,
    (gross - lag(gross) OVER w)::DECIMAL(28,2) AS gross_change
FROM months WINDOW w AS (PARTITION BY client_name, client_nip ORDER BY sale_month)"""

GENRE_AUTHOR_REVENUE = f"""
WITH {FEED_SOURCE_CTES}, {UNIQUE_LISTINGS},
latest AS (SELECT book_id, genre, author FROM sole QUALIFY batch_id = max(batch_id) OVER (PARTITION BY book_id)),
totals AS (
    SELECT coalesce(genre, '') AS genre, coalesce(author, '') AS author, count(*) AS sale_count,
        count(DISTINCT book_id) AS book_count, {_NET_SUM} AS net
    FROM sales_fact LEFT JOIN latest USING (book_id) GROUP BY 1, 2
)
SELECT *, net::DOUBLE / nullif(sum(net) OVER (PARTITION BY genre), 0)::DOUBLE AS genre_share FROM totals"""

BOOKS_BOUGHT_TOGETHER = """
WITH items AS (SELECT DISTINCT client_name, client_nip, sale_date, book_id FROM sales_fact),
counted AS (SELECT *, count(*) OVER (PARTITION BY book_id) AS baskets FROM items),
everything AS (SELECT count(DISTINCT (client_name, client_nip, sale_date)) AS n FROM items)
SELECT a.book_id AS book_a, b.book_id AS book_b, count(*) AS baskets_both, a.baskets AS baskets_a,
    b.baskets AS baskets_b, count(*)::DOUBLE * (FROM everything) / (a.baskets::DOUBLE * b.baskets) AS lift
FROM counted a JOIN counted b USING (client_name, client_nip, sale_date) WHERE a.book_id < b.book_id
GROUP BY a.book_id, b.book_id, a.baskets, b.baskets HAVING count(*) > 1"""

PRICE_OUTLIERS = """
WITH medians AS (
    SELECT book_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price,
        count(*) AS book_sales
    FROM sales_fact GROUP BY book_id
)
SELECT sales_id, book_id, unit_price, median_price, book_sales FROM sales_fact JOIN medians USING (book_id)
WHERE abs(unit_price::DECIMAL(28,2) - median_price) > 0.5 * abs(median_price::DECIMAL(28,2))"""

# DuckDB's levenshtein counts bytes, so it only prefilters candidates. Substring comparisons do the exact check.
SIMILAR_CLIENT_NAMES = """
WITH names AS (
    SELECT client_name AS name, lower(client_name) AS form, list(DISTINCT client_nip) AS nips
    FROM sales_fact GROUP BY client_name
),
near AS MATERIALIZED (
    SELECT a.name AS name_a, b.name AS name_b, a.form AS x, b.form AS y,
        list_has_any(a.nips, b.nips) AS shares_nip
    FROM names a JOIN names b ON a.name < b.name
    WHERE CASE WHEN abs(length(a.form) - length(b.form)) <= 1 THEN levenshtein(a.form, b.form) <= 4 END
)
SELECT name_a, name_b, (x <> y)::INTEGER AS distance, shares_nip FROM near
WHERE list_bool_or([
    left(x, i) = left(y, i) AND (substr(x, i + 2) IN (substr(y, i + 2), substr(y, i + 1))
        OR substr(x, i + 1) = substr(y, i + 2))
    FOR i IN range(length(x) + 1)
])"""

CLIENT_IDENTITY_GROUPS = """
WITH RECURSIVE clients AS (
    SELECT client_name, client_nip, count(*) AS sales, replace(lower(client_name), ' ', '') AS name,
        regexp_replace(client_nip, '[^0-9]', '', 'g') AS digits,
        row_number() OVER (ORDER BY client_name, client_nip) AS id
    FROM sales_fact GROUP BY client_name, client_nip
),
links AS (
    SELECT a.id AS a, b.id AS b FROM clients a JOIN clients b USING (name) WHERE name <> ''
    UNION SELECT a.id, b.id FROM clients a JOIN clients b USING (digits) WHERE length(digits) = 10
),
reached(id, other) AS (SELECT id, id FROM clients UNION SELECT id, b FROM reached JOIN links ON a = other),
heads AS (SELECT id, min(other) AS head FROM reached GROUP BY id)
SELECT c.client_name, c.client_nip, h.client_name AS group_name, h.client_nip AS group_nip,
    count(*) OVER (PARTITION BY head) AS group_size,
    (sum(c.sales) OVER (PARTITION BY head))::BIGINT AS group_sales
FROM clients c JOIN heads USING (id) JOIN clients h ON h.id = head"""

BOOK_RANK = """
WITH RECURSIVE purchases AS (
    SELECT [client_name, client_nip] AS client, [book_id] AS book, count(*) AS weight
    FROM sales_fact GROUP BY ALL
),
edges AS MATERIALIZED (
    SELECT *, weight / sum(weight) OVER (PARTITION BY source) AS share
    FROM (SELECT client, book, weight FROM purchases UNION ALL SELECT book, client, weight FROM purchases)
        AS t(source, target, weight)
),
size AS (SELECT count(DISTINCT source)::DOUBLE AS n FROM edges),
scores(step, node, score) AS (
    SELECT DISTINCT 0, source, 1 / (FROM size) FROM edges
    UNION ALL
    SELECT step + 1, target, 0.15 / (FROM size) + 0.85 * sum(score * share)
    FROM scores JOIN edges ON source = node WHERE step < 20 GROUP BY step, target
)
SELECT book[1] AS book_id, score, count(*) AS client_count
FROM scores JOIN purchases ON book = node WHERE step = 20 GROUP BY ALL"""
