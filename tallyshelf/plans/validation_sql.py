"""DuckDB reference queries for the jobs in ``plans.validation``."""

from tallyshelf.plans.terms_sql import (
    FEED_SOURCE_CTES,
    SALES_COLUMN_LIST,
    BOOK_JOIN_CONDITION,
    gross,
    gross_mismatch,
    is_id,
    is_number,
    net_mismatch,
    number,
    trim,
    union_all,
)
from tallyshelf.schemas import BOOKS, SALES


def _violations_query(feed: str, column: str, condition: str) -> str:
    return f"SELECT batch_id, {column}, count(*) AS bad_rows FROM {feed} s WHERE {condition} GROUP BY ALL"


def _duplicates_query(feed: str, column: str) -> str:
    return f"{_violations_query(feed, column, 'true')} HAVING count(*) > 1"


def _empty_feed_query(feed: str) -> str:
    return f"SELECT batch_id, 'no rows', 0 FROM batches WHERE batch_id NOT IN (SELECT batch_id FROM {feed})"


def _book_exists(condition: str) -> str:
    return f"EXISTS (FROM books b WHERE {BOOK_JOIN_CONDITION} AND {condition})"


_DELIVERY_DATE = "(SELECT strftime(delivered_at, '%Y-%m-%d') FROM batches d WHERE d.batch_id = s.batch_id)"

_RULE_QUERIES = {
    "books_not_empty": _empty_feed_query("books"),
    "books_unique_id": _duplicates_query("books", "book_id"),
    "books_non_negative_id": _violations_query(
        "books", "book_id", f"NOT {is_id('book_id')}"
    ),
    "sales_not_empty": _empty_feed_query("sales"),
    "sales_unique_id": _duplicates_query("sales", "sales_id"),
    "sales_non_negative_id": _violations_query(
        "sales", "sales_id", f"NOT {is_id('sales_id')}"
    ),
    "sales_date_in_past": _violations_query(
        "sales", "sale_date", f"sale_date >= {_DELIVERY_DATE}"
    ),
    "sales_book_exists": _violations_query(
        "sales", "book_id", f"NOT {_book_exists('true')}"
    ),
    "sales_price_matches": _violations_query(
        "sales", "book_id", _book_exists("b.netto_value <> s.unit_price")
    ),
    "sales_net_reconciles": _violations_query(
        "sales", "netto_value", net_mismatch("s")
    ),
    "sales_gross_reconciles": _violations_query(
        "sales", "brutto_value", _book_exists(gross_mismatch("s", "b"))
    ),
}

_ALL_RULES_QUERY = union_all(
    f"SELECT {rule_no} AS rule_no, '{name[:5]}' AS suite, '{name}' AS rule_name, *"
    f" FROM ({query}) AS t(batch_id, bad_value, bad_rows)"
    for rule_no, (name, query) in enumerate(_RULE_QUERIES.items(), start=1)
)

# Defines `violations` (all rules, listed batches only) and `failures` (the first failed rule per batch and suite).
VALIDATION_CTES = f"""
violations AS (FROM ({_ALL_RULES_QUERY}) WHERE batch_id IN (SELECT batch_id FROM batches)),
failures AS (FROM violations QUALIFY rule_no = min(rule_no) OVER (PARTITION BY batch_id, suite))"""

BOOKS_UNIQUE_ID = f"WITH {FEED_SOURCE_CTES} {_RULE_QUERIES['books_unique_id']}"
BOOKS_NON_NEGATIVE_ID = (
    f"WITH {FEED_SOURCE_CTES} {_RULE_QUERIES['books_non_negative_id']}"
)
SALES_UNIQUE_ID = f"WITH {FEED_SOURCE_CTES} {_RULE_QUERIES['sales_unique_id']}"
SALES_NON_NEGATIVE_ID = (
    f"WITH {FEED_SOURCE_CTES} {_RULE_QUERIES['sales_non_negative_id']}"
)
SALES_DATE_IN_PAST = f"WITH {FEED_SOURCE_CTES} {_RULE_QUERIES['sales_date_in_past']}"
SALES_BOOK_EXISTS = f"WITH {FEED_SOURCE_CTES} {_RULE_QUERIES['sales_book_exists']}"
SALES_PRICE_MATCHES = f"WITH {FEED_SOURCE_CTES} {_RULE_QUERIES['sales_price_matches']}"
SALES_NET_RECONCILES = (
    f"WITH {FEED_SOURCE_CTES} {_RULE_QUERIES['sales_net_reconciles']}"
)
SALES_GROSS_RECONCILES = (
    f"WITH {FEED_SOURCE_CTES} {_RULE_QUERIES['sales_gross_reconciles']}"
)

VALIDATE_BOOKS = f"""
WITH {FEED_SOURCE_CTES}, {VALIDATION_CTES} SELECT batch_id, rule_name, bad_value FROM failures WHERE suite = 'books'"""

VALIDATE_SALES = f"WITH {FEED_SOURCE_CTES}, {VALIDATION_CTES} SELECT batch_id, suite, rule_name, bad_value FROM failures"

FEEDS_NOT_EMPTY = union_all(f"""SELECT batch_id, '{feed}' AS feed,
        (SELECT count(*) FROM {feed}_feed f WHERE f.batch_id = d.batch_id) AS row_count,
        batch_id IN (SELECT batch_id FROM {feed}_feed) AS passed
    FROM feed_batches d""" for feed in ("books", "sales"))

RULE_SCORECARD = f"""
WITH {FEED_SOURCE_CTES}, {VALIDATION_CTES},
rules(rule_no, rule_name) AS (VALUES {", ".join(map(str, enumerate(_RULE_QUERIES, start=1)))})
SELECT batch_id, rule_no, rule_name, row_count AS checked_rows, coalesce(sum(bad_rows), 0)::BIGINT AS bad_rows,
    count(bad_value) AS bad_values, count(bad_value) = 0 AS passed
FROM ({FEEDS_NOT_EMPTY}) JOIN rules ON feed = left(rule_name, 5)
    LEFT JOIN violations USING (batch_id, rule_no, rule_name)
GROUP BY batch_id, rule_no, rule_name, row_count"""

REPEATED_SALE_ROWS = f"""
WITH {FEED_SOURCE_CTES}, variants AS (SELECT batch_id, {SALES_COLUMN_LIST}, count(*) AS copies FROM sales GROUP BY ALL)
SELECT *, count(*) OVER same_id AS versions FROM variants
WINDOW same_id AS (PARTITION BY batch_id, sales_id) QUALIFY sum(copies) OVER same_id > 1"""

AMOUNT_DIAGNOSTICS = f"""
WITH {FEED_SOURCE_CTES}
SELECT s.batch_id, s.sales_id, s.book_id, s.quantity_sold, s.unit_price, b.netto_value AS book_price,
    s.netto_value,
    CAST(round({number("s.unit_price")} * {number("s.quantity_sold")}, 2) AS DECIMAL(28,2)) AS expected_net,
    b.vat, s.brutto_value, {gross("s.netto_value", "b.vat")} AS expected_gross,
    coalesce(s.unit_price <> b.netto_value, false) AS price_wrong, {net_mismatch("s")} AS net_wrong,
    b.book_id IS NOT NULL AND {gross_mismatch("s", "b")} AS gross_wrong
FROM sales s LEFT JOIN books b ON {BOOK_JOIN_CONDITION}
WHERE price_wrong OR net_wrong OR gross_wrong"""

BOOKS_GROSS_RECONCILES = f"""
WITH {FEED_SOURCE_CTES}
SELECT batch_id, book_id, netto_value, vat, brutto_value, {gross("netto_value", "vat")} AS expected_gross
FROM books b WHERE {gross_mismatch("b", "b")}"""

_UNPIVOTED_FEEDS = union_all(
    f"SELECT '{feed.name}' AS feed, batch_id, '{name}' AS column_name, {name} AS sent FROM {feed.name}_feed"
    for feed in (BOOKS, SALES)
    for name in feed.columns
)

FEED_COLUMN_PROFILE = f"""
WITH cells AS (SELECT *, nullif({trim("sent")}, '') AS filled FROM ({_UNPIVOTED_FEEDS})),
commonest AS (
    SELECT feed, batch_id, column_name, filled AS top_value, count(*) AS top_rows
    FROM cells WHERE filled IS NOT NULL GROUP BY feed, batch_id, column_name, filled
    QUALIFY row_number() OVER (PARTITION BY feed, batch_id, column_name ORDER BY count(*) DESC, filled) = 1
),
figures AS (
    SELECT feed, batch_id, column_name, count(*) AS row_count, count(*) - count(sent) AS null_rows,
        count(sent) - count(filled) AS blank_rows, count(*) FILTER ({is_number("sent")}) AS number_rows,
        count(DISTINCT filled) AS distinct_values, max(length(sent))::INTEGER AS max_length
    FROM cells GROUP BY ALL
)
SELECT figures.*, top_value, coalesce(top_rows, 0) AS top_rows
FROM figures LEFT JOIN commonest USING (feed, batch_id, column_name)"""

_FACT_CHECKS = {
    "bad_id": f"NOT {is_id('sales_id')}",
    "future_date": "sale_date >= DATE '2025-01-01'",
    "wrong_month": "sale_month <> strftime(sale_date, '%Y%m')",
    "bad_nip": "NOT regexp_full_match(client_nip, '[0-9]{10}')",
    "bad_quantity": f"NOT {is_number('quantity_sold')}",
    "wrong_net": f"abs(netto_value - unit_price * {number('quantity_sold')}) > 0.001",
    "wrong_gross": "brutto_value <> round(netto_value::DECIMAL(19,2) * (1 + vat::DECIMAL(19,2)), 2)",
}

FACT_CONSISTENCY_CHECK = union_all(
    f"SELECT sales_id, '{check_name}' AS problem FROM sales_fact WHERE {condition}"
    for check_name, condition in _FACT_CHECKS.items()
)
