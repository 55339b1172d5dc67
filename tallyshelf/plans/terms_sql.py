"""Shared DuckDB SQL fragments: string casts, line parsing, the sales-books join and rule predicates.

The SQL is deliberately naive, with explicit joins and no skew handling,
so that it serves as a reference for verifying the optimized Spark plans.
"""

from tallyshelf.schemas import BOOKS, FACT_COLUMNS, SALES, Feed

FACT_COLUMN_LIST = ", ".join(FACT_COLUMNS)
SALES_COLUMN_LIST = ", ".join(SALES.columns)

_CP1250_UPPER_HALF = bytes(range(128, 256)).decode("cp1250", errors="replace")


def trim(expr: str) -> str:
    return f"rtrim(coalesce({expr}, ''), ' ')"


def is_number(expr: str) -> str:
    return rf"regexp_full_match({trim(expr)}, '[+-]?[0-9]{{1,12}}(\.[0-9]{{1,6}})?')"


def is_integer(expr: str) -> str:
    return f"regexp_full_match({trim(expr)}, '[+-]?[0-9]{{1,12}}')"


def number(expr: str, data_type: str = "DECIMAL(19,6)") -> str:
    return (
        f"(CASE WHEN {is_number(expr)} THEN TRY_CAST({trim(expr)} AS {data_type}) END)"
    )


def is_id(expr: str) -> str:
    return f"({is_integer(expr)} AND {number(expr)} BETWEEN 0 AND 2147483647)"


def day(expr: str) -> str:
    is_iso_format = f"regexp_full_match({trim(expr)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} NOT LIKE '0000%'"
    return f"(CASE WHEN {is_iso_format} THEN TRY_CAST({trim(expr)} AS DATE) END)"


def gross(net: str, vat_rate: str) -> str:
    return f"CAST(round({number(net)} * (1 + {number(vat_rate)}), 2) AS DECIMAL(28,2))"


def net_mismatch(alias: str) -> str:
    net, price, quantity = (
        number(f"{alias}.{c}", "DOUBLE")
        for c in ("netto_value", "unit_price", "quantity_sold")
    )
    return f"coalesce(abs({net} - {price} * {quantity}) > 0.001::DOUBLE, true)"


def gross_mismatch(sale_alias: str, book_alias: str) -> str:
    return f"coalesce({number(f'{sale_alias}.brutto_value')} <> {gross(f'{sale_alias}.netto_value', f'{book_alias}.vat')}, true)"


def union_all(queries) -> str:
    return "\nUNION ALL\n".join(queries)


def parsed_lines(feed: Feed) -> str:
    """Build the ``<feed>_lines`` CTE: each data line with its parsed fields and rejection reason, if any."""
    checks = [
        (
            f"length(f[{i}]) > {field.width}",
            "false" if field.may_be_blank else f"{trim(f'f[{i}]')} = ''",
            field.name,
        )
        for i, field in enumerate(feed.fields, start=1)
    ]
    reason_cases = " ".join(
        f"WHEN {too_wide} THEN 'too_wide' WHEN {blank} THEN 'blank'"
        for too_wide, blank, _ in checks
    )
    column_cases = " ".join(
        f"WHEN {too_wide} OR {blank} THEN '{name}'" for too_wide, blank, name in checks
    )
    field_exprs = ", ".join(
        f"f[{i}] AS {name}" for i, name in enumerate(feed.columns, start=1)
    )
    return rf"""
{feed.name}_text AS (
    SELECT drop_id, file_name, line_no, regexp_replace(array_to_string([
        CASE WHEN b < 128 THEN chr(b) ELSE substring('{_CP1250_UPPER_HALF}', b - 127, 1) END
        FOR b IN [('0x' || h)::INTEGER FOR h IN regexp_extract_all(hex(line_bytes), '..')]
    ], ''), '\r\z', '') AS line
    FROM {feed.name}_file_lines
),
{feed.name}_lines AS (
    SELECT drop_id, file_name, line_no, {field_exprs}, len(f)::INTEGER AS field_count,
        CASE WHEN len(f) <> 9 THEN 'field_count' {reason_cases} END AS reason,
        CASE WHEN len(f) <> 9 THEN NULL {column_cases} END AS column_name
    FROM (SELECT *, string_split(line, chr(9)) AS f FROM {feed.name}_text WHERE line_no <> 1 AND line <> '')
)"""


def _trimmed_feed_ctes() -> str:
    return ",\n".join(
        f"{feed.name} AS (SELECT batch_id, {', '.join(f'{trim(c)} AS {c}' for c in feed.columns)}"
        f" FROM sent_{feed.name})"
        for feed in (BOOKS, SALES)
    )


def _staged(feed: Feed) -> str:
    return f"""
rejected_{feed.name} AS (SELECT DISTINCT drop_id FROM {feed.name}_lines WHERE reason IS NOT NULL),
sent_{feed.name} AS (
    SELECT drop_id AS batch_id, {", ".join(feed.columns)} FROM {feed.name}_lines
    WHERE drop_id IN (SELECT drop_id FROM file_drops) AND drop_id NOT IN (FROM rejected_{feed.name})
)"""


# Both source variants define `batches`, the raw `sent_books` and `sent_sales`, and the trimmed `books` and `sales`.
FEED_SOURCE_CTES = f"""
batches AS (FROM feed_batches), sent_books AS (FROM books_feed), sent_sales AS (FROM sales_feed),
{_trimmed_feed_ctes()}"""

FILE_SOURCE_CTES = f"""
batches AS (SELECT drop_id AS batch_id, delivered_at FROM file_drops),
{parsed_lines(BOOKS)}, {parsed_lines(SALES)}, {_staged(BOOKS)}, {_staged(SALES)},
{_trimmed_feed_ctes()}"""

BOOK_JOIN_CONDITION = (
    "b.batch_id = s.batch_id AND b.book_id = s.book_id AND b.book_id <> ''"
)


def fact_cast_error(alias: str, feed: Feed, column: str) -> str:
    expr = f"{alias}.{column}"
    error_cases = f"WHEN {trim(expr)} = '' THEN 'blank' WHEN length({expr}) > {feed.field(column).width} THEN 'too_wide'"
    if column == "sale_date":
        error_cases += f" WHEN {day(expr)} IS NULL THEN 'not_a_date'"
    if column in ("unit_price", "netto_value", "brutto_value", "vat"):
        error_cases += f" WHEN NOT {is_number(expr)} THEN 'not_a_number'"
    return f"(CASE {error_cases} END)"


PAIR_FIELDS = [("s", SALES, name) for name in SALES.columns] + [
    ("b", BOOKS, "country"),
    ("b", BOOKS, "vat"),
]

RAW_SALE_BOOK_JOIN = f"""sent_sales s JOIN sent_books b
    ON b.batch_id = s.batch_id AND {trim("b.book_id")} = {trim("s.book_id")} AND {trim("b.book_id")} <> ''"""


def to_money(expr: str) -> str:
    return f"CAST(round({number(expr)}, 2) AS DECIMAL(18,2))"


# Sales joined to books and cast to the fact schema. `fit` is true when no field has a cast error.
PAIRS_CTE = f"""
pairs AS (
    SELECT s.batch_id, {trim("s.sales_id")} AS sales_id, {trim("b.country")} AS country,
        substring(s.sale_date, 1, 4) || substring(s.sale_date, 6, 2) AS sale_month,
        {day("s.sale_date")} AS sale_date, {trim("s.client_name")} AS client_name,
        {trim("s.client_nip")} AS client_nip, {trim("s.book_id")} AS book_id,
        {trim("s.quantity_sold")} AS quantity_sold, {to_money("s.unit_price")} AS unit_price,
        {to_money("s.netto_value")} AS netto_value, {to_money("b.vat")} AS vat,
        {to_money("s.brutto_value")} AS brutto_value,
        {" AND ".join(f"{fact_cast_error(*field)} IS NULL" for field in PAIR_FIELDS)} AS fit
    FROM {RAW_SALE_BOOK_JOIN}
)"""
