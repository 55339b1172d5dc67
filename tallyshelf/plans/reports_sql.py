"""DuckDB SQL equivalents of the plans in ``plans.reports``."""

from tallyshelf.functions.xml import XML_NAMES
from tallyshelf.plans.fact_sql import FACT_DIFF_CTES, upsert_ctes
from tallyshelf.plans.terms_sql import FACT_COLUMN_LIST, FEED_SOURCE_CTES, union_all
from tallyshelf.schemas import FACT_SCHEMA, TEXT


def _sanitize_xml_text(column: str) -> str:
    invalid_char_pattern = (
        r"[^\t\n\r\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
    )
    return (
        f"regexp_replace({column}::VARCHAR, '{invalid_char_pattern}', chr(65533), 'g')"
    )


def _text(column: str) -> str:
    escaped = f"replace(replace(replace({_sanitize_xml_text(column)}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
    return f"replace({escaped}, chr(13), '&#x0D;')"


def _start_tag(tag: str, attributes: str = "") -> str:
    attributes_sql = "".join(
        f""" {XML_NAMES[column]}="' || replace(replace(replace({_text(column)},
            '"', '&quot;'), chr(9), '&#x09;'), chr(10), '&#x0A;') || '\""""
        for column in attributes.split()
    )
    return f"'<{tag}{attributes_sql}>'"


def _xml_element(tag: str, children: str, attributes: str = "") -> str:
    child_elements = [
        f"'<{XML_NAMES[name]}>' || {_text(name)} || '</{XML_NAMES[name]}>'"
        for name in children.split()
    ]
    return " || ".join([_start_tag(tag, attributes), *child_elements, f"'</{tag}>'"])


def _nested_element(
    inner_xml: str, tag: str, attributes: str, container_tag: str, window_spec: str
) -> str:
    return f"""
    CASE WHEN lag(sales_id) OVER ({window_spec}) IS NULL THEN {_start_tag(tag, attributes)} || '<{container_tag}>' ELSE '' END
    || {inner_xml} || CASE WHEN lead(sales_id) OVER ({window_spec}) IS NULL THEN '</{container_tag}></{tag}>' ELSE '' END"""


_AMOUNT_COLUMNS = "quantity_sold unit_price netto_value vat brutto_value"

_FLAT_XML = _xml_element(
    "SalesData",
    f"country sale_month sale_date sales_id client_name client_nip book_id {_AMOUNT_COLUMNS}",
)
REPORT_FLAT = f"SELECT sales_id, {_FLAT_XML} AS xml FROM sales_fact"

_BY_CLIENT_XML = _nested_element(
    _xml_element(
        "Sale", f"country sale_month sale_date sales_id book_id {_AMOUNT_COLUMNS}"
    ),
    "Client",
    "client_name client_nip",
    "Sales",
    "PARTITION BY client_name, client_nip ORDER BY sales_id",
)
REPORT_BY_CLIENT = (
    f"SELECT client_name, client_nip, sales_id, {_BY_CLIENT_XML} AS xml FROM sales_fact"
)

_BOOK_CLIENTS_XML = _nested_element(
    _xml_element("Sale", f"country sale_month sale_date sales_id {_AMOUNT_COLUMNS}"),
    "Client",
    "client_name client_nip",
    "Sales",
    "PARTITION BY book_id, client_name, client_nip ORDER BY sales_id",
)
_BY_BOOK_XML = _nested_element(
    _BOOK_CLIENTS_XML,
    "Book",
    "book_id",
    "Clients",
    "PARTITION BY book_id ORDER BY client_name, client_nip, sales_id",
)
REPORT_BY_BOOK = f"SELECT book_id, client_name, client_nip, sales_id, {_BY_BOOK_XML} AS xml FROM sales_fact"

_BY_COUNTRY_XML = _nested_element(
    _xml_element(
        "Sale",
        f"sale_month sale_date sales_id {_AMOUNT_COLUMNS}",
        "book_id client_name client_nip",
    ),
    "Country",
    "country",
    "Sales",
    "PARTITION BY country ORDER BY sales_id",
)
REPORT_BY_COUNTRY = (
    f"SELECT country, sales_id, {_BY_COUNTRY_XML} AS xml FROM sales_fact"
)

CLIENT_SALES_PAGES = f"""
SELECT client_name, client_nip, page_no,
    list(struct_pack(sales_id, country, sale_month, sale_date, book_id, {_AMOUNT_COLUMNS.replace(" ", ", ")})
        ORDER BY sales_id) AS sales
FROM (
    SELECT *, (row_number() OVER (PARTITION BY client_name, client_nip ORDER BY sales_id) + 99) // 100 AS page_no
    FROM sales_fact
) GROUP BY ALL"""

_ROUND_TRIP_COLUMNS = ", ".join(
    (
        f"{_sanitize_xml_text(field.name)} AS {field.name}"
        if field.dataType == TEXT
        else field.name
    )
    for field in FACT_SCHEMA
)
XML_REPORTS_JOB = f"SELECT unnest(['flat', 'client', 'book', 'country']) AS report, {_ROUND_TRIP_COLUMNS} FROM sales_fact"

_FACT_STATES = union_all(
    f"SELECT '{table}' AS state, {FACT_COLUMN_LIST} FROM {table}"
    for table in ("sales_fact", "final_fact", "removed", "added")
)

STALE_REPORT_SECTIONS = f"""
WITH {FEED_SOURCE_CTES}, {upsert_ctes()}, {FACT_DIFF_CTES}, states AS ({_FACT_STATES}),
sections AS (
    SELECT state, 'client' AS report, client_name AS section_key, client_nip FROM states
    UNION ALL SELECT state, 'book', book_id, '' FROM states
    UNION ALL SELECT state, 'country', country, '' FROM states
)
SELECT report, section_key, client_nip,
    CASE WHEN NOT bool_or(state = 'sales_fact') THEN 'add' WHEN NOT bool_or(state = 'final_fact') THEN 'remove'
        ELSE 'replace' END AS action,
    count(*) FILTER (state = 'removed') AS rows_removed, count(*) FILTER (state = 'added') AS rows_added,
    count(*) FILTER (state = 'final_fact') AS rows_after
FROM sections GROUP BY report, section_key, client_nip HAVING rows_removed + rows_added > 0"""
