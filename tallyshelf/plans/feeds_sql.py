"""DuckDB SQL equivalents of the plans in ``plans.feeds``."""

from tallyshelf.plans.terms_sql import SALES_COLUMN_LIST, parsed_lines, trim, union_all
from tallyshelf.schemas import BOOKS, SALES, Feed, Field

# Regex matching well-formed UTF-8 byte sequences in hex-encoded input.
_UTF8_CONTINUATION = "[89AB]."
_UTF8_PATTERN = (
    f"([0-7].|(C[2-9A-F]|D.){_UTF8_CONTINUATION}|(E0[AB].|E[1-9A-CEF]{_UTF8_CONTINUATION}|ED[89].){_UTF8_CONTINUATION}"
    f"|(F0[9AB].|F[1-3]{_UTF8_CONTINUATION}|F48.){_UTF8_CONTINUATION}{_UTF8_CONTINUATION})*"
)


def _feed_rows_query(feed: Feed) -> str:
    return f"""
WITH {parsed_lines(feed)}
SELECT drop_id, file_name, line_no, {", ".join(feed.columns)} FROM {feed.name}_lines WHERE field_count = 9"""


READ_BOOKS_FEED = _feed_rows_query(BOOKS)
READ_SALES_FEED = _feed_rows_query(SALES)

REJECTED_FEED_LINES = f"WITH {parsed_lines(BOOKS)}, {parsed_lines(SALES)}\n" + union_all(
    f"""SELECT '{feed.name}' AS feed, drop_id, file_name, line_no, field_count, reason, column_name
    FROM {feed.name}_lines WHERE reason IS NOT NULL"""
    for feed in (BOOKS, SALES)
)

FEED_ENCODING_CHECK = union_all(
    f"""
SELECT '{feed.name}' AS feed, drop_id, file_name, count(*) AS line_count,
    count(*) FILTER (NOT regexp_full_match(h, '([0-7].)*')) AS non_ascii_lines,
    CASE WHEN non_ascii_lines = 0 THEN 'ascii' WHEN bool_and(regexp_full_match(h, '{_UTF8_PATTERN}')) THEN 'utf-8'
        ELSE 'cp1250' END AS encoding,
    count(*) FILTER (regexp_matches(h, '^(..)*(81|83|88|90|98)')) AS undefined_lines,
    CASE WHEN bool_and(h LIKE '%0D') THEN 'crlf' WHEN bool_or(h LIKE '%0D') THEN 'mixed'
        ELSE 'lf' END AS line_ends,
    bool_or(line_no = 1 AND regexp_full_match(h, '{feed.header.encode().hex().upper()}(0D)?')) AS header_ok
FROM (SELECT *, hex(line_bytes) AS h FROM {feed.name}_file_lines) GROUP BY drop_id, file_name"""
    for feed in (BOOKS, SALES)
)

STAGE_RELOAD = f"""
WITH {parsed_lines(SALES)}
SELECT drop_id, {SALES_COLUMN_LIST} FROM sales_lines
WHERE drop_id = (
    SELECT max(drop_id) FROM file_drops
    WHERE drop_id NOT IN (SELECT drop_id FROM sales_lines WHERE reason IS NOT NULL)
)"""


def _constraint_violations_query(feed: Feed, field: Field) -> str:
    return f"""
SELECT '{feed.name}' AS feed, batch_id, '{field.name}' AS column_name,
    CASE WHEN {field.name} IS NULL THEN 'null' WHEN length({field.name}) > {field.width} THEN 'too_wide'
        WHEN {trim(field.name)} = '' AND NOT {field.may_be_blank} THEN 'blank' END AS problem,
    {field.name} AS bad_value, count(*) AS bad_rows
FROM {feed.name}_feed WHERE problem IS NOT NULL GROUP BY ALL"""


STAGING_CONSTRAINT_VIOLATIONS = union_all(
    _constraint_violations_query(feed, field)
    for feed in (BOOKS, SALES)
    for field in feed.fields
)


def _quote_export_field(name: str) -> str:
    quoted = f"""'"' || replace({name}, '"', '""') || '"'"""
    return rf"""CASE WHEN regexp_matches({name}, '["\t\r\n]') THEN {quoted} ELSE coalesce({name}, '') END"""


EXPORT_SALES_FEED = f"""
SELECT batch_id, {" || chr(9) || ".join(map(_quote_export_field, SALES.columns))} AS record_text FROM sales_feed"""

ENSURE_AND_DROP_TABLES = """
SELECT *, CASE WHEN survived_drop THEN rows_after_rerun ELSE 0 END AS rows_at_end
FROM (
    SELECT 'books_staging', 9, count(*), false FROM books_feed
    UNION ALL SELECT 'sales_staging', 9, count(*), false FROM sales_feed
    UNION ALL SELECT 'sales_fact', 12, count(*), true FROM sales_fact
    UNION ALL SELECT 'error_logs', 5, count(*), true FROM error_logs
    UNION ALL SELECT 'error_log_details', 2, count(*), true FROM error_log_details
) AS t(table_name, column_count, rows_after_rerun, survived_drop)"""
