"""Parsing and validation of feed text fields: trimming, blanks, lengths, numbers, ids and dates.

Each function takes the name of a string column, trimmed or not. None of them raises on malformed input, and
predicates never return null. Spark's casts are far more permissive than the feed format (``1e2``, ``NaN``,
``2024`` as a date), so every cast is guarded by a regex.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

MAX_ID = 2_147_483_647

_NUMBER_PATTERN = r"^[+-]?[0-9]{1,12}(?:\.[0-9]{1,6})? *\z"
_INTEGER_PATTERN = r"^[+-]?[0-9]{1,12} *\z"
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"


def rtrim_column(col_name: str) -> Column:
    """Strip trailing spaces and convert null to an empty string. Leading spaces, zeros and case are preserved."""
    return expr(f"rtrim(coalesce({col_name}, ''))")


def rtrim_columns(col_names: Iterable[str]) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that right-trims the given columns in place."""
    return {col_name: rtrim_column(col_name) for col_name in col_names}


def is_blank(col_name: str) -> Column:
    """Check whether the value is null, empty or only spaces."""
    return expr(f"coalesce(rtrim({col_name}) = '', true)")


def exceeds_max_length(col_name: str, max_length: int) -> Column:
    """Check whether the value is longer than ``max_length`` characters, including trailing spaces."""
    return expr(
        f"coalesce(octet_length({col_name}) > {max_length} AND length({col_name}) > {max_length}, false)"
    )


def is_number(col_name: str) -> Column:
    """Check whether the value is an optionally signed number with 1 to 12 integer digits and up to 6 decimals."""
    return expr(f"coalesce({col_name} RLIKE r'{_NUMBER_PATTERN}', false)")


def to_number(col_name: str, data_type: str = "decimal(18,6)") -> Column:
    """Parse a number as ``data_type`` (an exact decimal by default), returning null for invalid input."""
    return expr(
        f"CASE WHEN {col_name} RLIKE r'{_NUMBER_PATTERN}' THEN CAST({col_name} AS {data_type}) END"
    )


def to_integer(col_name: str) -> Column:
    """Parse a number with no decimal point as a bigint, returning null for any other input."""
    return expr(
        f"CASE WHEN {col_name} RLIKE r'{_INTEGER_PATTERN}' THEN CAST({col_name} AS bigint) END"
    )


def is_valid_id(col_name: str) -> Column:
    """Check whether the value is a non-negative integer that fits in a signed 32-bit int."""
    return coalesce(to_integer(col_name).between(0, MAX_ID), lit(False))


def to_date(col_name: str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null for any other input."""
    return expr(
        f"CASE WHEN {col_name} RLIKE r'{_DATE_PATTERN}' THEN try_cast({col_name} AS date) END"
    )


def month_key(col_name: str) -> Column:
    """Return the ``yyyyMM`` key of a date, a timestamp without time zone, or a ``yyyy-MM-dd`` string."""
    string_expr = f"CAST({col_name} AS string)"
    return expr(
        f"concat(substring({string_expr}, 1, 4), substring({string_expr}, 6, 2))"
    )
