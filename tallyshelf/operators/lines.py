"""Parse the raw lines of feed files into string fields.

``lines`` always has the columns ``drop_id``, ``file_name``, ``line_no`` and ``line_bytes`` (the line without
its trailing LF). A drop is one delivery of files.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    contains,
    count,
    count_if,
    decode,
    every,
    expr,
    get,
    is_valid_utf8,
    lit,
    size,
    some,
    split,
    when,
)

from tallyshelf.functions.encoding import (
    FEED_ENCODING,
    validate_encoding,
    lenient_decoding,
    get_undefined_bytes,
)
from tallyshelf.functions.evaluation import evaluate_once
from tallyshelf.operators.constraints import first_constraint_violation
from tallyshelf.schemas import Feed

LINE_KEY = ("drop_id", "file_name", "line_no")

_ENDS_IN_CR = "endswith(line_bytes, X'0D')"
_WITHOUT_CR = (
    f"if({_ENDS_IN_CR}, substring(line_bytes, 1, length(line_bytes) - 1), line_bytes)"
)


def _split_lines(lines: DataFrame, feed: Feed, encoding: str) -> DataFrame:
    validate_encoding(encoding)
    data_lines = lines.filter(
        "line_no != 1 AND line_bytes != X'' AND line_bytes != X'0D'"
    )
    with lenient_decoding(lines.sparkSession):
        split_df = data_lines.withColumn(
            "fields", evaluate_once(split(decode(expr(_WITHOUT_CR), encoding), "\t"))
        )
    field_columns = {
        name: expr(f"get(fields, {position})")
        for position, name in enumerate(feed.columns)
    }
    return split_df.withColumns({"field_count": size("fields"), **field_columns}).drop(
        "fields"
    )


def parse_lines(
    lines: DataFrame, feed: Feed, encoding: str = FEED_ENCODING
) -> DataFrame:
    """Split each data line into the feed's fields and validate it for staging.

    The header and empty lines are skipped, and both CRLF and LF line endings are accepted. Quotes and backslashes
    are treated as literal characters, and field values are returned unmodified. These columns are also added:

    * ``field_count``, the number of fields found;
    * ``reason``: ``field_count``, ``too_wide`` or ``blank`` for a line that cannot be staged, otherwise null;
    * ``column_name``, the first field that is too wide or blank.

    No shuffle is required, and ``lines`` may be a streaming DataFrame.
    """
    first_error = coalesce(
        when(col("field_count") != len(feed.fields), "field_count"),
        *[
            concat(first_constraint_violation(field), lit(f" {field.name}"))
            for field in feed.fields
        ],
    )
    return (
        _split_lines(lines, feed, encoding)
        .withColumn("problem", evaluate_once(split(first_error, " ")))
        .withColumns({"reason": get("problem", 0), "column_name": get("problem", 1)})
        .drop("problem")
    )


def parse_feed_rows(
    lines: DataFrame, feed: Feed, encoding: str = FEED_ENCODING
) -> DataFrame:
    """Parse the data lines that have the expected field count. No other validation is applied."""
    split_df = _split_lines(lines, feed, encoding)
    return split_df.filter(col("field_count") == len(feed.fields)).select(
        *LINE_KEY, *feed.columns
    )


def rejected_lines(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return the parsed lines that cannot be staged, with their original bytes and the rejection reason."""
    return parsed.filter("reason IS NOT NULL").select(
        lit(feed.name).alias("feed"),
        *LINE_KEY,
        "line_bytes",
        "field_count",
        "reason",
        "column_name",
    )


def inspect_files(
    lines: DataFrame, feed: Feed, code_page: str = FEED_ENCODING
) -> DataFrame:
    """Report each file's encoding, line endings and header validity, to detect files that would load incorrectly.

    A file with non-ASCII bytes is classified as UTF-8 if all of it is valid UTF-8, and as ``code_page`` otherwise.
    """
    has_non_ascii = expr(
        "octet_length(decode(line_bytes, 'ISO-8859-1')) > length(line_bytes)"
    )
    undefined_byte_checks = [
        contains("line_bytes", lit(bytes([byte])))
        for byte in get_undefined_bytes(code_page)
    ]
    is_header = (col("line_no") == 1) & (expr(_WITHOUT_CR) == lit(feed.header.encode()))
    file_stats = lines.groupBy("drop_id", "file_name").agg(
        count("*").alias("line_count"),
        count_if(has_non_ascii).alias("non_ascii_lines"),
        every(is_valid_utf8(col("line_bytes").cast("string"))).alias("valid_utf8"),
        count_if(reduce(or_, undefined_byte_checks, lit(False))).alias(
            "undefined_lines"
        ),
        count_if(expr(_ENDS_IN_CR)).alias("crlf_lines"),
        some(is_header).alias("header_ok"),
    )
    encoding = when(file_stats.non_ascii_lines == 0, "ascii").when(
        file_stats.valid_utf8, "utf-8"
    )
    line_endings = when(file_stats.crlf_lines == file_stats.line_count, "crlf").when(
        file_stats.crlf_lines == 0, "lf"
    )
    return file_stats.select(
        lit(feed.name).alias("feed"),
        "drop_id",
        "file_name",
        "line_count",
        "non_ascii_lines",
        encoding.otherwise(code_page).alias("encoding"),
        "undefined_lines",
        line_endings.otherwise("mixed").alias("line_ends"),
        "header_ok",
    )
