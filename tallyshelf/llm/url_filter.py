"""Allow or block URLs against any number of rules, using only built-in Spark functions.

Each rule is indexed by the rarest token that every matching URL must contain. Joining on a URL's tokens retrieves a
few candidate rules, and only their regular expressions are evaluated. A token is a run of ASCII letters and digits.

A rules table has the columns ``kind``, ``rule`` and ``verdict`` (``allow`` or ``block``). The kinds are:

- ``site``: a host and a path prefix, such as ``example.org/es/``. It matches the host and all its subdomains.
- ``pattern``: a case-insensitive substring of the host, path or query. ``*`` matches anything, and ``^`` matches a
  non-alphanumeric character or either end of the string.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substring_index,
    translate,
    when,
)
from pyspark.sql.types import StructType

from tallyshelf.llm.frames import (
    broadcast_if_small,
    pack_row_struct,
    sanitize_text,
    unpack_row_struct,
)
from tallyshelf.operators.joins import skew_join
from tallyshelf.session import create_control_df
from tallyshelf.sources.scratch import materialize

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Added to every URL's tokens. Rules without a complete token are indexed under it.
_CATCH_ALL_TOKEN = ""

# Keywords and paths that indicate gambling, adult, pharmacy spam and advertising pages.
SPAM_PATTERNS = tuple(
    ("pattern", rule, "block")
    for rule in (
        "^casino^ ^poker^ ^betting^ ^free-bets^ ^porn^ ^xxx^ ^adult-x ^viagra^ ^cheap-pills^ ^warez^ ^spam-farm^ "
        "/adserver/ ^ads^*track /ads/*click ^affiliate_id="
    ).split()
)


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from ``(kind, rule, verdict)`` tuples. Read large rule lists from files instead."""
    schema = StructType.fromDDL("kind string, rule string, verdict string")
    return create_control_df(
        spark, [dict(zip(schema.names, rule)) for rule in rules], schema
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _tokens(text: Column, pattern: str) -> Column:
    return array_distinct(regexp_extract_all(_ascii_lower(text), lit(pattern), 0))


def _escape_regex(text: Column, safe_chars: str = "") -> Column:
    return regexp_replace(text, f"[^A-Za-z0-9{safe_chars}]", r"\\$0")


def _compile_rules(rules_df: DataFrame) -> DataFrame:
    """Add each rule's ``regex`` and its complete ``tokens``: those with a delimiter other than ``*`` on both sides."""
    rule = col("rule")
    is_site = col("kind") == "site"
    host = _ascii_lower(substring_index(rule, "/", 1))
    path = regexp_extract(rule, "(?s)/.*", 0)
    site_regex = concat(
        lit(r"\A(?:[^/?]*\.)?"),
        _escape_regex(host),
        lit(r"(?![^/?])"),
        _escape_regex(path),
    )
    # Atomic groups match each segment between wildcards only once, which prevents catastrophic backtracking.
    segments = replace(_escape_regex(rule, "*^"), lit("*"), lit(")(?>.*?"))
    segments = replace(segments, lit("^"), lit(r"(?:\A|[^A-Za-z0-9]|\z)"))
    pattern_regex = concat(lit(r"(?is)\A(?>.*?"), segments, lit(")"))
    rule_text = when(is_site, concat(lit("."), host, lit("/"), path)).otherwise(rule)
    is_valid = col("kind").isin("site", "pattern") & col("verdict").isin(
        "allow", "block"
    )
    invalid_rule_error = raise_error(
        concat_ws(" ", lit("not a URL rule:"), "kind", "rule", "verdict")
    )
    return (
        rules_df.select("kind", "rule", "verdict")
        .dropna()
        .withColumns(
            {
                "regex": when(~is_valid, invalid_rule_error)
                .when(is_site, site_regex)
                .otherwise(pattern_regex),
                "tokens": _tokens(rule_text, "(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])"),
            }
        )
    )


def index_rules(rules_df: DataFrame, url_tokens_df: DataFrame) -> DataFrame:
    """Index each rule by its rarest ``token``, based on token frequencies in ``url_tokens_df``."""
    rule_tokens_df = (
        _compile_rules(rules_df)
        .withColumn("token", explode_outer("tokens"))
        .fillna({"token": _CATCH_ALL_TOKEN})
    )
    counts_df = skew_join(
        rule_tokens_df, url_tokens_df.groupBy("token").count(), ["token"], "left"
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return counts_df.groupBy("kind", "rule", "verdict", "regex").agg(
        F.min(sort_key)["token"].alias("token")
    )


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = "allow",
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the highest-precedence matching site ``rule`` or ``pattern``, and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased; the path
    runs from there to ``?`` or ``#``. Site rules take precedence over patterns, then longer rules over shorter ones,
    then ``block`` over ``allow``. If no rule matches, the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. URLs are matched in full, regardless of length.
    Duplicate URLs are evaluated once, and all their rows are kept. Rules with a null field are ignored, and an unknown
    kind or verdict raises an error. Either input may be empty. The added columns overwrite any of the same name.
    """
    host, path, query = (
        regexp_extract(sanitize_text(url_column), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    urls_df = pages_df.select(
        pack_row_struct(pages_df),
        concat(_ascii_lower(host), path, query).alias("address"),
    )
    tokens = array_append(_tokens(col("address"), "[a-z0-9]+"), _CATCH_ALL_TOKEN)
    url_tokens_df = (
        urls_df.select("address").distinct().withColumn("token", explode(tokens))
    )
    index_df = materialize(index_rules(rules_df, url_tokens_df), "url-rules")
    index_df = broadcast_if_small(index_df, 64 + 2 * octet_length("regex"))

    precedence = struct(
        (col("kind") == "site").alias("is_site"), length("rule"), "verdict", "rule"
    )
    best_match_df = (
        skew_join(
            url_tokens_df, index_df, ["token"], where="regexp_like(address, regex)"
        )
        .groupBy("address")
        .agg(F.max(precedence).alias("winner"))
    )
    return unpack_row_struct(
        skew_join(urls_df, best_match_df, ["address"], "left"),
        {
            "host": regexp_extract("address", "([^/?]*)([^?]*)", 1),
            "path": regexp_extract("address", "([^/?]*)([^?]*)", 2),
            "rule": when(col("winner.is_site"), col("winner.rule")),
            "verdict": coalesce("winner.verdict", lit(default)),
            "pattern": when(~col("winner.is_site"), col("winner.rule")),
        },
    )
