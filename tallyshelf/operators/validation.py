"""Evaluation of the data-quality rules across all batches at once.

Violations are pre-aggregated by value before the shuffle, so a hot key covering a third of the rows costs no more
than any other key. All rules for a feed share one scan, and those that need the catalogue share one join.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from tallyshelf.functions.evaluation import evaluate_once
from tallyshelf.functions.text import rtrim_columns
from tallyshelf.operators.deliveries import Deliveries
from tallyshelf.operators.fact import trim_sales, with_book
from tallyshelf.operators.joins import bloom_filtered_join, skew_join
from tallyshelf.operators.rules import (
    RULES,
    SALE_ROW_RULES,
    SALES_UNIQUE_ID,
    Rule,
    RuleScope,
)
from tallyshelf.operators.upsert import MATCHED_COLUMNS
from tallyshelf.schemas import BOOKS, SALES, Feed
from tallyshelf.sources.scratch import materialize

# Placeholder value reported for an empty feed.
NO_ROWS = "no rows"


def _with_delivery_date(df: DataFrame, batches: DataFrame) -> DataFrame:
    delivery_date = col("delivered_at").cast("date").cast("string")
    return df.join(batches.select("batch_id", delivery_date.alias("today")), "batch_id")


def _lookup_rule_attribute(values: Sequence) -> Column:
    """Look up ``rule_no`` in a list with one value per rule."""
    return element_at(lit(list(values)), col("rule_no"))


def _with_rule_names(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "suite": _lookup_rule_attribute([rule.feed.name for rule in RULES]),
            "rule_name": _lookup_rule_attribute([rule.name for rule in RULES]),
        }
    )


def flag_violations(
    deliveries: Deliveries, feed: Feed, rules: Sequence[Rule]
) -> DataFrame:
    """Return the feed's trimmed rows with a boolean violation column for each row-level rule, named after the rule."""
    df = (
        trim_sales(deliveries.sales)
        if feed is SALES
        else deliveries.books.withColumns(rtrim_columns(feed.columns))
    )
    scopes = {rule.scope for rule in rules}
    if RuleScope.BOOK in scopes:
        df = with_book(df, deliveries.books)
    if RuleScope.DAY in scopes:
        df = _with_delivery_date(df, deliveries.batches)
    for rule in rules:
        if rule.offends:
            # Combining the checks into one expression would generate a method too large for the JVM to compile.
            df = df.withColumn(rule.name, evaluate_once(rule.offends()))
    return df


def check_sales(deliveries: Deliveries) -> DataFrame:
    """Join the listed batches' sales to their books once, and materialize the columns needed to validate and load."""
    flag_cols = [rule.name for rule in SALE_ROW_RULES if rule.offends]
    return materialize(
        flag_violations(deliveries, SALES, SALE_ROW_RULES).select(
            *MATCHED_COLUMNS, *flag_cols
        ),
        "checked-sales",
    )


def _count_violations(
    flagged: DataFrame, batches: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Count violations per rule and value. Uniqueness and feed-level rules count all rows, then filter on the count."""
    values, predicates = [], []
    for rule in rules:
        if rule.scope is RuleScope.FEED:
            values.append(lit(NO_ROWS))
            predicates.append("bad_rows = 0")
        elif rule.scope is RuleScope.COPIES:
            values.append(col(rule.reports))
            predicates.append("bad_rows > 1")
        else:
            values.append(when(col(rule.name), col(rule.reports)))
            predicates.append("true")

    def explode_values(
        df: DataFrame, value_cols: list[Column], weight: int
    ) -> DataFrame:
        exploded = posexplode(array(*value_cols)).alias("position", "bad_value")
        return df.select("batch_id", exploded, lit(weight).alias("weight")).filter(
            "bad_value IS NOT NULL"
        )

    candidates = explode_values(flagged, values, 1)
    if any(rule.scope is RuleScope.FEED for rule in rules):
        candidates = candidates.union(
            explode_values(
                batches, [lit(None if rule.reports else NO_ROWS) for rule in rules], 0
            )
        )
    return (
        candidates.groupBy("batch_id", "position", "bad_value")
        .agg(F.sum("weight").alias("bad_rows"))
        .filter(get(array(*map(expr, predicates)), "position"))
        .withColumn("rule_no", get(lit([rule.number for rule in rules]), "position"))
        .drop("position")
    )


def count_feed_rows(
    deliveries: Deliveries, feeds: Sequence[Feed] = (BOOKS, SALES)
) -> DataFrame:
    """Return the ``row_count`` of each feed in each listed batch, with 0 for empty feeds."""
    feed_dfs = [
        deliveries.rows(feed).select("batch_id", lit(feed.name).alias("feed"))
        for feed in feeds
    ]
    counts = (
        reduce(DataFrame.union, feed_dfs)
        .groupBy("batch_id", "feed")
        .agg(count("*").alias("row_count"))
    )
    feed_names = explode(lit([feed.name for feed in feeds]))
    expected = deliveries.batches.select("batch_id", feed_names.alias("feed"))
    return expected.join(counts, ["batch_id", "feed"], "left").fillna(0, "row_count")


def violations(
    deliveries: Deliveries,
    rules: Sequence[Rule] = RULES,
    checked_sales: DataFrame | None = None,
) -> DataFrame:
    """Find the distinct invalid values for each rule, evaluating the rules independently.

    Returns ``batch_id``, ``rule_no``, ``suite``, ``rule_name``, ``bad_value`` and ``bad_rows``. Unless a feed's rules
    need the delivery date, they also check unlisted batches; see ``Deliveries.listed``. Pass the result of
    ``check_sales`` as ``checked_sales`` to avoid reading the sales again.
    """
    feed_results = []
    for feed in (BOOKS, SALES):
        if suite := [rule for rule in rules if rule.feed is feed]:
            flagged = (
                checked_sales
                if feed is SALES and checked_sales is not None
                else flag_violations(deliveries, feed, suite)
            )
            feed_results.append(_count_violations(flagged, deliveries.batches, suite))
    violations_df = _with_rule_names(reduce(DataFrame.unionByName, feed_results))
    return violations_df.select(
        "batch_id", "rule_no", "suite", "rule_name", "bad_value", "bad_rows"
    )


def find_invalid_values(deliveries: Deliveries, rule: Rule) -> DataFrame:
    """Return the values that violate one rule, aliased to their source column name."""
    violations_df = violations(deliveries, [rule])
    return violations_df.select(
        "batch_id", col("bad_value").alias(rule.reports), "bad_rows"
    )


def find_first_failures(
    deliveries: Deliveries,
    rules: Sequence[Rule] = RULES,
    checked_sales: DataFrame | None = None,
) -> DataFrame:
    """Return the invalid values of the first failing rule for each listed batch and suite.

    Suites are independent, so a batch can report one books rule and one sales rule.
    """
    violations_df = materialize(
        violations(deliveries.listed(), rules, checked_sales), "violations"
    )
    first_failed_rules = violations_df.groupBy("batch_id", "suite").agg(
        F.min("rule_no").alias("rule_no")
    )
    failures = skew_join(
        violations_df, first_failed_rules, ["batch_id", "rule_no"], "left_semi"
    )
    return failures.select("batch_id", "suite", "rule_name", "bad_value")


def build_scorecard(deliveries: Deliveries) -> DataFrame:
    """Report the result of every rule on every listed batch, whether or not an earlier rule failed."""
    violation_counts = (
        violations(deliveries)
        .groupBy("batch_id", "rule_no")
        .agg(F.sum("bad_rows").alias("bad_rows"), count("*").alias("bad_values"))
    )
    checks = count_feed_rows(deliveries).withColumn(
        "rule_no", explode(lit([rule.number for rule in RULES]))
    )
    return (
        _with_rule_names(checks)
        .filter("suite = feed")
        .join(violation_counts, ["batch_id", "rule_no"], "left")
        .fillna(0, ["bad_rows", "bad_values"])
        .selectExpr(
            "batch_id",
            "rule_no",
            "rule_name",
            "row_count AS checked_rows",
            "bad_rows",
            "bad_values",
            "bad_values = 0 AS passed",
        )
    )


def classify_sales(deliveries: Deliveries) -> DataFrame:
    """Classify each sale in the listed batches as loadable or rejected.

    ``reason`` is the first rule that the sale violates. Otherwise it is ``repeated_book`` if the sale matches
    several listings, ``unfit`` if the sale or its listing does not fit the fact schema, or null if it is valid.
    Rejected sales keep their raw, untrimmed fields in ``sent``.
    """
    duplicate_ids = materialize(
        find_invalid_values(deliveries, SALES_UNIQUE_ID), "repeated-ids"
    )
    # Carry a single, raw copy of each field through the joins. Only ids changed by trimming need a second copy.
    id_cols = ("sales_id", "book_id")
    needs_trim = expr(
        " OR ".join(f"{name} IS NULL OR endswith({name}, ' ')" for name in id_cols)
    )
    sales = deliveries.listed().sales.withColumns(
        {"sent_ids": when(needs_trim, struct(*id_cols)), **rtrim_columns(id_cols)}
    )
    sales = with_book(
        bloom_filtered_join(sales, duplicate_ids, ["batch_id", "sales_id"], "left"),
        deliveries.books,
    )
    sales = sales.withColumns(
        {
            name: expr(f"if(sent_ids IS NULL, {name}, sent_ids.{name})")
            for name in id_cols
        }
    )
    sales = _with_delivery_date(
        trim_sales(sales.withColumn("sent", struct(*SALES.columns))), deliveries.batches
    )
    checks = {
        rule.name: rule.offends()
        for rule in SALE_ROW_RULES
        if rule is not SALES_UNIQUE_ID
    }
    checks |= {
        "repeated_book": expr("listings > 1"),
        "unfit": expr("NOT fit OR fit_listings = 0"),
    }
    sales = sales.withColumn(
        "reason", when(isnotnull("bad_rows"), SALES_UNIQUE_ID.name)
    )
    for reason, condition in checks.items():
        # Combining the checks into one expression would generate a method too large for the JVM to compile.
        sales = sales.withColumn(
            "reason", evaluate_once(coalesce("reason", when(condition, reason)))
        )
    return sales.select(
        "batch_id",
        *SALES.columns,
        "terms",
        expr("if(reason IS NULL, NULL, sent) AS sent"),
        "reason",
    )
