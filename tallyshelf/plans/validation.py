"""Jobs that run the data-quality rules, individually or as suites, and related diagnostics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.operators import diagnostics, rules
from tallyshelf.operators.deliveries import Deliveries
from tallyshelf.operators.rules import Rule, RuleScope
from tallyshelf.operators.validation import (
    count_feed_rows,
    find_first_failures,
    find_invalid_values,
    build_scorecard,
)
from tallyshelf.schemas import BOOKS, SALES
from tallyshelf.session import create_empty_df
from tallyshelf.sources.dataset import SCHEMAS, Dataset


def _load_required_tables(dataset: Dataset, suite: Sequence[Rule]) -> Deliveries:
    """Read only the tables that the rules require, so that the others do not have to exist."""
    lookup_by_scope = {
        RuleScope.FEED: "feed_batches",
        RuleScope.DAY: "feed_batches",
        RuleScope.BOOK: "books_feed",
    }
    required = {
        name
        for rule in suite
        for name in (f"{rule.feed.name}_feed", lookup_by_scope.get(rule.scope))
    }
    tables = ("feed_batches", "books_feed", "sales_feed")
    return Deliveries(
        *[
            (
                dataset.read(t)
                if t in required
                else create_empty_df(dataset.spark, SCHEMAS[t])
            )
            for t in tables
        ]
    )


def _check_rule(dataset: Dataset, rule: Rule) -> DataFrame:
    return find_invalid_values(_load_required_tables(dataset, [rule]), rule)


def validate_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three rules of the books suite in order and report each batch's first failure."""
    return find_first_failures(
        _load_required_tables(Dataset(spark, data_dir), rules.BOOKS_SUITE),
        rules.BOOKS_SUITE,
    ).drop("suite")


def validate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the books and sales suites and report the first failure per batch and suite."""
    return find_first_failures(Dataset(spark, data_dir).deliveries())


def rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all eleven rules on every batch, without stopping at the first failure."""
    return build_scorecard(Dataset(spark, data_dir).deliveries())


def feeds_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per batch and feed, and flag empty feeds."""
    return count_feed_rows(
        Dataset(spark, data_dir).deliveries(spread=False)
    ).selectExpr("*", "row_count > 0 AS passed")


def books_unique_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate book ids within each batch."""
    return _check_rule(Dataset(spark, data_dir), rules.BOOKS_UNIQUE_ID)


def books_non_negative_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find book ids that are negative or not 32-bit integers."""
    return _check_rule(Dataset(spark, data_dir), rules.BOOKS_NON_NEGATIVE_ID)


def sales_unique_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sale ids within each batch."""
    return _check_rule(Dataset(spark, data_dir), rules.SALES_UNIQUE_ID)


def sales_non_negative_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale ids that are negative or not 32-bit integers."""
    return _check_rule(Dataset(spark, data_dir), rules.SALES_NON_NEGATIVE_ID)


def sales_date_in_past(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale dates on or after the batch's delivery date, compared as strings."""
    return _check_rule(Dataset(spark, data_dir), rules.SALES_DATE_IN_PAST)


def sales_book_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find book ids in sales that are missing from the same batch's books feed."""
    return _check_rule(Dataset(spark, data_dir), rules.SALES_BOOK_EXISTS)


def sales_price_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find books sold at a price that differs from the books feed, compared as strings."""
    return _check_rule(Dataset(spark, data_dir), rules.SALES_PRICE_MATCHES)


def sales_net_reconciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find net amounts that do not equal unit price times quantity."""
    return _check_rule(Dataset(spark, data_dir), rules.SALES_NET_RECONCILES)


def sales_gross_reconciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gross amounts that do not equal the net amount plus the book's VAT."""
    return _check_rule(Dataset(spark, data_dir), rules.SALES_GROSS_RECONCILES)


def repeated_sale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with duplicate sale ids, distinguishing exact duplicates from conflicting versions."""
    return diagnostics.repeated_sales(Dataset(spark, data_dir).read("sales_feed"))


def amount_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and expected price, net and gross for each sale that fails an amount rule."""
    dataset = Dataset(spark, data_dir)
    return diagnostics.find_amount_mismatches(
        dataset.read("sales_feed"), dataset.read("books_feed")
    )


def books_gross_reconciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find books whose gross price does not equal net plus VAT. None of the eleven rules covers this."""
    return diagnostics.find_gross_price_mismatches(
        Dataset(spark, data_dir).read("books_feed")
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feed column per batch to detect data drift before a rule fails."""
    dataset = Dataset(spark, data_dir)
    books_profile_df = diagnostics.profile_columns(
        dataset.read_spread("books_feed"), BOOKS
    )
    return books_profile_df.union(
        diagnostics.profile_columns(dataset.read_spread("sales_feed"), SALES)
    )


def fact_consistency_check(
    spark: SparkSession, data_dir: str, today: date = date(2025, 1, 1)
) -> DataFrame:
    """Find invalid rows in the stored fact table."""
    return diagnostics.find_invalid_fact_rows(
        Dataset(spark, data_dir).read_spread("sales_fact"), today
    )
