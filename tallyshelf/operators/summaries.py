"""Totals, rankings and outliers over the sales fact table.

Window functions run only on aggregated rows: the monthly rows of a client or book, or each task's top books.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    get,
    grouping_id,
    isnull,
    lag,
    lit,
    month,
    row_number,
    try_divide,
    year,
    zeroifnull,
)

from tallyshelf.functions.amounts import cents
from tallyshelf.functions.text import to_integer
from tallyshelf.operators.catalogue import get_latest_listings
from tallyshelf.operators.joins import skew_join
from tallyshelf.operators.ordering import with_running_total
from tallyshelf.schemas import CLIENT_KEY, MONEY_TOTAL
from tallyshelf.sources.scratch import materialize

_COUNTRY_MONTH_KEY = ["country", "sale_year", "month_no"]
# Rollup levels, finest first. Each predicate matches an entity's first month within a group at that level.
_ROLLUP_LEVELS = {
    "month": "true",
    "year": "country IS DISTINCT FROM last_country OR sale_year != last_sale_year",
    "country": "country IS DISTINCT FROM last_country",
    "all": "last_country IS NULL",
}
_ROLLUP_MEASURES = (
    "sale_count",
    "units",
    "unreadable_quantities",
    "net",
    "gross",
    "client_count",
    "book_count",
)


def _sales_aggregates() -> list[Column]:
    return [
        count("*").alias("sale_count"),
        F.sum("netto_value").alias("net"),
        F.sum("brutto_value").alias("gross"),
    ]


def compute_vat_totals(fact: DataFrame) -> DataFrame:
    """Compute net, tax and gross totals per country, month and VAT rate.

    ``tax_gap`` is the sum of the tax charged on each sale minus the tax calculated on the net total.
    """
    return (
        fact.groupBy("country", "sale_month", "vat")
        .agg(*_sales_aggregates())
        .withColumns(
            {
                "tax": cents(expr("gross - net")),
                "tax_on_total": cents(expr("net * vat")),
            }
        )
        .withColumn("tax_gap", cents(expr("tax - tax_on_total")))
    )


def _count_first_occurrences(
    sales: DataFrame, entity_cols: Sequence[str], prefix: str
) -> DataFrame:
    """Count, per country and month, the entities that appear for the first time within each rollup level's group.

    Unlike distinct counts, these are additive: summing ``<prefix>_<level>`` over a group's months gives its
    distinct count.
    """
    window = Window.partitionBy(*entity_cols).orderBy(*_COUNTRY_MONTH_KEY)
    months = sales.select(*entity_cols, *_COUNTRY_MONTH_KEY).distinct()
    months = months.withColumns(
        {
            f"last_{column}": lag(column).over(window)
            for column in ("country", "sale_year")
        }
    )
    counts = [
        count_if(expr(is_first)).alias(f"{prefix}_{level}")
        for level, is_first in _ROLLUP_LEVELS.items()
    ]
    return months.groupBy(*_COUNTRY_MONTH_KEY).agg(*counts)


def compute_rollup_totals(fact: DataFrame) -> DataFrame:
    """Compute totals and exact distinct client and book counts by month, year, country and overall.

    A single ``rollup`` with two distinct counts would expand every sale into twelve rows. Instead, every measure
    is pre-aggregated in additive form, so only one row per country and month is rolled up.
    """
    sales = fact.withColumns(
        {
            "sale_year": year("sale_date"),
            "month_no": month("sale_date"),
            "units": to_integer("quantity_sold"),
        }
    )
    totals = sales.groupBy(*_COUNTRY_MONTH_KEY).agg(
        *_sales_aggregates(),
        zeroifnull(F.sum("units")).alias("units"),
        count_if(isnull("units")).alias("unreadable_quantities"),
    )
    monthly = totals.join(
        _count_first_occurrences(sales, CLIENT_KEY, "clients"), _COUNTRY_MONTH_KEY
    )
    monthly = monthly.join(
        _count_first_occurrences(sales, ["book_id"], "books"), _COUNTRY_MONTH_KEY
    )

    def select_by_level(build_expr: Callable[[str], Column]) -> Column:
        """Select the expression for the row's level. ``grouping_id`` has one bit set per rolled-up column."""
        return get(array(*map(build_expr, _ROLLUP_LEVELS)), bit_count(grouping_id()))

    return (
        monthly.rollup(*_COUNTRY_MONTH_KEY)
        .agg(
            select_by_level(lit).alias("level"),
            *[
                F.sum(name).alias(name)
                for name in ("sale_count", "units", "unreadable_quantities")
            ],
            *[F.sum(name).cast(MONEY_TOTAL).alias(name) for name in ("net", "gross")],
            select_by_level(lambda level: F.sum(f"clients_{level}")).alias(
                "client_count"
            ),
            select_by_level(lambda level: F.sum(f"books_{level}")).alias("book_count"),
        )
        .select("level", *_COUNTRY_MONTH_KEY, *_ROLLUP_MEASURES)
    )


def rank_top_books(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` books by net revenue for each country and month, breaking ties by lowest id."""
    rank_window = Window.partitionBy("country", "sale_month").orderBy(
        desc("net"), "book_id"
    )
    return (
        fact.groupBy("country", "sale_month", "book_id")
        .agg(*_sales_aggregates(), count_distinct(*CLIENT_KEY).alias("client_count"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "country",
            "sale_month",
            "place",
            "book_id",
            "net",
            "sale_count",
            "client_count",
        )
    )


def build_monthly_statements(fact: DataFrame) -> DataFrame:
    """Aggregate each client's purchases by month, with a running total and the change since their last active month."""
    client_window = Window.partitionBy(*CLIENT_KEY).orderBy("sale_month")
    return (
        fact.groupBy(*CLIENT_KEY, "sale_month")
        .agg(*_sales_aggregates(), count_distinct("book_id").alias("book_count"))
        .select(
            *CLIENT_KEY,
            "sale_month",
            "sale_count",
            "book_count",
            "gross",
            F.sum("gross").over(client_window).cast(MONEY_TOTAL).alias("running_gross"),
            lag("sale_month").over(client_window).alias("previous_month"),
            (col("gross") - lag("gross").over(client_window))
            .cast(MONEY_TOTAL)
            .alias("gross_change"),
        )
    )


def revenue_by_genre_and_author(fact: DataFrame, books: DataFrame) -> DataFrame:
    """Aggregate revenue by the genre and author in each book's latest unique listing; empty strings if unknown.

    Sales are pre-aggregated by book, so a best seller contributes only one row to the join.
    """
    author_totals = (
        fact.groupBy("book_id")
        .agg(*_sales_aggregates())
        .join(get_latest_listings(books, ["genre", "author"]), "book_id", "left")
        .fillna("", ["genre", "author"])
        .groupBy("genre", "author")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            count("*").alias("book_count"),
            F.sum("net").cast(MONEY_TOTAL).alias("net"),
        )
    )
    author_totals = materialize(author_totals, "author-revenue")
    genre_totals = author_totals.groupBy("genre").agg(
        F.sum("net").cast("double").alias("genre_net")
    )
    share = try_divide(col("net").cast("double"), "genre_net")
    return skew_join(author_totals, genre_totals, ["genre"]).select(
        *author_totals.columns, share.alias("genre_share")
    )


def find_price_outliers(fact: DataFrame) -> DataFrame:
    """Return sales whose unit price deviates from the book's exact lower median by more than 50%."""
    price_counts = fact.groupBy("book_id", "unit_price").agg(count("*").alias("sales"))
    medians = (
        with_running_total(price_counts, ["book_id"], ["unit_price"], col("sales"))
        .filter("2 * running >= total AND 2 * (running - sales) < total")
        .selectExpr("book_id", "unit_price AS median_price", "total AS book_sales")
    )
    is_outlier = "2 * abs(unit_price - median_price) > abs(median_price)"
    outliers = skew_join(fact, medians, ["book_id"], where=is_outlier)
    return outliers.select(
        "sales_id", "book_id", "unit_price", "median_price", "book_sales"
    )
