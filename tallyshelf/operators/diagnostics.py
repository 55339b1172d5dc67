"""Diagnostics for validation failures, and data quality checks that the rules do not cover."""

from datetime import date
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    rtrim,
    struct,
    when,
)

from tallyshelf.functions.amounts import NET_TOLERANCE, gross_amount, net_amount
from tallyshelf.functions.text import (
    is_number,
    is_valid_id,
    month_key,
    to_number,
    rtrim_columns,
)
from tallyshelf.operators import rules
from tallyshelf.operators.fact import BOOK_KEY, with_book
from tallyshelf.operators.joins import skew_join
from tallyshelf.schemas import SALES, Feed
from tallyshelf.sources.scratch import materialize


def repeated_sales(sales: DataFrame) -> DataFrame:
    """Return the distinct rows for each sale id that is duplicated within a batch.

    ``copies`` counts identical rows, and ``versions`` above 1 indicates a conflict. Duplicate ids are found
    first, so only their rows are grouped by all nine fields.
    """
    key_columns = ["batch_id", "sales_id"]
    sales = sales.withColumns(rtrim_columns(SALES.columns))
    duplicate_ids = materialize(
        sales.groupBy(*key_columns).count().filter("count > 1").select(*key_columns),
        "repeated-ids",
    )
    variants = (
        skew_join(sales, duplicate_ids, key_columns, "left_semi")
        .groupBy("batch_id", *SALES.columns)
        .agg(count("*").alias("copies"))
    )
    variants = materialize(variants, "repeated-sales")
    return skew_join(
        variants,
        variants.groupBy(*key_columns).agg(count("*").alias("versions")),
        key_columns,
    )


def find_amount_mismatches(sales: DataFrame, books: DataFrame) -> DataFrame:
    """Return actual and expected amounts for each sale and listing that fail the price, net or gross rule.

    The cost scales with the size of the result. Sales are first checked against their book's summary, failing sales
    are then checked against its distinct prices and rates, and only failing combinations are expanded per listing.
    """
    amount_rules = (
        rules.SALES_PRICE_MATCHES,
        rules.SALES_NET_RECONCILES,
        rules.SALES_GROSS_RECONCILES,
    )
    flagged_sales = with_book(
        sales.withColumns(rtrim_columns(SALES.columns)), books
    ).filter(reduce(or_, [rule.offends() for rule in amount_rules]))
    flagged_sales = materialize(
        flagged_sales.select("batch_id", *SALES.columns, "listings"), "suspect-sales"
    )

    pricing_columns = ["book_id", "book_price", "vat"]
    listings = books.withColumnRenamed("netto_value", "book_price").select(
        "batch_id", *pricing_columns
    )
    listings = listings.withColumns(rtrim_columns(pricing_columns)).filter(
        "book_id != ''"
    )
    mismatch_flags = {
        "price_wrong": expr("vat IS NOT NULL AND unit_price != book_price"),
        "net_wrong": rules.net_is_wrong(),
        "gross_wrong": isnotnull("vat") & rules.gross_mismatch(to_number("vat")),
    }
    mismatches = skew_join(flagged_sales, listings.distinct(), BOOK_KEY).filter(
        reduce(or_, mismatch_flags.values())
    )
    return (
        skew_join(mismatches, listings, listings.columns)
        .unionByName(flagged_sales.filter("listings = 0"), allowMissingColumns=True)
        .select(
            "batch_id",
            "sales_id",
            "book_id",
            "quantity_sold",
            "unit_price",
            "book_price",
            "netto_value",
            net_amount(to_number("unit_price"), to_number("quantity_sold")).alias(
                "expected_net"
            ),
            "vat",
            "brutto_value",
            gross_amount(to_number("netto_value"), to_number("vat")).alias(
                "expected_gross"
            ),
        )
        .withColumns(mismatch_flags)
    )


def find_gross_price_mismatches(books: DataFrame) -> DataFrame:
    """Return the catalogue rows whose gross price does not equal their net price plus tax."""
    columns = ["book_id", "netto_value", "vat", "brutto_value"]
    return (
        books.filter(rules.gross_mismatch(to_number("vat")))
        .select("batch_id", *columns)
        .withColumns(rtrim_columns(columns))
        .withColumn(
            "expected_gross", gross_amount(to_number("netto_value"), to_number("vat"))
        )
    )


def profile_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Profile each column per batch: null, blank, numeric and distinct counts, max length and most frequent value."""
    value_counts = (
        df.unpivot("batch_id", feed.columns, "column_name", "sent")
        .groupBy("batch_id", "column_name", rtrim("sent").alias("value"))
        .agg(count("*").alias("rows"), F.max(length("sent")).alias("length"))
    )
    is_non_blank = col("value") != ""
    most_frequent = F.min(
        when(is_non_blank, struct((-col("rows")).alias("rarity"), "value"))
    )

    def row_count_if(condition):
        return when(condition, col("rows")).otherwise(0)

    return value_counts.groupBy(
        lit(feed.name).alias("feed"), "batch_id", "column_name"
    ).agg(
        F.sum("rows").alias("row_count"),
        F.sum(row_count_if(isnull("value"))).alias("null_rows"),
        F.sum(row_count_if(~is_non_blank)).alias("blank_rows"),
        F.sum(row_count_if(is_number("value"))).alias("number_rows"),
        count_if(is_non_blank).alias("distinct_values"),
        F.max("length").alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.max(row_count_if(is_non_blank)).alias("top_rows"),
    )


def find_invalid_fact_rows(fact: DataFrame, today: date) -> DataFrame:
    """Return one row per fact row and failed check. Invalid rows can exist because validation may not block a load."""
    net_diff = F.abs(col("netto_value") - col("unit_price") * col("quantity"))
    checks = {
        "bad_id": ~is_valid_id("sales_id"),
        "future_date": col("sale_date") >= today,
        "wrong_month": col("sale_month") != month_key("sale_date"),
        "bad_nip": ~col("client_nip").rlike(r"^[0-9]{10}\z"),
        "bad_quantity": isnull("quantity"),
        "wrong_net": net_diff > Decimal(str(NET_TOLERANCE)),
        "wrong_gross": expr("brutto_value != round(netto_value * (1 + vat), 2)"),
    }
    failed_checks = array(
        *[when(condition, check_name) for check_name, condition in checks.items()]
    )
    return (
        fact.withColumn("quantity", to_number("quantity_sold"))
        .select("sales_id", explode(failed_checks).alias("problem"))
        .filter("problem IS NOT NULL")
    )
