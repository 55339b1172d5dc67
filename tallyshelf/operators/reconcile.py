"""Reconcile the source feeds against the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from tallyshelf.functions.text import to_number
from tallyshelf.operators.fact import (
    BOOK_KEY,
    get_valid_terms,
    trim_sales,
    with_book,
    cast_to_fact_schema,
)
from tallyshelf.operators.joins import skew_join
from tallyshelf.schemas import FACT_COLUMNS, FACT_SCHEMA, TEXT, MONEY_TOTAL
from tallyshelf.sources.scratch import materialize

_SALE_VALUE_COLUMNS = [
    name
    for name in FACT_COLUMNS
    if name not in ("sales_id", "brutto_value", "country", "vat")
]


def _encode_sale_values() -> Column:
    """Concatenate ``_SALE_VALUE_COLUMNS`` into one string to reduce shuffle size.

    Length prefixes keep the encoding unambiguous. The result is null if any value is null.
    """
    lengths = [
        f"octet_length({name})"
        for name in _SALE_VALUE_COLUMNS
        if FACT_SCHEMA[name].dataType == TEXT
    ]
    return expr(
        " || ',' || ".join(
            f"string({value})" for value in (*lengths, *_SALE_VALUE_COLUMNS)
        )
    )


def _compare_sales_to_fact(
    matched: DataFrame, books: DataFrame, fact: DataFrame
) -> DataFrame:
    """Return each sale's amounts, pair counts and ``loaded`` flag. Its other values are shuffled only once."""
    source_rows = cast_to_fact_schema(
        matched.withColumn("gross", to_number("brutto_value", "decimal(18,2)"))
    ).select(
        "sales_id",
        "batch_id",
        "gross",
        col("listings").alias("pairs"),
        expr("if(fit, fit_listings, 0) AS fit_pairs"),
        when(expr("fit AND fit_listings > 0"), _encode_sale_values()).alias("own"),
        "country",
        "vat",
        expr("if(fit_listings > 1, book_id, NULL) AS book_id"),
    )
    fact_rows = fact.withColumn("fact_own", _encode_sale_values()).selectExpr(
        "sales_id",
        "fact_own",
        "country AS fact_country",
        "vat AS fact_vat",
        "brutto_value AS fact_gross",
        "batch_id AS fact_batch",
    )
    values_match = "own = fact_own AND gross = fact_gross"
    compared = source_rows.join(fact_rows, "sales_id", "left").selectExpr(
        "sales_id",
        *BOOK_KEY,
        "gross",
        "pairs",
        "fit_pairs",
        "fact_gross",
        "fact_batch",
        f"({values_match} AND country = fact_country AND vat = fact_vat) IS TRUE AS loaded",
        f"if({values_match} AND fit_pairs > 1, struct(fact_country AS country, fact_vat AS vat), NULL) AS terms",
    )
    compared = materialize(compared, "compared-sales")
    # Each sale has the terms of only one listing. If its book has several, the fact row may match a different one.
    valid_terms = get_valid_terms(books).withColumn("loaded", lit(True))
    rechecked = skew_join(
        compared.filter("terms IS NOT NULL").drop("loaded"),
        valid_terms,
        [*BOOK_KEY, "terms"],
        "left",
    )
    return compared.filter("terms IS NULL").unionByName(
        rechecked.fillna(False, "loaded")
    )


def find_unloaded_sales(
    sales: DataFrame,
    books: DataFrame,
    fact: DataFrame,
    matched: DataFrame | None = None,
) -> DataFrame:
    """Return each sale id with no fact row matching a valid pair from its latest batch, with the cause and amounts.

    Sale-listing pairs are never built: a fact row matches if it has the sale's values and a valid listing's terms.
    Pass the ``Load.matched`` of these feeds as ``matched`` to avoid joining the sales to their books again.
    """
    compared = _compare_sales_to_fact(
        with_book(trim_sales(sales), books) if matched is None else matched, books, fact
    )
    unloaded_ids = (
        compared.groupBy("sales_id")
        .agg(
            F.max("batch_id").alias("batch_id"),
            F.max(expr("if(loaded, batch_id, NULL)")).alias("loaded_batch"),
        )
        .filter("batch_id IS DISTINCT FROM loaded_batch")
    )
    cause = (
        when(col("pairs") == 0, "no_book")
        .when(col("fit_pairs") < col("pairs"), "unfit")
        .when(col("pairs") > 1, "key_conflict")
        .otherwise("rolled_back")
    )
    return (
        compared.filter("NOT loaded")
        .groupBy("sales_id", "batch_id", "fact_gross", "fact_batch")
        .agg(
            count("*").alias("sent_rows"),
            F.sum("gross").cast(MONEY_TOTAL).alias("sent_gross"),
            F.sum("pairs").alias("pairs"),
            F.sum("fit_pairs").alias("fit_pairs"),
        )
        .join(unloaded_ids, ["sales_id", "batch_id"])
        .withColumnRenamed("batch_id", "last_batch")
        .withColumns(
            {
                "state": expr("if(fact_gross IS NULL, 'missing', 'outdated')"),
                "cause": cause,
            }
        )
        .select(
            "sales_id",
            "last_batch",
            "state",
            "cause",
            "sent_rows",
            "sent_gross",
            "fact_gross",
            "fact_batch",
        )
    )
