"""Transform staged string columns into typed fact rows.

A *pair* is a sale joined to a catalogue row, or *listing*, on batch and non-blank book id. A sale with no
matching book produces no pair, and a book that is listed twice produces two. A pair is *valid* (``fit`` in column
names) if all its values can be cast to the fact schema.

Only functions that return pairs perform the row-level join. The others use ``with_book``, which joins a one-row
summary of the book's listings, so that a heavily duplicated book does not cause join fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    every,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tallyshelf.functions.evaluation import evaluate_once
from tallyshelf.functions.text import (
    is_blank,
    is_number,
    exceeds_max_length,
    month_key,
    to_date,
    to_number,
    rtrim_columns,
    rtrim_column,
)
from tallyshelf.operators.joins import skew_join
from tallyshelf.schemas import BOOKS, FACT_COLUMNS, FACT_SCHEMA, SALES, Field

BOOK_KEY = ("batch_id", "book_id")
AMOUNT_COLUMNS = ("unit_price", "netto_value", "vat", "brutto_value")

# Fact fields that are looked up from the book.
_BOOK_TERM_FIELDS = (BOOKS.field("country"), BOOKS.field("vat"))


def _cast_failure_reason(field: Field) -> Column:
    """Return the reason an untrimmed field cannot be cast to the fact schema, or null if it can."""
    reason = when(is_blank(field.name), "blank").when(
        exceeds_max_length(field.name, field.width), "too_wide"
    )
    if field.name == "sale_date":
        return reason.when(isnull(to_date(field.name)), "not_a_date")
    if field.name in AMOUNT_COLUMNS:
        return reason.when(~is_number(field.name), "not_a_number")
    return reason


def _is_castable(fields: tuple[Field, ...]) -> Column:
    return isnull(coalesce(*map(_cast_failure_reason, fields)))


def _build_terms_struct() -> Column:
    return struct("country", to_number("vat", "decimal(18,2)").alias("vat"))


def trim_sales(sales: DataFrame) -> DataFrame:
    """Right-trim the sales fields and add ``fit``, which is true if they can all be cast to the fact schema."""
    return sales.withColumns(
        {"fit": _is_castable(SALES.fields), **rtrim_columns(SALES.columns)}
    )


def summarise_books(books: DataFrame) -> DataFrame:
    """Aggregate listings into one row per batch and book, for joining to sales.

    ``terms`` is the maximum (country, tax rate) struct among the valid listings. Spark prunes any aggregates
    that the caller does not use.
    """
    listings = books.filter(~is_blank("book_id")).withColumns(
        {
            "fit": _is_castable(_BOOK_TERM_FIELDS),
            **rtrim_columns(["book_id", "country", "netto_value"]),
        }
    )
    return listings.groupBy(*BOOK_KEY).agg(
        count("*").alias("listings"),
        count_if("fit").alias("fit_listings"),
        F.max(when(col("fit"), _build_terms_struct())).alias("terms"),
        F.min("netto_value").alias("least_price"),
        F.max("netto_value").alias("greatest_price"),
        every(is_number("vat")).alias("rates_readable"),
        F.min(to_number("vat")).alias("least_rate"),
        F.max(to_number("vat")).alias("greatest_rate"),
    )


def get_valid_terms(books: DataFrame) -> DataFrame:
    """Return the distinct ``terms`` of the valid listings for each batch and book."""
    listings = books.filter(_is_castable(_BOOK_TERM_FIELDS)).withColumns(
        rtrim_columns(["book_id", "country"])
    )
    return listings.select(*BOOK_KEY, _build_terms_struct().alias("terms")).distinct()


def with_book(trimmed_sales: DataFrame, books: DataFrame) -> DataFrame:
    """Left join the ``summarise_books`` columns to each sale. Both listing counts are 0 for unmatched sales."""
    joined = skew_join(trimmed_sales, summarise_books(books), BOOK_KEY, "left")
    return joined.fillna(0, ["listings", "fit_listings"])


def cast_to_fact_schema(df: DataFrame) -> DataFrame:
    """Cast valid, trimmed sales that include their book's ``terms`` to the fact schema.

    Amounts are rounded to two decimal places and never recomputed. Ids and the quantity remain strings.
    """
    cast_columns = ("sale_date", "unit_price", "netto_value", "brutto_value")
    return df.withColumns(
        {
            "country": col("terms.country"),
            "vat": col("terms.vat"),
            "sale_month": month_key("sale_date"),
            **{
                name: col(name).try_cast(FACT_SCHEMA[name].dataType)
                for name in cast_columns
            },
        }
    )


def _build_fact_rows(trimmed_sales: DataFrame, books: DataFrame) -> DataFrame:
    """Build one fact row, with its ``batch_id``, per pair. All input sales and books must be valid."""
    listings = books.withColumns(rtrim_columns(["book_id", "country"])).filter(
        "book_id != ''"
    )
    pairs = skew_join(
        trimmed_sales,
        listings.select(*BOOK_KEY, _build_terms_struct().alias("terms")),
        BOOK_KEY,
    )
    return cast_to_fact_schema(pairs).select("batch_id", *FACT_COLUMNS)


def fit_pairs(sales: DataFrame, books: DataFrame) -> DataFrame:
    """Return one fact row, with its ``batch_id``, per valid pair. Invalid pairs are dropped."""
    valid_sales = (
        trim_sales(sales).withColumn("fit", evaluate_once(col("fit"))).filter("fit")
    )
    return _build_fact_rows(valid_sales, books.filter(_is_castable(_BOOK_TERM_FIELDS)))


def _find_field_errors(
    df: DataFrame, fields: tuple[Field, ...], id_columns: list[str]
) -> DataFrame:
    checks = [
        struct(
            lit(field.name).alias("column_name"),
            _cast_failure_reason(field).alias("problem"),
            rtrim_column(field.name).alias("bad_value"),
        )
        for field in fields
    ]
    errors = df.select("batch_id", *id_columns, inline(array(*checks))).filter(
        "problem IS NOT NULL"
    )
    return errors.withColumns(rtrim_columns(id_columns)).filter("book_id != ''")


def find_cast_failures(sales: DataFrame, books: DataFrame) -> DataFrame:
    """Return one row per pair and field that cannot be cast to the fact schema.

    Each side is filtered to its invalid fields before the join, so valid pairs are never built.
    """
    sale_id_columns = ["book_id", "sales_id"]
    all_sales = sales.select("batch_id", *sale_id_columns).withColumns(
        rtrim_columns(sale_id_columns)
    )
    all_listings = books.select("batch_id", rtrim_column("book_id").alias("book_id"))
    sale_errors = skew_join(
        _find_field_errors(sales, SALES.fields, sale_id_columns), all_listings, BOOK_KEY
    )
    book_errors = skew_join(
        all_sales, _find_field_errors(books, _BOOK_TERM_FIELDS, ["book_id"]), BOOK_KEY
    )
    return sale_errors.unionByName(book_errors).select(
        "batch_id", "sales_id", "column_name", "problem", "bad_value"
    )


def find_key_conflicts(sales: DataFrame, books: DataFrame) -> DataFrame:
    """Return the sale ids with multiple pairs in one batch, which would violate the fact table's primary key."""
    cause = (
        when(col("sale_rows") == 1, "repeated_book")
        .when(col("sale_rows") == col("pairs"), "repeated_sale")
        .otherwise("both")
    )
    return (
        skew_join(
            sales.withColumns(rtrim_columns(["sales_id", "book_id"])),
            summarise_books(books),
            BOOK_KEY,
        )
        .groupBy("batch_id", "sales_id")
        .agg(F.sum("listings").alias("pairs"), count("*").alias("sale_rows"))
        .filter("pairs > 1")
        .withColumn("cause", cause)
    )
