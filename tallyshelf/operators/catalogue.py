"""Catalogue snapshot analysis: change detection, price history, and books missing from a delivery.

Every batch contains a full catalogue snapshot. A *unique listing* is a row whose book id is non-blank and unique
within its batch. A book has at most one per batch, which bounds the size of every per-book window in this module.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    first,
    isnull,
    lag,
    lead,
    max_by,
    posexplode,
    row_number,
    some,
    struct,
    when,
)

from tallyshelf.functions.evaluation import evaluate_all_once
from tallyshelf.functions.text import to_date, to_number, rtrim_columns, rtrim_column
from tallyshelf.operators.fact import BOOK_KEY
from tallyshelf.operators.joins import skew_join
from tallyshelf.schemas import BOOKS, LONG, schema
from tallyshelf.session import create_control_df
from tallyshelf.sources.scratch import materialize

_PREVIOUS, _CURRENT = 1, 2
_IN_BOTH = _PREVIOUS | _CURRENT


def listings(books: DataFrame) -> DataFrame:
    """Return the trimmed catalogue rows that have a non-blank book id."""
    return books.withColumns(rtrim_columns(BOOKS.columns)).filter("book_id != ''")


def get_unique_listings(books: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``batch_id``, ``book_id`` and the given trimmed columns of every unique listing."""
    return (
        listings(books)
        .groupBy(*BOOK_KEY)
        .agg(count("*").alias("copies"), first(struct(*columns)).alias("listing"))
        .filter("copies = 1")
        .select(*BOOK_KEY, "listing.*")
    )


def get_latest_listings(books: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``book_id`` and the given columns of each book's latest unique listing."""
    latest = max_by(struct(*columns), "batch_id").alias("listing")
    return (
        get_unique_listings(books, columns)
        .groupBy("book_id")
        .agg(latest)
        .select("book_id", "listing.*")
    )


def detect_catalogue_changes(books: DataFrame) -> DataFrame:
    """Return the books ``added``, ``removed`` or ``changed`` between consecutive catalogue snapshots.

    A column has changed if its set of values for the book differs. Sets are compared by grouping on the value,
    never by collecting them. Whole rows are compared first, and only books that differ are unpivoted by column.
    """
    batch_ids = sorted(
        row.batch_id for row in books.select("batch_id").distinct().collect()
    )
    batch_mapping = [
        {
            "listed_in": listed_in,
            "batch_id": current,
            "previous_batch": previous,
            "side": side,
        }
        for previous, current in zip(batch_ids, batch_ids[1:])
        for listed_in, side in ((previous, _PREVIOUS), (current, _CURRENT))
    ]
    mapping_schema = schema(
        listed_in=LONG, batch_id=LONG, previous_batch=LONG, side=LONG
    )
    snapshots = (
        listings(books)
        .withColumnRenamed("batch_id", "listed_in")
        .join(
            create_control_df(books.sparkSession, batch_mapping, mapping_schema),
            "listed_in",
        )
    )

    key_cols = ["batch_id", "previous_batch", "book_id"]
    value_cols = [name for name in BOOKS.columns if name != "book_id"]
    side_mask = bit_or("side").alias("side")
    changed_keys = (
        snapshots.groupBy(*BOOK_KEY, *value_cols)
        .agg(side_mask)
        .filter(col("side") != _IN_BOTH)
    )
    changed_keys = materialize(changed_keys.select(*BOOK_KEY), "differing-books")
    column_diffs = (
        skew_join(snapshots, changed_keys.distinct(), BOOK_KEY, "left_semi")
        .select(
            *key_cols, "side", posexplode(array(*value_cols)).alias("position", "value")
        )
        .groupBy(*key_cols, "position", "value")
        .agg(side_mask)
        .groupBy(*key_cols)
        .agg(
            side_mask,
            *[
                expr(f"some(position = {i} AND side != {_IN_BOTH}) AS {c}")
                for i, c in enumerate(value_cols)
            ],
        )
    )
    side = col("side")
    change_type = (
        when(side == _CURRENT, "added")
        .when(side == _PREVIOUS, "removed")
        .otherwise("changed")
    )
    changed_columns = concat_ws(",", *[when(col(name), name) for name in value_cols])
    return column_diffs.filter(changed_columns != "").select(
        *key_cols,
        change_type.alias("change_type"),
        when(side == _IN_BOTH, changed_columns).alias("changed_columns"),
    )


def price_history(books: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of batches with the same net price and tax rate for a book.

    A batch without a parseable unique listing of the book neither closes nor opens a version.
    """
    book_window = Window.partitionBy("book_id").orderBy("batch_id")
    unbounded_window = book_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    pricing = struct(
        to_number("netto_value").alias("net_price"), to_number("vat").alias("vat")
    )
    next_start = coalesce(lead("listing_no").over(book_window), col("all_listings") + 1)
    return (
        get_unique_listings(books, ["netto_value", "vat"])
        .select(*BOOK_KEY, pricing.alias("terms"))
        .filter("terms.net_price IS NOT NULL AND terms.vat IS NOT NULL")
        .withColumns(
            {
                "previous": lag("terms").over(book_window),
                "listing_no": row_number().over(book_window),
                "all_listings": count("*").over(unbounded_window),
            }
        )
        .filter("terms IS DISTINCT FROM previous")
        .select(
            "book_id",
            row_number().over(book_window).alias("version_no"),
            "terms.*",
            col("batch_id").alias("from_batch"),
            lead("batch_id").over(book_window).alias("to_batch"),
            (next_start - col("listing_no")).alias("listings"),
        )
    )


def _count_days_up_to_sql(
    date_expr: str, epoch_days: Sequence[int], offset: int = 0
) -> str:
    """Build a SQL binary search that counts the ascending ``epoch_days`` on or before ``date_expr``."""
    if not epoch_days:
        return str(offset)
    mid = len(epoch_days) // 2
    left_sql = _count_days_up_to_sql(date_expr, epoch_days[:mid], offset)
    right_sql = _count_days_up_to_sql(
        date_expr, epoch_days[mid + 1 :], offset + mid + 1
    )
    return f"if(unix_date({date_expr}) < {epoch_days[mid]}, {left_sql}, {right_sql})"


def compare_prices_at_sale_date(
    sales: DataFrame, books: DataFrame, batches: DataFrame
) -> DataFrame:
    """Compare each sale's price with the first catalogue that was delivered after its sale date.

    Delivery dates split time into numbered periods, and a listing covers the periods since the book's previous
    listing. This turns the as-of join into an equi-join on book and period: each sale matches at most one listing,
    and a best seller's sales are distributed by period, which reduces skew.
    """
    delivery_days = sorted(
        {
            day
            for (day,) in batches.selectExpr("unix_date(date(delivered_at))")
            .dropna()
            .collect()
        }
    )
    delivery_window = Window.partitionBy("book_id").orderBy("delivered_at", "batch_id")
    prices_by_period = (
        get_unique_listings(books, ["netto_value"])
        .withColumn("list_price", to_number("netto_value"))
        .filter("list_price IS NOT NULL")
        .join(
            batches.withColumn(
                "until",
                expr(_count_days_up_to_sql("date(delivered_at)", delivery_days)),
            ),
            "batch_id",
        )
        .withColumn("since", lag("until", default=0).over(delivery_window))
        .filter("since < until")
        .selectExpr(
            "book_id",
            "batch_id AS list_batch",
            "list_price",
            "explode(sequence(since, until - 1)) AS period",
        )
    )
    parsed_columns = evaluate_all_once(
        rtrim_column("sales_id").alias("sales_id"),
        rtrim_column("book_id").alias("book_id"),
        to_date("sale_date").alias("sale_date"),
        to_number("unit_price").alias("unit_price"),
    )
    parsed_sales = sales.select("batch_id", parsed_columns).dropna()
    sales_with_period = parsed_sales.withColumn(
        "period", expr(_count_days_up_to_sql("sale_date", delivery_days))
    )
    return skew_join(
        sales_with_period, prices_by_period, ["book_id", "period"], "left"
    ).selectExpr(
        *parsed_sales.columns,
        "list_batch",
        "list_price",
        "unit_price = list_price AS price_agrees",
    )


def recover_orphan_sales(sales: DataFrame, books: DataFrame) -> DataFrame:
    """Look up the country and tax rate for each sale whose book is missing from its batch's catalogue.

    Values come from the book's next unique listing (``listed_later``), falling back to its last (``withdrawn``).
    The lookup runs once per batch and book, regardless of the number of sales.
    """
    sales = sales.select("batch_id", "sales_id", "book_id").withColumns(
        rtrim_columns(["sales_id", "book_id"])
    )
    book_keys = sales.selectExpr(*BOOK_KEY, "false AS listed").union(
        listings(books).selectExpr(*BOOK_KEY, "true")
    )
    missing_books = (
        book_keys.groupBy(*BOOK_KEY)
        .agg(some("listed").alias("listed"))
        .filter("NOT listed")
    )
    book_window = Window.partitionBy("book_id").orderBy("batch_id")
    source_listings = get_unique_listings(books, ["country", "vat"]).select(
        "book_id",
        col("batch_id").alias("source_batch"),
        lag("batch_id").over(book_window).alias("earlier"),
        lead("batch_id").over(book_window).alias("later"),
        "country",
        "vat",
    )
    is_next_or_last = "(earlier IS NULL OR earlier < batch_id) AND (batch_id < source_batch OR later IS NULL)"
    status = (
        when(isnull("source_batch"), "unknown")
        .when(expr("source_batch > batch_id"), "listed_later")
        .otherwise("withdrawn")
    )
    recovered = skew_join(
        missing_books, source_listings, ["book_id"], "left", where=is_next_or_last
    ).select(*BOOK_KEY, status.alias("status"), "source_batch", "country", "vat")
    return skew_join(sales, materialize(recovered, "missing-books"), BOOK_KEY)


def find_unsold_books(books: DataFrame, sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the books in the latest catalogue that appear in neither the fact table nor the staged sales."""
    (latest_batch,) = books.agg(F.max("batch_id")).first()
    sold_ids = (
        fact.select("book_id").union(sales.select(rtrim_column("book_id"))).distinct()
    )
    all_listings = listings(books)
    unsold = (
        all_listings.filter(col("batch_id") == latest_batch)
        .groupBy("book_id")
        .agg(F.min("title").alias("title"))
        .join(sold_ids, "book_id", "left_anti")
    )
    listing_stats = all_listings.groupBy("book_id").agg(
        F.min("batch_id").alias("first_batch"),
        count_distinct("batch_id").alias("batches"),
    )
    return unsold.join(listing_stats, "book_id")
