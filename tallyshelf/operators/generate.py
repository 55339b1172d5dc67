"""Generate valid synthetic feeds of any size. Output is deterministic for a given seed, regardless of partitioning."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, date_sub, lit

from tallyshelf.functions.amounts import gross_amount, net_amount
from tallyshelf.functions.draws import random_int_between, random_choice, permute_id
from tallyshelf.functions.text import MAX_ID, to_number
from tallyshelf.operators.joins import skew_join
from tallyshelf.schemas import BOOKS, CLIENT_KEY, SALES

# Values and ranges that the generated feeds are sampled from.
COUNTRIES = ("PL", "ENG")
NUM_GENRES = 7
NUM_AUTHORS = 10
PRICE_CENTS_RANGE = (1_000, 5_000)
TAX_RATE = Decimal("0.23")
TAX_ID_RANGE = (1_000_000_000, MAX_ID)
QUANTITY_RANGE = (1, 10)
DAYS_AGO_RANGE = (1, 365)

_ROWS_PER_TASK = 5_000_000


def _range_df(
    spark: SparkSession, start: int, num_rows: int, column_name: str
) -> DataFrame:
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    return spark.range(start, start + num_rows, numPartitions=num_partitions).toDF(
        column_name
    )


def _prefixed_label(prefix: str, number: Column | str) -> Column:
    return concat(lit(f"{prefix} "), number)


def _cast_to_string(columns: list[str]) -> list[str]:
    return [f"CAST({name} AS string) AS {name}" for name in columns]


def _client_columns(seed: int) -> dict[str, Column]:
    tax_id = random_int_between(*TAX_ID_RANGE, "client_no", seed, "tax id")
    return {
        "client_name": _prefixed_label("Client", "client_no"),
        "client_nip": tax_id.cast("string"),
    }


def generate_books(spark: SparkSession, num_books: int, seed: int) -> DataFrame:
    """Generate a book catalogue with ids from 1 to ``num_books``."""
    price = random_int_between(*PRICE_CENTS_RANGE, "book_id", seed, "price") * Decimal(
        "0.01"
    )
    columns = {
        "title": _prefixed_label("Book", "book_id"),
        "author": _prefixed_label(
            "Author", random_int_between(1, NUM_AUTHORS, "book_id", seed, "author")
        ),
        "genre": _prefixed_label(
            "Genre", random_int_between(1, NUM_GENRES, "book_id", seed, "genre")
        ),
        "descr": _prefixed_label("A short description of book", "book_id"),
        "country": random_choice(COUNTRIES, "book_id", seed, "country"),
        "netto_value": price,
        "vat": lit(TAX_RATE),
        "brutto_value": gross_amount(price, lit(TAX_RATE)),
    }
    return (
        _range_df(spark, 1, num_books, "book_id")
        .withColumns(columns)
        .selectExpr(*_cast_to_string(BOOKS.columns))
    )


def generate_clients(spark: SparkSession, num_clients: int, seed: int) -> DataFrame:
    """Generate the clients that ``generate_sales`` samples from, numbered from 0 and each with one tax id."""
    return (
        _range_df(spark, 0, num_clients, "client_no")
        .withColumns(_client_columns(seed))
        .select(*CLIENT_KEY)
    )


def generate_sales(
    spark: SparkSession,
    num_sales: int,
    num_books: int,
    num_clients: int,
    today: date,
    seed: int,
) -> DataFrame:
    """Generate sales, numbered by ``row_no``, that pass every rule against ``generate_books`` with the same seed."""
    if num_sales > MAX_ID:
        raise ValueError(f"a feed cannot hold more than {MAX_ID} distinct sale ids")
    if num_sales and not (num_books and num_clients):
        raise ValueError("sales need at least one book and one client")

    days_ago = random_int_between(*DAYS_AGO_RANGE, "row_no", seed, "day").cast("int")
    base_sales = _range_df(spark, 1, num_sales, "row_no").withColumns(
        {
            "sales_id": permute_id("row_no", seed),
            "sale_date": date_sub(lit(today), days_ago),
            "client_no": random_int_between(
                0, num_clients - 1, "row_no", seed, "client"
            ),
            "book_id": random_int_between(1, num_books, "row_no", seed, "book").cast(
                "string"
            ),
            "quantity_sold": random_int_between(
                *QUANTITY_RANGE, "row_no", seed, "quantity"
            ).cast("int"),
        }
    )
    book_prices = generate_books(spark, num_books, seed).select(
        "book_id",
        col("netto_value").alias("unit_price"),
        to_number("netto_value").alias("price"),
        to_number("vat").alias("rate"),
    )
    net = net_amount(col("price"), col("quantity_sold"))
    return (
        skew_join(base_sales, book_prices, ["book_id"])
        .withColumns(_client_columns(seed))
        .withColumns(
            {"netto_value": net, "brutto_value": gross_amount(net, col("rate"))}
        )
        .selectExpr("row_no", *_cast_to_string(SALES.columns))
    )
