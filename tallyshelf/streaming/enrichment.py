"""Enrich streaming sales by joining them to the books stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from tallyshelf.functions.text import rtrim_columns
from tallyshelf.operators.fact import BOOK_KEY
from tallyshelf.operators.joins import skew_join
from tallyshelf.schemas import BOOKS, LONG, SALES, TEXT, schema
from tallyshelf.sources.store import Snapshot, TableStore, Table, Transaction
from tallyshelf.streaming.sink import start_stream

_JOIN_KEY_SCHEMA = schema(batch_id=LONG, book_id=TEXT)
_SALE_FIELDS_SCHEMA = schema(sales_id=TEXT, unit_price=TEXT)
_BOOK_FIELDS_SCHEMA = schema(country=TEXT, vat=TEXT, book_price=TEXT)

# Join state: every sale and book received so far. Each row populates either the sale columns or the book columns.
ARRIVALS = Table(
    "feed_arrivals",
    schema(_JOIN_KEY_SCHEMA, _SALE_FIELDS_SCHEMA, _BOOK_FIELDS_SCHEMA),
    partition_by="batch_id",
)
ENRICHED_SALES = Table(
    "enriched_sales",
    schema(
        schema(batch_id=LONG, sales_id=TEXT, book_id=TEXT, unit_price=TEXT),
        _BOOK_FIELDS_SCHEMA,
        price_matches=BooleanType(),
    ),
)


def _join_sales_to_books(sales_source: DataFrame, books_source: DataFrame) -> DataFrame:
    sales = sales_source.filter("sales_id IS NOT NULL").select(
        *BOOK_KEY, *_SALE_FIELDS_SCHEMA.names
    )
    books = books_source.filter("sales_id IS NULL").select(
        *BOOK_KEY, *_BOOK_FIELDS_SCHEMA.names
    )
    return skew_join(sales, books, BOOK_KEY).withColumn(
        "price_matches", expr("unit_price = book_price")
    )


def _append_enriched_sales(update: Transaction, arrived: DataFrame) -> None:
    base_snapshot = Snapshot(update.spark, update.root, update.version)
    arrived = update.append(ARRIVALS, arrived)
    existing = base_snapshot.read(
        ARRIVALS, update.partitions_changed_since(base_snapshot, ARRIVALS)
    )
    update.append_merging(
        ENRICHED_SALES,
        _join_sales_to_books(arrived, existing.union(arrived)).union(
            _join_sales_to_books(existing, arrived)
        ),
    )


def enrich_arrivals(
    sales: DataFrame, books: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append each matching sale and book pair to ``ENRICHED_SALES`` exactly once, as soon as both have arrived.

    Either side can arrive arbitrarily late, so a stream-stream join could never evict state, and would keep all sales
    of a best seller in one skewed state partition. Earlier rows are stored in a table instead, and each micro-batch
    reads back only the ``batch_id`` partitions that it appends to.
    """
    sales = sales.withColumns(rtrim_columns(SALES.columns)).select(
        *BOOK_KEY, *_SALE_FIELDS_SCHEMA.names
    )
    books = books.withColumns(rtrim_columns(BOOKS.columns)).withColumnRenamed(
        "netto_value", "book_price"
    )
    combined = sales.unionByName(
        books.select(*BOOK_KEY, *_BOOK_FIELDS_SCHEMA.names), allowMissingColumns=True
    )
    return start_stream(
        "enrichment",
        combined.filter("book_id != ''"),
        store,
        [ARRIVALS, ENRICHED_SALES],
        _append_enriched_sales,
        every,
    )
