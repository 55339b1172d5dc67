"""Explicit schemas for all feeds and tables. The library never uses schema inference."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the columns of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Field:
    """A string field of a feed. ``width`` is its maximum length in characters."""

    name: str
    width: int
    may_be_blank: bool = False


@dataclass(frozen=True)
class Feed:
    """A tab-separated feed: its name and its fields in file order."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def header(self) -> str:
        return "\t".join(self.columns)

    @property
    def schema(self) -> StructType:
        return schema(**dict.fromkeys(self.columns, TEXT))

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


# The two feed formats: field names in file order, with their maximum lengths.
BOOKS = Feed(
    "books",
    (
        Field("book_id", 50),
        Field("title", 100),
        Field("author", 100),
        Field("genre", 100, may_be_blank=True),
        Field("descr", 100, may_be_blank=True),
        Field("country", 50),
        Field("netto_value", 50),
        Field("vat", 50),
        Field("brutto_value", 50),
    ),
)
SALES = Feed(
    "sales",
    (
        Field("sales_id", 50),
        Field("sale_date", 10),
        Field("client_name", 50),
        Field("client_nip", 20),
        Field("book_id", 50),
        Field("quantity_sold", 50),
        Field("unit_price", 50),
        Field("netto_value", 50),
        Field("brutto_value", 50),
    ),
)

# There is no client dimension table, so clients are identified by a composite key of name and tax id.
CLIENT_KEY = ("client_name", "client_nip")

BATCHES_SCHEMA = schema(batch_id=LONG, delivered_at=TimestampNTZType())
DROPS_SCHEMA = schema(drop_id=LONG, delivered_at=TimestampNTZType())
LINES_SCHEMA = schema(
    drop_id=LONG, file_name=TEXT, line_no=LONG, line_bytes=BinaryType()
)

FACT_SCHEMA = schema(
    sales_id=TEXT,
    country=TEXT,
    sale_month=TEXT,
    sale_date=DateType(),
    client_name=TEXT,
    client_nip=TEXT,
    book_id=TEXT,
    quantity_sold=TEXT,
    unit_price=MONEY,
    netto_value=MONEY,
    vat=MONEY,
    brutto_value=MONEY,
)
FACT_COLUMNS = tuple(FACT_SCHEMA.names)

LOG_HEADERS_SCHEMA = schema(
    error_log_id=LONG,
    error_description=TEXT,
    error_date=TimestampNTZType(),
    username=TEXT,
    hostname=TEXT,
)
LOG_DETAILS_SCHEMA = schema(error_log_id=LONG, error_description=TEXT)
