"""Read a directory of input tables, each a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyshelf import schemas
from tallyshelf.operators.deliveries import Deliveries
from tallyshelf.sources.files import Location
from tallyshelf.sources.store import Table
from tallyshelf.sources.warehouse import Warehouse

SCHEMAS = {
    "feed_batches": schemas.BATCHES_SCHEMA,
    "books_feed": schemas.schema(schemas.BOOKS.schema, batch_id=schemas.LONG),
    "sales_feed": schemas.schema(schemas.SALES.schema, batch_id=schemas.LONG),
    "file_drops": schemas.DROPS_SCHEMA,
    "books_file_lines": schemas.LINES_SCHEMA,
    "sales_file_lines": schemas.LINES_SCHEMA,
    "sales_fact": schemas.FACT_SCHEMA,
    "error_logs": schemas.LOG_HEADERS_SCHEMA,
    "error_log_details": schemas.LOG_DETAILS_SCHEMA,
}

_MIN_ROWS_PER_TASK = 25_000
_MIN_SPLIT_BYTES = 4 << 20
# By default, a file stream permanently skips any file more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "3650000d"


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in a directory using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def read_spread(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning it if needed for parallelism.

        Spark splits files by size and never within a row group, so a single file can leave most cores idle. Only
        a single-file table with too few splits is repartitioned; other tables are read without a shuffle.
        """
        df = self.read(name)
        location = Location(self.spark, self.path(name))
        if not location.is_file():
            return df
        row_group_sizes = location.parquet_row_groups()
        num_tasks = min(
            self.spark.sparkContext.defaultParallelism,
            sum(row_group_sizes) // _MIN_ROWS_PER_TASK,
        )
        num_splits = min(len(row_group_sizes), 1 + location.size() // _MIN_SPLIT_BYTES)
        return df.repartition(num_tasks) if num_tasks > 2 * num_splits else df

    def stream(self, name: str, bytes_per_trigger: int = 1 << 40) -> DataFrame:
        """Read a table as a file stream, including late or old files. A large backlog is split into micro-batches."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        reader = reader.options(
            maxBytesPerTrigger=bytes_per_trigger, maxFileAge=_UNLIMITED_FILE_AGE
        )
        # The file stream source accepts a single file only as a glob pattern.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")

    def feeds(self) -> tuple[DataFrame, DataFrame]:
        """Return the staged sales and books, including batches not listed in ``feed_batches``."""
        return self.read_spread("sales_feed"), self.read_spread("books_feed")

    def deliveries(self, spread: bool = True) -> Deliveries:
        """Return the batch list and both feeds. Disable ``spread`` to avoid a shuffle for counts or key-only reads."""
        read_feed = self.read_spread if spread else self.read
        return Deliveries(
            self.read("feed_batches"), read_feed("books_feed"), read_feed("sales_feed")
        )

    def warehouse(self, *tables: Table, root: str | None = None) -> Warehouse:
        """Open the warehouse at ``root``, or a temporary one. If it is new, seed ``tables`` from this dataset."""
        return Warehouse(
            self.spark, root, adopt={table: self.path(table.name) for table in tables}
        )
