"""Manage the five core tables in a Spark catalog database, for SQL users.

DDL operations are idempotent. Identifiers are bound as parameters and never interpolated into SQL.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.schemas import (
    BOOKS,
    FACT_SCHEMA,
    LOG_DETAILS_SCHEMA,
    LOG_HEADERS_SCHEMA,
    SALES,
)

CORE_TABLES = {
    "books_staging": BOOKS.schema,
    "sales_staging": SALES.schema,
    "sales_fact": FACT_SCHEMA,
    "error_logs": LOG_HEADERS_SCHEMA,
    "error_log_details": LOG_DETAILS_SCHEMA,
}


class Database:
    """A catalog database whose tables are stored under ``location``, or in Spark's warehouse directory by default."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        self.location = location

    def _identifier(self, *parts: str) -> str:
        return ".".join(
            "`" + part.replace("`", "``") + "`" for part in (self.name, *parts)
        )

    def ensure_tables(self) -> None:
        """Create the database and tables if they do not exist. Existing tables are left unchanged."""
        location_clause = " LOCATION :location" if self.location else ""
        params = {"name": self._identifier(), "location": self.location}
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name){location_clause}", params
        )
        for table, schema in CORE_TABLES.items():
            statement = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toDDL()}) USING parquet"
            self.spark.sql(statement, {"name": self._identifier(table)})

    def drop_table(self, table: str) -> None:
        """Drop a table if it exists."""
        self.spark.sql(
            "DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": self._identifier(table)}
        )

    def has_table(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._identifier(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._identifier(table))

    def insert(self, table: str, df: DataFrame) -> None:
        """Append rows unchanged. Columns are matched by name, and extra columns are dropped."""
        df.select(*CORE_TABLES[table].names).write.insertInto(self._identifier(table))
