"""Plans that read, stage, export and generate feed files."""

import uuid
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import BooleanType, IntegerType

from tallyshelf.jobs import load
from tallyshelf.operators import generate
from tallyshelf.operators.constraints import find_constraint_violations
from tallyshelf.operators.lines import parse_feed_rows, inspect_files
from tallyshelf.schemas import BOOKS, CLIENT_KEY, LONG, SALES, TEXT, schema
from tallyshelf.session import create_control_df, run_concurrently
from tallyshelf.sources import feed_files
from tallyshelf.sources.catalog import CORE_TABLES, Database
from tallyshelf.sources.dataset import Dataset
from tallyshelf.sources.scratch import new_scratch_path
from tallyshelf.sources.warehouse import STAGING


def read_books_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw catalogue file lines into nine string columns."""
    return parse_feed_rows(
        Dataset(spark, data_dir).read_spread("books_file_lines"), BOOKS
    )


def read_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw sales file lines into nine string columns."""
    return parse_feed_rows(
        Dataset(spark, data_dir).read_spread("sales_file_lines"), SALES
    )


def rejected_feed_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the lines that fail a load, with rejection reasons so the sender can fix them."""
    dataset = Dataset(spark, data_dir)
    lines_by_feed = {
        BOOKS: dataset.read_spread("books_file_lines"),
        SALES: dataset.read_spread("sales_file_lines"),
    }
    return load.quarantine_lines(
        dataset.warehouse(root=output_dir), lines_by_feed
    ).drop("line_bytes")


def feed_encoding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's encoding, line endings and header validity."""
    dataset = Dataset(spark, data_dir)
    book_files_df = inspect_files(dataset.read("books_file_lines"), BOOKS)
    return book_files_df.union(inspect_files(dataset.read("sales_file_lines"), SALES))


def stage_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the sales staging table from each file drop in order and return its final contents."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(root=output_dir)
    load.refresh_staging(
        warehouse, SALES, dataset.read("file_drops"), dataset.read("sales_file_lines")
    )
    return warehouse.read(STAGING[SALES])


def staging_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in both feeds that violate a not-null, maximum-length or non-blank constraint."""
    dataset = Dataset(spark, data_dir)
    book_violations_df = find_constraint_violations(dataset.read("books_feed"), BOOKS)
    return book_violations_df.union(
        find_constraint_violations(dataset.read("sales_feed"), SALES)
    )


def export_sales_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the sales as tab-separated files, one directory per batch, and return the written records."""
    sales_df = Dataset(spark, data_dir).read("sales_feed")
    export_path = feed_files.export_batches(
        sales_df, SALES, output_dir or new_scratch_path(spark, "export")
    )
    return feed_files.read_exported_records(spark, export_path)


def generate_books_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 1
) -> DataFrame:
    """Generate and write a valid synthetic catalogue matching the fact table's distinct book count."""
    book_count = (
        Dataset(spark, data_dir).read("sales_fact").select("book_id").distinct().count()
    )
    books_df = generate.generate_books(spark, book_count, seed)
    feed_files.write_feed(
        books_df, BOOKS, output_dir or new_scratch_path(spark, "generated-books")
    )
    return books_df


def generate_clients(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Generate the synthetic clients used by ``generate_sales_feed``, matching the fact table's client count."""
    client_count = (
        Dataset(spark, data_dir)
        .read("sales_fact")
        .select(*CLIENT_KEY)
        .distinct()
        .count()
    )
    return generate.generate_clients(spark, client_count, seed)


def generate_sales_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 1,
    today: date = date(2025, 1, 1),
) -> DataFrame:
    """Generate and write valid synthetic sales matching the fact table's sale, book and client counts."""
    fact_df = Dataset(spark, data_dir).read("sales_fact")
    counts = run_concurrently(
        spark,
        fact_df.count,
        fact_df.select("book_id").distinct().count,
        fact_df.select(*CLIENT_KEY).distinct().count,
    )
    sales_df = generate.generate_sales(spark, *counts, today, seed)
    feed_files.write_feed(
        sales_df, SALES, output_dir or new_scratch_path(spark, "generated-sales")
    )
    return sales_df


def _count_table_rows(database: Database) -> dict[str, int]:
    count_dfs = [
        database.read(table).select(lit(table), count("*")) for table in CORE_TABLES
    ]
    return dict(reduce(DataFrame.union, count_dfs).collect())


def ensure_and_drop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that setup is idempotent: create and populate the tables, rerun setup, drop staging, then rerun again."""
    dataset = Dataset(spark, data_dir)
    staging_sources = {"books_staging": "books_feed", "sales_staging": "sales_feed"}
    database = Database(
        spark, f"tallyshelf_{uuid.uuid4().hex}", new_scratch_path(spark, "database")
    )
    database.ensure_tables()
    try:
        insert_tasks = [
            partial(database.insert, t, dataset.read(staging_sources.get(t, t)))
            for t in CORE_TABLES
        ]
        run_concurrently(spark, *insert_tasks)
        database.ensure_tables()
        counts_after_rerun = _count_table_rows(database)
        for table in 2 * list(staging_sources):
            database.drop_table(table)
        remaining_tables = [table for table in CORE_TABLES if database.has_table(table)]
        database.ensure_tables()
        table_stats = [
            {
                "table_name": table,
                "column_count": len(database.read(table).columns),
                "rows_after_rerun": counts_after_rerun[table],
                "survived_drop": table in remaining_tables,
                "rows_at_end": row_count,
            }
            for table, row_count in _count_table_rows(database).items()
        ]
    finally:
        # This temporary database is backed by scratch storage, so it must not be left in a shared catalog.
        spark.sql("DROP DATABASE IDENTIFIER(:name) CASCADE", {"name": database.name})
    stats_schema = schema(
        table_name=TEXT,
        column_count=IntegerType(),
        rows_after_rerun=LONG,
        survived_drop=BooleanType(),
        rows_at_end=LONG,
    )
    return create_control_df(spark, table_stats, stats_schema)
