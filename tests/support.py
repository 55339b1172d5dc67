"""Test data builders and comparison helpers. All names and tax IDs in the tests are fictitious."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyshelf.sources.dataset import SCHEMAS

# A synthetic line truncated after its second field.
TRUNCATED_LINE = b"cut\toff"


def batch(batch_id):
    """Build a batch row. Batch 1 is delivered on 2025-01-08, and later batches follow weekly."""
    return {
        "batch_id": batch_id,
        "delivered_at": datetime(2025, 1, 1, 23, 30) + timedelta(weeks=batch_id),
    }


def drop(drop_id):
    return {"drop_id": drop_id, "delivered_at": batch(drop_id)["delivered_at"]}


def book(book_id="1", batch_id=1, **overrides):
    """Build a catalogue row that passes all validation rules by default."""
    attributes = {
        "title": "Tides",
        "author": "A. Writer",
        "genre": "sea tales",
        "descr": "Waves.",
        "country": "PL",
    }
    prices = {"netto_value": "10", "vat": "0.23", "brutto_value": "12.3"}
    return {
        "book_id": book_id,
        **attributes,
        **prices,
        "batch_id": batch_id,
        **overrides,
    }


def sale(sales_id="1", batch_id=1, **overrides):
    """Build a sales row for ``book()`` that passes all validation rules by default."""
    attributes = {
        "sale_date": "2025-01-03",
        "client_name": "Shop",
        "client_nip": "1000000001",
        "book_id": "1",
    }
    amounts = {
        "quantity_sold": "2",
        "unit_price": "10",
        "netto_value": "20",
        "brutto_value": "24.6",
    }
    return {
        "sales_id": sales_id,
        **attributes,
        **amounts,
        "batch_id": batch_id,
        **overrides,
    }


def stored(sales_id="1", sale_date=date(2025, 1, 3), **overrides):
    """Build the ``sales_fact`` row expected after loading ``sale()``."""
    row = {**sale(sales_id), "country": "PL", "vat": "0.23", "sale_date": sale_date}
    row |= {"sale_month": f"{sale_date.year:04d}{sale_date.month:02d}", **overrides}
    row |= {
        name: Decimal(row[name])
        for name in ("unit_price", "netto_value", "vat", "brutto_value")
    }
    return {name: row[name] for name in SCHEMAS["sales_fact"].names}


def build_file_lines(feed, drop_id, records, file_name="feed.txt"):
    """Build one row per line of a feed file, including the header. ``records`` holds dicts or raw lines as bytes."""
    encoded_lines = [
        (
            record
            if isinstance(record, bytes)
            else "\t".join(record[name] for name in feed.columns).encode("cp1250")
            + b"\r"
        )
        for record in [feed.header.encode() + b"\r", *records]
    ]
    return [
        {
            "drop_id": drop_id,
            "file_name": file_name,
            "line_no": line_no,
            "line_bytes": line,
        }
        for line_no, line in enumerate(encoded_lines, start=1)
    ]


def write_parquet(path, table_name, records):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(folder, **tables):
    assert tables.keys() <= SCHEMAS.keys()
    for name in SCHEMAS:
        write_parquet(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_sql(folder, query):
    """Run a DuckDB query against a dataset's tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, dict):
        return tuple((key, _normalize_value(item)) for key, item in value.items())
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def to_multiset(records):
    """Convert rows to a multiset, rounding floats to nine significant digits."""
    return Counter(tuple(map(_normalize_value, record)) for record in records)


def rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, with nulls first."""
    records = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, records),
        key=lambda record: [(value is not None, value) for value in record],
    )


def values(df, column):
    return [value for (value,) in rows(df, column)]


def read_part_files(folder):
    """Return the contents of a directory's part files, concatenated in file name order."""
    return b"".join(
        path.read_bytes()
        for path in sorted(Path(str(folder).removeprefix("file:")).glob("part-*"))
    )


@contextmanager
def measured(spark, folder):
    """Write a Spark event log to ``folder`` and yield a counter that is populated with task metrics on exit.

    ``read`` is the total number of rows read from files, and ``shuffled`` is the total written to shuffles.
    Counts per job group use keys such as ``("read", group)``.
    """
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    row_counts = Counter()
    conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_args = (
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(*listener_args)
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield row_counts
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()

    job_group_by_stage = {}
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if event["Event"] == "SparkListenerJobStart":
            job_group_by_stage |= dict.fromkeys(
                event["Stage IDs"], event["Properties"].get("spark.jobGroup.id")
            )
        elif (metrics := event.get("Task Metrics")) and event[
            "Stage ID"
        ] in job_group_by_stage:
            input_metrics = metrics["Input Metrics"]
            shuffle_metrics = metrics["Shuffle Write Metrics"]
            for name, count in (
                ("read", input_metrics["Records Read"]),
                ("shuffled", shuffle_metrics["Shuffle Records Written"]),
            ):
                row_counts.update(
                    {name: count, (name, job_group_by_stage[event["Stage ID"]]): count}
                )


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read
