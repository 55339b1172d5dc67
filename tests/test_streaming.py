"""Tests that streaming results are independent of arrival order, restarts and crashes."""

import os
import random
import time
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyshelf.plans import streams, streams_sql
from tallyshelf.sources.dataset import SCHEMAS, Dataset
from tallyshelf.sources.files import Location
from tallyshelf.sources.store import TableStore
from tallyshelf.streaming.enrichment import ENRICHED_SALES, enrich_arrivals
from tallyshelf.streaming.fact import LIVE_FACT, upsert_arrivals
from tallyshelf.streaming.monitors import (
    LATENESS,
    SIGHTINGS,
    track_lateness,
    track_resends,
)
from tallyshelf.streaming.totals import COUNTED_SALES, WEEKLY_TOTALS, total_arrivals
from tallyshelf.streaming.validation import VIOLATIONS, validate_arrivals
from tests.support import (
    to_multiset,
    batch,
    book,
    measured,
    read_rows,
    rows,
    run_sql,
    sale,
    values,
    write_parquet,
)

STREAMED_TABLES = {
    "stream_load_sales": ["sales_file_lines"],
    "stream_validate_sales": ["sales_feed"],
    "stream_join_feeds": ["sales_feed", "books_feed"],
    "stream_upsert_sales": ["sales_feed"],
    "stream_weekly_totals": ["sales_feed"],
    "stream_resent_sales": ["sales_feed"],
    "stream_late_sales": ["sales_feed"],
}


def add_file_atomically(folder, table, records):
    """Add a Parquet file to a table using an atomic rename."""
    table_dir = Path(folder, f"{table}.parquet")
    write_parquet(table_dir / "_incomplete", table, records)
    (table_dir / "_incomplete").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_stream_with_crashes_matches_reference_sql(
    spark, hostile_dir, tmp_path, monkeypatch, name
):
    tables = {table: read_rows(hostile_dir, table) for table in SCHEMAS}
    for table, records in tables.items():
        random.Random(1).shuffle(records)
        if table not in STREAMED_TABLES[name]:
            write_parquet(tmp_path / f"{table}.parquet", table, records)

    def write_part(part):
        for table in STREAMED_TABLES[name]:
            path = tmp_path / f"{table}.parquet" / f"{part}.parquet"
            write_parquet(path, table, tables[table][part::3])
            # Backdate each file's mtime a month before the previous one, to simulate files moved in from an archive.
            os.utime(path, (time.time() - part * 30 * 86_400,) * 2)

    def run_stream():
        return getattr(streams, name)(spark, str(tmp_path), str(tmp_path / "store"))

    def run_and_crash(after_commit):
        original_write = Location.write_new_text

        def failing_write(location, text):
            if after_commit:
                original_write(location, text)
            raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Location, "write_new_text", failing_write)
            run_stream()

    write_part(0)
    run_stream()
    write_part(1)
    run_and_crash(after_commit=False)
    run_and_crash(after_commit=True)
    write_part(2)
    assert to_multiset(run_stream().collect()) == to_multiset(
        run_sql(hostile_dir, getattr(streams_sql, name.upper()))[1]
    )


def test_running_query_moves_corrected_sale_to_new_week(spark, tmp_path):
    def add_sale(row):
        add_file_atomically(tmp_path, "sales_feed", [row])

    def get_weekly_totals():
        query.processAllAvailable()
        return [tuple(map(str, row)) for row in rows(store.read(WEEKLY_TOTALS))]

    add_sale(sale("1", 2, sale_date="2025-01-05"))
    store = TableStore(spark, str(tmp_path / "store"))
    query = total_arrivals(
        Dataset(spark, str(tmp_path)).stream("sales_feed"),
        store,
        every="100 milliseconds",
    )
    try:
        assert get_weekly_totals() == [("2024-12-30", "1", "24.60")]
        add_sale(sale("1", 3, sale_date="2025-01-06", brutto_value="1.005"))
        add_sale(sale("1", 1, sale_date="2025-02-01"))
        assert get_weekly_totals() == [("2025-01-06", "1", "1.01")]
    finally:
        query.stop()


@pytest.fixture
def start(spark, tmp_path):
    """Yield a function that starts a sink table's query on the data in ``tmp_path`` and returns ``(query, store)``."""
    data, queries = Dataset(spark, str(tmp_path)), []
    read_books = partial(data.read, "books_feed")
    read_batches = partial(data.read, "feed_batches")

    def start_query(table):
        job, *lookups = {
            VIOLATIONS: (validate_arrivals, read_books, read_batches),
            LIVE_FACT: (upsert_arrivals, read_books),
            LATENESS: (track_lateness, read_batches),
            ENRICHED_SALES: (enrich_arrivals, data.stream("books_feed")),
            COUNTED_SALES: (total_arrivals,),
            SIGHTINGS: (track_resends,),
        }[table]
        store = TableStore(spark, str(tmp_path / "stores" / table.name))
        queries.append(
            job(data.stream("sales_feed"), *lookups, store, every="100 milliseconds")
        )
        return queries[-1], store

    yield start_query
    for query in queries:
        query.stop()


def test_running_queries_pick_up_batches_registered_before_or_after_their_sales(
    tmp_path, start
):
    def register_batch(batch_id):
        add_file_atomically(tmp_path, "books_feed", [book("1", batch_id)])
        add_file_atomically(tmp_path, "feed_batches", [batch(batch_id)])

    def add_sale(batch_id):
        add_file_atomically(
            tmp_path, "sales_feed", [sale(str(batch_id), batch_id, brutto_value="1")]
        )

    def assert_processed_batches(batch_ids):
        for table, (query, store) in queries.items():
            query.processAllAvailable()
            assert values(store.read(table), "batch_id") == batch_ids

    register_batch(1)
    add_sale(1)
    add_sale(2)
    queries = {table: start(table) for table in (VIOLATIONS, LIVE_FACT, LATENESS)}
    assert_processed_batches([1])
    register_batch(2)
    register_batch(3)
    add_sale(3)
    assert_processed_batches([1, 2, 3])


def test_micro_batch_cost_scales_with_new_rows(spark, tmp_path, start):
    history_size, num_batches = 5000, 20
    add_file_atomically(tmp_path, "feed_batches", map(batch, range(num_batches)))
    add_file_atomically(
        tmp_path, "books_feed", [book("1", batch_id) for batch_id in range(num_batches)]
    )
    add_file_atomically(
        tmp_path,
        "sales_feed",
        [sale(str(n), 0, sale_date="2024-12-01") for n in range(history_size)],
    )
    keyed_by_id = (LIVE_FACT, COUNTED_SALES, SIGHTINGS)
    keyed_by_batch = (VIOLATIONS, ENRICHED_SALES)
    queries = {table: start(table) for table in keyed_by_id + keyed_by_batch}

    def process_all_available():
        for query, _ in queries.values():
            query.processAllAvailable()

    def run_micro_batch(batch_id):
        add_file_atomically(
            tmp_path,
            "sales_feed",
            [sale(str(history_size + batch_id + n), batch_id) for n in range(3)],
        )
        process_all_available()

    process_all_available()
    for batch_id in range(1, num_batches - 1):
        run_micro_batch(batch_id)
    with measured(spark, tmp_path) as metrics:
        run_micro_batch(num_batches - 1)

    for table, (query, store) in queries.items():
        assert 0 < metrics["shuffled", query.runId] < 200
        assert table in keyed_by_id or metrics["read", query.runId] < 200
        assert len(store.read(table).inputFiles()) <= 10
