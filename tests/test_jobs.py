"""Tests for the load and publish jobs: reloads, the validation gate, and recovery from a crash at any point."""

import pytest
from tallyshelf.jobs.load import (
    load_books,
    load_feeds,
    load_sales,
    quarantine_lines,
    refresh_staging,
    get_staged_deliveries,
)
from tallyshelf.schemas import BOOKS, SALES
from tallyshelf.sources.warehouse import (
    LOG_DETAILS,
    REJECTED_LINES,
    STAGING,
)
from tests.support import (
    TRUNCATED_LINE,
    batch,
    book,
    drop,
    build_file_lines,
    rows,
    sale,
    stored,
    values,
)


@pytest.fixture
def files(dataset):
    """Return a factory that builds one feed's drops and file lines DataFrames from records keyed by drop id."""

    def build_inputs(feed, records_by_drop):
        lines = [
            line
            for drop_id, records in records_by_drop.items()
            for line in build_file_lines(feed, drop_id, records)
        ]
        data = dataset(
            file_drops=map(drop, records_by_drop), **{f"{feed.name}_file_lines": lines}
        )
        return data.read("file_drops"), data.read(f"{feed.name}_file_lines")

    return build_inputs


@pytest.fixture
def three_batches(dataset):
    """A valid batch, one with an incorrect gross amount, and one that passes validation but cannot be stored."""
    existing_log_entry = {"error_log_id": 7, "error_description": "old"}
    return dataset(
        feed_batches=map(batch, (1, 2, 3)),
        books_feed=[book("1", batch_id) for batch_id in (1, 2, 3)],
        sales_feed=[
            sale("1", 1),
            sale("2", 2, brutto_value="1"),
            sale("3", 3, sale_date="1999-13-45"),
        ],
        sales_fact=[stored("0")],
        error_logs=[
            {
                **existing_log_entry,
                "error_date": batch(0)["delivered_at"],
                "username": "u",
                "hostname": "h",
            }
        ],
        error_log_details=[existing_log_entry],
    )


def test_reloading_drop_replaces_staged_rows_unless_rejected(warehouse, files):
    def load(records_by_drop):
        statuses = [
            result.status()
            for result in load_books(warehouse, *files(BOOKS, records_by_drop))
        ]
        return statuses, rows(warehouse.read(STAGING[BOOKS]), "drop_id", "book_id")

    initial_drops = {1: [book("1")], 2: [book("-2")], 3: [book("3")], 4: [book("4")]}
    assert load(initial_drops) == (
        ["loaded", "invalid", "loaded", "loaded"],
        [(1, "1"), (2, "-2"), (3, "3"), (4, "4")],
    )
    reloaded_drops = {1: [book("9"), TRUNCATED_LINE], 2: [book("2")], 3: []}
    assert load(reloaded_drops) == (
        ["rejected", "loaded", "invalid"],
        [(1, "1"), (2, "2"), (4, "4")],
    )
    assert rows(warehouse.read(LOG_DETAILS)) == [(1, "-2"), (2, "no rows")]


def test_sales_are_validated_against_previously_staged_books(warehouse, files):
    load_books(warehouse, *files(BOOKS, {1: [book()]}))
    results = load_sales(warehouse, *files(SALES, {1: [sale()], 2: [sale()]}))
    assert [
        (result.findings.books_rule, result.findings.sales_rule) for result in results
    ] == [
        (None, None),
        ("books_not_empty", "sales_book_exists"),
    ]
    assert get_staged_deliveries(warehouse.snapshot()).batch_ids() == [1]


def test_loading_both_feeds_logs_each_failed_suite_once(warehouse, files):
    drops_df, book_lines_df = files(BOOKS, {1: [book(), book("-1")], 2: [book("-2")]})
    _, sale_lines_df = files(SALES, {1: [sale()], 2: [TRUNCATED_LINE]})
    load_feeds(warehouse, drops_df, book_lines_df, sale_lines_df)
    assert rows(warehouse.read(LOG_DETAILS)) == [(1, "-1"), (2, "-2")]


def test_rejected_full_refresh_preserves_existing_rows(warehouse, files):
    def refresh(records_by_drop):
        results = refresh_staging(warehouse, SALES, *files(SALES, records_by_drop))
        return [result.accepted for result in results.values()], values(
            warehouse.read(STAGING[SALES]), "sales_id"
        )

    assert refresh({1: [sale("1")], 2: [sale("2 "), sale("2 ")]}) == (
        [True, True],
        ["2 ", "2 "],
    )
    assert refresh({3: [sale("3", client_nip=" ")]}) == ([False], ["2 ", "2 "])
    assert refresh({4: []}) == ([True], [])


def test_rejected_reload_is_excluded_from_staged_deliveries_until_fixed(
    warehouse, files
):
    drops_df, sale_lines_df = files(SALES, {1: [sale()]})
    for books, expected_batch_ids in (
        ([book()], [1]),
        ([TRUNCATED_LINE], []),
        ([book()], [1]),
    ):
        load_feeds(warehouse, drops_df, files(BOOKS, {1: books})[1], sale_lines_df)
        assert (
            get_staged_deliveries(warehouse.snapshot()).batch_ids()
            == expected_batch_ids
        )


def test_quarantine_overwrites_only_revalidated_feed_and_drop_pairs(warehouse, files):
    validation_runs = [
        (SALES, {1: [TRUNCATED_LINE], 2: [TRUNCATED_LINE]}),
        (BOOKS, {2: [TRUNCATED_LINE]}),
        (SALES, {2: [], 3: [TRUNCATED_LINE]}),
    ]
    for feed, records_by_drop in validation_runs:
        quarantine_lines(warehouse, {feed: files(feed, records_by_drop)[1]})
    assert rows(warehouse.read(REJECTED_LINES), "drop_id", "feed") == [
        (1, "sales"),
        (2, "books"),
        (3, "sales"),
    ]
