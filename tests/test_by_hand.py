"""Small cases with hand-computed expected results, for queries that are otherwise only compared with SQL."""

from datetime import date
from decimal import Decimal

import pytest

from tallyshelf.plans import analytics, catalogue, fact, reports
from tests.support import batch, book, rows, sale, stored


@pytest.fixture
def three_catalogues(dataset):
    """Three catalogue batches: book 1's price rises then falls, book 2 is withdrawn, and books 3 and 4 are added."""
    books = [
        book("1", 1),
        book("1", 2, netto_value="12"),
        book("1", 3, netto_value="10.0", title="Tides II"),
    ]
    books += [
        book("2", 1, country="DE"),
        book("3", 3, vat="0.05"),
        book("4", 2),
        book("4", 3),
    ]
    sales = [sale("a", 3, sale_date="2025-01-07"), sale("b", 3, sale_date="2025-01-08")]
    sales += [
        sale("c", 2, book_id="2", sale_date="2025-01-10"),
        sale("d", 1, book_id="3"),
        sale("e", 1, book_id="9"),
    ]
    return dataset(
        feed_batches=map(batch, (1, 2, 3)), books_feed=books, sales_feed=sales
    ).folder


@pytest.fixture
def corrections(dataset):
    """Three December sales: one moves to November and another client, one is deleted and one is resent unchanged."""
    december_sales = [stored(sales_id, date(2024, 12, 1)) for sales_id in "123"]
    sales = [
        sale("1", sale_date="2024-11-30", client_name="Kiosk"),
        sale("2", book_id="9"),
    ]
    sales += [sale("3", sale_date="2024-12-01"), sale("4")]
    return dataset(
        feed_batches=[batch(1)],
        books_feed=[book()],
        sales_feed=sales,
        sales_fact=december_sales,
    ).folder


def test_catalogue_changes(spark, three_catalogues):
    assert rows(catalogue.catalogue_changes(spark, three_catalogues)) == [
        (2, 1, "1", "changed", "netto_value"),
        (2, 1, "2", "removed", None),
        (2, 1, "4", "added", None),
        (3, 2, "1", "changed", "title,netto_value"),
        (3, 2, "3", "added", None),
    ]


def test_catalogue_price_history(spark, three_catalogues):
    assert rows(
        catalogue.catalogue_price_history(spark, three_catalogues).drop("vat")
    ) == [
        ("1", 1, 10, 1, 2, 1),
        ("1", 2, 12, 2, 3, 1),
        ("1", 3, 10, 3, None, 1),
        ("2", 1, 10, 1, None, 1),
        ("3", 1, 10, 3, None, 1),
        ("4", 1, 10, 2, None, 2),
    ]


def test_price_at_sale_date(spark, three_catalogues):
    priced_df = catalogue.price_at_sale_date(spark, three_catalogues)
    assert rows(priced_df, "sales_id", "list_batch", "list_price", "price_agrees") == [
        ("a", 1, 10, True),
        ("b", 2, 12, False),
        ("c", None, None, None),
        ("d", 3, 10, True),
        ("e", None, None, None),
    ]


def test_orphan_sales_recovery(spark, three_catalogues):
    assert rows(catalogue.orphan_sales_recovery(spark, three_catalogues)) == [
        (1, "d", "3", "listed_later", 3, "PL", "0.05"),
        (1, "e", "9", "unknown", None, None, None),
        (2, "c", "2", "withdrawn", 1, "DE", "0.23"),
    ]


def test_unsold_books(spark, three_catalogues):
    assert rows(catalogue.unsold_books(spark, three_catalogues)) == [
        ("4", "Tides", 2, 2)
    ]


def test_month_restatements(spark, corrections):
    assert rows(fact.month_restatements(spark, corrections)) == [
        (1, "PL", "202411", 1, 20, Decimal("24.6")),
        (1, "PL", "202412", -2, -40, Decimal("-49.2")),
    ]


def test_stale_report_sections(spark, corrections):
    assert rows(reports.stale_report_sections(spark, corrections)) == [
        ("book", "1", "", "replace", 2, 2, 3),
        ("client", "Kiosk", "1000000001", "add", 0, 1, 1),
        ("client", "Shop", "1000000001", "replace", 2, 1, 2),
        ("country", "PL", "", "replace", 2, 2, 3),
    ]


def test_sales_rollup(spark, dataset):
    sales = [
        stored("1", date(2024, 1, 5)),
        stored("2", date(2024, 2, 5), quantity_sold="-1", book_id="2"),
    ]
    sales.append(stored("3", date(2024, 2, 6), quantity_sold="two", client_nip="2"))
    assert rows(analytics.sales_rollup(spark, dataset(sales_fact=sales).folder)) == [
        ("all", None, None, None, 3, 1, 1, 60, Decimal("73.8"), 2, 2),
        ("country", "PL", None, None, 3, 1, 1, 60, Decimal("73.8"), 2, 2),
        ("month", "PL", 2024, 1, 1, 2, 0, 20, Decimal("24.6"), 1, 1),
        ("month", "PL", 2024, 2, 2, -1, 1, 40, Decimal("49.2"), 2, 2),
        ("year", "PL", 2024, None, 3, 1, 1, 60, Decimal("73.8"), 2, 2),
    ]


def test_price_outliers(spark, dataset):
    sales = [
        stored(price, unit_price=price)
        for price in ("4.99", "5", "10", "11", "15", "15.01")
    ]
    outliers_df = analytics.price_outliers(spark, dataset(sales_fact=sales).folder)
    assert rows(outliers_df, "sales_id", "median_price", "book_sales") == [
        ("15.01", 10, 6),
        ("4.99", 10, 6),
    ]
