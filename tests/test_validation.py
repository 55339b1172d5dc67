"""Tests for validation rule edge cases, rule order and the audit log, with hand-computed expected values."""

from tallyshelf.operators.validation import find_first_failures, violations
from tallyshelf.plans.audit import audit_append
from tallyshelf.plans.audit_sql import APPENDED_LOG_FIGURES
from tests.support import to_multiset, batch, book, rows, run_sql, sale, values


def test_each_suite_reports_only_first_failed_rule(dataset):
    data = dataset(
        feed_batches=[batch(1), batch(2), batch(3)],
        books_feed=[
            book("1"),
            book("1 "),
            book("-1"),
            book("1", 3),
            book("01", 3),
            book("x", 9),
        ],
        sales_feed=[
            sale("1", sale_date="2025-01-08"),
            sale("2", sale_date="2025-01-08", book_id="9"),
            sale("0", 3),
        ],
    )
    assert rows(find_first_failures(data.deliveries())) == [
        (1, "books", "books_unique_id", "1"),
        (1, "sales", "sales_date_in_past", "2025-01-08"),
        (2, "books", "books_not_empty", "no rows"),
        (2, "sales", "sales_not_empty", "no rows"),
    ]


def test_rule_boundaries(dataset):
    half_cent = {
        "book_id": "2",
        "quantity_sold": "1",
        "unit_price": "16.5",
        "netto_value": "16.50",
    }
    cases = [
        ({"sale_date": "2025-01-07"}, None),
        ({"sale_date": "1999-13-45"}, None),
        ({"sale_date": "31.12.2020"}, ("sales_date_in_past", "31.12.2020")),
        ({"book_id": "01"}, ("sales_book_exists", "01")),
        ({"book_id": None}, ("sales_book_exists", "")),
        ({"unit_price": "10 "}, None),
        ({"unit_price": "10.0"}, ("sales_price_matches", "1")),
        ({"netto_value": "20.0005"}, None),
        ({"netto_value": "20.002"}, ("sales_net_reconciles", "20.002")),
        ({"quantity_sold": "2,0"}, ("sales_net_reconciles", "20")),
        ({**half_cent, "brutto_value": "20.300"}, None),
        ({**half_cent, "brutto_value": "20.29"}, ("sales_gross_reconciles", "20.29")),
        ({**half_cent, "brutto_value": "20.304"}, ("sales_gross_reconciles", "20.304")),
    ]
    data = dataset(
        feed_batches=[batch(1)],
        books_feed=[book("1"), book("2", netto_value="16.5")],
        sales_feed=[
            sale(str(index), **overrides) for index, (overrides, _) in enumerate(cases)
        ],
    )
    assert rows(violations(data.deliveries()), "rule_name", "bad_value") == sorted(
        error for _, error in cases if error
    )


def test_mismatch_with_any_duplicate_book_row_is_a_violation(dataset):
    vat_rates = {
        "1": ["0.23", "0.2301", "0.230"],
        "2": ["0.23", "0.24"],
        "3": ["0.22", "0.23"],
        "4": ["0.23", "23%"],
    }
    data = dataset(
        feed_batches=[batch(1)],
        books_feed=[
            book(book_id, vat=rate)
            for book_id in vat_rates
            for rate in vat_rates[book_id]
        ],
        sales_feed=[
            sale(book_id, book_id=book_id, brutto_value="24.6" + "0" * int(book_id))
            for book_id in vat_rates
        ],
    )
    violations_df = violations(data.deliveries()).filter("suite = 'sales'")
    assert rows(violations_df, "bad_value", "bad_rows") == [
        ("24.600", 1),
        ("24.6000", 1),
        ("24.60000", 1),
    ]


def test_appended_audit_log_matches_reference_sql(spark, hostile_dir):
    columns, expected = run_sql(hostile_dir, APPENDED_LOG_FIGURES)
    audit_log = audit_append(spark, hostile_dir).toArrow().to_pylist()
    assert to_multiset(
        [row[name] for name in columns] for row in audit_log
    ) == to_multiset(expected)
    assert all(row["username"] and row["hostname"] for row in audit_log)
    assert all(
        row["rule_name"] in row["error_description"]
        for row in audit_log
        if row["rule_name"]
    )
