"""Tests for upserts against a sequential reference implementation and hand-computed cases."""

import random
from datetime import date
from decimal import Decimal

import pytest
from tallyshelf.operators.fact import fit_pairs
from tallyshelf.operators.history import build_change_log, versions
from tallyshelf.plans.fact import fact_as_of_batch
from tallyshelf.schemas import FACT_SCHEMA
from tallyshelf.sources.store import Table
from tests.support import batch, book, measured, rows, sale, stored, write_parquet


def upsert_sequentially(fact, sales, books):
    """Apply batches in order and return the ``sales_id`` to ``client_name`` mapping after each one."""
    state, snapshots = {row["sales_id"]: row["client_name"] for row in fact}, {}
    for batch_id in sorted({row["batch_id"] for row in sales}):
        staged = [row for row in sales if row["batch_id"] == batch_id]
        joined = [
            row
            for row in staged
            for b in books
            if (b["batch_id"], b["book_id"]) == (batch_id, row["book_id"])
        ]
        inserts = {row["sales_id"]: row["client_name"] for row in joined}
        if len(inserts) == len(joined) and all(inserts.values()):
            staged_ids = {row["sales_id"] for row in staged}
            state = {
                key: name for key, name in state.items() if key not in staged_ids
            } | inserts
        snapshots[batch_id] = state
    return snapshots


def test_preserves_string_columns_and_rounds_amounts_to_two_decimals(dataset):
    data = dataset(
        books_feed=[book(vat="0.235")],
        sales_feed=[sale("007 ", quantity_sold="07", netto_value="-0.005")],
    )
    assert rows(
        fit_pairs(*data.feeds()),
        "sales_id",
        "quantity_sold",
        "sale_month",
        "vat",
        "netto_value",
    ) == [("007", "07", "202501", Decimal("0.24"), Decimal("-0.01"))]


def test_fact_as_of_batch_does_not_scan_later_batches(spark, tmp_path):
    write_parquet(tmp_path / "sales_fact.parquet", "sales_fact", [stored("0")])
    write_parquet(
        tmp_path / "books_feed.parquet", "books_feed", [book("1", 1), book("1", 2)]
    )
    for batch_id, size in ((1, 2), (2, 5000)):
        sales = [sale(str(n), batch_id, client_name=str(batch_id)) for n in range(size)]
        write_parquet(
            tmp_path / "sales_feed.parquet" / f"{batch_id}.parquet", "sales_feed", sales
        )
    with measured(spark, tmp_path) as metrics:
        assert rows(
            fact_as_of_batch(spark, str(tmp_path), 1), "sales_id", "client_name"
        ) == [("0", "1"), ("1", "1")]
    assert 0 < metrics["read"] < 100
