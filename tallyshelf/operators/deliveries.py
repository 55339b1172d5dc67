"""Deliveries: a full catalogue snapshot and the new or corrected sales, sent together under one ``batch_id``."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallyshelf.schemas import BOOKS, Feed


def is_in_ids(column: str, ids: Iterable[int]) -> Column:
    """Build a predicate matching the given delivery ``ids`` that can be pushed down to the Parquet scan."""
    id_literals = ", ".join(f"{int(value)}L" for value in ids)
    return expr(f"{column} IN ({id_literals})" if id_literals else "false")


@dataclass(frozen=True)
class Deliveries:
    """``batches`` lists each ``batch_id`` with its ``delivered_at``; ``books`` and ``sales`` hold the raw feed rows."""

    batches: DataFrame
    books: DataFrame
    sales: DataFrame

    def rows(self, feed: Feed) -> DataFrame:
        return self.books if feed is BOOKS else self.sales

    def batch_ids(self) -> list[int]:
        """Return the ids in ``batches``, in load order."""
        return sorted(row.batch_id for row in self.batches.select("batch_id").collect())

    def only(self, batch_ids: Iterable[int]) -> "Deliveries":
        """Filter to the given batches, using predicate pushdown."""
        predicate = is_in_ids("batch_id", batch_ids)
        return Deliveries(
            self.batches.filter(predicate),
            self.books.filter(predicate),
            self.sales.filter(predicate),
        )

    def listed(self) -> "Deliveries":
        """Drop feed rows whose batch is not in ``batches``."""
        books, sales = (
            df.join(self.batches, "batch_id", "left_semi")
            for df in (self.books, self.sales)
        )
        return Deliveries(self.batches, books, sales)
