"""The eleven data-quality rules, in evaluation order.

A rule only defines its violation condition and the value to report. ``validation`` runs any set of rules in one pass.
"""

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from tallyshelf.functions.amounts import NET_TOLERANCE, gross_amount
from tallyshelf.functions.text import is_valid_id, to_number
from tallyshelf.schemas import BOOKS, SALES, Feed


class RuleScope(Enum):
    """The data needed to evaluate a rule."""

    FEED = auto()
    """The batch's entire feed, which must not be empty."""
    COPIES = auto()
    """All rows that share a value, to check uniqueness."""
    ROW = auto()
    """A single row's trimmed fields."""
    DAY = auto()
    """A row and ``today``, its delivery date as a string."""
    BOOK = auto()
    """A row and the aggregated catalogue listings for its book."""


@dataclass(frozen=True)
class Rule:
    """A data-quality check on one feed.

    ``offends`` builds the violation predicate, which is never null. ``reports`` names the column to log.
    """

    name: str
    feed: Feed
    scope: RuleScope
    complaint: str
    reports: str | None = None
    offends: Callable[[], Column] | None = None

    @property
    def number(self) -> int:
        return RULES.index(self) + 1

    @property
    def message(self) -> str:
        return (
            f"Check of staged {self.feed.name} failed: {self.complaint} ({self.name})"
        )


def net_is_wrong() -> Column:
    """Check whether net differs from price times quantity beyond the tolerance, or any of them is unparseable.

    The comparison uses floating point.
    """
    net, price, quantity = (
        to_number(c, "double") for c in ("netto_value", "unit_price", "quantity_sold")
    )
    return coalesce(F.abs(net - price * quantity) > NET_TOLERANCE, lit(True))


def gross_mismatch(rate: Column) -> Column:
    """Check whether gross is not exactly net plus tax at ``rate``, or any of them is unparseable."""
    expected = gross_amount(to_number("netto_value"), rate)
    return coalesce(to_number("brutto_value") != expected, lit(True))


def _gross_mismatch_for_any_listing() -> Column:
    """Check for a gross mismatch at any of the book's listed tax rates.

    The expected gross is monotonic in the rate, so checking the minimum and maximum rates is sufficient.
    """
    min_rate = col("least_rate")
    max_rate = col("greatest_rate")
    return (
        ~col("rates_readable")
        | gross_mismatch(min_rate)
        | ((min_rate != max_rate) & gross_mismatch(max_rate))
    )


BOOKS_NOT_EMPTY = Rule("books_not_empty", BOOKS, RuleScope.FEED, "the feed is empty")
BOOKS_UNIQUE_ID = Rule(
    "books_unique_id", BOOKS, RuleScope.COPIES, "a book id repeats", reports="book_id"
)
BOOKS_NON_NEGATIVE_ID = Rule(
    "books_non_negative_id",
    BOOKS,
    RuleScope.ROW,
    "a book id is negative or unreadable",
    reports="book_id",
    offends=lambda: ~is_valid_id("book_id"),
)
SALES_NOT_EMPTY = Rule("sales_not_empty", SALES, RuleScope.FEED, "the feed is empty")
SALES_UNIQUE_ID = Rule(
    "sales_unique_id", SALES, RuleScope.COPIES, "a sale id repeats", reports="sales_id"
)
SALES_NON_NEGATIVE_ID = Rule(
    "sales_non_negative_id",
    SALES,
    RuleScope.ROW,
    "a sale id is negative or unreadable",
    reports="sales_id",
    offends=lambda: ~is_valid_id("sales_id"),
)
SALES_DATE_IN_PAST = Rule(
    "sales_date_in_past",
    SALES,
    RuleScope.DAY,
    "a sale date is not in the past",
    reports="sale_date",
    offends=lambda: expr("sale_date >= today"),
)
SALES_BOOK_EXISTS = Rule(
    "sales_book_exists",
    SALES,
    RuleScope.BOOK,
    "a book is not in the catalogue",
    reports="book_id",
    offends=lambda: expr("listings = 0"),
)
SALES_PRICE_MATCHES = Rule(
    "sales_price_matches",
    SALES,
    RuleScope.BOOK,
    "a unit price differs from the catalogue",
    reports="book_id",
    offends=lambda: expr(
        "listings > 0 AND (unit_price != least_price OR unit_price != greatest_price)"
    ),
)
SALES_NET_RECONCILES = Rule(
    "sales_net_reconciles",
    SALES,
    RuleScope.ROW,
    "a net amount is wrong",
    reports="netto_value",
    offends=net_is_wrong,
)
SALES_GROSS_RECONCILES = Rule(
    "sales_gross_reconciles",
    SALES,
    RuleScope.BOOK,
    "a gross amount is wrong",
    reports="brutto_value",
    offends=lambda: expr("listings > 0") & _gross_mismatch_for_any_listing(),
)

BOOKS_SUITE = (BOOKS_NOT_EMPTY, BOOKS_UNIQUE_ID, BOOKS_NON_NEGATIVE_ID)
SALE_ROW_RULES = (
    SALES_UNIQUE_ID,
    SALES_NON_NEGATIVE_ID,
    SALES_DATE_IN_PAST,
    SALES_BOOK_EXISTS,
    SALES_PRICE_MATCHES,
    SALES_NET_RECONCILES,
    SALES_GROSS_RECONCILES,
)
SALES_SUITE = (SALES_NOT_EMPTY, *SALE_ROW_RULES)
RULES = BOOKS_SUITE + SALES_SUITE
RULES_BY_NAME = {rule.name: rule for rule in RULES}
