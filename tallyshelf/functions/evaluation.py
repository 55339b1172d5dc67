"""Helpers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, struct


def evaluate_once(column: Column) -> Column:
    """Wrap a column so it is evaluated once per row, no matter how many downstream filters reference it.

    Predicate pushdown inlines a projected expression at every reference in a filter, but Spark does not push
    such filters through a generator. A ``select`` can contain only one such column.
    """
    return explode(array(column))


def evaluate_all_once(*columns: Column | str) -> Column:
    """Like ``evaluate_once``, but for multiple named columns in a single ``select``."""
    return inline(array(struct(*columns)))
