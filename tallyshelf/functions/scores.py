"""Deterministic score aggregation that does not depend on summation order."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_FIXED_POINT_SCALE = 1e6


def deterministic_sum(sql_expr: str) -> Column:
    """Sum a floating-point SQL expression in fixed point, with six decimal places.

    Floating-point sums depend on the order of their terms, which could flip a near tie between runs.
    """
    return expr(
        f"sum(floor(({sql_expr}) * {_FIXED_POINT_SCALE}D)) / {_FIXED_POINT_SCALE}D"
    )
