"""Daily sales forecast per country, using a multiplicative model: level * weekday effect * seasonal effect.

The same model handles any length of history. Past days are weighted by exponential decay, and effects with little
supporting data are shrunk towards 1. Weekly and yearly seasonality are pooled across countries, because a small
country's counts are mostly noise. Only the pooled series is collected to the driver: one value per day with sales.
"""

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    expr,
    lit,
    posexplode,
    zeroifnull,
)

# Exactly 52 weeks, so that a one-year lag falls on the same weekday.
YEAR_DAYS = 364
# Decay half-lives, in days, for a country's level and for the calendar effects.
LEVEL_HALF_LIFE = 30
CALENDAR_HALF_LIFE = 2 * YEAR_DAYS
# Shrinkage strength: the number of pseudo-days with a neutral effect of 1.
_PRIOR_DAYS = 2
_SEASON_RADIUS = 7
# A gap in overall sales longer than this multiple of the median gap is treated as a closure, not as zero demand.
_CLOSURE_GAP_FACTOR = 14


def _centred_rolling_sum(values: np.ndarray, radius: int) -> np.ndarray:
    cumulative = np.cumsum(np.pad(values, (radius + 1, radius)))
    return cumulative[2 * radius + 1 :] - cumulative[: len(values)]


def _trading_day_mask(sales: np.ndarray) -> np.ndarray:
    """Return 1 for trading days and 0 for closures, so that an outlier date does not add years of zero sales."""
    sale_days = np.flatnonzero(sales)
    gaps = np.diff(sale_days, append=len(sales))
    is_closure = gaps > _CLOSURE_GAP_FACTOR * np.median(gaps)
    is_closure[-1] = False
    return np.where(np.repeat(is_closure, gaps) & (sales == 0), 0.0, 1.0)


def _estimate_seasonal_effect(
    sales: np.ndarray,
    expected: np.ndarray,
    weights: np.ndarray,
    period: int,
    radius: int,
) -> np.ndarray:
    """Return the ratio of sales to ``expected`` within ``radius`` days of each day in the cycle, shrunk towards 1."""

    def sum_by_phase(values: np.ndarray) -> np.ndarray:
        phase_totals = np.bincount(np.arange(len(sales)) % period, values, period)
        return sum(np.roll(phase_totals, shift) for shift in range(-radius, radius + 1))

    # Add-one smoothing stabilises the ratio when sales are sparse.
    ratio = (sum_by_phase(weights * sales) + 1) / (sum_by_phase(weights * expected) + 1)
    support = sum_by_phase(weights)
    return 1 + (ratio - 1) * support / (support + _PRIOR_DAYS)


def _compute_forecast_factors(
    sales_by_age: Mapping[int, int], horizon: int
) -> list[float]:
    """Return the multipliers that convert a country's decay-weighted sales count into a forecast for each day.

    ``sales_by_age`` maps an age in days to that day's sales count across all countries.
    """
    if not sales_by_age:
        return [0.0] * horizon
    ages = np.arange(max(sales_by_age), 0, -1)
    sales = np.zeros(len(ages))
    sales[[-age for age in sales_by_age]] = list(sales_by_age.values())
    trading_mask = _trading_day_mask(sales)
    weights = trading_mask * 0.5 ** (ages / CALENDAR_HALF_LIFE)

    def rolling_mean(radius: int) -> np.ndarray:
        return _centred_rolling_sum(sales, radius) / np.maximum(
            _centred_rolling_sum(trading_mask, radius), 1
        )

    days = np.arange(len(ages) + horizon)
    seasonality = _estimate_seasonal_effect(sales, rolling_mean(3), weights, 7, 0)[
        days % 7
    ]
    seasonality *= _estimate_seasonal_effect(
        sales,
        rolling_mean(YEAR_DAYS // 2) * seasonality[: len(ages)],
        weights,
        YEAR_DAYS,
        _SEASON_RADIUS,
    )[days % YEAR_DAYS]
    exposure = (
        trading_mask * 0.5 ** (ages / LEVEL_HALF_LIFE) * seasonality[: len(ages)]
    ).sum()
    return (seasonality[len(ages) :] / exposure).tolist()


def forecast_sales(fact: DataFrame, start_date: date, horizon: int = 28) -> DataFrame:
    """Return predicted and actual daily sales counts per country for ``horizon`` days from ``start_date``.

    The model is fitted only on sales before ``start_date``. Countries with no such sales are omitted.
    """
    daily_counts = fact.groupBy(
        "country", datediff("sale_date", lit(start_date)).alias("day")
    ).count()
    history = daily_counts.filter("day < 0")
    factors = _compute_forecast_factors(
        dict(history.groupBy(-col("day")).sum("count").collect()), horizon
    )
    # Cast to decimal so that the sum does not depend on row order.
    decayed_count = (col("count") * F.pow(2, col("day") / LEVEL_HALF_LIFE)).cast(
        "decimal(28,12)"
    )
    return (
        history.groupBy("country")
        .agg(F.sum(decayed_count).alias("level"))
        .select("*", posexplode(lit(factors)).alias("day", "factor"))
        .join(daily_counts, ["country", "day"], "left")
        .select(
            "country",
            date_add(lit(start_date), "day").alias("sale_date"),
            zeroifnull("count").alias("actual_sales"),
            expr("level * factor").alias("predicted_sales"),
        )
    )
