"""Anomaly detection for sales that pass validation but deviate from their book's or client's history.

A *baseline* is the median and spread of the log price or log quantity for one book or client. It is estimated from
quantiles, so outliers already in the fact table do not mask new ones. Deviations are measured as robust z-scores.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from tallyshelf.functions.text import to_number
from tallyshelf.operators.joins import skew_join
from tallyshelf.schemas import CLIENT_KEY

# Sales with a robust z-score at or above this value are flagged as unusual.
ANOMALY_THRESHOLD = 3.5
# Lower bound on a book's log-price spread, to allow for occasional price changes.
_MIN_PRICE_SPREAD = 0.15
_MIN_QUANTITY_SPREAD = 0.5
# Quantity baselines are shrunk towards the global baseline, which is weighted as this many sales.
_PRIOR_SALES = 5
# For a normal distribution, these are the mean and one standard deviation on either side.
_QUANTILES = [0.16, 0.5, 0.84]


@dataclass(frozen=True)
class _Baseline:
    usual: Column
    spread: Column

    def distance(self, value: Column, min_spread: float) -> Column:
        return F.abs(value - self.usual) / greatest(self.spread, lit(min_spread))


def _log_magnitude(amount: Column) -> Column:
    """Take the log of the absolute amount, so that a return has the same magnitude as the sale it reverses."""
    return log(F.abs(amount) + 0.01)


def _approx_quantiles(column: str) -> Column:
    return percentile_approx(column, _QUANTILES, 1000)


def _baseline_from_quantiles(quantiles: Column) -> _Baseline:
    return _Baseline(quantiles[1], (quantiles[2] - quantiles[0]) / 2)


def _smoothed_baseline(prefix: str, global_quantiles: Sequence[float]) -> _Baseline:
    """Return a book's or client's quantity baseline, shrunk towards the global baseline when it has few sales."""
    observed = _baseline_from_quantiles(col(f"{prefix}_quantity"))
    prior = _baseline_from_quantiles(lit(list(global_quantiles)))
    weight = col(f"{prefix}_sales") / (col(f"{prefix}_sales") + _PRIOR_SALES)

    def shrink(observed_value: Column, prior_value: Column) -> Column:
        return prior_value + zeroifnull(weight * (observed_value - prior_value))

    return _Baseline(
        shrink(observed.usual, prior.usual), shrink(observed.spread, prior.spread)
    )


def score_sales(
    sales: DataFrame, fact: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score trimmed staged sales against baselines computed from ``fact``.

    ``score`` is the largest of three robust z-scores. For an ``unusual`` sale, ``reason`` identifies which one:
    ``price_for_book``, ``quantity_for_book`` or ``quantity_for_client``. The price check is skipped for books with
    no sales history.
    """
    log_quantity = _log_magnitude(to_number("quantity_sold", "double"))
    history = fact.withColumns(
        {
            "price": _log_magnitude(col("unit_price").cast("double")),
            "quantity": log_quantity,
        }
    )
    global_quantiles = history.agg(_approx_quantiles("quantity")).first()[0] or [
        0.0
    ] * len(_QUANTILES)
    book_stats = history.groupBy("book_id").agg(
        count("quantity").alias("book_sales"),
        _approx_quantiles("price").alias("book_price"),
        _approx_quantiles("quantity").alias("book_quantity"),
    )
    client_stats = history.groupBy(*CLIENT_KEY).agg(
        count("quantity").alias("client_sales"),
        _approx_quantiles("quantity").alias("client_quantity"),
    )

    price_baseline = _baseline_from_quantiles(col("book_price"))
    client_baseline = _smoothed_baseline("client", global_quantiles)
    z_scores = {
        "price_for_book": price_baseline.distance(
            _log_magnitude(to_number("unit_price", "double")), _MIN_PRICE_SPREAD
        ),
        "quantity_for_book": _smoothed_baseline("book", global_quantiles).distance(
            log_quantity, _MIN_QUANTITY_SPREAD
        ),
        "quantity_for_client": client_baseline.distance(
            log_quantity, _MIN_QUANTITY_SPREAD
        ),
    }
    max_deviation = greatest(
        *[
            struct(F.round(z, 3).alias("score"), lit(reason).alias("reason"))
            for reason, z in z_scores.items()
        ]
    )
    is_anomaly = col("worst.score") >= threshold
    return (
        skew_join(
            skew_join(sales, book_stats, ["book_id"], "left"),
            client_stats,
            CLIENT_KEY,
            "left",
        )
        .withColumn("worst", max_deviation)
        .select(
            "batch_id",
            "sales_id",
            *CLIENT_KEY,
            "book_id",
            "quantity_sold",
            F.round(exp(client_baseline.usual), 1).alias("usual_quantity"),
            "unit_price",
            F.round(exp(price_baseline.usual) - 0.01, 2).alias("usual_price"),
            "worst.score",
            is_anomaly.alias("unusual"),
            when(is_anomaly, col("worst.reason")).alias("reason"),
        )
    )
