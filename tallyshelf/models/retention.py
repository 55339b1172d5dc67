"""Client retention prediction using logistic regression.

The model is trained on the previous period: features are computed as of its start, and the label is whether the
client bought during it. No data on or after the as-of date is used for training or as a feature.
"""

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, exp, expr, lit, log1p

from tallyshelf.schemas import CLIENT_KEY
from tallyshelf.sources.scratch import materialize

log = logging.getLogger(__name__)

_FEATURES = (
    "days_since_last",
    "days_since_first",
    "visits",
    "visits_in_year",
    "visits_in_quarter",
)


def _build_client_features(
    fact: DataFrame, as_of: date, period: timedelta
) -> DataFrame:
    """Build client features from sales before ``as_of``, and the ``returned`` label for the period starting then."""
    visits = (
        fact.filter(col("sale_date") < as_of + period)
        .groupBy(*CLIENT_KEY, datediff(lit(as_of), "sale_date").alias("age"))
        .count()
    )
    past_age = "if(age > 0, age, NULL)"
    return (
        visits.groupBy(*CLIENT_KEY)
        .agg(
            expr("sum(count) FILTER (WHERE age > 0) AS past_sales"),
            expr("some(age <= 0) AS returned"),
            expr(f"min({past_age}) AS days_since_last"),
            expr(f"max({past_age}) AS days_since_first"),
            expr("count_if(age > 0) AS visits"),
            expr("count_if(age BETWEEN 1 AND 365) AS visits_in_year"),
            expr("count_if(age BETWEEN 1 AND 91) AS visits_in_quarter"),
        )
        .filter("visits > 0")
    )


def predict_retention(fact: DataFrame, as_of: date, period: timedelta) -> DataFrame:
    """Predict the ``probability`` that each client with a sale before ``as_of`` buys in the period starting then.

    Training requires both label classes in the previous period. Otherwise, fall back to modelling visits as a
    Poisson process at the client's rate over the last year.
    """
    features = [log1p(name) for name in _FEATURES]
    examples = materialize(
        _build_client_features(fact, as_of - period, period).drop(*CLIENT_KEY),
        "return-examples",
    )
    if examples.select("returned").distinct().count() == 2:
        training_data = examples.select(
            array_to_vector(array(*features)).alias("features"),
            col("returned").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training_data)
        log_odds = sum(
            (x * float(weight) for x, weight in zip(features, model.coefficients)),
            model.intercept,
        )
        probability = 1 / (1 + exp(-log_odds))
    else:
        log.warning(
            "the period before %s lacks returning or lapsed clients; using visit rates, not a model",
            as_of,
        )
        probability = 1 - exp(-col("visits_in_year") * (period.days / 365))
    clients = _build_client_features(fact, as_of, period)
    return clients.select(
        *CLIENT_KEY,
        "past_sales",
        "returned",
        F.round(probability, 6).alias("probability"),
    )
