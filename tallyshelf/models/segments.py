"""Client segmentation by recency, frequency and monetary value (RFM), using k-means."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    datediff,
    expr,
    lit,
    stddev_pop,
    struct,
)

from tallyshelf.schemas import CLIENT_KEY
from tallyshelf.sources.scratch import materialize

MEASURES = ("recency_days", "sale_count", "net")

Point = Sequence[float]


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return a struct of the squared ``distance`` from ``point`` to the nearest centroid, and its ``segment``."""
    candidates = []
    for segment_id, centroid in enumerate(centroids, start=1):
        distance = " + ".join(
            f"pow(point[{axis}] - {float(value)!r}D, 2)"
            for axis, value in enumerate(centroid)
        )
        candidates.append(f"struct({distance} AS distance, {segment_id} AS segment)")
    return expr(f"array_min(array({', '.join(candidates)}))")


def _reseed_empty_segments(
    points: DataFrame, centroids: list[Point], num_segments: int
) -> list[Point]:
    """Replace missing and unused centroids, one at a time, with the point farthest from its nearest centroid."""
    while True:
        assigned = points.select("point", _nearest_centroid(centroids).alias("nearest"))
        farthest_by_segment = dict(
            assigned.groupBy("nearest.segment")
            .agg(F.max(struct("nearest.distance", "point")))
            .collect()
        )
        centroids = [
            centroids[segment_id - 1] for segment_id in sorted(farthest_by_segment)
        ]
        farthest = max(farthest_by_segment.values())
        if len(centroids) == num_segments or farthest.distance == 0:
            return centroids
        centroids.append(farthest.point)


def segment(
    fact: DataFrame, as_of: date, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return the RFM measures and ``segment`` of each client with a sale before ``as_of``.

    The measures are log-transformed and standardised before clustering. Segment 1 has the highest spend.
    """
    clients = (
        fact.filter(col("sale_date") < as_of)
        .groupBy(*CLIENT_KEY)
        .agg(
            datediff(lit(as_of), F.max("sale_date")).alias("recency_days"),
            count("*").alias("sale_count"),
            F.sum("netto_value").alias("net"),
        )
    )
    clients = materialize(clients, "client-measures")
    log_measures = [expr(f"log1p(greatest({name}, 0))") for name in MEASURES]
    means, stddevs = clients.agg(
        array(*map(avg, log_measures)), array(*map(stddev_pop, log_measures))
    ).first()
    if None in means:
        return clients.withColumn("segment", lit(1))

    scaled = [
        (value - mean) / (stddev or 1.0)
        for value, mean, stddev in zip(log_measures, means, stddevs)
    ]
    points = clients.withColumn("point", array(*scaled))
    # The block solver fails when there are fewer distinct points than segments.
    k_means = KMeans(k=num_segments, seed=seed, tol=0.02, solver="row")
    model = k_means.fit(points.select(array_to_vector("point").alias("features")))
    centroids = _reseed_empty_segments(points, model.clusterCenters(), num_segments)
    spend_order = sorted(
        range(len(centroids)),
        key=lambda index: -centroids[index][MEASURES.index("net")],
    )
    label = array_position(
        lit(spend_order), _nearest_centroid(centroids)["segment"] - 1
    ).cast("int")
    return points.select(*CLIENT_KEY, *MEASURES, label.alias("segment"))
