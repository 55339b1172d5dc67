"""Connected components of a large graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyshelf.operators.joins import skew_join
from tallyshelf.sources.scratch import materialize


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a leader at most two hops away, preferring nodes with a lower seeded hash."""
    min_endpoint = least(
        *[struct(xxhash64(side, lit(seed)), col(side).alias("node")) for side in "ab"]
    )
    min_neighbours = (
        edges.select(
            explode(array("a", "b")).alias("node"), min_endpoint.alias("first")
        )
        # Filter explicitly: Spark would otherwise add this to one side of the self-join, preventing exchange reuse.
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.min("first")["node"].alias("via"))
    )
    return skew_join(
        min_neighbours, min_neighbours.toDF("via", "leader"), ["via"]
    ).select("node", "leader")


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for side in "ab":
        edges = skew_join(edges, leaders.toDF(side, f"leader_{side}"), [side])
    endpoints = ("leader_a", "leader_b")
    return (
        edges.select(least(*endpoints).alias("a"), greatest(*endpoints).alias("b"))
        .filter("a != b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with a ``component``: a representative node connected to it.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges nodes into nearby
    leaders and drops the resulting self-loops, so the graph shrinks by a constant factor and even a long chain
    converges in O(log n) iterations. High-degree nodes are handled by aggregation, never by collecting neighbours.
    Each iteration is materialized to scratch storage, so losing an executor recomputes at most one iteration.
    """
    leader_mappings = []
    while True:
        leader_mappings.append(
            materialize(_assign_leaders(edges, seed=len(leader_mappings)), "leaders")
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]), "edges")
        if edges.isEmpty():
            break

    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        leaders_with_labels = skew_join(
            leaders, labels.toDF("leader", "label"), ["leader"], "left"
        )
        labels = leaders_with_labels.select("node", coalesce("label", "leader"))
    return labels.toDF("node", "component")
