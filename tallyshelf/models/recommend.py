"""Book recommendations based on clusters of clients with similar purchases.

Clients are assigned to clusters (the ``taste`` column) by classification EM on a mixture of multinomials (Celeux
and Govaert, 1992). Books are ranked per cluster, and each client gets the top-ranked books they have not bought.
Every step is linear in the number of purchases: there is no client-client, book-book or client-book cross join.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)

from tallyshelf.functions.scores import deterministic_sum
from tallyshelf.operators.joins import skew_join
from tallyshelf.operators.ordering import with_running_total
from tallyshelf.operators.purchase_graph import PurchaseGraph, build_purchase_graph
from tallyshelf.schemas import CLIENT_KEY
from tallyshelf.session import run_concurrently
from tallyshelf.sources.scratch import materialize

# Pseudo-count of buyers per book and cluster, so that no book has zero probability in any cluster.
_BUYER_SMOOTHING = 0.3
# Weight of the global popularity prior in each cluster, relative to an average-sized cluster.
_POPULARITY_WEIGHT = 0.1
_RANKS_PER_BLOCK = 4096


@dataclass(frozen=True)
class _ClusterModel:
    """Smoothed buyer counts: per book and cluster in the ``books.buyers`` array, and per cluster in ``totals``."""

    books: DataFrame
    totals: list[float]


def _fit_cluster_model(
    graph: PurchaseGraph, assignments: DataFrame, num_clusters: int
) -> _ClusterModel:
    prior_weight = _POPULARITY_WEIGHT / num_clusters
    purchases = skew_join(graph.edges, assignments, ["client"])
    counts_sql = ", ".join(
        f"count_if(taste = {cluster})" for cluster in range(num_clusters)
    )
    per_book = purchases.groupBy("book").agg(
        expr(f"array({counts_sql})").alias("counts"), count("*").alias("all")
    )
    per_cluster = assignments.groupBy("taste").sum("purchases")
    per_book, cluster_purchases = run_concurrently(
        purchases.sparkSession,
        partial(materialize, per_book, "taste-counts"),
        per_cluster.collect,
    )

    smoothed = [
        f"counts[{cluster}] + all * {prior_weight}D + {_BUYER_SMOOTHING}D"
        for cluster in range(num_clusters)
    ]
    prior_total = graph.edge_count * prior_weight + graph.book_count * _BUYER_SMOOTHING
    totals = [
        dict(cluster_purchases).get(cluster, 0) + prior_total
        for cluster in range(num_clusters)
    ]
    return _ClusterModel(
        per_book.selectExpr("book", f"array({', '.join(smoothed)}) AS buyers"), totals
    )


def _assign_clusters(purchases: DataFrame, model: _ClusterModel) -> DataFrame:
    """Assign each client to the most likely cluster.

    A client's own purchases are subtracted from their current cluster; otherwise they would never be reassigned.
    """
    log_likelihoods = [
        deterministic_sum(
            f"ln((buyers[{cluster}] - int(taste = {cluster})) / {total}D)"
        )
        for cluster, total in enumerate(model.totals)
    ]
    return (
        skew_join(purchases, model.books, ["book"])
        .groupBy("client")
        .agg(array(*log_likelihoods).alias("fits"), count("*").alias("purchases"))
        .selectExpr(
            "client",
            "purchases",
            "int(array_position(fits, array_max(fits))) - 1 AS taste",
        )
    )


def _rank_unpurchased_books(
    graph: PurchaseGraph, assignments: DataFrame, model: _ClusterModel, top_k: int
) -> DataFrame:
    """Return each client's ``top_k`` highest-ranked unpurchased books.

    For a client who bought n books, only the first n + ``top_k`` ranks of their cluster need to be checked.
    """
    scored = model.books.select(
        "book", posexplode("buyers").alias("taste", "buyers")
    ).select(
        "taste",
        "book",
        (col("buyers") / get(lit(model.totals), "taste")).alias("score"),
    )
    scored = scored.join(graph.books.select("book", "book_id"), "book")
    ranking = with_running_total(scored, ["taste"], [desc("score"), "book_id"], lit(1))

    max_rank = f"degree + {top_k}"
    candidate_ranks = (
        graph.clients.join(assignments, "client")
        .withColumn(
            "first", expr(f"explode(sequence(1L, {max_rank}, {_RANKS_PER_BLOCK}))")
        )
        .withColumn(
            "running",
            expr(
                f"explode(sequence(first, least(first + {_RANKS_PER_BLOCK - 1}, {max_rank})))"
            ),
        )
    )
    # The outer join prevents Spark from broadcasting the exploded side, whose size it underestimates.
    candidates = skew_join(
        candidate_ranks,
        materialize(ranking, "taste-rankings"),
        ["taste", "running"],
        "left",
    )
    return (
        candidates.filter(col("running") <= graph.book_count)
        .join(graph.edges, ["client", "book"], "left_anti")
        .withColumn(
            "place", row_number().over(Window.partitionBy("client").orderBy("running"))
        )
        .filter(col("place") <= top_k)
        .select(*CLIENT_KEY, "place", "book_id", "score")
    )


def recommend(
    sales: DataFrame,
    top_k: int = 5,
    num_clusters: int = 16,
    iterations: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Recommend to each client in ``sales`` the ``top_k`` best books that only other clients have bought.

    ``score`` is the book's share of purchases in the client's cluster.
    """
    graph = build_purchase_graph(sales)
    random_cluster = pmod(xxhash64(lit(seed), *CLIENT_KEY), lit(num_clusters)).cast(
        "int"
    )
    assignments = graph.clients.select(
        "client", col("degree").alias("purchases"), random_cluster.alias("taste")
    )
    for _ in range(iterations):
        purchases = skew_join(graph.edges, assignments, ["client"])
        assignments = materialize(
            _assign_clusters(
                purchases, _fit_cluster_model(graph, assignments, num_clusters)
            ),
            "client-tastes",
        )
    return _rank_unpurchased_books(
        graph, assignments, _fit_cluster_model(graph, assignments, num_clusters), top_k
    )
