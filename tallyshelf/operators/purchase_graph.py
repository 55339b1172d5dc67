"""Build the bipartite client-book purchase graph and rank books by PageRank."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tallyshelf.operators.joins import skew_join
from tallyshelf.schemas import CLIENT_KEY
from tallyshelf.session import run_concurrently
from tallyshelf.sources.scratch import materialize

# The edges of a node with a higher degree than this are salted into slices to spread them across tasks.
EDGES_PER_SLICE = 100_000

_SLICE_KEY = ["node", "slice"]
_MIN_EDGES_PER_TASK = 20_000
_MAX_EDGES_PER_TASK = 5_000_000
_CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class PurchaseGraph:
    """Materialized nodes and edges with numeric surrogate keys, for iterative jobs.

    ``clients`` and ``books`` contain the natural keys, the node id (``client`` or ``book``), its ``degree`` and
    its number of ``sales``. ``edges`` contains ``client``, ``book`` and ``weight``, their number of sales.
    """

    clients: DataFrame
    books: DataFrame
    edges: DataFrame
    client_count: int
    book_count: int
    edge_count: int

    def nodes(self, side: str) -> DataFrame:
        return self.clients if side == "client" else self.books


def build_purchase_graph(fact: DataFrame) -> PurchaseGraph:
    """Build the graph with an edge between each client and every book they have bought."""
    purchases = fact.groupBy(*CLIENT_KEY, "book_id").agg(count("*").alias("weight"))
    purchases = materialize(purchases, "purchases")

    def build_nodes(side: str, keys: tuple[str, ...]) -> DataFrame:
        nodes = purchases.groupBy(*keys).agg(
            count("*").alias("degree"), F.sum("weight").alias("sales")
        )
        return materialize(
            nodes.withColumn(side, monotonically_increasing_id()), f"{side}-nodes"
        )

    clients, books = run_concurrently(
        fact.sparkSession,
        partial(build_nodes, "client", CLIENT_KEY),
        partial(build_nodes, "book", ("book_id",)),
    )
    edges = skew_join(purchases, clients.select(*CLIENT_KEY, "client"), CLIENT_KEY)
    edges = skew_join(edges, books.select("book_id", "book"), ["book_id"]).select(
        "client", "book", "weight"
    )
    materialize_edges = partial(materialize, edges, "purchase-edges")
    edges, *counts = run_concurrently(
        fact.sparkSession,
        materialize_edges,
        clients.count,
        books.count,
        purchases.count,
    )
    return PurchaseGraph(clients, books, edges, *counts)


def _slice_count(edges_per_slice: int) -> Column:
    return ceil(col("degree") / edges_per_slice).alias("slices")


def _build_outgoing_edges(
    graph: PurchaseGraph, source: str, target: str, edges_per_slice: int
) -> DataFrame:
    """Build directed edges from ``node`` to ``target``, with a ``slice`` salt and a normalized weight, ``share``."""
    source_nodes = graph.nodes(source).select(
        source, "sales", _slice_count(edges_per_slice)
    )
    edges = skew_join(graph.edges, source_nodes, [source]).select(
        col(source).alias("node"),
        pmod(xxhash64(target), "slices").alias("slice"),
        expr("weight / sales").alias("share"),
        target,
    )
    target_nodes = graph.nodes(target).select(target, _slice_count(edges_per_slice))
    return skew_join(edges, target_nodes, [target]).withColumnRenamed(target, "target")


def _propagate_scores(
    scores: DataFrame, edges: DataFrame, num_partitions: int
) -> DataFrame:
    """Sum each node's incoming contributions. Scores are co-partitioned with the edges to avoid shuffling the edges."""
    replicated_scores = scores.selectExpr(
        "node", "explode(sequence(0L, slices - 1)) AS slice", "score"
    )
    return (
        edges.join(
            replicated_scores.repartition(num_partitions, *_SLICE_KEY).hint(
                "shuffle_hash"
            ),
            _SLICE_KEY,
        )
        .groupBy(col("target").alias("node"), "slices")
        .agg(F.sum(expr("score * share")).alias("score"))
    )


def compute_book_pagerank(
    fact: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_slice: int = EDGES_PER_SLICE,
) -> DataFrame:
    """Compute each book's PageRank in the purchase graph, with edges weighted by their number of sales.

    Book scores depend only on the previous client scores, and vice versa, so each iteration computes only the side
    that the next one reads, which halves the work. The edges are partitioned once per direction and cached, and only
    scores are shuffled after that. A high-degree node's edges are salted into slices, and its score is replicated to
    each. The cache can be recomputed from materialized tables, and scores are checkpointed every few iterations.
    """
    graph = build_purchase_graph(fact)
    uniform_score = 1 / max(graph.client_count + graph.book_count, 1)
    parallelism = min(
        fact.sparkSession.sparkContext.defaultParallelism,
        1 + graph.edge_count // _MIN_EDGES_PER_TASK,
    )
    num_partitions = max(parallelism, graph.edge_count // _MAX_EDGES_PER_TASK)
    edges_by_source = {
        source: _build_outgoing_edges(graph, source, target, edges_per_slice)
        .repartition(num_partitions, *_SLICE_KEY)
        .persist()
        for source, target in (("client", "book"), ("book", "client"))
    }

    def get_source_side(iterations_left: int) -> str:
        return "client" if iterations_left % 2 else "book"

    try:
        initial_side = get_source_side(iterations)
        scores = graph.nodes(initial_side).select(
            col(initial_side).alias("node"),
            _slice_count(edges_per_slice),
            lit(uniform_score).alias("score"),
        )
        for iterations_left in range(iterations, 0, -1):
            contributions = _propagate_scores(
                scores,
                edges_by_source[get_source_side(iterations_left)],
                num_partitions,
            )
            scores = contributions.withColumn(
                "score", col("score") * damping + (1 - damping) * uniform_score
            )
            if iterations_left % _CHECKPOINT_INTERVAL == 1:
                scores = materialize(scores, "scores")
    finally:
        for cached_edges in edges_by_source.values():
            cached_edges.unpersist()
    book_scores = graph.books.join(scores.withColumnRenamed("node", "book"), "book")
    return book_scores.selectExpr("book_id", "score", "degree AS client_count")
