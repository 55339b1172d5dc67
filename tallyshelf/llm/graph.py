"""Group rows into exact-duplicate classes, and linked classes into connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from tallyshelf.llm.frames import broadcast_if_small, map_batches
from tallyshelf.operators.components import connected_components
from tallyshelf.operators.joins import skew_join
from tallyshelf.sources.scratch import materialize

LINKS_PER_TASK = 1_000_000


def group_exact_duplicates(df: DataFrame) -> DataFrame:
    """Group ``(node, size, digest)`` rows by digest, returning each node with its ``representative`` and ``copies``.

    The representative is the smallest node with the same digest. A node with a null digest forms a singleton class.
    If a node has multiple rows, the one with the greatest size and digest is used.
    """
    nodes = df.groupBy("node").agg(
        F.max(struct("size", "digest")).alias("chosen"), count("*").alias("rows")
    )
    nodes = nodes.select("node", "chosen.*", "rows")
    classes = nodes.groupBy("digest").agg(
        F.min("node").alias("representative"), count("*").alias("copies")
    )
    members = skew_join(nodes, classes, ["digest"], "left").withColumns(
        {
            "representative": coalesce("representative", "node"),
            "copies": coalesce("copies", lit(1)),
        }
    )
    return materialize(members, "classes")


def select_representatives(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Return one row of ``df`` per class with a non-null digest, adding the class size as ``copies``."""
    representatives = broadcast_if_small(
        classes.filter("node = representative").select("node", "digest", "copies"), 64
    )
    df = skew_join(df, representatives, ["node", "digest"])
    return df if classes.filter("rows > 1").isEmpty() else df.dropDuplicates(["node"])


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the union-find array ``roots`` updated with the edges between ``left`` and ``right``.

    ``roots[i]`` is the smallest index in the same component as ``i``.
    """
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _label_local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, indices = np.unique(np.hstack(endpoints).ravel(), return_inverse=True)
        yield [
            nodes,
            nodes[union_components(np.arange(len(nodes)), *indices.reshape(2, -1))],
        ]


def label_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the materialized ``(a, b)`` edge list with the smallest node of its ``component``.

    Graphs with at most ``links_per_task`` edges are processed in a single task. Larger ones use distributed contraction.
    """
    edges = edges.select("a", "b")
    if edges.count() <= links_per_task:
        labels = map_batches(
            edges.repartition(1), _label_local_components, "node long, component long"
        )
    else:
        labelled = materialize(connected_components(edges), "labels")
        min_nodes = labelled.groupBy("component").agg(F.min("node").alias("smallest"))
        labels = skew_join(labelled, min_nodes, ["component"]).select(
            "node", col("smallest").alias("component")
        )
    return materialize(labels, "components")


def with_components(classes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id`` to ``classes``, given the edges between their representatives."""
    labels = label_components(edges).toDF("representative", "component_id")
    labelled = skew_join(classes, labels, ["representative"], "left")
    return labelled.withColumn(
        "component_id", coalesce("component_id", "representative")
    )
