"""Near-duplicate detection for embeddings: candidate retrieval by binary codes, then exact cosine reranking.

Each distinct vector is quantised to a binary code and inserted into every Hamming table. Only the codes are shuffled
for retrieval. Full vectors are shuffled only to the buckets where they have candidates, which are reranked there.
Each pair is processed in the first table where it collides, so links are counted locally and pairs are never shuffled.

Dense clusters of near duplicates skip pairwise comparison: by the triangle inequality, vectors within half the
threshold angle of the same pivot form a clique.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    exists,
    forall,
    from_json,
    lit,
    min_by,
    nanvl,
    pmod,
    posexplode,
    size,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from tallyshelf.llm.arrays import to_list_array, flatten_list_array, rebatch_by_group
from tallyshelf.llm.binary_codes import (
    CODE_WORDS,
    HammingTables,
    Quantiser,
    fit_index,
    l2_normalize,
)
from tallyshelf.llm.frames import broadcast_if_small, column, map_batches
from tallyshelf.llm.graph import (
    group_exact_duplicates,
    select_representatives,
    union_components,
    with_components,
)
from tallyshelf.llm.tiles import replicate_to_tiles
from tallyshelf.operators.joins import skew_join
from tallyshelf.session import create_empty_df
from tallyshelf.sources.scratch import materialize

# Key length scales with the vector count so that random collisions put about this many rows in each bucket.
_RANDOM_COLLISION_ROWS = 16
_CELL_SCHEMA = "cell long, table int, side int, node long, class long, code array<long>"
_MATCH_SCHEMA = "node long, root long, links long"


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return flatten_list_array(list_array)[0].reshape(len(list_array), -1)


def _iter_candidate_pairs(
    batch: pa.RecordBatch, cell_bounds: np.ndarray, tables: HammingTables
) -> Iterator[tuple]:
    """Yield the candidate pairs of all cells in a batch, as two arrays of row indices per row offset."""
    codes = _to_matrix(batch["code"])
    table, side, classes = (
        batch[name].to_numpy() for name in ("table", "side", "class")
    )
    cell_ends = np.repeat(cell_bounds[1:], np.diff(cell_bounds))
    rows = np.arange(batch.num_rows)
    for offset in range(1, np.diff(cell_bounds).max()):
        rows = rows[rows + offset < cell_ends[rows]]
        left = rows[
            (side[rows] + side[rows + offset] == 0)
            & (classes[rows] != classes[rows + offset])
        ]
        left = left[
            tables.first_retrieved(codes[left] ^ codes[left + offset], table[left])
        ]
        if len(left):
            yield left, left + offset


def _quantise_vectors(vectors: DataFrame, quantiser: Quantiser) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            codes = quantiser.encode(l2_normalize(_to_matrix(batch["vector"])))
            yield [
                batch["node"],
                to_list_array(
                    codes.ravel(), np.arange(batch.num_rows + 1) * CODE_WORDS
                ),
            ]

    return materialize(
        map_batches(
            vectors.select("node", "vector"), encode, "node long, code array<long>"
        ),
        "codes",
    )


def _assign_buckets(codes: DataFrame, tables: HammingTables) -> DataFrame:
    """Explode each code into one row per ``table``, with its bucket id in ``group``."""
    masks = from_json(lit(str(tables.masks.tolist())), "array<array<long>>")
    bucket_key = [
        col("code")[word].bitwiseAND(col("mask")[word]) for word in range(CODE_WORDS)
    ]
    entries = codes.select("*", posexplode(masks).alias("table", "mask"))
    return entries.select(
        *codes.columns, "table", xxhash64("table", *bucket_key).alias("group")
    )


def _cosine_similarity(left: str, right: str) -> Column:
    def dot(a: str, b: str) -> Column:
        return aggregate(
            zip_with(a, b, lambda x, y: x.cast("double") * y),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    return nanvl(
        try_divide(dot(left, right), sqrt(dot(left, left)) * sqrt(dot(right, right))),
        lit(0.0),
    )


def _assign_cliques(
    vectors: DataFrame, pivots: DataFrame, threshold: float
) -> DataFrame:
    """Given ``(node, pivot)`` pairs, return the nodes within half the threshold angle of a pivot.

    Each node's ``class`` is the qualifying pivot with the lowest hash.
    """
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    pairs = skew_join(pivots.distinct(), vectors, ["node"])
    pairs = skew_join(
        pairs, vectors.selectExpr("node AS pivot", "vector AS pivot_vector"), ["pivot"]
    )
    matches = pairs.filter(
        _cosine_similarity("vector", "pivot_vector") >= half_angle_cosine
    )
    return matches.groupBy("node", "copies").agg(
        min_by("pivot", xxhash64("pivot")).alias("class")
    )


def _find_links(
    vectors: DataFrame,
    codes: DataFrame,
    tables: HammingTables,
    threshold: float,
    block_rows: int,
) -> DataFrame:
    """Search all buckets and return rows in the same schema as ``_search_cells``.

    A *cell* is a small bucket, or one tile of a large bucket.
    """
    entries = _assign_buckets(codes, tables)
    random_member = min_by("node", xxhash64("node"))
    buckets = entries.groupBy("group").agg(
        F.count("*").alias("rows"), random_member.alias("pivot")
    )
    large_buckets = materialize(
        buckets.filter(col("rows") > block_rows).drop("rows"), "large-buckets"
    )
    untiled_columns = {"cell": col("group"), "side": lit(0)}
    if large_buckets.isEmpty():
        return _search_cells(
            vectors,
            entries.withColumns({**untiled_columns, "class": col("node")}),
            tables,
            threshold,
        )

    large_buckets = broadcast_if_small(large_buckets, 24)
    pivots = skew_join(entries, large_buckets, ["group"]).select("node", "pivot")
    cliques = materialize(_assign_cliques(vectors, pivots, threshold), "cliques")
    sized_cliques = skew_join(
        cliques,
        cliques.groupBy("class").agg(F.sum("copies").alias("all_copies")),
        ["class"],
    )
    labelled_codes = codes.join(cliques, "node", "left").select(
        "node", "code", coalesce("class", "node").alias("class")
    )
    small_entries, large_entries = (
        skew_join(
            _assign_buckets(labelled_codes, tables), large_buckets, ["group"], how
        )
        for how in ("left_anti", "left_semi")
    )
    tiled = replicate_to_tiles(large_entries.withColumn("weight", lit(1)), block_rows)
    tiled = tiled.withColumn("cell", xxhash64("group", "tile"))
    cells = small_entries.withColumns(untiled_columns).unionByName(
        tiled, allowMissingColumns=True
    )
    return _search_cells(vectors, cells, tables, threshold).union(
        sized_cliques.selectExpr("node", "class", "all_copies - copies")
    )


def _search_cells(
    vectors: DataFrame, cells: DataFrame, tables: HammingTables, threshold: float
) -> DataFrame:
    """Retrieve and rerank candidates, returning one row per linked ``node`` per cell.

    ``links`` counts the rows that the node matches in that cell, and ``root`` is its local component's root.
    """

    def retrieve(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch, cell_bounds in rebatch_by_group(batches, ["cell"]):
            is_candidate = np.zeros(batch.num_rows, bool)
            for left, right in _iter_candidate_pairs(batch, cell_bounds, tables):
                is_candidate[left] = is_candidate[right] = True
            yield batch.filter(is_candidate).columns

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch, cell_bounds in rebatch_by_group(batches, ["cell"]):
            nodes = batch["node"].to_numpy()
            copies = batch["copies"].to_numpy()
            unit_vectors = l2_normalize(_to_matrix(batch["vector"]))
            roots = np.arange(len(nodes))
            link_counts = np.zeros(len(nodes), np.int64)
            for left, right in _iter_candidate_pairs(batch, cell_bounds, tables):
                is_match = (
                    np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
                    >= threshold
                )
                left, right = left[is_match], right[is_match]
                link_counts[left] += copies[right]
                link_counts[right] += copies[left]
                roots = union_components(roots, left, right)
            yield [
                nodes[link_counts > 0],
                nodes[roots[link_counts > 0]],
                link_counts[link_counts > 0],
            ]

    def partition_by_cell(df: DataFrame) -> DataFrame:
        return df.repartition("cell").sortWithinPartitions("cell")

    candidates = map_batches(
        partition_by_cell(cells.select(StructType.fromDDL(_CELL_SCHEMA).names)),
        retrieve,
        _CELL_SCHEMA,
    )
    return map_batches(
        partition_by_cell(
            skew_join(candidates, vectors.select("node", "copies", "vector"), ["node"])
        ),
        rerank,
        _MATCH_SCHEMA,
    )


def _deduplicate_vectors(
    embeddings: DataFrame, id_column: str, vector_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the exact-duplicate classes and one representative for each class with a valid vector."""
    vector = column(vector_column)
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    hashed = embeddings.select(
        column(id_column).cast("long").alias("node"),
        when(is_valid, size(vector)).alias("size"),
        when(is_valid, array(xxhash64(vector), xxhash64(lit(1), vector))).alias(
            "digest"
        ),
        vector.alias("vector"),
    ).filter("node IS NOT NULL")
    classes = group_exact_duplicates(hashed)
    return classes, materialize(
        select_representatives(hashed, classes).drop("digest"), "vectors"
    )


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    sample_size: int = 10_000,
    block_rows: int = 256,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link vectors whose cosine similarity, computed in double precision, is at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (the number of other vectors linked directly), ``component_id`` (the smallest id
    in the connected component) and ``kept`` (whether the id equals ``component_id``). Pairs below the threshold are
    never linked. The index is fitted on at most ``sample_size`` vectors and sized to achieve ``recall`` for pairs at
    the threshold. Recall is higher for more similar pairs, and exact duplicates are always found. Buckets with more
    than ``block_rows`` rows are split, not truncated.

    Vectors that are null, empty or zero, or have a null or non-finite component, are invalid and never linked. A
    separate index is built for each dimension. Ids must be integers. Rows with a null id are dropped, and rows that
    share an id are deduplicated, preferring a valid vector. Empty input returns no rows. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    classes, vectors = _deduplicate_vectors(embeddings, id_column, vector_column)
    match_dfs = [
        create_empty_df(embeddings.sparkSession, StructType.fromDDL(_MATCH_SCHEMA))
    ]
    for dim, count in vectors.groupBy("size").count().filter("count > 1").collect():
        dim_vectors = vectors.filter(col("size") == dim)
        sample_key = pmod(xxhash64("node", lit(seed)), lit(count))
        sample = (
            dim_vectors.filter(sample_key < 2 * sample_size + 100)
            .orderBy(sample_key, "node")
            .limit(max(sample_size, 2))
        )
        unit_vectors = l2_normalize(
            _to_matrix(sample.toArrow()["vector"].combine_chunks())
        )
        key_bits = max(0, round(math.log2(count / _RANDOM_COLLISION_ROWS)))
        quantiser, tables = fit_index(unit_vectors, threshold, key_bits, recall, seed)
        match_dfs.append(
            _find_links(
                dim_vectors,
                _quantise_vectors(dim_vectors, quantiser),
                tables,
                threshold,
                block_rows,
            )
        )
    matches = materialize(reduce(DataFrame.union, match_dfs), "links")

    edges = matches.filter("node != root").select(
        col("node").alias("a"), col("root").alias("b")
    )
    link_counts = matches.groupBy(col("node").alias("representative")).agg(
        F.sum("links").alias("links")
    )
    return skew_join(
        with_components(classes, edges), link_counts, ["representative"], "left"
    ).select(
        col("node").alias("vec_id"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        "component_id",
        (col("node") == col("component_id")).alias("kept"),
    )
