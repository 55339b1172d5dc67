"""Exact Jaccard similarity self-join of documents over word shingles, using signature trees.

A single tree over the whole corpus would prune nothing, because the bitmaps of its upper nodes would be all ones.
The join therefore builds many small trees, after candidate reduction steps that never drop a matching pair:

1. **Prefilter.** Exclude documents with too many shingles that occur in no other document.
2. **Deduplicate.** Documents with identical shingle sets form an equivalence class. Only its representative is kept,
   and it is filtered again against just the other representatives.
3. **Group.** Two similar sets must share one of their rarest shingles (prefix filtering). Sets of similar size that
   do so form a candidate group. Boilerplate shared by many documents ranks last, so it generates no candidates.
4. **Tile.** Split groups into tiles of bounded size. Build a tree per tile and find matches by dual-tree traversal.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    length,
    lit,
    log2,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyshelf.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    split_batches_by_size,
    flatten_list_array,
    rebatch_by_group,
)
from tallyshelf.llm.frames import (
    broadcast_if_small,
    column,
    map_batches,
    pack_row_struct,
    sanitize_text,
    unpack_row_struct,
)
from tallyshelf.llm.graph import (
    group_exact_duplicates,
    select_representatives,
    label_components,
    with_components,
)
from tallyshelf.llm.signature_tree import SignatureTree, meets_jaccard_threshold
from tallyshelf.llm.sparse_join import sparse_join
from tallyshelf.llm.tiles import count_blocks, replicate_to_tiles
from tallyshelf.llm.words import shingle_sets
from tallyshelf.operators.joins import skew_join
from tallyshelf.sources.scratch import materialize

# Fixed per-set overhead added to its shingle count when sizing tiles. Bounds the number of small sets in one tree.
_SET_WEIGHT = 256


def _find_unique_probes(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """For each ``probes`` value found in only one row, return that row's ``passthrough_cols`` and ``private`` = 1."""
    return (
        df.select(*passthrough_cols, explode("probes").alias("probe"))
        # Truncated hashes shuffle faster, and a collision only makes a unique shingle count as shared.
        .groupBy(shiftrightunsigned("probe", 16))
        .agg(
            count("*").alias("private"),
            *[F.min(name).alias(name) for name in passthrough_cols],
        )
        .filter("private = 1")
        .select(*passthrough_cols, "private")
    )


class JaccardJoin:
    """Match documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A to Z lowercased, and is never truncated. A text with fewer than
    ``shingle_words`` words is a single shingle. Null, empty or blank text has an empty set and matches nothing. The
    threshold is inclusive. Ids are integers: rows with a null id are ignored, and rows that share an id are treated
    as one document, using the largest of their sets. Empty input produces empty results. Other columns are
    ignored.

    Each tree holds at most about twice ``block_shingles`` shingles. This affects performance, but not the results.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        block_shingles: int = 500_000,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and the threshold must be above 0 and at most 1"
            )
        texts = docs.select(
            column(id_column).cast("long").alias("node"),
            sanitize_text(text_column).alias("text"),
        )
        self._texts = texts.filter("node IS NOT NULL")
        self._width = shingle_words
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._block_shingles = block_shingles

    def components(self) -> DataFrame:
        """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``class_id`` and ``n_rows``.

        ``component_id`` is the smallest id in the document's connected component, ``class_id`` is the smallest id
        with an identical, non-empty shingle set, and ``n_rows`` is the number of input rows with the document's id.
        """
        candidates = with_components(self._classes, self._spanning_links())
        return self._screened.join(
            candidates.withColumnRenamed("size", "set_size"), "node", "left"
        ).select(
            col("node").alias("doc_id"),
            coalesce("set_size", "size").alias("n_shingles"),
            coalesce("component_id", "node").alias("component_id"),
            coalesce("representative", "node").alias("class_id"),
            "n_rows",
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of classes: ``left_id`` < ``right_id``, ``n_shared`` and ``similarity``.

        The number of pairs is quadratic in the size of a near-duplicate cluster. ``components`` avoids listing them.
        """
        tiles = replicate_to_tiles(
            self._members.withColumn("class", col("node")), self._block_shingles
        )
        edges = self._traverse(tiles, spanning=False).distinct()
        return edges.select(
            col("a").alias("left_id"),
            col("b").alias("right_id"),
            col("overlap").alias("n_shared"),
            (col("overlap") / col("union")).alias("similarity"),
        )

    def _least_overlap(self):
        """Return the minimum overlap that a set of ``size`` shingles needs to match another set."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return expr(f"(size * {numerator} + {denominator - 1}) DIV {denominator}")

    @cached_property
    def _screened(self) -> DataFrame:
        """Prefilter results: one row per id, with ``suspect`` set if the document may have a match.

        Shingles are sampled by hash range, at twice the fraction a matching document can leave unshared. All documents
        use the same range, so a sampled shingle seen once is guaranteed to be unique. All others are assumed shared.
        """
        shingle_words = self._width
        hash_cutoff = int(2 * (1 - self._threshold) * 0x10000)

        def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in split_batches_by_size(batches):
                shingles, offsets = shingle_sets(batch["text"], shingle_words)
                in_range = shingles & 0xFFFF < hash_cutoff
                yield [
                    batch["node"],
                    np.diff(offsets),
                    to_list_array(
                        shingles[in_range], lengths_to_offsets(in_range)[offsets]
                    ),
                ]

        sampled = map_batches(
            self._texts, sample_shingles, "node long, size long, probes array<long>"
        )
        unique_probes = _find_unique_probes(sampled, "node", "size")
        cannot_match = (col("n_rows") == 1) & (
            col("size") - col("private") < self._least_overlap()
        )
        screened = (
            unique_probes.unionByName(
                self._texts.select("node", lit(1).alias("n_rows")),
                allowMissingColumns=True,
            )
            .groupBy("node")
            .agg(
                F.max("size").alias("size"),
                F.sum("private").alias("private"),
                F.sum("n_rows").alias("n_rows"),
            )
            .select(
                "node",
                "size",
                "n_rows",
                (~coalesce(cannot_match, lit(False))).alias("suspect"),
            )
        )
        return materialize(screened, "screened")

    @cached_property
    def _sets(self) -> DataFrame:
        shingle_words = self._width

        def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in split_batches_by_size(batches):
                shingles, offsets = shingle_sets(batch["text"], shingle_words)
                digests = [
                    xxhash.xxh3_128_digest(shingles[a:b]) if a < b else None
                    for a, b in pairwise(offsets)
                ]
                yield [
                    batch["node"],
                    np.diff(offsets),
                    digests,
                    to_list_array(shingles, offsets),
                ]

        texts = sparse_join(
            self._texts,
            self._screened.filter("suspect").select("node"),
            "node",
            "left_semi",
        )
        sets = map_batches(
            texts,
            compute_shingles,
            "node long, size long, digest binary, shingles array<long>",
        )
        return materialize(sets, "shingle-sets")

    @cached_property
    def _classes(self) -> DataFrame:
        return group_exact_duplicates(self._sets)

    @cached_property
    def _ranked(self) -> DataFrame:
        """Representatives with enough shared shingles to match, and those shingles in ascending document frequency."""
        distinct_sets = select_representatives(self._sets, self._classes)
        unique_counts = (
            _find_unique_probes(
                distinct_sets.withColumnRenamed("shingles", "probes"), "node"
            )
            .groupBy("node")
            .count()
        )
        candidates = self._classes.filter("node = representative").join(
            unique_counts, "node", "left"
        )
        candidates = candidates.filter(
            col("size") - zeroifnull("count") >= self._least_overlap()
        )
        candidates = broadcast_if_small(
            materialize(candidates.select("node"), "hopeful"), 16
        )

        postings = distinct_sets.join(candidates, "node").select(
            "node", "size", explode("shingles").alias("shingle")
        )
        doc_frequencies = (
            postings.groupBy("shingle")
            .agg(count("*").alias("holders"))
            .filter("holders > 1")
        )
        ranked = (
            postings.join(materialize(doc_frequencies, "shingle-counts"), "shingle")
            .groupBy("node", "size")
            .agg(
                sort_array(collect_list(struct("holders", "shingle")))["shingle"].alias(
                    "shared"
                )
            )
            .filter(F.size("shared") >= self._least_overlap())
        )
        return materialize(ranked, "ranked-shingles")

    @cached_property
    def _members(self) -> DataFrame:
        """The members of each candidate ``group``. Any two matching sets share at least one group.

        A set's ``reach`` is its suffix length from the pair's first common shingle, an upper bound on their overlap.
        A shingle's group id is the lowest id among the sets that could be the smaller of such a pair, so shingles
        common to the same sets collapse into one group. Sets are only compared within the size ``band`` of the
        smaller one, which keeps a long document out of the groups of all the short documents it contains.
        """
        n_shared = F.size("shared")
        size = col("size")
        reach = col("reach")
        prefixes = self._ranked.select(
            "node",
            "size",
            n_shared.alias("n_shared"),
            posexplode(
                F.slice("shared", 1, (n_shared - self._least_overlap() + 1).cast("int"))
            ).alias("at", "shingle"),
        ).withColumn("reach", col("n_shared") - col("at"))
        own_band, lowest_band = (
            floor(log2(n_shingles)) for n_shingles in (size, self._least_overlap())
        )
        prefixes = prefixes.withColumn("band", explode(sequence(lowest_band, own_band)))
        can_be_smaller = (col("band") == own_band) & meets_jaccard_threshold(
            reach, 2 * size, self._threshold
        )
        buckets = (
            prefixes.groupBy("shingle", "band")
            .agg(
                count("*").alias("holders"),
                F.min(when(can_be_smaller, col("node"))).alias("group"),
                F.min(when(can_be_smaller, size)).alias("smallest"),
            )
            .filter("holders > 1 AND smallest IS NOT NULL")
        )
        members = (
            skew_join(prefixes, buckets, ["shingle", "band"])
            .filter(
                meets_jaccard_threshold(reach, size + col("smallest"), self._threshold)
            )
            .groupBy("group", "node")
            .agg(
                F.max(reach).alias("reach"),
                (F.max("n_shared") + _SET_WEIGHT).alias("weight"),
            )
        )
        return materialize(members, "groups")

    def _spanning_links(self) -> DataFrame:
        """Return a subset of edges with the same connected components as the full similarity graph.

        A single-block group is one tile. In larger groups, each set is first hashed to two tiles, which connects
        near-duplicate clusters in linear time. All block pairs are then compared, except those within one component.
        """
        large_groups = count_blocks(
            self._members, self._block_shingles, "group"
        ).filter("blocks > 1")
        large_groups = materialize(large_groups, "large-groups")
        tile_ids = [
            pmod(xxhash64("node", lit(salt)), 2 * col("blocks")) for salt in range(2)
        ]
        tiles = skew_join(self._members, large_groups, ["group"], "left").select(
            "group",
            "node",
            "reach",
            col("node").alias("class"),
            explode(
                array_distinct(
                    array(*[coalesce(tile_id, lit(0)) for tile_id in tile_ids])
                )
            ).alias("tile"),
        )
        edges = materialize(self._traverse(tiles, spanning=True), "links")
        if large_groups.isEmpty():
            return edges

        members = skew_join(self._members, large_groups, ["group"], "left_semi")
        members = skew_join(members, label_components(edges), ["node"], "left")
        tiles = replicate_to_tiles(
            members.withColumn("class", coalesce("component", "node")),
            self._block_shingles,
        )
        return edges.union(materialize(self._traverse(tiles, spanning=True), "links"))

    def _traverse(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        threshold = self._threshold

        def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch, tile_offsets in rebatch_by_group(batches, ["group", "tile"]):
                nodes, sizes, reaches, classes = (
                    batch[name].to_numpy()
                    for name in ("node", "size", "reach", "class")
                )
                edges = []
                for start, end in pairwise(tile_offsets.tolist()):
                    tree = SignatureTree(
                        *flatten_list_array(batch["shared"][start:end]),
                        sizes[start:end],
                        reaches[start:end],
                    )
                    tile_edges = tree.links(
                        threshold, classes[start:end] if spanning else None
                    )
                    edges += [
                        (start + left, start + right, overlap)
                        for left, right, overlap in tile_edges
                    ]
                left, right, overlap = np.array(edges, int).reshape(-1, 3).T
                yield [
                    *np.sort([nodes[left], nodes[right]], axis=0),
                    overlap,
                    sizes[left] + sizes[right] - overlap,
                ]

        tile_sets = skew_join(
            tiles.select("group", "tile", "node", "reach", "class"),
            self._ranked,
            ["node"],
        )
        sorted_sets = tile_sets.repartition("group", "tile").sortWithinPartitions(
            "group", "tile", "node"
        )
        return map_batches(
            sorted_sets, find_edges, "a long, b long, overlap long, union long"
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each ``JaccardJoin`` component.

    All columns are preserved. Rows with a null id or no words are kept. Among rows that share an id, only the one
    with the longest text is kept.
    """
    join = JaccardJoin(
        docs, shingle_words, threshold, id_column=id_column, text_column=text_column
    )
    duplicates = join.components().filter("doc_id != component_id OR n_rows > 1")
    duplicates = materialize(
        duplicates.select("doc_id", expr("doc_id = component_id").alias("keep_one")),
        "surplus",
    )
    rows = docs.select(
        pack_row_struct(docs), column(id_column).cast("long").alias("doc_id")
    )
    deduplicated = sparse_join(rows, duplicates.select("doc_id"), "doc_id", "left_anti")
    if not (repeated_ids := duplicates.filter("keep_one")).isEmpty():
        text = col("row")[text_column]
        longest_row = max_by("row", struct(length(text), text)).alias("row")
        deduplicated = deduplicated.unionByName(
            sparse_join(rows, repeated_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(longest_row)
        )
    return unpack_row_struct(deduplicated)
