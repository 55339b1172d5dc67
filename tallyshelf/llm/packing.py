"""Pack documents into full training sequences with balanced compute cost.

With attention masked to each piece (a contiguous span of one document), a sequence's cost is the sum of its pieces'
costs, each quadratic in the piece's length. Sequences of equal length can therefore differ widely in cost, and the
slowest becomes the straggler in a training step.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    repeat,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallyshelf.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_batches_by_size,
    rebatch_by_group,
)
from tallyshelf.llm.frames import broadcast_if_small, column, map_batches, sanitize_text
from tallyshelf.llm.id_format import IdFormat
from tallyshelf.llm.vocabulary import Vocabulary, encoder_for
from tallyshelf.operators.ordering import with_running_total
from tallyshelf.sources.scratch import materialize

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, cost double"


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece of n tokens: ``linear * n + quadratic * n * n``.

    A transformer layer of width d takes about 24 d^2 n + 4 d n^2 FLOPs. The defaults use that ratio for d = 2048.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 2048)

    def __call__(self, length):
        return self.linear * length + self.quadratic * length * length


class Placement(NamedTuple):
    """Assignment of ``length`` tokens of ``item``, beginning at ``start``, to ``offset`` in ``sequence``."""

    item: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_by_cost(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> list[Placement]:
    """Greedily assign items, longest first, to the lowest-cost sequence with enough free capacity.

    Uses the minimum number of sequences that can hold all tokens. An item that fits nowhere is split: its prefix fills
    the sequence with the most free capacity, and the remainder is requeued. Placements are returned in item order.
    """
    pending = [(-length, item, 0) for item, length in enumerate(lengths)]
    heapq.heapify(pending)
    cost_heap = [(0.0, 0, sequence) for sequence in range(-(-sum(lengths) // capacity))]
    # Sequences that cannot fit the current item, least full first. They move back to cost_heap as items get shorter.
    deferred_heap: list[tuple[int, float, int]] = []
    placements = []
    while pending:
        neg_length, item, start = heapq.heappop(pending)
        length = -neg_length
        while deferred_heap and deferred_heap[0][0] + length <= capacity:
            used, total_cost, sequence = heapq.heappop(deferred_heap)
            heapq.heappush(cost_heap, (total_cost, used, sequence))
        while cost_heap and cost_heap[0][1] + length > capacity:
            total_cost, used, sequence = heapq.heappop(cost_heap)
            heapq.heappush(deferred_heap, (used, total_cost, sequence))
        if cost_heap:
            total_cost, used, sequence = heapq.heappop(cost_heap)
        else:
            used, total_cost, sequence = heapq.heappop(deferred_heap)
            heapq.heappush(
                pending, (capacity - used - length, item, start + capacity - used)
            )
            length = capacity - used
        placements.append(Placement(item, start, length, sequence, used))
        heapq.heappush(cost_heap, (total_cost + cost(length), used + length, sequence))
    return sorted(placements)


def _encode_in_chunks(
    texts: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches_by_size(batches):
            ids, offsets = encoder_for(vocabulary).encode(batch["text"], end_id)
            doc_tokens = np.diff(offsets)
            first_chunk_index = lengths_to_offsets(-(-doc_tokens // capacity))
            doc_index = offsets_to_segment_ids(first_chunk_index)
            start = (
                np.arange(len(doc_index)) - first_chunk_index[doc_index]
            ) * capacity
            chunk_offsets = np.append(offsets[doc_index] + start, len(ids))
            yield [
                batch["doc_id"].take(doc_index),
                start,
                np.diff(chunk_offsets),
                doc_tokens[doc_index],
                to_binary_array(ids, chunk_offsets),
            ]

    return map_batches(texts, encode, _CHUNK_SCHEMA)


def _assign_pools(chunks: DataFrame, tokens_per_pool: int) -> tuple[Column, DataFrame]:
    """Return an expression that hash-partitions chunks evenly into pools, and the token count of each pool."""
    n_pools = max(
        1, -(-(chunks.agg(F.sum("length")).first()[0] or 0) // tokens_per_pool)
    )
    # Hashing by id is independent of input partitioning. Fall back to row numbers only if duplicate ids cause skew.
    for keys in (["doc_id", "start"], ["row_number"]):
        pool_col = pmod(xxhash64(*keys), lit(n_pools)).alias("pool")
        pool_sizes = materialize(
            chunks.groupBy(pool_col).agg(F.sum("length").alias("tokens")), "pools"
        )
        if pool_sizes.filter(col("tokens") > 2 * tokens_per_pool).isEmpty():
            break
    return pool_col, pool_sizes


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 4096,
    cost: AttentionCost = AttentionCost(),
    sequences_per_pool: int = 1024,
    id_format: IdFormat = IdFormat.LIST,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and pack the token ids into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens``, ``sequence_id``
    (consecutive from 0), ``offset`` within the sequence, ``cost`` and ``ids``. Each token is in exactly one piece.

    Documents are hash-partitioned into pools of about ``sequences_per_pool`` sequences, and each pool is packed by
    ``pack_by_cost`` in one task. Pools are random samples of the corpus, so their sequences have similar costs and
    mix sources. Each pool needs less than one sequence of padding.

    Null or empty text encodes to just ``end_id``. Text longer than ``capacity`` is split into full-length chunks and
    a remainder, which are assigned to pools independently. Rows with null or duplicate ids are packed like any other;
    ties in length are broken by id. Empty input produces no pieces. Other columns are ignored.
    """
    vocabulary.require_id(end_id)
    texts = docs.select(
        column(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    chunks = _encode_in_chunks(texts, vocabulary, end_id, capacity)
    chunks = materialize(
        chunks.withColumn("row_number", monotonically_increasing_id()), "chunks"
    )
    pool_col, pool_sizes = _assign_pools(chunks, capacity * sequences_per_pool)
    n_sequences = expr(f"(tokens + {capacity - 1}) DIV {capacity}")
    pool_starts = with_running_total(pool_sizes, [], ["pool"], n_sequences)
    pool_starts = pool_starts.select(
        "pool", (col("running") - n_sequences).alias("first_sequence")
    )
    pool_starts = broadcast_if_small(materialize(pool_starts, "pool-starts"), 16)

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch, pool_offsets in rebatch_by_group(batches, ["pool"]):
            for pool_start, pool_end in pairwise(pool_offsets):
                rows = batch[pool_start:pool_end]
                item, start, length, sequence, offset = np.array(
                    pack_by_cost(rows["length"].to_pylist(), capacity, cost)
                ).T
                ids, _ = vocabulary.unpack(rows["ids"])
                yield [
                    rows["doc_id"].take(item),
                    rows["start"].to_numpy()[item] + start,
                    length,
                    rows["doc_tokens"].take(item),
                    rows["first_sequence"][0].as_py() + sequence,
                    offset,
                    cost(length),
                    id_format.column(ids, lengths_to_offsets(length)),
                ]

    partitioned_chunks = (
        chunks.select("*", pool_col)
        .drop("row_number")
        .join(pool_starts, "pool")
        .repartition("pool")
    )
    sorted_chunks = partitioned_chunks.sortWithinPartitions(
        "pool", "doc_id", "start", "doc_tokens", "ids"
    )
    return map_batches(
        sorted_chunks, pack_pools, f"{_PIECE_SCHEMA}, ids {id_format.value}"
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence.

    Each row has ``sequence_id``, ``input_ids``, ``n_tokens`` (before padding), ``cost``, ``doc_ids`` and
    ``piece_lengths``. Sequences are padded to ``capacity``, unless their length is a power of two and therefore
    already hardware-friendly. Token ids keep the format of the input pieces.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    n_tokens = col("n_tokens")
    pad_length = (
        when(bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens).cast("int")
    )
    if pieces.schema["ids"].dataType.simpleString() == IdFormat.LIST.value:
        padded_ids = concat(
            flatten("pieces.ids"), array_repeat(lit(pad_id), pad_length)
        )
    else:
        concatenated_ids = aggregate(
            "pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)
        )
        padded_ids = concat(
            concatenated_ids,
            unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length)),
        )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            sorted_pieces.alias("pieces"),
            F.sum("length").alias("n_tokens"),
            F.sum("cost").alias("cost"),
        )
        .select(
            "sequence_id",
            padded_ids.alias("input_ids"),
            "n_tokens",
            "cost",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("piece_lengths"),
        )
    )
