"""BPE encoding using a distributed lookup table of distinct words.

A corpus has far fewer distinct words than occurrences, so each word is encoded once and its token ids are joined back
to every occurrence. Shuffling one row per occurrence would move several times the corpus size, so the join uses two
levels instead:

1. Texts are split into words and stored in dictionary-encoded *blocks*. A block stores each distinct word once, at a
   dictionary index called a *slot*, and stores a slot for every word position.
2. Each block's distinct words are hash-partitioned into *buckets* as lookup requests. A bucket is one partition of
   the word table: it encodes each word once and responds with the token ids for each slot. Even the most frequent
   word is requested only once per block.
3. The responses are joined back to their block, where each position looks up the token ids for its slot.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    collect_list,
    explode,
    monotonically_increasing_id,
    struct,
)

from tallyshelf.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    to_list_array,
    iter_slices_by_size,
    split_batches_by_size,
)
from tallyshelf.llm.bpe_decode import decode_ids
from tallyshelf.llm.frames import column, map_batches, sanitize_text
from tallyshelf.llm.id_format import IdFormat
from tallyshelf.llm.vocabulary import Encoder, Vocabulary, split_words
from tallyshelf.sources.scratch import materialize

_WORDS_PER_STEP = 1 << 18
# Sample one in this many distinct words, by hash, to estimate the distinct word count.
_SAMPLING_INTERVAL = 256
_MESSAGE_SCHEMA = "bucket int, block long, slots binary, lengths binary, content binary"


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress 32-bit integers as varints grouped by byte plane: all first bytes, then all second bytes, and so on."""
    planes = []
    while len(values):
        has_more = values > 0x7F
        planes.append(values.astype(np.uint8) & 0x7F | has_more.view(np.uint8) << 7)
        values = values[has_more] >> 7
    return zstandard.compress(b"".join(planes))


def _decompress_ints(compressed: bytes) -> np.ndarray:
    def decode_varints(planes: np.ndarray, count: int) -> np.ndarray:
        values = (planes[:count] & 0x7F).astype(np.uint32)
        has_more = planes[:count] > 0x7F
        if has_more.any():
            values[has_more] |= (
                decode_varints(planes[count:], np.count_nonzero(has_more)) << 7
            )
        return values

    content = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    return decode_varints(content, np.count_nonzero(content <= 0x7F))


def _compress_values(values: pa.Array) -> tuple[bytes, bytes]:
    content, offsets = flatten_binary_array(values)
    return _compress_ints(np.diff(offsets)), zstandard.compress(content, level=6)


def _decompress_values(message: dict) -> pa.Array:
    content = np.frombuffer(zstandard.decompress(message["content"]), np.uint8)
    return to_binary_array(
        content, lengths_to_offsets(_decompress_ints(message["lengths"]))
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words)
    ).view(np.int64)


def _block(parts: list[tuple[pa.Array, pa.DictionaryArray, np.ndarray]]) -> list:
    keys, words, chunk_offsets = zip(*parts)
    chunks = pa.chunked_array(words).unify_dictionaries().chunks
    distinct_words = chunks[0].dictionary
    chunk_indices = [chunk.indices.to_numpy() for chunk in chunks]
    # Assign low slots to frequent words so that positions compress well. Breaking ties alphabetically does the same
    # for the words and their token ids.
    counts = pa.table(
        {
            "count": sum(
                np.bincount(indices, minlength=len(distinct_words))
                for indices in chunk_indices
            ),
            "word": distinct_words,
        }
    )
    frequency_order = pc.sort_indices(
        counts, [("count", "descending"), ("word", "ascending")]
    ).to_numpy()
    slots = np.argsort(frequency_order).astype(np.uint32)
    positions = np.concatenate([slots[indices] for indices in chunk_indices])
    word_counts = np.concatenate([np.diff(offsets) for offsets in chunk_offsets])
    values = [
        _compress_ints(word_counts),
        _compress_ints(positions),
        *_compress_values(distinct_words.take(frequency_order)),
    ]
    hashes = _hash_words(distinct_words)
    values.append(hashes[hashes % _SAMPLING_INTERVAL == 0])
    return [
        to_list_array(pa.concat_arrays(keys), np.array([0, len(word_counts)])),
        *zip(values),
    ]


def _split_into_blocks(
    texts_df: DataFrame, key_type: str, block_words: int
) -> DataFrame:
    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        parts, block_size = [], 0
        for batch in split_batches_by_size(batches):
            words, offsets = split_words(batch["text"])
            # Copy the keys, because a view would keep the batch's texts in memory.
            parts.append((pa.concat_arrays([batch["key"]]), words, offsets))
            block_size += len(words) + batch.num_rows + words.dictionary.nbytes // 16
            if block_size >= block_words:
                yield _block(parts)
                parts, block_size = [], 0
        if parts:
            yield _block(parts)

    payload_schema = "word_counts binary, positions binary, lengths binary, content binary, counted array<long>"
    blocks_df = map_batches(
        texts_df, build_blocks, f"keys array<{key_type}>, {payload_schema}"
    )
    return materialize(
        blocks_df.withColumn("block", monotonically_increasing_id()), "word-blocks"
    )


def _build_lookup_requests(blocks_df: DataFrame, num_buckets: int) -> DataFrame:
    """Build one lookup request per (block, bucket) pair, holding the block's words that hash to that bucket."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in _iter_rows(batches):
            words = _decompress_values(block)
            bucket_ids = _hash_words(words) % num_buckets
            bucket_order = np.argsort(bucket_ids, kind="stable")
            nonempty_buckets, starts = np.unique(
                bucket_ids[bucket_order], return_index=True
            )
            requests = [
                (
                    bucket,
                    block["block"],
                    _compress_ints(np.diff(slots, prepend=0)),
                    *_compress_values(words.take(slots)),
                )
                for bucket, slots in zip(
                    nonempty_buckets.tolist(), np.split(bucket_order, starts[1:])
                )
            ]
            if requests:
                yield list(zip(*requests))

    return map_batches(
        blocks_df.select("block", "lengths", "content"), build_requests, _MESSAGE_SCHEMA
    )


def _resolve_lookup_requests(
    requests_df: DataFrame, vocabulary: Vocabulary, num_buckets: int
) -> DataFrame:
    """Replace the words in each lookup request with their token ids."""

    def resolve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = Encoder(vocabulary)
        for batch in split_batches_by_size(batches, "content"):
            requested_words = (
                _decompress_values(request).view(pa.large_string())
                for request in batch.to_pylist()
            )
            responses = [
                _compress_values(encoder.encode_words(words))
                for words in requested_words
            ]
            yield [batch["bucket"], batch["block"], batch["slots"], *zip(*responses)]

    return map_batches(
        requests_df.repartitionById(num_buckets, "bucket"),
        resolve_requests,
        _MESSAGE_SCHEMA,
    )


def encode_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    block_words: int = 6_000_000,
    bucket_words: int = 100_000,
    id_format: IdFormat = IdFormat.LIST,
    round_trip: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document and return ``id_column`` and its token ``ids``, without adding special tokens.

    The tokenizer must split on whitespace. A task holds one block of about ``block_words`` words, or one bucket of
    at most about ``bucket_words`` distinct words. Only the tokenizer is broadcast. With ``round_trip``, the same task
    also decodes the ids into ``text``, avoiding the extra Python worker that ``decode_documents`` would need.

    Null or empty texts produce no token ids, and long texts are not truncated. ``id_column`` is passed through and
    may contain nulls or duplicates: every input row produces one output row. Empty input produces an empty result.
    Other columns are ignored.
    """
    if not vocabulary.by_words:
        raise ValueError("this tokenizer's ids for a word may depend on its neighbours")
    texts_df = docs_df.select(
        column(id_column).alias("key"), sanitize_text(text_column).alias("text")
    )
    key_type = texts_df.schema["key"].dataType.simpleString()
    blocks_df = _split_into_blocks(texts_df, key_type, block_words)
    (num_sampled_words,) = (
        blocks_df.select(explode("counted").alias("word"))
        .agg(approx_count_distinct("word"))
        .first()
    )
    num_buckets = max(
        docs_df.sparkSession.sparkContext.defaultParallelism,
        1 + num_sampled_words * _SAMPLING_INTERVAL // bucket_words,
    )
    responses_df = _resolve_lookup_requests(
        _build_lookup_requests(blocks_df, num_buckets), vocabulary, num_buckets
    )
    block_responses_df = responses_df.groupBy("block").agg(
        collect_list(struct("slots", "lengths", "content")).alias("answers")
    )

    def assemble_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in _iter_rows(batches):
            responses = block["answers"] or []
            response_slots = np.concatenate(
                [
                    [],
                    *(
                        np.cumsum(_decompress_ints(response["slots"]))
                        for response in responses
                    ),
                ]
            )
            response_ids = pa.chunked_array(
                map(_decompress_values, responses), pa.large_binary()
            ).combine_chunks()
            ids_by_slot = response_ids.take(np.argsort(response_slots))
            positions = _decompress_ints(block["positions"])
            text_offsets = lengths_to_offsets(_decompress_ints(block["word_counts"]))
            for row_slice in iter_slices_by_size(text_offsets, _WORDS_PER_STEP):
                offsets = text_offsets[row_slice.start : row_slice.stop + 1]
                ids, word_offsets = vocabulary.unpack(
                    ids_by_slot.take(positions[offsets[0] : offsets[-1]])
                )
                encoded = id_format.column(ids, word_offsets[offsets - offsets[0]])
                yield [block["keys"][row_slice], encoded] + (
                    [decode_ids(encoded, vocabulary)] if round_trip else []
                )

    joined_df = blocks_df.select("block", "keys", "word_counts", "positions").join(
        block_responses_df.hint("merge"), "block", "left"
    )
    output_schema = f"key {key_type}, ids {id_format.value}" + (
        ", text string" if round_trip else ""
    )
    return map_batches(joined_df, assemble_token_ids, output_schema).withColumnRenamed(
        "key", id_column
    )
