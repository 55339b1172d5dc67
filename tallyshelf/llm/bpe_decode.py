"""Decode token ids by joining them to a lookup table of token pieces.

The table is no larger than the vocabulary, so every task holds a copy. The map-side hash join needs no shuffle and
preserves token order.
"""

import json
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tallyshelf.llm.arrays import (
    lengths_to_offsets,
    flatten_binary_array,
    iter_slices_by_size,
)
from tallyshelf.llm.frames import (
    column,
    pack_row_struct,
    prepare_python_tasks,
    unpack_row_struct,
)
from tallyshelf.llm.id_format import to_id_lists
from tallyshelf.llm.vocabulary import Vocabulary

_IDS_PER_STEP = 1 << 18


def _build_char_to_byte_map() -> dict[str, int]:
    """Map the characters of a byte-level vocabulary back to bytes.

    Printable Latin-1 bytes represent themselves, and all other bytes use code points starting at U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }


@lru_cache(maxsize=1)
def piece_table(vocabulary: Vocabulary) -> tuple[pa.RecordBatch, bytes]:
    """Return the lookup table from token ``id`` to ``piece`` bytes, and the piece separator.

    Every piece starts with the separator, which must be stripped from the start of the decoded text.
    """
    definition = json.loads(vocabulary.definition)
    token_to_id = definition["model"]["vocab"] | {
        added["content"]: added["id"] for added in definition["added_tokens"]
    }
    if definition["decoder"] is None:
        pieces = [f" {token}".encode() for token in token_to_id]
        separator = b" "
    elif definition["decoder"]["type"] == "ByteLevel":
        char_to_byte = _build_char_to_byte_map()
        pieces = [
            (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= {*token}
                else token.encode()
            )
            for token in token_to_id
        ]
        separator = b""
    else:
        raise ValueError(
            f"the decoder {definition['decoder']['type']} is not supported"
        )
    ids = pa.array(token_to_id.values(), pa.int32())
    return (
        pa.record_batch({"id": ids, "piece": pa.array(pieces, pa.large_binary())}),
        separator,
    )


def decode_ids(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each row of token ids to text."""
    pieces, separator = piece_table(vocabulary)
    id_lists = to_id_lists(ids)
    offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    text_chunks = []
    for row_slice in iter_slices_by_size(offsets, _IDS_PER_STEP):
        piece_indices = pc.index_in(id_lists[row_slice].flatten(), pieces["id"])
        content, piece_offsets = flatten_binary_array(
            pieces["piece"].take(piece_indices).fill_null(b"")
        )
        text_offsets = piece_offsets[
            offsets[row_slice.start : row_slice.stop + 1] - offsets[row_slice.start]
        ].tolist()
        decoded = [
            str(content[start + len(separator) : end], "utf-8", "replace")
            for start, end in pairwise(text_offsets)
        ]
        text_chunks.append(pa.array(decoded, pa.string()))
    return pa.concat_arrays(text_chunks)


def decode_documents(
    encoded_df: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids"
) -> DataFrame:
    """Add a ``text`` column decoded from each row's token ids, in either ``IdFormat``, including special tokens.

    A null ``ids_column`` decodes to empty text, null or unknown ids within a list are skipped, and invalid UTF-8
    becomes U+FFFD. Each row is decoded independently and in full, without a shuffle. Any existing ``text`` column is
    replaced.
    """
    prepare_python_tasks(encoded_df.sparkSession)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return decode_ids(ids, vocabulary)

    decoded_df = encoded_df.select(
        pack_row_struct(encoded_df), decode(column(ids_column)).alias("text")
    )
    return unpack_row_struct(decoded_df, {"text": col("text")})
