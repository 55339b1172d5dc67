"""Tests for encoding, decoding, token files and sequence packing, with the tokenizers library as the reference."""

import hashlib
import json
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyshelf.llm import queries
from tallyshelf.llm.bpe import encode_documents
from tallyshelf.llm.bpe_decode import decode_documents
from tallyshelf.llm.packing import (
    AttentionCost,
    Placement,
    assemble_sequences,
    pack_by_cost,
    pack_documents,
)
from tallyshelf.llm.token_files import SequenceReader, read_documents, write_token_files
from tallyshelf.llm.vocabulary import Encoder, Vocabulary
from tests.llm.brute_force import pack_ids, sha256
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    reference_encode,
    reference_decode,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_rows, rows

FRAGMENTS = [
    *" \n\t\r.,'aZ1é#\x01\x1c\x85\xa0\u0301\u180e\u2003\u3000Σ漢",
    "'s",
    " the",
    "<|endoftext|>",
]
FRAGMENTS.append("\N{BOOKS}")


@pytest.fixture(scope="module", params=["byte_bpe", "word_bpe"])
def vocabulary(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def encode_documents_table(data_dir, vocabulary):
    return {
        doc["doc_id"]: reference_encode(vocabulary, doc["text"])
        for doc in read_rows(data_dir, "documents")
    }


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4)
)
@settings(max_examples=400, deadline=None, database=None)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts), end_id=2)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_encode(vocabulary, t) + [2] for t in texts
    ]


def test_context_dependent_tokenizer_requires_full_text_encoding(
    byte_bpe, frame, tmp_path
):
    definition = json.loads(byte_bpe.definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(definition))
    prefix_space_bpe = Vocabulary.named("other.json", str(tmp_path))
    assert Encoder(prefix_space_bpe).encode(pa.array(["a\nb."]), 2)[
        0
    ].tolist() == reference_encode(prefix_space_bpe, "a\nb.") + [2]
    with pytest.raises(ValueError, match="neighbours"):
        encode_documents(frame([]), prefix_space_bpe)


def test_round_trip_query_matches_reference(spark, small_dir, byte_bpe):
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(pack_ids(ids)).hexdigest(),
            sha256(reference_decode(byte_bpe, ids)),
        )
        for doc_id, ids in encode_documents_table(small_dir, byte_bpe).items()
    ]
    assert rows(queries.bpe_round_trip(spark, small_dir)) == sorted(expected)


def test_encodes_and_decodes_edge_case_rows_across_blocks_and_buckets(
    frame, vocabulary
):
    docs = EDGE_CASE_DOCS + [(seed, generate_text(300, seed)) for seed in range(20, 40)]
    encoded_df = encode_documents(
        with_conflicting_columns(frame(docs)),
        vocabulary,
        block_words=1,
        bucket_words=2000,
    )
    decoded_df = decode_documents(
        with_conflicting_columns(encoded_df), vocabulary
    ).select("doc_id", "ids", "text")
    expected = [(doc_id, reference_encode(vocabulary, text)) for doc_id, text in docs]
    assert to_multiset(decoded_df.collect()) == to_multiset(
        (doc_id, ids, reference_decode(vocabulary, ids)) for doc_id, ids in expected
    )


def test_decoding_arbitrary_ids_matches_reference(frame, byte_bpe):
    rng = random.Random(1)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(size)]
        for size in range(200)
    ]
    expected = [(ids, reference_decode(byte_bpe, ids)) for ids in id_lists] + [
        (None, ""),
        ([None, 64, -1], "a"),
    ]
    decoded_df = decode_documents(
        frame([(ids,) for ids, _ in expected], "ids array<int>"), byte_bpe
    )
    assert to_multiset(decoded_df.collect()) == to_multiset(expected)


def test_token_file_query_matches_reference(spark, small_dir, byte_bpe):
    encoded_docs = sorted(
        (doc_id, ids + [2])
        for doc_id, ids in encode_documents_table(small_dir, byte_bpe).items()
    )
    offsets = accumulate((len(ids) for _, ids in encoded_docs), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(pack_ids(ids)))
        for (doc_id, ids), offset in zip(encoded_docs, offsets)
    ]
    assert rows(queries.token_file_index(spark, small_dir)) == expected


def test_edge_case_rows_round_trip_through_multiple_files_with_zero_copy_reads(
    spark, configure, frame, byte_bpe, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    output_dir = str(tmp_path / "token files")
    manifest_df = write_token_files(
        with_conflicting_columns(frame(EDGE_CASE_DOCS)),
        output_dir,
        byte_bpe,
        end_id=2,
        sequence_length=8,
    )
    sorted_docs = sorted(
        EDGE_CASE_DOCS, key=lambda doc: (doc[0] is None, doc[0], doc[1] or "")
    )
    encoded_docs = [reference_encode(byte_bpe, text) + [2] for _, text in sorted_docs]
    expected = zip(
        (doc_id for doc_id, _ in sorted_docs),
        accumulate(map(len, encoded_docs), initial=0),
        encoded_docs,
    )
    assert manifest_df.count() > 1 and to_multiset(
        read_documents(spark, output_dir).collect()
    ) == to_multiset(expected)

    reader = SequenceReader(output_dir)
    allocated_before = pa.total_allocated_bytes()
    sequences = list(reader)
    assert pa.total_allocated_bytes() <= allocated_before
    assert {(len(ids), len(mask)) for ids, mask in sequences} == {(8, 8)}
    assert [
        token for ids, mask in sequences for token in ids.filter(mask).to_pylist()
    ] == sum(encoded_docs, [])
    with pytest.raises(FileExistsError):
        write_token_files(frame([]), output_dir, byte_bpe, end_id=2)


def test_packs_longest_items_first_into_lowest_cost_sequence_with_capacity():
    assert pack_by_cost([2, 6, 3, 3, 2], 8, AttentionCost(linear=0, quadratic=1)) == [
        Placement(item=0, start=0, length=2, sequence=1, offset=6),
        Placement(item=1, start=0, length=6, sequence=0, offset=0),
        Placement(item=2, start=0, length=3, sequence=1, offset=0),
        Placement(item=3, start=0, length=3, sequence=1, offset=3),
        Placement(item=4, start=0, length=2, sequence=0, offset=6),
    ]


def test_balanced_packing_has_lower_cost_variance_than_first_fit():
    lengths = np.minimum(
        np.random.default_rng(1).lognormal(6, 0.8, 5000).astype(int) + 1, 4096
    )
    cost = AttentionCost(linear=0, quadratic=1)
    _, _, piece_lengths, sequence_ids, _ = np.array(
        pack_by_cost(lengths.tolist(), 4096, cost)
    ).T
    used_capacity = np.zeros(len(lengths))
    first_fit_costs = np.zeros(len(lengths))
    for length in sorted(lengths, reverse=True):
        bin_index = np.argmax(used_capacity + length <= 4096)
        used_capacity[bin_index] += length
        first_fit_costs[bin_index] += cost(length)
    assert (
        np.bincount(sequence_ids, cost(piece_lengths)).std()
        < 0.9 * first_fit_costs[used_capacity > 0].std()
    )
    assert (
        sequence_ids.max() == (lengths.sum() - 1) // 4096
        and np.bincount(sequence_ids, piece_lengths).max() <= 4096
    )


def test_packing_query_places_each_token_exactly_once(spark, small_dir, word_bpe):
    encoded_docs = {
        doc_id: ids + [2]
        for doc_id, ids in encode_documents_table(small_dir, word_bpe).items()
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    tokens_per_doc = defaultdict(int)
    tokens_per_sequence = defaultdict(int)
    for piece in sorted(pieces):
        ids = encoded_docs[piece.doc_id]
        checksum = zlib.crc32(pack_ids(ids[piece.start : piece.start + piece.length]))
        assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (
            tokens_per_doc[piece.doc_id],
            len(ids),
            checksum,
        )
        tokens_per_doc[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == tokens_per_sequence[piece.sequence_id]
        tokens_per_sequence[piece.sequence_id] += piece.length
    assert tokens_per_doc == {doc_id: len(ids) for doc_id, ids in encoded_docs.items()}
    assert (
        max(tokens_per_sequence.values()) <= 4096
        and len(tokens_per_sequence) * 4096 - sum(tokens_per_sequence.values()) < 4096
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_packs_edge_case_and_heavily_duplicated_rows_across_pools(frame, word_bpe):
    docs = EDGE_CASE_DOCS + [(9, "the same row again")] * 3000
    pieces_df = pack_documents(
        with_conflicting_columns(frame(docs)),
        word_bpe,
        end_id=2,
        capacity=48,
        sequences_per_pool=100,
    )
    sequences = sorted(assemble_sequences(pieces_df, capacity=48, pad_id=-1).collect())
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    actual = defaultdict(list)
    for sequence in sequences:
        assert len(sequence.input_ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 48
        )
        *pieces, padding = np.split(
            sequence.input_ids, np.cumsum(sequence.piece_lengths)
        )
        assert set(padding) <= {-1}
        for doc_id, piece in zip(sequence.doc_ids, pieces):
            actual[doc_id] += piece.tolist()
    expected = defaultdict(list)
    for doc_id, text in docs:
        expected[doc_id] += reference_encode(word_bpe, text) + [2]
    assert {key: sorted(ids) for key, ids in actual.items()} == {
        key: sorted(ids) for key, ids in expected.items()
    }
    assert sum(sequence.n_tokens for sequence in sequences) > 0.98 * 48 * len(sequences)


def test_pads_binary_sequences_unless_length_is_power_of_two(frame):
    pieces = [
        (1, 1, 0, 2, 1.0, pack_ids([70_000])),
        (2, 2, 0, 0, 2.0, pack_ids([5, 2])),
    ]
    pieces.append((3, 2, 1, 0, 2.0, pack_ids([6, 2])))
    schema = "doc_id long, length long, sequence_id long, offset long, cost double, ids binary"
    assert rows(assemble_sequences(frame(pieces, schema), capacity=5, pad_id=9)) == [
        (0, pack_ids([5, 2, 70_000, 9, 9]), 3, 3.0, [2, 1], [2, 1]),
        (1, pack_ids([6, 2]), 2, 2.0, [3], [2]),
    ]


def test_empty_input_produces_no_tokens(spark, frame, byte_bpe, tmp_path):
    assert decode_documents(encode_documents(frame([]), byte_bpe), byte_bpe).isEmpty()
    assert pack_documents(frame([]), byte_bpe, end_id=2).isEmpty()
    assert write_token_files(frame([]), str(tmp_path), byte_bpe, end_id=2).isEmpty()
    assert (
        read_documents(spark, str(tmp_path)).isEmpty()
        and len(SequenceReader(str(tmp_path))) == 0
    )
