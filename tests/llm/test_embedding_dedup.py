"""Tests for embedding near-duplicate detection against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np
import pytest

from tallyshelf.llm.binary_codes import fit_index, fit_rotation, l2_normalize
from tallyshelf.llm.embedding_dedup import find_embedding_duplicates
from tallyshelf.llm.queries import embedding_groups
from tests.llm.brute_force import find_cosine_edges, label_connected_components
from tests.llm.samples import with_conflicting_columns
from tests.support import measured, read_rows, rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def compute_expected_rows(ids, vectors):
    edges = [(ids[a], ids[b]) for a, b in find_cosine_edges(vectors, 0.9)]
    degrees = Counter(node for edge in edges for node in edge)
    labels = label_connected_components(ids, edges)
    return sorted(
        (vec_id, degrees[vec_id], labels[vec_id], vec_id == labels[vec_id])
        for vec_id in ids
    )


def rotate_vectors(unit_vectors, cosine, rng):
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_query_matches_brute_force(spark, small_dir):
    ids, vectors = zip(
        *[
            (row["vec_id"], row["embedding"])
            for row in read_rows(small_dir, "embeddings")
        ]
    )
    assert rows(embedding_groups(spark, small_dir)) == compute_expected_rows(
        ids, vectors
    )


def test_high_recall_and_no_false_positives_near_threshold(frame):
    rng = np.random.default_rng(1)
    unit_vectors = l2_normalize(rng.standard_normal((3000, 64)) + 0.3)
    vectors = np.vstack(
        [
            unit_vectors,
            7 * rotate_vectors(unit_vectors[:1000], 0.901, rng),
            rotate_vectors(unit_vectors[1000:2000], 0.899, rng),
        ]
    )
    expected = compute_expected_rows(range(5000), vectors)
    actual = rows(
        find_embedding_duplicates(
            frame(enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA), sample_size=1500
        )
    )
    assert all(
        row in (expected_row, (row[0], 0, row[0], True))
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert (
        sum(row[1] for row in actual)
        >= 0.97 * sum(row[1] for row in expected)
        == 0.97 * 2000
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_counts_are_exact_for_multi_block_cluster_and_edge_case_rows(frame):
    rng = np.random.default_rng(2)
    unit_vectors = l2_normalize(rng.standard_normal((200, 32)))
    dense_cluster = rotate_vectors(np.repeat(unit_vectors[:1], 120, axis=0), 0.995, rng)
    vectors = np.vstack(
        [unit_vectors, dense_cluster, np.repeat(dense_cluster[:2], 30, axis=0)]
    ).tolist()
    invalid_vectors = 2 * [
        None,
        [],
        [0.0] * 32,
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    edge_cases = [
        *enumerate(invalid_vectors, 1000),
        (2000, [1, 0]),
        (2001, [3e38, 1e37]),
        (2002, [0, 1]),
        (2003, [1, 0, 0]),
    ]
    records = [
        *enumerate(vectors),
        *edge_cases,
        (5, vectors[5]),
        (5, None),
        (None, vectors[0]),
    ]

    expected = compute_expected_rows(range(len(vectors)), vectors) + [
        (n, 0, n, True) for n in range(1000, 1012)
    ]
    expected += [
        (2000, 1, 2000, True),
        (2001, 1, 2000, False),
        (2002, 0, 2002, True),
        (2003, 0, 2003, True),
    ]
    assert (
        rows(
            find_embedding_duplicates(
                with_conflicting_columns(frame(records, EMBEDDINGS_SCHEMA)),
                block_rows=25,
            )
        )
        == expected
    )


def test_shuffle_volume_scales_with_cluster_size_not_pair_count(spark, frame, tmp_path):
    rng = np.random.default_rng(4)
    dense_cluster = rotate_vectors(
        np.repeat(l2_normalize(rng.standard_normal((1, 32))), 2000, axis=0), 0.999, rng
    )
    embeddings = frame(
        enumerate(np.vstack([dense_cluster, rng.standard_normal((4000, 32))]).tolist()),
        EMBEDDINGS_SCHEMA,
    )
    with measured(spark, tmp_path) as metrics:
        actual = rows(
            find_embedding_duplicates(embeddings, block_rows=40),
            "n_links",
            "component_id",
        )
    assert actual == [(0, vec_id) for vec_id in range(2000, 6000)] + [(1999, 0)] * 2000
    assert metrics["shuffled"] < 2000 * 1999 / 2 / 2


def test_empty_input_returns_no_rows(frame):
    assert find_embedding_duplicates(frame([], EMBEDDINGS_SCHEMA)).isEmpty()


def test_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(3)
    points = rng.standard_normal((2000, 16)) * np.linspace(0.2, 3, 16)

    def quantisation_error(iterations):
        rotated = points @ fit_rotation(points, np.random.default_rng(0), iterations)
        return np.square(np.sign(rotated) - rotated).sum()

    assert quantisation_error(20) < quantisation_error(1) < quantisation_error(0)
    unit_vectors = l2_normalize(points + 2)
    quantiser, _ = fit_index(
        unit_vectors, threshold=0.9, key_bits=6, recall=0.99, seed=0
    )
    assert (
        np.abs(
            np.unpackbits(quantiser.encode(unit_vectors).view(np.uint8), axis=1).mean(
                axis=0
            )
            - 0.5
        ).max()
        < 0.1
    )
