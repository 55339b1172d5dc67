"""Tests for the Jaccard join and its signature tree against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tallyshelf.llm import signature_tree
from tallyshelf.llm.arrays import lengths_to_offsets
from tallyshelf.llm.graph import label_components
from tallyshelf.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tallyshelf.llm.queries import near_copy_groups
from tallyshelf.llm.signature_tree import SignatureTree
from tallyshelf.llm.words import shingle_sets
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import read_rows, rows


def build_signature_tree(sets):
    sizes = np.array([len(tokens) for tokens in sets])
    return SignatureTree(
        np.concatenate([sorted(tokens) for tokens in sets]),
        lengths_to_offsets(sizes),
        sizes,
        sizes,
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words[: len(words) - rng.randrange(num_edits + 1)])


def compute_expected_components(docs, shingle_size, threshold):
    sets = {doc_id: brute_force.shingles(text, shingle_size) for doc_id, text in docs}
    edges = brute_force.find_jaccard_edges(sets, threshold)
    labels = brute_force.label_connected_components(sets, edges)
    return sorted((doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in sets), edges


@pytest.mark.parametrize("bitmap_bits", [64, 1 << 14])
@pytest.mark.parametrize("threshold", [0.5, 0.8, 1])
def test_signature_tree_matches_brute_force(monkeypatch, bitmap_bits, threshold):
    monkeypatch.setattr(signature_tree, "MAX_BITMAP_BITS", bitmap_bits)
    rng = random.Random(1)
    base_sets = [rng.sample(range(900), rng.randint(1, 90)) for _ in range(25)]
    sets = [
        {token for token in rng.choice(base_sets) if rng.random() < 0.95} or {0}
        for _ in range(150)
    ]
    actual = build_signature_tree(sets).links(Fraction(str(threshold)))
    expected = brute_force.find_jaccard_edges(dict(enumerate(sets)), threshold)
    assert (
        expected
        and {(min(a, b), max(a, b)): overlap for a, b, overlap in actual} == expected
    )


def test_signature_tree_prunes_dissimilar_and_already_connected_pairs(monkeypatch):
    comparison_counts = []
    original_may_link = signature_tree.Level.may_link

    def spy_may_link(level, left, *args):
        comparison_counts.append(len(left))
        return original_may_link(level, left, *args)

    monkeypatch.setattr(signature_tree.Level, "may_link", spy_may_link)
    duplicate_sets = [set(range(i // 2 * 10, i // 2 * 10 + 10)) for i in range(2000)]
    assert (
        len(list(build_signature_tree(duplicate_sets).links(Fraction(9, 10)))) == 1000
    )
    dense_cluster = [{*range(50), 100 + i} for i in range(2000)]
    assert (
        len(
            list(
                build_signature_tree(dense_cluster).links(
                    Fraction(9, 10), np.arange(2000)
                )
            )
        )
        == 1999
    )
    assert sum(comparison_counts) < 2000 * 2000 / 50


def test_shingle_set_sizes_match_brute_force():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b",
        "A b c a B c a",
        " a  b c ",
    ]
    sizes = np.diff(shingle_sets(pa.array(["skipped", *texts])[1:], 3)[1])
    assert sizes.tolist() == [len(brute_force.shingles(text, 3)) for text in texts]


def test_near_duplicate_query_matches_brute_force(spark, small_dir):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_rows(small_dir, "documents")]
    expected, edges = compute_expected_components(docs, 3, 0.9)
    assert (
        edges
        and rows(
            near_copy_groups(spark, small_dir), "doc_id", "n_shingles", "component_id"
        )
        == expected
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_tiling_dense_clusters_preserves_all_edges(frame):
    rng = random.Random(2)
    passage = generate_text(60, seed=3)
    words = generate_text(200, seed=4).split()
    texts = [
        apply_random_edits(generate_text(90, seed=5), rng.randrange(6), rng)
        for _ in range(160)
    ]
    texts += [
        f"{passage} {generate_text(rng.randint(1, 25), seed)}"
        for seed in range(100, 160)
    ]
    texts += [" ".join(words[start : start + 60]) for start in range(0, 140, 5)]
    texts += [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1].upper(),
        EDGE_CASE_TEXTS[-1][:-900],
        "ONE",
        "ż",
        "Ż",
        "",
        None,
    ]
    # This pair shares 8 of 10 shingles, so its similarity is exactly at the threshold.
    texts += ["a b c d e f g h i j", "a b c d e f g h i j k l"]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    expected, edges = compute_expected_components(docs, 3, 0.8)

    join = JaccardJoin(
        with_conflicting_columns(frame(docs)),
        shingle_words=3,
        threshold=0.8,
        block_shingles=5000,
    )
    components = rows(join.components())
    assert [row[:3] for row in components] == expected
    class_by_doc_id = {row[0]: row[3] for row in components}
    class_edges = {
        (*sorted([class_by_doc_id[a], class_by_doc_id[b]]), overlap)
        for (a, b), overlap in edges.items()
    }
    assert rows(join.pairs(), "left_id", "right_id", "n_shared") == sorted(
        row for row in class_edges if row[0] != row[1]
    )


def test_matches_across_power_of_two_sizes_and_prunes_much_larger_superset(frame):
    parts = [generate_text(40, seed) for seed in range(100)]
    words = generate_text(66, seed=100).split()
    texts = [" ".join(words), " ".join(words[:-1]), " ".join(parts), *parts]
    join = JaccardJoin(frame(enumerate(texts)), shingle_words=3, threshold=0.9)
    assert rows(join.pairs()) == [(0, 1, 63, 63 / 64)]
    assert rows(join._members, "node") == [(0,), (1,)]


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(frame):
    text = generate_text(100)
    expected = [
        (None, text),
        (None, text),
        (1, text),
        (4, None),
        (5, None),
        (6, "the longer text"),
        (7, generate_text(100, 1)),
    ]
    docs_df = with_conflicting_columns(
        frame([*expected, (1, text), (2, text), (3, f"{text} more"), (6, "short")])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.columns == docs_df.columns
        and rows(deduplicated_df, "doc_id", "text") == expected
    )


def test_empty_input_has_no_components(frame):
    assert JaccardJoin(frame([])).components().isEmpty()


@pytest.mark.parametrize("links_per_task", [0, 1000])
def test_single_task_and_iterative_components_match_brute_force(frame, links_per_task):
    rng = random.Random(6)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)]
    expected = brute_force.label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert rows(
        label_components(frame(edges, "a long, b long"), links_per_task)
    ) == sorted(expected.items())
