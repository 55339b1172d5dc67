"""Tests for quality statistics against a brute-force reference, and for learned rules on held-out labels."""

import numpy as np
from pyspark.sql.functions import col, lit

from tallyshelf.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from tallyshelf.llm.quality import (
    filter_by_quality,
    evaluate_quality,
    learn_quality_rules,
)
from tallyshelf.llm.queries import quality_verdicts, read_table
from tests.llm.brute_force import compute_quality_counts
from tests.llm.samples import EDGE_CASE_DOCS, generate_text, with_conflicting_columns
from tests.support import read_rows, rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_quality_query_statistics_match_brute_force(spark, small_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(small_dir, "documents")}
    results = quality_verdicts(spark, small_dir).collect()
    assert sorted(row.doc_id for row in results) == sorted(texts)
    for row in results:
        assert compute_quality_counts(texts[row.doc_id]).items() <= row.asDict().items()
        assert row.kept == (not row.base_failed and row.rule is None)


def test_edge_case_statistics_match_brute_force_and_filter_preserves_columns(frame):
    ngram = "a b c d e"
    extra_texts = [
        "x\n\nx\n \n \nx \nx",
        "z " * 6,
        ngram,
        f"{ngram} {generate_text(40)} {ngram}",
        f"{ngram} {generate_text(39)} {ngram}",
    ]
    docs_df = with_conflicting_columns(
        frame(EDGE_CASE_DOCS + list(enumerate(extra_texts, 20)))
    ).withColumn("kept", lit("replaced"))
    results = evaluate_quality(docs_df, DecisionList()).collect()
    assert len(results) == len(EDGE_CASE_DOCS) + len(extra_texts)
    for row in results:
        assert (
            compute_quality_counts(row.text).items() <= row.asDict().items()
            and row.kept is not row.base_failed
        )
    filtered_df = filter_by_quality(docs_df, DecisionList())
    assert filtered_df.columns == docs_df.columns and rows(
        filtered_df, "doc_id", "kept"
    ) == [(7, "replaced"), (23, "replaced")]


def test_learned_rules_reject_held_out_low_quality_documents(spark, medium_dir):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.where("doc_id % 2 = 0"))
    held_out_df = (
        evaluate_quality(docs_df, rules)
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .where("NOT base_failed")
    )
    pass_rate_by_label = held_out_df.toPandas().groupby("quality").kept.mean()
    assert pass_rate_by_label[0] <= 0.2 and pass_rate_by_label[1] >= 0.98


def test_sequential_covering_recovers_true_rules_from_noisy_labels():
    rng = np.random.default_rng(1)

    def generate_dataset():
        features = {name: rng.random(6000) for name in "abcd"}
        return features, (features["a"] > 0.9) | (
            (features["b"] <= 0.3) & (features["c"] > 0.6)
        )

    features, target = generate_dataset()
    model = learn_decision_list(features, target ^ (rng.random(6000) < 0.05))
    features, target = generate_dataset()
    assert (
        np.mean(
            np.any([rule.holds(features) for rule in model.rules], axis=0) == target
        )
        > 0.99
    )
    assert len(model.rules) <= 4
    assert learn_decision_list(features, np.ones(6000, bool)) == learn_decision_list(
        features, np.zeros(6000, bool)
    )


def test_first_match_returns_first_matching_rule(frame):
    rules = DecisionList(
        (
            Rule((Condition("x", True, 2), Condition("x", False, 3))),
            Rule((Condition("x", True, 1),)),
        )
    )
    result_df = frame([(1,), (2,), (3,), (4,)], "x long").withColumn(
        "rule", rules.first_match({"x": col("x")})
    )
    assert rows(result_df) == [
        (1, None),
        (2, "x > 1"),
        (3, "x > 2 and x <= 3"),
        (4, "x > 1"),
    ]


def test_learns_no_rules_from_empty_input_or_null_labels(frame):
    assert learn_quality_rules(frame([]), frame([], LABELS_SCHEMA)) == DecisionList()
    assert (
        learn_quality_rules(
            frame(EDGE_CASE_DOCS),
            frame([(3, 1), (3, 1), (4, None), (None, 0)], LABELS_SCHEMA),
        )
        == DecisionList()
    )
    assert evaluate_quality(frame([]), DecisionList()).isEmpty()
