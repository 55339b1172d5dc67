"""Tests that every sparse join strategy returns the same rows and that most unmatched rows skip the shuffle."""

import pytest

from tallyshelf.llm.frames import BROADCAST_BYTES_CONF
from tallyshelf.llm.jaccard_join import drop_near_duplicates
from tallyshelf.llm.secret_scan import BlobLedger
from tallyshelf.llm.sparse_join import split_by_bloom_filter, sparse_join
from tests.llm.samples import generate_text, with_conflicting_columns
from tests.support import to_multiset, rows


@pytest.fixture
def limit_broadcasts(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    yield lambda max_bytes: spark.conf.set(BROADCAST_BYTES_CONF, max_bytes)
    spark.conf.unset(BROADCAST_BYTES_CONF)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_all_strategies_match_standard_join(spark, limit_broadcasts, how):
    corpus_df = spark.range(3_000).selectExpr("nullif(id % 2000, 7) AS key", "id")
    lookup_df = spark.range(200).selectExpr(
        "nullif(id % 150 * 17, 34) AS key", "id AS note"
    )
    expected = to_multiset(corpus_df.join(lookup_df, "key", how).collect())
    for max_bytes in (1 << 20, 256, 16):
        limit_broadcasts(max_bytes)
        assert (
            to_multiset(sparse_join(corpus_df, lookup_df, "key", how).collect())
            == expected
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    lookup_df = spark.range(0, 100_000, 25)
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(100_000), lookup_df, "id", words=1_000
    )
    assert unmatched_df.filter("id % 25 = 0").isEmpty()
    assert candidates_df.count() == 100_000 - unmatched_df.count() < 4_000 + 2_000


def test_deduplication_and_redaction_with_bloom_filter(spark, frame, limit_broadcasts):
    limit_broadcasts(64)
    # The credentials are fake.
    texts = [
        generate_text(40, seed) + f" token=notreal{seed}" * (seed % 4 == 0)
        for seed in range(32)
    ]
    docs_df = with_conflicting_columns(frame(enumerate(texts + texts[:8])))
    assert rows(drop_near_duplicates(docs_df), "doc_id", "text") == list(
        enumerate(texts)
    )
    redacted_texts = [
        generate_text(40, seed) + " token=[SECRET]" * (seed % 4 == 0)
        for seed in range(32)
    ]
    assert rows(BlobLedger(spark).redact(docs_df), "doc_id", "text") == list(
        enumerate(redacted_texts + redacted_texts[:8])
    )
