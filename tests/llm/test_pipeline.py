"""End-to-end pipeline tests on a synthetic corpus with injected bad records and transient task failures."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext

import corpus_pipeline
from tallyshelf.llm.queries import read_table
from tallyshelf.sources.scratch import materialize
from tests.llm.brute_force import pack_ids
from tests.llm.samples import reference_encode, generate_text, with_conflicting_columns
from tests.support import rows

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def write_corpus(corpus_dir, texts, labels):
    doc_rows = [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or 0}
        for doc_id, text in texts
    ]
    pq.write_table(
        pa.Table.from_pylist(doc_rows, DOCUMENTS_SCHEMA),
        corpus_dir / "documents.parquet",
    )
    label_rows = [
        {"doc_id": doc_id, "quality": quality} for doc_id, quality in labels.items()
    ]
    pq.write_table(
        pa.Table.from_pylist(label_rows, LABELS_SCHEMA), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_produces_expected_output_with_task_retries(
    spark, tmp_path, word_bpe
):
    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, batch.num_rows // 2)
                raise OSError("executor lost")
            yield batch

    clean = {doc_id: generate_text(120, doc_id) for doc_id in range(30)} | {
        30: generate_text(30_000)
    }
    low_quality = {
        doc_id: generate_text(120, doc_id).replace(" ", "$$$ ")
        for doc_id in range(100, 115)
    }
    invalid = {200: None, 201: "", 202: "too short", 203: generate_text(20) * 3}
    duplicates = {300: clean[1], 301: f"{clean[2]} and more"}
    # The credential is fake.
    with_secret = {400: f"{generate_text(120, 400)} token=notarealtoken"}
    texts = [
        *(clean | low_quality | invalid | duplicates | with_secret).items(),
        (3, clean[3]),
    ]
    corpus_dir = write_corpus(
        tmp_path, texts, dict.fromkeys(range(20), 1) | dict.fromkeys(range(100, 110), 0)
    )
    redacted = clean | {400: f"{generate_text(120, 400)} token=[SECRET]"}
    expected_by_stage = [
        [*(clean | duplicates | with_secret).items(), (3, clean[3])],
        (clean | with_secret).items(),
        redacted.items(),
    ]

    docs_df = read_table(spark, corpus_dir, "documents")
    for stage_index, (name, stage) in enumerate(corpus_pipeline.STAGES):
        input_df = docs_df.select(DOCUMENTS_SCHEMA.names).coalesce(1)
        flaky_df = with_conflicting_columns(
            input_df.mapInArrow(fail_first_attempt, input_df.schema)
        )
        docs_df = materialize(stage(spark, flaky_df, corpus_dir), name)
        for expected in expected_by_stage[stage_index : stage_index + 1]:
            assert docs_df.columns == flaky_df.columns
            assert rows(docs_df, "doc_id", "text", "n_chars") == sorted(
                (doc_id, text, len(text)) for doc_id, text in expected
            )
    packed_ids = b"".join(piece.ids for piece in sorted(docs_df.collect()))
    assert packed_ids == b"".join(
        pack_ids(reference_encode(word_bpe, text) + [2]) for text in redacted.values()
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {})).isEmpty()
