"""Document quality filtering with fixed base rules and a decision list learned from labelled text statistics."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    struct,
    xxhash64,
)

from tallyshelf.llm.arrays import (
    flatten_binary_array,
    offsets_to_segment_ids,
    sum_segments,
    iter_text_slices,
)
from tallyshelf.llm.decision_list import DecisionList, learn_decision_list
from tallyshelf.llm.frames import (
    column,
    pack_row_struct,
    prepare_python_tasks,
    sanitize_text,
    unpack_row_struct,
)
from tallyshelf.llm.words import Words

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

COUNT_METRICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words within any window of REPEAT_WINDOW words that the text has twice or more",
    "n_lines": "lines with a word",
    "n_digits": "ASCII digits",
    "n_punctuation": "ASCII characters in words that are neither letters nor digits",
    "n_capital_words": "words whose letters are all capitals",
    "n_short_words": "words of up to three letters, which stand in for the function words of any language",
    "n_distinct_words": "different words",
}
# Ratio features, as (numerator, denominator) pairs of count metrics.
RATIO_METRICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_word_share": ("n_capital_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def _repeated_ngram_mask(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    # Salt each hash with its text's index so that identical n-grams in different texts do not match.
    ngram_hashes = (
        words.window_hashes(REPEAT_WINDOW).view(np.int64)
        + offsets_to_segment_ids(words.bounds)
    )[starts]
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    mask = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    word_bytes, word_offsets = flatten_binary_array(words.distinct)
    lengths = pc.utf8_length(words.distinct).to_numpy()

    def sum_per_text(distinct_word_values) -> np.ndarray:
        return sum_segments(np.asarray(distinct_word_values)[words.codes], words.bounds)

    def count_ascii_chars(predicate) -> np.ndarray:
        byte_mask = np.array(
            [byte < 0x80 and predicate(bytes([byte])) for byte in range(256)]
        )
        return sum_per_text(sum_segments(byte_mask[word_bytes], word_offsets))

    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in encoded_texts
    ]
    text_word_keys = np.sort(
        offsets_to_segment_ids(words.bounds) * len(lengths) + words.codes
    )
    counts = {
        "n_words": np.diff(words.bounds),
        "word_chars": sum_per_text(lengths),
        "n_symbols": count_ascii_chars(lambda char: char in SYMBOLS),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": sum_segments(_repeated_ngram_mask(words), words.bounds),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_digits": count_ascii_chars(bytes.isdigit),
        "n_punctuation": count_ascii_chars(lambda char: not char.isalnum()),
        "n_capital_words": sum_per_text(pc.utf8_is_upper(words.distinct)),
        "n_short_words": sum_per_text(
            np.asarray(pc.utf8_is_alpha(words.distinct)) & (lengths <= 3)
        ),
        "n_distinct_words": sum_segments(
            np.diff(text_word_keys, prepend=-1) > 0, words.bounds
        ),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in COUNT_METRICS],
        list(COUNT_METRICS),
    )


def _with_counts(
    docs: DataFrame, passthrough_col: Column, text_column: str
) -> DataFrame:
    prepare_python_tasks(docs.sparkSession)

    @arrow_udf(", ".join(f"{name} long" for name in COUNT_METRICS))
    def compute_counts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_text_counts(texts[text_slice])
                for text_slice in iter_text_slices(texts)
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it into each filter that references a count.
    counts = compute_counts.asNondeterministic()(sanitize_text(text_column))
    return docs.select(passthrough_col.alias("row"), counts.alias("counts")).select(
        "row", "counts.*"
    )


def _build_feature_columns() -> dict[str, Column]:
    ratios = {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in RATIO_METRICS.items()
    }
    return {**ratios, "n_words": col("n_words").cast("double")}


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DecisionList:
    """Learn rejection rules from documents labelled 0 (low quality) or 1 (high quality).

    Trains on at most ``max_examples`` labelled documents, sampled by id hash. Null ids and labels are ignored, and an
    id with conflicting labels counts as low quality. Unless both classes are present, the decision list is empty and
    rejects nothing.
    """
    examples = (
        labels.select(
            column(id_column).alias("id"),
            column(label_column).cast("int").alias("label"),
        )
        .dropna()
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(docs.select(column(id_column).alias("id")), "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    counts_df = _with_counts(
        texts.join(broadcast(examples), "id"), struct("id", "label"), "text"
    )
    deduplicated = (
        counts_df.groupBy("row")
        .agg(F.max(struct(*COUNT_METRICS)).alias("counts"))
        .select("row.*", "counts.*")
    )
    features = _build_feature_columns()
    training_df = deduplicated.select(
        "id", "label", *[feature.alias(name) for name, feature in features.items()]
    )
    table = training_df.toArrow().sort_by("id")
    return learn_decision_list(
        {name: table[name].to_numpy() for name in features},
        table["label"].to_numpy() == 0,
    )


def _build_verdict_columns(rules: DecisionList) -> dict[str, Column]:
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    matched_rule = rules.first_match(_build_feature_columns())
    return {
        "base_failed": base_failed,
        "kept": ~base_failed & matched_rule.isNull(),
        "rule": matched_rule,
    }


def evaluate_quality(
    docs: DataFrame, rules: DecisionList, text_column: str = "text"
) -> DataFrame:
    """Add the ``COUNT_METRICS``, ``base_failed``, ``kept`` and the first learned ``rule`` to reject the text, if any.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEAT_PERCENT`` of its
    words are in repeated n-grams. Metrics cover the full text and are computed in one pass without a shuffle. Null or
    empty text has counts of 0 and fails. Rows are evaluated independently, including duplicates. A value equal to a
    threshold does not exceed it. Added columns overwrite existing columns of the same name.
    """
    counts_df = _with_counts(docs, pack_row_struct(docs), text_column)
    return unpack_row_struct(
        counts_df,
        {name: col(name) for name in COUNT_METRICS} | _build_verdict_columns(rules),
    )


def filter_by_quality(
    docs: DataFrame, rules: DecisionList, text_column: str = "text"
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with the input schema unchanged."""
    return unpack_row_struct(
        _with_counts(docs, pack_row_struct(docs), text_column).filter(
            _build_verdict_columns(rules)["kept"]
        )
    )
