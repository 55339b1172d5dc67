"""Format conversations as training text with a loss mask, and validate the output by round-trip parsing."""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from tallyshelf.llm.arrays import SLICE_BYTES, split_batches_by_size
from tallyshelf.llm.chat_template import ChatSyntaxError, ChatTemplate, Turn
from tallyshelf.llm.frames import column, map_batches, sanitize_text

_LAST_SECTION = 2**63 - 1
_SEGMENT_SCHEMA = (
    "section long, part long, text string, loss_spans array<struct<start: long, end: long>>, n_turns long, "
    "n_escaped long"
)
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_escaped long"


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row for batch in split_batches_by_size(batches) for row in batch.to_pylist()
    )


def _chunk_rows(rows: Iterable[tuple], max_chars: int) -> Iterator[list[tuple]]:
    """Group rows into chunks, flushing once total string length plus a per-row overhead reaches ``max_chars``."""
    chunk, chunk_chars = [], 0
    for row in rows:
        chunk.append(row)
        chunk_chars += 32 + sum(len(value) for value in row if isinstance(value, str))
        if chunk_chars >= max_chars:
            yield chunk
            chunk, chunk_chars = [], 0
    if chunk:
        yield chunk


def _to_column_batches(rows: Iterable[tuple]) -> Iterator[list]:
    return (list(zip(*chunk)) for chunk in _chunk_rows(rows, SLICE_BYTES))


def _schema_with_conv_id(df: DataFrame, schema: str) -> str:
    return f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {schema}"


def _render_segment(
    turns: list[Turn], template: ChatTemplate, loss_roles: Sequence[str]
) -> tuple:
    rendered_turns, escaped_flags = zip(*map(template.render, turns))
    text = "".join(rendered_turns)
    parsed_turns = template.parse(text)
    if [parsed.turn for parsed in parsed_turns] != turns:
        raise ChatSyntaxError(
            "the template is ambiguous: turns that read back alone do not when joined"
        )
    loss_spans = [
        (parsed.start, parsed.end)
        for parsed in parsed_turns
        if parsed.turn.role in loss_roles
    ]
    return text, loss_spans, len(turns), sum(escaped_flags)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_section: int = 128,
    segment_chars: int = 1 << 20,
    columns: Sequence[str] = ("conv_id", "turn", "role", "text"),
) -> DataFrame:
    """Render each conversation with the chat template, ordered by turn number.

    Returns one row per segment: ``conv_id``, ``section``, ``part``, ``text``, ``loss_spans``, ``n_turns`` and
    ``n_escaped``. Loss spans are code point ranges covering the text of turns from ``loss_roles``. A typical
    conversation fits in one segment. Long conversations are partitioned across tasks into sections by turn number,
    then split at turn boundaries into parts of about ``segment_chars``. Concatenate the segments by section and part
    to get the full text. ``columns`` names the conversation id, turn number, role and text columns.

    Null roles and texts are treated as empty strings, and a single turn is never split. Null turn numbers sort last.
    Rows with duplicate turn numbers are all kept, ordered by role and text. Rows with a null id form one
    conversation. Empty input produces no segments. Other columns are ignored.
    """
    id_column, turn_column, role_column, text_column = columns
    sectioned_df = turns_df.select(
        column(id_column).alias("conv_id"),
        column(turn_column).cast("long").alias("turn"),
        sanitize_text(role_column).alias("role"),
        sanitize_text(text_column).alias("text"),
    ).withColumn(
        "section", coalesce(expr(f"turn DIV {turns_per_section}"), lit(_LAST_SECTION))
    )

    def render_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, section_rows in groupby(
            _iter_rows(batches), itemgetter("conv_id", "section")
        ):
            turns = (Turn(row["role"], row["text"]) for row in section_rows)
            for part, chunk in enumerate(_chunk_rows(turns, segment_chars)):
                yield *key, part, *_render_segment(chunk, template, loss_roles)

    sort_keys = ["conv_id", "section", col("turn").asc_nulls_last(), "role", "text"]
    sorted_df = sectioned_df.repartition("conv_id", "section").sortWithinPartitions(
        sort_keys
    )
    return map_batches(
        sorted_df,
        lambda batches: _to_column_batches(render_segments(batches)),
        _schema_with_conv_id(sectioned_df, _SEGMENT_SCHEMA),
    )


def _digest_conversation(segments: Iterable[dict], template: ChatTemplate) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_escaped = 0
    for segment in segments:
        text = segment["text"]
        for parsed in template.parse(text):
            turns_hash.update(f"{parsed.turn.role}\n{parsed.turn.text}\n".encode())
            n_turns += 1
        for span in segment["loss_spans"]:
            loss_text = template.unescape(text[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(text)
        n_escaped += segment["n_escaped"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_escaped,
    )


def digest_conversations(
    segments_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted segments and compute per-conversation counts and checksums to reconcile with the source.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the loss mask. Hashing is sequential, so each conversation is
    streamed through a single task, one segment at a time.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        conversations = groupby(_iter_rows(batches), itemgetter("conv_id"))
        return _to_column_batches(
            (conv_id, *_digest_conversation(segments, template))
            for conv_id, segments in conversations
        )

    projected_df = segments_df.select(
        "conv_id", "section", "part", "text", "loss_spans", "n_escaped"
    )
    sorted_df = projected_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return map_batches(
        sorted_df, compute_digests, _schema_with_conv_id(segments_df, _DIGEST_SCHEMA)
    )
