"""Incremental secret scanning across all versions of all texts.

Each version is identified by the SHA-256 hash of its content (``blob``). A ledger records which blobs were scanned
with which rule versions, along with the findings. A run scans only the (blob, rule) pairs missing from the ledger, so
copies, renames, reverts and unchanged files cost one hash each, and editing a rule reruns only that rule.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    flatten,
    inline,
    lit,
    lower,
    make_valid_utf8,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyshelf.llm.arrays import split_batches_by_size
from tallyshelf.llm.frames import (
    column,
    map_batches,
    pack_row_struct,
    prepare_python_tasks,
    sanitize_text,
    unpack_row_struct,
)
from tallyshelf.llm.sparse_join import sparse_join
from tallyshelf.operators.joins import skew_join
from tallyshelf.session import create_empty_df
from tallyshelf.sources.files import Location
from tallyshelf.sources.scratch import materialize, materialized, new_scratch_path

_LEDGER_SCHEMA = "blob binary, rules array<long>, spans array<struct<rule: long, start: long, end: long>>"
_FINDINGS_TYPE = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for detecting secrets.

    The secret is capture ``group`` of each leftmost, non-overlapping match, if it has at least ``min_length``
    characters. ``pattern`` is a Python regex with ASCII character classes and case folding. ``trigger`` is an optional
    RE2 prefilter that must match every text containing a secret; it skips most texts at a fraction of the cost.
    With ``whole_match``, the span covers the entire match rather than just the secret.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    trigger: str | None = None
    whole_match: bool = False

    @property
    def version(self) -> int:
        """A hash of the rule's fields, so that any edit invalidates its results in the ledger."""
        return int.from_bytes(
            hashlib.sha256(repr(astuple(self)).encode()).digest()[:8], signed=True
        )

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and exclusive end offset of each secret, in code points."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield match.span() if self.whole_match else (start, end)


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        trigger="(?i)password|passwd|secret|token|api_?key",
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=20, trigger="AKIA"),
    SecretRule("hex", "[0-9a-f]{24,}", trigger="[0-9a-f]{24}"),
)
# Credentials with publicly documented formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----",
        trigger="PRIVATE KEY-----",
    ),
    SecretRule(
        "web_token",
        r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}",
        trigger=r"\.eyJ",
    ),
    SecretRule(
        "service_token",
        r"\b(?:gh[opsur]_|xox[abpr]-|[sr]k_live_)[\w-]{20,}",
        trigger="gh._|xox.-|k_live_",
    ),
    SecretRule(
        "url_password",
        r"://[^\s/:@]+:([^\s/@\[]+)@",
        group=1,
        trigger="://[^/@]+:[^/@]+@",
    ),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES
# Redaction masks only an assignment's value, whereas reports cover the whole assignment, including its name.
REPORT_RULES = tuple(
    replace(rule, whole_match=rule.kind == "assign") for rule in DEFAULT_RULES
)


def _content_hash(text: Column) -> Column:
    return unhex(sha2(text, 256)).alias("blob")


def _scan_blobs(blobs_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Build a ledger entry for each ``(blob, text, seen)`` row, applying only rule versions not in ``seen``."""
    rule_versions = [rule.version for rule in rules]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches_by_size(batches):
            texts = batch["text"]
            pending = [
                [v for v in rule_versions if v not in (seen or ())]
                for seen in batch["seen"].to_pylist()
            ]
            spans: list[list[dict]] = [[] for _ in pending]
            for rule, version in zip(rules, rule_versions):
                triggered = pc.match_substring_regex(
                    texts, rule.trigger or ""
                ).to_numpy(zero_copy_only=False)
                for row in np.flatnonzero(triggered):
                    if version in pending[row]:
                        matches = rule.spans(texts[row].as_py())
                        spans[row] += [
                            {"rule": version, "start": start, "end": end}
                            for start, end in matches
                        ]
            yield [batch["blob"], pending, spans]

    return map_batches(blobs_df, scan_batches, _LEDGER_SCHEMA)


class BlobLedger:
    """An append-only Parquet table of scan results, stored at ``folder`` or in scratch space by default.

    The ledger never stores secret text. Rows are independent and duplicates are harmless, so a run that crashes, even
    mid-commit, leaves a valid ledger, and the next run scans whatever is still missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self._spark = spark
        self._folder = folder or new_scratch_path(spark, "ledger")
        self._rules = tuple(dict.fromkeys(rules))

    def _versions(self) -> Column:
        return array(*[lit(rule.version).cast("long") for rule in self._rules])

    def entries(self) -> DataFrame:
        """Return one row per scan of a ``blob``, with the versions of the ``rules`` applied and the ``spans`` found."""
        if not Location(self._spark, self._folder).exists():
            return create_empty_df(self._spark, StructType.fromDDL(_LEDGER_SCHEMA))
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder)

    def _catch_up(self, texts_df: DataFrame, hashes_df: DataFrame) -> None:
        """Scan each blob with the rules not yet applied to it, and append the results to the ledger.

        The text is read from one representative row per blob, identified by ``holder``, a hash of the row's keys and
        blob. A hash collision only causes an extra text to be scanned.

        Texts are selected by joining against the smaller set: an inner join on the pending holders or, on a first run
        or after a rule change, an anti join on the holders to skip.
        """
        seen_df = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("seen"))
        )
        pending_df = (
            hashes_df.groupBy("blob")
            .agg(F.min("holder").alias("holder"))
            .join(seen_df, "blob", "left")
            .withColumn(
                "seen", array_intersect(self._versions(), coalesce("seen", array()))
            )
            .filter(size("seen") < len(self._rules))
        )
        with materialized(pending_df.drop("blob"), "pending-blobs") as pending_df:
            num_pending, min_seen, max_seen = pending_df.agg(
                count("*"), F.min("seen"), F.max("seen")
            ).first()
            if not num_pending:
                return
            if min_seen == max_seen and 2 * num_pending > hashes_df.count():
                skip_df = materialize(
                    skew_join(
                        hashes_df.select("holder"), pending_df, ["holder"], "left_anti"
                    ),
                    "spared",
                )
                to_scan_df = sparse_join(texts_df, skip_df, "holder", "left_anti")
                to_scan_df = to_scan_df.withColumn(
                    "seen", lit(min_seen).cast("array<long>")
                )
            else:
                to_scan_df = sparse_join(
                    texts_df, pending_df, "holder", "inner", 16 + 8 * size("seen")
                )
            entries_df = _scan_blobs(
                to_scan_df.select("blob", "text", "seen"), self._rules
            )
            entries_df.distinct().write.mode("append").parquet(self._folder)

    def findings(self) -> DataFrame:
        """Return each ``blob`` flagged by the current rules, with its ``findings`` sorted by start, then rule order."""
        kinds = array(*[lit(rule.kind) for rule in self._rules])

        def to_finding(span: Column) -> Column:
            kind = element_at(kinds, span["rank"].cast("int"))
            return struct(
                kind.alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            )

        sorted_spans = array_sort(collect_set(struct("start", "rank", "end")))
        return (
            self.entries()
            .select("blob", inline("spans"))
            .withColumn("rank", array_position(self._versions(), col("rule")))
            .filter("rank > 0")
            .groupBy("blob")
            .agg(transform(sorted_spans, to_finding).alias("findings"))
        )

    def _address(
        self, df: DataFrame, keys: Sequence[str], text_column: str
    ) -> DataFrame:
        """Update the ledger, and return each row's keys (as a ``row`` struct) and content hash (``blob``)."""
        text = sanitize_text(text_column)
        texts_df = df.select(
            struct(*map(column, keys)).alias("row"),
            _content_hash(text),
            text.alias("text"),
        )
        texts_df = texts_df.withColumn("holder", xxhash64("row", "blob"))
        hashes_df = materialize(texts_df.drop("text"), "addresses")
        self._catch_up(texts_df, hashes_df)
        return hashes_df.drop("holder")

    def scan(
        self,
        versions_df: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        text_column: str = "text",
    ) -> DataFrame:
        """Return ``keys`` (such as a path and a revision), ``blob`` and ``findings`` for every row of ``versions_df``.

        Findings are ``(kind, start, end)`` in code points, with exclusive ends. Findings from different rules may
        overlap.

        Texts are scanned in full, regardless of length. A null text is treated as empty and has no findings. Keys may
        be null or duplicated: every input row produces one output row, and empty input produces empty output. Other
        columns are ignored.
        """
        hashes_df = self._address(versions_df, keys, text_column)
        joined_df = skew_join(hashes_df, self.findings(), ["blob"], "left")
        findings = coalesce("findings", array().cast(_FINDINGS_TYPE))
        return unpack_row_struct(
            joined_df, {"blob": lower(F.hex("blob")), "findings": findings}
        )

    def redact(
        self,
        docs_df: DataFrame,
        mask: str = "[SECRET]",
        keys: Sequence[str] = ("doc_id",),
        text_column: str = "text",
    ) -> DataFrame:
        """Scan ``docs_df`` and replace each secret, or run of overlapping secrets, with ``mask``.

        All rows and columns are preserved. Texts without findings, including nulls, are unchanged.
        """
        blobs_df = self._address(docs_df, keys, text_column).select("blob").distinct()
        findings_df = materialize(
            self.findings().join(blobs_df, "blob", "left_semi"), "findings"
        )
        prepare_python_tasks(self._spark)

        @arrow_udf("string")
        def mask_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
            rows = zip(texts.to_pylist(), spans.to_pylist())
            return pa.array(
                [
                    findings and _mask_secrets(text, findings, mask)
                    for text, findings in rows
                ],
                pa.string(),
            )

        hashed_df = docs_df.select(
            pack_row_struct(docs_df), _content_hash(sanitize_text(text_column))
        )
        joined_df = sparse_join(
            hashed_df, findings_df, "blob", "left", 48 + 48 * size("findings")
        )
        text = col("row")[text_column]
        text_to_mask = when(col("findings").isNotNull(), make_valid_utf8(text))
        return unpack_row_struct(
            joined_df, {text_column: coalesce(mask_udf(text_to_mask, "findings"), text)}
        )


def _mask_secrets(text: str, findings: list[dict], mask: str) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding["start"] >= cursor:
            parts += [text[cursor : finding["start"]], mask]
        cursor = max(cursor, finding["end"])
    return "".join([*parts, text[cursor:]])
