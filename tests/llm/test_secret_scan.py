"""Tests for secret scanning and redaction. All credentials are fake."""

from dataclasses import replace

import pytest

from tallyshelf.llm.queries import secret_findings
from tallyshelf.llm.secret_scan import BASE_RULES, DEFAULT_RULES, BlobLedger, SecretRule
from tests.llm.brute_force import find_base_secrets, sha256
from tests.llm.samples import EDGE_CASE_DOCS, generate_text, with_conflicting_columns
from tests.support import to_multiset, read_rows, rows

HEX_SECRET = "0123456789abcdef" * 2
AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
EDGE_CASE_SECRET_TEXTS = [
    f'\N{BOOKS} Token = "{HEX_SECRET}" and API_KEY:{AWS_ACCESS_KEY}',
    "password=short token=a token=abcdef passwd=token:abcdefgh",
    f"to\N{KELVIN SIGN}en=abcdefgh {HEX_SECRET[:23]} {HEX_SECRET.upper()} {AWS_ACCESS_KEY[:19]}",
    f"{generate_text(30_000)} secret' : 'at/the+end=",
]


def test_secret_findings_query_matches_regex_reference(spark, medium_dir):
    expected = []
    for doc in read_rows(medium_dir, "documents"):
        findings = find_base_secrets(doc["text"], whole_match=True)
        spans = ",".join(":".join(map(str, finding)) for finding in findings)
        counts = [
            sum(finding[0] == kind for finding in findings)
            for kind in ("assign", "access", "hex")
        ]
        expected.append((doc["doc_id"], *counts, sha256(spans), spans))
    assert any(row[1] for row in expected)
    assert rows(secret_findings(spark, medium_dir)) == sorted(expected)


def test_secret_findings_query_reports_full_assignments_and_skips_short_values(
    spark, frame, tmp_path
):
    docs = [
        (1, f'\N{BOOKS} Token = "{HEX_SECRET}"'),
        (2, "password=short passwd=token:abcdefgh"),
    ]
    frame(docs).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:43,hex:11:43"
    assert rows(secret_findings(spark, str(tmp_path))) == [
        (1, 1, 0, 1, sha256(spans), spans),
        (2, 0, 0, 0, sha256(""), ""),
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_scan_returns_findings_for_each_edge_case_row(spark, frame):
    docs = EDGE_CASE_DOCS + [
        (doc_id, text) for doc_id in (20, 20, None) for text in EDGE_CASE_SECRET_TEXTS
    ]
    findings_df = BlobLedger(spark, rules=BASE_RULES).scan(
        with_conflicting_columns(frame(docs))
    )
    expected = [
        (doc_id, sha256(text or ""), find_base_secrets(text)) for doc_id, text in docs
    ]
    assert to_multiset(findings_df.collect()) == to_multiset(expected)


def test_incremental_scan_processes_only_new_blob_rule_pairs(spark, frame, tmp_path):
    def run_scan(revisions, rules):
        ledger = BlobLedger(spark, str(tmp_path / "ledger"), rules)
        findings_df = ledger.scan(
            frame(revisions, "path string, revision int, body string"),
            ["path", "revision"],
            "body",
        )
        kinds_by_revision = {
            (row.path, row.revision): [finding.kind for finding in row.findings]
            for row in findings_df.collect()
        }
        return kinds_by_revision, sum(
            len(entry.rules) for entry in ledger.entries().collect()
        )

    revisions = [
        ("a.cfg", 1, HEX_SECRET),
        ("a.cfg", 2, "removed"),
        ("copy.cfg", 1, HEX_SECRET),
    ]
    expected_initial = {
        ("a.cfg", 1): ["hex"],
        ("a.cfg", 2): [],
        ("copy.cfg", 1): ["hex"],
    }
    assert run_scan(revisions, BASE_RULES) == (expected_initial, 2 * 3)
    revisions += [("a.cfg", 3, HEX_SECRET), ("new.cfg", 1, AWS_ACCESS_KEY)]
    expected_updated = expected_initial | {
        ("a.cfg", 3): ["hex"],
        ("new.cfg", 1): ["access"],
    }
    assert run_scan(revisions, BASE_RULES) == (expected_updated, 3 * 3)
    stricter_rules = (*BASE_RULES[:2], replace(BASE_RULES[2], min_length=40))
    assert run_scan(revisions, stricter_rules) == (
        dict.fromkeys(expected_updated, []) | {("new.cfg", 1): ["access"]},
        3 * 3 + 3,
    )
    assert run_scan(revisions, BASE_RULES) == (expected_updated, 3 * 3 + 3)


def test_redact_masks_overlapping_secrets_once_and_preserves_other_data(spark, frame):
    private_key = "-----BEGIN TEST PRIVATE KEY-----\nbm90-YSBrZXk=\n-----END TEST PRIVATE KEY-----"
    cases = {
        EDGE_CASE_SECRET_TEXTS[0]: '\N{BOOKS} Token = "[SECRET]" and API_KEY:[SECRET]',
        f"a {private_key} b": "a [SECRET] b",
        f"ftp://me:not-real@example.org ghp_{'X' * 36}": "ftp://me:[SECRET]@example.org [SECRET]",
        "eyJ0000000X.eyJ0000000X.XXXXXXXX": "[SECRET]",
        "clean": "clean",
        "": "",
        None: None,
    }
    docs_df = with_conflicting_columns(frame(enumerate(cases)))
    redacted_df = BlobLedger(spark, rules=DEFAULT_RULES).redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert rows(redacted_df) == rows(
        with_conflicting_columns(frame(enumerate(cases.values())))
    )


def test_handles_empty_input_and_rule_without_trigger(spark, frame):
    ledger = BlobLedger(spark, rules=[SecretRule("pin", r"(?<=PIN )\d+")])
    assert ledger.scan(frame([])).isEmpty() and ledger.redact(frame([])).isEmpty()
    assert rows(ledger.redact(frame([(1, "PIN 0000")]), mask="")) == [(1, "PIN ")]
