"""Tests for secret scanning and the incremental scan ledger. All credentials in this file are fake."""

import hashlib
import random
import re
from dataclasses import replace

import pytest

from basketflow.llm import tasks
from basketflow.llm.queries import secret_findings
from basketflow.llm.secret_scan import (
    BASE_RULES,
    RULES,
    find_secrets,
    redact_secrets,
    update_ledger,
)
from tests.llm.corpora import DOCUMENT_SCHEMA
from tests.support import assert_same_rows, collect_rows

KEY_ID = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef" * 2


def reference_spans(text):
    assignments = re.finditer(BASE_RULES[0].pattern, text or "", re.ASCII)
    spans = [
        (match.start(), 0, "assign", match.end())
        for match in assignments
        if len(match[2]) >= 6
    ]
    for rule_index, kind, pattern, min_length in (
        (1, "access", "AKIA[A-Z0-9]+", 20),
        (2, "hex", "[0-9a-f]+", 24),
    ):
        spans += [
            (m.start(), rule_index, kind, m.end())
            for m in re.finditer(pattern, text or "")
            if len(m[0]) >= min_length
        ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, kind, end in sorted(spans)
    ]


def test_spans_match_regex_reference_on_edge_cases(frame):
    fragments = [
        "PassWord",
        "token",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "abc",
        "AKIA",
        KEY_ID,
        HEX,
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=25)) for seed in range(400)
    ]
    texts += [
        None,
        "",
        HEX,
        HEX,
        "token=token=abc",
        "token=token = abcdefgh",
        f"😀 {HEX} " * 20_000,
        "f" * 1_000_000,
    ]
    rows = [*enumerate(texts), (None, KEY_ID), (3, texts[3])]
    docs_df = frame(DOCUMENT_SCHEMA, rows).selectExpr(
        "*", "1 AS blob", "2 AS row", "3 AS spans"
    )
    findings_df = find_secrets(docs_df, rules=BASE_RULES)
    assert "Python" not in findings_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(
        findings_df.drop("text"),
        [(doc_id, 1, 2, reference_spans(text)) for doc_id, text in rows],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, tasks.MAX_BROADCAST_BYTES])
def test_scans_only_new_blobs_and_changed_rules(
    frame, store, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tasks, "MAX_BROADCAST_BYTES", broadcast_bytes)
    schema = "path string, revision int, text string"
    history = [("a", 1, HEX), ("a", 2, "clean"), ("b", 1, HEX)]
    assert update_ledger(frame(schema, history), store, BASE_RULES) == 2 * 3
    versions_df = frame(
        schema, [*history, ("c", 1, HEX), ("c", 2, f"{HEX}{HEX} {KEY_ID}")]
    )
    assert update_ledger(versions_df, store, BASE_RULES) == 1 * 3
    stricter_rules = [*BASE_RULES[:2], replace(BASE_RULES[2], min_length=40)]
    assert update_ledger(versions_df, store, stricter_rules) == 3 * 1
    assert update_ledger(versions_df, store, BASE_RULES) == 0
    findings_df = find_secrets(versions_df, store, stricter_rules).selectExpr(
        "path", "revision", "inline(spans)"
    )
    assert_same_rows(findings_df, [("c", 2, "hex", 0, 64), ("c", 2, "access", 65, 85)])


def test_redaction_merges_overlapping_secrets_and_preserves_other_text(frame):
    cases = {
        f"😀 token = {HEX} é {KEY_ID}": "😀 # é #",
        f"{KEY_ID}{HEX}, end": "#, end",
        f"{HEX}\N{BYTE ORDER MARK}x": "#\N{BYTE ORDER MARK}x",
        "see ftp://user:made-up@host": "see ftp#host",
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----\n": "#\n",
        "ghp_" + "MadeUp" * 6 + " eyJmadeupxx.eyJmadeupxx.madeupxx": "# #",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    redacted_df = redact_secrets(
        frame(DOCUMENT_SCHEMA, enumerate(cases)), rules=RULES, mask="#"
    )
    assert_same_rows(redacted_df, enumerate(cases.values()))


def test_empty_input(frame):
    assert collect_rows(find_secrets(frame(DOCUMENT_SCHEMA, []))) == []


def test_query_returns_span_counts_and_digest(spark, sample_tables):
    folder = sample_tables / "sf0.01"
    expected = []
    for doc_id, text in collect_rows(
        spark.read.parquet(str(folder / "documents.parquet")).select("doc_id", "text")
    ):
        serialized_spans = ",".join(
            "{kind}:{start}:{end}".format(**span) for span in reference_spans(text)
        )
        counts = (serialized_spans.count(rule.kind) for rule in BASE_RULES)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_same_rows(secret_findings(spark, str(folder)).drop("spans"), expected)
