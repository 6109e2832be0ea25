"""Tests for detecting secrets and classifying them by owner count. All credentials are fake."""

import re
from hashlib import sha256

from pyspark.sql.functions import lit, size

from starmart.llm.queries import secret_spans
from starmart.llm.secret_scan import scan_secrets
from tests.llm.corpus import collect_by_key, generate_text, read_table_rows
from tests.rows import make_df, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
FAKE_SECRET = "tst_Zq8Xw3Lm7Nv2Kp9Rt4Yh6Jd1Gs5Bc0Fu"
ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]
EDGE_CASE_TEXTS = [
    "😀 é PassWord = 'madeup' token:short apikey=\"made.up\"",
    "token=token =abcdefgh ſecret=abcdefgh toKen=abcdefgh",
    f"AKIA{'Z' * 15} AKIA{'Z' * 16} AKIAKIA{'0' * 30}",
    f"{'a' * 23} {'a' * 24} secret={'1' * 24}",
    None,
]


def test_secret_spans_matches_reference_regexes(spark, medium_data, tmp_path):
    texts = [
        row["text"] for row in read_table_rows(medium_data, "documents")
    ] + EDGE_CASE_TEXTS
    rows = [(doc_id, text, "one") for doc_id, text in enumerate(texts)]
    make_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows_by_id = collect_by_key(secret_spans(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, min_length) in enumerate(PATTERNS)
            for match in re.finditer(pattern, text or "")
            if len(match[1]) >= min_length
        )
        expected_spans, row = ",".join(span for *_, span in spans), rows_by_id[doc_id]
        assert row["base_sha256"] == sha256(expected_spans.encode()).hexdigest()
        assert set(expected_spans.split(",")) <= {"", *row["spans"].split(",")}
        assert all(
            row[f"n_{kind}"] == expected_spans.count(kind) for kind, *_ in PATTERNS
        )


def test_keeps_placeholders_with_many_owners_and_redacts_secrets_with_few(
    spark, without_broadcasts
):
    placeholder_text = f"password = changeme, or {FAKE_SECRET[::-1]}"
    rows = [(doc_id, placeholder_text, f"owner{doc_id % 5}") for doc_id in range(10)]
    rows += [(doc_id, "é token: 'madeup42' é", "one owner") for doc_id in range(10, 40)]
    rows += [(40, f"use {FAKE_SECRET} not {'Aa1' * 12}", "another")]
    rows_by_id = collect_by_key(scan_secrets(make_df(spark, rows, DOCUMENT_SCHEMA)))

    def get_scan_result(doc_id):
        fields = ("kind", "n_owners", "n_repositories", "live")
        findings = [
            tuple(map(finding.get, fields))
            for finding in rows_by_id[doc_id]["findings"]
        ]
        return findings, rows_by_id[doc_id]["redacted_text"]

    assert get_scan_result(0) == ([("assign", 5, 10, False)], placeholder_text)
    assert get_scan_result(10) == ([("assign", 1, 30, True)], "é token: '[REDACTED]' é")
    assert get_scan_result(40) == (
        [("opaque", 1, 1, True)],
        f"use [REDACTED] not {'Aa1' * 12}",
    )


def test_handles_edge_case_rows(spark):
    secret = f"secret={'ab' * 12}"
    redacted = "secret=[REDACTED]"
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        *[(3, secret)] * 2,
        (3, "other"),
        (4, f"{long_text} {secret}"),
        (None, secret),
    ]
    docs_df = make_df(spark, [(*row, None) for row in rows], DOCUMENT_SCHEMA)
    result_df = scan_secrets(
        docs_df.withColumns({"text_hash": lit("x"), "findings": lit(0)})
    )
    assert collect_sorted_rows(
        result_df, "doc_id", size("findings"), "redacted_text", "text_hash"
    ) == [
        (1, 0, None, "x"),
        (2, 0, "", "x"),
        (3, 0, "other", "x"),
        (3, 2, redacted, "x"),
        (3, 2, redacted, "x"),
        (4, 2, f"{long_text} {redacted}", "x"),
        (None, 2, redacted, "x"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(make_df(spark, [], DOCUMENT_SCHEMA)).isEmpty()
