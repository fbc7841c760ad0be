"""Tests for credential scanning. Every credential, user and host in this file is fake."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from schoolmart.llm import credentials, queries
from tests.llm.support import documents, read_rows
from tests.support import collect_sorted_rows

ACCESS_ID = "AKIA" + "EXAMPLE0" * 2
LONG_KEY = "madeUp0KeyForTests1" * 2

HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        "(?ai)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def find_high_confidence_spans(text):
    matches = [
        (match.start(), order, kind, match.end())
        for order, (kind, (pattern, group, min_length)) in enumerate(
            HIGH_CONFIDENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def scan_texts(spark, texts):
    scanned_df = credentials.scan_credentials(documents(spark, enumerate(texts)))
    return [
        findings
        for _, findings in collect_sorted_rows(scanned_df, "doc_id", "findings")
    ]


def test_high_confidence_findings_match_reference_regexes(spark):
    fragments = [
        "TOKEN",
        "api_key",
        "ſecret",
        "toKen",
        " = ",
        ":",
        '"',
        " ",
        "\n\n",
        "🏫",
        "-",
        "x",
    ]
    fragments += [
        "0123456789abcdef",
        "abc",
        ACCESS_ID,
        "AKIA12",
        "user=me",
        "https://a.example",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    for text, findings in zip(texts, scan_texts(spark, texts), strict=True):
        actual = [
            (f.kind, f.start, f.end)
            for f in findings
            if f.kind in HIGH_CONFIDENCE_PATTERNS
        ]
        assert actual == find_high_confidence_spans(text)


CASES = {
    "user = alice, host = db.example": [],
    "password = tulip7": [],
    f"see {LONG_KEY} there": [],
    "user = alice\npassword = tulip7": ["user = alice", "password = tulip7"],
    "user = alice\n\npassword = tulip7": [],
    "[one]\nuser = alice\n[two]\npassword = tulip7\n": [],
    f"user = alice{' ' * 301}password = tulip7": [],
    f"{ACCESS_ID} {LONG_KEY}": [ACCESS_ID, LONG_KEY],
    "Server=192.0.2.1;Pwd=tulip7": ["Server=192.0.2.1", "Pwd=tulip7"],
    "open db://bob:tulip7@db.example/x now": [
        "db://bob:tulip7@db.example/x",
        "bob:tulip7",
    ],
    "https://a.example token=madeuptoken-1": [
        "https://a.example",
        "token=madeuptoken-1",
    ],
}


def test_low_confidence_findings_require_complementary_match_in_scope(spark):
    for (text, expected), findings in zip(
        CASES.items(), scan_texts(spark, CASES), strict=True
    ):
        assert [text[finding.start : finding.end] for finding in findings] == expected
        starts = {finding.start for finding in findings}
        assert all(finding.linked_start in starts for finding in findings)


def test_long_text_with_many_matches_is_fully_scanned(spark):
    (findings,) = scan_texts(
        spark, ["user=me pwd=tulip7 " * 20_000 + "é" * 10**6 + ACCESS_ID]
    )
    assert len(findings) == 40_001
    assert (findings[-1].kind, findings[-1].start) == ("access", 19 * 20_000 + 10**6)


@pytest.mark.parametrize("rows", [[], [(None, None), (1, ""), (1, "")]])
def test_null_or_empty_input_has_no_findings_and_preserves_other_columns(spark, rows):
    scanned_df = credentials.scan_credentials(
        documents(spark, rows, "findings", "kind")
    )
    assert collect_sorted_rows(scanned_df) == [(*row, [], "kind") for row in rows]


def test_query_returns_expected_counts_and_digests_on_sample_data(spark, medium_data):
    expected = []
    for row in read_rows(medium_data, "documents"):
        spans = find_high_confidence_spans(row["text"])
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in HIGH_CONFIDENCE_PATTERNS
        ]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    assert (
        collect_sorted_rows(queries.secret_spans(spark, medium_data).drop("spans"))
        == expected
    )
