"""Test secret scanning on known cases and against a brute-force scan. All credentials are fake."""

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from skycurves.llm import queries
from skycurves.llm.secret_scan import DETECTORS, SECRET, find_secrets, redact_secrets
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.tables import assert_rows, to_records

# Fake credentials for testing.
ACCESS_ID = "AKIA" + "EXAMPLE0" * 2
FAKE_SECRET = "made/Up+0nly" * 3
HEX = "0123456789abcdef" * 2

FRAGMENTS = [
    *(
        ACCESS_ID,
        FAKE_SECRET,
        HEX,
        "token",
        "API_KEY",
        "Password",
        "user",
        "host",
        "pwd",
        "abc",
        "é🙂",
    ),
    *("=", ": ", " = '", " ", "\n", "\n\n", "db://", "@", "AKIA", " filler text" * 3),
]


def brute_force_secret_scan(text: str, max_distance: int) -> list[tuple]:
    paragraph_breaks = [match.start() for match in re.finditer(r"\n[ \t\r]*\n", text)]
    matches = [
        (*match.span(detector.group), detector_index, detector, match.start())
        for detector_index, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if len(match[detector.group]) >= detector.least
    ]
    strong = [match for match in matches if not match[3].weak]
    matches = strong + [
        a for a in matches if not any(b[0] <= a[0] and a[1] <= b[1] for b in strong)
    ]

    def is_credential_pair(a: tuple, b: tuple) -> bool:
        crosses_break = any(
            min(a[0], b[0]) < pos <= max(a[0], b[0]) for pos in paragraph_breaks
        )
        in_range = 0 <= max(a[0] - b[1], b[0] - a[1]) <= max_distance
        return (
            in_range
            and not crosses_break
            and (a[3].role == SECRET) != (b[3].role == SECRET)
        )

    reported = [
        a
        for a in matches
        if not a[3].weak or any(is_credential_pair(a, b) for b in matches)
    ]
    spans = [(a[4] if a[3].kind == "assign" else a[0], *a[1:]) for a in reported]
    return [
        (span[3].kind, *span[:2]) for span in sorted(spans, key=lambda s: (s[0], s[2]))
    ]


def collect_spans_by_id(spark, rows: list[tuple], **options: int) -> list[tuple]:
    records = to_records(find_secrets(documents(spark, rows), **options))
    return [
        (row["doc_id"], [tuple(span.values()) for span in row["spans"]])
        for row in records
    ]


def test_weak_matches_require_a_complementary_match(spark):
    cases = {
        FAKE_SECRET: [],
        "user=anna host=db.example.com": [],
        f"{ACCESS_ID} {FAKE_SECRET}": [("access", ACCESS_ID), ("opaque", FAKE_SECRET)],
        f"{ACCESS_ID}\n\n{FAKE_SECRET}": [("access", ACCESS_ID)],
        f"pwd=a!b2{' ' * 194}login:anna": [("passcode", "a!b2"), ("account", "anna")],
        f"pwd=a!b2{' ' * 195}login:anna": [("passcode", "a!b2"), ("account", "anna")],
        "🙂 db://anna:x1@example.com/a": [
            ("url_password", "x1"),
            ("url", "example.com"),
        ],
    }
    texts = list(cases)
    for doc_id, spans in collect_spans_by_id(spark, list(enumerate(texts))):
        text = texts[doc_id]
        assert [(kind, text[start:end]) for kind, start, end in spans] == cases[text]


def test_scan_matches_brute_force_on_random_and_edge_case_texts(spark):
    rng = np.random.default_rng(8)
    texts = ["".join(rng.choice(FRAGMENTS, size)) for size in [40] * 300 + [3000]]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100), *enumerate(texts[:20], 100)]
    expected = [
        (doc_id, brute_force_secret_scan(text or "", 30)) for doc_id, text in rows
    ]
    assert len({span[0] for _, spans in expected for span in spans}) >= 8
    assert sorted(collect_spans_by_id(spark, rows, reach=30), key=repr) == sorted(
        expected, key=repr
    )
    expected_unbounded = [
        (doc_id, brute_force_secret_scan(text or "", len(text or "")))
        for doc_id, text in rows
    ]
    assert sorted(collect_spans_by_id(spark, rows), key=repr) == sorted(
        expected_unbounded, key=repr
    )


def test_redacts_distant_matches_in_same_paragraph(spark):
    # The configuration block and its credentials are fake test data.
    settings = "retries = 3\n" * 500
    two_paragraphs = f"pwd=a!b2\n{settings}\nhost=db.example.com"
    cases = {
        f"pwd=a!b2\n{settings}host=db.example.com": f"pwd=[REDACTED]\n{settings}host=[REDACTED]",
        f"login:anna\n{settings}pwd=a!b2": f"login:[REDACTED]\n{settings}pwd=[REDACTED]",
        two_paragraphs: two_paragraphs,
    }
    redacted = redact_secrets(documents(spark, list(enumerate(cases))))
    assert_rows(redacted.select("doc_id", "text"), list(enumerate(cases.values())))


def test_redaction_merges_spans_and_preserves_other_text(spark):
    cases = {
        f"é🙂 token = '{HEX}' and {ACCESS_ID}{HEX}.": "é🙂 token = '[REDACTED]' and [REDACTED].",
        HEX: "[REDACTED]",
        "secret: short": "secret: short",
    }
    docs = documents(spark, [*EDGE_CASE_ROWS, *enumerate(cases, 100)])
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns
    assert_rows(
        redacted.select("doc_id", "text"),
        [*EDGE_CASE_ROWS, *enumerate(cases.values(), 100)],
    )


def test_reports_full_assignment_but_redacts_only_its_value(spark):
    # The password is fake test data.
    rows = [(1, "é🙂 Passwd' : 'made.up' token=short")]
    assert collect_spans_by_id(spark, rows) == [(1, [("assign", 3, 21)])]
    redacted = redact_secrets(documents(spark, rows)).first()
    assert redacted["text"] == "é🙂 Passwd' : '[REDACTED]' token=short"


def test_empty_input_returns_empty_output(spark):
    empty_df = documents(spark, [])
    assert find_secrets(empty_df).isEmpty() and redact_secrets(empty_df).isEmpty()


def test_secret_spans_reports_counts_and_digests(spark, tmp_path):
    # The first assignment consumes the second one's key as its value, which is too short to report.
    texts = [None, f"user=anna ApiKey:{HEX}", "secret=token :abcdefgh"]
    pq.write_table(
        pa.table({"doc_id": [1, 2, 3], "text": texts}), tmp_path / "documents.parquet"
    )
    strong_spans = "assign:10:49,hex:17:49"
    no_findings = (0, 0, 0, sha256(b"").hexdigest(), "")
    findings = (1, 0, 1, sha256(strong_spans.encode()).hexdigest())
    expected = [
        (1, *no_findings),
        (2, *findings, f"account:5:9,{strong_spans}"),
        (3, *no_findings),
    ]
    assert_rows(queries.secret_spans(spark, str(tmp_path)), expected)
