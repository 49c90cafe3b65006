"""Tests for secret detection and redaction. All keys and passwords are fake."""

import hashlib
import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

from tallyproof.llm import corpus_jobs, secret_scan
from tallyproof.llm.byte_bpe import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    results,
    with_conflicting_columns,
)

FAKE_SECRET = "q7Zp2LmX9vKd4RtB8wYh3NcF"
NON_SECRET_TEXTS = [
    "550e8400-e29b-41d4-a716-446655440000 request-550e8400-e29b-41d4-a716-446655440000",
    f"01ARZ3NDEKTSV4RRFFQ69G5FAV sha384-{FAKE_SECRET}{FAKE_SECRET}== checksum: {FAKE_SECRET}",
    "D41D8CD98F00B204E9800998ECF8427E 507f1f77bcf86cd799439011",
    "AbstractSingletonProxyFactoryBean getXMLHttpRequestV2 MAX_RETRY_COUNT_2 x86_64-pc-linux-gnu",
    "Donaudampfschifffahrtsgesellschaft 4111111111111111 /usr/lib/python3/dist-packages 2026-03-07T0930",
]


def reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return [
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    ]


def test_known_secret_patterns_match_reference_implementation(spark, tmp_path):
    parts = [
        "Token",
        "API_KEY",
        "to\N{KELVIN SIGN}en",
        "passwd",
        "=",
        " : ",
        '"',
        "AKIA",
        "😀",
        " ",
        "\n",
    ]
    parts += ["secret=", "1234567", "8", "0123456789abcdef", "ABCDEFGHIJK"]
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=40)) for _ in range(1500)),
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    rows = results(corpus_jobs.find_secrets(spark, str(tmp_path)))
    for row, text in zip(rows, texts, strict=True):
        expected = reference_spans(text or "")
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row["spans"]) == expected
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == ",".join(expected).count(kind)
            for kind in secret_scan.KNOWN_SECRET_PATTERNS
        )
    assert all(
        any(row[f"n_{kind}"] for row in rows)
        for kind in secret_scan.KNOWN_SECRET_PATTERNS
    )


def test_detects_random_keys_and_ignores_digests_and_identifiers(spark):
    rng = random.Random(9)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "_-")
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 60)))
        for alphabet in alphabets * 100
    ]
    rows = results(
        secret_scan.scan(
            documents(spark, NON_SECRET_TEXTS + [f"use {key}." for key in keys]),
            Vocabulary.load(),
        )
    )
    assert [
        row["redacted_text"] for row in rows[: len(NON_SECRET_TEXTS)]
    ] == NON_SECRET_TEXTS
    assert sum(row["redacted_text"] == "use [SECRET]." for row in rows) >= 0.98 * len(
        keys
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    long_text = generate_text(1, 400_000)
    redactions = {
        f'é token = "{"ab12" * 10}" and {FAKE_SECRET}==': 'é token = "[SECRET]" and [SECRET]',
        f"{FAKE_SECRET} {FAKE_SECRET}": "[SECRET] [SECRET]",
        f"{long_text} AKIAABCDEFGHIJKL": f"{long_text} [SECRET]",
    }
    docs_df = with_conflicting_columns(
        documents(spark, [*redactions, *EDGE_CASE_TEXTS] * 2),
        "secrets",
        "redacted_text",
    )
    rows = results(secret_scan.scan(docs_df, Vocabulary.load()))
    assert [row["redacted_text"] for row in rows] == [
        *redactions.values(),
        *EDGE_CASE_TEXTS,
    ] * 2
    assert [span["kind"] for span in rows[0]["secrets"]] == ["assign", "hex", "random"]
    assert secret_scan.scan(docs_df.limit(0), Vocabulary.load()).count() == 0
