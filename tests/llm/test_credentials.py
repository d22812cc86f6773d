"""Tests for secret detection against reference regexes and for ownership-based verdicts. All credentials are synthetic."""

import random
import re
from hashlib import sha256

from skyledger.llm import queries
from skyledger.llm.credentials import LIVE, find_secrets, redact_secrets
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    read_document_texts,
    write_dataset,
)

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 16),
    ("hex", "([0-9a-f]+)", 32),
]


def find_reference_spans(text: str | None) -> list[str]:
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, min_length) in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [span for _, _, span in sorted(spans)]


def test_known_formats_match_reference_regexes(spark, recordings, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"=: '\"é😀\n.",
        "Token",
        "API_KEY=",
        "ſecret=",
        "passwd: ",
        "AKIA",
        "MADEUP",
        "0123456789abcdef",
        "xyz",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        *read_document_texts(recordings / "sf0.01"),
        "f" * 300_000,
        "é token=made-up-1 " * 10_000,
    ]
    texts += ["word " * 200_000 + "ab" * 16]
    rows = collect_sorted(
        queries.secret_spans(
            spark, write_dataset(tmp_path, documents=make_documents_df(texts))
        )
    )
    for text, row in zip(texts, rows, strict=True):
        expected = find_reference_spans(text)
        assert (
            row["base_sha256"] == sha256(",".join(expected).encode()).hexdigest()
        ), text
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("opaque")
        ] == expected
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind, _, _ in REFERENCE_PATTERNS
        )


def make_documents_with_sources():
    rows = [
        ("token = from-the-manual q7Zx2Lm9Rt4Vb8Nc1Kw5", f"owner{i}/app")
        for i in range(5)
    ]
    rows += [("password: 'made-up-here'", f"solo/app{i}") for i in range(6)]
    rows += [("use j3Hd8Wq1Xs6Pf0Gy4Ub7 not some/Path/to/version2/file", None)] * 2
    rows += [
        ("secret=changeme123", "solo/app0"),
        (None, "solo/app0"),
        ("nothing: here", None),
    ]
    return make_documents_df(*zip(*rows, strict=True))


def test_owner_count_distinguishes_examples_from_live_keys():
    fields = "kind", "n_repositories", "n_owners", "verdict"
    rows = collect_sorted(find_secrets(make_documents_with_sources()))
    assert [
        [tuple(map(secret.get, fields)) for secret in row["secrets"]] for row in rows
    ] == [
        *[[("assign", 5, 5, "example")]] * 5,
        *[[("assign", 6, 1, "live")]] * 6,
        *[[("opaque", 1, 1, "live")]] * 2,
        [("assign", 1, 1, "placeholder")],
        [],
        [],
    ]


def test_redaction_replaces_values_according_to_verdict():
    all_redacted = collect_sorted(redact_secrets(make_documents_with_sources()))
    assert list(dict.fromkeys(row["text"] for row in all_redacted)) == [
        "token = [EXAMPLE] q7Zx2Lm9Rt4Vb8Nc1Kw5",
        "password: '[SECRET]'",
        "use [SECRET] not some/Path/to/version2/file",
        "secret=[PLACEHOLDER]",
        None,
        "nothing: here",
    ]
    assert all(row["n_chars"] == len(row["text"] or "") for row in all_redacted)
    live_only = collect_sorted(
        redact_secrets(make_documents_with_sources(), verdicts=[LIVE])
    )
    assert "from-the-manual" in live_only[0]["text"] and live_only[5] == all_redacted[5]
