"""Tests for PII detection against reference regexes and for context-based discovery. All personal data is synthetic."""

import random
import re
from hashlib import sha256

from skyledger.llm import queries
from skyledger.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.builders import values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    read_document_texts,
    write_dataset,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    reversed_digits = extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_discovered_values(
    texts: list[str], settings: BootstrapConfig = BootstrapConfig()
) -> set[tuple[str, str]]:
    rows = collect_sorted(
        find_personal_data(make_documents_df(texts), settings=settings)
    )
    spans = [
        (text, span)
        for text, row in zip(texts, rows, strict=True)
        for span in row["personal_data"]
    ]
    return {
        (span["kind"], text[span["start"] : span["end"]])
        for text, span in spans
        if not span["is_seed"]
    }


def test_known_formats_match_reference_regexes(spark, recordings, tmp_path):
    rng = random.Random(1)
    fragments = [*"@.-+_ (é😀\n", "a@b.c", "x", "1.2.3.4", "256", "0000000000007"]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010", "99"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    texts += [*EDGE_CASE_TEXTS, *read_document_texts(recordings / "sf0.01")]
    rows = collect_sorted(
        queries.personal_data_spans(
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
            if span and not span.startswith("likely_")
        ] == expected
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_PATTERNS
        )


def test_handles_long_runs_and_many_matches():
    texts = [
        "a" * 300_000 + " @",
        "1 " * 200_000,
        "a@b" + ".c" * 100_000,
        "7" * 300_000,
        "me@example.org é " * 20_000,
    ]
    assert [
        len(row["personal_data"])
        for row in collect_sorted(find_personal_data(make_documents_df(texts)))
    ] == [0, 0, 1, 0, 20_000]


def test_bootstrapping_iteratively_discovers_identifiers_from_trusted_contexts():
    local_numbers = [f"555-01{number:02d}" for number in range(9)]
    texts = [f"Please call +1 202 555 01{number:02d} today" for number in range(40)]
    texts += [f"Please call {number} today" for number in local_numbers] + [
        f"Our hotline: {number}." for number in local_numbers
    ]
    texts += [
        "Our hotline: (020) 7946 0000.",
        "Order 555-9999 has shipped",
        "Please call 4111111111111112 today",
    ]
    expected_first_pass = {("phone", number) for number in local_numbers}
    assert (
        collect_discovered_values(texts, BootstrapConfig(passes=1))
        == expected_first_pass
    )
    assert collect_discovered_values(texts) == expected_first_pass | {
        ("phone", "(020) 7946 0000")
    }


def test_contexts_with_duplicate_or_mixed_seeds_are_not_trusted():
    texts = ["write to someone@example.org now"] * 50 + [
        "write to user_1234 now",
        "see 555-0100 there",
    ]
    texts += [
        f"see {value} there"
        for i in range(9)
        for value in (f"192.0.2.{i}", f"n{i}@example.org")
    ]
    assert collect_discovered_values(texts) == set()


def test_redaction_replaces_values_with_pii_type():
    docs = make_documents_df(["é me@example.org, 192.0.2.1 and 192.0.2.256", None])
    assert values(redact_personal_data(docs), "text", "n_chars") == [
        (None, 0),
        ("é [EMAIL], [IP] and 192.0.2.256", 31),
    ]
