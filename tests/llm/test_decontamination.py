"""Tests for benchmark decontamination against brute-force and SQL reference implementations."""

import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import decontamination, queries
from skyledger.llm.decontamination import (
    cut_benchmark_passages,
    drop_contaminated,
    find_contamination,
)
from skyledger.llm.words import Words
from tests.builders import make_df, values
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    generate_words,
)

BENCHMARK_WORDS = generate_words(1, 20)
BENCHMARK_ITEMS = [
    (10, " ".join(BENCHMARK_WORDS)),
    (9, " ".join(BENCHMARK_WORDS[5:] + generate_words(2, 5))),
    (9, "Größe zählt"),
    (3, "la " * 14),
    (3, "la " * 14),
    (None, "no name here"),
    (4, None),
    (5, "..."),
    (6, "x"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    ", ".join(BENCHMARK_WORDS).upper(),
    " ".join(BENCHMARK_WORDS[:12]),
    " ".join(BENCHMARK_WORDS[12:]),
    " ".join(generate_words(3, 247) + BENCHMARK_WORDS[:13]),
    " ".join(generate_words(3, 248) + BENCHMARK_WORDS[:13]),
    " ".join(generate_words(4, 200_000) + BENCHMARK_WORDS[6:19]),
    "é größe—zählt GRÖSSE zählt; größe, zählt! No_name here",
    "la " * 40,
]


def benchmark():
    return make_df("item_id long, text string", BENCHMARK_ITEMS)


def brute_force_contamination(text: str | None) -> tuple:
    def tokenize(content: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (content or "").encode().lower())

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if ngram_size
        }
        for i in range(len(words)):
            if tuple(words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 160])
def test_hits_match_brute_force_regardless_of_broadcast_limit(max_broadcast_bytes):
    rows = collect_sorted(
        find_contamination(
            make_documents_df(TEXTS),
            benchmark(),
            max_broadcast_bytes=max_broadcast_bytes,
        )
    )
    actual = [
        (row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"])
        for row in rows
    ]
    assert actual == [brute_force_contamination(text) for text in TEXTS]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(Words, "hashes", lambda words: np.zeros(len(words), np.uint64))
    items = (
        benchmark()
        .selectExpr("string(item_id) AS item_id", "coalesce(text, '') AS text")
        .toArrow()
    )
    texts = [text for text in TEXTS if text is not None and len(text) < 10_000]
    result = decontamination._BenchmarkIndex(items, 13).scan(pa.array(texts))
    assert [sorted(ids) for ids in result["item_ids"].to_pylist()] == [
        brute_force_contamination(text)[2] for text in texts
    ]


def test_removes_contaminated_documents_or_passages():
    docs = make_documents_df(["é größe, zählt! und " + "so " * 40, "größe zählt", None])
    assert values(drop_contaminated(docs, benchmark()), "doc_id") == [0, 2]
    cleaned_rows = values(
        cut_benchmark_passages(docs, benchmark()), "doc_id", "text", "n_chars"
    )
    assert cleaned_rows == [(0, "é ! und " + "so " * 40, 128), (1, "", 0), (2, None, 0)]


def test_empty_benchmark_drops_no_documents():
    assert drop_contaminated(
        make_documents_df(EDGE_CASE_TEXTS), benchmark().limit(0)
    ).count() == len(EDGE_CASE_TEXTS)


def test_contamination_report_matches_reference_sql(spark, recordings):
    data_dir = recordings / "sf0.01"
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        expected = connection.sql(
            queries.sql_statement("benchmark_contamination")
        ).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(
        queries.benchmark_contamination(spark, str(data_dir)).toArrow(), expected
    )
