"""Tests for spot signatures, Jaccard similarity and document clustering against a pure-Python reference."""

import random
from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F

from skyledger.llm.spot_signatures import (
    ANCHOR_WORDS,
    STOP_WORDS,
    pruned_jaccard,
    cluster_similar_documents,
    spot_signatures,
)
from tests.builders import make_df, values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    generate_words,
)


def signatures(text: str | None) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}\p{S}]+", (text or "").lower())
    anchors = set(ANCHOR_WORDS.split())
    skip_words = anchors | set(STOP_WORDS.split())
    has_no_anchors = anchors.isdisjoint(words)
    result = set()
    next_content_words = ()
    for i, word in reversed(list(enumerate(words))):
        if i == 0 or has_no_anchors or word in anchors:
            result.add((word, *next_content_words))
        if word not in skip_words:
            next_content_words = (word, *next_content_words[:1])
    return result


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


def make_article(seed: int, word_count: int, edits: int = 0) -> str:
    words = generate_words(seed, word_count)
    rng = random.Random(edits)
    for _ in range(edits):
        words[rng.randrange(word_count)] = "edited"
    return " ".join(
        f"the {word}" if i % 3 == 0 else word for i, word in enumerate(words)
    )


def test_signature_combines_anchor_with_next_content_words():
    # Shared signatures: (a, rally, kick) and (the, south, carolina). The first text has two more and the second has one.
    pair = (
        "At a rally to kick off the South Carolina primary was late",
        "Menu | A RALLY, kick; the south of Carolina",
    )
    df = make_df("left string, right string", [pair]).select(
        spot_signatures("left"), spot_signatures("right")
    )
    assert values(
        df.toDF("a", "b").select(pruned_jaccard(F.col("a"), F.col("b")).alias("near"))
    ) == [2 / 5]


def test_pruned_jaccard_matches_set_based_reference():
    texts = [
        *EDGE_CASE_TEXTS,
        make_article(1, 90),
        make_article(1, 90, 3),
        make_article(1, 30),
        make_article(2, 90),
        "the",
        "of the",
    ]
    pairs = [
        *combinations(texts, 2),
        (make_article(3, 150_000), make_article(3, 150_003)),
    ]
    df = make_df(
        "doc_id long, a string, b string", [(i, *pair) for i, pair in enumerate(pairs)]
    )
    df = df.withColumns({"a": spot_signatures("a"), "b": spot_signatures("b")})
    similarities = [
        pruned_jaccard(F.col("a"), F.col("b"), threshold).alias(f"from_{threshold:.0%}")
        for threshold in (0, 0.8)
    ]
    for pair, row in zip(
        pairs, collect_sorted(df.select("doc_id", *similarities)), strict=True
    ):
        expected = jaccard(*map(signatures, pair))
        assert (row["from_0%"], row["from_80%"]) == pytest.approx(
            (expected, expected * (expected >= 0.8))
        )


def test_clusters_match_all_pairs_comparison():
    texts = [
        make_article(seed, word_count, edits)
        for seed in range(4)
        for word_count in (45, 54, 60, 75)
        for edits in range(6)
    ]
    texts += [*EDGE_CASE_TEXTS, *texts[:5]]
    signature_sets, cluster_ids = [signatures(text) for text in texts], list(
        range(len(texts))
    )
    for left, right in combinations(range(len(texts)), 2):
        if jaccard(signature_sets[left], signature_sets[right]) >= 0.8:
            low, high = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    assert 20 < len(set(cluster_ids)) < 80
    assert [
        row["class_id"]
        for row in collect_sorted(cluster_similar_documents(make_documents_df(texts)))
    ] == cluster_ids
