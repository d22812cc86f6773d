"""Tests for SimHash fingerprints and near-duplicate groups against a pure-Python reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from skyledger.llm import queries, simhash
from tests.builders import make_df, values
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    generate_words,
    read_document_texts,
    write_dataset,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_component_ids(fingerprints: list[int]) -> list[int]:
    component_ids = list(range(len(fingerprints)))
    for left, right in combinations(range(len(fingerprints)), 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= 4 and component_ids[left] != component_ids[right]:
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return component_ids


@pytest.mark.parametrize("radius", range(1, 5))
def test_every_bit_flip_pattern_within_radius_is_disjoint_from_some_mask(radius):
    flips = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], radius)],
        np.uint64,
    )
    masks = simhash.covering_masks(radius)
    assert np.logical_or.reduce([flips & np.uint64(mask) == 0 for mask in masks]).all()
    assert min(mask.bit_count() for mask in masks) >= 32


def test_near_duplicate_report_matches_brute_force(spark, recordings, tmp_path):
    texts = [
        *read_document_texts(recordings / "sf0.01"),
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(1, 200_000)),
        "A\x0bB  c",
    ]
    rows = collect_sorted(
        queries.near_duplicate_groups(
            spark, write_dataset(tmp_path, documents=make_documents_df(texts))
        )
    )
    fingerprints = [reference_simhash(text) for text in texts]
    assert [row["fingerprint"] for row in rows] == [
        f"{fingerprint:016x}" for fingerprint in fingerprints
    ]
    assert [row["component_id"] for row in rows] == reference_component_ids(
        fingerprints
    )


def test_skewed_buckets_are_split_into_small_tiles_without_losing_edges():
    rng, chain = random.Random(1), [-(2**62)]
    for _ in range(150):
        chain.append(
            chain[-1]
            ^ sum(1 << bit for bit in rng.sample(range(63), rng.choice([4, 4, 4, 5])))
        )
    fingerprints = sorted({*chain, *(rng.getrandbits(22) for _ in range(900))})
    df = make_df("fingerprint long", [(fingerprint,) for fingerprint in fingerprints])
    roots = dict(values(simhash.link_fingerprints(df, block_size=4)))
    assert [roots.get(fingerprint, fingerprint) for fingerprint in fingerprints] == [
        fingerprints[i] for i in reference_component_ids(fingerprints)
    ]
    skewed_df = make_df(
        "fingerprint long",
        [(bits & ~simhash.covering_masks(4)[0],) for bits in range(0, 2**20, 97)],
    )
    assert (
        max(
            Counter(
                values(simhash._assign_tiles(skewed_df.distinct(), 4, 32), "tile")
            ).values()
        )
        < 120
    )


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids():
    long_text = " ".join(generate_words(2, 3000))
    rows = [
        (7, long_text, "en", "b", 1),
        (7, long_text, "en", "a", 1),
        (7, long_text, "en", "a", 1),
        (8, long_text + " more", "en", "a", 1),
        (None, long_text.upper(), "en", "a", 1),
        (7, "the same id with another text", None, None, None),
        (None, "nobody has numbered this", "en", "c", 1),
        (None, "nobody has  numbered this", "en", "c", 1),
        (2, None, "en", "d", 1),
        (3, "", "en", "d", 1),
    ]
    docs = make_df(DOCUMENTS_SCHEMA, rows)
    deduplicated = values(simhash.drop_near_duplicates(docs), "doc_id", "source")
    assert deduplicated == [(None, "c"), (2, "d"), (7, None), (7, "a")]
    groups = values(simhash.near_duplicate_groups(docs), "doc_id", "component_id")
    assert groups == [
        (None, None),
        (None, None),
        (None, 7),
        (2, 2),
        (3, 2),
        *[(7, 7)] * 4,
        (8, 7),
    ]
