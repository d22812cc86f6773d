"""Finds benchmark passages in training documents and removes either the passages or the documents.

The hashes of the benchmark's word windows (n-grams) are broadcast. Each task computes the same rolling hash over its
documents and verifies hash matches word by word, so the result is exact and the corpus is not shuffled.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import let
from skyledger.llm.arrays import (
    GOLDEN_RATIO_64,
    HashSet,
    to_list_array,
    distinct_pairs,
    group_member_indices,
)
from skyledger.llm.batches import CHUNK_BYTES, broadcast, map_chunks
from skyledger.llm.corpus import (
    unique_column_name,
    sanitize_text,
    with_struct_fields,
    replace_text_column,
)
from skyledger.llm.spans import merge_overlapping_spans, replace_spans
from skyledger.llm.stretches import WordChunk, iter_word_chunks
from skyledger.llm.words import Words, build_byte_table, split_words_by_table
from skyledger.plans.joins import join_lookup
from skyledger.plans.scratch import materialize

WINDOW_WORDS = 13

# A document is contaminated if at least 1 / WORDS_PER_HIT of its words are hits.
WORDS_PER_HIT = 20

# Maximum bytes of benchmark text per broadcast. The resulting index is about 20 times as large.
MAX_BROADCAST_BYTES = 8 << 20

# Word characters are digits, a-z and all non-ASCII characters.
_WORD_BYTES = build_byte_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_LIST_FIELDS = ("item_ids", "word_spans", "spans")
_HITS_SCHEMA = f"n_words long, item_ids array<string>, word_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}"


def _window_hashes(
    word_hashes: np.ndarray, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window length with the rolling hashes of the windows starting at each word."""
    rolling = np.zeros_like(word_hashes)
    for length in range(1, min(max(lengths, default=0), len(word_hashes)) + 1):
        rolling = rolling[: len(word_hashes) - length + 1]
        rolling += word_hashes[length - 1 :]
        rolling *= GOLDEN_RATIO_64
        if length in lengths:
            yield length, rolling


class _WindowIndex:
    """An index of the distinct benchmark windows of one length: their hashes, start positions and source items."""

    def __init__(
        self,
        hashes: np.ndarray,
        starts: np.ndarray,
        ngrams: np.ndarray,
        items: np.ndarray,
    ) -> None:
        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = starts[order]
        ngrams = ngrams[order]
        items = items[order]
        is_new = np.append(True, (ngrams[1:] != ngrams[:-1]).any(axis=1))
        self.hashes = HashSet(hashes[is_new])
        self.firsts = starts[is_new]
        window_idx, self._items = distinct_pairs(
            np.cumsum(is_new)[items >= 0] - 1, items[items >= 0]
        )
        self._offsets = np.searchsorted(window_idx, np.arange(len(self.firsts) + 1))

    def items_of(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (index into `windows`, item containing that window) pairs as two arrays."""
        match_idx, position = group_member_indices(
            self._offsets[windows + 1] - self._offsets[windows]
        )
        return match_idx, self._items[self._offsets[windows][match_idx] + position]


class _BenchmarkIndex:
    """An index of the word windows in a set of benchmark items, for matching against documents."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = split_words_by_table(items["text"].combine_chunks(), _WORD_BYTES)
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        self._item_ids = encoded_ids.dictionary
        self._words = words.strings()
        self._windows = {}
        item_codes = encoded_ids.indices.fill_null(-1).to_numpy()
        word_codes = self._words.dictionary_encode().indices.to_numpy()
        lengths = np.minimum(words.counts, window_words)
        for length, hashes in _window_hashes(words.hashes(), set(lengths.tolist())):
            item_idx, position = group_member_indices(
                np.where(lengths == length, words.counts - length + 1, 0)
            )
            starts = words.offsets[item_idx] + position
            ngrams = np.lib.stride_tricks.sliding_window_view(word_codes, length)[
                starts
            ]
            self._windows[length] = _WindowIndex(
                hashes[starts], starts, ngrams, item_codes[item_idx]
            )

    def scan(self, texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> dict:
        """Return the word count, matched item ids and matched spans for each text."""
        n_words = np.zeros(len(texts), int)
        runs = [np.zeros((5, 0), int)]
        item_matches = [np.zeros((2, 0), int)]
        for chunk in iter_word_chunks(
            texts, _WORD_BYTES, max(self._windows, default=0) or 1, chunk_bytes
        ):
            words = chunk.words
            is_hit = np.zeros(len(chunk.words), bool)
            for length, hashes in _window_hashes(words.hashes(), set(self._windows)):
                starts, windows = self._verified(
                    words, length, *self._windows[length].hashes.find(hashes)
                )
                is_hit[starts[:, None] + np.arange(length)] = True
                text_idx, windows = distinct_pairs(words.text_of(starts), windows)
                match_idx, items = self._windows[length].items_of(windows)
                item_matches.append(
                    np.stack(
                        distinct_pairs(chunk.rows.start + text_idx[match_idx], items)
                    )
                )
            n_words[chunk.rows] = chunk.words_before + words.counts
            runs.append(_find_hit_runs(chunk, np.flatnonzero(is_hit)))
        text_idx, items = distinct_pairs(*np.hstack(item_matches))
        item_ids = to_list_array(text_idx, self._item_ids.take(items), len(texts))
        return {
            "n_words": n_words,
            "item_ids": item_ids,
            **_merge_runs_into_spans(np.hstack(runs), len(texts)),
        }

    def _verified(
        self, words: Words, length: int, starts: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the candidates that lie within a single text and match their benchmark window word for word."""
        is_match = starts + length <= words.offsets[words.text_of(starts) + 1]
        for position in range(length if len(starts) else 0):
            expected = self._words.take(
                self._windows[length].firsts[windows] + position
            )
            is_match &= pc.equal(words.strings(starts + position), expected).to_numpy(
                zero_copy_only=False
            )
        return starts[is_match], windows[is_match]


def _find_hit_runs(chunk: WordChunk, hit_idx: np.ndarray) -> np.ndarray:
    """Return one column per run of consecutive hits: text index, start and end in words, then in code points."""
    words = chunk.words
    text_idx = words.text_of(hit_idx)
    is_start = (np.diff(hit_idx, prepend=-2) > 1) | (np.diff(text_idx, prepend=-1) > 0)
    text_idx = text_idx[is_start]
    first = hit_idx[is_start]
    last = hit_idx[np.roll(is_start, -1)]
    byte_offsets = np.stack(
        [words.starts[first], words.ends[last], words.text_offsets[text_idx]]
    )
    code_points = byte_offsets - np.searchsorted(
        np.flatnonzero(words.data & 0xC0 == 0x80), byte_offsets
    )
    word_spans = (
        np.stack([first, last + 1])
        - words.offsets[text_idx]
        + chunk.words_before[text_idx]
    )
    char_spans = code_points[:2] - code_points[2] + chunk.characters_before[text_idx]
    return np.vstack([chunk.rows.start + text_idx, word_spans, char_spans])


def _merge_runs_into_spans(runs: np.ndarray, n_texts: int) -> dict[str, pa.Array]:
    """Convert `_find_hit_runs` output to span lists for `n_texts` texts, merging overlapping or adjacent runs."""
    runs = runs[:, np.lexsort(runs[1::-1])]
    text_idx = runs[0]
    starts = runs[1::2]
    ends = runs[2::2]
    # Pack the text index into the upper bits so that a single running maximum works across all texts.
    max_ends = np.maximum.accumulate(text_idx << 32 | ends, axis=1)
    is_start = text_idx << 32 | starts[0] > np.append(-1, max_ends[0])[:-1]
    bounds = zip(
        starts[:, is_start],
        max_ends[:, np.roll(is_start, -1)] & 0xFFFFFFFF,
        strict=True,
    )
    span_lists = [
        to_list_array(
            text_idx[is_start],
            pa.StructArray.from_arrays(pair, ["start", "end"]),
            n_texts,
        )
        for pair in bounds
    ]
    return dict(zip(("word_spans", "spans"), span_lists, strict=True))


def _shard_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the items into shards that each measure at most `max_bytes`, excluding their largest item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    ).distinct()
    item_bytes, n_shards = F.octet_length(F.concat_ws(" ", "item_id", "text")), 1
    while True:
        shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
        shard_sizes = items.groupBy(shard).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        largest_size = shard_sizes.agg(F.max("size")).first()[0] or 0
        if largest_size <= max_bytes:
            return [items.filter(shard == shard_id) for shard_id in range(n_shards)]
        n_shards = n_shards * largest_size // max_bytes + 1


def _with_hits(
    docs: DataFrame,
    output_col: str,
    benchmark: DataFrame,
    text: str,
    window_words: int,
    max_bytes: int,
) -> DataFrame:
    """Add a struct column with the fields described in `find_contamination`."""

    def find_hits(shard: DataFrame) -> Column:
        index = broadcast(
            docs.sparkSession, _BenchmarkIndex(shard.toArrow(), window_words)
        )
        return F.explode(
            F.array(
                map_chunks(
                    lambda texts: index.value.scan(texts),
                    sanitize_text(text),
                    _HITS_SCHEMA,
                )
            )
        )

    first_shard, *other_shards = _shard_benchmark(benchmark, max_bytes)
    scanned = docs.withColumn(output_col, find_hits(first_shard))
    hit_fields = {field: F.col(output_col)[field] for field in _LIST_FIELDS}
    join_key = unique_column_name(scanned, "_digest")
    extra_hits_col = unique_column_name(scanned, "_more")
    if other_shards:
        digest = F.md5(sanitize_text(text))
        shard_scans = (
            docs.select(digest.alias(join_key), find_hits(shard).alias(extra_hits_col))
            for shard in other_shards
        )
        shard_hits = [
            materialize(df.filter(F.size(F.col(extra_hits_col)["spans"]) > 0))
            for df in shard_scans
        ]
        hits_by_digest = (
            reduce(DataFrame.union, shard_hits)
            .groupBy(join_key)
            .agg(F.collect_set(extra_hits_col).alias(extra_hits_col))
        )
        keyed = scanned.withColumn(join_key, digest)
        scanned = join_lookup(
            keyed, hits_by_digest, [join_key], "left", spread_by=F.spark_partition_id()
        )
        for field in _LIST_FIELDS:
            combined = F.concat(
                hit_fields[field],
                F.coalesce(F.flatten(F.col(extra_hits_col)[field]), F.array()),
            )
            hit_fields[field] = (
                F.array_distinct(combined)
                if field == "item_ids"
                else merge_overlapping_spans(combined)
            )

    def build_summary(n_hit: Column) -> Column:
        n_words = F.col(output_col)["n_words"]
        return F.struct(
            n_words.alias("n_words"),
            n_hit.alias("n_hit"),
            F.sort_array(hit_fields["item_ids"]).alias("item_ids"),
            hit_fields["spans"].alias("hit_spans"),
            ((n_hit > 0) & (WORDS_PER_HIT * n_hit >= n_words)).alias("contaminated"),
        )

    n_hit = F.aggregate(
        hit_fields["word_spans"],
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return scanned.withColumn(output_col, let(n_hit, build_summary)).drop(
        join_key, extra_hits_col
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add or replace the `n_words`, `n_hit`, `item_ids`, `hit_spans` and `contaminated` columns.

    The benchmark must have `item_id` and `text` columns. A window is `window_words` consecutive words of an item, or
    the whole item if it is shorter. A document word is a hit if it falls within any occurrence of a window. `item_ids`
    lists the distinct ids of the matched items as sorted strings; an item with a null id matches but is not listed.

    Each row is evaluated independently on its full text, so duplicate rows and null ids are preserved. Null and
    empty texts have no words and are never contaminated, and an empty benchmark flags nothing. A benchmark larger
    than `max_broadcast_bytes` is split into shards, each of which costs one scan of the corpus.
    """
    hits_col = unique_column_name(docs, "_hits")
    scanned = _with_hits(
        docs, hits_col, benchmark, text, window_words, max_broadcast_bytes
    )
    return with_struct_fields(scanned, F.col(hits_col)).drop(hits_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated and return the rest unchanged."""
    hits_col = unique_column_name(docs, "_hits")
    scanned = _with_hits(
        docs, hits_col, benchmark, text, window_words, MAX_BROADCAST_BYTES
    )
    return scanned.filter(~F.col(hits_col)["contaminated"]).drop(hits_col)


def cut_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Return all rows, removing every passage matched by `find_contamination`. Texts without hits are unchanged."""
    hits_col = unique_column_name(docs, "_hits")
    scanned = _with_hits(
        docs, hits_col, benchmark, text, window_words, MAX_BROADCAST_BYTES
    )
    cleaned_text = replace_spans(
        F.col(text), F.col(hits_col)["hit_spans"], lambda _: F.lit("")
    )
    return replace_text_column(scanned, text, cleaned_text).drop(hits_col)
