"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

Each bit mask in a family defines one hash table. Any two fingerprints within the Hamming radius collide under
at least one mask, so there are no false negatives. Fingerprints are deduplicated first, skewed buckets are
split across tasks, and each bucket emits a spanning forest instead of all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyledger.llm.arrays import group_member_indices
from skyledger.llm.batches import CHUNK_BYTES, map_chunks
from skyledger.llm.corpus import quoted_columns, unique_column_name, sanitize_text
from skyledger.llm.stretches import iter_word_chunks
from skyledger.llm.words import Words, build_byte_table
from skyledger.plans.graphs import find_component_roots
from skyledger.plans.joins import join_lookup, join_salted
from skyledger.plans.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHINGLE_SEED = 42

# Larger buckets are split into blocks of about this size, and each pair of blocks (a tile) is searched separately.
BLOCK_SIZE = 1024

# Approximate samples per block for estimating bucket sizes. This affects only load balancing, not results.
_SAMPLES_PER_BLOCK = 32

_WORD_BYTES = build_byte_table(rb"[^\x20\x09-\x0D]")
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def _count_bit_votes(words: Words, widths: np.ndarray) -> np.ndarray:
    """Sum shingle hash votes per text and bit (+1 if set, -1 if not). `widths` holds each text's shingle width."""
    joined_words, offsets = words.single_spaced()
    shingle_counts = np.where(widths > 0, np.maximum(words.counts - widths + 1, 0), 0)
    text_idx, shingle_idx = group_member_indices(shingle_counts)
    first_word = words.offsets[text_idx] + shingle_idx
    bounds = zip(
        memoryview(offsets[first_word]),
        memoryview(offsets[first_word + widths[text_idx]] - 1),
        strict=True,
    )
    hashes = np.fromiter(
        (
            xxh64_intdigest(joined_words[start:end], SHINGLE_SEED)
            for start, end in bounds
        ),
        "<u8",
        len(text_idx),
    )
    # Deriving bit counts from per-text byte histograms takes 8 passes instead of 64.
    bin_offsets = 256 * text_idx
    set_bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(widths)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return 2 * np.hstack(set_bit_counts) - shingle_counts[:, None]


def _compute_fingerprints(
    texts: pa.Array, shingle_words: int, chunk_bytes: int = CHUNK_BYTES
) -> dict[str, np.ndarray]:
    votes = np.zeros((len(texts), 64), np.int64)
    for chunk in iter_word_chunks(texts, _WORD_BYTES, shingle_words, chunk_bytes):
        widths = np.where(
            chunk.is_whole, np.minimum(chunk.words.counts, shingle_words), shingle_words
        )
        votes[chunk.rows] += _count_bit_votes(chunk.words, widths)
    return {
        "fingerprint": np.packbits(votes > 0, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's SimHash as a signed long: the bits set in over half the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with too few words forms a single
    shingle, and a null or blank text has fingerprint zero.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return map_chunks(compute, sanitize_text(text), "fingerprint long")["fingerprint"]


def covering_masks(radius: int) -> list[int]:
    """Build 2^(radius + 1) - 1 masks of about half the bits each, so that any `radius` bits are all zero in some mask.

    Each bit is assigned a non-zero binary vector of `radius + 1` dimensions, and mask `v` sets the bits whose vector
    has an odd dot product with `v`. No `radius` vectors can span the space, so some `v` is orthogonal to them all.
    """
    num_tables = 2 ** (radius + 1) - 1
    vectors = [37 * bit % num_tables + 1 for bit in range(64)]
    return [
        sum(
            ((vector & table).bit_count() % 2) << bit
            for bit, vector in enumerate(vectors)
        )
        for table in range(1, num_tables + 1)
    ]


def _assign_tiles(fingerprints: DataFrame, radius: int, block_size: int) -> DataFrame:
    """Return `tile` and `fingerprint`, partitioned and sorted by tile. Any two colliding fingerprints share a tile."""
    masks = F.lit(np.array(covering_masks(radius), np.uint64).view(np.int64))
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))

    def explode_buckets(df: DataFrame) -> DataFrame:
        return df.select("fingerprint", F.explode(masks).alias("mask")).withColumn(
            "bucket", bucket
        )

    stride = max(block_size // _SAMPLES_PER_BLOCK, 1)
    sample = explode_buckets(
        fingerprints.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(stride)) == 0)
    )
    skewed_buckets = sample.groupBy("bucket").agg(
        F.ceil(F.count("*") * stride / block_size).alias("blocks")
    )
    skewed_buckets = materialize(skewed_buckets.filter("blocks > 1"))
    entries = join_lookup(
        explode_buckets(fingerprints),
        skewed_buckets,
        ["bucket"],
        "left",
        spread_by="fingerprint",
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    entries = entries.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.greatest(num_blocks - 1, F.lit(1))))
    )
    block = F.pmod(F.hash("fingerprint"), num_blocks)
    other_block = (block + F.col("step")) % num_blocks
    pair_id = F.least(block, other_block) * num_blocks + F.greatest(block, other_block)
    entries = entries.select("fingerprint", "mask", pair_id.alias("pair"))
    # Recompute the tile hash after the shuffle, because its random bits would not compress.
    tile = F.xxhash64(bucket, "pair")
    return (
        entries.repartition(tile)
        .select(tile.alias("tile"), "fingerprint")
        .sortWithinPartitions("tile")
    )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each edge's components in place. Before and after, `roots` maps each node to its component's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _roots_to_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"src": nodes[has_parent], "dst": nodes[roots[has_parent]]})


def _link_tiles(
    tiles: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Return a spanning forest of the same-tile fingerprint pairs within `radius`. Input must be sorted by tile."""
    nodes, node_idx = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = fingerprints.view(np.uint64)
    left = np.arange(len(tiles))
    tile_ends = np.searchsorted(tiles, tiles, "right")
    for offset in count(1):
        left = left[left + offset < tile_ends[left]]
        if not left.size:
            return _roots_to_edges(nodes, roots)
        matches = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius]
        _union_components(roots, node_idx[matches], node_idx[matches + offset])


def _link_partition(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for each batch of a sorted partition, buffering the last tile as it may continue in the next batch."""
    pending = np.zeros((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack(
            [pending, [batch["tile"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        last_tile_start = np.searchsorted(rows[0], rows[0, -1])
        pending = rows[:, last_tile_start:]
        yield _link_tiles(*rows[:, :last_tile_start], radius)
    yield _link_tiles(*pending, radius)


def _flatten_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite each batch of edges as star graphs with the same components, which saves passes over the graph."""
    for batch in batches:
        nodes, endpoints = np.unique(
            [batch["src"].to_numpy(), batch["dst"].to_numpy()], return_inverse=True
        )
        roots = np.arange(len(nodes))
        _union_components(roots, *endpoints.reshape(2, -1))
        yield _roots_to_edges(nodes, roots)


def link_fingerprints(
    fingerprints: DataFrame, radius: int = MAX_DISTANCE, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Map each distinct `fingerprint` that has a near duplicate to `root`, the lowest in its connected component."""
    schema = "src long, dst long"
    edges = _assign_tiles(fingerprints, radius, block_size).mapInArrow(
        partial(_link_partition, radius=radius), schema
    )
    return find_component_roots(
        edges.distinct().mapInArrow(_flatten_links, schema)
    ).toDF("fingerprint", "root")


def _with_group_representatives(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return each distinct `fingerprint` with the lowest `rank` in its group as `leader`."""
    deduplicated = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("rank").alias("rank"))
    )
    components = deduplicated.join(
        link_fingerprints(deduplicated, radius), "fingerprint", "left"
    )
    components = materialize(
        components.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    representatives = components.groupBy("root").agg(F.min("rank").alias("leader"))
    return join_salted(components, representatives, ["root"], spread_by="fingerprint")


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's id, its `simhash` as `fingerprint`, and the lowest id in its group as `component_id`.

    Groups are connected components of fingerprints that differ in at most `radius` bits. Null and empty texts
    are grouped like any other. Duplicate rows and ids are preserved. Null ids never label a group, so a group with
    only null ids has a null `component_id`. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(
        docs.select(
            F.col(doc_id).alias("rank"),
            simhash(text, shingle_words).alias("fingerprint"),
        )
    )
    representatives = _with_group_representatives(fingerprints, radius).select(
        "fingerprint", "leader"
    )
    grouped = join_salted(
        fingerprints, representatives, ["fingerprint"], spread_by=F.spark_partition_id()
    )
    return grouped.select(
        F.col("rank").alias(doc_id),
        "fingerprint",
        F.col("leader").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each group from `near_duplicate_groups` to exactly one unchanged row, the one with the lowest id.

    Null ids sort last. Ties are broken by row content, so the result is deterministic.
    """
    key_col = unique_column_name(docs, "_key")
    row_number_col = unique_column_name(docs, "_place")
    keyed = docs.withColumn(
        key_col, F.concat_ws(":", F.col(doc_id).cast("string"), F.md5(text))
    )
    rank = F.struct(
        F.isnull(doc_id).alias("nameless"),
        F.col(doc_id).alias("id"),
        F.col(key_col).alias("key"),
    )
    fingerprints = materialize(
        keyed.select(
            rank.alias("rank"), simhash(text, shingle_words).alias("fingerprint")
        )
    )
    representative_keys = (
        _with_group_representatives(fingerprints, radius)
        .filter("rank = leader")
        .select(F.col("rank.key").alias(key_col))
    )
    # Spark also applies this window group limit before the shuffle, and the join then reuses that shuffle.
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.to_json(F.struct(*quoted_columns(docs.drop(text).columns)))
    )
    deduplicated = keyed.withColumn(
        row_number_col, F.row_number().over(dedup_window)
    ).filter(F.col(row_number_col) == 1)
    return deduplicated.join(
        representative_keys.hint("merge"), key_col, "left_semi"
    ).drop(key_col, row_number_col)
