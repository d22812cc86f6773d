"""Document fingerprinting with spot signatures (Theobald, Siddharth and Paepcke, 2008).

A signature is a common word (the anchor) plus the next few content words. Anchors are frequent in prose but
rare in menus, tables and advertisements, so the signature set represents a page's main content.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import let
from skyledger.llm.arrays import (
    HashSet,
    to_list_array,
    distinct_pairs,
    mix64,
    sizes_to_offsets,
)
from skyledger.llm.batches import iter_chunks
from skyledger.llm.corpus import unique_column_name, sanitize_text
from skyledger.llm.stretches import iter_text_chunks
from skyledger.llm.words import split_unicode_words
from skyledger.plans.graphs import connected_components
from skyledger.plans.joins import join_salted
from skyledger.plans.scratch import materialize

# Articles and auxiliary verbs of English, German, French and Spanish.
ANCHOR_WORDS = """
    a an the this that there is are was were be been can will have has had do does did said
    der die das den dem ein eine ist sind war hat wird
    le la les un une est sont ont
    el los las una es son
"""

# Conjunctions, prepositions and pronouns of the same languages. Like anchors, they don't count as content words.
STOP_WORDS = """
    and or but not of to in on at by for from with as it
    und oder nicht von zu auf für mit sich
    et ou de des du dans par pour sur avec que qui
    y no del en con por para se su lo
"""

CHAIN_LENGTH = 2
MIN_SIMILARITY = 0.8

# Floating-point tolerance, so rounding doesn't exclude values that exactly meet a threshold.
_EPSILON = 1e-9


def _hash_and_flag_words(
    texts: pa.Array, *word_sets: HashSet
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word count per text, the hashes of all words, and a membership mask for each word set."""
    counts = np.zeros(len(texts), np.int64)
    hashes = []
    masks = []
    for chunk in iter_text_chunks(texts):
        words = split_unicode_words(chunk.texts, "LMNS")
        counts[chunk.rows] += words.counts
        hashes.append(words.hashes())
        masks.append(
            [
                np.bincount(word_set.find(hashes[-1])[0], minlength=len(words)) > 0
                for word_set in word_sets
            ]
        )
    return counts, np.concatenate(hashes), np.hstack(masks)


def _compute_signatures(
    texts: pa.Array, anchor_set: HashSet, common_set: HashSet, chain_length: int
) -> pa.Array:
    counts, hashes, (is_anchor, is_common) = _hash_and_flag_words(
        texts, anchor_set, common_set
    )
    offsets = sizes_to_offsets(counts)
    has_no_anchors = np.diff(np.searchsorted(np.flatnonzero(is_anchor), offsets)) == 0
    is_anchor |= np.repeat(has_no_anchors, counts)
    is_anchor[offsets[:-1][counts > 0]] = True
    anchor_idx = np.flatnonzero(is_anchor)
    content_idx = np.flatnonzero(np.append(~is_common, [True] * chain_length))
    text_idx = np.searchsorted(offsets, anchor_idx, "right") - 1
    chain_starts = np.searchsorted(content_idx, anchor_idx, "right")
    chain_hashes = hashes[anchor_idx]
    for step in range(chain_length):
        word_idx = content_idx[chain_starts + step]
        chain_hashes = mix64(chain_hashes) + hashes.take(word_idx, mode="clip") * (
            word_idx < offsets[text_idx + 1]
        )
    return to_list_array(
        *distinct_pairs(text_idx, chain_hashes.view(np.int64)), len(texts)
    )


def spot_signatures(
    text: Column | str,
    anchor_words: str = ANCHOR_WORDS,
    stop_words: str = STOP_WORDS,
    chain_length: int = CHAIN_LENGTH,
) -> Column:
    """Return the sorted 64-bit hashes of the full text's distinct signatures, ignoring case and punctuation.

    The first word is always an anchor, as is every word of a text without anchors, so short and foreign-language
    texts stay distinguishable. Chains are truncated at the end of the text. Null or wordless texts have no signatures.
    """
    anchor_set, common_set = (
        HashSet(np.unique(split_unicode_words(pa.array([words])).hashes()))
        for words in (anchor_words, f"{anchor_words} {stop_words}")
    )

    @F.arrow_udf("array<long>")
    def signatures(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_signatures(chunk, anchor_set, common_set, chain_length)
                for chunk in iter_chunks(texts)
            ]
        )

    return signatures(sanitize_text(text))


def length_partition(
    signatures: Column, min_similarity: float = MIN_SIMILARITY
) -> Column:
    """Partition sets by size so that any pair meeting `min_similarity` falls in the same or adjacent partitions."""
    width = -np.log(max(min_similarity, _EPSILON)) + _EPSILON
    return F.floor(F.log(F.greatest(F.size(signatures), F.lit(1))) / float(width))


def _passes_length_filter(
    left_size: Column, right_size: Column, min_similarity: float
) -> Column:
    return F.least(left_size, right_size) >= (min_similarity - _EPSILON) * F.greatest(
        left_size, right_size
    )


def pruned_jaccard(left: Column, right: Column, min_similarity: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if it is below `min_similarity`.

    The intersection is skipped when length partitions or sizes rule out a match. Two empty sets have similarity 1.
    """
    total_size = F.size(left) + F.size(right)
    is_adjacent = (
        F.abs(
            length_partition(left, min_similarity)
            - length_partition(right, min_similarity)
        )
        <= 1
    )
    intersection_size = F.size(F.array_intersect(left, right))
    similarity = let(
        intersection_size,
        lambda overlap: F.when(
            overlap / (total_size - overlap) >= min_similarity,
            overlap / (total_size - overlap),
        ),
    )
    is_candidate = is_adjacent & _passes_length_filter(
        F.size(left), F.size(right), min_similarity
    )
    return F.coalesce(
        F.when(total_size == 0, 1.0).when(is_candidate, similarity), F.lit(0.0)
    )


def with_fingerprints(
    docs: DataFrame,
    text: str = "text",
    others: Mapping[str, str] | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Add `fingerprint` (the text's signatures in hexadecimal) and `length_partition` columns.

    `others` maps names to text columns to compare against. Each adds `<name>_fingerprint`, the similarity
    `near_<name>`, and `<name>_is_near_copy`. Existing columns with these names are replaced. Null or wordless texts
    get an empty fingerprint. Rows are processed independently: duplicates are kept and empty input returns no rows.
    """

    def format_fingerprint(signatures: Column) -> Column:
        return F.array_join(
            F.transform(signatures, lambda signature: F.hex(signature)), " "
        )

    others = others or {}
    signature_cols = {
        column: unique_column_name(docs, f"_signatures_{idx}")
        for idx, column in enumerate([text, *others.values()])
    }
    base_set = F.col(signature_cols[text])
    output_cols = {
        "fingerprint": format_fingerprint(base_set),
        "length_partition": length_partition(base_set, min_similarity),
    }
    for name, column in others.items():
        other_set = F.col(signature_cols[column])
        output_cols[f"{name}_fingerprint"] = format_fingerprint(other_set)
        output_cols[f"near_{name}"] = pruned_jaccard(base_set, other_set)
        output_cols[f"{name}_is_near_copy"] = (
            pruned_jaccard(base_set, other_set, min_similarity) > 0
        )
    with_signatures = docs.withColumns(
        {name: spot_signatures(column) for column, name in signature_cols.items()}
    )
    return with_signatures.withColumns(output_cols).drop(*signature_cols.values())


def _build_prefix_index(signature_sets: DataFrame, min_similarity: float) -> DataFrame:
    """Index each set by enough of its rarest signatures that similar sets must share a `bucket` (prefix filtering).

    Each set is indexed in its own length partition and replicated to the next with `guest` set to 1.
    """
    partition = length_partition(F.col("signatures"), min_similarity).alias("partition")
    entries = signature_sets.select(
        "node", partition, F.explode("signatures").alias("signature")
    )
    with_counts = join_salted(
        entries, entries.groupBy("signature").count(), ["signature"], spread_by="node"
    )
    by_rarity = F.sort_array(F.collect_list(F.struct("count", "signature"))).alias(
        "by_rarity"
    )
    sorted_sets = (
        with_counts.groupBy("node", "partition")
        .agg(by_rarity)
        .withColumn("size", F.size("by_rarity"))
    )
    prefix_length = (
        F.col("size") - F.ceil(F.col("size") * (min_similarity - _EPSILON)) + 1
    )
    prefixes = sorted_sets.select(
        "node", "size", "partition", F.inline(F.slice("by_rarity", 1, prefix_length))
    ).filter("count > 1")
    replicated = prefixes.withColumn("guest", F.explode(F.lit([0, 1])))
    return replicated.select(
        "node",
        "size",
        "guest",
        F.expr("xxhash64(signature, partition + guest) AS bucket"),
    )


def _verify_candidate_pairs(
    pairs: DataFrame, signature_sets: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the (`src`, `dst`) pairs whose signature sets meet `min_similarity`."""
    pairs = materialize(pairs.filter("src != dst").distinct())
    for endpoint in ("src", "dst"):
        endpoint_sets = signature_sets.select(
            F.col("node").alias(endpoint), F.col("signatures").alias(f"{endpoint}_set")
        )
        pairs = join_salted(
            pairs, endpoint_sets, [endpoint], "left", spread_by=F.xxhash64("src", "dst")
        )
    similarity = pruned_jaccard(F.col("src_set"), F.col("dst_set"), min_similarity)
    return materialize(pairs.filter(similarity > 0).select("src", "dst"))


def _find_similarity_components(
    signature_sets: DataFrame, min_similarity: float
) -> DataFrame:
    """Return each `node` with its connected `component` in the similarity graph.

    Bucket members are first compared only with the bucket's lowest node, which resolves large near-duplicate
    clusters in linear time. Only members outside that node's component are then compared with the whole bucket.
    """
    index = materialize(_build_prefix_index(signature_sets, min_similarity))
    nodes = signature_sets.select("node")
    representatives = index.groupBy("bucket").agg(F.min("node").alias("dst"))
    initial_pairs = join_salted(
        index, representatives, ["bucket"], spread_by="node"
    ).select(F.col("node").alias("src"), "dst")
    edges = _verify_candidate_pairs(initial_pairs, signature_sets, min_similarity)
    labeled_index = materialize(index.join(connected_components(nodes, edges), "node"))
    representative_components = labeled_index.groupBy("bucket").agg(
        F.min_by("component", "node").alias("leading")
    )
    unmatched = join_salted(
        labeled_index, representative_components, ["bucket"], spread_by="node"
    ).filter("component != `leading`")
    unmatched = unmatched.select(
        "bucket", F.struct("node", "size", "guest", "component").alias("other")
    )
    remaining_pairs = (
        join_salted(labeled_index, unmatched, ["bucket"], spread_by="node")
        .filter("component != other.component AND guest + other.guest < 2")
        .filter(
            _passes_length_filter(F.col("size"), F.col("other.size"), min_similarity)
        )
        .selectExpr(
            "greatest(node, other.node) AS src", "least(node, other.node) AS dst"
        )
    )
    return connected_components(
        nodes,
        edges.union(
            _verify_candidate_pairs(remaining_pairs, signature_sets, min_similarity)
        ),
    )


def cluster_similar_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each row's id and `class_id`, the lowest id in its connected component of similar documents.

    The search is exact. Texts without signatures form one cluster. Duplicate rows and ids are preserved, and a
    cluster with only null ids has a null `class_id`. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    with_signatures = docs.select(
        F.col(doc_id).alias("id"), spot_signatures(text).alias("signatures")
    )
    doc_nodes = materialize(
        with_signatures.withColumn("node", F.md5(F.to_json("signatures")))
    )
    signature_sets = materialize(
        doc_nodes.groupBy("node").agg(
            F.first("signatures").alias("signatures"), F.min("id").alias("id")
        )
    )
    components = materialize(
        _find_similarity_components(signature_sets, min_similarity).join(
            signature_sets.select("node", "id"), "node"
        )
    )
    cluster_ids = components.groupBy("component").agg(F.min("id").alias("class_id"))
    node_clusters = join_salted(
        components, cluster_ids, ["component"], spread_by="node"
    ).select("node", "class_id")
    doc_clusters = join_salted(
        doc_nodes.select("id", "node"),
        node_clusters,
        ["node"],
        spread_by=F.spark_partition_id(),
    )
    return doc_clusters.select(F.col("id").alias(doc_id), "class_id")
