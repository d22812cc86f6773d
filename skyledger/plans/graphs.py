"""Graph algorithms on edge DataFrames with `src` and `dst` columns. Nodes can be of any orderable Spark type.

Nodes and edges stay distributed. Each pass is materialized to shared storage, which truncates lineage and
limits recomputation after executor loss to one pass. Only a count or a small matrix is collected to the
driver to check convergence.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.joins import is_broadcastable, join_lookup
from skyledger.plans.scratch import materialize, materialize_with_metrics

# Pointer hops between materializations. A salted join scans its input twice, so it is limited to one hop per pass.
_BROADCAST_HOPS_PER_PASS = 3

# PageRank iterations between materializations.
_STEPS_PER_PASS = 8


def find_roots(pointers: DataFrame) -> DataFrame:
    """Find the `root` of each `node` by following `parent`. Roots are their own parent; no other cycles are allowed.

    Uses pointer jumping, so the distance covered grows exponentially with each pass.
    Most nodes may share the same root, so every hop uses a skew-aware join.
    """
    pointers = materialize(pointers)
    while True:
        ancestors = pointers.select("node", F.col("parent").alias("root"))
        lookup = ancestors.withColumnRenamed("node", "via")
        for _ in range(_BROADCAST_HOPS_PER_PASS if is_broadcastable(lookup) else 1):
            ancestors = join_lookup(
                ancestors.select("node", F.col("root").alias("via")),
                lookup,
                ["via"],
                spread_by="node",
            )
        ancestors = materialize(ancestors)
        if ancestors.filter("root != via").isEmpty():
            return ancestors.select("node", "root")
        pointers = ancestors.select("node", F.col("root").alias("parent"))


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-isolated `node` of an undirected graph to its `root`, the lowest node in its component.

    Each pass hooks every node to its lowest neighbour and contracts the resulting trees into single nodes,
    so the number of passes is logarithmic in the node count rather than proportional to the graph diameter.
    """
    oriented_edges = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    edges = materialize(oriented_edges.filter("src != dst").distinct())
    if edges.isEmpty():
        return edges.toDF("node", "root").limit(0)
    parent_candidates = edges.select(
        F.explode(F.array("src", "dst")).alias("node"), "dst"
    )
    roots = find_roots(
        parent_candidates.groupBy("node").agg(F.min("dst").alias("parent"))
    )
    contracted = edges.withColumn("edge", F.hash("src", "dst"))
    for endpoint in ("src", "dst"):
        contracted = _replace_with_roots(contracted, endpoint, roots, spread_by="edge")
    return _replace_with_roots(
        roots, "root", find_component_roots(contracted), spread_by="node"
    )


def _replace_with_roots(
    df: DataFrame, column: str, roots: DataFrame, *, spread_by: str
) -> DataFrame:
    """Replace each node in `column` with its root, leaving unmatched nodes unchanged."""
    joined = join_lookup(
        df, roots.toDF(column, "renamed"), [column], "left", spread_by=spread_by
    )
    return joined.withColumn(column, F.coalesce("renamed", column)).select(*df.columns)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each distinct `node` with its `component`, identified by the lowest node in it.

    Edges are undirected and must only reference nodes in `nodes`.
    """
    with_roots = nodes.select("node").join(find_component_roots(edges), "node", "left")
    return with_roots.select("node", F.coalesce("root", "node").alias("component"))


def hop_counts(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum `hops` to each `node` reachable from `sources.node`, using BFS over directed edges."""
    visited = materialize(sources.select("node", F.lit(0).alias("hops")))
    hops = 0
    while True:
        frontier = visited.filter(F.col("hops") == hops).select(
            F.col("node").alias("src")
        )
        hops += 1
        neighbours = edges.join(frontier, "src").select(
            F.col("dst").alias("node"), F.lit(hops).alias("hops")
        )
        min_hops = (
            visited.unionByName(neighbours)
            .groupBy("node")
            .agg(F.min("hops").alias("hops"))
        )
        visited = materialize(min_hops)
        if visited.filter(F.col("hops") == hops).isEmpty():
            return visited


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from edges with a positive `weight`.

    Dangling nodes distribute their score uniformly. The scores are proportional to the solution of
    x = 1 + damping * (incoming contributions), in which dangling nodes contribute nothing. Each pass runs
    several iterations and continues from their linear combination with the smallest residual (reduced rank
    extrapolation), which converges much faster than plain iteration. It stops when no x changes by more than
    `tolerance`, which then bounds the relative error of every x.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    damped_edges = edges.join(out_weights, "src").select(
        "src", "dst", damping * F.col("weight") / F.col("out_weight")
    )
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    # A self-loop with a null `share` carries each node's previous values through every iteration.
    self_loops = nodes.select("node", "node", F.lit(None).cast("double"))
    transitions = materialize(
        damped_edges.union(self_loops).toDF("node", "dst", "share")
    )
    ranks = transitions.filter("share IS NULL").select("node", F.lit(1.0).alias("x"))
    residual = float("inf")
    while residual > tolerance:
        ranks, residual = _run_page_rank_pass(transitions, ranks)
    return ranks.select(
        "node", (F.col("x") / ranks.agg(F.sum("x")).scalar()).alias("score")
    )


def _run_page_rank_pass(
    transitions: DataFrame, ranks: DataFrame
) -> tuple[DataFrame, float]:
    """Run one pass and return the updated ranks `x` with an upper bound on their change in the next iteration."""
    steps = range(_STEPS_PER_PASS)
    rank_history = ranks.withColumnRenamed("x", "x0")
    for step in steps:
        # Each iteration leaves the rank history partitioned by node, and all reuse one shuffle of the transitions.
        contributions = transitions.join(
            rank_history.hint("shuffle_hash"), "node"
        ).groupBy(F.expr("dst AS node"))
        rank_history = contributions.agg(
            *[
                F.expr(f"max(x{prev}) FILTER (WHERE share IS NULL) AS x{prev}")
                for prev in range(step + 1)
            ],
            F.expr(f"sum(coalesce(share * x{step}, 1)) AS x{step + 1}"),
        )
    index_pairs = np.triu_indices(_STEPS_PER_PASS)
    rank_history, dot_products = materialize_with_metrics(
        rank_history,
        *[
            F.expr(f"sum((x{i + 1} - x{i}) * (x{j + 1} - x{j}))")
            for i, j in zip(*index_pairs, strict=True)
        ],
    )
    gram_matrix = np.zeros((_STEPS_PER_PASS, _STEPS_PER_PASS))
    gram_matrix[index_pairs] = gram_matrix[index_pairs[::-1]] = [
        value or 0.0 for value in dot_products
    ]
    weights, residual = _solve_mixing_weights(gram_matrix)
    weighted_sum_sql = " + ".join(
        f"{weight:.17e} * x{step + 1}" for step, weight in enumerate(weights)
    )
    return rank_history.selectExpr("node", f"{weighted_sum_sql} AS x"), residual


def _solve_mixing_weights(gram_matrix: np.ndarray) -> tuple[np.ndarray, float]:
    """Given the residuals' Gram matrix, return weights summing to 1 that minimize the combined norm, and that norm."""
    norms = np.sqrt(gram_matrix.diagonal())
    if not norms.all():
        return np.eye(len(norms))[norms.argmin()], 0.0
    # A small ridge term keeps the system solvable when the residuals are nearly collinear.
    cosines = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum(), float(weights.sum() ** -0.5)
