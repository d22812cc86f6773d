"""Tests that compare the skew-resistant plans with plain Python implementations on data with a hot key."""

import statistics
from collections import Counter, defaultdict
from itertools import groupby, pairwise, product
from pathlib import Path
from random import Random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.plans import grids, joins, ordering
from skyledger.plans.graphs import (
    connected_components,
    find_roots,
    hop_counts,
    page_rank,
)
from skyledger.plans.grids import Reach, find_candidate_pairs
from skyledger.plans.intervals import find_overlapping_intervals
from skyledger.plans.joins import join_lookup
from skyledger.plans.ordering import (
    RowOrder,
    following,
    group_sum,
    max_before,
    previous,
    sum_before,
    with_window_lookups,
)
from skyledger.plans.quantiles import exact_median, exact_percentile, ranked_values
from skyledger.plans.runs import RunTotal, aggregate_runs, number_runs
from skyledger.plans.scratch import materialize, get_scratch_dir, transient_scratch
from skyledger.plans.thinning import mark_spaced_rows
from tests.builders import make_df, values
from tests.processes import run_in_fresh_session

SERIES_SCHEMA = "key string, at long, value long"


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(ordering, "MIN_BLOCK_ROWS", 10)


def generate_series(seed: int = 0) -> list[tuple[str, int, int]]:
    """Generate sorted rows with negative and positive timestamps and frequently repeated values."""
    rng, rows = Random(seed), []
    for key, size in {"": 1, "hot": 400, "quiet": 3, "warm": 60}.items():
        ts, value = -500, 0
        for _ in range(size):
            ts += rng.choice([1, 1, 1, 2, 3, 7, 40])
            value = rng.choice([value] * 12 + [0, 1, 2])
            rows.append((key, ts, value))
    return rows


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    return [list(group) for _, group in groupby(rows, lambda row: row[0])]


def split_into_runs(group: list[tuple]) -> list[list[tuple]]:
    return [list(run) for _, run in groupby(group, lambda row: row[2])]


@pytest.fixture(params=["sampled", 1, 25])
def order(request) -> RowOrder:
    if request.param == "sampled":
        return RowOrder.sampled(
            make_df(SERIES_SCHEMA, generate_series()), ["key"], ["at"]
        )
    return RowOrder.in_spans(["key"], "at", request.param)


def test_sampling_splits_hot_keys_evenly_and_skips_small_groups():
    df = make_df(SERIES_SCHEMA, generate_series())
    order = RowOrder.sampled(df, ["key"], ["at"])
    assert max(values(df.groupBy("key", order.block).count(), "count")) <= 40
    assert values(order.cut_groups(df).select("key").distinct()) == ["hot", "warm"]


def test_sampling_splits_hot_key_with_identical_timestamps():
    df = make_df(SERIES_SCHEMA, [("hot", 0, value) for value in range(400)])
    order = RowOrder.sampled(df, ["key"], ["at", "value"])
    assert max(values(df.groupBy(order.block).count(), "count")) <= 40


def test_window_lookups_cross_block_boundaries(order):
    value_col, expected = F.col("value"), []
    lookups = [previous, following, max_before, sum_before, group_sum]
    result_df = with_window_lookups(
        make_df(SERIES_SCHEMA, generate_series()),
        order,
        **{lookup.__name__: lookup(value_col) for lookup in lookups},
    )
    for group in group_by_key(generate_series()):
        group_values = [row[2] for row in group]
        for i, row in enumerate(group):
            preceding = group_values[:i]
            neighbours = [None, *group_values, None][i : i + 3 : 2]
            expected.append(
                (
                    *row,
                    *neighbours,
                    max(preceding, default=None),
                    sum(preceding),
                    sum(group_values),
                )
            )
    assert values(result_df) == expected


def steps_by_each_column(spark, count: int, column_names: str) -> list[list[tuple]]:
    df = spark.range(count).select(
        *[(F.col("id") + 1).alias(name) for name in column_names]
    )
    step_counts = []
    for name in column_names:
        order = RowOrder.sampled(df, [], [name])
        assert order.is_cut is not False
        lead_df = with_window_lookups(df, order, after=following(F.col(name)))
        step_counts.append(
            values(
                lead_df.groupBy((F.col("after") - F.col(name)).alias("step")).count()
            )
        )
    return step_counts


def test_window_lookups_can_order_by_any_column_in_fresh_session():
    assert (
        run_in_fresh_session(steps_by_each_column, 20_000, "abcdefgh")
        == [[(None, 1), (1, 19_999)]] * 8
    )


def test_runs_are_numbered_across_block_boundaries(order):
    result_df = number_runs(
        make_df(SERIES_SCHEMA, generate_series()),
        order,
        F.col("value"),
        lambda prev, curr: prev != curr,
    )
    assert values(result_df, "key", "at", "run_no", "place") == [
        (key, ts, run_no, position)
        for group in group_by_key(generate_series())
        for run_no, run in enumerate(split_into_runs(group), 1)
        for position, (key, ts, _) in enumerate(run, 1)
    ]


def test_runs_are_aggregated_across_block_boundaries(order):
    result_df = aggregate_runs(
        make_df(SERIES_SCHEMA, generate_series()),
        order,
        F.struct("at", "value"),
        lambda prev, curr: prev["value"] != curr["value"],
        total=RunTotal(F.sum("at"), F.sum),
    )
    assert values(result_df, "key", "first.at", "last.at", "size", "total") == [
        (run[0][0], run[0][1], run[-1][1], len(run), sum(row[1] for row in run))
        for group in group_by_key(generate_series())
        for run in split_into_runs(group)
    ]


@pytest.mark.parametrize(
    ("spacing", "span"), [(1, 10), (10, 10), (10, 64), (30, 7), (10, 100_000)]
)
def test_downsampling_matches_sequential_greedy_pass(spacing, span):
    rows = generate_series(seed=span)
    last_kept_ts = {}
    expected = []
    for key, ts, _ in rows:
        if key not in last_kept_ts or ts - last_kept_ts[key] >= spacing:
            last_kept_ts[key] = ts
        expected.append((key, ts, last_kept_ts[key] == ts))
    assert (
        values(
            mark_spaced_rows(
                make_df(SERIES_SCHEMA, rows), "key", "at", spacing, span, "kept"
            ),
            "key",
            "at",
            "kept",
        )
        == expected
    )
    duplicated_df = make_df(SERIES_SCHEMA, rows[::-1] + rows[::3])
    marked_df = mark_spaced_rows(
        make_df(SERIES_SCHEMA, rows),
        "key",
        "at",
        spacing,
        span,
        "kept",
        times=duplicated_df,
    )
    assert values(marked_df, "key", "at", "kept") == expected


def test_quantiles_are_exact():
    rows = [(key, ts % 37, value) for key, ts, value in generate_series()]
    ranked_df = ranked_values(
        make_df(SERIES_SCHEMA, rows), RowOrder.in_spans(["key"], "at", 5)
    )
    result_df = ranked_df.groupBy("key").agg(
        exact_median(F.col("at")), exact_percentile(F.col("at"), 95)
    )
    samples = {group[0][0]: [row[1] for row in group] for group in group_by_key(rows)}
    assert sorted(map(tuple, result_df.collect())) == [
        (
            key,
            statistics.median(sample),
            np.quantile(sample, 0.95, method="inverted_cdf"),
        )
        for key, sample in samples.items()
    ]


def test_interval_overlaps_match_brute_force():
    rng = Random(0)
    rows = [
        (key, ts // 2, ts // 2 + rng.choice([-1, 0, 1, 1, 1, 9]), ts)
        for key, ts, _ in generate_series()
    ]
    valid_rows = [row for row in rows if row[2] >= row[1]]
    expected = {
        a
        for a, b in product(valid_rows, repeat=2)
        if a != b and a[0] == b[0] and a[1] < b[2] and b[1] < a[2]
    }
    result_df = find_overlapping_intervals(
        make_df("key string, since long, until long, id long", rows),
        "key",
        "since",
        "until",
        "id",
    )
    assert values(result_df) == sorted(expected)


def test_rows_within_search_range_are_paired_exactly_once():
    rng = Random(0)
    points = [(i, rng.randint(-20, 20), rng.uniform(-9, 9)) for i in range(150)]
    search_ranges = [Reach(F.col("x"), 0.0, 3.0), Reach(F.col("y"), 1.5, 1.5)]
    candidates_df = find_candidate_pairs(
        make_df("id long, x long, y double", points),
        search_ranges,
        F.struct("id", "x", "y"),
    )
    assert values(
        candidates_df.filter("b.x - a.x BETWEEN 0 AND 3 AND abs(b.y - a.y) <= 1.5"),
        "a.id",
        "b.id",
    ) == [
        (a[0], b[0])
        for a, b in product(points, repeat=2)
        if 0 <= b[1] - a[1] <= 3 and abs(b[2] - a[2]) <= 1.5
    ]
    assert candidates_df.count() < len(points) ** 2 / 4


def test_hot_cell_is_distributed_across_partitions_without_changing_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(grids, "MAX_CELL_ROWS", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(200).withColumn("x", F.lit(1.5))
    candidates_df = find_candidate_pairs(
        skewed_df, [Reach(F.col("x"), 1.0, 1.0)], F.col("id")
    )
    pairs = values(candidates_df, "a", "b", "spark_partition_id()")
    assert [pair[:2] for pair in pairs] == list(product(range(200), repeat=2))
    assert (
        max(Counter(partition_id for _, _, partition_id in pairs).values())
        < len(pairs) / 4
    )


def test_lookup_is_computed_once_per_join(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    lookup_df = spark.range(5).mapInArrow(count_rows, "id long")
    for df in (lookup_df, lookup_df.select(F.explode(F.array("id")).alias("id"))):
        assert values(join_lookup(spark.range(3), df, ["id"], spread_by="id")) == [
            0,
            1,
            2,
        ]
    assert row_counter.value == 2 * 5


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(how, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    facts_df = make_df(SERIES_SCHEMA, [*generate_series(), (None, 0, 0)])
    lookup_df = make_df(
        "key string, label long",
        [("hot", 1), ("hot", 2), ("quiet", 3), ("unused", 4), (None, 5)],
    )
    assert values(
        join_lookup(facts_df, lookup_df, ["key"], how, spread_by="at")
    ) == values(facts_df.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    facts_df = session.range(3000).withColumn("key", F.lit(7))
    lookup_df = session.range(10).toDF("key")
    partition_ids = values(
        join_lookup(facts_df, lookup_df, ["key"], spread_by="id"),
        "spark_partition_id()",
    )
    assert len(partition_ids) == 3000 and len(set(partition_ids)) >= 4


def test_find_roots_resolves_long_parent_chain():
    parent_pointers = [(node, max(node - 1, 0)) for node in range(40)] + [(99, 99)]
    roots_df = find_roots(make_df("node long, parent long", parent_pointers))
    assert values(roots_df) == [(node, 0) for node in range(40)] + [(99, 99)]


def test_nodes_with_same_root_are_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    star_graph_df = session.range(3000).selectExpr("id AS node", "0L AS parent")
    # Each task writes one file.
    rows_per_file = Counter(
        values(find_roots(star_graph_df), "root", "input_file_name()")
    )
    assert {root for root, _ in rows_per_file} == {0} and rows_per_file.total() == 3000
    assert max(rows_per_file.values()) < 3000 / 4


def test_connected_components_handles_hub_node_with_salted_joins(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    # The hub has the highest node ID, so merging its neighbours into one component takes a second iteration.
    edges_df = make_df(
        "src long, dst long", [*((99, node) for node in range(60)), (71, 70)]
    )
    components_df = connected_components(
        make_df("node long", [(node,) for node in (*range(60), 70, 71, 80, 99)]),
        edges_df,
    )
    assert values(components_df) == [(node, 0) for node in range(60)] + [
        (70, 70),
        (71, 70),
        (80, 80),
        (99, 0),
    ]


def test_components_are_labelled_with_lowest_node_id():
    chain = Random(0).sample(range(30), 30)
    edges_df = make_df("src long, dst long", [*pairwise(chain), (41, 40), (42, 42)])
    components_df = connected_components(
        make_df("node long", [(node,) for node in (*chain, 40, 41, 42, 43)]), edges_df
    )
    assert values(components_df) == [(node, 0) for node in range(30)] + [
        (40, 40),
        (41, 40),
        (42, 42),
        (43, 43),
    ]


def test_hop_counts_follow_edge_direction():
    edges_df = make_df(
        "src long, dst long", [(0, 1), (1, 2), (2, 3), (0, 2), (3, 0), (9, 0)]
    )
    assert values(hop_counts(edges_df, make_df("node long", [(0,)]))) == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 2),
    ]


def test_page_rank_matches_linear_system_solution():
    rng = Random(0)
    num_nodes = 25
    weights = defaultdict(int)
    for dst in list(range(num_nodes)) * 3:
        weights[rng.randrange(num_nodes - 5), dst] += 1
    adjacency = np.zeros((num_nodes, num_nodes))
    for (src, dst), weight in weights.items():
        adjacency[dst, src] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(num_nodes, 0.15 / num_nodes),
    )
    ranks_df = page_rank(
        make_df(
            "src long, dst long, weight long",
            [(*edge, weight) for edge, weight in weights.items()],
        )
    )
    assert [score for _, score in values(ranks_df)] == pytest.approx(expected, rel=1e-9)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file_uri,) = materialize(spark.range(0, 1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_uri


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_transient_scratch_removes_only_its_own_tables(spark):
    def write_scratch_file() -> Path:
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))

    existing_file = write_scratch_file()
    with transient_scratch():
        transient_file = write_scratch_file()
        assert transient_file.exists()
    assert (
        existing_file.exists()
        and not transient_file.exists()
        and write_scratch_file().exists()
    )
