"""Tests for the physical plan properties that determine query cost on a large cluster."""

import io
import re
from contextlib import redirect_stdout

import pytest

from skyledger.catalog import named_queries


@pytest.fixture
def plan(spark, odd_dataset):
    def explain(name: str) -> str:
        with redirect_stdout(io.StringIO()) as output:
            named_queries()[name](spark, odd_dataset).explain("formatted")
        return output.getvalue()

    return explain


def count(operator: str, plan_text: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "name", ["classify_polls", "decode_messages", "flight_summaries", "simplify_routes"]
)
def test_row_level_transformations_do_not_shuffle(name, plan):
    assert count("Exchange", plan(name)) == 0


@pytest.mark.parametrize("name", ["message_funnel", "classify_polls"])
def test_json_is_parsed_once_without_python_udfs(name, plan):
    plan_text = plan(name)
    assert plan_text.count("from_json") == 1 and "Python" not in plan_text


def test_bounding_box_filter_is_pushed_down(plan):
    (pushed_filters,) = re.findall(r"PushedFilters: .*", plan("rebuild_live_view"))
    assert (
        "GreaterThanOrEqual(latitude,45.8)" in pushed_filters
        and "LessThanOrEqual(longitude,10.5)" in pushed_filters
    )


@pytest.mark.parametrize(
    "name",
    ["aircraft_utilisation", "concurrent_flights", "live_map", "operator_ranking"],
)
def test_unused_route_column_is_pruned(name, plan):
    assert "route_waypoints" not in plan(name)


@pytest.mark.parametrize(
    "name",
    ["reports_in_boxes", "box_visits", "close_encounters", "audit_flight_sessions"],
)
def test_range_joins_avoid_cartesian_products_and_nested_loops(name, plan):
    assert count("(CartesianProduct|BroadcastNestedLoopJoin)", plan(name)) == 0


@pytest.mark.parametrize("name", ["fastest_by_country", "heavy_transponders"])
def test_top_n_applies_window_group_limit_before_shuffle(name, plan):
    assert count("WindowGroupLimit", plan(name)) == 2


@pytest.mark.parametrize("name", ["climb_phases", "resample_tracks"])
def test_time_ordered_windows_are_partitioned_by_block(name, plan):
    partition_specs = re.findall(
        r"windowspecdefinition\(([^()]*?)time_position#\d+L ASC", plan(name)
    )
    assert partition_specs and all("_block" in spec for spec in partition_specs)
