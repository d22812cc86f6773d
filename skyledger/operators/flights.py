"""Sessionize reports into flights: a long gap ends a flight, and routes are downsampled to a point every few minutes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.routes import waypoint
from skyledger.functions.text import name_based_uuid, strip_whitespace
from skyledger.operators.aircraft import aircraft_ids
from skyledger.operators.reports import deduplicate_reports, drop_nulls
from skyledger.operators.tracks import (
    BLOCK_SPAN_S,
    blocked_track_order,
    first_per_second,
    is_long_gap,
)
from skyledger.plans.ordering import RowOrder
from skyledger.plans.runs import RunTotal, aggregate_runs, number_runs
from skyledger.plans.scratch import materialize
from skyledger.plans.thinning import mark_spaced_rows
from skyledger.rules import CALLSIGN_WIDTH, FLIGHT_GAP_S, WAYPOINT_SPACING_S


def filter_history_reports(reports: DataFrame) -> DataFrame:
    """Keep the reports that can be part of a flight: those with a transponder, a time and a position."""
    return drop_nulls(reports, "icao24", "time_position", "latitude", "longitude")


def to_track_points(reports: DataFrame) -> DataFrame:
    """Select the columns needed to build flights. `naming` is (`seq`, `callsign`) if the call sign is storable."""
    stripped = reports.withColumn("callsign", strip_whitespace(F.col("callsign")))
    callsign_struct = F.when(
        F.length("callsign").between(1, CALLSIGN_WIDTH), F.struct("seq", "callsign")
    )
    return stripped.select(
        "icao24",
        "time_position",
        "seq",
        "latitude",
        "longitude",
        callsign_struct.alias("naming"),
    )


def merge_points(points: DataFrame, *, skip_replays: bool = False) -> DataFrame:
    """Merge points per aircraft and second, keeping the first position, the first call sign and a `reports` count."""
    report_count = F.count_distinct("seq") if skip_replays else F.count("*")
    extra_aggs = [F.min("naming").alias("naming"), report_count.alias("reports")]
    return first_per_second(points, "latitude", "longitude", also=extra_aggs)


def mark_waypoints(
    points: DataFrame,
    min_gap_s: int = WAYPOINT_SPACING_S,
    *,
    times: DataFrame | None = None
) -> DataFrame:
    """Add `is_waypoint`: true for an aircraft's first point and each one at least `min_gap_s` after the last waypoint.

    Requires one point per aircraft and second. Flight boundaries are not needed, because the gap before
    a flight already makes its first point a waypoint. The result is compatible with `blocked_track_order`.
    If the points are merged from cached rows, pass those rows as `times` to avoid recomputing the merge.
    """
    return mark_spaced_rows(
        points,
        "icao24",
        "time_position",
        min_gap_s,
        BLOCK_SPAN_S,
        "is_waypoint",
        times=times,
    )


def build_routes(marked_points: DataFrame, gap_s: int = FLIGHT_GAP_S) -> DataFrame:
    """Aggregate merged, waypoint-marked points into one row per flight, with its id, first call sign and route.

    Only waypoints are collected, so route size scales with flight duration rather than report count.
    """
    time = F.col("time_position")
    callsign_struct = F.col("naming")
    route_point = F.when(
        F.col("is_waypoint"), waypoint(time, F.col("latitude"), F.col("longitude"))
    )
    flights = aggregate_runs(
        marked_points,
        blocked_track_order(),
        state=time,
        breaks=lambda earlier, later: is_long_gap(earlier, later, gap_s),
        reports=RunTotal(F.sum("reports"), F.sum),
        named=RunTotal(
            F.min(
                F.when(callsign_struct.isNotNull(), F.struct(time, "naming.callsign"))
            ),
            F.min,
        ),
        route=RunTotal(
            F.collect_list(route_point),
            lambda parts: F.sort_array(F.flatten(F.collect_list(parts))),
        ),
    )
    return flights.select(
        name_based_uuid(F.col("icao24"), F.col("first")).alias("session_uuid"),
        "icao24",
        "named.callsign",
        F.col("first").alias("start_ts"),
        F.col("last").alias("last_ts"),
        "reports",
        F.col("route").alias("route_waypoints"),
    )


def build_flights(reports: DataFrame) -> DataFrame:
    """Build flights from `filter_history_reports` output, in the `build_routes` schema. Replayed reports count once."""
    return build_routes(
        mark_waypoints(merge_points(to_track_points(reports), skip_replays=True))
    )


def merge_routes(segments: DataFrame, min_gap_s: int = WAYPOINT_SPACING_S) -> DataFrame:
    """Merge the `route` arrays of each `chain` and downsample them into `route_waypoints`.

    Waypoints in the same second are deduplicated by lowest `precedence`, then by lowest array index.
    """
    points = segments.select(
        "chain", "precedence", F.posexplode("route").alias("place", "point")
    )
    deduped = points.groupBy("chain", "point.ts").agg(
        F.min_by("point", F.struct("precedence", "place")).alias("point")
    )
    waypoints = mark_spaced_rows(
        deduped, "chain", "ts", min_gap_s, BLOCK_SPAN_S, "is_waypoint"
    ).filter("is_waypoint")
    return waypoints.groupBy("chain").agg(
        F.sort_array(F.collect_list("point")).alias("route_waypoints")
    )


def with_end_ts(
    flights: DataFrame, newest_ts: Column, gap_s: int = FLIGHT_GAP_S
) -> DataFrame:
    """Add `end_ts`: null while a flight is open, or its `last_ts` once `newest_ts` is more than `gap_s` later."""
    last_ts = F.col("last_ts")
    return flights.withColumn(
        "end_ts", F.when(is_long_gap(last_ts, newest_ts, gap_s), last_ts)
    )


def as_sessions(flights: DataFrame, dim: DataFrame) -> DataFrame:
    """Convert the flights of registered aircraft to the `flight_sessions` table schema."""
    return flights.join(aircraft_ids(dim), "icao24").select(
        "session_uuid",
        "aircraft_ref_id",
        "callsign",
        F.col("start_ts").cast("timestamp").alias("start_time"),
        F.col("end_ts").cast("timestamp").alias("end_time"),
        "route_waypoints",
    )


def sessionize(
    reports: DataFrame, gap_s: int = FLIGHT_GAP_S, min_gap_s: int = WAYPOINT_SPACING_S
) -> DataFrame:
    """Label each report with its `gap_s`, its aircraft's `flight_no`, its `point_no` and `is_waypoint`."""
    if gap_s < min_gap_s:
        raise ValueError(
            "The gap between flights may not be shorter than the gap between waypoints"
        )
    # Materialize so that the archive is scanned once. Later passes read only these three columns.
    valid_reports = materialize(
        deduplicate_reports(filter_history_reports(reports), "icao24", "time_position")
    )
    time = F.col("time_position")
    numbered = number_runs(
        valid_reports,
        RowOrder.sampled(valid_reports, ["icao24"], ["time_position", "seq"]),
        state=time,
        breaks=lambda earlier, later: is_long_gap(earlier, later, gap_s),
    )
    waypoints = mark_waypoints(first_per_second(valid_reports), min_gap_s).filter(
        "is_waypoint"
    )
    return numbered.join(waypoints.select("seq", "is_waypoint"), "seq", "left").select(
        "seq",
        "icao24",
        time,
        F.try_subtract(time, "previous").alias("gap_s"),
        F.col("run_no").alias("flight_no"),
        F.col("place").alias("point_no"),
        F.col("is_waypoint").isNotNull().alias("is_waypoint"),
    )
