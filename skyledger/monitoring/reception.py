"""Reception checks: coverage gaps and transponder codes used by several aircraft at once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import map_cell
from skyledger.functions.text import sender_key, valid_callsign_or_null
from skyledger.operators.reports import drop_nulls
from skyledger.operators.tracks import (
    is_long_gap,
    track_order,
    track_points,
    with_neighbours,
)
from skyledger.plans.intervals import find_overlapping_intervals
from skyledger.plans.runs import aggregate_runs
from skyledger.plans.scratch import materialize
from skyledger.rules import DEFAULT_TRANSPONDER_CODE, POLL_INTERVAL_S
from skyledger.sources.dataset import read_table

CELLS_PER_DEGREE = 2


def dropouts_by_cell(
    reports: DataFrame, max_step_s: int = 2 * POLL_INTERVAL_S
) -> DataFrame:
    """Count the `steps` between consecutive flight points and the dropouts (`holes`), by starting map cell.

    A dropout is a step longer than `max_step_s`. Frequent dropouts indicate that a cell lacks a receiver. Flights
    on the default transponder code are keyed by call sign, so its reports without one are excluded.
    """
    keyed_reports = reports.withColumn(
        "icao24", sender_key(F.col("icao24"), F.col("callsign"))
    )
    step_s = F.col("next.time_position") - F.col("time_position")
    is_dropout = step_s > max_step_s
    return (
        with_neighbours(
            track_points(
                keyed_reports.filter(F.col("icao24") != DEFAULT_TRANSPONDER_CODE)
            )
        )
        .filter(F.col("next").isNotNull())
        .withColumn(
            "cell", map_cell(F.col("latitude"), F.col("longitude"), CELLS_PER_DEGREE)
        )
        .groupBy("cell.lat_cell", "cell.lon_cell")
        .agg(
            F.count("*").alias("steps"),
            F.count_if(is_dropout).alias("holes"),
            (F.count_if(is_dropout) / F.count("*")).alias("hole_share"),
            F.sum(F.when(is_dropout, step_s).otherwise(0)).alias("unseen_s"),
        )
    )


def find_transponder_conflicts(reports: DataFrame) -> DataFrame:
    """Find flights, identified by call sign, that overlap in time with another on the same transponder code.

    The warehouse keys on the code alone, so it merges such flights into one aircraft with an erratic track. Call
    signs are compared ignoring case and spaces, and invalid ones are treated as null. Single-point flights count too.
    """
    normalized = reports.select(
        "icao24",
        valid_callsign_or_null(F.col("callsign")).alias("callsign"),
        "time_position",
    )
    flights = aggregate_runs(
        drop_nulls(normalized, *normalized.columns).distinct(),
        track_order("callsign"),
        F.col("time_position"),
        is_long_gap,
    )
    intervals = flights.withColumnsRenamed(
        {"first": "start_ts", "last": "last_ts", "size": "points"}
    )
    return find_overlapping_intervals(
        materialize(intervals), "icao24", "start_ts", "last_ts", tie_breaker="callsign"
    )


def coverage_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's mid-flight signal dropout rates by half-degree cell."""
    return dropouts_by_cell(read_table(spark, data_dir, "position_reports"))


def shared_code_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the concurrent flights that share a transponder code in a dataset."""
    return find_transponder_conflicts(read_table(spark, data_dir, "position_reports"))
