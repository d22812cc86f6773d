"""Read-only validity and cross-table consistency checks for the warehouse."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import on_globe
from skyledger.functions.routes import map_adjacent_pairs, route_or_empty
from skyledger.operators.sessions import is_open
from skyledger.operators.status import is_silent
from skyledger.plans.intervals import find_overlapping_intervals
from skyledger.rules import FLIGHT_GAP_S, WAYPOINT_SPACING_S
from skyledger.sources.dataset import SNAPSHOT_TS, read_table


def _explode_problems(checks: Mapping[str, Column]) -> Column:
    """Return a generator column that emits one `problem` row for each check whose condition is true."""
    problems = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    return F.explode(problems).alias("problem")


def _summarize_open_flights(sessions: DataFrame) -> DataFrame:
    return (
        sessions.filter(is_open())
        .groupBy("aircraft_ref_id")
        .agg(
            F.count("*").alias("open_flights"),
            F.max("start_time").alias("latest_start"),
        )
    )


def silent_aircraft(
    live: DataFrame,
    dim: DataFrame,
    sessions: DataFrame,
    as_of: int,
    timeout_s: int = FLIGHT_GAP_S,
) -> DataFrame:
    """Return the aircraft with no signal for more than `timeout_s`, with their open flight counts."""
    return (
        live.filter(is_silent(as_of, timeout_s))
        .join(dim, F.col("aircraft_ref_id") == F.col("aircraft_id"), "left")
        .join(_summarize_open_flights(sessions), "aircraft_ref_id", "left")
        .select(
            "aircraft_ref_id",
            "transponder_hex",
            "callsign",
            "last_contact_ts",
            F.try_subtract(F.lit(as_of), "last_contact_ts").alias("silent_s"),
            F.coalesce("open_flights", F.lit(0)).alias("open_flights"),
        )
    )


def find_live_history_mismatches(live: DataFrame, sessions: DataFrame) -> DataFrame:
    """Reconcile live status with open flights, returning one row per aircraft and mismatch type."""
    has_status = F.col("has_status")
    open_flights = F.col("open_flights")
    checks = {
        "no_open_flight": open_flights == 0,
        "not_live": has_status.isNull(),
        "several_open": open_flights > 1,
        "contact_before_start": F.col("last_contact_ts").cast("timestamp")
        < F.col("latest_start"),
    }
    return (
        live.withColumn("has_status", F.lit(True))
        .join(_summarize_open_flights(sessions), "aircraft_ref_id", "full")
        .fillna({"open_flights": 0})
        .select(
            "aircraft_ref_id",
            _explode_problems(checks),
            open_flights,
            "last_contact_ts",
        )
    )


def find_flight_problems(sessions: DataFrame) -> DataFrame:
    """Validate the times and routes of stored flights, returning one row per flight and problem."""
    route = route_or_empty(F.col("route_waypoints"))
    time_deltas = F.col("steps")

    def is_invalid_waypoint(point: Column) -> Column:
        return ~F.coalesce(
            point["ts"].isNotNull() & on_globe(point["lat"], point["lon"]), F.lit(False)
        )

    checks = {
        "no_start": F.col("start_time").isNull(),
        "ends_before_start": F.col("end_time") < F.col("start_time"),
        "no_route": F.array_size(route) == 0,
        "bad_waypoint": F.exists(route, is_invalid_waypoint),
        "out_of_order": F.exists(time_deltas, lambda delta: delta < 0),
        "too_close": F.exists(
            time_deltas, lambda delta: delta.between(0, WAYPOINT_SPACING_S - 1)
        ),
    }
    row_problems = (
        sessions.withColumn("times", F.array_compact(route["ts"]))
        .withColumn(
            "steps",
            map_adjacent_pairs(
                F.col("times"), lambda earlier, later: F.try_subtract(later, earlier)
            ),
        )
        .select("session_uuid", "aircraft_ref_id", _explode_problems(checks))
    )
    valid_intervals = sessions.filter(F.col("end_time") > F.col("start_time"))
    overlaps = find_overlapping_intervals(
        valid_intervals,
        "aircraft_ref_id",
        "start_time",
        "end_time",
        tie_breaker="session_uuid",
    )
    return row_problems.unionByName(
        overlaps.select(
            "session_uuid", "aircraft_ref_id", F.lit("overlap").alias("problem")
        )
    )


def find_silent_aircraft(
    spark: SparkSession, data_dir: str, as_of: int = SNAPSHOT_TS
) -> DataFrame:
    """Find the aircraft in a dataset's live table that the flight-end job would remove."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("live_status", "dim_aircrafts", "flight_sessions")
    ]
    return silent_aircraft(*tables, as_of)


def live_history_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between a dataset's live table and its open flights."""
    live = read_table(spark, data_dir, "live_status")
    sessions = read_table(spark, data_dir, "flight_sessions")
    return find_live_history_mismatches(live, sessions)


def audit_flight_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the flights in a dataset with invalid times, overlaps or invalid routes."""
    return find_flight_problems(read_table(spark, data_dir, "flight_sessions"))
