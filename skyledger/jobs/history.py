"""Batch jobs that build and maintain the flight table.

Closed flights make up most of the table and rarely change, so they are appended. The jobs that run every
few minutes read and rewrite only the named partitions, which contain just the open flights after the first run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.routes import last_element
from skyledger.functions.times import utc_date
from skyledger.jobs.warehouse import insert_new_aircraft, fork_warehouse
from skyledger.operators.aircraft import get_first_sightings
from skyledger.operators.flights import (
    as_sessions,
    build_flights,
    filter_history_reports,
    sessionize,
    with_end_ts,
)
from skyledger.operators.reports import split_by_width_limits
from skyledger.operators.sessions import (
    apply_extensions,
    close_flights,
    is_open,
    merge_with_stored_flights,
    build_route_extensions,
)
from skyledger.plans.joins import join_lookup
from skyledger.plans.scratch import cached, materialize
from skyledger.rules import FLIGHT_GAP_S
from skyledger.sources.dataset import SNAPSHOT_TS, read_table
from skyledger.sources.store import Snapshot, TableStore, Transaction

# Flight table partition containing the flights that can still change.
ACTIVE_PART = "active"

# State table where the history stream stores the points of active flights.
STREAM_STATE_TABLE = "recent_points"


def _require_batch_managed_history(snapshot: Snapshot) -> None:
    if STREAM_STATE_TABLE in snapshot.tables:
        raise ValueError(
            "A stream maintains the flights of this warehouse, so no batch job may change them"
        )


def _read_named_flight_parts(snapshot: Snapshot) -> DataFrame:
    _require_batch_managed_history(snapshot)
    return snapshot.read("flight_sessions", snapshot.named_parts("flight_sessions"))


def read_open_flights(snapshot: Snapshot) -> DataFrame:
    """Read the open flights without scanning the appended history."""
    return _read_named_flight_parts(snapshot).filter(is_open())


def replace_open_flights(txn: Transaction, flights: DataFrame) -> None:
    """Replace the stored open flights with `flights`, which may be open or closed."""
    closed_flights = (
        _read_named_flight_parts(txn).unionByName(flights).filter(~is_open())
    )
    txn.drop_parts("flight_sessions", txn.named_parts("flight_sessions"))
    txn.append("flight_sessions", closed_flights)
    txn.replace_part("flight_sessions", ACTIVE_PART, flights.filter(is_open()))


def replace_flights(
    txn: Transaction, superseded_df: DataFrame, flights: DataFrame
) -> None:
    """Replace rows matching `superseded_df` on `session_uuid` with `flights`, skipping unaffected partitions."""
    _require_batch_managed_history(txn)
    with cached(
        txn.take_out(
            "flight_sessions", superseded_df.select("session_uuid")
        ).unionByName(flights)
    ) as output_df:
        txn.append_days(
            "flight_sessions", output_df.filter(~is_open()), utc_date(F.col("end_time"))
        )
        open_flights = txn.read("flight_sessions", [ACTIVE_PART]).unionByName(
            output_df.filter(is_open())
        )
        txn.replace_part("flight_sessions", ACTIVE_PART, open_flights)


def backfill_flights(store: TableStore, reports: DataFrame) -> DataFrame:
    """Build, store and return flights from archived reports, registering any new aircraft.

    The new flights replace stored flights that they overlap or continue. Reruns therefore create no
    duplicates, even with late reports, and an archive can be loaded incrementally by day.
    """
    _require_batch_managed_history(store.snapshot())
    valid_reports, _ = split_by_width_limits(filter_history_reports(reports))
    flights = materialize(build_flights(valid_reports))
    flights = with_end_ts(flights, newest_ts=flights.agg(F.max("last_ts")).scalar())
    with store.transaction() as txn:
        insert_new_aircraft(txn, get_first_sightings(valid_reports))
        aircraft_dim, merged_df, superseded_df = (
            txn.read("dim_aircrafts"),
            flights,
            flights,
        )
        if txn.parts("flight_sessions"):
            merged_df, superseded_df = merge_with_stored_flights(
                flights, aircraft_dim, txn.read("flight_sessions")
            )
        replace_flights(txn, superseded_df, as_sessions(merged_df, aircraft_dim))
    return flights


def extend_routes(store: TableStore, reports: DataFrame) -> DataFrame:
    """Append new reports to the stored open flights, opening flights as needed, and return the route extensions."""
    with store.transaction() as txn:
        sessions = read_open_flights(txn)
        extensions = materialize(
            build_route_extensions(reports, txn.read("dim_aircrafts"), sessions)
        )
        replace_open_flights(
            txn, apply_extensions(sessions, extensions, edition=txn.version)
        )
    return extensions


def end_silent_flights(
    store: TableStore, as_of: int, timeout_s: int = FLIGHT_GAP_S
) -> None:
    """Atomically close the open flights of timed-out aircraft and remove those aircraft from the live table."""
    with store.transaction() as txn:
        live_status, sessions = close_flights(
            txn.read("live_status"), read_open_flights(txn), as_of, timeout_s
        )
        replace_open_flights(txn, sessions)
        txn.replace("live_status", live_status)


def sessionize_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize archived reports, returning each with its flight, its order in that flight and a waypoint flag."""
    return sessionize(read_table(spark, data_dir, "position_reports"))


def backfill_flight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the flight table from a dataset's full report archive and return a summary of each stored flight."""
    store = fork_warehouse(spark, data_dir, "dim_aircrafts")
    flights = backfill_flights(store, read_table(spark, data_dir, "position_reports"))
    flight_stats = flights.select(
        "session_uuid", "icao24", "start_ts", "last_ts", "reports"
    )
    return (
        store.read("flight_sessions")
        .select(
            "session_uuid",
            "aircraft_ref_id",
            "callsign",
            is_open().alias("is_open"),
            F.array_size("route_waypoints").cast("long").alias("waypoints"),
            last_element(F.col("route_waypoints.ts")).alias("last_waypoint_ts"),
        )
        .join(flight_stats, "session_uuid")
        .select(
            "session_uuid",
            "aircraft_ref_id",
            "icao24",
            "start_ts",
            "last_ts",
            "is_open",
            "callsign",
            "reports",
            "waypoints",
            "last_waypoint_ts",
        )
    )


def extend_open_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a dataset's report archive into its open flights and return one row per appended waypoint."""
    store = fork_warehouse(spark, data_dir, "dim_aircrafts", "flight_sessions")
    extensions = extend_routes(store, read_table(spark, data_dir, "position_reports"))
    waypoint_no = F.col("stored_waypoints") + F.col("place") + 1
    return extensions.select("*", F.posexplode("added").alias("place", "point")).select(
        "aircraft_ref_id", "stored_uuid", waypoint_no.alias("waypoint_no"), "point.*"
    )


def close_ended_flights(
    spark: SparkSession,
    data_dir: str,
    as_of: int = SNAPSHOT_TS,
    timeout_s: int = FLIGHT_GAP_S,
) -> DataFrame:
    """Close a dataset's timed-out flights and return every flight with `closed_now` and `still_live` flags."""
    store = fork_warehouse(spark, data_dir, "live_status", "flight_sessions")
    initially_open_df = (
        store.read("flight_sessions")
        .filter(is_open())
        .select("session_uuid", F.lit(True).alias("was_open"))
    )
    end_silent_flights(store, as_of, timeout_s)
    snapshot = store.snapshot()
    live_aircraft = snapshot.read("live_status").select(
        "aircraft_ref_id", F.lit(True).alias("live")
    )
    flights = snapshot.read("flight_sessions").join(
        initially_open_df, "session_uuid", "left"
    )
    return join_lookup(
        flights, live_aircraft, ["aircraft_ref_id"], "left", spread_by="session_uuid"
    ).select(
        "session_uuid",
        "aircraft_ref_id",
        "start_time",
        "end_time",
        (F.col("was_open").isNotNull() & ~is_open()).alias("closed_now"),
        F.col("live").isNotNull().alias("still_live"),
    )
