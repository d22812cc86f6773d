"""Data for map front ends: active aircraft and simplified routes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.polylines import essential_waypoints
from skyledger.operators.reports import drop_nulls
from skyledger.operators.sessions import current_flights, with_usable_route
from skyledger.operators.status import STATUS_FIELDS
from skyledger.rules import FLIGHT_GAP_S
from skyledger.sources.dataset import SNAPSHOT_TS, read_table


def active_aircraft(
    live_status: DataFrame, dim: DataFrame, sessions: DataFrame, as_of: int
) -> DataFrame:
    """Return aircraft that have a position and are active at `as_of`, enriched with identity and current flight."""
    last_contact = F.col("last_contact_ts")
    return (
        drop_nulls(live_status, "current_lat", "current_lon")
        .filter(last_contact >= as_of - FLIGHT_GAP_S)
        .join(dim, F.col("aircraft_ref_id") == F.col("aircraft_id"), "left")
        .join(current_flights(sessions, "start_time"), "aircraft_ref_id", "left")
        .select(
            "aircraft_ref_id",
            "transponder_hex",
            "origin_country",
            *[name for name in STATUS_FIELDS if name != "last_contact_ts"],
            (as_of - last_contact).alias("age_s"),
            "session_uuid",
            "start_time",
        )
    )


def simplified_waypoints(sessions: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Return the waypoints needed to draw each route to within `tolerance` degrees. Requires no shuffle."""
    route = F.col("route")
    waypoint_index = F.col("place")
    return (
        with_usable_route(sessions)
        .filter(F.array_size(route) > 0)
        .withColumn("is_essential", essential_waypoints(route, tolerance))
        .select(
            "session_uuid", "is_essential", F.posexplode(route).alias("place", "point")
        )
        .filter(F.col("is_essential")[waypoint_index])
        .select("session_uuid", (waypoint_index + 1).alias("waypoint_no"), "point.*")
    )


def live_map(spark: SparkSession, data_dir: str, as_of: int = SNAPSHOT_TS) -> DataFrame:
    """Return a dataset's active aircraft with position, speed and current flight for the dashboard map."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("live_status", "dim_aircrafts", "flight_sessions")
    ]
    return active_aircraft(*tables, as_of)


def simplify_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify a dataset's routes to the waypoints needed to draw them."""
    return simplified_waypoints(read_table(spark, data_dir, "flight_sessions"))
