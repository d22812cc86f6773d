"""Read, extend, merge and close flights in the flight sessions table."""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import with_column_once
from skyledger.functions.routes import (
    complete_waypoints,
    first_element,
    last_element,
    route_or_empty,
    usable_waypoints,
    waypoint,
)
from skyledger.functions.text import canonical_callsign, name_based_uuid
from skyledger.operators.aircraft import aircraft_ids
from skyledger.operators.flights import (
    to_track_points,
    filter_history_reports,
    merge_points,
    merge_routes,
    mark_waypoints,
)
from skyledger.operators.status import is_silent
from skyledger.operators.tracks import drop_out_of_order_points, is_long_gap
from skyledger.plans.intervals import with_chains
from skyledger.plans.joins import join_lookup
from skyledger.plans.scratch import materialize
from skyledger.rules import FLIGHT_GAP_S, WAYPOINT_SPACING_S
from skyledger.schemas import FLIGHT_SESSIONS


def is_open() -> Column:
    """Check whether a stored flight is still in progress."""
    return F.col("end_time").isNull()


def with_usable_route(sessions: DataFrame) -> DataFrame:
    """Add `route`: the waypoints with a timestamp and valid coordinates, sorted by time."""
    return with_column_once(
        sessions, "route", usable_waypoints(F.col("route_waypoints"))
    )


def finished_routes(sessions: DataFrame) -> DataFrame:
    """Return closed flights whose usable `route` has a positive duration, added as `tracked_s`."""
    route = F.col("route")
    return (
        with_usable_route(sessions.filter(~is_open()))
        .withColumn(
            "tracked_s",
            F.try_subtract(last_element(route)["ts"], first_element(route)["ts"]),
        )
        .filter(F.col("tracked_s") > 0)
    )


def current_flights(sessions: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `aircraft_ref_id`, `session_uuid` and `columns` for each aircraft's latest open flight.

    Flights are ranked by descending start time, nulls last, with ties broken by the lowest `session_uuid`.
    """
    sort_key = F.struct(
        F.col("start_time").isNull(),
        -F.unix_micros("start_time"),
        F.col("session_uuid"),
    )
    return (
        sessions.filter(is_open())
        .groupBy("aircraft_ref_id")
        .agg(F.min_by(F.struct("session_uuid", *columns), sort_key).alias("flight"))
        .select("aircraft_ref_id", "flight.*")
    )


def close_flights(
    live_status: DataFrame,
    sessions: DataFrame,
    as_of: int,
    timeout_s: int = FLIGHT_GAP_S,
) -> tuple[DataFrame, DataFrame]:
    """Return the live table without timed-out aircraft, and the sessions table with their open flights closed.

    The end time is the later of the last contact and the flight's start time.
    """
    timed_out = live_status.filter(is_silent(as_of, timeout_s)).select(
        "aircraft_ref_id",
        F.col("last_contact_ts").cast("timestamp").alias("last_contact"),
    )
    new_end_time = F.when(
        F.col("last_contact").isNotNull(), F.greatest("last_contact", "start_time")
    )
    updated_sessions = (
        join_lookup(
            sessions, timed_out, ["aircraft_ref_id"], "left", spread_by="session_uuid"
        )
        .withColumn("end_time", F.coalesce("end_time", new_end_time))
        .select(*sessions.columns)
    )
    return live_status.filter(~is_silent(as_of, timeout_s)), updated_sessions


def build_route_extensions(
    reports: DataFrame,
    dim: DataFrame,
    sessions: DataFrame,
    min_gap_s: int = WAYPOINT_SPACING_S,
) -> DataFrame:
    """Compute the waypoints (`added`) to append to each registered aircraft's current flight, or to a new one.

    Reports are evaluated in arrival order, and one is appended if it is at least `min_gap_s` newer than the
    route's latest waypoint. Out-of-order reports can never meet that condition. The rest are already in
    event-time order, so the rule reduces to downsampling them.
    """
    route = route_or_empty(F.col("route_waypoints"))
    event_time = F.col("time_position")
    flights = current_flights(
        sessions,
        F.array_size(route).alias("stored_waypoints"),
        F.array_max(route["ts"]).alias("newest_ts"),
    )
    targets = aircraft_ids(dim).join(flights, "aircraft_ref_id", "left")
    candidates = (
        drop_out_of_order_points(
            merge_points(to_track_points(filter_history_reports(reports))).drop(
                "reports"
            )
        )
        .transform(
            join_lookup,
            targets.select("icao24", "newest_ts"),
            ["icao24"],
            spread_by="seq",
        )
        .filter(
            F.col("newest_ts").isNull()
            | (event_time >= F.try_add("newest_ts", F.lit(min_gap_s)))
        )
        .drop("newest_ts")
    )
    new_waypoints = (
        mark_waypoints(materialize(candidates), min_gap_s)
        .filter("is_waypoint")
        .groupBy("icao24")
        .agg(
            F.min("naming")["callsign"].alias("callsign"),
            F.sort_array(
                F.collect_list(
                    waypoint(event_time, F.col("latitude"), F.col("longitude"))
                )
            ).alias("added"),
        )
    )
    return new_waypoints.join(targets, "icao24").select(
        "aircraft_ref_id",
        F.col("session_uuid").alias("stored_uuid"),
        F.coalesce("stored_waypoints", F.lit(0)).alias("stored_waypoints"),
        "callsign",
        "added",
    )


def apply_extensions(
    sessions: DataFrame, extensions: DataFrame, edition: int
) -> DataFrame:
    """Return the sessions table with the output of `build_route_extensions` upserted.

    `edition` is used to derive the IDs of new flights, so it must be unique for each update to a table.
    """
    stored_uuid = F.col("stored_uuid")
    new_waypoints = F.col("added")
    extended_route = F.coalesce(
        F.concat(route_or_empty(F.col("route_waypoints")), new_waypoints),
        "route_waypoints",
    )
    updates = extensions.filter(stored_uuid.isNotNull()).select(
        stored_uuid.alias("session_uuid"), new_waypoints
    )
    updated_sessions = sessions.join(updates, "session_uuid", "left").withColumn(
        "route_waypoints", extended_route
    )
    new_sessions = extensions.filter(stored_uuid.isNull()).select(
        name_based_uuid(
            F.lit(edition), F.col("aircraft_ref_id"), new_waypoints[0]["ts"]
        ).alias("session_uuid"),
        "aircraft_ref_id",
        "callsign",
        new_waypoints[0]["ts"].cast("timestamp").alias("start_time"),
        F.lit(None).cast("timestamp").alias("end_time"),
        new_waypoints.alias("route_waypoints"),
    )
    return updated_sessions.select(*FLIGHT_SESSIONS.names).unionByName(new_sessions)


def merge_with_stored_flights(
    flights: DataFrame, dim: DataFrame, sessions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge new flights with the stored flights they overlap or continue. Return the result and its source IDs.

    The merged route is downsampled from both sets of waypoints. A flight rebuilt from all its reports therefore
    keeps exactly its new route, while a partially rebuilt one retains the rest of its stored route.
    """
    min_ts, max_ts = flights.agg(F.min("start_ts"), F.max("last_ts")).first()
    start = F.unix_seconds("start_time")
    end = F.unix_seconds("end_time")
    last_seen = F.greatest(start, F.coalesce(end, F.array_max("route_waypoints.ts")))
    stored = sessions.withColumns(
        {"start_ts": start, "last_ts": last_seen, "end_ts": end}
    )
    stored = stored.filter(
        ~is_long_gap(F.col("last_ts"), F.lit(min_ts))
        & ~is_long_gap(F.lit(max_ts), start)
    )
    combined = flights.join(aircraft_ids(dim), "icao24").unionByName(
        stored, allowMissingColumns=True
    )
    combined = combined.withColumn(
        "precedence", F.struct(F.isnull("icao24").alias("is_stored"), "session_uuid")
    )
    # Closed stored flights get no gap tolerance, so flights that start after they end do not extend them.
    is_extendable = ~F.col("precedence.is_stored") | F.isnull("end_ts")
    effective_end = F.coalesce(
        F.when(is_extendable, F.try_add("last_ts", F.lit(FLIGHT_GAP_S))), "last_ts"
    )
    combined = combined.withColumn("reach_ts", effective_end)
    members = with_chains(
        combined, ["aircraft_ref_id"], "start_ts", "reach_ts", "precedence", operator.lt
    )
    callsign_candidate = F.when(
        F.isnotnull("callsign"), F.struct("start_ts", "precedence", "callsign")
    )
    chains = members.groupBy("chain").agg(
        F.max("icao24").alias("icao24"),
        F.min(callsign_candidate)["callsign"].alias("callsign"),
        F.min("start_ts").alias("start_ts"),
        F.max(F.struct("last_ts", "end_ts"))["end_ts"].alias("end_ts"),
    )
    chains = materialize(chains.filter(F.isnotnull("icao24")))
    members = members.join(chains, "chain", "semi")
    routes = merge_routes(
        members.withColumn("route", complete_waypoints(F.col("route_waypoints")))
    )
    new_id = name_based_uuid(F.col("icao24"), F.col("start_ts"))
    return chains.join(routes, "chain").withColumn(
        "session_uuid", new_id
    ), members.select("session_uuid")


def merge_copies(sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge duplicate flights. Return the result and each duplicate's `session_uuid`, `kept_uuid` and `copies`.

    Closed flights are duplicates if they overlap, directly or transitively, and share an aircraft and call sign
    (ignoring case and spaces). The merged flight has the lowest ID, the full time range and the merged route.
    """
    start = F.col("start_time")
    end = F.col("end_time")
    normalized = sessions.drop("route_waypoints").withColumn(
        "name", canonical_callsign(F.col("callsign"))
    )
    eligible = normalized.filter(F.isnotnull("name") & (end > start))
    members = with_chains(
        eligible,
        ["aircraft_ref_id", "name"],
        "start_time",
        "end_time",
        "session_uuid",
        operator.le,
    )
    chains = members.groupBy("chain").agg(
        F.min("session_uuid").alias("kept_uuid"),
        F.count("*").alias("copies"),
        F.min_by("callsign", "session_uuid").alias("callsign"),
        F.min(start).alias("start_time"),
        F.max(end).alias("end_time"),
    )
    chains = materialize(chains.filter(F.col("copies") > 1))
    duplicates = materialize(
        members.join(chains, "chain").select(
            "session_uuid", "chain", "kept_uuid", "copies"
        )
    )
    routes = with_usable_route(sessions.join(duplicates, "session_uuid")).withColumn(
        "precedence", F.col("session_uuid")
    )
    merged = chains.join(merge_routes(routes), "chain", "left").select(
        F.col("kept_uuid").alias("session_uuid"),
        "chain.aircraft_ref_id",
        "callsign",
        start,
        end,
        route_or_empty(F.col("route_waypoints")).alias("route_waypoints"),
    )
    return merged, duplicates.drop("chain")
