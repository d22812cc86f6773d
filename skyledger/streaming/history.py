"""Streaming flight history. After every commit it matches a batch run over all reports received so far.

A late report can move a flight's start, merge two flights or change which points are waypoints. Flights
that can still change are therefore rebuilt in each batch from the `recent_points` table and overwrite the
`active` partition of the flight table. Once a flight is finalized, it is appended once and its points are
evicted from state. The cost of a batch scales with current traffic, not with the size of the history.
A report behind the watermark reopens only its own aircraft's flights, from the earliest one it can affect.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.text import name_based_uuid
from skyledger.jobs.history import ACTIVE_PART, STREAM_STATE_TABLE, read_open_flights
from skyledger.jobs.live import upsert_reports
from skyledger.jobs.warehouse import create_tables
from skyledger.operators.aircraft import aircraft_ids
from skyledger.operators.flights import (
    to_track_points,
    as_sessions,
    build_routes,
    filter_history_reports,
    merge_points,
    mark_waypoints,
    with_end_ts,
)
from skyledger.operators.reports import clean_callsigns, width_violation
from skyledger.operators.sessions import is_open
from skyledger.operators.status import is_silent, live_view
from skyledger.operators.tracks import blocked_track_order, is_long_gap
from skyledger.plans.joins import join_lookup
from skyledger.plans.scratch import cached, materialize, materialize_with_metrics
from skyledger.rules import FLIGHT_GAP_S
from skyledger.schemas import DOUBLE, FIX_COLUMNS, LONG, ROUTE, TEXT, make_schema
from skyledger.sources.store import TableStore, Transaction
from skyledger.streaming.batches import BatchId, Schedule, commit_each_batch
from skyledger.streaming.clock import (
    StreamClock,
    LatenessPolicy,
    ClockUpdate,
    advance_clock,
    log_reports,
    read_logged_reports,
)
from skyledger.streaming.processor import decode_positioned_reports
from skyledger.streaming.recordings import Recording

RECENT_POINTS = make_schema(
    icao24=TEXT,
    time_position=LONG,
    seq=LONG,
    latitude=DOUBLE,
    longitude=DOUBLE,
    naming=make_schema(seq=LONG, callsign=TEXT),
)
FLIGHTS = make_schema(
    session_uuid=TEXT,
    icao24=TEXT,
    callsign=TEXT,
    start_ts=LONG,
    end_ts=LONG,
    route_waypoints=ROUTE,
)

DataFrameTransform = Callable[[DataFrame], DataFrame]


def _update_flights(
    tables: Transaction,
    reports: DataFrame,
    clock_update: ClockUpdate,
    table: str,
    to_rows: DataFrameTransform,
    to_flights: DataFrameTransform,
) -> None:
    """Merge a batch into the recent points and write the resulting flights to `table`.

    `to_rows` converts flights to that table's schema, and `to_flights` converts them back.
    """
    tables.create({STREAM_STATE_TABLE: RECENT_POINTS})
    points = tables.read(STREAM_STATE_TABLE).unionByName(to_track_points(reports))
    if clock_update.straggler_ts is not None:
        late_reports = reports.filter(
            F.col("time_position") < clock_update.before.horizon
        )
        reloaded_points = materialize(
            _load_points_to_reprocess(
                tables, late_reports, to_flights(tables.read(table))
            )
        )
        reopened_keys = reloaded_points.select(
            name_based_uuid(F.col("icao24"), F.col("time_position")).alias(
                "session_uuid"
            )
        )
        tables.drop_parts(table, [ACTIVE_PART])
        tables.append(table, tables.take_out(table, reopened_keys))
        points = points.unionByName(reloaded_points)
    log_reports(tables, reports)
    is_finalized = F.col("last_ts") < clock_update.now.horizon - FLIGHT_GAP_S
    marked_points = mark_waypoints(merge_points(points), times=points)
    with cached(marked_points), cached(build_routes(marked_points)) as flights:
        flights_with_end = with_end_ts(flights, F.lit(clock_update.now.newest_ts))
        tables.replace_part(
            table, ACTIVE_PART, to_rows(flights_with_end.filter(~is_finalized))
        )
        if not flights_with_end.filter(is_finalized).isEmpty():
            tables.append(table, to_rows(flights_with_end.filter(is_finalized)))
        tables.replace(
            STREAM_STATE_TABLE,
            _prune_recent_points(
                marked_points, flights.filter(~is_finalized), clock_update.now
            ),
        )


def _key_by_transponder(sessions: DataFrame, dim: DataFrame) -> DataFrame:
    joined = join_lookup(
        sessions, aircraft_ids(dim), ["aircraft_ref_id"], spread_by="session_uuid"
    )
    return joined.selectExpr(
        "icao24",
        "unix_seconds(start_time) AS start_ts",
        "unix_seconds(end_time) AS end_ts",
    )


def _load_points_to_reprocess(
    tables: Transaction, late_reports: DataFrame, flights: DataFrame
) -> DataFrame:
    """Load the logged points of each aircraft with late reports, from the start of its earliest affected flight."""
    earliest_late = materialize(
        late_reports.groupBy("icao24").agg(F.min("time_position").alias("since"))
    )
    is_affected = F.col("end_ts").isNull() | ~is_long_gap(
        F.col("end_ts"), F.col("since")
    )
    affected_flights = join_lookup(
        flights, earliest_late, ["icao24"], spread_by="start_ts"
    ).filter(is_affected)
    cutoffs = (
        earliest_late.union(affected_flights.select("icao24", "start_ts"))
        .groupBy("icao24")
        .agg(F.min("since").alias("since"))
    )
    cutoffs, (min_ts,) = materialize_with_metrics(cutoffs, F.min("since"))
    logged_reports = join_lookup(
        read_logged_reports(tables, min_ts), cutoffs, ["icao24"], spread_by="seq"
    )
    return to_track_points(
        logged_reports.filter(F.col("time_position") >= F.col("since"))
    )


def _prune_recent_points(
    marked_points: DataFrame, active_flights: DataFrame, clock: StreamClock
) -> DataFrame:
    """Keep only the points needed to rebuild the active flights, regardless of which reports arrive later.

    Behind the watermark, only waypoints, points where a call sign appears, and the last point before a
    waypoint or the watermark are needed. That last point preserves the length of the gap that follows it.
    The state of a flight that never ends therefore grows in proportion to its route.
    """
    window = blocked_track_order().within_block
    is_waypoint_or_recent = F.col("is_waypoint") | (
        F.col("time_position") >= clock.horizon
    )
    is_callsign_start = (
        F.col("naming").isNotNull() & F.lag("naming").over(window).isNull()
    )
    is_needed = (
        is_waypoint_or_recent
        | F.lead(is_waypoint_or_recent, 1, True).over(window)
        | is_callsign_start
    )
    cutoffs = active_flights.groupBy("icao24").agg(
        F.min("start_ts").alias("active_since")
    )
    return (
        join_lookup(marked_points, cutoffs, ["icao24"], spread_by="seq")
        .filter(F.col("time_position") >= F.col("active_since"))
        .withColumn("needed", is_needed)
        .filter("needed")
    )


def maintain_flight_history(
    reports: DataFrame,
    store: TableStore,
    schedule: Schedule,
    lateness: LatenessPolicy = LatenessPolicy(),
) -> StreamingQuery:
    """Start a streaming query that maintains a `flights` table, keyed by transponder, from `reports`."""
    with store.transaction() as tables:
        tables.create({"flights": FLIGHTS})

    def process_batch(
        tables: Transaction, batch_reports: DataFrame, _: BatchId
    ) -> None:
        if clock_update := advance_clock(tables, batch_reports, lateness):
            _update_flights(
                tables,
                batch_reports,
                clock_update,
                "flights",
                lambda flights: flights,
                lambda df: df,
            )

    valid_reports = lateness.timely(
        filter_history_reports(reports.select(*FIX_COLUMNS, "callsign"))
    )
    return commit_each_batch(valid_reports, schedule, store, process_batch)


def maintain_warehouse(
    reports: DataFrame,
    store: TableStore,
    schedule: Schedule,
    lateness: LatenessPolicy = LatenessPolicy(),
) -> StreamingQuery:
    """Start a streaming query that maintains all three warehouse tables from `reports`, using event time.

    After every commit, an aircraft has a status if and only if it has an open flight. A call sign or country
    that exceeds its column width is stored as null, so the flight does not lose the track point.
    """

    def process_batch(
        tables: Transaction, batch_reports: DataFrame, _: BatchId
    ) -> None:
        if (
            STREAM_STATE_TABLE not in tables.tables
            and not read_open_flights(tables).isEmpty()
        ):
            raise ValueError(
                "A stream cannot continue flights that a batch job has opened; end those first"
            )
        if clock_update := advance_clock(tables, batch_reports, lateness):
            upsert_reports(
                tables,
                batch_reports,
                by_event_time=True,
                keep=~is_silent(clock_update.now.newest_ts),
            )
            dim = tables.read("dim_aircrafts")
            to_rows = partial(as_sessions, dim=dim)
            to_flights = partial(_key_by_transponder, dim=dim)
            _update_flights(
                tables,
                batch_reports,
                clock_update,
                "flight_sessions",
                to_rows,
                to_flights,
            )

    sanitized_columns = {
        "callsign": F.when(
            width_violation("callsign_too_long").isNull(), F.col("callsign")
        ),
        "origin_country": F.when(
            width_violation("country_too_long").isNull(), F.col("origin_country")
        ),
    }
    valid_reports = lateness.timely(filter_history_reports(reports)).filter(
        width_violation("key_too_long").isNull()
    )
    return commit_each_batch(
        clean_callsigns(valid_reports).withColumns(sanitized_columns),
        schedule,
        store,
        process_batch,
    )


def stream_flight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the history job over a dataset's reports and return one row per waypoint of each stored flight."""
    feed = Recording(spark, data_dir, "position_reports", [*FIX_COLUMNS, "callsign"])
    store = TableStore(spark, feed.output)
    feed.play(lambda reports: maintain_flight_history(reports, store, feed.schedule))
    return (
        store.read("flights")
        .select(
            "icao24",
            "start_ts",
            "end_ts",
            F.posexplode("route_waypoints").alias("place", "point"),
        )
        .select(
            "icao24",
            "start_ts",
            "end_ts",
            (F.col("place") + 1).alias("waypoint_no"),
            "point.*",
        )
    )


def stream_live_and_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate an empty warehouse from a dataset's topic and summarize its three tables per aircraft."""
    topic = Recording(spark, data_dir, "topic_messages")
    store = create_tables(spark, topic.output)
    topic.play(
        lambda messages: maintain_warehouse(
            decode_positioned_reports(messages), store, topic.schedule
        )
    )
    tables = store.snapshot()
    flight_stats = (
        tables.read("flight_sessions")
        .groupBy(F.col("aircraft_ref_id").alias("aircraft_id"))
        .agg(
            F.count("*").alias("flights"),
            F.count_if(is_open()).alias("open_flights"),
            F.sum(F.array_size("route_waypoints")).alias("waypoints"),
        )
    )
    aircraft = live_view(
        tables.read("dim_aircrafts"), tables.read("live_status"), "left"
    )
    return aircraft.join(flight_stats, "aircraft_id").select(
        "transponder_hex",
        "flights",
        "open_flights",
        "waypoints",
        "current_lat",
        "current_lon",
        "last_contact_ts",
    )
