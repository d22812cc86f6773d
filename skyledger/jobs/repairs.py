"""Repair jobs for the stored flight history. Each rewrites only the date partitions containing affected flights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.routes import last_element, route_or_empty
from skyledger.functions.times import utc_date
from skyledger.jobs.history import replace_flights
from skyledger.jobs.warehouse import fork_warehouse
from skyledger.operators.flights import build_flights, filter_history_reports
from skyledger.operators.reports import is_timely
from skyledger.operators.sessions import merge_copies
from skyledger.operators.tracks import BLOCK_SPAN_S, is_long_gap
from skyledger.plans.intervals import with_chains
from skyledger.plans.joins import join_lookup
from skyledger.plans.scratch import materialize, new_scratch_path
from skyledger.rules import LATENESS_S
from skyledger.schemas import LONG, POSITION_REPORTS, ROUTE, TEXT, make_schema
from skyledger.sources.dataset import read_table
from skyledger.sources.store import TableStore, Transaction

HISTORY_TABLES = {
    "flight_history": make_schema(
        session_uuid=TEXT,
        icao24=TEXT,
        callsign=TEXT,
        start_ts=LONG,
        last_ts=LONG,
        reports=LONG,
        route_waypoints=ROUTE,
    ),
    "late_reports": POSITION_REPORTS,
}


def _append_flights(txn: Transaction, flights: DataFrame) -> None:
    txn.append_days(
        "flight_history", flights, utc_date(F.col("last_ts").cast("timestamp"))
    )


def store_on_time_flights(
    store: TableStore, reports: DataFrame, lateness_s: int = LATENESS_S
) -> None:
    """Overwrite `flight_history` with flights built from on-time reports, and `late_reports` with the late ones."""
    valid_reports = filter_history_reports(reports)
    with store.transaction() as txn:
        txn.create(HISTORY_TABLES)
        txn.drop_parts("flight_history", list(txn.parts("flight_history")))
        _append_flights(txn, build_flights(valid_reports.filter(is_timely(lateness_s))))
        txn.replace("late_reports", valid_reports.filter(~is_timely(lateness_s)))


def _reports_in_flight_intervals(reports: DataFrame, flights: DataFrame) -> DataFrame:
    """Return the reports between each flight's `start_ts` and `last_ts`, using an equi-join on time buckets."""
    time_buckets = F.expr(
        f"explode(sequence(start_ts div {BLOCK_SPAN_S}, last_ts div {BLOCK_SPAN_S}))"
    )
    intervals = flights.select(
        "icao24", "start_ts", "last_ts", time_buckets.alias("block")
    )
    bucketed_reports = reports.withColumn(
        "block", F.expr(f"time_position div {BLOCK_SPAN_S}")
    )
    candidates = join_lookup(
        bucketed_reports, intervals, ["icao24", "block"], spread_by="seq"
    )
    return candidates.filter("time_position BETWEEN start_ts AND last_ts").select(
        *reports.columns
    )


def merge_late_reports(
    store: TableStore, late_reports: DataFrame, archive: DataFrame
) -> DataFrame:
    """Atomically merge late reports into `flight_history` as if they had arrived on time.

    Routes retain only a subset of their reports, so affected flights are rebuilt from the archive.
    Return those flights with their `late_reports` count and the number of `earlier_flights` they replace.
    """
    late_reports = filter_history_reports(late_reports)
    late_intervals = late_reports.groupBy(
        "icao24", F.col("time_position").alias("start_ts")
    ).agg(
        F.max("time_position").alias("last_ts"),
        F.count_distinct("seq").alias("late"),
        F.lit("").alias("session_uuid"),
    )
    with store.transaction() as txn:
        stored_intervals = (
            txn.read("flight_history")
            .withColumn("late", F.lit(0))
            .select(*late_intervals.columns)
        )
        chained_intervals = with_chains(
            stored_intervals.union(late_intervals),
            ["icao24"],
            "start_ts",
            "last_ts",
            "session_uuid",
            is_long_gap,
        )
        affected_flights = chained_intervals.groupBy("chain", "icao24").agg(
            F.min("start_ts").alias("start_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("late").alias("late_reports"),
            F.count_if(F.col("late") == 0).alias("earlier_flights"),
        )
        affected_flights = materialize(
            affected_flights.filter(F.col("late_reports") > 0)
        )
        superseded_df = (
            chained_intervals.filter(F.col("late") == 0)
            .join(affected_flights, "chain", "semi")
            .select("session_uuid")
        )
        rebuilt_flights = build_flights(
            _reports_in_flight_intervals(
                filter_history_reports(archive), affected_flights
            ).unionByName(late_reports)
        )
        _append_flights(
            txn,
            txn.take_out("flight_history", superseded_df).unionByName(rebuilt_flights),
        )
    return affected_flights.drop("chain", "last_ts")


def merge_duplicates(store: TableStore) -> DataFrame:
    """Merge duplicate flights in the warehouse and return the mapping from each duplicate to its merged flight."""
    with store.transaction() as txn:
        merged_df, uuid_mapping = merge_copies(txn.read("flight_sessions"))
        if not uuid_mapping.isEmpty():
            replace_flights(txn, uuid_mapping, merged_df)
    return uuid_mapping


def fold_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store flights from a dataset's on-time reports, merge the late ones and return each flight's change type."""
    store = TableStore(spark, new_scratch_path(spark, "history"))
    archive = read_table(spark, data_dir, "position_reports")
    store_on_time_flights(store, archive)
    changes = merge_late_reports(store, store.read("late_reports"), archive)
    replaced_count = F.col("earlier_flights")
    change_type = (
        F.when(replaced_count.isNull(), "untouched")
        .when(replaced_count == 0, "new")
        .when(replaced_count == 1, "amended")
    )
    flights = store.read("flight_history").join(changes, ["icao24", "start_ts"], "left")
    return flights.select(
        "icao24",
        "start_ts",
        "last_ts",
        "reports",
        F.coalesce("late_reports", F.lit(0)).alias("late_reports"),
        F.array_size("route_waypoints").cast("long").alias("waypoints"),
        last_element(F.col("route_waypoints.ts")).alias("last_waypoint_ts"),
        F.coalesce(replaced_count, F.lit(1)).alias("earlier_flights"),
        change_type.otherwise("joined").alias("flight_change"),
    )


def merge_duplicate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a dataset's duplicate flights and map each original row to its surviving flight."""
    store = fork_warehouse(spark, data_dir, "flight_sessions")
    original_uuids = store.read("flight_sessions").select("session_uuid")
    uuid_mapping = original_uuids.join(
        merge_duplicates(store), "session_uuid", "left"
    ).withColumns(
        {
            "kept_uuid": F.coalesce("kept_uuid", "session_uuid"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
    )
    merged_df = store.read("flight_sessions").withColumnRenamed(
        "session_uuid", "kept_uuid"
    )
    waypoint_count = F.array_size(route_or_empty(F.col("route_waypoints"))).alias(
        "waypoints"
    )
    flights = merged_df.select(
        "kept_uuid", "aircraft_ref_id", "start_time", "end_time", waypoint_count
    )
    return uuid_mapping.join(flights, "kept_uuid").select(
        *uuid_mapping.columns, *flights.columns[1:]
    )
