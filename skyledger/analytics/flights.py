"""Flight session metrics: distances, airborne time, turnaround time and operator rankings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import multiples_between, floor_to_multiple
from skyledger.functions.routes import (
    first_element,
    last_element,
    route_length_km,
    waypoint_distance_km,
)
from skyledger.functions.times import DAY_S, HOUR_S, utc_date, utc_monday
from skyledger.operators.sessions import with_usable_route
from skyledger.plans.ordering import (
    RowOrder,
    preceding_frame,
    previous,
    cumulative_frame,
    with_window_lookups,
)
from skyledger.sources.dataset import SNAPSHOT_TS, read_table


def compute_flight_metrics(sessions: DataFrame) -> DataFrame:
    """Compute each flight's usable waypoint count, tracked time, distance flown, direct distance and mean speed."""
    route = F.col("route")
    tracked_s = F.col("tracked_s")
    return (
        with_usable_route(sessions)
        .select(
            "session_uuid",
            "aircraft_ref_id",
            F.array_size(route).alias("waypoints"),
            F.try_subtract(last_element(route)["ts"], first_element(route)["ts"]).alias(
                "tracked_s"
            ),
            F.when(F.array_size(route) > 0, route_length_km(route)).alias("flown_km"),
            waypoint_distance_km(first_element(route), last_element(route)).alias(
                "direct_km"
            ),
        )
        .withColumn(
            "avg_kmh", F.when(tracked_s > 0, F.col("flown_km") * HOUR_S / tracked_s)
        )
    )


def weekly_operator_stats(sessions: DataFrame) -> DataFrame:
    """Count flights per UTC week and operator code, with share, rank and the previous week's count."""
    operator_code = F.upper(
        F.regexp_extract(F.replace("callsign", F.lit(" ")), r"\A([A-Za-z]{3})[0-9]", 1)
    )
    flights = F.col("flights")
    # A week has at most 26^3 operators, so these window partitions stay small at any data volume.
    week_window = Window.partitionBy("week_start")
    prev_week_window = (
        Window.partitionBy("operator_code")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        sessions.filter(F.col("start_time").isNotNull() & (operator_code != ""))
        .groupBy(
            utc_monday(F.col("start_time")).alias("week_start"),
            operator_code.alias("operator_code"),
        )
        .agg(
            F.count("*").alias("flights"),
            F.count_distinct("aircraft_ref_id").alias("aircraft"),
        )
        .withColumn("week_share", flights / F.sum(flights).over(week_window))
        .withColumn("week_rank", F.rank().over(week_window.orderBy(flights.desc())))
        .withColumn(
            "previous_flights",
            F.coalesce(F.sum(flights).over(prev_week_window), F.lit(0)),
        )
    )


def _split_into_periods(
    sessions: DataFrame, end_ts: Column, period_s: int
) -> DataFrame:
    """Explode each flight into one row per `period` it overlaps, clipped to [`since`, `until`) in epoch seconds."""
    start_ts = F.unix_seconds("start_time")
    period = F.col("period")
    periods = multiples_between(
        floor_to_multiple(start_ts, period_s), end_ts - 1, period_s
    )
    return (
        sessions.filter(end_ts > start_ts)
        .withColumn("period", F.explode(periods))
        .withColumns(
            {
                "since": F.greatest(start_ts, period),
                "until": F.least(end_ts, period + period_s),
            }
        )
    )


def daily_airborne_time(sessions: DataFrame) -> DataFrame:
    """Sum the airborne seconds of closed flights per aircraft and UTC day. Overlapping time is counted once."""
    # Flights with the same start are pre-aggregated, so a window partition has at most one row per second of a day.
    day_window = Window.partitionBy("aircraft_ref_id", "period").orderBy("since")
    non_overlap_start = F.greatest(
        "since", F.max("until").over(preceding_frame(day_window))
    )
    return (
        _split_into_periods(sessions, F.unix_seconds("end_time"), DAY_S)
        .groupBy("aircraft_ref_id", "period", "since")
        .agg(F.max("until").alias("until"), F.count("*").alias("flights"))
        .withColumn("fresh_s", F.greatest(F.col("until") - non_overlap_start, F.lit(0)))
        .groupBy("aircraft_ref_id", "period")
        .agg(F.sum("fresh_s").alias("airborne_s"), F.sum("flights").alias("flights"))
        .withColumn("period", utc_date(F.timestamp_seconds("period")))
        .withColumnRenamed("period", "flight_date")
    )


def hourly_concurrency(sessions: DataFrame, as_of: int) -> DataFrame:
    """Compute the peak and mean number of concurrent flights per UTC hour. Open flights last until `as_of`.

    Flights are split at hour boundaries, so each hour is an independent sweep line over at most 3601 timestamps.
    """
    deltas = F.create_map(F.col("since"), F.lit(1), F.col("until"), F.lit(-1))
    hour_window = Window.partitionBy("period").orderBy("moment")
    flight_seconds = F.sum(
        F.col("change") * (F.col("period") + HOUR_S - F.col("moment"))
    )
    return (
        _split_into_periods(
            sessions, F.coalesce(F.unix_seconds("end_time"), F.lit(as_of)), HOUR_S
        )
        .select("period", F.explode(deltas).alias("moment", "change"))
        .groupBy("period", "moment")
        .agg(F.sum("change").alias("change"))
        .withColumn("under_way", F.sum("change").over(cumulative_frame(hour_window)))
        .groupBy("period")
        .agg(
            F.max("under_way").alias("peak_flights"),
            F.max_by("moment", F.struct("under_way", -F.col("moment"))).alias(
                "peak_ts"
            ),
            (flight_seconds / HOUR_S).alias("mean_flights"),
        )
        .withColumn("period", F.timestamp_seconds("period"))
        .withColumnRenamed("period", "hour_start")
    )


def ground_stops(sessions: DataFrame) -> DataFrame:
    """Compute the ground time and distance from the previous arrival for each flight after an aircraft's first."""
    started_sessions = sessions.filter(F.col("start_time").isNotNull())
    prev_flight = F.col("before")
    flights = with_usable_route(started_sessions).select(
        "aircraft_ref_id",
        "start_time",
        "session_uuid",
        first_element(F.col("route")).alias("departure"),
        F.struct(
            "session_uuid", "end_time", last_element(F.col("route")).alias("arrival")
        ).alias("ending"),
    )
    order = RowOrder.sampled(
        started_sessions, ["aircraft_ref_id"], ["start_time", "session_uuid"]
    )
    return (
        with_window_lookups(flights, order, before=previous(F.col("ending")))
        .filter(prev_flight.isNotNull())
        .select(
            "session_uuid",
            "aircraft_ref_id",
            prev_flight["session_uuid"].alias("previous_uuid"),
            (
                F.unix_seconds("start_time") - F.unix_seconds(prev_flight["end_time"])
            ).alias("ground_s"),
            waypoint_distance_km(prev_flight["arrival"], F.col("departure")).alias(
                "moved_km"
            ),
        )
    )


def flight_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration, distances and mean speed of each flight in a dataset."""
    return compute_flight_metrics(read_table(spark, data_dir, "flight_sessions"))


def operator_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank a dataset's operators, parsed from call signs, by weekly flight count."""
    return weekly_operator_stats(read_table(spark, data_dir, "flight_sessions"))


def aircraft_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airborne time per aircraft and day in a dataset."""
    return daily_airborne_time(read_table(spark, data_dir, "flight_sessions"))


def concurrent_flights(
    spark: SparkSession, data_dir: str, as_of: int = SNAPSHOT_TS
) -> DataFrame:
    """Return the peak and mean number of concurrent flights per hour in a dataset."""
    return hourly_concurrency(read_table(spark, data_dir, "flight_sessions"), as_of)


def turnaround_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground time before each flight in a dataset."""
    return ground_stops(read_table(spark, data_dir, "flight_sessions"))
