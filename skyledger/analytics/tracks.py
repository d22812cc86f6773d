"""Time-series analytics over aircraft tracks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import wrap_degrees
from skyledger.functions.numbers import is_finite, multiples_between, to_kmh
from skyledger.functions.text import callsign_or_null
from skyledger.operators.boxes import match_boxes
from skyledger.operators.reports import deduplicate_reports, drop_unmappable, drop_nulls
from skyledger.operators.tracks import (
    blocked_track_order,
    first_per_second,
    is_long_gap,
    track_points,
    with_neighbours,
)
from skyledger.plans.ordering import (
    RowOrder,
    following,
    sum_before,
    with_window_lookups,
)
from skyledger.plans.runs import RunTotal, aggregate_runs
from skyledger.plans.scratch import materialize
from skyledger.rules import FLIGHT_GAP_S
from skyledger.sources.dataset import read_table

# Maximum absolute vertical rate, in metres per second, that counts as level flight.
LEVEL_RATE_THRESHOLD = 2.0


def positions_at_frames(
    reports: DataFrame, frame_interval_s: int = 900, max_age_s: int = FLIGHT_GAP_S
) -> DataFrame:
    """Return each aircraft's latest position, at most `max_age_s` old, at every multiple of `frame_interval_s`.

    Each report is exploded to the few frames it could appear in, so the as-of join is a single aggregation.
    """
    event_ts = F.col("time_position")
    speed_kmh = to_kmh(F.col("velocity")).alias("velocity_kmh")
    age = (F.col("frame_ts") - event_ts).alias("age_s")
    position = F.struct("seq", "latitude", "longitude", "altitude", speed_kmh, age)
    return (
        drop_nulls(drop_unmappable(reports), "icao24", "time_position")
        .withColumn(
            "frame_ts",
            F.explode(
                multiples_between(
                    event_ts, F.try_add(event_ts, F.lit(max_age_s)), frame_interval_s
                )
            ),
        )
        .groupBy("frame_ts", "icao24")
        .agg(F.min_by(position, F.struct(age, "seq")).alias("shown"))
        .select("frame_ts", "icao24", "shown.*")
    )


def interpolate_tracks(reports: DataFrame, step_s: int = 60) -> DataFrame:
    """Linearly interpolate positions at every multiple of `step_s` within a flight, without extrapolating."""
    event_ts = F.col("time_position")
    grid_ts = F.col("grid_ts")
    next_point = F.col("next")
    fraction = (grid_ts - event_ts) / (next_point["time_position"] - event_ts)
    is_interpolated = grid_ts != event_ts

    def interpolate(name: str) -> Column:
        current = F.col(name)
        if name == "longitude":
            interpolated = wrap_degrees(
                current + wrap_degrees(next_point[name] - current) * fraction
            )
        else:
            interpolated = current + (next_point[name] - current) * fraction
        return F.when(is_interpolated, interpolated).otherwise(current).alias(name)

    end_ts = F.coalesce(next_point["time_position"] - 1, event_ts)
    return (
        with_neighbours(track_points(reports, "altitude"))
        .withColumn("grid_ts", F.explode(multiples_between(event_ts, end_ts, step_s)))
        .select(
            "icao24",
            grid_ts,
            *map(interpolate, ["latitude", "longitude", "altitude"]),
            is_interpolated.alias("interpolated")
        )
    )


def callsign_periods(reports: DataFrame) -> DataFrame:
    """Build each aircraft's SCD Type 2 call sign history, each version valid from its first report until the next version."""
    timestamped_reports = drop_nulls(reports, "icao24").filter(
        F.col("time_position") > 0
    )
    callsign_reports = drop_nulls(
        timestamped_reports.withColumn("callsign", callsign_or_null(F.col("callsign"))),
        "callsign",
    )
    order = RowOrder.sampled(timestamped_reports, ["icao24"], ["time_position", "seq"])
    runs = aggregate_runs(
        deduplicate_reports(callsign_reports, "icao24", "time_position", "callsign"),
        order,
        state=F.struct("time_position", "seq", "callsign"),
        breaks=lambda prev, curr: prev["callsign"] != curr["callsign"],
    )
    periods = materialize(runs.select("icao24", "first.*", "size"))
    lookups = {
        "earlier": sum_before(F.lit(1)),
        "valid_to_ts": following(F.col("time_position")),
    }
    return with_window_lookups(periods, order, **lookups).select(
        "icao24",
        (F.col("earlier") + 1).alias("version_no"),
        "callsign",
        F.col("size").alias("reports"),
        F.col("time_position").alias("valid_from_ts"),
        "valid_to_ts",
    )


def watch_box_visits(reports: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return each continuous visit to a watch box, and whether the aircraft then `left` or was `lost`."""
    points = with_neighbours(track_points(reports))
    visits = aggregate_runs(
        match_boxes(points, boxes),
        blocked_track_order("box_id"),
        state=F.struct("time_position", F.col("next.time_position").alias("next_ts")),
        breaks=lambda prev, curr: ~prev["next_ts"].eqNullSafe(curr["time_position"]),
    )
    return visits.select(
        "box_id",
        "icao24",
        F.col("first.time_position").alias("entered_ts"),
        F.col("last.time_position").alias("last_ts"),
        F.col("size").alias("points"),
        F.when(F.col("last.next_ts").isNull(), "lost")
        .otherwise("left")
        .alias("ending"),
    )


def vertical_phases(reports: DataFrame) -> DataFrame:
    """Segment each track into continuous climb, descent and level phases."""
    next_point = F.col("next")
    vertical_rate = (next_point["altitude"] - F.col("altitude")) / (
        next_point["time_position"] - F.col("time_position")
    )
    step = F.struct(
        F.col("time_position").alias("start_ts"),
        next_point["time_position"].alias("end_ts"),
        F.when(vertical_rate > LEVEL_RATE_THRESHOLD, "climb")
        .when(vertical_rate < -LEVEL_RATE_THRESHOLD, "descent")
        .otherwise("level")
        .alias("phase"),
        F.col("altitude").alias("start_altitude"),
        next_point["altitude"].alias("end_altitude"),
    )
    points = first_per_second(reports.filter(is_finite(F.col("altitude"))), "altitude")
    phases = aggregate_runs(
        with_neighbours(points).filter(next_point.isNotNull()),
        blocked_track_order(),
        state=step,
        breaks=lambda prev, curr: (prev["phase"] != curr["phase"])
        | (prev["end_ts"] != curr["start_ts"]),
    )
    return phases.select(
        "icao24",
        "first.start_ts",
        "last.end_ts",
        "first.phase",
        F.col("size").alias("step_count"),
        "first.start_altitude",
        "last.end_altitude",
    )


def net_turns(reports: DataFrame) -> DataFrame:
    """Compute each flight's `net_turn_deg`, the sum of the shortest signed angles between consecutive headings."""
    heading = F.col("true_track")
    prev_heading = F.col("previous.true_track")
    heading_delta = (
        F.pmod(F.floor(heading) - F.floor(prev_heading) + 180, F.lit(360)) - 180
    )
    flights = aggregate_runs(
        with_neighbours(
            first_per_second(reports.filter(heading.between(0, 360)), "true_track")
        ),
        blocked_track_order(),
        state=F.col("time_position"),
        breaks=is_long_gap,
        net_turn_deg=RunTotal(F.sum(F.coalesce(heading_delta, F.lit(0))), F.sum),
    )
    return flights.withColumnsRenamed(
        {"first": "start_ts", "last": "end_ts", "size": "reports"}
    )


def playback_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct snapshots of the live map at 15-minute intervals."""
    return positions_at_frames(read_table(spark, data_dir, "position_reports"))


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every track to one-minute intervals."""
    return interpolate_tracks(read_table(spark, data_dir, "position_reports"))


def callsign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's call sign history, which the live table does not retain."""
    return callsign_periods(read_table(spark, data_dir, "position_reports"))


def box_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every aircraft visit to the dataset's watch boxes."""
    return watch_box_visits(
        read_table(spark, data_dir, "position_reports"),
        read_table(spark, data_dir, "watch_boxes"),
    )


def climb_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the dataset's tracks into climb, level and descent phases."""
    return vertical_phases(read_table(spark, data_dir, "position_reports"))


def circling_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights with a net turn of at least 360 degrees, as in a holding pattern."""
    return net_turns(read_table(spark, data_dir, "position_reports")).filter(
        F.abs("net_turn_deg") >= 360
    )
