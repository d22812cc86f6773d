"""Next-day forecast of the hourly aircraft count in each watch box."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR_S
from skyledger.operators.boxes import match_boxes
from skyledger.operators.reports import drop_unkeyed
from skyledger.plans.scratch import materialize
from skyledger.sources.dataset import read_table

HOURS_PER_DAY = 24

# Per-box and global seasonality get equal weight once a box has this many observations per hour of day.
SEASONALITY_PRIOR_WEIGHT = 20.0


def hourly_box_traffic(
    reports: DataFrame, boxes: DataFrame, start: datetime, hours: int
) -> DataFrame:
    """Count distinct `aircraft` per box and `hour_no` since `start`, filling empty hours with zero."""
    received_at = F.col("received_at")
    in_period = reports.filter(
        (received_at >= start) & (received_at < start + timedelta(hours=hours))
    )
    hour_no = F.floor((F.unix_seconds(received_at) - int(start.timestamp())) / HOUR_S)
    counts = (
        match_boxes(drop_unkeyed(in_period), boxes)
        .groupBy("box_id", hour_no.alias("hour_no"))
        .agg(F.count_distinct("icao24").alias("aircraft"))
    )
    hour_spine = boxes.select(
        "box_id", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("hour_no")
    )
    return hour_spine.join(counts, ["box_id", "hour_no"], "left").fillna(
        {"aircraft": 0}
    )


def forecast_daily_traffic(traffic: DataFrame) -> DataFrame:
    """Forecast `expected` aircraft per box and hour of day (`phase`) as the box's level times a seasonal factor.

    Seasonality estimates are noisy for low-traffic boxes, so they are shrunk towards the global seasonality.
    """
    phase = (F.col("hour_no") % HOURS_PER_DAY).alias("phase")
    mean = F.col("mean")
    level = F.col("level")
    box_stats = (
        traffic.groupBy("box_id", phase)
        .agg(F.avg("aircraft").alias("mean"), F.count("*").alias("days"))
        .withColumn("level", F.avg(mean).over(Window.partitionBy("box_id")))
    )
    # Small enough to broadcast: one row per hour of day.
    seasonality = F.broadcast(
        box_stats.groupBy("phase").agg(
            F.try_divide(F.sum(mean), F.sum(level)).alias("rhythm")
        )
    )
    box_weight = (
        level * F.col("days") / (level * F.col("days") + SEASONALITY_PRIOR_WEIGHT)
    )
    expected = box_weight * mean + (1 - box_weight) * level * F.coalesce(
        "rhythm", F.lit(1.0)
    )
    return box_stats.join(seasonality, "phase").select(
        "box_id", "phase", expected.alias("expected")
    )


def backtest_traffic(
    reports: DataFrame, boxes: DataFrame, start: datetime, training_hours: int
) -> DataFrame:
    """Train on the `training_hours` after `start` and return forecast and actual traffic for the following day."""
    hour_no = F.col("hour_no")
    traffic = materialize(
        hourly_box_traffic(reports, boxes, start, training_hours + HOURS_PER_DAY)
    )
    return (
        traffic.filter(hour_no >= training_hours)
        .withColumn("phase", hour_no % HOURS_PER_DAY)
        .join(
            forecast_daily_traffic(traffic.filter(hour_no < training_hours)),
            ["box_id", "phase"],
        )
        .select(
            "box_id",
            F.timestamp_seconds(
                int(start.timestamp()) + hour_no.cast("long") * HOUR_S
            ).alias("hour_start"),
            F.col("aircraft").alias("actual_aircraft"),
            F.col("expected").alias("forecast_aircraft"),
        )
    )


def forecast_traffic(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 5, 6, 12, tzinfo=UTC),
    training_hours: int = 144,
) -> DataFrame:
    """Return forecast and actual traffic per watch box for a dataset's last day, trained on the previous six."""
    reports = read_table(spark, data_dir, "position_reports")
    boxes = read_table(spark, data_dir, "watch_boxes")
    return backtest_traffic(reports, boxes, start, training_hours)
