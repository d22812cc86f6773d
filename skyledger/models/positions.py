"""Predict an aircraft's position at its next report, so that a map can extrapolate between polls.

The baseline is dead reckoning at the reported heading and speed. Two linear models correct the
distance and the heading based on the aircraft's recent motion.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import bearing, destination, great_circle_km, wrap_degrees
from skyledger.functions.numbers import clamp, finite_or
from skyledger.models.regression import fit_linear
from skyledger.operators.reports import drop_nulls
from skyledger.operators.tracks import track_points, with_neighbours
from skyledger.plans.scratch import materialize
from skyledger.rules import ALTITUDE_RANGE_M, DEFAULT_TRANSPONDER_CODE, MAX_VELOCITY
from skyledger.sources.dataset import read_table

HORIZON_RANGE_S = (30, 400)


def pair_consecutive_points(reports: DataFrame) -> DataFrame:
    """Pair each aircraft's consecutive points, with features from the first and the position of the second."""
    time = F.col("time_position")
    prev_point = F.col("previous")
    next_point = F.col("next")
    horizon = next_point["time_position"] - time

    def extrapolate(delta: Column, limit: float) -> Column:
        """Extrapolate a change since the previous point over the horizon, clamped to +/-`limit`; zero if unknown."""
        return clamp(
            finite_or(delta * horizon / (time - prev_point["time_position"]), 0.0),
            -limit,
            limit,
        )

    points = track_points(
        reports.filter(F.col("icao24") != DEFAULT_TRANSPONDER_CODE),
        "altitude",
        "velocity",
        "true_track",
    )
    return (
        drop_nulls(
            with_neighbours(points, HORIZON_RANGE_S[1]), "velocity", "true_track"
        )
        .filter(horizon >= HORIZON_RANGE_S[0])
        .select(
            "seq",
            "icao24",
            time,
            "latitude",
            "longitude",
            horizon.alias("horizon_s"),
            (
                clamp(finite_or(F.col("velocity"), 0.0), 0.0, MAX_VELOCITY)
                * horizon
                / 1000
            ).alias("reckoned_km"),
            F.pmod(finite_or(F.col("true_track"), 0.0), F.lit(360)).alias("heading"),
            clamp(F.col("altitude"), *ALTITUDE_RANGE_M).alias("height"),
            extrapolate(
                F.try_divide("velocity", prev_point["velocity"]) - 1, 0.5
            ).alias("speeding_up"),
            extrapolate(F.col("altitude") - prev_point["altitude"], 3000.0).alias(
                "climbing"
            ),
            extrapolate(
                wrap_degrees(F.col("true_track") - prev_point["true_track"]), 10.0
            ).alias("turning"),
            next_point["latitude"].alias("actual_lat"),
            next_point["longitude"].alias("actual_lon"),
        )
    )


def fit_motion_model(pairs: DataFrame) -> tuple[Column, Column]:
    """Fit the model and return predicted latitude and longitude as expressions over `pair_consecutive_points` rows."""
    start = (F.col("latitude"), F.col("longitude"))
    end = (F.col("actual_lat"), F.col("actual_lon"))
    heading = F.col("heading")
    reckoned_km = F.col("reckoned_km")
    climbing = F.col("climbing")
    distance_ratio = F.try_divide(great_circle_km(*start, *end), reckoned_km)
    turn_angle = wrap_degrees(bearing(*start, *end) - heading)
    distance_features = [
        F.col("speeding_up"),
        climbing,
        F.abs(climbing),
        climbing * F.col("height"),
    ]
    distance_km = reckoned_km * fit_linear(
        pairs, distance_features, distance_ratio, untrained=1.0
    )
    return destination(
        *start, heading + fit_linear(pairs, [F.col("turning")], turn_angle), distance_km
    )


def backtest_positions(reports: DataFrame, split_ts: int) -> DataFrame:
    """Train on the pairs that end before `split_ts` and predict those that start at or after it."""
    pairs = materialize(pair_consecutive_points(reports))
    time = F.col("time_position")
    lat, lon = fit_motion_model(pairs.filter(time + F.col("horizon_s") < split_ts))
    return pairs.filter(time >= split_ts).select(
        "seq",
        "icao24",
        "horizon_s",
        "actual_lat",
        "actual_lon",
        lat.alias("predicted_lat"),
        lon.alias("predicted_lon"),
    )


def predict_next_position(
    spark: SparkSession, data_dir: str, split_ts: int = 1_715_428_800
) -> DataFrame:
    """Return predicted and actual next positions for a dataset's last days, trained on the earlier days."""
    return backtest_positions(read_table(spark, data_dir, "position_reports"), split_ts)
