"""Predict a flight's duration from its first minutes and its destination."""

from datetime import UTC, datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import clamp
from skyledger.functions.routes import last_element, waypoint_distance_km
from skyledger.functions.times import HOUR_S
from skyledger.operators.sessions import with_usable_route
from skyledger.plans.scratch import materialize
from skyledger.sources.dataset import read_table

# Bounds on the speed measured between a flight's first two waypoints.
SPEED_RANGE_KMH = (50.0, 1200.0)


def build_duration_features(sessions: DataFrame) -> DataFrame:
    """Return each completed flight's `duration_s` and the `features` available as of its second waypoint."""
    route = F.col("route")
    duration = F.unix_seconds("end_time") - F.unix_seconds("start_time")
    first = route[0]
    second = route[1]
    last = last_element(route)
    first_leg_km = waypoint_distance_km(first, second)
    first_leg_s = F.try_subtract(second["ts"], first["ts"])
    speed_kmh = clamp(
        F.try_divide(first_leg_km * HOUR_S, first_leg_s), *SPEED_RANGE_KMH
    )
    direct_km = waypoint_distance_km(first, last)
    remaining_km = waypoint_distance_km(second, last)
    baseline_duration_s = (
        clamp(first_leg_s, 1, HOUR_S) + remaining_km * HOUR_S / speed_kmh
    )
    # 1 if the first leg heads directly towards the destination, -1 if directly away from it.
    directness = clamp(F.try_divide(direct_km - remaining_km, first_leg_km), -1.0, 1.0)
    return (
        with_usable_route(sessions.filter(duration > 0))
        .filter(F.array_size(route) >= 3)
        .select(
            "session_uuid",
            duration.alias("duration_s"),
            baseline_duration_s.alias("at_present_speed_s"),
            F.array(remaining_km, speed_kmh, baseline_duration_s, directness).alias(
                "features"
            ),
        )
    )


def backtest_durations(sessions: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on flights that start before `cutoff` and predict the durations of the rest.

    A random forest predicts the ratio of the actual duration to the duration at the flight's initial speed.
    The label is log-transformed so that rare multi-day flights don't dominate the fit.
    """
    start = F.col("start_time")
    estimate = F.col("at_present_speed_s")
    features = array_to_vector("features")
    train_df = materialize(build_duration_features(sessions.filter(start < cutoff)))
    train_df = train_df.select(
        features.alias("features"), F.ln(F.col("duration_s") / estimate).alias("label")
    )
    test_df = build_duration_features(sessions.filter(start >= cutoff)).withColumn(
        "features", features
    )
    if not train_df.isEmpty():
        # Trees differ only in their feature subsets. Bootstrapping would make the model depend on the file layout.
        forest = RandomForestRegressor(
            numTrees=16,
            maxDepth=6,
            minInstancesPerNode=10,
            featureSubsetStrategy="0.5",
            bootstrap=False,
            seed=0,
        )
        test_df = forest.fit(train_df).transform(test_df)
        estimate = estimate * F.exp("prediction")
    return test_df.select("session_uuid", "duration_s", estimate.alias("predicted_s"))


def predict_flight_duration(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 5, 3, tzinfo=UTC),
) -> DataFrame:
    """Return predicted and actual durations for a dataset's flights from `cutoff` onwards, training on earlier ones."""
    return backtest_durations(read_table(spark, data_dir, "flight_sessions"), cutoff)
