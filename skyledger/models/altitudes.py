"""Impute missing altitudes.

Altitudes are interpolated from the aircraft's nearest known values in time, with a regression correction based on
the correlation between speed and altitude. Reports without known values fall back to the median for their speed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import clamp, grid_index
from skyledger.functions.text import sender_key
from skyledger.models.regression import fit_linear
from skyledger.operators.reports import deduplicate_reports, drop_nulls
from skyledger.operators.tracks import with_neighbours
from skyledger.plans.scratch import materialize
from skyledger.rules import ALTITUDE_RANGE_M, MAX_VELOCITY
from skyledger.sources.dataset import read_table

SPEED_BAND = 5.0


def _interpolate_from_neighbours(col_name: str) -> Column:
    """Linearly interpolate between the previous and next points. If only one exists, use its value."""
    before, after = F.col("previous"), F.col("next")
    fraction = (F.col("time_position") - before["time_position"]) / (
        after["time_position"] - before["time_position"]
    )
    return F.coalesce(
        before[col_name] + (after[col_name] - before[col_name]) * fraction,
        before[col_name],
        after[col_name],
    )


def _build_neighbour_estimates(reports: DataFrame) -> DataFrame:
    """Return any observed `height` and `pace` per aircraft and second, with estimates from neighbouring seconds."""
    known_first = F.struct(F.col("known").isNull(), "seq")
    per_second = reports.groupBy("icao24", "time_position").agg(
        F.min_by("known", known_first).alias("height"),
        F.min_by("speed", known_first).alias("pace"),
    )
    return with_neighbours(per_second, among=F.col("height").isNotNull()).select(
        *per_second.columns,
        _interpolate_from_neighbours("height").alias("expected_height"),
        _interpolate_from_neighbours("pace").alias("expected_pace"),
    )


def _median_altitude_for_speed(per_second: DataFrame) -> Column:
    """Build an expression that looks up the median altitude for `speed`, with one entry per speed bucket."""
    bucket = F.coalesce(grid_index(F.col("speed"), SPEED_BAND), F.lit(-1))
    observed = drop_nulls(per_second, "height").withColumnRenamed("pace", "speed")
    medians = dict(
        observed.rollup(bucket).agg(F.percentile_approx("height", 0.5, 1000)).collect()
    )
    global_median = medians.pop(None, 0.0)
    bucket_medians = [
        medians.get(index, global_median)
        for index in range(-1, int(MAX_VELOCITY / SPEED_BAND) + 1)
    ]
    return F.lit(bucket_medians)[(bucket + 1).cast("int")]


def estimate_altitudes(reports: DataFrame, held_out: Column) -> DataFrame:
    """Return a `predicted_altitude` for each missing or held-out altitude. Held-out values are never used to predict."""
    altitude = F.col("altitude")
    velocity = F.col("velocity")
    icao24 = F.col("icao24")
    is_held_out = altitude.isNotNull() & held_out
    masked = drop_nulls(reports, "icao24", "time_position").select(
        "seq",
        icao24.alias("code"),
        sender_key(icao24, F.col("callsign")).alias("icao24"),
        "time_position",
        altitude,
        is_held_out.alias("held_out"),
        F.when(~is_held_out & altitude.between(*ALTITUDE_RANGE_M), altitude).alias(
            "known"
        ),
        F.when(velocity.between(0, MAX_VELOCITY), velocity).alias("speed"),
    )
    per_second = materialize(_build_neighbour_estimates(masked))

    speed_residual = F.coalesce(F.col("speed") - F.col("expected_pace"), F.lit(0.0))
    # Soft-threshold the residual: small speed changes are noise in level flight and don't predict altitude.
    thresholded_residual = speed_residual - clamp(
        speed_residual, -SPEED_BAND, SPEED_BAND
    )
    train_df = drop_nulls(per_second, "height", "expected_height").withColumnRenamed(
        "pace", "speed"
    )
    correction = fit_linear(
        train_df, [thresholded_residual], F.col("height") - F.col("expected_height")
    )
    corrected = F.col("expected_height") + F.when(
        thresholded_residual != 0, correction
    ).otherwise(0.0)
    prediction = F.coalesce("height", corrected, _median_altitude_for_speed(per_second))

    to_impute = deduplicate_reports(
        masked.filter(F.col("held_out") | altitude.isNull()), *masked.columns[1:]
    )
    return to_impute.join(per_second, ["icao24", "time_position"]).select(
        "seq",
        F.col("code").alias("icao24"),
        "held_out",
        altitude,
        prediction.alias("predicted_altitude"),
    )


def impute_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a dataset's missing altitudes, and predict a 10% holdout of the known ones for evaluation."""
    return estimate_altitudes(
        read_table(spark, data_dir, "position_reports"), held_out=F.col("seq") % 10 == 0
    )
