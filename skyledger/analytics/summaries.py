"""Low-cost aggregates over the full archive: mergeable sketches and heavy-hitter transponder codes."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import is_finite, to_kmh
from skyledger.functions.times import utc_date, utc_hour, utc_midnight
from skyledger.operators.reports import drop_unkeyed, drop_nulls
from skyledger.plans.scratch import new_scratch_path
from skyledger.sources.dataset import read_table

# 2^14 HyperLogLog registers take about 8 KB and give a standard error below 1%.
SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def hourly_sketches(reports: DataFrame) -> DataFrame:
    """Compute a HyperLogLog `sketch` of the transponder codes and the exact `row_count` per UTC hour."""
    # Hash the codes first because the sketch ignores empty strings, which are valid codes.
    sketch = F.hll_sketch_agg(F.xxhash64("icao24"), SKETCH_BITS)
    by_hour = drop_unkeyed(reports).groupBy(
        utc_hour(F.col("received_at")).alias("hour")
    )
    return by_hour.agg(sketch.alias("sketch"), F.count("*").alias("row_count"))


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft counts per hour, per day and overall, using only the hourly sketches."""
    grain = (
        F.when(F.grouping("hour") == 0, "hour")
        .when(F.grouping("day") == 0, "day")
        .otherwise("all")
    )
    # A sketch's estimate depends on input order until it is merged with another full sketch.
    # A self-union adds no values and makes the estimate deterministic for a given set of codes.
    merged_sketch = F.hll_union(F.hll_union_agg("sketch"), F.hll_union_agg("sketch"))
    return (
        sketches.withColumns(
            dict.fromkeys(["day", "first_day"], utc_midnight(F.col("hour")))
        )
        .rollup("day", "hour")
        .agg(
            grain.alias("grain"),
            F.coalesce("hour", "day", F.min("first_day")).alias("period_start"),
            F.hll_sketch_estimate(merged_sketch).alias("aircraft_estimate"),
            F.sum("row_count").alias("row_count"),
        )
        .drop("day", "hour")
    )


def country_quantiles(reports: DataFrame) -> DataFrame:
    """Compute approximate speed and altitude quantiles per country, ignoring non-finite values."""
    metrics = {"speed_kmh": to_kmh(F.col("velocity")), "altitude_m": F.col("altitude")}
    summaries = []
    for name, value in metrics.items():
        finite_value = F.when(is_finite(value), value)
        estimates = F.percentile_approx(
            finite_value, list(QUANTILES.values()), QUANTILE_ACCURACY
        )
        quantiles = [
            estimates[index].alias(label) for index, label in enumerate(QUANTILES)
        ]
        summaries.append(
            F.struct(
                F.lit(name).alias("metric"),
                F.count(finite_value).alias("value_count"),
                *quantiles
            )
        )
    return (
        drop_nulls(reports, "origin_country")
        .groupBy("origin_country")
        .agg(F.array(*summaries).alias("metrics"))
        .select("origin_country", F.inline("metrics"))
        .filter(F.col("value_count") > 0)
    )


def find_heavy_hitter_codes(reports: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find transponder codes that account for at least `min_percent` percent of a UTC day's rows. Counts are exact.

    At most 100 / `min_percent` codes can reach that share, so each task emits only that many top codes per day.
    """
    row_count = F.col("rows_estimate")
    dated_reports = drop_unkeyed(reports).select(
        utc_date(F.col("received_at")).alias("arrival_date"), "icao24"
    )
    counts = dated_reports.groupBy("arrival_date", "icao24").agg(
        F.count("*").alias("rows_estimate")
    )
    return (
        counts.withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("arrival_date").orderBy(row_count.desc())
            ),
        )
        .filter(F.col("place") <= math.ceil(100 / min_percent))
        .join(
            counts.groupBy("arrival_date").agg(F.sum(row_count).alias("day_rows")),
            "arrival_date",
        )
        .filter(row_count * 100 >= F.col("day_rows") * min_percent)
        .drop("place")
    )


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dataset's hourly sketches to Parquet and estimate distinct aircraft from the stored sketches."""
    path = new_scratch_path(spark, "sketches")
    sketches = hourly_sketches(read_table(spark, data_dir, "position_reports"))
    sketches.write.parquet(path)
    return estimate_distinct_aircraft(spark.read.schema(sketches.schema).parquet(path))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate speed and altitude percentiles for each country in a dataset."""
    return country_quantiles(read_table(spark, data_dir, "position_reports"))


def heavy_transponders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's heavy-hitter transponder codes, such as factory defaults shared by many aircraft."""
    return find_heavy_hitter_codes(read_table(spark, data_dir, "position_reports"))
