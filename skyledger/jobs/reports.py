"""Batch jobs that clean, validate and sample archived reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.aircraft import get_first_sightings
from skyledger.operators.boxes import match_boxes
from skyledger.operators.reports import (
    deduplicate_points,
    count_reports_per_batch,
    deduplicate_reports,
    drop_unkeyed,
    drop_zero_positions,
    storable_reports,
    with_batch_no,
    with_problems,
    with_speed_kmh,
)
from skyledger.plans.joins import join_lookup
from skyledger.plans.ordering import (
    RowOrder,
    group_sum,
    sum_before,
    with_window_lookups,
)
from skyledger.plans.scratch import materialize, new_scratch_path
from skyledger.rules import UNKNOWN_COUNTRY
from skyledger.schemas import REPORT_FIELDS
from skyledger.sources.dataset import read_table


def quarantine_invalid_reports(reports: DataFrame, path: str) -> DataFrame:
    """Write distinct reports to the `verdict=accepted` partition, or to `verdict=rejected` with their `problems`.

    Both partitions are written in a single pass. The returned DataFrame reads them back.
    """
    verdict = F.when(F.array_size("problems") > 0, "rejected").otherwise("accepted")
    validated_df = with_problems(reports.distinct()).withColumn("verdict", verdict)
    validated_df.write.partitionBy("verdict").parquet(path)
    return reports.sparkSession.read.schema(validated_df.schema).parquet(path)


def sample_aircraft_by_country(
    reports: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Sample 1/`downsample_factor` of each country's aircraft, rounded up, with `stratum` and sampling `weight`.

    Aircraft are selected by a hash of `icao24`, so the sample is independent of row order and report counts.
    """
    aircraft = get_first_sightings(drop_unkeyed(reports)).select(
        "icao24",
        F.coalesce("origin_country", F.lit(UNKNOWN_COUNTRY)).alias("stratum"),
        F.xxhash64("icao24", F.lit(seed)).alias("lot"),
    )
    # Hashes are uniformly distributed, so their top ten bits split each country into evenly sized blocks.
    order = RowOrder(["stratum"], ["lot", "icao24"], block=F.shiftright("lot", 54))
    ranked_df = with_window_lookups(
        aircraft, order, drawn_before=sum_before(F.lit(1)), fleet=group_sum(F.lit(1))
    )
    sample_size = F.ceil(F.col("fleet") / downsample_factor)
    sampled_aircraft = ranked_df.filter(F.col("drawn_before") < sample_size)
    return sampled_aircraft.select(
        "icao24", "stratum", (F.col("fleet") / sample_size).alias("weight")
    )


def write_track_sample(
    reports: DataFrame, path: str, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Write all distinct reports of the sampled aircraft, with stratum and weight, and read them back."""
    sampled_aircraft = materialize(
        sample_aircraft_by_country(reports, downsample_factor, seed)
    )
    sampled_reports = join_lookup(
        reports, sampled_aircraft, ["icao24"], spread_by="seq"
    ).distinct()
    sampled_reports.write.parquet(path)
    return reports.sparkSession.read.schema(sampled_reports.schema).parquet(path)


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated archived reports that are valid for both publishing and storage, with speed in km/h."""
    reports = storable_reports(
        drop_zero_positions(read_table(spark, data_dir, "position_reports"))
    )
    columns = ["velocity_kmh" if name == "velocity" else name for name in REPORT_FIELDS]
    return deduplicate_reports(with_speed_kmh(reports), *columns)


def quarantine_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive into accepted and rejected reports, and return one row per rejected report and reason."""
    validated_df = quarantine_invalid_reports(
        read_table(spark, data_dir, "position_reports"),
        new_scratch_path(spark, "reports"),
    )
    return (
        validated_df.filter(F.col("verdict") == "rejected")
        .select("seq", "received_at", F.inline("problems"))
        .select("seq", "reason", "received_at", "text_length")
    )


def reports_in_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join deduplicated archived reports to every watch box that contains their position."""
    columns = ["icao24", "latitude", "longitude"]
    reports = deduplicate_reports(
        read_table(spark, data_dir, "position_reports"), *columns
    )
    return match_boxes(reports, read_table(spark, data_dir, "watch_boxes"))


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the arrived, received and stored reports in each processing batch of the archive."""
    return count_reports_per_batch(
        with_batch_no(read_table(spark, data_dir, "position_reports"))
    )


def dedupe_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate replayed and resent reports in the archive, keeping one per aircraft and second."""
    return deduplicate_points(read_table(spark, data_dir, "position_reports"))


def sample_aircraft_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract full tracks for a 10% sample of aircraft, stratified by country, and return the sampled aircraft."""
    sampled_reports = write_track_sample(
        read_table(spark, data_dir, "position_reports"),
        new_scratch_path(spark, "sample"),
    )
    counts = sampled_reports.groupBy("icao24", "stratum", "weight").agg(
        F.count("*").alias("reports")
    )
    return counts.select("icao24", "stratum", "reports", "weight")
