"""Filtering, cleaning and counting of position reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import in_box, is_nonzero, on_globe
from skyledger.functions.numbers import to_kmh
from skyledger.functions.text import clean_callsign, strip_whitespace
from skyledger.functions.times import period_number
from skyledger.rules import (
    CALLSIGN_WIDTH,
    COUNTRY_WIDTH,
    HOME_BOX,
    KEY_WIDTH,
    LATENESS_S,
    POLL_INTERVAL_S,
    Box,
)


def has_position() -> Column:
    """Check whether both coordinates are non-null. Zero and NaN count as present."""
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def drop_nulls(reports: DataFrame, *fields: str) -> DataFrame:
    """Drop reports with a null in any of the given fields. Unlike `dropna`, this keeps NaN."""
    for field in fields:
        reports = reports.filter(F.col(field).isNotNull())
    return reports


def drop_null_positions(reports: DataFrame) -> DataFrame:
    """Drop reports with a null coordinate, which also removes malformed messages."""
    return reports.filter(has_position())


def drop_zero_positions(reports: DataFrame) -> DataFrame:
    """Drop reports with a null or zero coordinate."""
    return reports.filter(is_nonzero(F.col("latitude"), F.col("longitude")))


def drop_unmappable(reports: DataFrame) -> DataFrame:
    """Keep reports whose coordinates are non-zero and within the valid latitude and longitude ranges."""
    return drop_zero_positions(reports).filter(
        on_globe(F.col("latitude"), F.col("longitude"))
    )


def drop_unkeyed(reports: DataFrame) -> DataFrame:
    """Drop reports with a null transponder code (`icao24`). Empty strings are kept."""
    return drop_nulls(reports, "icao24")


def is_timely(lateness_s: int = LATENESS_S) -> Column:
    """Check whether a report arrived at most `lateness_s` after its event time; null if it has no timestamp."""
    return F.col("time_position") >= F.unix_seconds("received_at") - lateness_s


def drop_late(reports: DataFrame, lateness_s: int = LATENESS_S) -> DataFrame:
    """Keep reports that arrived within the allowed lateness."""
    return reports.filter(is_timely(lateness_s))


def within_box(reports: DataFrame, box: Box = HOME_BOX) -> DataFrame:
    """Keep reports inside a bounding box, including its boundary."""
    return reports.filter(in_box(F.col("latitude"), F.col("longitude"), box))


def deduplicate_reports(reports: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `seq` and the given columns, deduplicated. Rows with the same `seq` are replays of one report."""
    return reports.select("seq", *columns).distinct()


def clean_callsigns(reports: DataFrame) -> DataFrame:
    """Trim whitespace from call signs and convert empty ones to null."""
    return reports.withColumn("callsign", clean_callsign(F.col("callsign")))


def with_speed_kmh(reports: DataFrame) -> DataFrame:
    """Add `velocity_kmh`."""
    return reports.withColumn("velocity_kmh", to_kmh(F.col("velocity")))


def text_length_limits() -> dict[str, tuple[Column, int]]:
    """Map each column width violation reason to its length expression and maximum length."""
    # Trimming is expensive, so skip it for call signs that are already within the limit.
    long_callsign = F.when(
        F.length("callsign") > CALLSIGN_WIDTH, strip_whitespace(F.col("callsign"))
    )
    return {
        "key_too_long": (F.length("icao24"), KEY_WIDTH),
        "country_too_long": (F.length("origin_country"), COUNTRY_WIDTH),
        "callsign_too_long": (F.length(long_callsign), CALLSIGN_WIDTH),
    }


def width_violation(*reasons: str) -> Column:
    """Return the first of the given width checks that a report fails, or null. Runs all checks by default."""
    limits = text_length_limits()
    return F.coalesce(
        *[F.when(limits[name][0] > limits[name][1], name) for name in reasons or limits]
    )


def storage_width_violation() -> Column:
    """Return the column width violation that storing a report would cause, or null.

    A report with a null `icao24` never produces a status row, so its call sign is not checked.
    """
    dimension_violation = width_violation("key_too_long", "country_too_long")
    return F.when(F.col("icao24").isNull(), dimension_violation).otherwise(
        width_violation()
    )


def split_by_width_limits(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reports into valid and rejected rows by column width limits. Rejected rows get a `reason`."""
    reason = width_violation()
    return reports.filter(reason.isNull()), reports.filter(
        reason.isNotNull()
    ).withColumn("reason", reason)


def storable_reports(reports: DataFrame) -> DataFrame:
    """Return reports for the live tables: non-null position and key, within width limits, call signs cleaned."""
    valid_reports, _ = split_by_width_limits(drop_unkeyed(drop_null_positions(reports)))
    return clean_callsigns(valid_reports)


def with_problems(reports: DataFrame) -> DataFrame:
    """Add `problems`, an array of failed publish or storage checks, each with a `reason` and optional `text_length`."""
    null_length = F.lit(None).cast("int")
    checks = [
        ("null_position", ~has_position(), null_length),
        (
            "zero_position",
            (F.col("latitude") == 0) | (F.col("longitude") == 0),
            null_length,
        ),
        ("null_key", F.col("icao24").isNull(), null_length),
        *[
            (reason, length > limit, length)
            for reason, (length, limit) in text_length_limits().items()
        ],
    ]
    violations = [
        F.when(
            condition,
            F.struct(F.lit(reason).alias("reason"), length.alias("text_length")),
        )
        for reason, condition, length in checks
    ]
    return reports.withColumn("problems", F.array_compact(F.array(*violations)))


def with_batch_no(reports: DataFrame, batch_s: int = POLL_INTERVAL_S) -> DataFrame:
    """Add `batch_no`, the processing batch that an archived report arrived in."""
    return reports.withColumn("batch_no", period_number(F.col("received_at"), batch_s))


def count_reports_per_batch(reports: DataFrame) -> DataFrame:
    """Count reports per `batch_no`.

    `arrived` counts all rows, `received` those with a position, `stored` those with a position and a key,
    and `aircraft` the distinct keys among the stored rows.
    """
    stored_key = F.when(has_position(), F.col("icao24"))
    return reports.groupBy("batch_no").agg(
        F.count("*").alias("arrived"),
        F.count_if(has_position()).alias("received"),
        F.count(stored_key).alias("stored"),
        F.count_distinct(stored_key).alias("aircraft"),
    )


def deduplicate_points(reports: DataFrame) -> DataFrame:
    """Deduplicate by aircraft and second, keeping the first delivery and flagging conflicting values."""
    value_cols = ["latitude", "longitude", "altitude", "velocity"]
    deliveries = (
        drop_nulls(reports, "icao24", "time_position")
        .groupBy("icao24", "time_position", "seq", *value_cols)
        .agg(F.count("*").alias("copies"))
    )
    conflict_flags = [
        ~F.min(name).eqNullSafe(F.max(name))
        | F.count(name).between(1, F.count("*") - 1)
        for name in value_cols
    ]
    return deliveries.groupBy("icao24", "time_position").agg(
        F.min("seq").alias("seq"),
        *[F.min_by(name, "seq").alias(name) for name in value_cols],
        F.sum("copies").alias("row_count"),
        F.count("*").alias("deliveries"),
        F.greatest(*conflict_flags).alias("conflicting"),
    )
