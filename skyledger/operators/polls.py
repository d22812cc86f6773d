"""Parse position service responses into position reports, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import in_box, is_nonzero
from skyledger.functions.strict_json import (
    json_elements,
    last_field_value,
    with_json_fields,
)
from skyledger.operators.reports import clean_callsigns, drop_zero_positions, within_box
from skyledger.rules import Box
from skyledger.schemas import REPORT_FIELDS

# Array index of each report field in a state vector.
VECTOR_FIELD_INDEXES = {
    "icao24": 0,
    "callsign": 1,
    "origin_country": 2,
    "time_position": 3,
    "longitude": 5,
    "latitude": 6,
    "altitude": 7,
    "velocity": 9,
    "true_track": 10,
}

HTTP_OK = 200
HTTP_RATE_LIMITED = 429


def vector_field(vector: Column, name: str) -> Column:
    """Extract a report field from a state vector, or null if the element is missing or cannot be cast."""
    # Casting via string prevents coercing booleans to numbers and fractional values to timestamps.
    return F.try_variant_get(
        vector, f"$[{VECTOR_FIELD_INDEXES[name]}]", "string"
    ).try_cast(REPORT_FIELDS[name])


def parse_polls(snapshots: DataFrame) -> DataFrame:
    """Parse each poll's body, replacing it with `answered`, `outcome` and a `vectors` array.

    `answered` is true if the status is 200 and the body is a JSON object. The outcome is `ok`, `empty`,
    `rate_limited`, `http_error` or `failed`, and only `ok` polls have any vectors.
    """
    status = F.col("status_code")
    document = F.col("document")
    states = F.col("states")
    outcome = (
        F.when(status == HTTP_RATE_LIMITED, "rate_limited")
        .when(status != HTTP_OK, "http_error")
        .when(document.isNull(), "failed")
        .when(F.array_size("vectors") > 0, "ok")
        .when(
            F.col("vectors").isNotNull() | states.isNull() | F.is_variant_null(states),
            "empty",
        )
        .otherwise("failed")
    )
    return (
        with_json_fields(
            snapshots, "document", F.when(status == HTTP_OK, F.col("body"))
        )
        .withColumn("states", last_field_value(document, "states"))
        .withColumn("vectors", json_elements(states))
        .withColumns({"answered": document.isNotNull(), "outcome": outcome})
        .drop("body", "document", "states")
    )


def explode_states(polls: DataFrame) -> DataFrame:
    """Explode parsed polls into one row per state vector, with a zero-based `vector_index`."""
    return polls.select(
        "poll_id", F.posexplode("vectors").alias("vector_index", "vector")
    )


def project_reports(vectors: DataFrame) -> DataFrame:
    """Replace each vector with its `slot_count` and the nine typed report fields."""
    vector = F.col("vector")
    fields = {name: vector_field(vector, name) for name in REPORT_FIELDS}
    return vectors.withColumns(
        {"slot_count": F.array_size(json_elements(vector)), **fields}
    ).drop("vector")


def publishable_reports(polls: DataFrame, box: Box | None) -> DataFrame:
    """Return the reports the producer publishes: non-zero positions, within `box` if given, call signs cleaned."""
    reports = drop_zero_positions(project_reports(explode_states(polls)))
    return clean_callsigns(within_box(reports, box) if box else reports)


def poll_counts(polls: DataFrame, box: Box | None = None) -> DataFrame:
    """Return each parsed poll's outcome, its number of `vectors` and how many of them are `published`.

    A vector counts as published if both its coordinates are non-zero JSON numbers, within `box` if given.
    """

    def is_published(vector: Column) -> Column:
        lat = vector_field(vector, "latitude")
        lon = vector_field(vector, "longitude")
        # Detect string-typed coordinates: strings are the only JSON values that can be cast to binary.
        string_coords = [
            F.try_variant_get(vector, f"$[{VECTOR_FIELD_INDEXES[name]}]", "binary")
            for name in ("latitude", "longitude")
        ]
        has_valid_position = is_nonzero(lat, lon) & F.coalesce(*string_coords).isNull()
        return has_valid_position & in_box(lat, lon, box) if box else has_valid_position

    def size_or_zero(array_col: Column) -> Column:
        return F.coalesce(F.array_size(array_col), F.lit(0)).cast("long")

    return polls.select(
        "poll_id",
        "status_code",
        "outcome",
        size_or_zero(F.col("vectors")).alias("vectors"),
        size_or_zero(F.filter("vectors", is_published)).alias("published"),
    )
