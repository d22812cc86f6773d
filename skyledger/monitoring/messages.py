"""Payload schema profiling and message drop counts for the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.strict_json import (
    json_type,
    with_json_fields,
    shorten_json_numbers,
)
from skyledger.functions.times import utc_hour
from skyledger.operators.messages import PAYLOAD_SCHEMA, decode_reports, payload_text
from skyledger.operators.reports import has_position, width_violation
from skyledger.sources.dataset import read_table

# The JSON types that the decoder accepts for each column type.
EXPECTED_JSON_TYPES = {
    "string": ("string", "null"),
    "bigint": ("integer", "null"),
    "double": ("integer", "number", "null"),
}


def hourly_losses(messages: DataFrame) -> DataFrame:
    """Count the messages dropped at each processing step and the messages stored, per UTC hour."""
    drop_rules = {
        "unreadable": ~F.col("readable"),
        "no_position": ~has_position(),
        "no_key": F.col("icao24").isNull(),
        "too_wide": width_violation().isNotNull(),
    }
    outcome = F.coalesce(
        *[F.when(condition, name) for name, condition in drop_rules.items()],
        F.lit("stored"),
    )
    return (
        decode_reports(messages)
        .select(
            utc_hour(F.col("received_at")).alias("hour_start"), outcome.alias("fate")
        )
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("messages"),
            *[
                F.count_if(F.col("fate") == name).alias(name)
                for name in (*drop_rules, "stored")
            ],
        )
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Count readable payloads per top-level field name and JSON type, and flag whether the decoder expects it."""
    expected = [
        f"{type_name} {field.name}"
        for field in PAYLOAD_SCHEMA
        for type_name in EXPECTED_JSON_TYPES[field.dataType.simpleString()]
    ]
    field_types = F.transform(
        "fields",
        lambda field: F.struct(
            field["name"].alias("field_name"),
            json_type(field["value"]).alias("json_type"),
        ),
    )
    return (
        with_json_fields(messages, "fields", shorten_json_numbers(payload_text()))
        .select("seq", F.inline(F.array_distinct(field_types)))
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .withColumn(
            "expected", F.concat_ws(" ", "json_type", "field_name").isin(expected)
        )
    )


def message_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a dataset's topic messages by hour and processing outcome."""
    return hourly_losses(read_table(spark, data_dir, "topic_messages"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and types in a dataset's topic messages with the expected payload schema."""
    return profile_payload_fields(read_table(spark, data_dir, "topic_messages"))
