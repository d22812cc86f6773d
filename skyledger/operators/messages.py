"""The wire format of the topic: one UTF-8 JSON object with nine fields per report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.strict_json import with_json_record
from skyledger.schemas import DOUBLE, REPORT_FIELDS, make_schema

# Maps each report field to its name in the payload.
WIRE_NAMES = {name: name for name in REPORT_FIELDS} | {"time_position": "timestamp"}

PAYLOAD_SCHEMA = make_schema(
    **{WIRE_NAMES[name]: dtype for name, dtype in REPORT_FIELDS.items()}
)


def payload_text() -> Column:
    """Decode a message's payload as a string, or return null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("payload").cast("string"))


def with_payload(reports: DataFrame) -> DataFrame:
    """Serialize each report to a binary JSON `payload` column, including null fields.

    JSON cannot represent NaN or infinity, so they are written as unquoted tokens, as in most JSON libraries.
    """
    fields = F.struct(
        *[F.col(name).alias(wire_name) for name, wire_name in WIRE_NAMES.items()]
    )
    json_text = F.to_json(fields, {"ignoreNullFields": "false"})
    double_cols = [name for name, dtype in REPORT_FIELDS.items() if dtype == DOUBLE]
    field_pattern = "|".join(WIRE_NAMES[name] for name in double_cols)
    unquoted = F.regexp_replace(
        json_text, f'("(?:{field_pattern})":)"(NaN|-?Infinity)"', "$1$2"
    )
    payload = F.when(
        F.greatest(*map(F.abs, double_cols)) >= float("inf"), unquoted
    ).otherwise(json_text)
    return reports.withColumn("payload", payload.cast("binary"))


def decode_reports(messages: DataFrame) -> DataFrame:
    """Parse message payloads, adding `readable` and the nine report fields. Malformed payloads never raise.

    All report fields of an unreadable message are null.
    """
    report = F.col("report")
    fields = {name: report[wire_name] for name, wire_name in WIRE_NAMES.items()}
    parsed = with_json_record(messages, "report", payload_text(), PAYLOAD_SCHEMA)
    return parsed.withColumns({"readable": report.isNotNull(), **fields}).drop("report")
