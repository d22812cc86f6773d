"""Batch jobs over the raw feeds: landed API responses and topic messages."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from skyledger.functions.times import utc_date, within_utc_day
from skyledger.operators.messages import decode_reports, payload_text, with_payload
from skyledger.operators.polls import (
    explode_states,
    parse_polls,
    poll_counts,
    project_reports,
)
from skyledger.operators.reports import has_position
from skyledger.plans.scratch import cached, new_scratch_path
from skyledger.schemas import POSITION_REPORTS, REPORT_FIELDS, TOPIC_MESSAGES
from skyledger.sources.dataset import read_table
from skyledger.sources.folders import BatchFolder
from skyledger.sources.landing import land_snapshots, read_snapshots
from skyledger.sources.store import TableStore

_ARRIVAL_DATE_FIELD = StructField("arrival_date", DateType())
ARCHIVE_SCHEMAS = {
    "reports": StructType([*POSITION_REPORTS, _ARRIVAL_DATE_FIELD]),
    "unreadable": StructType([*TOPIC_MESSAGES, _ARRIVAL_DATE_FIELD]),
}


def archive_messages(
    archive: TableStore, messages: DataFrame, day: date | None = None
) -> None:
    """Archive messages by arrival date, writing decoded rows to `reports` and malformed raw payloads to `unreadable`.

    Only the date partitions present in the input are overwritten. If `day` is given, only that day's
    messages are read.
    """
    if day:
        messages = messages.filter(within_utc_day(F.col("received_at"), day))
    is_readable = F.col("readable")
    decoded_df = decode_reports(messages).withColumns(
        {
            "arrival_date": utc_date(F.col("received_at")),
            "payload": F.when(~is_readable, F.col("payload")),
        }
    )
    with cached(decoded_df), archive.transaction() as txn:
        txn.create(ARCHIVE_SCHEMAS)
        days_by_table = {
            "reports": txn.replace_days(
                "reports", decoded_df.filter(is_readable), "arrival_date"
            ),
            "unreadable": txn.replace_days(
                "unreadable", decoded_df.filter(~is_readable), "arrival_date"
            ),
        }
        for table, days in days_by_table.items():
            txn.drop_parts(table, set.union(*days_by_table.values()) - days)


def classify_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's outcome, state vector count and count of vectors with a usable position."""
    return poll_counts(parse_polls(read_table(spark, data_dir, "api_polls")))


def unpack_state_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dataset's polls to a landing directory as JSON and parse them into typed, unfiltered reports."""
    landing_path = new_scratch_path(spark, "landing")
    land_snapshots(read_table(spark, data_dir, "api_polls"), landing_path)
    return project_reports(
        explode_states(parse_polls(read_snapshots(spark, landing_path)))
    )


def encode_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each distinct archived report to a message folder, then read back and decode the payloads."""
    topic = BatchFolder(spark, new_scratch_path(spark, "topic"), TOPIC_MESSAGES)
    topic.append(
        with_payload(read_table(spark, data_dir, "position_reports").distinct()),
        token="archive",
    )
    return decode_reports(topic.read()).select(
        "seq", payload_text().alias("payload"), *REPORT_FIELDS
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic message into its nine typed fields and a `readable` flag."""
    return decode_reports(read_table(spark, data_dir, "topic_messages")).select(
        "seq", "readable", *REPORT_FIELDS
    )


def archive_reports_by_day(
    spark: SparkSession,
    data_dir: str,
    reload_days: Sequence[date] = (date(2024, 5, 9),),
) -> DataFrame:
    """Archive a dataset's topic messages, reprocess `reload_days` and return report statistics per arrival date."""
    archive = TableStore(spark, new_scratch_path(spark, "archive"))
    messages = read_table(spark, data_dir, "topic_messages")
    archive_messages(archive, messages)
    for day in reload_days:
        archive_messages(archive, messages, day)
    return (
        archive.read("reports")
        .groupBy("arrival_date")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(has_position()).alias("positioned"),
            F.count_distinct("icao24").alias("aircraft"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
