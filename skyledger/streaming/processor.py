"""Stream processor that upserts topic messages into the aircraft dimension and the live table."""

import logging
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from skyledger.jobs.delivery import LiveDatabase
from skyledger.jobs.live import upsert_reports, read_live_view
from skyledger.jobs.warehouse import create_tables
from skyledger.operators.messages import decode_reports
from skyledger.operators.reports import (
    storage_width_violation,
    drop_null_positions,
    drop_nulls,
    storable_reports,
)
from skyledger.operators.status import STATUS_FIELDS
from skyledger.rules import HOME_BOX, Box
from skyledger.schemas import LONG, POSITION_REPORTS, TEXT, make_schema
from skyledger.sources.folders import BatchFolder
from skyledger.sources.store import TableStore, Transaction
from skyledger.sources.topics import FolderTopic, StartPosition, Topic
from skyledger.streaming.batches import (
    BatchId,
    Schedule,
    commit_each_batch,
    start_foreach_batch,
)
from skyledger.streaming.producer import start_producer
from skyledger.streaming.recordings import Recording

log = logging.getLogger(__name__)

# How to handle a report that exceeds a column width: quarantine only that report, or skip its whole batch.
OnError = Literal["quarantine", "skip"]

SIDE_TABLES = {
    "rejected_reports": StructType([*POSITION_REPORTS, StructField("reason", TEXT)]),
    "batch_log": make_schema(
        stream=TEXT, batch_no=LONG, received=LONG, rejected=LONG, stored=LONG
    ),
}


def decode_positioned_reports(messages: DataFrame) -> DataFrame:
    """Decode topic messages into reports, dropping those that are malformed or have no position."""
    return drop_null_positions(decode_reports(messages)).select(*POSITION_REPORTS.names)


def _count_reports(reports: DataFrame) -> Row:
    """Count all reports, oversized reports, and the remaining reports that have a non-null key."""
    violation = storage_width_violation()
    is_storable = violation.isNull() & F.col("icao24").isNotNull()
    return reports.agg(
        F.count("*"), F.count(violation), F.count_if(is_storable)
    ).first()


def _find_oversized_reports(reports: DataFrame) -> DataFrame:
    return drop_nulls(reports.withColumn("reason", storage_width_violation()), "reason")


def apply_batch(
    tables: Transaction,
    reports: DataFrame,
    batch_id: BatchId,
    on_error: OnError = "quarantine",
) -> None:
    """Upsert one batch of positioned reports into the live tables. An empty batch writes nothing.

    Oversized reports are written to `rejected_reports` with a reason, and row counts to `batch_log`.
    """
    received_count, rejected_count, storable_count = _count_reports(reports)
    if not received_count:
        return
    stored_count = 0 if rejected_count and on_error == "skip" else storable_count
    tables.create(SIDE_TABLES)
    if rejected_count:
        tables.append("rejected_reports", _find_oversized_reports(reports))
    if stored_count:
        upsert_reports(tables, storable_reports(reports))
    log_entry = zip(
        SIDE_TABLES["batch_log"].names,
        (*batch_id, received_count, rejected_count, stored_count),
        strict=True,
    )
    single_row_df = tables.spark.range(0, 1, numPartitions=1)
    tables.append(
        "batch_log",
        single_row_df.select(*[F.lit(value).alias(name) for name, value in log_entry]),
    )
    log.info(
        "Batch %d: %d reports received, %d rejected, %d to store",
        batch_id.number,
        received_count,
        rejected_count,
        stored_count,
    )


def maintain_live_tables(
    reports: DataFrame,
    store: TableStore,
    schedule: Schedule,
    on_error: OnError = "quarantine",
) -> StreamingQuery:
    """Start a streaming query that upserts reports into a warehouse's dimension and live table."""
    return commit_each_batch(
        drop_null_positions(reports),
        schedule,
        store,
        partial(apply_batch, on_error=on_error),
    )


def maintain_live_database(
    reports: DataFrame,
    database: LiveDatabase,
    schedule: Schedule,
    quarantine_path: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that upserts reports into the two live tables of a relational database.

    Oversized reports are written with a reason to `quarantine_path`, by default under the checkpoint directory.
    """
    quarantine_path = quarantine_path or f"{schedule.checkpoint}/rejected_reports"
    quarantine_folder = BatchFolder(
        reports.sparkSession, quarantine_path, SIDE_TABLES["rejected_reports"]
    )

    def process_batch(batch_reports: DataFrame, batch_id: BatchId) -> None:
        received_count, rejected_count, stored_count = _count_reports(batch_reports)
        if rejected_count:
            quarantine_folder.append(
                _find_oversized_reports(batch_reports), batch_id.token
            )
        if stored_count:
            database.deliver(batch_reports)
        log.info(
            "Batch %d: %d reports received, %d rejected, %d stored",
            batch_id.number,
            received_count,
            rejected_count,
            stored_count,
        )

    return start_foreach_batch(drop_null_positions(reports), schedule, process_batch)


def start_processor(
    spark: SparkSession,
    topic: Topic,
    location: str,
    schedule: Schedule,
    start: StartPosition = "latest",
    on_error: OnError = "quarantine",
) -> StreamingQuery:
    """Start streaming a topic into the warehouse at `location`, creating the warehouse if needed."""
    reports = decode_positioned_reports(topic.subscribe(schedule.checkpoint, start))
    return maintain_live_tables(
        reports, create_tables(spark, location), schedule, on_error
    )


def run_tracker(
    spark: SparkSession,
    landing_path: str,
    topic: Topic,
    location: str,
    schedule: Schedule,
    box: Box | None = HOME_BOX,
) -> list[StreamingQuery]:
    """Start the producer and the processor, creating the warehouse if needed, and return both queries.

    On a run-once schedule, the processor starts after the producer has finished so that it misses no messages.
    """
    producer_schedule, processor_schedule = (
        schedule._replace(checkpoint=f"{schedule.checkpoint}/{job}")
        for job in ("producer", "processor")
    )
    producer = start_producer(
        spark, landing_path, topic, f"{location}/poll_log", producer_schedule, box
    )
    if schedule.interval_s is None:
        producer.awaitTermination()
    return [
        producer,
        start_processor(spark, topic, location, processor_schedule, start="earliest"),
    ]


def stream_topic_to_live_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the processor over a dataset's topic, starting from empty tables, and return the live view."""
    messages = Recording(spark, data_dir, "topic_messages")
    topic = FolderTopic(spark, messages.folder.path)
    messages.run(
        lambda: start_processor(
            spark, topic, messages.output, messages.schedule, start="earliest"
        )
    )
    return read_live_view(TableStore(spark, messages.output).snapshot())


def polls_to_live_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a dataset's polls through the producer, topic and processor, and return the live view."""
    polls = Recording(spark, data_dir, "api_polls")
    topic = FolderTopic(spark, f"{polls.workspace}/topic")
    polls.run(
        lambda: run_tracker(
            spark, polls.folder.path, topic, polls.output, polls.schedule
        )[-1]
    )
    view = read_live_view(TableStore(spark, polls.output).snapshot())
    return view.select("transponder_hex", "origin_country", *STATUS_FIELDS)
