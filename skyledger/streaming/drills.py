"""Recovery drills that replay a recorded feed through a streaming query while injecting failures.

They verify that a restart causes no data loss or duplicates on a given cluster and file system.
"""

from datetime import UTC, date, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import utc_date
from skyledger.jobs.live import read_live_view
from skyledger.jobs.warehouse import create_tables
from skyledger.operators.aircraft import max_aircraft_id
from skyledger.operators.status import STATUS_FIELDS
from skyledger.plans.scratch import new_scratch_path
from skyledger.schemas import TOPIC_MESSAGES
from skyledger.sources.dataset import read_table
from skyledger.sources.folders import BatchFolder
from skyledger.sources.replay import Replay
from skyledger.sources.store import TableStore, Transaction
from skyledger.sources.topics import FolderTopic
from skyledger.streaming.batches import Schedule
from skyledger.streaming.processor import maintain_live_tables
from skyledger.streaming.recorder import record_topic
from skyledger.streaming.recordings import Recording


class PlannedCrash(Exception):
    """Raised to deliberately fail a streaming query."""


class _DoomedTransaction(Transaction):
    def replace(self, table: str, rows: DataFrame) -> None:
        if table == "live_status":
            raise PlannedCrash
        super().replace(table, rows)


class _FailingStore(TableStore):
    transaction_type = _DoomedTransaction


def crash_between_writes(
    reports: DataFrame, store: TableStore, schedule: Schedule
) -> None:
    """Run the processor's next batch and inject a failure between the aircraft write and the status write."""
    committed_paths = store.snapshot().folders()
    try:
        maintain_live_tables(
            reports, _FailingStore(store.spark, store.location), schedule
        ).awaitTermination()
    except StreamingQueryException as exc:
        if PlannedCrash.__name__ not in str(exc):
            raise
    if store.snapshot().folders() != committed_paths:
        raise RuntimeError("Readers can see a batch that was never committed")


def resume_live_tables_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the processor on copies of a dataset's live tables, crash it mid-transaction, and resume to completion."""
    feed = Recording(spark, data_dir, "position_reports", min_slices=3)
    store = create_tables(spark, feed.output)
    with store.transaction() as tables:
        for name in ("dim_aircrafts", "live_status"):
            tables.replace(name, read_table(spark, data_dir, name))
    is_new = F.col("aircraft_id") > max_aircraft_id(store.read("dim_aircrafts"))

    feed.replay.release(through=0)
    maintain_live_tables(feed.folder.stream(), store, feed.schedule).awaitTermination()
    feed.replay.release(through=1)
    crash_between_writes(feed.folder.stream(), store, feed.schedule)
    feed.play(lambda reports: maintain_live_tables(reports, store, feed.schedule))

    live_view = read_live_view(store.snapshot())
    return live_view.select(
        "transponder_hex", is_new.alias("is_new"), "origin_country", *STATUS_FIELDS
    )


def subscribe_from_latest(
    spark: SparkSession,
    data_dir: str,
    subscribed_at: datetime = datetime(2024, 5, 8, tzinfo=UTC),
    outage_date: date = date(2024, 5, 10),
) -> DataFrame:
    """Return the messages delivered to a consumer that subscribes to a dataset's topic late and has a one-day outage."""
    received_at = F.col("received_at")
    scratch_dir = new_scratch_path(spark, "subscription")
    backlog, running, outage, restarted = range(4)
    phase = (
        F.when(received_at < subscribed_at, backlog)
        .when(utc_date(received_at) < outage_date, running)
        .when(utc_date(received_at) == outage_date, outage)
        .otherwise(restarted)
    )
    topic = FolderTopic(spark, f"{scratch_dir}/topic")
    schedule = Schedule(f"{scratch_dir}/checkpoint", interval_s=0)
    replay = Replay(read_table(spark, data_dir, "topic_messages"), topic.folder, phase)
    for offline_phase, online_phase in ((backlog, running), (outage, restarted)):
        replay.release(through=offline_phase)
        consumer = record_topic(spark, topic, f"{scratch_dir}/delivered", schedule)
        try:
            replay.release(through=online_phase)
            consumer.processAllAvailable()
        finally:
            consumer.stop()
    delivered_df = BatchFolder(spark, f"{scratch_dir}/delivered", TOPIC_MESSAGES).read()
    return delivered_df.select(
        "seq", "received_at", F.octet_length("payload").alias("payload_bytes")
    )
