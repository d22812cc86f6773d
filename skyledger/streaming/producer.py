"""Producer that reads landed position API responses and publishes one message per aircraft per poll."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.messages import decode_reports, with_payload
from skyledger.operators.polls import parse_polls, poll_counts, publishable_reports
from skyledger.rules import HOME_BOX, Box
from skyledger.schemas import INT, LONG, REPORT_FIELDS, TEXT, make_schema
from skyledger.sources.folders import BatchFolder
from skyledger.sources.landing import read_snapshots
from skyledger.sources.topics import ORIGIN_SCHEMA, FolderTopic, Topic
from skyledger.streaming.batches import BatchId, Schedule, start_foreach_batch
from skyledger.streaming.recordings import Recording

POLL_LOG = make_schema(
    poll_id=LONG, status_code=INT, outcome=TEXT, vectors=LONG, published=LONG
)


def start_producer(
    spark: SparkSession,
    landing_path: str,
    topic: Topic,
    poll_log_path: str,
    schedule: Schedule,
    box: Box | None = HOME_BOX,
) -> StreamingQuery:
    """Start a streaming query that reads a landing directory and publishes the reports inside `box`.

    Each poll's outcome and message count are written to `poll_log_path`. Failed, rate-limited or
    malformed polls produce no messages and never fail the job.
    """
    log_folder = BatchFolder(spark, poll_log_path, POLL_LOG)

    def process_batch(polls: DataFrame, batch_id: BatchId) -> None:
        topic.publish(with_payload(publishable_reports(polls, box)), batch_id.token)
        log_folder.append(poll_counts(polls, box), batch_id.token)

    return start_foreach_batch(
        parse_polls(read_snapshots(spark, landing_path, streaming=True)),
        schedule,
        process_batch,
    )


def stream_polls_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer over a dataset's polls, then read the topic back and decode it."""
    polls = Recording(spark, data_dir, "api_polls")
    topic = FolderTopic(spark, polls.output)
    poll_log_path = f"{polls.workspace}/poll_log"
    polls.run(
        lambda: start_producer(
            spark, polls.folder.path, topic, poll_log_path, polls.schedule
        )
    )
    return decode_reports(topic.folder.read()).select(
        *ORIGIN_SCHEMA.names, *REPORT_FIELDS
    )
