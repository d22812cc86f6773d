"""Consumer that archives topic messages beyond the broker's retention period."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.schemas import TOPIC_MESSAGES
from skyledger.sources.folders import BatchFolder
from skyledger.sources.topics import StartPosition, Topic
from skyledger.streaming.batches import Schedule, start_foreach_batch


def record_topic(
    spark: SparkSession,
    topic: Topic,
    path: str,
    schedule: Schedule,
    start: StartPosition = "latest",
) -> StreamingQuery:
    """Start a streaming query that archives a topic's messages to `path`, byte for byte."""
    archive = BatchFolder(spark, path, TOPIC_MESSAGES)
    messages = topic.subscribe(schedule.checkpoint, start)
    return start_foreach_batch(
        messages,
        schedule,
        lambda batch_df, batch_id: archive.append(batch_df, batch_id.token),
    )
