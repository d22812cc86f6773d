"""The message topic between producer and processor, backed by Kafka or a shared directory."""

from collections.abc import Mapping
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.text import sender_key
from skyledger.plans.ordering import with_global_row_number
from skyledger.plans.scratch import cached
from skyledger.schemas import INT, LONG, TOPIC_MESSAGES, make_schema
from skyledger.sources.files import FileSystem
from skyledger.sources.folders import BatchFolder

DEFAULT_TOPIC = "flight_raw_data"

StartPosition = Literal["earliest", "latest"]

# Origin metadata sent alongside each payload. It determines the publish order.
ORIGIN_SCHEMA = make_schema(poll_id=LONG, vector_index=INT)


class Topic(Protocol):
    """An ordered log of messages."""

    def publish(self, messages: DataFrame, token: str) -> None:
        """Publish a batch of reports with `payload` and origin columns. Retries of a batch use the same token."""

    def subscribe(self, checkpoint: str, start: StartPosition = "latest") -> DataFrame:
        """Return a streaming DataFrame with `seq`, `received_at` and `payload` columns.

        `start` applies only to the first run. After that, the consumer resumes from its checkpoint.
        """


class FolderTopic:
    """A topic stored as Parquet batches in a shared directory, with exactly-once delivery."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = BatchFolder(
            spark, path, StructType([*TOPIC_MESSAGES, *ORIGIN_SCHEMA])
        )

    def publish(self, messages: DataFrame, token: str) -> None:
        """Append messages, assigning the next consecutive `seq` values in order of the origin columns."""
        with cached(messages.select("payload", *ORIGIN_SCHEMA.names)) as outgoing_df:
            if not outgoing_df.isEmpty():
                next_seq = F.coalesce(
                    self.folder.read_newest().agg(F.max("seq") + 1).scalar(), F.lit(0)
                )
                numbered_df = with_global_row_number(
                    outgoing_df, "seq", ORIGIN_SCHEMA.names, next_seq
                )
                self.folder.append(
                    numbered_df.withColumn("received_at", F.current_timestamp()), token
                )

    def subscribe(self, checkpoint: str, start: StartPosition = "latest") -> DataFrame:
        """Stream from the directory. The starting offset is saved in the checkpoint before any data is read."""
        fs = FileSystem(self.folder.spark, checkpoint)
        offset_path = f"{checkpoint}/subscribed_after"
        if not fs.exists(offset_path):
            fs.publish_text(
                offset_path,
                str(self.folder.newest_number() if start == "latest" else 0),
            )
        return self.folder.stream(after=int(fs.read_text(offset_path))).select(
            *TOPIC_MESSAGES.names
        )


class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector on the classpath."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def publish(self, messages: DataFrame, token: str) -> None:
        """Publish messages. Retries produce duplicates, which is safe because live table upserts are idempotent."""
        writer = to_kafka_records(messages).write.format("kafka").mode("append")
        writer.options(**self.options, topic=self.name).save()

    def subscribe(self, checkpoint: str, start: StartPosition = "latest") -> DataFrame:
        """Stream from the topic. The connector stores its offsets in the query's checkpoint."""
        reader = self.spark.readStream.format("kafka")
        return from_kafka_records(
            reader.options(
                **self.options, subscribe=self.name, startingOffsets=start
            ).load()
        )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records keyed by aircraft and sorted per key, as Kafka only preserves per-key order.

    The factory-default transponder code is split by call sign to avoid a skewed task and a hot topic partition.
    """
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in ORIGIN_SCHEMA.names
    ]
    return (
        messages.withColumn("key", sender_key(F.col("icao24"), F.col("callsign")))
        .repartition(F.coalesce("key", F.col("poll_id").cast("string")))
        .sortWithinPartitions(*ORIGIN_SCHEMA.names)
        .select(
            "key", F.col("payload").alias("value"), F.array(*headers).alias("headers")
        )
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, with arrival order defined by broker timestamp, partition and offset.

    These don't fit in one long, so `seq` is a struct. `start_foreach_batch` converts it to a number.
    """
    return records.select(
        F.struct(
            F.unix_micros("timestamp").alias("micros"), "partition", "offset"
        ).alias("seq"),
        F.col("timestamp").alias("received_at"),
        F.col("value").alias("payload"),
    )
