"""The landing directory, where a poller writes position service responses as JSON Lines."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import API_POLLS


def land_snapshots(polls: DataFrame, path: str) -> None:
    """Write polls to a new landing directory."""
    polls.select(*API_POLLS.names).write.json(path)


def read_snapshots(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read a landing directory recursively, in batch or streaming mode.

    A malformed JSON line produces an all-null row, which is treated as a poll without a response.
    """
    reader = spark.readStream if streaming else spark.read
    return reader.schema(API_POLLS).option("recursiveFileLookup", True).json(path)
