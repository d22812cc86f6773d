"""An append-only directory of batches that any Spark job can read in batch or streaming mode."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.sources.dataset import empty_table
from skyledger.sources.files import FileSystem


class BatchFolder:
    """Stores each batch in a `batch-<number>` subdirectory. Supports one writer at a time.

    A batch is written to a hidden staging path and then renamed, so its files become visible atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format
        self.files = FileSystem(spark, path)
        self._newest_known = 0

    def append(self, df: DataFrame, token: str) -> None:
        """Append a batch, skipping it as a retry if the latest batch has the same idempotency token."""
        if not self.files.exists(f"{self._batch_path(self.newest_number())}/_{token}"):
            staging_path = self.draft_path()
            df.select(*self.schema.names).write.format(self.file_format).save(
                staging_path
            )
            self.files.make_folder(f"{staging_path}/_{token}")
            self.publish(staging_path)

    def draft_path(self) -> str:
        """Return a hidden staging path for writing files before they are published."""
        return self.files.fresh_path(f"{self.path}/_drafts")

    def publish(self, staging_path: str) -> None:
        """Commit a fully written staging directory as the next batch."""
        self.files.publish(staging_path, self._batch_path(self.newest_number() + 1))

    def newest_number(self) -> int:
        """Return the latest batch number, or 0 if there are no batches."""
        self._newest_known = self.files.last_number(
            self._batch_path, self._newest_known
        )
        return self._newest_known

    def read(self) -> DataFrame:
        """Read all batches."""
        return (
            self._load(self.spark.read, self.path)
            if self.newest_number()
            else self._nothing()
        )

    def read_newest(self) -> DataFrame:
        """Read the latest batch."""
        latest_number = self.newest_number()
        return (
            self._load(self.spark.read, self._batch_path(latest_number))
            if latest_number
            else self._nothing()
        )

    def stream(self, after: int = 0) -> DataFrame:
        """Stream the batches with a number greater than `after`.

        Each trigger processes all available files. A per-trigger file limit would split a batch and deliver
        its rows out of order.
        """
        self.files.make_folder(self.path)
        df = self._load(self.spark.readStream, self.path)
        return df.filter(_batch_number() > after) if after else df

    def _batch_path(self, number: int) -> str:
        return f"{self.path}/batch-{number:012d}"

    def _nothing(self) -> DataFrame:
        return empty_table(self.spark, self.schema)

    def _load(self, reader, path: str) -> DataFrame:
        return (
            reader.format(self.file_format)
            .schema(self.schema)
            .option("recursiveFileLookup", True)
            .load(path)
        )


def _batch_number() -> Column:
    """Extract the batch number from a row's file path. Filtering on it lets Spark prune whole files."""
    return F.regexp_extract("_metadata.file_path", r"/batch-(\d+)/[^/]*$", 1).cast(
        "long"
    )
