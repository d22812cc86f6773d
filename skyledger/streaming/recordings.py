"""Replay a dataset's recorded feeds as streams, with scratch space for the consuming job."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.plans.scratch import new_scratch_path
from skyledger.sources.dataset import read_table
from skyledger.sources.files import FileSystem
from skyledger.sources.folders import BatchFolder
from skyledger.sources.replay import MIN_SLICES, Replay, balanced_slice_number
from skyledger.streaming.batches import Schedule

# Arrival-order column and file format of each feed.
FEEDS = {
    "api_polls": ("poll_id", "json"),
    "topic_messages": ("seq", "parquet"),
    "position_reports": ("seq", "parquet"),
}


class Recording:
    """Replays one dataset feed, optionally limited to selected columns, into a directory in arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table: str,
        columns: Sequence[str] = ("*",),
        min_slices: int = MIN_SLICES,
    ) -> None:
        df, (order_col, file_format) = (
            read_table(spark, data_dir, table).select(*columns),
            FEEDS[table],
        )
        self.workspace = new_scratch_path(spark, table)
        self.output = f"{self.workspace}/output"
        self.schedule = Schedule.once(f"{self.workspace}/checkpoint")
        self._files = FileSystem(spark, self.workspace)
        self.folder = BatchFolder(
            spark, self._files.fresh_path(self.workspace), df.schema, file_format
        )
        self.replay = Replay(
            df, self.folder, balanced_slice_number(df, order_col, min_slices)
        )

    def run(self, start_job: Callable[[], StreamingQuery]) -> None:
        """Replay the whole feed through a job that reads from `folder`, then delete the replayed files.

        The job stops after every slice and resumes from its checkpoint.
        """
        self.replay.feed(start_job)
        self._files.discard(self.folder.path)

    def play(self, start_job: Callable[[DataFrame], StreamingQuery]) -> None:
        """Like `run`, but pass the feed to the job as a streaming DataFrame."""
        self.run(lambda: start_job(self.folder.stream()))
