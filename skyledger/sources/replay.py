"""Replay of a recorded feed, for running a streaming job over historical data."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.sources.folders import BatchFolder

# Each additional slice costs a commit. Two are enough to make a job stop and resume from its saved state.
MIN_SLICES = 2

# Larger recordings get more slices, so that each batch and the state it adds fit on the cluster.
ROWS_PER_TASK = 1_000_000


def balanced_slice_number(
    rows: DataFrame, order_col: str, min_slices: int = MIN_SLICES
) -> Column:
    """Assign ascending slice numbers by quantiles of a numeric column, giving slices of roughly equal size."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = max(
        min_slices, math.ceil(rows.count() / (num_partitions * ROWS_PER_TASK))
    )
    probabilities = [i / num_slices for i in range(1, num_slices)]
    boundaries = (
        rows.approxQuantile(order_col, probabilities, 0.02 / num_slices)
        if probabilities
        else []
    )
    return sum(
        ((F.col(order_col) > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )


class Replay:
    """Stages a recording in one parallel write, then publishes it to a `BatchFolder` one slice at a time."""

    def __init__(
        self, rows: DataFrame, folder: BatchFolder, slice_number: Column
    ) -> None:
        self._sliced = rows.withColumn("slice", slice_number)
        self._folder = folder
        self._draft = folder.draft_path()
        self._sliced.write.format(folder.file_format).partitionBy("slice").save(
            self._draft
        )
        partition_dirs = folder.files.names(self._draft, "slice=*")
        # Numbers of the non-empty slices that have not been published yet.
        self.waiting = sorted(
            int(name.removeprefix("slice=")) for name in partition_dirs
        )

    def release(self, through: int) -> None:
        """Publish all pending slices up to and including `through`."""
        while self.waiting and self.waiting[0] <= through:
            slice_number = self.waiting.pop(0)
            self._folder.publish(f"{self._draft}/slice={slice_number}")

    def feed(self, start_consumer: Callable[[], StreamingQuery]) -> None:
        """Publish each slice and run the consumer until it catches up, restarting it for every slice."""
        for slice_number in list(self.waiting) or [0]:
            self.release(slice_number)
            start_consumer().awaitTermination()
