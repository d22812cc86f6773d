"""`foreachBatch` helpers for processing micro-batches with exactly-once semantics.

Per-aircraft state is stored in tables rather than Spark's keyed state, which would send all rows for a hot
transponder key to one task. Each micro-batch uses the same skew-resistant operators as a batch job.
"""

import json
import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.plans.ordering import with_global_row_number
from skyledger.plans.scratch import cached, materialize, transient_scratch
from skyledger.rules import POLL_INTERVAL_S
from skyledger.sources.files import FileSystem
from skyledger.sources.store import TableStore, Transaction, retry_on_conflict

log = logging.getLogger(__name__)

# Allows about four billion messages per batch across two billion batches.
_SEQS_PER_BATCH = 1 << 32


class Schedule(NamedTuple):
    """Checkpoint location and trigger interval for a streaming query."""

    checkpoint: str
    interval_s: float | None = POLL_INTERVAL_S

    @classmethod
    def once(cls, checkpoint: str) -> Self:
        """Return a schedule that processes all available data and then stops."""
        return cls(checkpoint, interval_s=None)


class BatchId(NamedTuple):
    """A micro-batch identifier that is stable across retries and unique across checkpoints."""

    stream: str
    number: int

    @property
    def token(self) -> str:
        """The ID formatted for use in a file name."""
        return f"{self.stream}-{self.number}"


def with_numeric_seq(df: DataFrame, batch_number: int) -> DataFrame:
    """Convert a struct `seq` column to a number that preserves its order and increases across batches."""
    if not dict(df.dtypes).get("seq", "").startswith("struct"):
        return df
    return materialize(
        with_global_row_number(df, "seq", ["seq"], batch_number * _SEQS_PER_BATCH)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    schedule: Schedule,
    process_batch: Callable[[DataFrame, BatchId], None],
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each cached micro-batch. The last may be retried after a crash."""
    fs = FileSystem(stream_df.sparkSession, schedule.checkpoint)

    def on_batch(batch_df: DataFrame, batch_number: int) -> None:
        stream_id = json.loads(fs.read_text(f"{schedule.checkpoint}/metadata"))["id"]
        with transient_scratch(), cached(batch_df):
            process_batch(
                with_numeric_seq(batch_df, batch_number),
                BatchId(stream_id, batch_number),
            )

    writer = stream_df.writeStream.outputMode("update").foreachBatch(on_batch)
    if schedule.interval_s is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{schedule.interval_s} seconds")
    return writer.start(checkpointLocation=schedule.checkpoint)


def commit_each_batch(
    stream_df: DataFrame,
    schedule: Schedule,
    store: TableStore,
    process_batch: Callable[[Transaction, DataFrame, BatchId], None],
) -> StreamingQuery:
    """Start a query that applies each micro-batch to a store in one commit, exactly once.

    The batch number is saved in the commit, so a committed batch is skipped if it is replayed after a crash.
    """

    def commit_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with store.transaction() as tables:
            applied_batches = tables.marks.setdefault("applied_batches", {})
            if applied_batches.get(batch_id.stream, -1) >= batch_id.number:
                log.info("Batch %d is already committed", batch_id.number)
                # Upstream stateful operators only commit their state once the batch has been consumed.
                batch_df.count()
                return
            process_batch(tables, batch_df, batch_id)
            applied_batches[batch_id.stream] = batch_id.number
        log.info("Batch %d committed", batch_id.number)

    return start_foreach_batch(
        stream_df,
        schedule,
        lambda batch_df, batch_id: retry_on_conflict(
            partial(commit_batch, batch_df, batch_id)
        ),
    )
