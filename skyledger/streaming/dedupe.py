"""Streaming deduplication of replayed and resent reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.flights import filter_history_reports
from skyledger.schemas import DOUBLE, FIX_COLUMNS, LONG, TEXT, make_schema
from skyledger.sources.folders import BatchFolder
from skyledger.sources.store import TableStore, Transaction
from skyledger.streaming.batches import BatchId, Schedule, commit_each_batch
from skyledger.streaming.clock import LatenessPolicy, advance_clock
from skyledger.streaming.recordings import Recording

POSITIONS = make_schema(
    icao24=TEXT, time_position=LONG, latitude=DOUBLE, longitude=DOUBLE, seq=LONG
)

# Reports that match on these columns are duplicates.
_DEDUP_KEYS = ("icao24", "time_position", "latitude", "longitude")


def append_distinct_positions(
    reports: DataFrame,
    path: str,
    schedule: Schedule,
    lateness: LatenessPolicy = LatenessPolicy(),
) -> StreamingQuery:
    """Start a query that appends each distinct on-time position in a report stream to `path` exactly once.

    Each batch is deduplicated against `recent_positions`, which evicts rows behind the watermark. Spark's own
    watermark would silently drop reports that arrive behind it; here they are checked against the output instead.
    """
    output = BatchFolder(reports.sparkSession, path, POSITIONS)
    state_store = TableStore(reports.sparkSession, f"{path}/_state")
    event_time = F.col("time_position")

    def process_batch(
        tables: Transaction, batch_reports: DataFrame, batch_id: BatchId
    ) -> None:
        if not (clock_update := advance_clock(tables, batch_reports, lateness)):
            return
        tables.create({"recent_positions": POSITIONS})
        recent_df = tables.read("recent_positions")
        seen_df = (
            recent_df
            if clock_update.straggler_ts is None
            else output.read().filter(event_time >= clock_update.straggler_ts)
        )
        positions = batch_reports.groupBy(*_DEDUP_KEYS).agg(F.min("seq").alias("seq"))
        output.append(
            positions.join(seen_df, list(_DEDUP_KEYS), "anti"), batch_id.token
        )
        tables.replace(
            "recent_positions",
            recent_df.unionByName(output.read_newest()).filter(
                event_time >= clock_update.now.horizon
            ),
        )

    return commit_each_batch(
        lateness.timely(filter_history_reports(reports.select(*FIX_COLUMNS))),
        schedule,
        state_store,
        process_batch,
    )


def stream_dedupe_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's reports and return the deduplicated on-time positions."""
    feed = Recording(spark, data_dir, "position_reports", FIX_COLUMNS)
    feed.play(
        lambda reports: append_distinct_positions(reports, feed.output, feed.schedule)
    )
    return BatchFolder(spark, feed.output, POSITIONS).read()
