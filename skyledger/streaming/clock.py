"""Watermark tracking and late data handling for streams.

With an event-time watermark, one future-dated report would make all others look late. The watermark
(`horizon`) is therefore driven by arrival time: a report may be at most `limit_s` old on arrival, so once
arrivals have passed a timestamp, no event more than `limit_s` before it is expected.

The watermark only controls state retention. A report that arrives behind it because of unexpected source lag
is not dropped: the job reloads the reports it needs from a log and reprocesses the affected time range.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.reports import drop_late
from skyledger.rules import LATENESS_S
from skyledger.sources.store import Snapshot, Transaction

_REPORT_LOG = "report_log"


class LatenessPolicy(NamedTuple):
    """Tolerances for late and future-dated reports in a stream."""

    # Maximum age of a report on arrival.
    limit_s: int = LATENESS_S
    # Expected maximum lag of `received_at` behind earlier batches. More lag causes reprocessing, not data loss.
    arrival_slack_s: int = 600
    # How far event time may be ahead of arrival time. Without a limit, one report from a faulty clock
    # makes every other aircraft look silent until the stream reaches that timestamp.
    lead_s: int | None = None

    def timely(self, reports: DataFrame) -> DataFrame:
        """Filter to reports whose event time is within the allowed range around their arrival time."""
        if self.lead_s is not None:
            reports = reports.filter(
                F.col("time_position") <= F.unix_seconds("received_at") + self.lead_s
            )
        return drop_late(reports, self.limit_s)


class StreamClock(NamedTuple):
    """A stream's maximum event time and watermark, in Unix seconds."""

    newest_ts: int
    # The watermark. Only unexpectedly late reports can still arrive with an earlier event time.
    horizon: int


def load_clock(tables: Snapshot) -> StreamClock | None:
    """Return the clock stored in a snapshot, or None if no reports have been processed."""
    return StreamClock(*tables.marks["clock"]) if "clock" in tables.marks else None


def save_clock(tables: Transaction, clock: StreamClock) -> None:
    """Store the clock in the transaction's commit metadata."""
    tables.marks["clock"] = list(clock)


class ClockUpdate(NamedTuple):
    """The stream clock before and after a batch."""

    before: StreamClock | None
    now: StreamClock
    # The batch's earliest event time if it is behind the previous watermark, otherwise None.
    straggler_ts: int | None


def advance_clock(
    tables: Transaction, reports: DataFrame, lateness: LatenessPolicy
) -> ClockUpdate | None:
    """Advance and save the clock for a batch of on-time reports. Return None if the batch is empty."""
    prev_clock = load_clock(tables)
    min_event_ts, max_event_ts, max_arrival_ts = reports.agg(
        F.min("time_position"),
        F.max("time_position"),
        F.max(F.unix_seconds("received_at")),
    ).first()
    if max_event_ts is None:
        return None
    clock = StreamClock(
        max_event_ts, max_arrival_ts - lateness.arrival_slack_s - lateness.limit_s
    )
    if prev_clock:
        clock = StreamClock(*map(max, clock, prev_clock))
    save_clock(tables, clock)
    return ClockUpdate(
        prev_clock,
        clock,
        min_event_ts if prev_clock and min_event_ts < prev_clock.horizon else None,
    )


def log_reports(tables: Transaction, reports: DataFrame) -> None:
    """Append a batch to the report log, which is read only when a report arrives behind the watermark."""
    tables.create({_REPORT_LOG: reports.schema.toNullable()})
    tables.append(_REPORT_LOG, reports)


def read_logged_reports(tables: Snapshot, since_ts: int) -> DataFrame:
    """Read logged reports from `since_ts` onward. The log is in arrival order, so the scan skips older files."""
    return tables.read(_REPORT_LOG).filter(F.col("time_position") >= since_ts)
