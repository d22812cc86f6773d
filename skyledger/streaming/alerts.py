"""Silence alerts and geofence crossing events derived from the report stream.

Events are appended to their output directory before the corresponding state is committed. A crash between
the two steps causes the batch to be retried, which is safe because the append is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from skyledger.operators.boxes import with_boxes
from skyledger.operators.flights import filter_history_reports
from skyledger.operators.tracks import (
    drop_out_of_order_points,
    first_per_second,
    track_order,
    track_points,
    with_neighbours,
)
from skyledger.plans.joins import join_lookup
from skyledger.plans.ordering import previous, with_window_lookups
from skyledger.plans.scratch import cached
from skyledger.rules import FLIGHT_GAP_S
from skyledger.schemas import DOUBLE, FIX_COLUMNS, LONG, TEXT, make_schema
from skyledger.sources.dataset import read_table
from skyledger.sources.folders import BatchFolder
from skyledger.sources.store import TableStore, Transaction
from skyledger.streaming.batches import BatchId, Schedule, commit_each_batch
from skyledger.streaming.clock import (
    StreamClock,
    LatenessPolicy,
    advance_clock,
    log_reports,
    read_logged_reports,
    save_clock,
    load_clock,
)
from skyledger.streaming.recordings import Recording

_POSITION_FIELDS = {"latitude": DOUBLE, "longitude": DOUBLE, "altitude": DOUBLE}

SILENCE_ALERTS = make_schema(icao24=TEXT, last_contact_ts=LONG, **_POSITION_FIELDS)
PENDING_POINTS = make_schema(
    icao24=TEXT, time_position=LONG, seq=LONG, **_POSITION_FIELDS
)

CROSSINGS = make_schema(
    seq=LONG, box_id=LONG, icao24=TEXT, time_position=LONG, crossing=TEXT
)
GEOFENCE_STATE = make_schema(
    icao24=TEXT, time_position=LONG, seq=LONG, boxes=ArrayType(LONG)
)


class SilenceMonitor:
    """Emits an alert for each report after which the aircraft is silent for longer than the timeout.

    A report is evaluated once the watermark has passed the end of its timeout. If a late report fills the gap
    after that, the alert is retracted by appending it to the `retractions` directory.
    """

    def __init__(
        self, spark: SparkSession, location: str, timeout_s: int = FLIGHT_GAP_S
    ) -> None:
        self.alerts = BatchFolder(spark, f"{location}/alerts", SILENCE_ALERTS)
        self.retractions = BatchFolder(spark, f"{location}/retractions", SILENCE_ALERTS)
        self._state = TableStore(spark, f"{location}/state")
        self._timeout_s = timeout_s

    def start(
        self,
        reports: DataFrame,
        schedule: Schedule,
        lateness: LatenessPolicy = LatenessPolicy(),
    ) -> StreamingQuery:
        """Start a query that monitors a stream of reports."""

        def process_batch(
            tables: Transaction, batch_reports: DataFrame, batch_id: BatchId
        ) -> None:
            if not (clock_update := advance_clock(tables, batch_reports, lateness)):
                return
            tables.create({"undecided": PENDING_POINTS})
            prior_points = tables.read("undecided")
            emitted_alerts = None
            if clock_update.straggler_ts is not None:
                prior_points = first_per_second(
                    read_logged_reports(
                        tables, clock_update.straggler_ts - self._timeout_s
                    ),
                    *_POSITION_FIELDS,
                )
                emitted_alerts = self._due_alerts(prior_points, clock_update.before)
            log_reports(tables, batch_reports)
            all_points = prior_points.unionByName(
                batch_reports.select(*PENDING_POINTS.names)
            )
            self._judge(
                tables,
                first_per_second(all_points, *_POSITION_FIELDS),
                clock_update.now,
                batch_id.token,
                emitted_alerts,
            )

        on_time_reports = lateness.timely(
            filter_history_reports(reports.select(*FIX_COLUMNS, "altitude"))
        )
        return commit_each_batch(on_time_reports, schedule, self._state, process_batch)

    def finish(self) -> None:
        """Mark the end of the feed and flush the alerts that were waiting for late reports."""
        with self._state.transaction() as tables:
            if clock := load_clock(tables):
                final_clock = clock._replace(horizon=clock.newest_ts)
                save_clock(tables, final_clock)
                self._judge(
                    tables,
                    tables.read("undecided"),
                    final_clock,
                    f"finish-{tables.version}",
                )

    def standing_alerts(self) -> DataFrame:
        """Return the alerts that have not been retracted."""
        alerts = self.alerts.read()
        return (
            alerts.exceptAll(self.retractions.read())
            if self.retractions.newest_number()
            else alerts
        )

    def _due_alerts(self, points: DataFrame, clock: StreamClock) -> DataFrame:
        is_due = F.col("time_position") < clock.horizon - self._timeout_s
        last_contacts = with_neighbours(points, self._timeout_s).filter(
            is_due & F.col("next").isNull()
        )
        return last_contacts.withColumnRenamed(
            "time_position", "last_contact_ts"
        ).select(*SILENCE_ALERTS.names)

    def _judge(
        self,
        tables: Transaction,
        points: DataFrame,
        clock: StreamClock,
        token: str,
        emitted_alerts: DataFrame | None = None,
    ) -> None:
        """Emit due alerts and save the pending points. Alerts in `emitted_alerts` are retracted if no longer due."""
        due_alerts = self._due_alerts(points, clock)
        if emitted_alerts is not None:
            self.retractions.append(emitted_alerts.exceptAll(due_alerts), token)
            due_alerts = due_alerts.exceptAll(emitted_alerts)
        self.alerts.append(due_alerts, token)
        tables.replace(
            "undecided",
            points.filter(F.col("time_position") >= clock.horizon - self._timeout_s),
        )


def _filter_newer_points(reports: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return the track points that are newer than their aircraft's last known position."""
    last_seen_df = state_df.select("icao24", F.col("time_position").alias("known_ts"))
    is_newer = F.col("known_ts").isNull() | (F.col("time_position") > F.col("known_ts"))
    newer_reports = join_lookup(
        reports, last_seen_df, ["icao24"], "left", spread_by="seq"
    ).filter(is_newer)
    return track_points(newer_reports)


def _build_geofence_updates(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Drop out-of-order points and annotate each remaining point with the `boxes` that contain it."""
    return with_boxes(drop_out_of_order_points(points), boxes).select(
        *GEOFENCE_STATE.names
    )


def _detect_crossings(state_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return one row per box entered or exited between each new point and the aircraft's previous point."""
    points = state_df.withColumn("is_fresh", F.lit(False)).unionByName(
        updates_df.withColumn("is_fresh", F.lit(True))
    )
    curr_boxes = F.col("boxes")
    prev_boxes = F.coalesce("before", F.array())
    changes = F.create_map(
        F.lit("enter"),
        F.array_except(curr_boxes, prev_boxes),
        F.lit("leave"),
        F.array_except(prev_boxes, curr_boxes),
    )
    return (
        with_window_lookups(points, track_order(), before=previous(curr_boxes))
        .filter("is_fresh")
        .select("*", F.explode(changes).alias("crossing", "box_ids"))
        .withColumn("box_id", F.explode("box_ids"))
    )


class GeofenceMonitor:
    """Emits an event as soon as an aircraft enters or leaves a watch box.

    It does not wait for late data. Reports older than the aircraft's latest report are ignored.
    """

    def __init__(self, spark: SparkSession, location: str, boxes: DataFrame) -> None:
        self.events = BatchFolder(spark, f"{location}/events", CROSSINGS)
        self._state = TableStore(spark, f"{location}/state")
        self._boxes = boxes

    def start(self, reports: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start a query that processes a stream of reports in arrival order."""
        return commit_each_batch(
            reports.select(*FIX_COLUMNS), schedule, self._state, self._apply
        )

    def _apply(
        self, tables: Transaction, reports: DataFrame, batch_id: BatchId
    ) -> None:
        tables.create({"whereabouts": GEOFENCE_STATE})
        state_df = tables.read("whereabouts")
        # Only the track points are reused, so cache those instead of the full batch.
        reports.unpersist()
        with cached(_filter_newer_points(reports, state_df)) as points:
            # Two scans in one plan would both populate a cold cache, so warm each cache with a single-scan action:
            # the count for `points`, and the state write (committed later) for `updates_df`.
            points.count()
            with cached(_build_geofence_updates(points, self._boxes)) as updates_df:
                latest_point = F.max_by(
                    F.struct("time_position", "seq", "boxes"), "time_position"
                ).alias("newest")
                latest_df = (
                    state_df.unionByName(updates_df).groupBy("icao24").agg(latest_point)
                )
                tables.replace("whereabouts", latest_df.select("icao24", "newest.*"))
                self.events.append(
                    _detect_crossings(state_df, updates_df), batch_id.token
                )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's reports and return the last contact before each gap that exceeds the timeout."""
    feed = Recording(spark, data_dir, "position_reports", [*FIX_COLUMNS, "altitude"])
    monitor = SilenceMonitor(spark, feed.output)
    feed.play(lambda reports: monitor.start(reports, feed.schedule))
    monitor.finish()
    return monitor.standing_alerts()


def stream_box_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's reports and return all watch box entry and exit events."""
    feed = Recording(spark, data_dir, "position_reports", FIX_COLUMNS)
    monitor = GeofenceMonitor(
        spark, feed.output, read_table(spark, data_dir, "watch_boxes")
    )
    feed.play(lambda reports: monitor.start(reports, feed.schedule))
    return monitor.events.read()
