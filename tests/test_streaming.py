"""Tests for streaming jobs under restarts, crashes and late data. Each batch restarts the query from its checkpoint."""

import uuid
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from skyledger.jobs.live import read_live_view
from skyledger.operators.tracks import BLOCK_SPAN_S
from skyledger.schemas import POSITION_REPORTS, TOPIC_MESSAGES, WATCH_BOXES
from skyledger.sources.files import FileSystem
from skyledger.sources.folders import BatchFolder
from skyledger.sources.store import TableStore
from skyledger.sources.topics import FolderTopic, from_kafka_records
from skyledger.streaming import alerts, history
from skyledger.streaming.alerts import GeofenceMonitor, SilenceMonitor
from skyledger.streaming.batches import Schedule
from skyledger.streaming.clock import LatenessPolicy
from skyledger.streaming.dedupe import POSITIONS, append_distinct_positions
from skyledger.streaming.drills import crash_between_writes
from skyledger.streaming.history import maintain_flight_history, maintain_warehouse
from skyledger.streaming.processor import (
    maintain_live_tables,
    decode_positioned_reports,
    start_processor,
)
from skyledger.streaming.traffic import (
    maintain_country_traffic,
    maintain_traffic_windows,
)
from tests.builders import (
    make_aircraft,
    collect_tables,
    with_row_counter,
    make_flight,
    make_df,
    message,
    make_report,
    make_track,
    values,
    warehouse,
)

BOUNDING_BOXES = [(1, "home", 46.0, 48.0, 7.0, 9.0)]

# The last report arrives 3,500 s after its event time and is 1,000 s out of order.
*BEFORE_STRAGGLER, STRAGGLER = (
    make_report(1, time=4400),
    make_report(2, "b", 10_000),
    make_report(3, time=5500, received=9000),
)


class FileStreamHarness:
    """An appendable file source, plus the checkpoint and output locations for the streaming job under test."""

    def __init__(
        self, spark: SparkSession, root: Path, schema=POSITION_REPORTS
    ) -> None:
        self.folder = BatchFolder(spark, str(root / "feed"), schema)
        self.schedule = Schedule.once(str(root / "checkpoint"))
        self.output = str(root / "output")

    def add(self, *rows: dict) -> None:
        self.folder.append(
            make_df(self.folder.schema, rows).coalesce(1),
            str(self.folder.newest_number()),
        )

    def send(
        self, start_job: Callable[[DataFrame], StreamingQuery], *rows: dict
    ) -> StreamingQuery:
        if rows:
            self.add(*rows)
        query = start_job(self.folder.stream())
        query.awaitTermination()
        return query

    def forget_last_batch(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash right after the batch's output was written."""
        last_batch_id = max(
            int(path.name)
            for path in Path(self.schedule.checkpoint, "commits").glob("[0-9]*")
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            Path(self.schedule.checkpoint, "commits", name).unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path) -> FileStreamHarness:
    return FileStreamHarness(spark, tmp_path)


def test_processor_upserts_reports_and_logs_batch_counts(spark, tmp_path):
    feed = FileStreamHarness(spark, tmp_path, TOPIC_MESSAGES)
    topic = FolderTopic(spark, feed.folder.path)
    store = TableStore(spark, feed.output)

    def start_job(_):
        return start_processor(spark, topic, feed.output, feed.schedule)

    feed.send(start_job, message(make_report(0, "backlog")))
    first_batch = [
        make_report(1),
        make_report(2, "b", callsign="  ", longitude=0.0),
        make_report(3, "c", latitude=None),
        make_report(4, None),
    ]
    # The truncated payload is synthetic test data.
    feed.send(
        start_job,
        *map(message, first_batch),
        message(make_report(5), b"{bad"),
        message(make_report(6, "k" * 25)),
    )
    feed.send(
        start_job,
        message(make_report(7, time=900, callsign=None, origin_country="Sudland")),
    )
    feed.send(start_job, message(make_report(8, latitude=None)))

    live_df = read_live_view(store.snapshot())
    assert values(
        live_df,
        "aircraft_id",
        "transponder_hex",
        "origin_country",
        "callsign",
        "last_contact_ts",
    ) == [
        (1, "a1", "Norland", None, 900),
        (2, "b", "Norland", "", 1000),
    ]
    assert values(store.read("rejected_reports"), "seq", "reason") == [
        (6, "key_too_long")
    ]
    assert values(
        store.read("batch_log"), "batch_no", "received", "rejected", "stored"
    ) == [(1, 4, 1, 2), (2, 1, 0, 1)]


def test_latest_kafka_record_wins_and_oversized_record_is_quarantined(spark, tmp_path):
    feed = FileStreamHarness(
        spark,
        tmp_path,
        StructType.fromDDL(
            "partition int, offset long, timestamp timestamp, value binary"
        ),
    )
    store = warehouse(feed.output)
    reports = {
        (0, 900): make_report(0),
        (1, 5): make_report(0, time=1180),
        (1, 6): make_report(0, "k" * 25),
    }
    records = [
        (*partition_offset, row["received_at"], message(row)["payload"])
        for partition_offset, row in reports.items()
    ]

    def start_job(stream):
        return maintain_live_tables(
            decode_positioned_reports(from_kafka_records(stream)), store, feed.schedule
        )

    feed.send(start_job, *records)
    assert values(store.read("live_status"), "last_contact_ts") == [1180]
    assert values(store.read("rejected_reports"), "seq", "reason") == [
        (1, "key_too_long")
    ]


def test_skip_mode_drops_entire_batch_with_oversized_report(feed):
    store = warehouse(feed.output)
    for rows in (
        [make_report(1, "lost"), make_report(2, "k" * 25)],
        [make_report(3, "kept")],
    ):
        feed.send(
            lambda stream: maintain_live_tables(
                stream, store, feed.schedule, on_error="skip"
            ),
            *rows,
        )
    assert values(read_live_view(store.snapshot()), "transponder_hex") == ["kept"]


def test_writes_are_exactly_once_with_crash_during_or_after_commit(feed):
    store = warehouse(feed.output)
    feed.add(make_report(1))
    crash_between_writes(feed.folder.stream(), store, feed.schedule)
    assert store.read("dim_aircrafts").isEmpty()

    feed.send(
        lambda stream: maintain_live_tables(stream, store, feed.schedule),
        make_report(2, "b"),
    )
    assert values(
        read_live_view(store.snapshot()), "aircraft_id", "transponder_hex"
    ) == [(1, "a1"), (2, "b")]

    tables_before = collect_tables(store)
    feed.forget_last_batch()
    replay_query = feed.send(
        lambda stream: maintain_live_tables(stream, store, feed.schedule)
    )
    assert (
        replay_query.lastProgress["numInputRows"]
        and collect_tables(store) == tables_before
    )


def test_late_report_merges_flights_and_finalized_flights_are_evicted_from_state(
    spark, feed
):
    store = TableStore(spark, feed.output)

    def send_and_read_flights(*rows: dict) -> list[tuple]:
        feed.send(
            lambda stream: maintain_flight_history(stream, store, feed.schedule), *rows
        )
        return values(
            store.read("flights"), "icao24", "start_ts", "end_ts", "route_waypoints.ts"
        )

    assert send_and_read_flights(*make_track(100, 400, 2000)) == [
        ("a1", 100, 400, [100, 400]),
        ("a1", 2000, None, [2000]),
    ]
    late_reports = make_track(0, 350, 1000, -1601, first_seq=10, received=2000)
    assert send_and_read_flights(*late_reports) == [
        ("a1", 0, None, [0, 350, 1000, 2000])
    ]
    assert send_and_read_flights(make_report(20, "b", 9000)) == [
        ("a1", 0, 2000, [0, 350, 1000, 2000]),
        ("b", 9000, None, [9000]),
    ]
    assert values(store.read("recent_points"), "icao24") == ["b"]


def test_long_running_flight_has_bounded_state_and_correct_route(spark, feed):
    store = TableStore(spark, feed.output)
    timestamps = range(0, 45_000, 7)
    rows = [
        row | {"callsign": "LATE1" if row["seq"] > 4 else None}
        for row in make_track(*timestamps)
    ]
    for batch in (rows[:2500], rows[2500:5000], rows[5000:]):
        feed.send(
            lambda stream: maintain_flight_history(
                stream, store, feed.schedule, LatenessPolicy(60, 0)
            ),
            *batch,
        )
    assert values(store.read("flights"), "callsign", "route_waypoints.ts") == [
        ("LATE1", list(timestamps[::43]))
    ]
    assert store.read("recent_points").count() < len(timestamps) / 10


def test_points_are_merged_once_per_batch(spark, feed, monkeypatch):
    store = TableStore(spark, feed.output)
    merged_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        history, "merge_points", with_row_counter(history.merge_points, merged_count)
    )
    rows = make_track(-100, 100, 200)
    feed.send(
        lambda stream: maintain_flight_history(stream, store, feed.schedule), *rows
    )
    assert values(store.read("flights"), "route_waypoints.ts") == [[-100, 200]]
    assert merged_count.value == len(rows)


def test_invalid_and_duplicate_reports_do_not_shift_next_block_waypoints(spark, feed):
    store = TableStore(spark, feed.output)
    boundary_ts = BLOCK_SPAN_S
    invalid_reports = [
        make_report(1, None, boundary_ts),
        make_report(2, time=None),
        make_report(3, time=boundary_ts - 350, latitude=None),
    ]
    before = [
        *make_track(boundary_ts - 100, boundary_ts - 100, first_seq=4, callsign=None),
        make_report(6, "", boundary_ts - 1, latitude=0.0),
    ]
    after = [
        *make_track(boundary_ts + 199, boundary_ts + 200, first_seq=7),
        make_report(9, "", boundary_ts, callsign=" "),
    ]
    for rows in (
        invalid_reports,
        [*invalid_reports, *before, *before],
        [*before, *after, *after],
    ):
        feed.send(
            lambda stream: maintain_flight_history(stream, store, feed.schedule), *rows
        )
    assert values(
        store.read("flights"), "icao24", "callsign", "route_waypoints.ts"
    ) == [
        ("", "AAA1", [boundary_ts - 1]),
        ("a1", "AAA1", [boundary_ts - 100, boundary_ts + 200]),
    ]


def test_lateness_policy_optionally_filters_future_dated_reports():
    reports_df = make_df(
        POSITION_REPORTS, make_track(1600, 1601, 10**12, received=1000)
    )
    assert values(LatenessPolicy(lead_s=600).timely(reports_df), "seq") == [1]
    assert values(LatenessPolicy().timely(reports_df), "seq") == [1, 2, 3]


def test_late_report_reopens_and_merges_finalized_flights(spark, feed):
    store = TableStore(spark, feed.output)
    initial_reports = [
        *make_track(100, 350, 500, 2500),
        make_report(5, "b", 300),
        make_report(6, time=20_000),
    ]
    for rows in (initial_reports, make_track(0, 1500, first_seq=10, received=3500)):
        feed.send(
            lambda stream: maintain_flight_history(stream, store, feed.schedule), *rows
        )
    assert values(store.read("flights"), "icao24", "end_ts", "route_waypoints.ts") == [
        ("a1", None, [20_000]),
        ("a1", 2500, [0, 350, 1500, 2500]),
        ("b", 300, [300]),
    ]


def test_late_report_updates_warehouse(feed):
    store = warehouse(feed.output)
    for rows in (BEFORE_STRAGGLER, [STRAGGLER]):
        feed.send(
            lambda stream: maintain_warehouse(stream, store, feed.schedule), *rows
        )
    assert values(store.read("flight_sessions"), "route_waypoints.ts") == [
        [4400, 5500],
        [10_000],
    ]


def test_late_report_is_appended_unless_duplicate(spark, feed):
    for rows in (BEFORE_STRAGGLER, [STRAGGLER, make_report(4, time=4400)]):
        feed.send(
            lambda stream: append_distinct_positions(
                stream, feed.output, feed.schedule
            ),
            *rows,
        )
    assert values(BatchFolder(spark, feed.output, POSITIONS).read(), "seq") == [1, 2, 3]


def test_late_report_retracts_alert_and_emits_new_one(spark, feed):
    monitor = SilenceMonitor(spark, feed.output)
    for rows in (BEFORE_STRAGGLER, [STRAGGLER]):
        feed.send(lambda stream: monitor.start(stream, feed.schedule), *rows)
    monitor.finish()
    assert values(monitor.retractions.read(), "last_contact_ts") == [4400]
    assert values(monitor.standing_alerts(), "last_contact_ts") == [5500]


def test_late_report_updates_closed_windows(spark, feed):
    store = TableStore(spark, feed.output)
    boxes_df = make_df(WATCH_BOXES, BOUNDING_BOXES)
    for rows in ([*BEFORE_STRAGGLER, make_report(4, "c", 5000)], [STRAGGLER]):
        feed.send(
            lambda stream: maintain_traffic_windows(
                stream, boxes_df, store, feed.schedule
            ),
            *rows,
        )
    early_windows = values(
        store.read("traffic_windows").filter("window_start_ts < 9000"),
        "window_start_ts",
        "aircraft",
    )
    assert early_windows == [
        (3600, 1),
        (3900, 1),
        (4200, 2),
        (4500, 1),
        (4800, 2),
        (5100, 1),
        (5400, 1),
    ]


def test_aircraft_has_live_status_exactly_while_flight_is_open(feed):
    store = warehouse(feed.output)

    def send_and_read_tables(*rows: dict) -> tuple[list, list]:
        feed.send(
            lambda stream: maintain_warehouse(stream, store, feed.schedule), *rows
        )
        flights = values(
            store.read("flight_sessions"), "aircraft_ref_id", "unix_seconds(end_time)"
        )
        return (
            values(
                store.read("live_status"),
                "aircraft_ref_id",
                "callsign",
                "last_contact_ts",
            ),
            flights,
        )

    first_batch = make_report(1, time=0), make_report(2, "b", 1201, callsign="C" * 21)
    assert send_and_read_tables(*first_batch) == (
        [(2, None, 1201)],
        [(1, 0), (2, None)],
    )
    late_reports = make_report(3, time=1, received=1300), make_report(
        4, "b", 1100, received=1300
    )
    assert send_and_read_tables(*late_reports) == (
        [(1, "AAA1", 1), (2, None, 1201)],
        [(1, None), (2, None)],
    )


def test_stream_fails_without_modifying_open_flights_from_batch_job(feed):
    store = warehouse(feed.output, flight_sessions=[make_flight("open", 1, 0, None)])
    with pytest.raises(StreamingQueryException, match="end those first"):
        feed.send(
            lambda stream: maintain_warehouse(stream, store, feed.schedule),
            make_report(1),
        )
    assert values(store.read("flight_sessions"), "session_uuid") == ["open"]


def test_deduplicates_across_restarts_and_evicts_expired_state(spark, feed):
    def start_job(stream):
        return append_distinct_positions(
            stream, feed.output, feed.schedule, LatenessPolicy(3600, 0)
        )

    feed.send(
        start_job,
        make_report(1),
        make_report(2),
        make_report(3, "future", 900_000, received=4600),
    )
    feed.send(
        start_job,
        make_report(4, received=4600.5),
        make_report(5, received=4600.5, latitude=46.0),
    )
    feed.send(start_job, make_report(6, time=20_000))
    assert values(BatchFolder(spark, feed.output, POSITIONS).read(), "seq") == [
        1,
        3,
        5,
        6,
    ]
    assert values(
        TableStore(spark, f"{feed.output}/_state").read("recent_positions"), "seq"
    ) == [3, 6]


def test_silence_alert_is_deferred_until_allowed_lateness_expires(spark, feed):
    monitor = SilenceMonitor(spark, feed.output)

    def send_and_read_alerts(*rows: dict) -> list[tuple]:
        feed.send(lambda stream: monitor.start(stream, feed.schedule), *rows)
        return values(monitor.alerts.read(), "icao24", "last_contact_ts")

    assert (
        send_and_read_alerts(
            make_report(1, time=0), make_report(2, "gone", 0), make_report(3, time=2400)
        )
        == []
    )
    assert send_and_read_alerts(
        make_report(4, time=1200, received=4000), make_report(5, "last", 6000)
    ) == [("gone", 0)]
    monitor.finish()
    assert values(monitor.alerts.read(), "icao24", "last_contact_ts") == [
        ("a1", 2400),
        ("gone", 0),
    ]


def test_crossings_are_not_duplicated_when_state_commit_fails(spark, feed, monkeypatch):
    monitor = GeofenceMonitor(spark, feed.output, make_df(WATCH_BOXES, BOUNDING_BOXES))

    def start_job(stream):
        return monitor.start(stream, feed.schedule)

    def raise_storage_error(*_):
        raise OSError("storage is down")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is down"
    ):
        patch.setattr(FileSystem, "publish_text", raise_storage_error)
        feed.send(start_job, make_report(1))
    outside = {"latitude": 45.0}
    feed.send(
        start_job,
        make_report(2, time=1000, **outside),
        make_report(3, time=90_000),
        make_report(4, time=90_001, **outside),
    )
    assert values(monitor.events.read(), "seq", "crossing") == [
        (1, "enter"),
        (4, "leave"),
    ]


def test_geofence_monitor_reads_batch_and_computes_points_once(
    spark, feed, monkeypatch
):
    monitor = GeofenceMonitor(spark, feed.output, make_df(WATCH_BOXES, BOUNDING_BOXES))
    point_count = spark.sparkContext.accumulator(0)
    box_lookup_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        alerts, "track_points", with_row_counter(alerts.track_points, point_count)
    )
    monkeypatch.setattr(
        alerts, "with_boxes", with_row_counter(alerts.with_boxes, box_lookup_count)
    )
    rows = [*make_track(100, 200), make_report(3, latitude=45.0)]
    query = feed.send(lambda stream: monitor.start(stream, feed.schedule), *rows)
    assert values(monitor.events.read(), "seq", "crossing") == [
        (1, "enter"),
        (3, "leave"),
    ]
    assert (
        query.lastProgress["numInputRows"]
        == point_count.value
        == box_lookup_count.value
        == len(rows)
    )


def test_invalid_and_duplicate_reports_emit_no_crossings(spark, feed):
    monitor = GeofenceMonitor(spark, feed.output, make_df(WATCH_BOXES, BOUNDING_BOXES))
    outside = {"latitude": 45.0}
    invalid_reports = [
        make_report(1, None),
        make_report(2, time=None),
        make_report(3, latitude=None),
        make_report(4, longitude=0.0),
    ]
    entry_reports = [
        make_report(5),
        make_report(6, **outside),
        make_report(7, time=900, **outside),
        make_report(8, ""),
    ]
    exit_report = make_report(9, time=1001, **outside)
    for rows in (
        invalid_reports,
        entry_reports * 2,
        [*entry_reports, exit_report, exit_report],
    ):
        feed.send(lambda stream: monitor.start(stream, feed.schedule), *rows)
    assert values(monitor.events.read(), "seq", "crossing") == [
        (5, "enter"),
        (8, "enter"),
        (9, "leave"),
    ]


def test_crossings_are_not_lost_when_sink_write_fails(spark, feed, monkeypatch):
    monitor = GeofenceMonitor(spark, feed.output, make_df(WATCH_BOXES, BOUNDING_BOXES))

    def raise_storage_error(*_):
        raise OSError("storage is down")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is down"
    ):
        patch.setattr(monitor.events, "append", raise_storage_error)
        feed.send(lambda stream: monitor.start(stream, feed.schedule), make_report(1))
    feed.send(lambda stream: monitor.start(stream, feed.schedule))
    assert values(monitor.events.read(), "seq", "crossing") == [(1, "enter")]


def test_windows_deduplicate_replayed_reports_and_evict_state_when_closed(spark, feed):
    store = TableStore(spark, feed.output)
    boxes_df = make_df(WATCH_BOXES, BOUNDING_BOXES)
    # The second batch closes the first window while overlapping windows still need its report.
    replay_and_late = [
        make_report(1),
        make_report(2, time=1200, velocity=200.0),
        make_report(9, "b", 5500, latitude=9.0),
    ]
    for rows in (
        [make_report(1)],
        replay_and_late,
        [make_report(3, "b", 19_000, latitude=9.0)],
    ):
        feed.send(
            lambda stream: maintain_traffic_windows(
                stream, boxes_df, store, feed.schedule
            ),
            *rows,
        )
    assert values(
        store.read("traffic_windows"),
        "window_start_ts",
        "reports",
        "aircraft",
        "avg_kmh",
    ) == [
        (300, 1, 1, 360.0),
        (600, 2, 1, 540.0),
        (900, 2, 1, 540.0),
        (1200, 1, 1, 720.0),
    ]
    assert values(store.read("recent_reports"), "seq") == [3]


def test_hourly_counts_include_late_rows_and_ignore_replayed_batch(
    spark, feed, tmp_path
):
    dim_store = warehouse(tmp_path / "dim", dim_aircrafts=[make_aircraft(1, "a1")])
    store = TableStore(spark, feed.output)

    def start_job(stream):
        return maintain_country_traffic(stream, dim_store, store, feed.schedule)

    feed.send(start_job, make_report(1), make_report(2, "b", 90_000))
    feed.forget_last_batch()
    feed.send(start_job, make_report(3, velocity=None))
    assert values(
        store.read("country_traffic"),
        "unix_seconds(hour_start)",
        "country",
        "reports",
        "avg_kmh",
    ) == [
        (0, "Norland", 2, 360.0),
        (90_000, "(unregistered)", 1, 360.0),
    ]
