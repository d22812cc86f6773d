"""Tests for batch processing of flights and routes."""

import pytest

from skyledger.jobs.history import (
    STREAM_STATE_TABLE,
    backfill_flights,
    end_silent_flights,
    extend_routes,
    read_open_flights,
)
from skyledger.jobs.repairs import (
    merge_late_reports,
    merge_duplicates,
    store_on_time_flights,
)
from skyledger.operators.flights import sessionize
from skyledger.operators.tracks import (
    BLOCK_SPAN_S,
    drop_out_of_order_points,
    track_points,
    with_neighbours,
)
from skyledger.sources.store import TableStore
from skyledger.streaming.history import RECENT_POINTS
from tests.builders import (
    make_aircraft,
    collect_tables,
    make_flight,
    make_report,
    reports,
    make_status,
    make_track,
    values,
    warehouse,
)

TIME_EXPRESSIONS = (
    "unix_seconds(start_time)",
    "unix_seconds(end_time)",
    "route_waypoints.ts",
)


def test_sessionize_applies_waypoint_interval_and_session_gap():
    sessionized_df = sessionize(reports(*make_track(0, 200, 400, 600, 700, 1900, 3101)))
    assert values(
        sessionized_df, "time_position", "gap_s", "flight_no", "point_no", "is_waypoint"
    ) == [
        (0, None, 1, 1, True),
        (200, 200, 1, 2, False),
        (400, 200, 1, 3, True),
        (600, 200, 1, 4, False),
        (700, 100, 1, 5, True),
        (1900, 1200, 1, 6, True),
        (3101, 1201, 2, 1, True),
    ]


def test_finds_neighbours_across_block_boundary():
    timestamps = [BLOCK_SPAN_S + offset for offset in (-1201, -1, 1199, 2400)]
    result_df = with_neighbours(track_points(reports(*make_track(*timestamps))))
    assert values(result_df, "seq", "previous.seq", "next.seq") == [
        (1, None, 2),
        (2, 1, 3),
        (3, 2, None),
        (4, None, None),
    ]


def test_drops_out_of_order_points():
    points_df = track_points(
        reports(
            *make_track(
                100, 50, 3 * BLOCK_SPAN_S, 200, 3 * BLOCK_SPAN_S, 4 * BLOCK_SPAN_S
            )
        )
    )
    assert values(drop_out_of_order_points(points_df), "seq") == [1, 3, 6]


def test_min_and_max_timestamps_do_not_overflow():
    reports_df = reports(
        *make_track(-(2**63), -(2**63) + 300, 2**63 - 300, 2**63 - 1, received=0)
    )
    assert values(sessionize(reports_df), "seq", "flight_no", "is_waypoint") == [
        (1, 1, True),
        (2, 1, True),
        (3, 2, True),
        (4, 2, False),
    ]
    assert values(with_neighbours(track_points(reports_df)), "seq", "next.seq") == [
        (1, 2),
        (2, None),
        (3, 4),
        (4, None),
    ]


def test_backfill_registers_aircraft_and_is_idempotent(tmp_path):
    store = warehouse(
        tmp_path,
        dim_aircrafts=[make_aircraft(4, "a1")],
        flight_sessions=[make_flight("older", 4, -9, -5)],
    )
    multi_block_times = range(0, 3 * BLOCK_SPAN_S, 7)
    reports_df = reports(
        *make_track(400, 0, 200),
        make_report(9, time=100, callsign=" "),
        *make_track(*multi_block_times, icao24="b", first_seq=10),
    )
    backfill_flights(store, reports_df)
    assert values(
        store.read("flight_sessions"), "aircraft_ref_id", *TIME_EXPRESSIONS
    ) == [
        (4, -9, -5, []),
        (4, 0, 400, [0, 400]),
        (5, 0, None, list(multi_block_times[::43])),
    ]
    tables_before = collect_tables(store)
    backfill_flights(store, reports_df)
    assert collect_tables(store) == tables_before


def test_backfill_replaces_superseded_flights_without_rewriting_other_partitions(
    tmp_path,
):
    store = warehouse(tmp_path / "with space")
    first_day_reports = make_track(1000, 1300, 1600, 3500)
    backfill_flights(
        store, reports(*first_day_reports, *make_track(200_000, 900_000, first_seq=10))
    )
    [other_day_file] = [
        path
        for path in store.read("flight_sessions").inputFiles()
        if "1970-01-03" in path
    ]
    backfill_flights(
        store, reports(*first_day_reports, *make_track(900, 2500, first_seq=20))
    )
    backfill_flights(store, reports(*make_track(900_100, 900_400, first_seq=30)))
    assert values(store.read("flight_sessions"), *TIME_EXPRESSIONS) == [
        (900, 3500, [900, 1300, 1600, 2500, 3500]),
        (200_000, 200_000, [200_000]),
        (900_000, None, [900_000, 900_400]),
    ]
    assert other_day_file in store.read("flight_sessions").inputFiles()


def test_late_reports_update_merge_and_insert_flights_idempotently(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    on_time_reports = make_track(100, 350, 500, 2500, 9000, 20_000)
    archive_df = reports(
        *on_time_reports,
        *make_track(0, 1500, 9100, 30_000, first_seq=10, received=90_000),
    )
    store_on_time_flights(store, archive_df)
    assert values(store.read("flight_history"), "route_waypoints.ts") == [
        [100, 500],
        [2500],
        [9000],
        [20_000],
    ]
    changes_df = merge_late_reports(store, store.read("late_reports"), archive_df)
    assert values(changes_df, "start_ts", "late_reports", "earlier_flights") == [
        (0, 2, 2),
        (9000, 1, 1),
        (30_000, 1, 0),
    ]
    assert values(store.read("flight_history"), "route_waypoints.ts", "reports") == [
        ([0, 350, 1500, 2500], 6),
        ([9000], 2),
        ([20_000], 1),
        ([30_000], 1),
    ]
    tables_before = collect_tables(store)
    merge_late_reports(store, store.read("late_reports"), archive_df)
    assert collect_tables(store) == tables_before


def test_merges_transitive_duplicates_into_one_flight(tmp_path):
    def make_flight_row(
        uuid: str, start: int, end: int | None, callsign: str = "AAA1"
    ) -> dict:
        return make_flight(
            uuid, 1, start, end, [(start, 47.0, 8.0), (start + 300, 47.0, 8.0)]
        ) | {"callsign": callsign}

    duplicates = [
        make_flight_row("b", 0, 400),
        make_flight_row("a", 350, 800, "aaa 1"),
        make_flight_row("c", 700, 1000),
    ]
    distinct_flights = [
        make_flight_row("touching", 1000, 1300),
        make_flight_row("open", 10, None),
        make_flight_row("other", 20, 900, "BBB2"),
    ]
    store = warehouse(tmp_path, flight_sessions=duplicates + distinct_flights)
    assert values(merge_duplicates(store)) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
    ]
    assert values(store.read("flight_sessions"), "session_uuid", *TIME_EXPRESSIONS) == [
        ("a", 0, 1000, [0, 300, 650, 1000]),
        ("open", 10, None, [10, 310]),
        ("other", 20, 900, [20, 320]),
        ("touching", 1000, 1300, [1000, 1300]),
    ]
    assert merge_duplicates(store).isEmpty()


def test_extend_routes_uses_arrival_order_and_is_idempotent(tmp_path):
    store = warehouse(
        tmp_path,
        dim_aircrafts=[make_aircraft(1, "a1"), make_aircraft(2, "b")],
        flight_sessions=[
            make_flight("closed", 1, 50, 60),
            make_flight("stale", 1, None, None, None),
            make_flight("current", 1, 10, None, [(100, 47.0, 8.0), (10, 47.0, 8.0)]),
        ],
    )
    reports_df = reports(
        *make_track(399, 700, 400, 1000),
        *make_track(5, 304, icao24="b", first_seq=10),
        make_report(20, "unregistered"),
    )
    for _ in range(2):
        extend_routes(store, reports_df)
        assert values(
            store.read("flight_sessions"), "aircraft_ref_id", *TIME_EXPRESSIONS
        ) == [
            (1, None, None, None),
            (1, 10, None, [100, 10, 700, 1000]),
            (1, 50, 60, []),
            (2, 5, None, [5]),
        ]


def test_timed_out_flights_end_at_last_contact(tmp_path):
    store = warehouse(
        tmp_path,
        live_status=[make_status(1, 799), make_status(2, 800), make_status(3, None)],
        flight_sessions=[
            make_flight("a", 1, 0, None, [(0, 47.0, 8.0)]),
            make_flight("b", 1, 900, None),
            make_flight("c", 1, 0, 10),
            make_flight("d", 2, 0, None),
            make_flight("e", 4, 0, None),
        ],
    )
    for _ in range(2):
        end_silent_flights(store, as_of=2000)
        assert values(store.read("live_status"), "aircraft_ref_id") == [2, 3]
        assert values(
            store.read("flight_sessions"), "session_uuid", *TIME_EXPRESSIONS[1:]
        ) == [
            ("a", 799, [0]),
            ("b", 900, []),
            ("c", 10, []),
            ("d", None, []),
            ("e", None, []),
        ]


def test_closed_flights_are_not_rescanned_or_rewritten(tmp_path):
    store = warehouse(
        tmp_path,
        flight_sessions=[
            make_flight("closed", 1, 0, 10),
            make_flight("open", 1, 20, None),
        ],
    )

    def get_closed_flight_file() -> str:
        return values(
            store.read("flight_sessions").filter("session_uuid = 'closed'"),
            "_metadata.file_name",
        )[0]

    end_silent_flights(store, as_of=0)
    closed_flight_file = get_closed_flight_file()
    end_silent_flights(store, as_of=0)
    assert get_closed_flight_file() == closed_flight_file
    assert not any(
        path.endswith(closed_flight_file)
        for path in read_open_flights(store.snapshot()).inputFiles()
    )


def test_batch_jobs_reject_stream_managed_tables(tmp_path):
    store = warehouse(tmp_path)
    with store.transaction() as txn:
        txn.create({STREAM_STATE_TABLE: RECENT_POINTS})
    with pytest.raises(ValueError, match="stream"):
        end_silent_flights(store, as_of=0)
    with pytest.raises(ValueError, match="stream"):
        backfill_flights(store, reports(make_report(1)))
