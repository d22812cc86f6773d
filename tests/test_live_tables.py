"""Tests for the aircraft dimension and the live status table."""

from datetime import datetime

import pytest

from skyledger.jobs.live import (
    upsert_reports,
    upsert_valid_batches,
    merge_into_live_table,
    read_live_view,
)
from skyledger.jobs.warehouse import (
    create_tables,
    register_transponders,
    remove_aircraft,
)
from skyledger.operators.aircraft import attach_aircraft_id
from skyledger.operators.reports import storable_reports, with_batch_no
from skyledger.plans import ordering
from skyledger.schemas import DIM_AIRCRAFTS
from tests.builders import (
    make_aircraft,
    make_flight,
    make_df,
    make_report,
    reports,
    make_status,
    values,
    warehouse,
)
from tests.compare import assert_same_rows
from tests.odd_dataset import generate_edge_case_tables


def test_create_tables_is_idempotent(spark, tmp_path):
    before = warehouse(tmp_path, dim_aircrafts=[make_aircraft(1, "a1")]).snapshot()
    after = create_tables(spark, str(tmp_path)).snapshot()
    assert after.version == before.version
    assert values(after.read("dim_aircrafts"), "transponder_hex") == ["a1"]


def test_registration_keeps_first_seen_attributes(tmp_path):
    store = warehouse(
        tmp_path, dim_aircrafts=[make_aircraft(7, "known"), make_aircraft(9, None)]
    )
    first_seen_at = datetime(2024, 1, 1)
    reports_df = reports(
        make_report(1, "late", latitude=None),
        make_report(2, "early", origin_country=None),
        make_report(3, "late", origin_country="Sudland"),
        make_report(4, "early"),
        make_report(5, "known", origin_country="Sudland"),
        make_report(6, None),
    )
    for batch_time in (first_seen_at, None):
        register_transponders(store, reports_df, batch_time)
        assert values(store.read("dim_aircrafts")) == [
            (7, "known", "Norland", None),
            (9, None, "Norland", None),
            (10, "early", None, first_seen_at),
            (11, "late", "Sudland", first_seen_at),
        ]


def test_bulk_registration_assigns_consecutive_ids_across_blocks(tmp_path, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_BLOCK_ROWS", 10)
    store = warehouse(tmp_path)
    register_transponders(
        store, reports(*[make_report(i**2, f"a{i}") for i in range(1, 400)])
    )
    assert values(store.read("dim_aircrafts"), "aircraft_id", "transponder_hex") == [
        (i, f"a{i}") for i in range(1, 400)
    ]


def test_duplicate_transponder_resolves_to_lowest_aircraft_id():
    dim_df = make_df(
        DIM_AIRCRAFTS,
        [make_aircraft(5, "a1"), make_aircraft(3, "a1", None), make_aircraft(1, None)],
    )
    result_df = attach_aircraft_id(
        reports(
            make_report(1),
            make_report(2, "A1"),
            make_report(3, "a1 "),
            make_report(4, None),
        ),
        dim_df,
    )
    assert values(result_df, "seq", "aircraft_id", "registered_country") == [
        (1, 3, None)
    ]


@pytest.mark.parametrize(
    ("by_event_time", "expected"),
    [
        (False, [(1, None, 900), (2, "AAA1", 999), (3, "OLD1", 1000), (4, "AAA1", 5)]),
        (
            True,
            [(1, "AAA1", 1000), (2, "OLD1", 1000), (3, "OLD1", 1000), (4, "AAA1", 5)],
        ),
    ],
)
def test_late_report_overwrites_status_only_when_merging_by_arrival_order(
    by_event_time, expected, tmp_path
):
    dim_rows = [make_aircraft(i, f"a{i}") for i in (1, 2, 3, 4)]
    store = warehouse(
        tmp_path,
        dim_aircrafts=dim_rows,
        live_status=[make_status(1), make_status(2), make_status(3)],
    )
    rows = [
        make_report(1),
        make_report(2, time=900, callsign=None),
        make_report(3, "a2", 999),
        make_report(4, "a4", 5),
        make_report(5, "new"),
    ]
    for _ in range(2):
        merge_into_live_table(store, reports(*rows), by_event_time=by_event_time)
        assert (
            values(
                store.read("live_status"),
                "aircraft_ref_id",
                "callsign",
                "last_contact_ts",
            )
            == expected
        )


def test_upsert_result_is_independent_of_batch_boundaries(tmp_path):
    rows = sorted(
        generate_edge_case_tables()["position_reports"], key=lambda row: row["seq"]
    )
    single_batch_store = warehouse(tmp_path / "whole")
    multi_batch_store = warehouse(tmp_path / "cut")
    for store, batches in (
        (single_batch_store, [rows]),
        (multi_batch_store, [rows[:40], rows[40:500], rows[500:]]),
    ):
        for batch in batches:
            with store.transaction() as tables:
                upsert_reports(tables, storable_reports(reports(*batch)))
    assert_same_rows(
        read_live_view(multi_batch_store.snapshot()).toArrow(),
        read_live_view(single_batch_store.snapshot()).toArrow(),
    )


def test_failed_batch_writes_only_a_failure_record(tmp_path):
    store = warehouse(tmp_path)
    reports_df = reports(
        make_report(1, "lost", 0),
        make_report(2, None, 179, origin_country="c" * 101),
        make_report(3, "kept", 180),
        make_report(4, None, 180, callsign="C" * 21),
    )
    upsert_valid_batches(store, with_batch_no(reports_df))
    assert values(
        read_live_view(store.snapshot()), "aircraft_id", "transponder_hex"
    ) == [(1, "kept")]
    upsert_valid_batches(store, with_batch_no(reports(make_report(1, "mended", 0))))
    assert values(store.read("failed_batches")) == [(0, "country_too_long", 2, 1)]
    assert values(read_live_view(store.snapshot()), "transponder_hex") == [
        "kept",
        "mended",
    ]


def test_delete_cascades_to_live_status_and_is_blocked_by_flights(tmp_path):
    store = warehouse(
        tmp_path,
        dim_aircrafts=[make_aircraft(i, f"a{i}") for i in (1, 2, 3)],
        live_status=[make_status(1), make_status(2), make_status(3)],
        flight_sessions=[make_flight("f", 2, 0, 10)],
    )
    outcomes_df = remove_aircraft(
        store, make_df("aircraft_id long", [(1,), (1,), (2,), (9,), (None,)])
    )
    assert values(outcomes_df) == [
        (1, "deleted", 0),
        (2, "blocked", 1),
        (3, "kept", 0),
        (9, "unknown", 0),
    ]
    assert values(store.read("dim_aircrafts"), "aircraft_id") == [2, 3]
    assert values(store.read("live_status"), "aircraft_ref_id") == [2, 3]
    assert values(store.read("blocked_deletions")) == [(2, 1)]


def test_deleted_aircraft_id_is_never_reused(spark, tmp_path):
    store = warehouse(
        tmp_path, dim_aircrafts=[make_aircraft(1, "a1"), make_aircraft(2, "a2")]
    )
    delete_ids_df = make_df("aircraft_id long", [(2,)])
    remove_aircraft(store, delete_ids_df)
    reopened_store = create_tables(spark, str(tmp_path))
    register_transponders(reopened_store, reports(make_report(1, "new")))
    remove_aircraft(reopened_store, delete_ids_df)
    assert values(
        reopened_store.read("dim_aircrafts"), "aircraft_id", "transponder_hex"
    ) == [(1, "a1"), (3, "new")]
