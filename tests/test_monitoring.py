"""Monitoring tests with hand-computed expected results. The edge-case payloads are synthetic."""

import pytest

from skyledger.monitoring.messages import hourly_losses, profile_payload_fields
from skyledger.monitoring.polls import (
    hourly_availability,
    find_outages,
    snapshot_turnover,
)
from skyledger.monitoring.reception import dropouts_by_cell, find_transponder_conflicts
from skyledger.monitoring.warehouse import (
    find_flight_problems,
    find_live_history_mismatches,
)
from skyledger.rules import DEFAULT_TRANSPONDER_CODE
from skyledger.schemas import API_POLLS, DIM_AIRCRAFTS, LIVE_STATUS, TOPIC_MESSAGES
from tests.builders import (
    make_flight,
    make_flights_df,
    make_df,
    message,
    make_poll,
    make_report,
    reports,
    make_status,
    make_track,
    values,
    to_state_vector,
)


def test_conflict_detection_normalises_callsigns():
    callsign_variants = [
        "UXW1687 ",
        "uxw1687",
        "UXW 1687",
        "\tUXW1687",
        "UXW1687#UXW1687",
        "UXW1687",
    ] * 2
    rows = [
        make_report(seq, time=60 * seq, callsign=callsign)
        for seq, callsign in enumerate(callsign_variants)
    ]
    assert values(find_transponder_conflicts(reports(*rows))) == []
    other_callsign_rows = make_report(20, time=90, callsign="once"), make_report(
        21, time=660, callsign="after"
    )
    conflicts = values(
        find_transponder_conflicts(reports(*rows, *other_callsign_rows)),
        "callsign",
        "start_ts",
        "last_ts",
        "points",
    )
    assert conflicts == [("ONCE", 90, 90, 1), ("UXW1687", 0, 660, 10)]


def test_detects_gap_in_one_of_two_interleaved_flights():
    continuous_track = make_track(
        *range(0, 901, 60),
        icao24=DEFAULT_TRANSPONDER_CODE,
        callsign="STEADY",
        latitude=40.0
    )
    track_with_gap = make_track(
        30, 90, 690, icao24=DEFAULT_TRANSPONDER_CODE, first_seq=100, callsign="HOLED"
    )
    reports_df = reports(
        *continuous_track,
        *track_with_gap,
        make_report(200, DEFAULT_TRANSPONDER_CODE, 750, callsign="ho led")
    )
    dropouts = values(
        dropouts_by_cell(reports_df), "lat_cell", "steps", "holes", "unseen_s"
    )
    assert dropouts == [(80, 15, 0, 0), (94, 3, 1, 600)]


def test_profiling_infers_types_from_json_syntax_and_tolerates_duplicate_keys():
    payload = b'{"big": 12345678901234567890, "wide": 12345678901234567890.0, "deep": {"k": 1, "k": 2}, "icao24": "1"}'
    profile_df = profile_payload_fields(
        make_df(TOPIC_MESSAGES, [message(make_report(1), payload)])
    )
    assert values(profile_df, "field_name", "json_type", "expected") == [
        ("big", "integer", False),
        ("deep", "object", False),
        ("icao24", "string", True),
        ("wide", "number", False),
    ]


def test_dropped_messages_are_counted_at_first_failing_stage():
    rows = [
        make_report(1),
        make_report(2, None, latitude=None),
        make_report(3, None),
        make_report(4, "k" * 25),
    ]
    losses_df = hourly_losses(
        make_df(TOPIC_MESSAGES, [*map(message, rows), message(make_report(5), b"{")])
    )
    counts = values(
        losses_df,
        "messages",
        "unreadable",
        "no_position",
        "no_key",
        "too_wide",
        "stored",
    )
    assert counts == [(5, 1, 1, 1, 1, 1)]


def test_availability_and_outages():
    status_codes = {0: 200, 1: 429, 2: None, 3: 200, 20: 503}
    polls_df = make_df(
        API_POLLS,
        [make_poll(poll_id, [], code) for poll_id, code in status_codes.items()],
    )
    assert values(
        hourly_availability(polls_df),
        "unix_seconds(hour_start)",
        "availability",
        "availability_24h",
    ) == [
        (0, 2 / 4, 2 / 4),
        (3600, 0, 2 / 5),
    ]
    outages = values(
        find_outages(polls_df),
        "first_poll_id",
        "bad_polls",
        "rate_limited",
        "unix_seconds(recovered_at)",
    )
    assert outages == [(1, 2, 1, 540), (20, 1, 0, None)]


def test_turnover_skips_failed_poll():
    first_states, last_states = (
        [to_state_vector(make_report(1, code)) for code in codes]
        for codes in ("abb", "bcd")
    )
    turnover_df = snapshot_turnover(
        make_df(
            API_POLLS,
            [
                make_poll(1, first_states),
                make_poll(2, last_states, 503),
                make_poll(3, last_states),
            ],
        )
    )
    assert values(
        turnover_df, "poll_id", "previous_poll_id", "stayed", "appeared", "vanished"
    ) == [
        (1, None, 0, 2, 0),
        (3, 1, 1, 2, 1),
    ]


def test_warehouse_checks_report_integrity_violations():
    route = [(0, 47.0, 8.0), (300, 47.0, 8.0)]
    flights_df = make_flights_df(
        make_flight("a", 1, 0, 300, route),
        make_flight("b", 1, 299, 600, route[::-1]),
        make_flight("touching", 1, 600, 900, route),
        make_flight("instant", 1, 100, 100, route),
        make_flight("open", 2, 2000, None),
    )
    assert values(find_flight_problems(flights_df), "session_uuid", "problem") == [
        ("a", "overlap"),
        ("b", "out_of_order"),
        ("b", "overlap"),
        ("open", "no_route"),
    ]
    mismatches_df = find_live_history_mismatches(
        make_df(LIVE_STATUS, [make_status(1), make_status(2)]), flights_df
    )
    assert values(mismatches_df, "aircraft_ref_id", "problem") == [
        (1, "no_open_flight"),
        (2, "contact_before_start"),
    ]
