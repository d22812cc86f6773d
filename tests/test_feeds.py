"""Tests for converting API responses to reports and messages. Malformed bodies and payloads are synthetic."""

import json
from datetime import date

from skyledger.jobs.feeds import archive_messages, encode_reports
from skyledger.operators.messages import WIRE_NAMES, decode_reports, with_payload
from skyledger.operators.polls import (
    explode_states,
    parse_polls,
    poll_counts,
    project_reports,
    publishable_reports,
)
from skyledger.rules import HOME_BOX
from skyledger.schemas import API_POLLS, REPORT_FIELDS, TOPIC_MESSAGES
from skyledger.sources.dataset import read_table
from skyledger.sources.landing import read_snapshots
from skyledger.sources.store import TableStore
from tests.builders import (
    INF,
    NAN,
    make_df,
    message,
    make_poll,
    make_report,
    reports,
    values,
    to_state_vector,
)
from tests.compare import assert_same_rows

VALID_VECTOR = to_state_vector(make_report(1))


def parse_poll_rows(*polls: dict):
    return parse_polls(make_df(API_POLLS, polls))


def decode_payloads(*payloads: bytes | None):
    return decode_reports(make_df("seq long, payload binary", enumerate(payloads)))


def test_poll_counts_classifies_outcomes_and_counts_vectors():
    vectors_without_position = [
        to_state_vector(make_report(1, longitude=0)),
        to_state_vector(make_report(1, latitude=None)),
        None,
        VALID_VECTOR[:3],
    ]
    cases = [
        (200, [VALID_VECTOR], ("ok", 1, 1)),
        (200, [VALID_VECTOR, *vectors_without_position], ("ok", 5, 1)),
        (200, [], ("empty", 0, 0)),
        (200, "{}", ("empty", 0, 0)),
        (200, '{"states": null}', ("empty", 0, 0)),
        (200, '{"time": 1, "time": 2, "states": [[]]}', ("ok", 1, 0)),
        (200, '{"states": {}}', ("failed", 0, 0)),
        (200, '{"states": "[[]]"}', ("failed", 0, 0)),
        (200, '{"states": [[1, 2', ("failed", 0, 0)),
        (200, '[{"states": [[]]}]', ("failed", 0, 0)),
        (200, "null", ("failed", 0, 0)),
        (200, '{"states": []} trailing', ("failed", 0, 0)),
        (200, "[]", ("failed", 0, 0)),
        (200, None, ("failed", 0, 0)),
        (429, [VALID_VECTOR], ("rate_limited", 0, 0)),
        (500, [VALID_VECTOR], ("http_error", 0, 0)),
        (None, [VALID_VECTOR], ("failed", 0, 0)),
    ]
    counts_df = poll_counts(
        parse_poll_rows(
            *[
                make_poll(poll_id, body, status)
                for poll_id, (status, body, _) in enumerate(cases)
            ]
        )
    )
    assert [row[2:] for row in values(counts_df)] == [
        expected for *_, expected in cases
    ]


def test_state_vector_maps_to_columns_with_longitude_before_latitude():
    vector = [
        "xyz",
        "AB 12 ",
        "Norland",
        7,
        99,
        8.5,
        47.25,
        900,
        True,
        120.5,
        270,
        0,
        [1, 2],
    ]
    result_df = project_reports(explode_states(parse_poll_rows(make_poll(1, [vector]))))
    assert values(result_df, *REPORT_FIELDS) == [
        ("xyz", "AB 12 ", "Norland", 8.5, 47.25, 900.0, 120.5, 270.0, 7)
    ]


def test_short_and_mistyped_vectors_produce_nulls():
    vectors = [None, ["a1"], ["a2", None, None, 1.5, 0, True, "north"]]
    result_df = project_reports(explode_states(parse_poll_rows(make_poll(1, vectors))))
    assert values(
        result_df,
        "vector_index",
        "slot_count",
        "icao24",
        "time_position",
        "longitude",
        "latitude",
    ) == [
        (0, None, None, None, None, None),
        (1, 1, "a1", None, None, None),
        (2, 7, "a2", None, None, None),
    ]


def test_bounding_box_filter_is_inclusive_and_optional():
    polls_df = parse_poll_rows(
        make_poll(
            1,
            [
                to_state_vector(make_report(1, latitude=lat, callsign="AB 12  "))
                for lat in (45.8, 47.8, 47.81, 0)
            ],
        )
    )
    assert values(publishable_reports(polls_df, HOME_BOX), "latitude", "callsign") == [
        (45.8, "AB 12"),
        (47.8, "AB 12"),
    ]
    assert values(publishable_reports(polls_df, None), "latitude") == [
        45.8,
        47.8,
        47.81,
    ]


def test_malformed_landing_record_counts_as_failed_poll(spark, tmp_path):
    (tmp_path / "polls.json").write_text(
        json.dumps(make_poll(1, [VALID_VECTOR]) | {"polled_at": None})
        + '\n{"poll_id": 2, "sta'
    )
    counts_df = poll_counts(parse_polls(read_snapshots(spark, str(tmp_path))))
    assert values(counts_df, "outcome", "published") == [("failed", 0), ("ok", 1)]


def test_payload_serializes_all_fields_including_nulls():
    row = make_report(
        1, callsign=None, origin_country='Côte "d\n\x1f', altitude=0.1 + 0.2
    )
    (payload,) = values(with_payload(reports(row)), "payload")
    assert json.loads(payload) == {
        wire_name: row[name] for name, wire_name in WIRE_NAMES.items()
    }
    assert b"\n" not in payload


def test_non_finite_values_round_trip_as_unquoted_literals():
    encoded_df = with_payload(
        reports(
            make_report(
                1, altitude=INF, velocity=-INF, true_track=NAN, callsign="Infinity"
            )
        )
    )
    assert (
        b'"altitude":Infinity,"velocity":-Infinity,"true_track":NaN'
        in values(encoded_df, "payload")[0]
    )
    decoded_rows = values(
        decode_reports(encoded_df.select("payload")),
        "altitude",
        "velocity",
        "isnan(true_track)",
        "callsign",
    )
    assert decoded_rows == [(INF, -INF, True, "Infinity")]


def test_nested_duplicate_json_key_does_not_drop_vectors():
    body = json.dumps({"states": [[*VALID_VECTOR[:12], "slot"], VALID_VECTOR]}).replace(
        '"slot"', '{"k": 1, "k": 2}'
    )
    assert values(
        poll_counts(parse_poll_rows(make_poll(1, body))),
        "outcome",
        "vectors",
        "published",
    ) == [("ok", 2, 2)]
    assert values(
        publishable_reports(parse_poll_rows(make_poll(1, body)), HOME_BOX), "icao24"
    ) == ["a1", "a1"]


def test_string_coordinates_are_excluded_from_published_count():
    vectors = [
        to_state_vector(make_report(1, longitude=text))
        for text in ("NaN", "Infinity", "8d", "47f", "8.5")
    ]
    assert values(
        poll_counts(parse_poll_rows(make_poll(1, [*vectors, VALID_VECTOR]))),
        "vectors",
        "published",
    ) == [(6, 1)]


def test_edge_case_reports_round_trip_unchanged(spark, odd_dataset):
    expected_df = (
        read_table(spark, odd_dataset, "position_reports")
        .drop("received_at")
        .distinct()
    )
    assert_same_rows(
        encode_reports(spark, odd_dataset).drop("payload").toArrow(),
        expected_df.toArrow(),
    )


def test_payload_must_be_single_complete_utf8_json_object():
    valid = b'{"icao24": "a1"}'
    invalid_payloads = [
        None,
        b"",
        b"null",
        valid[:-1],
        valid + valid,
        b"[" + valid + b"]",
        b'{"icao24": "\xff"}',
        b"7",
    ]
    assert values(decode_payloads(*invalid_payloads), "readable", "icao24") == [
        (False, None)
    ] * len(invalid_payloads)
    assert values(
        decode_payloads(b"{}", b"\n" + valid + b" "), "readable", "icao24"
    ) == [(True, None), (True, "a1")]


def test_type_mismatch_does_not_affect_other_fields():
    payload = b'{"latitude": "47", "altitude": [1], "timestamp": 1.5, "velocity": "NaN", "icao24": 12, "longitude": 8}'
    assert values(decode_payloads(payload), *REPORT_FIELDS) == [
        ("12", None, None, 8.0, None, None, None, None, None)
    ]


def test_field_names_are_case_sensitive():
    assert values(
        decode_payloads(b'{"ICAO24": "a1", "report": {"icao24": "a2"}}'), "icao24"
    ) == [None]


def test_reloading_a_day_overwrites_only_its_partition(spark, tmp_path):
    archive = TableStore(spark, str(tmp_path))
    first_day_message = message(make_report(1, time=86_399))
    malformed_messages = [
        message(make_report(seq, time=time), b"\xff{")
        for seq, time in ((2, 5), (4, 90_000))
    ]
    archive_messages(
        archive,
        make_df(
            TOPIC_MESSAGES,
            [
                first_day_message,
                message(make_report(3, time=86_400)),
                *malformed_messages,
            ],
        ),
    )
    first_day_partition = archive.snapshot().parts("reports")["1970-01-01"]

    corrected_messages = [
        message(make_report(9, time=5)),
        message(make_report(5, time=90_000)),
    ]
    archive_messages(
        archive, make_df(TOPIC_MESSAGES, corrected_messages), date(1970, 1, 2)
    )

    assert values(archive.read("reports"), "seq") == [1, 5]
    assert values(archive.read("unreadable"), "seq", "payload") == [(2, b"\xff{")]
    assert archive.snapshot().parts("reports")["1970-01-01"] == first_day_partition
