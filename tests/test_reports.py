"""Tests for report cleaning, validation, bounding box matching and sampling."""

import math
from collections import Counter

from skyledger.jobs.reports import (
    sample_aircraft_by_country,
    quarantine_invalid_reports,
    write_track_sample,
)
from skyledger.operators.boxes import match_boxes, with_boxes
from skyledger.operators.reports import (
    split_by_width_limits,
    deduplicate_points,
    drop_late,
    drop_null_positions,
    drop_unkeyed,
    drop_zero_positions,
    with_speed_kmh,
)
from skyledger.schemas import WATCH_BOXES
from tests.builders import INF, NAN, make_df, make_report, reports, values


def test_zero_coordinates_are_dropped_by_producer_and_kept_by_processor():
    reports_df = reports(
        *[
            make_report(seq, latitude=lat)
            for seq, lat in enumerate([47.0, 0.0, -0.0, NAN, None])
        ]
    )
    assert values(drop_zero_positions(reports_df), "seq") == [0, 3]
    assert values(drop_null_positions(reports_df), "seq") == [0, 1, 2, 3]


def test_empty_transponder_code_is_a_valid_key():
    assert values(
        drop_unkeyed(reports(make_report(1, ""), make_report(2, None))), "seq"
    ) == [1]


def test_speed_is_converted_without_rounding():
    reports_df = reports(
        make_report(1, velocity=200.0),
        make_report(2, velocity=0.1),
        make_report(3, velocity=None),
    )
    assert values(with_speed_kmh(reports_df), "velocity_kmh") == [
        None,
        0.1 * 3.6,
        720.0,
    ]


def test_lateness_is_measured_in_whole_seconds():
    reports_df = reports(
        make_report(1, time=0, received=3600.9),
        make_report(2, time=0, received=3601),
        make_report(3, time=None),
    )
    assert values(drop_late(reports_df), "seq") == [1]


def test_width_limits_count_code_points_after_trimming():
    valid_df, rejected_df = split_by_width_limits(
        reports(
            make_report(
                1, "🛩" * 24, callsign=f"  {'C' * 20}\t", origin_country="é" * 100
            ),
            make_report(2, None, callsign=None, origin_country=None),
            make_report(3, "k" * 25),
            make_report(4, callsign="C" * 21),
            make_report(5, origin_country="é" * 101),
        )
    )
    assert values(valid_df, "seq") == [1, 2]
    assert values(rejected_df, "seq", "reason") == [
        (3, "key_too_long"),
        (4, "callsign_too_long"),
        (5, "country_too_long"),
    ]


def test_quarantine_writes_each_report_unmodified_to_exactly_one_partition(
    spark, tmp_path
):
    invalid_report = make_report(
        2, None, latitude=None, longitude=0.0, callsign=" " + "C" * 21
    )
    quarantine_invalid_reports(
        reports(make_report(1), make_report(1), invalid_report, invalid_report),
        str(tmp_path / "out"),
    )
    accepted_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/out/verdict={verdict}")
        for verdict in ("accepted", "rejected")
    )
    expected_problems = [
        ("null_position", None),
        ("zero_position", None),
        ("null_key", None),
        ("callsign_too_long", 21),
    ]
    assert values(accepted_df, "seq") == [1]
    assert values(rejected_df, "seq", "callsign", "problems") == [
        (2, invalid_report["callsign"], expected_problems)
    ]


def test_deduplication_flags_null_and_non_null_values_as_conflicting():
    rows = [
        make_report(1, altitude=None),
        make_report(1, altitude=None),
        make_report(2),
        make_report(3, "b"),
        make_report(4, "b"),
    ]
    assert values(
        deduplicate_points(reports(*rows)),
        "seq",
        "altitude",
        "row_count",
        "deliveries",
        "conflicting",
    ) == [
        (1, None, 3, 2, True),
        (3, 1000.0, 2, 2, False),
    ]


def test_report_on_shared_boundary_matches_both_boxes():
    boxes_df = make_df(
        WATCH_BOXES,
        [
            (1, "south", -1, 47, 0, 9),
            (2, "north", 47, 99, 0, 9),
            (3, "inverted", 48, 46, 0, 9),
        ],
    )
    reports_df = reports(
        *[
            make_report(seq, latitude=lat)
            for seq, lat in enumerate([47.0, 0.0, 95.0, -1.5, NAN, INF, None])
        ]
    )
    assert values(match_boxes(reports_df, boxes_df), "seq", "box_id") == [
        (0, 1),
        (0, 2),
        (1, 1),
        (2, 2),
    ]
    assert values(with_boxes(reports_df, boxes_df), "seq", "sort_array(boxes)") == list(
        enumerate([[1, 2], [1], [2]] + [[]] * 4)
    )


def make_fleet_reports() -> list[dict]:
    """Build two reports per aircraft plus a duplicate of each. Only the first report determines the stratum."""
    countries = ["Norland"] * 41 + [None] * 10 + [""]
    first_reports = [
        make_report(seq, f"a{seq}", origin_country=country)
        for seq, country in enumerate(countries)
    ]
    later_reports = [
        row | {"seq": row["seq"] + 100, "origin_country": "Elsewhere"}
        for row in first_reports
    ]
    return [*first_reports, *later_reports, make_report(999, None)] * 2


def test_stratified_sample_takes_ten_percent_per_country_with_complete_tracks(tmp_path):
    sample_rows = values(
        write_track_sample(reports(*make_fleet_reports()), str(tmp_path / "out")),
        "icao24",
        "stratum",
        "weight",
    )
    rows_per_aircraft = Counter(sample_rows)
    assert set(rows_per_aircraft.values()) == {2}
    assert Counter(stratum for _, stratum, _ in rows_per_aircraft) == {
        "Norland": 5,
        "(unknown)": 1,
        "": 1,
    }
    assert math.isclose(sum(weight for *_, weight in rows_per_aircraft), 52)


def test_sample_depends_on_seed_and_not_on_row_order():
    sample_rows = values(sample_aircraft_by_country(reports(*make_fleet_reports())))
    assert sample_rows == values(
        sample_aircraft_by_country(reports(*reversed(make_fleet_reports())))
    )
    assert sample_rows != values(
        sample_aircraft_by_country(reports(*make_fleet_reports()), seed=1)
    )
