"""Tests for column expressions. Malformed input strings are synthetic."""

import math
import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    EARTH_RADIUS_KM,
    bearing,
    destination,
    great_circle_km,
)
from skyledger.functions.numbers import is_finite, multiples_between, floor_to_multiple
from skyledger.functions.routes import route_length_km, usable_waypoints
from skyledger.functions.strict_json import json_type, with_json_value
from skyledger.functions.text import (
    callsign_or_null,
    clean_callsign,
    name_based_uuid,
    strip_whitespace,
)
from skyledger.functions.times import utc_date, utc_hour, utc_monday
from tests.builders import INF, NAN, make_flight, make_flights_df, make_df, utc_datetime

KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)


@pytest.fixture
def x():
    return F.col("x")


def evaluate(expression, data_type: str, inputs: list) -> list:
    """Evaluate `expression` with each input as column `x` and return the results in input order."""
    return [
        row[0]
        for row in make_df(f"x {data_type}", [(value,) for value in inputs])
        .select(expression)
        .collect()
    ]


def evaluate_on_routes(expression, *routes) -> list:
    flights_df = make_flights_df(
        *[make_flight("f", 1, 0, 1, route) for route in routes]
    ).withColumnRenamed("route_waypoints", "x")
    return [row[0] for row in flights_df.select(expression).collect()]


def test_strip_whitespace_matches_python_strip(x):
    texts = [
        f"{character}A {character}B{character}"
        for character in map(chr, [*range(0x3100), 0xFEFF, 0x1F6E9])
    ]
    assert evaluate(strip_whitespace(x), "string", texts) == [
        text.strip() for text in texts
    ]


def test_blank_callsign_is_cleaned_to_empty_then_null(x):
    callsigns = [None, "", " \t ", "AB 12   "]
    assert evaluate(clean_callsign(x), "string", callsigns) == [None, None, "", "AB 12"]
    assert evaluate(clean_callsign(clean_callsign(x)), "string", callsigns) == [
        None,
        None,
        None,
        "AB 12",
    ]
    assert evaluate(callsign_or_null(x), "string", callsigns) == [
        None,
        None,
        None,
        "AB 12",
    ]


def test_name_based_uuids_are_valid_and_deterministic(x):
    first_id, repeated_id, other_id = evaluate(
        name_based_uuid(x, F.lit(5)), "string", ["a", "a", "b"]
    )
    assert first_id == repeated_id != other_id
    assert str(uuid.UUID(first_id)) == first_id and uuid.UUID(first_id).version == 3


def test_nan_and_infinity_are_not_finite(x):
    assert evaluate(is_finite(x), "double", [0.0, NAN, INF, -INF, None]) == [
        True,
        False,
        False,
        False,
        None,
    ]


def test_floor_to_multiple_and_multiples_between_handle_negatives(x):
    assert evaluate(floor_to_multiple(x, 60), "long", [-61, -60, -1, 0, 59]) == [
        -120,
        -60,
        -60,
        0,
        0,
    ]
    assert evaluate(multiples_between(x, F.lit(60), 60), "long", [-61, 60, 61]) == [
        [-60, 0, 60],
        [60],
        None,
    ]


def test_utc_functions_ignore_session_time_zone(x):
    monday = 1_714_953_600
    timestamps = [utc_datetime(monday - 0.5), utc_datetime(monday)]
    assert evaluate(utc_date(x), "timestamp", timestamps) == [
        date(2024, 5, 5),
        date(2024, 5, 6),
    ]
    assert evaluate(utc_monday(x), "timestamp", timestamps) == [
        date(2024, 4, 29),
        date(2024, 5, 6),
    ]
    assert evaluate(F.unix_seconds(utc_hour(x)), "timestamp", timestamps) == [
        monday - 3600,
        monday,
    ]


def test_great_circle_distance_handles_antimeridian_and_antipodes(x):
    pairs = [
        [0, 179.5, 0, -179.5],
        [47, 8, -47, -172],
        [47, 8, 47, 8],
        [47, 8, None, 8],
    ]
    distances = evaluate(
        great_circle_km(x[0], x[1], x[2], x[3]), "array<double>", pairs
    )
    assert distances == pytest.approx([KM_PER_DEGREE, 180 * KM_PER_DEGREE, 0, None])


def test_destination_from_bearing_and_distance_matches_target(x):
    pairs = [[47, 8, 46, 6], [-16, 179.5, -17, -179], [89, 0, 89, 170]]
    coords = [x[index] for index in range(4)]
    destination_col = F.array(
        *destination(*coords[:2], bearing(*coords), great_circle_km(*coords))
    )
    assert evaluate(destination_col, "array<double>", pairs) == [
        pytest.approx(pair[2:]) for pair in pairs
    ]


def test_usable_waypoints_are_sorted_by_timestamp_then_array_index(x):
    route = [
        (9, 2.0, 0.0),
        None,
        (9, 1.0, 0.0),
        (None, 1.0, 1.0),
        (3, 91.0, 0.0),
        (4, NAN, 0.0),
        (1, 0.0, 0.0),
    ]
    assert evaluate_on_routes(usable_waypoints(x), route, None) == [
        [(1, 0, 0), (9, 2, 0), (9, 1, 0)],
        [],
    ]
    assert evaluate_on_routes(
        route_length_km(usable_waypoints(x)), route, []
    ) == pytest.approx([3 * KM_PER_DEGREE, 0])


def test_strict_json_accepts_only_single_complete_value(x):
    valid_cases = {
        "1": "integer",
        "1.0": "number",
        "1e2": "number",
        ' "a"\n': "string",
        "null": "null",
        "[]": "array",
    }
    valid_cases |= {"{}": "object", "true": "boolean"}
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            " ",
            "{} {}",
            "{},{}",
            "[]]",
            '1,{"_seal":1}] ',
            "{'a': 1}",
            "NaN",
            "[1",
        ]
    )
    parsed_df = with_json_value(
        make_df("x string", [(text,) for text in valid_cases | invalid_cases]),
        "value",
        x,
    )
    assert (
        dict(parsed_df.select(x, json_type(F.col("value"))).collect())
        == valid_cases | invalid_cases
    )
