"""A small dataset with frequent data quality issues. All data, including the malformed JSON, is synthetic.

Keys are skewed: one transponder code has a third of the reports and one aircraft a third of the flights. Numbers
include NaN and infinity, timestamps fall exactly on rule thresholds, and tracks cross the antimeridian.
"""

import json
import math
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from skyledger.rules import DEFAULT_TRANSPONDER_CODE
from skyledger.sources.dataset import SNAPSHOT_TS, TABLES
from tests.builders import (
    INF,
    NAN,
    make_aircraft,
    make_arrow_table,
    make_flight,
    message,
    make_poll,
    make_report,
    make_status,
    to_state_vector,
)

ICAO24_CODES = [f"a{index:05x}" for index in range(25)] + [
    "",
    "A00001",
    "a00001 ",
    "k" * 24,
    "k" * 25,
    "🛩" * 24,
]
CALLSIGNS = [
    None,
    "",
    "    ",
    " SWR12\x1f\t",
    "swr 7",
    "HBXYZ",
    " " + "C" * 20 + " ",
    "C" * 21,
]
COUNTRIES = [None, "", "norland", "Côte d'Azur, Sud", "é" * 100, "é" * 101]
AIRFIELDS = [
    (47.45, 8.55),
    (46.24, 6.11),
    (48.35, 11.79),
    (45.63, 8.72),
    (47.8, 10.5),
    (44.9, 4.9),
]

EDGE_CASE_NUMBERS = [None, 0.0, -0.0, NAN, INF, -INF]
EDGE_CASE_FIELD_VALUES = {
    "icao24": [None, *ICAO24_CODES[-6:]],
    "callsign": CALLSIGNS,
    "origin_country": COUNTRIES,
    "latitude": [*EDGE_CASE_NUMBERS, 45.8, 47.8, 85.0, 90.0, -90.0, 95.0],
    "longitude": [*EDGE_CASE_NUMBERS, 5.9, 10.5, 180.0, -180.0, 181.0],
    "altitude": [*EDGE_CASE_NUMBERS, -300.0, 99_000.0],
    "velocity": [*EDGE_CASE_NUMBERS, 400.0, 4000.0, -5.0],
    "true_track": [*EDGE_CASE_NUMBERS, 45.0, 315.0, 360.0, 400.0],
    "time_position": [None, 0, -5],
}
EDGE_CASE_PAYLOADS = [
    b"",
    b"null",
    b"{}",
    b"[]",
    b'"text"',
    b"\xff\xfe{}",
    b'{"icao24": "a00001", "latitude": 47',
    b'{"icao24": "a00001"} {"icao24": "a00002"}',
    b'[{"icao24": "a00001", "latitude": 47, "longitude": 8}]',
    b'{"ICAO24": "a00001", "latitude": 47, "longitude": 8, "extra": {"a": [1]}}',
    b'{"icao24": "a00002", "latitude": "47.0", "longitude": true}',
    b'{\n"timestamp": 1715000000.5, "longitude": 8, "latitude": 4.7e1, "icao24": "a00003", "velocity": "fast"}\n',
    b'{"icao24": 12, "latitude": 47, "longitude": 8, "altitude": [1, 2], "velocity": {"v": 1}, "true_track": 5}',
]
EDGE_CASE_RESPONSE_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    "{}",
    '{"states": null}',
    '{"states": []}',
    '{"states": 3}',
    '{"states": [[',
]
EDGE_CASE_ROUTES = [
    None,
    "",
    "{}",
    "null",
    "[]",
    '[{"ts": 1',
    '[null, 3, {"ts": 1.5, "lat": "47", "lon": 8, "x": 1}]',
]
BOUNDING_BOXES = [
    (1, "home", 45.8, 47.8, 5.9, 10.5),
    (2, "nested", 47.0, 47.8, 8.0, 9.0),
    (3, "adjoining", 47.8, 49.0, 5.9, 12.0),
    (4, "inverted", 47.0, 46.0, 5.0, 9.0),
    (5, "origin", -1.0, 50.0, -1.0, 1.0),
    (6, "date line", -20.0, -10.0, 179.0, 185.0),
    (7, "unvisited", -60.0, -59.0, 20.0, 21.0),
]


def _inject_edge_cases(
    rng: Random, row: dict, edge_cases: dict[str, list], probability: float
) -> dict:
    return row | {
        field: rng.choice(candidates)
        for field, candidates in edge_cases.items()
        if rng.random() < probability
    }


def _path(
    rng: Random, timestamp: int, time_steps: list[int]
) -> list[tuple[int, float, float]]:
    """Generate (timestamp, lat, lon) points along a slightly noisy line between two airfields."""
    origin, destination = (
        [(-16.0, 179.3), (-16.5, 180.8)]
        if rng.random() < 0.1
        else rng.sample(AIRFIELDS, 2)
    )
    num_points, points = rng.randint(1, 24), []
    for index in range(num_points):
        lat, lon = (
            a + (b - a) * index / max(num_points - 1, 1)
            for a, b in zip(origin, destination, strict=True)
        )
        points.append(
            (
                timestamp,
                lat + rng.gauss(0, 0.02),
                (lon + rng.gauss(0, 0.02) + 180) % 360 - 180,
            )
        )
        timestamp += rng.choice(time_steps)
    return points


def _generate_reports(rng: Random) -> list[dict]:
    rows = []
    for track_index in range(180):
        # Cluster traffic into a few bursts so that tracks overlap and the shared code has no gaps within a burst.
        burst_offset_s = rng.choice([0, 55, 67, 100, 150]) * 3600
        start = SNAPSHOT_TS + burst_offset_s + rng.randrange(0, 8 * 3600, 20)
        heading_step = rng.choice([0, 0, 50, -70])
        icao24 = (
            DEFAULT_TRANSPONDER_CODE
            if track_index % 3 == 0
            else rng.choice(ICAO24_CODES)
        )
        for point_index, (time, lat, lon) in enumerate(
            _path(rng, start, [60, 180] * 8 + [1, 299, 300, 1200, 1201])
        ):
            fields = {
                "latitude": lat,
                "longitude": lon,
                "callsign": f"SWR{track_index}".ljust(8),
            }
            fields |= {
                "altitude": 400.0 * min(point_index, 12, 20 - point_index),
                "velocity": rng.uniform(50, 250),
            }
            fields |= {"true_track": point_index * heading_step % 360 + 0.5}
            for copy_index in range(rng.choice([1] * 8 + [2, 3])):
                lag = rng.choice([5.5] * 20 + [-30, 0, 900, 2500, 3600.9, 3601, 70_000])
                report_icao24 = (
                    rng.choice([icao24, rng.choice(ICAO24_CODES)])
                    if copy_index
                    else icao24
                )
                rows.append(
                    _inject_edge_cases(
                        rng,
                        make_report(
                            0, report_icao24, time, time + lag + copy_index, **fields
                        ),
                        EDGE_CASE_FIELD_VALUES,
                        0.03,
                    )
                )
    rows.sort(key=lambda row: row["received_at"].timestamp() + rng.uniform(0, 300))
    rows = [row | {"seq": 3 * index + 1} for index, row in enumerate(rows)]
    rows += rng.choices(rows, k=100)
    return rng.sample(rows, len(rows))


def _sanitize_for_json(row: dict) -> dict:
    """Replace NaN and infinity with None, since JSON cannot represent them."""
    return row | {
        field: None
        for field, value in row.items()
        if isinstance(value, float) and not math.isfinite(value)
    }


def _generate_messages(rng: Random, reports: list[dict]) -> list[dict]:
    messages_by_seq = {row["seq"]: message(_sanitize_for_json(row)) for row in reports}
    return [
        _inject_edge_cases(rng, row, {"payload": [None, *EDGE_CASE_PAYLOADS]}, 0.05)
        for row in messages_by_seq.values()
    ]


def _generate_polls(rng: Random, reports: list[dict]) -> list[dict]:
    rows = []
    for poll_id in range(0, 600, 2):
        vectors = [
            to_state_vector(_sanitize_for_json(row))
            for row in rng.sample(reports, rng.randint(1, 6))
        ]
        vectors += rng.choice(
            [[], [], [None], [vectors[0]], [vectors[0][:3]], [[*vectors[0], [1, 2]]]]
        )
        row = make_poll(poll_id, vectors, run_id=rng.randint(1, 3))
        rows.append(
            _inject_edge_cases(
                rng,
                row,
                {"body": EDGE_CASE_RESPONSE_BODIES, "status_code": [None, 429, 503]},
                0.25,
            )
        )
    return rows


def _generate_flights(rng: Random) -> list[dict]:
    rows = []
    for index in range(300):
        start = SNAPSHOT_TS - rng.randrange(0, 6 * 86_400, 1800)
        route = _path(rng, start, [300] * 30 + [0, 299, 900, -100])
        end = rng.choice(
            [route[-1][0] + 0.25] * 12
            + [None, None, start - 60, start + 1800, start + 200_000]
        )
        if rng.random() < 0.2:
            invalid_point = rng.choice(
                [
                    None,
                    (None, 47.0, 8.0),
                    (start, None, 8.0),
                    (start, NAN, 8.0),
                    (1, 47.0, INF),
                ]
            )
            route.insert(rng.randrange(len(route)), invalid_point)
        row = make_flight(
            f"flight-{index}",
            1 if index % 3 == 0 else rng.randint(1, 45),
            start,
            end,
            route,
        )
        rows.append(
            _inject_edge_cases(
                rng, row, {"start_time": [None], "route_waypoints": [None, []]}, 0.04
            )
        )
    return [_inject_edge_cases(rng, row, {"callsign": CALLSIGNS}, 0.4) for row in rows]


def _generate_statuses(rng: Random, aircraft_ids: list[int | None]) -> list[dict]:
    rows = []
    for aircraft_id in aircraft_ids:
        lat, lon = rng.choice([AIRFIELDS[0], rng.choice(_path(rng, 0, [1]))[1:]])
        last_contact = SNAPSHOT_TS - rng.choice(
            [-10, 0, 60, 1200, 1200, 1201, 400_000, -900_000]
        )
        row = make_status(aircraft_id, last_contact, current_lat=lat, current_lon=lon)
        edge_cases = {
            "last_contact_ts": [None],
            "current_lat": [None, NAN, 90.0],
            "altitude_meters": [None],
        }
        rows.append(
            _inject_edge_cases(rng, row, edge_cases | {"callsign": CALLSIGNS}, 0.1)
        )
    return rows


def _generate_staging_tables(rng: Random, flights: list[dict]) -> dict[str, list[dict]]:
    aircraft_ids = [None, *range(40)]
    aircraft_rows = [
        make_aircraft(aircraft_id, code)
        for aircraft_id, code in enumerate([*ICAO24_CODES, None, None, ICAO24_CODES[0]])
    ]
    flight_rows = [
        row
        | {
            "aircraft_ref_id": rng.choice(aircraft_ids),
            "route_json": json.dumps([{"ts": 5, "lat": 47, "lon": 8.5}]),
        }
        for row in flights[:20]
        + [row | {"session_uuid": f"{row['session_uuid']}b"} for row in flights[:80]]
    ]
    aircraft_edge_cases = {"aircraft_id": [None, 3], "origin_country": COUNTRIES}
    flight_edge_cases = {
        "session_uuid": [None, "twice"],
        "route_json": EDGE_CASE_ROUTES,
    }
    return {
        "staged_aircrafts": [
            _inject_edge_cases(rng, row, aircraft_edge_cases, 0.15)
            for row in aircraft_rows
        ],
        "staged_status": _generate_statuses(
            rng, aircraft_ids + rng.sample(aircraft_ids, 5)
        ),
        "staged_sessions": [
            _inject_edge_cases(rng, row, flight_edge_cases, 0.25)
            for row in flight_rows + flight_rows[-2:]
        ],
    }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate the rows for each table, keyed by table name."""
    rng = Random(seed)
    reports = _generate_reports(rng)
    flights = _generate_flights(rng)
    codes = [
        DEFAULT_TRANSPONDER_CODE,
        *ICAO24_CODES[:15],
        "",
        None,
        None,
        ICAO24_CODES[0],
        ICAO24_CODES[1],
    ]
    aircraft_rows = [
        make_aircraft(2 * index + 1, code, rng.choice(COUNTRIES[:5]))
        for index, code in enumerate(codes)
    ]
    return {
        "position_reports": reports,
        "topic_messages": _generate_messages(rng, reports),
        "api_polls": _generate_polls(rng, reports),
        "dim_aircrafts": [*aircraft_rows, make_aircraft(60, "idle")],
        "live_status": _generate_statuses(rng, [*rng.sample(range(1, 45), 35), 60]),
        "flight_sessions": flights,
        "aircraft_deletions": [
            (aircraft_id, None) for aircraft_id in (None, 1, 1, 2, 60, 60, 999)
        ],
        "watch_boxes": BOUNDING_BOXES,
        **_generate_staging_tables(rng, flights),
    }


def write_edge_case_dataset(output_dir: Path, seed: int = 0) -> None:
    for table_name, rows in generate_edge_case_tables(seed).items():
        pq.write_table(
            make_arrow_table(TABLES[table_name], rows),
            output_dir / f"{table_name}.parquet",
        )
