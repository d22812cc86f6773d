"""Compare pruned searches and analytics that SQL cannot express against brute-force implementations."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import permutations
from random import Random

import pytest

from skyledger.analytics.maps import simplified_waypoints
from skyledger.analytics.proximity import close_pairs, nearest_neighbours
from skyledger.analytics.similarity import match_routes
from skyledger.analytics.summaries import (
    country_quantiles,
    estimate_distinct_aircraft,
    hourly_sketches,
)
from skyledger.schemas import LIVE_STATUS
from tests.builders import (
    INF,
    NAN,
    make_flight,
    make_flights_df,
    make_df,
    make_report,
    reports,
    make_status,
    values,
)
from tests.compare import great_circle_km
from tests.odd_dataset import generate_edge_case_tables


def on_globe(point: dict | None) -> bool:
    return (
        bool(point)
        and point["lat"] is not None
        and abs(point["lat"]) <= 90
        and abs(point["lon"]) <= 180
    )


def douglas_peucker(points: list[complex], first: int, last: int) -> set[int]:
    def distance_to_segment(index: int) -> float:
        offset = points[index] - points[first]
        segment = points[last] - points[first]
        return (
            abs(offset - segment * min(max((offset / segment).real, 0), 1))
            if segment
            else abs(offset)
        )

    farthest = max(range(first + 1, last), key=distance_to_segment, default=None)
    if farthest is None or distance_to_segment(farthest) <= 0.02:
        return {first, last}
    return douglas_peucker(points, first, farthest) | douglas_peucker(
        points, farthest, last
    )


def test_simplified_routes_match_recursive_douglas_peucker():
    loop = [(0, 0, 0), (1, 0, 1), (2, 0, 0)]
    tie = [(0, 0, 0), (1, 1, 2), (2, 1, 2.015625), (3, 0, 4)]
    spiral = [
        (ts, ts * math.sin(ts / 9) / 900, ts * math.cos(ts / 9) / 900)
        for ts in range(2500)
    ]
    rows = generate_edge_case_tables()["flight_sessions"] + [
        make_flight(f"{len(route)}", 1, 0, 1, route) for route in (loop, tie, spiral)
    ]
    expected = []
    for row in rows:
        valid_points = [
            point
            for point in row["route_waypoints"] or []
            if on_globe(point) and point["ts"] is not None
        ]
        route = sorted(valid_points, key=lambda point: point["ts"])
        retained_indices = (
            douglas_peucker(
                [complex(p["lon"], p["lat"]) for p in route], 0, len(route) - 1
            )
            if route
            else ()
        )
        expected += [
            (row["session_uuid"], index + 1, *route[index].values())
            for index in retained_indices
        ]
    assert values(simplified_waypoints(make_flights_df(*rows))) == sorted(expected)


def test_match_routes_covers_all_flights_with_high_jaccard_similarity():
    rng = Random(0)
    rows = generate_edge_case_tables()["flight_sessions"]
    for index in range(120):
        route = [(0, index // 2, lon / 2) for lon in range(12) if rng.random() < 0.85]
        rows.append(make_flight(f"pair-{index}", 1, 0, 1, route))
    cells = {
        row["session_uuid"]: {
            (p["lat"] * 2 // 1, p["lon"] * 2 // 1)
            for p in filter(on_globe, row["route_waypoints"])
        }
        for row in rows
        if row["route_waypoints"]
    }
    eligible_ids = [flight_id for flight_id in cells if len(cells[flight_id]) >= 4]
    exact_jaccard = {
        (a, b): len(cells[a] & cells[b]) / len(cells[a] | cells[b])
        for a, b in permutations(eligible_ids, 2)
    }

    matches = values(match_routes(make_flights_df(*rows)))
    matched_ids = {flight_id for flight_id, _, _ in matches}
    assert len(matched_ids) == len(matches)
    assert all(similarity == exact_jaccard[a, b] >= 0.6 for a, b, similarity in matches)
    assert matched_ids >= {
        a for (a, _), similarity in exact_jaccard.items() if similarity >= 0.8
    }


def test_nearest_neighbours_match_brute_force_in_dense_and_sparse_regions():
    rng = Random(0)
    clustered = [(rng.gauss(47, 0.01), rng.gauss(8, 0.01)) for _ in range(60)]
    scattered = [(rng.uniform(-89, 89), rng.uniform(-180, 180)) for _ in range(30)]
    positions = dict(
        enumerate(
            [
                *clustered,
                *scattered,
                *[(46.0, 7.0)] * 40,
                (1.0, 179.99),
                (1.0, -179.99),
                (90.0, 0.0),
            ]
        )
    )
    rows = [
        make_status(aircraft_id, current_lat=lat, current_lon=lon)
        for aircraft_id, (lat, lon) in positions.items()
    ]
    expected = []
    for aircraft_id, position in positions.items():
        neighbours = sorted(
            (great_circle_km(position, other_position), other_id)
            for other_id, other_position in positions.items()
            if other_id != aircraft_id
        )
        expected += [
            (aircraft_id, rank, other_id)
            for rank, (_, other_id) in enumerate(neighbours[:3], 1)
        ]
    result_df = nearest_neighbours(
        make_df(LIVE_STATUS, [*rows, make_status(-1, current_lat=NAN)])
    )
    assert (
        values(result_df, "aircraft_ref_id", "neighbour_rank", "neighbour_id")
        == expected
    )


def test_nearest_neighbours_with_only_two_aircraft():
    status_df = make_df(
        LIVE_STATUS,
        [make_status(1), make_status(2, current_lat=-46.0, current_lon=-173.0)],
    )
    assert values(nearest_neighbours(status_df), "aircraft_ref_id", "neighbour_id") == [
        (1, 2),
        (2, 1),
    ]


def test_close_pairs_respect_thresholds_across_antimeridian():
    west_position = {"longitude": -179.99}
    reports_df = reports(
        make_report(1, "own", 1000, longitude=179.99),
        make_report(2, "near", 1010, altitude=1299.0, **west_position),
        make_report(3, "early", 989, **west_position),
        make_report(4, "low", 1000, altitude=700.0, **west_position),
        make_report(5, "far", 1000, latitude=47.05, **west_position),
        make_report(6, "odd", 1000, altitude=INF, **west_position),
    )
    assert values(close_pairs(reports_df), "icao24_a", "icao24_b", "close_pairs") == [
        ("near", "own", 1)
    ]


def test_sketches_estimate_hourly_daily_and_total_distinct_counts():
    rng = Random(0)
    rows = [
        make_report(seq, f"a{rng.randrange(30_000)}", rng.randrange(80_000, 90_000))
        for seq in range(40_000)
    ]
    rows += [make_report(-1, ""), make_report(-1, ""), make_report(-2, None)]
    codes_by_period = defaultdict(list)
    for row in rows[:-1]:
        for grain, period_s in (("hour", 3600), ("day", 86_400), ("all", 10**9)):
            codes_by_period[grain, row["time_position"] // period_s * period_s].append(
                row["icao24"]
            )
    result_df = estimate_distinct_aircraft(hourly_sketches(reports(*rows)))
    assert values(
        result_df,
        "grain",
        "unix_seconds(period_start)",
        "aircraft_estimate",
        "row_count",
    ) == [
        (*period, pytest.approx(len(set(codes)), rel=0.03), len(codes))
        for period, codes in sorted(codes_by_period.items())
    ]


@pytest.mark.parametrize("step_s", [1, 9])
def test_distinct_estimates_ignore_duplicates_and_row_order(step_s):
    def collect_estimates(reports_df) -> list[tuple]:
        return values(
            estimate_distinct_aircraft(hourly_sketches(reports_df)).drop("row_count")
        )

    rows = [make_report(seq, f"a{seq}", seq * step_s) for seq in range(20_000)]
    assert collect_estimates(reports(*rows).coalesce(1)) == collect_estimates(
        reports(*reversed(rows), *rows[::2]).repartition(3)
    )


def test_approximate_quantiles_are_input_values_within_rank_tolerance():
    rng = Random(0)
    rows = [
        make_report(seq, velocity=rng.expovariate(0.01), altitude=rng.randrange(9))
        for seq in range(20_000)
    ]
    rows += generate_edge_case_tables()["position_reports"]
    samples = defaultdict(list)
    for row in rows:
        for metric, field, factor in (
            ("speed_kmh", "velocity", 3.6),
            ("altitude_m", "altitude", 1),
        ):
            if None not in (row["origin_country"], row[field]) and math.isfinite(
                row[field]
            ):
                samples[row["origin_country"], metric].append(row[field] * factor)
    actual = values(country_quantiles(reports(*rows)))
    assert {(country, metric): count for country, metric, count, *_ in actual} == {
        k: len(v) for k, v in samples.items()
    }
    for country, metric, count, *estimates in actual:
        sample = sorted(samples[country, metric])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            lower_rank = bisect_left(sample, estimate)
            upper_rank = bisect_right(sample, estimate)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (quantile + 0.01) * count
                and upper_rank >= (quantile - 0.01) * count
            )
