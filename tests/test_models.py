"""Model tests: holdout accuracy, absence of data leakage, and finite output for edge-case rows."""

import math
from datetime import UTC, datetime
from random import Random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger import models
from skyledger.models.altitudes import estimate_altitudes
from skyledger.models.anomalies import score_flights
from skyledger.models.durations import backtest_durations
from skyledger.models.forecast import backtest_traffic
from skyledger.models.positions import backtest_positions
from skyledger.models.regression import fit_linear
from skyledger.models.states import cluster_reports
from skyledger.schemas import WATCH_BOXES
from tests.builders import (
    INF,
    NAN,
    make_flight,
    make_flights_df,
    make_df,
    utc_datetime,
    make_report,
    reports,
    values,
)
from tests.compare import great_circle_km


def generate_route(
    origin: tuple,
    destination: tuple,
    rng: Random,
    bulge: float = 0.0,
    step_s: int = 300,
) -> list[tuple]:
    """Generate a slightly noisy route of 11 waypoints that curves north by `bulge` degrees at its midpoint."""
    return [
        (
            step * step_s,
            lat + bulge * math.sin(step * math.pi / 10) + rng.gauss(0, 0.003),
            lon,
        )
        for step, (lat, lon) in enumerate(np.linspace(origin, destination, 11).tolist())
    ]


@pytest.mark.parametrize("name", models.__all__)
def test_models_return_finite_values_for_edge_cases(name, spark, odd_dataset):
    result = getattr(models, name)(spark, odd_dataset).drop("altitude").collect()
    output_values = [value for row in result for value in row]
    assert output_values and None not in output_values
    assert all(
        math.isfinite(value) for value in output_values if isinstance(value, float)
    )


def test_clustering_recovers_states_numbered_by_altitude():
    rng = Random(0)
    centroids = [(100, 20), (1500, 90), (4000, 200), (7000, 130), (11_000, 250)]
    rows = [
        make_report(
            seq,
            altitude=rng.gauss(centroids[seq % 5][0], 100),
            velocity=rng.gauss(centroids[seq % 5][1], 3),
        )
        for seq in range(1000)
    ]
    edge_cases = [
        rows[0],
        make_report(-1, altitude=NAN),
        make_report(-2, velocity=None),
        make_report(-3, velocity=401.0),
    ]
    result = values(
        cluster_reports(reports(*rows, *edge_cases)),
        "seq",
        "state_no",
        "centre_altitude",
        "centre_velocity",
    )
    assert [row[:2] for row in result] == [(seq, seq % 5) for seq in range(1000)]
    assert [row[2:] for row in result[:5]] == [
        pytest.approx(centroid, abs=25) for centroid in centroids
    ]


def test_clusters_explain_most_variance_in_recorded_reports(spark, recordings):
    clustered_df = models.cluster_flight_states(spark, str(recordings / "sf0.01"))
    matrix = np.array(
        values(
            clustered_df, "altitude", "velocity", "centre_altitude", "centre_velocity"
        )
    )
    points, centroids = np.hsplit(matrix / np.tile(matrix[:, :2].std(axis=0), 2), 2)
    min_sq_distances = (
        ((points[:, None] - np.unique(centroids, axis=0)) ** 2).sum(axis=2).min(axis=1)
    )
    assert np.allclose(((points - centroids) ** 2).sum(axis=1), min_sq_distances)
    assert min_sq_distances.sum() <= 0.15 * ((points - points.mean(axis=0)) ** 2).sum()


def test_altitudes_are_imputed_without_holdout_leakage():
    def make_climb_report(seq: int) -> dict:
        altitude = 5000 + 4000 * math.sin(seq / 15)
        return make_report(
            seq, f"a{seq // 55}", 60 * seq, altitude=altitude, velocity=altitude / 40
        )

    rows = [make_climb_report(seq) for seq in range(550)]
    is_holdout = F.col("seq") % 10 == 0
    isolated_report = make_report(1001, "alone", altitude=None, velocity=INF)
    predictions = dict(
        values(
            estimate_altitudes(
                reports(*rows, isolated_report, isolated_report), is_holdout
            ),
            "seq",
            "predicted_altitude",
        )
    )
    assert 1000 <= predictions[1001] <= 9000
    assert (
        median(abs(predictions[row["seq"]] - row["altitude"]) for row in rows[::10])
        < 20
    )

    perturbed_rows = [
        row if row["seq"] % 10 else row | {"altitude": 77.0} for row in rows
    ]
    perturbed_predictions = dict(
        values(
            estimate_altitudes(reports(*perturbed_rows, isolated_report), is_holdout),
            "seq",
            "predicted_altitude",
        )
    )
    assert perturbed_predictions == pytest.approx(predictions)


def test_position_predictions_outperform_dead_reckoning_without_leakage():
    def make_orbit_report(seq: int) -> dict:
        """Build a report on a circular track around a point on the date line (111 km radius, 8 degrees per minute)."""
        angle = math.radians(8 * seq)
        position = {
            "latitude": 2 + math.cos(angle),
            "longitude": math.sin(angle) % 360 - 180,
        }
        return make_report(
            seq,
            time=60 * seq,
            velocity=258.7,
            true_track=(90.0 + 8 * seq) % 360,
            **position,
        )

    rows = [make_orbit_report(seq) for seq in range(400)]
    columns = ("seq", "predicted_lat", "predicted_lon")
    predictions = values(backtest_positions(reports(*rows), split_ts=18_000), *columns)
    errors_km = [
        great_circle_km(
            predicted, (rows[seq + 1]["latitude"], rows[seq + 1]["longitude"])
        )
        for seq, *predicted in predictions
    ]
    # Straight-line dead reckoning would be off by more than 1 km.
    assert len(errors_km) == 99 and max(errors_km) < 0.1

    perturbed_rows = [*rows[:-1], rows[-1] | {"latitude": 50.0, "velocity": 5.0}]
    assert values(
        backtest_positions(reports(*perturbed_rows), split_ts=18_000), *columns
    )[-1] == pytest.approx(predictions[-1])


def test_durations_are_predicted_without_target_leakage():
    rng = Random(0)
    split_time = datetime(1970, 1, 2, tzinfo=UTC)
    route_lengths = [rng.uniform(1, 9) for _ in range(400)]

    def generate_flights(delay_s: int) -> list[dict]:
        """Generate flights that speed up after their first leg. The last 100 start after the split and are delayed."""
        rows = []
        for i, degrees in enumerate(route_lengths):
            start, delay = (90_000, delay_s) if i >= 300 else (0, 0)
            end = start + int(400 * degrees) + 300 + delay
            route = [(start, 0.0, 0.0), (start + 300, 0.0, 0.3), (end, 0.0, degrees)]
            rows.append(make_flight(f"{i}", 1, start, end, route))
        return [
            *rows,
            make_flight("open", 1, 90_000, None),
            make_flight("routeless", 1, 90_000, 99_000, None),
        ]

    baseline, delayed = (
        values(
            backtest_durations(make_flights_df(*generate_flights(delay_s)), split_time)
        )
        for delay_s in (0, 5000)
    )
    assert (
        len(baseline) == 100
        and median(abs(predicted / actual - 1) for _, actual, predicted in baseline)
        < 0.02
    )
    assert [row[2] for row in delayed] == pytest.approx([row[2] for row in baseline])


def test_forecast_captures_daily_seasonality_without_leakage():
    boxes_df = make_df(
        WATCH_BOXES,
        [(1, "busy", 46.0, 48.0, 7.0, 9.0), (2, "inverted", 48.0, 46.0, 7.0, 9.0)],
    )
    training_counts = [hour % 24 * 2 for hour in range(72)]
    observations = [
        (hour, i)
        for hour, count in enumerate(training_counts + [3] * 24)
        for i in range(count)
    ]
    rows = [
        make_report(seq, f"a{i}", 3600 * hour)
        for seq, (hour, i) in enumerate(observations * 2)
    ]
    forecast_df = backtest_traffic(
        reports(*rows, make_report(-1, None)),
        boxes_df,
        utc_datetime(0),
        training_hours=72,
    )
    assert values(
        forecast_df,
        "box_id",
        "unix_seconds(hour_start) DIV 3600",
        "actual_aircraft",
        "forecast_aircraft",
    ) == [
        *[
            (1, 72 + hour, 3, pytest.approx(training_counts[hour]))
            for hour in range(24)
        ],
        *[(2, 72 + hour, 0, 0) for hour in range(24)],
    ]


def test_flags_detours_delays_and_diversions_on_curved_airway():
    rng = Random(0)
    west = (47.05, 6.05)
    east = (47.05, 10.05)
    routes = {
        f"usual-{i}": generate_route(west, east, rng, bulge=0.5) for i in range(20)
    }
    routes |= {
        f"rare-{i}": generate_route(west, (40.05 + i, 0.05), rng) for i in range(5)
    }
    routes |= {
        "detour": generate_route(west, east, rng, bulge=-0.5),
        "slow": generate_route(west, east, rng, bulge=0.5, step_s=900),
        "diverted": generate_route(west, (45.05, 9.05), rng, bulge=2.0),
    }
    light_aircraft_flights = [
        make_flight(f"light-{i}", 2, 0, 9000, generate_route(west, east, rng, 0.5, 900))
        for i in range(3)
    ]
    flights_df = make_flights_df(
        *[make_flight(name, 1, 0, 9000, route) for name, route in routes.items()],
        *light_aircraft_flights,
    )
    result = values(score_flights(flights_df), "session_uuid", "is_unusual", "reason")
    assert len(result) == flights_df.count()
    assert {name: reason for name, is_unusual, reason in result if is_unusual} == {
        "detour": "off_path",
        "diverted": "off_path",
        "slow": "timing",
    }


def test_linear_fit_handles_small_samples_and_outliers():
    def predict_at_ten(*examples: tuple) -> float:
        prediction_col = fit_linear(
            make_df("x double, y double", examples),
            [F.col("x")],
            F.col("y"),
            untrained=7.0,
        )
        return make_df("x double", [(10.0,)]).select(prediction_col).first()[0]

    assert predict_at_ten() == predict_at_ten((1, NAN)) == 7
    assert predict_at_ten((0, 0), (5, 10), (20, 40)) == pytest.approx(20, abs=0.5)
    assert predict_at_ten(
        *[(x, 2 * x) for x in range(30)], (9, 1e6), (12, 5000)
    ) == pytest.approx(20, abs=0.2)
