"""Cluster reports by altitude and speed into typical flight states, such as taxi, climb and cruise."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import grid_index
from skyledger.operators.reports import deduplicate_reports
from skyledger.plans.scratch import cached, materialize_with_metrics
from skyledger.rules import ALTITUDE_RANGE_M, MAX_VELOCITY
from skyledger.sources.dataset import read_table

# Reports are aggregated into grid cells of this size before clustering, which leaves at most about 12,600 cells.
CELL_SIZES = {"altitude": 100.0, "velocity": 5.0}

_RESTARTS = 3


class FlightStates(NamedTuple):
    """Cluster centres as (altitude, velocity), sorted by altitude, and the feature scales that normalize distances."""

    centres: list[tuple[float, ...]]
    spreads: list[float]


def fit_flight_states(
    reports: DataFrame, scales: list[float], k: int = 5
) -> FlightStates:
    """Fit k-means on all reports. They are scanned once; the iterations run on weighted cell means."""
    scaled_means = [
        F.avg(name) / scale for name, scale in zip(CELL_SIZES, scales, strict=True)
    ]
    cells = reports.groupBy(
        *[grid_index(F.col(name), size) for name, size in CELL_SIZES.items()]
    ).agg(
        array_to_vector(F.array(*scaled_means)).alias("features"),
        F.count("*").alias("weight"),
    )
    with cached(cells):
        if cells.isEmpty():
            return FlightStates([(0.0, 0.0)], scales)
        models = [
            KMeans(k=k, weightCol="weight", seed=seed, tol=0.01).fit(cells)
            for seed in range(_RESTARTS)
        ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return FlightStates(
        sorted(
            tuple((centre * scales).tolist()) for centre in best_model.clusterCenters()
        ),
        scales,
    )


def label_states(reports: DataFrame, states: FlightStates) -> DataFrame:
    """Add each report's nearest state: `state_no`, `centre_altitude` and `centre_velocity`."""
    candidates = []
    for state_no, centre in enumerate(states.centres):
        axes = list(zip(CELL_SIZES, centre, states.spreads, strict=True))
        distance = F.hypot(
            *[(F.col(name) - value) / scale for name, value, scale in axes]
        )
        centre_cols = [F.lit(value).alias(f"centre_{name}") for name, value, _ in axes]
        candidates.append(
            F.struct(
                distance.alias("distance"),
                F.lit(state_no).alias("state_no"),
                *centre_cols,
            )
        )
    nearest = reports.withColumn("nearest", F.array_min(F.array(*candidates)))
    return nearest.select(*reports.columns, "nearest.*").drop("distance")


def cluster_reports(reports: DataFrame, k: int = 5) -> DataFrame:
    """Fit `k` clusters to the reports with a plausible altitude and speed, and label those reports."""
    is_plausible = F.col("altitude").between(*ALTITUDE_RANGE_M) & F.col(
        "velocity"
    ).between(0, MAX_VELOCITY)
    valid_reports = deduplicate_reports(reports.filter(is_plausible), *CELL_SIZES)
    valid_reports, stddevs = materialize_with_metrics(
        valid_reports, *map(F.stddev_pop, CELL_SIZES)
    )
    return label_states(
        valid_reports,
        fit_flight_states(valid_reports, [stddev or 1.0 for stddev in stddevs], k),
    )


def cluster_flight_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each plausible report in a dataset with the nearest of five fitted flight states."""
    return cluster_reports(read_table(spark, data_dir, "position_reports"))
