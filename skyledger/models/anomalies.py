"""Detect flights that deviate from the baseline path or timing of their connection (origin-destination pair).

Baselines use medians so that they are robust to outliers. Timing is normalized by each aircraft's typical speed,
so a light aircraft is not flagged just for being slower than a jet. A connection's baselines are shrunk towards
the straight-line path and the fleet-wide baselines, more strongly the fewer flights it has. This exposes
diversions and turn-backs, which head for one airfield and land at another.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics.places import CELLS_PER_DEGREE, cluster_route_endpoints
from skyledger.functions.geo import map_cell
from skyledger.functions.polylines import evenly_spaced_points, greatest_offset_km
from skyledger.functions.routes import (
    first_element,
    last_element,
    route_length_km,
    waypoint_distance_km,
)
from skyledger.models.lines import median, typical_lines
from skyledger.operators.sessions import finished_routes
from skyledger.plans.joins import join_lookup
from skyledger.plans.scratch import materialize
from skyledger.sources.dataset import read_table

# Weight of the fleet-wide prior, as an equivalent number of peer flights on a connection.
FLEET_WEIGHT = 1.0

# A flight is anomalous if its deviation exceeds this multiple of the baseline deviation.
ANOMALY_THRESHOLD = 5.0

# Lower bound on the baseline of each deviation metric: the maximum distance from the baseline path
# as a fraction of the span, and the absolute log ratios of distance and duration to their baselines.
MIN_BASELINE_DEVIATIONS = {"off_path": 0.03, "detour": 0.03, "timing": 0.1}

_CONNECTION_KEYS = ["origin", "destination"]


def flights_between_airfields(sessions: DataFrame) -> DataFrame:
    """Return each completed flight with its inferred origin and destination, route, distance and duration.

    `span_km` is the direct distance or, for a round trip, twice the distance to the farthest waypoint.
    """
    route = F.col("route")
    endpoints = dict(
        zip(_CONNECTION_KEYS, (first_element(route), last_element(route)), strict=True)
    )
    airfields = materialize(cluster_route_endpoints(sessions).select("node", "root"))
    flights = finished_routes(sessions)
    for name, endpoint in endpoints.items():
        with_cell = flights.withColumn(
            "node", map_cell(endpoint["lat"], endpoint["lon"], CELLS_PER_DEGREE)
        )
        flights = join_lookup(
            with_cell, airfields, ["node"], spread_by="session_uuid"
        ).withColumnRenamed("root", name)
    round_trip_km = 2 * F.array_max(
        F.transform(
            route, lambda point: waypoint_distance_km(endpoints["origin"], point)
        )
    )
    span = F.when(_is_round_trip(), round_trip_km).otherwise(
        waypoint_distance_km(*endpoints.values())
    )
    return flights.select(
        "session_uuid",
        "aircraft_ref_id",
        *_CONNECTION_KEYS,
        "tracked_s",
        F.greatest(span, F.lit(1.0)).alias("span_km"),
        F.greatest(route_length_km(route), F.lit(1.0)).alias("flown_km"),
        route,
    )


def _is_round_trip() -> Column:
    return F.col("origin") == F.col("destination")


def _blend_with_fleet(connection_value: Column, fleet_value: Column) -> Column:
    peer_count = F.col("peers")
    return (peer_count * connection_value + FLEET_WEIGHT * fleet_value) / (
        peer_count + FLEET_WEIGHT
    )


def _with_baselines(
    flights: DataFrame, metrics: Mapping[str, Column], *, fleet_of_connections: bool
) -> DataFrame:
    """Add `peers` and a `usual_<name>` baseline per metric: the connection median blended with the fleet median.

    The fleet median is computed over all flights or, if `fleet_of_connections` is set, over connections, so that
    a busy connection counts only once.
    """
    baseline_cols = {f"usual_{name}": value for name, value in metrics.items()}
    medians = [median(value).alias(name) for name, value in baseline_cols.items()]
    by_connection = materialize(
        flights.groupBy(*_CONNECTION_KEYS).agg(
            (F.count("*") - 1).alias("peers"), *medians
        )
    )
    population = (
        by_connection if fleet_of_connections else flights.withColumns(baseline_cols)
    )
    fleet_medians = population.agg(
        *[F.percentile_approx(name, 0.5).alias(name) for name in baseline_cols]
    ).first()
    joined = join_lookup(
        flights.drop("peers"), by_connection, _CONNECTION_KEYS, spread_by="session_uuid"
    )
    return joined.withColumns(
        {
            name: _blend_with_fleet(F.col(name), F.lit(value))
            for name, value in fleet_medians.asDict().items()
        }
    )


def _with_reference_spans(flights: DataFrame) -> DataFrame:
    """Replace round-trip spans with the airfield's median, and add `span_s` at the aircraft's median speed."""
    aircraft_paces = flights.groupBy("aircraft_ref_id").agg(
        median(F.col("tracked_s") / F.col("flown_km")).alias("s_per_km")
    )
    round_trip_spans = (
        flights.filter(_is_round_trip())
        .groupBy(*_CONNECTION_KEYS)
        .agg(median(F.col("span_km")).alias("round_km"))
    )
    with_pace = join_lookup(
        flights,
        materialize(aircraft_paces),
        ["aircraft_ref_id"],
        spread_by="session_uuid",
    )
    joined = join_lookup(
        with_pace,
        materialize(round_trip_spans),
        _CONNECTION_KEYS,
        "left",
        spread_by="session_uuid",
    )
    span_km = F.coalesce("round_km", "span_km")
    return joined.withColumns(
        {"span_km": span_km, "span_s": span_km * F.col("s_per_km")}
    )


def _compute_deviations(flights: DataFrame) -> DataFrame:
    """Compute each flight's deviation from the baseline path, distance and duration, using all its waypoints."""
    route, line, span_km, span_s = map(F.col, ("route", "line", "span_km", "span_s"))
    ratios = {
        "stretch": F.col("flown_km") / span_km,
        "slowness": F.col("tracked_s") / span_s,
    }
    baselines = _with_baselines(
        _with_reference_spans(flights), ratios, fleet_of_connections=False
    )
    direct_path = evenly_spaced_points(
        F.array(first_element(route), last_element(route)),
        (F.array_size(line) / 3).cast("int"),
    )
    return (
        join_lookup(
            baselines,
            typical_lines(flights, _CONNECTION_KEYS),
            _CONNECTION_KEYS,
            spread_by="session_uuid",
        )
        .withColumns(
            {
                "usual_km": span_km * F.col("usual_stretch"),
                "usual_s": span_s * F.col("usual_slowness"),
            }
        )
        .withColumn(
            "off_path_km",
            greatest_offset_km(route, F.zip_with(line, direct_path, _blend_with_fleet)),
        )
        .withColumn("off_path", F.col("off_path_km") / span_km)
        .withColumn("detour", F.abs(F.ln(F.col("flown_km") / F.col("usual_km"))))
        .withColumn("timing", F.abs(F.ln(F.col("tracked_s") / F.col("usual_s"))))
        .drop("route", "line")
    )


def score_flights(sessions: DataFrame) -> DataFrame:
    """Return each completed flight with its anomaly `score`, main `reason` and `is_unusual` flag.

    The score is the highest ratio of deviation to baseline deviation across all metrics. `peers` is
    the number of other flights on the same connection.
    """
    flights = materialize(
        _compute_deviations(materialize(flights_between_airfields(sessions)))
    )
    scores = [
        F.struct(
            (F.col(name) / F.greatest(f"usual_{name}", F.lit(floor))).alias("score"),
            F.lit(name).alias("reason"),
        )
        for name, floor in MIN_BASELINE_DEVIATIONS.items()
    ]
    cell_centres = [
        ((F.col(name)[f"{axis}_cell"] + 0.5) / CELLS_PER_DEGREE).alias(f"{name}_{axis}")
        for name in _CONNECTION_KEYS
        for axis in ("lat", "lon")
    ]
    metric_cols = [
        "peers",
        "off_path_km",
        "flown_km",
        "usual_km",
        "tracked_s",
        "usual_s",
    ]
    return (
        _with_baselines(
            flights,
            {name: F.col(name) for name in MIN_BASELINE_DEVIATIONS},
            fleet_of_connections=True,
        )
        .withColumn("worst", F.greatest(*scores))
        .select(
            "session_uuid", "aircraft_ref_id", *cell_centres, *metric_cols, "worst.*"
        )
        .withColumn("is_unusual", F.col("score") > ANOMALY_THRESHOLD)
    )


def unusual_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each flight in a dataset by its deviation from the baseline for its origin and destination."""
    return score_flights(read_table(spark, data_dir, "flight_sessions"))
