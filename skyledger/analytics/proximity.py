"""Nearest-neighbour search and close-encounter detection for aircraft.

Positions are bucketed into cubes on an Earth-centred Cartesian grid, which has no discontinuity at the
antimeridian or the poles. Euclidean distance never exceeds great-circle distance, so searching the cubes
within a radius yields no false negatives, and the search is an equi-join on the cube key.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    cartesian_km,
    great_circle_km,
    on_globe,
)
from skyledger.functions.numbers import (
    clamp,
    grid_index,
    explode_grid_indices,
    is_finite,
)
from skyledger.operators.tracks import track_points
from skyledger.plans.grids import Reach, find_candidate_pairs
from skyledger.plans.joins import join_lookup
from skyledger.plans.scratch import materialize, materialize_with_metrics
from skyledger.rules import FLIGHT_GAP_S
from skyledger.sources.dataset import SNAPSHOT_TS, read_table

# A cube at level n has an edge length of 2^n km: from about a centimetre to more than the Earth's diameter.
_LEVELS = range(-16, 15)

# Tolerance for floating-point error in the Earth-centred coordinates.
_MARGIN_KM = 1e-6


def _cube_edge_km() -> Column:
    return F.pow(2.0, "level")


def _assign_cubes(points: DataFrame, levels: list[int]) -> DataFrame:
    """Explode each point into one row per level, with the indices of the cube that contains it."""
    exploded = points.withColumn("level", F.explode(F.lit(levels).cast("array<int>")))
    return exploded.withColumns(
        {f"cube_{axis}": grid_index(F.col(axis), _cube_edge_km()) for axis in AXES}
    )


def _search_radii(candidates: DataFrame, min_aircraft: int) -> DataFrame:
    """Compute each position's search `level` and a `radius` covering `min_aircraft` aircraft, including its own.

    The radius is derived from the smallest enclosing cube that contains enough aircraft. It therefore shrinks
    where traffic is dense, which bounds the number of positions that probe any one cube.
    """
    cube_keys = ["level", *[f"cube_{axis}" for axis in AXES]]
    bucketed = _assign_cubes(candidates, list(_LEVELS))
    extents = [
        agg_fn(axis).alias(f"{axis}_{agg_fn.__name__}")
        for axis in AXES
        for agg_fn in (F.min, F.max)
    ]
    eligible_cubes = (
        bucketed.groupBy(*cube_keys)
        .agg(F.count("*").alias("aircraft"), *extents)
        .filter((F.col("aircraft") >= min_aircraft) | (F.col("level") == _LEVELS[-1]))
    )
    deltas = [
        F.greatest(
            F.col(axis) - F.col(f"{axis}_min"), F.col(f"{axis}_max") - F.col(axis)
        )
        for axis in AXES
    ]
    farthest_corner_km = F.sqrt(sum(delta * delta for delta in deltas))
    return (
        bucketed.filter(F.col("seat") == 1)
        .join(eligible_cubes.hint("merge"), cube_keys)
        .groupBy("lat", "lon", *AXES)
        .agg((F.min(farthest_corner_km) + _MARGIN_KM).alias("radius"))
        .withColumn(
            "level",
            clamp(F.ceil(F.log2("radius")), _LEVELS[0], _LEVELS[-1]).cast("int"),
        )
    )


def nearest_neighbours(live_status: DataFrame, k: int = 3) -> DataFrame:
    """Find the `k` nearest neighbours of each status row with valid coordinates.

    There is no distance limit. Ties are broken by the lowest aircraft id.
    """
    aircraft = live_status.select(
        "aircraft_ref_id",
        F.col("current_lat").alias("lat"),
        F.col("current_lon").alias("lon"),
        "altitude_meters",
    ).filter(on_globe(F.col("lat"), F.col("lon")))
    # Among aircraft with identical coordinates, only the k + 1 lowest ids can be selected as neighbours.
    top_n = k + 1
    position_window = Window.partitionBy("lat", "lon")
    coords = {
        axis: value + EARTH_RADIUS_KM
        for axis, value in cartesian_km(F.col("lat"), F.col("lon")).items()
    }
    candidates = materialize(
        aircraft.withColumn(
            "seat", F.row_number().over(position_window.orderBy("aircraft_ref_id"))
        )
        .filter(F.col("seat") <= top_n)
        .withColumns(coords)
    )
    probes, (levels,) = materialize_with_metrics(
        _search_radii(candidates, top_n), F.collect_set("level")
    )
    for axis in AXES:
        bounds = F.col(axis) - F.col("radius"), F.col(axis) + F.col("radius")
        probes = probes.withColumn(
            f"cube_{axis}", explode_grid_indices(*bounds, _cube_edge_km())
        )
    cube_keys = ["level", *[f"cube_{axis}" for axis in AXES]]
    other = F.col("other")
    bucketed = _assign_cubes(candidates, list(levels)).select(
        *cube_keys, F.struct(*aircraft.columns).alias("other")
    )
    nearest_by_position = (
        probes.join(bucketed.hint("merge"), cube_keys)
        .withColumn(
            "distance_km",
            great_circle_km(F.col("lat"), F.col("lon"), other["lat"], other["lon"]),
        )
        .withColumn(
            "place",
            F.row_number().over(
                position_window.orderBy("distance_km", "other.aircraft_ref_id")
            ),
        )
        .filter(F.col("place") <= top_n)
        .groupBy("lat", "lon")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "distance_km", other))).alias(
                "nearest"
            )
        )
    )
    non_self_matches = F.filter(
        "nearest",
        lambda match: match["other"]["aircraft_ref_id"] != F.col("aircraft_ref_id"),
    )
    return (
        join_lookup(
            aircraft,
            materialize(nearest_by_position),
            ["lat", "lon"],
            spread_by="aircraft_ref_id",
        )
        .select(
            "*", F.posexplode(F.slice(non_self_matches, 1, k)).alias("place", "found")
        )
        .select(
            "aircraft_ref_id",
            (F.col("place") + 1).alias("neighbour_rank"),
            F.col("found.other.aircraft_ref_id").alias("neighbour_id"),
            "found.distance_km",
            (F.col("found.other.altitude_meters") - F.col("altitude_meters")).alias(
                "altitude_diff_m"
            ),
        )
    )


def close_pairs(
    reports: DataFrame, max_km: float = 5.0, max_s: int = 10, vertical_m: float = 300.0
) -> DataFrame:
    """Find aircraft pairs with track points within `max_km` and `max_s`, and under `vertical_m` apart in altitude."""
    points = (
        track_points(reports, "altitude")
        .filter(is_finite(F.col("altitude")))
        .drop("seq")
    )
    points = materialize(points).withColumns(
        cartesian_km(F.col("latitude"), F.col("longitude"))
    )
    search_ranges = [
        # Search forward in time only, from the earlier point of each pair.
        Reach(F.col("time_position"), 0.0, float(max_s)),
        Reach(F.col("altitude"), vertical_m, vertical_m),
        *[
            Reach(F.col(axis), max_km + _MARGIN_KM, max_km + _MARGIN_KM)
            for axis in AXES
        ],
    ]
    point = F.struct(
        F.col("time_position").alias("ts"),
        "icao24",
        "latitude",
        "longitude",
        "altitude",
    )
    a = F.col("a")
    b = F.col("b")
    icao_cols = ("a.icao24", "b.icao24")
    return (
        find_candidate_pairs(points, search_ranges, point)
        .filter((a < b) & (a["icao24"] != b["icao24"]))
        .filter(
            (b["ts"] - a["ts"] <= max_s)
            & (F.abs(a["altitude"] - b["altitude"]) < vertical_m)
        )
        .withColumn(
            "distance_km",
            great_circle_km(
                a["latitude"], a["longitude"], b["latitude"], b["longitude"]
            ),
        )
        .filter(F.col("distance_km") <= max_km)
        .groupBy(
            F.least(*icao_cols).alias("icao24_a"),
            F.greatest(*icao_cols).alias("icao24_b"),
        )
        .agg(
            F.count("*").alias("close_pairs"),
            F.min("distance_km").alias("min_distance_km"),
            F.min("a.ts").alias("first_ts"),
            F.max("b.ts").alias("last_ts"),
        )
    )


def nearest_live_aircraft(
    spark: SparkSession, data_dir: str, as_of: int = SNAPSHOT_TS
) -> DataFrame:
    """Return the three nearest neighbours of each active aircraft in a dataset's live table."""
    live_status = read_table(spark, data_dir, "live_status")
    return nearest_neighbours(
        live_status.filter(F.col("last_contact_ts") >= as_of - FLIGHT_GAP_S)
    )


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft pairs in a dataset that came within 5 km, 300 m of altitude and 10 s of each other."""
    return close_pairs(read_table(spark, data_dir, "position_reports"))
