"""Grid-based spatial clustering to detect traffic hotspots and airfields."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import map_cell, shifted_cell
from skyledger.functions.routes import first_element, last_element
from skyledger.operators.reports import deduplicate_reports, drop_unmappable
from skyledger.operators.sessions import is_open, with_usable_route
from skyledger.plans.graphs import connected_components, find_roots
from skyledger.plans.scratch import materialize, materialize_with_metrics
from skyledger.sources.dataset import read_table

CELLS_PER_DEGREE = 8

_NEIGHBOUR_OFFSETS = list(product((-1, 0, 1), repeat=2))


def find_hotspots(reports: DataFrame, density_factor: int = 2) -> DataFrame:
    """Find cells with at least `density_factor` times the mean traffic and cluster adjacent ones into hotspots."""
    node = F.col("node")
    cell = map_cell(F.col("latitude"), F.col("longitude"), CELLS_PER_DEGREE).alias(
        "node"
    )
    counts = (
        deduplicate_reports(drop_unmappable(reports), cell)
        .groupBy(node)
        .agg(F.count("*").alias("reports"))
    )
    counts, (num_cells, total_reports) = materialize_with_metrics(
        counts, F.count("*"), F.sum("reports")
    )
    dense_cells = counts.filter(
        F.col("reports") * num_cells >= density_factor * (total_reports or 0)
    )
    forward_neighbours = F.array(
        *[
            shifted_cell(node, *offset)
            for offset in _NEIGHBOUR_OFFSETS
            if offset > (0, 0)
        ]
    )
    adjacency_edges = dense_cells.select(
        node.alias("src"), F.explode(forward_neighbours).alias("dst")
    ).join(dense_cells.select(node.alias("dst")), "dst")
    clustered_cells = dense_cells.join(
        connected_components(dense_cells, adjacency_edges), "node"
    )
    hotspots = clustered_cells.groupBy("component").agg(
        F.count("*").alias("hotspot_cells"), F.sum("reports").alias("hotspot_reports")
    )
    return clustered_cells.join(hotspots, "component").select(
        "node.*",
        "reports",
        F.col("component.lat_cell").alias("hotspot_lat_cell"),
        F.col("component.lon_cell").alias("hotspot_lon_cell"),
        "hotspot_cells",
        "hotspot_reports",
    )


def cluster_route_endpoints(sessions: DataFrame) -> DataFrame:
    """Return each cell (`node`) where closed flights start or end, with its totals and cluster `root`.

    Clusters by hill climbing: a cell's parent is the busiest cell in its 3x3 neighbourhood, so roots are local maxima.
    """
    route = F.col("route")
    node = F.col("node")
    is_arrival = F.col("side") == 1
    cells = materialize(
        with_usable_route(sessions.filter(~is_open()))
        .filter(F.array_size(route) >= 2)
        .select(
            F.posexplode(F.array(first_element(route), last_element(route))).alias(
                "side", "end"
            )
        )
        .groupBy(
            map_cell(F.col("end.lat"), F.col("end.lon"), CELLS_PER_DEGREE).alias("node")
        )
        .agg(
            F.count("*").alias("ends"),
            F.count_if(is_arrival).alias("arrivals"),
            F.sum("end.lat").alias("lat_sum"),
            F.sum("end.lon").alias("lon_sum"),
        )
    )
    neighbourhood = F.array(
        *[shifted_cell(node, *offset) for offset in _NEIGHBOUR_OFFSETS]
    )
    parent_pointers = (
        cells.select(
            node.alias("candidate"), "ends", F.explode(neighbourhood).alias("node")
        )
        .groupBy(node)
        .agg(
            F.min_by("candidate", F.struct(-F.col("ends"), "candidate")).alias(
                "parent"
            ),
            F.bool_or(F.col("candidate") == node).alias("is_used"),
        )
        .filter("is_used")
        .drop("is_used")
    )
    return cells.join(find_roots(parent_pointers), "node")


def infer_airfields(sessions: DataFrame, min_endpoints: int = 5) -> DataFrame:
    """Return one row per route endpoint density peak whose cluster has at least `min_endpoints` endpoints."""
    endpoint_count = F.sum("ends")
    return (
        cluster_route_endpoints(sessions)
        .groupBy(
            F.col("root.lat_cell").alias("peak_lat_cell"),
            F.col("root.lon_cell").alias("peak_lon_cell"),
        )
        .agg(
            F.count("*").alias("cells"),
            (endpoint_count - F.sum("arrivals")).alias("departures"),
            F.sum("arrivals").alias("arrivals"),
            (F.sum("lat_sum") / endpoint_count).alias("mean_lat"),
            (F.sum("lon_sum") / endpoint_count).alias("mean_lon"),
        )
        .filter(F.col("departures") + F.col("arrivals") >= min_endpoints)
    )


def traffic_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster a dataset's high-traffic map cells into hotspots and corridors."""
    return find_hotspots(read_table(spark, data_dir, "position_reports"))


def discover_airfields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a dataset's airfields from its route endpoints."""
    return infer_airfields(read_table(spark, data_dir, "flight_sessions"))
