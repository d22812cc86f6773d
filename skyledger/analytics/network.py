"""Graph analytics on the flight network. The feed has no airport data, so nodes (places) are half-degree map cells."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import map_cell
from skyledger.functions.routes import first_element, last_element
from skyledger.functions.times import DAY_S
from skyledger.operators.sessions import is_open, with_usable_route
from skyledger.plans.graphs import hop_counts, page_rank
from skyledger.plans.ordering import RowOrder
from skyledger.plans.quantiles import exact_median, ranked_values
from skyledger.plans.scratch import materialize
from skyledger.sources.dataset import read_table

PLACES_PER_DEGREE = 2


def place_id(point: Column) -> Column:
    """Return the map cell that contains a waypoint."""
    return map_cell(point["lat"], point["lon"], PLACES_PER_DEGREE)


def flight_edges(sessions: DataFrame) -> DataFrame:
    """Return closed flights as edges with `src`, `dst` and `tracked_s`, excluding self-loops."""
    first = first_element(F.col("route"))
    last = last_element(F.col("route"))
    edge_cols = {
        "src": place_id(first),
        "dst": place_id(last),
        "tracked_s": F.try_subtract(last["ts"], first["ts"]),
    }
    return (
        with_usable_route(sessions.filter(~is_open()))
        .withColumns(edge_cols)
        .filter("src != dst")
    )


def build_weighted_edges(sessions: DataFrame) -> DataFrame:
    """Build one directed edge per origin-destination pair, with its flight count as `weight`."""
    return (
        flight_edges(sessions).groupBy("src", "dst").agg(F.count("*").alias("weight"))
    )


def place_traffic(edges: DataFrame) -> DataFrame:
    """Compute the weighted out-degree (`departures`) and in-degree (`arrivals`) of each `node`."""
    weight = F.col("weight")
    return (
        edges.withColumn("node", F.explode(F.array("src", "dst")))
        .groupBy("node")
        .agg(
            F.sum(F.when(F.col("node") == F.col("src"), weight).otherwise(0)).alias(
                "departures"
            ),
            F.sum(F.when(F.col("node") == F.col("dst"), weight).otherwise(0)).alias(
                "arrivals"
            ),
        )
    )


def top_connections(sessions: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the `top_n` busiest origin-destination pairs, with distinct aircraft count and exact median duration."""
    edges = materialize(
        flight_edges(sessions).select("src", "dst", "aircraft_ref_id", "tracked_s")
    )
    sort_keys = [F.desc("flights"), F.col("src"), F.col("dst")]
    route_counts = edges.groupBy("src", "dst").agg(
        F.count("*").alias("flights"),
        F.count_distinct("aircraft_ref_id").alias("aircraft"),
    )
    # The limit bounds both the unpartitioned window and the broadcast.
    top_routes = route_counts.orderBy(*sort_keys).limit(top_n)
    top_routes = top_routes.withColumn(
        "route_rank", F.row_number().over(Window.orderBy(*sort_keys))
    )
    durations = edges.join(F.broadcast(top_routes), ["src", "dst"])
    return (
        ranked_values(
            durations, RowOrder.in_spans(top_routes.columns, "tracked_s", DAY_S)
        )
        .groupBy(*top_routes.columns)
        .agg(exact_median(F.col("tracked_s")).alias("median_s"))
        .select(
            "route_rank",
            F.col("src.lat_cell").alias("from_lat_cell"),
            F.col("src.lon_cell").alias("from_lon_cell"),
            F.col("dst.lat_cell").alias("to_lat_cell"),
            F.col("dst.lon_cell").alias("to_lon_cell"),
            "flights",
            "aircraft",
            "median_s",
        )
    )


def rank_places(sessions: DataFrame) -> DataFrame:
    """Compute each node's traffic and PageRank `score`, with edges weighted by flight count."""
    edges = materialize(build_weighted_edges(sessions))
    return (
        place_traffic(edges)
        .join(page_rank(edges), "node")
        .select("node.*", "departures", "arrivals", "score")
    )


def hops_from_busiest_place(sessions: DataFrame) -> DataFrame:
    """Compute each node's minimum hop count (`legs`) from the node with the most departures; null if unreachable."""
    edges = materialize(build_weighted_edges(sessions))
    traffic = place_traffic(edges)
    hub = traffic.orderBy(F.desc("departures"), "node").limit(1)
    traffic_with_hops = traffic.join(hop_counts(edges, hub), "node", "left")
    return traffic_with_hops.select("node.*", "departures", F.col("hops").alias("legs"))


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's top 100 origin-destination pairs by flight count."""
    return top_connections(read_table(spark, data_dir, "flight_sessions"))


def hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank score of each place in a dataset's flight network."""
    return rank_places(read_table(spark, data_dir, "flight_sessions"))


def legs_from_main_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of flights needed to reach each place from a dataset's busiest hub."""
    return hops_from_busiest_place(read_table(spark, data_dir, "flight_sessions"))
