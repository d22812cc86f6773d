"""Route similarity search: match each flight to another that flew nearly the same path.

A flight's footprint is the set of map cells it visited, and footprints are compared by Jaccard
similarity. Popular routes are flown millions of times, so enumerating all similar pairs is infeasible.
Instead, flights with identical footprints match each other, and each singleton footprint is compared with two
representatives from each of its MinHash LSH buckets. This bounds the comparisons per flight regardless of bucket size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics.network import PLACES_PER_DEGREE
from skyledger.functions.columns import with_column_once
from skyledger.functions.geo import on_globe
from skyledger.plans.joins import join_lookup
from skyledger.plans.scratch import materialize
from skyledger.sources.dataset import read_table

MIN_PLACES = 4

# Minimum Jaccard similarity for a match.
SIMILARITY_THRESHOLD = 0.6

# Two footprints with a similarity of 0.8 share at least one bucket with 99.8% probability.
_BANDS = 12
_HASHES_PER_BAND = 4


def build_route_footprints(sessions: DataFrame) -> DataFrame:
    """Return flights that visited at least `MIN_PLACES` distinct cells, with the sorted cell ids as `footprint`."""

    def to_cell_id(point: Column) -> Column:
        row = F.floor(point["lat"] * PLACES_PER_DEGREE)
        column = F.floor(point["lon"] * PLACES_PER_DEGREE)
        return (row * (360 * PLACES_PER_DEGREE + 1) + column).cast("int")

    cell_ids = F.transform(
        F.filter("route_waypoints", lambda point: on_globe(point["lat"], point["lon"])),
        to_cell_id,
    )
    flights = with_column_once(
        sessions, "footprint", F.sort_array(F.array_distinct(cell_ids))
    )
    return flights.filter(F.array_size("footprint") >= MIN_PLACES).select(
        "session_uuid", "footprint"
    )


def _best_matches(candidates: DataFrame) -> DataFrame:
    """Return each flight's most similar candidate (`other`), if it meets `SIMILARITY_THRESHOLD`."""
    left = F.col("footprint")
    right = F.col("other.footprint")
    similarity = F.array_size(F.array_intersect(left, right)) / F.array_size(
        F.array_union(left, right)
    )
    non_self_pairs = candidates.filter(
        F.col("session_uuid") != F.col("other.session_uuid")
    )
    return (
        with_column_once(non_self_pairs, "similarity", similarity)
        .filter(F.col("similarity") >= SIMILARITY_THRESHOLD)
        .groupBy("session_uuid")
        .agg(
            F.max(
                F.struct("similarity", F.col("other.session_uuid").alias("match_uuid"))
            ).alias("best")
        )
        .select("session_uuid", "best.match_uuid", "best.similarity")
    )


def _lsh_candidate_pairs(footprints: DataFrame) -> DataFrame:
    """Pair each singleton footprint with every representative (`other`) of its LSH buckets."""

    def min_hash(seed: Column) -> Column:
        return F.array_min(
            F.transform("footprint", lambda cell_id: F.xxhash64(seed, cell_id))
        )

    def hash_band(band: Column) -> Column:
        seeds = F.sequence(band * _HASHES_PER_BAND, (band + 1) * _HASHES_PER_BAND - 1)
        return F.xxhash64(F.transform(seeds, min_hash))

    bucketed = footprints.withColumn(
        "bucket", F.explode(F.transform(F.lit(list(range(_BANDS))), hash_band))
    )
    # Representatives vary by bucket, and picking two ensures that at least one is not a self-match.
    member = F.struct("session_uuid", "footprint")
    key = F.xxhash64("bucket", "session_uuid")
    representatives = (
        bucketed.groupBy("bucket")
        .agg(
            F.array(F.min_by(member, key), F.max_by(member, key)).alias("leaders"),
            F.count("*").alias("size"),
        )
        .filter(F.col("size") > 1)
    )
    joined = join_lookup(
        bucketed.filter("is_lone"),
        materialize(representatives),
        ["bucket"],
        spread_by="session_uuid",
    )
    return joined.withColumn("other", F.explode("leaders"))


def match_routes(sessions: DataFrame) -> DataFrame:
    """Return at most one match per flight, with the other flight as `match_uuid` and their exact `similarity`."""
    flights = materialize(build_route_footprints(sessions))
    session_uuid = F.col("session_uuid")
    footprints = materialize(
        flights.groupBy("footprint")
        .agg(
            F.min(session_uuid).alias("session_uuid"),
            F.max(session_uuid).alias("last_uuid"),
        )
        .withColumn("is_lone", session_uuid == F.col("last_uuid"))
    )
    duplicates = footprints.filter(~F.col("is_lone")).select(
        "footprint", session_uuid.alias("first_uuid"), "last_uuid"
    )
    match_uuid = F.when(
        session_uuid == F.col("first_uuid"), F.col("last_uuid")
    ).otherwise(F.col("first_uuid"))
    exact_matches = join_lookup(
        flights, duplicates, ["footprint"], spread_by=session_uuid
    ).select(
        session_uuid, match_uuid.alias("match_uuid"), F.lit(1.0).alias("similarity")
    )
    return exact_matches.unionByName(_best_matches(_lsh_candidate_pairs(footprints)))


def similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each flight in a dataset to another that flew nearly the same path, if there is one."""
    return match_routes(read_table(spark, data_dir, "flight_sessions"))
