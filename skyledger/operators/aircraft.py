"""The aircraft dimension. A transponder's first sighting is never overwritten, and ids are never reused."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.plans.joins import join_lookup
from skyledger.plans.ordering import with_global_row_number


def aircraft_by_transponder(dim: DataFrame) -> DataFrame:
    """Return `aircraft_id` and `registered_country` per `icao24`, keeping the lowest id among duplicates."""
    return (
        dim.filter(F.col("transponder_hex").isNotNull())
        .groupBy(F.col("transponder_hex").alias("icao24"))
        .agg(
            F.min("aircraft_id").alias("aircraft_id"),
            F.min_by("origin_country", "aircraft_id").alias("registered_country"),
        )
    )


def aircraft_ids(dim: DataFrame) -> DataFrame:
    """Map each `icao24` to `aircraft_ref_id`, the foreign key used by other tables."""
    return aircraft_by_transponder(dim).select(
        "icao24", F.col("aircraft_id").alias("aircraft_ref_id")
    )


def attach_aircraft_id(reports: DataFrame, dim: DataFrame) -> DataFrame:
    """Add `aircraft_id` and `registered_country` to each report, dropping reports from unknown transponders."""
    return join_lookup(
        reports, aircraft_by_transponder(dim), ["icao24"], spread_by="seq"
    )


def first_sighting_aggs() -> list[Column]:
    """Return aggregate expressions for an aircraft's `first_seq` and that report's country, even if it is null."""
    return [
        F.min("seq").alias("first_seq"),
        F.min_by("origin_country", "seq").alias("origin_country"),
    ]


def get_first_sightings(reports: DataFrame) -> DataFrame:
    """Return the first sighting of each transponder."""
    return reports.groupBy("icao24").agg(*first_sighting_aggs())


def find_new_aircraft(dim: DataFrame, sightings: DataFrame) -> DataFrame:
    """Return the first sightings of transponders that are not yet in the dimension."""
    candidates = sightings.select(
        F.col("icao24").alias("transponder_hex"), "first_seq", "origin_country"
    )
    return candidates.join(dim, "transponder_hex", "left_anti")


def max_aircraft_id(dim: DataFrame, max_assigned_id: int | None = None) -> Column:
    """Return the highest stored or previously assigned id, or 0 if there is none, as a scalar subquery."""
    return dim.agg(
        F.coalesce(F.greatest(F.max("aircraft_id"), F.lit(max_assigned_id)), F.lit(0))
    ).scalar()


def assign_aircraft_ids(
    new_aircraft: DataFrame, dim: DataFrame, max_assigned_id: int | None = None
) -> DataFrame:
    """Add a sequential `aircraft_id` in `first_seq` order, starting after the highest id stored or ever assigned.

    The numbering is distributed across tasks. It reads `new_aircraft` several times, so cache that first.
    """
    first_id = max_aircraft_id(dim, max_assigned_id) + 1
    return with_global_row_number(
        new_aircraft, "aircraft_id", ["first_seq", "transponder_hex"], first_id
    )


def with_created_at(
    aircraft: DataFrame, batch_time: datetime | None = None
) -> DataFrame:
    """Add a single `created_at` value for the whole batch: `batch_time` (naive UTC), or the current UTC time."""
    created_at = batch_time or datetime.now(UTC).replace(tzinfo=None)
    return aircraft.withColumn(
        "created_at", F.lit(created_at.isoformat()).cast("timestamp_ntz")
    )
