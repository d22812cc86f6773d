"""Jobs that create the warehouse and register or delete aircraft."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.aircraft import (
    assign_aircraft_ids,
    attach_aircraft_id,
    get_first_sightings,
    max_aircraft_id,
    with_created_at,
    find_new_aircraft,
)
from skyledger.operators.integrity import deletion_outcomes, without_aircraft
from skyledger.operators.reports import (
    deduplicate_reports,
    drop_null_positions,
    drop_unkeyed,
    width_violation,
)
from skyledger.plans.scratch import cached, materialize, new_scratch_path
from skyledger.schemas import LONG, STAR_SCHEMA, make_schema
from skyledger.sources.dataset import read_table, table_path
from skyledger.sources.store import Snapshot, TableStore, Transaction

BLOCKED_DELETIONS = make_schema(aircraft_id=LONG, flights=LONG)

# High-water mark that prevents id reuse after the aircraft with the highest ids are deleted.
_MAX_AIRCRAFT_ID_KEY = "greatest_aircraft_id"


def create_tables(spark: SparkSession, location: str) -> TableStore:
    """Open the warehouse at `location`, creating any missing star schema tables."""
    store = TableStore(spark, location)
    with store.transaction() as txn:
        txn.create(STAR_SCHEMA)
    return store


def fork_warehouse(spark: SparkSession, data_dir: str, *table_names: str) -> TableStore:
    """Create a scratch warehouse seeded with the given dataset tables. The dataset is never modified."""
    store = TableStore(spark, new_scratch_path(spark, "warehouse"))
    with store.transaction() as txn:
        txn.create(STAR_SCHEMA)
        for table_name in table_names:
            txn.attach(table_name, table_path(data_dir, table_name))
    return store


def describe_tables(snapshot: Snapshot) -> DataFrame:
    """Return one row per table column with its ordinal position, required flag, row count and non-null count."""

    def describe_table(table_name: str) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(ordinal).alias("ordinal"),
                F.lit(not field.nullable).alias("is_required"),
                F.count("*").alias("row_count"),
                F.count(field.name).alias("filled_count"),
            )
            for ordinal, field in enumerate(snapshot.schema(table_name), start=1)
        ]
        return (
            snapshot.read(table_name)
            .agg(F.array(*column_stats).alias("columns"))
            .select(F.inline("columns"))
        )

    return reduce(DataFrame.unionByName, map(describe_table, snapshot.tables))


def insert_new_aircraft(
    txn: Transaction, sightings: DataFrame, batch_time: datetime | None = None
) -> None:
    """Append sighted transponders that are not yet in the dimension, without rewriting existing rows."""
    dim = txn.read("dim_aircrafts")
    with cached(find_new_aircraft(dim, sightings)) as new_aircraft:
        if not new_aircraft.isEmpty():
            with_ids = assign_aircraft_ids(
                new_aircraft, dim, txn.marks.get(_MAX_AIRCRAFT_ID_KEY)
            )
            txn.append("dim_aircrafts", with_created_at(with_ids, batch_time))


def register_transponders(
    store: TableStore, reports: DataFrame, batch_time: datetime | None = None
) -> None:
    """Bulk-register every transponder that has reported a position and fits the dimension's column widths."""
    fits_dimension = width_violation("key_too_long", "country_too_long").isNull()
    sightings = get_first_sightings(
        drop_unkeyed(drop_null_positions(reports)).filter(fits_dimension)
    )
    with store.transaction() as txn:
        insert_new_aircraft(txn, sightings, batch_time)


def remove_aircraft(store: TableStore, requests: DataFrame) -> DataFrame:
    """Delete the requested aircraft and their status rows, and return the outcome for every aircraft.

    Aircraft with flights are retained and listed in the `blocked_deletions` table. Deleted ids are never
    reused, so requests are safe to retry.
    """
    with store.transaction() as txn:
        dim, live_status = txn.read("dim_aircrafts"), txn.read("live_status")
        high_water_mark = F.greatest(
            F.max("aircraft_id"), F.lit(txn.marks.get(_MAX_AIRCRAFT_ID_KEY))
        )
        txn.marks[_MAX_AIRCRAFT_ID_KEY] = dim.agg(high_water_mark).first()[0]
        outcomes = materialize(
            deletion_outcomes(requests, dim, txn.read("flight_sessions"))
        )
        dim, live_status = without_aircraft(
            dim, live_status, outcomes.filter(F.col("outcome") == "deleted")
        )
        txn.replace("dim_aircrafts", dim)
        txn.replace("live_status", live_status)
        txn.create({"blocked_deletions": BLOCKED_DELETIONS})
        txn.replace("blocked_deletions", outcomes.filter(F.col("outcome") == "blocked"))
    return outcomes


def create_star_schema(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Create a warehouse, load its empty tables from a dataset, then reopen it and describe its tables."""
    location = location or new_scratch_path(spark, "warehouse")
    with create_tables(spark, location).transaction() as txn:
        for table_name in STAR_SCHEMA:
            if not txn.parts(table_name):
                txn.replace(table_name, read_table(spark, data_dir, table_name))
    return describe_tables(create_tables(spark, location).snapshot())


def register_aircraft(
    spark: SparkSession, data_dir: str, batch_time: datetime = datetime(2024, 5, 13, 12)
) -> DataFrame:
    """Bulk-register the transponders with a position in the report archive and return the updated dimension."""
    store = fork_warehouse(spark, data_dir, "dim_aircrafts")
    previous_max_id = max_aircraft_id(store.read("dim_aircrafts"))
    register_transponders(
        store, read_table(spark, data_dir, "position_reports"), batch_time
    )
    return store.read("dim_aircrafts").withColumn(
        "is_new", F.col("aircraft_id") > previous_max_id
    )


def attach_aircraft_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated archived reports of registered aircraft, enriched with aircraft id and country."""
    reports = deduplicate_reports(
        read_table(spark, data_dir, "position_reports"), "icao24", "time_position"
    )
    enriched = attach_aircraft_id(reports, read_table(spark, data_dir, "dim_aircrafts"))
    return enriched.select(
        "seq", "icao24", "time_position", "aircraft_id", "registered_country"
    )


def delete_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a dataset's deletion requests and report each aircraft's outcome and which tables still contain it."""
    store = fork_warehouse(spark, data_dir, *STAR_SCHEMA)
    before = store.snapshot()
    report = remove_aircraft(store, read_table(spark, data_dir, "aircraft_deletions"))
    after = store.snapshot()
    ids_by_flag = {
        "had_status": before.read("live_status").select("aircraft_ref_id"),
        "in_dimension": after.read("dim_aircrafts").select("aircraft_id"),
        "has_status": after.read("live_status").select("aircraft_ref_id"),
    }
    for flag, ids in ids_by_flag.items():
        report = report.join(
            ids.toDF("aircraft_id").withColumn(flag, F.lit(True)), "aircraft_id", "left"
        )
    return report.fillna(False, list(ids_by_flag))
