"""Batch jobs that upsert reports into the aircraft dimension and the live table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import to_kmh
from skyledger.functions.text import callsign_or_null
from skyledger.jobs.warehouse import insert_new_aircraft, fork_warehouse
from skyledger.operators.reports import (
    storage_width_violation,
    clean_callsigns,
    deduplicate_reports,
    drop_null_positions,
    drop_unkeyed,
    drop_nulls,
    width_violation,
    with_batch_no,
    within_box,
)
from skyledger.operators.status import (
    STATUS_FIELDS,
    latest_per_aircraft,
    live_view,
    merge_status,
    status_updates,
)
from skyledger.plans.joins import join_lookup
from skyledger.plans.scratch import cached, materialize
from skyledger.rules import HOME_BOX, Box
from skyledger.schemas import LONG, REPORT_FIELDS, TEXT, make_schema
from skyledger.sources.dataset import read_table
from skyledger.sources.store import Snapshot, TableStore, Transaction

FAILED_BATCHES = make_schema(batch_no=LONG, reason=TEXT, first_bad_seq=LONG, run=LONG)


def read_live_view(snapshot: Snapshot) -> DataFrame:
    """Return every transponder that has a live status, with its aircraft ID and country."""
    return live_view(snapshot.read("dim_aircrafts"), snapshot.read("live_status"))


def upsert_reports(
    txn: Transaction,
    reports: DataFrame,
    *,
    by_event_time: bool = False,
    keep: Column | bool = True
) -> None:
    """Register new aircraft from validated reports and upsert each aircraft's status.

    After the merge, only rows matching the `keep` predicate are retained in the live table.
    """
    with cached(
        latest_per_aircraft(reports, by_event_time=by_event_time)
    ) as latest_reports:
        insert_new_aircraft(txn, latest_reports)
        updates = status_updates(latest_reports, txn.read("dim_aircrafts"))
        merged_df = merge_status(
            txn.read("live_status"), updates, by_event_time=by_event_time
        )
        txn.replace("live_status", merged_df.filter(F.lit(keep)))


def merge_into_live_table(
    store: TableStore, reports: DataFrame, *, by_event_time: bool = False
) -> DataFrame:
    """Upsert the status of registered aircraft only, and return the table with each row's merge action.

    The latest report is chosen by arrival order, or by event time with `by_event_time` to prevent stale updates.
    """
    valid_reports = clean_callsigns(drop_null_positions(reports)).filter(
        width_violation("callsign_too_long").isNull()
    )
    if by_event_time:
        valid_reports = drop_nulls(valid_reports, "time_position")
    with store.transaction() as txn:
        updates = status_updates(
            latest_per_aircraft(valid_reports, by_event_time=by_event_time),
            txn.read("dim_aircrafts"),
        )
        merged_df = materialize(
            merge_status(txn.read("live_status"), updates, by_event_time=by_event_time)
        )
        txn.replace("live_status", merged_df)
    return merged_df


def upsert_valid_batches(store: TableStore, reports: DataFrame) -> DataFrame:
    """Upsert reports atomically per `batch_no` and return the reports that were stored.

    Whether a batch fails depends only on its own rows. Failures are therefore detected first and recorded in
    `failed_batches` under the current `run`, then the remaining batches are upserted together, not sequentially.
    """
    received_reports = drop_null_positions(reports)
    failures = (
        received_reports.withColumn("reason", storage_width_violation())
        .filter(F.col("reason").isNotNull())
        .groupBy("batch_no")
        .agg(
            F.min_by("reason", "seq").alias("reason"),
            F.min("seq").alias("first_bad_seq"),
        )
    )
    with store.transaction() as txn:
        txn.create({"failed_batches": FAILED_BATCHES})
        txn.append("failed_batches", failures.withColumn("run", F.lit(txn.version)))
        failed_batches = (
            txn.read("failed_batches")
            .filter(F.col("run") == txn.version)
            .select("batch_no")
        )
        accepted_reports = join_lookup(
            drop_unkeyed(received_reports),
            failed_batches,
            ["batch_no"],
            "left_anti",
            spread_by="seq",
        )
        upsert_reports(txn, clean_callsigns(accepted_reports))
    return accepted_reports


def recompute_live_view(reports: DataFrame, bbox: Box = HOME_BOX) -> DataFrame:
    """Compute each transponder's first country and last received position in a bounding box from reports alone."""
    telemetry = F.struct(
        "callsign",
        "latitude",
        "longitude",
        "altitude",
        "velocity",
        "true_track",
        "time_position",
    )
    return (
        deduplicate_reports(within_box(drop_unkeyed(reports), bbox), *REPORT_FIELDS)
        .groupBy("icao24")
        .agg(
            F.count("*").alias("reports"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.min_by("origin_country", "seq").alias("origin_country"),
            F.max_by(telemetry, "seq").alias("last"),
        )
        .select(
            "icao24", "reports", "first_seq", "last_seq", "origin_country", "last.*"
        )
        .withColumns(
            {
                "callsign": callsign_or_null(F.col("callsign")),
                "velocity": to_kmh(F.col("velocity")),
            }
        )
        .withColumnRenamed("velocity", "velocity_kmh")
    )


def rebuild_live_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's last position and speed in the home bounding box, with its origin country."""
    return recompute_live_view(read_table(spark, data_dir, "position_reports"))


def upsert_live_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a dataset's report archive into its live table in arrival order and return the result."""
    store = fork_warehouse(spark, data_dir, "dim_aircrafts", "live_status")
    return merge_into_live_table(store, read_table(spark, data_dir, "position_reports"))


def upsert_live_status_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a dataset's report archive into its live table in event-time order and return the result."""
    store = fork_warehouse(spark, data_dir, "dim_aircrafts", "live_status")
    reports = read_table(spark, data_dir, "position_reports")
    return merge_into_live_table(store, reports, by_event_time=True).drop(
        "previous_contact_ts"
    )


def apply_batches_skip_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live view from the archive, skipping batches that violate a column width limit."""
    store = fork_warehouse(spark, data_dir)
    accepted_reports = upsert_valid_batches(
        store, with_batch_no(read_table(spark, data_dir, "position_reports"))
    )
    counts = accepted_reports.groupBy(F.col("icao24").alias("transponder_hex")).agg(
        F.count_distinct("seq").alias("stored_reports")
    )
    view = read_live_view(store.snapshot()).join(counts, "transponder_hex")
    return view.select(
        "transponder_hex", "origin_country", "stored_reports", *STATUS_FIELDS
    )
