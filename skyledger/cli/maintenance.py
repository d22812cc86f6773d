"""Batch commands that make a single commit and exit. Each is safe to rerun."""

import time
from argparse import Namespace
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.cli.commands import CommandRegistry
from skyledger.jobs.delivery import LiveDatabase
from skyledger.jobs.exchange import merge_dump, read_dump, restore_dump
from skyledger.jobs.feeds import archive_messages
from skyledger.jobs.history import backfill_flights, end_silent_flights, extend_routes
from skyledger.jobs.live import merge_into_live_table
from skyledger.jobs.repairs import (
    merge_late_reports,
    merge_duplicates,
    store_on_time_flights,
)
from skyledger.jobs.warehouse import (
    create_tables,
    register_transponders,
    remove_aircraft,
)
from skyledger.rules import FLIGHT_GAP_S
from skyledger.schemas import (
    AIRCRAFT_DELETIONS,
    POSITION_REPORTS,
    STAR_SCHEMA,
    TOPIC_MESSAGES,
)
from skyledger.sources.database import DatabaseSettings
from skyledger.sources.dataset import read_parquet
from skyledger.sources.store import TableStore


def _read_reports(spark: SparkSession, settings: Namespace) -> DataFrame:
    archive = TableStore(spark, settings.reports).snapshot()
    if archive.tables:
        return archive.read("reports").select(*POSITION_REPORTS.names)
    return read_parquet(spark, settings.reports, POSITION_REPORTS)


def _init(spark: SparkSession, settings: Namespace) -> None:
    """Create the three warehouse tables if they do not exist."""
    create_tables(spark, settings.warehouse)


def _register(spark: SparkSession, settings: Namespace) -> None:
    """Insert new transponders from the reports into the aircraft dimension."""
    register_transponders(
        TableStore(spark, settings.warehouse), _read_reports(spark, settings)
    )


def _update_status(spark: SparkSession, settings: Namespace) -> None:
    """Merge the reports of registered aircraft into the live table."""
    store = TableStore(spark, settings.warehouse)
    merge_into_live_table(
        store, _read_reports(spark, settings), by_event_time=settings.by_event_time
    )


def _backfill(spark: SparkSession, settings: Namespace) -> None:
    """Backfill flights and their routes from archived reports, replacing superseded flights."""
    backfill_flights(
        TableStore(spark, settings.warehouse), _read_reports(spark, settings)
    )


def _build_history(spark: SparkSession, settings: Namespace) -> None:
    """Build a flight history keyed by transponder from on-time reports, and store late reports separately."""
    store_on_time_flights(
        TableStore(spark, settings.history), _read_reports(spark, settings)
    )


def _fold_late(spark: SparkSession, settings: Namespace) -> None:
    """Merge stored late reports into the flight history, rebuilding the affected flights."""
    store = TableStore(spark, settings.history)
    merge_late_reports(
        store, store.read("late_reports"), _read_reports(spark, settings)
    )


def _merge_flights(spark: SparkSession, settings: Namespace) -> None:
    """Merge duplicate flights."""
    merge_duplicates(TableStore(spark, settings.warehouse))


def _extend_routes(spark: SparkSession, settings: Namespace) -> None:
    """Add new reports to the routes of open flights."""
    extend_routes(TableStore(spark, settings.warehouse), _read_reports(spark, settings))


def _end_flights(spark: SparkSession, settings: Namespace) -> None:
    """Close the flights of timed-out aircraft and remove those aircraft from the live table."""
    end_silent_flights(
        TableStore(spark, settings.warehouse), settings.as_of, settings.timeout
    )


def _delete_aircraft(spark: SparkSession, settings: Namespace) -> None:
    """Delete aircraft and their status rows. Aircraft with flights are listed in blocked_deletions instead."""
    remove_aircraft(
        TableStore(spark, settings.warehouse),
        read_parquet(spark, settings.requests, AIRCRAFT_DELETIONS),
    )


def _restore(spark: SparkSession, settings: Namespace) -> None:
    """Restore a dump into an empty warehouse, quarantining rows that fail validation."""
    restore_dump(
        create_tables(spark, settings.warehouse), read_dump(spark, settings.dump)
    )


def _merge(spark: SparkSession, settings: Namespace) -> None:
    """Merge another installation's dump into an existing warehouse."""
    merge_dump(TableStore(spark, settings.warehouse), read_dump(spark, settings.dump))


def _publish(spark: SparkSession, settings: Namespace) -> None:
    """Load the full warehouse into the relational database configured by the DB_* environment variables."""
    snapshot = TableStore(spark, settings.warehouse).snapshot()
    database = LiveDatabase(
        spark, DatabaseSettings.from_environment(settings.environment)
    )
    database.load(
        {table: snapshot.read(table) for table in STAR_SCHEMA},
        TableStore(spark, settings.rejects),
    )


def _archive(spark: SparkSession, settings: Namespace) -> None:
    """Archive recorded messages as typed reports partitioned by arrival date, overwriting the affected partitions."""
    messages = read_parquet(spark, settings.messages, TOPIC_MESSAGES)
    archive_messages(TableStore(spark, settings.archive), messages, settings.day)


def add_commands(registry: CommandRegistry, environment: Mapping[str, str]) -> None:
    """Register the batch commands."""
    registry.add_committing("init", _init, "warehouse")
    registry.add_committing("register", _register, "warehouse", "reports")
    update_parser = registry.add_committing(
        "update-status", _update_status, "warehouse", "reports"
    )
    update_parser.add_argument(
        "--by-event-time",
        action="store_true",
        help="the newest report wins, not the last to arrive",
    )
    registry.add_committing("backfill", _backfill, "warehouse", "reports")
    registry.add_committing("build-history", _build_history, "history", "reports")
    registry.add_committing("fold-late", _fold_late, "history", "reports")
    registry.add_committing("merge-flights", _merge_flights, "warehouse")
    registry.add_committing("extend-routes", _extend_routes, "warehouse", "reports")
    end_flights_parser = registry.add_committing(
        "end-flights", _end_flights, "warehouse"
    )
    end_flights_parser.add_argument(
        "--as-of",
        type=int,
        default=int(time.time()),
        help="Unix second to judge at (now)",
    )
    end_flights_parser.add_argument(
        "--timeout",
        type=int,
        default=FLIGHT_GAP_S,
        help="seconds of silence allowed (%(default)s)",
    )
    registry.add_committing(
        "delete-aircraft", _delete_aircraft, "warehouse", "requests"
    )
    registry.add_committing("restore", _restore, "warehouse", "dump")
    registry.add_committing("merge", _merge, "warehouse", "dump")
    registry.add_committing("publish", _publish, "warehouse", "rejects").set_defaults(
        environment=environment
    )
    archive_parser = registry.add_committing("archive", _archive, "archive", "messages")
    archive_parser.add_argument(
        "--day", type=date.fromisoformat, help="load only this UTC date"
    )
