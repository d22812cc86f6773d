"""Read-only commands for querying, validating and exporting tables."""

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter

from pyspark.sql import DataFrame, SparkSession

from skyledger.catalog import named_queries
from skyledger.cli.commands import PATHS, CommandRegistry
from skyledger.jobs.exchange import write_route_files
from skyledger.jobs.live import read_live_view
from skyledger.operators.integrity import key_violations, orphans
from skyledger.schemas import STAR_SCHEMA
from skyledger.sources.store import TableStore


def _show_or_export(df: DataFrame, settings: Namespace) -> None:
    if settings.output:
        df.write.format(settings.format).save(settings.output)
    else:
        df.show(settings.rows, truncate=40)


def _show(spark: SparkSession, settings: Namespace) -> None:
    """Print or export a stored table, defaulting to the warehouse's live view."""
    snapshot = TableStore(spark, settings.location).snapshot()
    _show_or_export(
        snapshot.read(settings.table) if settings.table else read_live_view(snapshot),
        settings,
    )


def _check(spark: SparkSession, settings: Namespace) -> int:
    """Check a warehouse's key constraints and referential integrity. Exit with status 1 on any violation."""
    snapshot = TableStore(spark, settings.warehouse).snapshot()
    tables = {name: snapshot.read(name) for name in STAR_SCHEMA}
    violations = [
        df for df in (key_violations(tables), orphans(tables)) if not df.isEmpty()
    ]
    for df in violations:
        df.show(truncate=40)
    return 1 if violations else 0


def _export_routes(spark: SparkSession, settings: Namespace) -> None:
    """Write each flight's route as a JSON record."""
    write_route_files(
        TableStore(spark, settings.warehouse).read("flight_sessions"), settings.output
    )


def _query(spark: SparkSession, settings: Namespace) -> None:
    """Run a named query on a dataset."""
    _show_or_export(named_queries()[settings.name](spark, settings.dataset), settings)


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print (%(default)s)"
    )
    parser.add_argument("--output", help="write all rows to this new folder instead")
    parser.add_argument(
        "--format",
        choices=("parquet", "json", "orc"),
        default="parquet",
        help="format of the output",
    )


def add_commands(registry: CommandRegistry) -> None:
    """Register the read-only commands."""
    show_parser = registry.add("show", _show, "location")
    show_parser.add_argument("table", nargs="?", help="name of the table")
    _add_output_options(show_parser)
    registry.add("check", _check, "warehouse")
    registry.add("export-routes", _export_routes, "warehouse", "output")

    query_parser = registry.add("query", _query)
    query_parser.add_argument(
        "name", choices=named_queries(), metavar="name", help="one of the names below"
    )
    query_parser.add_argument("dataset", help=PATHS["dataset"])
    _add_output_options(query_parser)
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}: {query.__doc__.splitlines()[0]}"
        for name, query in named_queries().items()
    )
