"""Registration of handler functions as CLI subcommands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from skyledger.sources.store import retry_on_conflict

Handler = Callable[[SparkSession, Namespace], int | None]

# Help text for positional path arguments. Paths may be on any file system that Spark can access.
PATHS = {
    "archive": "location of the report archive",
    "boxes": "Parquet table of watch boxes",
    "dataset": "folder with one <table>.parquet per feed and table",
    "dump": "folder with staged_aircrafts.parquet, staged_status.parquet and staged_sessions.parquet",
    "history": "location of a flight history that is keyed by transponder",
    "landing": "folder in which the service's responses arrive as JSON lines",
    "location": "location of a warehouse, an archive or a stream's result tables",
    "messages": "Parquet file or folder of topic messages",
    "output": "folder for the results",
    "poll_log": "folder for each poll's outcome and number of messages",
    "rejects": "location for the rows that break a rule",
    "reports": "Parquet file or folder of position reports, or the location of an archive",
    "requests": "Parquet table of deletion requests",
    "warehouse": "location of the warehouse",
}


class CommandRegistry:
    """Registry of an argument parser's subcommands."""

    def __init__(self, parser: ArgumentParser) -> None:
        self._parsers = parser.add_subparsers(
            dest="command", metavar="command", required=True
        )

    def add(self, name: str, handler: Handler, *path_args: str) -> ArgumentParser:
        """Register a command with the given `PATHS` keys as positional arguments and the handler's docstring as help."""
        parser = self._parsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parser.set_defaults(run=handler)
        for path_arg in path_args:
            parser.add_argument(path_arg, help=PATHS[path_arg])
        return parser

    def add_committing(
        self, name: str, handler: Handler, *path_args: str
    ) -> ArgumentParser:
        """Register a command that makes a single commit and is retried on a commit conflict."""
        parser = self.add(name, handler, *path_args)
        parser.set_defaults(
            run=lambda spark, settings: retry_on_conflict(
                lambda: handler(spark, settings)
            )
        )
        return parser
