"""Command-line interface. Each command reads its settings, calls one library function and shows the result."""

import logging
import os
from argparse import ArgumentParser
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from skyledger.cli import maintenance, reading, streams
from skyledger.cli.commands import CommandRegistry
from skyledger.plans.scratch import transient_scratch
from skyledger.session import build_session


def build_parser(environment: Mapping[str, str]) -> ArgumentParser:
    """Build the CLI parser, taking broker, bounding box and database defaults from `environment`."""
    parser = ArgumentParser(
        prog="skyledger", description="Aircraft tracking on Apache Spark."
    )
    registry = CommandRegistry(parser)
    streams.add_commands(registry, environment)
    maintenance.add_commands(registry, environment)
    reading.add_commands(registry)
    return parser


def main(
    argv: Sequence[str] | None = None, environment: Mapping[str, str] = os.environ
) -> int:
    """Run a command in the active Spark session, creating one if needed, and return its exit status."""
    settings = build_parser(environment).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"skyledger {settings.command}"
    )
    with transient_scratch():
        return settings.run(spark, settings) or 0
