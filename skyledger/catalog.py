"""Catalog of named queries: functions that run a job or analysis on a dataset directory and return the result."""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from skyledger import analytics, jobs, models, monitoring, streaming

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (streaming, jobs, monitoring, analytics, models)


def named_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: getattr(package, name) for package in PACKAGES for name in package.__all__
    }


def sql_statements() -> dict[str, str]:
    """Return the equivalent DuckDB SQL over the dataset's tables for each query with an exact result."""
    paths = {
        name: files(package) / "sql" / f"{name}.sql"
        for package in PACKAGES
        for name in package.__all__
    }
    return {
        name: path.read_text(encoding="utf-8")
        for name, path in paths.items()
        if path.is_file()
    }
