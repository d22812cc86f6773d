"""Helpers that ensure an expensive expression is evaluated only once."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but through a generator so the optimizer cannot inline `expr` into later filters."""
    return df.withColumn(name, F.explode(F.array(expr)))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(expr)`, evaluating `expr` once regardless of how often `body` references it."""
    return F.transform(F.array(expr), body)[0]
