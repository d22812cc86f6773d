"""Exact quantiles for groups of any size.

Spark's `percentile` holds all of a group's distinct values in one task. This module instead counts the
values, ranks them block by block, and selects the target rank with a regular aggregate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.plans.ordering import (
    RowOrder,
    group_sum,
    sum_before,
    with_window_lookups,
)


def ranked_values(df: DataFrame, order: RowOrder) -> DataFrame:
    """Return one row per group and value, with its `occurrences`, the row count `below` it and the `group_size`."""
    histogram = df.groupBy(*order.keys, *order.by).agg(
        F.count("*").alias("occurrences")
    )
    occurrences = F.col("occurrences")
    return with_window_lookups(
        histogram,
        order,
        below=sum_before(occurrences),
        group_size=group_sum(occurrences),
    )


def _cumulative_count() -> Column:
    return F.col("below") + F.col("occurrences")


def exact_percentile(value: Column, percent: int) -> Column:
    """Aggregate `ranked_values` output to the smallest value with at least `percent`% of rows at or below it."""
    return F.min(
        F.when(_cumulative_count() * 100 >= F.col("group_size") * percent, value)
    )


def exact_median(value: Column) -> Column:
    """Aggregate `ranked_values` output to the middle value, or the mean of the two middle values."""
    upper_median = F.min(F.when(_cumulative_count() * 2 > F.col("group_size"), value))
    return exact_percentile(value, 50) / 2 + upper_median / 2
