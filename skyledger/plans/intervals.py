"""Interval overlap detection without a pairwise self-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.ordering import (
    RowOrder,
    following,
    max_before,
    with_window_lookups,
)
from skyledger.plans.runs import PairFunction
from skyledger.plans.scratch import materialize


def find_overlapping_intervals(
    intervals: DataFrame, key: str, start: str, end: str, tie_breaker: str
) -> DataFrame:
    """Return intervals that overlap another with the same key. Touching endpoints do not count as overlap.

    When sorted by start and end, an interval overlaps an earlier one if any of those ends after it starts, and
    a later one if the next interval starts before it ends. Zero-length intervals are allowed.
    """
    valid = intervals.filter(F.col(end) >= F.col(start))
    order = RowOrder.sampled(valid, [key], [start, end, tie_breaker])
    return (
        with_window_lookups(
            valid,
            order,
            latest_end=max_before(F.col(end)),
            next_start=following(F.col(start)),
        )
        .filter(
            (F.col("latest_end") > F.col(start)) | (F.col("next_start") < F.col(end))
        )
        .select(*intervals.columns)
    )


def with_chains(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    tie_breaker: str,
    is_gap: PairFunction,
) -> DataFrame:
    """Add `chain`, a group ID shared by connected intervals with the same keys (gaps and islands).

    The ID is a struct of the keys and the group's earliest start, `since`. A new chain starts where
    `is_gap(maximum previous end, next start)` is true. The result is materialized.
    """
    intervals = materialize(intervals)
    order = RowOrder.sampled(intervals, keys, [start, tie_breaker])
    max_prev_end = F.col("reached")
    chain_start = F.when(
        max_prev_end.isNull() | is_gap(max_prev_end, F.col(start)), F.col(start)
    )
    with_starts = with_window_lookups(
        intervals, order, reached=max_before(F.col(end))
    ).withColumn("opening", chain_start)
    with_prev_starts = with_window_lookups(
        with_starts, order, opened_before=max_before(F.col("opening"))
    )
    chain_id = F.struct(*keys, F.coalesce("opening", "opened_before").alias("since"))
    return materialize(
        with_prev_starts.select(*intervals.columns, chain_id.alias("chain"))
    )
