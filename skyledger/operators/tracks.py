"""Tracks: an aircraft's reports in time order, at most one per second.

Per-second deduplication is an aggregation, so hot transponder codes are reduced map-side before the
shuffle. It also bounds the size of each time block, regardless of how many aircraft share a code.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import floor_to_multiple
from skyledger.functions.times import HOUR_S
from skyledger.operators.reports import drop_unmappable, drop_nulls
from skyledger.plans.ordering import BLOCK, RowOrder, max_before, with_window_lookups
from skyledger.rules import FLIGHT_GAP_S

# Long enough to fit most flights in one block, short enough that a full block is still a small task.
BLOCK_SPAN_S = 6 * HOUR_S


def first_per_second(
    reports: DataFrame, *columns: str, also: Sequence[Column] = ()
) -> DataFrame:
    """Return the lowest `seq`, its `columns` and the aggregates in `also` per `icao24` and `time_position`."""
    return (
        drop_nulls(reports, "icao24", "time_position")
        .groupBy("icao24", "time_position")
        .agg(
            F.min("seq").alias("seq"),
            *[F.min_by(name, "seq").alias(name) for name in columns],
            *also,
        )
    )


def track_points(reports: DataFrame, *columns: str) -> DataFrame:
    """Return the first report with valid, non-zero coordinates per aircraft and second."""
    return first_per_second(drop_unmappable(reports), "latitude", "longitude", *columns)


def track_order(*extra_keys: str) -> RowOrder:
    """Return an ordering that partitions points by aircraft and sorts them by time."""
    return RowOrder.in_spans(["icao24", *extra_keys], "time_position", BLOCK_SPAN_S)


def blocked_track_order(*extra_keys: str) -> RowOrder:
    """Return the equivalent of `track_order` for points already partitioned by `BLOCK`, avoiding a shuffle."""
    return RowOrder(["icao24", *extra_keys], ["time_position"], F.col(BLOCK))


def is_long_gap(
    earlier_ts: Column, later_ts: Column, gap_s: int = FLIGHT_GAP_S
) -> Column:
    """Check whether `later_ts` is more than `gap_s` after `earlier_ts`, or either is null."""
    return F.coalesce(F.try_subtract(later_ts, earlier_ts) > gap_s, F.lit(True))


def with_neighbours(
    points: DataFrame, reach_s: int = FLIGHT_GAP_S, among: Column | None = None
) -> DataFrame:
    """Add the aircraft's `previous` and `next` point as structs, null if there is none within `reach_s`.

    If `among` is given, only points matching it count as neighbours. Points near a block boundary are replicated
    to the adjacent block, so only one shuffle is needed. The result can be used with `blocked_track_order`.
    """
    if reach_s > BLOCK_SPAN_S:
        raise ValueError(f"reach_s may not exceed {BLOCK_SPAN_S}")
    event_time = F.col("time_position")
    window = blocked_track_order().within_block
    blocks = [
        floor_to_multiple(F.try_add(event_time, F.lit(offset)), BLOCK_SPAN_S)
        for offset in (-reach_s, 0, reach_s)
    ]
    point = F.struct(*[name for name in points.columns if name != "icao24"])
    prev_point = F.col("previous")
    next_point = F.col("next")
    return (
        points.withColumn(BLOCK, F.explode(F.array_distinct(F.array(*blocks))))
        .withColumn("_point", point if among is None else F.when(among, point))
        .withColumn("previous", F.expr("lag(_point) IGNORE NULLS").over(window))
        .withColumn("next", F.expr("lead(_point) IGNORE NULLS").over(window))
        .filter(F.col(BLOCK) == floor_to_multiple(event_time, BLOCK_SPAN_S))
        .withColumn(
            "previous",
            F.when(
                ~is_long_gap(prev_point["time_position"], event_time, reach_s),
                prev_point,
            ),
        )
        .withColumn(
            "next",
            F.when(
                ~is_long_gap(event_time, next_point["time_position"], reach_s),
                next_point,
            ),
        )
        .drop("_point")
    )


def drop_out_of_order_points(points: DataFrame) -> DataFrame:
    """Drop points for which the same aircraft has another point with a later event time and a lower `seq`."""
    newest_first = RowOrder.in_spans(["icao24"], "countdown", BLOCK_SPAN_S)
    # Bitwise NOT reverses the order of integers and, unlike negation, cannot overflow.
    inverted_seq = F.bitwise_not("seq")
    reversed_points = points.withColumn("countdown", F.bitwise_not("time_position"))
    with_running_max = with_window_lookups(
        reversed_points, newest_first, rival=max_before(inverted_seq)
    )
    return with_running_max.filter(
        F.col("rival").isNull() | (inverted_seq > F.col("rival"))
    ).select(*points.columns)
