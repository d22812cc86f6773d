"""Sessionization of consecutive rows into runs, such as flights, phases and visits, in groups of any size.

Runs are detected within the blocks of a `RowOrder` and then merged across block boundaries. Each row has a
non-null `state`, and `breaks(earlier, later)` returns whether a run ends between two adjacent states.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.plans.ordering import BLOCK, RowOrder, preceding_frame, cumulative_frame

PairFunction = Callable[[Column, Column], Column]


class RunTotal(NamedTuple):
    """A two-stage run aggregate: `part` aggregates within a block and `merge` combines the partial results."""

    part: Column
    merge: Callable[[Column], Column]


def _mark_run_boundaries(
    df: DataFrame, order: RowOrder, state: Column, breaks: PairFunction
) -> DataFrame:
    """Add the previous state, a run boundary flag and the running boundary count within each block."""
    prev_state = F.col("_before")
    return (
        df.withColumns({BLOCK: order.block, "_state": state})
        .withColumn("_before", F.lag("_state").over(order.within_block))
        .withColumn(
            "_cut", prev_state.isNotNull() & breaks(prev_state, F.col("_state"))
        )
        .withColumn(
            "_cuts",
            F.sum(F.col("_cut").cast("long")).over(
                cumulative_frame(order.within_block)
            ),
        )
    )


def number_runs(
    df: DataFrame, order: RowOrder, state: Column, breaks: PairFunction
) -> DataFrame:
    """Add `run_no` within the group and `place` within the run, both 1-based, and the `previous` state."""
    block_keys = [*order.keys, BLOCK]
    row_number = F.col("_row")
    marked_df = (
        _mark_run_boundaries(df, order, state, breaks)
        .withColumn("_row", F.row_number().over(order.within_block))
        .withColumn(
            "_cut_row",
            F.max(F.when(F.col("_cut"), row_number)).over(
                cumulative_frame(order.within_block)
            ),
        )
    )
    grouped = order.cut_groups(marked_df).groupBy(*block_keys)
    summaries = grouped.agg(
        F.count("*").alias("size"),
        F.max("_cuts").alias("cuts"),
        F.max("_cut_row").alias("last_cut_row"),
        F.min_by("_state", "_row").alias("first"),
        F.max_by("_state", "_row").alias("last"),
    )
    return marked_df.join(
        _compute_block_offsets(summaries, order, breaks), block_keys, "left"
    ).select(
        *df.columns,
        F.coalesce("_before", "_entering").alias("previous"),
        (F.coalesce("_first_run", F.lit(1)) + F.col("_cuts")).alias("run_no"),
        (row_number - F.coalesce("_cut_row", "_first_run_row", F.lit(1)) + 1).alias(
            "place"
        ),
    )


def _compute_block_offsets(
    summaries: DataFrame, order: RowOrder, breaks: PairFunction
) -> DataFrame:
    """Compute each block's preceding state, the number of its first run, and that run's starting row.

    Row numbers are 1-based within the block, so a run continued from an earlier block starts at 0 or below.
    """
    preceding = preceding_frame(order.across_blocks)
    prev_state = F.col("_entering")
    starts_run = F.col("opens")
    offset = F.col("offset")
    last_run_start = offset + F.coalesce("last_cut_row", F.when(starts_run == 1, 1))
    return (
        summaries.withColumn("_entering", F.lag("last").over(order.across_blocks))
        .withColumn("offset", F.coalesce(F.sum("size").over(preceding), F.lit(0)))
        .withColumn(
            "opens",
            (prev_state.isNull() | breaks(prev_state, F.col("first"))).cast("long"),
        )
        .select(
            *order.keys,
            BLOCK,
            prev_state,
            (
                F.coalesce(F.sum(F.col("cuts") + starts_run).over(preceding), F.lit(0))
                + starts_run
            ).alias("_first_run"),
            F.when(starts_run == 1, 1)
            .otherwise(F.max(last_run_start).over(preceding) - offset)
            .alias("_first_run_row"),
        )
    )


def aggregate_runs(
    df: DataFrame,
    order: RowOrder,
    state: Column,
    breaks: PairFunction,
    **aggregates: RunTotal
) -> DataFrame:
    """Return one row per run with its keys, `first` and `last` state, `size` and the given aggregates.

    Only a block's first and last run segments can continue in another block. These edge segments, up to two
    per block, share one window partition per key, while interior segments stay partitioned by block.
    """
    segments = (
        _mark_run_boundaries(df, order, state, breaks)
        .withColumn(
            "_outer",
            (F.col("_cuts") == 0) | F.lead("_state").over(order.within_block).isNull(),
        )
        .groupBy(*order.keys, BLOCK, "_cuts")
        .agg(
            F.when(~F.bool_or("_outer"), F.col(BLOCK)).alias("_lane"),
            F.min_by("_state", order.position).alias("first"),
            F.max_by("_state", order.position).alias("last"),
            F.count("*").alias("size"),
            *[aggregate.part.alias(name) for name, aggregate in aggregates.items()],
        )
    )
    segment_window = Window.partitionBy(*order.keys, "_lane").orderBy(BLOCK, "_cuts")
    prev_state = F.lag("last").over(segment_window)
    starts_run = (
        (F.col("_cuts") > 0) | prev_state.isNull() | breaks(prev_state, F.col("first"))
    )
    return (
        segments.withColumn("_opens", starts_run.cast("long"))
        .withColumn("_run", F.sum("_opens").over(cumulative_frame(segment_window)))
        .groupBy(*order.keys, "_lane", "_run")
        .agg(
            F.min_by("first", BLOCK).alias("first"),
            F.max_by("last", BLOCK).alias("last"),
            F.sum("size").alias("size"),
            *[
                aggregate.merge(F.col(name)).alias(name)
                for name, aggregate in aggregates.items()
            ],
        )
        .drop("_lane", "_run")
    )
