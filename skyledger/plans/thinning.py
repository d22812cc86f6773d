"""Greedy downsampling of time series: keep the first row, then each row at least `spacing` after the last kept one.

Each selection depends on the previous one, so neither `lag` nor fixed buckets give the correct result, and a
key without gaps forms a single dependency chain. The chain can still be split into time blocks, because a
block's selection depends only on its entry, the first row that it keeps:

1. For each block, compute the last kept row for every candidate entry. There are at most `spacing` candidates.
2. Scan these small lookup tables in time order to find the last row kept before each block.
3. Select the rows to keep in each block, starting from its actual entry.

The cost is linear in the row count, and only step 2 reads across blocks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import floor_to_multiple
from skyledger.plans.ordering import BLOCK, cumulative_frame


def mark_spaced_rows(
    df: DataFrame,
    key: str,
    time_col: str,
    spacing: int,
    span: int,
    flag_col: str,
    *,
    times: DataFrame | None = None
) -> DataFrame:
    """Mark kept rows in the boolean `flag_col`. Rows must be unique by non-null `key` and integer `time_col`.

    The result also includes the `BLOCK` column and remains partitioned by key and block.

    Steps 1 and 3 share one shuffle, but Spark does not reuse exchanges above a cached table and computes such input
    twice. Step 1 can read `times` instead: a cheaper DataFrame with exactly the same keys and times (duplicates allowed).
    """
    if spacing < 1:
        raise ValueError("spacing must be at least 1")
    blocks = _collect_blocks(df, key, time_col, spacing, span)
    time_blocks = (
        blocks
        if times is None
        else _collect_time_blocks(times, key, time_col, spacing, span)
    )
    items = F.col("items")
    last_kept_time = F.col("kept_before")
    entry_idx = F.array_size(
        F.filter(items, lambda item: item["time"] - last_kept_time < spacing)
    )
    return (
        blocks.join(
            _last_kept_before_block(time_blocks, key, spacing, span),
            [key, BLOCK],
            "left",
        )
        .withColumn("kept", _kept_indexes(items, entry_idx, spacing, span))
        .select(key, BLOCK, "kept", F.posexplode("items.row").alias("place", "row"))
        .select(
            key,
            BLOCK,
            "row.*",
            F.array_contains("kept", F.col("place")).alias(flag_col),
        )
    )


def _collect_blocks(
    df: DataFrame, key: str, time_col: str, spacing: int, span: int
) -> DataFrame:
    """Collect each block into a sorted array of at most `span` items. `hop` is the index of the next row to keep."""
    spacing_window = (
        Window.partitionBy(key, BLOCK)
        .orderBy(F.col(time_col) - F.col(BLOCK))
        .rangeBetween(Window.unboundedPreceding, spacing - 1)
    )
    row = F.struct(*[name for name in df.columns if name != key])
    return (
        df.withColumn(BLOCK, floor_to_multiple(F.col(time_col), span))
        .withColumn("hop", F.count("*").over(spacing_window).cast("int"))
        .groupBy(key, BLOCK)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(F.col(time_col).alias("time"), "hop", row.alias("row"))
                )
            ).alias("items")
        )
    )


def _collect_time_blocks(
    times: DataFrame, key: str, time_col: str, spacing: int, span: int
) -> DataFrame:
    """Like `_collect_blocks`, but without row payloads. Times are deduplicated before the single shuffle."""

    def build_item(ts: Column, idx: Column) -> Column:
        within_spacing = F.filter(
            F.slice("times", idx + 1, spacing), lambda later_ts: later_ts - ts < spacing
        )
        return F.struct(
            ts.alias("time"), (idx + F.array_size(within_spacing)).alias("hop")
        )

    return (
        times.groupBy(key, floor_to_multiple(F.col(time_col), span).alias(BLOCK))
        .agg(F.sort_array(F.collect_set(time_col)).alias("times"))
        .select(key, BLOCK, F.transform("times", build_item).alias("items"))
    )


def _hop_sequence(items: Column, spacing: int, span: int) -> Column:
    """Return a sequence to iterate over, sized to the maximum number of hops through a block."""
    return F.sequence(
        F.lit(1), F.least(F.array_size(items), F.lit(span // spacing + 1))
    )


def _next_kept_index(items: Column, idx: Column) -> Column:
    """Return the index of the next kept row, or `idx` if it is the block's last kept row."""
    next_idx = F.get(items, idx)["hop"]
    return F.when(next_idx < F.array_size(items), next_idx).otherwise(idx)


def _kept_indexes(items: Column, entry_idx: Column, spacing: int, span: int) -> Column:
    def append_next_index(acc: Column, _: Column) -> Column:
        idx = F.element_at(acc, -1)
        return F.when(
            _next_kept_index(items, idx) > idx,
            F.array_append(acc, _next_kept_index(items, idx)),
        ).otherwise(acc)

    return F.aggregate(
        _hop_sequence(items, spacing, span),
        F.array(entry_idx).cast("array<int>"),
        append_next_index,
    )


def _entry_exit_times(items: Column, spacing: int, span: int) -> Column:
    """Return the times of the first and last kept rows for each of a block's candidate entries."""

    def build_transition(entry_idx: Column) -> Column:
        exit_idx = F.aggregate(
            _hop_sequence(items, spacing, span),
            entry_idx,
            lambda idx, _: _next_kept_index(items, idx),
        )
        return F.struct(
            items[entry_idx]["time"].alias("entry"),
            items[exit_idx]["time"].alias("exit"),
        )

    max_skipped = F.array_size(
        F.filter(items, lambda item: item["time"] - F.col(BLOCK) < spacing - 1)
    )
    return F.transform(
        F.sequence(F.lit(0), F.least(max_skipped, F.array_size(items) - 1)),
        build_transition,
    )


def _last_kept_before_block(
    blocks: DataFrame, key: str, spacing: int, span: int
) -> DataFrame:
    """Return the time of the last row kept before each block that closely follows another."""
    items = F.col("items")
    block_window = Window.partitionBy(key).orderBy(BLOCK)
    summaries = blocks.select(
        key,
        BLOCK,
        items[0]["time"].alias("first"),
        F.element_at(items, -1)["time"].alias("last"),
        _entry_exit_times(items, spacing, span).alias("passages"),
    )
    # After a gap of at least `spacing`, a block always keeps its first row, so a new chain starts.
    starts_chain = F.coalesce(
        F.try_subtract("first", F.lag("last").over(block_window)) >= spacing,
        F.lit(True),
    )
    chains = (
        summaries.withColumn("starts_chain", starts_chain.cast("int"))
        .withColumn(
            "chain_no", F.sum("starts_chain").over(cumulative_frame(block_window))
        )
        .groupBy(key, "chain_no")
        .agg(F.sort_array(F.collect_list(F.struct(BLOCK, "passages"))).alias("_chain"))
        .filter(F.array_size("_chain") > 1)
    )

    def append_exit_time(acc: Column, block: Column) -> Column:
        prev_exit = F.element_at(acc, -1)
        eligible = F.filter(
            block["passages"],
            lambda x: prev_exit.isNull() | (x["entry"] - prev_exit >= spacing),
        )
        return F.array_append(acc, F.coalesce(F.get(eligible, 0)["exit"], prev_exit))

    exit_times = F.aggregate(
        "_chain", F.array(F.lit(None).cast("long")), append_exit_time
    )
    prev_exit_times = F.slice(exit_times, 1, F.array_size("_chain")).alias(
        "kept_before"
    )
    return chains.select(
        key,
        F.inline(F.arrays_zip(F.col("_chain")[BLOCK].alias(BLOCK), prev_exit_times)),
    )
