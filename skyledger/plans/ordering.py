"""Skew-resistant window calculations over ordered groups.

`Window.partitionBy(key)` sends all of a key's rows to one task, and a transponder code shared by many
aircraft can account for a third of a feed. Such hot keys are split into blocks: contiguous ranges of the
sort order. Window functions run within each block, and a second window over one summary row per block
carries values across blocks. Results do not depend on the block boundaries.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skyledger.functions.numbers import floor_to_multiple

BLOCK = "_block"

# Below this size, the overhead of block summaries outweighs the benefit of splitting.
MIN_BLOCK_ROWS = 5000

_BLOCKS_PER_TASK = 4
_MAX_BLOCKS = 32_768
_SAMPLES_PER_BLOCK = 8


@dataclass(frozen=True, eq=False)
class RowOrder:
    """Grouping keys, sort columns, and a block expression that is non-decreasing in the sort order.

    The `keys` and `by` columns must be non-null and together uniquely identify a row.
    """

    keys: Sequence[str]
    by: Sequence[str]
    block: Column
    # Whether a row's group may span multiple blocks. Only these groups need block summaries.
    is_cut: Column | bool = True

    @classmethod
    def in_spans(cls, keys: Sequence[str], by: str, span: int) -> Self:
        """Split an integer sort column into fixed-width blocks of at most `span` rows each."""
        return cls(keys, [by], floor_to_multiple(F.col(by), span))

    @classmethod
    def sampled(cls, rows: DataFrame, keys: Sequence[str], by: Sequence[str]) -> Self:
        """Split groups that are too large for one task into evenly sized blocks, a few per shuffle partition.

        This scans `rows` eagerly, so pass the cheapest DataFrame with a distribution similar to the one being
        ordered, such as the input before deduplication.
        """
        group_hash = F.xxhash64(F.lit(0), *keys)
        position = F.struct(*keys, *by)
        bounds = _sample_boundaries(
            rows.select(group_hash.alias("group"), position.alias("position"))
        )
        hot_groups = {
            group
            for group, count in Counter(bound.group for bound in bounds).items()
            if count > 1
        }
        if not hot_groups:
            return cls(keys, by, F.lit(0), is_cut=False)
        encoded = [bound.position for bound in bounds if bound.group in hot_groups]
        splits = F.sort_array(
            F.from_json(
                F.lit(f"[{','.join(encoded)}]"),
                ArrayType(rows.select(*keys, *by).schema),
            )
        )
        is_hot = group_hash.isin(sorted(hot_groups))
        return cls(
            keys,
            by,
            F.when(
                is_hot, _search_boundaries(splits, len(encoded), position)
            ).otherwise(0),
            is_hot,
        )

    def cut_groups(self, rows: DataFrame) -> DataFrame:
        """Filter to the groups that may span multiple blocks."""
        return rows.filter(F.lit(self.is_cut))

    @property
    def position(self) -> Column:
        """The sort key of a row within its group."""
        return F.struct(*self.by) if len(self.by) > 1 else F.col(self.by[0])

    @property
    def within_block(self) -> WindowSpec:
        """The window over the rows of one block."""
        return Window.partitionBy(*self.keys, BLOCK).orderBy(*self.by)

    @property
    def across_blocks(self) -> WindowSpec:
        """The window over the block summaries of one group."""
        return Window.partitionBy(*self.keys).orderBy(BLOCK)


def _sample_boundaries(positions: DataFrame) -> list[Row]:
    """Sample evenly spaced boundary rows, with `position` as JSON. Cluster parallelism bounds the sample size."""
    row_count = positions.count()
    num_partitions = int(
        positions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_blocks = min(
        num_partitions * _BLOCKS_PER_TASK, row_count // MIN_BLOCK_ROWS, _MAX_BLOCKS
    )
    if num_blocks < 2:
        return []
    sample_size = num_blocks * _SAMPLES_PER_BLOCK
    sample = (
        positions.sample(min(sample_size / row_count, 1.0), seed=0)
        .orderBy("position")
        .limit(2 * sample_size)
    )
    return sample.withColumn("position", F.to_json("position")).collect()[
        ::_SAMPLES_PER_BLOCK
    ]


def _search_boundaries(boundaries: Column, count: int, position: Column) -> Column:
    """Count the sorted boundaries at or before `position` using binary search."""

    def search_step(acc: Column, stride: Column) -> Column:
        candidate = acc["reached"] + stride
        can_advance = F.get(boundaries, candidate - 1) <= acc["position"]
        return F.when(can_advance, acc.withField("reached", candidate)).otherwise(acc)

    strides = [1 << power for power in reversed(range(max(count.bit_length(), 1)))]
    # Pass the position in the accumulator. Inside a lambda, Spark can mistake one of a session's first columns
    # for a lambda variable, and then copies the search to the side of a join that lacks the column.
    initial = F.struct(F.lit(0).alias("reached"), position.alias("position"))
    return F.aggregate(F.lit(strides), initial, search_step, lambda acc: acc["reached"])


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


class WindowLookup(NamedTuple):
    """A window calculation over a group, evaluated within blocks and then combined across them."""

    value: Column
    # The window function. It runs over the rows of a block and again over the block summaries.
    over: Callable[[Column, WindowSpec], Column]
    # Aggregates value and position into a block summary.
    summary: Callable[[Column, Column], Column]
    # Merges the within-block result with the cross-block result, which is null if there are no other blocks.
    combine: Callable[[Column, Column], Column]


def previous(value: Column) -> WindowLookup:
    """Look up the previous row's non-null `value`; null for a group's first row."""
    return WindowLookup(
        value, lambda v, window: F.lag(v).over(window), F.max_by, F.coalesce
    )


def following(value: Column) -> WindowLookup:
    """Look up the next row's non-null `value`; null for a group's last row."""
    return WindowLookup(
        value, lambda v, window: F.lead(v).over(window), F.min_by, F.coalesce
    )


def max_before(value: Column) -> WindowLookup:
    """Look up the maximum `value` over all preceding rows; null if there are none."""
    return WindowLookup(
        value,
        lambda v, window: F.max(v).over(preceding_frame(window)),
        lambda v, _: F.max(v),
        F.greatest,
    )


def sum_before(value: Column) -> WindowLookup:
    """Look up the sum of `value` over all preceding rows; zero if there are none."""
    return WindowLookup(
        value,
        lambda v, window: F.coalesce(F.sum(v).over(preceding_frame(window)), F.lit(0)),
        lambda v, _: F.sum(v),
        lambda in_block, cross_block: in_block + F.coalesce(cross_block, F.lit(0)),
    )


def group_sum(value: Column) -> WindowLookup:
    """Look up the sum of `value` over the whole group."""
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    return WindowLookup(
        value,
        lambda v, window: F.sum(v).over(window.rowsBetween(*unbounded_frame)),
        lambda v, _: F.sum(v),
        lambda in_block, cross_block: F.coalesce(cross_block, in_block),
    )


def with_window_lookups(
    rows: DataFrame, order: RowOrder, **lookups: WindowLookup
) -> DataFrame:
    """Add one column per lookup. The window and the join share a single shuffle of the rows."""
    block_keys = [*order.keys, BLOCK]
    blocked_df = rows.withColumn(BLOCK, order.block)
    summaries = []
    cross_block = []
    in_block = {}
    combined = {}
    for name, lookup in lookups.items():
        summaries.append(lookup.summary(lookup.value, order.position).alias(name))
        cross_block.append(
            lookup.over(F.col(name), order.across_blocks).alias(f"_outside_{name}")
        )
        in_block[name] = lookup.over(lookup.value, order.within_block)
        combined[name] = lookup.combine(F.col(name), F.col(f"_outside_{name}"))
    cross_block_df = (
        order.cut_groups(blocked_df)
        .groupBy(*block_keys)
        .agg(*summaries)
        .select(*block_keys, *cross_block)
    )
    joined_df = blocked_df.withColumns(in_block).join(
        cross_block_df, block_keys, "left"
    )
    return joined_df.withColumns(combined).select(*rows.columns, *lookups)


def with_global_row_number(
    rows: DataFrame, name: str, by: Sequence[str], first: Column | int
) -> DataFrame:
    """Add consecutive row numbers from `first`, computed across all tasks. This scans the input several times."""
    ranked_df = with_window_lookups(
        rows, RowOrder.sampled(rows, [], by), _earlier=sum_before(F.lit(1))
    )
    return ranked_df.withColumn(name, F.col("_earlier") + first).drop("_earlier")
