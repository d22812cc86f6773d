"""Multidimensional proximity joins, implemented as equi-joins on grid cells."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import grid_index, explode_grid_indices
from skyledger.plans.joins import join_lookup
from skyledger.plans.scratch import materialize

# Ratio of cell size to search distance, chosen to keep both row replication and candidate counts low.
_CELL_TO_REACH = 3

# Cells with more rows are treated as hot, and their pairs are distributed across several tasks.
MAX_CELL_ROWS = 500


class Reach(NamedTuple):
    """The distances `below` and `above` a row's `value` to search for matches in one dimension."""

    value: Column
    below: float
    above: float

    @property
    def cell_size(self) -> float:
        """The grid cell width in this dimension."""
        return _CELL_TO_REACH * (max(self.below, self.above) or 1.0)


def find_candidate_pairs(
    rows: DataFrame, search_ranges: Sequence[Reach], payload: Column
) -> DataFrame:
    """Pair each row's `payload` (`a`) with that of every row (`b`) in the cells its search ranges overlap.

    Side `a` is replicated to those cells while `b` stays in its own, so rows within range are paired exactly
    once in each order. The caller must filter out false positives that lie slightly out of range. Both sides
    of a hot cell are salted, so each pair of salts can be joined in a separate task. Scans the input three times.
    """
    exploded, index_cols = rows, []
    for axis in search_ranges:
        index_cols.append(f"_step_{len(index_cols)}")
        cell_index = explode_grid_indices(
            axis.value - axis.below, axis.value + axis.above, axis.cell_size
        )
        exploded = exploded.withColumn(index_cols[-1], cell_index)
    own_cell_indices = [
        grid_index(axis.value, axis.cell_size) for axis in search_ranges
    ]
    left = exploded.select(F.xxhash64(*index_cols).alias("cell"), payload.alias("a"))
    right = rows.select(F.xxhash64(*own_cell_indices).alias("cell"), payload.alias("b"))
    salt_counts = right.groupBy("cell").agg(
        F.ceil(F.count("*") / MAX_CELL_ROWS).alias("shares")
    )
    hot_cells = materialize(salt_counts.filter(F.col("shares") > 1))
    left = _replicate_to_tiles(left, "a", "b", hot_cells)
    right = _replicate_to_tiles(right, "b", "a", hot_cells)
    return left.join(right.hint("merge"), "tile").drop("tile")


def _replicate_to_tiles(
    rows: DataFrame, side: str, other_side: str, hot_cells: DataFrame
) -> DataFrame:
    """Salt each row and replicate it per salt of the other side. The join key `tile` hashes the cell and both salts."""
    num_salts = F.coalesce("shares", F.lit(1))
    return (
        join_lookup(rows, hot_cells, ["cell"], "left", spread_by=side)
        .withColumn(f"{side}_share", F.pmod(F.xxhash64(side), num_salts))
        .withColumn(
            f"{other_side}_share", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        .select(F.xxhash64("cell", "a_share", "b_share").alias("tile"), side)
    )
