"""Numeric column expressions with explicit handling of NaN, infinity and negative values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.rules import KMH_PER_METRE_PER_SECOND

_LEAST_LONG = -(2**63)


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. NaN is excluded because Spark orders it above infinity."""
    return (value > float("-inf")) & (value < float("inf"))


def finite_or(value: Column, fallback: float) -> Column:
    """Replace null, NaN and infinite values with `fallback`."""
    return F.when(is_finite(value), value).otherwise(fallback)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [`low`, `high`]. Null maps to `low` and NaN to `high`."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of `step`, returning the minimum long value if that would overflow."""
    min_multiple = _LEAST_LONG + -_LEAST_LONG % step
    return F.when(value < min_multiple, _LEAST_LONG).otherwise(
        value - F.pmod(value, F.lit(step))
    )


def multiples_between(low: Column, high: Column, step: int) -> Column:
    """Return an array of the multiples of `step` between two integers, inclusive, or null if there are none."""
    first_multiple = F.try_add(
        low, F.pmod(step - F.pmod(low, F.lit(step)), F.lit(step))
    )
    return F.when(
        first_multiple <= high,
        F.sequence(first_multiple, high, F.lit(step).cast("long")),
    )


def grid_index(value: Column, cell_size: Column | float) -> Column:
    """Return the index of the cell containing `value` on a regular grid."""
    return F.floor(value / cell_size)


def explode_grid_indices(
    low: Column, high: Column, cell_size: Column | float
) -> Column:
    """Explode a range of values into the indices of the grid cells it overlaps."""
    return F.explode(
        F.sequence(grid_index(low, cell_size), grid_index(high, cell_size))
    )


def to_kmh(metres_per_second: Column) -> Column:
    """Convert a speed to km/h without rounding."""
    return metres_per_second * KMH_PER_METRE_PER_SECOND
