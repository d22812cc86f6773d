"""Spatial join of positions to the configured watch boxes.

Each box is indexed by the one-degree grid cells that it intersects. This turns the range join into an
equi-join, so a report is compared only with the boxes in its own cell.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import in_box
from skyledger.functions.numbers import clamp, is_finite
from skyledger.plans.joins import join_lookup
from skyledger.rules import Box

_CELL_KEYS = ("lat_degree", "lon_degree")


def _degree(coordinate: Column, limit: float) -> Column:
    """Floor a coordinate to a whole degree, clamping out-of-range values to the outermost cell."""
    return F.floor(clamp(coordinate, -limit, limit))


def _degrees_covered(axis: str, limit: float) -> Column:
    low = F.col(f"min_{axis}")
    high = F.col(f"max_{axis}")
    return F.when(
        (low <= high) & ~F.isnan(high),
        F.sequence(_degree(low, limit), _degree(high, limit)),
    )


def _explode_box_cells(boxes: DataFrame) -> DataFrame:
    """Explode each box into one row per one-degree cell that it intersects."""
    rows = boxes.withColumn("lat_degree", F.explode(_degrees_covered("lat", 90.0)))
    return rows.withColumn("lon_degree", F.explode(_degrees_covered("lon", 180.0)))


def _with_cell(reports: DataFrame) -> DataFrame:
    lat, lon = F.col("latitude"), F.col("longitude")
    return reports.withColumns(
        {"lat_degree": _degree(lat, 90.0), "lon_degree": _degree(lon, 180.0)}
    )


def _is_inside(get_bound: Callable[[str], Column]) -> Column:
    """Return whether a report lies in the box whose bounds `get_bound` looks up by name."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return (
        is_finite(lat)
        & is_finite(lon)
        & in_box(lat, lon, Box(*map(get_bound, Box._fields)))
    )


def match_boxes(reports: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return one row per report and containing box (bounds inclusive), with `box_id` and `box_name` added."""
    candidates = join_lookup(
        _with_cell(reports), _explode_box_cells(boxes), _CELL_KEYS, spread_by="seq"
    )
    return candidates.filter(_is_inside(F.col)).select(
        "box_id", "box_name", *reports.columns
    )


def with_boxes(reports: DataFrame, boxes: DataFrame) -> DataFrame:
    """Add `boxes`, a possibly empty array of the ids of the boxes that contain each report."""
    cells = (
        _explode_box_cells(boxes)
        .groupBy(*_CELL_KEYS)
        .agg(F.collect_list(F.struct("box_id", *Box._fields)).alias("nearby"))
    )
    matching_ids = F.filter("nearby", lambda box: _is_inside(box.getField))["box_id"]
    candidates = join_lookup(
        _with_cell(reports), cells, _CELL_KEYS, "left", spread_by="seq"
    )
    return candidates.select(
        *reports.columns, F.coalesce(matching_ids, F.array()).alias("boxes")
    )
