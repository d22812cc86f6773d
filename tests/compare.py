"""Helpers to compute expected results without Spark and compare them regardless of row order."""

import json
import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa

from skyledger.sources.dataset import TABLES


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with a dataset's tables registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _type_name(data_type: pa.DataType) -> str:
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type)
        else str(data_type).removeprefix("large_")
    )


def _column_values(name: str, column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64()).to_pylist()
    if name.endswith("_json"):
        return [json.dumps(json.loads(text)) for text in column.to_pylist()]
    return column.to_pylist()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding errors cannot misalign the rows being compared."""
    column_order = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )
    rows = zip(*map(_column_values, table.column_names, table.columns), strict=True)

    def sort_key(value) -> tuple:
        return (0, 0) if value is None else (1, 0) if value != value else (2, value)

    return sorted(
        rows, key=lambda row: [sort_key(row[index]) for index in column_order]
    )


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column order, types and rows match, ignoring row order."""
    assert [(f.name, _type_name(f.type)) for f in actual.schema] == [
        (f.name, _type_name(f.type)) for f in expected.schema
    ]
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert actual.num_rows == expected.num_rows


def great_circle_km(a: Sequence[float], b: Sequence[float]) -> float:
    """Return the great-circle distance between two `(lat, lon)` points, computed from their chord length."""

    def to_unit_vector(position: Sequence[float]) -> tuple[float, float, float]:
        lat, lon = map(math.radians, position)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(min(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2, 1))
    )
