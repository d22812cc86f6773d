"""Column expressions over a route, an array of `ts`, `lat`, `lon` structs. None of them requires a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import let
from skyledger.functions.geo import great_circle_km, on_globe
from skyledger.functions.strict_json import (
    json_elements,
    json_field,
    json_integer,
    json_number,
)
from skyledger.schemas import ROUTE


def waypoint(ts: Column, lat: Column, lon: Column) -> Column:
    """Build a waypoint struct, the element type of a route."""
    return F.struct(ts.alias("ts"), lat.alias("lat"), lon.alias("lon"))


def route_or_empty(route: Column) -> Column:
    """Replace a null route with an empty array."""
    return F.coalesce(route, F.array().cast(ROUTE))


def _filter_and_sort_waypoints(
    route: Column, predicate: Callable[[Column], Column]
) -> Column:
    def add_index(point: Column, index: Column) -> Column:
        return F.struct(
            point["ts"].alias("ts"),
            index.alias("place"),
            point["lat"].alias("lat"),
            point["lon"].alias("lon"),
        )

    def sort_by_time(points: Column) -> Column:
        sorted_with_index = F.sort_array(F.transform(points, add_index))
        sorted_points = F.transform(
            sorted_with_index,
            lambda point: waypoint(point["ts"], point["lat"], point["lon"]),
        )
        # Nearly all routes are already sorted, and checking that is much cheaper than sorting waypoints.
        return F.when(points["ts"] == F.sort_array(points["ts"]), points).otherwise(
            sorted_points
        )

    return let(F.filter(route_or_empty(route), predicate), sort_by_time)


def complete_waypoints(route: Column) -> Column:
    """Return the waypoints with no null fields, sorted by timestamp and then array index."""
    return _filter_and_sort_waypoints(
        route,
        lambda p: p["ts"].isNotNull() & p["lat"].isNotNull() & p["lon"].isNotNull(),
    )


def usable_waypoints(route: Column) -> Column:
    """Return the waypoints with a timestamp and valid coordinates, sorted by timestamp and then array index."""
    return _filter_and_sort_waypoints(
        route, lambda p: p["ts"].isNotNull() & on_globe(p["lat"], p["lon"])
    )


def first_element(items: Column) -> Column:
    """Return the first element of an array, or null if it is empty."""
    return F.get(items, 0)


def last_element(items: Column) -> Column:
    """Return the last element of an array, or null if it is empty."""
    return F.try_element_at(items, F.lit(-1))


def map_adjacent_pairs(
    items: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(previous, current)` to each pair of adjacent array elements."""
    num_pairs = F.greatest(F.array_size(items) - 1, F.lit(0))
    return F.zip_with(F.slice(items, 1, num_pairs), F.slice(items, 2, num_pairs), func)


def waypoint_distance_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two waypoints."""
    return great_circle_km(a["lat"], a["lon"], b["lat"], b["lon"])


def total(values: Column) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def route_length_km(route: Column) -> Column:
    """Sum the distances between a route's consecutive waypoints."""
    return total(map_adjacent_pairs(route, waypoint_distance_km))


def route_from_json(variant: Column) -> Column:
    """Convert a variant to a route, or null if it is not an array. Type mismatches null only that element or field."""

    def parse_waypoint(element: Column) -> Column:
        ts, lat, lon = (json_field(element, name) for name in ROUTE.elementType.names)
        is_object = element.try_cast("struct<ts: variant>").isNotNull()
        return F.when(
            is_object, waypoint(json_integer(ts), json_number(lat), json_number(lon))
        )

    return F.transform(json_elements(variant), parse_waypoint)


def route_to_json(route: Column) -> Column:
    """Serialize a route, or a struct containing one, to strict JSON. Infinity becomes 1e999 and NaN a string."""
    json_text = F.to_json(route, {"ignoreNullFields": "false"})
    return F.regexp_replace(
        json_text, '("(?:lat|lon)":)"(?<sign>-?)Infinity"', "$1${sign}1e999"
    )
