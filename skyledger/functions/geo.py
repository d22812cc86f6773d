"""Geometry on a spherical Earth. Angles are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.rules import Box

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def in_box(lat: Column, lon: Column, box: Box) -> Column:
    """Check whether a position is within a bounding box, boundary included."""
    return lat.between(box.min_lat, box.max_lat) & lon.between(box.min_lon, box.max_lon)


def on_globe(lat: Column, lon: Column) -> Column:
    """Check whether both coordinates are in range. NaN counts as out of range."""
    return in_box(lat, lon, Box(-90.0, 90.0, -180.0, 180.0))


def is_nonzero(lat: Column, lon: Column) -> Column:
    """Check whether both coordinates are nonzero. A receiver without a position fix sends zero."""
    return (lat != 0) & (lon != 0)


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance between two positions, or null if any coordinate is null."""
    hav_lat = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    hav_lon = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    half_chord = F.sqrt(
        hav_lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * hav_lon
    )
    # For antipodal points, rounding error can push the value just outside the domain of asin.
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(half_chord), F.pi() / 2)


def bearing(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the initial great-circle bearing from one position to another, in [-180, 180]."""
    lat_a_rad = F.radians(lat_a)
    lat_b_rad = F.radians(lat_b)
    dlon_rad = F.radians(lon_b - lon_a)
    return F.degrees(
        F.atan2(
            F.sin(dlon_rad) * F.cos(lat_b_rad),
            F.cos(lat_a_rad) * F.sin(lat_b_rad)
            - F.sin(lat_a_rad) * F.cos(lat_b_rad) * F.cos(dlon_rad),
        )
    )


def wrap_degrees(angle: Column) -> Column:
    """Wrap an angle to [-180, 180]. The input must be at most 360 degrees outside that range."""
    return (
        F.when(angle > 180, angle - 360)
        .when(angle < -180, angle + 360)
        .otherwise(angle)
    )


def cartesian_km(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z. A grid over these has no discontinuity at the antimeridian or the poles."""
    parallel_radius = EARTH_RADIUS_KM * F.cos(F.radians(lat))
    return {
        "x": parallel_radius * F.cos(F.radians(lon)),
        "y": parallel_radius * F.sin(F.radians(lon)),
        "z": EARTH_RADIUS_KM * F.sin(F.radians(lat)),
    }


def surface_position(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Project an Earth-centred point onto the surface and return its latitude and longitude."""
    return F.degrees(F.atan2(z, F.hypot(x, y))), F.degrees(F.atan2(y, x))


def destination(
    lat: Column, lon: Column, heading: Column, distance_km: Column
) -> tuple[Column, Column]:
    """Return the latitude and longitude reached after `distance_km` along a great circle with initial `heading`."""
    arc_rad = distance_km / EARTH_RADIUS_KM
    lat_rad = F.radians(lat)
    heading_rad = F.radians(heading)
    north_component = F.sin(arc_rad) * F.cos(heading_rad)
    end_lat, dlon = surface_position(
        F.cos(lat_rad) * F.cos(arc_rad) - F.sin(lat_rad) * north_component,
        F.sin(arc_rad) * F.sin(heading_rad),
        F.sin(lat_rad) * F.cos(arc_rad) + F.cos(lat_rad) * north_component,
    )
    return end_lat, wrap_degrees(lon + dlon)


def map_cell(lat: Column, lon: Column, cells_per_degree: int) -> Column:
    """Return the grid cell of an in-range position as a struct that sorts by `lat_cell`, then `lon_cell`."""
    return F.struct(
        F.floor(lat * cells_per_degree).cast("int").alias("lat_cell"),
        F.floor(lon * cells_per_degree).cast("int").alias("lon_cell"),
    )


def shifted_cell(cell: Column, lat_offset: int, lon_offset: int) -> Column:
    """Offset a grid cell by the given numbers of cells, without wrapping at the antimeridian."""
    return F.struct(
        (cell["lat_cell"] + lat_offset).alias("lat_cell"),
        (cell["lon_cell"] + lon_offset).alias("lon_cell"),
    )
