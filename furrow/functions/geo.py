"""Geospatial expressions using a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.functions.cells import parse_number, trim_whitespace

EARTH_RADIUS = 6_371_000.0
AXES = ("x", "y", "z")


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert coordinates in degrees to an ``x``, ``y``, ``z`` struct in metres from the Earth's centre.

    Returns null for out-of-range coordinates and for (0, 0), which devices report without a GPS fix.
    """
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    has_fix = (latitude != 0) | (longitude != 0)
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return F.when(
        in_range & has_fix,
        F.struct(
            (EARTH_RADIUS * F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
            (EARTH_RADIUS * F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
            (EARTH_RADIUS * F.sin(lat_rad)).alias("z"),
        ),
    )


def parse_lat_lon(name: str) -> dict[str, Column]:
    """Parse ``latitude`` and ``longitude`` from the first two space-separated values of a cell."""
    parts = F.split(trim_whitespace(name), " +")
    return {
        "latitude": parse_number(F.get(parts, 0)),
        "longitude": parse_number(F.get(parts, 1)),
    }


def great_circle_distance(a: Column, b: Column) -> Column:
    """Return the great-circle distance in metres between two :func:`to_cartesian` points."""
    chord = F.sqrt(sum((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in AXES))
    sin_half_angle = chord / (2 * EARTH_RADIUS)
    return (
        2
        * EARTH_RADIUS
        * F.asin(F.when(sin_half_angle > 1, 1.0).otherwise(sin_half_angle))
    )
