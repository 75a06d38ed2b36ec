"""Geospatial column expressions on a spherical earth. A point is a `latitude` and a `longitude` in degrees.

A point argument identifies the struct column or DataFrame alias that holds both coordinates.
None selects the row's top-level coordinate columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    cos,
    floor,
    hypot,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
    struct,
)

from skytally.functions import ColumnOrName

EARTH_RADIUS_KM = 6371.0
EARTH_RADIUS_M = 1000 * EARTH_RADIUS_KM
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)

AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check whether latitude and longitude are within their valid ranges (inclusive). NaN is invalid."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def distance_km(one: ColumnOrName, other: ColumnOrName | None = None) -> Column:
    """Return the great-circle (haversine) distance between two points, or null if either is missing."""
    lat, lon = _lat_lon_columns(one)
    other_lat, other_lon = _lat_lon_columns(other)
    lat_term = sin(radians(other_lat - lat) / 2) ** 2
    lon_term = sin(radians(other_lon - lon) / 2) ** 2
    haversine = lat_term + cos(radians(lat)) * cos(radians(other_lat)) * lon_term
    # Floating-point error can push the haversine of antipodal points just above 1.
    return 2 * EARTH_RADIUS_KM * nanvl(asin(sqrt(haversine)), lit(math.pi / 2))


def zone_columns(degrees: int) -> list[Column]:
    """Return `zone_lat` and `zone_lon`, the south-west corner of the square grid cell containing the row's position."""
    if degrees < 1 or degrees != int(degrees):
        raise ValueError(f"a zone is a whole number of degrees wide, not {degrees}")
    width = int(degrees)
    return [
        (floor(col("latitude") / width) * width).alias("zone_lat"),
        (floor(col("longitude") / width) * width).alias("zone_lon"),
    ]


def unit_vector(point: str | None = None) -> dict[str, Column]:
    """Convert a point to `x`, `y` and `z` on the unit sphere, avoiding special cases at the antimeridian and poles."""
    lat, lon = map(radians, _lat_lon_columns(point))
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}


def heading_vector(heading: Column) -> dict[str, Column]:
    """Convert a compass heading at the row's position to an `x`, `y`, `z` direction vector."""
    lat, lon = map(radians, _lat_lon_columns(None))
    northward = cos(radians(heading))
    eastward = sin(radians(heading))
    return {
        "x": -eastward * sin(lon) - northward * sin(lat) * cos(lon),
        "y": eastward * cos(lon) - northward * sin(lat) * sin(lon),
        "z": northward * cos(lat),
    }


def vector_to_lat_lon(x: Column, y: Column, z: Column) -> dict[str, Column]:
    """Convert an earth-centred vector of any magnitude to `latitude` and `longitude`."""
    return {
        "latitude": F.degrees(atan2(z, hypot(x, y))),
        "longitude": F.degrees(atan2(y, x)),
    }


def as_struct(vector: dict[str, Column]) -> Column:
    """Combine the components of a vector into a struct column."""
    return struct(*(component.alias(axis) for axis, component in vector.items()))


def squared_distance(one: Column, other: Column) -> Column:
    """Return the squared Euclidean distance between two structs of `x`, `y` and `z`."""
    x, y, z = ((one[axis] - other[axis]) ** 2 for axis in AXES)
    return x + y + z


def _lat_lon_columns(point: ColumnOrName | None) -> tuple[Column, Column]:
    if isinstance(point, Column):
        return point["latitude"], point["longitude"]
    prefix = f"{point}." if point else ""
    return col(f"{prefix}latitude"), col(f"{prefix}longitude")
