"""Exact radius searches, implemented as equi-joins on grid cell IDs.

The grid divides the globe into latitude bands, and each band into enough columns that no cell is wider than
it is high. Columns wrap around, so the antimeridian and the poles need no special handling.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    col,
    cos,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    shiftleft,
    struct,
    when,
)

from skytally.functions.geo import KM_PER_DEGREE

# Prevents floating-point error from excluding a point exactly on the search boundary.
_TOLERANCE_DEGREES = 1e-6


def grid_cell(cell_km: float) -> Column:
    """Return each row's cell ID in a grid with cell height `cell_km`. Coordinates must be valid."""
    cell_deg = cell_km / KM_PER_DEGREE
    band = floor(col("latitude") / cell_deg)
    num_columns = _grid_column_count(band, cell_deg)
    return _cell_id(
        band, _grid_column_index(col("longitude"), num_columns), num_columns
    )


def with_cells_in_reach(rows: DataFrame, radius_km: float, cell_km: float) -> DataFrame:
    """Explode each row into one row per `cell` that may contain a point within `radius_km` of it."""
    cell_deg = cell_km / KM_PER_DEGREE
    radius_deg = radius_km / KM_PER_DEGREE + _TOLERANCE_DEGREES
    latitude = col("latitude")
    longitude = col("longitude")
    south = greatest(latitude - radius_deg, lit(-90))
    north = least(latitude + radius_deg, lit(90))
    # The search circle spans more longitude near a pole, and the full range if it contains the pole.
    sin_lon_delta = least(
        math.sin(math.radians(radius_deg)) / cos(radians(latitude)), lit(1)
    )
    lon_delta = when(F.abs(latitude) + radius_deg >= 90, 180).otherwise(
        degrees(asin(sin_lon_delta))
    )

    band = col("_band")
    num_columns = col("_columns")
    west = _grid_column_index(longitude - col("_sideways"), num_columns)
    east = _grid_column_index(longitude + col("_sideways"), num_columns)
    return (
        rows.withColumn("_sideways", lon_delta)
        .withColumn(
            "_band", explode(sequence(floor(south / cell_deg), floor(north / cell_deg)))
        )
        .withColumn("_columns", _grid_column_count(band, cell_deg))
        .withColumn(
            "_column", explode(sequence(west, least(east, west + num_columns - 1)))
        )
        .select(
            *rows.columns, _cell_id(band, col("_column"), num_columns).alias("cell")
        )
    )


def pack_site_coordinates(rows: DataFrame) -> DataFrame:
    """Move the coordinates into a `_site` struct, for the lookup side of a spatial join."""
    return rows.withColumn("_site", struct("latitude", "longitude")).drop(
        "latitude", "longitude"
    )


def _grid_column_count(band: Column, cell_deg: float) -> Column:
    widest_parallel = least(F.abs(band), F.abs(band + 1)) * cell_deg
    return greatest(ceil(360 * cos(radians(widest_parallel)) / cell_deg), lit(1))


def _grid_column_index(longitude: Column, num_columns: Column) -> Column:
    return floor((longitude + 180) / 360 * num_columns)


def _cell_id(band: Column, column_index: Column, num_columns: Column) -> Column:
    return shiftleft(band, 32) + pmod(column_index, num_columns)
