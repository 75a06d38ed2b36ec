"""Traffic aggregations by geographic zone: speeds, densities, map tiles, flows and busy regions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    radians,
    sequence,
    tan,
)

from skytally.functions.geo import has_valid_coordinates, zone_columns
from skytally.functions.values import is_finite
from skytally.operators.graph import with_component
from skytally.operators.lookup import Lookup
from skytally.operators.sequences import steps
from skytally.operators.tracks import CONTACT_GAP_SECONDS, get_track_points
from skytally.workspace import materialize

# Approximate latitude limit of the Web Mercator projection.
_MERCATOR_MAX_LATITUDE = 85

# (north, east) offsets to four of a cell's eight neighbours, so that each adjacent pair is generated once.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def assign_speeds_to_zones(positions: DataFrame, degrees: int) -> DataFrame:
    """Return the zone, ingestion time and `velocity` of rows with valid coordinates and a finite speed."""
    return positions.filter(has_valid_coordinates() & is_finite("velocity")).select(
        *zone_columns(degrees), "ingestion_time", "velocity"
    )


def compute_mean_speeds(positions: DataFrame, degrees: int = 5) -> DataFrame:
    """Compute the unweighted mean speed and report count per zone."""
    per_zone = assign_speeds_to_zones(positions, degrees).groupBy(
        "zone_lat", "zone_lon"
    )
    return per_zone.agg(
        avg("velocity").alias("avg_velocity"), count("*").alias("reports")
    )


def compute_densities(positions: DataFrame, degrees: int = 1) -> DataFrame:
    """Count reports and distinct aircraft per zone."""
    per_zone = positions.filter(has_valid_coordinates()).groupBy(*zone_columns(degrees))
    return per_zone.agg(
        count("*").alias("reports"), count_distinct("icao24").alias("aircraft")
    )


def build_tile_pyramid(positions: DataFrame, max_zoom: int = 12) -> DataFrame:
    """Count reports per Web Mercator tile at `max_zoom`, then roll the counts up to every lower zoom level."""
    tiles_per_axis = 2**max_zoom
    x = least(
        floor(tiles_per_axis * (col("longitude") + 180) / 360), lit(tiles_per_axis - 1)
    )
    y = floor(tiles_per_axis * (1 - asinh(tan(radians("latitude"))) / math.pi) / 2)
    return (
        positions.filter(
            has_valid_coordinates()
            & col("latitude").between(-_MERCATOR_MAX_LATITUDE, _MERCATOR_MAX_LATITUDE)
        )
        .groupBy(x.alias("x"), y.alias("y"))
        .agg(count("*").alias("reports"))
        .withColumn("levels_up", explode(sequence(lit(0), lit(max_zoom))))
        .groupBy(
            (max_zoom - col("levels_up")).cast("bigint").alias("zoom"),
            expr("shiftright(x, levels_up)").alias("tile_x"),
            expr("shiftright(y, levels_up)").alias("tile_y"),
        )
        .agg(F.sum("reports").alias("reports"))
    )


def count_zone_crossings(
    positions: DataFrame, max_gap: int = CONTACT_GAP_SECONDS
) -> DataFrame:
    """Count crossings and distinct aircraft per directed pair of one-degree zones."""
    zoned_points = get_track_points(positions).select(
        "icao24", "ingestion_time", *zone_columns(1)
    )
    return (
        steps(zoned_points, ["icao24"], "ingestion_time", max_gap)
        .filter("zone_lat != previous.zone_lat OR zone_lon != previous.zone_lon")
        .groupBy(
            col("previous.zone_lat").alias("from_lat"),
            col("previous.zone_lon").alias("from_lon"),
            col("zone_lat").alias("to_lat"),
            col("zone_lon").alias("to_lon"),
        )
        .agg(count("*").alias("crossings"), count_distinct("icao24").alias("aircraft"))
    )


def group_busy_cells_into_regions(
    positions: DataFrame, cells_per_degree: int = 4, min_aircraft: int = 3
) -> DataFrame:
    """Assign each busy cell to a region: a connected component of busy cells that share a side or corner."""
    half_width = 180 * cells_per_degree
    grid_width = 360 * cells_per_degree

    def get_cell_id(north_offset: int = 0, east_offset: int = 0) -> Column:
        """Return the row-major ID of the cell at the given offset from the current one. Columns wrap around."""
        return (col("cell_y") + north_offset) * grid_width + pmod(
            col("cell_x") + (east_offset + half_width), lit(grid_width)
        )

    cell_y = floor(cells_per_degree * col("latitude"))
    cell_x = (
        pmod(floor(cells_per_degree * col("longitude")) + half_width, lit(grid_width))
        - half_width
    )
    busy_cells = materialize(
        positions.filter(has_valid_coordinates())
        .groupBy(cell_y.alias("cell_y"), cell_x.alias("cell_x"))
        .agg(count_distinct("icao24").alias("aircraft"))
        .filter(col("aircraft") >= min_aircraft)
        .withColumn("node", get_cell_id())
    )
    neighbours = explode(
        array(*(get_cell_id(*offset) for offset in _FORWARD_NEIGHBOUR_OFFSETS))
    )
    edges = busy_cells.select(
        col("node").alias("origin"), neighbours.alias("node")
    ).join(busy_cells, "node", "semi")
    # Sorting partitions the edges into latitude bands, so most regions are resolved within a single task.
    cells = with_component(busy_cells, edges.orderBy("node"))
    region_sizes = Lookup(
        cells.groupBy("component").agg(count("*").alias("region_cells")), ["component"]
    )
    return region_sizes.join(cells).select(
        "cell_y",
        "cell_x",
        "aircraft",
        floor(col("component") / grid_width).alias("region_y"),
        (pmod("component", lit(grid_width)) - half_width).alias("region_x"),
        "region_cells",
    )
