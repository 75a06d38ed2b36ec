"""Cluster flights into corridors: groups that follow a similar path in the same direction.

To avoid pairwise comparison, flights with the same start, middle and end grid cells are aggregated into a bucket.
Each bucket is then linked to the busiest bucket whose mean path lies within the corridor width, and the resulting
connected components are the corridors. The grid bounds how many buckets can be near one another.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from skytally.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    as_struct,
    squared_distance,
    vector_to_lat_lon,
)
from skytally.operators.graph import with_component
from skytally.operators.lookup import Lookup
from skytally.operators.profiles import FLIGHT_KEYS, FlightProfiles, stage_index
from skytally.operators.spatial import grid_cell, with_cells_in_reach
from skytally.workspace import materialize

# A path consists of a flight's origin, its mean position in each of this many equal stages, and its destination.
STAGES = 20
NUM_WAYPOINTS = STAGES + 2

_ENDPOINT_WAYPOINTS = {"start_cell": 0, "end_cell": NUM_WAYPOINTS - 1}
_KEY_WAYPOINTS = {**_ENDPOINT_WAYPOINTS, "middle_cell": NUM_WAYPOINTS // 2}

# Cell size for the bucket self-join, in corridor widths. At this size a path is replicated to about three cell pairs.
_WIDTHS_PER_CELL = 6


class Corridors(NamedTuple):
    """`flights` maps each flight to its corridor (null if unassigned); `lines` holds each corridor's centreline."""

    flights: DataFrame
    lines: DataFrame


def find_corridors(
    profiles: FlightProfiles, width_km: float = 30.0, min_flights: int = 3
) -> Corridors:
    """Cluster all flights into corridors of at least `min_flights`. Stationary flights have no path or corridor.

    Every report contributes to its flight's path. `deviation_km` is their maximum distance from the centreline.
    """
    paths = profiles.flights.join(
        _compute_stage_means(profiles.reports), "flight"
    ).select(
        "flight", concat(array("origin"), "means", array("destination")).alias("path")
    )
    paths_with_cells = _with_cells(paths, _KEY_WAYPOINTS, width_km)
    paths = materialize(
        paths_with_cells.select(
            "flight", "path", xxhash64(*_KEY_WAYPOINTS).alias("node")
        )
    )
    buckets = materialize(_compute_mean_paths(paths, "node"))
    paths = with_component(
        paths, _find_busiest_neighbours(buckets, width_km)
    ).withColumnRenamed("component", "corridor_id")

    components = _compute_mean_paths(paths, "corridor_id").toDF(
        "corridor_id", "corridor_flights", "line"
    )
    corridors = Lookup(
        components.filter(col("corridor_flights") >= min_flights), ["corridor_id"]
    )
    # Join centrelines to flights rather than to reports, so that the reports are shuffled only once.
    corridor_reports = corridors.join(
        paths.select("flight", "corridor_id"), "inner"
    ).join(profiles.reports, "flight")
    deviations = corridor_reports.groupBy("flight", "corridor_id").agg(
        F.max(_cross_track_distance_km()).alias("deviation_km")
    )
    flights = profiles.flights.join(deviations, "flight", "left")
    coordinates = transform("line", lambda point: as_struct(_point_to_lat_lon(point)))
    lines = corridors.table.withColumns(
        {"longitudes": coordinates["longitude"], "latitudes": coordinates["latitude"]}
    )
    return Corridors(
        flights.select(
            *FLIGHT_KEYS, "arrived", "length_km", "corridor_id", "deviation_km"
        ),
        lines.drop("line"),
    )


def _compute_stage_means(reports: DataFrame) -> DataFrame:
    """Return each flight's mean position per stage as `means`. A segment contributes to every stage it overlaps."""
    start = col("previous_progress")
    end = col("progress")
    stage = col("stage")
    overlap_start = greatest(start, stage / STAGES)
    overlap_end = least(end, (stage + 1) / STAGES)
    fraction = ((overlap_start + overlap_end) / 2 - start) / (end - start)
    midpoint = {
        axis: col("previous_place")[axis] * (1 - fraction)
        + col("place")[axis] * fraction
        for axis in AXES
    }
    weighted_midpoint = {
        axis: coordinate * (overlap_end - overlap_start)
        for axis, coordinate in midpoint.items()
    }

    def mean_position(target_stage: int) -> Column:
        return as_struct(
            {
                axis: F.sum(when(stage == target_stage, col(axis))) * STAGES
                for axis in AXES
            }
        )

    return (
        reports.filter(end > start)
        .withColumn(
            "stage",
            explode(
                sequence(
                    stage_index("previous_progress", STAGES),
                    stage_index("progress", STAGES),
                )
            ),
        )
        .withColumns(weighted_midpoint)
        .groupBy("flight")
        .agg(array(*map(mean_position, range(STAGES))).alias("means"))
    )


def _compute_mean_paths(paths: DataFrame, key: str) -> DataFrame:
    """Return the number of `flights` and their mean `path` for each key."""

    def mean_position(waypoint: int) -> Column:
        return as_struct(
            {axis: F.sum(col("path")[waypoint][axis]) / count("*") for axis in AXES}
        )

    return paths.groupBy(key).agg(
        count("*").alias("flights"),
        array(*map(mean_position, range(NUM_WAYPOINTS))).alias("path"),
    )


def _cross_track_distance_km() -> Column:
    """Return the distance from a report's `place` to the nearer of the two `line` segments at its stage's waypoint."""
    waypoint = stage_index("progress", STAGES) + 1
    position = col("place")

    def squared_distance_to_segment(neighbour: Column) -> Column:
        start = col("line")[waypoint]
        end = col("line")[neighbour]
        start_distance_sq = squared_distance(position, start)
        length_sq = squared_distance(start, end)
        dot_product = (
            start_distance_sq + length_sq - squared_distance(position, end)
        ) / 2
        fraction = least(greatest(try_divide(dot_product, length_sq), lit(0)), lit(1))
        return F.abs(
            start_distance_sq - fraction * (2 * dot_product - fraction * length_sq)
        )

    return EARTH_RADIUS_KM * sqrt(
        least(
            squared_distance_to_segment(waypoint - 1),
            squared_distance_to_segment(waypoint + 1),
        )
    )


def _find_busiest_neighbours(buckets: DataFrame, width_km: float) -> DataFrame:
    """Return an edge from each bucket to the busiest bucket within `width_km`, which may be itself."""
    candidates = buckets
    cell_km = _WIDTHS_PER_CELL * width_km
    for name, waypoint in _ENDPOINT_WAYPOINTS.items():
        candidates = with_cells_in_reach(
            _with_waypoint_coordinates(candidates, waypoint), width_km, cell_km
        ).withColumnRenamed("cell", name)
    # Check the endpoints first to prune most candidate pairs before comparing full paths.
    endpoint_distances_sq = (
        squared_distance(col("own.path")[waypoint], col("other.path")[waypoint])
        for waypoint in _ENDPOINT_WAYPOINTS.values()
    )
    has_close_endpoints = (
        EARTH_RADIUS_KM * sqrt(greatest(*endpoint_distances_sq)) <= width_km
    )
    return (
        _with_cells(buckets, _ENDPOINT_WAYPOINTS, cell_km)
        .alias("own")
        .join(candidates.alias("other"), list(_ENDPOINT_WAYPOINTS))
        .filter(
            has_close_endpoints
            & (_path_distance_km("own.path", "other.path") <= width_km)
        )
        .groupBy("own.node")
        .agg(F.max(struct("other.flights", "other.node"))["node"].alias("leans_on"))
    )


def _point_to_lat_lon(point: Column) -> dict[str, Column]:
    return vector_to_lat_lon(*(point[axis] for axis in AXES))


def _with_waypoint_coordinates(paths: DataFrame, waypoint: int) -> DataFrame:
    return paths.withColumns(_point_to_lat_lon(col("path")[waypoint]))


def _with_cells(
    paths: DataFrame, waypoints: dict[str, int], cell_km: float
) -> DataFrame:
    for name, waypoint in waypoints.items():
        paths = _with_waypoint_coordinates(paths, waypoint).withColumn(
            name, grid_cell(cell_km)
        )
    return paths


def _path_distance_km(one: str, other: str) -> Column:
    """Return the maximum distance between corresponding waypoints of two paths."""
    return EARTH_RADIUS_KM * sqrt(array_max(zip_with(one, other, squared_distance)))
