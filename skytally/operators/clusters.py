"""Single-linkage clustering of sites that avoids all-pairs comparisons in dense areas.

Grid cells are small enough that all sites in a cell are linked, so cells serve as the graph nodes. Edges are found
using the bounding boxes of their sites: two cells are not linked if their boxes are too far apart, and are linked
if their sample sites are within the link distance. Only unresolved boxes are subdivided.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, floor, struct, xxhash64

from skytally.functions.geo import AXES, EARTH_RADIUS_KM, distance_km, unit_vector
from skytally.operators.graph import with_component
from skytally.operators.spatial import grid_cell, with_cells_in_reach
from skytally.workspace import materialize, passes

# Each subdivision divides the box width by this factor. After the last one, the width is below double precision.
_SUBDIVISION_FACTOR = 4
_MAX_SUBDIVISIONS = 22

# Floating-point tolerance, so boxes exactly one link distance apart on the unit sphere are not pruned.
_EPSILON = 1e-14


def with_clusters(sites: DataFrame, link_km: float) -> DataFrame:
    """Add a `cluster` ID shared by sites that are transitively connected by links of at most `link_km`."""
    cell_km = link_km / 2
    sites = materialize(sites.withColumn("node", grid_cell(cell_km)))
    points = sites.select("node", "latitude", "longitude")
    neighbours = (
        with_cells_in_reach(points, link_km, cell_km)
        .filter("cell > node")
        .select("node", "cell")
        .distinct()
    )
    pairs = neighbours.withColumns({"one": col("node"), "other": col("cell")})
    box_id = col("node")
    edges = []
    with passes(sites.sparkSession) as checkpoint:
        for depth in range(_MAX_SUBDIVISIONS):
            width = cell_km / EARTH_RADIUS_KM / _SUBDIVISION_FACTOR**depth
            parent, box_id = box_id, xxhash64(
                box_id,
                *(floor(coord / width) for coord in unit_vector().values() if depth),
            )
            evaluated_pairs = checkpoint(
                _judged(pairs, _summarize_boxes(points, parent, box_id), link_km)
            )
            edges.append(evaluated_pairs.filter("linked").select("node", "cell"))
            pairs = (
                evaluated_pairs.filter("NOT linked")
                .drop("linked")
                .join(edges[-1], ["node", "cell"], "anti")
            )
            if pairs.isEmpty():
                break
            unresolved_nodes = pairs.select(
                explode(array("node", "cell")).alias("node")
            ).distinct()
            points = checkpoint(points.join(unresolved_nodes, "node", "semi"))
        clustered = with_component(sites, reduce(DataFrame.unionByName, edges))
    return clustered.withColumnRenamed("component", "cluster").drop("node")


def _summarize_boxes(points: DataFrame, parent: Column, box_id: Column) -> DataFrame:
    """Return one row per box with its `parent` and a struct of its ID, the bounds of its sites and a sample site."""
    site = struct("latitude", "longitude")
    vector = unit_vector().items()
    bounds = (
        struct(F.min(coord).alias("low"), F.max(coord).alias("high")).alias(axis)
        for axis, coord in vector
    )
    summary = struct(
        "id",
        *bounds,
        F.min(site).alias("sample"),
        (F.min(site) == F.max(site)).alias("is_point"),
    )
    return (
        points.groupBy(parent.alias("parent"), box_id.alias("id"))
        .agg(summary.alias("box"))
        .drop("id")
    )


def _judged(pairs: DataFrame, boxes: DataFrame, link_km: float) -> DataFrame:
    """Expand parent `pairs` into child box pairs, keeping those that are `linked` or still unresolved."""
    gaps = (
        expr(f"greatest(a.{axis}.low - b.{axis}.high, b.{axis}.low - a.{axis}.high, 0)")
        for axis in AXES
    )
    chord = 2 * math.sin(link_km / EARTH_RADIUS_KM / 2) + _EPSILON
    return (
        pairs.join(boxes.toDF("one", "a"), "one")
        .join(boxes.toDF("other", "b"), "other")
        .filter(sum(gap * gap for gap in gaps) <= chord**2)
        .withColumn("linked", distance_km("a.sample", "b.sample") <= link_km)
        .filter("linked OR NOT (a.is_point AND b.is_point)")
        .select(
            "node",
            "cell",
            col("a.id").alias("one"),
            col("b.id").alias("other"),
            "linked",
        )
    )
