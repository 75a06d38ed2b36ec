"""Exact nearest-neighbour joins that compare each point with only a small set of candidate sites.

Each point is joined to the candidate sites of its grid cell. Dense cells are recursively subdivided into boxes
wherever they contain points, and each box inherits only the candidates that could be among the nearest
somewhere inside it. This avoids a cross join between dense clusters of sites and points.

Boxes are cubes in the 3D space around the unit sphere. A box at depth `d` has width `2 / 4**d`.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    col,
    collect_list,
    cos,
    count,
    explode,
    floor,
    forall,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from skytally.functions.geo import (
    EARTH_RADIUS_KM,
    KM_PER_DEGREE,
    as_struct,
    distance_km,
    squared_distance,
    unit_vector,
)
from skytally.operators.lookup import Lookup
from skytally.operators.ranking import get_top_n_per_key
from skytally.operators.spatial import (
    pack_site_coordinates,
    grid_cell,
    with_cells_in_reach,
)
from skytally.workspace import materialize, materialize_and_measure, passes

# A cell or box with more candidates than this is subdivided.
DENSE_CELL_THRESHOLD = 200

# Boxes at this depth are about a centimetre wide, so any remaining candidates are nearly equidistant.
_MAX_DEPTH = 15

# Prevents floating-point error from pruning a site that ties with the current best match.
_TOLERANCE_KM = 1e-3


def find_nearest_within(
    points: DataFrame,
    sites: DataFrame,
    site_id: str,
    radius_km: float,
    dense_threshold: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return each distinct point with its nearest site's ID and `distance_km`, both null beyond `radius_km`.

    Ties are broken by the smallest ID. Only sites are replicated to neighbouring cells. Candidates are collected
    into an array, so the join does not fan out however many sites are in range.
    """
    distinct_sites = sites.groupBy("latitude", "longitude").agg(
        F.min(site_id).alias(site_id)
    )
    candidates = materialize(
        pack_site_coordinates(
            with_cells_in_reach(distinct_sites, radius_km, cell_km=radius_km)
        )
    )
    gridded_points = points.withColumn("cell", grid_cell(radius_km))
    probes = points.distinct().withColumns(
        {"cell": grid_cell(radius_km), "crowded": lit(None).cast("boolean")}
    )

    dense_cells = (
        candidates.groupBy("cell")
        .agg((count("*") > dense_threshold).alias("crowded"))
        .filter("crowded")
    )
    if not dense_cells.isEmpty():
        dense_lookup = Lookup(dense_cells, ["cell"])
        depth = min(
            max(1, math.ceil(math.log(4 * EARTH_RADIUS_KM / radius_km, 4))), _MAX_DEPTH
        )
        refined, box_ids = _refine_candidates(
            dense_lookup.join(gridded_points, "semi"),
            dense_lookup.join(candidates, "semi"),
            1,
            depth,
            dense_threshold,
        )
        candidates = dense_lookup.join(candidates, "anti").unionByName(refined)
        cells = when(col("crowded"), box_ids).otherwise(array("cell"))
        probes = dense_lookup.join(probes.drop("crowded")).withColumn(
            "cell", explode(cells)
        )

    site = struct("_site.*", col(site_id).alias("id"))
    index = Lookup(
        candidates.groupBy("cell").agg(collect_list(site).alias("_sites")), ["cell"]
    )
    match = _nearest_site_in_array("_sites", sites.schema[site_id].dataType, radius_km)
    return (
        # Materialize for a shuffle join, which scans the probes twice: once to detect hot cells, once to join.
        index.join(probes if index.is_broadcast else materialize(probes))
        .filter("crowded IS NULL OR _sites IS NOT NULL")
        .select(*points.columns, match.alias("_nearest"))
        .select(
            *points.columns, col("_nearest.id").alias(site_id), "_nearest.distance_km"
        )
    )


def find_k_nearest(
    points: DataFrame,
    sites: DataFrame,
    site_id: str,
    k: int,
    dense_threshold: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return each point's `k` nearest sites at any distance, with their rank (`choice`), ID and `distance_km`.

    Points must be unique. Ties are broken by the smallest ID. The search starts with the whole globe as one cell.
    """
    root_cell = lit(0).cast("bigint")
    probes = materialize(points).withColumn("cell", root_cell)
    # Among sites with identical coordinates, only the k smallest IDs can be selected.
    sites = get_top_n_per_key(
        sites.select(site_id, "latitude", "longitude"),
        ["latitude", "longitude"],
        [site_id],
        k,
    )
    candidates = materialize(
        pack_site_coordinates(sites.drop("rank")).withColumn("cell", root_cell)
    )
    refined, box_ids = _refine_candidates(probes, candidates, k, 1, k * dense_threshold)
    pairs = Lookup(refined, ["cell"]).join(
        probes.withColumn("cell", explode(box_ids)), "inner"
    )
    distances = pairs.select(
        *points.columns, site_id, distance_km("_site").alias("distance_km")
    )
    ranked = get_top_n_per_key(distances, points.columns, ["distance_km", site_id], k)
    return ranked.select(
        *points.columns,
        col("rank").cast("bigint").alias("choice"),
        site_id,
        "distance_km",
    )


def _nearest_site_in_array(
    sites_column: str, id_type: DataType, radius_km: float
) -> Column:
    """Return the `distance_km` and `id` of the nearest site in an array, or null if none is within `radius_km`."""
    latitude = col("latitude")
    longitude = col("longitude")
    cos_latitude = cos(radians(latitude))

    def update_nearest(best: Column, site: Column) -> Column:
        # The distances to a site's parallel and meridian are lower bounds, so most sites skip the exact calculation.
        to_parallel_km = KM_PER_DEGREE * F.abs(site["latitude"] - latitude)
        to_meridian_km = EARTH_RADIUS_KM * F.abs(
            sin(radians(site["longitude"] - longitude)) * cos_latitude
        )
        limit_km = least(best["distance_km"], lit(radius_km)) + _TOLERANCE_KM
        match = struct(distance_km(site).alias("distance_km"), site["id"].alias("id"))
        return when(
            (to_parallel_km > limit_km) | (to_meridian_km > limit_km), best
        ).otherwise(least(best, match))

    no_match = lit(None).cast(
        StructType().add("distance_km", "double").add("id", id_type)
    )
    return aggregate(
        sites_column,
        no_match,
        update_nearest,
        lambda best: when(best["distance_km"] <= radius_km, best),
    )


def _refine_candidates(
    probes: DataFrame,
    candidates: DataFrame,
    k: int,
    start_depth: int,
    dense_threshold: int,
) -> tuple[DataFrame, Column]:
    """Subdivide cells into the boxes that contain `probes`, pruning candidates at each level.

    Returns the candidates with their box ID as `cell`, and an array expression of the IDs of the nested boxes
    containing a probe. Exactly one of those boxes has candidates.
    """
    site_columns = [name for name in candidates.columns if name != "cell"]
    probe_locations = materialize(
        probes.select("cell", "latitude", "longitude").distinct()
    )
    box_ids, leaf_candidates = [col("cell")], []
    with passes(probes.sparkSession) as checkpoint:
        for depth in range(start_depth, _MAX_DEPTH + 1):
            width = 2 / 4**depth
            centre = as_struct(
                {
                    axis: (floor(coord / width) + 0.5) * width
                    for axis, coord in unit_vector().items()
                }
            )
            box_ids.append(xxhash64("cell", centre))
            boxes = (
                probe_locations.select(box_ids[-2], box_ids[-1], centre)
                .toDF("cell", "box", "middle")
                .distinct()
            )
            box_candidates = Lookup(boxes, ["cell"]).join(candidates, "inner")
            pruned, metrics = materialize_and_measure(
                _prune_dominated_candidates(
                    box_candidates, k, width, dense_threshold
                ).select(col("box").alias("cell"), *site_columns, "crowded"),
                crowded=bool_or("crowded"),
            )
            if not metrics["crowded"] or depth == _MAX_DEPTH:
                leaf_candidates.append(pruned)
                break
            leaf_candidates.append(pruned.filter("NOT crowded"))
            candidates = checkpoint(pruned.filter("crowded").drop("crowded"))
    return reduce(DataFrame.unionByName, leaf_candidates).drop("crowded"), array(
        *box_ids[1:]
    )


def _prune_dominated_candidates(
    box_candidates: DataFrame, k: int, width: float, dense_threshold: int
) -> DataFrame:
    """Drop candidates that are dominated by all of the `k` sites nearest to the box's centre.

    One site dominates another if the box lies entirely on its side of their perpendicular bisector plane.
    `crowded` flags boxes that had more than `dense_threshold` candidates before pruning.
    """
    vector = col("vector")
    squared_dist = col("square")
    pairs = box_candidates.withColumn("vector", as_struct(unit_vector("_site")))
    pairs = pairs.withColumn("square", squared_distance(vector, col("middle")))
    nearest_to_centre = (
        get_top_n_per_key(pairs, ["box", "middle"], ["square"], dense_threshold + 1)
        .groupBy("box", "middle")
        .agg(
            collect_list(when(col("rank") <= k, struct("vector", "square"))).alias(
                "rivals"
            ),
            (count("*") > dense_threshold).alias("crowded"),
        )
    )
    diagonal = width * math.sqrt(3)
    # The tolerance prevents floating-point error from breaking a tie.
    tolerance = 1e-12 * (sqrt(squared_dist) + width)

    def is_dominated_by(other: Column) -> Column:
        return (
            squared_dist - other["square"]
            > diagonal * sqrt(squared_distance(vector, other["vector"])) + tolerance
        )

    return (
        Lookup(nearest_to_centre, ["box", "middle"])
        .join(pairs, "inner")
        .filter(~forall("rivals", is_dominated_by))
    )
