"""Detect close encounters between pairs of airborne aircraft."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)

from skytally.functions.geo import distance_km, has_valid_coordinates
from skytally.functions.values import is_airborne, is_finite
from skytally.operators.fleet import clean_addresses
from skytally.operators.lookup import Lookup
from skytally.operators.spatial import with_cells_in_reach
from skytally.operators.tiles import TILE_KEYS, in_tiles
from skytally.workspace import materialize

# Standard separation minima: five nautical miles horizontally and about 1,000 feet vertically.
SEPARATION_KM = 9.26
SEPARATION_M = 300.0

# Boxes five separations wide give a replication factor of 1.7. Smaller boxes shuffle more; larger ones compare more pairs.
_BOX_TO_SEPARATION_RATIO = 5

_BOX_KEYS = ["ingestion_time", "cell", "layer"]

# Boxes with more reports than this are split into blocks, and each pair of blocks gets its own join key.
BLOCK_ROWS = 500


def find_close_pairs(
    positions: DataFrame,
    within_km: float = SEPARATION_KM,
    within_m: float = SEPARATION_M,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the time range and minimum distance of each address pair that violated both limits in the same snapshot.

    Each report is replicated to every airspace box within half the separation limits, so two close reports always
    share the box containing their midpoint. Joining on snapshot and box spreads a dense snapshot or a shared
    address across one join key per occupied box. Both sides of the self-join reuse the same shuffle. A pair
    matched in multiple boxes or through duplicate reports is counted once. In a dense box, reports from the most
    frequent address are not paired with each other.
    """
    # A single hashed key keeps rows narrow. Collisions only add candidates, which are still checked against the limits.
    boxed = _tile_dense_boxes(
        _assign_to_boxes(positions, within_km, within_m), block_rows
    ).withColumn("box", F.hash("cell", "layer"))
    addresses = col("a.icao24"), col("b.icao24")
    return (
        boxed.alias("a")
        .join(boxed.alias("b").hint("merge"), ["ingestion_time", "box", *TILE_KEYS])
        .filter(
            "if(low = high, a.icao24 < b.icao24, a.block < b.block AND a.icao24 != b.icao24)"
        )
        .filter(F.abs(col("a.baro_altitude") - col("b.baro_altitude")) < within_m)
        .withColumn("distance_km", distance_km("a", "b"))
        .filter(col("distance_km") < within_km)
        .groupBy(
            least(*addresses).alias("icao24_a"), greatest(*addresses).alias("icao24_b")
        )
        .agg(
            count_distinct("ingestion_time").alias("snapshots"),
            F.min("ingestion_time").alias("first_time"),
            F.max("ingestion_time").alias("last_time"),
            F.min("distance_km").alias("min_distance_km"),
        )
    )


def _tile_dense_boxes(reports: DataFrame, block_rows: int) -> DataFrame:
    """Split dense boxes into tiles to reduce join skew. Every other box is a single tile.

    Dense boxes are deduplicated because duplicates of a report would all land in the same block. Other boxes have
    too few duplicates to justify the shuffle.
    """
    box_counts = reports.groupBy(*_BOX_KEYS).count()
    dense_boxes = Lookup(
        box_counts.filter(col("count") > block_rows), _BOX_KEYS, boxes=count("*")
    )
    single_tile_columns = {
        name: lit(0).cast("bigint") for name in ("block", *TILE_KEYS)
    }
    if not dense_boxes.measured["boxes"]:
        return reports.withColumns(single_tile_columns)
    dense_rows = materialize(dense_boxes.join(reports, "semi").distinct())
    sparse_rows = dense_boxes.join(reports, "anti")
    salt = xxhash64("icao24", "latitude", "longitude", "baro_altitude")
    return sparse_rows.withColumns(single_tile_columns).unionByName(
        in_tiles(dense_rows, _BOX_KEYS, "icao24", salt, block_rows)
    )


def _assign_to_boxes(
    positions: DataFrame, within_km: float, within_m: float
) -> DataFrame:
    valid_positions = clean_addresses(
        positions.filter(
            has_valid_coordinates() & is_airborne() & is_finite("baro_altitude")
        )
    )
    reports = valid_positions.select(
        "ingestion_time", "icao24", "latitude", "longitude", "baro_altitude"
    )
    altitude = col("baro_altitude")
    layer_m = _BOX_TO_SEPARATION_RATIO * within_m
    layers = sequence(
        floor((altitude - within_m / 2) / layer_m),
        floor((altitude + within_m / 2) / layer_m),
    )
    reports_with_cells = with_cells_in_reach(
        reports, within_km / 2, cell_km=_BOX_TO_SEPARATION_RATIO * within_km
    )
    return reports_with_cells.withColumn("layer", explode(layers))
