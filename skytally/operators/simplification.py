"""Douglas-Peucker simplification for tracks of any length.

The algorithm splits a segment at its farthest point and processes the halves independently. Lines too long
for one task, such as those of shared addresses, are therefore split with distributed aggregations until every
chunk fits. The result is identical to simplifying the whole line at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from skytally.functions.clock import MICROS_PER_SECOND
from skytally.operators.lookup import Lookup
from skytally.operators.sequences import (
    SLICE_SECONDS,
    map_ordered_groups,
    with_previous_within_gap,
)
from skytally.operators.tracks import CONTACT_GAP_SECONDS, get_track_points
from skytally.workspace import materialize, materialize_and_measure

POINTS_PER_TASK = 200_000

# Line parts are keyed by the running count of line starts in their slice; 0 continues the previous slice's line.
_PART_KEYS = ["icao24", "_slice", "begun"]
_LINE_KEYS = ["icao24", "line_no"]
_POINT_COLUMNS = ["micros", "longitude", "latitude"]
_SCHEMA = (
    "icao24 string, line_no bigint, micros bigint, longitude double, latitude double"
)


def simplify_tracks(
    positions: DataFrame,
    tolerance: float = 0.01,
    max_gap: int = CONTACT_GAP_SECONDS,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Return the points needed to approximate each line within `tolerance` degrees in the longitude-latitude plane."""
    points = materialize(_assign_line_parts(positions, max_gap))
    lines = Lookup(
        _map_parts_to_lines(points), _PART_KEYS, longest=F.max("line_points")
    )
    points = lines.join(points, "inner")
    fits_in_task = col("line_points") <= points_per_task
    chunks = points.where(fits_in_task).select(
        *_LINE_KEYS,
        *_POINT_COLUMNS,
        lit(0).alias("piece"),
        lit(False).alias("borrowed"),
    )
    if (lines.measured["longest"] or 0) > points_per_task:
        chunks = chunks.unionByName(
            _split_long_lines(points.where(~fits_in_task), tolerance, points_per_task)
        )

    def simplify_batch(batch: pd.DataFrame) -> pd.DataFrame:
        keep_mask = _douglas_peucker_mask(
            *(batch[name].to_numpy() for name in ("longitude", "latitude", "_first")),
            tolerance,
        )
        return batch.loc[
            keep_mask & ~batch["borrowed"].to_numpy(), _LINE_KEYS + _POINT_COLUMNS
        ]

    simplified = map_ordered_groups(
        chunks, [*_LINE_KEYS, "piece"], ["micros"], simplify_batch, _SCHEMA
    )
    ingestion_time = timestamp_micros("micros").alias("ingestion_time")
    return simplified.select(
        "icao24", ingestion_time, "line_no", "longitude", "latitude"
    )


def _assign_line_parts(positions: DataFrame, max_gap: int) -> DataFrame:
    """Assign each point to a line part. A gap above `max_gap` seconds or an antimeridian crossing ends a line."""
    continues_line = F.abs(col("longitude") - col("previous.longitude")) <= 180
    slice_window = Window.partitionBy("icao24", "_slice").orderBy("ingestion_time")
    return (
        with_previous_within_gap(
            get_track_points(positions), ["icao24"], "ingestion_time", max_gap
        )
        .withColumn(
            "begun", count_if(~continues_line.eqNullSafe(True)).over(slice_window)
        )
        .select(
            *_PART_KEYS,
            unix_micros("ingestion_time").alias("micros"),
            "longitude",
            "latitude",
        )
    )


def _map_parts_to_lines(points: DataFrame) -> DataFrame:
    """Map each part to its `line_no` and `line_points`, the total point count of its line."""
    address_window = Window.partitionBy("icao24").orderBy("_slice", "begun")
    return (
        points.groupBy(*_PART_KEYS)
        .count()
        .withColumn("line_no", count_if(col("begun") > 0).over(address_window))
        .select(
            *_PART_KEYS,
            "line_no",
            F.sum("count").over(Window.partitionBy(*_LINE_KEYS)).alias("line_points"),
        )
    )


def _split_long_lines(
    points: DataFrame, tolerance: float, points_per_task: int
) -> DataFrame:
    """Split lines into task-sized chunks. `borrowed` flags a chunk's last point if it also starts the next chunk."""
    points = points.select(
        *_LINE_KEYS, struct(*_POINT_COLUMNS).alias("point")
    ).withColumn("slice", _slice_index("point"))
    initial_segment = _build_segment_struct(
        F.min("point"), F.max("point"), lit(True), "open"
    )
    segments = (
        points.groupBy(*_LINE_KEYS)
        .agg(initial_segment.alias("segment"))
        .select(*_LINE_KEYS, "segment.*")
    )
    is_open = col("state") == "open"
    while True:
        segments, metrics = materialize_and_measure(
            segments.hint("rebalance"), open=count_if(is_open)
        )
        if not metrics["open"]:
            break
        updated_segments = _split_once(
            _join_points_to_segments(segments.where(is_open), points),
            tolerance,
            points_per_task,
        )
        segments = segments.where(~is_open).unionByName(updated_segments)
    is_shared_endpoint = (col("point.micros") == col("tail.micros")) & ~col("ends_line")
    return (
        _join_points_to_segments(segments, points)
        .where((col("state") == "fits") | _is_endpoint())
        .select(
            *_LINE_KEYS,
            "point.*",
            col("head.micros").alias("piece"),
            is_shared_endpoint.alias("borrowed"),
        )
    )


def _split_once(points: DataFrame, tolerance: float, points_per_task: int) -> DataFrame:
    """Mark each open segment as `fits` (task-sized) or `flat` (within tolerance), or split it into two open ones."""
    farthest = F.min(
        when(
            ~_is_endpoint(),
            struct((-_distance_from_segment()).alias("nearness"), "point"),
        )
    )
    segment_stats = points.groupBy(*_LINE_KEYS, "head", "tail", "ends_line").agg(
        count("*").alias("points"), farthest.alias("farthest")
    )
    start, split_point, end, ends_line = map(
        col, ("head", "farthest.point", "tail", "ends_line")
    )
    halves = array(
        _build_segment_struct(start, split_point, lit(False), "open"),
        _build_segment_struct(split_point, end, ends_line, "open"),
    )
    next_segments = (
        when(
            col("points") <= points_per_task,
            array(_build_segment_struct(start, end, ends_line, "fits")),
        )
        .when(-col("farthest.nearness") > tolerance, halves)
        .otherwise(array(_build_segment_struct(start, end, ends_line, "flat")))
    )
    return segment_stats.select(*_LINE_KEYS, inline(next_segments))


def _build_segment_struct(
    start: Column, end: Column, ends_line: Column, state: str
) -> Column:
    return struct(
        start.alias("head"),
        end.alias("tail"),
        ends_line.alias("ends_line"),
        lit(state).alias("state"),
    )


def _join_points_to_segments(segments: DataFrame, points: DataFrame) -> DataFrame:
    sliced = segments.withColumn(
        "slice", explode(sequence(_slice_index("head"), _slice_index("tail")))
    )
    is_within_segment = col("point.micros").between(
        col("head.micros"), col("tail.micros")
    )
    return Lookup(sliced, [*_LINE_KEYS, "slice"]).join(
        points, "inner", where=is_within_segment
    )


def _slice_index(point_col: str) -> Column:
    return floor(col(f"{point_col}.micros") / (SLICE_SECONDS * MICROS_PER_SECOND))


def _is_endpoint() -> Column:
    return col("point.micros").isin(col("head.micros"), col("tail.micros"))


def _distance_from_segment() -> Column:
    """Compute point-to-segment distance exactly as `_douglas_peucker_mask` does, so both select the same points."""
    (x, y), (x0, y0), (x1, y1) = (
        (col(f"{name}.longitude"), col(f"{name}.latitude"))
        for name in ("point", "head", "tail")
    )
    dx, dy = x1 - x0, y1 - y0
    projection = least(
        greatest(try_divide((x - x0) * dx + (y - y0) * dy, dx * dx + dy * dy), lit(0)),
        lit(1),
    )
    offset_x = x - (x0 + projection * dx)
    offset_y = y - (y0 + projection * dy)
    return sqrt(offset_x * offset_x + offset_y * offset_y)


def _douglas_peucker_mask(
    x: np.ndarray, y: np.ndarray, is_line_start: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep in concatenated lines. Splitting is vectorized across all segments."""
    keep_mask = is_line_start | np.roll(is_line_start, -1)
    endpoints = np.flatnonzero(keep_mask)
    interior = np.flatnonzero(~keep_mask)
    next_endpoint_idx = np.searchsorted(endpoints, interior)
    start = endpoints[next_endpoint_idx - 1]
    end = endpoints[next_endpoint_idx]
    while len(interior):
        x0, y0 = x[start], y[start]
        dx, dy = x[end] - x0, y[end] - y0
        length_sq = dx * dx + dy * dy
        projection = np.clip(
            ((x[interior] - x0) * dx + (y[interior] - y0) * dy)
            / np.where(length_sq > 0, length_sq, 1),
            0,
            1,
        )
        offset_x = x[interior] - (x0 + projection * dx)
        offset_y = y[interior] - (y0 + projection * dy)
        distance = np.sqrt(offset_x * offset_x + offset_y * offset_y)

        is_new_segment = np.diff(start, prepend=-1) != 0
        segment_offsets = np.flatnonzero(is_new_segment)
        segment_ids = np.cumsum(is_new_segment) - 1
        max_distance = np.maximum.reduceat(distance, segment_offsets)[segment_ids]
        farthest = np.minimum.reduceat(
            np.where(distance == max_distance, interior, len(x)), segment_offsets
        )[segment_ids]
        should_split = max_distance > tolerance
        keep_mask[farthest[should_split]] = True

        start = np.where(interior > farthest, farthest, start)
        end = np.where(interior < farthest, farthest, end)
        is_pending = should_split & (interior != farthest)
        interior = interior[is_pending]
        start = start[is_pending]
        end = end[is_pending]
    return keep_mask
