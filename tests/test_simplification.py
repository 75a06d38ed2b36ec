"""Tests comparing track simplification with a reference Douglas-Peucker implementation."""

import math
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.operators import simplification
from skytally.plans.aircraft import track_simplify
from skytally.plans.statements import statement
from skytally.sources.store import read_table
from tests.support import (
    assert_same_rows,
    get_data_dir,
    make_position,
    query_duckdb,
    collect_tuples,
    write_tables,
)


def get_retained_indices(line, tolerance):
    """Return the sorted indices of the (x, y) points in `line` that Douglas-Peucker retains."""

    def distance_to_segment(point, start, end):
        dx, dy = end[0] - start[0], end[1] - start[1]
        fraction = min(
            1,
            max(
                0,
                ((point[0] - start[0]) * dx + (point[1] - start[1]) * dy)
                / (dx * dx + dy * dy or 1),
            ),
        )
        offset_x = point[0] - (start[0] + fraction * dx)
        offset_y = point[1] - (start[1] + fraction * dy)
        return math.sqrt(offset_x * offset_x + offset_y * offset_y)

    retained_indices = {0, len(line) - 1}
    segments = [(0, len(line) - 1)]
    while segments:
        start, end = segments.pop()
        distances = {
            i: distance_to_segment(line[i], line[start], line[end])
            for i in range(start + 1, end)
        }
        if max(distances.values(), default=0) > tolerance:
            farthest_index = max(distances, key=distances.get)
            retained_indices.add(farthest_index)
            segments += [(start, farthest_index), (farthest_index, end)]
    return sorted(retained_indices)


def brute_force_simplify(data_dir):
    points = query_duckdb(
        data_dir, f"FROM ({statement('parts/points')}) ORDER BY icao24, ingestion_time"
    ).to_pylist()
    expected = []
    for address, track in groupby(points, lambda point: point["icao24"]):
        lines = []
        for point in track:
            if (
                not lines
                or point["seconds"] > 900
                or abs(point["longitude"] - point["from_longitude"]) > 180
            ):
                lines.append([])
            lines[-1].append(
                (point["longitude"], point["latitude"], point["ingestion_time"])
            )
        for line_number, line in enumerate(lines, start=1):
            expected += [
                (address, line[i][2], line_number, *line[i][:2])
                for i in get_retained_indices(line, 0.01)
            ]
    return expected


def test_matches_reference_on_sample_and_edge_case_data(spark, odd_data):
    for data_dir in (get_data_dir("sf0.01"), odd_data):
        assert_same_rows(
            collect_tuples(track_simplify(spark, data_dir)),
            brute_force_simplify(data_dir),
        )


@pytest.mark.parametrize("points_per_task", [100_000, 400])
def test_lines_spanning_batches_or_tasks_match_reference(
    spark, configure, tmp_path, points_per_task
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    rng = random.Random(1)
    wavy = [
        make_position("wavy", 10 * i, math.sin(i / 200) + rng.gauss(0, 0.004), i / 500)
        for i in range(3000)
    ]
    straight = [make_position("straight", 10 * i, 0.0, i / 1000) for i in range(1500)]
    parked = [make_position("parked", 10 * i) for i in range(500)]
    data_dir = write_tables(
        tmp_path, positions=[*wavy, *straight, *parked, make_position("lone", 0)]
    )
    result_df = simplification.simplify_tracks(
        read_table(spark, data_dir, "positions"), points_per_task=points_per_task
    )
    assert_same_rows(collect_tuples(result_df), brute_force_simplify(data_dir))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=1, max_size=15
        ),
        min_size=1,
        max_size=4,
    )
)
def test_concatenated_lines_are_simplified_independently(lines):
    x, y = np.array([point for line in lines for point in line], float).T
    is_line_start = np.array([i == 0 for line in lines for i in range(len(line))])
    expected = [
        i in get_retained_indices(line, 1.0) for line in lines for i in range(len(line))
    ]
    assert (
        simplification._douglas_peucker_mask(x, y, is_line_start, 1.0).tolist()
        == expected
    )
