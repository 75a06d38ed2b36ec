"""Test shuffle volume in the close-pair search, with and without duplicate rows."""

import math

import pytest

from skytally.operators import encounters
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    great_circle_km,
    make_position,
    get_shuffle_record_counts,
    collect_tuples,
)

PAIR = [
    make_position("a", 0, 10.2, baro_altitude=900.0),
    make_position("b", 0, 10.21, baro_altitude=900.0),
]


def measure_shuffles_with_pair(spark, rows):
    pairs_df = encounters.find_close_pairs(make_df(spark, "positions", rows + PAIR))
    assert [row[:3] for row in pairs_df.collect()] == [("a", "b", 1)]
    return get_shuffle_record_counts(pairs_df)


def test_reports_in_sparse_areas_are_shuffled_once(spark):
    isolated_rows = [
        make_position("c", 10 * step, 10.2, baro_altitude=900.0)
        for step in range(1, 300)
    ]
    assert (
        sum(
            count >= len(isolated_rows)
            for count in measure_shuffles_with_pair(spark, isolated_rows)
        )
        == 1
    )


def test_heavily_duplicated_rows_are_deduplicated_before_join(spark):
    assert max(measure_shuffles_with_pair(spark, PAIR * 2000)) < 100


@pytest.mark.parametrize("block_rows", [4, encounters.BLOCK_ROWS])
def test_duplicate_and_invalid_rows_do_not_affect_results(spark, block_rows):
    later_rows = [
        make_position(" A", 10, 10.2, baro_altitude=900.0),
        make_position("b", 10, 10.22, baro_altitude=900.0),
    ]
    invalid_overrides = [
        {"icao24": None},
        {"icao24": " "},
        {"latitude": None},
        {"on_ground": None},
        {"ingestion_time": None},
    ]
    invalid_overrides += [{"baro_altitude": None}, {"baro_altitude": math.nan}]
    invalid_rows = [
        PAIR[0] | {"icao24": address} | override
        for override in invalid_overrides
        for address in "xyz"
    ]
    pairs_df = encounters.find_close_pairs(
        make_df(spark, "positions", PAIR * 3 + (later_rows + invalid_rows) * 2),
        block_rows=block_rows,
    )
    assert_same_rows(
        collect_tuples(pairs_df),
        [
            (
                "a",
                "b",
                2,
                timestamp_at(0),
                timestamp_at(10),
                great_circle_km((10.2, 20), (10.21, 20)),
            )
        ],
    )
