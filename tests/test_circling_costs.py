"""Tests that circling detection limits shuffle volume and that early filtering drops no episodes."""

import random

from skytally.operators import circling
from skytally.plans.statements import statement
from tests.support import (
    assert_same_table,
    timestamp_at,
    make_df,
    make_position,
    query_duckdb,
    get_shuffle_record_counts,
    collect_tuples,
    write_tables,
)


def measure_shuffles_with_circle(spark, rows):
    circle_rows = [
        make_position("circle", 1000 + 10 * step, true_track=step * 90.0)
        for step in range(5)
    ]
    episodes_df = circling.detect_circling(
        make_df(spark, "positions", rows + circle_rows)
    )
    assert [row.icao24 for row in episodes_df.collect()] == ["circle"]
    return get_shuffle_record_counts(episodes_df)


def test_non_circling_reports_are_shuffled_once(spark):
    zigzag_rows = [
        make_position(address, 200 + 10 * step, true_track=90.0 + step % 2)
        for address in "abc"
        for step in range(300)
    ]
    assert (
        len(zigzag_rows)
        < sum(measure_shuffles_with_circle(spark, zigzag_rows))
        < 1.1 * len(zigzag_rows)
    )


def test_skewed_address_is_aggregated_before_shuffle(spark):
    skewed_rows = [
        make_position("a", 10 * (i % 5), i / 1000, true_track=90.0) for i in range(5000)
    ]
    assert max(measure_shuffles_with_circle(spark, skewed_rows)) < len(skewed_rows) / 10


def test_random_flights_near_slice_boundaries_match_reference_sql(spark, tmp_path):
    rng, rows = random.Random(3), []
    for i in range(400):
        address = rng.choice([f"{i}a", f" {i}A", None, ""])
        callsign = rng.choice([None, "", "X"])
        seconds = rng.randrange(-900, 0, 10)
        heading = 0
        turn_direction = 1
        for _ in range(80):
            seconds_to_boundary = -seconds % 3600 + rng.choice([0, 120, 3480, 3300])
            seconds += rng.choices(
                [0, 10, 60, 120, 121, seconds_to_boundary], [1, 10, 6, 3, 1, 2]
            )[0]
            turn_direction *= rng.choices([1, -1], [6, 1])[0]
            heading += turn_direction * rng.choice([0, 0, 30, 90, 120, 179, 180])
            track = None if rng.random() < 0.02 else float(heading % 360)
            rows.append(
                make_position(
                    address,
                    seconds,
                    rng.uniform(0, 1),
                    callsign=callsign,
                    true_track=track,
                )
            )
    rows += rows[::7]
    expected = query_duckdb(
        write_tables(tmp_path, positions=rows), statement("circling_episodes")
    )
    assert expected.num_rows > 100
    assert_same_table(
        circling.detect_circling(make_df(spark, "positions", rows)), expected
    )


def test_preserves_microsecond_precision_and_sorts_null_timestamps_first(spark):
    rows = [
        make_position(address, step / 1e6, true_track=step * 90.0 % 360)
        for address in "ab"
        for step in range(6)
    ]
    rows.append(make_position("b", 0, true_track=0.0, ingestion_time=None))
    episodes_df = circling.detect_circling(make_df(spark, "positions", rows)).select(
        "icao24", "start_time", "end_time", "degrees"
    )
    assert sorted(collect_tuples(episodes_df)) == [
        ("a", timestamp_at(0), timestamp_at(5e-6), 450.0),
        ("b", timestamp_at(1e-6), timestamp_at(5e-6), 360.0),
    ]
