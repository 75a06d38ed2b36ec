"""Tests for the number of rows that track separation and smoothing materialize and shuffle."""

import pytest
from pyspark.sql.functions import timestamp_seconds, xxhash64

from skytally.operators import fixes, smoothing
from skytally.operators.lookup import BROADCAST_THRESHOLD_KEY, Lookup
from tests.support import assert_same_rows, make_df, make_position, collect_tuples
from tests.test_estimates import simulate_flight, make_tracks_df


@pytest.fixture
def stored(monkeypatch):
    """Record lookup tables as they are created and return a function listing row counts of those with a given column."""
    lookup_dfs, original_init = [], Lookup.__init__

    def spy_init(self, *args, **kwargs):
        original_init(self, *args, **kwargs)
        lookup_dfs.append(self.table)

    monkeypatch.setattr(Lookup, "__init__", spy_init)
    return lambda column: [df.count() for df in lookup_dfs if column in df.columns]


def test_track_lookup_has_one_row_per_contact_per_day(spark, stored):
    rows = [
        make_position("a", second)
        for second in (*range(-18_000, 18_000, 600), *range(30_000, 36_000, 600))
    ]
    track_sizes_df = make_tracks_df(spark, rows).groupBy("track_id").count()
    assert sorted(size for _, size in collect_tuples(track_sizes_df)) == [10, 60]
    assert stored("track_id") == [3]


def test_tracks_are_unchanged_when_contacts_exceed_broadcast_threshold(
    spark, configure
):
    rows = simulate_flight("000001", -100, 10.0, 20.0, 90, 20, callsign="ONE")
    rows += simulate_flight("000001", -100, 40.0, 20.0, 90, 20, callsign="TWO")
    rows += simulate_flight("a", -100, 10.0, 20.0, 90, 20) * 2 + simulate_flight(
        "a", 5000, 10.0, 20.0, 90, 20
    )
    expected = collect_tuples(make_tracks_df(spark, rows))
    configure(BROADCAST_THRESHOLD_KEY, "100")
    assert_same_rows(collect_tuples(make_tracks_df(spark, rows)), expected)


def test_dense_predecessor_search_materializes_only_candidate_endpoints(spark, stored):
    def make_fixes_df(rows):
        node_col = xxhash64("latitude", "longitude")
        fix_col = fixes.build_fix_struct("ingestion_time", "ingestion_time")
        return make_df(spark, "positions", rows).select(
            "icao24", node_col.alias("node"), node_col.alias("owner"), fix_col
        )

    nearby_flights = [
        simulate_flight("000001", 0, 10 + i / 100, 20.0, 90, 2) for i in range(5)
    ]
    distant_flight = simulate_flight("000001", 0, 50.0, 20.0, 90, 200)
    starts_df = make_fixes_df([rows[1] for rows in nearby_flights])
    ends_df = make_fixes_df([rows[0] for rows in nearby_flights] + distant_flight)
    assert (
        fixes.PredecessorSearch(40, same_snapshot=False, crowd=2)
        .likeliest(starts_df, ends_df, 205)
        .count()
        == 5
    )
    assert max(stored("end")) == 5


def test_smoothing_reshuffles_only_tracks_that_cross_a_boundary(spark, monkeypatch):
    original_map_ordered_groups = smoothing.map_ordered_groups
    shuffled_row_counts = {}

    def spy_map_ordered_groups(df, keys, order, transform, schema):
        shuffled_row_counts[transform] = df.count()
        return original_map_ordered_groups(df, keys, order, transform, schema)

    monkeypatch.setattr(smoothing, "map_ordered_groups", spy_map_ordered_groups)
    seconds_by_track = {1: range(-100, 100, 10), 2: range(50_000, 53_000, 10)}
    tracks_df = spark.createDataFrame(
        [
            ("a", track_id, second, 10.0, second / 1e4, 11.0, 90.0)
            for track_id in seconds_by_track
            for second in seconds_by_track[track_id]
        ],
        [
            "icao24",
            "track_id",
            "second",
            "latitude",
            "longitude",
            "velocity",
            "true_track",
        ],
    )
    smoothed_df = smoothing.smooth_tracks(
        tracks_df.withColumn("ingestion_time", timestamp_seconds("second"))
    )
    assert sorted(
        collect_tuples(smoothed_df.groupBy("track_id", "status").count())
    ) == [(1, "ok", 20), (2, "ok", 300)]
    assert shuffled_row_counts[smoothing._estimate_positions] == 20
