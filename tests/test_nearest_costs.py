"""Test intermediate row counts in the nearest-site search."""

from skytally.operators import nearest
from skytally.operators.lookup import BROADCAST_THRESHOLD_KEY, Lookup
from tests.support import assert_same_rows, collect_tuples
from tests.test_spatial_and_graph import sort_by_distance, make_points_df


def test_join_does_not_fan_out_with_many_sites_in_range(spark, configure, monkeypatch):
    original_join, join_row_counts = Lookup.join, []

    def join_spy(self, *args, **kwargs):
        joined_df = original_join(self, *args, **kwargs)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(Lookup, "join", join_spy)
    configure(BROADCAST_THRESHOLD_KEY, "0")
    points = [(10 + step / 3001, 20.01) for step in range(100)] + [(50.0, 20.0)]
    sites = [(10 + step / 1000, 20.0) for step in range(50)] * 2
    points_df = make_points_df(spark, points, "point")
    actual_df = nearest.find_nearest_within(
        points_df.union(points_df), make_points_df(spark, sites, "site"), "site", 20.0
    )
    nearest_sites = [sort_by_distance(point, sites)[0] for point in points]
    expected = [
        (i, site, distance_km) if distance_km <= 20 else (i, None, None)
        for i, (distance_km, site) in enumerate(nearest_sites)
    ]
    assert_same_rows(collect_tuples(actual_df.drop("latitude", "longitude")), expected)
    assert max(join_row_counts) == len(points)
