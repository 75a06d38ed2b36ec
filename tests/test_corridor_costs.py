"""Tests for the replication and shuffle cost of clustering flight paths into corridors."""

import random

from skytally.models import corridors
from skytally.operators import profiles
from tests.support import collect_tuples
from tests.test_estimates import simulate_flight, make_tracks_df


def test_limits_path_replication_without_missing_neighbours(spark, monkeypatch):
    original_with_cells = corridors.with_cells_in_reach
    replication_factors = []

    def record_replication(df, radius_km, cell_km):
        replicated_df = original_with_cells(df, radius_km, cell_km)
        replication_factors.append(
            replicated_df.count() / replicated_df.select("node").distinct().count()
        )
        return replicated_df

    monkeypatch.setattr(corridors, "with_cells_in_reach", record_replication)
    rng, rows = random.Random(4), []
    for route in range(40):
        latitude = rng.uniform(-50, 50)
        longitude = 8 * route + rng.uniform(0, 4)
        for flight_index in range(3):
            rows += simulate_flight(
                f"{route}-{flight_index}",
                0,
                latitude + flight_index / 10,
                longitude,
                90,
                100,
            )[::10]
    result = corridors.find_corridors(
        profiles.build_flight_profiles(make_tracks_df(spark, rows))
    )
    assert collect_tuples(result.lines.select("corridor_flights")) == [(3,)] * 40
    assert max(replication_factors) < 5
