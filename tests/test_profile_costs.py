"""Tests for the number of times position reports are shuffled when building flight profiles for scoring."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, xxhash64

from skytally.operators import profiles
from skytally.operators.lookup import BROADCAST_THRESHOLD_KEY
from tests.support import make_df, collect_tuples
from tests.test_estimates import simulate_flight


def test_reports_are_shuffled_once_regardless_of_flight_count(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_THRESHOLD_KEY, "1000")
    rows = [
        row
        for i in range(30)
        for row in simulate_flight(f"day{i}", 20_000, 0.0, 10.0, 90, 11)
    ]
    rows += simulate_flight("midnight", -50, 0.0, 10.0, 90, 11)
    tracks_df = make_df(spark, "positions", rows * 2).withColumn(
        "track_id", xxhash64("icao24")
    )
    result = profiles.build_flight_profiles(tracks_df)
    profiles._compute_airborne_steps(tracks_df).explain()
    result.reports.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    progress_df = result.reports.groupBy("flight").agg(
        sort_array(collect_list("progress")).alias("progress")
    )
    expected_progress = pytest.approx([step / 10 for step in range(11)])
    assert [
        row.progress for row in progress_df.join(result.flights, "flight").collect()
    ] == [expected_progress] * 31
    assert collect_tuples(result.flights.select(F.round("length_km")).distinct()) == [
        (20.0,)
    ]
