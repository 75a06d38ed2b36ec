"""Test track separation, smoothing, corridor clustering and anomaly scores against ground-truth flight paths."""

import math
import random
from collections import Counter, defaultdict
from statistics import mean, median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, xxhash64

from skytally.models import corridors, unusual
from skytally.operators import fixes, profiles, separation, smoothing
from skytally.plans import learning
from skytally.sources.store import read_table
from tests.support import (
    timestamp_at,
    get_data_dir,
    make_df,
    great_circle_km,
    make_position,
    query_duckdb,
    records,
    collect_tuples,
)


def simulate_flight(
    icao24,
    start,
    latitude,
    longitude,
    heading,
    num_reports,
    speed=200.0,
    turn=0.0,
    **overrides,
):
    """Generate noise-free position reports every ten seconds. `turn` is the turn rate in degrees per second."""
    rows = []
    for second in range(10 * num_reports):
        if second % 10 == 0:
            fields = {
                "velocity": speed,
                "true_track": heading % 360,
                "baro_altitude": 9000.0,
                **overrides,
            }
            rows.append(
                make_position(
                    icao24,
                    start + second,
                    latitude,
                    (longitude + 180) % 360 - 180,
                    **fields,
                )
            )
        latitude += speed * math.cos(math.radians(heading)) / 111_195
        longitude += (
            speed
            * math.sin(math.radians(heading))
            / 111_195
            / math.cos(math.radians(latitude))
        )
        heading += turn
    return rows


def place(row, prefix=""):
    return row[f"{prefix}latitude"], row[f"{prefix}longitude"]


def make_tracks_df(spark, rows):
    return separation.build_physical_tracks(make_df(spark, "positions", rows))


def test_splits_shared_address_by_motion_without_callsigns(spark):
    flights = [
        simulate_flight("000001", -5000, 28.0, 170.0, 80, 1400),
        simulate_flight("000001", -300, 10.0, 19.0, 90, 120),
        simulate_flight("000001", -290, 9.0, 20.0, 0, 120),
        simulate_flight("000001", 0, 10.1, 19.0, 90, 120, speed=60.0, turn=0.3),
        simulate_flight(" 000001", -100, 88.0, 0.0, 60, 100),
    ]
    del flights[0][300:360]
    flight_by_report = {
        (row["ingestion_time"], *place(row)): i
        for i, rows in enumerate(flights)
        for row in rows
    }
    rows = (
        [row for rows in flights for row in rows]
        + flights[1][:20]
        + simulate_flight("alone", 0, 10.0, 19.5, 90, 50)
    )
    track_rows = records(
        separation.split_shared_addresses(
            make_df(spark, "positions", [*rows, make_position("000001", 0, None)])
        )
    )
    assert len(track_rows) == len(flight_by_report)
    assignments = {
        (flight_by_report[row["ingestion_time"], *place(row)], row["track_id"])
        for row in track_rows
    }
    assert (
        len(assignments)
        == len({track_id for _, track_id in assignments})
        == len(flights)
    )


@pytest.mark.parametrize("callsigns", [("ONE", "TWO"), (None, None)])
def test_interleaved_aircraft_are_split_but_outliers_do_not_split_tracks(
    spark, callsigns
):
    rows = simulate_flight("a", 0, 10.0, 20.0, 90, 40, callsign=callsigns[0])[::2]
    rows += simulate_flight("a", 0, 50.0, 20.0, 90, 40, callsign=callsigns[1])[1::2]
    single_flight = simulate_flight("b", 0, 10.0, 20.0, 90, 40, callsign=callsigns[0])
    single_flight[10]["latitude"], single_flight[12]["latitude"] = 60.0, -60.0
    track_rows = records(
        separation.split_shared_addresses(
            make_df(spark, "positions", rows + single_flight)
        )
    )
    track_sizes = Counter(
        (row["icao24"], round(row["latitude"]), row["track_id"]) for row in track_rows
    )
    assert sorted((*track[:2], size) for track, size in track_sizes.items()) == [
        ("a", 10, 20),
        ("a", 50, 20),
    ]
    assert len({row["track_id"] for row in track_rows}) == 2


def test_segments_merge_into_tracks_by_fit_not_length(spark):
    rows = simulate_flight("000001", 0, 10.0, 20.0, 90, 40, callsign="ONE")
    rows += simulate_flight("000001", 0, 40.0, 20.0, 90, 40, callsign="TWO")
    for row in rows[10:22]:
        row["callsign"] = None
    parallel_flight = simulate_flight(
        "000001", 300, 40.01, rows[70]["longitude"], 90, 3
    )
    track_rows = records(
        separation.split_shared_addresses(
            make_df(spark, "positions", rows + parallel_flight)
        )
    )
    assert sorted(Counter(row["track_id"] for row in track_rows).values()) == [
        3,
        40,
        40,
    ]


def test_predecessor_search_is_exact_and_scales_near_linearly_in_dense_traffic(
    spark, monkeypatch
):
    def make_dense_traffic_df(num_aircraft):
        rng, rows = random.Random(num_aircraft), []
        for _ in range(num_aircraft):
            start = (
                10 + rng.uniform(0, 0.1),
                20 + rng.uniform(0, 0.1),
                rng.uniform(0, 360),
            )
            flight_params = {
                "turn": rng.uniform(-0.2, 0.2),
                "baro_altitude": rng.uniform(0, 9000),
            }
            rows += simulate_flight("000001", 0, *start, 4, **flight_params)
        for row in rows:
            row["latitude"] += rng.gauss(0, 0.0005)
        rows[5]["baro_altitude"], rows[9]["velocity"] = None, None
        node_id = xxhash64("latitude")
        fix = fixes.build_fix_struct("ingestion_time", "ingestion_time")
        return make_df(spark, "positions", rows).select(
            "icao24", node_id.alias("node"), node_id.alias("owner"), fix
        )

    search = fixes.PredecessorSearch(40, same_snapshot=False)
    original_costs = fixes.PredecessorSearch._costs
    comparison_counts = []

    def costs_spy(self, pairs_df):
        comparison_counts[-1].append(pairs_df.count())
        return original_costs(self, pairs_df)

    monkeypatch.setattr(fixes.PredecessorSearch, "_costs", costs_spy)
    for num_aircraft in (400, 200):
        comparison_counts.append([])
        actual_df = search.likeliest(
            make_dense_traffic_df(num_aircraft),
            make_dense_traffic_df(num_aircraft),
            4 * num_aircraft,
        )
    pairs_df = (
        make_dense_traffic_df(200)
        .alias("start")
        .join(make_dense_traffic_df(200).alias("end"), "icao24")
    )
    cost = search.cost(col("end.fix"), col("start.fix")).alias("cost")
    scored_pairs_df = pairs_df.select(
        "start.node", struct(cost, "end.node").alias("best")
    )
    expected_df = (
        scored_pairs_df.filter("best.cost IS NOT NULL")
        .groupBy("node")
        .agg(F.min("best")["node"])
    )
    assert sorted(collect_tuples(actual_df.select("later", "earlier"))) == sorted(
        collect_tuples(expected_df)
    )
    assert sum(comparison_counts[0]) < 2.6 * sum(comparison_counts[1]) < 800**2 / 10


def test_outlier_is_assigned_to_track_with_matching_callsign(spark):
    rows = simulate_flight("000001", 0, 10.0, 20.0, 90, 30, callsign="ONE")
    rows += simulate_flight("000001", 0, 10.0, 20.01, 90, 30, callsign="TWO")
    rows[10]["latitude"] = -50.0
    rows[45]["callsign"] = None
    track_rows = records(
        separation.split_shared_addresses(make_df(spark, "positions", rows))
    )
    assert sorted(Counter(row["track_id"] for row in track_rows).values()) == [30, 30]
    assert [row["latitude"] for row in track_rows if row["stray"]] == [-50.0]


def test_splits_shared_callsign_despite_stale_positions_duplicate_timestamps_and_zero_coordinates(
    spark,
):
    north, south = (
        simulate_flight("000001", -300, latitude, 20.0, 90, 60, callsign="TEST")
        for latitude in (10.5, 10.0)
    )
    for stale_row in north[11:17]:
        stale_row.update(
            latitude=north[10]["latitude"], longitude=north[10]["longitude"]
        )
    south[21]["ingestion_time"] = south[20]["ingestion_time"]
    zero_coordinate_rows = [
        make_position("000001", second, 0.0, 0.0, velocity=float(second))
        for second in range(20)
    ]
    track_rows = records(
        separation.split_shared_addresses(
            make_df(spark, "positions", north + south + zero_coordinate_rows)
        )
    )
    track_sizes = Counter(
        (round(row["latitude"], 1), row["track_id"], row["stray"]) for row in track_rows
    )
    assert sorted(
        (latitude, is_outlier, size)
        for (latitude, _, is_outlier), size in track_sizes.items()
    ) == [
        *[(0.0, True, 1)] * 20,
        (10.0, False, 60),
        (10.5, False, 60),
    ]
    assert len({row["track_id"] for row in track_rows}) == 22


@pytest.mark.parametrize(
    ("hidden", "least"), [((), 0.99), (("callsign", "squawk"), 0.85)]
)
def test_tracks_match_callsigns_in_sample_data(spark, hidden, least):
    positions_df = read_table(spark, get_data_dir("sf0.01"), "positions")
    ground_truth, session_by_callsign = {}, {}
    for row in records(
        positions_df.filter("icao24 = '000001'").orderBy("ingestion_time")
    ):
        callsign = row["callsign"].strip().upper()
        timestamp = row["ingestion_time"]
        session_start, last_seen = session_by_callsign.get(
            callsign, (timestamp, timestamp)
        )
        session_by_callsign[callsign] = (
            (
                session_start
                if (timestamp - last_seen).total_seconds() <= 900
                else timestamp
            ),
            timestamp,
        )
        ground_truth[timestamp, *place(row)] = (
            callsign,
            session_by_callsign[callsign][0],
        )
    for column in hidden:
        positions_df = positions_df.selectExpr(
            f"* EXCEPT ({column})", f"string(NULL) AS {column}"
        )
    track_rows = records(separation.split_shared_addresses(positions_df))
    pair_counts = Counter(
        (ground_truth[row["ingestion_time"], *place(row)], row["track_id"])
        for row in track_rows
    )
    for axis in (0, 1):
        max_overlap = defaultdict(int)
        for pair, count in pair_counts.items():
            max_overlap[pair[axis]] = max(max_overlap[pair[axis]], count)
        assert sum(max_overlap.values()) / len(track_rows) >= least


def test_smoothing_recovers_ground_truth_path(spark):
    rng = random.Random(3)
    ground_truth = simulate_flight("a", -6000, 40.0, 175.0, 70, 1200, turn=0.02)
    noisy_rows = [dict(row) for row in ground_truth]
    for row, previous in zip(noisy_rows[1:], ground_truth):
        lag_fraction = rng.gauss(0, 0.25) * (
            abs(row["longitude"] - previous["longitude"]) < 180
        )
        row["latitude"] += lag_fraction * (
            previous["latitude"] - row["latitude"]
        ) + rng.gauss(0, 0.0002)
        row["longitude"] = (
            row["longitude"]
            + lag_fraction * (previous["longitude"] - row["longitude"])
            + 180
        ) % 360 - 180
    stale_indices = range(7, 1200, 23)
    outlier_indices = [0, 100, 101, 600, 1199]
    for i in stale_indices:
        noisy_rows[i].update(
            latitude=noisy_rows[i - 1]["latitude"],
            longitude=noisy_rows[i - 1]["longitude"],
        )
    for i in outlier_indices:
        noisy_rows[i]["latitude"] += rng.choice([0.5, -30.0]) + i / 1e4
    (
        noisy_rows[50]["velocity"],
        noisy_rows[51]["true_track"],
        noisy_rows[300]["velocity"],
    ) = (3900.0, None, math.nan)

    smoothed_rows = sorted(
        records(smoothing.smooth_tracks(make_tracks_df(spark, noisy_rows * 2))),
        key=lambda row: row["ingestion_time"],
    )
    smoothed_errors = [
        great_circle_km(place(row), place(true_row))
        for row, true_row in zip(smoothed_rows, ground_truth, strict=True)
    ]
    raw_errors = [
        great_circle_km(place(row, "reported_"), place(true_row))
        for row, true_row in zip(smoothed_rows, ground_truth)
    ]
    assert mean(smoothed_errors) < median(raw_errors) / 2 and max(smoothed_errors) < 1
    assert [
        i for i, row in enumerate(smoothed_rows) if row["status"] == "stray"
    ] == outlier_indices
    assert [
        i for i, row in enumerate(smoothed_rows) if row["status"] == "stale"
    ] == list(stale_indices)


def test_smoothing_is_independent_of_time_slice_boundaries(spark):
    rng = random.Random(6)
    path = simulate_flight("a", 0, 0.0, 0.0, 90, 20_000, speed=5.0)[::80]
    for row in path:
        row["latitude"] += rng.gauss(0, 0.002)
    # Make ten hours of reports stale so that their estimates depend on observations far away in time.
    for row in path[100:145]:
        row.update(latitude=path[99]["latitude"], longitude=path[99]["longitude"])
    time_offsets = range(0, 100_000, 12_000)
    rows = [
        row
        | {"icao24": str(offset), "ingestion_time": timestamp_at(offset + 800 * step)}
        for offset in time_offsets
        for step, row in enumerate(path)
    ]
    estimates = defaultdict(list)
    for row in records(
        smoothing.smooth_tracks(make_tracks_df(spark, rows)).orderBy("ingestion_time")
    ):
        estimates[row["icao24"]] += [*place(row), row["uncertainty_m"]]
    assert len(estimates["0"]) == 3 * len(path)
    assert all(
        shifted == pytest.approx(estimates["0"], abs=1e-7)
        for shifted in estimates.values()
    )


@pytest.mark.parametrize("stray_latitude", [60.0, -60.0])
def test_smoothing_prefers_valid_report_over_outlier_in_same_snapshot(
    spark, stray_latitude
):
    rows = simulate_flight("a", 0, 10.0, 20.0, 90, 30)
    smoothed_rows = records(
        smoothing.smooth_tracks(
            make_tracks_df(spark, [*rows, rows[12] | {"latitude": stray_latitude}])
        )
    )
    actual = [
        (round(row["latitude"], 3), row["reported_latitude"], row["status"])
        for row in smoothed_rows
    ]
    assert actual == [(10, 10, "ok")] * 30


def test_smoothing_recovers_held_out_positions_in_sample_data(spark):
    tracks_df = separation.build_physical_tracks(
        read_table(spark, get_data_dir("sf0.01"), "positions")
    )
    holdout_filter = "pmod(xxhash64(icao24, ingestion_time), 40) = 0"
    ground_truth = {
        (row["track_id"], row["ingestion_time"]): place(row)
        for row in records(tracks_df.filter(holdout_filter))
    }
    # Intentionally corrupt the held-out positions.
    corrupted_df = tracks_df.selectExpr(
        "* EXCEPT (latitude)",
        f"if({holdout_filter}, latitude * 0.5 + 40, latitude) AS latitude",
    )
    smoothed_rows = records(
        smoothing.smooth_tracks(corrupted_df).filter(holdout_filter)
    )
    errors = sorted(
        great_circle_km(
            place(row), ground_truth[row["track_id"], row["ingestion_time"]]
        )
        for row in smoothed_rows
    )
    assert len(errors) == len(ground_truth) > 300
    assert median(errors) < 0.2 and errors[int(0.9 * len(errors))] < 2


def test_estimates_are_complete_and_finite_on_edge_case_data(spark, odd_data):
    expected_keys = query_duckdb(
        odd_data,
        "SELECT DISTINCT lower(trim(icao24)), ingestion_time FROM positions"
        " WHERE trim(icao24) != '' AND abs(latitude) <= 90 AND abs(longitude) <= 180",
    )
    smoothed_rows = records(learning.track_smoothing(spark, odd_data))
    assert {(row["icao24"], row["ingestion_time"]) for row in smoothed_rows} == set(
        collect_tuples(expected_keys)
    )
    assert all(
        abs(row["latitude"]) <= 90 and math.isfinite(row["uncertainty_m"])
        for row in smoothed_rows
    )
    scores = records(learning.unusual_flight_scores(spark, odd_data))
    assert all(row["score"] is None or math.isfinite(row["score"]) for row in scores)
    assert learning.flight_corridor_clusters(spark, odd_data).count() == len(scores)


def test_corridors_cluster_parallel_flights_in_same_direction(spark):
    rng = random.Random(5)
    routes = {
        "east": (0.0, 178.0, 90),
        "west": (0.0, -178.0, 270),
        "north": (0.0, 178.0, 0),
    }
    rows = simulate_flight("lone", 0, 50.0, 0.0, 45, 220)
    for name, (latitude, longitude, heading) in routes.items():
        for i in range(8):
            start = (
                latitude + rng.uniform(-0.08, 0.08),
                longitude + rng.uniform(-0.08, 0.08),
            )
            rows += simulate_flight(f"{name}{i}", 500 * i, *start, heading, 220)
    rows[305]["latitude"] = 77.0
    result = corridors.find_corridors(
        profiles.build_flight_profiles(make_tracks_df(spark, rows))
    )
    assignments = {
        (row["icao24"].rstrip("01234567"), row["corridor_id"])
        for row in records(result.flights)
    }
    assert (
        len(assignments) == len({corridor_id for _, corridor_id in assignments}) == 4
        and ("lone", None) in assignments
    )
    assert max(row["deviation_km"] or 0 for row in records(result.flights)) < 30
    (east_corridor,) = [
        centerline
        for centerline in records(result.lines)
        if centerline["corridor_id"] == dict(assignments)["east"]
    ]
    centerline = list(zip(east_corridor["latitudes"], east_corridor["longitudes"]))
    assert east_corridor["corridor_flights"] == 8
    path_fractions = [
        0,
        *((stage + 0.5) / corridors.STAGES for stage in range(corridors.STAGES)),
        1,
    ]
    assert all(
        great_circle_km(point, (0, 178 + 3.95 * fraction)) < 15
        for fraction, point in zip(path_fractions, centerline, strict=True)
    )


def test_output_includes_all_flights_and_deviation_uses_all_reports(spark):
    rows = [
        row
        for i in range(6)
        for row in simulate_flight(f"jet{i}", 0, 0.0, 10.0, 90, 840)
    ]
    for step, row in enumerate(rows[400:409]):
        row["latitude"] += 0.01 * min(step, 8 - step)
    rows += simulate_flight("short", 0, 30.0, 10.0, 0, 12) + [make_position("once", 0)]
    flights_df = profiles.build_flight_profiles(make_tracks_df(spark, rows))
    deviations = dict(
        collect_tuples(
            corridors.find_corridors(flights_df).flights.select(
                "icao24", "deviation_km"
            )
        )
    )
    assert deviations.pop("jet0") > 4 and (
        deviations.pop("short"),
        deviations.pop("once"),
    ) == (None, None)
    assert len(deviations) == 5 and max(deviations.values()) < 1
    scores = dict(
        collect_tuples(
            unusual.score_flights(
                flights_df, make_df(spark, "aircraft_refs", [])
            ).select("icao24", "score")
        )
    )
    assert len(scores) == 8 and scores["short"] is not None and scores["once"] is None


def test_dive_scores_highest_at_any_point_in_long_flight(spark):
    rng = random.Random(2)
    rows = []
    refs = []
    dive_starts = range(0, 126, 9)
    baseline_flight = simulate_flight("", 0, 0.0, 10.0, 90, 840)[::6]
    for dive_start in dive_starts:
        for i in range(20):
            address = f"{dive_start}-{i}"
            cruise_altitude = 10_000 * rng.uniform(0.95, 1.05)
            refs.append({"icao24": address, "category": f"jets of {dive_start}"})
            for minute, row in enumerate(baseline_flight):
                is_diving = i == 0 and dive_start <= minute < dive_start + 15
                timestamp = timestamp_at(3000 * i + 60 * minute)
                altitude = 1500.0 if is_diving else cruise_altitude
                rows.append(
                    row
                    | {
                        "icao24": address,
                        "ingestion_time": timestamp,
                        "baro_altitude": altitude,
                    }
                )
    flights_df = profiles.build_flight_profiles(make_tracks_df(spark, rows))
    ranked_rows = records(
        unusual.score_flights(
            flights_df, make_df(spark, "aircraft_refs", refs)
        ).orderBy(desc("score"))
    )
    assert {row["icao24"] for row in ranked_rows[: len(dive_starts)]} == {
        f"{dive_start}-0" for dive_start in dive_starts
    }
    assert [row["length_km"] for row in ranked_rows] == pytest.approx(
        [139 * 12] * len(refs), rel=1e-3
    )


def test_anomaly_scores_are_relative_to_aircraft_category(spark):
    rng = random.Random(9)
    categories = {"jet": (230.0, 10_000.0), "glider": (30.0, 1500.0)}
    rows, refs = [], []
    for category, (speed, altitude) in categories.items():
        for i in range(20):
            flight_params = {
                "speed": speed * rng.uniform(0.95, 1.05),
                "baro_altitude": altitude * rng.uniform(0.95, 1.05),
            }
            rows += simulate_flight(
                f"{category}{i}", 0, 10.0, i, 0, 150, **flight_params
            )
            refs.append({"icao24": f"{category}{i}", "category": category})
    for row in rows:
        if row["icao24"] == "jet3" and timestamp_at(700) < row[
            "ingestion_time"
        ] < timestamp_at(1000):
            row["baro_altitude"] = 1500.0
        if row["icao24"] == "jet4" and row["ingestion_time"] == timestamp_at(650):
            row["baro_altitude"] = 36_000.0
        if row["icao24"] == "glider5":
            row["velocity"] = 100.0
    scores_df = unusual.score_flights(
        profiles.build_flight_profiles(make_tracks_df(spark, rows)),
        make_df(spark, "aircraft_refs", refs),
    )
    assert scores_df.count() == 40
    anomalies = sorted(
        collect_tuples(scores_df.filter("score > 3").select("icao24", "worst_measure"))
    )
    assert anomalies == [("glider5", "speed"), ("jet3", "altitude")]
