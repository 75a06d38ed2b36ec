"""Test model accuracy on held-out data and check for data leakage."""

import math
from collections import Counter
from statistics import mean, median

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import col, when

from skytally.models import category, forecast, geo_altitude, hotspots, landing
from skytally.plans import learning
from skytally.sources.store import read_table
from tests.support import (
    assert_same_rows,
    timestamp_at,
    get_data_dir,
    make_df,
    make_position,
    query_duckdb,
    records,
    collect_tuples,
    unit_vector,
)

VALID_COORDINATES_SQL = "abs(latitude) <= 90 AND abs(longitude) <= 180"

LANDING_CASES_SQL = """
    SELECT a.icao24, a.ingestion_time, (epoch_us(g.ingestion_time) - epoch_us(a.ingestion_time)) / 1e6 AS wait
    FROM (SELECT icao24, ingestion_time FROM (SELECT DISTINCT * FROM positions)
          GROUP BY ALL HAVING count(*) = 1 AND NOT bool_or(on_ground)) a
    ASOF JOIN (FROM positions WHERE on_ground) g ON g.icao24 = a.icao24 AND g.ingestion_time > a.ingestion_time
    WHERE wait <= 3600"""

ZONE_COUNTS_SQL = f"""
    SELECT floor(latitude / 5)::BIGINT * 5, floor(longitude / 5)::BIGINT * 5,
           floor(epoch(ingestion_time) / 600)::BIGINT, count(DISTINCT icao24)
    FROM positions WHERE icao24 IS NOT NULL AND {VALID_COORDINATES_SQL} GROUP BY ALL"""


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_data):
    return get_data_dir("sf0.01") if request.param == "sample" else odd_data


@pytest.fixture
def positions(spark):
    return read_table(spark, get_data_dir("sf0.01"), "positions")


def test_geo_altitude_model(spark, folder, odd_data, store):
    predictions_df = learning.geo_altitude_model(spark, folder, store.folder.path)
    expected = query_duckdb(
        folder,
        "SELECT icao24, ingestion_time, latitude, baro_altitude, geo_altitude FROM positions WHERE icao24 IS NOT NULL"
        " AND NOT on_ground AND abs(latitude) <= 90 AND baro_altitude BETWEEN -500 AND 20000"
        " AND ingestion_time >= (SELECT max(ingestion_time) - INTERVAL 1 HOUR FROM positions)",
    )
    rows = collect_tuples(predictions_df)
    assert_same_rows([row[:-1] for row in rows], collect_tuples(expected))
    assert all(math.isfinite(row[-1]) for row in rows)
    (score_row,) = records(store.read("model_scores"))
    assert_same_rows(
        collect_tuples(
            geo_altitude.predict(
                LinearRegressionModel.load(score_row["path"]),
                predictions_df.drop("predicted"),
            )
        ),
        rows,
    )
    if folder != odd_data:
        labeled_rows = [row[-3:] for row in rows if row[-2] is not None]
        median_error = median(
            abs(geo - prediction) for _, geo, prediction in labeled_rows
        )
        assert median_error < 0.25 * median(
            abs(geo - baro) for baro, geo, _ in labeled_rows
        )
        assert score_row["test"] == pytest.approx(median_error, rel=0.02)


def test_geo_altitude_test_labels_do_not_leak_into_training(positions):
    in_test_set = col("ingestion_time") > timestamp_at(1801)
    altered_df = positions.withColumn(
        "geo_altitude", when(in_test_set, -5.0).otherwise(col("geo_altitude"))
    )
    original_predictions, altered_predictions = (
        collect_tuples(geo_altitude.train(df).predictions.drop("geo_altitude"))
        for df in (positions, altered_df)
    )
    assert_same_rows(original_predictions, altered_predictions)


def test_aircraft_category_model(spark, folder, odd_data, store):
    rows = collect_tuples(
        learning.aircraft_category_model(spark, folder, store.folder.path)
    )
    expected_labels = query_duckdb(
        folder,
        "SELECT address, first(category ORDER BY updated_at DESC, category DESC) AS label,"
        " CASE WHEN label IS NULL THEN 'unlabelled' WHEN address[-1] BETWEEN '0' AND '3' THEN 'test' ELSE 'train' END"
        " FROM (SELECT DISTINCT lower(trim(icao24)) AS address FROM positions WHERE address != '')"
        " LEFT JOIN aircraft_refs ON lower(trim(icao24)) = address AND category IS NOT NULL GROUP BY address",
    )
    assert_same_rows([row[:3] for row in rows], collect_tuples(expected_labels))
    train_label_counts = Counter(
        label for _, label, split, _ in rows if split == "train"
    )
    assert {prediction for *_, prediction in rows} <= set(train_label_counts)
    saved_model = PipelineModel.load(records(store.read("model_scores"))[0]["path"])
    predictions_df = saved_model.transform(
        category.build_aircraft_features(read_table(spark, folder, "positions"))
    )
    assert dict(predictions_df.select("icao24", "predicted").collect()) == {
        row[0]: row[3] for row in rows
    }
    if folder != odd_data:
        test_pairs = [
            (label, prediction)
            for _, label, split, prediction in rows
            if split == "test"
        ]
        baseline_accuracy = mean(
            label == train_label_counts.most_common(1)[0][0] for label, _ in test_pairs
        )
        assert (
            mean(label == prediction for label, prediction in test_pairs)
            > baseline_accuracy + 0.3
        )


def test_time_to_landing_model(spark, folder, odd_data):
    rows = collect_tuples(learning.time_to_landing_model(spark, folder))
    cases = collect_tuples(query_duckdb(folder, LANDING_CASES_SQL))
    assert_same_rows(
        [row[:3] for row in rows],
        [case for case in cases if case[0].endswith(tuple("0123"))],
    )
    assert all(0 <= prediction <= 3600 for *_, prediction in rows)
    if folder != odd_data:
        train_median = median(
            actual
            for address, _, actual in cases
            if not address.endswith(tuple("0123"))
        )
        baseline_mae = mean(abs(actual - train_median) for *_, actual, _ in rows)
        assert (
            mean(abs(actual - prediction) for *_, actual, prediction in rows)
            < 0.7 * baseline_mae
        )


def test_flight_state_features_do_not_use_future_data(positions):
    is_past = col("ingestion_time") <= timestamp_at(-3000)
    with_future_df, past_only_df = (
        landing.build_flight_states(df).filter(is_past).drop("actual_seconds")
        for df in (positions, positions.filter(is_past))
    )
    assert_same_rows(collect_tuples(with_future_df), collect_tuples(past_only_df))


def test_long_flight_retains_history_across_time_slice_boundaries(spark):
    def collect_flight_states(offset):
        rows = [make_position("a", offset, on_ground=True, baro_altitude=0.0)]
        rows += [
            make_position("a", offset + 600 * step, baro_altitude=9000.0 - step)
            for step in range(1, 240)
        ]
        states_df = landing.build_flight_states(make_df(spark, "positions", rows))
        return sorted(
            collect_tuples(
                states_df.select("seconds_flown", "from_ground", "top_altitude")
            )
        )

    assert (
        collect_flight_states(0)
        == collect_flight_states(12_345)
        == [(600 * step, 1, 8999) for step in range(1, 240)]
    )


def test_zone_forecast(spark, folder, odd_data):
    counts = {
        row[:3]: row[3] for row in collect_tuples(query_duckdb(folder, ZONE_COUNTS_SQL))
    }
    ((current_period,),) = collect_tuples(
        query_duckdb(
            folder,
            "SELECT floor(epoch(max(ingestion_time)) / 600)::BIGINT FROM positions",
        )
    )
    zones = {key[:2] for key in counts if key[2] < current_period - 6}
    rows = [
        (*row[:2], int(row[2].timestamp()) // 600, *row[3:])
        for row in collect_tuples(learning.zone_traffic_forecast(spark, folder))
    ]
    expected = [
        (*zone, period, counts.get((*zone, period), 0))
        for zone in zones
        for period in range(current_period - 6, current_period)
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= prediction < math.inf for *_, prediction in rows)
    if folder != odd_data:
        naive_forecast_mae = mean(
            abs(actual - counts.get((lat, lon, period - 1), 0))
            for lat, lon, period, actual, _ in rows
        )
        assert (
            mean(abs(actual - prediction) for *_, actual, prediction in rows)
            < 1.1 * naive_forecast_mae
        )


def test_forecast_does_not_use_target_period_data(positions):
    is_future = col("ingestion_time") >= timestamp_at(3600)
    masked_df = positions.withColumn("icao24", when(~is_future, col("icao24")))
    original_forecast_df, masked_forecast_df = (
        forecast.train(df).predictions.filter(col("period_start") <= timestamp_at(3600))
        for df in (positions, masked_df)
    )
    assert_same_rows(
        collect_tuples(original_forecast_df.drop("actual")),
        collect_tuples(masked_forecast_df.drop("actual")),
    )


def test_hotspots_have_lower_squared_error_than_busiest_zones_baseline(spark, folder):
    coordinates = collect_tuples(
        query_duckdb(
            folder,
            f"SELECT latitude, longitude FROM positions WHERE {VALID_COORDINATES_SQL}",
        )
    )
    points = np.array([unit_vector(*lat_lon) for lat_lon in coordinates])

    def compute_squared_distances(centers):
        return (
            (points[:, None] - np.array([unit_vector(*center) for center in centers]))
            ** 2
        ).sum(axis=2)

    clusters = sorted(collect_tuples(learning.traffic_hotspot_clusters(spark, folder)))
    squared_distances = compute_squared_distances([row[1:3] for row in clusters])
    assert [row[0] for row in clusters] == list(range(1, 13))
    assert [row[3] for row in clusters] == sorted(
        np.bincount(squared_distances.argmin(axis=1)), reverse=True
    )
    assert [row[4] for row in clusters] == pytest.approx(
        np.bincount(squared_distances.argmin(axis=1), squared_distances.min(axis=1))
    )
    counts_by_zone_center = Counter(
        (latitude // 10 * 10 + 5, longitude // 10 * 10 + 5)
        for latitude, longitude in coordinates
    )
    busiest_zones = counts_by_zone_center.most_common(12)
    assert (
        sum(row[4] for row in clusters)
        < compute_squared_distances([center for center, _ in busiest_zones])
        .min(axis=1)
        .sum()
    )


def test_single_location_yields_one_hotspot(spark):
    hotspots_df = hotspots.find_hotspots(
        make_df(
            spark,
            "positions",
            [make_position("a", second, 12.5, -40.25) for second in range(5)],
        )
    )
    assert_same_rows(collect_tuples(hotspots_df), [(1, 12.5, -40.25, 5, 0.0)])
