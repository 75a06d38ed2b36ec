"""Estimation and ML jobs. Trained models are saved under `models/` and their metrics in the `model_scores` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.models import (
    category,
    corridors,
    forecast,
    geo_altitude,
    hotspots,
    landing,
    unusual,
)
from skytally.models.evaluation import save_model
from skytally.operators import profiles, separation, smoothing
from skytally.operators.lookup import Lookup
from skytally.sources.store import (
    open_folder,
    read_table,
    read_tables,
    overwrite_tables,
)


def shared_address_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports from ICAO addresses used by several aircraft at once, with one `track_id` per aircraft."""
    return separation.split_shared_addresses(read_table(spark, data_dir, "positions"))


def track_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each aircraft's position at every snapshot, and flag stale reports and outliers."""
    return smoothing.smooth_tracks(_load_tracks(spark, data_dir))


def geo_altitude_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a geometric altitude model on older rows and return predictions for the last hour's airborne rows."""
    training_result = geo_altitude.train(read_table(spark, data_dir, "positions"))
    return save_model(training_result, open_folder(spark, output), "geo_altitude")


def aircraft_category_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a category classifier on the flight behaviour of aircraft in `aircraft_refs`, then classify all aircraft."""
    training_result = category.train(
        *read_tables(spark, data_dir, "positions", "aircraft_refs")
    )
    return save_model(training_result, open_folder(spark, output), "aircraft_category")


def time_to_landing_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a time-to-landing model for airborne aircraft and return predictions for the held-out aircraft."""
    return save_model(
        landing.train(read_table(spark, data_dir, "positions")),
        open_folder(spark, output),
        "time_to_landing",
    )


def zone_traffic_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast aircraft counts per zone ten minutes ahead, and return forecasts and actuals for the last hour."""
    return save_model(
        forecast.train(read_table(spark, data_dir, "positions")),
        open_folder(spark, output),
        "zone_traffic",
    )


def traffic_hotspot_clusters(
    spark: SparkSession, data_dir: str, count: int = 12
) -> DataFrame:
    """Find the centres of traffic clusters, for positioning map views."""
    return hotspots.find_hotspots(read_table(spark, data_dir, "positions"), count)


def flight_corridor_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    width_km: float = 30.0,
    min_flights: int = 3,
) -> DataFrame:
    """Write `corridor_flights` and `corridor_lines`, and return each flight with its corridor's representative line."""
    clusters = corridors.find_corridors(
        profiles.build_flight_profiles(_load_tracks(spark, data_dir)),
        width_km,
        min_flights,
    )
    store = open_folder(spark, output)
    overwrite_tables(
        store, corridor_flights=clusters.flights, corridor_lines=clusters.lines
    )
    return Lookup(store.read("corridor_lines"), ["corridor_id"]).join(
        store.read("corridor_flights")
    )


def unusual_flight_scores(
    spark: SparkSession, data_dir: str, prior_peers: float = 3.0
) -> DataFrame:
    """Compute each flight's anomaly score by comparing its altitudes and speeds with those of similar flights."""
    flight_profiles = profiles.build_flight_profiles(_load_tracks(spark, data_dir))
    return unusual.score_flights(
        flight_profiles, read_table(spark, data_dir, "aircraft_refs"), prior_peers
    )


def _load_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return separation.build_physical_tracks(read_table(spark, data_dir, "positions"))
