"""Jobs for airports, runways and traffic between airports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from skytally.operators import airports, routes
from skytally.sources.store import read_recent_positions, read_table, read_tables
from skytally.workspace import materialize_and_measure

log = logging.getLogger(__name__)


def runways_with_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct runway to its airport's name and location. Drop unmatched runways and log their count."""
    joined = airports.join_runways_to_airports(
        *read_tables(spark, data_dir, "runways", "airports")
    )
    joined, metrics = materialize_and_measure(
        joined, orphans=count_if(~col("has_airport"))
    )
    log.info("%d distinct runways have no airport", metrics["orphans"])
    return joined.filter("has_airport").drop("has_airport")


def airport_runway_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runway count and longest runway for each airport."""
    return airports.summarize_runways(
        *read_tables(spark, data_dir, "airports", "runways")
    )


def airport_duplicate_groups(
    spark: SparkSession, data_dir: str, link_km: float = 1.0
) -> DataFrame:
    """Group airport records by proximity to identify likely duplicates."""
    return airports.find_duplicate_groups(
        read_table(spark, data_dir, "airports"), link_km
    )


def positions_nearest_airport(
    spark: SparkSession, data_dir: str, radius_km: float = 20.0
) -> DataFrame:
    """Match each sighting to the nearest airport within `radius_km`."""
    return routes.find_nearest_airports(
        *read_tables(spark, data_dir, "positions", "airports"), radius_km
    )


def diversion_airports(
    spark: SparkSession, data_dir: str, choices: int = 3, min_length_m: float = 1500.0
) -> DataFrame:
    """Find the nearest airports that meet the minimum runway length for each currently airborne aircraft."""
    recent_positions = read_recent_positions(spark, data_dir)
    return routes.find_diversion_airports(
        recent_positions,
        *read_tables(spark, data_dir, "airports", "runways"),
        choices,
        min_length_m,
    )


def airport_movements_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals per airport and hour."""
    return routes.count_hourly_movements(
        *read_tables(spark, data_dir, "positions", "airports")
    )


def runway_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count take-offs and landings per airport and runway direction."""
    return routes.count_runway_usage(
        *read_tables(spark, data_dir, "positions", "airports", "runways")
    )


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flight counts and durations per route."""
    return routes.aggregate_routes(_load_trips(spark, data_dir))


def airport_network_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute each airport's PageRank in the graph of flown routes."""
    return routes.compute_airport_page_rank(_load_trips(spark, data_dir), iterations)


def airport_hops_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of flights from the busiest airport to each other airport."""
    return routes.compute_hops_from_hub(_load_trips(spark, data_dir))


def _load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.detect_trips(*read_tables(spark, data_dir, "positions", "airports"))
