"""Per-aircraft jobs: reference data enrichment, tracks and flight events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import (
    circling,
    encounters,
    fleet,
    flights,
    simplification,
    tracks,
)
from skytally.sources.store import read_table, read_tables


def positions_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each position with aircraft, airline and continent data."""
    return fleet.enrich_positions(
        *read_tables(
            spark, data_dir, "positions", "aircraft_refs", "airlines", "countries"
        )
    )


def operator_at_report_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sighting to its registration and operator as of the report time."""
    return fleet.join_entries_as_of_report(
        *read_tables(spark, data_dir, "positions", "aircraft_refs")
    )


def fleet_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile aircraft by whether they appear in the positions, the reference table or both."""
    return fleet.reconcile_fleet(
        *read_tables(spark, data_dir, "positions", "aircraft_refs")
    )


def aircraft_last_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known position, report time and callsign of each aircraft."""
    return tracks.get_last_known_state(read_table(spark, data_dir, "positions"))


def aircraft_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map's route polylines, one per aircraft and hour."""
    return tracks.build_hourly_lines(read_table(spark, data_dir, "positions"))


def track_resample(spark: SparkSession, data_dir: str, max_gap: int = 300) -> DataFrame:
    """Resample each track to whole minutes for replay on the map."""
    return tracks.resample_tracks(
        read_table(spark, data_dir, "positions"), max_gap=max_gap
    )


def track_simplify(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Simplify each track to the points needed to draw it within `tolerance` degrees."""
    return simplification.simplify_tracks(
        read_table(spark, data_dir, "positions"), tolerance
    )


def position_jumps(
    spark: SparkSession, data_dir: str, min_km: float = 20.0, max_speed: float = 700.0
) -> DataFrame:
    """Detect physically impossible position jumps, which indicate bad coordinates or a shared ICAO address."""
    return tracks.detect_position_jumps(
        read_table(spark, data_dir, "positions"), min_km, max_speed
    )


def flight_legs(
    spark: SparkSession, data_dir: str, max_gap: int = tracks.CONTACT_GAP_SECONDS
) -> DataFrame:
    """Build each aircraft's flight legs with their times, callsign, maximum altitude and distance."""
    return flights.build_legs(read_table(spark, data_dir, "positions"), max_gap)


def takeoffs_and_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect take-offs and landings from changes in the on-ground flag."""
    return flights.detect_takeoffs_and_landings(
        read_table(spark, data_dir, "positions")
    )


def emergency_episodes(
    spark: SparkSession, data_dir: str, max_gap: int = 600
) -> DataFrame:
    """Detect periods in which an aircraft transmitted an emergency squawk code."""
    return flights.detect_emergencies(read_table(spark, data_dir, "positions"), max_gap)


def circling_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when and where aircraft flew full circles, such as holding patterns and training circuits."""
    return circling.detect_circling(read_table(spark, data_dir, "positions"))


def close_encounters(
    spark: SparkSession,
    data_dir: str,
    within_km: float = encounters.SEPARATION_KM,
    within_m: float = encounters.SEPARATION_M,
) -> DataFrame:
    """Find pairs of airborne aircraft that violate the separation minima."""
    return encounters.find_close_pairs(
        read_table(spark, data_dir, "positions"), within_km, within_m
    )
