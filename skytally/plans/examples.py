"""Example jobs that filter the map dashboard by a country or callsign from the sample data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.plans import dashboards

EXAMPLE_COUNTRY = "Veldoria"
EXAMPLE_CALLSIGN = "VQA101  "


def example_country_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map's aircraft layer for the example country."""
    return dashboards.positions_latest_snapshot(
        spark, data_dir, country=EXAMPLE_COUNTRY
    )


def example_plane_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map's route layer for the example callsign."""
    return dashboards.positions_selection(spark, data_dir, plane=EXAMPLE_CALLSIGN)


def example_country_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all map dashboard panels for the example country."""
    return dashboards.map_dashboard_refresh(spark, data_dir, country=EXAMPLE_COUNTRY)
