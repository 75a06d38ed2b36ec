"""Traffic metrics by country, airline, time and zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.functions.clock import HOUR
from skytally.operators import fleet, indicators, sampling, sketches, zones
from skytally.sources.partitioning import Partitioning
from skytally.sources.store import (
    read_recent_positions,
    read_table,
    read_tables,
    save_table,
)

_ZOOM_PARTITIONING = Partitioning("zoom_level", column="zoom", expression="zoom")


def active_flights_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count currently airborne flights by country of origin."""
    return indicators.count_active_by_country(read_recent_positions(spark, data_dir))


def active_flights_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all currently airborne flights."""
    return indicators.count_active_total(read_recent_positions(spark, data_dir))


def last_hour_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aircraft count, active flights and mean speed per minute for the last hour, including empty minutes."""
    return indicators.summarize_recent_minutes(
        read_recent_positions(spark, data_dir, seconds=2 * HOUR)
    )


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic by country and continent, with a grand total."""
    return indicators.rollup_by_continent(
        *read_tables(spark, data_dir, "positions", "countries")
    )


def airline_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by the number of aircraft using their callsigns."""
    return fleet.rank_airlines(*read_tables(spark, data_dir, "positions", "airlines"))


def aircraft_count_summaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write `aircraft_summaries` and use only that table to estimate aircraft counts by hour, country and overall."""
    summaries_df = sketches.build_hourly_summaries(
        read_table(spark, data_dir, "positions")
    )
    return sketches.estimate_rollups(
        save_table(summaries_df, output, "aircraft_summaries")
    )


def speed_quantiles_by_altitude(
    spark: SparkSession, data_dir: str, band_m: int = 1000
) -> DataFrame:
    """Compute airborne speed quantiles per altitude band."""
    return indicators.compute_speed_quantiles(
        read_table(spark, data_dir, "positions"), band_m
    )


def speed_by_zone(spark: SparkSession, data_dir: str, degrees: int = 5) -> DataFrame:
    """Compute the mean speed in each zone."""
    return zones.compute_mean_speeds(read_table(spark, data_dir, "positions"), degrees)


def density_grid(spark: SparkSession, data_dir: str, degrees: int = 1) -> DataFrame:
    """Count position reports and aircraft per grid cell for the heat map."""
    return zones.compute_densities(read_table(spark, data_dir, "positions"), degrees)


def density_tile_pyramid(
    spark: SparkSession, data_dir: str, output: str | None = None, max_zoom: int = 12
) -> DataFrame:
    """Write report counts per web map tile to `density_tiles`, partitioned by zoom level."""
    tiles_df = zones.build_tile_pyramid(
        read_table(spark, data_dir, "positions"), max_zoom
    )
    return save_table(tiles_df, output, "density_tiles", _ZOOM_PARTITIONING)


def heatmap_weighted_sample(
    spark: SparkSession, data_dir: str, per_zone: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a sample stratified by ten-degree zone and weighted to preserve heat map density."""
    return sampling.draw_weighted_sample(
        read_table(spark, data_dir, "positions"), per_zone, seed=seed
    )


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aircraft crossings from one zone to another."""
    return zones.count_zone_crossings(read_table(spark, data_dir, "positions"))


def busy_regions(
    spark: SparkSession, data_dir: str, min_aircraft: int = 3
) -> DataFrame:
    """Cluster busy quarter-degree cells into regions of dense traffic."""
    return zones.group_busy_cells_into_regions(
        read_table(spark, data_dir, "positions"), min_aircraft=min_aircraft
    )
