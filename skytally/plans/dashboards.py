"""Jobs for the map and traffic dashboards: one per panel, plus refresh jobs that write all panels at once.

`country` and `plane` are the map's filters. Pass `All` to disable a filter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, unix_seconds

from skytally.functions.clock import format_utc_minute
from skytally.operators import panels
from skytally.operators.panels import ALL
from skytally.sources.store import open_store, read_table, read_tables, overwrite_tables
from skytally.workspace import materialize

HEATMAP_ROWS = 50


def positions_latest_snapshot(
    spark: SparkSession, data_dir: str, country: str = ALL, plane: str = ALL
) -> DataFrame:
    """Return the map's aircraft layer: matching rows from the latest snapshot of the unfiltered table."""
    return panels.sort_by_address(
        _load_filtered_latest_snapshot(spark, data_dir, country, plane)
    )


def positions_selection(
    spark: SparkSession, data_dir: str, country: str = ALL, plane: str = ALL
) -> DataFrame:
    """Return the map's route layer: the full position history matching the filters."""
    positions = open_store(spark, data_dir).read(
        "positions", panels.build_selection_filters(country, plane)
    )
    return panels.get_selection_history(positions, country, plane)


def positions_latest_per_aircraft(
    spark: SparkSession, data_dir: str, country: str = ALL, plane: str = ALL
) -> DataFrame:
    """Return the map's table panel: one row per selected aircraft in the latest snapshot."""
    return panels.sort_by_address(
        panels.latest_per_aircraft(
            _load_filtered_latest_snapshot(spark, data_dir, country, plane)
        )
    )


def airports_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows for the map's airport layer. Database sources are read in parallel range partitions."""
    return read_table(spark, data_dir, "airports")


def aircraft_by_country_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 countries of origin by aircraft count."""
    return panels.get_top_countries(read_table(spark, data_dir, "positions"))


def country_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the country filter."""
    return panels.get_country_choices(read_table(spark, data_dir, "positions"))


def callsign_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the callsign options for the plane filter."""
    return panels.get_callsign_choices(read_table(spark, data_dir, "positions"))


def aircraft_per_minute(
    spark: SparkSession, data_dir: str, since: str | None = None
) -> DataFrame:
    """Count distinct aircraft per minute, over the full history or from the timestamp `since` (inclusive)."""
    store = open_store(spark, data_dir)
    start_time = lit(since).cast("timestamp")
    if since is None:
        positions = store.read("positions")
    else:
        (start_epoch_seconds,) = spark.range(1).select(unix_seconds(start_time)).first()
        positions = store.positions_since(start_epoch_seconds).filter(
            col("ingestion_time") >= start_time
        )
    return panels.aircraft_per_minute(positions).orderBy("time_bucket")


def positions_sample(
    spark: SparkSession, data_dir: str, rows: int = HEATMAP_ROWS
) -> DataFrame:
    """Return up to `rows` arbitrary positions for a heat map preview."""
    return read_table(spark, data_dir, "positions").limit(rows)


def airports_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airport rows per country."""
    return panels.count_airport_rows_by(
        read_table(spark, data_dir, "airports"), "country"
    )


def airports_by_country_top8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pie chart shares for the top eight countries by airport row count."""
    return panels.compute_top_country_shares(read_table(spark, data_dir, "airports"))


def airports_by_privacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airport rows by private, public or unknown status."""
    return panels.count_airport_rows_by(
        read_table(spark, data_dir, "airports"), "private"
    )


def on_ground_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of stored positions flagged as on the ground."""
    return panels.compute_on_ground_percentage(read_table(spark, data_dir, "positions"))


def map_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    country: str = ALL,
    plane: str = ALL,
) -> DataFrame:
    """Write each map dashboard panel to its `map_PANEL` table and return the row count per panel."""
    positions, airports = read_tables(spark, data_dir, "positions", "airports")
    # Three panels only need distinct values, so they share one scan of the position history.
    identities = materialize(
        positions.select("origin_country", "icao24", "callsign").distinct()
    )
    latest_snapshot = materialize(
        _load_filtered_latest_snapshot(spark, data_dir, country, plane)
    )
    row_counts = overwrite_tables(
        open_store(spark, output),
        map_selection=panels.filter_by_selection(positions, country, plane),
        map_latest=latest_snapshot,
        map_aircraft=panels.latest_per_aircraft(latest_snapshot),
        map_airports=airports,
        map_top_countries=panels.get_top_countries(identities),
        map_countries=panels.get_country_choices(identities),
        map_callsigns=panels.get_callsign_choices(identities),
    )
    values_sql = ", ".join(
        f"('{name.removeprefix('map_')}', {row_count}L)"
        for name, row_count in row_counts.items()
    )
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS written(panel, row_count)")


def traffic_dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each traffic dashboard panel to its `traffic_PANEL` table and return the metrics of all panels."""
    positions, airports = read_tables(spark, data_dir, "positions", "airports")
    store = open_store(spark, output)
    overwrite_tables(
        store,
        traffic_aircraft_per_minute=panels.aircraft_per_minute(positions),
        traffic_airports_by_country=panels.count_airport_rows_by(airports, "country"),
        traffic_airports_by_privacy=panels.count_airport_rows_by(airports, "private"),
        traffic_on_ground_ratio=panels.compute_on_ground_percentage(positions),
        traffic_heatmap=positions.limit(HEATMAP_ROWS),
    )
    labels_and_values = {
        "aircraft_per_minute": (format_utc_minute("time_bucket"), col("nb_avions")),
        "airports_by_country": (col("country"), col("total_airports")),
        "airports_by_privacy": (col("private"), col("total_airports")),
        "on_ground_ratio": (lit(None), col("avg_onground_ratio")),
        "heatmap": (lit(None), count("*")),
    }
    panel_metrics = (
        store.read(f"traffic_{panel}").select(
            lit(panel).alias("panel"),
            label.cast("string").alias("label"),
            value.cast("double").alias("value"),
        )
        for panel, (label, value) in labels_and_values.items()
    )
    return reduce(DataFrame.unionByName, panel_metrics)


def _load_filtered_latest_snapshot(
    spark: SparkSession, data_dir: str, country: str, plane: str
) -> DataFrame:
    recent_positions = open_store(spark, data_dir).recent_positions(
        0, panels.build_selection_filters(country, plane)
    )
    return panels.filter_by_selection(
        panels.get_latest_snapshot(recent_positions), country, plane
    )
