"""Queries for the map and traffic dashboards. Strings are compared as stored, without normalization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    try_divide,
)

from skytally.functions.clock import MINUTE, period_start
from skytally.operators.ranking import get_max_row_per_key

# Selector value that disables a filter.
ALL = "All"

AIRCRAFT_COLUMNS = [
    "icao24",
    "callsign",
    "origin_country",
    "longitude",
    "latitude",
    "baro_altitude",
    "velocity",
    "ingestion_time",
]


def latest_ingestion_time(positions: DataFrame) -> Column:
    """Return the latest `ingestion_time` as a scalar subquery whose value Spark pushes down into scans."""
    return positions.agg(F.max("ingestion_time")).scalar()


def get_latest_snapshot(positions: DataFrame) -> DataFrame:
    """Return the rows with the latest `ingestion_time`."""
    return positions.filter(col("ingestion_time") == latest_ingestion_time(positions))


def build_selection_filters(country: str = ALL, callsign: str = ALL) -> dict[str, str]:
    """Map each filter column to its selected value, omitting selectors set to `ALL`."""
    return {
        column: value
        for column, value in (("origin_country", country), ("callsign", callsign))
        if value != ALL
    }


def filter_by_selection(
    positions: DataFrame, country: str = ALL, callsign: str = ALL
) -> DataFrame:
    """Filter by country of origin and callsign. Both are treated as literals, never as SQL."""
    for column, value in build_selection_filters(country, callsign).items():
        # The equality predicate is pushed down. A database may ignore padding or case, so recheck it in Spark.
        positions = positions.filter(
            (col(column) == value) & array_contains(array(column), value)
        )
    return positions


def get_selection_history(
    positions: DataFrame, country: str = ALL, callsign: str = ALL
) -> DataFrame:
    """Return the rows matching the selection, ordered by `sort_by_address`."""
    filtered = filter_by_selection(positions, country, callsign)
    if (country, callsign) != (ALL, ALL):
        # A sort reads its input twice, first to sample it. Shuffle first so only the filtered rows are reread.
        filtered = filtered.hint("rebalance")
    return sort_by_address(filtered)


def latest_per_aircraft(positions: DataFrame) -> DataFrame:
    """Return the map table's columns from the latest row per ICAO address. Ties go to the greatest row."""
    return get_max_row_per_key(
        positions.select(*AIRCRAFT_COLUMNS), ["icao24"], ["ingestion_time"]
    )


def sort_by_address(df: DataFrame) -> DataFrame:
    """Sort rows by ICAO address, nulls last, as listed on the map dashboard.

    Time and position are secondary sort keys so Spark can split a skewed, shared address across range partitions.
    """
    return df.orderBy(
        asc_nulls_last("icao24"), "ingestion_time", "latitude", "longitude"
    )


def get_top_countries(positions: DataFrame, limit: int = 20) -> DataFrame:
    """Return the countries of origin with the most distinct aircraft."""
    return (
        positions.filter("origin_country IS NOT NULL")
        .groupBy(col("origin_country").alias("pays_origine"))
        .agg(count_distinct("icao24").alias("nombre_avions"))
        .orderBy(desc("nombre_avions"), "pays_origine")
        .limit(limit)
    )


def get_country_choices(positions: DataFrame) -> DataFrame:
    """Return the distinct countries of origin, sorted with null last."""
    return (
        positions.select("origin_country")
        .distinct()
        .orderBy(asc_nulls_last("origin_country"))
    )


def get_callsign_choices(positions: DataFrame) -> DataFrame:
    """Return the sorted distinct callsigns, untrimmed because `filter_by_selection` matches them exactly."""
    return (
        positions.select("callsign")
        .filter("callsign IS NOT NULL")
        .distinct()
        .orderBy("callsign")
    )


def aircraft_per_minute(positions: DataFrame) -> DataFrame:
    """Count distinct aircraft per minute, omitting minutes with no rows."""
    minute = period_start("ingestion_time", MINUTE).alias("time_bucket")
    return positions.groupBy(minute).agg(count_distinct("icao24").alias("nb_avions"))


def compute_on_ground_percentage(positions: DataFrame) -> DataFrame:
    """Compute the percentage of rows where `on_ground` is true, treating null as false."""
    return positions.agg(
        try_divide(100.0 * count_if("on_ground"), count("*")).alias(
            "avg_onground_ratio"
        )
    )


def count_airport_rows_by(airports: DataFrame, column: str) -> DataFrame:
    """Count airport rows by `column`, largest group first, including duplicates from repeated polls."""
    counts = airports.groupBy(column).agg(count("*").alias("total_airports"))
    return counts.orderBy(desc("total_airports"), asc_nulls_last(column))


def compute_top_country_shares(airports: DataFrame, limit: int = 8) -> DataFrame:
    """Return the top countries by airport row count, each with its share of their combined total."""
    top_countries = count_airport_rows_by(airports, "country").limit(limit)
    total = top_countries.agg(F.sum("total_airports")).scalar()
    return top_countries.withColumn("share", col("total_airports") / total)
