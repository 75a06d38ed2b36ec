"""Validate and downsample stored positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    rank,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from skytally.functions.clock import HOUR, MINUTE, period_index
from skytally.functions.values import normalise_address, trim_to_null


def validate_positions(positions: DataFrame) -> DataFrame:
    """Normalise the ICAO address and callsign, and add a rejection `reason` (null for valid rows)."""

    def is_null_or_out_of_range(name: str, limit: int) -> Column:
        return col(name).isNull() | ~col(name).between(-limit, limit)

    reason = (
        when(col("icao24").isNull(), "no_address")
        .when(is_null_or_out_of_range("latitude", 90), "bad_latitude")
        .when(is_null_or_out_of_range("longitude", 180), "bad_longitude")
    )
    return positions.withColumns(
        {"icao24": normalise_address(), "callsign": trim_to_null("callsign")}
    ).withColumn("reason", reason)


def get_valid_positions(positions: DataFrame) -> DataFrame:
    """Return normalised rows with an ICAO address and valid coordinates. Duplicates are kept."""
    return validate_positions(positions).filter("reason IS NULL").drop("reason")


def get_rejected_positions(positions: DataFrame) -> DataFrame:
    """Return rows that fail validation, with their rejection `reason`."""
    return validate_positions(positions).filter("reason IS NOT NULL")


def retention_cutoff(latest_time: Column, full_hours: int = 1) -> Column:
    """Return the start of full-resolution retention: `latest_time` truncated to the hour, minus `full_hours`."""
    return timestamp_seconds((period_index(latest_time, HOUR) - full_hours) * HOUR)


def downsample_history(
    positions: DataFrame, cutoff: Column, interval_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Downsample data before `cutoff` to the distinct rows of each aircraft's latest snapshot per interval.

    Rows at or after `cutoff` are kept unchanged.
    """
    history = positions.filter(
        (col("ingestion_time") < cutoff) & col("icao24").isNotNull()
    ).withColumns(
        {
            "_interval": period_index("ingestion_time", interval_seconds),
            "_input": spark_partition_id(),
        }
    )
    # Downsampling each input partition first drops most rows before the shuffle, and avoids skew by keeping
    # heavily duplicated rows spread out until they are deduplicated.
    candidates = (
        _keep_latest_snapshot(history, ["icao24", "_interval", "_input"])
        .drop("_input")
        .distinct()
    )
    downsampled = _keep_latest_snapshot(candidates, ["icao24", "_interval"]).drop(
        "_interval"
    )
    return positions.filter(col("ingestion_time") >= cutoff).unionByName(downsampled)


def _keep_latest_snapshot(df: DataFrame, keys: list[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(desc("ingestion_time"))
    return df.withColumn("_rank", rank().over(window)).filter("_rank = 1").drop("_rank")
