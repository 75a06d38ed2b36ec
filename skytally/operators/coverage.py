"""Completeness metrics for position ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if

from skytally.functions.clock import HOUR, period_start, seconds_between, utc_date
from skytally.operators.sequences import with_previous


def count_per_snapshot(positions: DataFrame) -> DataFrame:
    """Count rows and distinct aircraft per snapshot."""
    snapshots = positions.groupBy("ingestion_time")
    return snapshots.agg(
        count("*").alias("row_count"), count_distinct("icao24").alias("aircraft")
    )


def count_per_hour(positions: DataFrame) -> DataFrame:
    """Count rows, distinct aircraft and rows with both coordinates per hour."""
    return (
        positions.groupBy(period_start("ingestion_time", HOUR).alias("hour"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("icao24").alias("aircraft"),
            count_if(col("latitude").isNotNull() & col("longitude").isNotNull()).alias(
                "located"
            ),
        )
        .select(
            "hour",
            utc_date("hour").alias("ingestion_date"),
            "row_count",
            "aircraft",
            "located",
        )
    )


def find_outages(positions: DataFrame, threshold_seconds: float = 60) -> DataFrame:
    """Return gaps longer than `threshold_seconds` between consecutive snapshots, with both snapshots' row counts."""
    snapshots = positions.groupBy("ingestion_time").agg(count("*").alias("row_count"))
    gaps = with_previous(snapshots, [], "ingestion_time").select(
        col("previous.ingestion_time").alias("gap_start"),
        col("ingestion_time").alias("gap_end"),
        seconds_between("previous.ingestion_time", "ingestion_time").alias(
            "gap_seconds"
        ),
        col("previous.row_count").alias("rows_before"),
        col("row_count").alias("rows_after"),
    )
    return gaps.filter(col("gap_seconds") > threshold_seconds)
