"""Bounded-size HyperLogLog sketches for approximate distinct aircraft counts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from skytally.functions.clock import HOUR, period_start

# A HyperLogLog sketch of 2**14 registers takes at most 16 kB and has a standard error of 0.8 percent.
_REGISTER_BITS = 14


def aircraft_sketch() -> Column:
    """Return an aggregate expression that builds a sketch of a group's distinct addresses."""
    # The sketch ignores empty strings, so add a prefix to count them like any other address.
    return hll_sketch_agg(concat(lit("#"), "icao24"), _REGISTER_BITS)


def build_hourly_summaries(positions: DataFrame) -> DataFrame:
    """Aggregate a `reports` count and an aircraft `sketch` per hour and origin country."""
    return (
        positions.filter("icao24 IS NOT NULL")
        .groupBy(period_start("ingestion_time", HOUR).alias("hour"), "origin_country")
        .agg(count("*").alias("reports"), aircraft_sketch().alias("sketch"))
    )


def estimate_rollups(summaries: DataFrame) -> DataFrame:
    """Return report counts and estimated distinct aircraft per hour, per country and in total."""
    level = when(grouping("hour") == 0, "hour").when(
        grouping("origin_country") == 0, "country"
    )
    return (
        summaries.groupingSets(
            [["hour"], ["origin_country"], []], "hour", "origin_country"
        )
        .agg(level.otherwise("total").alias("level"), *_merged_summary_metrics())
        .select("level", "hour", "origin_country", "reports", "aircraft")
    )


def estimate_traffic(
    summaries: DataFrame,
    countries: Sequence[str] | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return the report count and estimated distinct aircraft for `countries` and hours in [`since`, `until`)."""
    if countries is not None:
        summaries = summaries.filter(col("origin_country").isin(list(countries)))
    if since is not None:
        summaries = summaries.filter(col("hour") >= since)
    if until is not None:
        summaries = summaries.filter(col("hour") < until)
    return summaries.agg(*_merged_summary_metrics()).fillna(0)


def _merged_summary_metrics() -> list[Column]:
    return [
        F.sum("reports").alias("reports"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("aircraft"),
    ]
