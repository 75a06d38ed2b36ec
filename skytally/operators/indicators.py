"""Compute traffic indicators: active flight counts, speed statistics and altitude anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    grouping_id,
    least,
    lit,
    percentile_approx,
    sequence,
    try_divide,
    when,
)

from skytally.functions.clock import HOUR, MINUTE, period_start, add_seconds
from skytally.functions.values import finite_or_null, is_airborne, is_finite
from skytally.operators.lookup import Lookup
from skytally.operators.panels import get_latest_snapshot

ALTITUDE_MISMATCH_M = 300.0

_MOVING_MEAN_MINUTES = 5
_SPEED_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 2000


def build_continent_lookup(countries: DataFrame) -> Lookup:
    """Build an `origin_country` to `continent` lookup."""
    by_country = countries.groupBy(col("country_name").alias("origin_country"))
    return Lookup(
        by_country.agg(F.min("continent").alias("continent")),
        ["origin_country"],
        [countries],
    )


def count_active_by_country(positions: DataFrame) -> DataFrame:
    """Count airborne aircraft in the latest snapshot by country of origin."""
    airborne = get_latest_snapshot(positions).filter(
        is_airborne() & col("icao24").isNotNull()
    )
    return airborne.groupBy("origin_country").agg(_active_flight_count())


def count_active_total(positions: DataFrame) -> DataFrame:
    """Return the latest snapshot's timestamp and airborne aircraft count."""
    return get_latest_snapshot(positions).agg(
        F.max("ingestion_time").alias("snapshot_time"), _active_flight_count()
    )


def has_altitude_mismatch(threshold_m: float = ALTITUDE_MISMATCH_M) -> Column:
    """Check whether the barometric and geometric altitudes differ by more than `threshold_m`."""
    return (
        F.abs(finite_or_null("baro_altitude") - finite_or_null("geo_altitude"))
        > threshold_m
    )


def find_altitude_anomalies(
    positions: DataFrame,
    max_mismatch_m: float,
    max_ground_altitude_m: float,
    min_altitude_m: float,
) -> DataFrame:
    """Return one row per position and violated altitude rule, with the rule name in `reason`."""
    baro = finite_or_null("baro_altitude")
    geo = finite_or_null("geo_altitude")
    has_mismatch = has_altitude_mismatch(max_mismatch_m)
    is_high_on_ground = col("on_ground") & (baro > max_ground_altitude_m)
    is_below_floor = least(baro, geo) < min_altitude_m
    reasons = array(
        when(has_mismatch, "baro_geo_mismatch"),
        when(is_high_on_ground, "high_on_ground"),
        when(is_below_floor, "below_floor"),
    )
    return (
        positions.filter(has_mismatch | is_high_on_ground | is_below_floor)
        .withColumn("reason", explode(reasons))
        .filter("reason IS NOT NULL")
    )


def summarize_recent_minutes(positions: DataFrame, minutes: int = 60) -> DataFrame:
    """Compute aircraft counts, active flights and mean airborne speeds for each recent minute, including empty ones."""
    lookback_minutes = _MOVING_MEAN_MINUTES - 1
    last_minute = period_start(F.max("ingestion_time"), MINUTE)
    start_time = positions.agg(
        add_seconds(last_minute, -MINUTE * (minutes + lookback_minutes - 1))
    ).scalar()
    per_minute = (
        positions.filter(col("ingestion_time") >= start_time)
        .groupBy(period_start("ingestion_time", MINUTE).alias("minute"), "icao24")
        .agg(
            bool_or(is_airborne()).alias("flew"),
            *_speed_sum_and_count(_airborne_speed()),
        )
        .groupBy("minute")
        .agg(
            count("icao24").alias("aircraft"),
            count(when(col("flew"), col("icao24"))).alias("active_flights"),
            *_sum_columns("speed_sum", "speeds"),
        )
    )
    # Each minute also contributes to the moving average of the following minutes.
    contributions = per_minute.withColumn(
        "age", explode(sequence(lit(0), lit(lookback_minutes)))
    )
    contributions = contributions.withColumn(
        "time_bucket", add_seconds("minute", MINUTE * col("age"))
    )
    time_spine = positions.sparkSession.range(
        lookback_minutes, lookback_minutes + minutes, numPartitions=1
    ).select(
        add_seconds(start_time, MINUTE * col("id")).alias("time_bucket"),
        lit(True).alias("shown"),
    )

    def sum_current_minute(column: str) -> Column:
        return F.sum(when(col("age") == 0, col(column)).otherwise(0))

    return (
        contributions.unionByName(time_spine, allowMissingColumns=True)
        .groupBy("time_bucket")
        .agg(
            sum_current_minute("aircraft").alias("aircraft"),
            sum_current_minute("active_flights").alias("active_flights"),
            try_divide(
                sum_current_minute("speed_sum"), sum_current_minute("speeds")
            ).alias("avg_velocity"),
            try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_velocity_5min"),
            bool_or("shown").alias("shown"),
        )
        .filter("shown AND time_bucket IS NOT NULL")
        .drop("shown")
    )


def rollup_by_continent(positions: DataFrame, countries: DataFrame) -> DataFrame:
    """Roll up traffic by country, continent and grand total. `level` distinguishes subtotals from null groups."""
    # Pre-aggregate to one row per country and aircraft to reduce the input to the join and the three-level rollup.
    per_aircraft = positions.groupBy("origin_country", "icao24").agg(
        count("*").alias("reports"),
        count_if("on_ground").alias("on_ground"),
        *_speed_sum_and_count(finite_or_null("velocity")),
    )
    level = (
        when(grouping_id() == 0, "country")
        .when(grouping_id() == 1, "continent")
        .otherwise("total")
    )
    return (
        build_continent_lookup(countries)
        .join(per_aircraft)
        .rollup("continent", "origin_country")
        .agg(
            level.alias("level"),
            F.sum("reports").alias("reports"),
            count_distinct("icao24").alias("aircraft"),
            (100.0 * F.sum("on_ground") / F.sum("reports")).alias("on_ground_pct"),
            try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_velocity"),
        )
        .select(
            "level",
            "continent",
            "origin_country",
            "reports",
            "aircraft",
            "on_ground_pct",
            "avg_velocity",
        )
    )


def compute_minute_indicators(
    clean_positions: DataFrame, continent_lookup: Lookup
) -> DataFrame:
    """Compute report counts, active flights, mean airborne speed and altitude conflicts per minute and country."""
    metrics = clean_positions.groupBy(
        period_start("ingestion_time", MINUTE).alias("minute"), "origin_country"
    ).agg(
        count("*").alias("reports"),
        _active_flight_count(),
        avg(_airborne_speed()).alias("avg_velocity"),
        count_if(has_altitude_mismatch()).alias("altitude_conflicts"),
    )
    return continent_lookup.join(metrics).select(
        "minute",
        "origin_country",
        "continent",
        "reports",
        "active_flights",
        "avg_velocity",
        "altitude_conflicts",
    )


def compute_hourly_totals(positions: DataFrame) -> DataFrame:
    """Compute sums and counts per hour and country. Unlike averages, these are additive and can be merged later."""
    return positions.groupBy(
        period_start("ingestion_time", HOUR).alias("hour"), "origin_country"
    ).agg(
        count("*").alias("reports"),
        count_if("on_ground").alias("on_ground_reports"),
        *_speed_sum_and_count(finite_or_null("velocity")),
        F.max("ingestion_time").alias("last_seen"),
    )


def add_hourly_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two `compute_hourly_totals` results into combined totals."""
    return (
        left.unionByName(right)
        .groupBy("hour", "origin_country")
        .agg(
            *_sum_columns("reports", "on_ground_reports", "speed_sum", "speeds"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def compute_hourly_metrics(totals: DataFrame) -> DataFrame:
    """Replace the speed sum and count from `compute_hourly_totals` with the mean speed."""
    avg_velocity = try_divide("speed_sum", "speeds").alias("avg_velocity")
    return totals.select(
        "hour",
        "origin_country",
        "reports",
        "on_ground_reports",
        avg_velocity,
        "last_seen",
    )


def compute_speed_quantiles(
    positions: DataFrame, band_m: int = 1000, ceiling_m: int = 20_000
) -> DataFrame:
    """Compute four approximate airborne speed quantiles per altitude band, with a relative rank error of at most 0.0005."""
    altitude = col("baro_altitude")
    airborne = positions.filter(
        is_airborne() & is_finite("velocity") & (altitude >= 0) & (altitude < ceiling_m)
    )
    quantiles = percentile_approx(
        "velocity", list(_SPEED_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return airborne.groupBy((floor(altitude / band_m) * band_m).alias("band_m")).agg(
        count("*").alias("reports"),
        *(quantiles[index].alias(name) for index, name in enumerate(_SPEED_QUANTILES)),
    )


def find_frequent_values(
    positions: DataFrame, columns: list[str], min_share: float
) -> DataFrame:
    """Return `field`, `value` and `reports` for values that occur in more than `min_share` of all rows.

    Exact counts are cheap because identifiers repeat so often that map-side aggregation leaves little to shuffle.
    """
    values = (
        positions.select(*columns)
        .unpivot([], columns, "field", "value")
        .filter("value IS NOT NULL")
    )
    counts = values.groupBy("field", "value").agg(count("*").alias("reports"))
    return counts.filter(
        col("reports") > min_share * positions.agg(count("*")).scalar()
    )


def _active_flight_count() -> Column:
    return count_distinct(when(is_airborne(), col("icao24"))).alias("active_flights")


def _airborne_speed() -> Column:
    return when(is_airborne(), finite_or_null("velocity"))


def _speed_sum_and_count(speed: Column) -> list[Column]:
    """Return the sum and count aggregates needed to compute a mean speed."""
    return [F.sum(speed).alias("speed_sum"), count(speed).alias("speeds")]


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
