"""Aircraft tracks: track points, map polylines, resampling and position jump detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sign,
    sort_array,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from skytally.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    period_start,
    seconds_between,
)
from skytally.functions.geo import distance_km, has_valid_coordinates
from skytally.functions.values import trim_to_null
from skytally.operators.panels import latest_ingestion_time
from skytally.operators.sequences import span_bounds, steps, with_previous

# A longer gap between reports ends an aircraft's contact session and its current flight.
CONTACT_GAP_SECONDS = 900


def get_sightings(positions: DataFrame) -> DataFrame:
    """Return rows with a non-null ICAO address and valid coordinates."""
    return positions.filter(has_valid_coordinates() & col("icao24").isNotNull())


def get_track_points(positions: DataFrame) -> DataFrame:
    """Deduplicate to one point per ICAO address and snapshot, keeping the lowest latitude, then longitude.

    This caps the points per address at the number of snapshots, even if many aircraft share the address.
    """
    return (
        get_sightings(positions)
        .groupBy("icao24", "ingestion_time")
        .agg(F.min(struct("latitude", "longitude")).alias("point"))
        .select("icao24", "ingestion_time", "point.*")
    )


def build_hourly_lines(positions: DataFrame) -> DataFrame:
    """Build time-ordered longitude and latitude arrays per address and hour, with at most one entry per snapshot."""
    return (
        get_track_points(positions)
        .groupBy("icao24", period_start("ingestion_time", HOUR).alias("hour"))
        .agg(
            count("*").alias("n_points"),
            *span_bounds("ingestion_time"),
            sort_array(
                collect_list(struct("ingestion_time", "longitude", "latitude"))
            ).alias("points"),
        )
        .withColumns(
            {"longitudes": col("points.longitude"), "latitudes": col("points.latitude")}
        )
        .drop("points")
    )


def get_last_known_state(positions: DataFrame) -> DataFrame:
    """Return the first and last seen times and the latest valid position and callsign for each ICAO address.

    The position and callsign may come from different rows.
    """
    # Negate the timestamp so that min() picks the latest row, breaking ties by the smallest remaining fields.
    negated_time = (-unix_micros("ingestion_time")).alias("age")
    latest_position = F.min(
        when(
            has_valid_coordinates(),
            struct(negated_time, "latitude", "longitude", "ingestion_time"),
        )
    )
    latest_callsign = F.min(
        when(col("callsign").isNotNull(), struct(negated_time, "callsign"))
    )
    return (
        positions.filter("icao24 IS NOT NULL")
        .withColumn("callsign", trim_to_null("callsign"))
        .groupBy("icao24")
        .agg(
            *span_bounds("ingestion_time"),
            latest_position.alias("placed"),
            latest_callsign.alias("named"),
        )
        .select(
            "icao24",
            "first_seen",
            "last_seen",
            seconds_between("last_seen", latest_ingestion_time(positions)).alias(
                "silent_seconds"
            ),
            col("placed.ingestion_time").alias("position_time"),
            "placed.latitude",
            "placed.longitude",
            "named.callsign",
        )
    )


def detect_position_jumps(
    positions: DataFrame, min_km: float = 20.0, max_speed: float = 700.0
) -> DataFrame:
    """Find consecutive points more than `min_km` apart whose implied speed exceeds `max_speed` (m/s)."""
    pairs = with_previous(
        get_track_points(positions), ["icao24"], "ingestion_time"
    ).select(
        "icao24",
        col("ingestion_time").alias("to_time"),
        col("previous.ingestion_time").alias("from_time"),
        distance_km("previous").alias("distance_km"),
    )
    speed = try_divide(
        col("distance_km") * 1000, seconds_between("from_time", "to_time")
    )
    return (
        pairs.filter(col("distance_km") > min_km)
        .withColumn("speed", speed)
        .filter(col("speed") > max_speed)
    )


def resample_tracks(
    positions: DataFrame, step_seconds: int = MINUTE, max_gap: int = 300
) -> DataFrame:
    """Linearly interpolate each track at fixed intervals, taking the shortest path across the antimeridian."""
    step_micros = lit(step_seconds * MICROS_PER_SECOND).cast("bigint")
    start_micros = unix_micros("previous.ingestion_time")
    end_micros = unix_micros("ingestion_time")
    first_sample_micros = start_micros + pmod(-start_micros, step_micros)
    fraction = (col("tick") - start_micros) / (end_micros - start_micros)

    lat_delta = col("latitude") - col("previous.latitude")
    lon_delta = col("longitude") - col("previous.longitude")
    wrapped_lon_delta = when(
        F.abs(lon_delta) > 180, lon_delta - 360 * sign(lon_delta)
    ).otherwise(lon_delta)
    return (
        steps(get_track_points(positions), ["icao24"], "ingestion_time", max_gap)
        .filter(first_sample_micros < end_micros)
        .withColumn(
            "tick", explode(sequence(first_sample_micros, end_micros - 1, step_micros))
        )
        .select(
            "icao24",
            timestamp_micros("tick").alias("minute"),
            (col("previous.latitude") + fraction * lat_delta).alias("latitude"),
            _wrap_longitude(
                col("previous.longitude") + fraction * wrapped_lon_delta
            ).alias("longitude"),
        )
    )


def _wrap_longitude(longitude: Column) -> Column:
    """Normalize a longitude to [-180, 180). The input must be at most 360 degrees out of range."""
    return longitude + when(longitude >= 180, -360).when(
        longitude < -180, 360
    ).otherwise(0)
