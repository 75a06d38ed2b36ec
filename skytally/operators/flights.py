"""Derive flight legs, take-offs, landings, emergencies and altitude jumps from each aircraft's position history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    last,
    lit,
    struct,
    when,
)

from skytally.functions.clock import HOUR, seconds_between
from skytally.functions.geo import distance_km, has_valid_coordinates
from skytally.functions.values import (
    EMERGENCY_SQUAWKS,
    finite_or_null,
    is_airborne,
    is_finite,
    trim_to_null,
)
from skytally.operators.sequences import (
    number_sessions,
    session_slot,
    span_bounds,
    steps,
    with_overlapping_slices,
    with_previous,
)
from skytally.operators.tracks import CONTACT_GAP_SECONDS
from skytally.workspace import materialize

_LEG_KEYS = ["icao24", "leg_no"]


def build_legs(positions: DataFrame, max_gap: int = CONTACT_GAP_SECONDS) -> DataFrame:
    """Sessionise each address's reports into legs, splitting at gaps over `max_gap` seconds, and summarise each leg.

    Reports are pre-aggregated by time slot, and only those aggregates are merged into legs.
    """
    reports = positions.filter("icao24 IS NOT NULL")
    slots = materialize(
        number_sessions(
            _summarize_leg_slots(reports, max_gap), ["icao24"], max_gap, "leg_no"
        )
    )
    preceding_window = (
        Window.partitionBy(*_LEG_KEYS)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    between_slots_km = coalesce(distance_km("came_from", "first_point"), lit(0.0))
    leg_metrics = (
        slots.withColumn(
            "came_from", last("last_point", ignorenulls=True).over(preceding_window)
        )
        .groupBy(*_LEG_KEYS)
        .agg(
            *span_bounds("first_seen", "last_seen"),
            F.sum("snapshots").alias("snapshots"),
            F.max("max_altitude").alias("max_altitude"),
            F.sum(col("distance_km") + between_slots_km).alias("distance_km"),
        )
    )
    legs = leg_metrics.join(
        _get_most_common_callsigns(reports, slots, max_gap), _LEG_KEYS, "left"
    )
    return legs.select(
        *_LEG_KEYS,
        "first_seen",
        "last_seen",
        "snapshots",
        "max_altitude",
        "callsign",
        "distance_km",
    )


def detect_takeoffs_and_landings(
    positions: DataFrame, max_gap: int = CONTACT_GAP_SECONDS
) -> DataFrame:
    """Emit a `takeoff` or `landing` event when `on_ground` changes between consecutive snapshots of a contact session."""
    ground_flags = (
        positions.filter("icao24 IS NOT NULL AND on_ground IS NOT NULL")
        .groupBy("icao24", "ingestion_time")
        .agg(bool_or("on_ground").alias("on_ground"))
    )
    return (
        steps(ground_flags, ["icao24"], "ingestion_time", max_gap)
        .filter("on_ground != previous.on_ground")
        .select(
            "icao24",
            col("ingestion_time").alias("event_time"),
            col("previous.ingestion_time").alias("previous_time"),
            when(col("on_ground"), "landing").otherwise("takeoff").alias("event"),
        )
    )


def detect_emergencies(positions: DataFrame, max_gap: int = 600) -> DataFrame:
    """Return the periods during which an address kept transmitting the same emergency squawk."""
    keys = ["icao24", "squawk"]
    slots = (
        positions.filter(
            col("squawk").isin(*EMERGENCY_SQUAWKS) & col("icao24").isNotNull()
        )
        .groupBy(*keys, session_slot("ingestion_time", max_gap))
        .agg(
            *span_bounds("ingestion_time"),
            count_distinct("ingestion_time").alias("snapshots"),
            F.min(finite_or_null("baro_altitude")).alias("min_altitude"),
        )
    )
    return (
        number_sessions(slots, keys, max_gap, "episode")
        .groupBy(*keys, "episode")
        .agg(
            F.min("first_seen").alias("started"),
            F.max("last_seen").alias("ended"),
            F.sum("snapshots").alias("snapshots"),
            F.min("min_altitude").alias("min_altitude"),
        )
        .drop("episode")
    )


def build_contact_spans(
    positions: DataFrame, max_gap: int = CONTACT_GAP_SECONDS
) -> DataFrame:
    """Build one contact span with report counts per address and time slot, as input to `merge_contact_spans`."""
    return (
        positions.filter("icao24 IS NOT NULL")
        .groupBy("icao24", session_slot("ingestion_time", max_gap))
        .agg(
            *span_bounds("ingestion_time"),
            count("*").alias("reports"),
            count_if(is_airborne()).alias("airborne_reports"),
        )
        .drop("slot")
    )


def merge_contact_spans(
    spans: DataFrame, max_gap: int = CONTACT_GAP_SECONDS
) -> DataFrame:
    """Merge spans into sessions. Sessions are also spans, so earlier results can be merged incrementally with new spans."""
    return (
        number_sessions(spans, ["icao24"], max_gap, "session")
        .groupBy("icao24", "session")
        .agg(
            *span_bounds("first_seen", "last_seen"),
            F.sum("reports").alias("reports"),
            F.sum("airborne_reports").alias("airborne_reports"),
        )
        .drop("session")
    )


def altitude_readings(positions: DataFrame) -> DataFrame:
    """Return the maximum finite `baro_altitude` for each address and snapshot."""
    return _get_max_altitude_per_snapshot(
        positions.filter(is_finite("baro_altitude") & col("icao24").isNotNull())
    )


def with_previous_altitude(readings: DataFrame) -> DataFrame:
    """Return each address's `altitude` at each `alert_time`, along with its `previous_altitude` and `previous_time`."""
    return with_previous(
        _get_max_altitude_per_snapshot(readings), ["icao24"], "ingestion_time"
    ).select(
        "icao24",
        col("ingestion_time").alias("alert_time"),
        col("previous.ingestion_time").alias("previous_time"),
        col("baro_altitude").alias("altitude"),
        col("previous.baro_altitude").alias("previous_altitude"),
    )


def is_altitude_jump(min_change_m: float, max_rate: float) -> Column:
    """Check whether the change in a `with_previous_altitude` row exceeds both `min_change_m` and `max_rate` (m/s)."""
    change = F.abs(col("altitude") - col("previous_altitude"))
    return (change > min_change_m) & (
        change > max_rate * seconds_between("previous_time", "alert_time")
    )


def get_emergency_and_ground_reports(positions: DataFrame) -> DataFrame:
    """Return airborne emergency reports with their `squawk`, and ground reports with a null `squawk`."""
    is_emergency = is_airborne() & col("squawk").isin(*EMERGENCY_SQUAWKS)
    reports = positions.filter(
        col("icao24").isNotNull() & (col("on_ground") | is_emergency)
    )
    return reports.select(
        "icao24", "ingestion_time", when(is_emergency, col("squawk")).alias("squawk")
    )


def match_emergencies_to_ground_reports(
    reports: DataFrame, max_wait: int = HOUR
) -> DataFrame:
    """Match each emergency from `get_emergency_and_ground_reports` to the next ground report within `max_wait` seconds."""
    flagged_reports = reports.distinct().withColumn("on_ground", col("squawk").isNull())
    return (
        with_next_ground_time(
            with_overlapping_slices(flagged_reports, "ingestion_time", after=max_wait),
            max_wait,
        )
        .filter("_own AND NOT on_ground")
        .select(
            "icao24",
            col("ingestion_time").alias("signal_time"),
            "squawk",
            "ground_time",
        )
    )


def with_next_ground_time(sliced_reports: DataFrame, max_wait: int) -> DataFrame:
    """Add `ground_time` to airborne rows: the time of the address's next ground report within `max_wait` seconds.

    The input must be split into overlapping time slices that extend `max_wait` seconds past the end of each slice.
    """
    # Airborne rows sort first on tied timestamps, so their window frame includes only strictly later ground rows.
    lookahead_window = (
        Window.partitionBy("icao24", "_slice")
        .orderBy(desc("ingestion_time"), "on_ground")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_ground_time = F.min(when(col("on_ground"), col("ingestion_time"))).over(
        lookahead_window
    )
    ground_time_in_range = when(
        seconds_between("ingestion_time", "ground_time") <= max_wait, col("ground_time")
    )
    return sliced_reports.withColumn("ground_time", next_ground_time).withColumn(
        "ground_time", ground_time_in_range
    )


def _get_max_altitude_per_snapshot(readings: DataFrame) -> DataFrame:
    return readings.groupBy("icao24", "ingestion_time").agg(
        F.max("baro_altitude").alias("baro_altitude")
    )


def _summarize_leg_slots(reports: DataFrame, max_gap: int) -> DataFrame:
    """Compute the time range, maximum altitude, endpoints and distance flown for each address and time slot."""
    snapshots = reports.groupBy("icao24", "ingestion_time").agg(
        F.min(
            when(
                has_valid_coordinates(),
                struct("ingestion_time", "latitude", "longitude"),
            )
        ).alias("point"),
        F.max(finite_or_null("baro_altitude")).alias("altitude"),
    )
    preceding_window = (
        Window.partitionBy("icao24", "slot")
        .orderBy("ingestion_time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        snapshots.select("*", session_slot("ingestion_time", max_gap))
        .withColumn("previous", last("point", ignorenulls=True).over(preceding_window))
        .groupBy("icao24", "slot")
        .agg(
            *span_bounds("ingestion_time"),
            count("*").alias("snapshots"),
            F.max("altitude").alias("max_altitude"),
            F.min("point").alias("first_point"),
            F.max("point").alias("last_point"),
            coalesce(F.sum(distance_km("previous", "point")), lit(0.0)).alias(
                "distance_km"
            ),
        )
    )


def _get_most_common_callsigns(
    reports: DataFrame, slots: DataFrame, max_gap: int
) -> DataFrame:
    """Return the callsign that appears in the most snapshots of each leg, breaking ties lexicographically."""
    most_common_callsign = F.min(struct(-col("seen"), "callsign"))["callsign"]
    return (
        reports.select(
            "icao24", "ingestion_time", trim_to_null("callsign").alias("callsign")
        )
        .filter("callsign IS NOT NULL")
        .groupBy("icao24", session_slot("ingestion_time", max_gap), "callsign")
        .agg(count_distinct("ingestion_time").alias("seen"))
        .join(slots.select("slot", *_LEG_KEYS), ["icao24", "slot"])
        .groupBy(*_LEG_KEYS, "callsign")
        .agg(F.sum("seen").alias("seen"))
        .groupBy(*_LEG_KEYS)
        .agg(most_common_callsign.alias("callsign"))
    )
