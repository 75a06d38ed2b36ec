"""Streaming jobs. Each replays a stored table until all available data is processed, then returns its result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.sources.store import read_table
from skytally.streaming import aggregates, alerts, loads, revised, watermarked
from skytally.streaming.replay import replay_table


def live_indicators_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline: decode, clean, add the continent, and maintain indicators per minute and country."""
    countries = read_table(spark, data_dir, "countries")
    store = replay_table(
        spark,
        data_dir,
        "position_messages",
        revised.start_live_indicators,
        output,
        countries=countries,
    )
    return store.read("live_indicators")


def stream_aircraft_per_minute(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain exact aircraft counts per minute, updating them when late data arrives."""
    store = replay_table(
        spark, data_dir, "positions", revised.start_aircraft_per_minute, output
    )
    return store.read("aircraft_per_minute")


def stream_aircraft_per_minute_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain approximate aircraft counts per minute, with memory usage independent of fleet size."""
    store = replay_table(
        spark, data_dir, "positions", aggregates.start_aircraft_estimates, output
    )
    return store.read("aircraft_estimates")


def stream_closed_minutes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lateness: str = "10 minutes",
) -> DataFrame:
    """Append a final, exact aircraft count for each minute once the watermark has passed it."""
    store = replay_table(
        spark,
        data_dir,
        "positions",
        watermarked.start_closed_minutes,
        output,
        lateness=lateness,
    )
    return store.read("closed_minutes")


def stream_latest_per_aircraft(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest report per aircraft for the live map."""
    store = replay_table(
        spark, data_dir, "positions", aggregates.start_latest_per_aircraft, output
    )
    return store.read("latest_per_aircraft")


def stream_positions_enriched(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each incoming state's source, address and coordinates, enriched with registration, model and category."""
    aircraft_refs = read_table(spark, data_dir, "aircraft_refs")
    store = replay_table(
        spark,
        data_dir,
        "position_messages",
        loads.start_enriched_load,
        output,
        aircraft_refs=aircraft_refs,
    )
    return store.read("enriched_states").select(
        "message_id",
        "state_index",
        "icao24",
        "longitude",
        "latitude",
        "registration",
        "model",
        "category",
    )


def stream_report_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate position reports repeated across polls and resent messages."""
    return replay_table(
        spark, data_dir, "position_messages", revised.start_report_dedup, output
    ).read("reports")


def stream_speed_by_zone(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the mean speed per zone over a ten-minute sliding window."""
    return replay_table(
        spark, data_dir, "positions", aggregates.start_speed_by_zone, output
    ).read("speed_by_zone")


def stream_contact_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each aircraft's reports into periods of continuous contact, and flag closed sessions."""
    return replay_table(
        spark, data_dir, "positions", revised.start_contact_sessions, output
    ).read("contact_sessions")


def stream_altitude_jump_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit alerts for physically impossible rates of altitude change."""
    return replay_table(
        spark, data_dir, "positions", alerts.start_altitude_alerts, output
    ).read("altitude_alerts")


def stream_emergency_to_ground(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each emergency signal to the aircraft's next on-ground report within one hour, if any."""
    store = replay_table(
        spark, data_dir, "positions", revised.start_emergency_landings, output
    )
    return store.read("emergency_landings")


def stream_feed_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the position feed's volume, unusable response count and latency per minute."""
    store = replay_table(
        spark, data_dir, "position_messages", aggregates.start_feed_health, output
    )
    return store.read("feed_health")
