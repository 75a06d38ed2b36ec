"""Streaming aggregations whose state fits in Spark's state store: one row per aircraft or window.

Each batch's changed rows are upserted into a folder or database table. By default late rows are never dropped.
Setting `lateness`, such as `"2 hours"`, adds a watermark so Spark can evict older windows and drop their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, hll_sketch_estimate, window
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.clock import DAY
from skytally.operators import panels, sketches, snapshots, zones
from skytally.sources.delivery import Delivery
from skytally.sources.partitioning import by_bucket, by_period
from skytally.sources.store import Store, Table
from skytally.streaming.runner import (
    StreamSettings,
    ensure_table,
    log_batch_write,
    start,
)

_BY_WINDOW_DATE = by_period("window_start", DAY)


def start_latest_per_aircraft(
    positions: DataFrame, store: Store, settings: StreamSettings, buckets: int = 8
) -> StreamingQuery:
    """Maintain `latest_per_aircraft`: the latest report per ICAO address, regardless of arrival order."""
    latest = panels.latest_per_aircraft(positions.filter("icao24 IS NOT NULL"))
    target = store.keyed_table("latest_per_aircraft", by_bucket("icao24", buckets))
    return _start_upserts("latest_per_aircraft", latest, ["icao24"], target, settings)


def start_speed_by_zone(
    positions: DataFrame,
    store: Store,
    settings: StreamSettings,
    degrees: int = 5,
    lateness: str | None = None,
) -> StreamingQuery:
    """Maintain `speed_by_zone`: average and maximum speed per zone in ten-minute windows sliding by five minutes."""
    speeds = (
        _with_watermark(
            zones.assign_speeds_to_zones(positions, degrees), "ingestion_time", lateness
        )
        .groupBy(
            window("ingestion_time", "10 minutes", "5 minutes"), "zone_lat", "zone_lon"
        )
        .agg(
            count("*").alias("reports"),
            avg("velocity").alias("avg_velocity"),
            F.max("velocity").alias("max_velocity"),
        )
    )
    target = store.table("speed_by_zone", _BY_WINDOW_DATE)
    keys = ["window_start", "zone_lat", "zone_lon"]
    return _start_upserts(
        "speed_by_zone", _with_window_start(speeds), keys, target, settings
    )


def start_aircraft_estimates(
    positions: DataFrame,
    store: Store,
    settings: StreamSettings,
    lateness: str | None = None,
) -> StreamingQuery:
    """Maintain `aircraft_estimates`: approximate distinct aircraft, from one bounded-size HLL sketch per minute."""
    estimates = (
        _with_watermark(positions, "ingestion_time", lateness)
        .groupBy(window("ingestion_time", "1 minute"))
        .agg(
            count("*").alias("reports"),
            hll_sketch_estimate(sketches.aircraft_sketch()).alias("nb_avions"),
        )
    )
    target = store.table("aircraft_estimates", _BY_WINDOW_DATE)
    return _start_upserts(
        "aircraft_estimates",
        _with_window_start(estimates),
        ["window_start"],
        target,
        settings,
    )


def start_feed_health(
    messages: DataFrame,
    store: Store,
    settings: StreamSettings,
    late_seconds: float = 30,
    lateness: str | None = None,
) -> StreamingQuery:
    """Maintain `feed_health`: the position feed's volume, empty messages and delays per minute."""
    health = (
        _with_watermark(
            snapshots.compute_message_metrics(messages), "received_at", lateness
        )
        .groupBy(window("received_at", "1 minute"))
        .agg(
            count("*").alias("messages"),
            F.sum("states").alias("states"),
            count_if(col("states") == 0).alias("empty_messages"),
            count_if(col("delay_seconds") > late_seconds).alias("late_messages"),
            F.max("delay_seconds").alias("max_delay_seconds"),
        )
    )
    target = store.table("feed_health", by_period("minute", DAY))
    return _start_upserts(
        "feed_health",
        _with_window_start(health, "minute"),
        ["minute"],
        target,
        settings,
    )


def _with_watermark(df: DataFrame, time_col: str, lateness: str | None) -> DataFrame:
    return df if lateness is None else df.withWatermark(time_col, lateness)


def _with_window_start(df: DataFrame, output_col: str = "window_start") -> DataFrame:
    return df.withColumn("window", col("window.start")).withColumnRenamed(
        "window", output_col
    )


def _start_upserts(
    name: str,
    changes: DataFrame,
    keys: list[str],
    target: Table,
    settings: StreamSettings,
) -> StreamingQuery:
    ensure_table(target, changes.schema)

    def upsert_batch(batch: DataFrame, delivery: Delivery) -> None:
        # Write replayed batches again: the upsert is idempotent, and Spark only commits state when a batch is consumed.
        log_batch_write(target, delivery, target.upsert(batch, keys))

    return start(name, changes, upsert_batch, settings, "update")
