"""Append-only jobs for feeds with bounded lateness.

Unlike the jobs that recompute their results, these write each row once and never update it, so they can also
write to a database. The trade-off is that rows later than `lateness` are dropped; `runner.await_all` logs how many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery

from skytally.operators import snapshots
from skytally.sources.delivery import Delivery
from skytally.sources.store import Store
from skytally.streaming.runner import (
    StreamSettings,
    ensure_table,
    log_batch_write,
    start,
)


def start_closed_minutes(
    positions: DataFrame,
    store: Store,
    settings: StreamSettings,
    lateness: str = "10 minutes",
) -> StreamingQuery:
    """Append each minute's exact aircraft count to `closed_minutes` once the watermark has passed it."""
    counts = (
        positions.withWatermark("ingestion_time", lateness)
        .select(window("ingestion_time", "1 minute"), "icao24")
        .dropDuplicates()
        .groupBy("window")
        .agg(count("icao24").alias("nb_avions"))
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "nb_avions",
        )
    )
    return _start_appends("closed_minutes", counts, store, settings)


def start_recent_report_dedup(
    messages: DataFrame,
    store: Store,
    settings: StreamSettings,
    lateness: str = "1 hour",
) -> StreamingQuery:
    """Append position reports to `recent_reports`, dropping duplicates that arrive within `lateness`."""
    reports = snapshots.decode_reports(
        messages.withWatermark("received_at", lateness), "received_at"
    )
    deduplicated = reports.dropDuplicatesWithinWatermark(snapshots.REPORT_COLUMNS).drop(
        "received_at"
    )
    return _start_appends("recent_reports", deduplicated, store, settings)


def _start_appends(
    name: str, results: DataFrame, store: Store, settings: StreamSettings
) -> StreamingQuery:
    target = ensure_table(store.append_table(name), results.schema)

    def append_batch(batch: DataFrame, delivery: Delivery) -> None:
        if target.has_taken(delivery):
            # The batch is already written, but Spark only commits state when a batch is consumed.
            batch.write.format("noop").mode("append").save()
        else:
            log_batch_write(target, delivery, target.append(batch, delivery))

    return start(name, results, append_batch, settings)
