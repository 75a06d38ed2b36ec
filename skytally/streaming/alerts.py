"""Alerts for physically implausible altitude changes, kept exact however late a reading arrives.

A step is a pair of consecutive readings of one aircraft. New readings affect only the steps that overlap
their period. Short steps are recomputed from the stored readings around that period. Long steps (reporting
gaps) are rare and are stored with both endpoints, so no batch has to scan the history for an adjacent reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.clock import DAY, LATEST_SECOND, MINUTE, seconds_between
from skytally.operators import flights
from skytally.sources.append_table import AppendTable
from skytally.sources.delivery import Delivery
from skytally.sources.parquet_table import ParquetTable
from skytally.sources.partitioning import BY_INGESTION_HOUR, by_span
from skytally.sources.store import FolderStore
from skytally.streaming.periods import Period
from skytally.streaming.runner import (
    StreamSettings,
    ensure_table,
    log_batch_write,
    start,
)
from skytally.workspace import cached

_GAP_SECONDS = 5 * MINUTE

_READING_COLUMNS = ["icao24", "ingestion_time", "baro_altitude"]
_STEP_TIME_COLUMNS = ("previous_time", "alert_time")


def start_altitude_alerts(
    positions: DataFrame,
    store: FolderStore,
    settings: StreamSettings,
    min_change_m: float = 500.0,
    max_rate: float = 50.0,
) -> StreamingQuery:
    """Maintain `altitude_alerts`: steps over both the change and rate thresholds. Late readings can retract alerts."""
    reports = positions.select(*_READING_COLUMNS)
    readings = ensure_table(
        store.append_table("altitude_readings", BY_INGESTION_HOUR), reports.schema
    )
    step_schema = flights.with_previous_altitude(readings.read([])).schema
    alerts = ensure_table(
        store.table("altitude_alerts", by_span(*_STEP_TIME_COLUMNS, DAY)), step_schema
    )
    gaps = ensure_table(
        store.table("altitude_silences", by_span(*_STEP_TIME_COLUMNS, DAY)), step_schema
    )
    is_gap = col("previous_time").isNull() | (
        seconds_between(*_STEP_TIME_COLUMNS) > _GAP_SECONDS
    )

    def process_batch(batch: DataFrame, delivery: Delivery) -> None:
        with cached(flights.altitude_readings(batch)) as new_readings:
            log_batch_write(
                readings, delivery, readings.append(new_readings, delivery, gather=True)
            )
            period = Period.of(new_readings, "ingestion_time")
            if not period.spans:
                return
            aircraft = new_readings.select("icao24").distinct()
            overlapping_gaps = _read_overlapping_steps(gaps, period, aircraft)
            with cached(
                _compute_overlapping_steps(period, aircraft, readings, overlapping_gaps)
            ) as steps:
                jumps = steps.filter(flights.is_altitude_jump(min_change_m, max_rate))
                log_batch_write(
                    alerts,
                    delivery,
                    alerts.exchange(
                        _read_overlapping_steps(alerts, period, aircraft), jumps
                    ),
                )
                gaps.exchange(overlapping_gaps, steps.filter(is_gap))

    return start("altitude_alerts", reports, process_batch, settings)


def _read_overlapping_steps(
    table: ParquetTable, period: Period, aircraft: DataFrame
) -> DataFrame:
    """Read the given aircraft's stored steps that overlap `period`."""
    return (
        table.read(period.partitions(table))
        .filter(period.overlaps(*_STEP_TIME_COLUMNS))
        .join(aircraft, "icao24", "semi")
    )


def _compute_overlapping_steps(
    period: Period, aircraft: DataFrame, readings: AppendTable, gaps: DataFrame
) -> DataFrame:
    """Compute the given aircraft's steps that overlap `period`, from nearby readings and the overlapping `gaps`."""
    nearby_readings = (
        period.widened(_GAP_SECONDS, _GAP_SECONDS)
        .read(readings)
        .join(aircraft, "icao24", "semi")
    )
    gap_starts = gaps.filter("previous_time IS NOT NULL").select(
        "icao24", "previous_time", "previous_altitude"
    )
    gap_ends = gaps.select("icao24", "alert_time", "altitude")
    # An aircraft's latest reading starts an open-ended gap, which ends in a sentinel at the maximum timestamp.
    sentinels = aircraft.select(
        "icao24", timestamp_seconds(lit(LATEST_SECOND)), lit(None)
    )
    combined_readings = (
        nearby_readings.union(gap_starts).union(gap_ends).union(sentinels)
    )
    return flights.with_previous_altitude(combined_readings).filter(
        period.overlaps(*_STEP_TIME_COLUMNS)
    )
