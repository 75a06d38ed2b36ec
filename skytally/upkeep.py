"""Batch maintenance of existing tables. Each operation is idempotent and loses no rows if interrupted."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from skytally.functions.clock import DAY, utc_date
from skytally.operators import cleaning, indicators, pages, snapshots
from skytally.operators.lookup import Lookup
from skytally.sources.append_table import AppendTable
from skytally.sources.backlog import deliver_new_messages
from skytally.sources.delivery import INITIAL_LOAD, Delivery
from skytally.sources.messages import decode_and_repartition, spread
from skytally.sources.parquet_table import ParquetTable
from skytally.sources.partitioning import BY_INGESTION_HOUR
from skytally.workspace import materialize

log = logging.getLogger(__name__)

# Tags that let later runs skip partitions that are already processed.
_COMPACTED_MARKER = "compacted"
_DOWNSAMPLED_MARKER = "thinned"


class CompactionResult(NamedTuple):
    """File and row counts for one date partition, before and after compaction."""

    date: str
    files_before: int
    rows_before: int
    files_after: int
    rows_after: int


class DownsamplingResult(NamedTuple):
    """Counts of the scanned rows that downsampling kept and removed."""

    kept: int
    removed: int


def backfill_positions(table: AppendTable, messages: DataFrame) -> int:
    """Append positions from snapshot messages that no earlier backfill loaded, and return the message count."""

    def append_batch(new_messages: DataFrame, delivery: Delivery) -> None:
        row_count = table.append(
            decode_and_repartition(new_messages, snapshots.decode_positions), delivery
        )
        log.info("backfill: added %d rows to %s", row_count, table.name)

    return deliver_new_messages(table, messages, append_batch)


def merge_hourly_totals(summary: ParquetTable, messages: DataFrame) -> int:
    """Merge unprocessed snapshot messages into a table of hourly totals, and return the message count.

    Only the partitions affected by the messages are read and rewritten.
    """

    def merge_batch(new_messages: DataFrame, delivery: Delivery) -> None:
        new_totals = indicators.compute_hourly_totals(
            snapshots.decode_positions(spread(new_messages))
        )
        partitions = summary.partitions_of(
            new_messages.select(col("received_at").alias("hour"))
        )
        row_count = summary.rewrite(
            partitions,
            lambda existing: indicators.add_hourly_totals(existing, new_totals),
            delivery,
        )
        log.info(
            "delivery %d: wrote %d rows to %s", delivery.number, row_count, summary.name
        )

    return deliver_new_messages(summary, messages, merge_batch)


def sync_runways(table: ParquetTable, messages: DataFrame) -> None:
    """Replace each incoming airport's runways with its latest list, in a table partitioned by airport."""
    runway_lists = materialize(pages.get_latest_runway_lists(messages))
    airport_ids = runway_lists.select(col("api_id").alias("airport_api_id"))
    airport_lookup = Lookup(airport_ids, ["airport_api_id"], airports=count("*"))
    row_count = table.rewrite(
        table.partitions_of(airport_lookup.table),
        lambda existing: airport_lookup.join(existing, "anti").unionByName(
            pages.explode_runways(runway_lists).distinct()
        ),
    )
    log.info(
        "replaced the runways of %d airports, rewriting %d rows",
        airport_lookup.measured["airports"],
        row_count,
    )


def compact_closed_partitions(
    table: AppendTable, drop_repeats: bool = True, partitions_per_step: int = 8
) -> list[CompactionResult]:
    """Compact a table's closed date partitions into fewer files, deduplicating rows by default.

    All dates but the latest are closed, and an unpartitioned table is compacted in full. The load job may
    append concurrently. Partitions unchanged since their last compaction are skipped, so an
    interrupted run resumes where it left off.
    """
    table.finish_interrupted()
    open_dates = table.dates()[-1:] if table.layout else []
    pending_dates = [
        date
        for date in table.dates(unless_tagged=(_COMPACTED_MARKER, _DOWNSAMPLED_MARKER))
        if date not in open_dates
    ]
    results = []
    for offset in range(0, len(pending_dates), partitions_per_step):
        batch_dates = pending_dates[offset : offset + partitions_per_step]
        before = _count_files_and_rows(table, batch_dates)
        table.rewrite(
            batch_dates,
            lambda existing: existing.distinct() if drop_repeats else existing,
            tag=_COMPACTED_MARKER,
        )
        after = _count_files_and_rows(table, batch_dates)
        for date in batch_dates:
            results.append(CompactionResult(date, *before[date], *after[date]))
            log.info(
                "compacted %r from %d files and %d rows to %d files and %d rows",
                *results[-1],
            )
    return results


def write_downsampled(
    table: AppendTable, positions: DataFrame, full_hours: int, interval_seconds: int
) -> DownsamplingResult:
    """Write a downsampled copy of `positions` to a new table. See `cleaning.downsample_history`."""
    cutoff_second, input_count = positions.agg(
        unix_seconds(_retention_cutoff(full_hours)), count("*")
    ).first()
    cutoff = timestamp_seconds(lit(cutoff_second))
    retained_count = table.append(
        cleaning.downsample_history(positions, cutoff, interval_seconds),
        INITIAL_LOAD,
        gather=True,
    )
    return DownsamplingResult(retained_count, input_count - retained_count)


def downsample_old_partitions(
    table: AppendTable, full_hours: int, interval_seconds: int
) -> DownsamplingResult:
    """Downsample the positions in place. See `cleaning.downsample_history`.

    Date partitions fully downsampled by an earlier run are skipped, so a daily run processes about two
    days of data regardless of history length. The load job may append concurrently.
    """
    if table.layout != BY_INGESTION_HOUR or DAY % interval_seconds:
        raise ValueError(
            "thinning in place needs a table divided by date, and intervals that divide a day"
        )
    table.finish_interrupted()
    latest_positions = table.read_newest(0)
    cutoff = _retention_cutoff(full_hours)
    cutoff_second, cutoff_date = latest_positions.agg(
        unix_seconds(cutoff), utc_date(cutoff).cast("string")
    ).first()
    if cutoff_second is None:
        return DownsamplingResult(0, 0)
    input_counts = []

    def downsample(existing: DataFrame) -> DataFrame:
        input_counts.append(existing.count())
        return cleaning.downsample_history(
            existing, timestamp_seconds(lit(cutoff_second)), interval_seconds
        )

    tag = f"{_DOWNSAMPLED_MARKER}_{interval_seconds}s"
    dates_before_cutoff = [
        date for date in table.dates(unless_tagged=(tag,)) if date < cutoff_date
    ]
    # The cutoff date keeps some rows at full resolution, so leave it untagged for the next run to reprocess.
    retained_count = table.rewrite(
        dates_before_cutoff, downsample, tag=tag
    ) + table.rewrite([cutoff_date], downsample)
    return DownsamplingResult(retained_count, sum(input_counts) - retained_count)


def _retention_cutoff(full_hours: int) -> Column:
    return cleaning.retention_cutoff(F.max("ingestion_time"), full_hours)


def _count_files_and_rows(
    table: AppendTable, dates: list[str]
) -> dict[str, tuple[int, int]]:
    date = col(table.layout.date).cast("string") if table.layout else lit("")
    file_rows = table.read(dates, with_labels=True).select(
        date.alias("date"), input_file_name().alias("file")
    )
    counts_by_date = file_rows.groupBy("date").agg(count_distinct("file"), count("*"))
    return {
        date: (file_count, row_count)
        for date, file_count, row_count in counts_by_date.collect()
    }
