"""Partitioning schemes for file-based tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    greatest,
    least,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

from skytally.functions.clock import (
    DAY,
    EARLIEST_SECOND,
    HOUR,
    LATEST_SECOND,
    period_index,
    utc_date,
)

# Ratio between the period lengths of consecutive tiers. Intervals longer than a period go to a higher tier.
_TIER_FACTOR = 8


@dataclass(frozen=True)
class HourlyPartitioning:
    """Partitions an append-only table by `PREFIX_date` and `PREFIX_hour`, derived from the `time` column.

    Timestamps are clamped between the `earliest` and `latest` epoch seconds, so invalid payload values share the
    first or last partition instead of each creating their own.
    """

    time: str
    prefix: str
    earliest: int = EARLIEST_SECOND
    latest: int = LATEST_SECOND

    @property
    def date(self) -> str:
        """The name of the outer partition column."""
        return f"{self.prefix}_date"

    @property
    def hour(self) -> str:
        """The name of the inner partition column."""
        return f"{self.prefix}_hour"

    def labels(self) -> dict[str, Column]:
        """Return the UTC date and hour expressions, keyed by partition column name."""
        clamped_seconds = least(
            greatest(unix_seconds(self.time), lit(self.earliest)), lit(self.latest)
        )
        timestamp = timestamp_seconds(clamped_seconds)
        return {
            self.date: utc_date(timestamp),
            self.hour: pmod(period_index(timestamp, HOUR), DAY // HOUR).cast("int"),
        }

    def partition_at(self, epoch_seconds: int) -> tuple[str, int]:
        """Return the date and hour partition values for a Unix timestamp."""
        timestamp = datetime.fromtimestamp(0, UTC) + timedelta(
            seconds=min(max(epoch_seconds, self.earliest), self.latest)
        )
        return timestamp.date().isoformat(), timestamp.hour


BY_INGESTION_HOUR = HourlyPartitioning("ingestion_time", "ingestion")


@dataclass(frozen=True)
class Partitioning:
    """The partition spec of a table that is rewritten by partition.

    `name` is the partition column and `column` is the sort column. `expression` computes the partition value, and is
    a SQL string so it can be stored with the table. `seconds` is the period length for time-based partitioning.
    """

    name: str
    column: str
    expression: str
    seconds: int | None = None

    def label(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return expr(self.expression)

    def reach(self, partition_value: str) -> tuple[int, int]:
        """Return the inclusive range of epoch seconds that rows in a time-based partition can cover."""
        tier, is_span, period = partition_value.rpartition("_")
        period_seconds = self.seconds * _TIER_FACTOR ** int(tier or 0)
        return (int(period) - bool(is_span)) * period_seconds, (
            int(period) + 1
        ) * period_seconds - 1


def by_period(time_column: str, seconds: int) -> Partitioning:
    """Partition by fixed-length time period, for tables in which only recent data changes."""
    return Partitioning(
        f"period_of_{seconds}s",
        time_column,
        f"floor(unix_seconds({time_column}) / {seconds})",
        seconds,
    )


def by_span(
    start_column: str, end_column: str, seconds: int, is_open: str = "false"
) -> Partitioning:
    """Partition intervals by end time, in the lowest tier whose period length covers their duration.

    A point-in-time lookup therefore reads at most two partitions per tier, regardless of history size. Intervals that
    are still open or have a null start are treated as the longest and get their own partitions.
    """
    end_seconds = f"if({is_open}, {LATEST_SECOND}, unix_seconds({end_column}))"
    duration = (
        f"{end_seconds} - coalesce(unix_seconds({start_column}), {EARLIEST_SECOND}) + 1"
    )
    tier = f"greatest(ceil(log({_TIER_FACTOR}, ({duration}) / {seconds})), 0)"
    partition_expr = f"concat({tier}, '_', floor({end_seconds} / {seconds} / pow({_TIER_FACTOR}, {tier})))"
    return Partitioning(f"span_of_{seconds}s", end_column, partition_expr, seconds)


def by_bucket(key: str, num_buckets: int) -> Partitioning:
    """Hash-partition by `key`, so updating a few keys rewrites only part of the table."""
    return Partitioning(
        f"bucket_of_{num_buckets}", key, f"pmod(xxhash64({key}), {num_buckets})"
    )
