"""Event-time ranges affected by a batch, used to limit what a job reads and rewrites."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnull,
    lit,
    log,
    percentile_approx,
    sign,
    timestamp_seconds,
    unix_seconds,
)

from skytally.functions.clock import HOUR
from skytally.sources.append_table import AppendTable
from skytally.sources.parquet_table import ParquetTable

# Above this limit the closest spans are merged, which adds work but never loses a row.
_MAX_SPANS = 16

# A batch with a wide time range is grouped into buckets that grow by this factor with distance from its median.
# The full timestamp range has about 1,200 such buckets.
_STEP_GROWTH = 1.03


@dataclass(frozen=True)
class Period:
    """A set of inclusive (start, end) spans in epoch seconds."""

    spans: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, df: DataFrame, time_col: str) -> Period:
        """Return the period covering all rows of `df`. A few late rows add short spans rather than one long range."""
        second = unix_seconds(time_col)
        first, median, last = df.agg(
            F.min(second), percentile_approx(second, 0.5, 10), F.max(second)
        ).first()
        if first is None or last - first <= HOUR:
            return cls(() if first is None else ((first, last),))
        bucket = sign(second - median) * floor(
            log(_STEP_GROWTH, 1 + F.abs(second - median) / HOUR)
        )
        spans = sorted(
            (low, high)
            for _, low, high in df.groupBy(bucket)
            .agg(F.min(second), F.max(second))
            .collect()
        )
        gaps = sorted((spans[i][0] - spans[i - 1][1], i) for i in range(1, len(spans)))
        splits = [
            0,
            *sorted(i for gap, i in gaps[1 - _MAX_SPANS :] if gap > HOUR),
            len(spans),
        ]
        return cls(
            tuple(
                (spans[start][0], spans[end - 1][1])
                for start, end in zip(splits, splits[1:])
            )
        )

    def widened(self, before: int, after: int) -> Period:
        """Return this period with each span extended by `before` and `after` seconds."""
        return Period(
            tuple((first - before, last + after) for first, last in self.spans)
        )

    def contains(self, time_col: str) -> Column:
        """Build a predicate for rows in this period that Spark can push down to a Parquet scan."""
        predicates = (
            _is_at_or_after(time_col, first) & ~_is_at_or_after(time_col, last + 1)
            for first, last in self.spans
        )
        return reduce(or_, predicates, lit(False))

    def overlaps(self, start_col: str, end_col: str) -> Column:
        """Build a predicate for rows whose interval overlaps this period. A null start is treated as unbounded."""
        predicates = (
            _is_at_or_after(end_col, first)
            & (isnull(start_col) | ~_is_at_or_after(start_col, last + 1))
            for first, last in self.spans
        )
        return reduce(or_, predicates, lit(False))

    def partitions(self, table: ParquetTable) -> list[str]:
        """List the existing partitions of a time-partitioned table whose rows may overlap this period."""
        partition_bounds = {
            label: table.partitioning.reach(label) for label in table.partitions()
        }
        return [
            label
            for label, (start, end) in partition_bounds.items()
            if any(first <= end and start <= last for first, last in self.spans)
        ]

    def read(self, table: AppendTable) -> DataFrame:
        """Read the table's rows in this period."""
        return table.read_spans(self.spans).filter(self.contains(table.layout.time))

    def replace(self, table: ParquetTable, time_col: str, df: DataFrame) -> int:
        """Overwrite the table's rows in this period with the rows of `df` in the same period."""
        in_period = self.contains(time_col)
        return table.rewrite(
            self.partitions(table),
            lambda existing: existing.filter(~in_period).unionByName(
                df.filter(in_period)
            ),
        )


def _is_at_or_after(time_col: str, epoch_second: int) -> Column:
    return col(time_col) >= timestamp_seconds(lit(epoch_second))
