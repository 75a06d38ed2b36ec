"""Per-key time series operations that avoid sorting a key's full history in one task.

The data can be heavily skewed towards one transponder address, so windows are partitioned by key and time
slice. Only a short overlap or a few summary rows per slice cross slice boundaries. The number of summary
rows depends on the time range, not on the data volume.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    floor,
    lag,
    last,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    unix_seconds,
    when,
)

from skytally.functions.clock import HOUR, period_index, seconds_between

SLICE_SECONDS = HOUR

# Minimum ratio of slice length to overlap margin, which limits the fraction of duplicated rows.
_SLICE_TO_MARGIN_RATIO = 8


def with_overlapping_slices(
    rows: DataFrame, time_col: str, before: int = 0, after: int = 0
) -> DataFrame:
    """Assign rows to time slices and replicate them into the overlap margins of adjacent slices.

    Adds `_slice` and `_own`, which is false for the replicas. A row's own slice contains all rows
    up to `before` seconds earlier and `after` seconds later.
    """
    slice_seconds = max(SLICE_SECONDS, _SLICE_TO_MARGIN_RATIO * (before + after))
    epoch_seconds = unix_seconds(time_col)
    slices = sequence(
        floor((epoch_seconds - after) / slice_seconds),
        floor((epoch_seconds + before) / slice_seconds),
    )
    return rows.withColumn("_slice", explode(slices)).withColumn(
        "_own", col("_slice") == floor(epoch_seconds / slice_seconds)
    )


def with_previous_within_gap(
    rows: DataFrame, keys: list[str], time_col: str, max_gap: int
) -> DataFrame:
    """Add `_slice` and `previous`, the key's preceding row if it is at most `max_gap` seconds older.

    Timestamps must be unique per key.
    """
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    lagged = with_overlapping_slices(rows, time_col, before=max_gap).withColumn(
        "previous", lag(_non_key_struct(rows, keys)).over(slice_window)
    )
    previous_within_gap = when(
        seconds_between(f"previous.{time_col}", time_col) <= max_gap, col("previous")
    )
    return lagged.where("_own").drop("_own").withColumn("previous", previous_within_gap)


def steps(rows: DataFrame, keys: list[str], time_col: str, max_gap: int) -> DataFrame:
    """Return rows that have a same-key predecessor within `max_gap` seconds, adding it as `previous`."""
    return (
        with_previous_within_gap(rows, keys, time_col, max_gap)
        .where("previous IS NOT NULL")
        .drop("_slice")
    )


def with_previous(
    rows: DataFrame, keys: list[str], time_col: str, then_by: Sequence[str] = ()
) -> DataFrame:
    """Add `previous`, the key's preceding row regardless of the time gap. The sort order must have no ties."""
    return _with_neighbour(
        rows, keys, time_col, [asc(name) for name in (time_col, *then_by)], "previous"
    )


def with_following(rows: DataFrame, keys: list[str], time_col: str) -> DataFrame:
    """Add `following`, the key's next row regardless of the time gap. Timestamps must be unique per key."""
    return _with_neighbour(rows, keys, time_col, [desc(time_col)], "following")


def session_slot(time_col: str, max_gap: int) -> Column:
    """Return `slot`, a time bucket short enough that all of a key's rows in it belong to one session."""
    return period_index(time_col, max_gap).alias("slot")


def span_bounds(start_col: str, end_col: str | None = None) -> list[Column]:
    """Return the `first_seen` and `last_seen` aggregates over one timestamp column or a start/end pair."""
    return [
        F.min(start_col).alias("first_seen"),
        F.max(end_col or start_col).alias("last_seen"),
    ]


def number_sessions(
    spans: DataFrame, keys: list[str], max_gap: int, output_col: str
) -> DataFrame:
    """Number each key's sessions from 1, starting a new one after a gap of more than `max_gap` seconds.

    Spans have `first_seen` and `last_seen` and may overlap. Pre-aggregate by `session_slot` instead of passing
    raw rows, because all spans of a key are processed in one task.
    """
    key_window = Window.partitionBy(*keys).orderBy("first_seen", "last_seen")
    max_previous_end = F.max("last_seen").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_flag = when(
        seconds_between("_reached", "first_seen") <= max_gap, 0
    ).otherwise(1)
    return (
        spans.withColumn("_reached", max_previous_end)
        .withColumn(output_col, F.sum(new_session_flag).over(key_window))
        .drop("_reached")
    )


def as_of_join(
    events: DataFrame,
    entries: DataFrame,
    join_key: str,
    event_time_col: str,
    entry_time_col: str,
) -> DataFrame:
    """Add `entry` to each event: the key's latest entry at or before the event time, or null.

    Timestamp ties between entries are broken by their other columns. Events and entries are merged in time order,
    so each event matches at most one entry. Each slice is seeded with the entry in effect at its start.
    """
    entry = struct(
        entry_time_col,
        *(name for name in entries.columns if name not in (join_key, entry_time_col)),
    )
    changes = (
        entries.where(col(entry_time_col).isNotNull())
        .groupBy(join_key, col(entry_time_col).alias("_time"))
        .agg(F.max(entry).alias("entry"))
    )
    merged = (
        events.withColumns({"_time": col(event_time_col), "_is_event": lit(True)})
        .unionByName(changes, allowMissingColumns=True)
        .withColumn("_slice", period_index("_time", SLICE_SECONDS))
    )
    preceding_slices_window = (
        Window.partitionBy(join_key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        merged.groupBy(join_key, "_slice")
        .agg(F.max("entry").alias("entry"))
        .withColumn("entry", F.max("entry").over(preceding_slices_window))
    )
    # Nulls sort first, so the seed row (null time) starts its slice and entries precede events at the same time.
    forward_fill_window = (
        Window.partitionBy(join_key, "_slice")
        .orderBy("_time", "_is_event")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        merged.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn("entry", last("entry", ignorenulls=True).over(forward_fill_window))
        .where("_is_event")
        .drop("_slice", "_time", "_is_event")
    )


def map_ordered_groups(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    transform: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply `transform` to batches of complete, sorted groups; `_first` marks each group's first row.

    Unlike `applyInPandas`, each call receives many groups, so NumPy can vectorize across them. The caller must
    choose keys that keep group sizes bounded.
    """

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A batch's last group may continue in the next batch, so buffer it until another group starts.
        pending: list[pd.DataFrame] = []
        for batch in batches:
            group_starts = batch["_first"].to_numpy().nonzero()[0]
            if len(group_starts) and (pending or group_starts[-1]):
                yield transform(
                    pd.concat(
                        [*pending, batch.iloc[: group_starts[-1]]], ignore_index=True
                    )
                )
                pending = []
                batch = batch.iloc[group_starts[-1] :]
            pending.append(batch)
        if pending:
            yield transform(pd.concat(pending, ignore_index=True))

    is_first = row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1
    return (
        rows.withColumn("_first", is_first)
        .sortWithinPartitions(*keys, *order)
        .mapInPandas(process_partition, schema)
    )


def _non_key_struct(rows: DataFrame, keys: list[str]) -> Column:
    return struct(*(name for name in rows.columns if name not in keys))


def _with_neighbour(
    rows: DataFrame,
    keys: list[str],
    time_col: str,
    order: list[Column],
    output_col: str,
) -> DataFrame:
    value_struct = _non_key_struct(rows, keys)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    lagged = rows.withColumn("_slice", period_index(time_col, SLICE_SECONDS)).select(
        *rows.columns,
        lag(value_struct).over(slice_window).alias(output_col),
        lead(time_col).over(slice_window).isNull().alias("_closes"),
    )
    # Resolve the neighbour of each slice's first row using only the first and last rows of the other slices.
    is_slice_start = col(output_col).isNull()
    slice_starts = (
        lagged.where(is_slice_start | col("_closes"))
        .withColumn(
            "_across", lag(value_struct).over(Window.partitionBy(*keys).orderBy(*order))
        )
        .where(is_slice_start)
        .select(*rows.columns, col("_across").alias(output_col))
    )
    return lagged.where(~is_slice_start).drop("_closes").unionByName(slice_starts)
