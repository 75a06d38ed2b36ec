"""Detect aircraft flying full circles, such as holding patterns and training circuits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    session_window,
    sign,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from skytally.functions.clock import period_index, add_seconds
from skytally.functions.geo import has_valid_coordinates
from skytally.functions.values import is_airborne
from skytally.operators.fleet import clean_addresses
from skytally.operators.sequences import SLICE_SECONDS, steps, with_previous

_AIRCRAFT_KEYS = ["icao24", "callsign"]

# Headings are stored as integer hundredths of a degree so that turns sum without rounding error.
_UNITS_PER_DEGREE = 100
_FULL_CIRCLE_UNITS = 360 * _UNITS_PER_DEGREE


def detect_circling(positions: DataFrame, max_gap: int = 120) -> DataFrame:
    """Return runs of consecutive same-direction turns totalling at least 360 degrees, with start time and position.

    Aircraft are keyed by ICAO address and callsign. Straight flight only ends a run if consecutive heading changes
    are more than `max_gap` seconds apart.
    """
    turns = _extract_turns(positions, max_gap).withColumn(
        "slice", period_index("end_time", SLICE_SECONDS)
    )
    # Most runs are minor course corrections. Only those near a slice boundary can still merge into a full circle.
    earliest = col("start.ingestion_time")
    latest = add_seconds("end_time", max_gap)
    may_span_slices = period_index(earliest, SLICE_SECONDS) != period_index(
        latest, SLICE_SECONDS
    )
    is_circle = F.abs("turn") >= _FULL_CIRCLE_UNITS
    runs = _merge_consecutive_turns(
        _merge_consecutive_turns(turns, [*_AIRCRAFT_KEYS, "slice"]).filter(
            is_circle | may_span_slices
        ),
        _AIRCRAFT_KEYS,
    )
    return runs.filter(is_circle).select(
        *_AIRCRAFT_KEYS,
        col("start.ingestion_time").alias("start_time"),
        "end_time",
        "start.latitude",
        "start.longitude",
        when(col("turn") > 0, "right").otherwise("left").alias("direction"),
        (F.abs("turn") / _UNITS_PER_DEGREE).alias("degrees"),
    )


def _extract_turns(positions: DataFrame, max_gap: int) -> DataFrame:
    """Return each heading change that may be part of a circle, with its `start` report and `end_time`."""
    reports = _filter_circling_candidates(_prepare_heading_reports(positions), max_gap)
    changes = with_previous(reports, _AIRCRAFT_KEYS, "ingestion_time").filter(
        "resumes OR NOT heading <=> previous.heading"
    )
    turn = _heading_change_from(col("previous.heading")).alias("turn")
    return (
        steps(changes.drop("previous"), _AIRCRAFT_KEYS, "ingestion_time", max_gap)
        .filter("NOT resumes")
        .select(
            *_AIRCRAFT_KEYS,
            col("previous").alias("start"),
            col("ingestion_time").alias("end_time"),
            turn,
        )
    )


def _prepare_heading_reports(positions: DataFrame) -> DataFrame:
    """Deduplicate to one position and `heading` per aircraft and timestamp.

    The result is partitioned by aircraft and `slice`, and ordered by `instant`.
    """
    valid_positions = clean_addresses(
        positions.filter(
            is_airborne() & has_valid_coordinates() & col("true_track").between(0, 360)
        )
    )
    # Grouping by a session window keeps map-side aggregation but partitions by the other keys only, so windows over
    # a slice need no second shuffle. Doubling the timestamp keeps adjacent microseconds in separate sessions.
    doubled_time = timestamp_micros(2 * coalesce(unix_micros("ingestion_time"), lit(0)))
    original_time = when(
        col("slice").isNotNull(),
        timestamp_micros(expr("unix_micros(instant.start) div 2")),
    )
    heading = (F.round("report.true_track", 2) * _UNITS_PER_DEGREE + 0.5).cast(
        "bigint"
    ) % _FULL_CIRCLE_UNITS
    return (
        valid_positions.withColumn(
            "slice", period_index("ingestion_time", SLICE_SECONDS)
        )
        .groupBy(
            *_AIRCRAFT_KEYS,
            "slice",
            session_window(doubled_time, "1 microsecond").alias("instant"),
        )
        .agg(F.min(struct("latitude", "longitude", "true_track")).alias("report"))
        .withColumns({"ingestion_time": original_time, "heading": heading})
        .select(
            *_AIRCRAFT_KEYS,
            "slice",
            "instant",
            "ingestion_time",
            "report.latitude",
            "report.longitude",
            "heading",
        )
    )


def _filter_circling_candidates(reports: DataFrame, max_gap: int) -> DataFrame:
    """Prune reports that cannot be part of a circle based on their own slice. This removes most rows.

    The last heading change in a slice is always kept, since the next slice may repeat that heading. `resumes` flags
    a report that is a known heading change but whose incoming turn has been ruled out.
    """
    slice_window = Window.partitionBy(*_AIRCRAFT_KEYS, "slice").orderBy("instant")
    running_window, preceding_window = (
        slice_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    # A slice's first and last runs may continue across a nearby boundary; if so, add a full circle to keep them.
    cumulative_turn = F.sum(
        coalesce(F.abs("turn"), _slice_boundary_allowance(-max_gap))
    ).over(running_window)
    is_last_change = isnull("next_turn")
    is_reversal = sign("turn") != sign("next_turn")
    total_at_run_end = when(
        is_last_change, col("turned") + _slice_boundary_allowance(max_gap)
    ).when(is_reversal, col("turned"))
    changes = (
        reports.withColumn(
            "turn", _heading_change_from(lag("heading").over(slice_window))
        )
        .filter("NOT turn <=> 0")
        .withColumns(
            {"next_turn": lead("turn").over(slice_window), "turned": cumulative_turn}
        )
        .withColumn("at_end", total_at_run_end)
        .select(
            "*",
            coalesce(F.max("at_end").over(preceding_window), lit(0)).alias(
                "at_last_end"
            ),
            expr("lead(at_end) IGNORE NULLS").over(slice_window).alias("at_next_end"),
        )
    )
    # Ignoring time gaps is safe here because it can only overestimate a run's length.
    may_circle = (
        coalesce("at_end", "at_next_end") - col("at_last_end") >= _FULL_CIRCLE_UNITS
    )
    may_start_circle = col("at_next_end") - col("at_end") >= _FULL_CIRCLE_UNITS
    is_turn_excluded = isnotnull("turn") & ~may_circle
    return changes.filter(may_circle | may_start_circle | is_last_change).select(
        *_AIRCRAFT_KEYS,
        "ingestion_time",
        "latitude",
        "longitude",
        "heading",
        is_turn_excluded.alias("resumes"),
    )


def _slice_boundary_allowance(offset_seconds: int) -> Column:
    """Return a full circle if shifting a report by `offset_seconds` crosses a slice boundary, otherwise 0."""
    shifted_slice = period_index(
        add_seconds("ingestion_time", offset_seconds), SLICE_SECONDS
    )
    return when(shifted_slice != col("slice"), _FULL_CIRCLE_UNITS).otherwise(0)


def _heading_change_from(previous_heading: Column) -> Column:
    """Return the shortest signed angle from `previous_heading` to the current row's heading."""
    return _FULL_CIRCLE_UNITS // 2 - pmod(
        _FULL_CIRCLE_UNITS // 2 - col("heading") + previous_heading, _FULL_CIRCLE_UNITS
    )


def _merge_consecutive_turns(turns: DataFrame, keys: list[str]) -> DataFrame:
    """Merge contiguous same-direction turns into runs per key. Runs can themselves be merged again as turns."""
    window = Window.partitionBy(*keys).orderBy("end_time")
    is_contiguous = lag("end_time").over(window) == col("start.ingestion_time")
    is_same_direction = lag(sign("turn")).over(window) == sign("turn")
    return (
        turns.withColumn(
            "begins", ~(is_contiguous & is_same_direction).eqNullSafe(True)
        )
        .withColumn("run", count_if("begins").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end_time").alias("end_time"),
            F.sum("turn").alias("turn"),
        )
    )
