"""Split tracks into flights and compute each report's normalized progress, so flights can be compared.

Windows are partitioned by track and time slice. Distance flown in earlier slices comes from per-slice summary
rows, so no task has to hold an entire track.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    least,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from skytally.functions.clock import seconds_between
from skytally.functions.geo import (
    EARTH_RADIUS_KM,
    as_struct,
    squared_distance,
    unit_vector,
)
from skytally.functions.values import plausible_speed
from skytally.operators.fixes import max_travel_km
from skytally.operators.lookup import Lookup
from skytally.operators.sequences import with_overlapping_slices
from skytally.operators.tracks import CONTACT_GAP_SECONDS
from skytally.workspace import materialize, materialize_in_small_tasks

# A flight is identified by its track and the time of its first airborne report.
FLIGHT_KEYS = ["icao24", "track_id", "departed"]

_TRACK_KEYS = ["icao24", "track_id"]
_SEGMENT_KEYS = ["track_id", "_slice", "takeoffs"]
_READING_COLUMNS = ("altitude", "speed")

# A step starts at the previous smoothed report, whose smoothing may depend on up to two more reports.
_MARGIN_SECONDS = 3 * CONTACT_GAP_SECONDS


class FlightProfiles(NamedTuple):
    """Flight profiles: `flights` has one row per `flight` ID, and `reports` one per distinct airborne report.

    Each report has a position on the unit sphere (`place`), `altitude`, `speed`, and `progress` from 0 to 1 by
    distance. Its incoming step starts at `previous_place` and `previous_progress`. Progress is null for
    zero-length flights.
    """

    flights: DataFrame
    reports: DataFrame


def build_flight_profiles(tracks: DataFrame) -> FlightProfiles:
    """Build a flight profile for every run of airborne reports in the tracks, with no minimum length."""
    steps = materialize_in_small_tasks(_compute_airborne_steps(tracks))
    segments = materialize(_summarize_flight_segments(steps))
    # Most flights have one segment, whose reports already carry the flight totals. Only the rest need a lookup.
    segment_lookup = Lookup(
        segments.filter("NOT is_whole").select(
            *_SEGMENT_KEYS, "flight", "earlier_km", "length_km"
        ),
        _SEGMENT_KEYS,
    )
    flown_km = coalesce("earlier_km", lit(0.0)) + col("flown_km")
    length_km = coalesce("length_km", "piece_km")
    reports = segment_lookup.join(
        steps.drop("icao24", "takeoff_seen", "landing_seen")
    ).select(
        coalesce("flight", "piece").alias("flight"),
        "place",
        "previous_place",
        *_READING_COLUMNS,
        try_divide(flown_km, length_km).alias("progress"),
        try_divide(flown_km - col("step_km"), length_km).alias("previous_progress"),
    )
    summary_columns = [
        "arrived",
        "length_km",
        "takeoff_seen",
        "landing_seen",
        "origin",
        "destination",
    ]
    return FlightProfiles(
        segments.filter("is_first").select("flight", *FLIGHT_KEYS, *summary_columns),
        reports,
    )


def stage_index(progress_column: str, num_stages: int) -> Column:
    """Bucket flight progress into `num_stages` equal-width stages and return the zero-based index."""
    return least((col(progress_column) * num_stages).cast("int"), lit(num_stages - 1))


def _compute_airborne_steps(tracks: DataFrame) -> DataFrame:
    """Return the airborne reports with isolated outliers smoothed out.

    Within each slice, `takeoffs` is a running count and `flown_km` is the cumulative distance since the last takeoff.
    `piece` and `piece_km` are the flight's ID and length, valid only for single-segment flights.
    """
    reports = tracks.select(
        *_TRACK_KEYS,
        "ingestion_time",
        "latitude",
        "longitude",
        col("baro_altitude").alias("altitude"),
        plausible_speed().alias("speed"),
        "on_ground",
    )
    report_columns = ["ingestion_time", "place", *_READING_COLUMNS, "on_ground"]
    # Repartition the narrow rows once so deduplication and the window functions share a single shuffle.
    deduplicated = (
        with_overlapping_slices(
            reports, "ingestion_time", _MARGIN_SECONDS, _MARGIN_SECONDS
        )
        .repartition(*_TRACK_KEYS, "_slice")
        .withColumn("place", as_struct(unit_vector()))
        .select(*_TRACK_KEYS, "_slice", "_own", *report_columns)
        .distinct()
    )
    segment_window = Window.partitionBy("icao24", *_SEGMENT_KEYS).orderBy("report")
    full_segment_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_window = Window.partitionBy(*_TRACK_KEYS, "_slice").orderBy("report")
    report = col("report")
    before = col("before")
    after = col("after")

    def null_beyond_contact_gap(neighbour: Column) -> Column:
        seconds = F.abs(seconds_between(neighbour["ingestion_time"], "ingestion_time"))
        return when(seconds <= CONTACT_GAP_SECONDS, neighbour)

    # At either end of a track, replace the missing neighbour with the second neighbour on the opposite side.
    left = coalesce(before, "second_after")
    right = coalesce(after, "second_before")
    is_outlier = (
        ~_is_reachable(report, left)
        & ~_is_reachable(report, right)
        & _is_reachable(left, right)
    )
    is_on_ground = coalesce(
        report["on_ground"], before["on_ground"], after["on_ground"], lit(False)
    )
    smoothed_columns = {
        "place": when(is_outlier, coalesce(before, after)["place"]).otherwise(
            report["place"]
        ),
        **{
            name: _median_of_three(report[name], left[name], right[name])
            for name in _READING_COLUMNS
        },
        "flying": ~is_on_ground
        | (~before["on_ground"] & ~after["on_ground"]).eqNullSafe(True),
    }
    offsets = {"second_before": 2, "before": 1, "after": -1, "second_after": -2}
    continues_flight = (
        col("flying") & before.isNotNull() & lag("flying").over(slice_window)
    )
    return (
        deduplicated.withColumn("report", struct(*report_columns))
        .withColumns(
            {
                name: lag(report, offset).over(slice_window)
                for name, offset in offsets.items()
            }
        )
        .withColumns({name: null_beyond_contact_gap(col(name)) for name in offsets})
        .withColumns(smoothed_columns)
        .withColumn(
            "previous_place", when(continues_flight, lag("place").over(slice_window))
        )
        .filter("_own AND flying")
        .withColumns(
            {"takeoff_seen": before.isNotNull(), "landing_seen": after.isNotNull()}
        )
        .withColumn(
            "takeoffs", count_if(col("previous_place").isNull()).over(slice_window)
        )
        .withColumn(
            "step_km",
            coalesce(_chord_km(col("previous_place"), col("place")), lit(0.0)),
        )
        .withColumn("flown_km", F.sum("step_km").over(segment_window))
        .withColumn("piece_km", F.max("flown_km").over(full_segment_window))
        .withColumn(
            "piece",
            xxhash64(*_TRACK_KEYS, F.min("ingestion_time").over(full_segment_window)),
        )
        .drop("report", "on_ground", "flying", "_own", *offsets)
    )


def _summarize_flight_segments(steps: DataFrame) -> DataFrame:
    """Return one row per flight and slice, with the distance flown before it (`earlier_km`) and flight-level stats."""
    segment_start = F.min(struct("ingestion_time", "flown_km", "takeoff_seen", "place"))
    segment_end = F.max(
        struct(
            "ingestion_time",
            "flown_km",
            (~col("landing_seen")).alias("is_lost"),
            "place",
        )
    )
    track_window = Window.partitionBy(*_TRACK_KEYS).orderBy("_slice", "takeoffs")
    flight_window = Window.partitionBy(*FLIGHT_KEYS).orderBy("_slice", "takeoffs")
    full_flight_window = flight_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first = F.min("opening").over(full_flight_window)
    last = F.max("closing").over(full_flight_window)
    segment_km = col("closing.flown_km")
    return (
        steps.groupBy("icao24", *_SEGMENT_KEYS)
        .agg(segment_start.alias("opening"), segment_end.alias("closing"))
        .withColumn(
            "departed",
            F.max(when(col("takeoffs") > 0, col("opening.ingestion_time"))).over(
                track_window
            ),
        )
        .select(
            *FLIGHT_KEYS,
            "_slice",
            "takeoffs",
            xxhash64(*FLIGHT_KEYS).alias("flight"),
            (row_number().over(flight_window) == 1).alias("is_first"),
            ((count("*").over(full_flight_window) == 1) & (col("takeoffs") > 0)).alias(
                "is_whole"
            ),
            (F.sum(segment_km).over(flight_window) - segment_km).alias("earlier_km"),
            F.sum(segment_km).over(full_flight_window).alias("length_km"),
            last["ingestion_time"].alias("arrived"),
            first["takeoff_seen"].alias("takeoff_seen"),
            (~last["is_lost"]).alias("landing_seen"),
            first["place"].alias("origin"),
            last["place"].alias("destination"),
        )
    )


def _chord_km(start: Column, end: Column) -> Column:
    return EARTH_RADIUS_KM * sqrt(squared_distance(start, end))


def _is_reachable(start: Column, end: Column) -> Column:
    seconds = F.abs(seconds_between(start["ingestion_time"], end["ingestion_time"]))
    return _chord_km(start["place"], end["place"]) <= max_travel_km(seconds)


def _median_of_three(value: Column, left: Column, right: Column) -> Column:
    """Return the median of three values, falling back to `value` if any is null."""
    median = greatest(least(left, right), least(greatest(left, right), value))
    return when(value.isNull() | left.isNull() | right.isNull(), value).otherwise(
        median
    )
