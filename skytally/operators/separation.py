"""Separate individual aircraft that share a transponder address.

The cheapest sufficient check is used. An address with no conflicting positions is treated as one aircraft.
Within a shared address, the same applies to a callsign with no conflicting positions. Only the remaining
reports need motion-based tracking.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    exists,
    expr,
    floor,
    inline,
    lag,
    last,
    shiftleft,
    shiftright,
    struct,
    upper,
    when,
    xxhash64,
)

from skytally.functions.clock import HOUR, period_index, seconds_between
from skytally.functions.geo import distance_km, has_valid_coordinates
from skytally.functions.values import finite_or_null, trim_to_null
from skytally.operators import tracking
from skytally.operators.fixes import has_known_position, max_travel_km
from skytally.operators.fleet import clean_addresses
from skytally.operators.lookup import Lookup
from skytally.operators.sequences import (
    number_sessions,
    session_slot,
    span_bounds,
    with_overlapping_slices,
)
from skytally.operators.tracks import CONTACT_GAP_SECONDS
from skytally.workspace import configured, materialize_with_size

# Reports are aggregated into ticks of this length, which bounds the number of rows per identifier and hour.
_TICK_SECONDS = 5

# After this long, an aircraft could have reached an outlier's position, so a return to it is inconclusive.
_RETURN_SECONDS = 180

# Fixed-point scale used to pack a latitude and longitude into one integer.
_STEPS_PER_DEGREE = 100_000

# Contacts get one row per day they cover, which limits join fan-out regardless of the length of the history.
_SLOTS_PER_DAY = 24 * HOUR // CONTACT_GAP_SECONDS


def split_shared_addresses(positions: DataFrame) -> DataFrame:
    """Return the deduplicated position reports of all shared addresses, each with its aircraft's `track_id`.

    `stray` flags outliers: reports that are not reachable from any of their nearest neighbours in the track.
    """
    _, shared_reports, _ = _split_by_shared_identifier(
        _normalize_reports(positions), ["icao24"]
    )
    return _flag_outliers(_split(shared_reports))


def build_physical_tracks(positions: DataFrame) -> DataFrame:
    """Return all reports with valid coordinates, adding a `track_id` per contact with a physical aircraft."""
    tracks, shared_reports, has_shared = _split_by_shared_identifier(
        _normalize_reports(positions), ["icao24"]
    )
    return tracks.unionByName(_split(shared_reports)) if has_shared else tracks


def _normalize_reports(positions: DataFrame) -> DataFrame:
    return clean_addresses(positions.filter(has_valid_coordinates())).select(
        "icao24",
        "ingestion_time",
        upper(trim_to_null("callsign")).alias("callsign"),
        "squawk",
        "latitude",
        "longitude",
        finite_or_null("baro_altitude").alias("baro_altitude"),
        "on_ground",
        "velocity",
        "true_track",
    )


def _split(reports: DataFrame) -> DataFrame:
    has_callsign = col("callsign").isNotNull()
    reports, metrics = materialize_with_size(
        reports.distinct(), count=count("*"), nameless=count_if(~has_callsign)
    )
    callsign_tracks, shared_reports, has_shared = _split_by_shared_identifier(
        reports.filter(has_callsign), ["icao24", "callsign"]
    )
    if not metrics["nameless"] and not has_shared:
        return callsign_tracks
    unresolved_reports = reports.filter(~has_callsign).unionByName(shared_reports)
    # Constraint propagation would inline each join key's large expression into an inferred null filter, which
    # takes longer to plan and compile than most of the searches take to run.
    with configured(
        reports.sparkSession, {"spark.sql.constraintPropagation.enabled": "false"}
    ):
        fragments, _ = materialize_with_size(
            tracking.link_reports_into_tracks(unresolved_reports)
        )
        return tracking.merge_track_fragments(
            fragments, callsign_tracks, metrics["count"]
        )


def _split_by_shared_identifier(
    reports: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame, bool]:
    """Split reports by whether their identifier (`keys`) belongs to one aircraft or is shared by several.

    Return the unshared reports with a `track_id` per continuous contact, the shared reports, and whether any are shared.
    """
    slots = (
        _flag_conflicting_points(_get_tick_extremes(reports, keys), keys)
        .groupBy(*keys, session_slot("first_seen", CONTACT_GAP_SECONDS))
        .agg(*span_bounds("first_seen", "last_seen"), bool_or("rival").alias("rival"))
    )
    day = floor(col("slot") / _SLOTS_PER_DAY).alias("day")
    is_shared = bool_or("rival").over(Window.partitionBy(*keys))
    track_id = when(~is_shared, xxhash64(*keys, "contact")).alias("track_id")
    contacts = Lookup(
        number_sessions(slots, keys, CONTACT_GAP_SECONDS, "contact")
        .groupBy(*keys, "contact", day)
        .agg(
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
            bool_or("rival").alias("rival"),
        )
        .select(*keys, "day", "first_slot", "last_slot", track_id),
        [*keys, "day"],
        shared=count_if(col("track_id").isNull()),
    )

    def with_track_id(df: DataFrame) -> DataFrame:
        slotted = df.select(
            "*", session_slot("ingestion_time", CONTACT_GAP_SECONDS)
        ).select("*", day)
        is_within_contact = expr("slot BETWEEN first_slot AND last_slot")
        return contacts.join(slotted, "inner", is_within_contact).select(
            *df.columns, "track_id"
        )

    has_shared = contacts.measured["shared"] > 0
    if contacts.is_broadcast:
        tracks = with_track_id(reports)
        return (
            tracks.filter("track_id IS NOT NULL"),
            tracks.filter("track_id IS NULL").drop("track_id"),
            has_shared,
        )
    # Shared identifiers are far fewer than contacts. Splitting on them first avoids shuffling all reports per output.
    shared_identifiers = Lookup(
        contacts.table.filter("track_id IS NULL").select(*keys).distinct(), keys
    )
    return (
        with_track_id(shared_identifiers.join(reports, "anti")),
        shared_identifiers.join(reports, "semi"),
        has_shared,
    )


def _get_tick_extremes(reports: DataFrame, keys: list[str]) -> DataFrame:
    """Return the southernmost `place` per identifier and tick, plus the northernmost if it or `caller` differs."""
    # Numeric min/max can use hash aggregation, whereas strings or structs would force a sort.
    scaled_lat, scaled_lon = (
        floor((col(axis) + 180) * _STEPS_PER_DEGREE)
        for axis in ("latitude", "longitude")
    )
    packed_position = when(has_known_position(), shiftleft(scaled_lat, 32) + scaled_lon)
    callsign_hash = when(col("callsign").isNotNull(), xxhash64("callsign"))
    extremes = (
        struct(
            agg_fn(packed_position).alias("place"),
            agg_fn(callsign_hash).alias("caller"),
        )
        for agg_fn in (F.min, F.max)
    )
    return (
        reports.groupBy(*keys, period_index("ingestion_time", _TICK_SECONDS))
        .agg(
            *span_bounds("ingestion_time"),
            array_distinct(array(*extremes)).alias("extremes"),
        )
        .select(*keys, "first_seen", "last_seen", inline("extremes"))
    )


def _unpack_point(
    first_seen: Column, packed_position: Column, callsign_hash: Column
) -> Column:
    return struct(
        first_seen.alias("first_seen"),
        (shiftright(packed_position, 32) / _STEPS_PER_DEGREE - 180).alias("latitude"),
        (packed_position % 2**32 / _STEPS_PER_DEGREE - 180).alias("longitude"),
        callsign_hash.alias("caller"),
    )


def _flag_conflicting_points(points: DataFrame, keys: list[str]) -> DataFrame:
    """Add `rival`, which flags points that indicate a second aircraft.

    A discontinuity is an impossible position jump or a callsign change. Both together indicate a second aircraft.
    Either alone may be an outlier or a new flight, but those return to the earlier track at most once. Reports from
    two aircraft interleave, so two consecutive returns also count as a conflict.
    """
    packed_columns = [col(name) for name in ("first_seen", "place", "caller")]
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*packed_columns)
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    point = col("point")
    previous = col("previous")

    def seconds_since(earlier: Column) -> Column:
        return seconds_between(earlier["first_seen"], "first_seen")

    def count_mismatches(earlier: Column) -> Column:
        is_unreachable = distance_km(earlier, point) > max_travel_km(
            seconds_since(earlier) + _TICK_SECONDS
        )
        return sum(
            when(mismatch, 1).otherwise(0)
            for mismatch in (is_unreachable, earlier["caller"] != point["caller"])
        )

    def resumes_from(earlier: Column) -> Column:
        return (
            (earlier < previous)
            & (seconds_since(earlier) <= _RETURN_SECONDS)
            & (count_mismatches(earlier) == 0)
        )

    is_discontinuity = col("differences") > 0
    previous_return = last("returns", ignorenulls=True).over(
        slice_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_overlapping_slices(points, "first_seen", before=CONTACT_GAP_SECONDS)
        .withColumn(
            "previous",
            _unpack_point(
                *(lag(column).over(slice_window) for column in packed_columns)
            ),
        )
        .withColumn("point", _unpack_point(*packed_columns))
        .withColumn("differences", count_mismatches(previous))
        .withColumn(
            "left",
            collect_list(when(is_discontinuity, previous)).over(full_slice_window),
        )
        .withColumn(
            "returns",
            when(
                is_discontinuity,
                struct(exists("left", resumes_from).alias("does"), "first_seen"),
            ),
        )
        .withColumn("before", previous_return)
        .withColumn(
            "takes_turns",
            expr("returns.does AND before.does")
            & (seconds_since(col("before")) <= _RETURN_SECONDS),
        )
        .filter("_own")
        .select(
            *points.columns,
            ((col("differences") == 2) | col("takes_turns").eqNullSafe(True)).alias(
                "rival"
            ),
        )
    )


def _flag_outliers(tracks: DataFrame) -> DataFrame:
    point_columns = ["ingestion_time", "latitude", "longitude"]
    track_window = Window.partitionBy("track_id", "_slice").orderBy(*point_columns)
    neighbours = {
        f"_near_{offset + 2}": lag(struct(*point_columns), offset).over(track_window)
        for offset in (-2, -1, 1, 2)
    }

    def is_reachable(neighbour: str) -> Column:
        seconds = F.abs(
            seconds_between(f"{neighbour}.ingestion_time", "ingestion_time")
        )
        return distance_km(neighbour) <= max_travel_km(seconds)

    return (
        with_overlapping_slices(
            tracks, "ingestion_time", CONTACT_GAP_SECONDS, CONTACT_GAP_SECONDS
        )
        .withColumns(neighbours)
        .filter("_own")
        .select(
            *tracks.columns,
            (~reduce(or_, map(is_reachable, neighbours)).eqNullSafe(True)).alias(
                "stray"
            ),
        )
    )
