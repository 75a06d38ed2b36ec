"""Score how well two reports match the same aircraft, and find each report's best match with an exact search.

A fix is a report together with its stale duplicates. Candidate pairs come from an equi-join on address, time slot
and the grid cell of the dead-reckoned position at the slot's midpoint. In dense cells, the search starts with small
cells and narrow altitude and velocity bands, then expands only for fixes that could still have a better match. This
limits the number of comparisons per fix without pruning any candidate that could be the best match.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    make_dt_interval,
    nullif,
    sequence,
    sqrt,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from skytally.functions.clock import MICROS_PER_SECOND, period_index, seconds_between
from skytally.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    as_struct,
    heading_vector,
    squared_distance,
    unit_vector,
    vector_to_lat_lon,
)
from skytally.functions.values import MAX_SPEED, finite_or_null, plausible_speed
from skytally.operators.lookup import Lookup
from skytally.operators.ranking import get_top_n_per_key
from skytally.operators.sequences import as_of_join
from skytally.operators.spatial import grid_cell, with_cells_in_reach
from skytally.workspace import materialize, materialize_and_measure

# Cells with more fixes than this use an expanding-radius search.
DENSE_CELL_THRESHOLD = 100

_POSITION_ERROR_M = 500
_REPORT_AGE_SECONDS = 20

# Maximum mismatch penalty for each non-position attribute, and the cost added each time the time gap doubles.
_ALTITUDE_MISMATCH_COST = 0.5
_MISSING_ALTITUDE_COST = 0.25
_VELOCITY_MISMATCH_COST = 0.3
_SQUAWK_MISMATCH_COST = 0.3
_CALLSIGN_MISMATCH_COST = 1.0
_GAP_DOUBLING_COST = 0.3

# Velocity change, in m/s, that corresponds to a mismatch score of 1 for long time gaps.
_MAX_DEVIATION = 600

# Mismatch thresholds for successive search passes over dense cells. None exceeds the maximum altitude or velocity
# penalty, so each threshold also bounds the altitude and velocity differences.
_TOLERANCES = (1 / 1024, 1 / 256, 1 / 64, 1 / 16, 1 / 4)

# Cell and band width, as a multiple of the maximum difference allowed in a search pass.
_CELL_WIDTH_FACTOR = 3
_EPSILON = 1e-9

_JOIN_KEYS = ["icao24", "slot", "cell", "band"]


def max_travel_km(seconds: Column | int) -> Column | float:
    """Return the maximum distance between two reports from the same aircraft ingested `seconds` apart."""
    return (_POSITION_ERROR_M + MAX_SPEED * (seconds + _REPORT_AGE_SECONDS)) / 1000


def has_known_position() -> Column:
    """Return false at (0, 0): transponders send it when their position is unknown, so proximity there is meaningless."""
    return (col("latitude") != 0) | (col("longitude") != 0)


def build_fix_struct(first_seen_col: str, last_seen_col: str) -> Column:
    """Build the `fix` struct used for mismatch scoring. Unknown velocity defaults to zero, and speed to `MAX_SPEED`."""
    heading = finite_or_null("true_track")
    speed = when(heading.isNotNull(), plausible_speed())
    velocity = {
        axis: coalesce(speed * component, lit(0.0))
        for axis, component in heading_vector(heading).items()
    }
    return struct(
        col(first_seen_col).alias("first_seen"),
        col(last_seen_col).alias("last_seen"),
        as_struct(
            {
                axis: EARTH_RADIUS_M * component
                for axis, component in unit_vector().items()
            }
        ).alias("place"),
        as_struct(velocity).alias("velocity"),
        coalesce(speed, lit(MAX_SPEED)).alias("speed"),
        "baro_altitude",
        "callsign",
        "squawk",
    ).alias("fix")


@dataclass(frozen=True)
class PredecessorSearch:
    """Search for predecessor fixes that ended up to `silence` seconds earlier. `same_snapshot` also allows a zero gap."""

    silence: int
    same_snapshot: bool = True
    crowd: int = DENSE_CELL_THRESHOLD

    def likeliest(
        self, starts: DataFrame, ends: DataFrame, max_end_count: int
    ) -> DataFrame:
        """Return each start's lowest-`cost` predecessor, if any, from `ends`, which has at most `max_end_count` rows.

        Both inputs need `icao24`, `fix`, `node` (the row ID) and `owner`. Rows with the same owner are never paired.
        The result has the start's node as `later`, and the end's node and owner as `earlier` and `earlier_owner`.
        """
        starts = starts.select(
            "icao24", col("node").alias("later"), "owner", col("fix").alias("start")
        )
        ends = ends.select("icao24", "node", "owner", "fix").toDF(
            "icao24", "earlier", "earlier_owner", "end"
        )
        keyed_ends = self._placed(ends, 1)
        keyed_starts = self._around(starts, 1)
        dense_keys = (
            keyed_ends.groupBy(*_JOIN_KEYS)
            .count()
            .filter(col("count") > self.crowd)
            .drop("count")
        )
        if (
            max_end_count <= self.crowd
            or not (
                dense_cells := Lookup(dense_keys, _JOIN_KEYS, cells=count("*"))
            ).measured["cells"]
        ):
            return _select_lowest_cost_pairs(
                self._costs(keyed_starts.join(keyed_ends.hint("merge"), _JOIN_KEYS))
            )

        matches = self._costs(
            dense_cells.join(keyed_starts, "anti").join(keyed_ends, _JOIN_KEYS)
        )
        dense_starts = (
            dense_cells.join(keyed_starts, "semi").select(*starts.columns).distinct()
        )
        pending = materialize(self._with_least_cost(dense_starts, ends)).withColumn(
            "doubt", lit(1.0)
        )
        for tolerance in (*_TOLERANCES, 1):
            candidates = _join_candidate_pairs(
                self._around(pending, tolerance), self._placed(ends, tolerance)
            )
            matches = materialize(
                _select_lowest_cost_pairs(self._costs(candidates).unionByName(matches))
            )
            # Any end not yet compared has a mismatch above the tolerance and a time gap cost of at least `least_cost`.
            with_margin = pending.join(matches, "later", "left").withColumn(
                "doubt", col("cost") - col("least_cost")
            )
            unresolved = with_margin.filter(
                col("doubt").isNull() | (col("doubt") >= tolerance)
            )
            pending, metrics = materialize_and_measure(
                unresolved.select(*pending.columns), count=count("*")
            )
            if not metrics["count"]:
                break
        return matches

    def cost(self, end: Column, start: Column) -> Column:
        """Return the mismatch score plus the time gap cost, or null if the fixes cannot be the same aircraft."""
        gap = seconds_between(end["last_seen"], start["first_seen"])
        mismatch = self._misfit(end, start)
        is_valid_gap = (gap >= 0 if self.same_snapshot else gap > 0) & (
            gap <= self.silence
        )
        return when(
            is_valid_gap,
            nullif(least(mismatch, lit(1.0)), lit(1.0)) + _time_gap_cost(gap),
        )

    def _costs(self, pairs: DataFrame) -> DataFrame:
        # explode() blocks predicate pushdown into the join, which would otherwise evaluate the cost twice.
        cost = explode(array(self.cost(col("end"), col("start")))).alias("cost")
        cross_owner_pairs = pairs.filter("owner != earlier_owner")
        return cross_owner_pairs.select(
            "later", "earlier", "earlier_owner", cost
        ).filter("cost IS NOT NULL")

    def _with_least_cost(self, starts: DataFrame, ends: DataFrame) -> DataFrame:
        """Keep starts with a same-address end in the lookback window, adding the shortest gap's cost as `least_cost`."""
        cutoff_time = timestamp_micros(
            unix_micros("start.first_seen") - int(not self.same_snapshot)
        )
        end_times = ends.select("icao24", "end.last_seen")
        with_latest_end = as_of_join(
            starts.withColumn("before", cutoff_time),
            end_times,
            "icao24",
            "before",
            "last_seen",
        )
        gap = seconds_between("entry.last_seen", "start.first_seen")
        return with_latest_end.filter(gap <= self.silence).select(
            *starts.columns, _time_gap_cost(gap).alias("least_cost")
        )

    def _placed(self, ends: DataFrame, tolerance: float) -> DataFrame:
        """Add the `slot`, `cell` and `band` join key columns to each end."""
        with_slot = ends.withColumn("slot", period_index("end.last_seen", self.silence))
        band = reduce(
            xxhash64, map(floor, self._bands(col("end"), tolerance)), xxhash64(lit(0))
        )
        extrapolated = self._reckoned(with_slot, "end", self._valid_at(col("end")))
        cell = grid_cell(_CELL_WIDTH_FACTOR * self._radius_km(tolerance))
        return extrapolated.select(
            *with_slot.columns, cell.alias("cell"), band.alias("band")
        )

    def _around(self, starts: DataFrame, tolerance: float) -> DataFrame:
        """Explode each start into every join key that an end within the mismatch tolerance could have.

        In dense cells, a start's `doubt` is the highest mismatch an end can have and still beat the current best match.
        """
        slot = period_index("start.first_seen", self.silence)
        radius_km = self._radius_km(tolerance)
        with_slot = starts.withColumn("slot", explode(sequence(slot - 1, slot)))
        extrapolated = self._reckoned(with_slot, "start", "start.first_seen")
        keyed = with_cells_in_reach(
            extrapolated, radius_km, _CELL_WIDTH_FACTOR * radius_km
        ).withColumn("band", xxhash64(lit(0)))
        for band in self._bands(col("start"), tolerance):
            margin = (
                least(col("doubt") / tolerance + _EPSILON, lit(1)) / _CELL_WIDTH_FACTOR
            )
            nearby_bands = explode(
                array_distinct(array(floor(band - margin), floor(band + margin)))
            )
            keyed = (
                keyed.withColumn("nearby", nearby_bands)
                .withColumn("band", xxhash64("band", "nearby"))
                .drop("nearby")
            )
        return keyed

    def _reckoned(
        self, df: DataFrame, fix_col: str, fix_time: Column | str
    ) -> DataFrame:
        """Add the fix's dead-reckoned `latitude` and `longitude` at the midpoint of the row's time slot."""
        seconds = (col("slot") + 0.5) * self.silence - unix_micros(
            fix_time
        ) / MICROS_PER_SECOND
        position = (
            col(f"{fix_col}.place.{axis}") + col(f"{fix_col}.velocity.{axis}") * seconds
            for axis in AXES
        )
        return df.withColumns(vector_to_lat_lon(*position))

    def _radius_km(self, tolerance: float) -> float:
        """Return the search radius around a dead-reckoned position, allowing for position or velocity mismatch."""
        max_seconds = 2 * self.silence
        max_error_m = (
            _POSITION_ERROR_M
            + MAX_SPEED * (_REPORT_AGE_SECONDS + max_seconds / 2)
            + min(max_seconds**2 / 10, 50 * max_seconds)
        )
        if tolerance > _VELOCITY_MISMATCH_COST:
            return (max_error_m + 2 * MAX_SPEED * self.silence) / 1000
        return (
            1.01
            * tolerance
            * max(max_error_m, self._widest_swerve() * self.silence)
            / 1000
        )

    def _bands(self, fix: Column, tolerance: float) -> list[Column]:
        """Return altitude and velocity in units of band width, or an empty list if the tolerance does not bound them."""
        if tolerance > _MISSING_ALTITUDE_COST:
            return []
        width = 1.01 * _CELL_WIDTH_FACTOR * tolerance
        altitude = coalesce(fix["baro_altitude"], lit(0.0)) / (
            width * _max_altitude_change_m(2 * self.silence)
        )
        return [
            altitude,
            *(fix["velocity"][axis] / (width * self._widest_swerve()) for axis in AXES),
        ]

    def _widest_swerve(self) -> float:
        return min(100 + 5 * 2 * self.silence, _MAX_DEVIATION)

    def _valid_at(self, end: Column) -> Column:
        """Return the effective time of an end's position. A fix unchanged for longer than `silence` is probably parked."""
        return greatest(
            end["first_seen"],
            end["last_seen"] - make_dt_interval(secs=lit(self.silence)),
        )

    def _misfit(self, end: Column, start: Column) -> Column:
        """Return the mismatch score: 0 for a perfect match, 1 or more if the fixes cannot be the same aircraft."""
        seconds = seconds_between(self._valid_at(end), start["first_seen"])
        avg_velocity = {
            axis: (end["velocity"][axis] + start["velocity"][axis]) / 2 for axis in AXES
        }
        predicted = as_struct(
            {axis: end["place"][axis] + avg_velocity[axis] * seconds for axis in AXES}
        )
        # Allow for report latency, turns and speed changes.
        max_error_m = _POSITION_ERROR_M + greatest(end["speed"], start["speed"]) * (
            _REPORT_AGE_SECONDS + seconds / 2
        )
        max_error_m += least(seconds * seconds / 10, 50 * seconds)
        altitude_mismatch = F.abs(
            end["baro_altitude"] - start["baro_altitude"]
        ) / _max_altitude_change_m(seconds)
        one_altitude_missing = (
            end["baro_altitude"].isNull() != start["baro_altitude"].isNull()
        )
        velocity_change = sqrt(squared_distance(end["velocity"], start["velocity"]))
        return (
            sqrt(squared_distance(predicted, start["place"])) / max_error_m
            + least(
                coalesce(
                    altitude_mismatch,
                    _MISSING_ALTITUDE_COST * one_altitude_missing.cast("int"),
                ),
                lit(_ALTITUDE_MISMATCH_COST),
            )
            + least(
                velocity_change / least(100 + 5 * seconds, lit(_MAX_DEVIATION)),
                lit(_VELOCITY_MISMATCH_COST),
            )
            + when(end["squawk"] != start["squawk"], _SQUAWK_MISMATCH_COST).otherwise(
                0.0
            )
            + when(
                end["callsign"] != start["callsign"], _CALLSIGN_MISMATCH_COST
            ).otherwise(0.0)
        )


def _join_candidate_pairs(keyed_starts: DataFrame, keyed_ends: DataFrame) -> DataFrame:
    """Join starts to ends on the join keys. Most rows in small cells have no match, so prefilter on key hashes."""
    end_lookup = Lookup(_semi_join_on_key_hash(keyed_ends, keyed_starts), _JOIN_KEYS)
    return end_lookup.join(
        (
            keyed_starts
            if end_lookup.is_broadcast
            else _semi_join_on_key_hash(keyed_starts, end_lookup.table)
        ),
        "inner",
    )


def _semi_join_on_key_hash(left: DataFrame, right: DataFrame) -> DataFrame:
    key_hash = xxhash64(*_JOIN_KEYS).alias("digest")
    return (
        Lookup(right.select(key_hash).distinct(), ["digest"])
        .join(left.select("*", key_hash), "semi")
        .drop("digest")
    )


def _select_lowest_cost_pairs(pairs: DataFrame) -> DataFrame:
    return get_top_n_per_key(pairs, ["later"], ["cost", "earlier"], 1).drop("rank")


def _max_altitude_change_m(seconds: Column | int) -> Column | int:
    return 500 + 30 * seconds


def _time_gap_cost(seconds: Column) -> Column:
    return _GAP_DOUBLING_COST * log2(seconds + _REPORT_AGE_SECONDS / 2)
