"""Normalisation and validation of the identifiers and measurements in the feeds."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, nullif, rint, trim, when

from skytally.functions import ColumnOrName

# Transponder codes for a hijacking, a radio failure and a general emergency.
EMERGENCY_SQUAWKS = ("7500", "7600", "7700")

METRES_PER_FOOT = 0.3048

# Maximum plausible ground speed of a civil aircraft, in m/s. Higher readings are errors.
MAX_SPEED = 400.0


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim a string, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def normalise_address(text: ColumnOrName = "icao24") -> Column:
    """Trim and lowercase a transponder address for use as a join key, returning null if it is empty."""
    return lower(trim_to_null(text))


def is_airborne() -> Column:
    """Check whether the aircraft is airborne, returning null if `on_ground` is null."""
    return ~col("on_ground")


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is neither NaN nor infinite, returning null for null input."""
    return F.abs(number) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in a numeric column with null."""
    return when(is_finite(col_name), col(col_name))


def plausible_speed() -> Column:
    """Return `velocity` if it is between 0 and `MAX_SPEED`, otherwise null."""
    return when(col("velocity").between(0, MAX_SPEED), col("velocity"))


def decimal_number(text: Column) -> Column:
    """Parse a decimal string as a double. A plain cast would also accept `12f`, `0x1p3` and `inf`."""
    return when(text.rlike(r"^[-+.\deE ]++\z"), text.try_cast("double"))


def truth_value(text: Column) -> Column:
    """Parse `true` or `false` as a boolean. A plain cast would also accept `n`, `yes` and `1`."""
    return when(lower(text).isin("true", "false"), text.try_cast("boolean"))


def whole_number(text: Column) -> Column:
    """Parse a string such as `3` or `3.0` as an integer, returning null for fractional or non-numeric input."""
    number = decimal_number(text)
    return coalesce(
        text.try_cast("bigint"), when(number == rint(number), number.try_cast("bigint"))
    )


def length_in_metres(value_col: str, unit_col: str) -> Column:
    """Convert a positive, finite length with unit code 0 (metres) or 1 (feet) to metres; otherwise return null."""
    length = when(col(value_col) > 0, finite_or_null(value_col))
    return when(col(unit_col) == 0, length).when(
        col(unit_col) == 1, length * METRES_PER_FOOT
    )
