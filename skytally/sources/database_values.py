"""Encode values that some databases reject or alter, since a single one could block a job permanently.

Tables created in those databases get extra overflow columns that store such values as JSON and are otherwise null.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    isnull,
    length,
    struct,
    substring,
    to_json,
    when,
)

from skytally.functions.values import finite_or_null, is_finite

# String columns used in filters or as upsert keys.
IDENTIFIER_COLUMNS = ("icao24", "callsign", "origin_country")

# These databases reject NaN and infinite values.
_FINITE_ONLY_URL_PREFIXES = (
    "jdbc:derby:",
    "jdbc:mysql:",
    "jdbc:mariadb:",
    "jdbc:sqlserver:",
    "jdbc:db2:",
)
_SPECIAL_DOUBLES_COLUMN = "special_doubles"

# In these databases Spark maps strings to CLOBs, which cannot be compared, so identifiers use VARCHAR instead.
_CLOB_URL_PREFIXES = ("jdbc:derby:", "jdbc:db2:")
_LONG_IDENTIFIERS_COLUMN = "long_identifiers"
_MAX_IDENTIFIER_LENGTH = 250
_BYTES_PER_CHARACTER = 4


def get_overflow_columns(url: str) -> list[str]:
    """Return the overflow columns that a new table needs in the database at `url`."""
    prefixes_by_column = {
        _SPECIAL_DOUBLES_COLUMN: _FINITE_ONLY_URL_PREFIXES,
        _LONG_IDENTIFIERS_COLUMN: _CLOB_URL_PREFIXES,
    }
    return [
        column
        for column, prefixes in prefixes_by_column.items()
        if url.startswith(prefixes)
    ]


def get_comparable_column_types(
    encoded_df: DataFrame, key_columns: Sequence[str]
) -> str:
    """Return the VARCHAR definitions needed to make the identifiers in `key_columns` comparable.

    `encoded_df` must come from `encode_overflow_values`.
    """
    columns = [
        name
        for name in _get_identifier_columns(encoded_df)
        if name in key_columns and _LONG_IDENTIFIERS_COLUMN in encoded_df.columns
    ]
    return ", ".join(
        f"{name} VARCHAR({_BYTES_PER_CHARACTER * _MAX_IDENTIFIER_LENGTH})"
        for name in columns
    )


def encode_overflow_values(df: DataFrame, table_columns: Collection[str]) -> DataFrame:
    """Move unsupported values to the overflow columns present in `table_columns`.

    If any double or identifier in a row is unsupported, all of that row's values of the same kind are stored as JSON.
    """
    if _SPECIAL_DOUBLES_COLUMN in table_columns and (
        double_columns := _get_double_columns(df)
    ):
        doubles_json = to_json(
            struct(*(col(name).cast("string").alias(name) for name in double_columns))
        )
        overflow = when(
            reduce(or_, map(_is_special_double, double_columns)), doubles_json
        )
        df = df.withColumns(
            {
                _SPECIAL_DOUBLES_COLUMN: overflow,
                **{name: finite_or_null(name) for name in double_columns},
            }
        )
    if _LONG_IDENTIFIERS_COLUMN in table_columns and (
        identifier_columns := _get_identifier_columns(df)
    ):
        is_too_long = reduce(
            or_, (length(name) > _MAX_IDENTIFIER_LENGTH for name in identifier_columns)
        )
        overflow = when(is_too_long, to_json(struct(*identifier_columns)))
        truncated_columns = {
            name: substring(name, 1, _MAX_IDENTIFIER_LENGTH)
            for name in identifier_columns
        }
        df = df.withColumns({_LONG_IDENTIFIERS_COLUMN: overflow, **truncated_columns})
    return df


def decode_overflow_values(
    df: DataFrame, filters: Mapping[str, str] | None = None
) -> DataFrame:
    """Reverse `encode_overflow_values`. Identifier `filters` are applied first to allow predicate pushdown."""
    has_long_identifiers = _LONG_IDENTIFIERS_COLUMN in df.columns
    for name, value in (filters or {}).items():
        df = df.filter(
            col(name)
            == (value[:_MAX_IDENTIFIER_LENGTH] if has_long_identifiers else value)
        )
    overflow_specs = {
        _SPECIAL_DOUBLES_COLUMN: (_get_double_columns(df), "double"),
        _LONG_IDENTIFIERS_COLUMN: (_get_identifier_columns(df), "string"),
    }
    for overflow_column, (columns, dtype) in overflow_specs.items():
        if overflow_column in df.columns:
            original = from_json(overflow_column, "map<string, string>")
            decoded = {
                name: when(isnull(overflow_column), col(name)).otherwise(
                    original[name].cast(dtype)
                )
                for name in columns
            }
            df = df.withColumns(decoded).drop(overflow_column)
    return df


def _get_double_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "double"]


def _get_identifier_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in df.dtypes
        if name in IDENTIFIER_COLUMNS and dtype == "string"
    ]


def _is_special_double(name: str) -> Column:
    value = col(name)
    is_negative_zero = (value == 0) & (value.cast("string") == "-0.0")
    return ~is_finite(value) | is_negative_zero
