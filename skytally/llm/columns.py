"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    sha2,
    struct,
    transform,
    unhex,
)

WHITESPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of `text`, used in its place for equality comparisons."""
    return unhex(sha2(text, 256))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row. Spark would otherwise recompute it on every lambda call."""
    return transform(array(value), lambda x: func(x))[0]


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a `row` struct and add `columns` alongside it, avoiding name collisions with input columns."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unwrap_rows(df: DataFrame, *column_names: str) -> DataFrame:
    """Flatten the `row` struct created by `wrap_rows`, adding or overwriting fields with the named columns."""
    row = col("row")
    for name in column_names:
        row = row.withField(name, col(name))
    return df.select(row.alias("row")).select("row.*")
