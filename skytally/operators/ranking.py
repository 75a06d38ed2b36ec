"""Select the top rows per key without shuffling an entire large group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, when


def get_max_row_per_key(
    df: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Each key's greatest whole row by `first_by`, then by the other columns in order; nulls are lowest.

    This is an aggregate, not a window, so a key with very many rows is reduced before the shuffle. It also
    works on streams.
    """
    sort_columns = order_by + [
        name for name in df.columns if name not in keys + order_by
    ]
    max_rows = df.groupBy(*keys).agg(F.max(struct(*sort_columns)).alias("_best"))
    return max_rows.select(
        *(name if name in keys else f"_best.{name}" for name in df.columns)
    )


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, ascending by `order_by`, with a one-based `rank` column.

    For `n` up to 1000, Spark also applies the limit before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def upsert_max_rows(
    existing: DataFrame, incoming: DataFrame, key: str, order_by: list[str]
) -> DataFrame:
    """Upsert `incoming` into `existing`, keeping the maximum row per key as in `get_max_row_per_key`.

    The added `action` column is `inserted` for a new key, `updated` if an incoming row is greater than
    every existing row for its key, and `kept` otherwise.
    """
    row = struct(
        *order_by, *(name for name in existing.columns if name not in (key, *order_by))
    )
    action = when(col("_held").isNull(), "inserted").when(
        col("_best") > col("_held"), "updated"
    )
    return (
        existing.select(key, row.alias("_best"), row.alias("_held"))
        .unionByName(incoming.select(key, row.alias("_best")), allowMissingColumns=True)
        .groupBy(key)
        .agg(F.max("_best").alias("_best"), F.max("_held").alias("_held"))
        .select(key, "_best.*", action.otherwise("kept").alias("action"))
        .select(*existing.columns, "action")
    )
