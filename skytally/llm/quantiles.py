"""Mergeable quantile sketches stored as plain tables, based on Masson, Rim and Lee, "DDSketch" (2019).

A sketch counts values in geometrically growing buckets, so every quantile has a relative error of at most
`ACCURACY`. Sketches are merged by summing counts. Unlike a sampling sketch, the result does not depend on
partitioning, and sketches of separate batches can be stored and merged later.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log, when

ACCURACY = 0.005

_GROWTH_FACTOR = (1 + ACCURACY) / (1 - ACCURACY)

# Smaller values are treated as zero, which bounds a sketch of values up to a billion at about 4,000 rows.
_MIN_VALUE = 1e-9
_ZERO_BUCKET = math.floor(math.log(_MIN_VALUE, _GROWTH_FACTOR))


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sketch a non-negative numeric column, returning the keys, `bucket` and `count`. Nulls are ignored."""
    bucket = when(col(value_col) < _MIN_VALUE, _ZERO_BUCKET).otherwise(
        ceil(log(_GROWTH_FACTOR, value_col))
    )
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into one per distinct value of `keys`."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return the value `count` per key, plus one quantile column for each named probability."""
    key_window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(key_window.orderBy("bucket")) / F.sum(
        "count"
    ).over(key_window)
    bucket_value = when(col("bucket") == _ZERO_BUCKET, 0.0).otherwise(
        2 * F.pow(_GROWTH_FACTOR, "bucket") / (_GROWTH_FACTOR + 1)
    )
    quantile_columns = (
        F.min(when(col("reached") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    )
    cdf = merge_sketches(sketches, keys).withColumn("reached", cumulative_fraction)
    return cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_columns)
