"""Uniform random sampling stratified by zone, deterministic for a given seed and independent of row order.

Each row gets an exponentially distributed sampling key (`ticket`) derived from a hash of its values, and the rows
with the smallest keys in each zone are selected. Duplicate rows would share a hash, so they are counted and their
keys are generated together as order statistics: among `m` keys, the gaps are exponential with rates m, m - 1, etc.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    least,
    lit,
    ln,
    sequence,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from skytally.functions.geo import has_valid_coordinates, zone_columns
from skytally.operators.lookup import Lookup
from skytally.operators.ranking import get_top_n_per_key

_ZONE_KEYS = ["zone_lat", "zone_lon"]
_SAMPLE_COLUMNS = ["icao24", "ingestion_time", "longitude", "latitude"]


def draw_weighted_sample(
    positions: DataFrame, rows_per_zone: int = 50, degrees: int = 10, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `rows_per_zone` rows from each zone. `weight` is the number of rows each represents.

    The first scan counts rows per zone. The second drops rows that cannot be selected, keeping the shuffle small.
    """
    zoned_positions = positions.filter(has_valid_coordinates()).select(
        *zone_columns(degrees), *_SAMPLE_COLUMNS
    )
    # Duplicates share a snapshot, so a zone's largest snapshot is an upper bound on any row's duplicate count.
    zone_sizes = (
        zoned_positions.groupBy(*_ZONE_KEYS, "ingestion_time")
        .count()
        .groupBy(*_ZONE_KEYS)
        .agg(F.sum("count").alias("reports"), F.max("count").alias("most_copies"))
    )
    candidates = (
        Lookup(zone_sizes, _ZONE_KEYS)
        .join(zoned_positions, "inner", where=_is_sample_candidate(rows_per_zone, seed))
        .groupBy(*_ZONE_KEYS, *_SAMPLE_COLUMNS, "reports")
        .agg(count("*").alias("copies"))
    )
    sampled = get_top_n_per_key(
        _with_sampling_keys(candidates, rows_per_zone, seed),
        _ZONE_KEYS,
        ["ticket", *_SAMPLE_COLUMNS],
        rows_per_zone,
    )
    weight = col("reports") / least("reports", lit(rows_per_zone))
    return sampled.select(*_ZONE_KEYS, *_SAMPLE_COLUMNS, weight.alias("weight"))


def _uniform_from_hash(seed: int, copy_index: Column) -> Column:
    """Return a uniform value in the open interval (0, 1), derived from the top 52 bits of the row's hash."""
    return (
        shiftrightunsigned(
            xxhash64(lit(seed), copy_index.cast("bigint"), *_SAMPLE_COLUMNS), 12
        )
        + 0.5
    ) / 2.0**52


def _is_sample_candidate(rows_per_zone: int, seed: int) -> Column:
    """Check whether a row's smallest sampling key could fall in the lowest fraction of its zone's keys.

    The fraction is sized to hold `2 * rows_per_zone + 100` keys on average. The probability that it holds fewer
    than `rows_per_zone` is below 1e-30.
    """
    fraction = least((2 * rows_per_zone + 100) / col("reports"), lit(1.0))
    return _uniform_from_hash(seed, lit(0)) > (1 - fraction) ** col("most_copies")


def _with_sampling_keys(
    candidates: DataFrame, rows_per_zone: int, seed: int
) -> DataFrame:
    """Explode each row into `min(copies, rows_per_zone)` rows, each with its own sampling key (`ticket`)."""
    copies = col("copies")
    copy_indices = sequence(lit(0), least(copies, lit(rows_per_zone)) - 1)
    gaps = transform(
        copy_indices, lambda i: -ln(_uniform_from_hash(seed, i)) / (copies - i)
    )
    running_sums = transform(
        "gaps",
        lambda gap, i: aggregate(F.slice("gaps", 1, i), gap, lambda acc, x: acc + x),
    )
    return (
        candidates.withColumn("gaps", gaps)
        .withColumn("ticket", explode(running_sums))
        .drop("gaps")
    )
