"""Split skewed groups into tiles to distribute all-pairs comparisons within each group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from skytally.operators.lookup import Lookup

TILE_KEYS = ["low", "high"]


def in_tiles(
    rows: DataFrame, keys: list[str], kind: str, noise: Column, block_rows: int
) -> DataFrame:
    """Split each group into blocks of about `block_rows` rows, and replicate each row to every tile of its `block`.

    `noise` is the salt that assigns rows to blocks. A tile is a pair of blocks, `low` and `high`. Callers should
    compare two rows only if `low` equals `high` or the rows are in different blocks, which holds in exactly one tile.
    Rows with the same non-null `kind` need no comparison, so a group's most frequent kind gets dedicated blocks
    that are never paired with each other.
    """
    group_sizes = rows.groupBy(*keys).agg(count("*").alias("_size"))
    skewed_groups = Lookup(
        group_sizes.filter(col("_size") > block_rows), keys, count=count("*")
    )
    if not skewed_groups.measured["count"]:
        return rows.withColumns(
            {name: lit(0).cast("bigint") for name in ("block", *TILE_KEYS)}
        )
    most_frequent = F.max(when(col(kind).isNotNull(), struct("count", kind))).alias(
        "_core"
    )
    dominant_kinds = (
        skewed_groups.join(rows, "inner")
        .groupBy(*keys, "_size", kind)
        .count()
        .groupBy(*keys, "_size")
        .agg(most_frequent)
    )

    is_dominant = col(kind) == col("_core")[kind]
    dominant_count = coalesce("_core.count", lit(0))
    num_other_blocks = coalesce(
        ceil((col("_size") - dominant_count) / block_rows), lit(1)
    )
    num_dominant_blocks = ceil(dominant_count / block_rows)
    block = when(
        is_dominant, num_other_blocks + pmod(noise, num_dominant_blocks)
    ).otherwise(pmod(noise, num_other_blocks))
    num_tiles = when(is_dominant, num_other_blocks).otherwise(
        num_other_blocks + num_dominant_blocks
    )
    return (
        Lookup(dominant_kinds, keys)
        .join(rows)
        .withColumn("block", block)
        .withColumn(
            "_partner", explode(when(num_tiles > 0, sequence(lit(0), num_tiles - 1)))
        )
        .withColumns(
            {"low": least("block", "_partner"), "high": greatest("block", "_partner")}
        )
        .select(*rows.columns, "block", *TILE_KEYS)
    )
