"""Shuffle rows uniformly into shards of exact sizes, with one exchange and no global sort.

The method follows Gustedt, "Efficient sampling of random permutations" (2008). In a uniform permutation, the
row counts sent from each partition to each target form a hypergeometric matrix. Sampling that matrix,
permuting every partition, exchanging, and permuting every target therefore makes all orders equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import arrow_udf, col, lit, row_number, xxhash64

from skytally.llm.batches import lengths_to_offsets, run_indices, concat_ranges
from skytally.llm.columns import unwrap_rows, wrap_rows
from skytally.operators.lookup import Lookup
from skytally.workspace import new_scratch_path

# Minimum total number of cells to split the shards into, so that parallelism stays high with few shards.
_MIN_CELLS = 1024


def shard_table(
    spark: SparkSession,
    path: str,
    num_shards: int,
    seed: int = 0,
    partition_rows: int = 65_536,
    cell_rows: int = 32_768,
) -> DataFrame:
    """Read a Parquet table and assign each row a `shard` and a consecutive, zero-based `slot` within it.

    Shard sizes differ by at most one row. A partition is a range of `partition_rows` stored rows, and a target is a
    cell of at most `cell_rows` slots, so no task holds a whole shard. Rows are identified by file and row index,
    so the same files and seed give the same result regardless of input splits or task retries.

    Column values are never inspected: nulls, long texts and duplicate rows are assigned like any others, and an empty
    table returns no rows. Existing `shard` and `slot` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    df = spark.read.parquet(path)
    metadata = df.metadataColumn("_metadata")
    wrapped = wrap_rows(df, file=metadata["file_path"], row_index=metadata["row_index"])

    # This collects only one count per file, which is less than Spark itself keeps to plan the scan.
    file_counts = wrapped.groupBy("file").count().toArrow().sort_by("file")
    offsets = lengths_to_offsets(file_counts["count"].to_numpy())
    file_offsets = Lookup(
        spark.createDataFrame(
            pa.table({"file": file_counts["file"], "first_row": offsets[:-1]})
        ),
        ["file"],
    )
    total_rows = int(offsets[-1])
    exchange = Exchange(
        total_rows,
        num_shards,
        seed,
        partition_rows,
        min(cell_rows, total_rows // _MIN_CELLS + 1),
    )

    @arrow_udf("struct<shard: int, first_slot: bigint>")
    def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return exchange.deal(batches)

    cell_window = Window.partitionBy("shard", "first_slot").orderBy(
        xxhash64(lit(seed), "position"), "position"
    )
    sharded = (
        file_offsets.join(wrapped, "inner")
        .select("row", (col("first_row") + col("row_index")).alias("position"))
        .withColumn("cell", assign_cells("position"))
        .select("row", "position", "cell.*")
        .withColumn("slot", col("first_slot") + row_number().over(cell_window) - 1)
    )
    return unwrap_rows(sharded, "shard", "slot")


def shard_rows(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Apply `shard_table` to a DataFrame, first writing it to shared scratch storage to get stable row positions."""
    path = new_scratch_path(df.sparkSession, "unsharded")
    df.write.parquet(path)
    return shard_table(df.sparkSession, path, num_shards, seed)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write sharded rows to a new Parquet directory partitioned by `shard`, with each file sorted by `slot`."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


@dataclass(frozen=True)
class Exchange:
    """The communication matrix between partitions and cells. It is never materialized: tasks sample the rows they need."""

    total: int
    shards: int
    seed: int
    partition_rows: int
    cell_rows: int

    def cells(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the shard, first slot and slot count of every cell."""
        shard_sizes = self.total // self.shards + (
            np.arange(self.shards) < self.total % self.shards
        )
        cells_per_shard = -(-shard_sizes // self.cell_rows)
        shard = run_indices(cells_per_shard)
        first_slot = concat_ranges(0, cells_per_shard) * self.cell_rows
        return (
            shard.astype(np.int32),
            first_slot,
            np.minimum(shard_sizes[shard] - first_slot, self.cell_rows),
        )

    def matrix_row(self, partition: int) -> np.ndarray:
        """Return the number of rows a partition sends to each cell.

        The partition range is bisected repeatedly, with one draw splitting the slots between the two halves. Each
        draw is seeded by its range bounds, so all tasks reproduce the same draws on the way to their own partitions.
        """
        low = 0
        high = -(-self.total // self.partition_rows)
        slots = self.cells()[2]
        while high - low > 1:
            middle = (low + high) // 2
            lower_slots = draw_hypergeometric(
                self._random(low, high), slots, (middle - low) * self.partition_rows
            )
            low, high, slots = (
                (low, middle, lower_slots)
                if partition < middle
                else (middle, high, slots - lower_slots)
            )
        return slots

    def deal(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Assign each row position to a cell by randomly permuting its partition's cell allocation."""
        shard, first_slot, _ = self.cells()

        @lru_cache(maxsize=4)
        def get_cell_assignments(partition: int) -> np.ndarray:
            return self._random(partition, partition + 1).permutation(
                run_indices(self.matrix_row(partition))
            )

        for positions in batches:
            partitions, offsets = np.divmod(positions.to_numpy(), self.partition_rows)
            cell_indices = np.empty(len(positions), np.int64)
            for partition in np.unique(partitions).tolist():
                in_partition = partitions == partition
                cell_indices[in_partition] = get_cell_assignments(partition)[
                    offsets[in_partition]
                ]
            yield pa.StructArray.from_arrays(
                [shard[cell_indices], first_slot[cell_indices]], ["shard", "first_slot"]
            )

    def _random(self, low: int, high: int) -> np.random.Generator:
        return np.random.default_rng([low, high, self.seed % 2**64])


def draw_hypergeometric(
    rng: np.random.Generator, category_sizes: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample `sample_size` items without replacement and return the count per category.

    NumPy's own sampler is limited to a billion items. This uses binomial sampling instead, then removes any surplus
    or fills any shortfall the same way. Every step treats all items alike, so all subsets are equally likely.
    """
    sampled = np.zeros_like(category_sizes)
    while shortfall := sample_size - int(sampled.sum()):
        available = category_sizes - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(
            available, abs(shortfall) / available.sum()
        )
    return sampled
