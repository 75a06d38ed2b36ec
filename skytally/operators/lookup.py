"""Lookup joins that choose a broadcast or shuffle strategy from the lookup table's measured size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

from skytally.workspace import materialize_and_measure

# Session config key and default for the maximum measured size of a broadcast table.
BROADCAST_THRESHOLD_KEY = "spark.skytally.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Default when Spark's auto-broadcast is disabled. A tiny table, such as a country list, is still not worth a shuffle.
_CONSERVATIVE_BROADCAST_BYTES = 64 * 2**10

# Upper bound on the ratio of in-memory size to Parquet size for distinct rows.
_MAX_COMPRESSION_RATIO = 100

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8

# Any less frequent key accounts for under 0.1% of the rows and is left to Spark's skew join handling.
_MAX_HOT_KEYS = 1000

# Buckets smaller than the average task keep the load balanced when several hash to the same partition.
_SALT_BUCKETS_PER_TASK = 4


class Lookup:
    """A lookup table that is materialized and measured once, then reused for joins on `keys`.

    The table is broadcast if it fits the threshold set by `BROADCAST_THRESHOLD_KEY`, which avoids shuffling the
    large side. Otherwise both sides are shuffled and the large side's hot keys are salted. Additional `metrics`
    are computed in the same pass and stored in `measured`.

    Pass `source_tables` only if the table holds no more data than they do. If their files are small and no
    metrics are requested, the table is broadcast without being materialized or measured.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: list[str],
        source_tables: Sequence[DataFrame] = (),
        **metrics: Column,
    ):
        self.keys = keys
        self._hot_keys: dict[int, dict[int, int]] = {}
        threshold = _get_broadcast_threshold(table.sparkSession)
        if (
            source_tables
            and not metrics
            and _MAX_COMPRESSION_RATIO * sum(map(_estimate_file_bytes, source_tables))
            <= threshold
        ):
            self.table = table
            self.measured = {}
            self.is_broadcast = True
        else:
            self.table, self.measured = materialize_and_measure(
                table, bytes=_estimate_total_bytes(table), **metrics
            )
            self.is_broadcast = self.measured["bytes"] <= threshold

    def pinned(self) -> Lookup:
        """Return a materialized snapshot of this lookup, for jobs that may outlive its source files."""
        return self if self.measured else Lookup(self.table, self.keys)

    def join(
        self, rows: DataFrame, how: str = "left", where: Column | None = None
    ) -> DataFrame:
        """`rows` with the table's other columns, matched on equal keys and, if given, on `where`."""
        table_keys = [
            _make_unique_column_name(f"_match_{key}", rows) for key in self.keys
        ]
        table = self.table.withColumnsRenamed(dict(zip(self.keys, table_keys)))
        conditions = [
            col(key) == col(table_key) for key, table_key in zip(self.keys, table_keys)
        ]
        if where is not None:
            conditions.append(where)
        if self.is_broadcast:
            joined = rows.join(broadcast(table), conditions, how)
        elif rows.isStreaming:
            joined = rows.join(table, conditions, how)
        else:
            joined = self._salted_join(rows, table, table_keys, conditions, how)
        return joined.drop(*table_keys)

    def _salted_join(
        self,
        rows: DataFrame,
        table: DataFrame,
        table_keys: list[str],
        conditions: list[Column],
        how: str,
    ) -> DataFrame:
        """Join with hot keys salted across several tasks, replicating the matching lookup rows to each bucket."""
        keys_df = rows.select(*self.keys)
        if (plan_hash := keys_df.semanticHash()) not in self._hot_keys:
            self._hot_keys[plan_hash] = _estimate_salt_buckets(
                keys_df, xxhash64(*self.keys)
            )
        if not (hot_keys := self._hot_keys[plan_hash]):
            return rows.join(table, conditions, how)
        buckets_by_key = map_from_arrays(
            lit(list(hot_keys)).cast("array<bigint>"), lit(list(hot_keys.values()))
        )

        def bucket_count(key: Column) -> Column:
            return when(key.isin(*hot_keys), buckets_by_key[key]).otherwise(1)

        salt = _make_unique_column_name("_salt", rows, table)
        table_salt = _make_unique_column_name("_copy", rows, table)
        # Salt by input partition ID: it separates duplicate rows and, unlike a random salt, is stable across retries.
        salted = rows.withColumn(
            salt, spark_partition_id() % bucket_count(xxhash64(*self.keys))
        )
        replicated = table.withColumn(
            table_salt,
            explode(sequence(lit(0), bucket_count(xxhash64(*table_keys)) - 1)),
        )
        return salted.join(
            replicated, [*conditions, col(salt) == col(table_salt)], how
        ).drop(salt, table_salt)


def _make_unique_column_name(name: str, *tables: DataFrame) -> str:
    """Append underscores to `name` until it collides with no column in `tables`."""
    existing_names = {column.lower() for table in tables for column in table.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def _get_broadcast_threshold(spark: SparkSession) -> int:
    auto_broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    default = (
        _CONSERVATIVE_BROADCAST_BYTES
        if auto_broadcast_disabled
        else DEFAULT_BROADCAST_BYTES
    )
    return int(spark.conf.get(BROADCAST_THRESHOLD_KEY, str(default)))


def _estimate_file_bytes(table: DataFrame) -> float:
    """Return a file-backed table's size from Spark's plan statistics, or infinity for any other table."""
    if not table.inputFiles():
        return math.inf
    return float(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _estimate_salt_buckets(rows: DataFrame, key: Column) -> dict[int, int]:
    """Estimate the number of salt buckets per hot key in a single scan, using a bounded-size sketch."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_keys, total = rows.agg(
        call_function("approx_top_k", key, lit(_MAX_HOT_KEYS)), F.count("*")
    ).first()
    buckets = {
        item: min(
            math.ceil(_SALT_BUCKETS_PER_TASK * num_partitions * count / total),
            num_partitions,
        )
        for item, count in top_keys
    }
    return {item: count for item, count in buckets.items() if count > 1}


def _estimate_total_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression estimating an upper bound on the table's memory use in a hash join."""
    row_bytes = reduce(
        add,
        (
            _estimate_value_bytes(col(field.name), field.dataType)
            for field in table.schema
        ),
    )
    return coalesce(F.sum(lit(row_bytes + _ROW_OVERHEAD_BYTES)), lit(0))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, (StringType, BinaryType)):
        return _FIELD_BYTES + coalesce(octet_length(value).cast("bigint"), lit(0))
    if isinstance(data_type, StructType):
        return 2 * _FIELD_BYTES + reduce(
            add,
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
        )
    if isinstance(data_type, AtomicType):
        return _FIELD_BYTES
    # An eight-byte array element serializes to at least two JSON characters.
    return 4 * _estimate_value_bytes(to_json(value), StringType())
