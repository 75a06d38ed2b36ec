"""SparkSession setup shared by the CLI and the tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

_CONTEXT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A micro-batch can exceed the default codegen cache of 100 classes, forcing recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For directories with many small files: cap the number of listing tasks and pack more files into each read task.
SMALL_FILE_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.files.openCostInBytes": "512k",
}

_SQL_DEFAULTS = {
    **SMALL_FILE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default INT96, this type has min/max statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # State without a watermark grows unbounded over time, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    name: str = "skytally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. The master, its size and `spark.checkpoint.dir` come from spark-submit or `settings`."""
    conf = (
        SparkConf()
        .setAppName(name)
        .setAll(list({**_CONTEXT_SETTINGS, **(settings or {})}.items()))
    )
    sc = SparkContext.getOrCreate(conf)
    active_conf = sc.getConf()
    defaults = {
        key: value
        for key, value in _SQL_DEFAULTS.items()
        if not active_conf.contains(key)
    }
    return SparkSession.builder.config(map=defaults).getOrCreate()
