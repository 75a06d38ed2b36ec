"""Materialize intermediate results in shared storage that all executors can access and that survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from skytally.sources.folder import Folder

T = TypeVar("T")

# Up to this many rows, a single-task join is faster than a shuffle.
_SMALL_TABLE_MAX_ROWS = 20_000

# About 200,000 narrow rows in a shuffle.
_SMALL_TASK_BYTES = "8m"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a session without separate executors may leave it unset. It gets a folder that goes when the program ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or urlparse(configured_dir).path not in current_dir:
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="skytally-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage and truncate the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    df = rows.checkpoint()
    # coalesce(1) tells the planner the data is in a single partition, so aggregations and joins skip the shuffle.
    return (
        df.coalesce(1)
        if df._jdf.queryExecution().toRdd().getNumPartitions() == 1
        else df
    )


@contextmanager
def passes(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a Parquet-backed alternative to `materialize` for iterative self-joins.

    A checkpoint inherits the optimizer's size estimate, which each self-join squares. After a dozen iterations,
    computing the estimate takes longer than the job itself. A Parquet round trip resets it to the actual size.
    The temporary files are deleted when the context exits.
    """
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    temp_dir_name = checkpoint_dir.new_name("passes")

    def materialize_to_parquet(rows: DataFrame) -> DataFrame:
        path = checkpoint_dir.child(f"{temp_dir_name}/{uuid.uuid4().hex}")
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield materialize_to_parquet
    finally:
        checkpoint_dir.discard(temp_dir_name)


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected during the next action on the returned DataFrame."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def materialize_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute aggregate metrics in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows), observation.get


def materialize_with_size(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize_and_measure`, but correct the size estimate of small results ahead of a join.

    Spark shuffles even a single partition if its estimated size is large, as it is for any join output. A limit
    equal to the row count corrects the estimate without dropping rows.
    """
    df, stats = materialize_and_measure(rows, rows_saved=count("*"), **metrics)
    is_small = 0 < stats["rows_saved"] <= _SMALL_TABLE_MAX_ROWS
    return df.coalesce(1).limit(stats["rows_saved"]) if is_small else df, stats


def materialize_and_coalesce(
    rows: DataFrame, rows_per_task: int = 200_000
) -> DataFrame:
    """Materialize narrow rows and coalesce by row count to avoid unnecessary downstream tasks."""
    df, stats = materialize_and_measure(rows, count=count("*"))
    return df.coalesce(stats["count"] // rows_per_task + 1)


def materialize_in_small_tasks(rows: DataFrame) -> DataFrame:
    """Materialize `rows` with a smaller AQE advisory partition size.

    Spark sizes tasks by shuffle bytes, which underestimates rows that are narrow in the shuffle but wide when sorted.
    """
    with configured(
        rows.sparkSession,
        {"spark.sql.adaptive.advisoryPartitionSizeInBytes": _SMALL_TASK_BYTES},
    ):
        return materialize(rows)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values and restore them on exit."""
    original_conf = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` and unpersist on exit. Lineage is preserved, so lost blocks are recomputed."""
    # By default a cached plan keeps every shuffle partition, and each becomes a task and, if written, a small file.
    with configured(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
