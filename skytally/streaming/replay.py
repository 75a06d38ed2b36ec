"""Replay a stored table through a streaming job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from skytally.sources.store import FolderStore, open_folder
from skytally.streaming.runner import StreamSettings, await_all


def catch_up_settings(store: FolderStore) -> StreamSettings:
    """Return settings that process all available data and stop, with checkpoints stored next to the output tables."""
    return StreamSettings(store.folder.child("_checkpoints"), until_caught_up=True)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start_job: Callable[..., StreamingQuery],
    output: str | None,
    **options,
) -> FolderStore:
    """Stream a stored table through a job and return the store that the job wrote to.

    When rerun with the same `output`, the job resumes from its checkpoint and reads only new files.
    """
    store = open_folder(spark, output)
    stream = open_folder(spark, data_dir).replay(table)
    await_all([start_job(stream, store, catch_up_settings(store), **options)])
    return store
