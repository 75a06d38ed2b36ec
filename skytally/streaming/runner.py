"""Start streaming queries and wait for them to terminate."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skytally.sources.delivery import Delivery
from skytally.sources.store import Table

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, Delivery], None]


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint and trigger settings. Each job checkpoints to a subfolder of `checkpoint` named after it.

    With `until_caught_up`, a job processes all available data and stops instead of using a processing-time trigger.
    """

    checkpoint: str
    trigger_seconds: float = 10
    until_caught_up: bool = False


def start(
    name: str,
    stream: DataFrame,
    handler: BatchHandler,
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler` per micro-batch. An error stops it, and a restart replays the same batch."""

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        # The query id and batch ids are both stored in the checkpoint, so a new checkpoint counts as a new writer.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "streaming jobs need PySpark's pinned-thread mode, which is its default"
            )
        handler(batch, Delivery(query_id, batch_id))

    interval = f"{int(settings.trigger_seconds * 1000)} milliseconds"
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .option("checkpointLocation", f"{settings.checkpoint.rstrip('/')}/{name}")
        .trigger(
            **(
                {"availableNow": True}
                if settings.until_caught_up
                else {"processingTime": interval}
            )
        )
        .start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    While waiting, log the number of late rows dropped per batch for each query with a watermark.
    """
    running, last_logged_ids = list(queries), dict.fromkeys(queries, -1)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
            last_logged_ids = {
                query: _log_dropped_rows(query, batch_id)
                for query, batch_id in last_logged_ids.items()
            }
    finally:
        for query in running:
            query.stop()


def ensure_table(table: Table, schema: StructType) -> Table:
    """Check that a target table is reachable, and create it if it does not exist."""
    table.check()
    table.create(schema)
    return table


def log_batch_write(table: Table, delivery: Delivery, row_count: int) -> None:
    """Log how many rows a batch wrote to a table."""
    log.info("batch %d: wrote %d rows to %s", delivery.number, row_count, table.name)


def _log_dropped_rows(query: StreamingQuery, last_logged_id: int) -> int:
    """Log the late rows dropped in each batch after `last_logged_id`, and return the last batch id logged."""
    last_progress = query.lastProgress
    if (
        last_progress is None
        or last_progress.batchId <= last_logged_id
        or "watermark" not in last_progress.eventTime
    ):
        return last_logged_id
    # A trigger with no input also reports progress, using the id of the next batch.
    for progress in query.recentProgress:
        if progress.batchId > last_logged_id and "addBatch" in progress.durationMs:
            dropped_count = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            level = logging.WARNING if dropped_count else logging.INFO
            log.log(
                level, "batch %d: ignored %d late rows", progress.batchId, dropped_count
            )
            last_logged_id = progress.batchId
    return last_logged_id
