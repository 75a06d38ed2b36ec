"""Jobs that decode stored messages and load them into tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from skytally import upkeep
from skytally.operators import coverage, pages, snapshots
from skytally.sources.append_table import AppendTable
from skytally.sources.delivery import INITIAL_LOAD
from skytally.sources.messages import publish, read_published, spread
from skytally.sources.partitioning import BY_INGESTION_HOUR
from skytally.sources.store import (
    FolderStore,
    Store,
    open_folder,
    open_store,
    read_table,
)
from skytally.streaming import loads
from skytally.streaming.replay import catch_up_settings, replay_table
from skytally.workspace import new_scratch_path, materialize, run_concurrently

log = logging.getLogger(__name__)


def positions_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the aircraft states in all snapshot messages and add their ingestion time."""
    return snapshots.decode_positions(
        spread(read_table(spark, data_dir, "position_messages"))
    )


def airports_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the airports in all airport pages, without deduplicating."""
    return pages.decode_airports(
        spread(read_table(spark, data_dir, "airport_messages"))
    )


def runways_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the runways in all airport pages, each with its airport ID."""
    return pages.decode_runways(spread(read_table(spark, data_dir, "airport_messages")))


def positions_stream_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the stored snapshot messages through the streaming position load and return `positions`."""
    return replay_table(
        spark, data_dir, "position_messages", loads.start_position_load, output
    ).read("positions")


def airports_stream_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the stored pages through the streaming airport load and return `airports`."""
    return replay_table(
        spark, data_dir, "airport_messages", loads.start_airport_load, output
    ).read("airports")


def runways_stream_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the stored pages through the streaming airport load and return `runways`. Also writes `airports`."""
    return replay_table(
        spark, data_dir, "airport_messages", loads.start_airport_load, output
    ).read("runways")


def table_row_counts(
    spark: SparkSession,
    data_dir: str,
    endpoints: Sequence[str] = tuple(loads.ENDPOINTS),
) -> DataFrame:
    """Count the rows in each endpoint's target tables. Unknown endpoints are ignored."""
    return _count_table_rows(
        open_store(spark, data_dir), _get_endpoint_tables(endpoints)
    )


def endpoint_load_and_count(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    endpoints: Sequence[str] = ("positions", "airports", "weather"),
) -> DataFrame:
    """Load the endpoints' pending messages into targets seeded from the stored tables, and count the rows added."""
    source = open_folder(spark, data_dir)
    store = open_folder(spark, output)
    tables = _get_endpoint_tables(endpoints)
    run_concurrently(
        spark,
        {name: partial(_get_seeded_table, store, source, name) for name in tables},
    )
    before_df = materialize(
        _count_table_rows(store, tables).withColumnRenamed("rows", "rows_before")
    )
    settings = catch_up_settings(store)
    loads.run_endpoints(
        endpoints,
        lambda name: source.replay(loads.ENDPOINTS[name].feed),
        store,
        settings,
    )
    after_df = _count_table_rows(store, tables).withColumnRenamed("rows", "rows_after")
    rows_added = (col("rows_after") - col("rows_before")).alias("rows_added")
    return before_df.join(after_df, "table_name").select(
        "table_name", "rows_before", rows_added, "rows_after"
    )


def positions_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill `positions` from a backlog of snapshot messages in one batch, and return hourly counts.

    A rerun with the same `output` loads only the messages added to the backlog since the previous run.
    """
    source = open_store(spark, data_dir)
    target = _get_seeded_table(open_folder(spark, output), source, "positions")
    log.info(
        "backfill: %d messages were new",
        upkeep.backfill_positions(target, source.read("position_messages")),
    )
    return coverage.count_per_hour(target.read())


def positions_json_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the positions as keyed JSON records to a topic or directory, then read them back and decode them."""
    destination = output or new_scratch_path(spark, "topic")
    publish(
        snapshots.encode_position_records(
            spread(read_table(spark, data_dir, "positions"))
        ),
        destination,
    )
    return snapshots.decode_position_records(read_published(spark, destination))


def _get_endpoint_tables(endpoints: Sequence[str]) -> list[str]:
    return [
        table
        for name in endpoints
        if name in loads.ENDPOINTS
        for table in loads.ENDPOINTS[name].tables
    ]


def _count_table_rows(store: Store, tables: list[str]) -> DataFrame:
    counts = (
        store.read(name).agg(lit(name).alias("table_name"), count("*").alias("rows"))
        for name in tables
    )
    return reduce(
        DataFrame.unionByName,
        counts,
        store.spark.sql("SELECT '' AS table_name, 0L AS `rows` WHERE false"),
    )


def _get_seeded_table(store: FolderStore, source: Store, name: str) -> AppendTable:
    """Return the target table, seeding it from the source table if it is empty."""
    target = store.append_table(
        name, BY_INGESTION_HOUR if name == "positions" else None
    )
    if target.is_empty():
        target.append(source.read(name), INITIAL_LOAD)
    return target
