"""Retention and incremental update jobs. A target that does not exist yet is seeded from the stored table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skytally import upkeep
from skytally.functions.clock import DAY
from skytally.operators import airports, delivered_files, fleet, indicators
from skytally.sources.messages import spread
from skytally.sources.partitioning import BY_INGESTION_HOUR, by_bucket, by_period
from skytally.sources.store import (
    open_folder,
    open_store,
    read_table,
    overwrite_tables,
    save_table,
)
from skytally.streaming.replay import replay_table
from skytally.streaming.upserts import start_airport_upsert
from skytally.workspace import materialize

log = logging.getLogger(__name__)


def positions_retention_thinning(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    full_hours: int = 1,
    interval_seconds: int = 300,
) -> DataFrame:
    """Write `positions`, keeping all recent rows and downsampling older ones to one snapshot per interval.

    An existing output table is downsampled in place, skipping partitions that earlier runs completed.
    """
    target = open_folder(spark, output).append_table("positions", BY_INGESTION_HOUR)
    if target.is_empty():
        stats = upkeep.write_downsampled(
            target,
            read_table(spark, data_dir, "positions"),
            full_hours,
            interval_seconds,
        )
    else:
        stats = upkeep.downsample_old_partitions(target, full_hours, interval_seconds)
    log.info("thinning: kept %d rows, removed %d", stats.kept, stats.removed)
    return target.read()


def hourly_rollup_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    up_to_message: int | None = None,
) -> DataFrame:
    """Incrementally merge new snapshot messages into `hourly_traffic`, without rescanning the positions.

    Messages with an ID greater than `up_to_message` are deferred to a later run.
    """
    target = open_folder(spark, output).table("hourly_traffic", by_period("hour", DAY))
    if not target.exists():
        target.replace(
            indicators.compute_hourly_totals(read_table(spark, data_dir, "positions")),
            gather=True,
        )
    backlog_df = read_table(spark, data_dir, "position_messages")
    if up_to_message is not None:
        backlog_df = backlog_df.filter(col("message_id") <= up_to_message)
    log.info(
        "merged %d new messages into %s",
        upkeep.merge_hourly_totals(target, backlog_df),
        target.name,
    )
    return indicators.compute_hourly_metrics(target.read())


def airports_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each airport."""
    return airports.get_latest_airports(read_table(spark, data_dir, "airports"))


def airports_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a streaming upsert of the stored airport pages into `current_airports` and return that table."""
    airports_df = read_table(spark, data_dir, "airports")
    store = replay_table(
        spark,
        data_dir,
        "airport_messages",
        start_airport_upsert,
        output,
        airports=airports_df,
    )
    return store.read("current_airports")


def runways_sync(
    spark: SparkSession, data_dir: str, output: str | None = None, buckets: int = 8
) -> DataFrame:
    """Sync `current_runways` with the latest runway list received for each airport, and return the table."""
    target = open_folder(spark, output).table(
        "current_runways", by_bucket("airport_api_id", buckets)
    )
    if not target.exists():
        runways_df = read_table(spark, data_dir, "runways")
        target.replace(
            runways_df.filter("airport_api_id IS NOT NULL").distinct(), gather=True
        )
    upkeep.sync_runways(target, spread(read_table(spark, data_dir, "airport_messages")))
    return target.read()


def airport_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write `airport_history`, an SCD Type 2 history of each airport's name, country, private flag and location."""
    return save_table(
        airports.build_airport_history(read_table(spark, data_dir, "airports")),
        output,
        "airport_history",
    )


def aircraft_refs_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the delivered CSV files into `current_aircraft` and return each aircraft with its merge action."""
    store = open_store(spark, output)
    target_exists = store.has("current_aircraft")
    existing_df = (
        store.read("current_aircraft")
        if target_exists
        else read_table(spark, data_dir, "aircraft_refs")
    )
    records_df = materialize(
        delivered_files.aircraft_records(read_table(spark, data_dir, "aircraft_files"))
    )
    merged_df = materialize(
        fleet.upsert_entries(existing_df, records_df.filter("status = 'ok'"))
    )
    rejected_df = delivered_files.get_rejected_lines(records_df)
    overwrite_tables(
        store,
        current_aircraft=merged_df.drop("action"),
        aircraft_quarantine=rejected_df,
    )
    return merged_df
