"""Data quality jobs that validate feeds and delivered files and quarantine invalid records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import (
    cleaning,
    coverage,
    delivered_files,
    indicators,
    pages,
    snapshots,
)
from skytally.schemas import AIRCRAFT_REFS, AIRPORTS
from skytally.sources.messages import spread
from skytally.sources.store import open_store, read_table, overwrite_tables
from skytally.workspace import materialize

log = logging.getLogger(__name__)


def position_message_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate snapshot messages, flag duplicates and write messages without states to `message_quarantine`."""
    audit_df = snapshots.audit_messages(
        spread(read_table(spark, data_dir, "position_messages"))
    )
    rejected_df = audit_df.filter("status != 'ok'").select(
        "message_id", "status", "json_value"
    )
    open_store(spark, output).table("message_quarantine").replace(rejected_df)
    return audit_df.drop("json_value")


def state_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decoded values, and nulls by cause, for each typed field of an aircraft state."""
    return snapshots.count_field_errors(
        spread(read_table(spark, data_dir, "position_messages"))
    )


def airport_item_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split airport items into `accepted_airports` and `airport_quarantine`, and return the rejected items."""
    validated_df = materialize(
        pages.validate_items(spread(read_table(spark, data_dir, "airport_messages")))
    )
    accepted_df = validated_df.filter("reason IS NULL")
    rejected_df = validated_df.filter("reason IS NOT NULL")
    store = open_store(spark, output)
    overwrite_tables(
        store,
        accepted_airports=accepted_df.select(*AIRPORTS),
        airport_quarantine=rejected_df.select(
            "message_id", "item_index", "api_id", "reason", "item_json"
        ),
    )
    return store.read("airport_quarantine").drop("item_json")


def airport_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys of airport items to show which are ignored by the decoder or often missing."""
    return pages.summarize_field_usage(
        spread(read_table(spark, data_dir, "airport_messages"))
    )


def positions_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write deduplicated valid positions to `clean_positions` and invalid ones to `position_quarantine`."""
    positions_df = read_table(spark, data_dir, "positions")
    store = open_store(spark, output)
    clean_count, rejected_count = overwrite_tables(
        store,
        clean_positions=cleaning.get_valid_positions(positions_df).distinct(),
        position_quarantine=cleaning.get_rejected_positions(positions_df),
    ).values()
    duplicate_count = positions_df.count() - clean_count - rejected_count
    log.info(
        "cleaning: kept %d rows, rejected %d, dropped %d repeats",
        clean_count,
        rejected_count,
        duplicate_count,
    )
    return store.read("clean_positions")


def aircraft_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split delivered CSV lines into `aircraft_records` and `aircraft_quarantine`, and return all records."""
    records_df = materialize(
        delivered_files.aircraft_records(read_table(spark, data_dir, "aircraft_files"))
    )
    overwrite_tables(
        open_store(spark, output),
        aircraft_records=records_df.filter("status = 'ok'").select(
            "file_id", *AIRCRAFT_REFS
        ),
        aircraft_quarantine=delivered_files.get_rejected_lines(records_df),
    )
    return records_df.drop("line")


def contacts_email_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each contact in the JSON files to their latest email address from the CSV files."""
    return delivered_files.join_contacts_with_emails(
        read_table(spark, data_dir, "contact_files")
    )


def ingestion_gaps(
    spark: SparkSession, data_dir: str, longer_than: float = 60
) -> DataFrame:
    """Find position load outages: gaps of more than `longer_than` seconds between snapshots."""
    return coverage.find_outages(read_table(spark, data_dir, "positions"), longer_than)


def altitude_anomalies(
    spark: SparkSession,
    data_dir: str,
    mismatch_m: float = indicators.ALTITUDE_MISMATCH_M,
    highest_ground_m: float = 5000.0,
    floor_m: float = -500.0,
) -> DataFrame:
    """Find positions whose altitudes disagree, conflict with the on-ground flag or fall below `floor_m`."""
    positions_df = read_table(spark, data_dir, "positions")
    return indicators.find_altitude_anomalies(
        positions_df, mismatch_m, highest_ground_m, floor_m
    )


def frequent_identifiers(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find ICAO addresses, callsigns and squawk codes so frequent that they are probably default values."""
    positions_df = read_table(spark, data_dir, "positions")
    return indicators.find_frequent_values(
        positions_df, ["icao24", "callsign", "squawk"], min_share
    )
