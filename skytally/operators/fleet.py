"""Maintain aircraft and airline reference data and use it to enrich positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    rank,
    struct,
    substring,
    trim,
    upper,
    when,
)

from skytally.functions.values import normalise_address
from skytally.operators.indicators import build_continent_lookup
from skytally.operators.lookup import Lookup
from skytally.operators.ranking import get_max_row_per_key, upsert_max_rows
from skytally.operators.sequences import as_of_join
from skytally.schemas import AIRCRAFT_REFS

# An airline's callsign is its three-letter code followed by a flight number.
_AIRLINE_CALLSIGN_PATTERN = "^[A-Z]{3}[0-9]"


def clean_addresses(df: DataFrame) -> DataFrame:
    """Normalise `icao24` for use as a join key and drop rows without an address."""
    return df.withColumn("icao24", normalise_address()).filter("icao24 IS NOT NULL")


def get_latest_entries(aircraft_refs: DataFrame) -> DataFrame:
    """Return the latest reference entry for each address."""
    return get_max_row_per_key(
        clean_addresses(aircraft_refs), ["icao24"], ["updated_at"]
    )


def build_aircraft_lookup(aircraft_refs: DataFrame, columns: list[str]) -> Lookup:
    """Build a lookup of the given columns from the latest entries, for use with `with_aircraft_details`."""
    entries = get_latest_entries(aircraft_refs).select(
        col("icao24").alias("address"), *columns
    )
    return Lookup(entries, ["address"], [aircraft_refs])


def with_aircraft_details(df: DataFrame, aircraft_lookup: Lookup) -> DataFrame:
    """Left join aircraft details, leaving nulls for unmatched aircraft. No rows are added or dropped."""
    return aircraft_lookup.join(df.withColumn("address", normalise_address())).drop(
        "address"
    )


def build_airline_lookup(airlines: DataFrame) -> Lookup:
    """Build an `airline_code` to `airline_name` lookup. For duplicate codes, prefer active airlines, then non-null names."""
    sort_key = struct(
        ~col("active").eqNullSafe(True), col("airline_name").isNull(), "airline_name"
    )
    airline_names = airlines.groupBy("airline_code").agg(
        F.min(sort_key)["airline_name"].alias("airline_name")
    )
    return Lookup(airline_names, ["airline_code"], [airlines])


def enrich_positions(
    positions: DataFrame,
    aircraft_refs: DataFrame,
    airlines: DataFrame,
    countries: DataFrame,
) -> DataFrame:
    """Enrich each position with its aircraft details, airline and continent."""
    entries = get_latest_entries(aircraft_refs).select(
        col("icao24").alias("address"),
        "registration",
        "model",
        "category",
        "operator_code",
    )
    # Join airlines to the reference data first to avoid an extra join on the large positions table.
    entries_with_airline = build_airline_lookup(airlines).join(
        entries.withColumn("airline_code", col("operator_code"))
    )
    aircraft_lookup = Lookup(
        entries_with_airline.drop("airline_code"),
        ["address"],
        [aircraft_refs, airlines],
    )
    return build_continent_lookup(countries).join(
        with_aircraft_details(positions, aircraft_lookup)
    )


def join_entries_as_of_report(
    positions: DataFrame, aircraft_refs: DataFrame
) -> DataFrame:
    """Return each distinct address and ingestion time with the registration and operator as of that time."""
    observations = (
        clean_addresses(positions).select("icao24", "ingestion_time").distinct()
    )
    entries = clean_addresses(aircraft_refs).select(
        "icao24", "updated_at", "registration", "operator_code"
    )
    return as_of_join(
        observations, entries, "icao24", "ingestion_time", "updated_at"
    ).select(
        *observations.columns,
        "entry.registration",
        "entry.operator_code",
        col("entry.updated_at").alias("entry_time"),
    )


def reconcile_fleet(positions: DataFrame, aircraft_refs: DataFrame) -> DataFrame:
    """Classify each address by whether it appears in the positions, the reference data or both."""
    observations = clean_addresses(positions).select(
        "icao24", "ingestion_time", lit(False).alias("listed")
    )
    entries = clean_addresses(aircraft_refs).select("icao24", lit(True).alias("listed"))
    status = (
        when(col("entries") == 0, "unlisted")
        .when(col("reports") == 0, "never_seen")
        .otherwise("matched")
    )
    return (
        observations.unionByName(entries, allowMissingColumns=True)
        .groupBy("icao24")
        .agg(
            count_if(~col("listed")).alias("reports"),
            count_if("listed").alias("entries"),
            F.max("ingestion_time").alias("last_seen"),
        )
        .select("icao24", status.alias("status"), "reports", "entries", "last_seen")
    )


def rank_airlines(positions: DataFrame, airlines: DataFrame) -> DataFrame:
    """Aggregate traffic by airline code (the three-letter callsign prefix) and rank by distinct aircraft count."""
    airline_traffic = (
        positions.groupBy("callsign", "icao24")
        .agg(count("*").alias("reports"))
        .withColumn("callsign", upper(trim("callsign")))
        .filter(col("callsign").rlike(_AIRLINE_CALLSIGN_PATTERN))
        .groupBy(substring("callsign", 1, 3).alias("airline_code"))
        .agg(
            F.sum("reports").alias("reports"),
            count_distinct("callsign").alias("callsigns"),
            count_distinct("icao24").alias("aircraft"),
        )
    )
    # There are at most 26**3 codes, so a single-partition window is safe.
    ranked = airline_traffic.withColumn(
        "fleet_rank", rank().over(Window.orderBy(desc("aircraft"))).cast("bigint")
    )
    ranked_with_names = build_airline_lookup(airlines).join(ranked)
    return ranked_with_names.select(
        "airline_code", "airline_name", "reports", "callsigns", "aircraft", "fleet_rank"
    )


def upsert_entries(aircraft_refs: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into the reference data, returning the latest entry per address and the `action` taken."""
    existing = clean_addresses(aircraft_refs).select(*AIRCRAFT_REFS)
    return upsert_max_rows(existing, clean_addresses(updates), "icao24", ["updated_at"])
