"""Transformations for the append-only airport and runway tables, in which every poll adds duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, lit, struct

from skytally.functions.geo import has_valid_coordinates
from skytally.functions.values import length_in_metres
from skytally.operators.clusters import with_clusters
from skytally.operators.lookup import Lookup
from skytally.operators.ranking import get_max_row_per_key, upsert_max_rows
from skytally.operators.sequences import with_following, with_previous
from skytally.workspace import materialize

# Sort key for an airport's revisions; the greatest is the latest.
_REVISION_COLUMNS = ["updated_at", "version"]

# A change in any of these columns starts a new validity period in an airport's history.
_TRACKED_COLUMNS = ["name", "country", "private", "longitude", "latitude"]


def get_latest_airports(
    airports: DataFrame, columns: list[str] | None = None
) -> DataFrame:
    """Return the latest revision of each airport.

    If `columns` is given, only `api_id` and those columns are returned. The selected columns also break ties.
    """
    with_id = airports.filter("api_id IS NOT NULL")
    if columns is None:
        return get_max_row_per_key(with_id, ["api_id"], _REVISION_COLUMNS)
    return get_max_row_per_key(
        with_id.select("api_id", *_REVISION_COLUMNS, *columns),
        ["api_id"],
        _REVISION_COLUMNS,
    ).drop(*_REVISION_COLUMNS)


def get_airport_locations(airports: DataFrame) -> DataFrame:
    """Return `api_id`, `latitude` and `longitude` for airports whose latest revision has valid coordinates."""
    return get_latest_airports(airports, ["latitude", "longitude"]).filter(
        has_valid_coordinates()
    )


def get_changed_airports(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming airports that are new or supersede an existing row, with `action` `inserted` or `updated`."""
    merged = upsert_max_rows(
        existing, incoming.filter("api_id IS NOT NULL"), "api_id", _REVISION_COLUMNS
    )
    return merged.filter("action != 'kept'")


def build_airport_history(airports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each airport's name, country, private flag and coordinates."""
    timestamped = airports.filter(
        "api_id IS NOT NULL AND updated_at IS NOT NULL"
    ).select(
        "api_id",
        col("updated_at").alias("valid_from"),
        "version",
        struct(*_TRACKED_COLUMNS).alias("state"),
    )
    revisions = with_previous(
        get_max_row_per_key(timestamped, ["api_id", "valid_from"], ["version"]),
        ["api_id"],
        "valid_from",
    )
    changes = materialize(
        revisions.filter(~col("state").eqNullSafe(col("previous.state"))).drop(
            "previous"
        )
    )
    return with_following(changes, ["api_id"], "valid_from").select(
        "api_id",
        "valid_from",
        col("following.valid_from").alias("valid_to"),
        col("following").isNull().alias("is_current"),
        "state.*",
    )


def join_runways_to_airports(runways: DataFrame, airports: DataFrame) -> DataFrame:
    """Enrich distinct runway rows with their airport's latest name and location; `has_airport` flags a match."""
    airport_details = (
        get_latest_airports(airports, ["name", "country", "longitude", "latitude"])
        .withColumnsRenamed({"api_id": "airport_api_id", "name": "airport_name"})
        .withColumn("has_airport", lit(True))
    )
    return (
        Lookup(airport_details, ["airport_api_id"])
        .join(runways.distinct())
        .fillna({"has_airport": False})
    )


def summarize_runways(airports: DataFrame, runways: DataFrame) -> DataFrame:
    """Return each airport's runway count, longest runway length and whether any has pilot-controlled lighting."""
    runway_stats = runways.groupBy(col("airport_api_id").alias("api_id")).agg(
        count_distinct("runway_api_id").alias("runway_count"),
        F.max(length_in_metres("length_value", "length_unit")).alias("longest_m"),
        bool_or("pilot_ctrl_lighting").alias("lighted"),
    )
    latest_airports = get_latest_airports(airports, ["name", "country"])
    return latest_airports.join(runway_stats, "api_id", "left").fillna(
        {"runway_count": 0, "lighted": False}
    )


def filter_by_runway_length(
    locations: DataFrame, runways: DataFrame, min_length_m: float
) -> DataFrame:
    """Filter the output of `get_airport_locations` to airports with a runway of at least `min_length_m`."""
    eligible_runways = runways.filter(
        length_in_metres("length_value", "length_unit") >= min_length_m
    )
    return locations.join(
        eligible_runways.select(col("airport_api_id").alias("api_id")).distinct(),
        "api_id",
    )


def find_duplicate_groups(airports: DataFrame, link_km: float = 1.0) -> DataFrame:
    """Assign airports with valid coordinates to groups connected transitively by links of at most `link_km`."""
    clustered = with_clusters(get_airport_locations(airports), link_km)
    groups = clustered.groupBy("cluster").agg(
        F.min("api_id").alias("group_id"), count("*").alias("group_size")
    )
    return (
        Lookup(groups, ["cluster"])
        .join(clustered)
        .select("api_id", "group_id", "group_size")
    )
