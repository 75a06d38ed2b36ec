"""Join positions to airports to derive proximity, departures and arrivals, routes and route network metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    least,
    struct,
    when,
)

from skytally.functions.clock import HOUR, period_start, seconds_between
from skytally.functions.values import is_airborne, is_finite
from skytally.operators.airports import get_airport_locations, filter_by_runway_length
from skytally.operators.graph import compute_hop_counts, compute_page_rank
from skytally.operators.lookup import Lookup
from skytally.operators.nearest import find_k_nearest, find_nearest_within
from skytally.operators.panels import get_latest_snapshot
from skytally.operators.ranking import get_max_row_per_key
from skytally.operators.sequences import steps, with_previous
from skytally.operators.tracks import (
    CONTACT_GAP_SECONDS,
    get_sightings,
    get_track_points,
)
from skytally.workspace import materialize

# An aircraft on the ground within this distance of an airport is considered to be at that airport.
AIRPORT_RADIUS_KM = 5.0


def find_nearest_airports(
    positions: DataFrame, airports: DataFrame, radius_km: float = 20.0
) -> DataFrame:
    """Return each distinct sighting with the nearest airport within `radius_km`, if any."""
    points = get_sightings(positions).select(
        "icao24", "ingestion_time", "latitude", "longitude"
    )
    return find_nearest_within(
        points, get_airport_locations(airports), "api_id", radius_km
    )


def count_hourly_movements(
    positions: DataFrame,
    airports: DataFrame,
    radius_km: float = AIRPORT_RADIUS_KM,
    max_gap: int = CONTACT_GAP_SECONDS,
) -> DataFrame:
    """Count departures and arrivals per airport and hour, using the ground report's position and timestamp."""
    return (
        _detect_movements(positions, airports, radius_km, max_gap)
        .groupBy("api_id", period_start("ingestion_time", HOUR).alias("hour"))
        .agg(
            count_if(~col("arrived")).alias("departures"),
            count_if("arrived").alias("arrivals"),
        )
    )


def count_runway_usage(
    positions: DataFrame,
    airports: DataFrame,
    runways: DataFrame,
    max_gap: int = 120,
    max_degrees: float = 30.0,
) -> DataFrame:
    """Count takeoffs and landings per airport and runway direction, matching on the closest airborne heading.

    `designator` is null if no direction is within `max_degrees`. Ties are broken by the smallest designator.
    """
    heading_counts = (
        _detect_movements(
            positions.filter(is_finite("true_track")),
            airports,
            AIRPORT_RADIUS_KM,
            max_gap,
            ["true_track"],
        )
        .groupBy("api_id", "true_track")
        .agg(
            count_if(~col("arrived")).alias("takeoffs"),
            count_if("arrived").alias("landings"),
        )
    )
    runway_directions = (
        runways.filter(col("designator").isNotNull() & is_finite("true_heading"))
        .groupBy(col("airport_api_id").alias("api_id"), "true_heading")
        .agg(F.min("designator").alias("designator"))
    )
    heading_diff = F.abs(col("true_heading") - col("true_track")) % 360
    angular_distance = least(heading_diff, 360 - heading_diff)
    return (
        Lookup(runway_directions, ["api_id"], [runways])
        .join(heading_counts, where=angular_distance <= max_degrees)
        .groupBy(*heading_counts.columns)
        .agg(
            F.min(struct(angular_distance, "designator"))["designator"].alias(
                "designator"
            )
        )
        .groupBy("api_id", "designator")
        .agg(F.sum("takeoffs").alias("takeoffs"), F.sum("landings").alias("landings"))
    )


def detect_trips(
    positions: DataFrame,
    airports: DataFrame,
    radius_km: float = AIRPORT_RADIUS_KM,
    min_seconds: int = 300,
) -> DataFrame:
    """Detect trips: an aircraft's consecutive ground sightings at different airports, at least `min_seconds` apart."""
    visits = (
        find_nearest_airports(positions.filter("on_ground"), airports, radius_km)
        .filter("api_id IS NOT NULL")
        .select("icao24", "ingestion_time", "api_id")
        .distinct()
    )
    transitions = with_previous(
        visits, ["icao24"], "ingestion_time", then_by=["api_id"]
    ).select(
        "icao24",
        col("previous.api_id").alias("from_api_id"),
        col("api_id").alias("to_api_id"),
        seconds_between("previous.ingestion_time", "ingestion_time").alias("seconds"),
    )
    return transitions.filter(
        (col("from_api_id") != col("to_api_id")) & (col("seconds") >= min_seconds)
    )


def aggregate_routes(trips: DataFrame) -> DataFrame:
    """Compute the trip count, distinct aircraft and average duration per origin-destination pair."""
    return trips.groupBy("from_api_id", "to_api_id").agg(
        count("*").alias("trips"),
        count_distinct("icao24").alias("aircraft"),
        avg("seconds").alias("avg_seconds"),
    )


def compute_airport_page_rank(trips: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each airport's PageRank in the route network formed by `trips`."""
    return compute_page_rank(
        trips.groupBy("from_api_id", "to_api_id").count(), iterations
    ).toDF("api_id", "score")


def compute_hops_from_hub(trips: DataFrame) -> DataFrame:
    """Compute the minimum hop count to each airport from the hub, the airport with the most departures."""
    routes = materialize(trips.groupBy("from_api_id", "to_api_id").count())
    departures = routes.groupBy("from_api_id").agg(F.sum("count").alias("departures"))
    hub = (
        departures.orderBy(desc("departures"), "from_api_id")
        .limit(1)
        .select("from_api_id")
    )
    return compute_hop_counts(hub, routes.drop("count")).toDF("api_id", "hops")


def find_diversion_airports(
    positions: DataFrame,
    airports: DataFrame,
    runways: DataFrame,
    k: int = 3,
    min_length_m: float = 1500.0,
) -> DataFrame:
    """Find the `k` nearest airports with a runway of at least `min_length_m` for each currently airborne aircraft."""
    airborne = get_track_points(
        get_latest_snapshot(positions).filter(is_airborne())
    ).drop("ingestion_time")
    eligible_airports = filter_by_runway_length(
        get_airport_locations(airports), runways, min_length_m
    )
    return find_k_nearest(airborne, eligible_airports, "api_id", k).drop(
        "latitude", "longitude"
    )


def _detect_movements(
    positions: DataFrame,
    airports: DataFrame,
    radius_km: float,
    max_gap: int,
    airborne_columns: Sequence[str] = (),
) -> DataFrame:
    """Detect `on_ground` transitions at airports.

    The timestamp and position come from the ground report, and `airborne_columns` from the airborne report.
    """
    ground_columns = ["ingestion_time", "latitude", "longitude"]
    sightings = get_sightings(positions).select(
        "icao24", "on_ground", *ground_columns, *airborne_columns
    )
    states = get_max_row_per_key(
        sightings.filter("on_ground IS NOT NULL"),
        ["icao24", "ingestion_time"],
        ["on_ground"],
    )

    def get_report_column(on_ground: bool, name: str) -> Column:
        return (
            when(col("on_ground") == on_ground, col(name))
            .otherwise(col(f"previous.{name}"))
            .alias(name)
        )

    movement_columns = [
        *(get_report_column(True, name) for name in ground_columns),
        *(get_report_column(False, name) for name in airborne_columns),
    ]
    movements = (
        steps(states, ["icao24"], "ingestion_time", max_gap)
        .filter("on_ground != previous.on_ground")
        .select("icao24", col("on_ground").alias("arrived"), *movement_columns)
    )
    return find_nearest_within(
        movements, get_airport_locations(airports), "api_id", radius_km
    ).filter("api_id IS NOT NULL")
