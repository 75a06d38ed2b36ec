"""Table schemas and the mappings from feed fields to columns."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# A list of integer codes in the feed, stored as a compact JSON string.
CODES = "codes"


class StateField(NamedTuple):
    """The name, type and array index of a column decoded from an aircraft state array."""

    name: str
    kind: str
    place: int


class Field(NamedTuple):
    """The name, type, JSON path and optional array index of a column decoded from a JSON object."""

    name: str
    kind: str
    path: str
    element: int | None = None


# Layout of an aircraft state in a snapshot message.
STATE_LENGTH = 17
REPORT_TIME_INDEX = 3
STATE_FIELDS = (
    StateField("icao24", "string", 0),
    StateField("callsign", "string", 1),
    StateField("origin_country", "string", 2),
    StateField("longitude", "double", 5),
    StateField("latitude", "double", 6),
    StateField("baro_altitude", "double", 7),
    StateField("on_ground", "boolean", 8),
    StateField("velocity", "double", 9),
    StateField("true_track", "double", 10),
    StateField("vertical_rate", "double", 11),
    StateField("geo_altitude", "double", 13),
    StateField("squawk", "string", 14),
    StateField("spi", "boolean", 15),
    StateField("position_source", "bigint", 16),
)

# JSON paths of an item on an airport page.
AIRPORT_FIELDS = (
    Field("api_id", "string", "_id"),
    Field("name", "string", "name"),
    Field("type", "bigint", "type"),
    Field("traffic_type", CODES, "trafficType"),
    Field("magnetic_declination", "double", "magneticDeclination"),
    Field("country", "string", "country"),
    Field("longitude", "double", "geometry.coordinates", 0),
    Field("latitude", "double", "geometry.coordinates", 1),
    Field("elevation_value", "double", "elevation.value"),
    Field("elevation_unit", "bigint", "elevation.unit"),
    Field("elevation_reference_datum", "bigint", "elevation.referenceDatum"),
    Field("elevation_geoid_height", "double", "elevationGeoid.geoidHeight"),
    Field("elevation_hae", "double", "elevationGeoid.hae"),
    Field("ppr", "boolean", "ppr"),
    Field("private", "boolean", "private"),
    Field("skydive_activity", "boolean", "skydiveActivity"),
    Field("winch_only", "boolean", "winchOnly"),
    Field("created_at", "timestamp", "createdAt"),
    Field("updated_at", "timestamp", "updatedAt"),
    Field("created_by", "string", "createdBy"),
    Field("updated_by", "string", "updatedBy"),
    Field("version", "bigint", "__v"),
    Field("geometry_type", "string", "geometry.type"),
)

# JSON paths of an element of an airport's `runways` list.
RUNWAY_FIELDS = (
    Field("runway_api_id", "string", "_id"),
    Field("designator", "string", "designator"),
    Field("true_heading", "double", "trueHeading"),
    Field("aligned_true_north", "boolean", "alignedTrueNorth"),
    Field("operations", "bigint", "operations"),
    Field("main_runway", "boolean", "mainRunway"),
    Field("turn_direction", "bigint", "turnDirection"),
    Field("take_off_only", "boolean", "takeOffOnly"),
    Field("landing_only", "boolean", "landingOnly"),
    Field("surface_composition", CODES, "surface.composition"),
    Field("surface_main_composite", "bigint", "surface.mainComposite"),
    Field("surface_condition", "bigint", "surface.condition"),
    Field("length_value", "double", "dimension.length.value"),
    Field("length_unit", "bigint", "dimension.length.unit"),
    Field("width_value", "double", "dimension.width.value"),
    Field("width_unit", "bigint", "dimension.width.unit"),
    Field("tora_value", "double", "declaredDistance.tora.value"),
    Field("tora_unit", "bigint", "declaredDistance.tora.unit"),
    Field("lda_value", "double", "declaredDistance.lda.value"),
    Field("lda_unit", "bigint", "declaredDistance.lda.unit"),
    Field("pilot_ctrl_lighting", "boolean", "pilotCtrlLighting"),
)

# Keys of a record in a JSON contact file.
CONTACT_FIELDS = (
    Field("id", "bigint", "id"),
    Field("nom", "string", "nom"),
    Field("prenom", "string", "prenom"),
    Field("email", "string", "email"),
    Field("age", "bigint", "age"),
    Field("ville", "string", "ville"),
)


def _storage_types(fields: Iterable[Field | StateField]) -> dict[str, str]:
    return {
        field.name: "string" if field.kind == CODES else field.kind for field in fields
    }


POSITIONS = {**_storage_types(STATE_FIELDS), "ingestion_time": "timestamp"}
AIRPORTS = _storage_types(AIRPORT_FIELDS)
RUNWAYS = {"airport_api_id": "string", **_storage_types(RUNWAY_FIELDS)}
MESSAGES = {"message_id": "bigint", "received_at": "timestamp", "json_value": "string"}
AIRCRAFT_REFS = {
    "icao24": "string",
    "registration": "string",
    "model": "string",
    "category": "string",
    "operator_code": "string",
    "seats": "bigint",
    "updated_at": "timestamp",
}

TABLES = {
    "positions": POSITIONS,
    "airports": AIRPORTS,
    "runways": RUNWAYS,
    "position_messages": MESSAGES,
    "airport_messages": MESSAGES,
    "aircraft_refs": AIRCRAFT_REFS,
    "aircraft_files": {
        "file_id": "bigint",
        "received_at": "timestamp",
        "content": "string",
    },
    "contact_files": {"file_id": "bigint", "file_type": "string", "content": "string"},
    "airlines": {
        "airline_code": "string",
        "airline_name": "string",
        "country_code": "string",
        "active": "boolean",
    },
    "countries": {
        "country_code": "string",
        "country_name": "string",
        "continent": "string",
    },
}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def column_types(schema: StructType) -> dict[str, str]:
    """Convert a StructType to the column-to-type mapping used to declare tables in this module."""
    return {field.name: field.dataType.simpleString() for field in schema}


def create_empty_df(spark: SparkSession, columns: dict[str, str]) -> DataFrame:
    """Create a DataFrame with the given columns that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
