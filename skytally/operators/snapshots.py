"""Decode aircraft states from snapshot messages and audit decoding failures.

A payload is `{"time": epoch seconds, "states": [state, ...]}`, where each state is an array whose layout is defined
by `schemas.STATE_FIELDS`. The decoders are stateless projections, so they support both batch and streaming input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    sha2,
    size,
    struct,
    to_json,
    when,
)

from skytally.functions.clock import from_epoch_seconds, seconds_between
from skytally.functions.documents import is_valid_json, parse_json_document
from skytally.functions.values import decimal_number, truth_value, whole_number
from skytally.operators.lookup import Lookup
from skytally.schemas import (
    POSITIONS,
    REPORT_TIME_INDEX,
    STATE_FIELDS,
    STATE_LENGTH,
    StateField,
    to_ddl,
)
from skytally.workspace import materialize

REPORT_COLUMNS = ["icao24", "report_time", "longitude", "latitude", "baro_altitude"]

_SNAPSHOT_SCHEMA = "struct<time: bigint, states: array<array<string>>>"
_MINIMAL_SNAPSHOT_TEMPLATE = '{"states": [[%s]]}'
_TYPE_CONVERTERS = {
    "double": decimal_number,
    "boolean": truth_value,
    "bigint": whole_number,
}
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def decode_states(messages: DataFrame) -> DataFrame:
    """One row per state: the message's other columns, `state_index`, both feed times and the typed fields.

    A payload without an array of states gives no row. A value that is missing or does not convert is null,
    and its row stays.
    """
    return _explode_raw_states(messages).select(
        *(name for name in messages.columns if name != "json_value"),
        col("state_index").cast("bigint"),
        from_epoch_seconds(col("snapshot.time")).alias("snapshot_time"),
        from_epoch_seconds(whole_number(get("state", REPORT_TIME_INDEX))).alias(
            "report_time"
        ),
        *(_convert_field(field).alias(field.name) for field in STATE_FIELDS),
    )


def decode_positions(messages: DataFrame, batch_clock: bool = False) -> DataFrame:
    """Decode states into rows of the positions table, using the message's arrival time as `ingestion_time`.

    With `batch_clock`, the batch timestamp is used instead, so all responses processed in one
    trigger form a single snapshot.
    """
    ingestion_time = current_timestamp() if batch_clock else col("received_at")
    fields = (_convert_field(field).alias(field.name) for field in STATE_FIELDS)
    return _explode_raw_states(messages).select(
        *fields, ingestion_time.alias("ingestion_time")
    )


def decode_reports(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Decode states with a non-null `icao24` and `report_time`. Successive polls produce many duplicates."""
    states = decode_states(messages).filter(
        "icao24 IS NOT NULL AND report_time IS NOT NULL"
    )
    return states.select(*REPORT_COLUMNS, *passthrough_cols)


def audit_messages(messages: DataFrame) -> DataFrame:
    """Return one row per message with `status`, state counts, `first_copy_id`, and the payload if not `ok`."""
    states = coalesce("snapshot.states", array())
    states_by_metric = {
        "state_count": states,
        "null_states": F.filter(states, lambda state: state.isNull()),
        "short_states": F.filter(
            states, lambda state: array_size(state) < STATE_LENGTH
        ),
    }
    # Detect duplicates by hash so that valid payloads, which can be huge, are parsed once and never shuffled.
    audited = materialize(
        _parse_snapshots(messages)
        .withColumn("status", _message_status())
        .select(
            "message_id",
            "status",
            *(
                size(elements).cast("bigint").alias(name)
                for name, elements in states_by_metric.items()
            ),
            when(col("status") != "ok", col("json_value")).alias("json_value"),
            sha2("json_value", 256).alias("digest"),
        )
    )
    duplicates = (
        audited.groupBy("digest")
        .agg(F.min("message_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    first_copy_id = when(col("digest").isNotNull(), coalesce("original", "message_id"))
    return (
        Lookup(duplicates, ["digest"])
        .join(audited)
        .withColumn("first_copy_id", first_copy_id)
        .drop("digest", "original")
    )


def count_field_errors(messages: DataFrame) -> DataFrame:
    """Count absent, null, converted and unconvertible values for each non-string state field."""

    def build_field_counts(field: StateField) -> Column:
        present_count = count_if(size("state") > field.place)
        non_null_count = count(get("state", field.place))
        converted_count = count(_convert_field(field))
        return struct(
            lit(field.name).alias("field"),
            (count("*") - present_count).alias("absent"),
            (present_count - non_null_count).alias("nulls"),
            converted_count.alias("converted"),
            (non_null_count - converted_count).alias("unconvertible"),
        )

    field_counts = array(
        *(build_field_counts(field) for field in STATE_FIELDS if field.kind != "string")
    )
    return (
        _explode_raw_states(messages)
        .filter("state IS NOT NULL")
        .agg(field_counts.alias("fields"))
        .select(inline("fields"))
    )


def compute_message_metrics(messages: DataFrame) -> DataFrame:
    """Return `received_at`, the number of `states` and `delay_seconds` for each message."""
    return _parse_snapshots(messages).select(
        "received_at",
        coalesce(array_size("snapshot.states"), lit(0)).alias("states"),
        seconds_between(from_epoch_seconds(col("snapshot.time")), "received_at").alias(
            "delay_seconds"
        ),
    )


def encode_position_records(positions: DataFrame) -> DataFrame:
    """Serialize each position as a topic record, with its address as `key` and single-line JSON as `value`."""
    value = to_json(struct(*POSITIONS), _JSON_TIMESTAMP_OPTIONS)
    return positions.select(col("icao24").alias("key"), value.alias("value"))


def decode_position_records(records: DataFrame) -> DataFrame:
    """Deserialize the output of `encode_position_records` into `message_key` and the position columns."""
    position = from_json("value", to_ddl(POSITIONS))
    return records.select(col("key").alias("message_key"), inline(array(position)))


def _parse_snapshots(messages: DataFrame) -> DataFrame:
    payload = col("json_value").cast("string")
    return messages.withColumn(
        "snapshot",
        parse_json_document(payload, _SNAPSHOT_SCHEMA, _MINIMAL_SNAPSHOT_TEMPLATE),
    )


def _explode_raw_states(messages: DataFrame) -> DataFrame:
    # Without the coalesce, Spark would infer an empty-array filter before the explode and parse the payload twice.
    states = coalesce("snapshot.states", array())
    return _parse_snapshots(messages).select(
        "*", posexplode(states).alias("state_index", "state")
    )


def _convert_field(field: StateField) -> Column:
    return _TYPE_CONVERTERS.get(field.kind, lambda value: value)(
        get("state", field.place)
    )


def _message_status() -> Column:
    """Classify a parsed message. Valid messages short-circuit, so only the rest are parsed again."""
    payload = col("json_value")
    state_count = array_size("snapshot.states")
    is_missing_states = from_json(payload, "states string")["states"].isNull()
    return (
        when(payload.isNull() | (payload == ""), "empty")
        .when(state_count > 0, "ok")
        .when(~is_valid_json(payload), "not_json")
        .when((state_count == 0) | is_missing_states, "no_states")
        .otherwise("wrong_type")
    )
