"""Test decoding of individual payloads. Malformed payloads are intentional."""

import json

import pytest

from skytally.operators import pages, snapshots
from tests.feeds import make_message
from tests.support import timestamp_at, make_df, records, collect_tuples

STATE = [
    "a1b2c3",
    "VQA101  ",
    "Veldoria",
    1,
    2,
    7.5,
    45.5,
    900,
    False,
    80.5,
    181,
    -2.5,
    [4],
    950.5,
    "0123",
    True,
    2,
]
POSITION = (
    "a1b2c3",
    "VQA101  ",
    "Veldoria",
    7.5,
    45.5,
    900,
    False,
    80.5,
    181,
    -2.5,
    950.5,
    "0123",
    True,
    2,
    timestamp_at(0),
)


def decode_states(spark, *states):
    return snapshots.decode_positions(
        make_df(spark, "position_messages", [make_message(1, {"states": states})])
    )


def make_airport_page_df(spark, *items):
    return make_df(spark, "airport_messages", [make_message(1, {"items": items})])


def drop_null_values(row):
    return {name: value for name, value in row.items() if value is not None}


def test_decodes_quoted_and_unquoted_state_values(spark):
    quoted = [value if isinstance(value, str) else json.dumps(value) for value in STATE]
    assert (
        collect_tuples(decode_states(spark, STATE, quoted, [*STATE, "more"]))
        == [POSITION] * 3
    )


def test_missing_and_invalid_values_become_null_without_dropping_rows(spark):
    malformed_state = [*STATE[:5], "n/a", "12,5", 900, "maybe"]
    identity_fields = {
        "icao24": "a1b2c3",
        "callsign": "VQA101  ",
        "origin_country": "Veldoria",
    }
    assert [
        drop_null_values(row)
        for row in records(
            decode_states(spark, None, [], malformed_state).drop("ingestion_time")
        )
    ] == [
        {},
        {},
        {**identity_fields, "baro_altitude": 900},
    ]


def test_casts_only_decimal_numbers_and_boolean_literals(spark):
    values = ["12f", "0x1p3", "3d", "inf", "NaN", "n", "yes", "-1.5e1", "1", "false"]
    states = [
        [*STATE[:5], value, *STATE[6:8], value, *STATE[9:16], value] for value in values
    ]
    assert collect_tuples(
        decode_states(spark, *states).select(
            "longitude", "on_ground", "position_source"
        )
    ) == [
        *[(None, None, None)] * 7,
        (-15, None, -15),
        (1, None, 1),
        (None, False, None),
    ]


@pytest.mark.parametrize("text", ['{"_id": "x"}', ' {"_id": "x"}'])
def test_json_encoded_strings_are_not_parsed_as_airports_or_runways(spark, text):
    page_df = make_airport_page_df(
        spark, {"_id": "a", "runways": [text, {"_id": "09", "trueHeading": 90.5}]}, text
    )
    assert [
        drop_null_values(row) for row in records(pages.decode_airports(page_df))
    ] == [{"api_id": "a"}, {}]
    assert [
        drop_null_values(row) for row in records(pages.decode_runways(page_df))
    ] == [
        {"airport_api_id": "a"},
        {"airport_api_id": "a", "runway_api_id": "09", "true_heading": 90.5},
    ]


def test_position_source_accepts_any_integral_value(spark):
    states = [[*STATE[:16], source] for source in (3, 3.0, "3.0", 2.5, 2**62 + 1)]
    assert [
        row["position_source"] for row in records(decode_states(spark, *states))
    ] == [3, 3, 3, None, 2**62 + 1]


def test_audit_reports_why_a_payload_yields_no_rows(spark):
    expected_statuses = [
        (None, "empty"),
        ('{"states": [["a"]]', "not_json"),
        ('{"states": [["a"]]} and more', "not_json"),
        ('{"states": [["a"]]},null] junk', "not_json"),
        ('{"states": [["a"]]},{"states": [["b"]]}]', "not_json"),
        ('{"states": [["a"]]},null', "not_json"),
        ('{"states": []}', "no_states"),
        ('[{"states": [["a"]]}]', "no_states"),
        ('{"states": {"a": 1}}', "wrong_type"),
        ('{"states": [["a"], 5]}', "wrong_type"),
    ]
    rows = [
        make_message(message_id, {}) | {"json_value": payload}
        for message_id, (payload, _) in enumerate(expected_statuses)
    ]
    messages_df = make_df(spark, "position_messages", rows)
    audit_df = snapshots.audit_messages(messages_df).orderBy("message_id")
    assert collect_tuples(audit_df.select("json_value", "status")) == expected_statuses
    assert snapshots.decode_positions(messages_df).isEmpty()


def test_large_snapshot_is_not_copied_per_state(spark):
    large_snapshot_df = make_df(
        spark,
        "position_messages",
        [make_message(1, {"time": 1741996800, "states": [STATE] * 50_000})],
    )
    counts_df = (
        snapshots.decode_states(large_snapshot_df).groupBy("snapshot_time").count()
    )
    assert collect_tuples(counts_df) == [(timestamp_at(0), 50_000)]


def test_invalid_airport_field_does_not_affect_other_fields(spark):
    item = {
        "_id": "x",
        "name": 7,
        "type": "oops",
        "trafficType": [0, 1],
        "geometry": {"coordinates": ["east", 45]},
        "elevation": "high",
        "createdAt": "last spring",
        "updatedAt": "2025-03-15T02:00:00+02:00",
        "unknown": {"_id": "y"},
    }
    assert [
        drop_null_values(row)
        for row in records(
            pages.decode_airports(make_airport_page_df(spark, item, None, "text"))
        )
    ] == [
        {
            "api_id": "x",
            "traffic_type": "[0,1]",
            "latitude": 45,
            "updated_at": timestamp_at(0),
        },
        {},
        {},
    ]


@pytest.mark.parametrize("no_list", [None, [], "none", {"_id": "09"}])
def test_runways_decode_with_airport_id_despite_invalid_airport_fields(spark, no_list):
    runways = [
        {
            "_id": "09",
            "surface": {"composition": [12, 4]},
            "dimension": {"length": {"value": "long"}},
        },
        None,
    ]
    page_df = make_airport_page_df(
        spark,
        {"_id": "x", "type": "oops", "runways": runways},
        {"_id": "y", "runways": no_list},
    )
    assert [
        drop_null_values(row) for row in records(pages.decode_runways(page_df))
    ] == [
        {"airport_api_id": "x", "runway_api_id": "09", "surface_composition": "[12,4]"},
        {"airport_api_id": "x"},
    ]
