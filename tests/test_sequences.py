"""Tests that time-sliced windows match a single window over each key's full history."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import lag, lead, lit

from skytally.functions.clock import seconds_between
from skytally.operators import sequences
from tests import odd_rows
from tests.support import assert_same_rows, timestamp_at, collect_tuples


def generate_timeline(spark, seed, rows_per_key):
    """Generate events for two keys and a null key, with time steps at and near gap limits and slice boundaries."""
    rng, rows = random.Random(seed), []
    for key in ("a", "b", None):
        seconds = -7200.0
        for value in range(rows_per_key):
            rows.append((key, timestamp_at(seconds), value))
            seconds = round(seconds + rng.choice(odd_rows.TIME_STEPS_SECONDS), 6)
    return spark.createDataFrame(rows, "key string, time timestamp, value int")


@pytest.fixture(scope="module")
def events(spark):
    return generate_timeline(spark, 1, 200)


@pytest.fixture
def history(spark):
    return Window.partitionBy("key").orderBy("time")


def test_previous_and_following_match_lag_and_lead_across_any_gap(events, history):
    result_df = sequences.with_following(
        sequences.with_previous(events, ["key"], "time"), ["key"], "time"
    )
    expected_df = events.select(
        "key", "value", lag("value").over(history), lead("value").over(history)
    )
    assert_same_rows(
        collect_tuples(
            result_df.select("key", "value", "previous.value", "following.value")
        ),
        collect_tuples(expected_df),
    )


@pytest.mark.parametrize("max_gap", [60, 900, 7300])
def test_steps_max_gap_is_inclusive(events, history, max_gap):
    lagged_df = events.withColumn("before", lag("time").over(history))
    expected_df = lagged_df.filter(seconds_between("before", "time") <= max_gap)
    result_df = sequences.steps(events, ["key"], "time", max_gap)
    assert_same_rows(
        collect_tuples(result_df.select(*events.columns, "previous.time")),
        collect_tuples(expected_df),
    )


def test_as_of_join_matches_latest_entry_at_or_before_event_time(spark, events):
    entries_df = generate_timeline(spark, 2, 60).filter("value > 0 OR key = 'a'")
    entry_rows = collect_tuples(entries_df)
    expected = [
        (
            key,
            time,
            max(
                (
                    value
                    for entry_key, valid_from, value in entry_rows
                    if entry_key == key and valid_from <= time
                ),
                default=None,
            ),
        )
        for key, time, _ in collect_tuples(events)
    ]
    result_df = sequences.as_of_join(events, entries_df, "key", "time", "time")
    assert_same_rows(
        collect_tuples(result_df.select("key", "time", "entry.value")), expected
    )


def test_enclosing_interval_keeps_nested_intervals_in_one_session(spark):
    intervals = [(0, 5000), (10, 20), (4000, 4001), (5900, 5900), (6801, 6801)]
    df = spark.createDataFrame(
        [(timestamp_at(start), timestamp_at(end)) for start, end in intervals],
        ["first_seen", "last_seen"],
    )
    sessions_df = sequences.number_sessions(
        df.withColumn("key", lit("a")), ["key"], 900, "session"
    )
    assert [row[-1] for row in sorted(collect_tuples(sessions_df))] == [1, 1, 1, 1, 2]


def test_groups_are_complete_and_ordered_across_arrow_batches(events, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")

    def add_index_in_group(pdf):
        return pdf[["value"]].assign(
            place=pdf.groupby(pdf["_first"].cumsum()).cumcount()
        )

    result_df = sequences.map_ordered_groups(
        events, ["key"], ["time"], add_index_in_group, "value int, place int"
    )
    assert sorted(collect_tuples(result_df)) == sorted(
        [(value, value) for value in range(200)] * 3
    )
