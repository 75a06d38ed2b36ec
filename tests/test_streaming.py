"""Tests that streaming results do not depend on batch boundaries, arrival order, crashes or restarts."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from skytally.cli import JOBS
from skytally.plans.statements import statement
from skytally.streaming import aggregates, revised, watermarked
from skytally.streaming.alerts import start_altitude_alerts
from skytally.streaming.periods import Period
from skytally.streaming.runner import await_all
from tests.feeds import Feed, fail_once, make_message, make_snapshot
from tests.support import (
    timestamp_at,
    get_data_dir,
    make_df,
    make_position,
    query_duckdb,
    records,
    corrupt_input_files,
    collect_tuples,
)

STREAMING_JOB_SOURCES = {
    "positions_stream_load": "position_messages",
    "runways_stream_load": "airport_messages",
    "airports_upsert": "airport_messages",
    "live_indicators_job": "position_messages",
    "stream_positions_enriched": "position_messages",
    "stream_report_dedup": "position_messages",
    "stream_feed_health": "position_messages",
    "stream_aircraft_per_minute": "positions",
    "stream_latest_per_aircraft": "positions",
    "stream_speed_by_zone": "positions",
    "stream_contact_sessions": "positions",
    "stream_altitude_jump_alerts": "positions",
    "stream_emergency_to_ground": "positions",
}


def split_into_batches(rows: list[dict]) -> list[list[dict]]:
    """Split rows into three time-ordered batches, an empty batch and a final batch of randomly sampled late rows."""
    rng = random.Random(1)
    sorted_rows = sorted(
        rows, key=lambda row: row.get("received_at") or row["ingestion_time"]
    )
    late_rows = [
        sorted_rows.pop(rng.randrange(len(sorted_rows)))
        for _ in range(len(sorted_rows) // 4)
    ]
    batch_size = len(sorted_rows) // 3
    return [
        sorted_rows[:batch_size],
        sorted_rows[batch_size : 2 * batch_size],
        [],
        sorted_rows[2 * batch_size :],
        late_rows,
    ]


@pytest.fixture
def positions(spark, tmp_path):
    return Feed(spark, tmp_path / "feed", "positions")


def test_sessions_merge_on_late_row_and_close_on_timeout(positions, store, settings):
    def run_and_get_sessions(*rows):
        positions.send(rows)
        await_all([revised.start_contact_sessions(positions.stream(), store, settings)])
        return sorted(
            collect_tuples(
                store.read("contact_sessions").select(
                    "first_seen", "last_seen", "reports", "closed"
                )
            )
        )

    assert run_and_get_sessions(make_position("a", -1800), make_position("a", -1)) == [
        (timestamp_at(-1800), timestamp_at(-1800), 1, True),
        (timestamp_at(-1), timestamp_at(-1), 1, False),
    ]
    assert run_and_get_sessions(make_position("a", -900)) == [
        (timestamp_at(-1800), timestamp_at(-1), 3, False)
    ]
    assert run_and_get_sessions(make_position(None, 300_000)) == [
        (timestamp_at(-1800), timestamp_at(-1), 3, True)
    ]


def test_late_reading_retracts_alert(positions, store, settings):
    def run_and_get_alerts(*readings):
        positions.send(
            make_position("a", seconds, baro_altitude=altitude)
            for seconds, altitude in readings
        )
        await_all([start_altitude_alerts(positions.stream(), store, settings)])
        return sorted(
            collect_tuples(
                store.read("altitude_alerts").select("previous_time", "alert_time")
            )
        )

    assert run_and_get_alerts((-5, 1000.0), (5, 1800.0)) == [
        (timestamp_at(-5), timestamp_at(5))
    ]
    assert run_and_get_alerts((-1, 1400.0)) == []
    assert run_and_get_alerts((200_000, 1e9)) == [
        (timestamp_at(5), timestamp_at(200_000))
    ]
    assert run_and_get_alerts((100_000, 1800.0)) == [
        (timestamp_at(100_000), timestamp_at(200_000))
    ]
    assert run_and_get_alerts((-90_000, -1e9), (5, 3000.0)) == [
        (timestamp_at(-90_000), timestamp_at(-5)),
        (timestamp_at(-1), timestamp_at(5)),
        (timestamp_at(100_000), timestamp_at(200_000)),
    ]


def test_altitude_outlier_does_not_make_later_batches_rescan_history(
    positions, store, settings
):
    def run_batch(*readings):
        positions.send(
            make_position("a", seconds, baro_altitude=altitude)
            for seconds, altitude in readings
        )
        await_all([start_altitude_alerts(positions.stream(), store, settings)])

    run_batch((0, 900.0), (10, 1e12))
    corrupt_input_files(store.read("altitude_readings"))
    run_batch((900_000, 900.0))
    alerts_df = store.read("altitude_alerts").select("previous_time", "alert_time")
    assert sorted(collect_tuples(alerts_df)) == [
        (timestamp_at(0), timestamp_at(10)),
        (timestamp_at(10), timestamp_at(900_000)),
    ]


def test_emergency_is_emitted_immediately_and_updated_with_ground_time(
    positions, store, settings
):
    def run_and_get_ground_times(row):
        positions.send([row])
        await_all(
            [revised.start_emergency_landings(positions.stream(), store, settings)]
        )
        return [row["ground_time"] for row in records(store.read("emergency_landings"))]

    assert run_and_get_ground_times(make_position("a", -10, squawk="7700")) == [None]
    assert run_and_get_ground_times(make_position("a", 3590.5, on_ground=True)) == [
        None
    ]
    assert run_and_get_ground_times(make_position("a", 3590, on_ground=True)) == [
        timestamp_at(3590)
    ]


def test_batch_does_not_rewrite_other_date_partitions(positions, store, settings):
    def run_and_list_files(seconds):
        positions.send([make_position("a", seconds)])
        await_all(
            [revised.start_aircraft_per_minute(positions.stream(), store, settings)]
        )
        return set(store.read("aircraft_per_minute").inputFiles())

    assert run_and_list_files(-100) < run_and_list_files(100)


@pytest.mark.parametrize(
    ("start_job", "table", "late"),
    [
        (revised.start_contact_sessions, "contact_sessions", "7"),
        (start_altitude_alerts, "altitude_silences", "7"),
        (aggregates.start_latest_per_aircraft, "latest_per_aircraft", "new"),
    ],
)
def test_single_late_row_does_not_rewrite_full_history(
    positions, store, settings, start_job, table, late
):
    def run_and_list_files(rows):
        positions.send(rows)
        await_all([start_job(positions.stream(), store, settings)])
        return set(store.read(table).inputFiles())

    times = range(40_000, 30 * 86_400, 43_200)
    files_before = run_and_list_files(
        make_position(str(i), seconds, baro_altitude=900.0)
        for seconds in times
        for i in range(40)
    )
    files_after = run_and_list_files(
        [make_position(late, 86_400 + 40_300, baro_altitude=900.0)]
    )
    assert (
        len(files_before) >= 8
        and len(files_before - files_after) <= 3
        and files_after - files_before
    )


def test_period_covers_sparse_batch_with_bounded_span_count(spark):
    df = make_df(
        spark,
        "positions",
        [make_position("a", day**2 * 86_400 + 0.5) for day in range(40)],
    )
    period = Period.of(df, "ingestion_time")
    assert len(period.spans) == 16
    assert df.filter(period.contains("ingestion_time")).count() == 40


def test_approx_distinct_counts_are_within_tolerance(spark):
    data_dir = get_data_dir("sf0.1")
    exact_counts = query_duckdb(
        data_dir,
        "SELECT date_trunc('minute', ingestion_time), count(*), count(DISTINCT icao24) FROM positions GROUP BY 1",
    )
    approx_df = JOBS["stream_aircraft_per_minute_approx"](spark, data_dir)
    for actual, expected in zip(
        sorted(collect_tuples(approx_df)),
        sorted(collect_tuples(exact_counts)),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert abs(actual[2] - expected[2]) <= max(3, 0.05 * expected[2])


def test_estimates_do_not_double_count_aircraft_across_batches(
    positions, store, settings
):
    positions.send(make_position(f"{i:06x}", 5) for i in range(20_000))
    positions.send(make_position(f"{i:06x}", 6) for i in range(10_000, 30_000))
    positions.send([make_position(None, 70)])
    await_all(
        [aggregates.start_aircraft_estimates(positions.stream(), store, settings)]
    )
    assert sorted(collect_tuples(store.read("aircraft_estimates"))) == [
        (timestamp_at(0), 40_000, pytest.approx(30_000, rel=0.03)),
        (timestamp_at(60), 1, 0),
    ]


def test_running_aggregates_drop_rows_older_than_watermark(positions, store, settings):
    for seconds in (0, 7200, 1):
        positions.send([make_position("a", seconds)])
        await_all(
            [
                aggregates.start_aircraft_estimates(
                    positions.stream(), store, settings, lateness="1 hour"
                )
            ]
        )
    assert sorted(collect_tuples(store.read("aircraft_estimates"))) == [
        (timestamp_at(0), 1, 1),
        (timestamp_at(7200), 1, 1),
    ]


def test_running_aggregates_are_upserted_to_database_across_failures(
    positions, database, settings, monkeypatch
):
    def run_batch(*readings):
        positions.send(
            make_position("a", 0, latitude, velocity=velocity)
            for latitude, velocity in readings
        )
        await_all(
            [aggregates.start_speed_by_zone(positions.stream(), database, settings)]
        )
        return sorted(
            collect_tuples(
                database.read("speed_by_zone").select(
                    "zone_lat", "reports", "avg_velocity"
                )
            )
        )

    assert (
        run_batch((10.0, 100.0), (20.0, 50.0)) == [(10, 1, 100)] * 2 + [(20, 1, 50)] * 2
    )
    fail_once(monkeypatch, type(database.table("speed_by_zone")), "upsert")
    with pytest.raises(StreamingQueryException):
        run_batch((10.0, 200.0))
    assert (
        run_batch((30.0, 7.0))
        == [(10, 2, 150)] * 2 + [(20, 1, 50)] * 2 + [(30, 1, 7)] * 2
    )


def test_closed_minutes_are_written_to_database_exactly_once(
    positions, database, settings, monkeypatch, reports
):
    def run_batch(*rows):
        if rows:
            positions.send(rows)
        await_all(
            [watermarked.start_closed_minutes(positions.stream(), database, settings)]
        )
        return collect_tuples(database.read("closed_minutes"))

    assert run_batch(make_position("a", 1), make_position("b", 2)) == []
    assert run_batch(make_position("a", 3), make_position("c", 4)) == []
    fail_once(monkeypatch, type(database.table("closed_minutes")), "append")
    with pytest.raises(StreamingQueryException):
        run_batch(make_position("a", 700))
    assert run_batch() == [(timestamp_at(0), timestamp_at(60), 3)]
    assert run_batch(make_position("late", 5)) == [
        (timestamp_at(0), timestamp_at(60), 3)
    ]
    assert reports.text.count("ignored 1 late rows") == 1


def test_duplicates_within_watermark_are_dropped(spark, tmp_path, store, settings):
    feed = Feed(spark, tmp_path / "feed")
    feed.send([make_message(1, make_snapshot("a", "a", "b"))])
    feed.send(
        [
            make_message(2, make_snapshot("b"), seconds=600),
            make_message(3, make_snapshot("b", reported=1741996810), seconds=600),
        ]
    )
    await_all([watermarked.start_recent_report_dedup(feed.stream(), store, settings)])
    deduplicated_rows = sorted(
        collect_tuples(store.read("recent_reports").select("icao24", "report_time"))
    )
    assert deduplicated_rows == [
        ("a", timestamp_at(0)),
        ("b", timestamp_at(0)),
        ("b", timestamp_at(0) + timedelta(seconds=10)),
    ]
