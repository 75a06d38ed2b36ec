"""Tests for backfills, merges, compaction and downsampling: affected partitions, crash recovery and idempotency."""

import pytest

from skytally import upkeep
from skytally.functions.clock import DAY
from skytally.operators import indicators
from skytally.sources.append_table import AppendTable
from skytally.sources.folder import Folder
from skytally.sources.parquet_table import ParquetTable
from skytally.sources.partitioning import BY_INGESTION_HOUR, by_bucket, by_period
from tests import odd_rows
from tests.feeds import make_airport_item, fail_once, make_message, make_snapshot
from tests.support import (
    TODAY,
    YESTERDAY,
    collect_addresses,
    assert_same_rows,
    timestamp_at,
    make_df,
    make_positions_df,
    corrupt_input_files,
    collect_tuples,
)


@pytest.fixture
def table(store):
    return store.append_table("positions", BY_INGESTION_HOUR)


def make_backlog_df(spark, *messages):
    """Build a backlog DataFrame with one message per (address, arrival time in seconds) pair."""
    rows = [
        make_message(ord(address), make_snapshot(address), seconds)
        for address, seconds in messages
    ]
    return make_df(spark, "position_messages", rows)


def test_backfill_appends_only_new_messages(spark, table):
    table.append(make_positions_df(spark, ("a", -5)))
    closed_partition_files = table.read([YESTERDAY]).inputFiles()
    assert upkeep.backfill_positions(table, make_backlog_df(spark, ("c", 5))) == 1
    assert (
        upkeep.backfill_positions(
            table, make_backlog_df(spark, ("b", 9), ("c", 5), ("d", 1))
        )
        == 2
    )
    assert (
        upkeep.backfill_positions(table, make_backlog_df(spark, ("d", 1), ("c", 5)))
        == 0
    )
    assert collect_addresses(table.read()) == "abcd"
    assert table.read([YESTERDAY]).inputFiles() == closed_partition_files


@pytest.mark.parametrize("after_it_ran", [True, False])
def test_backfill_writes_each_message_exactly_once_after_crash(
    spark, table, monkeypatch, after_it_ran
):
    fail_once(monkeypatch, AppendTable, "append", after_it_ran=after_it_ran)
    with pytest.raises(OSError):
        upkeep.backfill_positions(table, make_backlog_df(spark, ("a", 0), ("b", 0)))
    upkeep.backfill_positions(table, make_backlog_df(spark, ("c", 0)))
    upkeep.backfill_positions(
        table, make_backlog_df(spark, ("a", 0), ("b", 0), ("c", 0))
    )
    assert collect_addresses(table.read()) == "abc"


def test_hourly_totals_merge_deduplicates_overlapping_batches_without_rewriting_other_days(
    spark, store
):
    summary_table = store.table("hourly_traffic", by_period("hour", DAY))
    summary_table.replace(
        indicators.compute_hourly_totals(make_positions_df(spark, ("a", -5), ("a", 5)))
    )
    yesterday_partitions = summary_table.partitions()[:1]
    yesterday_files = summary_table.read(yesterday_partitions).inputFiles()
    assert (
        upkeep.merge_hourly_totals(summary_table, make_backlog_df(spark, ("b", 6))) == 1
    )
    assert (
        upkeep.merge_hourly_totals(
            summary_table, make_backlog_df(spark, ("b", 6), ("c", 7), ("d", 3600))
        )
        == 2
    )
    assert_same_rows(
        collect_tuples(
            summary_table.read().select("hour", "origin_country", "reports")
        ),
        [
            (timestamp_at(-3600), None, 1),
            (timestamp_at(0), None, 1),
            (timestamp_at(0), "Veldoria", 2),
            (timestamp_at(3600), "Veldoria", 1),
        ],
    )
    assert summary_table.read(yesterday_partitions).inputFiles() == yesterday_files


def test_in_place_downsampling_matches_downsampled_copy(spark, store, table):
    positions_df = make_df(spark, "positions", odd_rows.tables()["positions"])
    copy_table = store.append_table("copy", BY_INGESTION_HOUR)
    table.append(positions_df)
    assert upkeep.downsample_old_partitions(table, 1, 300) == upkeep.write_downsampled(
        copy_table, positions_df, 1, 300
    )
    assert_same_rows(collect_tuples(table.read()), collect_tuples(copy_table.read()))


def test_downsampled_partition_is_reprocessed_only_after_late_data(spark, table):
    table.append(
        make_positions_df(
            spark, ("a", -9), ("a", -8), ("b", 1), ("b", 2), ("c", 7200), ("c", 7201)
        )
    )
    assert upkeep.downsample_old_partitions(table, 1, 300) == upkeep.DownsamplingResult(
        kept=4, removed=2
    )
    assert upkeep.downsample_old_partitions(table, 1, 300) == upkeep.DownsamplingResult(
        kept=3, removed=0
    )
    table.append(make_positions_df(spark, ("a", -7)))
    assert upkeep.downsample_old_partitions(table, 1, 300) == upkeep.DownsamplingResult(
        kept=4, removed=1
    )
    assert collect_tuples(table.read([YESTERDAY]).select("ingestion_time")) == [
        (timestamp_at(-7),)
    ]


def test_compaction_rewrites_closed_partitions_and_resumes_after_crash(
    spark, table, monkeypatch
):
    for _ in range(3):
        table.append(make_positions_df(spark, ("a", -90_000), ("b", -5), ("c", 5)))
    open_partition_files = sorted(table.read([TODAY]).inputFiles())
    fail_once(
        monkeypatch,
        Folder,
        "publish_text",
        lambda _, name, text: YESTERDAY in text,
        after_it_ran=False,
    )
    with pytest.raises(OSError):
        upkeep.compact_closed_partitions(table, partitions_per_step=1)
    assert collect_addresses(table.read()) == "abbbccc"
    assert upkeep.compact_closed_partitions(table) == [
        upkeep.CompactionResult(YESTERDAY, 3, 3, 1, 1)
    ]
    assert collect_addresses(table.read()) == "abccc"
    assert sorted(table.read([TODAY]).inputFiles()) == open_partition_files
    assert upkeep.compact_closed_partitions(table) == []
    table.append(make_positions_df(spark, ("b", -5)))
    assert upkeep.compact_closed_partitions(table) == [
        upkeep.CompactionResult(YESTERDAY, 2, 2, 1, 1)
    ]


def test_compaction_recovers_from_crash_during_directory_swap(
    spark, table, monkeypatch
):
    for address in "abb":
        table.append(make_positions_df(spark, (address, -5), ("c", 5)))
    fail_once(monkeypatch, Folder, "move", lambda _, name, target: "_retired" in target)
    with pytest.raises(OSError):
        upkeep.compact_closed_partitions(table)
    assert set(collect_addresses(table.read())) == set("abc")
    assert upkeep.compact_closed_partitions(table) == []
    assert collect_addresses(table.read()) == "abccc"


def test_backfill_reads_only_ledger_partitions_for_backlog_dates(spark, store, table):
    upkeep.backfill_positions(table, make_backlog_df(spark, ("a", -5)))
    corrupt_input_files(store.read("positions_ledger"))
    assert [
        upkeep.backfill_positions(table, make_backlog_df(spark, ("b", 5)))
        for _ in range(2)
    ] == [1, 0]


def test_unpartitioned_table_can_be_fully_compacted_without_deduplication(spark, store):
    table = store.append_table("undivided")
    for _ in range(2):
        table.append(make_positions_df(spark, ("a", 0)))
    assert upkeep.compact_closed_partitions(table, drop_repeats=False) == [
        upkeep.CompactionResult("", 2, 2, 1, 2)
    ]


def test_runway_sync_is_atomic_and_idempotent(spark, store, monkeypatch):
    table = store.table("runways", by_bucket("airport_api_id", 8))
    key_columns = ("airport_api_id", "runway_api_id")
    initial_keys = [("kept", "1"), ("x", "1"), ("x", "2"), ("y", "1")]
    table.append(
        make_df(spark, "runways", [dict(zip(key_columns, key)) for key in initial_keys])
    )
    items = [make_airport_item("x", runways="233"), make_airport_item("y")]
    pages_df = make_df(spark, "airport_messages", [make_message(1, {"items": items})])

    fail_once(monkeypatch, ParquetTable, "_publish", after_it_ran=False)
    with pytest.raises(OSError):
        upkeep.sync_runways(table, pages_df)
    assert sorted(collect_tuples(table.read().select(*key_columns))) == initial_keys
    for _ in range(2):
        upkeep.sync_runways(table, pages_df)
        assert sorted(collect_tuples(table.read().select(*key_columns))) == [
            ("kept", "1"),
            ("x", "2"),
            ("x", "3"),
        ]
