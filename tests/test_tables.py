"""Tests that writes to Parquet and database tables are complete, exactly-once and idempotent."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, raise_error

from skytally.sources.append_table import AppendTable
from skytally.sources.database import DatabaseSettings, DatabaseTable
from skytally.sources.delivery import (
    ConcurrentModificationError,
    Delivery,
    TargetUnreachable,
)
from skytally.sources.folder import Folder
from skytally.sources.keyed_table import KeyedTable
from skytally.sources.parquet_table import ParquetTable
from skytally.sources.partitioning import BY_INGESTION_HOUR, by_bucket
from skytally.sources.store import open_store
from tests import odd_rows
from tests.feeds import fail_once
from tests.support import (
    TODAY,
    YESTERDAY,
    collect_addresses,
    assert_same_rows,
    timestamp_at,
    make_df,
    make_positions_df,
    collect_tuples,
)


@pytest.fixture
def table(store):
    return store.append_table("positions", BY_INGESTION_HOUR)


TABLE_TYPES = [("store", "append_table"), ("store", "table"), ("database", "table")]


@pytest.mark.parametrize(("kind", "opener"), TABLE_TYPES)
def test_append_is_idempotent_per_delivery_and_replace_is_atomic(
    spark, request, kind, opener
):
    table = getattr(request.getfixturevalue(kind), opener)("positions")
    df = make_positions_df(spark, ("a", 0))
    replace = (
        (lambda new_df: table.rewrite([""], lambda _: new_df))
        if isinstance(table, AppendTable)
        else table.replace
    )
    deliveries = [
        Delivery("one", 0),
        Delivery("one", 1),
        Delivery("one", 1),
        Delivery("one", 0),
        Delivery("two"),
        None,
    ]
    assert [table.append(df, delivery) for delivery in deliveries] == [1, 1, 0, 0, 1, 1]
    with pytest.raises(Exception, match="halfway"):
        replace(df.withColumn("squawk", raise_error("halfway").cast("string")))
    assert collect_addresses(table.read()) == "aaaa"
    assert replace(make_positions_df(spark, ("b", 0))) == 1
    assert collect_addresses(table.read()) == "b"


@pytest.mark.parametrize(("kind", "opener"), TABLE_TYPES)
def test_task_retry_does_not_duplicate_rows_or_inflate_count(
    spark, request, kind, opener
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failure made up for the test")

    df = spark.range(3000, numPartitions=3).mapInArrow(fail_first_attempt, "id bigint")
    table = getattr(request.getfixturevalue(kind), opener)("numbers")
    assert table.append(df, Delivery("one")) == 3000
    assert sorted(collect_tuples(table.read())) == [(i,) for i in range(3000)]


def test_rewrite_preserves_concurrently_appended_rows(spark, store, table):
    table.append(make_positions_df(spark, ("a", -5), ("a", -5), ("b", 5)))

    def deduplicate_with_concurrent_append(stored_df):
        store.append_table("positions", BY_INGESTION_HOUR).append(
            make_positions_df(spark, ("c", -6))
        )
        return stored_df.distinct()

    table.rewrite([YESTERDAY], deduplicate_with_concurrent_append)
    assert (
        collect_addresses(table.read([YESTERDAY])),
        collect_addresses(table.read([TODAY])),
    ) == ("ac", "b")


def test_concurrent_rewrite_that_commits_last_fails(spark, store, table):
    table.append(make_positions_df(spark, ("a", -5)))

    def run_concurrent_rewrite(stored_df):
        store.append_table("positions", BY_INGESTION_HOUR).rewrite(
            [YESTERDAY], lambda _: make_positions_df(spark, ("b", -5))
        )
        return stored_df

    with pytest.raises(ConcurrentModificationError):
        table.rewrite([YESTERDAY], run_concurrent_rewrite)
    assert collect_addresses(table.read()) == "b"


def test_append_table_is_readable_by_standard_parquet_readers(spark, table):
    for batch_id in range(2):
        table.append(
            make_positions_df(spark, ("a", -5), ("b", 5)), Delivery("load", batch_id)
        )
    table.rewrite([YESTERDAY], lambda stored_df: stored_df.distinct())
    parquet_df = spark.read.parquet(table.name).selectExpr(
        "icao24", "string(ingestion_date)", "ingestion_hour"
    )
    assert sorted(collect_tuples(parquet_df)) == [
        ("a", YESTERDAY, 23),
        ("b", TODAY, 0),
        ("b", TODAY, 0),
    ]
    assert pq.read_table(table.name).num_rows == 3
    (unused_path,) = table.unused_paths()
    assert (
        collect_addresses(
            spark.read.option("recursiveFileLookup", True).parquet(unused_path)
        )
        == "aa"
    )


@pytest.mark.parametrize("step", ["ingestion_hour=23", "ingestion_hour=0"])
@pytest.mark.parametrize("after_it_ran", [True, False])
def test_append_interrupted_between_partitions_completes_exactly_once(
    spark, store, table, monkeypatch, step, after_it_ran
):
    df = make_positions_df(spark, ("a", -5), ("b", 5))
    fail_once(
        monkeypatch,
        Folder,
        "move",
        lambda _, name, target: step in target,
        after_it_ran,
    )
    with pytest.raises(OSError):
        table.append(df, Delivery("load"))
    assert (
        store.append_table("positions", BY_INGESTION_HOUR).append(df, Delivery("load"))
        == 0
    )
    assert collect_addresses(table.read()) == "ab"


def test_only_one_concurrent_publish_succeeds(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        succeeded = list(
            pool.map(
                lambda i: Folder(spark, str(tmp_path)).publish_text("name", str(i)),
                range(32),
            )
        )
    assert sum(succeeded) == 1 and (tmp_path / "name").read_text() == str(
        succeeded.index(True)
    )


@pytest.mark.parametrize("exclusive", [True, False])
def test_multiple_writers_require_exclusive_file_creation(
    spark, store, monkeypatch, exclusive
):
    monkeypatch.setattr(Folder, "has_exclusive_names", lambda _: exclusive)
    first_writer = store.table("numbers")
    second_writer = store.table("numbers")
    first_writer.replace(spark.range(1))
    second_writer.replace(spark.range(2))
    with nullcontext() if exclusive else pytest.raises(ConcurrentModificationError):
        first_writer.replace(spark.range(3))
    assert store.read("numbers").count() == (3 if exclusive else 2)


def test_upserts_do_not_rewrite_base_files_until_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), by_bucket("id", 4), merge_every=3)
    table.upsert(spark.range(100).withColumn("value", lit(0)), ["id"])
    base_files = set(table.read().inputFiles())
    expected = dict.fromkeys(range(100), 0)
    for value in range(1, 5):
        table.upsert(
            spark.range(90 + value, 110, 2).withColumn("value", lit(-value)), ["id"]
        )
        expected |= dict.fromkeys(range(90 + value, 110, 2), -value)
        assert sorted(collect_tuples(table.read())) == sorted(expected.items())
        assert (base_files <= set(table.read().inputFiles())) == (value < 3)


def test_database_upsert_distinguishes_keys_with_trailing_spaces(spark, database):
    table = database.table("latest")
    table.upsert(make_positions_df(spark, ("a", 0), ("a ", 0), ("o'b", 0)), ["icao24"])
    table.upsert(make_positions_df(spark, ("a", 1), ("o'b", 1)), ["icao24"])
    stored_rows = sorted(
        collect_tuples(table.read().select("icao24", "ingestion_time"))
    )
    assert stored_rows == [
        ("a", timestamp_at(1)),
        ("a ", timestamp_at(0)),
        ("o'b", timestamp_at(1)),
    ]


def test_append_rejects_schema_or_partitioning_mismatch(spark, store, table):
    df = make_positions_df(spark, ("a", 0))
    table.append(df)
    with pytest.raises(ValueError, match="other columns"):
        table.append(df.drop("spi"))
    with pytest.raises(ValueError, match="other columns or partitions"):
        store.append_table("positions").append(df)


def test_cleanup_removes_only_replaced_files_written_by_same_instance(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the table's")
    ParquetTable(spark, str(tmp_path)).append(make_positions_df(spark, ("a", 0)))
    (initial_write_dir,) = tmp_path.glob("write-*")
    table = ParquetTable(spark, str(tmp_path), keep_seconds=0)
    for address in "bcd":
        table.replace(make_positions_df(spark, (address, 0)))
    assert collect_addresses(table.read()) == "d"
    assert (
        len(list(tmp_path.glob("write-*"))) == 2 and (tmp_path / "notes.txt").exists()
    )
    assert [Path(path).name for path in table.unused_paths()] == [
        initial_write_dir.name,
        "000000000001.json",
    ]


def test_read_returns_latest_version(spark, store):
    table = store.table("numbers")
    for i in range(12):
        table.replace(spark.range(i, i + 1, numPartitions=1))
    assert collect_tuples(store.read("numbers")) == [(11,)]


def test_append_with_gather_sorts_rows_by_time(spark, table):
    table.append(
        make_positions_df(spark, ("c", 3), ("a", 1), ("d", 4), ("b", 2)), gather=True
    )
    assert [row.icao24 for row in table.read().collect()] == list("abcd")


@pytest.mark.parametrize("name", ["positions", "airports"])
def test_database_round_trip_preserves_types_and_values(spark, database, name):
    extreme_row = {
        "name": "x" * 40_000,
        "callsign": "😀" * 300 + " " * 40_000,
        "longitude": -0.0,
        "ingestion_time": timestamp_at(0),
    }
    df = make_df(spark, name, [*odd_rows.tables()[name], extreme_row])
    database.table(name).append(df)
    stored_df = database.read(name)
    assert stored_df.dtypes == df.dtypes
    assert sorted(map(repr, collect_tuples(stored_df))) == sorted(
        map(repr, collect_tuples(df))
    )


@pytest.mark.parametrize(
    ("split_by", "ranges"), [("longitude", 7), ("updated_at", 3), ("version", 2)]
)
def test_range_partitioned_read_does_not_drop_or_duplicate_rows(
    spark, database, split_by, ranges
):
    airports = [
        row
        for row in odd_rows.tables()["airports"]
        if math.isfinite(row["longitude"] or 0)
    ]
    df = make_df(spark, "airports", airports)
    table = database.table("airports")
    table.append(df)
    partitioned_df = table.read(split_by, ranges)
    assert partitioned_df.rdd.getNumPartitions() == ranges
    assert_same_rows(collect_tuples(partitioned_df), collect_tuples(df))


def test_repeated_task_commit_does_not_duplicate_rows(spark, database, monkeypatch):
    table = database.table("positions")
    df = make_positions_df(spark, ("a", 0), ("b", 0))
    table.create(df.schema)
    original_save = DatabaseTable._save

    def save_with_duplicate_commit(self, staged_df, name, *args):
        monkeypatch.setattr(DatabaseTable, "_save", original_save)
        original_save(self, staged_df, name, *args)
        original_save(self, staged_df.limit(1), name, "append")

    monkeypatch.setattr(DatabaseTable, "_save", save_with_duplicate_commit)
    assert table.append(df, Delivery("one")) == 2
    assert collect_addresses(table.read()) == "ab"


def test_connection_settings_are_read_from_environment(spark, database, monkeypatch):
    # These are dummy credentials used only by this test.
    monkeypatch.setenv("SKYTALLY_DB_USER", "loader")
    monkeypatch.setenv("SKYTALLY_DB_PASSWORD", "made-up")
    monkeypatch.setenv("SKYTALLY_DB_CLASS", "org.apache.derby.jdbc.EmbeddedDriver")
    db_store = open_store(spark, database.settings.url)
    assert (db_store.settings.user, db_store.settings.password) == ("loader", "made-up")
    db_store.table("positions").append(make_positions_df(spark, ("a", 0)))
    assert collect_addresses(db_store.read("positions")) == "a"
    with pytest.raises(TargetUnreachable):
        DatabaseTable(
            spark, DatabaseSettings.from_environment("jdbc:other:nowhere"), "positions"
        ).check()
