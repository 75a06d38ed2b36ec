"""Tests for the physical plan properties needed to scale to large tables."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from skytally import workspace
from skytally.cli import JOBS
from skytally.operators.lookup import BROADCAST_THRESHOLD_KEY, Lookup
from skytally.sources.partitioning import BY_INGESTION_HOUR
from tests.support import (
    assert_same_rows,
    timestamp_at,
    get_data_dir,
    make_df,
    make_position,
    corrupt_input_files,
    collect_tuples,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df, run=False):
        if run:
            df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def job(spark, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    configure("spark.sql.debug.maxToStringFields", "1000")
    return lambda name: JOBS[name](spark, get_data_dir("sf0.001"))


def test_filters_and_projections_are_pushed_down_to_scan(job, plan_of):
    assert "EqualTo(callsign,VQA101  )" in plan_of(job("example_plane_history"))
    plan = plan_of(job("aircraft_by_country_top20"))
    assert (
        "ReadSchema: struct<icao24:string,origin_country:string>" in plan
        and "TakeOrderedAndProject" in plan
    )


@pytest.mark.parametrize("name", ["positions_decode", "state_field_errors"])
def test_snapshot_json_is_parsed_once(job, plan_of, name):
    assert plan_of(job(name)).count("from_json") == 1


@pytest.mark.parametrize(
    "name", ["zone_flows", "takeoffs_and_landings", "track_resample"]
)
def test_windows_are_partitioned_by_address_and_time_slice(job, plan_of, name):
    partition_keys = re.findall(
        r"windowspecdefinition\((\w+)#\d+, (\w+)#", plan_of(job(name))
    )
    assert set(partition_keys) == {("icao24", "_slice")}


def test_unbounded_lag_reuses_scan_and_shuffle(job, plan_of):
    plan = plan_of(job("position_jumps"), run=True)
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_enrichment_does_not_shuffle_positions_or_checkpoint_small_lookups(
    job, plan_of
):
    plan = plan_of(job("positions_enriched"))
    plan_above_scan, _, _ = plan.partition("positions.parquet")
    assert "Exchange" not in plan_above_scan and "ExistingRDD" not in plan


@pytest.mark.parametrize(
    "name", ["close_encounters", "positions_nearest_airport", "diversion_airports"]
)
def test_distance_searches_use_equi_joins_without_python_udfs(job, plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan_of(job(name)))


def test_latest_snapshot_reads_only_latest_hour_partition(spark, store):
    df = make_df(
        spark,
        "positions",
        [
            make_position("older", -5),
            make_position("old", 35_999),
            make_position("new", 36_005),
        ],
    )
    store.append_table("positions", BY_INGESTION_HOUR).append(df)
    latest_df = JOBS["positions_latest_per_aircraft"](spark, store.folder.path)
    assert [row.icao24 for row in latest_df.collect()] == ["new"]
    assert [
        "ingestion_date=2025-03-15/ingestion_hour=10/" in path
        for path in latest_df.inputFiles()
    ] == [True]
    assert (
        JOBS["last_hour_traffic"](spark, store.folder.path)
        .agg(F.sum("aircraft"))
        .first()[0]
        == 2
    )


def test_time_filter_prunes_partitions(spark, store, job, plan_of):
    table = store.append_table("positions", BY_INGESTION_HOUR)
    table.append(
        make_df(spark, "positions", [make_position("a", -5), make_position("a", 5)])
    )
    corrupt_input_files(table.read())
    table.append(
        make_df(
            spark,
            "positions",
            [
                make_position("a", 3600),
                make_position("a", 3700),
                make_position("a", 86_400),
            ],
        )
    )
    per_minute_df = JOBS["aircraft_per_minute"](
        spark, store.folder.path, since="2025-03-15T01:01:00Z"
    )
    assert collect_tuples(per_minute_df) == [
        (timestamp_at(3660), 1),
        (timestamp_at(86_400), 1),
    ]
    assert re.search(r"PartitionFilters: \[[^]]*ingestion_hour", plan_of(per_minute_df))


@pytest.mark.parametrize(
    "name",
    [
        "positions_selection",
        "positions_latest_snapshot",
        "positions_latest_per_aircraft",
    ],
)
def test_database_filter_pushdown_matches_file_store_results(
    spark, store, database, job, plan_of, name
):
    filter_cases = [
        ("Côte d'Ysmar", "All"),
        ("All", "VQA101"),
        ("Veldoria", "VQA101  "),
        ("Gone", "All"),
        ("All", "'"),
    ]
    rows = [make_position("old", -5, origin_country="Gone")] + [
        make_position(
            f"{country}{callsign}", 5, origin_country=country, callsign=callsign
        )
        for country in ("Côte d'Ysmar", "Veldoria", None)
        for callsign in ("VQA101", "VQA101  ", "vqa101", None)
    ]
    for target in (store, database):
        target.append_table("positions", BY_INGESTION_HOUR).append(
            make_df(spark, "positions", rows)
        )
    for filters in filter_cases:
        result_df = JOBS[name](spark, database.settings.url, *filters)
        assert_same_rows(
            collect_tuples(result_df),
            collect_tuples(JOBS[name](spark, store.folder.path, *filters)),
        )
    assert "*EqualTo(origin_country,Côte d'Ysmar)" in plan_of(
        JOBS[name](spark, database.settings.url, *filter_cases[0])
    )


def test_latest_snapshot_filter_is_pushed_down_to_database(
    spark, database, job, plan_of
):
    df = make_df(
        spark, "positions", [make_position("old", -5), make_position("new", 5.000001)]
    )
    database.table("positions").create(df.schema)
    assert JOBS["active_flights_total"](spark, database.settings.url).collect() == [
        (None, 0)
    ]
    database.table("positions").append(df)
    latest_df = JOBS["positions_latest_per_aircraft"](spark, database.settings.url)
    assert [row.icao24 for row in latest_df.collect()] == ["new"]
    assert "*GreaterThanOrEqual(ingestion_time" in plan_of(latest_df)
    assert (
        JOBS["last_hour_traffic"](spark, database.settings.url)
        .agg(F.sum("aircraft"))
        .first()[0]
        == 2
    )


def test_lookup_above_broadcast_threshold_mitigates_key_skew(spark, configure, plan_of):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    configure("spark.sql.adaptive.enabled", "false")
    lookup_df = spark.range(1000).selectExpr("id AS key", "repeat('x', 100) AS text")
    skewed_df = spark.range(0, 24_000, numPartitions=8).selectExpr(
        "array(7, NULL, id div 24)[int(id % 3)] AS key"
    )
    assert Lookup(lookup_df, ["key"]).is_broadcast
    configure(BROADCAST_THRESHOLD_KEY, "100000")
    joined_df = Lookup(lookup_df, ["key"]).join(skewed_df)
    assert "Broadcast" not in plan_of(joined_df)
    partition_counts = (
        joined_df.groupBy(spark_partition_id()).agg(count("*"), count("text")).collect()
    )
    assert (
        sum(row[1] for row in partition_counts),
        sum(row[2] for row in partition_counts),
    ) == (24_000, 16_000)
    assert max(row[1] for row in partition_counts) < 7000


def test_only_tiny_tables_are_broadcast_when_auto_broadcast_is_disabled(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert [
        Lookup(spark.range(row_count), ["id"]).is_broadcast
        for row_count in (200, 20_000)
    ] == [True, False]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert workspace.new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_iterative_self_joins_do_not_inflate_size_estimate(spark, capsys):
    df = spark.range(1000)
    with workspace.passes(spark) as materialize:
        for _ in range(3):
            df = materialize(df.join(df, "id"))
    df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ KiB", capsys.readouterr().out)
    assert not any(Path(urlparse(path).path).exists() for path in df.inputFiles())


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(cluster_session)
