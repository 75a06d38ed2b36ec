"""End-to-end CLI tests, from file ingestion to query results."""

import json

import pytest

from skytally.cli import JOBS, STREAMING_TABLES, main
from skytally.sources.partitioning import BY_INGESTION_HOUR
from tests.feeds import Feed, make_airport_item, make_message, make_snapshot
from tests.support import YESTERDAY, make_positions_df, corrupt_input_files


def test_loaded_tables_can_be_queried_and_compacted(spark, tmp_path, store, capsys):
    feed = Feed(spark, tmp_path / "snapshots")
    feed.send(
        [
            make_message(1, make_snapshot("a", "a", "b"), seconds=-5),
            make_message(2, make_snapshot("c"), seconds=5),
        ]
    )
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "1.json").write_text(
        json.dumps({"items": [make_airport_item("x", runways=["09"])]})
    )
    data_dir = store.folder.path
    stream_args = [
        "--output",
        data_dir,
        "--checkpoint",
        str(tmp_path / "checkpoint"),
        "--catch-up",
    ]

    assert (
        main(
            [
                "load",
                f"positions={feed.folder}",
                f"airports=landing:{tmp_path / 'pages'}",
                *stream_args,
            ]
        )
        == 0
    )
    assert main(["compact", "--data", data_dir]) == 0
    assert (
        main(["run", "table_row_counts", "--data", data_dir, "--output", data_dir]) == 0
    )
    assert dict(store.read("table_row_counts").collect()) == {
        "positions": 3,
        "airports": 1,
        "runways": 1,
    }

    capsys.readouterr()
    main(["run", "density_grid", "--data", data_dir, "--set", "degrees=10"])
    main(
        [
            "sql",
            "SELECT count(*) + 100 FROM positions WHERE icao24 = :plane",
            "--data",
            data_dir,
            "--set",
            "plane=c",
        ]
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|40|0|3|3|" in stdout and "|101|" in stdout


def test_load_accepts_batch_clock_and_table_options(spark, tmp_path, store):
    feed = Feed(spark, tmp_path / "snapshots")
    feed.send(
        [
            make_message(1, make_snapshot("a"), seconds=-5),
            make_message(2, make_snapshot("b"), seconds=5),
        ]
    )
    stream_args = [
        "--output",
        store.folder.path,
        "--checkpoint",
        str(tmp_path / "checkpoint"),
        "--catch-up",
    ]
    assert (
        main(
            [
                "load",
                f"positions={feed.folder}",
                *stream_args,
                "--set",
                "batch_clock=true",
                "--set",
                "table=live",
            ]
        )
        == 0
    )
    assert store.read("live").groupBy("ingestion_time").count().first()["count"] == 2


def test_sql_command_prunes_date_partitions(spark, store, capsys):
    table = store.append_table("positions", BY_INGESTION_HOUR)
    table.append(make_positions_df(spark, ("old", -5), ("new", 5)))
    corrupt_input_files(table.read([YESTERDAY]))
    query = "SELECT icao24 FROM positions WHERE ingestion_date > :date"
    assert (
        main(["sql", query, "--data", store.folder.path, "--set", f"date={YESTERDAY}"])
        == 0
    )
    assert "|new " in capsys.readouterr().out


@pytest.mark.parametrize("table", STREAMING_TABLES)
def test_live_command_builds_each_streaming_table_from_feed(
    spark, odd_data, tmp_path, store, table
):
    feed = Feed(spark, tmp_path / "feed")
    feed.send(
        [make_message(1, make_snapshot("a") | {"items": [make_airport_item("x")]})]
    )
    path_args = [
        "--source",
        str(feed.folder),
        "--data",
        odd_data,
        "--output",
        store.folder.path,
    ]
    assert (
        main(
            [
                "live",
                table,
                *path_args,
                "--checkpoint",
                str(tmp_path / "checkpoint"),
                "--catch-up",
            ]
        )
        == 0
    )
    requires_multiple_reports = table in (
        "altitude_alerts",
        "emergency_landings",
        "closed_minutes",
    )
    assert store.read(table).isEmpty() == requires_multiple_reports


def test_reports_errors_for_missing_table_and_invalid_options(
    spark, tmp_path, odd_data, capsys, reports
):
    assert main(["run", "country_list", "--data", str(tmp_path)]) == 1
    assert "there is no positions.parquet" in reports.text
    for setting, expected_error in [
        ("size=3", "the job takes: degrees"),
        ("degrees=wide", "degrees must be int"),
    ]:
        with pytest.raises(SystemExit):
            main(["run", "density_grid", "--data", odd_data, "--set", setting])
        assert expected_error in capsys.readouterr().err


def test_list_command_prints_all_jobs_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)
