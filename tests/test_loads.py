"""Test the load jobs and their sources."""

import json
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from skytally.streaming.runner import await_all
from skytally.streaming.upserts import start_airport_upsert
from tests.feeds import Feed, make_airport_item, make_message
from tests.support import timestamp_at, make_df, collect_tuples


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path / "feed")


@pytest.fixture(params=["store", "database"])
def target(request):
    return request.getfixturevalue(request.param)


def column(store, table_name, column_name):
    return sorted(
        value for (value,) in store.read(table_name).select(column_name).collect()
    )


def test_upserting_stale_page_does_not_rewrite_files(
    spark, feed, store, settings, reports
):
    existing_df = make_df(
        spark,
        "airports",
        [{"api_id": "x", "version": 1}, {"api_id": "y", "version": 1}],
    )

    def upsert_airports(*items):
        feed.send([make_message(1, {"items": items})])
        await_all([start_airport_upsert(feed.stream(), store, settings, existing_df)])
        return store.read("current_airports")

    merged_df = upsert_airports(
        make_airport_item("x", 2), make_airport_item("y", 0), make_airport_item("z")
    )
    assert sorted(collect_tuples(merged_df.select("api_id", "version"))) == [
        ("x", 2),
        ("y", 1),
        ("z", 0),
    ]
    assert "batch 0: inserted 1 and updated 1 rows" in reports.text
    assert sorted(
        upsert_airports(make_airport_item("x", 1), make_airport_item("z")).inputFiles()
    ) == sorted(merged_df.inputFiles())
