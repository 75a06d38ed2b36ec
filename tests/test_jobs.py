"""Test the side outputs, logging and idempotency of batch jobs."""

from collections import Counter

import pytest

from skytally.cli import JOBS
from skytally.operators import cleaning, sampling, sketches
from skytally.plans import dashboards, loading, maintenance, quality, traffic
from tests import odd_rows
from tests.support import (
    assert_same_rows,
    timestamp_at,
    get_data_dir,
    make_df,
    make_position,
    query_duckdb,
    records,
    collect_tuples,
)

IDEMPOTENT_JOBS = [
    "positions_backfill",
    "hourly_rollup_merge",
    "runways_sync",
    "traffic_dashboard_refresh",
    "airport_history",
]


def test_every_position_is_kept_rejected_or_deduplicated(
    spark, odd_data, store, reports
):
    clean_df = quality.positions_clean(spark, odd_data, store.folder.path)
    rejected_df = store.read("position_quarantine")
    assert {row["reason"] for row in records(rejected_df)} == {
        "no_address",
        "bad_latitude",
        "bad_longitude",
    }
    duplicate_count = (
        len(odd_rows.tables()["positions"]) - clean_df.count() - rejected_df.count()
    )
    assert duplicate_count > 0
    assert (
        f"kept {clean_df.count()} rows, rejected {rejected_df.count()}, dropped {duplicate_count} repeats"
        in reports.text
    )
    assert_same_rows(
        collect_tuples(cleaning.get_valid_positions(clean_df).distinct()),
        collect_tuples(clean_df),
    )


def test_quarantine_tables_preserve_raw_input(spark, odd_data, store):
    output_dir = store.folder.path
    tables = odd_rows.tables()
    audit_df = quality.position_message_audit(spark, odd_data, output_dir)
    payloads = {
        row["message_id"]: row["json_value"] for row in tables["position_messages"]
    }
    expected = [
        (row["message_id"], row["status"], payloads[row["message_id"]])
        for row in records(audit_df.filter("status != 'ok'"))
    ]
    assert_same_rows(collect_tuples(store.read("message_quarantine")), expected)

    rejected_df = quality.airport_item_quarantine(spark, odd_data, output_dir)
    accepted_df = store.read("accepted_airports")
    assert (
        rejected_df.count() + accepted_df.count()
        == loading.airports_decode(spark, odd_data).count()
    )
    missing_id_df = store.read("airport_quarantine").filter("reason = 'no_id'")
    assert all(row["item_json"].startswith("{") for row in records(missing_id_df))

    lines_df = quality.aircraft_csv_load(spark, odd_data, output_dir)
    assert (
        store.read("aircraft_records").count()
        == lines_df.filter("status = 'ok'").count()
    )
    assert (4, "bad_value", "new003,a,b,c,d,many,") in collect_tuples(
        store.read("aircraft_quarantine")
    )


def test_reads_delivered_files_from_directory(spark, odd_data, tmp_path):
    (tmp_path / "contact_files").mkdir()
    for i, (file_format, content) in enumerate(odd_rows.CONTACT_FILES):
        if file_format.islower():
            (tmp_path / "contact_files" / f"contacts-{i}.{file_format}").write_bytes(
                content.encode()
            )
    from_files_df = quality.contacts_email_join(spark, str(tmp_path))
    assert_same_rows(
        collect_tuples(from_files_df),
        collect_tuples(quality.contacts_email_join(spark, odd_data)),
    )


@pytest.mark.parametrize("name", IDEMPOTENT_JOBS)
def test_job_is_idempotent(spark, odd_data, store, name):
    first_run = collect_tuples(JOBS[name](spark, odd_data, store.folder.path))
    assert_same_rows(
        collect_tuples(JOBS[name](spark, odd_data, store.folder.path)), first_run
    )


def test_repeated_upsert_leaves_aircraft_unchanged(spark, odd_data, store):
    first_run = collect_tuples(
        maintenance.aircraft_refs_upsert(spark, odd_data, store.folder.path)
    )
    second_run = collect_tuples(
        maintenance.aircraft_refs_upsert(spark, odd_data, store.folder.path)
    )
    assert {row[-1] for row in first_run} == {"inserted", "updated", "kept"}
    assert_same_rows(second_run, [(*row[:-1], "kept") for row in first_run])


def test_in_place_downsampling_is_idempotent(spark, odd_data, store):
    output_dir = store.folder.path
    first_run = collect_tuples(
        maintenance.positions_retention_thinning(spark, odd_data, output_dir)
    )
    assert_same_rows(
        collect_tuples(
            maintenance.positions_retention_thinning(spark, output_dir, output_dir)
        ),
        first_run,
    )


def test_dashboard_refresh_treats_filters_as_literals_and_overwrites_panels(
    spark, odd_data, store
):
    def refresh_and_count_selected(**filters):
        counts = dict(
            dashboards.map_dashboard_refresh(
                spark, odd_data, store.folder.path, **filters
            ).collect()
        )
        assert counts == {panel: store.read(f"map_{panel}").count() for panel in counts}
        return counts["selection"]

    rows = odd_rows.tables()["positions"]
    assert refresh_and_count_selected(country="All") == len(rows)
    expected_count = sum(
        (row.get("origin_country"), row.get("callsign")) == ("Côte d'Or", "ZKM8    ")
        for row in rows
    )
    assert (
        refresh_and_count_selected(country="Côte d'Or", plane="ZKM8    ")
        == expected_count
        > 0
    )
    assert refresh_and_count_selected(country="x' OR '1' = '1") == 0


def test_dashboards_can_be_stored_in_a_database(spark, odd_data, database):
    database_df = dashboards.traffic_dashboard_refresh(
        spark, odd_data, database.settings.url
    )
    assert_same_rows(
        collect_tuples(database_df),
        collect_tuples(dashboards.traffic_dashboard_refresh(spark, odd_data)),
    )


def test_unweighted_sample_returns_fifty_source_rows(spark):
    data_dir = get_data_dir("sf0.001")
    sample_counts = Counter(
        collect_tuples(dashboards.positions_sample(spark, data_dir))
    )
    assert sample_counts.total() == 50
    assert sample_counts <= Counter(
        collect_tuples(query_duckdb(data_dir, "FROM positions"))
    )


def test_weighted_sample_is_stratified_by_zone(spark):
    data_dir = get_data_dir("sf0.01")
    source_counts = Counter(
        collect_tuples(
            query_duckdb(
                data_dir,
                "SELECT floor(latitude / 10) * 10, floor(longitude / 10) * 10,"
                " icao24, ingestion_time, longitude, latitude"
                " FROM positions WHERE abs(latitude) <= 90 AND abs(longitude) <= 180",
            )
        )
    )
    sample = collect_tuples(traffic.heatmap_weighted_sample(spark, data_dir))
    zone_sizes = Counter(row[:2] for row in source_counts.elements())
    assert Counter(row[:-1] for row in sample) <= source_counts
    assert Counter(row[:2] for row in sample) == {
        zone: min(size, 50) for zone, size in zone_sizes.items()
    }
    assert all(
        row[-1] == zone_sizes[row[:2]] / min(zone_sizes[row[:2]], 50) for row in sample
    )


def test_sampling_is_unbiased_for_duplicates_and_independent_of_partitioning(spark):
    rows = [
        make_position("copy" if i < 100 else str(i), 0, latitude, longitude)
        for latitude in range(-80, 80, 10)
        for longitude in range(0, 100, 10)
        for i in range(300)
    ]
    positions_df = make_df(spark, "positions", rows)
    sample = sorted(collect_tuples(sampling.draw_weighted_sample(positions_df)))
    assert abs(sum(row[2] == "copy" for row in sample) / len(sample) - 1 / 3) < 0.02
    assert (
        sorted(
            collect_tuples(sampling.draw_weighted_sample(positions_df.repartition(5)))
        )
        == sample
    )
    assert (
        sorted(collect_tuples(sampling.draw_weighted_sample(positions_df, seed=1)))
        != sample
    )


def test_sketches_estimate_distinct_aircraft_for_any_countries_and_time_range(
    spark, store
):
    data_dir = get_data_dir("sf0.1")
    exact_counts = query_duckdb(
        data_dir,
        "SELECT ['hour', 'country', 'total'][grouping(hour, origin_country)], hour, origin_country, count(*),"
        " count(DISTINCT icao24) FROM (SELECT *, date_trunc('hour', ingestion_time) AS hour FROM positions)"
        " WHERE icao24 IS NOT NULL GROUP BY GROUPING SETS (hour, origin_country, ())",
    )
    estimates = {
        row[:4]: row[4]
        for row in collect_tuples(
            traffic.aircraft_count_summaries(spark, data_dir, store.folder.path)
        )
    }
    assert len(estimates) == exact_counts.num_rows
    assert all(
        abs(estimates[row[:4]] - row[4]) <= max(3, 0.05 * row[4])
        for row in collect_tuples(exact_counts)
    )

    ((report_count, aircraft_count),) = collect_tuples(
        query_duckdb(
            data_dir,
            "SELECT count(icao24), count(DISTINCT icao24) FROM positions"
            " WHERE origin_country IN ('Veldoria', 'Kestrany')"
            " AND ingestion_time >= '2025-03-14 20:00:00Z' AND ingestion_time < '2025-03-15 00:00:00Z'",
        )
    )
    estimate = sketches.estimate_traffic(
        store.read("aircraft_summaries"),
        ["Veldoria", "Kestrany"],
        timestamp_at(-4 * 3600),
        timestamp_at(0),
    ).first()
    assert (
        estimate.reports == report_count
        and abs(estimate.aircraft - aircraft_count) <= 0.05 * aircraft_count
    )


def test_speed_quantiles_are_within_rank_error_tolerance(spark, odd_data):
    for data_dir in (get_data_dir("sf0.1"), odd_data):
        altitude_bands = query_duckdb(
            data_dir,
            "SELECT floor(baro_altitude / 1000) * 1000, list(velocity) FROM positions WHERE NOT on_ground"
            " AND isfinite(velocity) AND baro_altitude >= 0 AND baro_altitude < 20000 GROUP BY 1",
        )
        speeds_by_band = dict(collect_tuples(altitude_bands))
        actual = collect_tuples(traffic.speed_quantiles_by_altitude(spark, data_dir))
        assert {band: report_count for band, report_count, *_ in actual} == {
            band: len(speeds) for band, speeds in speeds_by_band.items()
        }
        for band, report_count, *quantiles in actual:
            for probability, quantile in zip((0.1, 0.5, 0.9, 0.99), quantiles):
                assert quantile in speeds_by_band[band]
                assert (
                    sum(speed < quantile for speed in speeds_by_band[band])
                    <= (probability + 0.005) * report_count + 1
                )
                assert (
                    sum(speed <= quantile for speed in speeds_by_band[band])
                    >= (probability - 0.005) * report_count - 1
                )
