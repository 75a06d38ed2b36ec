"""Tests comparing grid-based spatial searches and graph algorithms with brute-force implementations."""

import random
from collections import defaultdict

import pytest

from skytally.operators import clusters, encounters, graph, nearest
from skytally.operators.lookup import BROADCAST_THRESHOLD_KEY
from tests import odd_rows
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    great_circle_km,
    make_position,
    collect_tuples,
)


def generate_points(seed, count, spread):
    rng = random.Random(seed)
    locations = (odd_rows.place(rng, spread) for _ in range(count))
    points = [
        (location["latitude"], location["longitude"])
        for location in locations
        if None not in location.values()
    ]
    return [point for point in points if abs(point[0]) <= 90 and -180 < point[1] <= 180]


def make_points_df(spark, points, id_col):
    return spark.createDataFrame(
        [(i, *point) for i, point in enumerate(points)],
        f"{id_col} bigint, latitude double, longitude double",
    )


def sort_by_distance(point, sites):
    return sorted(
        (great_circle_km(point, site), site_id) for site_id, site in enumerate(sites)
    )


def reference_connected_components(edges):
    neighbours = defaultdict(set)
    component_by_node = {}
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = root
                stack += neighbours[node]
    return component_by_node


@pytest.mark.parametrize("crowd", [nearest.DENSE_CELL_THRESHOLD, 12])
@pytest.mark.parametrize(
    ("spread", "radius_km"), [(0.02, 0.5), (0.5, 20.0), (30, 1500.0), (60, 19_000.0)]
)
def test_nearest_within_radius_matches_brute_force(spark, spread, radius_km, crowd):
    points = generate_points(1, 500, spread)
    sites = generate_points(2, 120, spread) + generate_points(3, 150, spread / 10)
    result_df = nearest.find_nearest_within(
        make_points_df(spark, points, "point"),
        make_points_df(spark, sites, "site"),
        "site",
        radius_km,
        crowd,
    )
    nearest_sites = [sort_by_distance(point, sites)[0] for point in points]
    expected = [
        (i, site, km) if km <= radius_km else (i, None, None)
        for i, (km, site) in enumerate(nearest_sites)
    ]
    assert_same_rows(collect_tuples(result_df.drop("latitude", "longitude")), expected)


@pytest.mark.parametrize(
    ("site_count", "spread", "crowd"),
    [(2, 1, 200), (12, 0.001, 200), (400, 0.05, 200), (400, 0.05, 10), (400, 40, 10)],
)
def test_k_nearest_matches_brute_force_at_any_distance(
    spark, site_count, spread, crowd
):
    points = generate_points(3, 150, 80) + generate_points(4, 50, 0.1)
    sites = generate_points(5, site_count, spread)
    result_df = nearest.find_k_nearest(
        make_points_df(spark, points, "point"),
        make_points_df(spark, sites, "site"),
        "site",
        3,
        crowd,
    )
    expected = [
        (i, rank, site, km)
        for i, point in enumerate(points)
        for rank, (km, site) in enumerate(sort_by_distance(point, sites)[:3], start=1)
    ]
    assert_same_rows(collect_tuples(result_df.drop("latitude", "longitude")), expected)


def generate_two_clusters(sites_per_cluster, gap_km, latitude):
    """Generate sites along two parallel diagonal lines, each about 1 km long and `gap_km` apart."""
    rng = random.Random(sites_per_cluster)
    shift = gap_km / 111.195 / 2**0.5
    offsets = [rng.uniform(0, 0.0064) for _ in range(2 * sites_per_cluster)]
    return [
        (latitude + offset + shift * (i % 2), offset - shift * (i % 2))
        for i, offset in enumerate(offsets)
    ]


def test_clustering_comparisons_scale_at_most_roughly_linearly(spark, monkeypatch):
    original_judged = clusters._judged
    comparison_counts = []

    def count_comparisons(pairs_df, boxes_df, link_km):
        comparison_counts[-1] += (
            pairs_df.join(boxes_df.toDF("one", "a"), "one")
            .join(boxes_df.toDF("other", "b"), "other")
            .count()
        )
        return original_judged(pairs_df, boxes_df, link_km)

    monkeypatch.setattr(clusters, "_judged", count_comparisons)
    for count in (2000, 4000):
        comparison_counts.append(0)
        result_df = clusters.with_clusters(
            make_points_df(spark, generate_two_clusters(count, 1.02, 0.0), "site"), 1.0
        )
        assert [
            size for _, size in collect_tuples(result_df.groupBy("cluster").count())
        ] == [count, count]
    assert comparison_counts[1] < 2.2 * comparison_counts[0] < 2000**2 / 20


def test_clusters_match_connected_components(spark):
    sites = generate_points(6, 400, 0.04) + [
        (30.0, (179.5 + 0.0103 * step + 180) % 360 - 180) for step in range(100)
    ]
    sites += generate_two_clusters(60, 0.9998, 0.3) + generate_two_clusters(
        60, 1.0002, 0.5
    )
    edges = [
        (i, j)
        for i, site_a in enumerate(sites)
        for j, site_b in enumerate(sites)
        if great_circle_km(site_a, site_b) <= 1
    ]
    sites_by_cluster = defaultdict(list)
    for site, cluster in collect_tuples(
        clusters.with_clusters(make_points_df(spark, sites, "site"), 1.0).select(
            "site", "cluster"
        )
    ):
        sites_by_cluster[cluster].append(site)
    assert {
        site: min(group) for group in sites_by_cluster.values() for site in group
    } == reference_connected_components(edges)


def test_close_pairs_with_skewed_address_excludes_self_pairs(spark):
    hot_key_rows = [
        make_position("m", 0, 10 + i / 1e7, baro_altitude=900.0) for i in range(200_000)
    ]
    neighbours = [
        make_position("a", 0, 9.95, baro_altitude=900.0),
        make_position("z", 0, 10.06, baro_altitude=900.0),
    ]
    result_df = encounters.find_close_pairs(
        make_df(spark, "positions", hot_key_rows + neighbours)
    )
    assert_same_rows(
        collect_tuples(result_df),
        [
            (
                "a",
                "m",
                1,
                timestamp_at(0),
                timestamp_at(0),
                great_circle_km((9.95, 20), (10, 20)),
            ),
            (
                "m",
                "z",
                1,
                timestamp_at(0),
                timestamp_at(0),
                great_circle_km((10.0199999, 20), (10.06, 20)),
            ),
        ],
    )


def test_close_pairs_splits_dense_cells_into_balanced_tiles(spark, monkeypatch):
    original_in_tiles = encounters.in_tiles
    tiled_dfs = []
    rng = random.Random(8)
    monkeypatch.setattr(
        encounters,
        "in_tiles",
        lambda *args: tiled_dfs.append(original_in_tiles(*args)) or tiled_dfs[0],
    )
    locations = {
        f"{i:03}": (rng.uniform(0.1, 0.2), rng.uniform(0.1, 0.2)) for i in range(240)
    }
    rows = [
        make_position(address, 0, *location, baro_altitude=900.0)
        for address, location in locations.items()
    ]
    result_df = encounters.find_close_pairs(
        make_df(spark, "positions", rows), block_rows=30
    )
    expected = [
        (a, b)
        for a in locations
        for b in locations
        if a < b and great_circle_km(locations[a], locations[b]) < 9.26
    ]
    assert sorted(collect_tuples(result_df.select("icao24_a", "icao24_b"))) == expected
    assert (
        max(
            size
            for *_, size in collect_tuples(
                tiled_dfs[0].groupBy("cell", "layer", "low", "high").count()
            )
        )
        < 100
    )


@pytest.mark.parametrize("threshold", ["10000000", "-1"])
def test_connected_components_across_partitions(spark, configure, threshold):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    configure(BROADCAST_THRESHOLD_KEY, threshold)
    rng = random.Random(7)
    chain_nodes = rng.sample(range(-1000, 1000), 2000)
    star_edges = [(5000, leaf) for leaf in range(4000, 4999)]
    random_edges = [
        (rng.randrange(10_000, 11_000), rng.randrange(11_000, 12_000))
        for _ in range(900)
    ]
    edges = [*zip(chain_nodes, chain_nodes[1:]), *star_edges, *random_edges]
    expected = reference_connected_components(edges) | {99_999: 99_999}
    nodes_df = spark.createDataFrame([(node,) for node in expected], "node bigint")
    result_df = graph.with_component(
        nodes_df, spark.createDataFrame(edges, "one bigint, other bigint")
    )
    assert dict(result_df.collect()) == expected


def test_page_rank_handles_dangling_and_unreachable_nodes(spark):
    edges = [
        ("a", "b", 3),
        ("a", "c", 1),
        ("b", "c", 2),
        ("c", "a", 1),
        ("c", "end", 1),
        ("start", "a", 1),
    ]
    scores = dict.fromkeys(["a", "b", "c", "end", "start"], 0.2)
    for _ in range(7):
        inflow = dict.fromkeys(scores, scores["end"] / 5)
        for source, target, weight in edges:
            inflow[target] += (
                scores[source] * weight / sum(w for s, _, w in edges if s == source)
            )
        scores = {node: 0.15 / 5 + 0.85 * flow for node, flow in inflow.items()}
    assert dict(
        graph.compute_page_rank(spark.createDataFrame(edges), iterations=7).collect()
    ) == pytest.approx(scores)


def test_hop_counts_follow_directed_edges_to_any_depth(spark):
    edges = [(i, i + 1) for i in range(14)] + [(14, 0), (0, 3), (99, 0)]
    result_df = graph.compute_hop_counts(
        spark.createDataFrame([(0,)]), spark.createDataFrame(edges)
    )
    assert sorted(result_df.collect()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        *((node, node - 2) for node in range(3, 15)),
    ]
