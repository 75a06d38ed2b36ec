"""Tests for spherical-cap filters and embedding deduplication against brute-force results."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from skytally.llm import embedding_duplicates
from skytally.llm.batches import splitmix64
from skytally.llm.cap_filters import ProductCodes
from skytally.llm.embedding_duplicates import link_embeddings
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import collect_tuples

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_cluster(rng, count, noise):
    return l2_normalize(rng.normal(size=64)) + noise * l2_normalize(
        rng.normal(size=(count, 64))
    )


def test_decode_returns_exactly_the_caps_containing_each_vector():
    codes = ProductCodes(dimension=50, blocks=3, words=12, count=1, seed=0)
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(300, 50)))
    first, second, third = codes.directions[0].transpose(0, 2, 1)
    codewords = (first[:, None, None] + second[:, None] + third).reshape(-1, 50)
    rows, caps = np.nonzero(vectors @ codewords.T >= codes.height)
    assert sorted(zip(*codes.decode(vectors))) == sorted(
        zip(rows, splitmix64(caps.copy()).view(np.int64))
    )


@pytest.mark.parametrize(
    ("dimension", "population"), [(8, 100), (64, 5000), (300, 10**8)]
)
def test_design_meets_target_recall_at_similarity_threshold(dimension, population):
    codes = replace(ProductCodes.design(dimension, population, 0.93, 0.99), seed=1)
    left, noise = l2_normalize(
        np.random.default_rng(2).normal(size=(2, 1000, dimension))
    )
    right = 0.93 * left + math.sqrt(1 - 0.93**2) * l2_normalize(
        noise - (noise * left).sum(axis=1, keepdims=True) * left
    )
    collisions = set(zip(*codes.decode(left))) & set(zip(*codes.decode(right)))
    assert len({row for row, _ in collisions}) >= 975


@pytest.mark.parametrize("block_rows", [256, 8])
def test_links_and_components_match_brute_force(spark, configure, block_rows):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    rng = np.random.default_rng(3)
    clusters = [
        generate_cluster(rng, count, noise)
        for count, noise in [(90, 0.05), (60, 0.19), (60, 0.28), (200, 9)]
    ]
    clusters += [
        clusters[0][:20] + 0.36 * l2_normalize(rng.normal(size=(20, 64))),
        np.repeat(clusters[2][:2], 15, axis=0),
    ]
    vectors = np.concatenate(
        clusters + [generate_cluster(rng, 2, 0.27) for _ in range(40)]
    )
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = reference_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    embeddings_df = make_embeddings_df(spark, zip(range(len(vectors)), vectors, labels))
    actual = sorted(
        collect_tuples(
            link_embeddings(embeddings_df, recall=0.999999, block_rows=block_rows)
        )
    )
    assert actual == [
        (i, adjacency[i].sum() - 1, component_ids[i], i == component_ids[i])
        for i in range(len(vectors))
    ]


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    original_tiles = embedding_duplicates._tiles
    tile_dfs = []
    monkeypatch.setattr(
        embedding_duplicates,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[0],
    )
    vectors = generate_cluster(np.random.default_rng(4), 3000, 0.1)
    result_df = link_embeddings(
        make_embeddings_df(spark, [(i, vector, 0) for i, vector in enumerate(vectors)])
    )
    assert collect_tuples(result_df.groupBy("n_links", "component_id").count()) == [
        (2999, 0, 3000)
    ]
    assert tile_dfs[0].count() < 30 * 3000


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 0),
        (23, [-1.0, -1.0], 0),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1e300, 1e300], 0),
        (31, [1e-300, 1.1e-300], 0),
        (31, [1e-300, 1.1e-300], 0),
        (None, [1.0, 1.0], 0),
    ]
    result_df = link_embeddings(
        with_conflicting_columns(
            make_embeddings_df(spark, rows), "node", "unit", "kept"
        )
    )
    assert sorted(collect_tuples(result_df)) == [
        *singletons,
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]


def test_empty_input(spark):
    assert link_embeddings(make_embeddings_df(spark, [])).isEmpty()
