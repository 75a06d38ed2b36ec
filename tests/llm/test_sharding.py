"""Tests for sharding: exact shard sizes, uniform shuffling, and determinism across input splits."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skytally.llm import jobs
from skytally.llm.sharding import (
    Exchange,
    draw_hypergeometric,
    shard_rows,
    shard_table,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_corpus_table,
    with_conflicting_columns,
)
from tests.support import records, collect_tuples


def expected_shard_positions(num_rows, num_shards):
    return sorted(
        (position % num_shards, position // num_shards) for position in range(num_rows)
    )


def test_assigns_unique_contiguous_slots_to_all_documents(spark, tmp_path):
    texts = EDGE_CASE_TEXTS + ["copy"] * 100
    pq.write_table(make_corpus_table(texts), tmp_path / "documents.parquet")
    rows = sorted(collect_tuples(jobs.shuffled_shards(spark, str(tmp_path))))
    encoded_texts = [(text or "").encode() for text in texts]
    assert [row[:4] for row in rows] == [
        (i, len(text) + 8, zlib.crc32(text), "rows")
        for i, text in enumerate(encoded_texts)
    ]
    assert sorted(row[4:6] for row in rows) == expected_shard_positions(len(texts), 24)
    assert {row[6] for row in rows} == {None}


def test_shuffle_order_depends_on_seed_but_not_input_splits(spark, configure, tmp_path):
    for part in range(3):
        pq.write_table(
            pa.table({"id": range(4000 * part, 4000 * part + 4000)}),
            tmp_path / f"{part}.parquet",
            500,
        )

    def shard_with_seed(seed):
        return sorted(
            collect_tuples(
                shard_table(spark, str(tmp_path), 7, seed, partition_rows=700)
            )
        )

    rows = shard_with_seed(1)
    ids, shards, slots = np.array(rows).T
    assert sorted(zip(shards, slots)) == expected_shard_positions(12_000, 7)
    assert abs(np.corrcoef([ids, shards, slots])[0, 1:]).max() < 0.04
    configure("spark.sql.files.maxPartitionBytes", "5k")
    assert shard_with_seed(1) == rows != shard_with_seed(2)


def test_row_to_cell_assignments_are_uniformly_distributed():
    def sample_assignment(seed):
        (cells,) = Exchange(
            total=5, shards=2, seed=seed, partition_rows=2, cell_rows=2
        ).deal([pa.array(range(5))])
        return str(cells.to_pylist())

    counts = Counter(map(sample_assignment, range(3000)))
    assert len(counts) == 30
    assert sum((count - 100) ** 2 / 100 for count in counts.values()) < 60


def test_matrix_sums_are_exact_beyond_numpy_sampling_limit():
    exchange = Exchange(
        total=30 * 10**9 + 7, shards=24, seed=0, partition_rows=10**9, cell_rows=10**8
    )
    matrix = np.array([exchange.matrix_row(partition) for partition in range(31)])
    assert matrix.sum(axis=1).tolist() == [10**9] * 30 + [7]
    assert (matrix.sum(axis=0) == exchange.cells()[2]).all() and matrix.min() >= 0


def test_draws_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    counts = Counter(
        draw_hypergeometric(rng, np.array([4, 6]), 5)[0] for _ in range(4000)
    )
    for hits in range(5):
        assert counts[hits] / 4000 == pytest.approx(
            math.comb(4, hits) * math.comb(6, 5 - hits) / 252, abs=0.025
        )


def test_writes_in_slot_order_with_duplicate_rows_and_conflicting_columns(
    spark, tmp_path
):
    df = with_conflicting_columns(
        make_corpus_df(spark, [None] * 50, doc_id=[None] * 50),
        "slot",
        "position",
        "file",
        "_metadata",
    )
    sharded_df = shard_rows(df, 3)
    assert {
        row[name]
        for row in records(sharded_df)
        for name in ("position", "file", "_metadata", "odd.name")
    } == {"own"}
    write_shards(sharded_df, str(tmp_path / "shards"))
    slots_by_file = {
        path: pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("shards/*/*.parquet")
    }
    assert all(slots == sorted(slots) for slots in slots_by_file.values())
    assert sorted(
        (int(path.parent.name[-1]), slot)
        for path, slots in slots_by_file.items()
        for slot in slots
    ) == expected_shard_positions(50, 3)


def test_handles_empty_input(spark):
    assert shard_rows(make_corpus_df(spark, []), 4).isEmpty()
