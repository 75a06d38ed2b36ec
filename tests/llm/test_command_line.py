"""Tests for the corpus CLI."""

import pyarrow.parquet as pq

from skytally.llm.__main__ import main
from tests.llm.corpus import make_corpus_table


def test_job_writes_output(spark, tmp_path):
    pq.write_table(make_corpus_table(["one", "two"]), tmp_path / "documents.parquet")
    main(
        [
            "shuffled_shards",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "shards"),
        ]
    )
    assert sorted(pq.read_table(tmp_path / "shards")["shard"].to_pylist()) == [0, 1]
