"""Small test corpora. All texts, names, numbers and secrets in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from string import ascii_lowercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def generate_text(seed: object, num_words: int) -> str:
    """Generate deterministic random text that shares no word sequences with text from other seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


LONG_TEXT = "\n".join(generate_text(("long", line), 40) + "." for line in range(1500))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "one",
    "one",
    "Ünï 😀 漢字 ẞ\x00 İ end ",
    "x" * 3000,
    LONG_TEXT,
]


def make_corpus_table(texts: Iterable[str | None], **columns: list) -> pa.Table:
    """Build a documents table with IDs from 0 and a single language and source, unless overridden by `columns`."""
    texts = list(texts)
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return pa.table(defaults | columns, SCHEMA)


def make_corpus_df(
    spark: SparkSession, texts: Iterable[str | None], **columns: list
) -> DataFrame:
    return spark.createDataFrame(make_corpus_table(texts, **columns))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal column names, plus one whose name needs quoting."""
    return df.withColumns({name: lit("own") for name in (*names, "row", "odd.name")})


def query_duckdb(sql: str, documents: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        return connection.sql(sql).to_arrow_table()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component using a simple union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
