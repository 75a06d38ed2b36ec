"""Tests for quality metrics against reference SQL, sketches against exact quantiles, and per-group thresholds."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from skytally.llm import jobs, quality, quantiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    query_duckdb,
    make_corpus_df,
    make_corpus_table,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_table, get_data_dir, records, collect_tuples


def test_sample_corpus_matches_reference_sql_and_labels(spark):
    data_dir = get_data_dir("sf0.01")
    actual = jobs.quality_verdicts(spark, data_dir).toArrow()
    expected = query_duckdb(
        jobs.statement("quality_counts"), pq.read_table(f"{data_dir}/documents.parquet")
    )
    assert_same_table(actual.select(expected.column_names), expected)
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    labeled_rows = [
        row
        for row in actual.to_pylist()
        if row["doc_id"] in labels and not row["base_failed"]
    ]
    for label, min_recall in ((1, 0.99), (0, 0.9)):
        assert (
            np.mean(
                [
                    row["kept"] == label
                    for row in labeled_rows
                    if labels[row["doc_id"]] == label
                ]
            )
            >= min_recall
        )


def test_metrics_match_reference_sql_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(2)
    fragments = ["a ", "a ", "b ", "b\n", "é#\x0b", "\n", " \n"]
    texts = EDGE_CASE_TEXTS + ["a " * count for count in range(4, 12)]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]
    texts.append(f"a b c d e {generate_text(0, 40)} a b c d e")
    expected = query_duckdb(jobs.statement("quality_counts"), make_corpus_table(texts))
    assert_same_table(
        quality.compute_metrics(make_corpus_df(spark, texts)).select(
            expected.column_names
        ),
        expected,
    )


def test_merged_sketches_estimate_quantiles_within_error_bound(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 3000), np.zeros(1000))
    rows = [("k", value) for value in values.tolist()]
    dfs = [
        spark.createDataFrame(part, ["key", "value"])
        for part in (rows[:2000], rows[2000:])
    ]
    merged_df = quantiles.build_sketch(dfs[0], ["key"], "value").union(
        quantiles.build_sketch(dfs[1], ["key"], "value")
    )
    ((_, count, *estimates),) = collect_tuples(
        quantiles.estimate_quantiles(merged_df, ["key"], low=0.1, middle=0.5, top=1.0)
    )
    assert count == 4000
    assert estimates == pytest.approx(
        np.quantile(values, [0.1, 0.5, 1], method="inverted_cdf"),
        rel=quantiles.ACCURACY,
    )


def test_quality_thresholds_vary_by_source(spark):
    def generate_hashtag_text(seed):
        return " ".join(
            f"#{word}" if i % 2 else word
            for i, word in enumerate(generate_text(seed, 60).split())
        )

    texts = (
        [generate_hashtag_text("same")] * 3
        + [generate_hashtag_text(seed) for seed in range(300)]
        + [generate_text(seed, 60) for seed in range(1200)]
    )
    sources = [None, "news", "tiny"] + [None] * 300 + ["news"] * 1200
    rejected_df = quality.assess_quality(
        make_corpus_df(spark, texts, source=sources, lang=[None] * len(texts))
    ).filter("NOT kept")
    assert sorted(collect_tuples(rejected_df.select("doc_id", "failed_rules"))) == [
        (1, ["symbols"]),
        (2, ["symbols"]),
    ]


def test_filter_preserves_duplicate_rows_and_conflicting_columns(spark):
    documents_df = make_corpus_df(
        spark,
        [generate_text(1, 50), generate_text(1, 50), None, ""],
        doc_id=[1, 1, 2, 3],
    )
    filtered = records(
        quality.filter_by_quality(
            with_conflicting_columns(documents_df, "kept", "n_words", "group", "words")
        )
    )
    assert [(row["doc_id"], row["kept"], row["odd.name"]) for row in filtered] == [
        (1, "own", "own")
    ] * 2


def test_empty_input(spark):
    assert quality.assess_quality(make_corpus_df(spark, [])).isEmpty()
