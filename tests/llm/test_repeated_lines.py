"""Tests for line deduplication against reference SQL, and for the accuracy of its candidate filters."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from skytally.llm import jobs
from skytally.llm.repeated_lines import drop_repeated_lines, find_candidate_repeats
from skytally.operators.lookup import BROADCAST_THRESHOLD_KEY
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    query_duckdb,
    make_corpus_df,
    make_corpus_table,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_table, get_data_dir, records, collect_tuples

FOOTER = "Subscribe to our newsletter for more of this kind"


def test_sample_corpus_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    expected = query_duckdb(
        jobs.statement("deduplicated_lines"),
        pq.read_table(f"{data_dir}/documents.parquet"),
    )
    assert_same_table(jobs.deduplicated_lines(spark, data_dir), expected)


@pytest.mark.parametrize("broadcast_bytes", ["10000000", "0"])
def test_key_normalization_line_length_and_document_frequency_boundaries(
    spark, configure, tmp_path, broadcast_bytes
):
    configure(BROADCAST_THRESHOLD_KEY, broadcast_bytes)
    rng = random.Random(1)
    lines = [
        FOOTER,
        f" {FOOTER.upper()}\x0b\r",
        f" {FOOTER}",
        "é" * 40,
        "É" * 40,
        "😀" * 39,
        " " * 50,
        "",
    ]
    lines += [generate_text(seed, 9) for seed in range(40)]
    texts = (
        ["\n".join(rng.choices(lines, k=5)) for _ in range(45)]
        + EDGE_CASE_TEXTS
        + [f"{'y' * 40}\n" * 9]
    )
    pq.write_table(make_corpus_table(texts), tmp_path / "documents.parquet")
    expected = query_duckdb(
        jobs.statement("deduplicated_lines"), make_corpus_table(texts)
    )
    assert_same_table(jobs.deduplicated_lines(spark, str(tmp_path)), expected)


def test_filters_find_all_cross_partition_duplicates_with_few_false_positives(spark):
    unique_texts = [
        "\n".join(generate_text((doc, line), 12) for line in range(50))
        for doc in range(100)
    ]
    duplicate_texts = [generate_text(("twice", line), 12) for line in range(100)]
    candidates_df = find_candidate_repeats(
        make_corpus_df(spark, duplicate_texts + unique_texts + duplicate_texts), 40
    )
    true_positives, false_positives = (
        candidates_df.filter(col("doc_id").between(100, 199) == is_unique).count()
        for is_unique in (False, True)
    )
    assert true_positives == 200 and false_positives < 75


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    texts = [
        f"{FOOTER}\nfirst\n{FOOTER}",
        f"second\n{FOOTER}",
        f"second\n{FOOTER}",
        f"{FOOTER}\nthird",
        FOOTER,
        None,
    ]
    documents_df = with_conflicting_columns(
        make_corpus_df(spark, texts, doc_id=[1, 2, 2, 2, None, 3]),
        "key",
        "dropped",
        "n_lines",
    )
    deduplicated_df = drop_repeated_lines(documents_df, min_documents=2)
    assert sorted(
        collect_tuples(
            deduplicated_df.select("doc_id", "text", "n_lines", "n_dropped")
        ),
        key=str,
    ) == [
        (1, texts[0], 3, 0),
        (2, "second", 2, 1),
        (2, "second", 2, 1),
        (2, "third", 2, 1),
        (3, None, 1, 0),
        (None, FOOTER, 1, 0),
    ]
    assert {
        row[name]
        for row in records(deduplicated_df)
        for name in ("key", "dropped", "row", "odd.name")
    } == {"own"}


def test_empty_input(spark):
    assert drop_repeated_lines(make_corpus_df(spark, [])).isEmpty()
