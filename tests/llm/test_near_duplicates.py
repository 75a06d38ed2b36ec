"""Tests for DartMinHash signatures against exact similarities, and for duplicate clusters against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skytally.llm import near_duplicates
from skytally.llm.darts import Shingling, WeightedSets
from skytally.llm.near_duplicates import drop_near_duplicates, duplicate_classes
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import records, collect_tuples


def shingles(text):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (left.total() + right.total() - intersection)


def brute_force_clusters(texts):
    sets = list(map(shingles, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (i, j)
        for i, j in pairs
        if (texts[i] or "") == (texts[j] or "") or jaccard(sets[i], sets[j]) >= 0.8
    ]
    return reference_connected_components(range(len(texts)), edges)


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def hard_texts():
    """Return groups above and below the threshold, a transitive chain, a shared passage and a pair at the threshold."""
    rng = random.Random(4)
    texts = [
        apply_random_edits(generate_text(group, 120), rng.randrange(5), rng)
        for group in range(6)
        for _ in range(14)
    ]
    chain_words = generate_text("river", 500).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{generate_text('passage', 80)} {generate_text(('own', i), rng.randrange(40))}"
        for i in range(40)
    ]
    texts += [
        generate_text("tie", 44),
        generate_text("tie", 54).upper(),
        generate_text("below", 43),
        generate_text("below", 54),
    ]
    texts += ["spam " * 100, "spam " * 90, "spam " * 40, *EDGE_CASE_TEXTS[:-1]]
    rng.shuffle(texts)
    return texts


def test_similarities_match_exact_jaccard(hard_texts):
    texts = [
        *hard_texts[::2],
        "a b " * 30,
        "a b " * 20,
        "a b " * 9,
        "",
        "One ",
        LONG_TEXT,
        LONG_TEXT[99_000:],
    ]
    sets = list(map(shingles, texts))
    actual = Shingling()(pa.array(texts)).similarities()
    assert all(
        actual[i, j] == jaccard(sets[i], sets[j])
        for i, j in combinations(range(len(texts)), 2)
    )


@pytest.mark.parametrize(
    ("size", "scale"), [(1, 1.0), (3, 0.3), (40, 6.0), (20_000, 1.0)]
)
def test_signature_collision_rate_approximates_weighted_jaccard(size, scale):
    weights = scale * np.random.default_rng(size).uniform(0.1, 1, (2, size))
    elements = np.tile(np.arange(size, dtype=np.uint64), 2)
    sets = WeightedSets(elements, weights.reshape(-1), np.array([0, size, 2 * size]))
    collision_rate = np.mean(
        [np.equal(*sets.signatures(128, seed)).mean() for seed in range(40)]
    )
    assert collision_rate == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.025
    )


def test_signature_is_independent_of_other_texts_in_batch():
    standalone, batched = (
        Shingling()(pa.array([*others, generate_text(0, 30)])).signatures(128)[-1]
        for others in ([], EDGE_CASE_TEXTS)
    )
    assert (standalone == batched).all()


@pytest.mark.parametrize("block_texts", [128, 3])
def test_clusters_match_brute_force(spark, monkeypatch, hard_texts, block_texts):
    monkeypatch.setattr(near_duplicates, "_BLOCK_TEXTS", block_texts)
    expected = [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in brute_force_clusters(hard_texts).items()
    ]
    assert (
        sorted(collect_tuples(duplicate_classes(make_corpus_df(spark, hard_texts))))
        == expected
    )


def test_large_groups_and_common_passages_are_not_expanded_into_pairs(
    spark, monkeypatch
):
    rng = random.Random(5)
    original_links_within = near_duplicates._links_within
    candidate_counts = []

    def links_within_spy(groups_df, *args):
        candidate_counts.append(groups_df.count())
        return original_links_within(groups_df, *args)

    monkeypatch.setattr(near_duplicates, "_links_within", links_within_spy)
    texts = [
        apply_random_edits(generate_text("near", 200), 1, rng) for _ in range(1000)
    ] + [generate_text("exact", 50)] * 1000
    texts += [
        f"{generate_text('passage', 100)} {generate_text(seed, 20)}"
        for seed in range(1000)
    ]
    cluster_ids = dict(
        collect_tuples(duplicate_classes(make_corpus_df(spark, texts)).drop("kept"))
    )
    assert cluster_ids == {
        doc_id: doc_id if doc_id >= 2000 else doc_id // 1000 * 1000
        for doc_id in range(3000)
    }
    assert sum(candidate_counts) <= 4000


def test_deduplication_preserves_repeated_rows_null_ids_and_conflicting_columns(spark):
    texts = [
        LONG_TEXT,
        LONG_TEXT,
        f"{LONG_TEXT} more",
        f"{LONG_TEXT[:1000]} {generate_text(1, 900)}",
        LONG_TEXT,
        None,
        "",
    ]
    documents_df = make_corpus_df(spark, texts, doc_id=[-5, -5, 1, 2, None, 3, 4])
    deduplicated = records(
        drop_near_duplicates(
            with_conflicting_columns(documents_df, "node", "kept", "class_id")
        )
    )
    assert Counter(row["doc_id"] for row in deduplicated) == {
        -5: 2,
        2: 1,
        None: 1,
        3: 1,
    }
    assert {row["kept"] for row in deduplicated} == {"own"}


def test_empty_input(spark):
    assert duplicate_classes(make_corpus_df(spark, [])).isEmpty()
