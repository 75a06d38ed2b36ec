"""Tests for segmentation sampling against exhaustive enumeration, and for decoding against SentencePiece."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from skytally.llm import jobs
from skytally.llm.lattice import Vocabulary
from skytally.llm.segmentation import decode, sample_segmentations
from tests.llm.corpus import EDGE_CASE_TEXTS, make_corpus_df, with_conflicting_columns
from tests.support import get_data_dir, records, collect_tuples


@pytest.fixture(scope="module")
def path():
    return jobs.resolve_tokenizer_path(jobs.SENTENCEPIECE_FILE)


@pytest.fixture(scope="module")
def processor(path):
    return SentencePieceProcessor(model_file=path)


def all_segmentations(processor, text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if (piece_id := processor.piece_to_id(text[:end])) != processor.unk_id():
            yield from (
                (piece_id, *suffix_ids)
                for suffix_ids in all_segmentations(processor, text[end:])
            )


def exact_probabilities(path, processor, text, alpha):
    log_probs = Vocabulary(path).log_chances
    segmentations = all_segmentations(processor, processor.normalize(text))
    weights = {
        ids: math.exp(alpha * log_probs[list(ids)].sum()) for ids in segmentations
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def group_by_document(df):
    groups = defaultdict(list)
    for row in sorted(records(df), key=lambda row: row["sample"]):
        groups[row["doc_id"]].append(row | {"ids": tuple(row["ids"])})
    return groups


def test_requesting_more_samples_than_exist_returns_each_segmentation_once(
    spark, path, processor
):
    samples = group_by_document(
        sample_segmentations(make_corpus_df(spark, ["the  cats"]), path, samples=10_000)
    )[0]
    expected = exact_probabilities(path, processor, "the  cats", 0.5)
    assert len(samples) == len(expected) > 100
    assert {
        row["ids"]: math.exp(row["log_probability"]) for row in samples
    } == pytest.approx(expected, rel=1e-9, abs=0)
    assert (np.diff([row["perturbed"] for row in samples]) < 0).all()
    assert {row["log_inclusion"] for row in samples} == {0}


def test_samples_without_replacement_and_inclusion_weights_give_unbiased_estimates(
    spark, path, processor
):
    probs = exact_probabilities(path, processor, "in a", 0.1)
    num_trials = 6000
    groups = group_by_document(
        sample_segmentations(
            make_corpus_df(spark, ["in a"] * num_trials), path, samples=3, alpha=0.1
        )
    ).values()
    first_counts, second_counts = (
        Counter(group[rank]["ids"] for group in groups) for rank in (0, 1)
    )
    estimates = Counter()
    for row in (row for group in groups for row in group):
        estimates[row["ids"]] += (
            math.exp(row["log_probability"] - row["log_inclusion"]) / num_trials
        )
    for ids, prob in probs.items():
        second_prob = sum(
            other_prob * prob / (1 - other_prob)
            for other_ids, other_prob in probs.items()
            if other_ids != ids
        )
        actual = (
            first_counts[ids] / num_trials,
            second_counts[ids] / num_trials,
            estimates[ids],
        )
        assert actual == pytest.approx((prob, second_prob, prob), abs=0.025)


def test_sample_corpus_segmentations_are_distinct_and_round_trip(spark, processor):
    data_dir = get_data_dir("sf0.001")
    groups = group_by_document(jobs.sampled_segmentations(spark, data_dir))
    for document in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        first, second = groups[document["doc_id"]]
        assert (
            first["ids"] != second["ids"]
            and first["round_trip"]
            and second["round_trip"]
        )
        assert (
            processor.decode(list(first["ids"]))
            == processor.decode(list(second["ids"]))
            == document["text"]
        )
        assert -math.inf < second["log_inclusion"] <= 0


def test_edge_case_texts_round_trip_and_sampling_is_deterministic_per_key(
    spark, path, processor
):
    texts = [*EDGE_CASE_TEXTS, "<s><0x41> ", "a▁b"]
    documents_df = with_conflicting_columns(
        make_corpus_df(spark, texts, doc_id=[None, 1, 2, 3, 3, 5, 6, 7, 8, 9]),
        "seed",
        "key",
        "ids",
    )
    sampled_df = sample_segmentations(documents_df, path)
    groups = group_by_document(sampled_df)
    assert [row["ids"] for row in groups[None] + groups[1]] == [(), ()]
    assert groups[3][0] == groups[3][1]
    for doc_id in (2, 3, 5, 6, 7, 8):
        decoded = {
            (processor.decode(list(row["ids"])), row["round_trip"])
            for row in groups[doc_id]
        }
        assert decoded == {(texts[doc_id], True)}
    assert not groups[9][0]["round_trip"]
    assert (
        group_by_document(sample_segmentations(documents_df.coalesce(1), path))
        == groups
    )
    assert (
        group_by_document(
            sample_segmentations(documents_df.filter("doc_id = 7"), path, seed=1)
        )[7]
        != groups[7]
    )


def test_decode_restores_text_and_handles_invalid_ids(spark, path, processor):
    texts = EDGE_CASE_TEXTS[1:-1]
    id_lists = processor.encode(texts, add_bos=True, add_eos=True)
    id_lists += [[processor.piece_to_id("<0xFF>")], None, [5, None], [10**6]]
    encoded_df = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(id_lists)), "number int, ids array<int>"),
        "text",
    )
    decoded = sorted(collect_tuples(decode(encoded_df, path).select("number", "text")))
    assert [text for _, text in decoded] == [*texts, "\ufffd", None, None, None]


def test_empty_input(spark, path):
    assert decode(sample_segmentations(make_corpus_df(spark, []), path), path).isEmpty()
