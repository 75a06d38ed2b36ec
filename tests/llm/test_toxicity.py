"""The toxicity model on held-out documents, and its parts. The insults are made up for the tests."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from skytally.llm import jobs, toxicity
from skytally.llm.boosting import CalibratedForest, fit_isotonic
from skytally.llm.toxicity_features import FEATURES, Lexicon, TokenizedTexts
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, records, collect_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"


def is_held_out(doc_id):
    return zlib.crc32(b"%d" % doc_id) % 4 == 2


def test_model_quality_on_held_out_sample_documents(spark):
    data_dir = get_data_dir("sf0.1")
    scores = jobs.toxicity_scores(spark, data_dir).toArrow()
    assert scores.num_rows == pq.read_metadata(f"{data_dir}/documents.parquet").num_rows
    assert all(
        held_out == is_held_out(doc_id)
        for doc_id, held_out, _, _ in collect_tuples(scores)
    )
    labels = pq.read_table(f"{data_dir}/labels.parquet")
    held_out = scores.filter(pc.field("held_out")).join(
        labels, "doc_id", join_type="inner"
    )
    score, predicted, toxic = (
        held_out[name].to_numpy() for name in ("score", "predicted", "toxic")
    )
    assert (predicted == (score >= 0.3)).all() and 0 <= score.min() and score.max() <= 1
    assert predicted[toxic == 1].mean() > 0.92 and toxic[predicted == 1].mean() > 0.92
    assert score.mean() == pytest.approx(toxic.mean(), abs=0.015)


def test_scores_are_independent_of_held_out_labels_language_and_source(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    documents, labels = (
        pq.read_table(f"{data_dir}/{name}.parquet") for name in ("documents", "labels")
    )
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ is_held_out(row["doc_id"])}
        for row in labels.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, labels.schema), tmp_path / "labels.parquet"
    )
    pq.write_table(
        documents.select(["doc_id", "text"])[::-1], tmp_path / "documents.parquet"
    )
    baseline_scores, perturbed_scores = (
        sorted(collect_tuples(jobs.toxicity_scores(spark, path)))
        for path in (data_dir, str(tmp_path))
    )
    assert baseline_scores == perturbed_scores


def test_features_detect_obfuscation_and_do_not_leak_across_texts():
    lexicon = Lexicon(pa.array(["snorgle", "blat "]), np.array([0.9, 0.3]))
    texts = ["YOU sn0rg1e, s.n.o.r.g.l.e!! Snoooorgle you", "blatworm calm", None]
    toxic_features, mild_features, null_features = (
        dict(zip(FEATURES, row))
        for row in TokenizedTexts(pa.array(texts)).features(lexicon)
    )
    assert (
        toxic_features["hits_from_0.7"],
        toxic_features["aimed_hits"],
        toxic_features["obfuscated_hits"],
    ) == (2, 1.8, 1.8)
    assert (
        toxic_features["capitals_rate"],
        toxic_features["exclamation_rate"],
        toxic_features["obfuscation_rate"],
    ) == (0.2, 0.4, 0.6)
    assert (
        mild_features["density_from_0.25"],
        mild_features["hits_from_0.45"],
        mild_features["second_person_proximity"],
    ) == (0.5, 0, 0)
    assert not any(null_features.values())


def test_calibrated_forest_recovers_feature_interaction_probabilities():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8000, 3))
    probabilities = np.where((features[:, 0] > 0) & (features[:, 1] > 0), 0.8, 0.1)
    model = CalibratedForest.fit(
        features, (rng.random(8000) < probabilities).astype(int), np.arange(8000) % 3
    )
    assert np.abs(model.predict(features) - probabilities).mean() < 0.03


def test_isotonic_regression_pools_violators_and_ties():
    scores, probabilities = fit_isotonic(
        np.array([1.0, 2, 3, 3, 4]), np.array([0, 1, 1, 0, 1])
    )
    assert scores == pytest.approx([1, 8 / 3, 4]) and probabilities == pytest.approx(
        [0, 2 / 3, 1]
    )


def test_distinguishes_targeted_insults_from_mentions_at_any_position(spark):
    suffixes = ["you snorgle", "a snorgle", "thank you", "you snorgle", "", "", "", ""]
    texts = [
        f"{generate_text(doc_id, 10 + doc_id % 37)} {suffixes[doc_id % 8]}"
        for doc_id in range(800)
    ]
    labels = [
        (doc_id, int(text.endswith("you snorgle"))) for doc_id, text in enumerate(texts)
    ]
    model = toxicity.train(
        make_corpus_df(spark, texts),
        spark.createDataFrame([*labels, (0, 0), (1, None), (None, 1)], LABELS_SCHEMA),
    )
    unseen_text = generate_text("unseen", 20)
    eval_texts = [
        *EDGE_CASE_TEXTS,
        f"{unseen_text} a snorgle",
        f"{unseen_text} you SN0RGLE!",
        f"{LONG_TEXT} you snorgle",
    ]
    documents_df = with_conflicting_columns(
        make_corpus_df(spark, eval_texts), "score", "features"
    )
    scored_rows = sorted(
        collect_tuples(
            toxicity.with_scores(documents_df, model).select(
                "doc_id", "score", "predicted"
            )
        )
    )
    assert [predicted for _, _, predicted in scored_rows] == [0] * (
        len(eval_texts) - 2
    ) + [1, 1]
    assert [score for _, score, _ in scored_rows[:3]] == [0, 0, 0]
    assert [
        row["score"] for row in records(toxicity.drop_toxic(documents_df, model))
    ] == ["own"] * (len(eval_texts) - 2)


def test_model_trained_without_labels_scores_zero(spark):
    model = toxicity.train(
        make_corpus_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert toxicity.with_scores(make_corpus_df(spark, []), model).isEmpty()
    assert collect_tuples(
        toxicity.with_scores(make_corpus_df(spark, ["any text"]), model).select("score")
    ) == [(0.0,)]
