"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The feature lexicon is learned from the labels, so it covers the same languages as the labelled data. Training features
are computed out of fold, using a lexicon learned without the text or its near-duplicates. This prevents target
leakage, where the trees would overfit to words that are toxic only in that text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from skytally.llm.batches import limit_arrow_batch_size, run_starts, slice_by_bytes
from skytally.llm.boosting import BoostingParams, CalibratedForest
from skytally.llm.darts import Shingling
from skytally.llm.toxicity_features import (
    FEATURES,
    WEIGHT_THRESHOLDS,
    Lexicon,
    TokenizedTexts,
)
from skytally.operators.ranking import get_top_n_per_key
from skytally.workspace import materialize_and_measure

THRESHOLD = 0.3

_NUM_FOLDS = 5

# Z-score for the Wilson lower bound on a term's toxic rate. Using the lower bound down-weights rare terms.
_WILSON_Z = 2.5


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a calibrated tree classifier trained on its features. Each text is scored independently."""

    lexicon: Lexicon
    classifier: CalibratedForest

    def score(self, text: Column) -> Column:
        """Return the probability that the text as a whole is toxic. Null texts and texts without words score 0."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            features = np.concatenate(
                [
                    TokenizedTexts(texts[row_slice]).features(self.lexicon)
                    for row_slice in slice_by_bytes(texts)
                ]
            )
            return pa.array(
                np.where(features.any(axis=1), self.classifier.predict(features), 0.0)
            )

        return toxicity(text)


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
    known_terms: Sequence[str] = (),
    boosting: BoostingParams = BoostingParams(),
) -> ToxicityModel:
    """Train on up to `max_examples` documents, sampled by hash from those with `toxic` 0 or 1 in `labels`.

    Near-duplicates with the same label are deduplicated. The lexicon holds at most `max_terms` learned terms, plus
    the lower-case `known_terms` at full weight. Null labels and labels without a matching document are ignored, and
    a document with conflicting labels is treated as toxic. If there are no toxic examples, every score is 0.
    """
    limit_arrow_batch_size(documents.sparkSession)
    examples, metrics = materialize_and_measure(
        _select_training_examples(documents, labels, max_examples), share=avg("toxic")
    )
    *fold_lexicons, full_lexicon = _build_fold_lexicons(
        examples, metrics["share"] or 0.0, max_terms, known_terms
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicon in enumerate(fold_lexicons):
                fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
                for row_slice in slice_by_bytes(fold_batch["text"]):
                    features = TokenizedTexts(fold_batch["text"][row_slice]).features(
                        lexicon
                    )
                    yield fold_batch[row_slice].drop_columns("text").append_column(
                        "features", pa.array(list(features))
                    )

    schema = "family bigint, fold int, toxic int, features array<double>"
    feature_table = examples.mapInArrow(extract_features, schema).toArrow()
    feature_table = feature_table.sort_by(
        [("family", "ascending"), ("toxic", "ascending")]
    )
    features = (
        feature_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    classifier = CalibratedForest.fit(
        features,
        feature_table["toxic"].to_numpy(),
        feature_table["fold"].to_numpy(),
        boosting,
    )
    return ToxicityModel(full_lexicon, classifier)


def with_scores(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` and `predicted` (1 if the score is at least `threshold`), without a shuffle.

    Scores depend only on `text`, so duplicate rows get the same score and other columns may hold anything. Those
    columns pass through, but existing `score` and `predicted` are overwritten. Empty input returns no rows.
    """
    limit_arrow_batch_size(documents.sparkSession)
    scored = documents.withColumn("score", model.score(col("text")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.filter(model.score(col("text")) < threshold)


def _select_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `family`, `fold`, `toxic` and `text`. `family` is the minimum shingle hash, shared by near-duplicates."""
    sampled_labels = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).cast("int").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    @arrow_udf("bigint")
    def min_shingle_hash(texts: pa.Array) -> pa.Array:
        min_hashes = []
        for shingle_sets in (
            Shingling()(texts[row_slice]) for row_slice in slice_by_bytes(texts)
        ):
            first_hashes = np.append(shingle_sets.elements.view(np.int64), 0)[
                shingle_sets.offsets[:-1]
            ]
            min_hashes.append(
                np.where(np.diff(shingle_sets.offsets) > 0, first_hashes, 0)
            )
        return pa.array(np.concatenate(min_hashes))

    labelled = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    fingerprinted = labelled.withColumn("family", min_shingle_hash("text"))
    deduplicated = get_top_n_per_key(
        fingerprinted, ["family", "toxic"], ["doc_id", "text"], 1
    )
    return deduplicated.select(
        "family", pmod("family", _NUM_FOLDS).cast("int").alias("fold"), "toxic", "text"
    )


def _build_fold_lexicons(
    examples: DataFrame, base_rate: float, max_terms: int, known_terms: Sequence[str]
) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon learned from all folds."""
    count_columns = [
        f"{label}_{fold}" for fold in range(_NUM_FOLDS) for label in ("clean", "toxic")
    ]
    term_counts = examples.mapInArrow(
        _count_terms,
        ", ".join(["term string", *(f"{name} int" for name in count_columns)]),
    )

    def compute_weight(held_out_fold: int) -> Column:
        folds = [fold for fold in range(_NUM_FOLDS) if fold != held_out_fold]
        clean_count, toxic_count = (
            sum(col(f"{label}_{fold}") for fold in folds)
            for label in ("clean", "toxic")
        )
        excess_rate = try_divide(
            _wilson_lower_bound(toxic_count, clean_count) - base_rate,
            lit(1 - base_rate),
        )
        return when(excess_rate >= WEIGHT_THRESHOLDS[0], excess_rate).otherwise(0.0)

    learned_terms = (
        term_counts.groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .filter(sum(col(f"toxic_{fold}") for fold in range(_NUM_FOLDS)) > 1)
        .select(
            "term", array(*map(compute_weight, range(_NUM_FOLDS + 1))).alias("weights")
        )
        .orderBy(array_max("weights").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    weights = (
        learned_terms["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FOLDS + 1)
    )
    has_weight = weights.any(axis=1)
    terms = pa.array(
        [*known_terms, *learned_terms["term"].filter(has_weight).to_pylist()],
        pa.string(),
    )
    return [
        Lexicon(terms, np.append(np.ones(len(known_terms)), column))
        for column in weights[has_weight].T
    ]


def _wilson_lower_bound(positives: Column, negatives: Column) -> Column:
    spread = sqrt(
        try_divide(positives * negatives, positives + negatives) + _WILSON_Z**2 / 4
    )
    return (positives + _WILSON_Z**2 / 2 - _WILSON_Z * spread) / (
        positives + negatives + _WILSON_Z**2
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each term, by fold and label (clean or toxic)."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            tokenized = TokenizedTexts(batch["text"][row_slice])
            word_forms = tokenized.terms()
            terms = pa.concat_arrays(word_forms).dictionary_encode()
            term_ids = (
                terms.indices.to_numpy()
                .astype(np.int64)
                .reshape(len(word_forms), len(word_forms[0]))
            )
            term_doc_pairs = np.sort(
                (term_ids[:, tokenized.word] << 32 | tokenized.text).reshape(-1)
            )
            term_doc_pairs = term_doc_pairs[run_starts(term_doc_pairs)]
            fold_label_ids = (
                2 * batch["fold"][row_slice].to_numpy()
                + batch["toxic"][row_slice].to_numpy()
            )
            bin_indices = fold_label_ids[term_doc_pairs & 0xFFFFFFFF].astype(
                np.int64
            ) * len(terms.dictionary) + (term_doc_pairs >> 32)
            counts = np.bincount(
                bin_indices, minlength=2 * _NUM_FOLDS * len(terms.dictionary)
            ).astype(np.int32)
            columns = [
                terms.dictionary,
                *counts.reshape(2 * _NUM_FOLDS, len(terms.dictionary)),
            ]
            yield pa.record_batch(
                columns, [str(index) for index in range(len(columns))]
            )
