"""Train the licence classifier: multinomial logistic regression on a paragraph's unigrams and bigrams.

Training examples are templates augmented to resemble real notices, with words dropped or inserted and filler text
added around them. The number of examples is a parameter, independent of corpus size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import cycle, islice, pairwise, product
from random import Random

import numpy as np

from skytally.llm.license_templates import (
    HARD_NEGATIVES,
    NOTICES,
    PROPRIETARY,
    templates,
)

UNKNOWN = "unknown"

# Token separators and stop words, shared by training and the corpus scan.
SEPARATORS = "[^a-z0-9ß-ÿ]+"
STOP_WORDS = (
    "",
    *"a an and are as at be by for in is it of on or that the this to with".split(),
)

# Placeholder for any word outside the template vocabulary.
_OOV_TOKEN = "?"

_STEPS = 250
_LEARNING_RATE = 2.0
_MOMENTUM = 0.95
_PENALTY = 2e-5


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated weights and biases for `classes` (`UNKNOWN` first), and the bigrams of each family's templates."""

    classes: list[str]
    bias: list[float]
    weights: dict[str, list[float]]
    templates: dict[str, dict[str, list[str]]]


def tokenize(text: str) -> list[str]:
    """Split text into lowercase words, dropping stop words and normalising the spelling of "license"."""
    return [
        word
        for word in re.split(SEPARATORS, text.lower().replace("licenc", "licens"))
        if word not in STOP_WORDS
    ]


def distinct_bigrams(words: Sequence[str]) -> list[str]:
    """Return the distinct bigrams in sorted order."""
    return sorted({" ".join(pair) for pair in pairwise(words)})


@cache
def standard_model() -> LicenseModel:
    """Return the model trained on the built-in templates."""
    return train(templates(), HARD_NEGATIVES)


def train(
    family_templates: Mapping[str, Sequence[str]],
    hard_negatives: Sequence[str],
    examples_per_family: int = 300,
    seed: int = 0,
) -> LicenseModel:
    """Fit the classifier on 75% of the examples and calibrate it on the rest.

    The unknown class is trained on `hard_negatives` and on shuffled template words. Calibration selects the
    temperature and unknown-class offset that maximise the likelihood of the holdout set.
    """
    classes = [UNKNOWN, *family_templates]
    template_tokens = {
        family: [tokenize(text) for text in texts]
        for family, texts in family_templates.items()
    }
    ngrams = sorted(
        {
            ngram
            for group in template_tokens.values()
            for words in group
            for ngram in (*words, *distinct_bigrams(words))
        }
    )
    examples = _generate_examples(
        template_tokens,
        [tokenize(text) for text in hard_negatives],
        examples_per_family,
        Random(seed),
    )

    ngram_index = {ngram: i for i, ngram in enumerate(ngrams)}
    features = np.zeros((len(examples), len(ngrams) + 1), np.float32)
    for row, (_, words) in enumerate(examples):
        features[
            row,
            [
                -1,
                *(
                    ngram_index[ngram]
                    for ngram in (*words, *distinct_bigrams(words))
                    if ngram in ngram_index
                ),
            ],
        ] = 1
    labels = np.array([classes.index(family) for family, _ in examples])
    is_holdout = np.arange(len(examples)) % 4 == 0

    weights = _fit(features[~is_holdout], labels[~is_holdout], len(classes))
    inverse_temperature, offset = _calibrate(
        features[is_holdout] @ weights, labels[is_holdout]
    )
    weights *= inverse_temperature
    weights[-1, 0] += offset
    bigrams = {
        family: {text: distinct_bigrams(tokenize(text)) for text in texts}
        for family, texts in family_templates.items()
    }
    *ngram_weights, bias = weights.astype(np.float64).round(4).tolist()
    return LicenseModel(classes, bias, dict(zip(ngrams, ngram_weights)), bigrams)


def _generate_examples(
    template_tokens: Mapping[str, Sequence[list[str]]],
    hard_negatives: Sequence[list[str]],
    examples_per_family: int,
    rng: Random,
) -> list[tuple[str, list[str]]]:
    family_counts = Counter(
        word
        for group in template_tokens.values()
        for word in sorted(set().union(*group))
    )
    vocabulary = list(family_counts)
    common_words = [word for word, count in family_counts.items() if count > 3]

    def sample_filler(words: list[str], max_words: int) -> list[str]:
        return rng.choices(
            words + [_OOV_TOKEN] * (len(words) + 1), k=rng.randint(0, max_words)
        )

    def augment(words: Sequence[str]) -> list[str]:
        # Never drop a word unique to one family: it may be the only difference between two notices.
        tokens = [
            word
            for word in words
            if len(words) <= 8 or family_counts[word] == 1 or rng.random() >= 0.1
        ]
        if len(tokens) > 3 and rng.random() < 0.3:
            tokens.insert(rng.randint(0, len(tokens)), _OOV_TOKEN)
        return [
            *sample_filler(common_words, 8),
            *tokens,
            *sample_filler(common_words, 8),
        ]

    examples = []
    for family, group in template_tokens.items():
        for words in islice(cycle(group), max(examples_per_family, len(group))):
            add_rights_reserved = family != PROPRIETARY and rng.random() < 0.15
            examples.append(
                (
                    family,
                    tokenize(NOTICES[PROPRIETARY][0]) * add_rights_reserved
                    + augment(words),
                )
            )
    examples += [
        (UNKNOWN, augment(words))
        for words in rng.choices(hard_negatives or [[]], k=2 * examples_per_family)
    ]
    examples += [
        (UNKNOWN, sample_filler(vocabulary, rng.choice([4, 20, 80])))
        for _ in range(2 * examples_per_family)
    ]
    long_templates = [
        words for group in template_tokens.values() for words in group if len(words) > 3
    ]
    for words in islice(cycle(long_templates), 2 * examples_per_family):
        isolated_words = [
            token for word in rng.sample(words, 4) for token in (word, _OOV_TOKEN)
        ]
        examples.append((UNKNOWN, isolated_words))
    rng.shuffle(examples)
    return examples


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _fit(features: np.ndarray, labels: np.ndarray, num_classes: int) -> np.ndarray:
    """Minimise the L2-regularised log loss using gradient descent with momentum."""
    one_hot = np.eye(num_classes, dtype=np.float32)[labels]
    weights, velocity = np.zeros((2, features.shape[1], num_classes), np.float32)
    for _ in range(_STEPS):
        gradient = (
            features.T
            @ (np.exp(_log_softmax(features @ weights)) - one_hot)
            / len(labels)
            + _PENALTY * weights
        )
        velocity = _MOMENTUM * velocity - _LEARNING_RATE * gradient
        weights += velocity
    return weights


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the inverse temperature and unknown-class offset that minimise log loss."""
    is_unknown = np.arange(logits.shape[1]) == 0

    def log_loss(params: tuple[float, float]) -> float:
        return -_log_softmax(logits * params[0] + is_unknown * params[1])[
            np.arange(len(labels)), labels
        ].mean()

    return min(product(np.geomspace(0.5, 4, 13), np.linspace(-3, 3, 13)), key=log_loss)
