"""A small gradient-boosted tree classifier with isotonic probability calibration.

The model is fitted on a bounded sample of dense features and consists of a few arrays serialized with scoring tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

import numpy as np

_NUM_BINS = 32


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for Newton boosting with logistic loss. `penalty` is the L2 regularization on leaf values."""

    trees: int = 40
    depth: int = 3
    learning_rate: float = 0.2
    penalty: float = 3.0
    least_gain: float = 2.0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees in heap order. A row goes right if its feature exceeds the threshold."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @staticmethod
    def fit(
        samples: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> Forest:
        """Grow trees level by level, using gradient histograms over quantile bins."""
        bin_edges = np.stack([_compute_bin_thresholds(column) for column in samples.T])
        bins = np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        base_margin = float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        )
        margins = np.full(len(samples), base_margin)
        trees = []
        for _ in range(params.trees):
            probabilities = 1 / (1 + np.exp(-margins))
            derivatives = labels - probabilities, probabilities * (1 - probabilities)
            node_ids, features, thresholds = np.zeros(len(samples), np.int64), [], []
            for level in range(params.depth):
                split_features, split_bins = _find_best_splits(
                    bins, node_ids, 2**level, derivatives, params
                )
                node_ids = 2 * node_ids + (
                    bins[split_features[node_ids], np.arange(len(samples))]
                    > split_bins[node_ids]
                )
                features.extend(split_features)
                thresholds.extend(bin_edges[split_features, split_bins])
            gradient, hessian = (
                np.bincount(node_ids, derivative, 2**params.depth)
                for derivative in derivatives
            )
            leaves = params.learning_rate * gradient / (hessian + params.penalty)
            margins += leaves[node_ids]
            trees.append((features, thresholds, leaves))
        return Forest(base_margin, *map(np.array, zip(*trees)))

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the raw margin (log odds) for each sample."""
        total = np.full(len(samples), self.base)
        row_indices = np.arange(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node_ids = np.zeros(len(samples), np.int64)
            for _ in range(len(features).bit_length()):
                node_ids = (
                    2 * node_ids
                    + 1
                    + (samples[row_indices, features[node_ids]] > thresholds[node_ids])
                )
            total += leaves[node_ids - len(features)]
        return total


@dataclass(frozen=True)
class CalibratedForest:
    """A forest with a calibration curve mapping ascending `margins` to probabilities observed on held-out data."""

    forest: Forest
    margins: np.ndarray
    chances: np.ndarray

    @staticmethod
    def fit(
        samples: np.ndarray,
        labels: np.ndarray,
        folds: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> Self:
        """Fit a forest and calibrate it on out-of-fold margins. With no training data, every probability is 0."""
        out_of_fold_margins = np.zeros(len(samples))
        for fold in np.unique(folds):
            in_fold = folds == fold
            out_of_fold_margins[in_fold] = Forest.fit(
                samples[~in_fold], labels[~in_fold], params
            ).margins(samples[in_fold])
        calibration = (
            fit_isotonic(out_of_fold_margins, labels)
            if len(samples)
            else (np.zeros(1), np.zeros(1))
        )
        return CalibratedForest(Forest.fit(samples, labels, params), *calibration)

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each sample."""
        return np.interp(self.forest.margins(samples), self.margins, self.chances)


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators, and return each block's mean score and mean label."""
    unique_scores, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    blocks: list[np.ndarray] = []
    for block in np.column_stack(
        [counts, unique_scores * counts, np.bincount(inverse, labels)]
    ):
        while blocks and blocks[-1][2] * block[0] > block[2] * blocks[-1][0]:
            block = block + blocks.pop()
        blocks.append(block)
    sizes, score_sums, label_sums = np.array(blocks).T
    return score_sums / sizes, label_sums / sizes


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return the midpoints between distinct values as thresholds, selected by quantile if there are too many.

    The last threshold is infinite and represents no split.
    """
    unique_values = np.unique(values)
    midpoints = (unique_values[1:] + unique_values[:-1]) / 2
    if len(midpoints) >= _NUM_BINS:
        # Take half the quantiles over all rows and half over distinct values, so sparse features keep enough bins.
        quantile_levels = np.linspace(0, 1, _NUM_BINS // 2, endpoint=False)
        quantiles = np.concatenate(
            [
                np.quantile(values, quantile_levels),
                np.quantile(unique_values, quantile_levels[1:]),
            ]
        )
        midpoints = np.unique(midpoints[np.searchsorted(midpoints[:-1], quantiles)])
    return np.pad(midpoints, (0, _NUM_BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    derivatives: tuple[np.ndarray, np.ndarray],
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split for each node in a level, as the feature index and the last bin of the left child."""
    gradient, hessian = (
        np.stack(
            [
                np.bincount(
                    node_ids * _NUM_BINS + column, derivative, num_nodes * _NUM_BINS
                ).reshape(num_nodes, _NUM_BINS)
                for column in bins
            ],
            1,
        )
        for derivative in derivatives
    )
    gradient = gradient.cumsum(axis=2)
    hessian = hessian.cumsum(axis=2)
    left_score = gradient**2 / (hessian + params.penalty)
    right_score = (gradient[..., -1:] - gradient) ** 2 / (
        hessian[..., -1:] - hessian + params.penalty
    )
    gains = (left_score + right_score - left_score[..., -1:]).reshape(num_nodes, -1)
    return np.divmod(
        np.where(
            gains.max(axis=1) > params.least_gain, gains.argmax(axis=1), _NUM_BINS - 1
        ),
        _NUM_BINS,
    )
