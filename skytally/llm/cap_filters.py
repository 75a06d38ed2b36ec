"""Locality-sensitive filters built from random product codes.

Based on Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching" (2016). A filter is a
spherical cap around a code word, and a code word concatenates one random subvector from each of several blocks.
Even with millions of caps, listing those that contain a vector costs little more than scoring the subvectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from skytally.llm.batches import splitmix64

# For each code: the number of caps per indexed vector, and the average number of caps that contain a given vector.
_CAPS_PER_VECTOR = 64
_CAPS_AROUND_VECTOR = 3

_MIN_CAPS = 2**14
_MAX_WORDS_PER_BLOCK = 128

# Lower-dimensional vectors are rotated into this many dimensions so that there are enough distinct caps.
_MIN_DIMENSIONS = 48

_TRIAL_PAIRS = 2000


@dataclass(frozen=True)
class ProductCodes:
    """`count` independent codes of `words ** blocks` caps each, with `height` as the inner product threshold."""

    dimension: int
    blocks: int
    words: int
    count: int
    seed: int

    @staticmethod
    def design(
        dimension: int, num_vectors: int, threshold: float, recall: float, seed: int = 0
    ) -> ProductCodes:
        """Build codes that separate `num_vectors` unrelated vectors while achieving `recall` for pairs at `threshold`.

        Each code is randomly rotated, so the collision probability depends only on a pair's angle, not on the data.
        It is estimated on random pairs for a single code and determines the number of codes needed.
        """
        num_caps = max(_MIN_CAPS, _CAPS_PER_VECTOR * num_vectors)
        num_blocks = math.ceil(math.log2(num_caps) / math.log2(_MAX_WORDS_PER_BLOCK))
        codes = ProductCodes(
            dimension, num_blocks, math.ceil(num_caps ** (1 / num_blocks)), 1, seed
        )
        trial = replace(codes, dimension=codes.space)
        anchors, orthogonal = _l2_normalise(
            np.random.default_rng(seed).normal(size=(2, _TRIAL_PAIRS, trial.dimension))
        )
        orthogonal = _l2_normalise(
            orthogonal - (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
        )
        rows, filters = trial.decode(anchors)
        other_rows, other_filters = trial.decode(
            threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
        )
        num_collisions = len(
            np.unique(rows[np.isin(filters + rows, other_filters + other_rows)])
        )
        miss_rate = 1 - (num_collisions + 1) / (_TRIAL_PAIRS + 2)
        return replace(
            codes, count=math.ceil(math.log(1 - recall) / math.log(miss_rate))
        )

    @property
    def space(self) -> int:
        """The dimension of the code words."""
        return -(-max(self.dimension, _MIN_DIMENSIONS) // self.blocks) * self.blocks

    @cached_property
    def height(self) -> float:
        """The inner product threshold at which a random vector falls in the target number of caps on average."""
        heights = np.linspace(1, 0, 20_001)[1:]
        area = np.cumsum((1 - heights**2) ** ((self.space - 3) / 2))
        return float(
            np.interp(
                _CAPS_AROUND_VECTOR / self.words**self.blocks,
                area / (2 * area[-1]),
                heights,
            )
        )

    @cached_property
    def directions(self) -> np.ndarray:
        """The subvectors projected into the input space, indexed by code, block, dimension and word."""
        rng = np.random.default_rng([self.seed, self.dimension])
        codes = []
        for _ in range(self.count):
            rotation, _ = np.linalg.qr(rng.normal(size=(self.space, self.dimension)))
            subvectors = _l2_normalise(
                rng.normal(size=(self.blocks, self.words, self.space // self.blocks))
            )
            codes.append(
                (
                    subvectors @ rotation.reshape(self.blocks, -1, self.dimension)
                ).transpose(0, 2, 1)
            )
        return np.stack(codes) / math.sqrt(self.blocks)

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and cap hashes, with an entry for every cap that contains a vector.

        Code words are extended block by block, and a prefix is pruned if even its best completion cannot reach
        `height`. Every remaining prefix therefore yields at least one result.
        """
        matched_rows, matched_caps = [], []
        for code_index, directions in enumerate(self.directions):
            scores = unit_vectors @ directions
            max_scores = scores.max(axis=2)
            rows = np.arange(len(unit_vectors))
            prefix_scores = np.zeros(len(unit_vectors))
            caps = np.full(len(unit_vectors), code_index)
            for block in range(self.blocks):
                required_scores = (
                    self.height
                    - prefix_scores
                    - max_scores[block + 1 :].sum(axis=0)[rows]
                )
                prefix_idx, word_idx = np.nonzero(
                    scores[block, rows] >= required_scores[:, None]
                )
                rows = rows[prefix_idx]
                caps = caps[prefix_idx] * self.words + word_idx
                prefix_scores = (
                    prefix_scores[prefix_idx] + scores[block, rows, word_idx]
                )
            matched_rows.append(rows)
            matched_caps.append(caps)
        return np.concatenate(matched_rows), splitmix64(
            np.concatenate(matched_caps)
        ).view(np.int64)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
