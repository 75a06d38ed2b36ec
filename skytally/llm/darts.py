"""Weighted word shingles and their MinHash signatures, based on Christiani, "DartMinHash" (2020)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytally.llm.batches import (
    to_byte_buffer,
    splitmix64,
    lengths_to_offsets,
    run_indices,
    concat_ranges,
    run_starts,
    split_words,
)

# The Poisson(1) CDF scaled to 32 bits. An area gets one dart for each threshold that its hash reaches.
_POISSON_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]) * 2**32
).astype(np.uint64)

_NO_DART = np.iinfo(np.int64).max
_MATRIX_COLUMNS = 8192


@dataclass(frozen=True)
class WeightedSets:
    """A batch of sets in flat arrays delimited by `offsets`, each with ascending `elements` and positive `weights`."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(
            run_indices(np.diff(self.offsets)), self.weights, len(self)
        ).astype(np.float64)

    def similarities(self) -> np.ndarray:
        """Return the weighted Jaccard similarity matrix, valid off the diagonal. Pairs with an empty set score 0."""
        order = np.argsort(self.elements, kind="stable")
        elements, weights, set_ids = (
            self.elements[order],
            self.weights[order],
            run_indices(np.diff(self.offsets))[order],
        )
        intersection = np.zeros((len(self), len(self)))
        # Sets containing an element overlap by its minimum weight. Residual weights carry over to the next pass.
        while (counts := np.diff(run_starts(elements), append=len(elements))).max(
            initial=0
        ) > 1:
            elements, weights, set_ids = (
                values[np.repeat(counts > 1, counts)]
                for values in (elements, weights, set_ids)
            )
            column_idx = run_indices(counts[counts > 1])
            offsets = lengths_to_offsets(counts[counts > 1])
            min_weights = np.minimum.reduceat(weights, offsets[:-1])
            for start in range(0, len(min_weights), _MATRIX_COLUMNS):
                end = min(start + _MATRIX_COLUMNS, len(min_weights))
                membership = np.zeros((len(self), end - start))
                entries = slice(offsets[start], offsets[end])
                membership[set_ids[entries], column_idx[entries] - start] = 1
                intersection += (membership * min_weights[start:end]) @ membership.T
            weights = weights - min_weights[column_idx]
            elements, weights, set_ids = (
                values[weights > 0] for values in (elements, weights, set_ids)
            )
        totals = self.totals()
        return np.divide(
            intersection,
            totals[:, None] + totals - intersection,
            out=intersection,
            where=intersection > 0,
        )

    def signatures(self, length: int, seed: int = 0) -> np.ndarray:
        """Return a signature of `length` values per set. Each position matches at the weighted Jaccard similarity rate.

        Each element's hash seeds darts distributed uniformly over its strip of the weight-rank plane. A dart hits a
        set if it falls below the element's weight. Each dart maps to one signature position, which keeps the hit
        with the lowest rank. Ranks are searched only until all positions are filled, so the cost per set is its
        total weight plus `length * log(length)`, rather than their product.
        """
        column_hashes, heights, set_ids = self._unit_columns(seed)
        min_ranks = np.full((len(self), length), _NO_DART)
        target_hits = length * (math.log(length) + 1)
        stride = np.ceil(target_hits / self.totals()[set_ids]).astype(np.int64)
        next_layer = np.zeros_like(stride)
        while len(column_hashes):
            column_idx = run_indices(stride)
            layer = concat_ranges(next_layer, stride)
            area_hashes = splitmix64(column_hashes[column_idx] + layer.view(np.uint64))
            for dart_index, threshold in enumerate(_POISSON_THRESHOLDS):
                active_idx = np.flatnonzero(area_hashes >> 32 >= threshold)
                area_hashes = area_hashes[active_idx]
                column_idx = column_idx[active_idx]
                layer = layer[active_idx]
                # A dart's 64 bits encode its rank within the layer (32), height (16) and signature position (16).
                darts = splitmix64(area_hashes + np.uint64(dart_index)).view(np.int64)
                hits = (darts >> 16 & 0xFFFF) < heights[column_idx]
                rank = np.where(
                    hits, layer << 32 | (darts >> 32 & 0xFFFFFFFF), _NO_DART
                )
                np.minimum.at(
                    min_ranks.reshape(-1),
                    set_ids[column_idx] * length + ((darts & 0xFFFF) * length >> 16),
                    rank,
                )
            unfinished = (min_ranks == _NO_DART).any(axis=1)[set_ids]
            column_hashes, heights, set_ids, stride, next_layer = (
                values[unfinished]
                for values in (
                    column_hashes,
                    heights,
                    set_ids,
                    stride,
                    next_layer + stride,
                )
            )
        return min_ranks

    def _unit_columns(self, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split the strips into unit-weight columns and return each one's hash, height (scaled by 2**16) and set id."""
        counts = np.ceil(self.weights).astype(np.int64)
        element_idx = run_indices(counts)
        level = concat_ranges(0, counts)
        salts = splitmix64(np.arange(counts.max(initial=0)) + (seed % 2**31 << 32))
        heights = np.minimum(self.weights[element_idx] - level, 1) * 2**16
        set_ids = run_indices(np.diff(self.offsets))[element_idx]
        return (
            splitmix64(self.elements[element_idx] ^ salts[level]),
            heights.astype(np.int32),
            set_ids,
        )


@dataclass(frozen=True)
class Shingling:
    """Convert texts to sets of lowercased n-grams of `words` words, each weighted by `count ** weight_power`.

    A power of 0 gives unweighted sets. A text with fewer than `words` words yields a single shingle, and a text
    with no words yields the empty set.
    """

    words: int = 5
    weight_power: float = 1.0

    def __call__(self, texts: pa.Array) -> WeightedSets:
        words, counts = split_words(pc.utf8_lower(texts))
        # Zero-pad each text so that shingles do not cross into the next one.
        starts = lengths_to_offsets(counts + self.words)
        padded = np.zeros(starts[-1] + self.words, np.uint64)
        padded[concat_ranges(starts[:-1], counts)] = _hash_words(words)
        multipliers = _hash_multipliers(self.words)
        ngram_hashes = sum(
            padded[i : starts[-1] + i] * multipliers[i] for i in range(self.words)
        )
        sizes = np.maximum(counts - self.words + 1, counts > 0)
        shingles = ngram_hashes[concat_ranges(starts[:-1], sizes)]
        offsets = lengths_to_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_run_start = np.ones(len(shingles) + 1, bool)
        is_run_start[1:-1] = shingles[1:] != shingles[:-1]
        is_run_start[offsets] = True
        run_offsets = np.flatnonzero(is_run_start)
        weights = np.diff(run_offsets).astype(np.float64) ** self.weight_power
        return WeightedSets(
            shingles[run_offsets[:-1]], weights, np.searchsorted(run_offsets, offsets)
        )


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal LSH bands and hash each one. Different bands never share a key."""
    hashed = splitmix64(signatures.reshape(-1)).reshape(
        signatures.shape
    ) * _hash_multipliers(signatures.shape[1])
    return hashed.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)


def _hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, using one pseudorandom multiplier per byte position."""
    data, offsets = to_byte_buffer(words)
    sizes = np.diff(offsets)
    terms = _hash_multipliers(sizes.max(initial=0))[concat_ranges(0, sizes)] * (
        data + np.uint64(1)
    )
    return splitmix64(np.add.reduceat(terms, offsets[:-1]))


def _hash_multipliers(count: int) -> np.ndarray:
    return splitmix64(np.arange(count)) | np.uint64(1)
