"""SentencePiece encoding by sampling distinct segmentations, and decoding.

Adding Gumbel noise to the log probability of every segmentation and taking the top k samples them without
replacement (Kool, van Hoof and Welling, "Stochastic beams and where to find them", 2019). The noise is drawn
top-down, for whole sets of paths at once, so an A* search finds those k without enumerating the rest (Maddison,
Tarlow and Minka, "A* sampling", 2014).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from skytally.llm.batches import limit_arrow_batch_size, slice_by_bytes
from skytally.llm.columns import text_or_empty
from skytally.llm.lattice import Lattice, Vocabulary

_SAMPLE_SCHEMA = "sample int, ids array<int>, log_probability double, perturbed double, log_inclusion double, round_trip boolean"


def sample_segmentations(
    documents: DataFrame,
    model_path: str,
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
    key_col: str = "doc_id",
) -> DataFrame:
    """Draw `samples` distinct segmentations of each full `text`, or all of them if fewer exist.

    Each row has `key_col`, a zero-based `sample` index, the token `ids`, and the `log_probability` among the
    text's segmentations. A smaller `alpha` makes that distribution more uniform. `log_inclusion` is the log
    probability of exceeding the highest unsampled `perturbed` score, so probability divided by inclusion is an
    unbiased weight. `round_trip` indicates whether decoding the ids reproduces the text. It is false when the model's
    normalisation changes the text, for example by turning the character ▁ into a space.

    A row's samples depend only on its key, its text and `seed`, so task retries and duplicate rows give the same
    samples, and no shuffle is needed. A null or empty text yields one sample with no ids. A null key is treated like
    any other key. Other columns are ignored, and empty input returns no rows.
    """
    if samples < 1 or alpha < 0:
        raise ValueError(
            "sampling needs at least one sample and an alpha of at least 0"
        )
    limit_arrow_batch_size(documents.sparkSession)
    vocabulary = Vocabulary(model_path)
    texts = documents.select(
        col(key_col).alias("key"),
        xxhash64(lit(seed), key_col).alias("seed"),
        text_or_empty().alias("text"),
    )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                yield _sample_batch(batch[row_slice], vocabulary, samples, alpha)

    return texts.mapInArrow(
        sample_partition, f"key {texts.dtypes[0][1]}, {_SAMPLE_SCHEMA}"
    ).withColumnRenamed("key", key_col)


def decode(
    df: DataFrame, model_path: str, ids_col: str = "ids", output_col: str = "text"
) -> DataFrame:
    """Decode the token ids in `ids_col` into `output_col`, overwriting any existing column of that name.

    Control ids are skipped, and invalid UTF-8 bytes decode to U+FFFD. The result is null if the array is null, or
    contains a null or an out-of-vocabulary id.
    """
    limit_arrow_batch_size(df.sparkSession)
    vocabulary = Vocabulary(model_path)

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return df.withColumn(output_col, decode_ids(ids_col))


@dataclass(frozen=True)
class _Sample:
    """A sampled path, its perturbed score, and the log probability of each of its suffixes."""

    edges: np.ndarray
    perturbed: float
    log_rest: np.ndarray


@dataclass(order=True)
class _Region:
    """The paths that share a sample's first `depth` edges and then take `edge`, or diverge anywhere later if it is None.

    `cost` is the negative of their highest perturbed score, which makes it a perfect A* heuristic.
    """

    cost: float
    sample: _Sample = field(compare=False)
    depth: int = field(compare=False)
    edge: int | None = field(compare=False)


class _AStarSearch:
    """A* search for one text. It finds the prefix of the next best path, which the lattice then completes."""

    def __init__(self, lattice: Lattice, seed: int):
        self.samples: list[_Sample] = []
        self.random = Random(seed % 2**64)
        self._lattice = lattice
        self._agenda: list[_Region] = []
        self._score, self._depth = self._gumbel(0.0), 0

    def next_beginning(self) -> np.ndarray | None:
        """Return the edge prefix of the best unsampled path, or None if all paths have been sampled."""
        if not self.samples:
            return np.empty(0, np.int32)
        while self._agenda:
            region = heappop(self._agenda)
            if region.edge is not None:
                self._score, self._depth = -region.cost, region.depth + 1
                return np.append(
                    region.sample.edges[: region.depth], np.int32(region.edge)
                )
            self._split(region)
        return None

    def accept(self, edges: np.ndarray) -> None:
        """Record the completed path as a sample, and enqueue the other paths that share its prefix."""
        suffix_log_probs = np.zeros(len(edges) + 1)
        np.cumsum(
            self._lattice.log_chance[edges[::-1]], out=suffix_log_probs[:-1][::-1]
        )
        sample = _Sample(edges, self._score, suffix_log_probs)
        self.samples.append(sample)
        if (log_mass := _log_divergence_probability(sample, self._depth)) is not None:
            cost = float(np.logaddexp(-self._score, -self._gumbel(log_mass)))
            heappush(self._agenda, _Region(cost, sample, self._depth, None))

    def threshold(self) -> float:
        """Return the highest perturbed score among the unsampled paths."""
        return -self._agenda[0].cost if self._agenda else -math.inf

    def _split(self, region: _Region) -> None:
        """Split a region on its next edge, shifting the noise so that the best subregion inherits the parent's score."""
        sample, depth = region.sample, region.depth
        prefix_log_prob = float(sample.log_rest[0] - sample.log_rest[depth])
        siblings = self._lattice.siblings(int(sample.edges[depth]))
        subregions = [
            (
                self._gumbel(prefix_log_prob + float(self._lattice.log_chance[edge])),
                depth,
                edge,
            )
            for edge in siblings
        ]
        if (log_mass := _log_divergence_probability(sample, depth + 1)) is not None:
            subregions.append((self._gumbel(log_mass), depth + 1, None))
        max_score = max(score for score, _, _ in subregions)
        for score, subregion_depth, edge in subregions:
            log_gap = (
                -score + math.log(-math.expm1(score - max_score))
                if score < max_score
                else -math.inf
            )
            heappush(
                self._agenda,
                _Region(
                    float(np.logaddexp(region.cost, log_gap)),
                    sample,
                    subregion_depth,
                    edge,
                ),
            )

    def _gumbel(self, location: float) -> float:
        return location - math.log(self.random.expovariate(1.0) or math.ulp(0.0))


def _log_divergence_probability(sample: _Sample, depth: int) -> float | None:
    """Return the log probability of following a sample for `depth` edges and diverging later, or None if impossible."""
    suffix_log_prob = float(sample.log_rest[depth])
    return (
        float(sample.log_rest[0])
        - suffix_log_prob
        + math.log(-math.expm1(suffix_log_prob))
        if suffix_log_prob < 0
        else None
    )


def _sample_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, num_samples: int, alpha: float
) -> pa.RecordBatch:
    lattice = Lattice(
        vocabulary,
        [vocabulary.normalise(text) for text in batch["text"].to_pylist()],
        alpha,
    )
    searches = [_AStarSearch(lattice, seed) for seed in batch["seed"].to_pylist()]
    for _ in range(num_samples):
        prefixes = [search.next_beginning() for search in searches]
        seeds = np.array([search.random.getrandbits(62) for search in searches])
        for search, path in zip(searches, lattice.completed(prefixes, seeds)):
            if path is not None:
                search.accept(path)

    row_indices, sample_indices, samples = zip(
        *(
            (row, sample_index, sample)
            for row, search in enumerate(searches)
            for sample_index, sample in enumerate(search.samples)
        )
    )
    ids = lattice.ids([sample.edges for sample in samples])
    log_probability = np.array([sample.log_rest[0] for sample in samples])
    margin = log_probability - np.array(
        [searches[row].threshold() for row in row_indices]
    )
    # The probability is 1 - exp(-exp(margin)). For long texts it underflows, but equals exp(margin) to machine precision.
    log_inclusion = np.where(
        margin < -40, margin, np.log(-np.expm1(-np.exp(np.clip(margin, -40, 40))))
    )
    return pa.record_batch(
        {
            "key": batch["key"].take(list(row_indices)),
            "sample": pa.array(sample_indices, pa.int32()),
            "ids": ids,
            "log_probability": log_probability,
            "perturbed": [sample.perturbed for sample in samples],
            "log_inclusion": log_inclusion,
            "round_trip": pc.equal(
                vocabulary.decode(ids), batch["text"].take(list(row_indices))
            ),
        }
    )
