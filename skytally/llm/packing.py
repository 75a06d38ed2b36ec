"""Pack documents into training sequences of several context sizes, grouped into load-balanced steps.

The method follows Yao et al., "Hierarchical Balance Packing" (2025): short documents train in short windows,
where attention is cheap, and the sequences of one optimizer step cost about the same, which avoids stragglers.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from skytally.llm.batches import limit_arrow_batch_size
from skytally.llm.byte_pairs import BytePairEncoder
from skytally.llm.columns import text_or_empty

_PLACEMENT_COLUMNS = (
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "tier",
    "step_id",
    "replica",
)

# Per-row overhead added to the text size, so that a pool of empty documents is bounded too.
_ROW_BYTES = 128

_length = attrgetter("length")


class Piece(NamedTuple):
    """A contiguous token span from one document in a pool."""

    length: int
    document: int
    start: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first `length` tokens and the remainder."""
        return Piece(length, self.document, self.start), Piece(
            self.length - length, self.document, self.start + length
        )


Window = list[Piece]


@dataclass(frozen=True)
class Tiers:
    """Packing configuration: the context `sizes` and the number of `replicas`, each taking one sequence per step.

    A window of the largest size may leave up to `slack` tokens unused rather than split a document to fill them.
    """

    sizes: Sequence[int] = (256, 512, 1024)
    replicas: int = 8
    slack: int = 4

    def __post_init__(self):
        if not self.sizes or min(self.sizes) < 1 or self.replicas < 1:
            raise ValueError(
                "packing needs positive context sizes and at least one replica"
            )

    def steps(self, lengths: Sequence[int]) -> Iterator[tuple[int, list[Window]]]:
        """Yield the context size and windows of each training step, given the document lengths.

        Each piece belongs to the smallest tier it fits in. Tiers are processed largest first: windows start with the
        tier's own pieces and are filled with shorter ones. A tier emits only full steps and passes the rest to the next.
        Windows are grouped into steps in order of attention cost, the sum of their pieces' squared lengths.
        """
        sizes = sorted(set(self.sizes), reverse=True)
        pieces = [
            Piece(length, doc_index, 0) for doc_index, length in enumerate(lengths)
        ]
        remaining_tokens = sum(lengths)
        for size, next_size in zip(sizes, [*sizes[1:], 0]):
            pieces, windows = (
                sorted(part for piece in pieces for part in _split_to_fit(piece, size)),
                [],
            )
            while pieces:
                should_start_step = pieces[-1].length > next_size and (
                    remaining_tokens >= size * self.replicas or not next_size
                )
                if len(windows) % self.replicas == 0 and not should_start_step:
                    break
                windows.append(
                    _fill_window(
                        pieces,
                        size,
                        self.slack if next_size and size == sizes[0] else 0,
                    )
                )
                remaining_tokens -= sum(map(_length, windows[-1]))
            windows.sort(
                key=lambda window: sum(piece.length**2 for piece in window),
                reverse=True,
            )
            for start in range(0, len(windows), self.replicas):
                yield size, windows[start : start + self.replicas]


def pack(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    tiers: Tiers = Tiers(),
    pool_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its `ids` as little-endian 32-bit integers.

    A document consists of its text's tokens followed by `eos_id`, `doc_tokens` in total. A piece covers `length`
    tokens from `start` and is placed at `offset` in a sequence of `tier` tokens, assigned to one `replica` in a step.
    Every token is in exactly one piece. Sequence and step ids are unique but not consecutive.

    Documents are hash-partitioned into pools of about `pool_bytes`, which mixes sources and duplicates, and each pool
    is tokenized and packed independently. The result does not depend on the input partitioning. A pool ends with at
    most one partial step, and its unused capacity, excluding slack, is less than the smallest context size.

    A null or empty text encodes to just `eos_id`. Each row is a document, even if it is a duplicate or has a null
    `doc_id`, and length ties are broken by `doc_id`. Other columns are ignored, and empty input returns no rows.
    """
    limit_arrow_batch_size(documents.sparkSession)
    encoder = BytePairEncoder(tokenizer_path)
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    total_bytes = (
        texts.agg(F.sum(octet_length("text").cast("bigint") + _ROW_BYTES)).first()[0]
        or 0
    )
    pooled = texts.withColumn(
        "pool", pmod(xxhash64("doc_id", "text"), total_bytes // pool_bytes + 1)
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids, offsets = encoder.encode(pool["text"].combine_chunks())
        ids, offsets = np.insert(ids, offsets[1:], eos_id).astype(
            "<u4", copy=False
        ), offsets + np.arange(len(offsets))
        placements = _compute_placements(
            tiers, np.diff(offsets).tolist(), first_id=pool["pool"][0].as_py() << 32
        )
        doc_indices, *placement_columns = np.array(list(placements), np.int64).T
        starts, lengths = placement_columns[:2]
        packed_ids = (
            ids[start : start + length].tobytes()
            for start, length in zip(offsets[doc_indices] + starts, lengths)
        )
        columns = [
            pool["doc_id"].take(doc_indices),
            *placement_columns,
            pa.array(packed_ids, pa.binary(), size=len(doc_indices)),
        ]
        return pa.table(columns, ["doc_id", *_PLACEMENT_COLUMNS, "ids"])

    schema = ", ".join(
        [
            f"doc_id {texts.dtypes[0][1]}",
            *(f"{name} bigint" for name in _PLACEMENT_COLUMNS),
            "ids binary",
        ]
    )
    return pooled.groupBy("pool").applyInArrow(pack_pool, schema)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack` output into one row per sequence, with unpadded `ids` and the `lengths` for an attention mask."""
    parts = col("parts")
    concatenated_ids = aggregate(
        parts["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id", "tier", "step_id", "replica")
        .agg(sort_array(collect_list(struct("offset", "length", "ids"))).alias("parts"))
        .withColumns({"lengths": parts["length"], "ids": concatenated_ids})
        .drop("parts")
    )


def _compute_placements(
    tiers: Tiers, lengths: list[int], first_id: int
) -> Iterator[tuple[int, ...]]:
    """Yield the document index followed by the `_PLACEMENT_COLUMNS` values for each piece in a pool."""
    sequence_id = first_id
    for step_id, (size, windows) in enumerate(tiers.steps(lengths), first_id):
        for replica, window in enumerate(windows):
            offset = 0
            for length, doc_index, start in window:
                yield doc_index, start, length, lengths[
                    doc_index
                ], sequence_id, offset, size, step_id, replica
                offset += length
            sequence_id += 1


def _split_to_fit(piece: Piece, size: int) -> Iterator[Piece]:
    while piece.length > size:
        head, piece = piece.cut(size)
        yield head
    yield piece


def _fill_window(pieces: list[Piece], size: int, slack: int) -> Window:
    """Fill a window from sorted pieces, taking whole pieces while any fit and then a prefix of the longest."""
    window, free_space = [], size
    while pieces and (free_space > slack or free_space >= pieces[0].length):
        if free_space >= pieces[0].length:
            piece = pieces.pop(_find_best_fit(pieces, free_space))
        else:
            piece, remainder = pieces.pop().cut(free_space)
            insort(pieces, remainder)
        window.append(piece)
        free_space -= piece.length
    return window


def _find_best_fit(pieces: Sequence[Piece], free_space: int) -> int:
    """Return the index of the longest piece that fits, preferring an exact-fit pair if it would leave unusable space."""
    longest_index = index = bisect_right(pieces, free_space, key=_length) - 1
    if 0 < free_space - pieces[longest_index].length < pieces[0].length:
        while index > 0 and 2 * pieces[index].length >= free_space:
            complement_index = bisect_left(
                pieces, free_space - pieces[index].length, key=_length
            )
            if (
                complement_index < index
                and pieces[complement_index].length + pieces[index].length == free_space
            ):
                return index
            index = bisect_left(pieces, pieces[index].length, key=_length) - 1
    return longest_index
