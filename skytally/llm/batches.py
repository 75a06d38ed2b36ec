"""NumPy and Arrow helpers for vectorized processing of concatenated texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Bytes of text a task processes at a time. Kept small because intermediate arrays are tens of times larger.
SLICE_BYTES = 2 * 2**20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about `SLICE_BYTES`, unless the session already configures a limit.

    Several copies of each batch are held off-heap, so the default size costs about 300 MB per executor core.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, SLICE_BYTES)


def slice_by_bytes(
    *columns: pa.Array, most_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split text columns into row slices of about `most_bytes` each. An oversized text is never split."""
    sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        for column in columns
    )
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // most_bytes)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by integer keys so that no group spans two batches. Group sizes must be bounded."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group = group_slices(combined, keys)[-1]
        yield combined[: last_group.start]
        pending = [combined[last_group]]
    yield from pending


def group_slices(batch: pa.RecordBatch, keys: Sequence[str]) -> list[slice]:
    """Return a slice for each run of consecutive rows with equal integer keys."""
    starts = run_starts(*(batch[key].to_numpy() for key in keys))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(batch)])
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 output function."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and its offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return the flattened words and the word count of each text."""
    word_lists = pc.utf8_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    counts = np.diff(lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()])
    return words if is_word.all() else words.filter(is_word), counts


def split_distinct_chunks(
    texts: pa.Array, never_after: bytes
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts before each space not preceded by a byte in `never_after`, and dictionary-encode the chunks.

    Returns the distinct chunks, the dictionary index of each chunk occurrence, and each text's offset into those
    indices. This lets tokenizers process each distinct chunk only once.
    """
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.append(data == ord(" "), True)
    space_indices = np.flatnonzero(is_boundary[:-1])
    is_boundary[space_indices] = ~np.isin(np.arange(256), list(never_after))[
        data[space_indices - 1]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = from_byte_buffer(data, boundaries).dictionary_encode()
    return (
        chunks.dictionary.cast(pa.large_string()),
        chunks.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )
