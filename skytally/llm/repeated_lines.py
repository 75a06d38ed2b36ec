"""Deduplicate lines shared by many documents, using two Bloom filters to prefilter the exact count."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    call_function,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    replace,
    sequence,
    shiftright,
    size,
    split,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from skytally.llm.batches import run_starts
from skytally.llm.columns import (
    WHITESPACE,
    digest,
    evaluate_once,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from skytally.operators.lookup import Lookup
from skytally.workspace import materialize

# These are blocked Bloom filters: a key sets one bit in each quarter of one 64-bit word. At four lines per word,
# the false positive rate for unique lines is about 1 in 200.
_LINES_PER_WORD = 4
_QUARTER_BIT_OFFSETS = (0, 16, 32, 48)

_FILTER_SCHEMA = "word bigint, once bigint, twice bigint"
_BATCHES_PER_MERGE = 200
_DOCUMENT_KEYS = ["doc_id", "text_hash"]


def drop_repeated_lines(
    documents: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    keep_in: Literal["first", "last"] = "first",
) -> DataFrame:
    """Remove cross-document duplicate lines from `text`, and add `n_lines` (before removal) and `n_dropped`.

    A line's deduplication key is the line with whitespace trimmed and ASCII letters lowercased. A key of at least
    `min_length` code points that appears in at least `min_documents` documents is kept only in the first or last
    of them by `doc_id`, which retains all its occurrences. The Bloom filters only select which lines are counted.
    They have no false negatives, so the result is exact.

    A null or empty text counts as one empty line and is left unchanged. All input rows are returned. Rows sharing a
    `doc_id` count as one document, and rows with a null `doc_id` are neither counted nor changed. Other columns pass
    through, except that existing `n_lines` and `n_dropped` columns are overwritten.
    """
    if min_documents < 2:
        raise ValueError("a repeat takes at least two documents")
    candidates = materialize(find_candidate_repeats(documents, min_length))
    doc_counts = candidates.groupBy("key").agg(
        count_distinct("doc_id").alias("holders"),
        {"first": F.min, "last": F.max}[keep_in]("doc_id").alias("keeper"),
    )
    duplicate_keys = Lookup(
        doc_counts.filter(col("holders") >= min_documents).drop("holders"), ["key"]
    )
    lines_to_drop = (
        duplicate_keys.join(candidates, "semi", col("doc_id") != col("keeper"))
        .groupBy(*_DOCUMENT_KEYS)
        .agg(collect_set("line_no").alias("dropped"))
    )
    wrapped = wrap_rows(documents, doc_id=col("doc_id"), text_hash=xxhash64("text"))
    text = col("row.text")
    dropped = col("dropped")
    cleaned = (
        Lookup(lines_to_drop, _DOCUMENT_KEYS)
        .join(wrapped)
        .withColumns(
            {
                "text": when(dropped.isNull(), text).otherwise(
                    _remove_lines(text, dropped)
                ),
                "n_lines": _count_lines(coalesce(text, lit(""))),
                "n_dropped": coalesce(array_size(dropped), lit(0)).cast("bigint"),
            }
        )
    )
    return unwrap_rows(cleaned, "text", "n_lines", "n_dropped")


def find_candidate_repeats(documents: DataFrame, min_length: int) -> DataFrame:
    """Return the lines that match the seen-twice Bloom filter, each with the SHA-256 of its key.

    Each task builds partial filters from its own lines. These are repartitioned by word index and merged, so no
    executor holds the full seen-once filter, and only seen-twice words that can match are kept. Those words are
    broadcast if there are few enough. Otherwise the lines are shuffled for the join, as digests and never as text.
    """
    total_lines = documents.agg(F.sum(_count_lines(text_or_empty()))).first()[0] or 0
    trimmed_line = btrim("raw_line", lit(WHITESPACE))
    lines = (
        documents.filter(col("doc_id").isNotNull())
        .select("doc_id", xxhash64("text").alias("text_hash"), "text")
        .select(
            *_DOCUMENT_KEYS,
            posexplode(split("text", "\n")).alias("line_no", "raw_line"),
        )
        .select(*_DOCUMENT_KEYS, "line_no", trimmed_line.alias("line"))
        .filter(length(substring("line", 1, min_length)) == min_length)
        # Full lowercasing is much faster than ASCII-only lowercasing, and equal keys still get equal hashes.
        .withColumn("hash", xxhash64(lower("line")))
        .withColumns(
            {
                "word": pmod("hash", total_lines // _LINES_PER_WORD + 1),
                "bits": _bloom_mask(xxhash64("hash")),
            }
        )
    )
    bloom_filters = (
        lines.select(
            "word", col("bits").alias("once"), lit(0).cast("bigint").alias("twice")
        )
        .mapInArrow(_merge_filter_words, _FILTER_SCHEMA)
        .repartition("word")
        .mapInArrow(_merge_filter_words, _FILTER_SCHEMA)
    )
    can_match = reduce(
        Column.__and__,
        (
            shiftright("twice", offset).bitwiseAND(0xFFFF) != 0
            for offset in _QUARTER_BIT_OFFSETS
        ),
    )
    seen_twice = Lookup(
        bloom_filters.filter(can_match).select("word", "twice"), ["word"]
    )

    def probe_filter(df: DataFrame) -> DataFrame:
        return seen_twice.join(
            df, "inner", col("twice").bitwiseAND(col("bits")) == col("bits")
        )

    def add_dedup_key(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "key", digest(translate("line", ascii_uppercase, ascii_lowercase))
        )

    candidates = (
        add_dedup_key(probe_filter(lines))
        if seen_twice.is_broadcast
        else probe_filter(add_dedup_key(lines))
    )
    return candidates.select(*_DOCUMENT_KEYS, "line_no", "key")


def _count_lines(text: Column) -> Column:
    return (octet_length(text) - octet_length(replace(text, lit("\n"))) + 1).cast(
        "bigint"
    )


def _bloom_mask(hash_value: Column) -> Column:
    """Build a 64-bit mask with one bit set in each 16-bit quarter."""
    bit_positions = (
        shiftright(hash_value, offset).bitwiseAND(15).cast("int") + offset
        for offset in _QUARTER_BIT_OFFSETS
    )
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", expr("1L"), bit) for bit in bit_positions),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), size(lines) - 1), line_numbers),
            lambda i: lines[i],
        )

    return array_join(evaluate_once(split(text, "\n"), filter_lines), "\n")


def _merge_filter_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge partial Bloom filters. A bit is seen twice if one partial saw it twice or two partials saw it once."""
    merged: list[pa.RecordBatch] = []
    while new_batches := list(islice(batches, _BATCHES_PER_MERGE)):
        partials = pa.Table.from_batches(merged + new_batches).sort_by("word")
        word_indices, seen_once, seen_twice = (
            column.to_numpy().copy() for column in partials.columns
        )
        # Merge rows at strides of 1, 2, 4... until the first row of each word holds the combined result.
        stride = 1
        while len(
            rows := np.flatnonzero(word_indices[:-stride] == word_indices[stride:])
        ):
            seen_twice[rows] |= seen_twice[rows + stride] | (
                seen_once[rows] & seen_once[rows + stride]
            )
            seen_once[rows] |= seen_once[rows + stride]
            stride *= 2
        starts = run_starts(word_indices)
        merged = [
            pa.record_batch(
                [word_indices[starts], seen_once[starts], seen_twice[starts]],
                partials.schema,
            )
        ]
    yield from merged
