"""Tests for sequence packing: `tokenizers` parity, exactly-once token coverage, full sequences and balanced steps."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skytally.llm import jobs
from skytally.llm.byte_pairs import BytePairEncoder
from skytally.llm.packing import Tiers, pack, assemble_sequences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, records, collect_tuples

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1c",
    "\x85",
    "'s",
    "'",
    "à",
    "é",
    "1",
    "the",
    "!",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return jobs.resolve_tokenizer_path(jobs.BYTE_PAIR_FILE)


@pytest.fixture(scope="module", params=[jobs.BYTE_PAIR_FILE, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_path = jobs.resolve_tokenizer_path(request.param)
    return BytePairEncoder(tokenizer_path), Tokenizer.from_file(tokenizer_path)


def encode_texts(tokenizer_path, texts):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


def group_rows(rows, group_key, sort_key):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_key]):
        groups[row[group_key]].append(row)
    return groups


def has_contiguous_offsets(rows, offset_col):
    return [row[offset_col] for row in rows] == [
        0,
        *accumulate(row["length"] for row in rows[:-1]),
    ]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*FRAGMENTS, "z" * 1100, " " * 1100]) | st.text(max_size=3)
        ).map("".join)
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == expected


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(1, 200), max_size=80),
    st.sampled_from([(64,), (16, 32, 64), (10, 50)]),
    st.integers(1, 4),
)
def test_packs_every_token_into_full_steps_for_arbitrary_lengths(
    lengths, sizes, replicas
):
    steps = list(Tiers(sizes, replicas, slack=2).steps(lengths))
    pieces = [
        piece for _, sequences in steps for sequence in sequences for piece in sequence
    ]
    tokens = sorted(
        (document, start + offset)
        for length, document, start in pieces
        for offset in range(length)
    )
    assert tokens == [
        (document, token)
        for document, length in enumerate(lengths)
        for token in range(length)
    ]
    assert all(len(sequences) == replicas for _, sequences in steps[:-1])
    paddings = [
        (size, size - sum(piece.length for piece in sequence))
        for size, sequences in steps
        for sequence in sequences
    ]
    assert all(0 <= padding < size for size, padding in paddings)
    assert sum(
        padding for size, padding in paddings if size < max(sizes) or padding > 2
    ) < min(sizes)


def test_short_documents_stay_unsplit_in_short_tiers_and_steps_are_balanced():
    lengths = np.random.default_rng(0).lognormal(5, 1, 4000).astype(int) + 1
    steps = list(Tiers().steps(lengths.tolist()))
    assert {size for size, _ in steps} == {256, 512, 1024}
    piece_counts = Counter(
        piece.document
        for _, sequences in steps
        for sequence in sequences
        for piece in sequence
    )
    assert sum(piece_counts.values()) < 1.02 * np.ceil(lengths / 1024).sum()
    costs = [
        [sum(piece.length**2 for piece in sequence) for sequence in sequences]
        for _, sequences in steps
    ]
    assert sum(map(np.mean, costs)) > 0.97 * sum(map(max, costs))


def test_packs_sample_corpus_with_minimal_padding(spark, path):
    data_dir = get_data_dir("sf0.001")
    documents = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    expected = dict(zip(documents["doc_id"], encode_texts(path, documents["text"])))
    pieces = records(jobs.packed_pieces(spark, data_dir))
    by_document = group_rows(pieces, "doc_id", "start")
    by_sequence = group_rows(pieces, "sequence_id", "offset")
    for doc_id, ids in expected.items():
        group = by_document[doc_id]
        assert has_contiguous_offsets(group, "start") and sum(
            piece["length"] for piece in group
        ) == group[0]["doc_tokens"] == len(ids)
        for piece in group:
            assert piece["ids_crc32"] == zlib.crc32(
                np.array(ids[piece["start"] :][: piece["length"]], "<u4").tobytes()
            )
    assert all(
        has_contiguous_offsets(group, "offset") for group in by_sequence.values()
    )
    assert sum(map(len, expected.values())) > 0.995 * sum(
        group[0]["tier"] for group in by_sequence.values()
    )


def test_packing_preserves_edge_case_tokens_regardless_of_partitioning(spark, path):
    texts = EDGE_CASE_TEXTS + [generate_text(seed, seed) for seed in range(60)]
    doc_ids = [None, 1, 2, 3, 3, *range(5, len(texts))]
    documents_df = with_conflicting_columns(
        make_corpus_df(spark, texts, doc_id=doc_ids), "pool", "ids", "start"
    )
    packed_df, repacked_df = (
        pack(df, path, 0, pool_bytes=100_000)
        for df in (documents_df, documents_df.repartition(3))
    )
    assert sorted(collect_tuples(packed_df), key=str) == sorted(
        collect_tuples(repacked_df), key=str
    )
    sequences = records(assemble_sequences(packed_df))
    assert all(
        len(row["ids"]) == 4 * sum(row["lengths"]) <= 4 * row["tier"]
        for row in sequences
    )
    actual_ids = np.frombuffer(b"".join(row["ids"] for row in sequences), "<u4")
    assert Counter(actual_ids.tolist()) == Counter(
        token for ids in encode_texts(path, texts) for token in ids
    )


def test_empty_input(spark, path):
    assert pack(make_corpus_df(spark, []), path, 0).isEmpty()
