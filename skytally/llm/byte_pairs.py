"""Batch text encoding using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from skytally.llm.batches import (
    to_byte_buffer,
    split_distinct_chunks,
    lengths_to_offsets,
    concat_ranges,
)

# The pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A match never extends from non-whitespace into a following space, so texts can safely be split at any space that
# does not follow whitespace. These are the possible final bytes of a UTF-8 whitespace character.
_WHITESPACE_END_BYTES = bytes(
    {chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()}
)

# Chunk size in bytes above which `tokenizers` is faster than `tiktoken`.
_LONG_CHUNK_THRESHOLD = 1024


class BytePairEncoder:
    """Batch encoder that produces the same ids as `Tokenizer.encode` with `add_special_tokens=False`.

    For a plain byte-level BPE, each distinct word in a batch is encoded once by `tiktoken` using the file's
    vocabulary, which is about ten times as fast. Other tokenizers fall back to encoding whole texts. The file is
    read when the encoder is constructed, so it does not need to be distributed to executors.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._ranks = _ranks(config) if _is_plain_byte_level(config) else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Null texts produce no tokens."""
        if self._ranks is None:
            ids = [self._encode_whole(text or "") for text in texts.to_pylist()]
            return np.concatenate([np.empty(0, np.uint32), *ids]), lengths_to_offsets(
                [len(part) for part in ids]
            )
        chunks, chunk_indices, offsets = split_distinct_chunks(
            texts, _WHITESPACE_END_BYTES
        )
        ids = self._encode_chunks(chunks).take(chunk_indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]

    def _encode_chunks(self, chunks: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each chunk."""
        data, offsets = to_byte_buffer(chunks)
        sizes = np.diff(offsets)
        # Chunks with a leading space and no trailing whitespace never merge with each other, so encode them in one call.
        ends_in_whitespace = np.isin(data[offsets[1:] - 1], list(_WHITESPACE_END_BYTES))
        batchable = (
            (data[offsets[:-1]] == ord(" "))
            & ~ends_in_whitespace
            & (sizes <= _LONG_CHUNK_THRESHOLD)
        )
        batched_ids = self._merge(
            to_byte_buffer(chunks.filter(batchable))[0].tobytes().decode()
        )
        unbatched_ids = [
            (
                self._merge(chunk)
                if len(chunk) <= _LONG_CHUNK_THRESHOLD
                else self._encode_whole(chunk)
            )
            for chunk in chunks.filter(~batchable).to_pylist()
        ]
        starts, counts = np.empty((2, len(chunks)), np.int64)
        bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[batched_ids]),
            lengths_to_offsets(sizes[batchable]),
        )
        starts[batchable], counts[batchable] = bounds[:-1], np.diff(bounds)
        bounds = len(batched_ids) + lengths_to_offsets(
            [len(ids) for ids in unbatched_ids]
        )
        starts[~batchable], counts[~batchable] = bounds[:-1], np.diff(bounds)
        ids = np.concatenate([batched_ids, *unbatched_ids])[
            concat_ranges(starts, counts)
        ]
        return pa.LargeListArray.from_arrays(lengths_to_offsets(counts), ids)

    def _merge(self, text: str) -> np.ndarray:
        return self._merger.encode_to_numpy(
            text, allowed_special="all", disallowed_special=()
        )

    def _encode_whole(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "own",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._added,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        tokens = self._ranks | {
            text.encode(): token_id for text, token_id in self._added.items()
        }
        sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        sizes[list(tokens.values())] = list(map(len, tokens))
        return sizes


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer only applies the standard split pattern, then byte-level merges in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(" " in token["content"] for token in config["added_tokens"]),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return (
        merged_ids == sorted(merged_ids)
        and len(model["vocab"]) >= len(merged_ids) + 256
    )


def _ranks(config: dict) -> dict[bytes, int]:
    """Map token bytes to ids. The file stores printable bytes as is and the rest as code points starting at U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    to_bytes = {0x100 + index: byte for index, byte in enumerate(remapped_bytes)}
    added = {token["content"] for token in config["added_tokens"]}
    vocab = config["model"]["vocab"].items()
    return {
        token.translate(to_bytes).encode("latin-1"): token_id
        for token, token_id in vocab
        if token not in added
    }
