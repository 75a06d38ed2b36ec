"""SentencePiece segmentation lattice: all possible segmentations of a batch of texts and their probabilities."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from skytally.llm.batches import (
    to_byte_buffer,
    split_distinct_chunks,
    splitmix64,
    lengths_to_offsets,
    run_indices,
    concat_ranges,
)

# SentencePiece's whitespace marker and its decoded form of the unknown piece.
_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "

_NUM_CODE_POINTS = 0x110000

# Probabilities are summed as fixed-point integers on this scale, so a text's samples are independent of its batch.
_CERTAIN = 2**31 - 1


class Vocabulary:
    """The vocabulary of a SentencePiece model. The file is read at construction, so executors do not need a copy.

    Unigram model scores are log probabilities. BPE models only provide ranks, which are converted to probabilities
    using Zipf's law.
    """

    def __init__(self, path: str):
        self._processor = model = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        piece_ids = range(model.get_piece_size())
        self._byte_ids = {
            int(model.id_to_piece(i)[1:-1], 16): i
            for i in piece_ids
            if model.is_byte(i)
        }
        pieces = {
            i: model.id_to_piece(i).replace(_SPACE_MARK, " ")
            for i in piece_ids
            if not (
                model.is_byte(i)
                or model.is_control(i)
                or model.is_unknown(i)
                or model.is_unused(i)
            )
        }
        if any(" " in piece.lstrip(" ") for piece in pieces.values()):
            raise ValueError("pieces that reach across words are not supported")

        scores = np.array([model.get_score(i) for i in pieces])
        if (scores == np.round(scores)).all():
            inverse_ranks = 1 / np.arange(1, len(pieces) + 1)
            scores = np.log(inverse_ranks / inverse_ranks.sum())
        self.log_chances = np.full(len(piece_ids), scores.min())
        self.log_chances[list(pieces)] = scores

        piece_bytes = {i: piece.encode() for i, piece in pieces.items()} | {
            model.unk_id(): _UNKNOWN_TEXT.encode()
        }
        piece_bytes |= {i: bytes([byte]) for byte, i in self._byte_ids.items()}
        self._written = pa.array(
            [piece_bytes.get(i, b"") for i in piece_ids], pa.large_binary()
        )
        self._prefix = self.normalise("a").removesuffix("a")

        # Build a trie of the pieces. State 0 is the root, and the n-th transition leads to state n + 1.
        transitions: dict[int, int] = {}
        terminal_states = {}
        for i, piece in pieces.items():
            state = 0
            for character in piece:
                state = transitions.setdefault(
                    state * _NUM_CODE_POINTS + ord(character), len(transitions) + 1
                )
            terminal_states[state] = i
        self._transitions = pd.Index(list(transitions))
        self.piece_of_state = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_of_state[list(terminal_states)] = list(terminal_states.values())

    def normalise(self, text: str | None) -> str:
        """Apply the model's normalisation, using plain spaces instead of the whitespace marker."""
        return self._processor.normalize(text or "").replace(_SPACE_MARK, " ")

    def extended(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Advance each trie state by one character, returning 0 where no piece has that prefix."""
        return (
            self._transitions.get_indexer(states * _NUM_CODE_POINTS + code_points) + 1
        )

    def fallback(self, code_point: int) -> list[int]:
        """Return the byte ids of an out-of-vocabulary character, or the unknown id if there is no byte fallback."""
        if not self._byte_ids:
            return [self._processor.unk_id()]
        return [self._byte_ids[byte] for byte in chr(code_point).encode()]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Return null if the list is null or contains a null or out-of-range id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(self._written))
        data, offsets = to_byte_buffer(self._written.take(flat_ids * is_known))
        row_offsets = lengths_to_offsets(lengths)
        is_valid = np.array(ids.is_valid())
        is_valid[
            np.searchsorted(row_offsets, np.flatnonzero(~is_known), "right") - 1
        ] = False
        texts = (
            str(part, "utf-8", "replace")
            for part in np.split(data, offsets[row_offsets[1:]])[:-1]
        )
        return pa.array(
            [text.removeprefix(self._prefix) for text in texts],
            pa.string(),
            mask=~is_valid,
        )


class Lattice:
    """Segmentation lattice of normalised texts. A path's weight is its pieces' joint probability to the power `alpha`.

    Pieces never cross word boundaries, so a text's lattice is the concatenation of its word lattices, which are built
    once per distinct word. A node is a word and its number of remaining characters. An edge is a piece, and
    `log_chance` is its log probability from its source node, conditional on reaching the end of the word.
    """

    def __init__(self, vocabulary: Vocabulary, texts: Sequence[str], alpha: float):
        self._vocabulary = vocabulary
        words, word_ids, word_offsets = split_distinct_chunks(
            pa.array(texts, pa.large_string()), never_after=b" "
        )
        word_lengths = pc.utf8_length(words).to_numpy()
        longest_first = np.argsort(-word_lengths, kind="stable")
        # Level n has a node for each word of at least n characters. Those words sort first, so they are contiguous.
        level_sizes = np.cumsum(np.bincount(word_lengths, minlength=1)[::-1])[::-1]
        self._level_starts = lengths_to_offsets(level_sizes)
        self._word = np.argsort(longest_first)[word_ids]
        self._bounds = lengths_to_offsets(word_lengths[word_ids])
        self._text_of_word, self._text_bounds = (
            run_indices(np.diff(word_offsets)),
            self._bounds[word_offsets],
        )

        code_points = np.frombuffer(
            str(to_byte_buffer(words)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        level = run_indices(level_sizes)
        word = concat_ranges(0, level_sizes)
        pos = np.cumsum(word_lengths)[longest_first][word] - level
        self._source, self._length, self._symbol = _build_edges(
            vocabulary, code_points, pos, level
        )
        self._target = (
            self._level_starts[level[self._source] - self._length] + word[self._source]
        ).astype(np.int32)
        self._first = lengths_to_offsets(
            np.bincount(self._source, minlength=len(level))
        )
        # Out-of-vocabulary characters get the weight of the rarest piece.
        log_weights = alpha * np.append(
            vocabulary.log_chances, vocabulary.log_chances.min()
        )
        self.log_chance = self._log_chances(log_weights[np.maximum(self._symbol, -1)])
        self._reached = self._cumulative_chances()

    def siblings(self, edge: int) -> list[int]:
        """Return the other edges with the same source node."""
        node = self._source[edge]
        return [
            other
            for other in range(self._first[node], self._first[node + 1])
            if other != edge
        ]

    def completed(
        self, prefixes: Sequence[np.ndarray | None], seeds: np.ndarray
    ) -> list[np.ndarray | None]:
        """Complete each text's path prefix, a list of edges, by random sampling. Vectorised across all words."""
        starts = self._text_bounds[:-1]
        ends = self._text_bounds[1:]
        prefix_ends = np.array(
            [
                end if edges is None else start + self._length[edges].sum()
                for edges, start, end in zip(prefixes, starts, ends)
            ]
        )
        pos = np.maximum(self._bounds[:-1], prefix_ends[self._text_of_word])
        words = np.flatnonzero(pos < self._bounds[1:])
        pos = pos[words]
        base_seed = (seeds - starts)[self._text_of_word[words]]
        node = self._level_starts[self._bounds[1:][words] - pos] + self._word[words]
        sampled_edges = np.full(ends[-1], -1, np.int32)
        while len(node):
            edge = self._first[node]
            draw = (splitmix64(base_seed + pos) >> 33).astype(np.int32)
            pending = np.flatnonzero(draw > self._reached[edge])
            while len(pending):
                edge[pending] += 1
                pending = pending[draw[pending] > self._reached[edge[pending]]]
            sampled_edges[pos] = edge
            node = self._target[edge]
            active = np.flatnonzero(node >= self._level_starts[1])
            node = node[active]
            pos = pos[active] + self._length[edge[active]]
            base_seed = base_seed[active]
        edge_positions = np.flatnonzero(sampled_edges >= 0)
        suffixes = np.split(
            sampled_edges[edge_positions], np.searchsorted(edge_positions, ends[:-1])
        )
        return [
            None if edges is None else np.concatenate([edges, suffix])
            for edges, suffix in zip(prefixes, suffixes)
        ]

    def ids(self, paths: Sequence[np.ndarray]) -> pa.ListArray:
        """Return the piece ids along each path."""
        symbols = self._symbol[np.concatenate(paths)]
        offsets = lengths_to_offsets([len(path) for path in paths])
        oov_positions = np.flatnonzero(symbols < 0)
        oov_chars, inverse = np.unique(~symbols[oov_positions], return_inverse=True)
        fallback_ids = pa.array(
            map(self._vocabulary.fallback, oov_chars.tolist()), pa.list_(pa.int32())
        ).take(inverse)
        values = fallback_ids.values.to_numpy()
        starts = fallback_ids.offsets.to_numpy()
        # Replace each out-of-vocabulary character with its first fallback id and insert the rest after it.
        symbols[oov_positions] = values[starts[:-1]]
        extra_counts = np.diff(starts) - 1
        insert_at = np.repeat(oov_positions + 1, extra_counts)
        ids = np.insert(
            symbols, insert_at, values[concat_ranges(starts[:-1] + 1, extra_counts)]
        )
        return pa.ListArray.from_arrays(
            (offsets + np.searchsorted(insert_at, offsets, "right")).astype(np.int32),
            ids,
        )

    def _log_chances(self, log_weights: np.ndarray) -> np.ndarray:
        """Compute each edge's conditional log probability in a backward pass, level by level from the word ends."""
        log_totals = np.zeros(self._level_starts[-1])
        for start, end in pairwise(self._level_starts[1:].tolist()):
            edges = slice(self._first[start], self._first[end])
            log_weights[edges] += log_totals[self._target[edges]]
            log_totals[start:end] = np.logaddexp.reduceat(
                log_weights[edges], self._first[start:end] - edges.start
            )
        return log_weights - log_totals[self._source]

    def _cumulative_chances(self) -> np.ndarray:
        """Compute the fixed-point cumulative distribution over each node's outgoing edges."""
        prefix_sums = lengths_to_offsets(
            (np.exp(self.log_chance) * _CERTAIN).astype(np.int64)
        )
        cdf = np.minimum(
            prefix_sums[1:] - prefix_sums[self._first[self._source]], _CERTAIN
        )
        cdf[self._first[self._level_starts[1] + 1 :] - 1] = _CERTAIN
        return cdf.astype(np.int32)


def _build_edges(
    vocabulary: Vocabulary,
    code_points: np.ndarray,
    pos: np.ndarray,
    remaining: np.ndarray,
) -> list[np.ndarray]:
    """Return the source node, length and symbol of every edge, sorted by source node.

    Each node is at offset `pos` in `code_points`, with `remaining` characters left in its word. A symbol is a piece
    id, or the bitwise complement of an out-of-vocabulary code point.
    """
    edges_by_length = [np.empty((3, 0), np.int32)]
    node = np.flatnonzero(remaining)
    length = 1
    state = np.zeros(len(node), np.int64)
    while len(node):
        code_point = code_points[pos[node] + length - 1].astype(np.int32)
        state = vocabulary.extended(state, code_point)
        piece = vocabulary.piece_of_state[state]
        matches = np.flatnonzero((piece >= 0) | (length == 1))
        symbol = np.where(piece[matches] >= 0, piece[matches], ~code_point[matches])
        edges_by_length.append(
            np.array([node[matches], np.full(len(matches), length), symbol], np.int32)
        )
        active = np.flatnonzero((state > 0) & (remaining[node] > length))
        node = node[active]
        state = state[active]
        length = length + 1
    edges = np.concatenate(edges_by_length[::-1], axis=1)
    order = np.argsort(edges[0], kind="stable")
    return [column[order] for column in edges]
