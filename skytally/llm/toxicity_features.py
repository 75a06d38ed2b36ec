"""Feature extraction for the toxicity classifier: lexicon densities, second-person targeting and writing style."""

from __future__ import annotations

import re
from dataclasses import dataclass
from string import ascii_lowercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytally.llm.batches import (
    lengths_to_offsets,
    run_indices,
    run_starts,
    split_words,
)

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves you're youre u ur ya
    du dich dir dein deine deiner deinen euch euer
    tu toi te ton ta tes vous votre vos
    tú ti tus usted ustedes vosotros
""".split()

# A lexicon hit counts as targeting the reader if a second-person pronoun is within this many words.
TARGET_WINDOW_WORDS = 5

# In addition to whole words, the lexicon stores prefixes of these lengths to cover unseen inflections.
STEM_LENGTHS = (4, 5, 6)

# Hits are counted at or above each of these weights, so the trees can learn how reliable each threshold is.
WEIGHT_THRESHOLDS = (0.1, 0.25, 0.45, 0.7)

FEATURES = (
    *(
        f"{name}_from_{threshold}"
        for threshold in WEIGHT_THRESHOLDS
        for name in ("hits", "density")
    ),
    "strongest_hit",
    "second_strongest_hit",
    "aimed_hits",
    "second_person_proximity",
    "obfuscated_hits",
    "second_person_rate",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "log_words",
)

_STRIP_CHARS = "".join(sorted(set(punctuation) - set("$@"))) + "¡¿«»“”„‘’…"

# Matches leetspeak, letters split by separators, or the same letter three times in a row.
_OBFUSCATION_PATTERN = "|".join(
    [
        r"\pL[013457@$*!]+\pL|^[013457@$]\pL{3}",
        r"^(\pL[._-]){2,}\pL$",
        *(3 * letter for letter in ascii_lowercase),
    ]
)
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", "._-*")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")


@dataclass(frozen=True)
class Lexicon:
    """Words and stems, each with a weight from 0 to 1. Stems are marked by a trailing space."""

    terms: pa.Array
    weights: np.ndarray


class TokenizedTexts:
    """A batch of tokenized texts, dictionary-encoded so that string operations run once per distinct word."""

    def __init__(self, texts: pa.Array):
        words, self.counts = split_words(texts)
        encoded = words.dictionary_encode()
        self.word, self.text = encoded.indices.to_numpy(), run_indices(self.counts)
        self._written = encoded.dictionary.cast(pa.string())
        self._bare = pc.utf8_trim(self._written, _STRIP_CHARS)
        lowercased = pc.utf8_lower(self._bare)
        self._obfuscated = pc.match_substring_regex(lowercased, _OBFUSCATION_PATTERN)
        obfuscated_words = lowercased.filter(self._obfuscated).to_pylist()
        normalized_words = [
            _REPEATED_CHAR_PATTERN.sub(r"\1", word.translate(_LEETSPEAK_TABLE))
            for word in obfuscated_words
        ]
        self._plain = pc.replace_with_mask(
            lowercased, self._obfuscated, pa.array(normalized_words, pa.string())
        )

    def terms(self) -> list[pa.Array]:
        """Return the normalized form of each distinct word, followed by one array of stems per stem length."""
        stems = (
            pc.utf8_slice_codeunits(self._plain, 0, length) for length in STEM_LENGTHS
        )
        return [
            self._plain,
            *(pc.binary_join_element_wise(stem, "", " ") for stem in stems),
        ]

    def features(self, lexicon: Lexicon) -> np.ndarray:
        """Return one row of `FEATURES` per text. Texts without words get all zeros."""
        padded_weights = np.append(lexicon.weights, 0.0)
        lexicon_indices = (
            pc.index_in(terms, lexicon.terms).fill_null(-1).to_numpy()
            for terms in self.terms()
        )
        word_weights = np.maximum.reduce(
            [padded_weights[indices] for indices in lexicon_indices]
        )
        hits = np.flatnonzero((word_weights > 0)[self.word])
        hit_weights = word_weights[self.word[hits]]
        lengths = np.maximum(self.counts, 1)
        is_second_person = np.asarray(
            pc.is_in(self._plain, pa.array(SECOND_PERSON_PRONOUNS))
        )
        is_obfuscated = np.asarray(self._obfuscated)
        pronoun_distances = self._distances(
            hits, np.flatnonzero(is_second_person[self.word])
        )

        def sum_per_text(hit_values: np.ndarray) -> np.ndarray:
            return np.bincount(self.text[hits], hit_values, len(self.counts))

        def mean_per_text(word_values: np.ndarray | pa.Array) -> np.ndarray:
            return (
                np.diff(
                    lengths_to_offsets(np.asarray(word_values)[self.word])[
                        lengths_to_offsets(self.counts)
                    ]
                )
                / lengths
            )

        hit_counts = [
            sum_per_text(hit_weights >= threshold) for threshold in WEIGHT_THRESHOLDS
        ]
        return np.column_stack(
            [
                *(
                    column
                    for count in hit_counts
                    for column in (count, count / lengths)
                ),
                *self._two_strongest(hits, hit_weights),
                sum_per_text(hit_weights * (pronoun_distances <= TARGET_WINDOW_WORDS)),
                sum_per_text(hit_weights / np.maximum(pronoun_distances, 1)),
                sum_per_text(hit_weights * is_obfuscated[self.word[hits]]),
                mean_per_text(is_second_person),
                mean_per_text(
                    pc.and_(
                        pc.utf8_is_upper(self._bare),
                        pc.greater(pc.utf8_length(self._bare), 1),
                    )
                ),
                mean_per_text(pc.count_substring(self._written, "!")),
                mean_per_text(
                    pc.subtract(
                        pc.utf8_length(self._written), pc.utf8_length(self._bare)
                    )
                ),
                mean_per_text(is_obfuscated),
                np.log1p(self.counts),
            ]
        )

    def _distances(self, positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return each position's distance in words to the nearest target in the same text, or infinity if none."""
        if not len(targets):
            return np.full(len(positions), np.inf)
        insertion_points = np.searchsorted(targets, positions)
        nearest = targets[
            np.clip([insertion_points - 1, insertion_points], 0, len(targets) - 1)
        ]
        return np.where(
            self.text[nearest] == self.text[positions],
            np.abs(nearest - positions),
            np.inf,
        ).min(axis=0)

    def _two_strongest(self, hits: np.ndarray, hit_weights: np.ndarray) -> np.ndarray:
        order = np.lexsort((-hit_weights, self.text[hits]))
        text_ids = self.text[hits][order]
        hit_weights = hit_weights[order]
        group_starts = run_starts(text_ids)
        rank = np.arange(len(text_ids)) - np.repeat(
            group_starts, np.diff(group_starts, append=len(text_ids))
        )
        top_weights = np.zeros((2, len(self.counts)))
        top_weights[rank[rank < 2], text_ids[rank < 2]] = hit_weights[rank < 2]
        return top_weights
