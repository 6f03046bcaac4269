"""Inputs to the quality classifier: labeling function votes and hashed text features."""

import sys
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from cardflow.llm.arrays import GOLDEN_RATIO_64, changes, mix64, counts_to_group_ids
from cardflow.llm.texts import (
    WHITESPACE_WORD_PATTERN,
    Words,
    to_code_points,
    hash_spans,
)

ABSTAIN, BAD, GOOD = 0, 1, 2

# Character class bit flags.
_LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL = (1 << bit for bit in range(6))


class LabelingFunction(NamedTuple):
    """A threshold rule that votes GOOD at or beyond `good` and BAD at or beyond `bad`.

    It abstains between the two thresholds and on texts with fewer than `min_words` words.
    """

    good: float
    bad: float
    min_words: int = 1

    def votes(self, signal: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        scaled_signal = (signal - self.good) / (self.bad - self.good)
        conditions = [n_words < self.min_words, scaled_signal >= 1, scaled_signal <= 0]
        return np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN)


# Each labeling function's signal is the fraction of a text's words that its key describes.
LABELING_FUNCTIONS = {
    "with_symbols": LabelingFunction(good=0.05, bad=0.25),
    "without_letters": LabelingFunction(good=0.05, bad=0.25),
    "in_capitals": LabelingFunction(good=0.05, bad=0.3),
    "long": LabelingFunction(good=0.05, bad=0.3, min_words=5),
    "same_as_previous": LabelingFunction(good=0.05, bad=0.25, min_words=4),
    "in_repeated_pairs": LabelingFunction(good=0.3, bad=0.6, min_words=10),
    "most_common": LabelingFunction(good=0.15, bad=0.3, min_words=20),
    "in_lower_case": LabelingFunction(good=0.55, bad=0.3, min_words=10),
    "short_and_plain": LabelingFunction(good=0.12, bad=0.04, min_words=30),
    "ending_a_sentence": LabelingFunction(good=0.025, bad=0.005, min_words=50),
}


@cache
def _build_character_class_table() -> np.ndarray:
    def classify(character: str) -> int:
        if character.isalpha():
            return _UPPER if character.isupper() else _LOWER
        return _DIGIT if character.isdigit() else _SYMBOL

    class_table = np.fromiter(
        map(classify, map(chr, range(sys.maxunicode + 1))), np.uint8
    )
    for characters, char_class in [
        (" \t\n\v\f\r", 0),
        (".!?。", _STOP),
        (",;:'\"()-’“”¿¡、", _PAUSE),
    ]:
        class_table[list(map(ord, characters))] = char_class
    return class_table


class WordFeatures:
    """Per-word features for a batch of texts: row index, hash, length and character classes."""

    def __init__(self, texts: pa.Array):
        words = Words.of(texts, WHITESPACE_WORD_PATTERN)
        self.counts = words.counts
        self.rows = counts_to_group_ids(words.counts)
        self.hashes = words.hashes()
        self._characters = _build_character_class_table().take(to_code_points(texts)[0])
        in_word = self._characters > 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        self.lengths = self._ends - self._starts
        self.kinds = np.bitwise_or.reduceat(self._characters, self._starts)
        self.repeats = ~changes(self.hashes, self.rows)

    def _within_row(self, hashes: np.ndarray) -> np.ndarray:
        return hashes + self.rows.astype(np.uint64) * GOLDEN_RATIO_64

    def votes(self) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per `LABELING_FUNCTIONS` entry."""
        letter_flags = self.kinds & (_LOWER | _UPPER)
        bigram_hashes = mix64(self.hashes) + np.roll(self.hashes, 1) * ~changes(
            self.rows
        )
        word_masks = {
            "with_symbols": self.kinds >= _SYMBOL,
            "without_letters": letter_flags == 0,
            "in_capitals": (letter_flags == _UPPER) & (self.lengths > 2),
            "long": self.lengths > 25,
            "same_as_previous": self.repeats,
            "in_repeated_pairs": pd.Index(self._within_row(bigram_hashes)).duplicated(),
            "in_lower_case": self.kinds == _LOWER,
            "short_and_plain": (self.kinds == _LOWER)
            & (self.lengths <= 3)
            & ~self.repeats,
            "ending_a_sentence": self._characters[self._ends - 1] == _STOP,
        }
        n_rows = len(self.counts)
        match_counts = {
            name: np.bincount(self.rows[mask], minlength=n_rows)
            for name, mask in word_masks.items()
        }
        word_ids = pd.factorize(self._within_row(self.hashes))[0]
        match_counts["most_common"] = np.zeros(n_rows, np.int64)
        np.maximum.at(
            match_counts["most_common"], self.rows, np.bincount(word_ids)[word_ids]
        )
        n_words = np.maximum(self.counts, 1)
        votes = [
            lf.votes(match_counts[name] / n_words, self.counts)
            for name, lf in LABELING_FUNCTIONS.items()
        ]
        return np.column_stack(votes)

    def features(self, dimensions: int) -> np.ndarray:
        """Return square-root frequencies of hashed words, word shapes and character class bigrams."""
        class_bytes = self._characters.tobytes() + bytes(8)
        word_classes = self.kinds.astype(np.uint64)
        previous_classes = np.roll(word_classes, 1) * ~changes(self.rows)
        feature_hashes = [
            self.hashes,
            hash_spans(
                class_bytes, np.maximum(self._starts, self._ends - 4), self._ends
            ),
            mix64(word_classes << 16 | previous_classes << 8 | self.repeats),
        ]
        row_offsets = self.rows * dimensions
        n_cells = len(self.counts) * dimensions
        buckets = (
            ((hashes >> 32) * dimensions >> 32).view(np.int64)
            for hashes in feature_hashes
        )
        feature_counts = sum(
            np.bincount(row_offsets + bucket, minlength=n_cells) for bucket in buckets
        )
        frequencies = (
            feature_counts.reshape(-1, dimensions) / np.maximum(self.counts, 1)[:, None]
        )
        return np.sqrt(frequencies).astype(np.float32)
