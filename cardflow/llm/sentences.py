"""Sentence and word tokenization that normalizes common word obfuscations."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cardflow.llm.arrays import changes, concat_ranges
from cardflow.llm.texts import (
    SPACE,
    to_code_points,
    extract_spans,
    lower_letters,
    hash_spans,
)

MAX_SENTENCE_WORDS = 32
_FRAGMENT_LETTERS = 3


@dataclass(frozen=True)
class Sentences:
    """Sentences of lowercase, letter-only words, stored as spans of `data`.

    Fragments separated only by symbols or digits (`id.iot`) and spaced-out letters (`i d i o t`)
    are merged, and consecutive duplicate letters or words are collapsed. A sentence ends at a line
    break, at terminal punctuation followed by whitespace, or after `MAX_SENTENCE_WORDS` words.

    Attributes:
        first_word: Index of each sentence's first word.
        rows: Batch row index of the text each sentence belongs to.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first_word: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        code_points, offsets = to_code_points(texts, margin="\n")
        letters = lower_letters().take(code_points)
        is_letter = letters != SPACE
        is_whitespace = code_points <= SPACE
        word_starts = _find_word_starts(is_letter, is_whitespace)

        char_mask = is_letter & changes(letters)
        char_mask[word_starts - 1] = True
        data = letters[char_mask].tobytes().decode("utf-32-le").encode()
        boundaries = np.append(
            np.flatnonzero(np.frombuffer(data, np.uint8) == SPACE), len(data)
        )
        data = data + bytes(8)
        starts = boundaries[:-1] + 1
        ends = boundaries[1:]
        hashes = hash_spans(data, starts, ends)

        is_terminator = (
            (code_points == ord("."))
            | (code_points == ord("!"))
            | (code_points == ord("?"))
        )
        breaks = np.flatnonzero(
            (code_points == ord("\n")) | (is_terminator & np.roll(is_whitespace, -1))
        )
        is_sentence_start = np.zeros(len(word_starts) + 1, bool)
        is_sentence_start[np.searchsorted(word_starts, breaks)] = True
        word_mask = is_sentence_start[:-1] | changes(hashes)
        first_word = _split_long_sentences(
            np.flatnonzero(is_sentence_start[:-1][word_mask]),
            np.count_nonzero(word_mask),
        )
        rows = np.searchsorted(offsets, word_starts[word_mask][first_word], "right") - 1
        return cls(
            data,
            starts[word_mask],
            ends[word_mask],
            hashes[word_mask],
            first_word,
            rows,
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.first_word, append=len(self.hashes))

    def spelled(self, word_indices: np.ndarray | slice = slice(None)) -> pa.Array:
        return extract_spans(
            self.data, self.starts[word_indices], self.ends[word_indices]
        )


def _find_word_starts(is_letter: np.ndarray, is_whitespace: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of letters that does not continue the previous word."""
    edges = np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1
    starts = edges[0::2]
    lengths = edges[1::2] - edges[0::2]
    has_whitespace = np.logical_or.reduceat(is_whitespace, starts)[:-1]
    is_fragment = ~has_whitespace & (
        np.minimum(lengths[:-1], lengths[1:]) <= _FRAGMENT_LETTERS
    )
    is_spaced_letter = (np.diff(starts) == 2) & (lengths[1:] == 1)
    return np.delete(starts, np.flatnonzero(is_fragment | is_spaced_letter) + 1)


def _split_long_sentences(first_word: np.ndarray, n_words: int) -> np.ndarray:
    chunk_counts = -(-np.diff(first_word, append=n_words) // MAX_SENTENCE_WORDS)
    return np.repeat(first_word, chunk_counts) + MAX_SENTENCE_WORDS * concat_ranges(
        0, chunk_counts
    )
