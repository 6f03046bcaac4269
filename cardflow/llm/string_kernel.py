"""Gap-weighted subsequence kernel for words (Lodhi et al., 2002) and its Nystroem approximation.

Words are similar if they share three-character subsequences, contiguous or not. Each skipped
character multiplies a subsequence's weight by `DECAY`. Subsequences with more than `MAX_GAPS` gaps
are ignored, which makes the cost linear in word length. The kernel is normalized and raised to the
power `DEGREE`, so that it drops off quickly for words that only partially match.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cardflow.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    runs,
)
from cardflow.llm.texts import to_code_points

DECAY = 0.7
MAX_GAPS = 2
DEGREE = 3

_WORD_BATCH_SIZE = 512
_SUBSEQUENCE_OFFSETS = [
    (middle, last) for last in range(2, MAX_GAPS + 3) for middle in range(1, last)
]


def _extract_subsequence_features(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized sparse feature vectors as (word index, subsequence, weight) arrays.

    Each word is padded with a space on both sides to mark its boundaries.
    """
    words = words.cast(pa.string())
    code_points = to_code_points(
        pc.binary_join(to_list_array(words, [len(words)]), "  ")
    )[0].astype(np.uint64)
    lengths = pc.utf8_length(words).to_numpy() + 2
    offsets, features = counts_to_offsets(lengths), []
    for middle, last in _SUBSEQUENCE_OFFSETS:
        counts = np.maximum(lengths - last, 0)
        starts = concat_ranges(offsets[:-1], counts)
        subsequences = (
            code_points[starts] << 42
            | code_points[starts + middle] << 21
            | code_points[starts + last]
        )
        features.append(
            (
                counts_to_group_ids(counts),
                subsequences,
                np.full(len(starts), DECAY ** (last - 2)),
            )
        )
    word_ids, subsequences, weights = map(np.concatenate, zip(*features))
    group_ids, distinct_keys = pd.factorize(
        subsequences + word_ids.astype(np.uint64) * GOLDEN_RATIO_64
    )
    representatives = np.empty(len(distinct_keys), np.int64)
    representatives[group_ids] = np.arange(len(group_ids))
    word_ids = word_ids[representatives]
    weights = np.bincount(group_ids, weights)
    return (
        word_ids,
        subsequences[representatives],
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )


class Landmarks:
    """Landmark words for the Nystroem approximation, with an inverted index by subsequence."""

    def __init__(self, words: pa.Array):
        self.words = words
        landmark_ids, subsequences, weights = _extract_subsequence_features(words)
        order = np.argsort(subsequences, kind="stable")
        self._landmark = landmark_ids[order]
        self._weight = weights[order]
        self._first, self._count = runs(subsequences[order])
        self._known = pd.Index(subsequences[order][self._first])

    def __len__(self) -> int:
        return len(self.words)

    def _kernel_blocks(self, words: pa.Array) -> Iterator[np.ndarray]:
        for start in range(0, max(len(words), 1), _WORD_BATCH_SIZE):
            block = words[start : start + _WORD_BATCH_SIZE]
            word_ids, subsequences, weights = _extract_subsequence_features(block)
            positions = self._known.get_indexer(subsequences)
            matched = np.flatnonzero(positions >= 0)
            counts = self._count[positions[matched]]
            postings = concat_ranges(self._first[positions[matched]], counts)
            flat_indices = (
                np.repeat(word_ids[matched] * len(self), counts)
                + self._landmark[postings]
            )
            products = np.repeat(weights[matched], counts) * self._weight[postings]
            cosines = np.bincount(
                flat_indices, products, len(block) * len(self)
            ).astype(np.float32)
            yield reduce(np.multiply, [cosines] * DEGREE).reshape(len(block), len(self))

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between `words` and the landmarks."""
        return np.concatenate(list(self._kernel_blocks(words)))

    def expand(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Compute `kernel(words) @ coefficients` without materializing the full kernel matrix."""
        return np.concatenate(
            [block @ coefficients for block in self._kernel_blocks(words)]
        )

    def nystroem_map(self) -> np.ndarray:
        """Return the projection from kernel rows to features whose dot products approximate it."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(float)
        )
        is_stable = eigenvalues > 1e-4
        return (eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])).astype(
            np.float32
        )
