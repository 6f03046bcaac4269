"""Corpus suffix sorting based on the suffix arrays of a phrase dictionary and a parse.

Each corpus suffix is a phrase suffix followed by a parse suffix. It is sorted by the rank of the
former in the dictionary, then by the rank of the latter in the parse (Boucher et al., "Prefix-free
parsing for building big BWTs", 2019). This module handles one partition of the phrases, and sorts
only as deep as needed to identify equal substrings of a given length.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardflow.llm.arrays import (
    changes,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
)
from cardflow.llm.texts import read_uint64_prefixes, concat_text_bytes


def _compute_dense_ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(changes(keys[order]))
    return ranks


def compute_suffix_ranks(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of a set of strings by prefix doubling.

    Suffixes do not cross string boundaries. Ranks are 1-based, and equal suffixes share a rank.
    """
    positions = np.arange(offsets[-1])
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - positions
    depth = 7
    prefix_lengths = np.minimum(suffix_lengths, depth)
    ranks = _compute_dense_ranks(
        read_uint64_prefixes(data, positions, prefix_lengths).byteswap()
        | prefix_lengths.astype(np.uint64)
    )
    while depth < suffix_lengths.max():
        next_ranks = np.where(
            suffix_lengths > depth, ranks.take(positions + depth, mode="clip"), 0
        )
        ranks = _compute_dense_ranks(ranks * (len(ranks) + 1) + next_ranks)
        depth = 2 * depth
    return ranks


class ParseSuffixArray:
    """Suffix array and LCP array of a parse whose suffixes are given as byte strings."""

    def __init__(self, suffixes: pa.Array):
        encoded = pc.dictionary_encode(suffixes)
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        self.ranks = np.argsort(order)[encoded.indices.to_numpy()]
        data, offsets = concat_text_bytes(encoded.dictionary.take(order))
        text = np.frombuffer(data, np.uint8)
        lengths = np.diff(offsets)
        lcp = np.minimum(lengths[:-1], lengths[1:])
        pair_ids = counts_to_group_ids(lcp)
        depth = concat_ranges(0, lcp)
        is_mismatch = (
            text[offsets[pair_ids] + depth] != text[offsets[pair_ids + 1] + depth]
        )
        np.minimum.at(lcp, pair_ids[is_mismatch], depth[is_mismatch])
        # Sparse table for range minimum queries: row k holds the minimum of 2^k consecutive LCPs.
        levels = [np.append(lcp, 0)]
        while (step := 1 << (len(levels) - 1)) < len(order):
            levels.append(np.minimum(levels[-1], np.roll(levels[-1], -step)))
        self._least = np.array(levels)
        self._lengths = lengths

    def common_prefix(
        self, left_ranks: np.ndarray, right_ranks: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix length, in bytes, for each pair of suffix ranks."""
        low = np.minimum(left_ranks, right_ranks)
        high = np.maximum(left_ranks, right_ranks)
        level = np.maximum(np.frexp(high - low)[1] - 1, 0)
        range_min = np.minimum(
            self._least[level, low], self._least[level, high - (1 << level)]
        )
        return np.where(low == high, self._lengths[low], range_min)


def find_first_occurrences(
    phrases: pa.Array, parse_suffixes: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the first occurrence of each `length`-byte substring.

    Args:
        phrases: Phrase occurrences, earliest first.
        parse_suffixes: Leading bytes of the parse suffix that follows each phrase. Only substrings
            that fit within the phrase and these bytes combined are considered.

    Returns:
        Runs of consecutive first occurrences, as the index into `phrases` and the half-open range
        of substring start offsets within that phrase.
    """
    encoded = pc.dictionary_encode(phrases)
    data, offsets = concat_text_bytes(encoded.dictionary)
    phrase_ids = encoded.indices.to_numpy()
    parse = ParseSuffixArray(parse_suffixes)

    counts = (
        np.diff(offsets)[phrase_ids]
        + pc.binary_length(parse_suffixes).to_numpy()
        - length
        + 1
    )
    occurrence_ids = counts_to_group_ids(counts)
    dictionary_ranks = compute_suffix_ranks(data, offsets)[
        concat_ranges(offsets[phrase_ids], counts)
    ]
    parse_ranks = parse.ranks[occurrence_ids]
    suffix_array = np.argsort(dictionary_ranks * len(phrases) + parse_ranks)

    parse_ranks = parse_ranks[suffix_array]
    sorted_occurrence_ids = occurrence_ids[suffix_array]
    required_lcp = concat_ranges(length - np.diff(offsets)[phrase_ids], counts)[
        suffix_array
    ]
    is_new_substring = changes(dictionary_ranks[suffix_array])
    is_new_substring[1:] |= (
        parse.common_prefix(parse_ranks[:-1], parse_ranks[1:]) < required_lcp[1:]
    )
    earliest = np.minimum.reduceat(
        sorted_occurrence_ids, np.flatnonzero(is_new_substring)
    )
    first_positions = np.sort(
        suffix_array[sorted_occurrence_ids == earliest[np.cumsum(is_new_substring) - 1]]
    )

    run_starts = np.flatnonzero(
        changes(
            first_positions - np.arange(len(first_positions)),
            occurrence_ids[first_positions],
        )
    )
    rows = occurrence_ids[first_positions[run_starts]]
    starts = first_positions[run_starts] - counts_to_offsets(counts)[rows]
    return rows, starts, starts + np.diff(run_starts, append=len(first_positions))
