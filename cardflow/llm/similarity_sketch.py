"""Shingling, fast similarity sketching and exact Jaccard comparison."""

import numpy as np
import pandas as pd

from cardflow.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
)
from cardflow.llm.texts import Words, hash_shingles

_COLUMN_BATCH_SIZE = 2048


def _pad_short_texts(
    words: Words, values: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the per-word values with short texts zero-padded, and each shingle's row and start."""
    lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    offsets = counts_to_offsets(lengths)
    padded = np.zeros(offsets[-1], values.dtype)
    padded[concat_ranges(offsets[:-1], words.counts)] = values
    shingle_counts = np.maximum(lengths - width + 1, 0)
    return (
        padded,
        counts_to_group_ids(shingle_counts),
        concat_ranges(offsets[:-1], shingle_counts),
    )


def hash_distinct_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of each row's distinct shingles.

    A non-empty text with fewer than `width` words produces one shingle.
    """
    word_hashes, rows, starts = _pad_short_texts(words, words.hashes(), width)
    hashes = hash_shingles(word_hashes, starts, width)
    is_first = ~pd.Index(hashes + rows.astype(np.uint64) * GOLDEN_RATIO_64).duplicated()
    return rows[is_first], hashes[is_first]


def sketches(
    rows: np.ndarray, hashes: np.ndarray, n_rows: int, size: int
) -> np.ndarray:
    """Compute a similarity sketch with `size` coordinates for each row's set of hashes.

    Implements Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Each round hashes
    every element to a bin, and a bin keeps the minimum value from the first round that hits it.
    After `size` rounds, one extra round per bin assigns all elements to it, so no bin stays empty.
    Two sketches match in a coordinate with probability equal to the Jaccard similarity of their
    sets, and the matching fraction satisfies Chernoff bounds. A set needs no more rounds once its
    bins are full, which takes a single round for large sets.
    """
    empty = np.iinfo(np.uint64).max
    value_bits = 64 - (2 * size).bit_length()
    bins = np.full((n_rows, size), empty, np.uint64)
    rounds_done = 0
    while len(rows):
        # Later rounds never overwrite earlier ones, so several rounds can be batched.
        rounds = np.arange(
            rounds_done, min(2 * rounds_done or 1, 2 * size), dtype=np.uint64
        )[:, None]
        round_hashes = mix64(hashes + rounds * GOLDEN_RATIO_64)
        bin_indices = np.where(
            rounds < size, (round_hashes >> 32) * size >> 32, rounds - size
        )
        values = rounds << value_bits | round_hashes & ((1 << value_bits) - 1)
        np.minimum.at(
            bins.ravel(),
            (rows * size + bin_indices.view(np.int64)).ravel(),
            values.ravel(),
        )
        unfinished = (bins.max(axis=1) == empty)[rows]
        rows = rows[unfinished]
        hashes = hashes[unfinished]
        rounds_done = rounds_done + len(rounds)
    return bins


def compute_band_hashes(sketch: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each sketch into `n_bands` equal LSH bands and hash each one, salted by position."""
    salted_hashes = mix64(
        sketch + np.arange(sketch.shape[1], dtype=np.uint64) * GOLDEN_RATIO_64
    )
    return salted_hashes.reshape(len(sketch), n_bands, -1).sum(axis=2)


def _build_exact_shingle_sets(
    words: Words, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle ID, row) pairs. Shingle IDs are collision-free."""
    word_ids, rows, starts = _pad_short_texts(words, words.numbers() + 1, width)
    shingle_ids = word_ids[starts]
    for step in range(1, width):
        shingle_ids = pd.factorize(
            shingle_ids * (len(word_ids) + 1) + word_ids[starts + step]
        )[0]
    pairs = np.sort(shingle_ids * len(words.counts) + rows)
    return np.divmod(pairs[changes(pairs)], len(words.counts))


def find_similar_pairs(
    words: Words, width: int, probe_rows: np.ndarray, threshold_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (probe row, any row) pairs with exact Jaccard similarity >= `threshold_percent`."""
    n_rows = len(words.counts)
    shingle_ids, rows = _build_exact_shingle_sets(words, width)
    set_sizes = np.bincount(rows, minlength=n_rows)
    in_probe = np.bincount(shingle_ids, np.isin(rows, probe_rows)) > 0
    is_shared = (in_probe & (np.bincount(shingle_ids) > 1))[shingle_ids]
    rows = rows[is_shared]
    columns = np.cumsum(changes(shingle_ids[is_shared])) - 1
    intersections = np.zeros((len(probe_rows), n_rows), np.int64)
    batch_offsets = [
        *np.flatnonzero(changes(columns // _COLUMN_BATCH_SIZE)),
        len(columns),
    ]
    for start, end in zip(batch_offsets, batch_offsets[1:]):
        incidence = np.zeros(
            (n_rows, columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersections += (incidence[probe_rows] @ incidence.T).astype(np.int64)
    is_similar = 100 * intersections >= threshold_percent * (
        set_sizes[probe_rows, None] + set_sizes - intersections
    )
    probe_indices, matched_rows = np.nonzero(is_similar & (intersections > 0))
    return probe_rows[probe_indices], matched_rows


def stars(src_ids: np.ndarray, dst_ids: np.ndarray) -> dict[str, np.ndarray]:
    """Reduce each connected component to a star of edges from `high` IDs to its minimum, `low`."""
    ids, edges = np.unique(np.concatenate((src_ids, dst_ids)), return_inverse=True)
    root = np.arange(len(ids))
    edges = edges.reshape(2, -1)
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = root != np.arange(len(ids))
    return {"high": ids[is_child], "low": ids[root[is_child]]}
