"""Select an anchor window within every fixed-length substring of a text using a rolling hash.

The selection depends only on the substring's bytes, so equal substrings get the same window at the
same offset wherever they occur. Adjacent substrings usually share an anchor, so a text splits into
a small number of runs.
"""

from functools import cache
from typing import NamedTuple

import numpy as np

from cardflow.llm.arrays import GOLDEN_RATIO_64, changes

_CHUNK_SIZE = 1 << 15
_POSITION_BITS = 17
MAX_LENGTH = (1 << _POSITION_BITS) - _CHUNK_SIZE


class AnchoredRuns(NamedTuple):
    """Runs of substrings that start in [`start`, `end`) of text `row` and share the window at `anchor`."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


@cache
def _compute_powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(1 << _POSITION_BITS, base, np.uint64))


def _compute_rolling_hashes(chunk: np.ndarray, window: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every window using prefix sums modulo 2^64."""
    prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
    np.cumsum(
        chunk * _compute_powers(int(GOLDEN_RATIO_64))[1 : len(chunk) + 1],
        out=prefix_sums[1:],
    )
    hashes = prefix_sums[window:] - prefix_sums[:-window]
    return (
        hashes * _compute_powers(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))[: len(hashes)]
    )


def _select_anchor_windows(
    chunk: np.ndarray, length: int, window: int, spacing: int | None
) -> np.ndarray:
    keys = _compute_rolling_hashes(chunk, window) >> _POSITION_BITS << _POSITION_BITS
    if spacing:
        keys *= keys >= (1 << 64) // spacing
    keys |= np.arange(len(keys), dtype=np.uint64)
    n_covered, n_windows = 1, length - window + 1
    while n_covered < n_windows:
        step = min(n_covered, n_windows - n_covered)
        keys = np.minimum(keys[:-step], keys[step:])
        n_covered = n_covered + step
    return keys.view(np.int64) & ((1 << _POSITION_BITS) - 1)


def find_anchored_runs(
    data: bytes,
    offsets: np.ndarray,
    length: int,
    window: int,
    spacing: int | None = None,
) -> AnchoredRuns:
    """Group the texts' `length`-byte substrings by anchor window. Positions are offsets into `data`.

    Without `spacing`, the anchor is the window with the minimum hash (winnowing). With `spacing`, on
    average one in `spacing` windows is a trigger and the anchor is the substring's first trigger, so
    a run and its window form a phrase of a prefix-free parse. Substrings without a trigger fall back
    to the minimum hash, which keeps phrases short for any input.
    """
    text = np.frombuffer(data, np.uint8, offsets[-1])
    anchors = np.empty(max(len(text) - length + 1, 0), np.int32)
    for chunk_start in range(0, len(anchors), _CHUNK_SIZE):
        chunk = text[chunk_start : chunk_start + _CHUNK_SIZE + length - 1]
        anchors[chunk_start : chunk_start + _CHUNK_SIZE] = (
            _select_anchor_windows(chunk, length, window, spacing) + chunk_start
        )
    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.sort(
        np.concatenate((np.flatnonzero(changes(anchors)), offsets, start_limits))
    )
    starts, ends = boundaries[:-1], boundaries[1:]
    rows = np.searchsorted(offsets[1:-1], starts, "right")
    is_valid = (starts < ends) & (starts < start_limits[rows])
    return AnchoredRuns(
        rows[is_valid],
        starts[is_valid],
        ends[is_valid],
        anchors[starts[is_valid]].astype(np.int64),
    )
