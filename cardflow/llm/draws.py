"""Stateless seeded sampling that any task can reproduce without a record of previous draws."""

from dataclasses import dataclass

import numpy as np

from cardflow.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_group_ids,
    concat_ranges,
)

_FEISTEL_ROUNDS = 4


def permute_indices(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of `range(size)`.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range values.
    """
    half_bits = ((np.frexp(size)[1] + 1) // 2).astype(np.uint64)
    permuted = index.astype(np.uint64)
    pending = np.arange(len(index))
    while len(pending):
        bits = half_bits[pending]
        low_mask = (np.uint64(1) << bits) - 1
        left = permuted[pending] >> bits
        right = permuted[pending] & low_mask
        round_key = key[pending]
        for _ in range(_FEISTEL_ROUNDS):
            round_key = mix64(round_key + GOLDEN_RATIO_64)
            left, right = right, left ^ (mix64(right ^ round_key) & low_mask)
        permuted[pending] = (left << bits) | right
        pending = pending[permuted[pending] >= size[pending]]
    return permuted.astype(np.int64)


def _sample_capped_multinomial(
    rng: np.random.Generator, n_slots: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts in proportion to the quotas, resampling any excess over a quota."""
    counts = np.zeros_like(quotas)
    while n_unassigned := n_slots - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(n_unassigned, remaining / remaining.sum()), remaining
        )
    return counts


def sample_shard_counts(
    quotas: np.ndarray, shard: int, shard_slots: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each source's slot count in `shard` and its total over all preceding shards.

    The shard range is bisected repeatedly: the first half samples its counts from the quotas and
    the second half gets the remainder. The counts of all shards thus sum exactly to the quotas.
    """
    preceding_counts = np.zeros_like(quotas)
    low = 0
    high = -(-int(quotas.sum()) // shard_slots)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        first_half = _sample_capped_multinomial(
            rng, (middle - low) * shard_slots, quotas
        )
        if shard < middle:
            quotas, high = first_half, middle
        else:
            quotas = quotas - first_half
            preceding_counts = preceding_counts + first_half
            low = middle
    return quotas, preceding_counts


@dataclass(frozen=True)
class SamplingSchedule:
    """Assigns blocks to slots so that source `i` contributes `wanted[i]` words from `sizes[i]`."""

    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    shard_slots: int
    seed: int

    @property
    def quotas(self) -> np.ndarray:
        full_epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return full_epochs * self._blocks(self.sizes) + self._blocks(remainder)

    @property
    def n_shards(self) -> int:
        return -(-int(self.quotas.sum()) // self.shard_slots)

    def _blocks(self, n_words: np.ndarray) -> np.ndarray:
        return -(-n_words // self.block_words)

    def _drawn(
        self, source_index: np.ndarray, draw_index: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the `epoch`, `block` and `n_words` for each (source, draw) index pair."""
        size = self.sizes[source_index]
        epoch, position = np.divmod(draw_index, self._blocks(size))
        key = mix64(
            mix64(source_index.astype(np.uint64) + (self.seed << 32))
            + epoch.astype(np.uint64)
        )
        # A trailing partial block stays last, so the word count before each position is known.
        block = position.copy()
        n_full_blocks = size // self.block_words
        is_full = position < n_full_blocks
        block[is_full] = permute_indices(
            position[is_full], n_full_blocks[is_full], key[is_full]
        )
        remaining_words = (
            np.minimum(self.wanted[source_index] - epoch * size, size)
            - position * self.block_words
        )
        return {
            "epoch": epoch,
            "block": block,
            "n_words": np.minimum(remaining_words, self.block_words),
        }

    def slots(self, shard: int) -> dict[str, np.ndarray]:
        counts, preceding_counts = sample_shard_counts(
            self.quotas, shard, self.shard_slots, self.seed
        )
        source_index = counts_to_group_ids(counts)
        return self._drawn(source_index, concat_ranges(preceding_counts, counts)) | {
            "shard": np.full(len(source_index), shard),
            "slot": np.random.default_rng([self.seed, shard]).permutation(
                len(source_index)
            ),
            "source_index": source_index,
        }

    def last_cuts(self) -> np.ndarray:
        """Return the word offset within each source at which its final draw ends."""
        end_offsets = np.zeros_like(self.sizes)
        source_index = np.flatnonzero(self.wanted)
        last_draw = self._drawn(source_index, self.quotas[source_index] - 1)
        end_offsets[source_index] = (
            last_draw["block"] * self.block_words + last_draw["n_words"]
        )
        return end_offsets
