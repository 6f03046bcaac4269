"""A bounded-size Bloom filter, built with Spark and probed with NumPy."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

MAX_CELLS = 1 << 22
_BIT_FIELDS = (0, 6, 12, 18)


@dataclass(frozen=True)
class HashFilter:
    """Blocked Bloom filter in which each hash sets four bits in a single 64-bit cell.

    The size is capped at `MAX_CELLS` (32 MB). Overfilling only raises the false positive rate.
    """

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str, expected_items: int) -> "HashFilter":
        """Build a filter from a column of about `expected_items` well-mixed 64-bit hashes."""
        n_cells = min(2 << expected_items.bit_length(), MAX_CELLS)
        bit_masks = (
            expr(f"shiftleft(1L, int(({column} >> {shift}) & 63))")
            for shift in _BIT_FIELDS
        )
        cell_index = (
            shiftrightunsigned(column, 32).bitwiseAND(n_cells - 1).alias("cell")
        )
        cell_masks = (
            df.groupBy(cell_index)
            .agg(bit_or(reduce(Column.bitwiseOR, bit_masks)))
            .toArrow()
        )
        cells = np.zeros(n_cells, np.int64)
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        return cls(cells.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        cells = self.cells[(hashes >> 32).view(np.int64) & (len(self.cells) - 1)]
        might_contain = np.ones(len(hashes), np.uint64)
        for shift in _BIT_FIELDS:
            might_contain &= cells >> ((hashes >> shift) & 63)
        return np.flatnonzero(might_contain)
