"""Compressed sparse row (CSR) feature matrices, for data too wide to store densely."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Approximate number of entries per block in matrix products, to keep temporary arrays small.
_BLOCK_ENTRIES = 2**16


class SparseRows(NamedTuple):
    """A CSR matrix (``offsets``, ``columns``, ``values``) followed by ``dense`` columns."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int
    dense: tuple[np.ndarray, ...] = ()

    @property
    def shape(self) -> tuple[int, int]:
        """The row count and the combined count of sparse and dense columns."""
        return len(self.offsets) - 1, self.width + len(self.dense)

    def with_column(self, values: np.ndarray) -> SparseRows:
        """Return the matrix with a dense column appended, without copying any entries."""
        return self._replace(dense=(*self.dense, values))

    def only(self, column_mask: np.ndarray) -> SparseRows:
        """Return a matrix of the same shape with sparse columns outside ``column_mask`` zeroed."""
        mask = column_mask[self.columns]
        offsets = self.offsets - np.searchsorted(np.flatnonzero(~mask), self.offsets)
        return self._replace(
            offsets=offsets, columns=self.columns[mask], values=self.values[mask]
        )

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each row, given one weight per column."""
        sums = np.zeros(self.shape[0])
        for rows, offsets, columns, values in self._blocks():
            sums[rows] = np.add.reduceat(weights.take(columns) * values, offsets[:-1])
        return sums + sum(map(np.multiply, self.dense, weights[self.width :]))

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each column, given one weight per row."""
        sums = np.zeros(self.width)
        for rows, offsets, columns, values in self._blocks():
            sums += np.bincount(
                columns, weights[rows].repeat(np.diff(offsets)) * values, len(sums)
            )
        return np.append(sums, [column @ weights for column in self.dense])

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return self.row_sums(weights)

    def _blocks(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield blocks of non-empty rows as (row indices, local offsets, columns, values)."""
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        starts = np.flatnonzero(
            np.diff(self.offsets[nonempty_rows] // _BLOCK_ENTRIES, prepend=-1)
        )
        for rows in np.split(nonempty_rows, starts)[1:]:
            offsets = self.offsets[np.append(rows, rows[-1] + 1)]
            entries = slice(offsets[0], offsets[-1])
            yield rows, offsets - offsets[0], self.columns[entries], self.values[
                entries
            ]


def as_sparse_rows(matrix: np.ndarray | SparseRows) -> SparseRows:
    """Convert a dense matrix to ``SparseRows``, returning sparse input unchanged."""
    if not isinstance(matrix, np.ndarray):
        return matrix
    rows, columns = np.nonzero(matrix)
    offsets = np.searchsorted(rows, np.arange(len(matrix) + 1))
    return SparseRows(offsets, columns, matrix[rows, columns], matrix.shape[1])
