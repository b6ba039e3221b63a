"""Block multiplication for a sparse incidence matrix whose columns are keyed by hash."""

from __future__ import annotations

import numpy as np

from quayside.llm.arrays import (
    lengths_to_row_indices,
    slice_by_weight,
    run_start_mask,
    expand_ranges,
)
from quayside.llm.words import Hashes

_PAIR_BATCH_SIZE = 2**19
_DENSE_COLUMN_BATCH_SIZE = 1024

# Use dense multiplication for columns that contribute to more than this fraction of output cells.
_DENSITY_THRESHOLD = 1 / 512
_MIN_DENSE_PAIRS = 64


def overlap_counts(left: Hashes, right: Hashes) -> np.ndarray:
    """Return the pairwise intersection sizes of the hash sets in ``left`` and ``right``."""
    a = _CscBlock(*left)
    b = _CscBlock(*right, a.columns)
    shape = len(left[1]), len(right[1])
    overlaps = np.zeros(shape, np.int64)
    pair_counts = a.counts * b.counts
    is_dense = pair_counts > max(_MIN_DENSE_PAIRS, _DENSITY_THRESHOLD * overlaps.size)

    sparse_columns = np.flatnonzero(~is_dense)
    for batch_slice in slice_by_weight(pair_counts[sparse_columns], _PAIR_BATCH_SIZE):
        counts = pair_counts[sparse_columns[batch_slice]]
        columns = np.repeat(sparse_columns[batch_slice], counts)
        i, j = np.divmod(expand_ranges(0, counts), b.counts[columns])
        flat_indices = (
            a.rows[a.starts[columns] + i] * shape[1] + b.rows[b.starts[columns] + j]
        )
        overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(shape)

    dense_columns = np.flatnonzero(is_dense)
    for start in range(0, len(dense_columns), _DENSE_COLUMN_BATCH_SIZE):
        columns = dense_columns[start : start + _DENSE_COLUMN_BATCH_SIZE]
        overlaps += (a.dense(columns) @ b.dense(columns).T).astype(np.int64)
    return overlaps


class _CscBlock:
    """Hash sets in compressed sparse column format. ``columns`` defaults to all distinct hashes."""

    def __init__(
        self, hashes: np.ndarray, sizes: np.ndarray, columns: np.ndarray | None = None
    ):
        order = np.argsort(hashes)
        hashes = hashes[order]
        self.columns = hashes[run_start_mask(hashes)] if columns is None else columns
        self.rows = lengths_to_row_indices(sizes)[order]
        self.starts = np.searchsorted(hashes, self.columns)
        self.counts = np.searchsorted(hashes, self.columns, "right") - self.starts
        self._height = len(sizes)

    def dense(self, columns: np.ndarray) -> np.ndarray:
        counts = self.counts[columns]
        matrix = np.zeros((self._height, len(columns)), np.float32)
        matrix[
            self.rows[expand_ranges(self.starts[columns], counts)],
            lengths_to_row_indices(counts),
        ] = 1
        return matrix
