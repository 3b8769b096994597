"""Convert between Arrow list columns and NumPy matrices inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert equal-length lists of doubles to a matrix with one row per list and NaN for null."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def to_columns(lists: pa.Array, width: int) -> np.ndarray:
    """Return the transpose of :func:`to_matrix`, with one contiguous row per list position."""
    return np.ascontiguousarray(to_matrix(lists, width).T)


def to_padded(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert variable-length lists to zero-padded rows and a mask of the non-padding entries."""
    lengths = lists.value_lengths().to_numpy()
    present = np.arange(lengths.max(initial=1)) < lengths[:, None]
    padded = np.zeros(present.shape)
    padded[present] = lists.flatten().to_numpy(zero_copy_only=False)
    return padded, present


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(np.arange(n_rows + 1) * width, matrix.ravel())


def from_padded(values: pa.Array, present: np.ndarray) -> pa.Array:
    """Rebuild variable-length lists from flat, unpadded values and the :func:`to_padded` mask."""
    return pa.ListArray.from_arrays(np.append(0, present.sum(axis=1).cumsum()), values)


def repeat_scalar(value: float, count: int) -> pa.Array:
    """Return an array of ``count`` copies of ``value``, converting NaN to null."""
    return pa.array(np.full(count, value), from_pandas=True)
