"""Task-local helpers for batching and for converting Arrow strings to and from NumPy buffers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

from halfpast.llm.columns import chunk_slices

Item = TypeVar("Item")


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null strings."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, strings.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets, starting at 0."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_by_ids(entries: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Look up entries by id and concatenate them into one binary string per segment."""
    data, byte_offsets = to_byte_buffer(entries.take(ids))
    return from_byte_buffer(data, byte_offsets[offsets])


def compress_ints(values: np.ndarray) -> bytes:
    """Compress 32-bit integers, split into byte planes so that small values compress well."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(values).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def decompress_ints(payload: bytes) -> np.ndarray:
    """Decompress the output of :func:`compress_ints`."""
    count = int.from_bytes(payload[:4], "little")
    planes = np.frombuffer(
        pa.decompress(payload[4:], 4 * count, "zstd", asbytes=True), np.uint8
    )
    return planes.reshape(4, count).T.ravel().view("<i4")


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about 1 MB of ``column``, which must be non-null."""
    return (
        batch[rows]
        for batch in batches
        if len(batch)
        for rows in chunk_slices(batch[column])
    )


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, flushing whenever their total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
