"""A fixed-size cache mapping short text pieces to token ids, with vectorized batch lookups."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# A key packs a piece's bytes and length into two 64-bit words. Longer pieces are not cached.
_KEY_BYTES = 16
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 255).view(np.uint64)

# The slot table uses 24 MB. The cache is reset once the stored token ids exceed 32 MB.
_SLOT_BITS, _MAX_IDS = 20, 1 << 23


class RaggedArray(NamedTuple):
    """Variable-length lists stored as a flat array of values plus the length of each list."""

    values: np.ndarray
    counts: np.ndarray


class PieceCache:
    """Direct-mapped cache: each piece hashes to one slot with its key and the location of its ids."""

    def __init__(self) -> None:
        self._slots = np.zeros((0, 3), np.uint64)
        self._ids = np.zeros(0, np.int32)
        self._n_ids = 0

    def lookup(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        encode: Callable[[pa.Array], RaggedArray],
    ) -> RaggedArray:
        """Return token ids for the UTF-8 pieces between ``offsets``; call ``encode`` on misses."""
        if not len(self._slots) or self._n_ids > _MAX_IDS:
            self._slots, self._n_ids = np.zeros((1 << _SLOT_BITS, 3), np.uint64), 0
        lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
        low, high = _build_cache_keys(data, offsets[:-1], lengths)
        hashes = (low + high * 0xBF58476D1CE4E5B9) * 0x9E3779B97F4A7C15
        slots = (hashes >> (64 - _SLOT_BITS)).view(np.int64)
        cached_low, cached_high, id_ranges = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero((cached_low != low) | (cached_high != high))

        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_string(), len(lengths), buffers)
        uncached = pieces.take(misses).dictionary_encode()
        id_ranges[misses] = self._append(encode(uncached.dictionary))[
            uncached.indices.to_numpy()
        ]
        cacheable = misses[lengths[misses] < _KEY_BYTES]
        self._slots[slots[cacheable]] = np.column_stack(
            [low[cacheable], high[cacheable], id_ranges[cacheable]]
        )
        return gather(
            self._ids, (id_ranges >> 32).astype(np.int32), id_ranges.astype(np.int32)
        )

    def _append(self, encoded: RaggedArray) -> np.ndarray:
        """Store token id lists and return each list's offset and length packed into one integer."""
        ids, counts = encoded
        start, self._n_ids = self._n_ids, self._n_ids + len(ids)
        if self._n_ids > len(self._ids):
            self._ids = np.pad(self._ids, (0, self._n_ids))
        self._ids[start : self._n_ids] = ids
        return (start + counts.cumsum() - counts) << 32 | counts


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> RaggedArray:
    """Return the slices of ``values`` with the given start offsets and lengths."""
    indices = np.repeat(starts - counts.cumsum(dtype=counts.dtype) + counts, counts)
    indices += np.arange(len(indices), dtype=indices.dtype)
    return RaggedArray(values.take(indices), counts)


def _build_cache_keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    padded = np.pad(data, (0, _KEY_BYTES))
    windows = np.ndarray(len(data), f"V{_KEY_BYTES}", padded, strides=1)
    keys = windows[starts].view(np.uint64).reshape(-1, 2)
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys.T
