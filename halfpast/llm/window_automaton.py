"""An Aho-Corasick automaton over all sliding windows of many items, using about 20 bytes per word.

Windows overlap, so their trie has up to one state per word and depth. States are implicit: each is
identified by its ``depth`` and the ``position`` where its n-gram first occurs in the items. The
next word of that occurrence leads to the same position at ``depth + 1``. Only the other edges are
stored, and each position is the target of at most one of them. The trie also contains the shorter
suffixes of each item, so a failure link always points to the same n-gram without its first word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from halfpast.llm.piece_cache import gather

# Separator between items and between texts. Also used for out-of-vocabulary words.
GAP = -1

_LANE_WORDS = 64


class WindowMatches(NamedTuple):
    """The end offset, length and accepting state of each window match."""

    ends: np.ndarray
    lengths: np.ndarray
    states: np.ndarray


class WindowAutomaton:
    """Matches every n-gram of ``window`` words in an item. Shorter items must match in full."""

    def __init__(self, words: np.ndarray, window: int) -> None:
        """``words`` holds the items' word ids, with a :data:`GAP` before and after each item."""
        self._words = words
        self._window = window
        self._n_words = int(words.max()) + 1
        self._gaps = np.flatnonzero(words == GAP)
        # From depth ``_born`` onward, a position is the first occurrence of its n-gram. At lower
        # depths, follow ``_parents`` to an earlier occurrence.
        self._born = np.full(len(words), window + 1, np.min_scalar_type(window + 1))
        self._parents = np.zeros(len(words), np.int32)
        # Length of the shortest window that ends just before each position.
        self._shortest = np.full(len(words), window, self._born.dtype)

        item_lengths = np.diff(self._gaps) - 1
        first_seen = np.zeros(len(words), np.int32)
        duplicates = np.arange(len(words), dtype=np.int32)
        edges = []
        outputs = []
        for depth in range(1, window + 1):
            at_item_end = words[duplicates + (depth - 1)] == GAP
            first_seen[duplicates[at_item_end]], duplicates = (
                0,
                duplicates[~at_item_end],
            )
            edges.append(self._branch(duplicates, first_seen, depth))
            duplicates = duplicates[first_seen[duplicates] != duplicates]
            self._parents[duplicates] = first_seen[duplicates]
            output_starts = (
                duplicates
                if depth == window
                else self._gaps[:-1][item_lengths == depth] + 1
            )
            outputs.append(
                (
                    self._state_keys(first_seen[output_starts], depth),
                    self._item_at(output_starts),
                )
            )
            if depth < window and len(output_starts):
                ends = (
                    np.flatnonzero(np.isin(first_seen, first_seen[output_starts]))
                    + depth
                )
                self._shortest[ends] = np.minimum(self._shortest[ends], depth)
        self._from_root = edges[0][1]
        self._edge_keys, self._edge_ends = _build_sorted_lookup(edges[1:])
        self._output_keys, self._output_items = _build_sorted_lookup(outputs)

    def find(self, words: np.ndarray) -> WindowMatches:
        """Find all matches in one pass.

        A state depends only on the last few words, so the scan is vectorized over overlapping lanes.
        """
        overlap = self._window - 1
        n_lanes = len(words) // _LANE_WORDS + 1
        padded = np.pad(
            words, (overlap, n_lanes * _LANE_WORDS - len(words)), constant_values=GAP
        )
        lanes = sliding_window_view(padded, overlap + _LANE_WORDS)[::_LANE_WORDS]
        positions, depths, accepted = *np.zeros((2, n_lanes), np.intp), []
        for step, column in enumerate(np.ascontiguousarray(lanes.T), 1 - overlap):
            self._advance(positions, depths, column)
            if step > 0:
                matched = np.flatnonzero(depths >= self._shortest[positions + depths])
                accepted.append(
                    [matched * _LANE_WORDS + step, positions[matched], depths[matched]]
                )
        return self._outputs(*np.concatenate(accepted, axis=1))

    def items_of(self, states: np.ndarray) -> np.ndarray:
        """Return the indices of the items that contain the windows accepted by ``states``.

        The output table omits the first occurrence of a full-length window, so that item is
        derived from the state's position.
        """
        states = np.unique(states)
        starts, ends = (
            self._output_keys.searchsorted(states, side) for side in ("left", "right")
        )
        positions, depths = np.divmod(states, self._window + 1)
        output_items = gather(self._output_items, starts, ends - starts).values
        return np.union1d(
            output_items, self._item_at(positions[depths == self._window])
        )

    def _branch(
        self, duplicates: np.ndarray, first_seen: np.ndarray, depth: int
    ) -> tuple:
        """Update ``first_seen`` for n-grams that diverge at this depth and return the new edges."""
        next_words = self._words[depth - 1 :]
        diverging = duplicates[
            next_words[duplicates] != next_words[first_seen[duplicates]]
        ]
        keys = self._edge_key(first_seen[diverging], depth - 1, next_words[diverging])
        keys, first_idx, inverse = np.unique(
            keys, return_index=True, return_inverse=True
        )
        first_seen[diverging], self._born[diverging[first_idx]] = (
            diverging[first_idx][inverse],
            depth,
        )
        return keys, diverging[first_idx]

    def _advance(
        self, positions: np.ndarray, depths: np.ndarray, words: np.ndarray
    ) -> None:
        """Advance each lane by one word in place, following failure links until an edge matches."""
        positions[words == GAP] = depths[words == GAP] = 0
        pending = np.flatnonzero(words != GAP)
        while len(pending):
            at_root = pending[depths[pending] == 0]
            pending = pending[depths[pending] > 0]
            positions[at_root], depths[at_root] = self._from_root[words[at_root]], 1

            position = positions[pending]
            depth = depths[pending]
            word = words[pending]
            keys = self._edge_key(position, depth, word)
            edge_idx = self._edge_keys.searchsorted(keys)
            has_stored_edge = self._edge_keys[edge_idx] == keys
            can_advance = has_stored_edge | (
                (self._words[position + depth] == word) & (depth < self._window)
            )
            positions[pending[has_stored_edge]] = self._edge_ends[
                edge_idx[has_stored_edge]
            ]
            depths[pending] = np.where(can_advance, depth + 1, depth - 1)
            pending = pending[~can_advance]
            positions[pending] = self._failure(positions[pending], depths[pending])

    def _failure(self, positions: np.ndarray, target_depths: np.ndarray) -> np.ndarray:
        positions = np.where(target_depths > 0, positions + 1, 0)
        while (
            is_duplicate := (self._born[positions] > target_depths) & (positions > 0)
        ).any():
            positions[is_duplicate] = self._parents[positions[is_duplicate]]
        return positions

    def _outputs(
        self, ends: np.ndarray, positions: np.ndarray, depths: np.ndarray
    ) -> WindowMatches:
        """Collect the matches at the given states and along their failure links."""
        matches = [np.zeros((3, 0), np.int64)]
        while len(ends):
            keys = self._state_keys(positions, depths)
            has_output = self._output_keys[self._output_keys.searchsorted(keys)] == keys
            matches.append(
                np.stack([ends, depths, keys])[:, has_output | (depths == self._window)]
            )
            has_more = depths > self._shortest[positions + depths]
            ends = ends[has_more]
            depths = depths[has_more] - 1
            positions = self._failure(positions[has_more], depths)
        return WindowMatches(*np.concatenate(matches, axis=1))

    def _state_keys(
        self, positions: np.ndarray, depths: np.ndarray | int
    ) -> np.ndarray:
        return positions.astype(np.int64) * (self._window + 1) + depths

    def _edge_key(
        self, positions: np.ndarray, depths: np.ndarray | int, words: np.ndarray
    ):
        return self._state_keys(positions, depths) * self._n_words + words

    def _item_at(self, positions: np.ndarray) -> np.ndarray:
        return (self._gaps.searchsorted(positions) - 1).astype(np.int32)


def _build_sorted_lookup(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys and values sorted by key, ending with a sentinel larger than all other keys."""
    sentinel = np.array([np.iinfo(np.int64).max]), np.zeros(1, np.int32)
    keys, values = map(np.concatenate, zip(*parts, sentinel, strict=True))
    order = np.argsort(keys)
    return keys[order], values[order]
