"""A byte-level BPE vocabulary that applies its merges to whole batches of words."""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfpast.llm.buffers import to_byte_buffer, segment_sums
from halfpast.llm.piece_cache import RaggedArray

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

_REMOVED = -1
_POSITION_BATCH_SIZE = 1 << 20


class Vocabulary:
    """BPE tokens indexed by rank, which is also the token id, and their merge rules."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        """Raise ``ValueError`` if a byte has no token or a token ranks before one of its parts."""
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"a byte-level vocabulary needs a token for the bytes {missing}"
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(by_rank.get, range(max(by_rank) + 1)), pa.large_binary()
        )
        self._byte_ids = np.int32([ranks[bytes([byte])] for byte in range(256)])

        multibyte = [
            (rank, token) for rank, token in sorted(by_rank.items()) if len(token) > 1
        ]
        pairs = {rank: _infer_merge_pair(token, ranks) for rank, token in multibyte}
        merges = [(rank, *pair) for rank, pair in pairs.items() if pair]
        self._merges = np.array(merges, np.int64).reshape(-1, 3)
        self._unmerged = np.int32([rank for rank, pair in pairs.items() if not pair])
        keys = _pair_keys(self._merges[:, 1], self._merges[:, 2])
        self._pair_keys = np.append(np.sort(keys), np.iinfo(np.int64).max)
        self._pair_ranks = self._merges[np.argsort(keys), 0]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a ``.tiktoken`` file; by default the multilingual one in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb"
        ) as lines:
            entries = filter(None, map(bytes.split, lines))
            return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def replay(self, words: pa.Array) -> RaggedArray:
        """Encode a batch of non-empty words as token ids by applying the merges in rank order.

        Each word's tokens form a linked list. An inverted index maps each mergeable pair to its
        positions, so a merge visits only its own occurrences and indexes only the new pairs on
        either side. Entries invalidated by an earlier merge are discarded lazily.
        """
        data, offsets = to_byte_buffer(words)
        n_bytes = len(data)
        ids = np.append(self._byte_ids[data], np.int32(_REMOVED))
        self._take_unmerged_words(words, ids, offsets)
        next_pos = np.arange(1, n_bytes + 2, dtype=np.int32)
        prev_pos = next_pos - 2
        next_pos[offsets - 1] = prev_pos[offsets] = n_bytes
        index = defaultdict(list)

        def index_pairs(positions: np.ndarray) -> None:
            keys = _pair_keys(ids[positions], ids[next_pos[positions]])
            key_indices = self._pair_keys.searchsorted(keys)
            can_merge = self._pair_keys[key_indices] == keys
            entries = np.sort(
                self._pair_ranks[key_indices[can_merge]] << 32 | positions[can_merge]
            )
            ranks = entries >> 32
            positions = entries.astype(np.int32)
            splits = (np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()
            for start, end in pairwise(
                [0, *splits, len(entries)] if len(entries) else []
            ):
                index[ranks.item(start)].append(positions[start:end])

        for batch_start in range(0, n_bytes, _POSITION_BATCH_SIZE):
            index_pairs(
                np.arange(batch_start, min(batch_start + _POSITION_BATCH_SIZE, n_bytes))
            )
        for rank, left, right in self._merges.tolist():
            if rank not in index:
                continue
            positions = np.concatenate(index.pop(rank), dtype=np.intp)
            positions = positions[
                (ids[positions] == left) & (ids[next_pos[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = _drop_overlapping_merges(np.unique(positions), next_pos)
            right_positions = next_pos[positions]
            ids[positions], ids[right_positions] = rank, _REMOVED
            next_pos[positions] = successors = next_pos[right_positions]
            prev_pos[successors] = positions
            index_pairs(np.concatenate([prev_pos[positions], positions]))
        return RaggedArray(ids[ids != _REMOVED], segment_sums(ids != _REMOVED, offsets))

    def _take_unmerged_words(
        self, words: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Update ``ids`` in place for words that exactly match a token that no merge produces."""
        matches = (
            pc.index_in(words, self.tokens.take(self._unmerged))
            .fill_null(-1)
            .to_numpy()
        )
        for word_idx in np.flatnonzero(matches >= 0):
            ids[offsets[word_idx] : offsets[word_idx + 1]] = _REMOVED
            ids[offsets[word_idx]] = self._unmerged[matches[word_idx]]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_merges(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of identical tokens, starting from the left."""
    indices = np.arange(len(positions))
    is_run_start = np.append(True, next_pos[positions[:-1]] != positions[1:])
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]


def _infer_merge_pair(
    token: bytes, ranks: Mapping[bytes, int]
) -> tuple[int, int] | None:
    """Find a token's final merge by encoding its own bytes, since rank files do not list merges."""
    parts = [token[pos : pos + 1] for pos in range(len(token))]
    max_rank = -1
    while len(parts) > 2:
        adjacent_pairs = enumerate(map(bytes.__add__, parts, parts[1:]))
        candidates = [
            (ranks[pair], pos) for pos, pair in adjacent_pairs if pair in ranks
        ]
        if not candidates:
            return None
        rank, pos = min(candidates)
        max_rank = max(max_rank, rank)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    if max_rank > ranks[token]:
        raise ValueError(f"the token {token!r} ranks before one of its parts")
    return ranks[parts[0]], ranks[parts[1]]
