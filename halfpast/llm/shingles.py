"""Word shingles as sets of 64-bit hashes, with MinHash sketches and LSH tree paths."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash

# MinHash values per sketch, each truncated to two bits (b-bit MinHash; Li and König, 2010).
SKETCH_HASHES = 192
SKETCH_WORDS = 2 * SKETCH_HASHES // 64

# Fraction of the false negative budget (1 - recall) allocated to sketch filtering.
_SKETCH_MISS_RATE = 0.1
_TOKENS_PER_CHUNK = 2048


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash mixer to unsigned 64-bit integers."""
    values = (values ^ values >> 31) * 0x9E3779B97F4A7C15
    values = (values ^ values >> 29) * 0xBF58476D1CE4E5B9
    return values ^ values >> 32


_SKETCH_SEEDS = mix_hash64(np.arange(SKETCH_HASHES, dtype=np.uint64) + (1 << 40))


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH search parameters for near-duplicate detection.

    Two texts match when the Jaccard similarity of their shingle sets is at least ``threshold``. A
    pair exactly at the threshold is found with probability at least ``recall``, and more similar
    pairs are far less likely to be missed. A greater ``depth`` separates unrelated texts better but
    requires more trees.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    depth: int = 5

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie strictly between 0 and 1")
        if self.shingle_words < 1 or not 1 <= self.depth <= 12:
            raise ValueError(
                "a shingle has at least one word, and a tree 1 to 12 levels"
            )

    @property
    def n_trees(self) -> int:
        """Number of trees needed to reach ``recall`` even if a pair must collide at every level."""
        miss_rate = (1 - self.recall) * (1 - _SKETCH_MISS_RATE)
        return math.ceil(
            math.log(miss_rate) / math.log1p(-(self.threshold**self.depth))
        )

    @property
    def step_bits(self) -> int:
        """Number of path bits that encode the branch taken at each level."""
        return 63 // self.depth

    @property
    def min_agreement(self) -> int:
        """Minimum number of equal sketch positions expected for a match (a binomial quantile)."""
        p_match = self.threshold + (1 - self.threshold) / 4
        cdf = 0.0
        for n_matches in range(SKETCH_HASHES):
            n_mismatches = SKETCH_HASHES - n_matches
            cdf += (
                math.comb(SKETCH_HASHES, n_matches)
                * p_match**n_matches
                * (1 - p_match) ** n_mismatches
            )
            if cdf > (1 - self.recall) * _SKETCH_MISS_RATE:
                return n_matches
        return SKETCH_HASHES

    def links(self, n_shared, size, other_size):
        """Test the Jaccard threshold in integer arithmetic, on NumPy arrays or Spark columns."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            n_shared * threshold.denominator
            >= (size + other_size - n_shared) * threshold.numerator
        )

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of a text.

        The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
        ``shingle_words`` words yields one shingle, and a text with no words yields none.
        """
        words = text.encode().lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return hashes
        width = min(self.shingle_words, len(words))
        shingles = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            shingles = mix_hash64(shingles + hashes[offset : offset + len(shingles)])
        shingles.sort()
        return shingles[np.append(True, shingles[1:] != shingles[:-1])]

    def paths(self, shingles: np.ndarray) -> np.ndarray:
        """Return the root-to-leaf path of a shingle set in each LSH tree.

        Each node has its own hash function and branches on the set's MinHash value. Two sets take
        the same branch with probability equal to their Jaccard similarity.
        """
        nodes = mix_hash64(np.arange(1, self.n_trees + 1, dtype=np.uint64))
        paths = np.zeros_like(nodes)
        for _ in range(self.depth):
            nodes = mix_hash64(nodes + _compute_minhashes(shingles, nodes))
            paths = paths << self.step_bits | nodes >> (64 - self.step_bits)
        return paths.view(np.int64)


def compute_minhash_sketch(shingles: np.ndarray) -> bytes:
    """Return a set's 2-bit MinHash sketch, packed as all high bits followed by all low bits."""
    codes = mix_hash64(
        _compute_minhashes(shingles, _SKETCH_SEEDS) + _SKETCH_SEEDS
    ).astype(np.uint8)
    return np.packbits([codes & 2, codes & 1]).tobytes()


def count_sketch_matches(
    sketches: np.ndarray, other_sketches: np.ndarray
) -> np.ndarray:
    """Count the matching positions in each pair of sketches, given as rows of 64-bit words."""
    high_diff, low_diff = np.hsplit(sketches ^ other_sketches, 2)
    return SKETCH_HASHES - sum(
        np.bitwise_count(high_diff | low_diff).T.astype(np.int32)
    )


def _compute_minhashes(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return one MinHash value per seed.

    Shingles are already hashed, so a single multiplication is a good enough permutation.
    """
    multipliers = seeds.astype(np.uint32)[:, None] | 1
    tokens = shingles.astype(np.uint32)
    minhashes = np.full(len(seeds), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(tokens), _TOKENS_PER_CHUNK):
        minhashes = np.minimum(
            minhashes, (multipliers * tokens[start : start + _TOKENS_PER_CHUNK]).min(1)
        )
    return minhashes
