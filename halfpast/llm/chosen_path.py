"""Candidate search for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Independent trees partition the sets by their MinHash tokens until each tree node is small enough
for pairwise comparison. Spark splits the large upper nodes level by level. Once a subtree fits
in a single task, that task traverses it down to the leaves.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, lit, pmod, posexplode, shiftright, xxhash64

from halfpast.frames import broadcast_if_small, union_all
from halfpast.llm.components import local_components
from halfpast.llm.shingles import (
    SKETCH_WORDS,
    SimilarityConfig,
    count_sketch_matches,
    mix_hash64,
)


def find_candidate_groups(
    sets: DataFrame,
    similarity: SimilarityConfig,
    checkpoint: Callable[[DataFrame], DataFrame],
    leaf_size: int,
    rows_per_task: int,
) -> DataFrame:
    """Group potentially similar sets using their ``node``, ``paths`` and ``sketch`` columns.

    Returns one row per ``group`` and ``node``, never pairs. A group is either a connected
    component of similar sketches within a leaf, or a whole tree node that is still oversized at
    the last level (e.g. due to many near-duplicates). ``partner`` is the best match found, ranked
    by sketch ``agreement``.
    """
    entries = sets.select("node", "sketch", posexplode("paths").alias("tree", "path"))
    n_buckets = max(math.ceil(sets.count() * similarity.n_trees / rows_per_task), 1)
    subtrees = _split_skewed_subtrees(entries, similarity, checkpoint, rows_per_task)
    bucketed = subtrees.withColumn("subtree", pmod("subtree", lit(n_buckets)))

    def search(bucket: pa.Table) -> pa.Table:
        return _search_subtrees(bucket, similarity, leaf_size)

    schema = "group long, node long, partner long, agreement int"
    return bucketed.groupBy("subtree").applyInArrow(search, schema)


def _split_skewed_subtrees(
    entries: DataFrame,
    similarity: SimilarityConfig,
    checkpoint: Callable[[DataFrame], DataFrame],
    rows_per_task: int,
) -> DataFrame:
    """Assign each entry the first ``subtree`` on its path that fits in a task, and its ``level``.

    Subtrees that are still oversized at the last level are salted and get level ``depth + 1``.
    """
    assigned = []
    for level in range(1, similarity.depth + 1):
        prefix = shiftright("path", similarity.step_bits * (similarity.depth - level))
        entries = entries.withColumns(
            {"level": lit(level), "subtree": xxhash64("tree", lit(level), prefix)}
        )
        skewed = checkpoint(
            entries.groupBy("subtree").count().filter(col("count") > rows_per_task)
        )
        if skewed.isEmpty():
            return union_all([*assigned, entries])
        skewed = broadcast_if_small(skewed)
        assigned.append(entries.join(skewed, "subtree", "anti"))
        skewed_entries = entries.join(skewed, "subtree")
        entries = skewed_entries.drop("count")
    salt = pmod(xxhash64("node", "tree"), ceil(col("count") / rows_per_task))
    salted = skewed_entries.withColumns(
        {"level": lit(level + 1), "subtree": xxhash64("subtree", salt)}
    )
    return union_all([*assigned, salted.drop("count")])


def _search_subtrees(
    bucket: pa.Table, similarity: SimilarityConfig, leaf_size: int
) -> pa.Table:
    nodes, trees, paths = (
        bucket[name].to_numpy().astype(np.uint64) for name in ("node", "tree", "path")
    )
    order = np.lexsort((mix_hash64(mix_hash64(nodes) + trees), paths, trees))
    nodes = nodes[order]
    trees = trees[order]
    paths = paths[order]
    buffer = bucket["sketch"].combine_chunks().take(order).buffers()[-1]
    sketches = np.frombuffer(buffer, np.uint64, len(order) * SKETCH_WORDS).reshape(
        len(order), -1
    )

    leaves, is_oversized = _assign_leaves(
        trees, paths, bucket["level"].to_numpy()[order], similarity, leaf_size
    )
    left, right, agreements = _find_similar_pairs(
        leaves, sketches, similarity.min_agreement, leaf_size
    )
    best_match = np.full(len(nodes), -1)
    np.maximum.at(best_match, left, agreements * len(nodes) + right)
    np.maximum.at(best_match, right, agreements * len(nodes) + left)
    best_agreement, partners = np.divmod(best_match, len(nodes))

    # Derive a small group's id from its members, so the same group gets the same id in every tree.
    components = local_components(len(nodes), left, right)
    hashes = np.zeros_like(nodes)
    np.add.at(hashes, components, mix_hash64(nodes + 1))
    group_ids = np.where(
        is_oversized, mix_hash64(mix_hash64(paths) + trees), hashes[components]
    )
    candidates = {
        "group": group_ids.view(np.int64),
        "node": nodes.view(np.int64),
        "partner": pa.array(nodes.view(np.int64)[partners], mask=best_match < 0),
        "agreement": best_agreement.astype(np.int32),
    }
    return pa.table(candidates).filter(is_oversized | (best_match >= 0))


def _assign_leaves(
    trees: np.ndarray,
    paths: np.ndarray,
    levels: np.ndarray,
    similarity: SimilarityConfig,
    leaf_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each sorted entry's leaf, and whether that leaf is oversized."""
    leaves = np.zeros(len(paths), np.intp)
    is_oversized = np.ones(len(paths), bool)
    for level in range(1, similarity.depth + 1):
        prefixes = paths >> similarity.step_bits * (similarity.depth - level)
        starts = np.flatnonzero(
            np.append(True, (prefixes[1:] != prefixes[:-1]) | (trees[1:] != trees[:-1]))
        )
        sizes = np.diff(starts, append=len(paths))
        leaves = np.where(is_oversized, np.repeat(starts, sizes), leaves)
        is_oversized &= np.repeat(sizes > leaf_size, sizes) | (levels > level)
    return leaves, is_oversized


def _find_similar_pairs(
    leaves: np.ndarray, sketches: np.ndarray, min_agreement: int, leaf_size: int
) -> np.ndarray:
    """Compare all sketch pairs in small leaves, and a sliding window in oversized leaves."""
    pairs = [np.zeros((3, 0), np.intp)]
    rows = np.arange(len(leaves))
    padded = np.append(leaves, -1)
    for offset in range(1, leaf_size):
        rows = rows[padded[rows + offset] == leaves[rows]]
        agreements = count_sketch_matches(
            sketches.take(rows, axis=0), sketches.take(rows + offset, axis=0)
        )
        is_match = agreements >= min_agreement
        pairs.append(
            np.stack([rows[is_match], rows[is_match] + offset, agreements[is_match]])
        )
    return np.concatenate(pairs, axis=1)
