"""Verify candidate edges against the full shingle sets, without a row for every pair in a group."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from halfpast.llm.components import connected_components, local_components
from halfpast.llm.crowds import RegroupingConfig
from halfpast.llm.shingles import SimilarityConfig

# Minimum block capacity used by one set, which bounds the number of sets per block.
_MIN_WEIGHT = 500
_COLUMNS_PER_CHUNK = 2048


def find_verified_components(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    materialize: Callable[[DataFrame], DataFrame],
    block_shingles: int,
) -> DataFrame:
    """Return the components (``node``, ``label``) of all verified edges within candidate groups.

    Each set is first compared with up to two neighbors, which connects most duplicates at linear
    cost. Any pair in a group that could still merge two components is then compared, block by
    block. Members with the same ``kin`` need no comparison: they are either already in the same
    component, or members of an oversized group that cannot match each other.
    """
    labels = connected_components(
        _verify_neighbor_edges(candidates, shingle_sets, similarity), materialize
    )
    weights = shingle_sets.select(
        "node", greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight")
    )
    members = materialize(
        candidates.select("group", "node")
        .repartition("node")
        .distinct()
        .join(weights, "node")
        .join(labels, "node", "left")
        .withColumn("label", coalesce("label", "node"))
    ).withColumn("kin", col("label"))
    regrouping = RegroupingConfig(similarity, block_shingles, materialize)
    members = regrouping.arrange(members, shingle_sets)
    plans = materialize(regrouping.plans(members))

    def compare_blocks(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        return _compute_tile_edges(tile, key[1].as_py(), key[2].as_py(), similarity)

    tiles = _tiles(members, plans).join(shingle_sets.select("node", "shingles"), "node")
    component_edges = tiles.groupBy("group", "low", "high").applyInArrow(
        compare_blocks, "node long, label long"
    )
    return connected_components(labels.unionByName(component_edges), materialize)


def _verify_neighbor_edges(
    candidates: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges from each node to its highest-agreement and lowest-id neighbors.

    The former is the most likely match, and the latter connects a large group through one node.
    """
    neighbor_ids = array(
        F.max(struct("agreement", "partner"))["partner"], F.min("partner")
    )
    neighbors = (
        candidates.filter(isnotnull("partner"))
        .groupBy("node")
        .agg(neighbor_ids.alias("partners"))
    )
    neighbor_sets = shingle_sets.select(
        col("node").alias("partner"), col("shingles").alias("theirs")
    )
    pairs = neighbors.join(shingle_sets, "node").withColumn(
        "partner", explode(array_distinct("partners"))
    )
    n_shared = size(array_intersect("shingles", "theirs")).cast("long")
    overlaps = pairs.join(neighbor_sets, "partner").withColumn(
        "shared", explode(array(n_shared))
    )
    meets_threshold = similarity.links(col("shared"), col("n_shingles"), size("theirs"))
    return overlaps.filter(meets_threshold).select("node", "partner")


def _tiles(members: DataFrame, plans: DataFrame) -> DataFrame:
    """Replicate each member to the block pairs (``low``, ``high``) that include its block.

    A group's largest ``kin`` occupies the last blocks, which need not be compared with each other.
    ``plans`` is materialized so that adaptive query execution can split a skewed group in the join.
    """
    n_main = col("n_main")
    n_other = col("n_other")
    node_hash = xxhash64("node")
    is_main = col("kin") == col("main_kin")
    block = when(is_main, n_other + pmod(node_hash, n_main)).otherwise(
        pmod(node_hash, n_other)
    )
    n_paired_blocks = when(is_main, n_other).otherwise(n_other + n_main)
    with_block = members.join(plans, "group").withColumn("block", block)
    replicated = with_block.withColumn(
        "met", explode(sequence(lit(0), n_paired_blocks - 1))
    )
    tile_keys = least("block", "met").alias("low"), greatest("block", "met").alias(
        "high"
    )
    return replicated.select("group", *tile_keys, "block", "node", "label")


def _compute_tile_edges(
    tile: pa.Table, low: int, high: int, similarity: SimilarityConfig
) -> pa.Table:
    """Return a spanning forest of the component labels connected by matches between two blocks."""
    blocks = tile["block"].to_numpy()
    shingle_sets = tile["shingles"].combine_chunks()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    n_shared = _count_shared_shingles(
        shingle_sets.flatten().to_numpy(), sizes, left, right
    )
    rows, columns = np.nonzero(
        similarity.links(n_shared, sizes[left, None], sizes[right])
    )
    labels, label_idx = np.unique(tile["label"].to_numpy(), return_inverse=True)
    roots = labels[
        local_components(len(labels), label_idx[left[rows]], label_idx[right[columns]])
    ]
    return pa.table({"node": labels[roots != labels], "label": roots[roots != labels]})


def _count_shared_shingles(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes for pairs of different sets by multiplying incidence matrices."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_idx = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_duplicate = np.append(False, shingles[1:] == shingles[:-1])
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    set_idx = set_idx[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    n_columns = columns.max(initial=-1) + 1

    n_shared = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_columns, _COLUMNS_PER_CHUNK):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_CHUNK]))
        incidence = np.zeros(
            (len(sizes), min(_COLUMNS_PER_CHUNK, n_columns - start)), np.float32
        )
        incidence[set_idx[chunk], columns[chunk] - start] = 1
        n_shared += (incidence[left] @ incidence[right].T).astype(np.int64)
    return n_shared
