"""Connected components for distributed graphs and for small in-memory graphs within a task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when


def connected_components(
    pairs: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Map each ``node`` in an edge list to a ``label``, the minimum node id in its component.

    The minimum nodes themselves are omitted. Alternates large-star and small-star steps (Kiveris
    et al., 2014), which converges in few iterations even on long chains. Each step is an
    aggregation and a join, so no adjacency list is collected. ``checkpoint`` truncates the lineage
    after each iteration.
    """
    node_cols = pairs.columns
    edges = pairs.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("label")
    )
    edges = checkpoint(edges.filter("node <> label"))
    while True:
        # AQE only splits a high-degree node's skewed partition if the other side is reshuffled.
        parents = (
            _min_label_per_node(edges)
            .withColumnRenamed("node", "label")
            .hint("rebalance")
        )
        large_star = edges.join(parents, "label", "left").select(
            "node",
            coalesce("lowest", "label").alias("label"),
            isnotnull("lowest").alias("moved"),
        )
        is_min_label = col("label") == col("lowest")
        small_star = large_star.join(_min_label_per_node(large_star), "node").select(
            when(is_min_label, col("node")).otherwise(col("label")).alias("node"),
            col("lowest").alias("label"),
            (col("moved") | ~is_min_label).alias("moved"),
        )
        updated = checkpoint(
            small_star.groupBy("node", "label").agg(F.max("moved").alias("moved"))
        )
        edges = updated.drop("moved")
        if updated.filter("moved").isEmpty():
            return edges


def _min_label_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("label").alias("lowest"))


def local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the minimum node in its component, using hooking and pointer jumping."""
    labels = np.arange(n_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, next_labels := labels[labels]):
            labels = next_labels
        src, dst = labels[src], labels[dst]
    return labels
