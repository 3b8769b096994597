"""Additive regression trees (Friedman 2001), evaluated on whole batches of rows.

``columns`` always has one contiguous row per feature of the model, with NaN for missing values.
Each split is evaluated on all rows at once, which is faster in NumPy than per-row traversal.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """An internal node. ``node``, ``left`` and ``right`` index the nodes of its tree.

    If ``zero_missing`` is set, a value of exactly 0 is treated as missing.
    """

    node: int
    feature: int
    threshold: float
    categories: tuple[int, ...]
    null_left: bool
    left: int
    right: int
    zero_missing: bool = False


class LeafModel(NamedTuple):
    """A leaf's linear model. Rows missing any of its features fall back to the leaf's value."""

    intercept: float
    features: list[int]
    coefficients: list[float]


@dataclass(frozen=True, eq=False)
class Tree:
    """A regression tree rooted at node 0, with parents before children. Splits have a value of 0.

    ``lines`` maps each linear leaf to its model.
    """

    tree_id: int
    node_ids: list[int]
    values: np.ndarray
    splits: list[Split]
    lines: dict[int, LeafModel] = field(default_factory=dict)

    @property
    def leaves(self) -> list[int]:
        internal_nodes = {split.node for split in self.splits}
        return [
            node for node in range(len(self.node_ids)) if node not in internal_nodes
        ]


@dataclass(frozen=True, eq=False)
class TreeModel:
    """Trees in boosting order, and the feature columns that their splits and leaf models index."""

    name: str
    features: list[str]
    trees: list[Tree]

    @property
    def n_splits(self) -> int:
        return sum(len(tree.splits) for tree in self.trees)

    @property
    def n_terms(self) -> int:
        """The number of intercepts and coefficients across all linear leaves."""
        return sum(
            1 + len(leaf_model.features)
            for tree in self.trees
            for leaf_model in tree.lines.values()
        )


def goes_left(split: Split, columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that would take the split's left branch."""
    values = columns[split.feature]
    if split.zero_missing:
        values = np.where(values == 0, np.nan, values)
    if split.categories:
        left_mask = np.isnan(values) & split.null_left
        for category in split.categories:
            left_mask |= values == category
        return left_mask
    return ~(values > split.threshold) if split.null_left else values <= split.threshold


def _node_indices(tree: Tree) -> list[np.ndarray]:
    """Return each node's index in the smallest unsigned dtype, shaped to broadcast over rows."""
    n_nodes = len(tree.values)
    return list(np.arange(n_nodes, dtype=np.min_scalar_type(n_nodes))[:, None])


def _branchless_select(
    left_mask: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute a branchless ``np.where`` for unsigned integers, whose differences wrap safely."""
    return right + left_mask.view(np.uint8) * (left - right)


def predict_leaf_indices(tree: Tree, columns: np.ndarray) -> np.ndarray:
    """Return the index of the leaf that each row reaches."""
    leaves_by_node = dict(enumerate(_node_indices(tree)))
    for split in reversed(tree.splits):
        left_mask = goes_left(split, columns)
        leaves_by_node[split.node] = _branchless_select(
            left_mask, leaves_by_node.pop(split.left), leaves_by_node.pop(split.right)
        )
    return np.broadcast_to(leaves_by_node[0], columns.shape[1])


def predict_tree(tree: Tree, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's prediction and whether its linear leaf fell back to the constant value."""
    leaves = predict_leaf_indices(tree, columns)
    predictions = tree.values.take(leaves)
    is_fallback = np.zeros(len(leaves), bool)
    for leaf, leaf_model in tree.lines.items():
        rows = np.flatnonzero(leaves == leaf)
        terms = columns[np.ix_(leaf_model.features, rows)].T * leaf_model.coefficients
        fitted = leaf_model.intercept + terms.sum(axis=1)
        is_fallback[rows] = np.isnan(fitted)
        predictions[rows] = np.where(np.isnan(fitted), tree.values[leaf], fitted)
    return predictions, is_fallback


def tree_scores(model: TreeModel, columns: np.ndarray) -> np.ndarray:
    """Return each tree's contribution to each row's score, with shape (trees, rows)."""
    return np.stack([predict_tree(tree, columns)[0] for tree in model.trees])


def total_scores(model: TreeModel, columns: np.ndarray) -> np.ndarray:
    """Return each row's score, summed in tree order."""
    return sum(predict_tree(tree, columns)[0] for tree in model.trees)


def scores_and_fallbacks(model: TreeModel, columns: np.ndarray) -> np.ndarray:
    """Return each row's score and linear leaf fallback count, with shape (2, rows)."""
    return sum(np.stack(predict_tree(tree, columns)) for tree in model.trees)


def scores_without_each_feature(model: TreeModel, columns: np.ndarray) -> np.ndarray:
    """Return scores with each feature ablated, then the baseline, with shape (features + 1, rows).

    Ablating a feature (setting it to missing) only affects subtrees that split on it, so each
    subtree keeps its baseline plus one result per feature it uses, and every split is evaluated
    once. Ablation also affects linear leaves, so a model that has any is scored once per feature.
    """
    baseline_index = len(model.features)
    if model.n_terms:
        ablation_masks = np.eye(baseline_index + 1, baseline_index, dtype=bool)[
            ..., None
        ]
        return np.stack(
            [
                total_scores(model, np.where(mask, np.nan, columns))
                for mask in ablation_masks
            ]
        )
    deltas = np.zeros((baseline_index + 1, columns.shape[1]))
    score = np.zeros(columns.shape[1])
    for tree in model.trees:
        leaves_by_node = {
            node: {baseline_index: index}
            for node, index in enumerate(_node_indices(tree))
        }
        for split in reversed(tree.splits):
            left, right = leaves_by_node.pop(split.left), leaves_by_node.pop(
                split.right
            )
            left_mask = goes_left(split, columns)
            leaves_by_node[split.node] = {
                ablated: _branchless_select(
                    left_mask,
                    *(
                        child.get(ablated, child[baseline_index])
                        for child in (left, right)
                    ),
                )
                for ablated in left | right
            }
            null_child = left if split.null_left else right
            leaves_by_node[split.node][split.feature] = null_child.get(
                split.feature, null_child[baseline_index]
            )
        tree_score = tree.values.take(leaves_by_node[0].pop(baseline_index))
        score += tree_score
        for ablated, leaves in leaves_by_node[0].items():
            deltas[ablated] += tree.values.take(leaves) - tree_score
    return score + deltas
