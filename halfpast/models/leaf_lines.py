"""Fit linear leaf models on the path features of trained trees (Shi, Li and Li 2019).

Each leaf gets a weighted ridge regression of the ensemble's residuals on the numeric features of
its decision path. This needs only Gram matrices, which are additive across batches. All trees fit
the same residuals, so their leaf models are then scaled by a shared step size.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from halfpast.models.trees import (
    LeafModel,
    Tree,
    TreeModel,
    predict_leaf_indices,
    total_scores,
)

# A feature whose variance is below this fraction of its mean square is constant up to rounding.
_CONSTANT_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearLeafOptions:
    """Linear leaf settings. ``ridge`` is the L2 penalty as a multiple of each feature's variance.

    A leaf stays constant unless it has ``min_rows`` labelled rows with no missing path features.
    """

    ridge: float = 1.0
    min_rows: int = 30

    def __post_init__(self) -> None:
        if not self.ridge > 0 or self.min_rows < 1:
            raise ValueError("ridge and min_rows must be positive")


def path_features(tree: Tree) -> dict[int, list[int]]:
    """Return the numeric features on each leaf's decision path, omitting leaves with none."""
    features_by_node = {0: set()}
    for split in tree.splits:
        split_features = set() if split.categories else {split.feature}
        features_by_node[split.left] = features_by_node[split.right] = (
            features_by_node.pop(split.node) | split_features
        )
    return {
        leaf: sorted(features)
        for leaf, features in features_by_node.items()
        if features
    }


def compute_leaf_gram_matrices(
    model: TreeModel, columns: np.ndarray, target: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Return each leaf's usable row count and weighted Gram matrix of [1, features, residual]."""
    residuals = target - total_scores(model, columns)
    stats = [np.zeros(0)]
    for tree in model.trees:
        leaves = predict_leaf_indices(tree, columns)
        for leaf, features in path_features(tree).items():
            rows = np.flatnonzero((leaves == leaf) & (weight > 0))
            rows = rows[~np.isnan(columns[np.ix_(features, rows)]).any(axis=0)]
            values = columns[np.ix_(features, rows)]
            terms = np.vstack([np.ones(len(rows)), values, residuals[rows]])
            stats += [len(rows), ((terms * weight[rows]) @ terms.T).ravel()]
    return np.hstack(stats)


def with_leaf_models(
    model: TreeModel,
    leaf_stats: np.ndarray,
    options: LinearLeafOptions,
    step: float = 1.0,
) -> TreeModel:
    """Add the regressions solved from :func:`compute_leaf_gram_matrices`, scaled by ``step``."""
    trees, end = [], 0
    for tree in model.trees:
        leaf_models = {}
        for leaf, features in path_features(tree).items():
            width = len(features) + 2
            start, end = end, end + 1 + width**2
            if leaf_stats[start] < options.min_rows:
                continue
            offset, slopes = _solve_ridge(
                leaf_stats[start + 1 : end].reshape(width, width), options.ridge
            )
            intercept = float(tree.values[leaf] + step * offset)
            is_nonzero = slopes != 0
            active_features = np.compress(is_nonzero, features)
            coefficients = step * slopes[is_nonzero]
            leaf_models[leaf] = LeafModel(
                intercept, active_features.tolist(), coefficients.tolist()
            )
        trees.append(replace(tree, lines=leaf_models))
    return replace(model, trees=trees)


def _solve_ridge(gram: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Solve for the intercept and slopes, standardizing features as their scales differ widely."""
    means = gram[0, 1:] / gram[0, 0]
    second_moments = gram[1:, 1:] / gram[0, 0]
    covariances = second_moments - np.outer(means, means)
    varying = np.flatnonzero(
        covariances.diagonal()[:-1]
        > _CONSTANT_TOLERANCE * second_moments.diagonal()[:-1]
    )
    scales = np.sqrt(covariances.diagonal()[varying])
    system = covariances[np.ix_(varying, varying)] / np.outer(scales, scales)
    system += ridge * np.eye(len(varying))
    slopes = np.zeros(len(means) - 1)
    slopes[varying] = (
        np.linalg.solve(system, covariances[varying, -1] / scales) / scales
    )
    return means[-1] - slopes @ means[:-1], slopes
