"""Gradient-boosted trees with logistic loss, trained on an in-memory sample."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from halfpast.llm.logistic import prior_log_odds, sigmoid

_NUM_BINS = 64
_L2_PENALTY = 1.0
_MIN_GAIN = 1e-3


class Condition(NamedTuple):
    """A split condition: feature value > ``threshold`` if ``above``, otherwise <= ``threshold``."""

    feature: int
    above: bool
    threshold: float


@dataclass(frozen=True)
class Tree:
    """A full binary tree in heap order. An infinite threshold sends every row left."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        values = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        node = np.zeros(len(samples), np.intp)
        for _ in range(len(self.features).bit_length()):
            node = (
                2 * node
                + 1
                + (values[row_offsets + self.features[node]] > self.thresholds[node])
            )
        return self.leaves[node - len(self.features)]

    def paths(self, node: int = 0, path: tuple = ()) -> Iterator[tuple[Condition, ...]]:
        """Yield the split conditions on the path to each non-root node."""
        if node >= len(self.features):
            return
        feature = int(self.features[node])
        threshold = float(self.thresholds[node])
        if np.isinf(threshold):
            yield from self.paths(2 * node + 1, path)
            return
        for above in (False, True):
            child_path = (*path, Condition(feature, above, threshold))
            yield child_path
            yield from self.paths(2 * node + 1 + above, child_path)


@dataclass(frozen=True)
class BoostedTrees:
    """An additive tree ensemble that predicts the log odds of label 1."""

    base: float
    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        learning_rate: float = 0.3,
        feature_fraction: float = 0.6,
    ) -> BoostedTrees:
        """Fit the ensemble with one Newton step per tree, using seeded feature subsampling."""
        base = prior_log_odds(labels)
        if len(np.unique(labels)) < 2:
            return cls(base, ())
        rng = np.random.default_rng(0)
        bin_edges = np.stack([_compute_bin_edges(column) for column in samples.T])
        bins = np.stack(list(map(np.searchsorted, bin_edges, samples.T)), axis=1)
        n_selected = max(1, round(feature_fraction * len(bin_edges)))
        log_odds, trees = np.full(len(samples), base), []
        for _ in range(n_trees):
            selected = rng.choice(len(bin_edges), n_selected, replace=False)
            probs = sigmoid(log_odds)
            tree = _grow_tree(
                bins[:, selected],
                bin_edges[selected],
                labels - probs,
                probs * (1 - probs),
                depth,
            )
            trees.append(
                Tree(
                    selected[tree.features],
                    tree.thresholds,
                    tree.leaves * learning_rate,
                )
            )
            log_odds += trees[-1].predict(samples)
        return cls(base, tuple(trees))

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        return sum(
            (tree.predict(samples) for tree in self.trees),
            np.full(len(samples), self.base),
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the midpoints between a feature's quantiles, padded with infinity."""
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, _NUM_BINS), method="nearest")
    )
    midpoints = (quantiles[:-1] + quantiles[1:]) / 2
    return np.pad(midpoints, (0, _NUM_BINS - len(midpoints)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray,
    bin_edges: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Tree:
    """Grow a tree level by level, choosing splits from one histogram per node and feature."""
    n_rows, n_features = bins.shape
    flat_bins = bins + np.arange(n_features) * _NUM_BINS
    weights = [np.repeat(values, n_features) for values in (residuals, hessians)]
    node, features, thresholds = np.zeros(n_rows, np.intp), [], []
    for level in range(depth):
        shape = (1 << level, n_features, _NUM_BINS)
        index = (flat_bins + node[:, None] * (n_features * _NUM_BINS)).ravel()
        grad, hess = (
            np.bincount(index, x, np.prod(shape)).reshape(shape).cumsum(2)
            for x in weights
        )
        total_grad = grad[..., -1:]
        total_hess = hess[..., -1:]
        gain = (
            _leaf_score(grad, hess)
            + _leaf_score(total_grad - grad, total_hess - hess)
            - _leaf_score(total_grad, total_hess)
        )
        feature, split_bin = np.divmod(gain.reshape(shape[0], -1).argmax(1), _NUM_BINS)
        split_bin[gain.max((1, 2)) < _MIN_GAIN] = _NUM_BINS - 1
        features.append(feature)
        thresholds.append(bin_edges[feature, split_bin])
        node = 2 * node + (bins[np.arange(n_rows), feature[node]] > split_bin[node])
    grad, hess = (np.bincount(node, x, 1 << depth) for x in (residuals, hessians))
    return Tree(
        np.concatenate(features),
        np.concatenate(thresholds),
        grad / (hess + _L2_PENALTY),
    )


def _leaf_score(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    return grad * grad / (hess + _L2_PENALTY)
