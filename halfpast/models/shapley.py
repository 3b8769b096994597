"""Exact Shapley values of additive trees under cover-weighted averaging (Lundberg et al. 2020).

A leaf contributes its value times a product with one factor per feature on its path. A known
feature's factor is 1 if the row passes that feature's splits and 0 otherwise; an unknown feature's
is the fraction of cover that passes. For such a product, the Shapley value of feature ``i`` is::

    (passes[i] - fraction[i]) * integral over t in [0, 1] of
        the product over j != i of (t * passes[j] + (1 - t) * fraction[j])

(Owen 1972). The integrand is a polynomial, so Gauss-Legendre quadrature is exact.

A linear leaf also contributes its linear prediction minus its constant value, if none of its
features is missing. Unknown features are treated as independent, each with the non-null rate and
mean observed among the rows in that leaf. This difference is therefore also a sum of such
products, and a single quadrature covers all its terms.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

from halfpast.models.trees import Tree, TreeModel, goes_left, predict_leaf_indices


class Background(NamedTuple):
    """A feature's non-null rate and non-null mean within a leaf. Defaults to always missing."""

    presence: float = 0.0
    mean: float = 0.0


# Keyed by (tree_id, leaf, feature).
Backgrounds = Mapping[tuple[int, int, int], Background]
Path = dict[int, tuple[np.ndarray, float]]
Quadrature = tuple[np.ndarray, np.ndarray]


def compute_cover_fractions(tree: Tree, leaf_counts: np.ndarray) -> np.ndarray:
    """Return each node's fraction of its parent's cover, or 0.5 if no row reaches the parent."""
    cover = leaf_counts.astype(float)
    fractions = np.ones(len(cover))
    for split in reversed(tree.splits):
        children = [split.left, split.right]
        cover[split.node] = cover[children].sum()
        fractions[children] = (
            cover[children] / cover[split.node] if cover[split.node] else 0.5
        )
    return fractions


def compute_term_sums(model: TreeModel, columns: np.ndarray) -> np.ndarray:
    """Return the leaf row count, non-null count and feature sum for each linear leaf term."""
    sums = []
    for tree in model.trees:
        leaves = predict_leaf_indices(tree, columns)
        for leaf, leaf_model in tree.lines.items():
            terms = columns[np.ix_(leaf_model.features, np.flatnonzero(leaves == leaf))]
            sums += [
                (len(values), (~np.isnan(values)).sum(), np.nansum(values))
                for values in terms
            ]
    return np.ravel(sums)


def compute_term_backgrounds(model: TreeModel, sums: np.ndarray) -> Backgrounds:
    """Build per-leaf backgrounds from :func:`compute_term_sums`, omitting all-null features."""
    leaf_models = [
        (tree.tree_id, *entry) for tree in model.trees for entry in tree.lines.items()
    ]
    keys = [
        (tree_id, leaf, feature)
        for tree_id, leaf, leaf_model in leaf_models
        for feature in leaf_model.features
    ]
    return {
        keys[index]: Background(n_present / n_rows, total / n_present)
        for index, (n_rows, n_present, total) in enumerate(sums.reshape(-1, 3).tolist())
        if n_present
    }


def expected_score(
    model: TreeModel, cover_fractions: list[np.ndarray], backgrounds: Backgrounds
) -> float:
    """Return the base value: the model's expected score when no feature is known."""
    score = 0.0
    for tree, tree_fractions in zip(model.trees, cover_fractions, strict=True):
        node_probs = tree_fractions.copy()
        values = tree.values.copy()
        for split in tree.splits:
            node_probs[[split.left, split.right]] *= node_probs[split.node]
        for leaf, leaf_model in tree.lines.items():
            _, coefficients, presence, means = _linear_leaf_terms(
                tree, leaf, backgrounds
            )
            values[leaf] += presence.prod() * (
                leaf_model.intercept + coefficients @ means - values[leaf]
            )
        score += float(node_probs @ values)
    return score


def shapley_values(
    model: TreeModel,
    cover_fractions: list[np.ndarray],
    backgrounds: Backgrounds,
    columns: np.ndarray,
) -> np.ndarray:
    """Return each feature's contribution to each row's score, with shape (features, rows)."""
    contributions = np.zeros(columns.shape)
    rule_cache: dict[int, Quadrature] = {}

    def get_quadrature(n_factors: int) -> Quadrature:
        if n_factors not in rule_cache:
            points, weights = np.polynomial.legendre.leggauss((n_factors + 1) // 2)
            rule_cache[n_factors] = (points + 1) / 2, weights / 2
        return rule_cache[n_factors]

    for tree, tree_fractions in zip(model.trees, cover_fractions, strict=True):
        for leaf, path in _leaf_paths(tree, tree_fractions, columns).items():
            if path:
                passes, path_fractions = map(np.array, zip(*path.values(), strict=True))
                path_contributions = _leaf_contributions(
                    tree.values[leaf], passes, path_fractions, get_quadrature(len(path))
                )
                for feature, contribution in zip(path, path_contributions, strict=True):
                    contributions[feature] += contribution
            if leaf in tree.lines and (
                features := sorted({*path, *tree.lines[leaf].features})
            ):
                factors = _linear_leaf_factors(
                    features, path, _linear_leaf_terms(tree, leaf, backgrounds), columns
                )
                offset = tree.lines[leaf].intercept - tree.values[leaf]
                contributions[features] += _linear_leaf_contributions(
                    offset, *factors, get_quadrature(len(features))
                )
    return contributions


def _leaf_paths(
    tree: Tree, cover_fractions: np.ndarray, columns: np.ndarray
) -> dict[int, Path]:
    """Return, per leaf and path feature, the row mask and cover fraction that pass its splits."""
    paths: dict[int, Path] = {0: {}}
    for split in tree.splits:
        parent_path = paths.pop(split.node)
        passes, fraction = parent_path.get(split.feature, (True, 1.0))
        left_mask = goes_left(split, columns)
        for child, mask in ((split.left, left_mask), (split.right, ~left_mask)):
            paths[child] = {
                **parent_path,
                split.feature: (passes & mask, fraction * cover_fractions[child]),
            }
    return paths


def _linear_leaf_terms(
    tree: Tree, leaf: int, backgrounds: Backgrounds
) -> tuple[np.ndarray, ...]:
    """Return a leaf model's distinct features and their coefficients, non-null rates and means."""
    leaf_model = tree.lines[leaf]
    features, inverse = np.unique(
        np.array(leaf_model.features, int), return_inverse=True
    )
    leaf_backgrounds = [
        backgrounds.get((tree.tree_id, leaf, feature), Background())
        for feature in features
    ]
    return (
        features,
        np.bincount(inverse, leaf_model.coefficients),
        *np.reshape(leaf_backgrounds, (-1, 2)).T,
    )


def _linear_leaf_factors(
    features: list[int], path: Path, terms: tuple[np.ndarray, ...], columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's factors when it is known and when it is unknown.

    Index 0 is the probability that the feature lets the leaf model apply, and index 1 is its
    linear term weighted by that probability.
    """
    known = np.zeros((2, len(features), columns.shape[1]))
    unknown = np.zeros((2, len(features), 1))
    for index, feature in enumerate(features):
        known[0, index], unknown[0, index] = path.get(feature, (1.0, 1.0))
    for feature, coefficient, presence, mean in zip(*terms, strict=True):
        index = features.index(feature)
        values = columns[feature]
        known[0, index] *= ~np.isnan(values)
        known[1, index] = np.where(known[0, index], coefficient * values, 0.0)
        unknown[0, index] *= presence
        unknown[1, index] = unknown[0, index] * coefficient * mean
    return known, unknown


def _linear_leaf_contributions(
    constant: float, known: np.ndarray, unknown: np.ndarray, rule: Quadrature
) -> np.ndarray:
    """Evaluate :func:`_line_game`, using a bitmask lookup table when there are few features.

    Among rows where the same features let the leaf model apply, the values are linear in the terms.
    """
    passes, terms = known
    depth, n_rows = passes.shape
    if 2**depth * (depth + 1) >= n_rows:
        return _line_game(constant, known, unknown, rule)
    bits = 1 << np.arange(depth)
    patterns = (np.arange(2**depth) & bits[:, None] > 0).astype(float)
    offsets = _line_game(
        constant, np.stack([patterns, np.zeros_like(patterns)]), unknown, rule
    )
    unit_terms = np.stack(
        [np.tile(patterns, depth), np.eye(depth).repeat(2**depth, axis=1)]
    )
    zero_mean_unknown = np.stack([unknown[0], np.zeros_like(unknown[1])])
    slopes = np.split(
        _line_game(0.0, unit_terms, zero_mean_unknown, rule), depth, axis=1
    )

    bitmasks = np.einsum("i,ij->j", bits.astype(float), passes).astype(np.intp)
    values = offsets.take(bitmasks, axis=1)
    buffer = np.empty_like(values)
    for slope, term in zip(slopes, terms, strict=True):
        slope.take(bitmasks, axis=1, out=buffer, mode="wrap")
        buffer *= term
        values += buffer
    return values


def _line_game(
    constant: float, known: np.ndarray, unknown: np.ndarray, rule: Quadrature
) -> np.ndarray:
    """Compute the Shapley values of ``P(leaf model applies) * (constant + expected terms)``."""
    deltas = known - unknown
    integrals = np.zeros(known.shape[1:])
    for point, weight in zip(*rule, strict=True):
        probs, weighted_terms = unknown + point * deltas
        # A zero probability is zero whether or not its feature is known, so its delta is zero too.
        divisors = np.where(probs > 0, probs, 1.0)
        terms = weighted_terms / divisors
        other_terms = constant + terms.sum(axis=0) - terms
        integrals += (
            weight
            * probs.prod(axis=0)
            / divisors
            * (deltas[0] * other_terms + deltas[1])
        )
    return integrals


def _leaf_contributions(
    value: float, passes: np.ndarray, cover_fractions: np.ndarray, rule: Quadrature
) -> Iterator[np.ndarray]:
    """Return one contribution array per path feature. Short paths use a bitmask lookup table."""
    depth, n_rows = passes.shape
    if 2**depth >= n_rows:
        return iter(value * _solve_product_game(passes, cover_fractions, rule))
    bits = (1 << np.arange(depth)).astype(np.min_scalar_type(2**depth))[:, None]
    lookup_table = value * _solve_product_game(
        np.arange(2**depth) & bits > 0, cover_fractions, rule
    )
    bitmasks = (passes * bits).sum(axis=0, dtype=bits.dtype).astype(np.intp)
    return (feature_table.take(bitmasks) for feature_table in lookup_table)


def _solve_product_game(
    passes: np.ndarray, cover_fractions: np.ndarray, rule: Quadrature
) -> np.ndarray:
    """Evaluate the Shapley formula in the module docstring for each column of ``passes``."""
    integrals = np.zeros(passes.shape)
    deltas = passes - cover_fractions[:, None]
    for point, weight in zip(*rule, strict=True):
        factors = cover_fractions[:, None] + point * deltas
        # A zero factor belongs to a feature with zero delta, so its integral is not needed.
        integrals += weight * factors.prod(axis=0) / np.where(factors > 0, factors, 1.0)
    return deltas * integrals
