"""Convert a tree model's constant leaves to linear models, in two scans for any number of trees."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from halfpast.models.leaf_lines import (
    LinearLeafOptions,
    compute_leaf_gram_matrices,
    with_leaf_models,
)
from halfpast.models.trees import TreeModel, total_scores
from halfpast.operators.model_sums import summed_over_rows


def fit_linear_leaves(
    dataset: DataFrame,
    model: TreeModel,
    options: LinearLeafOptions = LinearLeafOptions(),
) -> TreeModel:
    """Fit a linear model in each leaf that has enough rows, leaving the splits unchanged.

    The first scan fits the leaf models to the residuals of all labelled rows. The second finds
    the step size that minimizes the weighted squared error, so R-squared on this dataset cannot
    decrease. A leaf falls back to its constant value for rows missing any of its linear model's
    features. If there is nothing to fit (e.g. no labelled rows), the model is returned unchanged.
    """
    if model.n_terms:
        raise ValueError(f"the model {model.name!r} has linear leaves already")
    gram_matrices = summed_over_rows(
        dataset, model.features, partial(compute_leaf_gram_matrices, model)
    )
    if not gram_matrices.any():
        return model
    full_step_model = with_leaf_models(model, gram_matrices, options)

    def compute_line_search_terms(
        columns: np.ndarray, target: np.ndarray, weight: np.ndarray
    ) -> np.ndarray:
        base_scores = total_scores(model, columns)
        delta = total_scores(full_step_model, columns) - base_scores
        return np.stack([target - base_scores, delta]) @ (weight * delta)

    slope, curvature = summed_over_rows(
        dataset, model.features, compute_line_search_terms
    )
    return (
        with_leaf_models(model, gram_matrices, options, slope / curvature)
        if min(slope, curvature) > 0
        else model
    )
