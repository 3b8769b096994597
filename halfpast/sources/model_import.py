"""Import externally trained models without depending on their training libraries.

These functions convert individual models. :mod:`halfpast.jobs.model_folder` applies them to a
folder of model files and stores the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import Any

import numpy as np

from halfpast.models.hmm import RegimeModel, build_mixture_model
from halfpast.models.trees import TreeModel
from halfpast.settings import LAGS, LagLayout
from halfpast.sources.dataset_files import file_columns
from halfpast.sources.models import MAIN_MODEL, build_tree_model

# LightGBM objectives whose prediction is the untransformed sum of the tree outputs.
_SUPPORTED_OBJECTIVES = {
    "regression",
    "regression_l1",
    "huber",
    "fair",
    "quantile",
    "mape",
    "custom",
}


def from_gaussian_hmm(fitted_model: Any, model_id: int) -> RegimeModel:
    """Convert an hmmlearn ``GaussianHMM`` or ``GMMHMM`` fitted on a univariate return series."""
    return from_hmm_attributes(vars(fitted_model), model_id)


def from_hmm_attributes(attributes: Mapping[str, Any], model_id: int) -> RegimeModel:
    """Build a regime model from the attributes of a fitted hmmlearn model.

    Uses ``startprob_``, ``transmat_``, ``means_``, ``covars_`` and, if present, ``weights_``.
    For a univariate series, every covariance type reduces to variances, which may be tied.
    """
    start, trans = (
        np.array(attributes[name], float) for name in ("startprob_", "transmat_")
    )
    is_mixture = "weights_" in attributes
    weights = (
        np.array(attributes["weights_"], float)
        if is_mixture
        else np.ones((len(start), 1))
    )
    means = np.array(attributes["means_"], float)
    variances = np.array(
        attributes["covars_" if "covars_" in attributes else "_covars_"], float
    )
    if means.size != weights.size or variances.size not in (
        1,
        len(start),
        weights.size,
    ):
        raise ValueError(
            "a regime model has one mean and one variance per state or component"
        )
    means = means.reshape(weights.shape)
    variances = variances.reshape(len(variances), -1)
    variances = np.broadcast_to(variances, weights.shape)
    if is_mixture:
        return build_mixture_model(
            model_id, start, trans, np.stack([weights, means, variances], axis=-1)
        )
    return RegimeModel(model_id, start, trans, means.flatten(), variances.flatten())


def from_lightgbm_dump(
    dump: dict, name: str = MAIN_MODEL, lags: LagLayout = LAGS
) -> TreeModel:
    """Convert the output of LightGBM's ``Booster.dump_model()`` to a regression tree model.

    Feature names may be dataset column names or day file headers. Only the regime feature may be
    categorical. Linear leaves and zero-as-missing splits are supported. Models that transform the
    sum of their tree outputs are rejected.
    """
    if dump.get("num_tree_per_iteration", 1) != 1 or dump.get("average_output"):
        raise ValueError(
            "only a model that adds up one tree per iteration can be imported"
        )
    objective, *flags = (dump.get("objective") or "custom").split()
    if objective not in _SUPPORTED_OBJECTIVES or "sqrt" in flags:
        raise ValueError(
            f"the objective {dump['objective']!r} transforms the sum of the trees"
        )
    header_to_name = {
        column.header.replace(" ", "_"): column.name for column in file_columns(lags)
    }
    features = [
        header_to_name.get(feature, feature) for feature in dump["feature_names"]
    ]
    if unknown := set(features) - set(lags.features):
        raise ValueError(
            f"the dataset has no columns for the features {sorted(unknown)}"
        )

    # A model trained on a pandas categorical splits on indices into this list, not regime values.
    labels = next(iter(dump.get("pandas_categorical") or []), None)
    nodes = [
        node
        for tree in dump["tree_info"]
        for node in _flatten_tree(tree, features, labels)
    ]
    return build_tree_model(name, nodes)


def _flatten_tree(
    tree: dict, features: list[str], labels: list | None
) -> Iterator[dict]:
    queue = [tree["tree_structure"]]
    for node_id, node in enumerate(queue):
        key = {"tree_id": tree["tree_index"], "node_id": node_id}
        if "leaf_value" in node:
            feature_names = [features[index] for index in node.get("leaf_features", ())]
            terms = list(zip(feature_names, node.get("leaf_coeff", ()), strict=True))
            leaf_model = {"intercept": node.get("leaf_const"), "terms": terms}
            yield {**key, "leaf_value": node["leaf_value"], **leaf_model}
        else:
            child_ids = {"left_id": len(queue), "right_id": len(queue) + 1}
            queue += [node["left_child"], node["right_child"]]
            feature = features[node["split_feature"]]
            yield {
                **key,
                "feature": feature,
                **_parse_split_condition(node, labels),
                **child_ids,
            }


def _parse_split_condition(node: dict, labels: list | None) -> dict:
    if node["decision_type"] == "==":
        codes = [int(code) for code in str(node["threshold"]).split("||")]
        regimes = [int(float(labels[code])) for code in codes] if labels else codes
        return {"threshold": 0.0, "categories": regimes, "null_left": False}
    # If a feature had no missing values in training, LightGBM treats missing values as zero.
    missing_type = node["missing_type"]
    threshold = float(node["threshold"])
    null_left = threshold >= 0 if missing_type == "None" else node["default_left"]
    null_handling = {"null_left": null_left, "zero_missing": missing_type == "Zero"}
    return {"threshold": threshold, "categories": [], **null_handling}
