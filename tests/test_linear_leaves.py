"""Tests for linear leaf fitting against a least-squares reference on the full dataset."""

import numpy as np
import pytest

from halfpast.models.leaf_lines import LinearLeafOptions
from halfpast.operators.linear_leaves import fit_linear_leaves
from halfpast.operators.scoring import with_prediction
from halfpast.plans import scoring
from halfpast.settings import LAGS
from halfpast.sources.models import load_tree_model, build_tree_model, write_tree_model
from tests.support import column, make_dataset
from tests.test_trees import make_leaf, split

NODES = [
    split(0, 0, "ret_d_1", 0.0, True, 1, 2),
    split(0, 2, "volume_t_1", 1e9, False, 3, 4),
    *[make_leaf(0, node, value) for node, value in ((1, -1.0), (3, 0.5), (4, 2.0))],
    split(1, 0, "market_regime", [0], False, 1, 2),
    split(1, 1, "volume_t_1", 5e8, True, 3, 4),
    *[make_leaf(1, node, value) for node, value in ((2, 0.1), (3, 0.2), (4, -0.3))],
]
MODEL = build_tree_model("main", NODES)


def reference_ridge_fit(features, residual, weight, l2_penalty):
    """Return ridge fitted values using least squares augmented with one penalty row per feature."""
    norm_weights = weight / weight.sum()
    centred = features - norm_weights @ features
    scaled = centred / np.sqrt(norm_weights @ centred**2)
    n_features = features.shape[1]
    design = np.vstack(
        [
            scaled * np.sqrt(norm_weights)[:, None],
            np.sqrt(l2_penalty) * np.eye(n_features),
        ]
    )
    response = np.append(
        (residual - norm_weights @ residual) * np.sqrt(norm_weights),
        np.zeros(n_features),
    )
    return norm_weights @ residual + scaled @ np.linalg.lstsq(design, response)[0]


def test_linear_leaves_match_ridge_fit_scaled_by_optimal_step_size(spark, tmp_path):
    rng, n_rows = np.random.default_rng(2), 900
    ret = rng.normal(size=n_rows)
    volume = rng.uniform(0, 2e9, n_rows)
    regime = rng.integers(2, size=n_rows)
    weight = rng.uniform(0.1, 1, n_rows)
    target = 3 * np.abs(ret) + volume / 1e9 + rng.normal(size=n_rows) / 4
    ret[::9], target[::13] = np.nan, np.nan
    leaves = [
        (~(ret > 0), -1.0, [ret]),
        ((ret > 0) & (volume <= 1e9), 0.5, [ret, volume]),
        ((ret > 0) & (volume > 1e9), 2.0, [ret, volume]),
        ((regime == 0) & (volume <= 5e8), 0.2, [volume]),
        ((regime == 0) & (volume > 5e8), -0.3, [volume]),
    ]
    base_pred = 0.1 * regime + sum(value * leaf_mask for leaf_mask, value, _ in leaves)
    residual = target - base_pred
    update = np.zeros(n_rows)
    for leaf_mask, _, features in leaves:
        valid = leaf_mask & ~np.isnan(sum(features) + target)
        update[valid] += reference_ridge_fit(
            np.transpose(features)[valid], residual[valid], weight[valid], 0.1
        )
    step_size = np.nansum(weight * residual * update) / (weight @ update**2)

    names = "ret_d_1", "volume_t_1", "market_regime", "sample_weight", "target"
    values = zip(
        *(arr.tolist() for arr in (ret, volume, regime, weight, target)), strict=True
    )
    rows = [
        {n: x for n, x in zip(names, row, strict=True) if not np.isnan(x)}
        for row in values
    ]
    dataset = make_dataset(spark, rows).repartition(4)
    write_tree_model(
        spark, fit_linear_leaves(dataset, MODEL, LinearLeafOptions(0.1)), str(tmp_path)
    )
    scored = with_prediction(dataset, load_tree_model(spark, str(tmp_path))).dropna(
        subset="target"
    )
    expected = (base_pred + step_size * update)[~np.isnan(target)] / 1e4
    np.testing.assert_allclose(column(scored, "pred", "stock_id"), expected, atol=1e-12)


def test_fit_skips_small_leaves_and_constant_features(spark):
    rows = [
        {"ret_d_1": 0.1, "volume_t_1": float(n), "target": float(n)} for n in range(40)
    ]
    rows += [{"ret_d_1": -float(n), "target": float(n)} for n in range(29)]
    first_tree, second_tree = fit_linear_leaves(make_dataset(spark, rows), MODEL).trees
    (linear_leaf,) = first_tree.lines.values()
    assert [MODEL.features[feature] for feature in linear_leaf.features] == [
        "volume_t_1"
    ]
    assert not second_tree.lines


def test_fit_is_noop_without_labels_or_splits_and_rejects_refitting(spark):
    unlabelled = make_dataset(spark, [{"ret_d_1": 1.0}] * 50)
    assert fit_linear_leaves(unlabelled, MODEL) is MODEL
    assert fit_linear_leaves(unlabelled.limit(0), MODEL) is MODEL
    stump = build_tree_model("stump", [make_leaf(0, 0, 1.0)])
    assert fit_linear_leaves(unlabelled.fillna(2.0, "target"), stump) is stump
    with pytest.raises(ValueError, match="linear leaves already"):
        fit_linear_leaves(
            unlabelled,
            build_tree_model("line", [{**make_leaf(0, 0, 1.0), "intercept": 2.0}]),
        )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_fit_does_not_lower_train_r2_and_attributions_sum_to_prediction(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    report = (
        scoring.linear_leaf_refit(spark, folder)
        .toPandas()
        .set_index(["period", "model_name"])
    )
    assert len(report) == 4
    assert report.r2["earlier", "main_linear"] >= report.r2["earlier", "main"]

    pdf = scoring.linear_leaf_attributions(spark, folder).toPandas()
    attribution_sum = (
        sum(np.stack(pdf[block]).sum(axis=1) for block in LAGS.blocks)
        + pdf.market_regime
    )
    np.testing.assert_allclose(
        pdf.base_value + attribution_sum, pdf.pred, atol=1e-9, equal_nan=False
    )
