"""Test tree scoring and Shapley values against row-by-row reference implementations."""

import random
from itertools import count, filterfalse, product
from math import comb

import numpy as np
import pytest

from halfpast.models.trees import scores_without_each_feature
from halfpast.operators.scoring import (
    MAX_SPLITS_AS_EXPRESSION,
    score,
    with_prediction,
    with_prediction_and_fallbacks,
)
from halfpast.plans import inputs, scoring, scoring_sql
from halfpast.settings import LAGS
from halfpast.sources.models import load_tree_model, build_tree_model, write_tree_model
from tests.support import assert_same_rows, column, make_dataset, run_sql

FEATURES = ["ret_d_1", "ret_t_2", "volume_t_1", "market_regime"]
_chance = random.Random(11)


def split(tree_id, node_id, feature, rule, null_left, left_id, right_id):
    categories, threshold = (rule, 0.0) if isinstance(rule, list) else ([], rule)
    condition = {"feature": feature, "threshold": threshold, "categories": categories}
    branches = {"null_left": null_left, "left_id": left_id, "right_id": right_id}
    return {"tree_id": tree_id, "node_id": node_id, **condition, **branches}


def make_leaf(tree_id, node_id, value):
    return {"tree_id": tree_id, "node_id": node_id, "leaf_value": value}


def build_random_tree(tree_id, depth, node_ids, nodes):
    """Add a random tree to ``nodes`` in post-order, so that the root has the highest ID."""
    if depth == 0:
        node = make_leaf(tree_id, next(node_ids), _chance.uniform(-1e4, 1e4))
    else:
        child_ids = [
            build_random_tree(tree_id, _chance.randrange(depth), node_ids, nodes)
        ]
        child_ids.append(build_random_tree(tree_id, depth - 1, node_ids, nodes))
        feature = _chance.choice(FEATURES)
        is_categorical = feature == "market_regime"
        rule = (
            _chance.sample(range(3), 2) if is_categorical else _chance.randint(0, 3) / 2
        )
        node = split(
            tree_id, next(node_ids), feature, rule, _chance.random() < 0.5, *child_ids
        )
    nodes[node["node_id"]] = node
    return node["node_id"]


NODES, _ids = {}, count(5, 3)
ROOTS = [
    build_random_tree(tree_id, depth, _ids, NODES)
    for tree_id, depth in enumerate([6, 0, 3, 5])
]
MODEL = build_tree_model("random", NODES.values())
ROWS = [{name: _chance.choice([None, 0, 1, 2]) for name in FEATURES} for _ in range(14)]


def goes_left(node, row):
    value = row[node["feature"]]
    if value is None:
        return node["null_left"]
    return (
        value in node["categories"]
        if node["categories"]
        else value <= node["threshold"]
    )


def conditional_expectation(coalition, row, node_id, background_rows):
    node = NODES[node_id]
    if "leaf_value" in node:
        return node["leaf_value"]
    left_rows = [sample for sample in background_rows if goes_left(node, sample)]
    right_rows = [sample for sample in background_rows if not goes_left(node, sample)]
    left_weight = len(left_rows) / len(background_rows) if background_rows else 0.5
    if node["feature"] in coalition:
        left_weight = float(goes_left(node, row))
    left_value = conditional_expectation(coalition, row, node["left_id"], left_rows)
    return left_weight * left_value + (1 - left_weight) * conditional_expectation(
        coalition, row, node["right_id"], right_rows
    )


def coalition_value(coalition, row):
    return (
        sum(conditional_expectation(coalition, row, root, ROWS) for root in ROOTS) / 1e4
    )


@pytest.mark.parametrize("max_splits", [0, 1_000], ids=["arrow", "expression"])
def test_arrow_and_expression_scores_match_reference(spark, max_splits):
    scored_df = make_dataset(spark, ROWS).withColumn("score", score(MODEL, max_splits))
    expected = [1e4 * coalition_value(FEATURES, row) for row in ROWS]
    assert column(scored_df, "score", "stock_id") == pytest.approx(expected)


@pytest.mark.parametrize("depth", [0, MAX_SPLITS_AS_EXPRESSION, 2_000])
def test_scores_single_leaf_and_deep_skewed_trees(spark, depth):
    nodes = [
        split(0, n, "ret_d_1", float(n), False, -n - 1, n + 1) for n in range(depth)
    ]
    nodes += [make_leaf(0, -n - 1, float(n)) for n in range(depth)] + [
        make_leaf(0, depth, float(depth))
    ]
    model = build_tree_model("chain", nodes)
    input_df = make_dataset(spark, [{"ret_d_1": 99.5}, {}])
    for max_splits in (0, MAX_SPLITS_AS_EXPRESSION):
        scored_df = input_df.withColumn("score", score(model, max_splits))
        assert column(scored_df, "score", "stock_id") == [min(depth, 100), depth]


def test_main_model_attributions_sum_to_predictions(spark, data_dir):
    table = scoring.prediction_attributions(spark, data_dir).toArrow()
    pdf = table.to_pandas()
    attribution_sum = (
        sum(np.stack(pdf[block]).sum(axis=1) for block in LAGS.blocks)
        + pdf.market_regime
    )
    np.testing.assert_allclose(pdf.base_value + attribution_sum, pdf.pred, atol=1e-12)
    common_columns = ["stock_id", "trade_date", "pred"]
    expected = run_sql(scoring_sql.PREDICTIONS, data_dir)
    assert_same_rows(table.select(common_columns), expected.select(common_columns))


@pytest.mark.parametrize("name", ["small", "main"])
def test_filter_on_predictions_evaluates_model_once(spark, data_dir, name, capsys):
    model = load_tree_model(spark, data_dir, name)
    scored_df = with_prediction(inputs.dataset(spark, data_dir), model)
    positive_df = scored_df.where("pred > 0")
    positive_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == (name == "main")
    assert 0 < positive_df.count() < scored_df.count()


def test_model_round_trips_through_storage(spark, tmp_path):
    write_tree_model(spark, MODEL, str(tmp_path))
    loaded = load_tree_model(spark, str(tmp_path), "random")
    for actual, expected in zip(loaded.trees, MODEL.trees, strict=True):
        assert (actual.splits, list(actual.values)) == (
            expected.splits,
            list(expected.values),
        )
    with pytest.raises(ValueError, match="no tree model named 'main'"):
        load_tree_model(spark, str(tmp_path))


def test_rejects_malformed_tree():
    with pytest.raises(ValueError, match="one root"):
        build_tree_model(
            "broken", [split(0, 0, "ret_d_1", 0.0, True, 1, 2), make_leaf(0, 1, 1.0)]
        )


def with_zero_handling_and_linear_leaves(node):
    if "leaf_value" not in node:
        return {
            **node,
            "zero_missing": not node["categories"] and _chance.random() < 0.5,
        }
    if _chance.random() < 0.2:
        return node
    features = _chance.sample([*FEATURES[:3], "ret_d_2"], _chance.randrange(3))
    return {
        **node,
        "intercept": 7.0,
        "terms": [(name, _chance.uniform(-99, 99)) for name in features],
    }


LINEAR_NODES = {
    node_id: with_zero_handling_and_linear_leaves(node)
    for node_id, node in NODES.items()
}


def score_by_traversal(row):
    """Return a row's score and fallback count by traversing each tree."""
    total, n_fallbacks = 0.0, 0
    for root in ROOTS:
        node = LINEAR_NODES[root]
        while "leaf_value" not in node:
            is_zero_missing = node["zero_missing"] and row[node["feature"]] == 0
            is_left = node["null_left"] if is_zero_missing else goes_left(node, row)
            node = LINEAR_NODES[node["left_id" if is_left else "right_id"]]
        terms = node.get("terms", [])
        if any(row[name] is None for name, _ in terms):
            total = total + node["leaf_value"]
            n_fallbacks = n_fallbacks + 1
        else:
            total += node.get("intercept", node["leaf_value"]) + sum(
                row[name] * coef for name, coef in terms
            )
    return total, n_fallbacks


def test_stored_model_with_linear_leaves_and_zero_as_missing_matches_reference(
    spark, tmp_path
):
    write_tree_model(
        spark, build_tree_model("main", LINEAR_NODES.values()), str(tmp_path)
    )
    model = load_tree_model(spark, str(tmp_path))
    features = [*FEATURES, "ret_d_2"]
    rows = [
        {name: _chance.choice([None, 0, 0, 1, 2]) for name in features}
        for _ in range(200)
    ]
    expected_scores, expected_fallbacks = zip(
        *map(score_by_traversal, rows), strict=True
    )

    input_df = make_dataset(spark, rows)
    score_columns = {
        "as_expression": score(model, 10**6),
        "in_batches": score(model, 0),
    }
    scored_df = with_prediction_and_fallbacks(input_df, model).withColumns(
        score_columns
    )
    scored_pdf = scored_df.orderBy("stock_id").toPandas()
    for actual_scores in (
        scored_pdf.as_expression,
        scored_pdf.in_batches,
        scored_pdf.pred * 1e4,
    ):
        assert actual_scores.tolist() == pytest.approx(expected_scores)
    assert (
        tuple(scored_pdf.n_fallbacks) == expected_fallbacks
        and len(set(expected_fallbacks)) > 1
    )

    feature_matrix = np.array(
        [[row[name] for row in rows] for name in model.features], float
    )
    expected_ablation_scores = [
        [score_by_traversal({**row, name: None})[0] for row in rows]
        for name in [*model.features, ""]
    ]
    np.testing.assert_allclose(
        scores_without_each_feature(model, feature_matrix), expected_ablation_scores
    )


def linear_conditional_expectation(coalition, row, node_id, background_rows):
    """Compute :func:`conditional_expectation` for a tree with linear leaves.

    Linear-term features outside the coalition are marginalized independently over the
    background rows that reach the leaf.
    """
    node = LINEAR_NODES[node_id]
    if "leaf_value" in node:
        terms = node.get("terms", [])
        leaf_value = node["leaf_value"]
        coefs = [coef for _, coef in terms]
        intercept = node.get("intercept", leaf_value)
        feature_values = [
            [
                sample[name]
                for sample in ([row] if name in coalition else background_rows)
            ]
            for name, _ in terms
        ]
        combinations = product(*[values or [None] for values in feature_values])
        return np.mean(
            [
                leaf_value if None in x else intercept + np.dot(x, coefs)
                for x in combinations
            ]
        )

    def is_left(sample):
        is_zero_missing = node["zero_missing"] and sample[node["feature"]] == 0
        return node["null_left"] if is_zero_missing else goes_left(node, sample)

    left_rows = list(filter(is_left, background_rows))
    right_rows = list(filterfalse(is_left, background_rows))
    left_weight = len(left_rows) / len(background_rows) if background_rows else 0.5
    if node["feature"] in coalition:
        left_weight = float(is_left(row))
    left_value = linear_conditional_expectation(
        coalition, row, node["left_id"], left_rows
    )
    return left_weight * left_value + (
        1 - left_weight
    ) * linear_conditional_expectation(coalition, row, node["right_id"], right_rows)
