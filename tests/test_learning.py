"""Tests for linear models and statistics against NumPy on all rows, and trees on held-out days."""

import numpy as np
import pandas as pd
import pytest
from halfpast.operators import feature_stats, regression
from halfpast.operators.r2 import weighted_r2
from halfpast.plans import inputs_sql
from halfpast.settings import LAGS, STOCK_DAY
from halfpast.sources.models import load_tree_model
from tests.support import column, make_dataset, day, run_sql


@pytest.fixture(scope="module")
def stored(data_dir):
    return run_sql(inputs_sql.DATASET, data_dir).to_pandas().sort_values(STOCK_DAY)


def filter_labelled(pdf):
    return pdf[pdf.target.notna() & (pdf.sample_weight > 0)]


def prepare_regression_inputs(train_pdf):
    """Return normalized weights, labels and a feature standardizer fitted on the training data."""
    weights = (train_pdf.sample_weight / train_pdf.sample_weight.sum()).to_numpy()
    features = train_pdf[LAGS.columns].fillna(0).to_numpy()
    mean = weights @ features
    has_variance = np.ptp(features, axis=0) > 0
    std = np.where(has_variance, np.sqrt(weights @ (features - mean) ** 2), np.inf)
    label = train_pdf.target.to_numpy() / 1e4
    return (
        weights,
        label,
        lambda pdf: (pdf[LAGS.columns].fillna(0).to_numpy() - mean) / std,
    )


def reference_ridge_predictions(train_pdf, test_pdf):
    weights, label, standardize = prepare_regression_inputs(train_pdf)
    design = np.vstack(
        [standardize(train_pdf) * np.sqrt(weights)[:, None], 0.1**0.5 * np.eye(72)]
    )
    response = np.append((label - weights @ label) * np.sqrt(weights), np.zeros(72))
    return (
        weights @ label + standardize(test_pdf) @ np.linalg.lstsq(design, response)[0]
    )


def test_linear_models_without_training_rows(spark):
    unlabelled = make_dataset(spark, [{"ret_d_1": 1.0}])
    prediction = regression.linear_prediction(regression.fit_ridge(unlabelled))
    assert unlabelled.select(prediction).collect() == [(None,)]
    assert regression.select_lags(unlabelled).where("NOT selected").count() == 72
    assert feature_stats.return_components(unlabelled).isEmpty()


@pytest.mark.parametrize("partitions", [1, 3])
def test_correlations_with_nulls_offsets_and_locally_constant_columns(
    spark, partitions
):
    columns = {
        "ret_d_1": [-7e9, 0.1, 0.1, 0.1, 0.1, 0.1, 5.0],
        "ret_d_2": [None, 1.0, 4.0, 2.0, 8.0, 3.0, None],
        "ret_d_3": [0.0, 1e9 + 2, 1e9 + 3, 1e9 + 1, 1e9 + 9, None, 1.0],
        "ret_d_4": [None] * 7,
    }
    rows = [
        dict(zip(columns, row, strict=True))
        for row in zip(*columns.values(), strict=True)
    ]
    dataset = make_dataset(spark, rows).repartition(partitions)
    correlations = feature_stats.compute_correlations(dataset, list(columns))
    actual = {(a[-1], b[-1]): (n, r) for a, b, n, r in correlations.collect()}
    assert actual["1", "2"] == (5, None)
    assert actual["2", "4"] == (0, None)
    assert actual["2", "3"] == pytest.approx(
        (4, np.corrcoef([1, 4, 2, 8], [2, 3, 1, 9])[0, 1])
    )


def make_patterned_rows(day_nums):
    """Build rows whose target depends on a null regime, one specific regime and a nullable lag."""
    return [
        {
            "trade_date": day(day_num),
            "market_regime": regime,
            "ret_t_1": lag,
            "target": {None: 900.0, 7: -300.0}.get(regime, 0.0)
            + (50.0 if lag == 4 else 0.0),
        }
        for day_num in day_nums
        for regime in (None, 0, 7, 40)
        for lag in (None, -2.0, 4.0)
    ]
