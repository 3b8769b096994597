"""Scoring and diagnostics queries for the stored tree models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfpast.frames import union_all
from halfpast.jobs.prediction_store import PredictionStore
from halfpast.models.trees import TreeModel
from halfpast.operators import diagnostics
from halfpast.operators.evaluation import r2_by_slice
from halfpast.operators.lags import pack_lags
from halfpast.operators.linear_leaves import fit_linear_leaves
from halfpast.operators.scoring import format_predictions, with_prediction
from halfpast.plans import inputs
from halfpast.settings import LAGS, STOCK_DAY
from halfpast.sources.models import load_tree_model, load_tree_models, write_tree_models
from halfpast.sources.tables import read_table
from halfpast.storage import new_shared_path, scratch_folder


def scoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted R-squared of every stored model, for model selection."""
    models = load_tree_models(spark, data_dir)
    return diagnostics.compare_models(inputs.dataset(spark, data_dir), models)


def predictions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new test-period predictions into the latest predictions from prior runs."""
    store = PredictionStore(spark, new_shared_path(spark, "predictions"))
    store.load(read_table(spark, data_dir, "prior_predictions"))
    _, test_df = inputs.train_test_split(spark, data_dir)
    store.merge(
        format_predictions(with_prediction(test_df, load_tree_model(spark, data_dir)))
    )
    return store.read()


def r2_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main model's weighted R-squared by day, regime and stock."""
    return r2_by_slice(inputs.scored_dataset(spark, data_dir))


def staged_model_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's weighted R-squared after each successive tree is added."""
    models = load_tree_models(spark, data_dir)
    return diagnostics.staged_r2(inputs.dataset(spark, data_dir), models)


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the main model's weighted R-squared as each feature is nulled in turn."""
    model = load_tree_model(spark, data_dir)
    return diagnostics.feature_ablation(inputs.dataset(spark, data_dir), model)


def leaf_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows reaching each leaf of each model, to find unused or stale leaves."""
    models = load_tree_models(spark, data_dir)
    return diagnostics.leaf_coverage(inputs.dataset(spark, data_dir), models)


def prediction_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the main model's predictions into a base value and per-feature contributions."""
    return _compute_attributions(spark, data_dir, load_tree_model(spark, data_dir))


def linear_leaf_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the main model's training and test R-squared with and without linear leaves.

    The leaf regressions are fitted on the training period. Both models are saved and reloaded
    before scoring.
    """
    base_model = load_tree_model(spark, data_dir)
    with scratch_folder(spark) as model_dir:
        write_tree_models(
            spark,
            [base_model, _with_linear_leaves(spark, data_dir, base_model)],
            model_dir,
        )
        models = load_tree_models(spark, model_dir)
    periods = zip(
        ("earlier", "later"), inputs.train_test_split(spark, data_dir), strict=True
    )
    return union_all(
        diagnostics.compare_models(period_df, models).select(
            lit(name).alias("period"), "*"
        )
        for name, period_df in periods
    )


def linear_leaf_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`prediction_attributions` with linear leaves fitted on the training period."""
    model = _with_linear_leaves(spark, data_dir, load_tree_model(spark, data_dir))
    return _compute_attributions(spark, data_dir, model)


def _with_linear_leaves(
    spark: SparkSession, data_dir: str, base_model: TreeModel
) -> TreeModel:
    train_df, _ = inputs.train_test_split(spark, data_dir)
    return replace(
        fit_linear_leaves(train_df, base_model), name=f"{base_model.name}_linear"
    )


def _compute_attributions(
    spark: SparkSession, data_dir: str, model: TreeModel
) -> DataFrame:
    attributions_df = pack_lags(
        diagnostics.attributions(inputs.repartitioned_dataset(spark, data_dir), model)
    )
    return attributions_df.select(
        *STOCK_DAY, "pred", "base_value", *LAGS.blocks, "market_regime"
    )
