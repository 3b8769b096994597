"""Queries that evaluate stored prediction runs against realized targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfpast.operators import backtest, evaluation, r2
from halfpast.plans import inputs


def weighted_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the liquidity-weighted R-squared for each run."""
    return r2.weighted_r2(inputs.labelled_predictions(spark, data_dir), ["run_id"])


def daily_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation between predictions and targets per run and day."""
    return evaluation.daily_rank_correlation(
        inputs.labelled_predictions(spark, data_dir)
    )


def prediction_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions with realized targets by daily prediction decile."""
    return evaluation.prediction_deciles(inputs.labelled_predictions(spark, data_dir))


def r2_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each run's R-squared by resampling whole days."""
    return evaluation.bootstrap_r2(
        evaluation.daily_summaries(inputs.labelled_predictions(spark, data_dir))
    )


def prediction_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each run as a long-short portfolio and return daily PnL, turnover and drawdown."""
    return backtest.backtest(inputs.labelled_predictions(spark, data_dir))
