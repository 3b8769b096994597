"""Queries for market returns and regime detection."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, posexplode

from halfpast.frames import create_local_df
from halfpast.functions.numeric import from_bps
from halfpast.models.hmm import RegimeModel, with_heavy_tails
from halfpast.operators import regimes
from halfpast.operators.weights import market_returns
from halfpast.plans import inputs
from halfpast.sources.models import (
    explode_components,
    load_regime_models,
    read_regime_states,
    write_regime_models,
)
from halfpast.storage import materialize, new_shared_path, scratch_tables

# Initial parameters for the pooled fit: low-volatility state 0 and high-volatility state 1,
# both persistent.
INITIAL_TWO_STATE_MODEL = RegimeModel(
    model_id=1,
    start=np.array([0.5, 0.5]),
    trans=np.array([[0.9, 0.1], [0.1, 0.9]]),
    means=np.array([0.0, 0.0]),
    variances=np.array([0.5, 2.0]),
)

# Candidate numbers of Gaussian mixture components per state, for model selection.
COMPONENT_COUNTS = (1, 2, 3)


def _market_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return regimes.to_sequences(market_return(spark, data_dir), "market_ret")


def _stock_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return _target_sequences(inputs.dataset(spark, data_dir))


def _target_sequences(dataset_df: DataFrame) -> DataFrame:
    series_df = dataset_df.withColumn("target", from_bps(col("target")))
    return regimes.to_sequences(series_df, "target", keys=["stock_id"])


def _round_trip_models(
    spark: SparkSession, fits: list[tuple[RegimeModel, float]]
) -> DataFrame:
    """Write fitted models, read back their states, and join each model's ``log_likelihood``."""
    model_dir = new_shared_path(spark, "models")
    write_regime_models(spark, [model for model, _ in fits], model_dir)
    likelihood_rows = [
        (model.model_id, log_likelihood) for model, log_likelihood in fits
    ]
    likelihood_df = create_local_df(
        spark, likelihood_rows, "model_id bigint, log_likelihood double"
    )
    return read_regime_states(spark, model_dir).join(likelihood_df, "model_id")


def market_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily market return as the liquidity-weighted sum of lagged stock targets."""
    return market_returns(inputs.weighted_stock_days(spark, data_dir))


def decode_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the most likely market state sequence (Viterbi path) under each stored model."""
    models = load_regime_models(spark, data_dir)
    decoded_df = regimes.decode_states(_market_sequence(spark, data_dir), models)
    return regimes.explode_states_by_model(decoded_df, models).select(
        "model_id", "trade_date", "state_no"
    )


def regime_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each day's market regime by majority vote across the models."""
    models = load_regime_models(spark, data_dir)
    return regimes.market_regimes(market_return(spark, data_dir), models)


def regime_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's filtered state probabilities using only observations up to that day."""
    models = load_regime_models(spark, data_dir)
    return regimes.filter_regimes(_market_sequence(spark, data_dir), models)


def regime_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute target statistics for each run of consecutive days in the same regime."""
    stock_days_df = inputs.weighted_stock_days(spark, data_dir)
    regimes_df = regimes.market_regimes(
        market_returns(stock_days_df), load_regime_models(spark, data_dir)
    )
    return regimes.regime_spells(regimes_df, stock_days_df)


def stock_regime_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stock's stored target series and assign regimes by majority vote."""
    models = load_regime_models(spark, data_dir)
    decoded_df = regimes.decode_states(_stock_sequences(spark, data_dir), models)
    return regimes.with_majority_vote(decoded_df, "stock_regime").drop("n_models")


def refit_regime_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each stored model to the current market series, returning one row per transition."""
    models = load_regime_models(spark, data_dir)
    fits = regimes.refit_models(_market_sequence(spark, data_dir), models)
    transitions = posexplode("trans").alias("next_state", "trans_prob")
    state_cols = ["start_prob", "state_mean", "state_variance"]
    return _round_trip_models(spark, fits).select(
        "model_id", "state_no", transitions, *state_cols, "log_likelihood"
    )


def fit_pooled_regime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one two-state volatility model to the pooled stored targets of all stocks."""
    fit = regimes.fit_pooled(
        materialize(_stock_sequences(spark, data_dir)), INITIAL_TWO_STATE_MODEL
    )
    self_transition_prob = get("trans", "state_no").alias("stay_prob")
    return _round_trip_models(spark, [fit]).select(
        "state_no",
        "start_prob",
        self_transition_prob,
        "state_mean",
        "state_variance",
        "log_likelihood",
    )


def refit_mixture_regime_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each stored model to the market series with heavy-tailed mixture emissions.

    Returns one row per component. With Gaussian emissions a single outlier day forces a regime
    switch; a high-variance component absorbs it.
    """
    models = [with_heavy_tails(model) for model in load_regime_models(spark, data_dir)]
    fits = regimes.refit_models(_market_sequence(spark, data_dir), models)
    return explode_components(_round_trip_models(spark, fits))


def select_regime_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pooled two-state models with and without heavy tails on the held-out period.

    Returns one row per component. ``model_id`` is the number of mixture components per state.
    """
    initial_models = [
        replace(with_heavy_tails(INITIAL_TWO_STATE_MODEL, n), model_id=n)
        for n in COMPONENT_COUNTS
    ]
    train_df = inputs.train_test_split(spark, data_dir)[0]
    full_sequences_df = _stock_sequences(spark, data_dir)
    with scratch_tables(spark) as persist:
        trials = regimes.evaluate_models(
            persist(_target_sequences(train_df)), full_sequences_df, initial_models
        )
    metrics_df = create_local_df(
        spark,
        [
            (trial.model.model_id, trial.held_out_log_likelihood, trial is trials[0])
            for trial in trials
        ],
        "model_id bigint, held_out_log_likelihood double, is_best boolean",
    )
    fits = [(trial.model, trial.log_likelihood) for trial in trials]
    return explode_components(_round_trip_models(spark, fits)).join(
        metrics_df, "model_id"
    )
