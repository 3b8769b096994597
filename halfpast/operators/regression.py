"""Weighted linear regression of the target: pooled, weekly walk-forward and per stock.

The pooled models scan the typed dataset once. Missing lags are imputed as 0, features are
standardized with the training weights, and the label is the target in units of volatility.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    trunc,
    try_divide,
    unix_date,
    when,
)

from halfpast.frames import create_local_df
from halfpast.functions.moments import weighted_comoment, weighted_mean
from halfpast.functions.numeric import create_named_map
from halfpast.models.linear import LinearModel, Moments, solve_lasso, solve_ridge
from halfpast.operators.comoments import collect_moments
from halfpast.operators.r2 import is_labelled
from halfpast.settings import BPS, LAGS, LagLayout

RIDGE_PENALTY = 0.1
LASSO_PENALTY = 0.02

_EPOCH = dt.date(1970, 1, 1)


def _training_moments(
    dataset: DataFrame, lags: LagLayout, period: Column | None = None
) -> dict[int, Moments]:
    features = [f"coalesce({name}, 0D) AS {name}" for name in lags.columns]
    labelled = dataset.filter(is_labelled())
    label = f"target / {BPS}D AS label"
    train_df = labelled.selectExpr(*features, label, "sample_weight", "trade_date")
    return collect_moments(
        train_df, [*lags.columns, "label"], col("sample_weight"), period
    )


def fit_ridge(
    train_df: DataFrame, penalty: float = RIDGE_PENALTY, lags: LagLayout = LAGS
) -> LinearModel | None:
    """Fit a ridge model to the labelled rows, or return None if there are none."""
    moments = _training_moments(train_df, lags)
    return solve_ridge(moments[0], penalty) if moments else None


def linear_prediction(model: LinearModel | None, lags: LagLayout = LAGS) -> Column:
    """Build the prediction expression for the typed dataset; null if ``model`` is None."""
    if model is None:
        return lit(None).cast("double")
    parameters = zip(
        lags.columns, model.means.tolist(), model.slopes.tolist(), strict=True
    )
    terms = [
        f"(coalesce({name}, 0D) - {mean!r}D) * {slope!r}D"
        for name, mean, slope in parameters
    ]
    return expr(" + ".join([f"{model.intercept!r}D", *terms]))


def walk_forward_ridge(
    dataset: DataFrame, penalty: float = RIDGE_PENALTY, lags: LagLayout = LAGS
) -> DataFrame:
    """Compute each week's out-of-sample R-squared using a ridge model fit on all earlier weeks.

    Weekly moments accumulate into each training set and also determine each test error, so a
    single pass over the dataset covers every fit and evaluation.
    """
    week_start = unix_date(trunc("trade_date", "week"))
    weekly_moments = _training_moments(dataset, lags, period=week_start)
    results = []
    for train_moments, week in zip(
        accumulate(weekly_moments.values()), list(weekly_moments)[1:], strict=False
    ):
        r2 = solve_ridge(train_moments, penalty).r2_on(weekly_moments[week])
        results.append(
            (
                _EPOCH + dt.timedelta(days=week),
                train_moments.n_rows,
                weekly_moments[week].n_rows,
                r2,
            )
        )
    schema = "week_start date, n_train bigint, n_test bigint, r2 double"
    return create_local_df(dataset.sparkSession, results, schema)


def select_lags(
    train_df: DataFrame, penalty: float = LASSO_PENALTY, lags: LagLayout = LAGS
) -> DataFrame:
    """Return each lag's standardized lasso coefficient, flagging nonzero ones as ``selected``."""
    moments = _training_moments(train_df, lags)
    coefs = (
        solve_lasso(moments[0], penalty).coefficients
        if moments
        else [0.0] * len(lags.columns)
    )
    rows = zip(lags.columns, coefs, strict=True)
    coefs_df = create_local_df(
        train_df.sparkSession, rows, "feature string, coefficient double"
    )
    return coefs_df.withColumn("selected", col("coefficient") != 0)


def fit_univariate_per_stock(dataset: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit a weighted least-squares regression of the target on each feature, per stock.

    Slope and intercept are null with fewer than three usable rows or a constant feature.
    """
    feature_map = create_named_map(**{name: col(name) for name in features})
    unpivoted = dataset.select("*", explode(feature_map).alias("feature", "value"))
    is_valid = is_labelled() & isnotnull("value")
    x, y, weight = (
        when(is_valid, col(name)) for name in ("value", "target", "sample_weight")
    )
    moments = unpivoted.groupBy("stock_id", "feature").agg(
        count(x).alias("n_used"),
        weighted_mean(x, weight).alias("mean_x"),
        weighted_mean(y, weight).alias("mean_y"),
        weighted_comoment(x, x, weight).alias("spread"),
        weighted_comoment(x, y, weight).alias("comoment"),
    )
    slope = when(col("n_used") >= 3, try_divide("comoment", "spread"))
    intercept = col("mean_y") - slope * col("mean_x")
    coefs = intercept.alias("intercept"), slope.alias("slope")
    return moments.select("stock_id", "feature", "n_used", *coefs)
