"""Compute the liquidity-weighted R-squared from single-pass, mergeable summaries.

Input rows have ``pred``, the stored ``target`` in basis points, and ``sample_weight``. The target
is converted to the units of ``pred`` before the two are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, try_divide, when

from halfpast.functions.moments import (
    pooled_comoment,
    total,
    weighted_comoment,
    weighted_mean,
)
from halfpast.functions.numeric import from_bps

# A summary holds the labelled row count, total weight, weighted mean target, and the weighted
# total (``spread``) and residual (``error``) sums of squares.
SUMMARY_COLUMNS = ["n_used", "weight", "mean", "spread", "error"]
SUMMARY_FIELDS = (
    "n_used bigint, weight double, mean double, spread double, error double"
)


def is_labelled() -> Column:
    """Check that a typed row has the target and positive weight needed for training or testing."""
    return col("target").isNotNull() & (col("sample_weight") > 0)


def summary_aggregates() -> list[Column]:
    """Return aggregate expressions that summarize labelled rows and ignore all others."""
    weight = when(is_labelled(), col("sample_weight"))
    actual = when(is_labelled(), from_bps(col("target")))
    return [
        count(weight).alias("n_used"),
        F.sum(weight).alias("weight"),
        weighted_mean(actual, weight).alias("mean"),
        weighted_comoment(actual, actual, weight).alias("spread"),
        squared_error("pred").alias("error"),
    ]


def squared_error(prediction_col: str) -> Column:
    """Return the weighted residual sum of squares of ``prediction_col`` (a summary's ``error``)."""
    residual = from_bps(col("target")) - col(prediction_col)
    return F.sum(when(is_labelled(), col("sample_weight")) * residual * residual)


def merge_summaries(window: WindowSpec | None = None) -> list[Column]:
    """Return aggregate expressions that merge summaries, evaluated over ``window`` if given."""
    return [
        total("n_used", window).alias("n_used"),
        total("weight", window).alias("weight"),
        weighted_mean(col("mean"), col("weight"), window).alias("mean"),
        pooled_comoment("spread", "mean", "mean", "weight", window).alias("spread"),
        total("error", window).alias("error"),
    ]


def r2_from_summary(error_col: str = "error") -> Column:
    """Compute R-squared from a summary, or null if it covers fewer than two rows.

    For a constant target, the result is 1 if the predictions are exact and 0 otherwise.
    """
    r2 = 1 - try_divide(error_col, "spread")
    is_exact = (col(error_col) == 0).cast("double")
    return when(col("n_used") >= 2, coalesce(r2, is_exact))


def weighted_r2(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``r2`` per group, with counts of the rows used and skipped."""
    summaries = predictions.groupBy(*keys).agg(
        *summary_aggregates(), count("*").alias("n_rows")
    )
    n_skipped = (col("n_rows") - col("n_used")).alias("n_skipped")
    return summaries.select(*keys, r2_from_summary().alias("r2"), "n_used", n_skipped)
