"""Audit a stored dataset for internal inconsistencies introduced by separate builds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, lit, mode, size, zip_with

from halfpast.frames import join_per_day
from halfpast.functions.numeric import double_array
from halfpast.operators.lags import with_daily_lags
from halfpast.settings import STOCK_DAY, LagLayout

MAX_WEIGHT_SUM = 1.000001


def audit_dataset(dataset_df: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Return consistency check results for each row of a typed dataset.

    ``n_expected`` counts the daily lags that can be recomputed from a stock's earlier targets. Of
    those, ``n_lost`` are stored as null (e.g. after a build without warm-up) and ``n_different``
    differ by more than ``tolerance`` (e.g. under different clip bounds). ``regime_ok`` is true if
    the row matches ``day_regime``, the day's most frequent regime (the smallest, if tied).
    ``weight_ok`` is false for a negative weight, and for all rows of a day whose weights sum to
    more than 1.
    """
    lag_cols = LagLayout.of(dataset_df.columns).blocks["ret_d"]
    base_cols = [*STOCK_DAY, "market_regime", "sample_weight", "target"]
    stored_df = dataset_df.select(*base_cols, double_array(lag_cols).alias("stored"))
    recomputed_df = with_daily_lags(
        stored_df.withColumn("is_complete", lit(True)), len(lag_cols)
    )
    lags_df = recomputed_df.select(
        *base_cols, "stored", double_array(lag_cols).alias("expected")
    )
    daily_stats_df = dataset_df.groupBy("trade_date").agg(
        mode("market_regime", deterministic=True).alias("day_regime"),
        F.sum("sample_weight").alias("day_weight"),
    )

    n_expected = size(array_compact("expected"))
    abs_diffs = array_compact(zip_with("stored", "expected", lambda a, b: F.abs(a - b)))
    has_invalid_weight = (col("sample_weight") < 0) | (
        col("day_weight") > MAX_WEIGHT_SUM
    )
    return join_per_day(lags_df, daily_stats_df).select(
        *STOCK_DAY,
        n_expected.alias("n_expected"),
        (n_expected - size(abs_diffs)).alias("n_lost"),
        size(F.filter(abs_diffs, lambda diff: diff > tolerance)).alias("n_different"),
        "day_regime",
        (col("market_regime") == col("day_regime")).eqNullSafe(True).alias("regime_ok"),
        (~has_invalid_weight.eqNullSafe(True)).alias("weight_ok"),
    )
