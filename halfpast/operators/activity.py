"""Volatility and volume computed from bars, used to validate or replace vendor values."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from halfpast.functions.clock import slot_number
from halfpast.models.batches import from_padded, to_padded
from halfpast.operators.sessions import with_daily_attributes
from halfpast.settings import STOCK_DAY


def realized_volatility(increments_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Compute the root sum of squared bar returns per stock-day and its ratio to ``est_vol``."""
    realized_df = increments_df.groupBy(*STOCK_DAY).agg(
        F.count("bar_ret").alias("n_returns"),
        sqrt(F.sum(col("bar_ret") * col("bar_ret"))).alias("realized_vol"),
    )
    ratio = try_divide("realized_vol", "est_vol")
    return (
        with_daily_attributes(realized_df, daily_df)
        .drop("mdv_63")
        .withColumn("vol_ratio", ratio)
    )


def ewma_volatility(
    totals_df: DataFrame, daily_df: DataFrame, decay: float = 0.94
) -> DataFrame:
    """Compute EWMA volatility of prior daily returns and use it as a fallback for ``est_vol``.

    Each stock's history is collected into one row and processed in a single pass. The row's size
    is bounded by the number of trading days.
    """

    @arrow_udf("array<double>")
    def compute_lagged_volatility(returns: pa.Array) -> pa.Array:
        values, present = to_padded(returns)
        lagged_variance = np.empty_like(values)
        variance = np.full(len(values), np.nan)
        for day, squared_return in enumerate(values.T**2):
            lagged_variance[:, day] = variance
            updated = decay * variance + (1 - decay) * squared_return
            variance = np.where(
                np.isnan(updated), np.fmax(variance, squared_return), updated
            )
        return from_padded(
            pa.array(np.sqrt(lagged_variance[present]), from_pandas=True), present
        )

    history = sort_array(collect_list(struct("trade_date", "day_ret", "est_vol")))
    history_df = (
        with_daily_attributes(totals_df, daily_df)
        .groupBy("stock_id")
        .agg(history.alias("day"))
    )
    ewma_df = history_df.withColumn(
        "ewma_vol", compute_lagged_volatility("day.day_ret")
    )
    exploded_df = ewma_df.select("stock_id", inline(arrays_zip("day", "ewma_vol")))
    filled_vol = when(col("day.est_vol") > 0, col("day.est_vol")).otherwise(
        col("ewma_vol")
    )
    return exploded_df.select(
        "stock_id", "day.trade_date", "ewma_vol", filled_vol.alias("filled_vol")
    )


def trailing_median_volume(
    totals_df: DataFrame, daily_df: DataFrame, window_size: int = 63
) -> DataFrame:
    """Compare each stock's median volume over its previous ``window_size`` days with ``mdv_63``."""
    window = (
        Window.partitionBy("stock_id")
        .orderBy("trade_date")
        .rowsBetween(-window_size, -1)
    )
    volumes = sort_array(collect_list("day_volume").over(window))
    count = size("volumes")
    lower, upper = (get("volumes", shiftright(end, 1)) for end in (count - 1, count))
    median = (lower + upper) / 2
    volumes_df = with_daily_attributes(totals_df, daily_df).withColumn(
        "volumes", volumes
    )
    return volumes_df.select(
        *STOCK_DAY,
        "day_volume",
        count.cast("bigint").alias("n_days"),
        median.alias("median_volume"),
        try_divide("mdv_63", median).alias("vendor_ratio"),
    )


def intraday_profile(increments_df: DataFrame) -> DataFrame:
    """Aggregate volume and mean absolute return by 15-minute slot across all stocks and days."""
    slots_df = increments_df.groupBy((slot_number() * 15).alias("slot_minute")).agg(
        F.count("*").alias("n_bars"),
        coalesce(F.sum("bar_volume"), lit(0.0)).alias("volume"),
        avg(F.abs("bar_ret")).alias("mean_abs_ret"),
    )
    # A day has at most 97 slots, so an unpartitioned window is safe.
    volume_share = try_divide("volume", F.sum("volume").over(Window.partitionBy()))
    profile_df = slots_df.withColumn("volume_share", volume_share)
    return profile_df.select(
        "slot_minute", "n_bars", "volume", "volume_share", "mean_abs_ret"
    )
