"""Backtest predictions as a daily liquidity-weighted long-short portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lead,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from halfpast.frames import broadcast_if_small
from halfpast.functions.numeric import from_bps
from halfpast.operators.evaluation import RUN_DAY_KEYS
from halfpast.storage import materialize


def backtest(outcomes: DataFrame) -> DataFrame:
    """Compute ``pnl``, ``turnover``, ``cum_pnl`` and ``drawdown`` per run and day.

    Only stocks with a positive weight are traded. A position is the weight times the prediction's
    deviation from the day's weighted mean, normalized to a daily gross exposure of 1. If all
    predictions are equal, no positions are taken. A null target contributes no PnL. Daily totals
    use aggregations only, so no task has to hold all of a day's rows.
    """
    weight = col("sample_weight")
    pred = col("pred")
    run_window = Window.partitionBy("run_id").orderBy("trade_date")
    traded = materialize(
        outcomes.filter(weight > 0).select(
            *RUN_DAY_KEYS, "stock_id", pred, "target", weight
        )
    )
    mean_pred = when(F.min(pred) < F.max(pred), F.sum(weight * pred) / F.sum(weight))
    daily_means = broadcast_if_small(
        materialize(traded.groupBy(*RUN_DAY_KEYS).agg(mean_pred.alias("centre")))
    )

    raw_position = weight * (pred - col("centre"))
    totals = (
        traded.join(daily_means, RUN_DAY_KEYS)
        .groupBy(*RUN_DAY_KEYS, "centre")
        .agg(
            count("*").alias("n_stocks"),
            F.sum(F.abs(raw_position)).alias("gross"),
            F.sum(raw_position * from_bps(col("target"))).alias("gain"),
        )
    )
    daily_totals = materialize(
        totals.withColumn("next_day", lead("trade_date").over(run_window))
    )
    position = zeroifnull(try_divide(raw_position, "gross"))
    positions = traded.join(broadcast_if_small(daily_totals), RUN_DAY_KEYS).withColumn(
        "position", position
    )

    pnl = zeroifnull(try_divide("gain", "gross")).alias("pnl")
    results = daily_totals.join(_compute_turnover(positions), RUN_DAY_KEYS).select(
        *RUN_DAY_KEYS, "n_stocks", pnl, "turnover"
    )
    cumulative = results.withColumn("cum_pnl", F.sum("pnl").over(run_window))
    peak = greatest(F.max("cum_pnl").over(run_window), lit(0.0))
    return cumulative.withColumn("drawdown", peak - col("cum_pnl"))


def _compute_turnover(positions: DataFrame) -> DataFrame:
    """Compute daily turnover, netted per stock, closing each position on the run's next day."""
    trades = positions.selectExpr(
        "run_id",
        "stock_id",
        "stack(2, trade_date, position, next_day, -position) AS (trade_date, trade)",
    )
    net_trades = trades.groupBy(*RUN_DAY_KEYS, "stock_id").agg(
        F.sum("trade").alias("trade")
    )
    return net_trades.groupBy(*RUN_DAY_KEYS).agg(
        F.sum(F.abs("trade")).alias("turnover")
    )
