"""Compute liquidity weights and the liquidity-weighted market return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from halfpast.frames import join_per_day
from halfpast.functions.numeric import sqrt_liquidity


def with_liquidity_weight(stock_days: DataFrame) -> DataFrame:
    """Add ``sample_weight``, the square root of ``mdv_63`` normalized to sum to 1 per day."""
    raw_weight = sqrt_liquidity(col("mdv_63"))
    totals = stock_days.groupBy("trade_date").agg(F.sum(raw_weight).alias("day_size"))
    weight = try_divide(raw_weight, "day_size")
    return (
        join_per_day(stock_days, totals)
        .withColumn("sample_weight", weight)
        .drop("day_size")
    )


def market_return_contribution() -> Column:
    """Return a stock's contribution to the market return: its weight times its previous target."""
    return col("sample_weight") * col("ret_d_1")


def market_returns(stock_days: DataFrame) -> DataFrame:
    """Sum stock contributions per day. Nulls count as 0 and weights are not renormalized."""
    return stock_days.groupBy("trade_date").agg(
        coalesce(F.sum(market_return_contribution()), lit(0.0)).alias("market_ret"),
        count(market_return_contribution()).alias("n_terms"),
    )
