"""Compute cutoff-to-cutoff forward returns and calendar-month returns.

Windows run over a stock's daily rows, so partition size is bounded by the number of trading days
regardless of the number of bars.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lead,
    lit,
    product,
    struct,
    trunc,
    when,
)

from halfpast.functions.numeric import compound_returns, return_since
from halfpast.settings import STOCK_DAY

RETURN_COLUMNS = ["close_ret", "next_cutoff", "fwd"]


def early_bar_days_window(series: Sequence[str] = ("stock_id",)) -> WindowSpec:
    """Return a date-ordered window over each stock's days.

    Days without an early bar go in a separate partition, so offsets from other days skip them.
    """
    return Window.partitionBy(*series, "has_early").orderBy("trade_date")


def with_forward_return(
    marks: DataFrame, series: Sequence[str] = ("stock_id",)
) -> DataFrame:
    """Add the two legs of the forward return and their compounded value to session marks.

    A day ``is_complete`` if it has a return at the cutoff and a bar after it. Incomplete days,
    such as early closes, have no forward return but can still be the endpoint of the prior day's.
    """
    is_complete = col("has_late") & col("at_cutoff").isNotNull()
    legs = {
        "is_complete": is_complete,
        "close_ret": when(is_complete, return_since(col("at_cutoff"), col("at_close"))),
        "next_cutoff": lead("at_cutoff").over(early_bar_days_window(series)),
    }
    forward_return = compound_returns(col("close_ret"), col("next_cutoff"))
    return marks.withColumns(legs).withColumn("fwd", forward_return)


def forward_returns(
    marks: DataFrame, series: Sequence[str] = ("stock_id",)
) -> DataFrame:
    """Compute the return from each complete day's cutoff to the next; null on a stock's last day."""
    complete_days = with_forward_return(marks, series).filter("is_complete")
    return complete_days.select(*series, "trade_date", *RETURN_COLUMNS)


def horizon_returns(marks: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Compute the return to the cutoff ``horizon`` days ahead, per complete day and horizon."""
    if min(horizons) < 1:
        raise ValueError("a horizon is at least one day")
    stock_window = early_bar_days_window()
    daily_growth = 1 + coalesce("at_close", "at_cutoff")

    def compute_horizon_return(horizon: int) -> Column:
        growth = 1 + col("close_ret")
        if horizon > 1:
            interim_window = stock_window.rowsBetween(1, horizon - 1)
            has_all_returns = count(daily_growth).over(interim_window) == horizon - 1
            growth *= when(has_all_returns, product(daily_growth).over(interim_window))
        forward_return = (
            growth * (1 + lead("at_cutoff", horizon).over(stock_window)) - 1
        )
        return struct(lit(horizon).alias("horizon"), forward_return.alias("fwd"))

    with_horizons = with_forward_return(marks).withColumn(
        "ahead", array(*map(compute_horizon_return, horizons))
    )
    return with_horizons.filter("is_complete").select(*STOCK_DAY, inline("ahead"))


def monthly_returns(daily_totals: DataFrame) -> DataFrame:
    """Compound ``day_ret`` per stock and calendar month, skipping days without a return."""
    return daily_totals.groupBy(
        "stock_id", trunc("trade_date", "month").alias("month_start")
    ).agg(
        count("day_ret").alias("n_days"),
        (product(1 + col("day_ret")) - 1).alias("month_ret"),
    )
