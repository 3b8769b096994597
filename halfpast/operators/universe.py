"""Estimate distinct stock counts and find heavy hitters in the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring_index,
)

from halfpast.functions.clock import is_within
from halfpast.functions.numeric import create_named_map
from halfpast.settings import DateRange

# 2^14 registers: about 8 KB per day and a standard error of 0.8%.
_SKETCH_BITS = 14


def daily_stock_sketches(bars: DataFrame) -> DataFrame:
    """Compute the exact row count and a HyperLogLog sketch of stock IDs per day."""
    return bars.groupBy("trade_date").agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("stock_id", _SKETCH_BITS).alias("stocks"),
    )


def _sketch_aggregates() -> list[Column]:
    approx_stocks = hll_sketch_estimate(hll_union_agg("stocks"))
    return [
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        approx_stocks.alias("approx_stocks"),
    ]


def estimate_stocks_in_range(sketches: DataFrame, date_range: DateRange) -> DataFrame:
    """Merge daily sketches into row and approximate distinct stock counts for a date range."""
    return sketches.filter(is_within(col("trade_date"), date_range)).agg(
        *_sketch_aggregates()
    )


def estimate_stocks_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into daily, monthly and overall row and approximate stock counts."""
    day = col("trade_date").cast("string")
    periods = create_named_map(
        day=day, month=substring_index(day, "-", 2), all=lit("all")
    )
    exploded_df = sketches.select(
        "*", explode(periods).alias("period_kind", "period_value")
    )
    return exploded_df.groupBy("period_kind", "period_value").agg(*_sketch_aggregates())


def find_heavy_hitter_stocks(bars: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return stocks that account for more than ``min_share`` of all rows.

    Map-side partial aggregation makes exact counts as cheap as a sketch.
    """
    counts = bars.groupBy("stock_id").agg(count("*").alias("approx_rows"))
    counts_with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("approx_rows")).scalar()
    )
    return counts_with_total.filter(col("approx_rows") > min_share * col("total_rows"))
