"""Mitigate data skew from dense stocks, which have very many ticks or duplicates in the feed."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from halfpast.frames import estimate_sort_partitions
from halfpast.settings import STOCK_DAY

# Maximum number of reports per stock and day to sort in a single task.
MAX_DAY_REPORTS = 50_000

# Maximum number of stock IDs to inline in a query plan. Above it, all stocks are treated as dense.
MAX_LISTED_STOCKS = 1_000

Transform = Callable[[DataFrame], DataFrame]


class DensitySplit(NamedTuple):
    """Reports split into ordinary and dense stocks. ``dense`` is None if no stock is dense."""

    ordinary: DataFrame
    dense: DataFrame | None

    def gathered_by_day(
        self, ordinary_transform: Transform, dense_transform: Transform
    ) -> DataFrame:
        """Transform both subsets and union the results, ready for a date-partitioned write.

        ``ordinary_transform`` must use :func:`repartition_by_date_range` as its only shuffle.
        """
        ordinary_df = ordinary_transform(self.ordinary)
        if self.dense is None:
            return ordinary_df
        return ordinary_df.unionByName(
            dense_transform(self.dense).hint("rebalance", "trade_date")
        )


def repartition_by_date_range(df: DataFrame) -> DataFrame:
    """Range-partition by date and stock, so the computation and the write share one shuffle."""
    n_partitions = estimate_sort_partitions(df.sparkSession, df.count())
    return df.repartitionByRange(n_partitions, "trade_date", "stock_id")


def split_by_density(
    reports: DataFrame,
    max_day_reports: int = MAX_DAY_REPORTS,
    counted: DataFrame | None = None,
) -> DensitySplit:
    """Split out the stocks that have more than ``max_day_reports`` reports on any day.

    Ordinary stocks can be shuffled once and sorted directly. Dense stocks use a slower code path
    that pre-aggregates and splits each day into slices. Both paths produce the same rows, so the
    split affects only performance. It costs one counting pass, unless ``counted`` already provides
    ``n_reports`` per stock and day.
    """
    if counted is None:
        counted = reports.groupBy(*STOCK_DAY).agg(count("*").alias("n_reports"))
    dense_days = counted.filter(col("n_reports") > max_day_reports)
    dense_stocks = dense_days.select("stock_id").distinct().take(MAX_LISTED_STOCKS + 1)
    if not dense_stocks:
        return DensitySplit(reports, None)
    if len(dense_stocks) > MAX_LISTED_STOCKS:
        return DensitySplit(reports.filter(lit(False)), reports)
    is_dense = col("stock_id").isin([row.stock_id for row in dense_stocks])
    return DensitySplit(reports.filter(~is_dense), reports.filter(is_dense))
