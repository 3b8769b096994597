"""Build the bar-level panel: join bars to daily attributes and resample them to a regular grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from halfpast.frames import union_all
from halfpast.functions.clock import FIRST_SLOT, LAST_SLOT, slot_end, slot_number
from halfpast.operators.cleaning import deduplicate_bars
from halfpast.operators.density import (
    MAX_DAY_REPORTS,
    Transform,
    repartition_by_date_range,
    split_by_density,
)
from halfpast.settings import BAR_KEY, BAR_MEASURES, STOCK_DAY


def join_bars_daily(bars: DataFrame, daily: DataFrame) -> DataFrame:
    """Left join bars to daily rows on stock and trade date.

    Adaptive query execution splits a skewed stock-day across several tasks, provided that
    ``daily`` comes from a scan and not directly from an aggregation on the same keys.
    """
    return bars.drop("file_name").join(daily.drop("file_name"), STOCK_DAY, "left")


def join_bars_daily_by_day(
    bars: DataFrame,
    daily: DataFrame,
    transform: Transform = lambda df: df,
    max_day_reports: int = MAX_DAY_REPORTS,
) -> DataFrame:
    """Return the rows of :func:`join_bars_daily`, partitioned by date and ready to write.

    ``transform`` runs after the join and must operate within stock-days. For non-dense stocks,
    the join and ``transform`` share a single shuffle.
    """
    return split_by_density(bars, max_day_reports).gathered_by_day(
        lambda non_dense: transform(_join_in_day_ranges(non_dense, daily)),
        lambda dense: transform(join_bars_daily(dense, daily)),
    )


def _join_in_day_ranges(bars: DataFrame, daily: DataFrame) -> DataFrame:
    """Left join in date-range partitions using a window, as Spark joins need hash partitioning."""
    bars = bars.drop("file_name")
    daily_columns = daily.drop("file_name", *STOCK_DAY).columns
    combined = union_all(
        [bars, daily.select(*STOCK_DAY, struct(*daily_columns).alias("daily"))]
    )
    matches = collect_list("daily").over(Window.partitionBy(*STOCK_DAY))
    matched = (
        repartition_by_date_range(combined)
        .withColumn("matches", matches)
        .filter(isnull("daily"))
    )
    return matched.select(
        *STOCK_DAY, *bars.drop(*STOCK_DAY).columns, inline_outer("matches")
    )


def resample_quarter_hours(
    reports: DataFrame, max_day_reports: int = MAX_DAY_REPORTS
) -> DataFrame:
    """Resample each stock-day that has bars to one row per regular 15-minute slot (``slot_ts``).

    Measures are forward-filled within the day, and ``n_bars`` counts the bars in the 15 minutes
    ending at ``slot_ts``.
    """
    non_dense, dense = split_by_density(reports, max_day_reports)
    grid = _fill_grid(deduplicate_bars(non_dense.repartition(*STOCK_DAY)))
    return (
        grid if dense is None else grid.unionByName(_fill_grid(deduplicate_bars(dense)))
    )


def _fill_grid(bars: DataFrame) -> DataFrame:
    """Aggregate bars by slot, then forward-fill each non-empty slot up to the next one."""
    latest = [max_by(m, when(isnotnull(m), col("ts"))).alias(m) for m in BAR_MEASURES]
    per_slot = (
        bars.select(*BAR_KEY, *BAR_MEASURES, slot_number().alias("slot"))
        .groupBy(*STOCK_DAY, "slot")
        .agg(*latest, count("*").alias("n_bars"))
    )
    day_window = Window.partitionBy(*STOCK_DAY).orderBy("slot")
    fill_window = day_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    has_previous_slot = lag("slot").over(day_window).isNotNull()
    fill_ranges = per_slot.withColumns(
        {
            **{
                name: last(name, ignorenulls=True).over(fill_window)
                for name in BAR_MEASURES
            },
            "first": greatest(when(has_previous_slot, col("slot")), lit(FIRST_SLOT)),
            "last": least(lead("slot").over(day_window) - 1, lit(LAST_SLOT)),
        }
    )
    grid = fill_ranges.filter("first <= last").withColumn(
        "at", explode(sequence("first", "last"))
    )
    grid_slot = col("at")
    source_slot = col("slot")
    return grid.select(
        *STOCK_DAY,
        slot_end(grid_slot).alias("slot_ts"),
        *[
            when(grid_slot >= source_slot, col(name)).alias(name)
            for name in BAR_MEASURES
        ],
        when(grid_slot == source_slot, col("n_bars")).otherwise(0).alias("n_bars"),
    )
