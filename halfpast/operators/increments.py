"""Convert the feed's cumulative return and volume into per-bar values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, last, lit, when

from halfpast.functions.clock import slot_number
from halfpast.functions.numeric import return_since
from halfpast.operators.cleaning import latest_value, deduplicate_bars
from halfpast.operators.density import (
    MAX_DAY_REPORTS,
    repartition_by_date_range,
    split_by_density,
)
from halfpast.settings import BAR_MEASURES, STOCK_DAY

# With microsecond timestamps, a slice has at most a million bars. A day has at most 86,401 slices.
_SLICE_DURATION = dt.timedelta(seconds=1)


def _previous_non_null(
    measure: str, partition_cols: list[str], order_col: str
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return last(measure, ignorenulls=True).over(window)


def with_previous_measures(bars: DataFrame) -> DataFrame:
    """Add ``earlier_cum_ret`` and ``earlier_cum_volume`` to deduplicated bars.

    Each stock-day must be small enough to sort in a single task.
    """
    return bars.withColumns(
        {
            f"earlier_{name}": _previous_non_null(name, STOCK_DAY, "ts")
            for name in BAR_MEASURES
        }
    )


def _with_previous_measures_sliced(reports: DataFrame) -> DataFrame:
    """Deduplicate reports and add the previous measures, for stock-days of any size.

    Each previous value comes from the bar's own time slice, falling back to earlier slices.
    """
    keys = [*STOCK_DAY, "slice"]
    last_values = [
        latest_value(reports, name)["value"].alias(name) for name in BAR_MEASURES
    ]
    slices = (
        reports.withColumn("slice", slot_number(_SLICE_DURATION))
        .groupBy(*keys)
        .agg(*last_values)
    )
    carried_forward = slices.select(
        *keys,
        *[
            _previous_non_null(m, STOCK_DAY, "slice").alias(f"earlier_{m}")
            for m in BAR_MEASURES
        ],
    )
    previous_values = {
        f"earlier_{name}": coalesce(
            _previous_non_null(name, keys, "ts"), f"earlier_{name}"
        )
        for name in BAR_MEASURES
    }
    bars = deduplicate_bars(reports).withColumn("slice", slot_number(_SLICE_DURATION))
    return (
        bars.join(carried_forward, keys, "left")
        .withColumns(previous_values)
        .drop("slice")
    )


def bars_with_previous_measures(
    reports: DataFrame, max_day_reports: int = MAX_DAY_REPORTS, by_day: bool = False
) -> DataFrame:
    """Return deduplicated bars with the previous non-null measures of the same stock and day."""
    ordinary, dense = split = split_by_density(reports, max_day_reports)
    if by_day:
        return split.gathered_by_day(
            lambda df: with_previous_measures(
                deduplicate_bars(repartition_by_date_range(df))
            ),
            _with_previous_measures_sliced,
        )
    bars = with_previous_measures(deduplicate_bars(ordinary.repartition(*STOCK_DAY)))
    return (
        bars
        if dense is None
        else bars.unionByName(_with_previous_measures_sliced(dense))
    )


def to_increments(bars: DataFrame) -> DataFrame:
    """Replace each bar's ``earlier_*`` columns with ``bar_ret`` and ``bar_volume``."""
    cum_ret = col("cum_ret")
    prev_ret = col("earlier_cum_ret")
    increments = {
        "bar_ret": when(prev_ret.isNull(), cum_ret).otherwise(
            return_since(prev_ret, cum_ret)
        ),
        "bar_volume": col("cum_volume") - coalesce("earlier_cum_volume", lit(0.0)),
    }
    return bars.withColumns(increments).drop("earlier_cum_ret", "earlier_cum_volume")


def bar_increments(
    reports: DataFrame, max_day_reports: int = MAX_DAY_REPORTS, by_day: bool = False
) -> DataFrame:
    """Return deduplicated bars with per-bar return and volume, resetting each day.

    A day's first value is kept unchanged. After it, a null return counts as no change and a null
    volume stays null, so the increments always accumulate to the day's last known value. With
    ``by_day``, the result is clustered by date, ready for a date-partitioned write.
    """
    return to_increments(bars_with_previous_measures(reports, max_day_reports, by_day))
