"""Reduce bars to one row per stock-day in a single aggregation with a map-side combine."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from halfpast.functions.clock import at_time, is_after
from halfpast.operators.cleaning import latest_value
from halfpast.settings import CUTOFF, DAILY_MEASURES, STOCK_DAY

SESSION_STATE_FIELDS = (
    "first_ts timestamp_ntz, last_ts timestamp_ntz, "
    "latest struct<ts: timestamp_ntz, file: string, value: double>, "
    "latest_early struct<ts: timestamp_ntz, file: string, value: double>"
)


def _session_aggregates(bars: DataFrame) -> list[Column]:
    latest = latest_value(bars, "cum_ret").alias("latest")
    return [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), latest]


def _latest_return_at_cutoff(bars: DataFrame, cutoff: dt.time) -> Column:
    return latest_value(bars, "cum_ret", among=~is_after(cutoff))


def session_states(
    bars: DataFrame,
    cutoff: dt.time = CUTOFF,
    *extra_aggs: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each stock-day into the state used by :func:`mark_columns`, plus ``n_reports``.

    ``extra_aggs`` adds aggregate expressions, and ``by`` adds grouping keys.
    """
    latest_early = _latest_return_at_cutoff(bars, cutoff).alias("latest_early")
    row_count = count("*").alias("n_reports")
    return bars.groupBy(*STOCK_DAY, *by).agg(
        *_session_aggregates(bars), latest_early, row_count, *extra_aggs
    )


def merge_session_states(
    states: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Merge session states per stock-day. Input order and duplicates do not affect the state."""
    latest_aggs = [
        F.max(name).alias(name) for name in ("last_ts", "latest", "latest_early")
    ]
    return states.groupBy(*STOCK_DAY, *by).agg(
        F.min("first_ts").alias("first_ts"), *latest_aggs, *extra_aggs
    )


def mark_columns(
    cutoff: dt.time = CUTOFF, latest_early_col: str = "latest_early"
) -> list[Column]:
    """Return expressions that derive the :func:`session_marks` columns from a session state."""
    cutoff_ts = at_time(cutoff)
    return [
        col(latest_early_col)["value"].alias("at_cutoff"),
        when(col("latest.ts") > cutoff_ts, col("latest.value")).alias("at_close"),
        (col("first_ts") <= cutoff_ts).alias("has_early"),
        (col("last_ts") > cutoff_ts).alias("has_late"),
    ]


def session_marks(bars: DataFrame, cutoff: dt.time = CUTOFF) -> DataFrame:
    """Return each stock-day's last non-null cumulative return before and after the cutoff.

    ``at_cutoff`` comes from bars at or before the cutoff and ``at_close`` from bars after it.
    ``has_early`` and ``has_late`` flag whether such a bar exists, even if its return is null.
    """
    return session_states(bars, cutoff).select(*STOCK_DAY, *mark_columns(cutoff))


def session_marks_by_cutoff(bars: DataFrame, cutoffs: Sequence[dt.time]) -> DataFrame:
    """Compute :func:`session_marks` for several cutoffs in one pass, adding a ``cutoff`` column."""
    cutoff_cols = {
        cutoff: f"latest_early_{index}" for index, cutoff in enumerate(cutoffs)
    }
    cutoff_aggs = [
        _latest_return_at_cutoff(bars, cutoff).alias(name)
        for cutoff, name in cutoff_cols.items()
    ]
    marks = [
        struct(lit(cutoff.isoformat()).alias("cutoff"), *mark_columns(cutoff, name))
        for cutoff, name in cutoff_cols.items()
    ]
    states = bars.groupBy(*STOCK_DAY).agg(*_session_aggregates(bars), *cutoff_aggs)
    return states.select(*STOCK_DAY, inline(array(*marks)))


def day_totals(bars: DataFrame) -> DataFrame:
    """Return ``day_ret`` and ``day_volume``, the last non-null cumulative values per stock-day."""
    return bars.groupBy(*STOCK_DAY).agg(
        latest_value(bars, "cum_ret")["value"].alias("day_ret"),
        latest_value(bars, "cum_volume")["value"].alias("day_volume"),
    )


def with_daily_attributes(stock_days: DataFrame, daily: DataFrame) -> DataFrame:
    """Left join deduplicated ``est_vol`` and ``mdv_63`` to a table with one row per stock-day."""
    return stock_days.join(daily.select(*STOCK_DAY, *DAILY_MEASURES), STOCK_DAY, "left")
