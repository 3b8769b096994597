"""Compute lag features as of the cutoff. Lags are row-based, not time-based."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, least, lit, row_number

from halfpast.functions.clock import is_after, is_at
from halfpast.functions.numeric import double_array
from halfpast.operators.by_stock import partition_by_stock, estimate_num_partitions
from halfpast.operators.cleaning import deduplicate_bars
from halfpast.operators.density import split_by_density
from halfpast.operators.increments import to_increments, with_previous_measures
from halfpast.settings import (
    BAR_KEY,
    BAR_MEASURES,
    CUTOFF,
    LAGS,
    STOCK_DAY,
    LagLayout,
    lag_names,
)

# Computing lags sorts a stock's entire history in one task, so the per-day limit must be much
# lower than for operators that sort one day at a time.
MAX_DAY_REPORTS = 2_000

_LAG_SOURCE_COLUMNS = {"ret_t": "bar_ret", "volume_t": "bar_volume"}


def get_latest_bars(bars: DataFrame, partition_cols: list, count: int) -> DataFrame:
    """Return the latest ``count`` bars of each group defined by ``partition_cols``."""
    row_num = row_number().over(Window.partitionBy(*partition_cols).orderBy(desc("ts")))
    return (
        bars.withColumn("from_end", row_num)
        .filter(col("from_end") <= count)
        .drop("from_end")
    )


def bars_in_lookback(
    reports: DataFrame, count: int, cutoff: dt.time, by: Sequence[str] = ()
) -> DataFrame:
    """Return the deduplicated bars that lags may need: at most ``8 * (count + 1)`` per stock-day.

    Lags read only the last ``count`` bars on each side of a cutoff. Their increments also need
    the preceding non-null value, which is among the last ``count + 1`` bars with the same pattern
    of null measures. Spark applies the rank filter both before and after the shuffle, so no task
    receives a whole day. ``by`` adds grouping keys within each day.
    """
    partition_cols = [
        *STOCK_DAY,
        *by,
        is_after(cutoff),
        *[isnull(name) for name in BAR_MEASURES],
    ]
    return get_latest_bars(deduplicate_bars(reports, by=by), partition_cols, count + 1)


def increments_in_lookback(
    reports: DataFrame,
    count: int = LAGS.intraday,
    cutoff: dt.time = CUTOFF,
    max_day_reports: int = MAX_DAY_REPORTS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Compute bar increments, partitioned by stock, that are exact within the ``count`` lags.

    Dense stocks are first pruned to the bars that lags may need, which bounds the size of every
    stock's history. If ``counted`` is given, reports are packed into arrays for the shuffle and
    the number of partitions is derived from its report counts.
    """
    retained, dense = split_by_density(reports, max_day_reports, counted)
    if dense is not None:
        lookback_bars = bars_in_lookback(dense, count, cutoff).withColumn(
            "file_name", lit("")
        )
        retained = retained.unionByName(lookback_bars.select(*retained.columns))
    if counted is None:
        return increments_without_shuffle(retained.repartition("stock_id"))
    (n_bars,) = counted.agg(F.sum(least("n_reports", lit(max_day_reports)))).first()
    n_partitions = estimate_num_partitions(reports.sparkSession, n_bars or 0)
    return increments_without_shuffle(partition_by_stock(retained, n_partitions))


def increments_without_shuffle(reports: DataFrame) -> DataFrame:
    """Compute increments without a shuffle, from reports already partitioned by stock."""
    bars = with_previous_measures(deduplicate_bars(reports))
    return to_increments(bars).select(*BAR_KEY, *_LAG_SOURCE_COLUMNS.values())


def lags_at_cutoff(
    increments: DataFrame, count: int = LAGS.intraday, cutoff: dt.time = CUTOFF
) -> DataFrame:
    """Return one row per bar exactly at the cutoff, with that bar and preceding bars as lags.

    Each window offset is evaluated for every row, although few bars are at the cutoff. To reduce
    that cost, a stock's bars are packed into small chunks. Only each chunk's last row and the
    cutoff bars are kept, and each cutoff bar concatenates its own partial chunk with the full
    chunks before it.
    """
    chunk_size = round(math.cbrt(2 * count))
    n_sources = len(_LAG_SOURCE_COLUMNS)
    window_sql = "OVER (PARTITION BY stock_id ORDER BY trade_date, ts)"
    lag_exprs = [
        f"lag({source}, {k}) {window_sql}" if k else source
        for k in range(chunk_size)
        for source in _LAG_SOURCE_COLUMNS.values()
    ]
    packed = increments.selectExpr(
        *BAR_KEY,
        f"array({', '.join(lag_exprs)}) AS latest",
        f"(row_number() {window_sql} - 1) % {chunk_size} + 1 AS place",
    )
    chunk_exprs = [f"slice(latest, 1, place * {n_sources})"] + [
        f"coalesce(lag(IF(place = {chunk_size}, latest, NULL), {k + 1}) IGNORE NULLS {window_sql}, array())"
        for k in range(math.ceil((count - 1) / chunk_size))
    ]
    unpack_exprs = [
        f"get(lags, {k * n_sources + offset}) AS {prefix}_{k + 1}"
        for offset, prefix in enumerate(_LAG_SOURCE_COLUMNS)
        for k in reversed(range(count))
    ]
    at_cutoff = is_at(cutoff)
    filtered = packed.filter((col("place") == chunk_size) | at_cutoff)
    lagged = filtered.selectExpr(*BAR_KEY, f"concat({', '.join(chunk_exprs)}) AS lags")
    return lagged.filter(at_cutoff).selectExpr(*STOCK_DAY, *unpack_exprs)


def intraday_lags(
    reports: DataFrame,
    count: int = LAGS.intraday,
    cutoff: dt.time = CUTOFF,
    max_day_reports: int = MAX_DAY_REPORTS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Compute ``ret_t_k`` and ``volume_t_k``, the increments ``k - 1`` bars before the cutoff bar.

    Lags extend into earlier days and are null before the stock's first bar. Only days with a bar
    exactly at the cutoff produce a row. ``max_day_reports`` and ``counted`` are passed to
    :func:`split_by_density`.
    """
    increments = increments_in_lookback(
        reports, count, cutoff, max_day_reports, counted
    )
    return lags_at_cutoff(increments, count, cutoff)


def with_daily_lags(
    stock_days: DataFrame,
    count: int = LAGS.daily,
    partition_cols: Sequence[str] = ("stock_id",),
) -> DataFrame:
    """Add ``ret_d_k``, the k-th previous non-null ``target``, to complete days.

    All lags are null on a stock's first day and on the day after a null target.
    """
    window_sql = f"OVER (PARTITION BY {', '.join(partition_cols)}, is_complete ORDER BY trade_date)"
    has_prev_target = f"lag(target) {window_sql} IS NOT NULL"
    lag_exprs = [
        f"IF({has_prev_target}, lag(target, {k}) IGNORE NULLS {window_sql}, NULL) AS ret_d_{k}"
        for k in range(count, 0, -1)
    ]
    return stock_days.selectExpr("*", *lag_exprs)


def daily_lags(stock_days: DataFrame, count: int = LAGS.daily) -> DataFrame:
    """Return the key and lag columns of the stock-days that have daily lags."""
    lagged = with_daily_lags(stock_days.filter("is_complete"), count).dropna(
        subset="ret_d_1"
    )
    return lagged.select(*STOCK_DAY, *lag_names("ret_d", count))


def rolling_features(
    reports: DataFrame,
    stock_days: DataFrame,
    lags: LagLayout = LAGS,
    cutoff: dt.time = CUTOFF,
) -> DataFrame:
    """Combine daily and intraday lags with a full outer join on stock and day."""
    intraday = intraday_lags(reports, lags.intraday, cutoff, counted=stock_days)
    return daily_lags(stock_days, lags.daily).join(intraday, STOCK_DAY, "full")


def pack_lags(df: DataFrame, lags: LagLayout = LAGS) -> DataFrame:
    """Pack the lag columns into the arrays ``ret_d``, ``ret_t`` and ``volume_t``, oldest first."""
    arrays = [
        double_array(names).alias(prefix) for prefix, names in lags.blocks.items()
    ]
    other_cols = [
        name for name in df.columns if name not in {*STOCK_DAY, *lags.columns}
    ]
    return df.select(*STOCK_DAY, *arrays, *other_cols)
