"""Build the prediction target: the winsorized, volatility-scaled forward return."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lead, lit, try_divide

from halfpast.frames import join_per_day, create_local_df
from halfpast.functions.numeric import clip
from halfpast.operators.quantiles import exact_quantiles, expanding_quantiles
from halfpast.operators.returns import early_bar_days_window, with_forward_return
from halfpast.operators.sessions import (
    mark_columns,
    session_states,
    with_daily_attributes,
)
from halfpast.settings import DEFAULTS, STOCK_DAY, DatasetSettings
from halfpast.storage import materialize

_QUANTILES = DEFAULTS.target.quantiles


def scaled_returns(
    bars: DataFrame, daily: DataFrame, settings: DatasetSettings = DEFAULTS
) -> DataFrame:
    """Return marks, daily attributes, forward return and ``scaled`` for each stock-day with a bar.

    ``scaled`` is ``fwd / est_vol``, or null if ``est_vol`` is null or zero. The attributes
    are joined while both sides are still partitioned by stock and day.
    """
    states = session_states(bars, settings.cutoff)
    marks = states.select(*STOCK_DAY, "n_reports", *mark_columns(settings.cutoff))
    return with_scaled_return(marks, daily, settings)


def with_scaled_return(
    marks: DataFrame, daily: DataFrame, settings: DatasetSettings
) -> DataFrame:
    """Join daily attributes to session marks, then add the forward return and ``scaled``."""
    return scale_forward_return(with_daily_attributes(marks, daily), settings)


def scale_forward_return(
    marks: DataFrame,
    settings: DatasetSettings,
    partition_cols: Sequence[str] = ("stock_id",),
) -> DataFrame:
    """Add the forward return and ``scaled`` to marks already joined with daily attributes."""
    days = with_forward_return(marks, partition_cols)
    divisor = col("est_vol") if settings.target.scale_by_volatility else lit(1.0)
    return days.withColumn("scaled", try_divide("fwd", divisor))


def materialize_scaled_returns(
    bars: DataFrame,
    daily: DataFrame,
    settings: DatasetSettings = DEFAULTS,
    path: str | None = None,
) -> DataFrame:
    """Materialize the :func:`scaled_returns` columns needed downstream.

    Clip bounds, weights and daily lags all read this table instead of rescanning the bars.
    It is written to ``path``, which defaults to a new path in the shared directory.
    """
    return materialize(
        select_downstream_columns(scaled_returns(bars, daily, settings)), path
    )


def select_downstream_columns(days: DataFrame) -> DataFrame:
    """Prune the :func:`scaled_returns` columns and add ``ends_on``, each return's end date."""
    ends_on = lead("trade_date").over(early_bar_days_window()).alias("ends_on")
    return days.select(
        *STOCK_DAY, "n_reports", "is_complete", "scaled", ends_on, "mdv_63"
    )


def stock_day_targets(
    bars: DataFrame,
    daily: DataFrame,
    settings: DatasetSettings = DEFAULTS,
    path: str | None = None,
) -> DataFrame:
    """Run :func:`materialize_scaled_returns` and add ``target`` (null on incomplete days)."""
    return clip_with_settings(
        materialize_scaled_returns(bars, daily, settings, path), settings
    )


def clip_with_settings(days: DataFrame, settings: DatasetSettings) -> DataFrame:
    """Add ``target`` by clipping ``scaled`` at the configured quantiles, if clipping is enabled."""
    if not settings.target.clip:
        return _clip_to_bounds(days, [None, None])
    if settings.point_in_time:
        return clip_at_known_quantiles(days, settings.target.quantiles)
    return clip_at_quantiles(days, settings.target.quantiles)


def clip_at_quantiles(
    days: DataFrame, quantiles: Sequence[float] = _QUANTILES
) -> DataFrame:
    """Clip ``scaled`` at the exact quantiles of the full panel, including future dates."""
    return _clip_to_bounds(days, exact_quantiles(days, "scaled", quantiles))


def clip_at_approximate_quantiles(
    days: DataFrame, quantiles: Sequence[float] = _QUANTILES, rank_error: float = 1e-4
) -> DataFrame:
    """Clip at single-pass approximate quantiles with a relative rank error up to ``rank_error``."""
    bounds = days.approxQuantile("scaled", list(quantiles), rank_error)
    return _clip_to_bounds(days, bounds or [None, None])


def clip_at_past_quantiles(
    days: DataFrame, quantiles: Sequence[float] = _QUANTILES
) -> DataFrame:
    """Clip each day at the exact quantiles of all preceding days."""
    return _clip_per_day(days, expanding_quantiles(days, "scaled", quantiles))


def clip_at_known_quantiles(
    days: DataFrame, quantiles: Sequence[float] = _QUANTILES
) -> DataFrame:
    """Clip each day at the exact quantiles of the returns realized before that day.

    This avoids look-ahead bias: a halted stock's return is unknown until long after its trade date.
    """
    stacked_df = days.selectExpr(
        "stack(2, ends_on, scaled, trade_date, NULL) AS (trade_date, scaled)"
    )
    realized_df = stacked_df.dropna(subset="trade_date")
    return _clip_per_day(days, expanding_quantiles(realized_df, "scaled", quantiles))


def _clip_per_day(
    days: DataFrame, bounds_by_day: Mapping[dt.date, Sequence[float]]
) -> DataFrame:
    bounds_df = create_local_df(
        days.sparkSession,
        [(day, lower, upper) for day, (lower, upper) in bounds_by_day.items()],
        "trade_date date, lower_bound double, upper_bound double",
    )
    return _with_target(join_per_day(days, bounds_df))


def _clip_to_bounds(days: DataFrame, bounds: Sequence[float | None]) -> DataFrame:
    lower, upper = (lit(bound).cast("double") for bound in bounds)
    return _with_target(days.withColumns({"lower_bound": lower, "upper_bound": upper}))


def _with_target(days_with_bounds: DataFrame) -> DataFrame:
    target = clip(col("scaled"), col("lower_bound"), col("upper_bound"))
    return days_with_bounds.withColumn("target", target)
