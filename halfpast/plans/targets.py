"""Queries for returns, the prediction target and volatility."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfpast.functions.clock import parse_file_name_date, is_within
from halfpast.jobs.ledger import TargetLedger
from halfpast.operators import activity, returns, sessions, targets
from halfpast.operators.increments import bar_increments
from halfpast.plans import inputs
from halfpast.settings import STOCK_DAY, DateRange
from halfpast.storage import new_shared_path

UPDATE_RANGES = (
    (None, "2024-01-21"),
    ("2024-01-22", "2024-02-11"),
    ("2024-02-12", None),
)

_BOUNDED_COLUMNS = [*STOCK_DAY, "scaled", "lower_bound", "upper_bound", "target"]


def _scaled_stock_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return targets.materialize_scaled_returns(
        inputs.valid_bars(spark, data_dir), inputs.daily(spark, data_dir)
    )


def session_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative return at 15:30 and at the close for each stock-day."""
    return sessions.session_marks(inputs.valid_bars(spark, data_dir))


def forward_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's return from 15:30 to 15:30 on its next trading day, with both legs."""
    return returns.forward_returns(session_marks(spark, data_dir))


def forward_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the volatility-scaled forward return at the panel's exact 1% and 99% quantiles."""
    stock_days_df = inputs.stock_days(spark, data_dir)
    return stock_days_df.filter("is_complete").select(*STOCK_DAY, "scaled", "target")


def target_expanding_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the target using expanding-window bounds computed from prior days only."""
    clipped_df = targets.clip_at_past_quantiles(_scaled_stock_days(spark, data_dir))
    return clipped_df.filter("is_complete").select(*_BOUNDED_COLUMNS)


def approx_forward_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the target using approximate bounds from a single-pass quantile sketch."""
    clipped_df = targets.clip_at_approximate_quantiles(
        _scaled_stock_days(spark, data_dir)
    )
    return clipped_df.filter("is_complete").select(*_BOUNDED_COLUMNS)


def clip_bounds_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact clip bounds as of each file date in three updates, replaying the last one."""
    ledger = TargetLedger(spark, new_shared_path(spark, "ledger"))
    feeds = inputs.raw_bars(spark, data_dir), inputs.raw_daily(spark, data_dir)
    for date_bounds in (*UPDATE_RANGES, UPDATE_RANGES[-1]):
        in_range = is_within(
            parse_file_name_date(col("file_name")), DateRange.parse(*date_bounds)
        )
        ledger.update(*(df.filter(in_range) for df in feeds))
    return ledger.bounds()


def compound_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each stock's daily returns by calendar month."""
    return returns.monthly_returns(
        sessions.day_totals(inputs.valid_bars(spark, data_dir))
    )


def multi_horizon_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns over 1, 5 and 10 trading days."""
    return returns.horizon_returns(session_marks(spark, data_dir), horizons=[1, 5, 10])


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns for cutoffs at 10:30, 12:30, 14:30 and 15:30."""
    cutoffs = [dt.time(hour, 30) for hour in (10, 12, 14, 15)]
    marks_df = sessions.session_marks_by_cutoff(
        inputs.valid_bars(spark, data_dir), cutoffs
    )
    return returns.forward_returns(marks_df, series=["cutoff", "stock_id"])


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's realized intraday volatility with the vendor's estimate."""
    increments_df = bar_increments(inputs.valid_bars(spark, data_dir))
    return activity.realized_volatility(increments_df, inputs.daily(spark, data_dir))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EWMA volatility from each stock's past returns to fill missing vendor estimates."""
    totals_df = sessions.day_totals(inputs.valid_bars(spark, data_dir))
    return activity.ewma_volatility(totals_df, inputs.daily(spark, data_dir))
