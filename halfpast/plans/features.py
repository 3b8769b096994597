"""Queries that build lag features and sample weights from bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfpast.operators import activity, increments, lags
from halfpast.operators.dataset import build_dataset
from halfpast.operators.sessions import day_totals, with_daily_attributes
from halfpast.operators.weights import with_liquidity_weight
from halfpast.plans import inputs
from halfpast.settings import BAR_KEY, STOCK_DAY, DatasetSettings, LagLayout
from halfpast.sources.models import load_regime_models
from halfpast.storage import materialize


def bar_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-bar return and volume from the cumulative values."""
    bars = increments.bar_increments(inputs.valid_bars(spark, data_dir))
    return bars.select(*BAR_KEY, "bar_ret", "bar_volume")


def intraday_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's last 26 bar returns and volumes as of 15:30."""
    return lags.intraday_lags(inputs.valid_bars(spark, data_dir))


def daily_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's previous 20 non-null targets."""
    return lags.daily_lags(inputs.stock_days(spark, data_dir))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 5 daily and 40 intraday lags as array columns."""
    layout = LagLayout(daily=5, intraday=40)
    bars = inputs.valid_bars(spark, data_dir)
    stock_days = inputs.stock_days(spark, data_dir)
    return lags.pack_lags(lags.rolling_features(bars, stock_days, layout), layout)


def liquidity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each traded stock's share of the day's total square-root liquidity."""
    traded_df = inputs.valid_bars(spark, data_dir).select(*STOCK_DAY).distinct()
    enriched_df = with_daily_attributes(traded_df, inputs.daily(spark, data_dir))
    stock_days = materialize(enriched_df.select(*STOCK_DAY, "mdv_63"))
    return with_liquidity_weight(stock_days).select(*STOCK_DAY, "sample_weight")


def trailing_median_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the 63-day median volume from bars and compare it with the vendor's value."""
    totals = day_totals(inputs.valid_bars(spark, data_dir))
    return activity.trailing_median_volume(totals, inputs.daily(spark, data_dir))


def intraday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and mean absolute return by time of day."""
    return activity.intraday_profile(bar_increments(spark, data_dir))


def point_in_time_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the point-in-time dataset for backtests: no day's features depend on a later file."""
    bars = inputs.valid_bars(spark, data_dir)
    daily = inputs.daily(spark, data_dir)
    models = load_regime_models(spark, data_dir)
    settings = DatasetSettings(point_in_time=True)
    return lags.pack_lags(build_dataset(bars, daily, models, settings))
