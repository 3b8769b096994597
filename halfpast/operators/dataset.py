"""Assemble the modelling dataset: lags, regime, weight and target per stock and day."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, zeroifnull

from halfpast.frames import join_per_day, run_concurrently
from halfpast.functions.numeric import finite_or_null_sql, parse_regime, sqrt_liquidity
from halfpast.models.hmm import RegimeModel
from halfpast.operators.cleaning import drop_late_arrivals
from halfpast.operators.lags import intraday_lags, with_daily_lags
from halfpast.operators.regimes import decode_states, to_sequences, with_majority_vote
from halfpast.operators.targets import clip_with_settings, materialize_scaled_returns
from halfpast.settings import BPS, DEFAULTS, LAGS, STOCK_DAY, DatasetSettings, LagLayout


class DatasetParts(NamedTuple):
    """A dataset as three tables, each keyed by stock and day."""

    features: DataFrame
    target: DataFrame
    weight: DataFrame


def dataset_columns(lags: LagLayout = LAGS) -> list[str]:
    """Return the dataset's column names in schema order."""
    return [*STOCK_DAY, *lags.features, "sample_weight", "target"]


def aggregate_market_days(
    stock_days: DataFrame, models: Sequence[RegimeModel], point_in_time: bool = False
) -> DataFrame:
    """Compute each day's total liquidity (``day_size``) and ``market_regime`` in one pass.

    ``stock_days`` must contain ``mdv_63`` and ``ret_d_1``.
    """
    liquidity = sqrt_liquidity(col("mdv_63"))
    market_ret = zeroifnull(
        try_divide(F.sum(liquidity * col("ret_d_1")), F.sum(liquidity))
    )
    totals = stock_days.groupBy("trade_date").agg(
        market_ret.alias("market_ret"), F.sum(liquidity).alias("day_size")
    )
    return market_days_from_totals(totals, models, point_in_time)


def market_days_from_totals(
    totals: DataFrame,
    models: Sequence[RegimeModel],
    point_in_time: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`aggregate_market_days` from daily totals, per market identified by ``by``."""
    sequences = to_sequences(totals, "market_ret", by, carried=["day_size"])
    decoded = decode_states(sequences, models, point_in_time, carried=["day_size"])
    return with_majority_vote(decoded).select(
        *by, "trade_date", "day_size", "market_regime"
    )


def with_market_regime(
    stock_days: DataFrame, models: Sequence[RegimeModel]
) -> DataFrame:
    """Join each day's decoded market regime onto a lagged panel."""
    return join_per_day(
        stock_days, aggregate_market_days(stock_days, models).drop("day_size")
    )


def scale_to_bps(df: DataFrame, lags: LagLayout = LAGS) -> DataFrame:
    """Multiply the target and the return lags by 10,000, leaving other columns unchanged."""
    return_cols = {*lags.returns, "target"}
    return df.selectExpr(
        *[
            f"{name} * {BPS}D AS {name}" if name in return_cols else name
            for name in df.columns
        ]
    )


def build_dataset(
    reports: DataFrame,
    daily: DataFrame,
    models: Sequence[RegimeModel],
    settings: DatasetSettings = DEFAULTS,
    targets_path: str | None = None,
) -> DataFrame:
    """Build the dataset, with one row per complete stock-day that has daily or intraday lags.

    Rows with null features, weight or target are kept, so a stock's latest day can be scored.
    Weights and regimes are computed before any row is dropped and before scaling to basis points.
    The result reads from an intermediate table, which is written to ``targets_path`` if given.
    """
    if settings.point_in_time:
        reports, daily = drop_late_arrivals(reports, daily)
    scaled_returns = materialize_scaled_returns(reports, daily, settings, targets_path)
    steps = (
        partial(clip_with_settings, scaled_returns, settings),
        partial(
            intraday_lags,
            reports,
            settings.lags.intraday,
            settings.cutoff,
            counted=scaled_returns,
        ),
    )
    targets, intraday = run_concurrently(reports.sparkSession, steps)
    stock_days = with_daily_lags(targets, settings.lags.daily)
    market_days = aggregate_market_days(stock_days, models, settings.point_in_time)
    return assemble_dataset(stock_days, market_days, intraday, settings)


def assemble_dataset(
    stock_days: DataFrame,
    market_days: DataFrame,
    intraday: DataFrame,
    settings: DatasetSettings,
) -> DataFrame:
    """Join lagged stock-days with :func:`aggregate_market_days` output and intraday lags."""
    lags = settings.lags
    weight = try_divide(sqrt_liquidity(col("mdv_63")), "day_size")
    dataset = (
        join_per_day(stock_days.filter("is_complete"), market_days)
        .withColumn("sample_weight", weight)
        .join(intraday.withColumn("has_cutoff_bar", lit(True)), STOCK_DAY, "left")
        .filter("has_cutoff_bar OR ret_d_1 IS NOT NULL")
        .selectExpr(*dataset_columns(lags))
    )
    return scale_to_bps(dataset, lags) if settings.in_bps else dataset


def cast_dataset(
    stored_df: DataFrame, lags: LagLayout = LAGS, leading: Sequence[str] = ()
) -> DataFrame:
    """Replace NaN and infinities in a stored dataset with null, and parse the regime to a number.

    ``leading`` lists SQL expressions for extra columns to prepend.
    """
    passthrough_cols = {*STOCK_DAY, "market_regime"}
    columns = [
        name if name in passthrough_cols else f"{finite_or_null_sql(name)} AS {name}"
        for name in dataset_columns(lags)
    ]
    regime = parse_regime(col("market_regime"))
    return stored_df.withColumn("market_regime", regime).selectExpr(*leading, *columns)


def split_dataset(dataset: DataFrame) -> DatasetParts:
    """Split the dataset into features, target and weight."""
    return DatasetParts(
        features=dataset.drop("target", "sample_weight"),
        target=dataset.select(*STOCK_DAY, "target"),
        weight=dataset.select(*STOCK_DAY, "sample_weight"),
    )
