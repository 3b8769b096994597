"""Queries that load, clean and validate the vendor feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfpast.jobs import dataset as dataset_job
from halfpast.jobs.bar_store import BarStore, validate_bars
from halfpast.operators import quality, universe
from halfpast.operators.cleaning import deduplicate_bars
from halfpast.operators.increments import bars_with_previous_measures
from halfpast.operators.panel import resample_quarter_hours
from halfpast.plans import inputs
from halfpast.settings import BAR_KEY, BAR_MEASURES, DAILY_MEASURES, STOCK_DAY
from halfpast.storage import materialize, new_shared_path


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bars joined with daily attributes from CSV files dated 2024-01-08 to 2024-02-23."""
    vendor_dir = inputs.restore_vendor_files(spark, data_dir)
    return dataset_job.load_panel(spark, vendor_dir, "2024-01-08", "2024-02-23")


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows and deduplicate bars by stock and timestamp."""
    valid_bars = validate_bars(
        inputs.raw_bars(spark, data_dir), new_shared_path(spark, "quarantine")
    )
    return deduplicate_bars(valid_bars).select(*BAR_KEY, *BAR_MEASURES)


def daily_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first reported volatility and liquidity per stock-day."""
    return inputs.daily(spark, data_dir).select(*STOCK_DAY, *DAILY_MEASURES)


def bar_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a bar store from files dated before February 2024, then upsert the remaining files."""
    bars = inputs.valid_bars(spark, data_dir)
    is_incremental = col("file_name") >= "20240201.csv"
    store = BarStore(spark, new_shared_path(spark, "bars"))
    store.load(bars.filter(~is_incremental))
    store.merge(bars.filter(is_incremental))
    return store.read()


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, late-arriving, incomplete and duplicate rows per source file."""
    return quality.audit_files(
        inputs.raw_bars(spark, data_dir), inputs.raw_daily(spark, data_dir)
    )


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stocks per day that have the inputs required for targets, lags and weights."""
    return quality.compute_panel_coverage(
        inputs.valid_bars(spark, data_dir), inputs.daily(spark, data_dir)
    )


def cumulative_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars where cumulative volume decreases or cumulative return is -100% or lower."""
    return quality.find_cumulative_anomalies(
        bars_with_previous_measures(inputs.valid_bars(spark, data_dir))
    )


def missing_bar_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the 15-minute bars, which misalign row-based lags."""
    return quality.find_bar_gaps(inputs.valid_bars(spark, data_dir))


def universe_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stocks that enter, exit and re-enter the universe each day."""
    return quality.universe_turnover(inputs.valid_bars(spark, data_dir))


def quarter_hour_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample ticks and irregular bars to 26 fixed 15-minute intervals per day."""
    return resample_quarter_hours(inputs.valid_bars(spark, data_dir))


def approx_distinct_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stocks per day, per month and overall from materialized daily sketches."""
    sketches = universe.daily_stock_sketches(inputs.valid_bars(spark, data_dir))
    return universe.estimate_stocks_by_period(
        materialize(sketches, new_shared_path(spark, "stock-sketches"))
    )


def approx_heavy_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stocks that account for more than 1% of valid bar rows."""
    return universe.find_heavy_hitter_stocks(inputs.valid_bars(spark, data_dir))
