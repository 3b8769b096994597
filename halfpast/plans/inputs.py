"""Load and prepare query inputs from the tables in a data directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfpast.frames import repartition_small_scan
from halfpast.operators.cleaning import (
    clean_bar_reports,
    clean_daily_reports,
    deduplicate_daily,
)
from halfpast.operators.dataset import cast_dataset
from halfpast.operators.evaluation import with_outcomes
from halfpast.operators.lags import with_daily_lags
from halfpast.operators.scoring import with_prediction
from halfpast.operators.targets import stock_day_targets
from halfpast.operators.weights import with_liquidity_weight
from halfpast.sources.dataset_files import file_columns
from halfpast.sources.day_files import restore_day_files
from halfpast.sources.models import load_tree_model
from halfpast.sources.tables import read_table
from halfpast.sources.vendor_files import write_vendor_files
from halfpast.storage import new_shared_path

# Train/test boundary: queries fit on earlier dates and apply the result from this date onward.
TEST_START_DATE = dt.date(2023, 12, 1)


def raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw intraday bar feed."""
    return read_table(spark, data_dir, "intraday_bars")


def raw_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw daily attributes feed."""
    return read_table(spark, data_dir, "daily_attrs")


def valid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar rows that pass validation."""
    return clean_bar_reports(raw_bars(spark, data_dir))


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated daily attributes."""
    return deduplicate_daily(clean_daily_reports(raw_daily(spark, data_dir)))


def stock_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stock-day that has a bar, with its target."""
    return stock_day_targets(valid_bars(spark, data_dir), daily(spark, data_dir))


def weighted_stock_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return :func:`stock_days` with the weight and lagged target used for the market return."""
    return with_daily_lags(with_liquidity_weight(stock_days(spark, data_dir)), count=1)


def dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored modelling dataset and cast its columns to the expected types."""
    return cast_dataset(read_table(spark, data_dir, "stored_features"))


def repartitioned_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return :func:`dataset` repartitioned across all cores, for compute-intensive queries."""
    return cast_dataset(
        repartition_small_scan(read_table(spark, data_dir, "stored_features"))
    )


def scored_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return :func:`dataset` with the main model's predictions."""
    return with_prediction(dataset(spark, data_dir), load_tree_model(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split :func:`dataset` into a training set and a test set starting on :data:`TEST_START_DATE`."""
    df = dataset(spark, data_dir)
    is_test = col("trade_date") >= TEST_START_DATE
    return df.filter(~is_test), df.filter(is_test)


def labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join predictions from prior runs with their realized targets and sample weights."""
    return with_outcomes(
        read_table(spark, data_dir, "prior_predictions"), dataset(spark, data_dir)
    )


def restore_vendor_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> str:
    """Write both feeds as vendor-format CSV files and return the output directory."""
    output_dir = output_dir or new_shared_path(spark, "vendor-files")
    write_vendor_files(
        raw_bars(spark, data_dir), raw_daily(spark, data_dir), output_dir
    )
    return output_dir


def restore_dataset_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> str:
    """Write the stored dataset as daily CSV files and return the output directory."""
    output_dir = output_dir or new_shared_path(spark, "dataset")
    restore_day_files(
        output_dir, (read_table(spark, data_dir, "stored_features"), file_columns())
    )
    return output_dir
