"""Queries that standardize the stored dataset per stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfpast.jobs.scaler_store import ScalerStore
from halfpast.operators.lags import pack_lags
from halfpast.operators.matrix import build_stock_matrix
from halfpast.operators.scaling import Standardizer, fallback_moments, with_stddev
from halfpast.plans import inputs
from halfpast.settings import LAGS, STOCK_DAY
from halfpast.storage import new_shared_path

# Sentinel stock ID for the row holding the fallback mean and standard deviation.
FALLBACK_ID = "_MEAN"


def standardize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert test targets to z-scores using each stock's training mean and standard deviation."""
    train_df, test_df = inputs.train_test_split(spark, data_dir)
    scaled_df = Standardizer.fit(train_df, ["target"]).apply(
        test_df.select(*STOCK_DAY, "target")
    )
    return scaled_df.selectExpr(
        *STOCK_DAY, "target", "basis_target AS basis", "z_target AS z"
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the test period's 72 lag features to z-scores, fitting each column independently."""
    train_df, test_df = inputs.train_test_split(spark, data_dir)
    scaled_df = Standardizer.fit(train_df, LAGS.columns).apply(test_df)
    rename_exprs = [f"z_{name} AS {name}" for name in LAGS.columns]
    return pack_lags(scaled_df.selectExpr(*STOCK_DAY, *rename_exprs))


def scaler_state_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the target scaler with the training and test periods and return its stored state."""
    store = ScalerStore(spark, new_shared_path(spark, "scaler"), ["target"])
    for period_df in inputs.train_test_split(spark, data_dir):
        store.update(period_df)
    moments_df = store.standardizer().moments
    stock_stats_df = (
        with_stddev(moments_df).drop("column_no").withColumn("is_fallback", lit(False))
    )
    fallback_cols = {"stock_id": lit(FALLBACK_ID), "is_fallback": lit(True)}
    state_df = stock_stats_df.unionByName(
        fallback_moments(moments_df).withColumns(fallback_cols)
    )
    return state_df.select(
        "stock_id", "is_fallback", "n_values", "mean_value", "std_value"
    )


def pivot_by_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each day's targets to an array with one element per stock; see :func:`pivot_header`."""
    matrix = build_stock_matrix(inputs.dataset(spark, data_dir), "target")
    return matrix.rows().withColumnRenamed("values", "targets")


def pivot_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock ID for each array index in :func:`pivot_by_stock`."""
    return build_stock_matrix(inputs.dataset(spark, data_dir), "target").header


def pivot_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`pivot_by_stock` matrix in bounded-width blocks, for any universe size."""
    blocks_df = build_stock_matrix(inputs.dataset(spark, data_dir), "target").blocks
    return blocks_df.selectExpr(
        "trade_date", "start AS first_place", "values AS targets", "n_values"
    )
