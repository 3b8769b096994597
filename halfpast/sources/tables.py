"""Read the Parquet tables in a data folder with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfpast.settings import LAGS

_LAG_FIELDS = ", ".join(f"{name} double" for name in LAGS.columns)

SCHEMAS = {
    "intraday_bars": (
        "stock_id string, trade_date date, bar_time string, cum_ret double, cum_volume double, "
        "remark string, file_name string"
    ),
    "daily_attrs": (
        "stock_id string, trade_date date, est_vol double, mdv_63 double, venue string, "
        "remark string, file_name string"
    ),
    "stored_features": (
        f"stock_id string, trade_date date, {_LAG_FIELDS}, market_regime string, "
        "sample_weight double, target double, file_name string"
    ),
    "prior_predictions": (
        "run_id bigint, trade_date date, pred_time string, stock_id string, pred double"
    ),
    "regime_models": (
        "model_id bigint, state_no int, start_prob double, state_mean double, "
        "state_variance double, trans array<double>"
    ),
    "tree_splits": (
        "model_name string, tree_id bigint, node_id bigint, feature string, threshold double, "
        "categories array<int>, null_left boolean, left_id bigint, right_id bigint"
    ),
    "tree_leaves": "model_name string, tree_id bigint, node_id bigint, leaf_value double",
}

# Optional model table columns. When null or absent, the defaults apply: a single Gaussian, a split
# that does not treat 0 as missing, and a constant leaf.
OPTIONAL_MODEL_FIELDS = {
    "regime_models": "components array<struct<weight: double, mean: double, variance: double>>",
    "tree_splits": "zero_missing boolean",
    "tree_leaves": "intercept double, terms array<struct<feature: string, coefficient: double>>",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a folder of part files."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
