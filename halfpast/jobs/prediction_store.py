"""Persistent table with the latest prediction for each stock and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from halfpast.frames import collect_trading_days
from halfpast.settings import STOCK_DAY
from halfpast.sources.partitioned import PartitionedTable

_SCHEMA = (
    "trade_date date, pred_time string, stock_id string, pred double, prior_run_id bigint, "
    "outcome string"
)


class PredictionStore:
    """Predictions partitioned by day. Merges are idempotent and never delete rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = PartitionedTable(spark, path, _SCHEMA)

    def load(self, runs: DataFrame) -> None:
        """Initialize the store from prior runs, keeping the highest ``run_id`` per stock-day."""
        latest = F.max(struct(col("run_id").alias("prior_run_id"), "pred_time", "pred"))
        latest_df = runs.groupBy(*STOCK_DAY).agg(latest.alias("latest"))
        self._table.write(
            latest_df.select(*STOCK_DAY, "latest.*", lit("kept").alias("outcome"))
        )

    def merge(self, predictions: DataFrame) -> None:
        """Upsert a new run, reading and rewriting only the affected date partitions."""
        self._table.recover()
        existing = self._table.read(collect_trading_days(predictions))
        updates = predictions.select(
            *STOCK_DAY, struct("pred_time", "pred").alias("new")
        )
        outcome = (
            when(isnull("new"), col("outcome"))
            .when(isnull("prior_run_id"), "inserted")
            .otherwise("updated")
        )
        merged_cols = {
            name: coalesce(f"new.{name}", name) for name in ("pred_time", "pred")
        }
        merged = existing.join(updates, STOCK_DAY, "full").withColumns(
            {**merged_cols, "outcome": outcome}
        )
        self._table.revise(merged)

    def read(self) -> DataFrame:
        """Return predictions, labeled ``inserted``, ``updated`` or ``kept`` since the load."""
        return self._table.read()
