"""Score feature files as they arrive and incrementally update each prediction run's R²."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from halfpast.frames import collect_trading_days
from halfpast.models.trees import TreeModel
from halfpast.operators.dataset import cast_dataset
from halfpast.operators.evaluation import (
    RUN_DAY_KEYS,
    daily_summaries,
    running_r2,
    with_outcomes,
)
from halfpast.operators.r2 import SUMMARY_FIELDS, merge_summaries
from halfpast.operators.scoring import format_predictions, with_prediction
from halfpast.settings import LAGS, LagLayout
from halfpast.sources.partitioned import overwrite_partitions, read_partitions
from halfpast.streaming.runner import Trigger, for_each_batch, resumable


@dataclass(frozen=True)
class ScoringStream:
    """Write predictions partitioned by day. The file sink's log ensures exactly-once output."""

    folder: str
    model: TreeModel
    lags: LagLayout = LAGS

    def start(
        self, dataset_stream: DataFrame, trigger: Trigger = None
    ) -> StreamingQuery:
        """Start or resume the job on a stream of stored dataset rows."""
        scored = with_prediction(cast_dataset(dataset_stream, self.lags), self.model)
        writer = resumable(format_predictions(scored), self.folder, trigger)
        return writer.partitionBy("trade_date").start(
            f"{self.folder}/predictions", "parquet"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all committed predictions."""
        schema = "trade_date date, pred_time string, stock_id string, pred double"
        return read_partitions(spark, f"{self.folder}/predictions", schema)


@dataclass(frozen=True)
class RunningR2Stream:
    """Track daily and cumulative R² of streaming predictions against a static, typed ``dataset``.

    Each batch joins only the dataset days it has predictions for, and writes one small summary per
    run and day to its own partition. A replay overwrites that partition, so it is idempotent.
    """

    folder: str
    dataset: DataFrame

    def start(self, predictions: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start or resume the job on a stream of predictions with a ``run_id``."""
        return for_each_batch(predictions, self.folder, trigger, self.apply_batch)

    def apply_batch(self, predictions: DataFrame, batch_id: int) -> None:
        """Join a micro-batch to its labels and write its daily summaries."""
        labels = self.dataset.filter(
            col("trade_date").isin(collect_trading_days(predictions))
        )
        summaries = daily_summaries(with_outcomes(predictions, labels))
        batch_summaries = summaries.withColumn("batch", lit(batch_id))
        overwrite_partitions(batch_summaries, f"{self.folder}/summaries", "batch")

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current metrics per run and day, using only the stored summaries."""
        schema = f"run_id bigint, trade_date date, {SUMMARY_FIELDS}"
        summaries = read_partitions(spark, f"{self.folder}/summaries", schema)
        return running_r2(summaries.groupBy(*RUN_DAY_KEYS).agg(*merge_summaries()))
