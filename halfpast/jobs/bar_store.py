"""Persistent table of current bars by stock and timestamp, with a quarantine for invalid rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from halfpast.frames import union_all
from halfpast.operators.cleaning import (
    clean_bar_reports,
    get_rejected_bars,
    deduplicate_bars,
    with_measure_files,
)
from halfpast.operators.density import repartition_by_date_range, split_by_density
from halfpast.settings import BAR_KEY, BAR_MEASURES
from halfpast.sources.partitioned import (
    DEFAULT_BUCKETS,
    BucketedTable,
    overwrite_partitions,
)

# Deduplicated bar schema. Each measure tracks its source file, so merges never reread old files.
BAR_FIELDS = (
    "stock_id string, trade_date date, ts timestamp_ntz, cum_ret double, cum_ret_file string, "
    "cum_volume double, cum_volume_file string"
)


def validate_bars(
    raw_bars: DataFrame, quarantine_path: str, delivery: int = 0
) -> DataFrame:
    """Quarantine invalid rows with their rejection reasons and return the valid bar reports.

    Each ``delivery`` overwrites its own quarantine partition, so reprocessing it is idempotent.
    """
    rejected = get_rejected_bars(raw_bars).withColumn("delivery", lit(delivery))
    overwrite_partitions(rejected.hint("rebalance"), quarantine_path, "delivery")
    return clean_bar_reports(raw_bars)


def union_stored_and_new(existing: DataFrame, reports: DataFrame) -> DataFrame:
    """Union existing bars with new reports in preparation for deduplication."""
    return union_all([existing, with_measure_files(reports, BAR_MEASURES)])


def _reconcile_bars_by_day(reports: DataFrame, *extra_aggs: Column) -> DataFrame:
    return split_by_density(reports).gathered_by_day(
        lambda normal_df: deduplicate_bars(
            repartition_by_date_range(normal_df), *extra_aggs
        ),
        lambda dense_df: deduplicate_bars(dense_df, *extra_aggs),
    )


class BarStore:
    """Deduplicated bars partitioned by day and bucket. Merges are commutative and idempotent."""

    def __init__(
        self, spark: SparkSession, path: str, n_buckets: int = DEFAULT_BUCKETS
    ) -> None:
        as_loaded_field = "as_loaded struct<cum_ret: double, cum_volume: double>"
        self._table = BucketedTable(
            spark, path, f"{BAR_FIELDS}, {as_loaded_field}", n_buckets
        )

    def load(self, reports: DataFrame) -> None:
        """Run the initial load. Its values are the baseline for the ``outcome`` column."""
        self._table.load(
            _reconcile_bars_by_day(reports).withColumn(
                "as_loaded", struct(*BAR_MEASURES)
            )
        )

    def merge(self, reports: DataFrame) -> None:
        """Upsert new bars and corrections, rewriting only the affected buckets."""
        as_loaded = F.max("as_loaded").alias("as_loaded")
        self._table.rewrite(
            reports,
            lambda existing: _reconcile_bars_by_day(
                union_stored_and_new(existing, reports), as_loaded
            ),
        )

    def read(self) -> DataFrame:
        """Return current bars, labeled ``inserted``, ``updated`` or ``kept`` since the load."""
        outcome = (
            when(isnull("as_loaded"), "inserted")
            .when(col("as_loaded") == struct(*BAR_MEASURES), "kept")
            .otherwise("updated")
        )
        return self._table.read().select(
            *BAR_KEY, *BAR_MEASURES, outcome.alias("outcome")
        )
