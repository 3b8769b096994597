"""Incrementally update bar-level tables as files arrive.

Corrections can arrive arbitrarily late, so a watermark could never safely expire state. The stored
table serves as the state instead. Each day has ``n_buckets`` buckets, and each batch deduplicates
its rows against the affected buckets and rewrites only those. Conflicts are resolved by file name,
so results do not depend on batch boundaries, arrival order or replays after a restart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from halfpast.frames import union_all
from halfpast.jobs.bar_store import (
    BAR_FIELDS,
    BarStore,
    union_stored_and_new,
    validate_bars,
)
from halfpast.operators.cleaning import (
    clean_bar_reports,
    clean_daily_reports,
    deduplicate_bars,
    deduplicate_daily,
    with_measure_files,
)
from halfpast.operators.increments import bar_increments
from halfpast.operators.panel import join_bars_daily_by_day
from halfpast.settings import BAR_KEY, BAR_MEASURES, DAILY_MEASURES, STOCK_DAY
from halfpast.sources.partitioned import DEFAULT_BUCKETS, BucketedTable
from halfpast.streaming.runner import Stream, Trigger, for_each_batch

_DAILY_FIELDS = (
    "stock_id string, trade_date date, est_vol double, est_vol_file string, mdv_63 double, "
    "mdv_63_file string"
)


@dataclass(frozen=True)
class BarIngest:
    """Upsert bars into ``bars`` by stock and timestamp, and send invalid rows to ``quarantine``."""

    folder: str
    n_buckets: int = DEFAULT_BUCKETS

    def start(self, raw_bars: Stream, trigger: Trigger = None) -> StreamingQuery:
        """Start or resume the job on a stream of vendor bar rows."""
        return for_each_batch(raw_bars, self.folder, trigger, self.apply_batch)

    def apply_batch(self, raw_bars: DataFrame, batch_id: int) -> None:
        """Validate a micro-batch and merge its valid rows into the bar store."""
        reports = validate_bars(raw_bars, f"{self.folder}/quarantine", batch_id)
        BarStore(raw_bars.sparkSession, f"{self.folder}/bars", self.n_buckets).merge(
            reports
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current bars."""
        return BarStore(spark, f"{self.folder}/bars").read().drop("outcome")


@dataclass(frozen=True)
class IncrementStream:
    """Maintain deduplicated bars with per-bar return and volume, recomputed on late arrivals."""

    folder: str
    n_buckets: int = DEFAULT_BUCKETS

    def start(self, raw_bars: Stream, trigger: Trigger = None) -> StreamingQuery:
        """Start or resume the job on a stream of vendor bar rows."""
        reports = raw_bars.transform(clean_bar_reports)
        return for_each_batch(reports, self.folder, trigger, self.apply_batch)

    def apply_batch(self, reports: DataFrame, batch_id: int) -> None:
        """Recompute the buckets affected by a micro-batch of reports."""
        table = self._table(reports.sparkSession)
        table.rewrite(
            reports,
            lambda df: bar_increments(union_stored_and_new(df, reports), by_day=True),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current increments."""
        return self._table(spark).read().select(*BAR_KEY, "bar_ret", "bar_volume")

    def _table(self, spark: SparkSession) -> BucketedTable:
        schema = f"{BAR_FIELDS}, bar_ret double, bar_volume double"
        return BucketedTable(spark, f"{self.folder}/increments", schema, self.n_buckets)


@dataclass(frozen=True)
class PanelStream:
    """Join deduplicated bars to their daily attributes, regardless of which arrives first."""

    folder: str
    n_buckets: int = DEFAULT_BUCKETS

    def start(
        self, raw_bars: Stream, raw_daily: Stream, trigger: Trigger = None
    ) -> StreamingQuery:
        """Start or resume the job. Both feeds share one query, so the panel has a single writer."""
        daily = raw_daily.transform(lambda df: clean_daily_reports(df).drop("venue"))
        reports = union_all([raw_bars.transform(clean_bar_reports), daily])
        return for_each_batch(reports, self.folder, trigger, self.apply_batch)

    def apply_batch(self, reports: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of bar and daily reports. Daily reports have a null ``ts``."""
        spark = reports.sparkSession
        daily = BucketedTable(
            spark, f"{self.folder}/daily", _DAILY_FIELDS, self.n_buckets
        )
        new_daily = with_measure_files(reports.filter(isnull("ts")), DAILY_MEASURES)
        daily.update(
            new_daily, lambda stored: deduplicate_daily(union_all([stored, new_daily]))
        )

        def deduplicate(joined: DataFrame) -> DataFrame:
            return deduplicate_bars(
                joined, *[F.max(name).alias(name) for name in DAILY_MEASURES]
            )

        def rebuild_panel(stored: DataFrame) -> DataFrame:
            combined = union_stored_and_new(stored, reports).drop(*DAILY_MEASURES)
            attributes = daily.rows_of(combined).select(*STOCK_DAY, *DAILY_MEASURES)
            bar_reports = combined.filter(isnotnull("ts"))
            return join_bars_daily_by_day(
                bar_reports, attributes.hint("rebalance"), deduplicate
            )

        self._table(spark).rewrite(reports, rebuild_panel)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current panel."""
        return (
            self._table(spark).read().select(*BAR_KEY, *BAR_MEASURES, *DAILY_MEASURES)
        )

    def _table(self, spark: SparkSession) -> BucketedTable:
        schema = f"{BAR_FIELDS}, est_vol double, mdv_63 double"
        return BucketedTable(spark, f"{self.folder}/panel", schema, self.n_buckets)
