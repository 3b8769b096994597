"""Monitor the bar feed for sparse, late or incomplete data in 15-minute event-time windows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from halfpast.frames import collect_trading_days
from halfpast.functions.clock import parse_file_name_date, slot_end, slot_number
from halfpast.operators.cleaning import clean_bar_reports
from halfpast.sources.partitioned import (
    PartitionedTable,
    overwrite_partitions,
    read_partitions,
)
from halfpast.streaming.runner import Stream, Trigger, for_each_batch

_STOCK_WINDOW_KEYS = ["trade_date", "window_end", "stock_id"]
_COUNT_COLUMNS = ["n_rows", "n_stocks", "n_late", "n_incomplete"]
_COUNT_FIELDS = "window_end timestamp_ntz, " + ", ".join(
    f"{name} bigint" for name in _COUNT_COLUMNS
)


@dataclass(frozen=True)
class FeedMonitor:
    """Maintain exact counts per window, including arbitrarily late rows.

    Each batch writes its count deltas to its own partition, so earlier batches are never rewritten
    and replays are idempotent. A stock counts towards a window's ``n_stocks`` only in the first
    batch in which it appears in that window.
    """

    folder: str

    def start(self, raw_bars: Stream, trigger: Trigger = None) -> StreamingQuery:
        """Start or resume the job on a stream of vendor bar rows."""
        reports = raw_bars.transform(clean_bar_reports)
        return for_each_batch(reports, self.folder, trigger, self.apply_batch)

    def apply_batch(self, reports: DataFrame, batch_id: int) -> None:
        """Compute and store the count deltas for a micro-batch of reports."""
        table = self._sightings(reports.sparkSession)
        is_late = parse_file_name_date(col("file_name")) > col("trade_date")
        # Partition by the window's end date, which is the next day for rows just before midnight.
        windowed = reports.withColumns(
            {"window_end": slot_end(slot_number()), "is_late": is_late}
        )
        windowed = windowed.withColumn("trade_date", to_date("window_end"))
        days = collect_trading_days(windowed)
        if not days:
            return
        stock_counts = windowed.groupBy(*_STOCK_WINDOW_KEYS).agg(
            count("*").alias("n_rows"),
            count_if("is_late").alias("n_late"),
            count_if(isnull("cum_ret") | isnull("cum_volume")).alias("n_incomplete"),
        )
        seen_keys = (
            table.read(days)
            .filter((col("batch") < batch_id) & (col("n_stocks") == 1))
            .select(*_STOCK_WINDOW_KEYS, lit(True).alias("seen"))
        )
        new_cols = {"n_stocks": isnull("seen").cast("bigint"), "batch": lit(batch_id)}
        table.write(
            stock_counts.join(seen_keys, _STOCK_WINDOW_KEYS, "left").withColumns(
                new_cols
            )
        )

        deltas = table.read(days).filter(col("batch") == batch_id)
        overwrite_partitions(
            _sum_window_counts(deltas, "batch"), f"{self.folder}/counts", "batch"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return row, distinct stock, late row and incomplete row counts per ``window_end``."""
        return _sum_window_counts(
            read_partitions(spark, f"{self.folder}/counts", _COUNT_FIELDS)
        )

    def _sightings(self, spark: SparkSession) -> PartitionedTable:
        schema = f"{_COUNT_FIELDS}, stock_id string, trade_date date, batch bigint"
        return PartitionedTable(
            spark, f"{self.folder}/sightings", schema, ("trade_date", "batch")
        )


def _sum_window_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys, "window_end").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
