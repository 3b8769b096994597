"""Repartition bars by stock in one compact shuffle, with partitions sized to sort in memory."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, inline

from halfpast.frames import estimate_sort_partitions
from halfpast.settings import BAR_MEASURES

# Deduplicating this many bars and computing their lags uses about 350 MB per task.
_MAX_BARS_PER_TASK = 1_500_000

# At Spark's default batch size, a task buffers 250,000 bars while packing them.
_BATCHES_PER_CHUNK = 25


def estimate_num_partitions(spark: SparkSession, n_bars: int) -> int:
    """Estimate the number of partitions or buckets needed for ``n_bars`` bars."""
    return estimate_sort_partitions(spark, n_bars, _MAX_BARS_PER_TASK)


def partition_by_stock(reports: DataFrame, n_partitions: int) -> DataFrame:
    """Return the same rows and partitions as ``reports.repartition(n_partitions, "stock_id")``.

    Reports that differ only in timestamp and measures are packed into one row of arrays, so their
    stock, date and file name are shuffled once instead of once per bar.
    """
    array_cols = ["ts", *BAR_MEASURES]
    key_cols = [name for name in reports.columns if name not in array_cols]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            groups = pa.Table.from_batches(chunk).group_by(key_cols, use_threads=False)
            table = groups.aggregate([(name, "list") for name in array_cols])
            columns = [table[name] for name in key_cols] + [
                table[f"{name}_list"] for name in array_cols
            ]
            yield from pa.table(columns, key_cols + array_cols).to_batches()

    schema = reports.select(
        *key_cols, *[array(name).alias(name) for name in array_cols]
    ).schema
    packed = reports.mapInArrow(pack_batches, schema.toNullable()).repartition(
        n_partitions, "stock_id"
    )
    return packed.select(*key_cols, inline(arrays_zip(*array_cols))).select(
        *reports.columns
    )
