"""DataFrame utilities. Every collect and broadcast has an explicit size bound."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfpast.settings import STOCK_DAY

# Row limit for collecting per-day or per-daily-file results: several centuries of trading days.
MAX_DAYS = 100_000

# Row limit for broadcasting narrow tables (a few numeric columns).
MAX_BROADCAST_ROWS = 2_000_000

# Stored bars expand more than 10x in memory, so a split of this size is about two million rows.
MAX_BAR_SPLIT_BYTES = 16 << 20

# Smaller tasks are not worth the overhead, and larger ones risk spilling during a sort.
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 20_000, 750_000


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` if there are more than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is small. Larger ones shuffle."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few parameter rows without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def distinct_dates(df: DataFrame) -> DataFrame:
    """Return one row per distinct trade date."""
    return df.select("trade_date").distinct()


def collect_trading_days(df: DataFrame) -> list[dt.date]:
    """Collect the distinct trade dates in ascending order."""
    return sorted(
        day for (day,) in collect_bounded(distinct_dates(df), MAX_DAYS, "days")
    )


def calendar_window() -> WindowSpec:
    """Return an unpartitioned window ordered by date, for small tables with one row per day."""
    return Window.orderBy("trade_date")


def join_per_day(df: DataFrame, per_day_df: DataFrame) -> DataFrame:
    """Left-join a table that has one row per day.

    The table's size is bounded by the calendar, so it is broadcast. Shuffling by date would send
    an entire day of the panel through a single task.
    """
    return df.join(broadcast(per_day_df), "trade_date", "left")


def has_low_parallelism(df: DataFrame) -> bool:
    """Return whether a scan has at most half as many partitions as there are cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.select().rdd.getNumPartitions() <= cores / 2


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan by stock and day across all cores before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *STOCK_DAY) if has_low_parallelism(df) else df


def estimate_sort_partitions(
    spark: SparkSession, n_rows: int, max_task_rows: int = _MAX_TASK_ROWS
) -> int:
    """Estimate the partition count needed to utilize the cores and sort narrow rows in memory."""
    min_partitions = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_TASK_ROWS + 1
    )
    return max(math.ceil(n_rows / max_task_rows), min_partitions)


@contextmanager
def temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value for queries planned inside the context."""
    original_value = spark.conf.get(name)
    if original_value == value:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition in a file scan."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def limit_split_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap the input split size so each task can sort its bars in memory."""
    if get_max_partition_bytes(spark) <= MAX_BAR_SPLIT_BYTES:
        return nullcontext()
    return temporary_conf(
        spark, "spark.sql.files.maxPartitionBytes", str(MAX_BAR_SPLIT_BYTES)
    )


def allow_subset_key_joins(spark: SparkSession) -> AbstractContextManager:
    """Temporarily let data partitioned by stock join on stock and day without a shuffle."""
    return temporary_conf(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable], max_workers: int = 4
) -> list:
    """Run independent actions concurrently so that small stages do not leave cores idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
