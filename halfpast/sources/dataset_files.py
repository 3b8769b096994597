"""Read and write the modelling dataset as daily CSV: ``day=YYYY-MM-DD`` or ``YYYY-MM-DD.csv``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Container, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, monotonically_increasing_id

from halfpast.operators.dataset import cast_dataset
from halfpast.settings import LAGS, DateRange, LagLayout
from halfpast.sources.day_files import (
    CSV_DIALECT,
    CsvColumn,
    group_by_header,
    list_day_files,
    read_by_header,
)
from halfpast.storage import FileSystem, materialize

# Day file headers. The stock id and trade date come first and have blank headers; lag headers end
# in the lag number.
_LAG_HEADERS = {
    "ret_d": "ResidReturnD-",
    "ret_t": "ResidReturnT-",
    "volume_t": "Volume-",
}
_KEY_COLUMNS = [
    CsvColumn("", "stock_id", "string"),
    CsvColumn("", "trade_date", "date"),
]
_TRAILING_COLUMNS = [
    CsvColumn("Market Regime", "market_regime", "string"),
    CsvColumn("Sample Weights", "sample_weight", "double"),
    CsvColumn("Target", "target", "double"),
]

# Use Huffman coding only: rows are mostly digits, so string matching is slow and saves little.
_NUMERIC_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.strategy": "HUFFMAN_ONLY",
}


def file_columns(lags: LagLayout = LAGS) -> list[CsvColumn]:
    """Return the columns of a day file, in order."""
    lag_columns = [
        CsvColumn(name.replace(f"{prefix}_", _LAG_HEADERS[prefix]), name, "double")
        for prefix, names in lags.blocks.items()
        for name in names
    ]
    return [*_KEY_COLUMNS, *lag_columns, *_TRAILING_COLUMNS]


def day_folder(folder: str, day: dt.date) -> str:
    """Return the partition path that :func:`write_dataset` uses for a day."""
    return f"{folder}/day={day.isoformat()}"


def write_dataset(
    dataset: DataFrame,
    folder: str,
    lags: LagLayout = LAGS,
    is_clustered: bool = False,
    compress: bool = False,
) -> None:
    """Write a dataset partitioned by day, overwriting only the partitions it contains.

    Rows are rebalanced rather than repartitioned by day, so a small day becomes one file and a
    large day is written by many tasks. Set ``is_clustered`` to skip the shuffle when each task
    already holds many rows of the same day. Set ``compress`` to gzip the part files.
    """
    columns = file_columns(lags)
    df = dataset.selectExpr(*[column.name for column in columns], "trade_date AS day")
    writer = _day_partitioned_writer(
        df if is_clustered else df.hint("rebalance", "day"), columns
    )
    if compress:
        writer = writer.options(**_NUMERIC_GZIP_OPTIONS)
    writer.option("partitionOverwriteMode", "dynamic").csv(folder, mode="overwrite")


def export_day_files(dataset: DataFrame, folder: str) -> None:
    """Export each day as a single ``YYYY-MM-DD.csv`` file, sorted by stock id.

    Intended for consumers that glob ``*.csv``. Each file is written by one task, so this is slower
    than :func:`write_dataset` on large days. A file is moved into place only once complete,
    replacing any existing file for that day. Other files are left untouched.
    """
    columns = file_columns(LagLayout.of(dataset.columns))
    file_system = FileSystem(dataset.sparkSession, folder)
    df = dataset.selectExpr(*[column.name for column in columns], "trade_date AS day")
    with file_system.scratch(f"{folder}/_export", keep_on_failure=False) as staging_dir:
        writer = _day_partitioned_writer(df.repartition("day"), columns)
        writer.option("maxRecordsPerFile", 0).csv(f"{staging_dir}/days")
        for day_dir in file_system.entries(f"{staging_dir}/days"):
            (part_file,) = file_system.entries(day_dir.path)
            file_system.replace(
                part_file.path, f"{folder}/{day_dir.name.removeprefix('day=')}.csv"
            )


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported day files as typed rows, with the source ``file_name`` and ``row_no``."""
    groups = group_by_header(spark, list_day_files(spark, folder, DateRange()))
    lags = _infer_lag_layout(max(groups, key=len, default=()))
    df = read_by_header(spark, groups, file_columns(lags), {"multiLine": "true"})
    # Each file is read by a single task, so its rows get consecutive ids.
    indexed_df = materialize(df.withColumn("serial", monotonically_increasing_id()))
    offsets_df = indexed_df.groupBy("file_name").agg(F.min("serial").alias("first"))
    joined_df = indexed_df.join(broadcast(offsets_df), "file_name")
    return cast_dataset(
        joined_df, lags, leading=["file_name", "serial - first + 1 AS row_no"]
    )


def read_dataset(
    spark: SparkSession, folder: str, days: Container[dt.date] = DateRange()
) -> DataFrame:
    """Read the given days as typed rows, inferring the lag layout from the file headers.

    If a day has both a rebuilt partition and an older ``YYYY-MM-DD.csv``, read only the partition.
    """
    files = list_day_files(spark, folder, days)
    rebuilt = {
        file.day: file
        for file in files
        if file.entry.path == day_folder(folder, file.day)
    }
    groups = group_by_header(
        spark, [file for file in files if rebuilt.get(file.day, file) is file]
    )
    lags = _infer_lag_layout(max(groups, key=len, default=()))
    return cast_dataset(read_by_header(spark, groups, file_columns(lags)), lags)


def _day_partitioned_writer(
    df: DataFrame, columns: Sequence[CsvColumn]
) -> DataFrameWriter:
    sorted_df = df.sortWithinPartitions("day", "stock_id")
    renamed_df = sorted_df.toDF(*[column.header for column in columns], "day")
    return renamed_df.write.partitionBy("day").options(**CSV_DIALECT)


def _infer_lag_layout(header: Sequence[str]) -> LagLayout:
    n_daily, n_intraday = (
        sum(name.startswith(_LAG_HEADERS[prefix]) for name in header)
        for prefix in ("ret_d", "ret_t")
    )
    return LagLayout(n_daily, n_intraday)
