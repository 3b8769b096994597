"""Read and write the vendor feeds ``intraday_data`` and ``daily_data``, each one CSV per day."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, try_to_date

from halfpast.frames import (
    MAX_DAYS,
    collect_bounded,
    run_concurrently,
    limit_split_size,
)
from halfpast.functions.clock import parse_date
from halfpast.settings import DateRange
from halfpast.sources.day_files import (
    GZIP_OPTIONS,
    CsvColumn,
    find_extra_headers,
    group_by_header,
    list_day_files,
    read_by_header,
    restore_day_files,
)
from halfpast.sources.file_stream import FileStream, stream_by_header


@dataclass(frozen=True)
class Feed:
    """A vendor feed's folder and expected columns. Its files may contain extra columns."""

    folder: str
    columns: tuple[CsvColumn, ...]

    def path(self, root: str) -> str:
        return f"{root}/{self.folder}"


# The folder names and headers of the vendor's files.
BAR_FEED = Feed(
    "intraday_data",
    (
        CsvColumn("Date", "trade_date", "string"),
        CsvColumn("Time", "bar_time", "string"),
        CsvColumn("Id", "stock_id", "string"),
        CsvColumn("CumReturnResid", "cum_ret", "double"),
        CsvColumn("CumVolume", "cum_volume", "double"),
        CsvColumn("remark", "remark", "string", required=False),
    ),
)
DAILY_FEED = Feed(
    "daily_data",
    (
        CsvColumn("Date", "trade_date", "string"),
        CsvColumn("ID", "stock_id", "string"),
        CsvColumn("EST_VOL", "est_vol", "double"),
        CsvColumn("MDV_63", "mdv_63", "double"),
        CsvColumn("venue", "venue", "string", required=False),
        CsvColumn("remark", "remark", "string", required=False),
    ),
)


def read_feed(
    spark: SparkSession,
    root: str,
    feed: Feed,
    days: DateRange = DateRange(),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a feed for a date range, filtering on the file name date rather than ``trade_date``.

    ``options`` are passed to Spark's CSV reader and to :func:`with_parsed_date`.
    """
    groups = group_by_header(spark, list_day_files(spark, feed.path(root), days))
    return with_parsed_date(
        read_by_header(spark, groups, feed.columns, options), options
    )


def read_feed_as_strings(
    spark: SparkSession,
    root: str,
    feed: Feed,
    days: DateRange,
    options: Mapping[str, str] | None,
) -> DataFrame:
    """Read a feed like :func:`read_feed`, but keep every column as a string."""
    groups = group_by_header(spark, list_day_files(spark, feed.path(root), days))
    string_columns = [replace(column, type="string") for column in feed.columns]
    return read_by_header(spark, groups, string_columns, options)


def read_feed_with_extra_columns(
    spark: SparkSession,
    root: str,
    feed: Feed,
    days: DateRange,
    options: Mapping[str, str] | None,
) -> tuple[DataFrame, list[CsvColumn]]:
    """Read a feed's required columns plus any extra columns found in its files.

    Return the DataFrame and the list of extra columns. Extra columns are strings with generated
    names, and are null for files that lack them.
    """
    groups = group_by_header(spark, list_day_files(spark, feed.path(root), days))
    required_columns = [column for column in feed.columns if column.required]
    extra_columns = [
        CsvColumn(header, f"{feed.folder}_{index}", "string", required=False)
        for index, header in enumerate(find_extra_headers(groups, required_columns))
    ]
    df = read_by_header(spark, groups, required_columns + extra_columns, options)
    return with_parsed_date(df, options), extra_columns


def stream_feed(
    spark: SparkSession, root: str, feed: Feed, options: Mapping[str, str] | None = None
) -> FileStream:
    """Stream the same rows as :func:`read_feed`. Day files must be complete when they arrive."""
    raw_stream = stream_by_header(spark, feed.path(root), feed.columns, options)
    return raw_stream.transform(lambda df: with_parsed_date(df, options))


def with_parsed_date(
    df: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse ``trade_date`` using the ``dateFormat`` option, falling back to common date formats."""
    parsed_date = parse_date(col("trade_date"))
    if date_format := (options or {}).get("dateFormat"):
        parsed_date = coalesce(try_to_date("trade_date", date_format), parsed_date)
    return df.withColumn("trade_date", parsed_date)


def write_vendor_files(raw_bars: DataFrame, raw_daily: DataFrame, root: str) -> None:
    """Restore both archived feeds as vendor day files under a new ``root``."""
    writes = [
        lambda: write_feed(raw_bars, root, BAR_FEED),
        lambda: write_feed(raw_daily, root, DAILY_FEED, omit_if_empty="venue"),
    ]
    with limit_split_size(raw_bars.sparkSession):
        run_concurrently(raw_bars.sparkSession, writes)


def write_feed(
    df: DataFrame, root: str, feed: Feed, omit_if_empty: str | None = None
) -> None:
    """Write an archived feed as folders of gzipped CSV part files, named by ``file_name``.

    The column named by ``omit_if_empty`` is dropped from files in which it is entirely null.
    """
    if omit_if_empty is None:
        restore_day_files(feed.path(root), (df, feed.columns), **GZIP_OPTIONS)
        return
    counts_df = df.groupBy("file_name").agg(count(omit_if_empty).alias("n_filled"))
    all_null_files = collect_bounded(
        counts_df.filter("n_filled = 0"), MAX_DAYS, "day files"
    )
    lacks_column = col("file_name").isin([row.file_name for row in all_null_files])
    other_columns = [column for column in feed.columns if column.name != omit_if_empty]
    layouts = (df.filter(~lacks_column), feed.columns), (
        df.filter(lacks_column),
        other_columns,
    )
    restore_day_files(feed.path(root), *layouts, **GZIP_OPTIONS)
