"""Build the raw panel for research, including all extra columns from the vendor files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct

from halfpast.functions.numeric import finite_or_null, quote_identifier
from halfpast.operators.cleaning import bar_report_columns, has_valid_key, is_valid_bar
from halfpast.operators.panel import join_bars_daily_by_day
from halfpast.settings import BAR_KEY, BAR_MEASURES, DAILY_MEASURES, DateRange
from halfpast.sources.day_files import CsvColumn
from halfpast.sources.vendor_files import (
    BAR_FEED,
    DAILY_FEED,
    read_feed_with_extra_columns,
)
from halfpast.storage import FileSystem, materialize

PANEL_COLUMNS = [*BAR_KEY, *BAR_MEASURES, *DAILY_MEASURES]

# Suffixes that resolve name collisions for extra bar and daily columns, respectively.
_SUFFIXES = ("_x", "_y")


def load_wide_panel(
    spark: SparkSession,
    input_folder: str,
    start: str | None = None,
    end: str | None = None,
    csv_options: Mapping[str, str] | None = None,
    bars_path: str | None = None,
) -> DataFrame:
    """Join each valid bar to every daily row for its stock and day, keeping all extra columns.

    Extra columns are discovered from the headers. They contain the raw strings, or null where a
    field is empty or the file lacks the column. Names that appear in both feeds or otherwise
    collide (case-insensitively) get the suffix ``_x`` for bars and ``_y`` for daily rows. A blank
    header becomes ``unnamed``.

    The result is clustered by day. It is backed by a materialized table of parsed bars, which is
    written to ``bars_path`` if given.
    """
    date_range = DateRange.parse(start, end)
    (bars, bar_extras), (daily, daily_extras) = (
        read_feed_with_extra_columns(spark, input_folder, feed, date_range, csv_options)
        for feed in (BAR_FEED, DAILY_FEED)
    )
    bar_cols = [*bar_report_columns(), *[column.name for column in bar_extras]]
    panel = join_bars_daily_by_day(
        materialize(
            bars.filter(is_valid_bar()).select(*bar_cols), bars_path, compression="zstd"
        ),
        daily.filter(has_valid_key()).withColumns(
            {name: finite_or_null(name) for name in DAILY_MEASURES}
        ),
    )
    return panel.select(*PANEL_COLUMNS, *_alias_extra_columns(bar_extras, daily_extras))


def write_wide_panel(panel: DataFrame, path: str) -> DataFrame:
    """Atomically write the panel as a new Parquet table partitioned by day, and read it back.

    The write does not shuffle, so the input should already be clustered by day, as returned by
    :func:`load_wide_panel`.
    """
    with FileSystem(panel.sparkSession, path).staged(path) as staging_path:
        panel.write.partitionBy("trade_date").parquet(staging_path)
    stored_panel = panel.sparkSession.read.schema(panel.schema).parquet(path)
    return stored_panel.select(*map(quote_identifier, panel.columns))


def pack_extras(panel: DataFrame) -> DataFrame:
    """Collapse the extra columns into ``extra_names`` and ``extra_values`` arrays, sorted by name.

    Null and empty values are omitted. The output schema is independent of the vendor's columns.
    """
    extras = [
        struct(lit(name).alias("name"), col(quote_identifier(name)).alias("value"))
        for name in sorted(set(panel.columns) - set(PANEL_COLUMNS))
    ]
    fields = array(*extras).cast("array<struct<name: string, value: string>>")
    non_empty = F.filter(fields, lambda field: field.value != "").alias("filled")
    return panel.select(*PANEL_COLUMNS, non_empty).selectExpr(
        *PANEL_COLUMNS, "filled.name AS extra_names", "filled.value AS extra_values"
    )


def _alias_extra_columns(*extras: Sequence[CsvColumn]) -> list[Column]:
    shared_headers = set.intersection(
        *({column.header for column in feed} for feed in extras)
    )
    used_names, aliased_cols = set(PANEL_COLUMNS), []
    for columns, suffix in zip(extras, _SUFFIXES, strict=True):
        for column in columns:
            name = (column.header or "unnamed") + suffix * (
                column.header in shared_headers
            )
            while name.lower() in used_names:
                name += suffix
            used_names.add(name.lower())
            aliased_cols.append(col(column.name).alias(name))
    return aliased_cols
