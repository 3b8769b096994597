"""Validate and deduplicate vendor rows, and apply corrections.

A *report* is one valid bar row as delivered: ``stock_id``, ``trade_date``, ``ts``, ``cum_ret``,
``cum_volume`` and ``file_name``. One bar may have many reports. A deduplicated bar stores each
measure's source file instead of ``file_name``, so it can be treated as a report and merged with
later ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, when

from halfpast.functions.clock import (
    compose_timestamp,
    parse_file_name_date,
    is_time_of_day,
)
from halfpast.functions.numeric import finite_or_null
from halfpast.settings import BAR_KEY, BAR_MEASURES, DAILY_MEASURES, STOCK_DAY

REPORT_FIELDS = (
    "stock_id string, trade_date date, ts timestamp_ntz, cum_ret double, cum_volume double, "
    "file_name string"
)


def has_valid_key() -> Column:
    """Return whether a vendor row has a non-empty stock ID and a trade date."""
    stock_id = col("stock_id")
    return stock_id.isNotNull() & (stock_id != "") & col("trade_date").isNotNull()


def is_valid_bar() -> Column:
    """Return whether a vendor bar row has a valid key and a well-formed time."""
    return (
        has_valid_key() & col("bar_time").isNotNull() & is_time_of_day(col("bar_time"))
    )


def bar_timestamp() -> Column:
    """Parse the timestamp of a vendor bar row, accepting any supported time format."""
    return compose_timestamp(col("trade_date"), col("bar_time"))


def bar_report_columns() -> list[Column | str]:
    """Return the columns that project a vendor bar row to a report."""
    measures = [finite_or_null(name).alias(name) for name in BAR_MEASURES]
    return [*STOCK_DAY, bar_timestamp().alias("ts"), *measures, "file_name"]


def clean_bar_reports(raw_bars: DataFrame) -> DataFrame:
    """Return valid bar rows with timestamps and finite or null measures. Duplicates are kept."""
    return raw_bars.filter(is_valid_bar()).select(*bar_report_columns())


def get_rejected_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the raw rows :func:`clean_bar_reports` drops, with the first matching ``reason``."""
    reason = (
        when(coalesce("stock_id", lit("")) == "", "missing_stock_id")
        .when(col("trade_date").isNull(), "missing_trade_date")
        .when(col("bar_time").isNull(), "missing_bar_time")
        .otherwise("malformed_bar_time")
    )
    return raw_bars.filter(~is_valid_bar()).withColumn("reason", reason)


def daily_report_columns() -> list[Column | str]:
    """Return the columns that project a vendor daily row to a report."""
    measures = [finite_or_null(name).alias(name) for name in DAILY_MEASURES]
    return [*STOCK_DAY, *measures, nullif("venue", lit("")).alias("venue"), "file_name"]


def clean_daily_reports(raw_daily: DataFrame) -> DataFrame:
    """Return valid daily rows with finite or null measures. Duplicates are kept."""
    return raw_daily.filter(has_valid_key()).select(*daily_report_columns())


def drop_late_arrivals(
    reports: DataFrame, daily: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Drop bar reports and null out deduplicated daily values delivered after their trade date."""

    def is_on_time(file_col: str) -> Column:
        return parse_file_name_date(col(file_col)) <= col("trade_date")

    values = {
        name: when(is_on_time(f"{name}_file"), col(name)) for name in DAILY_MEASURES
    }
    return reports.filter(is_on_time("file_name")), daily.withColumns(values)


def _precedence_struct(reports: DataFrame, measure: str, *leading: str) -> Column:
    """Build a struct that sorts by ``leading``, file, then value; null if the measure is null."""
    file_col = "file_name" if "file_name" in reports.columns else f"{measure}_file"
    sort_key = struct(
        *leading, col(file_col).alias("file"), col(measure).alias("value")
    )
    return when(col(measure).isNotNull(), sort_key)


def with_measure_files(reports: DataFrame, measures: list[str]) -> DataFrame:
    """Convert new reports to the schema of deduplicated rows so the two can be unioned."""
    file_cols = {f"{measure}_file": col("file_name") for measure in measures}
    return reports.withColumns(file_cols).drop("file_name")


def _value_and_file(selected: Column, measure: str) -> list[Column]:
    return [selected["value"].alias(measure), selected["file"].alias(f"{measure}_file")]


def deduplicate_bars(
    reports: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per stock and timestamp, with each measure's last delivered non-null value.

    Precedence goes to the greatest file name, then the greatest value, so row order and
    duplicates do not affect the result. ``extra_aggs`` adds aggregates over each bar's reports,
    and ``by`` adds grouping keys.
    """
    measure_aggs = []
    for measure in BAR_MEASURES:
        measure_aggs += _value_and_file(
            F.max(_precedence_struct(reports, measure)), measure
        )
    return reports.groupBy(*BAR_KEY, *by).agg(*measure_aggs, *extra_aggs)


def deduplicate_daily(reports: DataFrame) -> DataFrame:
    """Return one row per stock and day, with each measure's first delivered non-null value.

    A later file can fill in a missing value but never overwrites an existing one.
    """
    return reports.groupBy(*STOCK_DAY).agg(*first_daily_values(reports))


def first_daily_values(reports: DataFrame) -> list[Column]:
    """Return the aggregate expressions used by :func:`deduplicate_daily`."""
    measure_aggs = []
    for measure in DAILY_MEASURES:
        measure_aggs += _value_and_file(
            F.min(_precedence_struct(reports, measure)), measure
        )
    return measure_aggs


def latest_value(
    reports: DataFrame, measure: str, among: Column | None = None
) -> Column:
    """Aggregate to ``(ts, file, value)`` of the latest bar whose measure is not null.

    The aggregate also resolves corrections, so day-level results are partially aggregated before
    the shuffle and never need :func:`deduplicate_bars`.
    """
    candidate = _precedence_struct(reports, measure, "ts")
    return F.max(candidate if among is None else when(among, candidate))
