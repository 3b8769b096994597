"""Data quality checks for feed problems that would otherwise silently distort features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from halfpast.frames import calendar_window, join_per_day, union_all
from halfpast.functions.clock import (
    FIRST_SLOT,
    LAST_SLOT,
    parse_file_name_date,
    is_after,
    is_at,
    slot_end,
    slot_number,
)
from halfpast.functions.numeric import finite_or_null
from halfpast.operators.cleaning import bar_timestamp, has_valid_key, is_valid_bar
from halfpast.settings import BAR_KEY, BAR_MEASURES, CUTOFF, DAILY_MEASURES, STOCK_DAY


def audit_files(raw_bars: DataFrame, raw_daily: DataFrame) -> DataFrame:
    """Count the invalid, late-arriving, incomplete and duplicate rows in each input file."""
    bar_key = {"stock_id": F.col("stock_id"), "ts": bar_timestamp()}
    daily_key = {"stock_id": F.col("stock_id")}
    bar_audit = _audit_feed(raw_bars, "intraday", is_valid_bar(), bar_key, BAR_MEASURES)
    daily_audit = _audit_feed(
        raw_daily, "daily", has_valid_key(), daily_key, DAILY_MEASURES
    )
    return bar_audit.unionByName(daily_audit)


def _audit_feed(
    raw: DataFrame,
    feed: str,
    is_valid: Column,
    key_in_day: dict[str, Column],
    measures: list[str],
) -> DataFrame:
    """Aggregate counts by key, then day, then file. A file's invalid rows share one null key."""
    key = {"trade_date": F.col("trade_date"), **key_in_day}
    is_incomplete = (
        finite_or_null(measures[0]).isNull() | finite_or_null(measures[1]).isNull()
    )
    per_key = (
        raw.withColumn("usable", is_valid)
        .groupBy(
            "file_name",
            *[when(F.col("usable"), col).alias(n) for n, col in key.items()],
        )
        .agg(count("*").alias("n_rows"), count_if(is_incomplete).alias("n_incomplete"))
    )
    per_day = per_key.groupBy("file_name", "trade_date").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_incomplete").alias("n_incomplete"),
        F.sum(F.col("n_rows") - 1).alias("n_repeated"),
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, F.col(column)).otherwise(0))

    trade_date = F.col("trade_date")
    with_file_date = per_day.withColumn(
        "file_date", parse_file_name_date(F.col("file_name"))
    )
    return with_file_date.groupBy(
        lit(feed).alias("feed"), "file_name", "file_date"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        sum_if("n_rows", trade_date.isNull()).alias("n_unusable"),
        sum_if("n_rows", trade_date < F.col("file_date")).alias("n_late"),
        sum_if("n_incomplete", trade_date.isNotNull()).alias("n_incomplete"),
        sum_if("n_repeated", trade_date.isNotNull()).alias("n_repeated"),
    )


def compute_panel_coverage(
    reports: DataFrame, daily: DataFrame, cutoff: dt.time = CUTOFF
) -> DataFrame:
    """Count, per day, the stocks that have the bars and daily row required by the dataset.

    Regular bars are deduplicated with a bitmask per stock-day, so only off-grid bars need to be
    grouped by timestamp.
    """
    slot, ts = F.col("slot"), F.col("ts")
    is_regular = slot.between(FIRST_SLOT, LAST_SLOT) & (ts == slot_end(slot))
    bit = when(
        is_regular, call_function("shiftleft", lit(1), slot - FIRST_SLOT)
    ).otherwise(1)
    bar_counts = (
        reports.withColumn("slot", slot_number())
        .groupBy(*STOCK_DAY, when(~is_regular, ts).alias("tick"))
        .agg(
            bit_count(bit_or(bit)).alias("n_bars"),
            F.max("ts").alias("ts"),
            bool_or(is_at(cutoff)).alias("has_cutoff_bar"),
        )
    )
    combined = union_all([bar_counts, daily.select(*STOCK_DAY, lit(0).alias("n_bars"))])
    stock_days = combined.groupBy(*STOCK_DAY).agg(
        F.sum("n_bars").alias("n_bars"),
        F.max("ts").alias("ts"),
        bool_or("has_cutoff_bar").alias("has_cutoff_bar"),
        bool_or(isnull("ts")).alias("has_daily"),
    )
    return stock_days.groupBy("trade_date").agg(
        F.sum("n_bars").alias("n_bars"),
        count("ts").alias("n_stocks"),
        count_if("has_cutoff_bar").alias("n_at_cutoff"),
        count_if(is_after(cutoff)).alias("n_after_cutoff"),
        count_if(~F.col("has_daily")).alias("n_without_daily"),
        count_if(isnull("ts")).alias("n_daily_only"),
        F.max("ts").alias("last_ts"),
    )


def find_cumulative_anomalies(bars_with_previous: DataFrame) -> DataFrame:
    """Return one row per bar and ``problem``: decreasing cumulative volume or a return <= -100%."""

    def flag_anomaly(problem: str, measure: str, condition: Column) -> Column:
        values = F.col(measure).alias("observed"), F.col(f"earlier_{measure}").alias(
            "earlier"
        )
        return when(condition, struct(lit(problem).alias("problem"), *values))

    volume_decreased = F.col("cum_volume") < coalesce("earlier_cum_volume", lit(0.0))
    is_total_loss = F.col("cum_ret") <= -1
    checks = flag_anomaly("volume_fell", "cum_volume", volume_decreased), flag_anomaly(
        "total_loss", "cum_ret", is_total_loss
    )
    anomalies = inline(array_compact(array(*checks)))
    return bars_with_previous.filter(volume_decreased | is_total_loss).select(
        *BAR_KEY, anomalies
    )


def find_bar_gaps(reports: DataFrame) -> DataFrame:
    """Find runs of regular bars that are missing for a stock but present for others that day.

    Each stock-day is aggregated to a bitmask of its slots, so only those with gaps are exploded.
    """

    def slot_bit(slot: Column) -> Column:
        return call_function("shiftleft", lit(1), slot - FIRST_SLOT)

    slot = F.col("slot")
    is_regular = slot.between(FIRST_SLOT, LAST_SLOT) & (F.col("ts") == slot_end(slot))
    stock_days = (
        reports.withColumn("slot", slot_number())
        .groupBy(*STOCK_DAY)
        .agg(bit_or(when(is_regular, slot_bit(slot)).otherwise(0)).alias("filled"))
    )
    market_slots = stock_days.groupBy("trade_date").agg(bit_or("filled").alias("open"))
    gap_mask = F.col("open").bitwiseXOR(F.col("filled"))
    missing_slots = (
        join_per_day(stock_days, market_slots)
        .filter(gap_mask != 0)
        .withColumn("slot", explode(sequence(lit(FIRST_SLOT), lit(LAST_SLOT))))
        .filter(gap_mask.bitwiseAND(slot_bit(slot)) != 0)
    )
    # Slots in the same gap share the same mask of preceding filled slots, so group by that mask.
    gap_key = F.col("filled").bitwiseAND(slot_bit(slot) - 1).alias("filled_before")
    gaps = missing_slots.groupBy(*STOCK_DAY, gap_key).agg(
        F.min(slot_end(slot)).alias("first_ts"),
        F.max(slot_end(slot)).alias("last_ts"),
        count("*").cast("int").alias("n_slots"),
    )
    return gaps.drop("filled_before")


def universe_turnover(reports: DataFrame) -> DataFrame:
    """Count, per day, the stocks in the universe and those that entered, re-entered or exited."""
    stock_window = Window.partitionBy("stock_id").orderBy("trade_date")
    stock_days = reports.select(*STOCK_DAY).distinct()
    last_seen_counts = (
        stock_days.withColumn("last_seen", lag("trade_date").over(stock_window))
        .groupBy("trade_date", "last_seen")
        .agg(count("*").alias("size"))
    )
    daily_counts = last_seen_counts.groupBy("trade_date").agg(
        F.sum("size").alias("n_stocks"),
        F.sum(when(isnull("last_seen"), F.col("size")).otherwise(0)).alias("n_new"),
        F.max(struct("last_seen", "size")).alias("most_recent"),
    )
    seen_day_before = F.col("most_recent.last_seen") == lag("trade_date").over(
        calendar_window()
    )
    n_retained = when(seen_day_before, F.col("most_recent.size")).otherwise(0)
    return daily_counts.select(
        "trade_date",
        "n_stocks",
        "n_new",
        (F.col("n_stocks") - F.col("n_new") - n_retained).alias("n_returned"),
        (lag("n_stocks", default=0).over(calendar_window()) - n_retained).alias(
            "n_gone"
        ),
    )
