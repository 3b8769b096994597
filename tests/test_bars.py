"""Tests for cleaning, increments, lags and feed quality checks on synthetic bars."""

import datetime as dt
import random
from math import inf, nan

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, product

from halfpast.frames import create_local_df
from halfpast.jobs.bar_store import validate_bars
from halfpast.operators import density, quality
from halfpast.operators.cleaning import (
    clean_daily_reports,
    deduplicate_bars,
    deduplicate_daily,
)
from halfpast.operators.increments import bar_increments, bars_with_previous_measures
from halfpast.operators.lags import intraday_lags
from halfpast.operators.panel import resample_quarter_hours
from halfpast.operators.sessions import day_totals
from halfpast.settings import STOCK_DAY
from halfpast.sources.tables import SCHEMAS
from tests.support import (
    assert_same_rows,
    make_bar,
    column,
    day,
    make_raw_bars,
    make_valid_bars,
)


@pytest.fixture(scope="module")
def ticks(spark):
    """Ticks for one dense stock (bursts, long null runs, corrections) and two sparse stocks."""
    rng, rows = random.Random(7), []
    for day_num in (2, 3, 4, 8):
        for stock, count in (("HOT", 400), ("A", 12), ("B", 2)):
            rows.append(make_bar(stock, day_num, "15:30:00", None, rng.random()))
            for _ in range(count):
                time = rng.choice(
                    ["09:31:07", "12:00:00", "15:29:59", "15:30:00", "23:59:59"]
                )
                fill_rate = 0.03 if time.startswith("15:29") or day_num == 4 else 0.7
                measures = [
                    rng.random() if rng.random() < fill_rate else None for _ in "rv"
                ]
                fraction = rng.randrange(60)
                file_day = day_num + rng.randrange(3)
                rows.append(
                    make_bar(
                        stock, day_num, f"{time}.{fraction:02}", *measures, file_day
                    )
                )
    return make_valid_bars(spark, rows)


def test_invalid_rows_are_quarantined_with_reason(spark, tmp_path):
    # The invalid rows are synthetic.
    malformed = ["24:00:00", "9:45:00", "10:00:00.", "10:00:00.1234567"]
    malformed += ["10:00:00\n", " 10:00:00", ""]
    rows = [
        make_bar(None, 2, "10:00:00"),
        make_bar("", 2, "10:00:00"),
        make_bar("A", None, "10:00:00", file=2),
    ]
    rows += [make_bar("A", 2, time) for time in (None, *malformed)] + [
        make_bar(" ", 2, "23:59:59.999999")
    ]
    for _ in range(2):
        valid_df = validate_bars(make_raw_bars(spark, rows), str(tmp_path))
    assert [(row.stock_id, row.ts.time()) for row in valid_df.collect()] == [
        (" ", dt.time.max)
    ]
    assert dict(
        spark.read.parquet(str(tmp_path)).groupBy("reason").count().collect()
    ) == {
        "missing_stock_id": 2,
        "missing_trade_date": 1,
        "missing_bar_time": 1,
        "malformed_bar_time": len(malformed),
    }


def test_deduplicate_bars_keeps_latest_finite_value_per_measure(spark):
    rows = [
        make_bar("A", 2, "15:30:00", 0.9, 100.0),
        make_bar("A", 2, "15:30:00.000", 0.1, nan, file=3),
        make_bar("A", 2, "15:30:00", 0.2, None, file=3),
        make_bar("A", 2, "15:30:00", -inf, inf, file=4),
        make_bar("a", 2, "15:30:00"),
    ]
    bars = deduplicate_bars(make_valid_bars(spark, rows)).select(
        "stock_id", "cum_ret", "cum_volume"
    )
    assert sorted(bars.collect()) == [("A", 0.2, 100.0), ("a", None, None)]


def test_later_daily_file_fills_missing_values_without_overwriting(spark):
    rows = [
        ("A", day(2), 0.3, nan, None, None, "day_20240102.csv"),
        ("A", day(2), 0.0, None, None, None, "day_20240102.csv"),
        ("A", day(2), -5.0, -1.0, None, None, "day_20240105.csv"),
    ]
    (row,) = deduplicate_daily(
        clean_daily_reports(create_local_df(spark, rows, SCHEMAS["daily_attrs"]))
    ).collect()
    assert (row.est_vol, row.mdv_63) == (0.0, -1.0)


def test_increments_and_lags_use_previous_non_null_bar(spark):
    reports = make_valid_bars(
        spark,
        [
            make_bar("A", 2, "14:45:00", 0.01, 100.0),
            make_bar("A", 2, "15:00:00", 0.0302, 250.0),
            make_bar("A", 2, "15:15:00"),
            make_bar("A", 2, "15:30:00", 0.040502, 600.0),
            make_bar("A", 3, "15:29:59.999999", 0.5, 7.0),
        ],
    )
    (row,) = intraday_lags(reports, 5).collect()
    assert row[2:7] == pytest.approx((None, 0.01, 0.02, 0, 0.01))
    assert row[7:] == (None, 100, 150, None, 350)
    assert column(bar_increments(reports), "bar_volume", "ts") == [
        100,
        150,
        None,
        350,
        7,
    ]


@pytest.mark.parametrize("count", [1, 2, 9, 26, 70])
def test_lags_use_latest_bars_as_of_each_cutoff(spark, count):
    rows, volumes, expected = [], [], []
    for day_num, n_early in enumerate(
        [0, 0, 0, 0, 0, 1, 2, 3, 30, 0, 5, 0, 0, 45, 4], start=2
    ):
        times = [f"10:{minute:02}:00" for minute in range(n_early)] + ["15:30:00"]
        day_start = len(volumes)
        for time in times + ["16:00:00"] * (day_num % 3 == 0):
            volumes.append(len(volumes) + 1.0)
            rows.append(make_bar("A", day_num, time, 0.0, sum(volumes[day_start:])))
            if time == "15:30:00":
                expected.append(tuple([None] * count + volumes)[-count:])
    actual = (
        intraday_lags(make_valid_bars(spark, rows), count)
        .orderBy("trade_date")
        .collect()
    )
    assert [row[-count:] for row in actual] == expected


def test_return_after_total_loss_is_null(spark):
    rows = [
        make_bar("A", 2, "10:00:00", -1.0, -5.0),
        make_bar("A", 2, "10:15:00", 0.1, 3.0),
    ]
    reports = make_valid_bars(spark, rows)
    assert column(bar_increments(reports), "bar_ret", "ts") == [-1, None]
    anomalies = quality.find_cumulative_anomalies(bars_with_previous_measures(reports))
    assert column(anomalies, "problem", "problem") == ["total_loss", "volume_fell"]


def test_increments_reconcile_with_day_totals(ticks):
    aggregated = (
        bar_increments(ticks, max_day_reports=50)
        .groupBy(*STOCK_DAY)
        .agg(
            (product(1 + col("bar_ret")) - 1).alias("day_ret"),
            F.sum("bar_volume").alias("day_volume"),
        )
    )
    assert_same_rows(aggregated, day_totals(ticks))


@pytest.mark.parametrize("operator", [bar_increments, resample_quarter_hours])
def test_dense_path_matches_default_path(ticks, operator, many_partitions):
    assert (
        density.split_by_density(ticks, 50).dense.select("stock_id").distinct().count()
        == 1
    )
    assert_same_rows(operator(ticks, max_day_reports=50), operator(ticks))


@pytest.mark.parametrize("count", [1, 7, 40])
def test_pruning_ticks_outside_lookback_preserves_lags(ticks, count):
    assert_same_rows(
        intraday_lags(ticks, count, max_day_reports=50), intraday_lags(ticks, count)
    )


def test_all_stocks_use_dense_path_when_dense_stock_limit_is_exceeded(
    ticks, monkeypatch
):
    expected = bar_increments(ticks)
    monkeypatch.setattr(density, "MAX_LISTED_STOCKS", 1)
    assert density.split_by_density(ticks, 5).ordinary.isEmpty()
    assert_same_rows(bar_increments(ticks, max_day_reports=5), expected)


def test_resampled_grid_is_complete_for_bars_outside_trading_hours(spark):
    # Daylight saving time starts on day 70, so 02:30 does not exist in the session time zone.
    rows = [
        make_bar("EARLY", 70, "02:30:00", 0.1),
        make_bar("LATE", 70, "16:00:00.1", 0.2),
    ]
    grid = resample_quarter_hours(make_valid_bars(spark, rows))
    assert column(grid, "cum_ret", "stock_id") == [0.1] * 26 + [None] * 26
    assert set(column(grid, "n_bars", "slot_ts")) == {0}
    assert column(grid, "slot_ts", "slot_ts")[0] == dt.datetime(2024, 3, 10, 9, 45)


def test_gap_spans_slots_missing_for_all_stocks(spark):
    rows = [
        make_bar("A", 2, time)
        for time in ("09:45:00", "10:30:00", "11:00:00", "16:00:00")
    ]
    rows += [make_bar("B", 2, "11:00:00"), make_bar("B", 2, "10:29:59")]
    gaps = (
        quality.find_bar_gaps(make_valid_bars(spark, rows))
        .orderBy("first_ts")
        .collect()
    )
    assert [(gap.stock_id, f"{gap.last_ts:%H:%M}", gap.n_slots) for gap in gaps] == [
        ("B", "10:30", 2),
        ("B", "16:00", 1),
    ]


def test_universe_turnover_with_no_retained_stocks(spark):
    rows = [
        make_bar("A", 2, "10:00:00"),
        make_bar("B", 3, "10:00:00"),
        make_bar("A", 5, "10:00:00"),
    ]
    turnover = sorted(quality.universe_turnover(make_valid_bars(spark, rows)).collect())
    assert [row[1:] for row in turnover] == [(1, 1, 0, 0), (1, 1, 0, 1), (1, 0, 1, 1)]
