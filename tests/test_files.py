"""Tests for reading and writing per-day CSV files. All file contents are synthetic."""

import re
from math import inf

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from halfpast.frames import create_local_df
from halfpast.operators.scoring import format_predictions
from halfpast.settings import DateRange, LagLayout
from halfpast.sources.dataset_files import (
    export_day_files,
    read_dataset,
    read_export,
    write_dataset,
)
from halfpast.sources.day_files import files_with_line_breaks
from halfpast.sources.vendor_files import BAR_FEED, read_feed, write_feed
from halfpast.storage import FileSystem
from tests.support import (
    assert_same_rows,
    make_bar,
    column,
    make_dataset,
    day,
    make_raw_bars,
)

BAR_HEADER = "Date,Time,Id,CumReturnResid,CumVolume"
DAILY_HEADER = "Date,ID,EST_VOL,MDV_63"
EDGE_CASE_IDS = [
    " A ",
    "0012",
    'say "hi", twice',
    "#1",
    "back\\slash\\",
    "株Ø",
    "null",
    '""',
    " ",
    None,
]
EDGE_CASE_IDS += ["two\nlines", "ends\r", "both\r\n", "\ttab"]
SHORT_HEADER = ",,ResidReturnD-2,ResidReturnD-1,ResidReturnT-1,Volume-1,Market Regime,Sample Weights,Target"


def write_lines(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def write_feed_days(root, date_strings):
    """Write an intraday and a daily file per date string, for consecutive days from 2 January."""
    for day_num, date in enumerate(date_strings, 2):
        bars = [f"{date},{time},A,0.0{day_num},5" for time in ("15:30:00", "16:00:00")]
        write_lines(
            root / f"intraday_data/2024010{day_num}.csv",
            BAR_HEADER,
            *bars,
            ",10:00:00,A,1,1",
        )
        write_lines(
            root / f"daily_data/day_2024010{day_num}.csv",
            DAILY_HEADER,
            f"{date},A,0.1,9",
        )


def test_only_files_with_multiline_records_are_read_unsplit(
    spark, tmp_path, small_splits
):
    def make_records(day_num, last_stock):
        stocks = [f'"say ""{stock}"", twice"' for stock in range(5_000)] + [last_stock]
        return [f"{stock},2024-01-0{day_num},1,2,3,4,1,0.5,1" for stock in stocks]

    write_lines(tmp_path / "2024-01-02.csv", SHORT_HEADER, *make_records(2, "AB"))
    write_lines(
        tmp_path / "day 2024-01-03.csv", SHORT_HEADER, *make_records(3, '"A\nB"')
    )
    stored = read_dataset(spark, str(tmp_path)).withColumn("task", spark_partition_id())
    aggregates = count("*"), F.min("stock_id"), count_distinct("task") > 1
    assert sorted(stored.groupBy("trade_date").agg(*aggregates).collect()) == [
        (day(2), 5_001, "AB", True),
        (day(3), 5_001, "A\nB", False),
    ]


def test_multiline_detection_ignores_escaped_quotes(spark, tmp_path):
    write_lines(tmp_path / "closed.csv", r'"a\"b","ends\\"')
    write_lines(tmp_path / "open.csv", r'"a\"', r'b\""')
    entries = list(FileSystem(spark, str(tmp_path)).entries(str(tmp_path)))
    assert files_with_line_breaks(spark, entries, {"escape": "\\"}) == {"open.csv"}


def test_archived_feed_round_trips_exactly(spark, tmp_path):
    archived = [
        make_bar(stock, 2, "n/a", 0.1 + 0.2, -inf, 2 + n % 2)
        for n, stock in enumerate(EDGE_CASE_IDS)
    ]
    bars = make_raw_bars(spark, archived)
    root = str(tmp_path / "with blank")
    write_feed(bars, root, BAR_FEED)
    assert_same_rows(
        read_feed(spark, root, BAR_FEED).select(bars.columns), bars, tolerance=0
    )
    with pytest.raises(FileExistsError):
        write_feed(bars, root, BAR_FEED)


def test_write_dataset_overwrites_only_affected_days(spark, tmp_path):
    def write_targets(*rows):
        records = [
            {"trade_date": day(day_num), "target": target} for day_num, target in rows
        ]
        write_dataset(make_dataset(spark, records), str(tmp_path), LagLayout(2, 1))

    write_lines(
        tmp_path / "2024-01-01.csv",
        SHORT_HEADER,
        "007,2024-01-01,1,-inf,,nan,2.0,0.5,1",
    )
    write_lines(
        tmp_path / "2024-01-03.csv", SHORT_HEADER, "007,2024-01-03,1,1,1,1,nan,0.5,99"
    )
    write_targets((2, 2.0), (3, 30.0), (3, 31.0))
    untouched_files = list((tmp_path / "day=2024-01-02").glob("*.csv"))
    write_targets((3, 3.0))

    assert [part.read_text().splitlines()[0] for part in untouched_files] == [
        SHORT_HEADER
    ]
    stored = read_dataset(spark, str(tmp_path))
    assert column(stored, "target", "trade_date") == [1, 2, 3]
    first_day = read_dataset(spark, str(tmp_path), DateRange.parse(end="2024-01-01"))
    assert first_day.collect() == [("007", day(1), 1, None, None, None, 2, 0.5, 1)]
    assert len(first_day.inputFiles()) == 1


@pytest.mark.parametrize(
    "text", ["20240102", "2024-1-2", "2024-02-30", "2024-01-02 ", "2024-W01-2"]
)
def test_date_range_requires_valid_yyyy_mm_dd_dates(text):
    with pytest.raises(ValueError):
        DateRange.parse(text)
