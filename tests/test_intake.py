"""Tests for pre-build validation and panels with extra columns. All files are synthetic."""

import pytest
from halfpast.jobs.raw_panel import (
    PANEL_COLUMNS,
    load_wide_panel,
    pack_extras,
    write_wide_panel,
)
from tests.test_files import BAR_HEADER, DAILY_HEADER, write_lines, write_feed_days


def test_extra_columns_keep_raw_values_and_get_unique_names(spark, tmp_path):
    bars_dir = tmp_path / "intraday_data"
    daily_dir = tmp_path / "daily_data"
    write_lines(
        bars_dir / "20240102.csv",
        f',{BAR_HEADER},note,ts,a.b `c`,"two\nlines",file_name',
        '007,2024-01-02,10:00:00,A,1,2," x,""y""\nz",late,dot,break,own',
    )
    write_lines(
        bars_dir / "20240103.csv",
        f"note,note,{BAR_HEADER}",
        "one,two,2024-01-03,10:00:00,A,1,2",
    )
    write_lines(
        daily_dir / "day_20240102.csv",
        f"{DAILY_HEADER},note,Time",
        "2024-01-02,A,3,4,calm,",
    )
    path = str(tmp_path / "panel")
    stored = write_wide_panel(load_wide_panel(spark, str(tmp_path)), path)
    assert stored.columns[: len(PANEL_COLUMNS)] == PANEL_COLUMNS
    assert "Time" in spark.read.parquet(path).columns
    packed = pack_extras(stored).orderBy("trade_date").collect()
    assert [
        dict(zip(row.extra_names, row.extra_values, strict=True)) for row in packed
    ] == [
        {
            "unnamed": "007",
            "note_x": ' x,"y"\nz',
            "ts_x": "late",
            "a.b `c`": "dot",
            "two\nlines": "break",
            "file_name": "own",
            "note_y": "calm",
        },
        {"note_x": "one", "note_x_x": "two"},
    ]
    assert all(row.extra_names == sorted(row.extra_names) for row in packed)


def test_pack_extras_returns_empty_arrays_without_extra_columns(spark, tmp_path):
    write_feed_days(tmp_path, ["2024-01-02"])
    packed = pack_extras(load_wide_panel(spark, str(tmp_path)))
    assert packed.select("extra_names", "extra_values").collect() == [([], [])] * 2
