"""Tests for streaming jobs with out-of-order data, replayed batches and CSV file sources."""

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, when

from halfpast.frames import union_all
from halfpast.functions.clock import parse_file_name_date
from halfpast.operators.cleaning import clean_bar_reports
from halfpast.operators.lags import intraday_lags
from halfpast.plans import features_sql, inputs, streams_sql, targets_sql
from halfpast.sources.models import load_regime_models, load_tree_model
from halfpast.sources.tables import read_table
from halfpast.sources.vendor_files import BAR_FEED, stream_feed
from halfpast.streaming.bars import BarIngest, IncrementStream, PanelStream
from halfpast.streaming.features import CutoffFeatureStream, ForwardReturnStream
from halfpast.streaming.monitor import FeedMonitor
from halfpast.streaming.predictions import RunningR2Stream
from tests.support import (
    assert_same_rows,
    make_bar,
    column,
    day,
    make_raw_bars,
    make_valid_bars,
    run_sql,
)


@contextmanager
def temporarily_corrupt(paths):
    """Temporarily corrupt files to verify that the enclosed block does not read or replace them."""
    contents = {path: path.read_bytes() for path in paths}
    assert contents
    for path in contents:
        path.write_bytes(b"garbled for the test")
    yield
    for path, content in contents.items():
        assert path.exists()
        path.write_bytes(content)


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        (IncrementStream, features_sql.BAR_INCREMENTS),
        (ForwardReturnStream, targets_sql.FORWARD_RETURN),
        (FeedMonitor, streams_sql.FEED_WINDOWS),
    ],
    ids=["increments", "returns", "monitor"],
)
def test_out_of_order_and_replayed_batches_match_reference_sql(
    spark, data_dir, tmp_path, job_type, statement
):
    reports_df = inputs.valid_bars(spark, data_dir)
    # Odd dates arrive as complete stock-days, out of order; even dates are split across batches by row.
    row_salt = when(F.day("trade_date") % 2 == 0, F.hash("ts", "file_name"))
    batch_col = pmod(F.hash("stock_id", "trade_date", row_salt), lit(3))
    job = job_type(str(tmp_path))
    for batch_id in (0, 1, 1, 2):
        job.apply_batch(reports_df.filter(batch_col == batch_id), batch_id)
    assert_same_rows(job.read(spark), run_sql(statement, data_dir))


def test_running_r2_merges_days_split_across_replayed_batches(
    spark, data_dir, tmp_path
):
    predictions_df = read_table(spark, data_dir, "prior_predictions")
    batch_col = pmod(F.hash("stock_id", "trade_date"), lit(3))
    job = RunningR2Stream(str(tmp_path), inputs.dataset(spark, data_dir))
    for batch_id in (0, 1, 1, 2):
        job.apply_batch(predictions_df.filter(batch_col == batch_id), batch_id)
    assert_same_rows(job.read(spark), run_sql(streams_sql.RUNNING_R2, data_dir))


def test_late_day_updates_forward_return_of_preceding_day(spark, tmp_path):
    def make_day_bars(day_number, ret):
        return [
            make_bar("A", day_number, "15:30:00", ret),
            make_bar("A", day_number, "16:00:00", ret),
        ]

    job = ForwardReturnStream(str(tmp_path))
    on_time_rows = (
        make_day_bars(1, 0.0) + make_day_bars(2, 0.25) + make_day_bars(30, 1.0)
    )
    job.apply_batch(make_valid_bars(spark, on_time_rows), 0)
    with temporarily_corrupt(tmp_path.glob("returns/trade_date=2024-01-01/*/part-*")):
        job.apply_batch(make_valid_bars(spark, make_day_bars(20, 0.5)), 1)
    assert column(job.read(spark), "fwd", "trade_date") == [0.25, 0.5, 1.0, None]


@pytest.mark.parametrize("job_type", [BarIngest, IncrementStream, PanelStream])
def test_late_bar_does_not_read_or_rewrite_other_buckets(spark, tmp_path, job_type):
    def make_batch(*rows):
        raw_df = make_raw_bars(spark, rows)
        null_attributes = dict.fromkeys(["est_vol", "mdv_63"], lit(None).cast("double"))
        return (
            raw_df
            if job_type is BarIngest
            else clean_bar_reports(raw_df).withColumns(null_attributes)
        )

    on_time_df = make_batch(
        *[make_bar(str(stock_id), 2, "10:00:00", 0.1) for stock_id in range(60)]
    )
    job_type(str(tmp_path), n_buckets=7).apply_batch(on_time_df, 0)
    (affected_bucket,) = spark.sql("SELECT pmod(xxhash64('5'), 7)").first()
    job = job_type(str(tmp_path))
    with temporarily_corrupt(
        tmp_path.glob(f"*/trade_date=*/bucket=[!{affected_bucket}]/part-*")
    ):
        job.apply_batch(make_batch(make_bar("5", 2, "11:00:00", 0.2, file=9)), 1)
    assert job.read(spark).count() == 61


def test_lag_state_persists_across_gaps_empty_batches_and_replays(spark, tmp_path):
    def make_day_bars(stock_id, day_number):
        return [
            make_bar(stock_id, day_number, f"15:{m}:00", m / 100, float(m * day_number))
            for m in (15, 30, 45)
        ]

    batches = [
        make_day_bars("A", 2) + make_day_bars("B", 2),
        make_day_bars("B", 3),
        [],
        make_day_bars("A", 9),
    ]
    job = CutoffFeatureStream(str(tmp_path), count=4)
    state_row_counts = []
    for batch_ids in ([0], [1, 1, 2], [1, 3]):
        for batch_id in batch_ids:
            job.apply_batch(make_valid_bars(spark, batches[batch_id]), batch_id)
        query = job.start_lags(spark)
        query.awaitTermination()
        (state_metrics,) = query.recentProgress[0].stateOperators
        state_row_counts.append(
            (state_metrics.numRowsUpdated, state_metrics.numRowsTotal)
        )
    assert state_row_counts == [(2, 2), (1, 2), (1, 2)]
    all_bars_df = make_valid_bars(spark, [row for rows in batches for row in rows])
    assert_same_rows(job.read(spark), intraday_lags(all_bars_df, 4))


def test_queries_emit_lags_on_file_arrival_and_restore_state_on_restart(
    spark, tmp_path
):
    def write_vendor_file(day_number):
        # Write a synthetic vendor file, then rename it so it appears atomically.
        lines = [
            f"{day(day_number)},15:{m}:00,A,0.{m},{m * day_number}"
            for m in (15, 30, 45)
        ]
        staged_path = tmp_path / f"{day(day_number):%Y%m%d}.csv"
        staged_path.write_text(
            "\n".join(["Date,Time,Id,CumReturnResid,CumVolume", *lines])
        )
        staged_path.rename(tmp_path / BAR_FEED.folder / staged_path.name)

    (tmp_path / BAR_FEED.folder).mkdir()
    job = CutoffFeatureStream(str(tmp_path / "job"), count=3)
    for day_numbers in ((2, 3), (5,)):
        bars_df = stream_feed(spark, str(tmp_path), BAR_FEED)
        query_group = job.start(bars_df, {"processingTime": "200 milliseconds"})
        try:
            for day_number in day_numbers:
                write_vendor_file(day_number)
                # Wait twice: a trigger that listed the directory just before the file arrived can end the first wait.
                for query in query_group.queries:
                    query.processAllAvailable()
                    query.processAllAvailable()
        finally:
            query_group.stop()
    lags_df = (
        job.read(spark)
        .orderBy("trade_date")
        .select("volume_t_3", "volume_t_2", "volume_t_1")
    )
    assert lags_df.collect() == [(None, 30, 30), (30, 45, 45), (45, 75, 75)]


def test_vendor_files_are_ingested_incrementally(spark, tmp_path):
    header = ["Id", "Date", "Time", "Flag", "CumReturnResid", "CumVolume"]
    # Synthetic vendor files, including one deliberately malformed row.
    lines_by_file = {
        "20240105.csv": [
            "007,2024-01-02,10:00:00,x,0.5,",
            "007,2024-01-02,25:00:00,x,1,1",
        ],
        "20240102.csv": ["007,2024-01-02,10:00:00.0,x,0.9,10"],
    }
    (tmp_path / BAR_FEED.folder).mkdir()
    job = BarIngest(str(tmp_path / "ingest"))
    for name, lines in lines_by_file.items():
        (tmp_path / BAR_FEED.folder / name).write_text(
            "\n".join([",".join(header), *lines])
        )
        job.start(stream_feed(spark, str(tmp_path), BAR_FEED)).awaitTermination()
    assert job.read(spark).drop("trade_date", "ts").collect() == [("007", 0.5, 10)]
    quarantine_df = spark.read.parquet(str(tmp_path / "ingest" / "quarantine"))
    assert quarantine_df.select("bar_time", "file_name").collect() == [
        ("25:00:00", "20240105.csv")
    ]
