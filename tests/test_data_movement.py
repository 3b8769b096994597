"""Tests for how often jobs shuffle, write and collect data. All rows are synthetic."""

import gzip
import io
import json
import pickle
from contextlib import redirect_stdout
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count, lit, spark_partition_id

from halfpast.frames import create_local_df, union_all
from halfpast.jobs.bar_store import BarStore
from halfpast.jobs.raw_panel import load_wide_panel, write_wide_panel
from halfpast.models import shapley
from halfpast.models.trees import predict_leaf_indices
from halfpast.operators.by_stock import partition_by_stock
from halfpast.operators.cleaning import (
    clean_bar_reports,
    clean_daily_reports,
    deduplicate_bars,
)
from halfpast.operators.increments import bar_increments
from halfpast.operators.lags import increments_in_lookback, intraday_lags
from halfpast.operators.panel import join_bars_daily, join_bars_daily_by_day
from halfpast.operators.quality import compute_panel_coverage
from halfpast.settings import STOCK_DAY
from halfpast.sources.models import build_tree_model
from halfpast.sources.tables import SCHEMAS
from halfpast.sources.vendor_files import BAR_FEED, read_feed, write_vendor_files
from halfpast.streaming.bars import BarIngest, IncrementStream, PanelStream
from halfpast.streaming.features import CutoffFeatureStream
from tests.support import (
    assert_same_rows,
    make_bar,
    day,
    make_raw_bars,
    make_valid_bars,
)
from tests.test_trees import LINEAR_NODES


class Write(NamedTuple):
    path: str
    n_shuffles: int
    n_rows: int


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def n_shuffles(df):
    return get_query_plan(df).count(" Exchange ")


def make_bar_rows(*day_nums, stocks="AB"):
    return [
        make_bar(
            stock,
            day_num,
            f"15:{minute}:00",
            ord(stock) * minute / 1e4,
            float(minute * day_num),
        )
        for stock in stocks
        for day_num in day_nums
        for minute in (15, 30, 45)
    ]


def make_raw_daily(spark, *day_nums):
    rows = [
        ("A", day(n), 0.1 * n, 9.0, "X", None, f"day_{day(n):%Y%m%d}.csv")
        for n in day_nums
    ]
    return create_local_df(spark, rows, SCHEMAS["daily_attrs"])


@pytest.fixture
def writes(monkeypatch):
    """Record the path, shuffle count and row count of every subsequent Parquet and CSV write."""

    def spy_on(method):
        def write(writer, path, *args, **options):
            recorded_writes.append(
                Write(path, n_shuffles(writer._df), writer._df.count())
            )
            return method(writer, path, *args, **options)

        return write

    recorded_writes = []
    for name in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, name, spy_on(getattr(DataFrameWriter, name))
        )
    return recorded_writes


@pytest.fixture(scope="module")
def vendor_files(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("vendor")
    write_vendor_files(
        make_raw_bars(spark, make_bar_rows(2, 3)),
        make_raw_daily(spark, 2, 3),
        str(root),
    )
    return root


def test_restored_vendor_files_are_compressed_and_read_by_header(spark, vendor_files):
    assert {part.suffix for part in vendor_files.rglob("part-*")} == {".gz"}
    restored = read_feed(spark, str(vendor_files), BAR_FEED)
    assert_same_rows(
        clean_bar_reports(restored), make_valid_bars(spark, make_bar_rows(2, 3))
    )


@pytest.mark.parametrize(
    "max_day_reports", [1, 3, 99], ids=["dense", "mixed", "ordinary"]
)
def test_join_by_day_matches_plain_join(spark, max_day_reports):
    bars = make_valid_bars(spark, make_bar_rows(2, 3, 4) + make_bar_rows(2, stocks="A"))
    daily = clean_daily_reports(make_raw_daily(spark, 2, 2, 3, 9))
    by_day = join_bars_daily_by_day(bars, daily, max_day_reports=max_day_reports)
    assert_same_rows(by_day, join_bars_daily(bars, daily))


def test_panel_stream_writes_new_days_once(spark, tmp_path, writes):
    job = PanelStream(str(tmp_path), n_buckets=1)
    daily = clean_daily_reports(make_raw_daily(spark, 2, 3))
    job.apply_batch(union_all([make_valid_bars(spark, make_bar_rows(2, 3)), daily]), 0)
    assert (
        sum(write.n_rows for write in writes if f"{tmp_path}/panel" in write.path) == 12
    )
    late_bars = make_valid_bars(spark, [make_bar("B", 2, "10:00:00", file=9)])
    job.apply_batch(union_all([late_bars, daily.limit(0)]), 1)
    assert job.read(spark).agg(count("*"), count("est_vol")).first() == (13, 6)


def test_new_increments_are_shuffled_and_written_once(spark, tmp_path, writes):
    reports = make_valid_bars(spark, make_bar_rows(2, 3) + make_bar_rows(2, stocks="A"))
    IncrementStream(str(tmp_path)).apply_batch(reports, 0)
    assert [write[1:] for write in writes if write.n_rows] == [(1, 12)]
    assert_same_rows(bar_increments(reports, 3, by_day=True), bar_increments(reports))


def test_ingest_rewrites_only_updated_buckets(spark, tmp_path, writes):
    job = BarIngest(str(tmp_path), n_buckets=1)
    first = make_bar_rows(2)
    second = [*make_bar_rows(3, 4), make_bar("A", 2, "15:30:00", 0.9, file=4)]
    job.apply_batch(make_raw_bars(spark, first), 0)
    writes.clear()
    job.apply_batch(make_raw_bars(spark, second), 1)
    assert [write[1:] for write in writes if write.n_rows] == [(1, 18), (0, 6)]
    stored = job.read(spark)
    assert_same_rows(
        stored,
        deduplicate_bars(make_valid_bars(spark, first + second)).select(stored.columns),
    )


def test_wide_panel_is_joined_and_written_in_one_shuffle(
    spark, vendor_files, tmp_path, writes, tiny_limits
):
    stored = write_wide_panel(
        load_wide_panel(spark, str(vendor_files)), str(tmp_path / "panel")
    )
    assert sum(write.n_shuffles for write in writes) == 1
    assert stored.agg(count("*"), count("venue")).first() == (12, 6)


def test_coverage_does_not_group_by_bar_timestamp(spark):
    times = [
        "00:00:00",
        "09:30:00",
        "09:45:00",
        "15:29:59.5",
        "15:30:00",
        "16:00:00",
        "23:59:59",
    ]
    reports = make_valid_bars(
        spark,
        [make_bar("A", 2, time) for time in times * 2] + make_bar_rows(2, stocks="B"),
    )
    coverage = compute_panel_coverage(
        reports, clean_daily_reports(make_raw_daily(spark, 2, 3))
    )
    grouping_keys = [
        line.partition("keys=[")[2].partition("]")[0]
        for line in get_query_plan(coverage).split("\n")
    ]
    assert not any(", ts#" in keys for keys in grouping_keys)
    assert [row[:7] for row in sorted(coverage.collect())] == [
        (day(2), 10, 2, 2, 2, 1, 0),
        (day(3), 0, 0, 0, 0, 0, 1),
    ]


def test_stocks_sharing_a_state_key_have_independent_lags(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("halfpast.streaming.features._STATE_GROUPS", 1)
    batches = [
        [*make_bar_rows(2), make_bar("A", 2, "16:00:00")],
        make_bar_rows(4, 3, stocks="BC"),
        make_bar_rows(9),
    ]
    job = CutoffFeatureStream(str(tmp_path), count=5)
    for batch_id, rows in enumerate(batches):
        job.apply_batch(make_valid_bars(spark, rows), batch_id)
        query = job.start_lags(spark)
        query.awaitTermination()
        assert query.recentProgress[0].stateOperators[0].numRowsTotal == 1
    all_bars = make_valid_bars(spark, [row for rows in batches for row in rows])
    assert_same_rows(job.read(spark), intraday_lags(all_bars, 5))


def test_bar_store_loads_in_one_shuffle_and_merges_many_duplicates(
    spark, tmp_path, writes
):
    store = BarStore(spark, str(tmp_path))
    store.load(make_valid_bars(spark, make_bar_rows(2, 3)))
    assert [write[1:] for write in writes] == [(1, 12)]
    correction = make_valid_bars(spark, [make_bar("A", 2, "15:30:00", 0.9, file=4)])
    duplicates = correction.crossJoin(spark.range(60_000)).drop("id")
    store.merge(duplicates.unionByName(make_valid_bars(spark, make_bar_rows(4))))
    outcomes = dict(store.read().groupBy("outcome").count().collect())
    assert outcomes == {"kept": 11, "updated": 1, "inserted": 6}


def test_linear_leaf_shapley_values_are_computed_per_pattern_not_per_row(monkeypatch):
    def record_width(constant, known, *args):
        widths.append(known.shape[2])
        return solve(constant, known, *args)

    model = build_tree_model("main", LINEAR_NODES.values())
    rng = np.random.default_rng(3)
    shape = len(model.features), 2_000
    columns = rng.choice([np.nan, 0, 1, 2, -0.37, 1.6e3], shape)
    leaf_counts = [
        np.bincount(predict_leaf_indices(t, columns), minlength=len(t.values))
        for t in model.trees
    ]
    cover_fractions = list(
        map(shapley.compute_cover_fractions, model.trees, leaf_counts)
    )
    shap_args = (
        model,
        cover_fractions,
        shapley.compute_term_backgrounds(
            model, shapley.compute_term_sums(model, columns)
        ),
    )
    per_row = np.hstack(
        [shapley.shapley_values(*shap_args, columns[:, [n]]) for n in range(200)]
    )
    solve, widths = shapley._line_game, []
    monkeypatch.setattr(shapley, "_line_game", record_width)
    batched = shapley.shapley_values(*shap_args, columns)
    np.testing.assert_allclose(batched[:, :200], per_row, rtol=1e-12, atol=1e-10)
    assert 0 < max(widths) < 200


def test_partition_by_stock_matches_plain_repartition(spark):
    edge_cases = [
        make_bar("A", 2, "10:00:00"),
        make_bar("A", 2, "10:00:00.000001", 1e-300, file=9),
    ] * 2
    reports = make_valid_bars(spark, make_bar_rows(2, 3, stocks="ABCDÄ ") + edge_cases)
    partitioned_dfs = partition_by_stock(reports, 3), reports.repartition(3, "stock_id")
    with_partition_ids = [
        df.withColumn("task", spark_partition_id()) for df in partitioned_dfs
    ]
    assert_same_rows(*with_partition_ids, tolerance=0)
    assert partition_by_stock(reports.limit(0), 3).isEmpty()


def test_packed_shuffle_is_sized_from_report_counts(spark):
    reports = make_valid_bars(spark, make_bar_rows(2, 3))
    report_counts = reports.groupBy(*STOCK_DAY).agg(lit(1_000).alias("n_reports"))
    inflated_counts = report_counts.crossJoin(spark.range(150_000))
    plan = get_query_plan(increments_in_lookback(reports, counted=inflated_counts))
    post_shuffle_plan, shuffle_plan = plan.split(" Exchange ")
    assert "Generate inline" in post_shuffle_plan
    assert ", 400)" in shuffle_plan.splitlines()[0]
    assert_same_rows(
        intraday_lags(reports, 4, counted=report_counts), intraday_lags(reports, 4)
    )


@pytest.fixture(scope="module")
def busy_day(spark, tmp_path_factory):
    """Vendor files with 150,000 bars in one part file and returns drawn from 40,000 values."""
    bars = spark.range(150_000, numPartitions=1).selectExpr(
        "format_string('S%07d', id DIV 25) AS stock_id",
        "DATE '2024-01-02' AS trade_date",
        "format_string('10:%02d:00', id % 25) AS bar_time",
        "pmod(hash(id), 40000) / 1e6 AS cum_ret",
        "pmod(hash(id, 1), 20000) * 1e2 AS cum_volume",
        "string(NULL) AS remark",
        "'20240102.csv' AS file_name",
    )
    root = tmp_path_factory.mktemp("busy")
    write_vendor_files(bars, make_raw_daily(spark, 2), str(root))
    return root


def test_restored_bars_compress_better_than_gzip_level_1(busy_day):
    (part,) = (busy_day / BAR_FEED.folder).rglob("part-*")
    text = gzip.decompress(part.read_bytes())
    assert text.count(b"\n") == 150_001
    assert part.stat().st_size < 0.9 * len(gzip.compress(text, 1))
