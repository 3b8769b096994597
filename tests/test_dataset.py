"""Tests for invariants of the built dataset."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, when

from halfpast.frames import create_local_df
from halfpast.functions.clock import parse_file_name_date
from halfpast.models.hmm import RegimeModel
from halfpast.operators.cleaning import clean_daily_reports, deduplicate_daily
from halfpast.operators.dataset import build_dataset, with_market_regime
from halfpast.operators.lags import pack_lags
from halfpast.plans import features, inputs, jobs_sql, steps
from halfpast.settings import DEFAULTS, DatasetSettings
from halfpast.sources.models import load_regime_models
from tests.support import assert_same_rows, column, day, run_sql


@pytest.fixture(scope="module")
def build(spark, data_dir):
    daily = inputs.daily(spark, data_dir)
    models = load_regime_models(spark, data_dir)
    return lambda reports, settings=DEFAULTS: build_dataset(
        reports, daily, models, settings
    )


def test_dataset_is_invariant_to_duplicates_and_row_order(
    spark, data_dir, build, many_partitions
):
    reports = inputs.valid_bars(spark, data_dir)
    n_copies = when(F.hash("stock_id", "ts") % 1_000 == 0, 3_000).otherwise(2)
    duplicated = reports.withColumn("copy", explode(sequence(lit(1), n_copies)))
    dataset = build(duplicated.repartition(5).drop("copy"))
    assert_same_rows(dataset, run_sql(jobs_sql.BUILT_DATASET, data_dir))


def test_dataset_is_invariant_to_shifting_bars_and_cutoff_equally(
    spark, data_dir, build
):
    shifted = inputs.valid_bars(spark, data_dir).withColumn(
        "ts", expr("ts - INTERVAL 100 MINUTES")
    )
    dataset = build(shifted, DatasetSettings(cutoff=dt.time(13, 50)))
    assert_same_rows(dataset, run_sql(jobs_sql.BUILT_DATASET, data_dir))


@pytest.mark.parametrize(
    ("tables", "last_day"),
    [("data_dir", day(12)), ("data_dir", day(39)), ("odd_dir", day(33))],
)
def test_point_in_time_features_ignore_later_files(spark, request, tables, last_day):
    folder = request.getfixturevalue(tables)
    is_delivered = parse_file_name_date(col("file_name")) <= last_day
    reports = inputs.valid_bars(spark, folder).filter(is_delivered)
    daily = deduplicate_daily(
        clean_daily_reports(inputs.raw_daily(spark, folder).filter(is_delivered))
    )
    models = load_regime_models(spark, folder)
    settings = DatasetSettings(point_in_time=True)
    as_of_dataset = pack_lags(build_dataset(reports, daily, models, settings))
    datasets = as_of_dataset, features.point_in_time_dataset(spark, folder)
    assert_same_rows(
        *(df.filter(col("trade_date") <= last_day).drop("target") for df in datasets)
    )


def test_regimes_align_with_dates_when_first_stock_starts_late(spark):
    two_state_model = RegimeModel(
        1, np.full(2, 0.5), np.full((2, 2), 0.5), np.array([-1, 1]), np.ones(2)
    )
    rows = [("A", 4, 1.0), ("B", 2, -1.0), ("B", 3, -1.0), ("B", 4, 1.0)]
    stock_days = create_local_df(
        spark,
        [(stock, day(day_num), prev_ret, 9.0) for stock, day_num, prev_ret in rows],
        "stock_id string, trade_date date, ret_d_1 double, mdv_63 double",
    )
    regimes = with_market_regime(stock_days, [two_state_model])
    assert column(regimes, "market_regime", "stock_id", "trade_date") == [1, 0, 0, 1]


def test_sort_panel_orders_by_stock_and_timestamp(spark, data_dir, many_partitions):
    keys = [
        (row.stock_id, row.ts) for row in steps.sort_panel(spark, data_dir).collect()
    ]
    assert keys == sorted(keys)
