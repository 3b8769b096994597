"""Tests for the CLI, dataset job restarts and stored tables."""

import shutil
from pathlib import Path

import pytest
from halfpast.frames import create_local_df
from halfpast.jobs.bar_store import BarStore
from halfpast.jobs.prediction_store import PredictionStore
from halfpast.operators.lags import pack_lags
from halfpast.plans import inputs
from halfpast.storage import get_shared_folder
from tests.support import make_bar, column, day, make_valid_bars

FULL_DATE_RANGE = ("2024-01-01", "2024-02-29")


@pytest.fixture(scope="module")
def vendor_files(spark, data_dir, tmp_path_factory):
    return inputs.restore_vendor_files(
        spark, data_dir, str(tmp_path_factory.mktemp("vendor"))
    )


def list_part_files(folder):
    return sorted(path.name for path in folder.rglob("part-*"))


def list_intermediate_paths(spark):
    return set(Path(get_shared_folder(spark).removeprefix("file:")).glob("*"))


def test_bar_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    store = BarStore(spark, str(tmp_path))
    initial = [
        make_bar(stock, n, "10:00:00", 0.1)
        for stock, n in (("A", 2), ("B", 3), ("C", 3))
    ]
    store.load(make_valid_bars(spark, initial))
    untouched_files = list_part_files(tmp_path / "trade_date=2024-01-02")
    updated = [
        make_bar("B", 3, "10:00:00", None, 5.0, 4),
        make_bar("C", 3, "10:00:00", 0.7, file=4),
    ]
    reverted = [make_bar("C", 3, "10:00:00", 0.1, file=5), make_bar("D", 5, "10:00:00")]
    for rows in (updated, reverted, updated, []):
        store.merge(make_valid_bars(spark, rows))
    assert column(store.read(), "outcome", "stock_id") == [
        "kept",
        "updated",
        "kept",
        "inserted",
    ]
    assert column(store.read(), "cum_ret", "stock_id") == [0.1, 0.1, 0.1, None]
    assert list_part_files(tmp_path / "trade_date=2024-01-02") == untouched_files


def test_prediction_merge_is_idempotent(spark, tmp_path):
    def make_predictions(*rows):
        schema = "run_id bigint, stock_id string, trade_date date, pred double, pred_time string"
        return create_local_df(spark, [(*row, "15:30:00") for row in rows], schema)

    store = PredictionStore(spark, str(tmp_path))
    store.load(
        make_predictions(
            (1, "A", day(2), 0.9), (2, "A", day(2), 0.2), (1, "B", day(3), 0.3)
        )
    )
    untouched_files = list_part_files(tmp_path / "trade_date=2024-01-02")
    for _ in range(2):
        store.merge(make_predictions((3, "B", day(3), 0.4), (3, "C", day(3), 0.5)))
        assert [row[2:] for row in store.read().orderBy("stock_id").collect()] == [
            ("A", 0.2, 2, "kept"),
            ("B", 0.4, 1, "updated"),
            ("C", 0.5, None, "inserted"),
        ]
    assert list_part_files(tmp_path / "trade_date=2024-01-02") == untouched_files
