"""Tests for the per-stock standardizer, its persisted state, and the day-by-stock matrix."""

import pytest

from halfpast.jobs.scaler_store import ScalerStore
from halfpast.operators.matrix import build_stock_matrix
from halfpast.operators.scaling import Standardizer
from halfpast.plans import inputs, scaling_sql
from tests.support import assert_same_rows, column, make_dataset, day, run_sql


def make_target_series(spark, **targets_by_stock):
    rows = [
        {"stock_id": stock_id, "trade_date": day(day_number), "target": value}
        for stock_id, values in targets_by_stock.items()
        for day_number, value in enumerate(values, 1)
    ]
    return make_dataset(spark, rows).select("stock_id", "trade_date", "target")


def test_standardizer_handles_seen_sparse_constant_and_unseen_stocks(spark):
    train_df = make_target_series(
        spark, A=[1, 2, 3], B=[10, 20, 30], C=[7], D=[None], E=[0.1] * 3
    )
    test_df = make_target_series(spark, A=[4], B=[None], C=[9], D=[5], E=[0.2], F=[15])
    scores_df = Standardizer.fit(train_df, ["target"]).apply(test_df)
    fallback_score = (15 - 29.1 / 4) / (11 / 3)
    assert column(scores_df, "z_target", "stock_id") == pytest.approx(
        [2, None, 9, 5, None, fallback_score]
    )
    bases = column(scores_df, "basis_target", "stock_id")
    assert bases == ["own", "own", "unchanged", "unchanged", "own", "fallback"]


def test_fit_on_empty_input_gives_null_scores(spark):
    scores_df = Standardizer.fit(make_target_series(spark), ["target"]).apply(
        make_target_series(spark, A=[1])
    )
    assert scores_df.select("z_target", "basis_target").collect() == [
        (None, "fallback")
    ]


def test_store_update_is_idempotent_and_recovers_from_interruption(spark, tmp_path):
    panel_df = make_target_series(
        spark, A=[1, 2, 4, 8], B=[None, None, 3], C=[0.1] * 4, D=[None] * 4
    )
    store = ScalerStore(spark, str(tmp_path), ["target"])
    store.update(panel_df.filter("day(trade_date) IN (1, 4)"))
    (tmp_path / "2" / "moments").mkdir(parents=True)
    store.update(panel_df.filter("day(trade_date) > 1"))
    store.update(panel_df)
    assert_same_rows(
        store.standardizer().moments, Standardizer.fit(panel_df, ["target"]).moments
    )
    assert column(store.standardizer().moments, "squares", "stock_id")[2] == 0


def test_store_rejects_changed_rows_for_already_merged_day(spark, tmp_path):
    store = ScalerStore(spark, str(tmp_path), ["target"])
    store.update(make_target_series(spark, A=[1]))
    for changed_df in (
        make_target_series(spark, A=[1, 5], B=[2]),
        make_target_series(spark, A=[2]),
    ):
        with pytest.raises(ValueError, match="2024-01-01 went into"):
            store.update(changed_df)
    assert store.standardizer().moments.count() == 1


def test_matrix_built_from_narrow_blocks_matches_sql_pivot(
    spark, data_dir, many_partitions
):
    matrix = build_stock_matrix(
        inputs.dataset(spark, data_dir), "target", block_width=2
    )
    actual_df = matrix.rows().withColumnRenamed("values", "targets")
    assert_same_rows(actual_df, run_sql(scaling_sql.PIVOT_BY_STOCK, data_dir))
