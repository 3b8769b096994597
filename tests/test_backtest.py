"""Tests for the long-short portfolio backtest against hand-computed results."""

import pytest

from halfpast.frames import create_local_df
from halfpast.operators.backtest import backtest
from tests.support import day

OUTCOME_SCHEMA = (
    "run_id bigint, trade_date date, stock_id string, pred double, sample_weight double, "
    "target double"
)


def test_handles_losing_day_rebalance_and_flat_day(spark):
    stocks_by_day = {
        2: [("A", 3.0, 1.0, -1e4), ("B", 1.0, 3.0, 1e4), ("C", 9.0, 0.0, 1e4)],
        5: [("A", 2.0, 1.0, 6e4), ("C", 1.0, 1.0, None)],
        8: [("A", 0.1, 0.3, 1e4), ("C", 0.1, 0.7, 2e4)],
    }
    rows = [
        (1, day(day_number), *row)
        for day_number, stocks in stocks_by_day.items()
        for row in stocks
    ]
    results = (
        backtest(create_local_df(spark, rows, OUTCOME_SCHEMA))
        .orderBy("trade_date")
        .collect()
    )
    expected = [(2, -1, 1, -1, 1), (2, 3, 1, 2, 0), (2, 0, 1, 2, 0)]
    assert [row[2:] for row in results] == list(map(pytest.approx, expected))
