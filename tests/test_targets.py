"""Tests for forward returns, clip bounds, daily lags and weights."""

import numpy as np
import pytest

from halfpast.frames import create_local_df
from halfpast.operators.lags import daily_lags
from halfpast.operators.quantiles import exact_quantiles, expanding_quantiles
from halfpast.operators.returns import forward_returns
from halfpast.operators.sessions import session_marks
from halfpast.operators.targets import clip_at_quantiles, stock_day_targets
from halfpast.operators.weights import market_returns, with_liquidity_weight
from halfpast.settings import DatasetSettings, TargetOptions
from tests.support import make_bar, column, day, make_valid_bars

QUANTILE_LEVELS = [0, 0.01, 0.3, 0.5, 0.99, 1]
_random = np.random.default_rng(3)
DISTRIBUTIONS = {
    "one value": np.array([-2.5]),
    "heavy ties": _random.integers(-1, 2, 3000).astype(float),
    "one narrow bin": 1000 + _random.normal(size=3000) * 1e-9,
    "nested clusters": 1 + 1e-2 * _random.random(3000) ** 40,
    "all magnitudes": _random.normal(size=3000)
    * 10.0 ** _random.integers(-320, 300, 3000),
}


@pytest.fixture(scope="module")
def reports(spark):
    marks = [
        ("A", 1, 0.01, 0.0302),
        ("A", 2, 0.05, 0.0395),
        ("A", 4, 0.10, 0.122),
        ("B", 1, 0.03, None),
        ("B", 3, 0.04, 0.0504),
    ]
    rows = [
        make_bar("A", 3, "13:00:00", -0.02),
        make_bar("B", 2, "15:30:00.000001", 0.7),
    ]
    for stock_id, day_number, cutoff_ret, close_ret in marks:
        rows.append(make_bar(stock_id, day_number, "15:30:00", cutoff_ret))
        rows.append(make_bar(stock_id, day_number, "16:00:00", close_ret))
    return make_valid_bars(spark, rows)


def test_per_stock_returns_end_on_half_days_and_skip_days_with_only_post_cutoff_bars(
    reports,
):
    rows = forward_returns(session_marks(reports)).collect()
    assert {
        (row.stock_id, row.trade_date.day): row.fwd for row in rows
    } == pytest.approx(
        {
            ("A", 1): 0.071,
            ("A", 2): -0.0298,
            ("A", 4): None,
            ("B", 1): 0.04,
            ("B", 3): None,
        }
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (TargetOptions(clip=False), [3.55, None, None, None, None]),
        (TargetOptions(False, False), [0.071, -0.0298, None, 0.04, None]),
        (TargetOptions(False, True, (0.5, 1.0)), [0.071, 0.04, None, 0.04, None]),
    ],
)
def test_scaling_and_clipping_are_configurable(spark, reports, options, expected):
    attributes = [("A", day(1), 0.02, 1.0), ("A", day(2), 0.0, 1.0)]
    schema = "stock_id string, trade_date date, est_vol double, mdv_63 double"
    daily_df = create_local_df(spark, attributes, schema)
    targets_df = stock_day_targets(
        reports, daily_df, DatasetSettings(target=options)
    ).filter("is_complete")
    assert column(targets_df, "target", "stock_id", "trade_date") == pytest.approx(
        expected
    )


def test_clipping_interpolates_bounds_and_preserves_nulls(spark):
    df = create_local_df(
        spark, enumerate([1, 2, 3, 4, 100, None]), "n int, scaled double"
    )
    clipped = column(clip_at_quantiles(df), "target", "n")
    assert clipped == pytest.approx([1.04, 2, 3, 4, 96.16, None])
    assert exact_quantiles(df.filter("scaled IS NULL"), "scaled", [0.5]) == [None]


@pytest.mark.parametrize("name", DISTRIBUTIONS)
def test_quantiles_are_exact_for_any_distribution(spark, name):
    values = DISTRIBUTIONS[name]
    df = create_local_df(spark, enumerate(values), "n int, value double")
    np.testing.assert_allclose(
        exact_quantiles(df, "value", QUANTILE_LEVELS),
        np.quantile(values, QUANTILE_LEVELS),
        rtol=1e-15,
    )


def test_expanding_quantiles_use_only_earlier_days(spark):
    values = DISTRIBUTIONS["nested clusters"]
    day_numbers = np.array([2, 3, 9, 10])[np.arange(len(values)) % 4]
    rows = [(day(int(n)), value) for n, value in zip(day_numbers, values, strict=True)]
    panel_df = create_local_df(
        spark, [*rows, (day(1), None), (day(5), None)], "trade_date date, x double"
    )
    bounds_by_date = expanding_quantiles(panel_df, "x", QUANTILE_LEVELS)
    assert sorted(bounds_by_date) == [day(3), day(5), day(9), day(10)]
    for date, bounds in bounds_by_date.items():
        np.testing.assert_allclose(
            bounds,
            np.quantile(values[day_numbers < date.day], QUANTILE_LEVELS),
            rtol=1e-15,
        )


def test_daily_lags_skip_null_targets_and_the_following_day(spark):
    rows = [
        ("A", day(2 * n), True, target)
        for n, target in enumerate([1, 2, None, 4, 5], 1)
    ]
    schema = "stock_id string, trade_date date, is_complete boolean, target double"
    targets_df = create_local_df(spark, [*rows, ("A", day(3), False, None)], schema)
    assert [
        row[1:] for row in daily_lags(targets_df, 2).orderBy("trade_date").collect()
    ] == [
        (day(4), None, 1),
        (day(6), 1, 2),
        (day(10), 2, 4),
    ]


def test_liquidity_weights_and_market_returns_handle_missing_values(spark):
    first_day_values = [
        (100.0, 1.0),
        (400.0, -2.0),
        (4900.0, None),
        (None, 5.0),
        (-1.0, 5.0),
        (0.0, 5.0),
    ]
    rows = [(n, day(2), *row) for n, row in enumerate(first_day_values)] + [
        (9, day(3), 0.0, 1.0)
    ]
    daily_df = create_local_df(
        spark, rows, "n int, trade_date date, mdv_63 double, ret_d_1 double"
    )
    weighted_df = with_liquidity_weight(daily_df)
    assert column(weighted_df, "sample_weight", "n") == [
        0.1,
        0.2,
        0.7,
        None,
        None,
        0,
        None,
    ]
    market_df = market_returns(weighted_df)
    assert column(market_df, "market_ret", "trade_date") == pytest.approx([-0.3, 0])
    assert column(market_df, "n_terms", "trade_date") == [3, 0]
