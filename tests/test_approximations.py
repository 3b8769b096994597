"""Tests that approximate queries match exact results within their stated error bounds."""

import numpy as np
import pytest

from halfpast.operators.universe import daily_stock_sketches, estimate_stocks_in_range
from halfpast.plans import feed, feed_sql, targets, targets_sql
from halfpast.settings import STOCK_DAY, DateRange
from tests.support import (
    assert_same_rows,
    make_bar,
    data_folder,
    make_valid_bars,
    run_sql,
)


@pytest.fixture(scope="module")
def large_dir():
    """Return a data directory whose tables have more values than the sketches retain."""
    return data_folder("sf0.1")


def assert_within_rank_error(values, estimate, quantile):
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_approximate_clip_bounds(spark, large_dir):
    table = targets.approx_forward_target(spark, large_dir).toArrow()
    exact = run_sql(targets_sql.SCALED_RETURN, large_dir)
    assert_same_rows(table.select([*STOCK_DAY, "scaled"]), exact)
    rows = table.to_pandas()
    ((lower, upper),) = (
        rows[["lower_bound", "upper_bound"]].drop_duplicates().to_numpy()
    )
    assert_within_rank_error(rows.scaled.dropna(), lower, 0.01)
    assert_within_rank_error(rows.scaled.dropna(), upper, 0.99)
    np.testing.assert_array_equal(rows.target, rows.scaled.clip(lower, upper))


def test_distinct_stocks_per_period(spark, large_dir):
    exact = run_sql(feed_sql.EXACT_DISTINCT_STOCKS, large_dir).to_pandas()
    joined = (
        feed.approx_distinct_stocks(spark, large_dir)
        .toPandas()
        .merge(exact, how="outer")
    )
    assert len(joined) == len(exact)
    np.testing.assert_allclose(joined.approx_stocks, joined.n_stocks, rtol=0.05)


def test_daily_sketches_merge_over_any_date_range(spark):
    stock_days = [("A", 1), ("a", 2), ("A ", 3), ("a", 3), ("B", 4)]
    sketches = daily_stock_sketches(
        make_valid_bars(spark, [make_bar(*key, "10:00:00") for key in stock_days])
    )
    assert estimate_stocks_in_range(
        sketches, DateRange.parse("2024-01-02", "2024-01-03")
    ).first() == (3, 2)
    assert estimate_stocks_in_range(sketches, DateRange()).first() == (5, 4)
