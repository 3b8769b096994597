"""Tests for weighted R², ranking across partitions and bootstrap intervals."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from halfpast.frames import create_local_df
from halfpast.operators.evaluation import bootstrap_r2, daily_summaries, running_r2
from halfpast.operators.r2 import weighted_r2
from halfpast.operators.ranking import with_mid_rank, with_position
from halfpast.plans import evaluation, evaluation_sql
from tests.support import assert_same_rows, column, day, run_sql

OUTCOME_SCHEMA = (
    "run_id bigint, trade_date date, target double, pred double, sample_weight double"
)

# Each case pairs rows of (target in volatility units, prediction, weight) with the expected R².
CASES = [
    ([(1, 1, 1), (2, 3, 1), (4, 3, 2)], 5 / 9),
    (
        [
            (1e8 + 1, 1e8 + 1, 1e-200),
            (1e8 + 2, 1e8 + 3, 1e-200),
            (1e8 + 4, 1e8 + 3, 2e-200),
        ],
        5 / 9,
    ),
    ([(0.1, 0.1, 0.3), (0.1, 0.1, 0.7), (0.1, 0.1, 0.11)], 1),
    ([(0.1, 0.1, 0.3), (0.1, 0.2, 0.7), (0.1, 0.1, 0.11)], 0),
    ([(1, 2, 1), (3, 1, 0), (3, 1, None), (3, 1, -1), (None, 1, 1)], None),
]


@pytest.fixture(scope="module")
def outcomes(spark):
    rows = [
        (run_id, day(day_num), target and target * 1e4, pred, weight)
        for run_id, (case, _) in enumerate(CASES)
        for day_num, (target, pred, weight) in enumerate(case, 1)
    ]
    return create_local_df(spark, rows, OUTCOME_SCHEMA)


def test_r2_with_large_offsets_constant_targets_and_unlabelled_rows(outcomes):
    report = weighted_r2(outcomes, ["run_id"])
    assert column(report, "r2", "run_id") == pytest.approx(
        [r2 for _, r2 in CASES], abs=1e-7
    )
    assert column(report, "n_skipped", "run_id") == [0, 0, 0, 0, 4]


def test_merged_daily_summaries_match_overall_r2(outcomes):
    daily_rows = (
        running_r2(daily_summaries(outcomes)).orderBy("run_id", "trade_date").collect()
    )
    final_r2 = {row.run_id: row.running_r2 for row in daily_rows}
    assert list(final_r2.values()) == pytest.approx([r2 for _, r2 in CASES], abs=1e-7)
    assert {row.day_r2 for row in daily_rows} == {None}


def test_ranks_across_partitions_match_pandas(spark, many_partitions):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        {"n": range(600), "group": rng.choice(3, 600, p=[0.8, 0.19, 0.01])}
    )
    pdf["value"] = np.where(rng.random(600) < 0.5, 0, rng.normal(size=600).round(2))
    df = create_local_df(
        spark, pdf.itertuples(index=False), "n int, group int, value double"
    )
    by_group = pdf.groupby("group").value
    positions = with_position(df, ["group"], ["value", "n"])
    assert column(positions, "position", "n") == list(by_group.rank(method="first") - 1)
    assert column(positions, "group_size", "n") == list(by_group.transform("size"))
    ranks = with_mid_rank(df, ["group"], "value", "n")
    assert column(ranks, "rank", "n") == list(by_group.rank() - 1)


def test_bootstrap_interval_is_consistent_with_exhaustive_resampling(spark):
    rng = np.random.default_rng(2)
    target = rng.normal(size=(5, 6))
    weight = rng.random((5, 6))
    pred = target / 2 + rng.normal(size=(5, 6)) / 2
    rows = [
        (1, day(idx[0] + 1), target[idx] * 1e4, pred[idx], weight[idx])
        for idx in np.ndindex(5, 6)
    ]
    rows += [
        (2, day(1), 1.0, 0.0, 1.0),
        (2, day(1), 2.0, 0.0, 1.0),
        (3, day(1), None, 0.0, 1.0),
    ]
    summaries = daily_summaries(create_local_df(spark, rows, OUTCOME_SCHEMA))

    resampled_r2 = []
    for sampled_days in map(list, product(range(5), repeat=5)):
        y = target[sampled_days]
        p = pred[sampled_days]
        w = weight[sampled_days]
        resampled_r2.append(
            1
            - (w * (y - p) ** 2).sum() / (w * (y - np.average(y, weights=w)) ** 2).sum()
        )
    bounds = np.quantile(resampled_r2, [0.01, 0.05, 0.95, 0.99])

    five_days, one_day, zero_days = sorted(bootstrap_r2(summaries).collect())
    assert (
        bounds[0]
        <= five_days.r2_low
        <= bounds[1]
        < bounds[2]
        <= five_days.r2_high
        <= bounds[3]
    )
    assert one_day[1:] == pytest.approx((1, -9, None, None))
    assert zero_days[1:] == (0, None, None, None)
    assert_same_rows(bootstrap_r2(summaries.repartition(3)), bootstrap_r2(summaries))


def test_r2_of_stored_runs_is_within_bootstrap_interval(spark, data_dir):
    runs = evaluation.r2_bootstrap_interval(spark, data_dir).toArrow()
    expected = run_sql(evaluation_sql.WEIGHTED_R2, data_dir)
    assert_same_rows(runs.select(["run_id", "r2"]), expected.select(["run_id", "r2"]))
    assert all(run["r2_low"] < run["r2"] < run["r2_high"] for run in runs.to_pylist())
