"""DuckDB SQL equivalents of the :mod:`halfpast.plans.streams` queries with no batch counterpart."""

from halfpast.plans.features_sql import INTRADAY_LAGS
from halfpast.plans.feed_sql import CLEAN_BARS, DAILY_FIRST, QUARTER_END
from halfpast.plans.inputs_sql import (
    FILE_DATE,
    LABELLED_PREDICTIONS,
    VALID_BARS,
    IS_VALID_BAR,
    with_feed_filter,
    r2_by,
)
from halfpast.plans.jobs_sql import BUILT_DATASET
from halfpast.plans.scoring_sql import score_rows

CURRENT_PANEL = (
    f"FROM ({CLEAN_BARS}) LEFT JOIN ({DAILY_FIRST}) USING (stock_id, trade_date)"
)

FEED_WINDOWS = f"""
SELECT {QUARTER_END} AS window_end, count(*) AS n_rows, count(DISTINCT stock_id) AS n_stocks,
       count(*) FILTER ({FILE_DATE} > trade_date) AS n_late,
       count(*) FILTER (cum_ret IS NULL OR cum_volume IS NULL) AS n_incomplete
FROM ({VALID_BARS}) GROUP BY 1
"""

ON_TIME_LAGS = with_feed_filter(INTRADAY_LAGS, f"{FILE_DATE} = trade_date")

_EXPANDING_PREDICTIONS = f"""
SELECT run_id, day.trade_date, pred, target, sample_weight
FROM (SELECT DISTINCT run_id, trade_date FROM prior_predictions) day
JOIN ({LABELLED_PREDICTIONS}) earlier USING (run_id) WHERE earlier.trade_date <= day.trade_date
"""

RUNNING_R2 = f"""
SELECT run_id, trade_date, alone.n_used, alone.r2 AS day_r2, so_far.r2 AS running_r2
FROM ({r2_by(LABELLED_PREDICTIONS, "run_id, trade_date")}) alone
JOIN ({r2_by(_EXPANDING_PREDICTIONS, "run_id, trade_date")}) so_far USING (run_id, trade_date)
WHERE alone.n_used > 0
"""


def live_predictions(trade_date: str) -> str:
    """Return SQL for one day's predictions from a full build on the data available at its cutoff.

    For each stock that has traded by the cutoff, the actual post-cutoff bars are replaced by a
    placeholder bar with null measures.
    """
    as_of_filter = f"{FILE_DATE} <= DATE '{trade_date}'"
    cutoff_filter = "TRY_CAST(bar_time AS TIME) <= TIME '15:30:00'"
    return f"""
    WITH usable AS (FROM main.intraday_bars WHERE {as_of_filter} AND {IS_VALID_BAR}),
         intraday_bars AS (
             FROM usable WHERE trade_date <> DATE '{trade_date}' OR {cutoff_filter}
             UNION ALL
             SELECT * REPLACE ('16:00:00' AS bar_time, NULL AS cum_ret, NULL AS cum_volume)
             FROM usable WHERE trade_date = DATE '{trade_date}' AND {cutoff_filter}),
         daily_attrs AS (FROM main.daily_attrs WHERE {as_of_filter})
    SELECT trade_date, '15:30:00' AS pred_time, stock_id, pred, market_regime
    FROM ({score_rows(f"FROM ({BUILT_DATASET}) WHERE trade_date = DATE '{trade_date}'")})
    """


def prediction_drift(trade_date: str) -> str:
    """Return SQL comparing one day's live predictions with those from a build on all files."""
    final_sql = score_rows(
        f"FROM ({BUILT_DATASET}) WHERE trade_date = DATE '{trade_date}'"
    )
    live_pairs_sql = "SELECT * REPLACE (live AS pred) FROM pairs"
    return f"""
    WITH sides AS MATERIALIZED (
        SELECT *, pred - live AS gap
        FROM (SELECT stock_id, trade_date, pred AS live, market_regime AS live_regime
              FROM ({live_predictions(trade_date)}))
        FULL JOIN ({final_sql}) USING (stock_id, trade_date)
    ), pairs AS (FROM sides WHERE gap IS NOT NULL), gaps AS (
        SELECT trade_date, count(gap) AS n_pairs, count(live) - count(gap) AS n_live_only,
               count(pred) - count(gap) AS n_final_only, max(live_regime) AS live_regime,
               max(market_regime) AS final_regime, count(*) FILTER (abs(gap) > 1e-9) AS n_changed,
               avg(gap) AS mean_gap, avg(abs(gap)) AS mean_abs_gap, max(abs(gap)) AS max_abs_gap
        FROM sides GROUP BY trade_date
    )
    SELECT gaps.*, coalesce(early.n_used, 0) AS n_used, early.r2 AS live_r2, late.r2 AS final_r2,
           late.r2 - early.r2 AS r2_gain
    FROM gaps LEFT JOIN ({r2_by(live_pairs_sql, "trade_date")}) early USING (trade_date)
    LEFT JOIN ({r2_by("FROM pairs", "trade_date")}) late USING (trade_date)
    """
