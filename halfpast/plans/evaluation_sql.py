"""DuckDB reference queries for :mod:`halfpast.plans.evaluation`, where expressible in SQL."""

from halfpast.plans.inputs_sql import IS_LABELLED, LABELLED_PREDICTIONS, r2_by

WEIGHTED_R2 = r2_by(LABELLED_PREDICTIONS, "run_id")


def _average_rank(name: str) -> str:
    return f"""rank() OVER (PARTITION BY run_id, trade_date ORDER BY {name})
        + (count(*) OVER (PARTITION BY run_id, trade_date, {name}) - 1) / 2"""


DAILY_RANK_CORRELATION = f"""
SELECT run_id, trade_date, count(*) AS n_pairs,
       if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS rank_corr
FROM (SELECT *, {_average_rank("pred")} AS a, {_average_rank("target")} AS b
      FROM ({LABELLED_PREDICTIONS}) WHERE target IS NOT NULL)
GROUP BY ALL
"""

PREDICTION_DECILES = f"""
SELECT run_id, (10 * place // size + 1)::INT AS decile, count(*) AS n_rows,
       sum(sample_weight * pred) / sum(sample_weight) AS mean_pred,
       sum(sample_weight * target) / sum(sample_weight) / 1e4 AS mean_target
FROM (SELECT *, row_number() OVER (w ORDER BY pred, stock_id) - 1 AS place, count(*) OVER w AS size
      FROM ({LABELLED_PREDICTIONS}) WHERE {IS_LABELLED} WINDOW w AS (PARTITION BY run_id, trade_date))
GROUP BY ALL
"""

PREDICTION_BACKTEST = f"""
WITH bets AS (
    SELECT *, dense_rank() OVER (PARTITION BY run_id ORDER BY trade_date) AS day_no,
           if(min(pred) OVER d = max(pred) OVER d, 0, sample_weight * (
               pred - sum(sample_weight * pred) OVER d / sum(sample_weight) OVER d)) AS bet
    FROM ({LABELLED_PREDICTIONS}) WHERE sample_weight > 0 WINDOW d AS (PARTITION BY run_id, trade_date)
), held AS MATERIALIZED (
    SELECT *, if(bet = 0, 0, bet / sum(abs(bet)) OVER (PARTITION BY run_id, day_no)) AS size
    FROM bets
), changes AS (
    SELECT run_id, day_no, sum(abs(coalesce(size, 0) - coalesce(earlier, 0))) AS turnover
    FROM held FULL JOIN (SELECT run_id, day_no + 1 AS day_no, stock_id, size AS earlier FROM held)
    USING (run_id, day_no, stock_id) GROUP BY ALL
), days AS (
    SELECT run_id, trade_date, count(*) AS n_stocks, sum(size * coalesce(target, 0) / 1e4) AS pnl,
           turnover
    FROM held JOIN changes USING (run_id, day_no) GROUP BY ALL
)
SELECT *, greatest(max(cum_pnl) OVER (PARTITION BY run_id ORDER BY trade_date), 0) - cum_pnl
          AS drawdown
FROM (SELECT *, sum(pnl) OVER (PARTITION BY run_id ORDER BY trade_date) AS cum_pnl FROM days)
"""
