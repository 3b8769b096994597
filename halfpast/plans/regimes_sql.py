"""DuckDB equivalents of the :mod:`halfpast.plans.regimes` queries expressible in SQL."""

from halfpast.plans.features_sql import DAILY_LAGS, LIQUIDITY_WEIGHTS
from halfpast.plans.inputs_sql import DATASET
from halfpast.plans.targets_sql import FORWARD_TARGET

MARKET_TERMS = f"""
SELECT stock_id, trade_date, sample_weight, ret_d_1, sample_weight * ret_d_1 AS term
FROM ({LIQUIDITY_WEIGHTS}) LEFT JOIN ({DAILY_LAGS}) USING (stock_id, trade_date)
"""

MARKET_RETURN = f"""
SELECT trade_date, coalesce(sum(term), 0) AS market_ret, count(term) AS n_terms
FROM ({MARKET_TERMS}) GROUP BY ALL
"""


def normal_log_density(
    mean: str = "state_mean", variance: str = "state_variance"
) -> str:
    """Build a SQL expression for the log density of a normal distribution at ``x``."""
    return f"-((x - {mean}) ** 2 / ({variance}) + ln(2 * pi() * {variance})) / 2"


def viterbi_paths(
    observations_sql: str, log_density: str = normal_log_density()
) -> str:
    """Build SQL to Viterbi-decode ``(series, trade_date, x)`` rows.

    Each recursive step keeps the full highest-scoring path into each state.
    """
    return f"""
    WITH RECURSIVE steps AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY series ORDER BY trade_date) AS step
        FROM ({observations_sql})
    ), densities AS MATERIALIZED (
        SELECT series, step, model_id, state_no, start_prob, {log_density} AS fit
        FROM steps, regime_models
    ), best AS (
        SELECT series, model_id, step, state_no, fit + ln(nullif(start_prob, 0)) AS score,
               [state_no] AS path
        FROM densities WHERE step = 1 AND start_prob > 0
        UNION ALL
        SELECT d.series, d.model_id, d.step, d.state_no,
               b.score + ln(nullif(m.trans[d.state_no + 1], 0)) + d.fit AS reached,
               list_append(b.path, d.state_no)
        FROM best b
        JOIN regime_models m ON m.model_id = b.model_id AND m.state_no = b.state_no
        JOIN densities d ON d.series = b.series AND d.model_id = b.model_id AND d.step = b.step + 1
        WHERE m.trans[d.state_no + 1] > 0
        QUALIFY row_number() OVER (PARTITION BY d.series, d.model_id, d.state_no
                                   ORDER BY reached DESC, b.state_no) = 1
    ), winners AS (
        SELECT series, model_id, first(path ORDER BY step DESC, score DESC, state_no) AS path
        FROM best GROUP BY ALL
    )
    SELECT series, model_id, trade_date, path[step] AS state_no
    FROM winners JOIN steps USING (series)
    """


def majority_vote(paths_sql: str) -> str:
    return f"""
    SELECT series, trade_date, state_no, count(*)::INT AS n_votes,
           (sum(count(*)) OVER (PARTITION BY series, trade_date))::INT AS n_models
    FROM ({paths_sql}) GROUP BY series, trade_date, state_no
    QUALIFY row_number() OVER (PARTITION BY series, trade_date ORDER BY n_votes DESC, state_no) = 1
    """


MARKET_SERIES = (
    f"SELECT 0 AS series, trade_date, market_ret AS x FROM ({MARKET_RETURN})"
)

_MARKET_PATHS = viterbi_paths(MARKET_SERIES)
_STOCK_PATHS = viterbi_paths(
    f"SELECT stock_id AS series, trade_date, target / 1e4 AS x FROM ({DATASET}) WHERE x IS NOT NULL"
)

DECODE_REGIMES = f"SELECT model_id, trade_date, state_no FROM ({_MARKET_PATHS})"

REGIME_VOTE = f"""
SELECT trade_date, state_no AS market_regime, n_votes, n_models FROM ({majority_vote(_MARKET_PATHS)})
"""

STOCK_REGIME_PATHS = f"""
SELECT series AS stock_id, trade_date, state_no AS stock_regime, n_votes
FROM ({majority_vote(_STOCK_PATHS)})
"""

REGIME_SPELLS = f"""
SELECT min(trade_date) AS first_date, max(trade_date) AS last_date, market_regime,
       count(DISTINCT trade_date) AS n_days, count(target) AS n_targets,
       avg(target) AS mean_target, stddev_samp(target) AS std_target
FROM (SELECT *, row_number() OVER (ORDER BY trade_date)
                - row_number() OVER (PARTITION BY market_regime ORDER BY trade_date) AS spell
      FROM ({REGIME_VOTE}))
LEFT JOIN ({FORWARD_TARGET}) USING (trade_date) GROUP BY market_regime, spell
"""
