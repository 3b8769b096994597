"""DuckDB SQL equivalents of the queries in :mod:`halfpast.plans.jobs`."""

from halfpast.plans.features_sql import DAILY_LAGS, INTRADAY_LAGS, LIQUIDITY_WEIGHTS
from halfpast.plans.inputs_sql import DATASET, FILE_DATE, LAG_ARRAYS, with_feed_filter
from halfpast.plans.regimes_sql import REGIME_VOTE
from halfpast.plans.scoring_sql import score_rows
from halfpast.plans.targets_sql import FORWARD_TARGET
from halfpast.settings import LAGS

UNSCALED_DATASET = f"""
SELECT stock_id, trade_date, {", ".join(LAGS.features)}, sample_weight, target
FROM (FROM ({DAILY_LAGS}) FULL JOIN ({INTRADAY_LAGS}) USING (stock_id, trade_date))
JOIN ({FORWARD_TARGET}) USING (stock_id, trade_date)
JOIN ({LIQUIDITY_WEIGHTS}) USING (stock_id, trade_date)
JOIN ({REGIME_VOTE}) USING (trade_date)
"""

BUILT_DATASET = f"""
SELECT * REPLACE ({", ".join(f"{name} * 1e4 AS {name}" for name in [*LAGS.returns, "target"])})
FROM ({UNSCALED_DATASET})
"""

_OUTPUT_COLUMNS = (
    f"stock_id, trade_date, {LAG_ARRAYS}, market_regime, sample_weight, target"
)

DATASET_JOB = f"SELECT {_OUTPUT_COLUMNS} FROM ({BUILT_DATASET})"

_RERUN_DAYS = "BETWEEN DATE '2024-02-01' AND DATE '2024-02-14'"

DATASET_RANGE_RERUN = f"""
WITH rebuilt AS MATERIALIZED (
    FROM ({with_feed_filter(DATASET_JOB, f"{FILE_DATE} {_RERUN_DAYS}")}) WHERE trade_date {_RERUN_DAYS}
)
FROM rebuilt UNION ALL FROM ({DATASET_JOB}) ANTI JOIN rebuilt USING (trade_date)
"""

DAILY_DATASET_STATS = f"""
SELECT trade_date, count(*) AS n_rows, count(target) AS n_targets, sum(sample_weight) AS weight_sum,
       avg(target) AS mean_target, market_regime
FROM ({BUILT_DATASET}) GROUP BY ALL
"""

READ_STORED_DATASET = f"""
SELECT {_OUTPUT_COLUMNS} FROM ({DATASET}) WHERE trade_date BETWEEN DATE '2023-11-01' AND DATE '2023-11-30'
"""

RAW_TO_PREDICTIONS = f"""
SELECT trade_date, '15:30:00' AS pred_time, stock_id, pred, target / 1e4 AS target
FROM ({score_rows(BUILT_DATASET)})
"""

DEEP_NOVEMBER_PREDICTIONS = f"""
SELECT trade_date, '15:30:00' AS pred_time, stock_id, pred
FROM ({score_rows(DATASET, "model_name = 'deep'")})
WHERE trade_date BETWEEN DATE '2023-11-01' AND DATE '2023-11-30'
"""

EXPORTED_RECORDS = f"""
SELECT trade_date || '.csv' AS file_name,
       row_number() OVER (PARTITION BY trade_date ORDER BY stock_id) AS row_no, {_OUTPUT_COLUMNS}
FROM ({DATASET})
"""


def _dataset_as_of(as_of_date: str) -> str:
    snapshot_sql = with_feed_filter(DATASET_JOB, f"{FILE_DATE} <= DATE '{as_of_date}'")
    return f"FROM ({snapshot_sql}) WHERE trade_date <= DATE '{as_of_date}'"


def appended_dataset(initial_end_date: str, *append_dates: str) -> str:
    """Build SQL for an initial dataset followed by one incremental append per date."""
    dataset_sql = _dataset_as_of(initial_end_date)
    for day in append_dates:
        dataset_sql = f"""
        SELECT unnest(if(kept IS NULL, fresh, struct_update(
                   kept, target := coalesce(kept.target, fresh.target))))
        FROM (SELECT earlier AS kept FROM ({dataset_sql}) earlier)
        FULL JOIN (SELECT latest AS fresh FROM ({_dataset_as_of(day)}) latest)
        ON kept.stock_id = fresh.stock_id AND kept.trade_date = fresh.trade_date
        WHERE kept IS NOT NULL OR fresh.trade_date = DATE '{day}'
        """
    return dataset_sql


APPENDED_DATASET = appended_dataset("2024-02-27", "2024-02-28", "2024-02-29")


def _differs(column: str, tolerance: str = "1e-6") -> str:
    return f"coalesce(abs(a.{column} - b.{column}) > {tolerance}, a.{column} IS DISTINCT FROM b.{column})"


_DIFF_EXPRESSIONS = {
    **{
        f"n_{block}": f"""
            len([i FOR i IN range(1, {len(names) + 1}) IF {_differs(block + "[i]")}])::INT"""
        for block, names in LAGS.blocks.items()
    },
    "regime_changed": _differs("market_regime"),
    "weight_changed": _differs(
        "sample_weight", "1e-9 * greatest(a.sample_weight, b.sample_weight)"
    ),
    "target_changed": _differs("target"),
}

DATASET_REVISION_DIFF = f"""
SELECT stock_id, trade_date,
       coalesce(one_sided, if({" OR ".join(_DIFF_EXPRESSIONS)}, 'changed', 'same')) AS outcome,
       {", ".join(f"if(one_sided IS NULL, {name}, NULL) AS {name}" for name in _DIFF_EXPRESSIONS)}
FROM (SELECT stock_id, trade_date,
             CASE WHEN a.ret_d IS NULL THEN 'added'
                  WHEN b.ret_d IS NULL THEN 'removed' END AS one_sided,
             {", ".join(f"{diff_expr} AS {name}" for name, diff_expr in _DIFF_EXPRESSIONS.items())}
      FROM ({_dataset_as_of("2024-02-08")}) a
      FULL JOIN ({DATASET_JOB}) b USING (stock_id, trade_date))
"""

DATASET_AUDIT = f"""
WITH typed AS MATERIALIZED ({DATASET}),
regimes AS (
    SELECT trade_date, first(market_regime ORDER BY n DESC, market_regime) AS day_regime
    FROM (SELECT trade_date, market_regime, count(*) AS n FROM typed
          WHERE market_regime IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), lagged AS (
    SELECT *, [{", ".join(reversed(LAGS.blocks["ret_d"]))}] AS stored,
           if(lag(target) OVER earlier IS NULL, [],
              list_reverse(list(target) FILTER (target IS NOT NULL) OVER earlier)[:20]) AS expected,
           sum(sample_weight) OVER (PARTITION BY trade_date) AS day_weight
    FROM typed WINDOW earlier AS (PARTITION BY stock_id ORDER BY trade_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT stock_id, trade_date, len(expected)::INT AS n_expected,
       len([k FOR k IN range(1, len(expected) + 1) IF stored[k] IS NULL])::INT AS n_lost,
       len([k FOR k IN range(1, 21) IF abs(stored[k] - expected[k]) > 1e-6])::INT AS n_different,
       day_regime, coalesce(market_regime = day_regime, false) AS regime_ok,
       NOT coalesce(sample_weight < 0 OR day_weight > 1.000001, false) AS weight_ok
FROM lagged LEFT JOIN regimes USING (trade_date)
"""
