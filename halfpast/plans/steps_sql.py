"""DuckDB SQL equivalents of the queries in :mod:`halfpast.plans.steps`."""

from halfpast.plans.features_sql import BAR_INCREMENTS, DAILY_LAGS, INTRADAY_LAGS
from halfpast.plans.feed_sql import (
    BARS_WITH_PREVIOUS,
    CLEAN_BARS,
    DAILY_FIRST,
    QUARTER_END,
)
from halfpast.plans.inputs_sql import (
    VALID_DAILY_ROWS,
    DATASET,
    IN_TRAIN_PERIOD,
    FILE_DATE,
    REGIME_NUMBER,
    VALID_BARS,
    unpivot_dataset,
)
from halfpast.plans.regimes_sql import DECODE_REGIMES, MARKET_TERMS, REGIME_VOTE
from halfpast.plans.scaling_sql import (
    STANDARDIZED_TARGETS,
    unpivot_period,
    moments,
    standardized,
)
from halfpast.plans.scoring_sql import ALL_SCORES, score_rows
from halfpast.plans.targets_sql import (
    FORWARD_RETURN,
    FORWARD_TARGET,
    SCALED_RETURN,
    SESSION_MARKS,
)
from halfpast.settings import LAGS

_KEY = "stock_id, trade_date"
_ARRAYS = {
    block: f"[{', '.join(columns)}] AS {block}"
    for block, columns in LAGS.blocks.items()
}

BAR_FILE_ROWS = """
SELECT trade_date, nullif(bar_time, '') AS bar_time, nullif(stock_id, '') AS stock_id, cum_ret,
       cum_volume, nullif(remark, '') AS remark, file_name
FROM intraday_bars
"""

DAILY_FILE_ROWS = """
SELECT trade_date, nullif(stock_id, '') AS stock_id, est_vol, mdv_63, nullif(venue, '') AS venue,
       nullif(remark, '') AS remark, file_name
FROM daily_attrs
"""

FEBRUARY_FILE_ROWS = f"{DAILY_FILE_ROWS} WHERE {FILE_DATE} >= DATE '2024-02-01'"

FILE_DATES = f"""
SELECT file_name, {FILE_DATE} AS file_date
FROM (SELECT file_name FROM intraday_bars UNION SELECT file_name FROM daily_attrs
      UNION SELECT file_name FROM stored_features)
"""

ROWS_PER_DAY = "SELECT trade_date, count(*) AS n_rows FROM stored_features GROUP BY ALL"

TIMESTAMPS = f"SELECT {_KEY}, ts, file_name FROM ({VALID_BARS})"

CALENDAR_PARTS = f"""
SELECT {_KEY}, ts, {QUARTER_END} AS slot_ts, ts::TIME = TIME '15:30:00' AS is_at_cutoff
FROM ({VALID_BARS})
"""

KEYS_AND_MEASURES = f"SELECT * EXCLUDE (file_name) FROM ({VALID_BARS})"

FEED_UNION = f"({VALID_BARS}) UNION ALL BY NAME ({VALID_DAILY_ROWS})"

RAW_PANEL = f"""
SELECT {_KEY}, ts, cum_ret, cum_volume, est_vol, mdv_63, venue
FROM ({VALID_BARS}) LEFT JOIN ({VALID_DAILY_ROWS}) USING ({_KEY})
"""

TRADING_DAYS = f"SELECT DISTINCT trade_date FROM ({VALID_BARS})"

FLAGGED_BARS = f"SELECT *, ts::TIME > TIME '15:30:00' AS is_late FROM ({CLEAN_BARS})"

CUTOFF_BARS = (
    f"SELECT * EXCLUDE (ts) FROM ({CLEAN_BARS}) WHERE ts::TIME = TIME '15:30:00'"
)

FILLED_BARS = f"""
SELECT {_KEY}, ts, coalesce(cum_ret, earlier_ret) AS cum_ret,
       coalesce(cum_volume, earlier_volume) AS cum_volume
FROM ({BARS_WITH_PREVIOUS})
"""

_WITH_INCREMENTS = f"({CLEAN_BARS}) JOIN ({BAR_INCREMENTS}) USING ({_KEY}, ts)"

BAR_RETURNS = f"SELECT {_KEY}, ts, cum_ret, bar_ret FROM {_WITH_INCREMENTS}"

BAR_VOLUMES = f"SELECT {_KEY}, ts, cum_volume, bar_volume FROM {_WITH_INCREMENTS}"

CLOSING_RETURN = f"""
SELECT {_KEY}, at_cutoff, at_close, close_ret
FROM ({FORWARD_RETURN}) JOIN ({SESSION_MARKS}) USING ({_KEY})
"""

NEXT_CUTOFF_RETURN = f"""
SELECT {_KEY}, at_cutoff,
       lead(at_cutoff) OVER (PARTITION BY stock_id ORDER BY trade_date) AS next_cutoff
FROM ({SESSION_MARKS}) WHERE has_early
"""

RETURN_LEGS = f"SELECT * EXCLUDE (fwd) FROM ({FORWARD_RETURN})"

RETURN_AND_VOLATILITY = f"""
SELECT {_KEY}, fwd, est_vol FROM ({FORWARD_RETURN}) LEFT JOIN ({DAILY_FIRST}) USING ({_KEY})
"""

_QUANTILE_LEVELS = "[0.01, 0.25, 0.5, 0.75, 0.99]::DOUBLE[]"

SCALED_QUANTILES = f"""
SELECT unnest({_QUANTILE_LEVELS}) AS share, unnest(quantile_cont(scaled, {_QUANTILE_LEVELS})) AS scaled
FROM ({SCALED_RETURN})
"""

WINSORIZED_RETURN = f"""
SELECT {_KEY}, fwd,
       CASE WHEN fwd < ends[1] THEN ends[1] WHEN fwd > ends[2] THEN ends[2] ELSE fwd END AS target
FROM (SELECT *, quantile_cont(fwd, [0.05, 0.95]::DOUBLE[]) OVER () AS ends FROM ({FORWARD_RETURN}))
"""

NON_NULL_TARGETS = (
    f"SELECT {_KEY}, target FROM ({FORWARD_TARGET}) WHERE target IS NOT NULL"
)

LAGGED_TARGET = f"SELECT {_KEY}, ret_d_1 FROM ({DAILY_LAGS})"

DAILY_LAG_MATRIX = f"SELECT {_KEY}, {_ARRAYS['ret_d']} FROM ({DAILY_LAGS})"

INTRADAY_LAG_MATRIX = f"""
SELECT {_KEY}, {_ARRAYS["ret_t"]}, {_ARRAYS["volume_t"]} FROM ({INTRADAY_LAGS})
"""

FEATURE_BLOCKS = f"FROM ({DAILY_LAGS}) FULL JOIN ({INTRADAY_LAGS}) USING ({_KEY})"

SQRT_LIQUIDITY = f"""
SELECT {_KEY}, mdv_63, CASE WHEN mdv_63 >= 0 THEN sqrt(mdv_63) END AS size FROM ({DAILY_FIRST})
"""

ENSEMBLE_VOTES = f"""
SELECT trade_date, list(state_no ORDER BY model_id) AS ballots, market_regime
FROM ({DECODE_REGIMES}) JOIN ({REGIME_VOTE}) USING (trade_date) GROUP BY ALL
"""

STOCK_DAY_REGIMES = f"""
SELECT DISTINCT {_KEY}, market_regime FROM ({VALID_BARS}) JOIN ({REGIME_VOTE}) USING (trade_date)
"""

DAY_LEVEL_DATASET = f"""
SELECT {_KEY}, ret_d_1, market_regime, sample_weight, target
FROM ({FORWARD_TARGET}) JOIN ({MARKET_TERMS}) USING ({_KEY}) JOIN ({REGIME_VOTE}) USING (trade_date)
"""

TARGETS_IN_BPS = f"""
SELECT {_KEY}, ret_d_1 * 1e4 AS ret_d_1, sample_weight, target * 1e4 AS target
FROM ({FORWARD_TARGET}) JOIN ({MARKET_TERMS}) USING ({_KEY})
"""

REGIME_NUMBERS = (
    f"SELECT {_KEY}, market_regime, {REGIME_NUMBER} AS regime_no FROM stored_features"
)

DATASET_PARTS = f"""
SELECT unnest(['features', 'target', 'weight']) AS part, {_KEY},
       unnest([[{", ".join(LAGS.features)}], [target], [sample_weight]]) AS numbers
FROM ({DATASET})
"""

MODEL_SCORES = f"SELECT {_KEY}, model_name, score FROM ({ALL_SCORES})"

PREDICTED_AND_ACTUAL = (
    f"SELECT {_KEY}, pred, target / 1e4 AS target FROM ({score_rows(DATASET)})"
)

_TRAIN_TARGETS = unpivot_period(["target"], IN_TRAIN_PERIOD)

STOCK_MOMENTS = f"SELECT * EXCLUDE (name) FROM ({moments(_TRAIN_TARGETS)})"

FALLBACK_MOMENTS = f"""
SELECT count(*) AS n_values, avg(mean_value) AS mean_value, avg(std_value) AS std_value
FROM ({STOCK_MOMENTS})
"""

APPLIED_MOMENTS = (
    f"SELECT {_KEY}, seen, mean_value, std_value FROM ({STANDARDIZED_TARGETS})"
)

IN_SAMPLE_Z = f"""
SELECT {_KEY}, value AS target, z AS z_target, basis AS basis_target
FROM ({standardized(unpivot_dataset(["target"]), unpivot_dataset(["target"]))})
"""

_TEST_LAGS = unpivot_period(["ret_d_1"], f"NOT {IN_TRAIN_PERIOD}")

PREVIOUS_TARGET_Z = f"""
SELECT {_KEY}, value AS ret_d_1, z, basis
FROM ({standardized(_TRAIN_TARGETS, f"SELECT * REPLACE ('target' AS name) {_TEST_LAGS}")})
"""
