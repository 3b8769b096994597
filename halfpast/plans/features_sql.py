"""DuckDB reference queries for :mod:`halfpast.plans.features`."""

from halfpast.plans.feed_sql import (
    BARS_WITH_PREVIOUS,
    DAILY_FIRST,
    DAY_TOTALS,
    QUARTER_END,
)
from halfpast.plans.targets_sql import BAR_RETURN, FORWARD_TARGET
from halfpast.settings import LagLayout

BAR_INCREMENTS = f"""
SELECT stock_id, trade_date, ts, {BAR_RETURN} AS bar_ret,
       cum_volume - coalesce(earlier_volume, 0) AS bar_volume
FROM ({BARS_WITH_PREVIOUS})
"""


def _intraday_lags(n_lags: int) -> str:
    lag_exprs = ", ".join(
        f"lag(bar_{measure}, {k - 1}) OVER w AS {measure}_t_{k}"
        for measure in ("ret", "volume")
        for k in range(n_lags, 0, -1)
    )
    return f"""
    SELECT * EXCLUDE (ts)
    FROM (SELECT stock_id, trade_date, ts, {lag_exprs} FROM ({BAR_INCREMENTS})
          WINDOW w AS (PARTITION BY stock_id ORDER BY ts))
    WHERE ts::TIME = TIME '15:30:00'
    """


def _daily_lags(n_lags: int) -> str:
    lag_exprs = ", ".join(
        f"lag(previous, {k - 1}) OVER w AS ret_d_{k}" for k in range(n_lags, 0, -1)
    )
    return f"""
    SELECT stock_id, trade_date, {lag_exprs}
    FROM (SELECT *, lag(target) OVER (PARTITION BY stock_id ORDER BY trade_date) AS previous
          FROM ({FORWARD_TARGET}))
    WHERE previous IS NOT NULL WINDOW w AS (PARTITION BY stock_id ORDER BY trade_date)
    """


INTRADAY_LAGS = _intraday_lags(26)

DAILY_LAGS = _daily_lags(20)

_ROLLING_LAG_BLOCKS = LagLayout(daily=5, intraday=40).blocks

ROLLING_FEATURES = f"""
SELECT stock_id, trade_date,
       {", ".join(f"[{', '.join(names)}] AS {block}" for block, names in _ROLLING_LAG_BLOCKS.items())}
FROM ({_daily_lags(5)}) FULL JOIN ({_intraday_lags(40)}) USING (stock_id, trade_date)
"""

LIQUIDITY_WEIGHTS = f"""
SELECT stock_id, trade_date,
       size / nullif(sum(size) OVER (PARTITION BY trade_date), 0) AS sample_weight
FROM (SELECT stock_id, trade_date, CASE WHEN mdv_63 >= 0 THEN sqrt(mdv_63) END AS size
      FROM ({DAY_TOTALS}) LEFT JOIN ({DAILY_FIRST}) USING (stock_id, trade_date))
"""

TRAILING_MEDIAN_VOLUME = f"""
SELECT stock_id, trade_date, day_volume, count(day_volume) OVER w AS n_days,
       median(day_volume) OVER w AS median_volume,
       mdv_63 / nullif(median_volume, 0) AS vendor_ratio
FROM ({DAY_TOTALS}) LEFT JOIN ({DAILY_FIRST}) USING (stock_id, trade_date)
WINDOW w AS (PARTITION BY stock_id ORDER BY trade_date ROWS BETWEEN 63 PRECEDING AND 1 PRECEDING)
"""

INTRADAY_PROFILE = f"""
SELECT slot_minute, n_bars, volume, volume / nullif(sum(volume) OVER (), 0) AS volume_share,
       mean_abs_ret
FROM (SELECT date_diff('minute', trade_date::TIMESTAMP, {QUARTER_END})::INT AS slot_minute,
             count(*) AS n_bars, coalesce(sum(bar_volume), 0) AS volume,
             avg(abs(bar_ret)) AS mean_abs_ret
      FROM ({BAR_INCREMENTS}) GROUP BY 1)
"""
