"""DuckDB SQL equivalents of the queries in :mod:`halfpast.plans.targets`."""

from halfpast.plans.feed_sql import (
    BARS_WITH_PREVIOUS,
    CLEAN_BARS,
    DAILY_FIRST,
    DAY_TOTALS,
)
from halfpast.plans.inputs_sql import FILE_DATE

BAR_RETURN = """if(earlier_ret IS NULL, cum_ret,
    (1 + coalesce(cum_ret, earlier_ret)) / nullif(1 + earlier_ret, 0) - 1)"""


def _session_marks(cutoff: str) -> str:
    return f"""
    SELECT stock_id, trade_date,
           arg_max(cum_ret, ts) FILTER (early) AS at_cutoff,
           arg_max(cum_ret, ts) FILTER (NOT early) AS at_close,
           bool_or(early) AS has_early, bool_or(NOT early) AS has_late
    FROM (SELECT *, ts::TIME <= TIME '{cutoff}' AS early FROM ({CLEAN_BARS})) GROUP BY ALL
    """


def _forward_return(cutoff: str) -> str:
    return f"""
    SELECT stock_id, trade_date,
           (1 + coalesce(at_close, at_cutoff)) / nullif(1 + at_cutoff, 0) - 1 AS close_ret,
           next_cutoff, (1 + close_ret) * (1 + next_cutoff) - 1 AS fwd
    FROM (SELECT *, lead(at_cutoff) OVER (PARTITION BY stock_id ORDER BY trade_date) AS next_cutoff
          FROM ({_session_marks(cutoff)}) WHERE has_early)
    WHERE has_late AND at_cutoff IS NOT NULL
    """


SESSION_MARKS = _session_marks("15:30:00")

FORWARD_RETURN = _forward_return("15:30:00")

CUTOFF_SWEEP = " UNION ALL ".join(
    f"SELECT '{cutoff}' AS cutoff, * FROM ({_forward_return(cutoff)})"
    for cutoff in ("10:30:00", "12:30:00", "14:30:00", "15:30:00")
)

SCALED_RETURN = f"""
SELECT stock_id, trade_date, fwd / nullif(est_vol, 0) AS scaled
FROM ({FORWARD_RETURN}) LEFT JOIN ({DAILY_FIRST}) USING (stock_id, trade_date)
"""

_CLIP_EXPRESSION = """CASE WHEN scaled < lower_bound THEN lower_bound
    WHEN scaled > upper_bound THEN upper_bound ELSE scaled END"""


def _with_clip_bounds(window_spec: str) -> str:
    return f"""
    SELECT *, quantile_cont(scaled, 0.01::DOUBLE) OVER w AS lower_bound,
           quantile_cont(scaled, 0.99::DOUBLE) OVER w AS upper_bound
    FROM ({SCALED_RETURN}) WINDOW w AS ({window_spec})
    """


FORWARD_TARGET = f"SELECT stock_id, trade_date, scaled, {_CLIP_EXPRESSION} AS target FROM ({_with_clip_bounds('')})"

TARGET_EXPANDING_CLIP = f"""
SELECT *, {_CLIP_EXPRESSION} AS target
FROM ({_with_clip_bounds("ORDER BY trade_date GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")})
"""

_AS_OF_EACH_DATE = f"""
SELECT * REPLACE (as_of_date || nullif(stock_id, '') AS stock_id)
FROM main.{{table}} JOIN dates ON {FILE_DATE} <= as_of_date
"""

CLIP_BOUNDS_BY_DATE = f"""
WITH dates AS MATERIALIZED (
    SELECT as_of_date, lead(as_of_date) OVER (ORDER BY as_of_date) AS next_date
    FROM (SELECT {FILE_DATE} AS as_of_date FROM main.intraday_bars
          UNION SELECT {FILE_DATE} FROM main.daily_attrs)
), intraday_bars AS ({_AS_OF_EACH_DATE.format(table="intraday_bars")}
), daily_attrs AS ({_AS_OF_EACH_DATE.format(table="daily_attrs")}
), known AS MATERIALIZED (
    SELECT stock_id[:10]::DATE AS as_of_date, stock_id[11:] AS stock, trade_date, scaled
    FROM ({SCALED_RETURN}) WHERE scaled IS NOT NULL
), earlier AS (
    SELECT next_date AS as_of_date, stock, trade_date, scaled AS was
    FROM known JOIN dates USING (as_of_date)
)
SELECT as_of_date, count(scaled) AS n_values, count(scaled) FILTER (was IS NULL) AS n_added,
       count(*) FILTER (abs(scaled - was) > 1e-9) AS n_revised,
       count(was) FILTER (scaled IS NULL) AS n_withdrawn,
       quantile_cont(scaled, 0.01::DOUBLE) AS lower_bound,
       quantile_cont(scaled, 0.99::DOUBLE) AS upper_bound
FROM dates
LEFT JOIN (FROM known FULL JOIN earlier USING (as_of_date, stock, trade_date)) USING (as_of_date)
GROUP BY ALL
"""

COMPOUND_RETURNS = f"""
SELECT stock_id, date_trunc('month', trade_date)::DATE AS month_start, count(day_ret) AS n_days,
       product(1 + day_ret) - 1 AS month_ret
FROM ({DAY_TOTALS}) GROUP BY ALL
"""

MULTI_HORIZON_RETURNS = f"""
WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY trade_date) AS day_no
    FROM ({SESSION_MARKS}) WHERE has_early
), starts AS (
    SELECT stock_id, trade_date, day_no, close_ret, unnest([1, 5, 10]) AS horizon
    FROM ({FORWARD_RETURN}) JOIN days USING (stock_id, trade_date)
), legs AS (
    SELECT s.*, if(d.day_no = s.day_no + horizon, at_cutoff, coalesce(at_close, at_cutoff)) AS leg
    FROM starts s LEFT JOIN days d
      ON d.stock_id = s.stock_id AND d.day_no BETWEEN s.day_no + 1 AND s.day_no + horizon
)
SELECT stock_id, trade_date, horizon,
       if(count(leg) = horizon, (1 + close_ret) * product(1 + leg) - 1, NULL) AS fwd
FROM legs GROUP BY stock_id, trade_date, horizon, close_ret
"""

REALIZED_VOLATILITY = f"""
SELECT stock_id, trade_date, n_returns, realized_vol, est_vol,
       realized_vol / nullif(est_vol, 0) AS vol_ratio
FROM (SELECT stock_id, trade_date, count({BAR_RETURN}) AS n_returns,
             sqrt(sum({BAR_RETURN} ** 2)) AS realized_vol
      FROM ({BARS_WITH_PREVIOUS}) GROUP BY ALL)
LEFT JOIN ({DAILY_FIRST}) USING (stock_id, trade_date)
"""

EWMA_VOLATILITY = f"""
WITH days AS (
    SELECT *, count(day_ret) OVER (PARTITION BY stock_id ORDER BY trade_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_before
    FROM ({DAY_TOTALS})
), estimates AS (
    SELECT d.stock_id, d.trade_date,
           sqrt(sum(if(e.n_before = 0, 1, 0.06)::DOUBLE * e.day_ret ** 2
                    * 0.94::DOUBLE ** (d.n_before - e.n_before - 1))) AS ewma_vol
    FROM days d LEFT JOIN days e ON e.stock_id = d.stock_id AND e.trade_date < d.trade_date
    GROUP BY ALL
)
SELECT stock_id, trade_date, ewma_vol, if(est_vol > 0, est_vol, ewma_vol) AS filled_vol
FROM estimates LEFT JOIN ({DAILY_FIRST}) USING (stock_id, trade_date)
"""
