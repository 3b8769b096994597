"""DuckDB reference queries for :mod:`halfpast.plans.feed`."""

from halfpast.plans.inputs_sql import (
    VALID_DAILY_ROWS,
    FILE_DATE,
    VALID_BARS,
    IS_VALID_BAR,
    IS_VALID_KEY,
)

QUARTER_END = "make_timestamp((epoch_us(ts) + 899999999) // 900000000 * 900000000)"

_DATE_RANGE_FILTER = f"{FILE_DATE} BETWEEN DATE '2024-01-08' AND DATE '2024-02-23'"

LOAD_PANEL = f"""
SELECT stock_id, trade_date, ts, cum_ret, cum_volume, est_vol, mdv_63, venue
FROM (FROM ({VALID_BARS}) WHERE {_DATE_RANGE_FILTER})
LEFT JOIN (FROM ({VALID_DAILY_ROWS}) WHERE {_DATE_RANGE_FILTER}) USING (stock_id, trade_date)
"""


def _aggregate_in_file_order(agg_func: str, *columns: str) -> str:
    return ", ".join(
        f"{agg_func}({column} ORDER BY file_name, {column}) FILTER ({column} IS NOT NULL) AS {column}"
        for column in columns
    )


def _clean_bars(condition: str) -> str:
    return f"""
    SELECT stock_id, trade_date, ts, {_aggregate_in_file_order("last", "cum_ret", "cum_volume")}
    FROM ({VALID_BARS}) WHERE {condition} GROUP BY stock_id, trade_date, ts
    """


CLEAN_BARS = _clean_bars("true")

DAILY_FIRST = f"""
SELECT stock_id, trade_date, {_aggregate_in_file_order("first", "est_vol", "mdv_63")}
FROM ({VALID_DAILY_ROWS}) GROUP BY stock_id, trade_date
"""

BARS_WITH_PREVIOUS = f"""
SELECT *, last_value(cum_ret IGNORE NULLS) OVER w AS earlier_ret,
       last_value(cum_volume IGNORE NULLS) OVER w AS earlier_volume
FROM ({CLEAN_BARS})
WINDOW w AS (PARTITION BY stock_id, trade_date ORDER BY ts
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

DAY_TOTALS = f"""
SELECT stock_id, trade_date, arg_max(cum_ret, ts) AS day_ret, arg_max(cum_volume, ts) AS day_volume
FROM ({CLEAN_BARS}) GROUP BY ALL
"""

BAR_STORE_UPSERT = f"""
SELECT now.*, CASE WHEN loaded.ts IS NULL THEN 'inserted'
                   WHEN now.cum_ret IS DISTINCT FROM loaded.cum_ret
                     OR now.cum_volume IS DISTINCT FROM loaded.cum_volume THEN 'updated'
                   ELSE 'kept' END AS outcome
FROM ({CLEAN_BARS}) now LEFT JOIN ({_clean_bars("file_name < '20240201.csv'")}) loaded
  ON now.stock_id = loaded.stock_id AND now.ts = loaded.ts
"""

RAW_FILE_AUDIT = f"""
WITH delivered AS (
    SELECT 'intraday' AS feed, file_name, stock_id, trade_date, TRY_CAST(bar_time AS TIME) AS clock,
           {IS_VALID_BAR} AS usable, isfinite(cum_ret) AND isfinite(cum_volume) AS whole
    FROM intraday_bars
    UNION ALL
    SELECT 'daily', file_name, stock_id, trade_date, TIME '00:00:00',
           {IS_VALID_KEY}, isfinite(est_vol) AND isfinite(mdv_63)
    FROM daily_attrs
)
SELECT feed, file_name, {FILE_DATE} AS file_date, count(*) AS n_rows,
       count(*) FILTER (NOT usable) AS n_unusable,
       count(*) FILTER (usable AND trade_date < {FILE_DATE}) AS n_late,
       count(*) FILTER (usable AND whole IS NOT TRUE) AS n_incomplete,
       count(*) FILTER (usable)
         - count(DISTINCT (stock_id, trade_date, clock)) FILTER (usable) AS n_repeated
FROM delivered GROUP BY feed, file_name
"""

PANEL_COVERAGE = f"""
SELECT trade_date, count(ts) AS n_bars, count(DISTINCT b.stock_id) AS n_stocks,
       count(DISTINCT b.stock_id) FILTER (ts::TIME = TIME '15:30:00') AS n_at_cutoff,
       count(DISTINCT b.stock_id) FILTER (ts::TIME > TIME '15:30:00') AS n_after_cutoff,
       count(DISTINCT b.stock_id) FILTER (d.stock_id IS NULL) AS n_without_daily,
       count(*) FILTER (ts IS NULL) AS n_daily_only, max(ts) AS last_ts
FROM ({CLEAN_BARS}) b FULL JOIN ({DAILY_FIRST}) d USING (stock_id, trade_date) GROUP BY 1
"""

CUMULATIVE_ANOMALIES = f"""
WITH bars AS ({BARS_WITH_PREVIOUS})
SELECT stock_id, trade_date, ts, 'volume_fell' AS problem, cum_volume AS observed,
       earlier_volume AS earlier
FROM bars WHERE cum_volume < coalesce(earlier_volume, 0)
UNION ALL
SELECT stock_id, trade_date, ts, 'total_loss', cum_ret, earlier_ret FROM bars WHERE cum_ret <= -1
"""

MISSING_BAR_RUNS = f"""
WITH bars AS ({CLEAN_BARS}),
slots AS (
    SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY ts) AS slot_no
    FROM (SELECT DISTINCT trade_date, ts FROM bars
          WHERE ts = {QUARTER_END} AND ts::TIME BETWEEN TIME '09:45:00' AND TIME '16:00:00')
), missing AS (
    SELECT *, slot_no - row_number() OVER (PARTITION BY stock_id, trade_date ORDER BY ts) AS run
    FROM (SELECT DISTINCT stock_id, trade_date FROM bars) JOIN slots USING (trade_date)
    ANTI JOIN bars USING (stock_id, ts)
)
SELECT stock_id, trade_date, min(ts) AS first_ts, max(ts) AS last_ts, count(*)::INT AS n_slots
FROM missing GROUP BY stock_id, trade_date, run
"""

UNIVERSE_TURNOVER = f"""
WITH present AS (
    SELECT *, dense_rank() OVER (ORDER BY trade_date) AS day_no,
           min(trade_date) OVER (PARTITION BY stock_id) AS first_day
    FROM (SELECT DISTINCT stock_id, trade_date FROM ({VALID_BARS}))
), day_before AS (SELECT stock_id, day_no + 1 AS day_no, true AS was_there FROM present)
SELECT max(trade_date) AS trade_date, count(present.trade_date) AS n_stocks,
       count(*) FILTER (present.trade_date = first_day) AS n_new,
       count(*) FILTER (present.trade_date > first_day AND was_there IS NULL) AS n_returned,
       count(*) FILTER (present.trade_date IS NULL) AS n_gone
FROM present FULL JOIN day_before USING (stock_id, day_no) GROUP BY day_no HAVING n_stocks > 0
"""

QUARTER_HOUR_RESAMPLE = f"""
SELECT stock_id, trade_date, slot_ts,
       arg_max(cum_ret, ts) FILTER (ts <= slot_ts) AS cum_ret,
       arg_max(cum_volume, ts) FILTER (ts <= slot_ts) AS cum_volume,
       count(*) FILTER (ts <= slot_ts AND ts > slot_ts - INTERVAL 15 MINUTE) AS n_bars
FROM (SELECT *, trade_date + to_minutes(unnest(range(585, 961, 15))) AS slot_ts FROM ({CLEAN_BARS}))
GROUP BY stock_id, trade_date, slot_ts
"""

EXACT_DISTINCT_STOCKS = f"""
SELECT period_kind, period_value, count(*) AS n_rows, count(DISTINCT stock_id) AS n_stocks
FROM (SELECT stock_id, unnest(['day', 'month', 'all']) AS period_kind,
             unnest([trade_date::TEXT, strftime(trade_date, '%Y-%m'), 'all']) AS period_value
      FROM ({VALID_BARS}))
GROUP BY ALL
"""

HEAVY_HITTER_STOCKS = f"""
SELECT stock_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM ({VALID_BARS}) GROUP BY stock_id QUALIFY approx_rows * 100 > total_rows
"""
