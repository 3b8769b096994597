"""DuckDB SQL equivalents of the shared inputs in :mod:`halfpast.plans.inputs`."""

from halfpast.settings import LAGS

IN_TRAIN_PERIOD = "trade_date < DATE '2023-12-01'"
IS_LABELLED = "coalesce(target IS NOT NULL AND sample_weight > 0, false)"
FILE_DATE = "strptime(regexp_replace(file_name, '[^0-9]', '', 'g'), '%Y%m%d')::DATE"
LAG_ARRAYS = ", ".join(
    f"[{', '.join(names)}] AS {block}" for block, names in LAGS.blocks.items()
)


def finite_or_null(*columns: str) -> str:
    """Build a select list that replaces NaN and infinite values in the columns with null."""
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )


IS_VALID_KEY = "coalesce(stock_id <> '' AND trade_date IS NOT NULL, false)"
IS_VALID_BAR = rf"""({IS_VALID_KEY} AND coalesce(
    regexp_full_match(bar_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?'), false))"""

VALID_BARS = f"""
SELECT stock_id, trade_date, trade_date + TRY_CAST(bar_time AS TIME) AS ts,
       {finite_or_null("cum_ret", "cum_volume")}, file_name
FROM intraday_bars WHERE {IS_VALID_BAR}
"""

VALID_DAILY_ROWS = f"""
SELECT stock_id, trade_date, {finite_or_null("est_vol", "mdv_63")}, nullif(venue, '') AS venue, file_name
FROM daily_attrs WHERE {IS_VALID_KEY}
"""

REGIME_NUMBER = r"""CASE WHEN regexp_full_match(market_regime, '\d+(\.0)?')
    THEN TRY_CAST(split_part(market_regime, '.', 1) AS INT) END"""

DATASET = f"""
SELECT stock_id, trade_date, {finite_or_null(*LAGS.columns)}, {REGIME_NUMBER} AS market_regime,
       {finite_or_null("sample_weight", "target")}
FROM stored_features
"""

LABELLED_PREDICTIONS = f"""
SELECT run_id, trade_date, stock_id, pred, target, sample_weight
FROM prior_predictions LEFT JOIN ({DATASET}) USING (stock_id, trade_date)
"""


def unpivot_dataset(columns: list[str]) -> str:
    """Build SQL that unpivots the typed dataset to one ``value`` per stock, day and ``name``."""
    return f"""
    SELECT stock_id, trade_date, unnest(range({len(columns)})) AS place,
           unnest({columns}) AS name, unnest([{", ".join(columns)}]) AS value
    FROM ({DATASET})
    """


def r2_by(scored_sql: str, group_keys: str) -> str:
    """Build SQL for ``r2`` (standard two-pass formula), ``n_used`` and ``n_skipped`` per group."""
    return f"""
    SELECT {group_keys},
           CASE WHEN count(y) < 2 THEN NULL
                WHEN min(y) = max(y) THEN (sum(w * (y - pred) ** 2) = 0)::DOUBLE
                ELSE 1 - sum(w * (y - pred) ** 2) / sum(w * (y - m) ** 2) END AS r2,
           count(y) AS n_used, count(*) - count(y) AS n_skipped
    FROM (SELECT *, sum(w * y) OVER g / sum(w) OVER g AS m
          FROM (SELECT *, if({IS_LABELLED}, target / 1e4, NULL) AS y,
                       if({IS_LABELLED}, sample_weight, NULL) AS w FROM ({scored_sql}))
          WINDOW g AS (PARTITION BY {group_keys}))
    GROUP BY {group_keys}
    """


def with_feed_filter(query: str, predicate: str) -> str:
    """Wrap a query so that the intraday and daily feeds it reads are filtered by a predicate."""
    return f"""
    WITH intraday_bars AS (FROM main.intraday_bars WHERE {predicate}),
         daily_attrs AS (FROM main.daily_attrs WHERE {predicate})
    FROM ({query})
    """
