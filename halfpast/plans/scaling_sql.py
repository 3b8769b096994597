"""DuckDB SQL equivalents of the queries in :mod:`halfpast.plans.scaling`."""

from halfpast.plans.inputs_sql import DATASET, IN_TRAIN_PERIOD, unpivot_dataset
from halfpast.settings import LAGS


def moments(unpivoted_sql: str) -> str:
    """Build SQL for the count, mean and sample standard deviation per stock and ``name``."""
    return f"""
    SELECT stock_id, name, count(value) AS n_values, avg(value) AS mean_value,
           if(n_values > 1 AND min(value) = max(value), 0, stddev_samp(value)) AS std_value
    FROM ({unpivoted_sql}) GROUP BY stock_id, name
    """


def standardized(fit_sql: str, transform_sql: str) -> str:
    """Build SQL that standardizes ``transform_sql`` using statistics fitted on ``fit_sql``.

    Both inputs are in long format. The result adds the scaling parameters, ``basis`` and ``z``.
    """
    return f"""
    WITH own AS ({moments(fit_sql)}),
    fallback AS (
        SELECT name, avg(mean_value) AS mean_of_all, avg(std_value) AS std_of_all
        FROM own GROUP BY name
    ), chosen AS (
        SELECT stock_id, trade_date, place, name, value, n_values IS NOT NULL AS seen,
               if(seen, own.mean_value, mean_of_all) AS mean_value,
               if(seen, own.std_value, std_of_all) AS std_value
        FROM ({transform_sql}) LEFT JOIN own USING (stock_id, name) LEFT JOIN fallback USING (name)
    )
    SELECT *, CASE WHEN NOT seen THEN 'fallback' WHEN std_value IS NULL THEN 'unchanged'
                   ELSE 'own' END AS basis,
           if(basis = 'unchanged', value, (value - mean_value) / nullif(std_value, 0)) AS z
    FROM chosen
    """


def unpivot_period(columns: list[str], predicate: str) -> str:
    """Build SQL that unpivots the given columns for the days matching a predicate."""
    return f"FROM ({unpivot_dataset(columns)}) WHERE {predicate}"


def _fit_and_transform(columns: list[str]) -> str:
    return standardized(
        unpivot_period(columns, IN_TRAIN_PERIOD),
        unpivot_period(columns, f"NOT {IN_TRAIN_PERIOD}"),
    )


STANDARDIZED_TARGETS = _fit_and_transform(["target"])

STANDARDIZE_JOB = f"""
SELECT stock_id, trade_date, value AS target, basis, z FROM ({STANDARDIZED_TARGETS})
"""

_Z_ARRAYS = ", ".join(
    f"list(z ORDER BY place) FILTER (starts_with(name, '{block}')) AS {block}"
    for block in LAGS.blocks
)

STANDARDIZE_FEATURES = f"""
SELECT stock_id, trade_date, {_Z_ARRAYS} FROM ({_fit_and_transform(LAGS.columns)}) GROUP BY ALL
"""

SCALER_STATE = f"""
WITH own AS ({moments(unpivot_dataset(["target"]))})
SELECT stock_id, false AS is_fallback, n_values, mean_value, std_value FROM own
UNION ALL
SELECT '_MEAN', true, count(*), avg(mean_value), avg(std_value) FROM own
"""

PIVOT_HEADER = """
SELECT row_number() OVER (ORDER BY stock_id) - 1 AS place, stock_id
FROM (SELECT DISTINCT stock_id FROM stored_features)
"""

_PIVOT_CELLS = f"""
SELECT trade_date, place, target, present
FROM (FROM ({PIVOT_HEADER}), (SELECT DISTINCT trade_date FROM stored_features))
LEFT JOIN (SELECT *, true AS present FROM ({DATASET})) USING (stock_id, trade_date)
"""

PIVOT_BY_STOCK = f"""
SELECT trade_date, list(target ORDER BY place) AS targets, count(target) AS n_values
FROM ({_PIVOT_CELLS}) GROUP BY ALL
"""

PIVOT_BLOCKS = f"""
SELECT trade_date, min(place) AS first_place, list(target ORDER BY place) AS targets,
       count(target) AS n_values
FROM ({_PIVOT_CELLS}) GROUP BY trade_date, place // 4096 HAVING bool_or(present)
"""
