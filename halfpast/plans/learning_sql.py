"""DuckDB equivalents of the :mod:`halfpast.plans.learning` queries expressible in SQL."""

from halfpast.plans.inputs_sql import (
    DATASET,
    IN_TRAIN_PERIOD,
    IS_LABELLED,
    unpivot_dataset,
)
from halfpast.settings import LAGS

FEATURE_CORRELATIONS = f"""
WITH cells AS ({unpivot_dataset([*LAGS.columns, "target"])}),
pairs AS (
    SELECT a.name AS name_a, b.name AS name_b, a.value + 0 * b.value AS x,
           b.value + 0 * a.value AS y
    FROM cells a JOIN cells b USING (stock_id, trade_date) WHERE a.name < b.name
)
SELECT name_a, name_b, count(x) AS n_pairs,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs GROUP BY ALL
"""

FEATURE_DRIFT = f"""
WITH cells AS (SELECT *, {IN_TRAIN_PERIOD} AS early FROM ({unpivot_dataset(LAGS.columns)})),
sorted AS (
    SELECT name, coalesce(list(value ORDER BY value) FILTER (early AND value IS NOT NULL), []) AS v,
           count(*) FILTER (early) AS n_early, count(*) FILTER (NOT early) AS n_late
    FROM cells GROUP BY name
), edges AS (
    SELECT name, [v[(k * len(v) + 9) // 10] FOR k IN range(1, 10)] AS edges FROM sorted
), binned AS (
    SELECT name, early, if(value IS NULL, 10, len([e FOR e IN edges IF e < value])) AS bin
    FROM cells JOIN edges USING (name)
), shares AS (
    SELECT name, bin, count(*) FILTER (early) AS a, count(*) FILTER (NOT early) AS b,
           (a + 0.5::DOUBLE) / (n_early + 5.5) AS p, (b + 0.5::DOUBLE) / (n_late + 5.5) AS q
    FROM (SELECT name, n_early, n_late, unnest(range(11)) AS bin FROM sorted)
    LEFT JOIN binned USING (name, bin) GROUP BY name, bin, n_early, n_late
)
SELECT name AS feature, sum((q - p) * ln(q / p)) AS psi, max(a) FILTER (bin = 10) AS nulls_earlier,
       max(b) FILTER (bin = 10) AS nulls_later
FROM shares GROUP BY name
"""

STOCK_REVERSAL_MODELS = f"""
WITH cells AS (
    SELECT stock_id, target AS y, sample_weight AS w, {IS_LABELLED} AS labelled,
           unnest(['ret_d_1', 'ret_t_1']) AS feature, unnest([ret_d_1, ret_t_1]) AS x
    FROM ({DATASET})
), centred AS (
    SELECT *, sum(w * x) OVER g / sum(w) OVER g AS mx, sum(w * y) OVER g / sum(w) OVER g AS my
    FROM cells WHERE labelled AND x IS NOT NULL WINDOW g AS (PARTITION BY stock_id, feature)
), fits AS (
    SELECT stock_id, feature, count(*) AS n, min(mx) AS mean_x, min(my) AS mean_y,
           if(n >= 3 AND min(x) < max(x),
              sum(w * (x - mx) * (y - my)) / sum(w * (x - mx) ** 2), NULL) AS slope
    FROM centred GROUP BY stock_id, feature
)
SELECT stock_id, feature, coalesce(n, 0) AS n_used, mean_y - slope * mean_x AS intercept, slope
FROM (SELECT DISTINCT stock_id, feature FROM cells) LEFT JOIN fits USING (stock_id, feature)
"""
