"""DuckDB equivalents of the :mod:`halfpast.plans.scoring` queries expressible in SQL."""

from halfpast.plans.inputs_sql import DATASET, IN_TRAIN_PERIOD, IS_LABELLED, r2_by
from halfpast.settings import LAGS

_MAIN_MODEL_FILTER = "model_name = 'main'"


def _traverse_trees(rows_sql: str, model_filter: str) -> str:
    """Build SQL that finds each row's leaf in every tree of the selected models.

    The feature named in a row's ``blank`` column is treated as null.
    """
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, * FROM ({rows_sql})
    ), cells AS MATERIALIZED (
        SELECT 100 * row_no + feature_no AS cell_no, if(feature = blank, NULL, stored) AS value
        FROM (SELECT row_no, blank, unnest(range(1, 74)) AS feature_no,
                     unnest({LAGS.features}) AS feature,
                     unnest([{", ".join(LAGS.features)}]) AS stored
              FROM numbered)
    ), splits AS MATERIALIZED (
        SELECT *, list_position({LAGS.features}, feature) AS feature_no FROM tree_splits
    ), roots AS (
        SELECT model_name, tree_id, node_id FROM tree_splits
        UNION SELECT model_name, tree_id, node_id FROM tree_leaves
        EXCEPT SELECT model_name, tree_id, unnest([left_id, right_id]) FROM tree_splits
    ), walk AS (
        SELECT row_no, model_name, tree_id, node_id FROM numbered, roots WHERE {model_filter}
        UNION ALL
        SELECT row_no, model_name, tree_id,
               if(CASE WHEN value IS NULL THEN null_left
                       WHEN len(categories) > 0 THEN list_contains(categories::DOUBLE[], value)
                       ELSE value <= threshold END, left_id, right_id)
        FROM walk JOIN splits USING (model_name, tree_id, node_id)
        JOIN cells ON cell_no = 100 * row_no + feature_no
    )
    SELECT model_name, tree_id, node_id, leaf_value, blank, stock_id, trade_date, market_regime,
           target, sample_weight
    FROM walk JOIN tree_leaves USING (model_name, tree_id, node_id) JOIN numbered USING (row_no)
    """


def _sum_leaf_values(leaves_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (tree_id, node_id, leaf_value), sum(leaf_value) AS score,
           sum(leaf_value) / 1e4 AS pred
    FROM ({leaves_sql}) GROUP BY ALL
    """


def score_rows(rows_sql: str, model_filter: str = _MAIN_MODEL_FILTER) -> str:
    """Build SQL for the ``score`` and ``pred`` of typed dataset rows under each selected model."""
    return _sum_leaf_values(
        _traverse_trees(f"SELECT *, '' AS blank FROM ({rows_sql})", model_filter)
    )


ALL_SCORES = score_rows(DATASET, "true")

PREDICTIONS = f"SELECT trade_date, '15:30:00' AS pred_time, stock_id, pred FROM ({score_rows(DATASET)})"

SCORING_REPORT = r2_by(ALL_SCORES, "model_name")

PREDICTIONS_UPSERT = f"""
SELECT trade_date, '15:30:00' AS pred_time, stock_id, coalesce(new.pred, old_pred) AS pred,
       prior_run_id, CASE WHEN new.pred IS NULL THEN 'kept' WHEN old_pred IS NULL THEN 'inserted'
                          ELSE 'updated' END AS outcome
FROM (SELECT stock_id, trade_date, arg_max(pred, run_id) AS old_pred, max(run_id) AS prior_run_id
      FROM prior_predictions GROUP BY ALL)
FULL JOIN (FROM ({PREDICTIONS}) WHERE NOT {IN_TRAIN_PERIOD}) new USING (stock_id, trade_date)
"""

_SLICES = f"""
SELECT *, unnest(['day', 'regime', 'stock', 'all']) AS slice_kind,
       unnest([trade_date::TEXT, coalesce(market_regime::TEXT, 'none'), stock_id, 'all'])
         AS slice_value
FROM ({score_rows(DATASET)}) WHERE {IS_LABELLED}
"""

R2_BREAKDOWN = f"""
SELECT slice_kind, slice_value, n_used, r2 FROM ({r2_by(_SLICES, "slice_kind, slice_value")})
"""

_ALL_LEAVES = _traverse_trees(f"SELECT *, '' AS blank FROM ({DATASET})", "true")

_STAGED_PREDICTIONS = f"""
SELECT *, (row_number() OVER w)::INT AS n_trees, sum(leaf_value) OVER w / 1e4 AS pred
FROM ({_ALL_LEAVES}) WINDOW w AS (PARTITION BY model_name, stock_id, trade_date ORDER BY tree_id)
"""

STAGED_MODEL_R2 = f"SELECT model_name, n_trees, r2 FROM ({r2_by(_STAGED_PREDICTIONS, 'model_name, n_trees')})"

_ABLATION_ROWS = f"SELECT *, unnest({['', *LAGS.features]}) AS blank FROM ({DATASET})"

FEATURE_ABLATION = f"""
WITH results AS ({r2_by(_sum_leaf_values(_traverse_trees(_ABLATION_ROWS, _MAIN_MODEL_FILTER)), "blank")})
SELECT blank AS feature,
       (SELECT count(*) FROM tree_splits s WHERE {_MAIN_MODEL_FILTER} AND s.feature = blank) AS n_splits,
       r2, (SELECT r2 FROM results WHERE blank = '') - r2 AS r2_loss
FROM results WHERE blank <> ''
"""

LEAF_COVERAGE = f"""
SELECT model_name, tree_id, node_id, count(stock_id) AS n_rows,
       count(*) FILTER ({IS_LABELLED}) AS n_labelled,
       sum(sample_weight * target) FILTER ({IS_LABELLED})
         / sum(sample_weight) FILTER ({IS_LABELLED}) AS mean_target
FROM tree_leaves LEFT JOIN ({_ALL_LEAVES}) USING (model_name, tree_id, node_id) GROUP BY ALL
"""
