"""Score a typed dataset with tree models. Scoring is a narrow transformation with no shuffle."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, lit, spark_partition_id, when

from halfpast.functions.numeric import double_array, from_bps, quote_identifier
from halfpast.models.batches import from_matrix, to_columns
from halfpast.models.trees import Tree, TreeModel, scores_and_fallbacks, total_scores
from halfpast.settings import CUTOFF

# Up to this many splits a model runs fastest as generated JVM code. Beyond it, planning and
# compiling the expression takes seconds and NumPy on Arrow batches is faster.
MAX_SPLITS_AS_EXPRESSION = 128

Payload = TypeVar("Payload")


def broadcast_payload(spark: SparkSession, payload: Payload) -> Callable[[], Payload]:
    """Broadcast a model payload and return a function that deserializes it on an executor.

    Capturing models in the UDF closure would embed them in the query plan and slow down every
    planning rule. Model size is already validated at load time.
    """
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(payload))
    return lambda: cloudpickle.loads(broadcast.value)


def apply_model_kernel(
    model: TreeModel, kernel: Callable[[np.ndarray], np.ndarray], return_type: str
) -> Column:
    """Apply a :mod:`halfpast.models` kernel to the model's feature columns in an Arrow UDF.

    A result of shape (n, rows) becomes an array of n values per row. Features are passed as one
    array column, which Spark converts to Arrow several times faster than separate columns.
    """
    n_features = len(model.features)
    load_kernel = broadcast_payload(SparkSession.active(), kernel)

    @arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel_fn = load_kernel()
        for features in batches:
            result = kernel_fn(to_columns(features, n_features))
            yield pa.array(result) if result.ndim == 1 else from_matrix(result.T)

    return _prevent_filter_pushdown(apply_kernel(double_array(model.features)))


def score(
    model: TreeModel, max_splits_as_expression: int = MAX_SPLITS_AS_EXPRESSION
) -> Column:
    """Sum each row's leaf values across all trees, in the units of the stored target."""
    if max(model.n_splits + model.n_terms, len(model.trees)) > max_splits_as_expression:
        return apply_model_kernel(model, partial(total_scores, model), "double")
    tree_exprs = [_tree_to_sql(tree, model.features) for tree in model.trees]
    return _prevent_filter_pushdown(expr(" + ".join(tree_exprs)))


def _prevent_filter_pushdown(result: Column) -> Column:
    """Prevent filters on the model output from being pushed below the scoring projection.

    Pushdown would evaluate the model twice and make planning time exponential in the number of
    features. The condition is always true, but ``spark_partition_id`` is nondeterministic, so
    Spark does not push filters past it.
    """
    return when(spark_partition_id() >= 0, result)


def _tree_to_sql(tree: Tree, features: list[str]) -> str:
    node_exprs = [f"{value!r}D" for value in tree.values.tolist()]
    for leaf, linear_model in tree.lines.items():
        coef_pairs = zip(linear_model.coefficients, linear_model.features, strict=True)
        terms = "".join(
            f" + {coef!r}D * {quote_identifier(features[index])}"
            for coef, index in coef_pairs
        )
        node_exprs[leaf] = (
            f"coalesce({linear_model.intercept!r}D{terms}, {node_exprs[leaf]})"
        )
    for split in reversed(tree.splits):
        feature = quote_identifier(features[split.feature])
        if split.zero_missing:
            feature = f"IF({feature} = 0, NULL, {feature})"
        if split.categories:
            condition = f"{feature} IN ({', '.join(map(str, split.categories))})"
        else:
            condition = f"{feature} <= {split.threshold!r}D"
        left = node_exprs[split.left]
        right = node_exprs[split.right]
        node_exprs[split.node] = (
            f"IF(coalesce({condition}, {split.null_left}), {left}, {right})"
        )
    return node_exprs[0]


def with_prediction(dataset: DataFrame, model: TreeModel) -> DataFrame:
    """Add ``pred``, the model score converted from basis points to volatility units."""
    return dataset.withColumn("pred", from_bps(score(model)))


def with_prediction_and_fallbacks(dataset: DataFrame, model: TreeModel) -> DataFrame:
    """Add ``pred`` and ``n_fallbacks``, the number of trees whose linear leaf had a missing input.

    A high count means the prediction relies on coarser constant leaf values instead of the
    fitted linear models.
    """
    model_output = apply_model_kernel(
        model, partial(scores_and_fallbacks, model), "array<double>"
    )
    output_cols = {
        "pred": from_bps(col("pred")[0]),
        "n_fallbacks": col("pred")[1].cast("int"),
    }
    return dataset.withColumn("pred", model_output).withColumns(output_cols)


def format_predictions(
    scored_df: DataFrame, cutoff: dt.time = CUTOFF, *extra_cols: str
) -> DataFrame:
    """Select the output columns: date, prediction time, stock, prediction and ``extra_cols``."""
    pred_time = lit(cutoff.isoformat()).alias("pred_time")
    return scored_df.select("trade_date", pred_time, "stock_id", "pred", *extra_cols)
