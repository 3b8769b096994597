"""Compute co-moments of many columns in one pass by merging per-batch matrix products in Spark.

Thousands of separate aggregates would overwhelm code generation, and exploding each row into its
column pairs would multiply the data by thousands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from halfpast.functions.moments import pooled_comoment, weighted_mean
from halfpast.functions.numeric import double_array
from halfpast.models.batches import to_matrix
from halfpast.models.comoments import pair_moments
from halfpast.models.linear import Moments

_PARTIAL_SCHEMA = (
    "period int, a int, b int, n_rows bigint, weight double, mean_a double, mean_b double, "
    "spread_a double, spread_b double, comoment double"
)


def pairwise_comoments(
    df: DataFrame,
    columns: list[str],
    weight: Column | None = None,
    period: Column | None = None,
) -> DataFrame:
    """Return one row per ``period`` and column index pair ``a <= b`` with jointly non-null values.

    ``weight`` must be positive and ``period`` must be an integer; both default to a constant.
    """

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = to_matrix(batch["values"], len(columns))
            weights = batch["weight"].to_numpy()
            periods = batch["period"].to_numpy()
            for period_id in np.unique(periods):
                mask = periods == period_id
                pairs = pair_moments(values[mask], weights[mask])
                yield pa.record_batch(
                    {"period": np.full(len(pairs["a"]), period_id), **pairs}
                )

    packed = df.select(
        double_array(columns).alias("values"),
        (lit(1.0) if weight is None else weight).alias("weight"),
        (lit(0) if period is None else period).alias("period"),
    )
    partials = packed.mapInArrow(compute_partial_moments, _PARTIAL_SCHEMA)
    return partials.groupBy("period", "a", "b").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("weight").alias("weight"),
        weighted_mean(col("mean_a"), col("weight")).alias("mean_a"),
        pooled_comoment("spread_a", "mean_a", "mean_a", "weight").alias("spread_a"),
        pooled_comoment("spread_b", "mean_b", "mean_b", "weight").alias("spread_b"),
        pooled_comoment("comoment", "mean_a", "mean_b", "weight").alias("comoment"),
    )


def collect_moments(
    df: DataFrame,
    columns: list[str],
    weight: Column | None = None,
    period: Column | None = None,
) -> dict[int, Moments]:
    """Collect the co-moment matrix of each period, in ascending period order.

    The columns must not contain nulls. The result size depends on the number of columns and
    periods, not on the number of rows.
    """
    pairs = pairwise_comoments(df, columns, weight, period).drop("spread_a", "spread_b")
    moments_by_period = {}
    for period_id, entries in pairs.toArrow().to_pandas().groupby("period"):
        comoments = np.zeros((len(columns), len(columns)))
        comoments[entries.a, entries.b] = comoments[entries.b, entries.a] = (
            entries.comoment
        )
        diagonal = entries[entries.a == entries.b].sort_values("a")
        n_rows = int(diagonal.n_rows.iloc[0])
        total_weight = float(diagonal.weight.iloc[0])
        moments_by_period[period_id] = Moments(
            n_rows, total_weight, diagonal.mean_a.to_numpy(), comoments
        )
    return moments_by_period
