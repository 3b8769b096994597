"""Distributed row numbering and ranking for groups too large for one task, such as a whole day.

A window function would sort each group in a single task. Instead, rows are range-partitioned on
the full sort key and numbered within each partition. A small table of offsets then converts
those numbers to positions within the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from halfpast.storage import materialize


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a zero-based ``position`` and ``group_size``. ``order_by`` must be unique per group."""
    return _assign_positions(df, keys, order_by).drop("_slice")


def with_mid_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, unique: str
) -> DataFrame:
    """Add a zero-based ``rank`` ordered by ``value_col``, giving ties their average rank.

    ``unique`` is a tiebreaker column that identifies rows within a group, so even a heavily
    skewed value is spread across many tasks.
    """
    positioned = _assign_positions(df, keys, [value_col, unique])
    position_ranges = positioned.groupBy(*keys, value_col).agg(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        collect_set("_slice").alias("slices"),
    )
    tied_ranks = position_ranges.filter("first < last").select(
        *keys,
        value_col,
        explode("slices").alias("_slice"),
        expr("(first + last) / 2 AS rank"),
    )
    ranked = positioned.join(tied_ranks, [*keys, value_col, "_slice"], "left")
    return ranked.select(*df.columns, coalesce("rank", "position").alias("rank"))


def _assign_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    id_columns = {
        "_slice": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    ordered = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    # Range boundaries are sampled, so materialize the IDs to keep both reads below consistent.
    numbered = materialize(ordered.withColumns(id_columns))

    partition_stats = numbered.groupBy(*keys, "_slice").agg(
        count("*").alias("size"), F.min("_serial").alias("first_serial")
    )
    group_window = Window.partitionBy(*keys)
    n_preceding = F.sum("size").over(group_window.orderBy("_slice")) - col("size")
    offsets = partition_stats.select(
        *keys,
        "_slice",
        (n_preceding - col("first_serial")).alias("_offset"),
        F.sum("size").over(group_window).alias("group_size"),
    )
    joined = numbered.join(offsets, [*keys, "_slice"])
    return joined.withColumn("position", expr("_serial + _offset")).drop(
        "_serial", "_offset"
    )
