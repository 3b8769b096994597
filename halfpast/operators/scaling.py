"""Per-stock z-score standardization, with fallback statistics for stocks unseen during fit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    posexplode,
    sort_array,
    struct,
)

from halfpast.functions.moments import (
    merge_sample_moments,
    sample_stddev,
    sample_moments,
)
from halfpast.functions.numeric import double_array, quote_identifier
from halfpast.storage import materialize

MOMENTS_SCHEMA = (
    "stock_id string, column_no int, n_values bigint, mean_value double, squares double"
)


def stock_moments(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute mergeable moments per stock and ``column_no``, ignoring nulls.

    Each stock has one row per day, spread across files. Repartitioning before the explode is much
    cheaper than shuffling a partial aggregate for every column.
    """
    packed_df = panel.select("stock_id", double_array(list(columns)).alias("values"))
    exploded_df = packed_df.repartition("stock_id").select(
        "stock_id", posexplode("values").alias("column_no", "value")
    )
    return exploded_df.groupBy("stock_id", "column_no").agg(
        *sample_moments(col("value"))
    )


def merge_moments(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Merge moments computed over two disjoint sets of rows."""
    combined_df = left_df.unionByName(right_df)
    return combined_df.groupBy("stock_id", "column_no").agg(*merge_sample_moments())


def with_stddev(moments: DataFrame) -> DataFrame:
    """Replace ``squares`` with the sample standard deviation, ``std_value``.

    The result is null for fewer than two values and 0 if all values are equal.
    """
    return moments.withColumn("std_value", sample_stddev()).drop("squares")


def fallback_moments(moments: DataFrame, *keys: str) -> DataFrame:
    """Count stocks and average their means and standard deviations (unweighted, not pooled)."""
    return moments.groupBy(*keys).agg(
        count("*").alias("n_values"),
        avg("mean_value").alias("mean_value"),
        avg(sample_stddev()).alias("std_value"),
    )


def _collect_sorted_stats() -> Column:
    return sort_array(collect_list(struct("column_no", "mean_value", "std_value")))


@dataclass(frozen=True)
class Standardizer:
    """A fitted standardizer. Its state is a DataFrame, so it scales with the number of stocks."""

    columns: tuple[str, ...]
    moments: DataFrame

    @classmethod
    def fit(cls, panel: DataFrame, columns: Sequence[str]) -> Standardizer:
        """Compute per-stock moments and materialize them for reuse across panels."""
        return cls(tuple(columns), materialize(stock_moments(panel, columns)))

    def with_parameters(self, panel: DataFrame) -> DataFrame:
        """Add a ``seen`` flag and a ``fit`` array of per-column means and standard deviations."""
        stock_stats = (
            with_stddev(self.moments)
            .groupBy("stock_id")
            .agg(_collect_sorted_stats().alias("fit"))
        )
        fallback = (
            fallback_moments(self.moments, "column_no")
            .agg(_collect_sorted_stats())
            .scalar()
        )
        parameters = {"seen": isnotnull("fit"), "fit": coalesce("fit", fallback)}
        return panel.join(stock_stats, "stock_id", "left").withColumns(parameters)

    def apply(self, panel: DataFrame) -> DataFrame:
        """Add ``z_<column>`` and ``basis_<column>`` for every fitted column.

        The basis is ``own`` for a stock with a fitted standard deviation, ``unchanged`` for a seen
        stock without one (the value passes through), and ``fallback`` for an unseen stock. A zero
        standard deviation yields a null z-score.
        """
        output_exprs = []
        for index, name in enumerate(self.columns):
            mean = f"get(fit, {index}).mean_value"
            stddev = f"get(fit, {index}).std_value"
            value = quote_identifier(name)
            is_unchanged = f"seen AND {stddev} IS NULL"
            z_score = (
                f"IF({is_unchanged}, {value}, try_divide({value} - {mean}, {stddev}))"
            )
            basis = f"IF({is_unchanged}, 'unchanged', IF(seen, 'own', 'fallback'))"
            output_exprs += [
                f"{z_score} AS {quote_identifier('z_' + name)}",
                f"{basis} AS {quote_identifier('basis_' + name)}",
            ]
        return self.with_parameters(panel).selectExpr(
            *map(quote_identifier, panel.columns), *output_exprs
        )
