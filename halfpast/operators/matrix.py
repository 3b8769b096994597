"""Reshape a long-format series into a day-by-stock matrix.

A pivot would need one column per stock and the list of all stocks in the query plan. Instead, a
header table maps stocks to column indices and the values are stored in arrays, built in blocks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    isnotnull,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from halfpast.operators.ranking import with_position

BLOCK_WIDTH = 4_096


class StockMatrix(NamedTuple):
    """A day-by-stock matrix stored in blocks.

    ``header`` maps each ``stock_id`` to its column index, ``place``, in code point order.
    ``blocks`` holds each day's ``values`` as arrays beginning at index ``start``. Blocks with no
    input rows are omitted. Block size is bounded regardless of the number of stocks.
    """

    header: DataFrame
    blocks: DataFrame

    def rows(self) -> DataFrame:
        """Concatenate each day's blocks into one array. A day's values must fit in a single row."""
        daily_runs = self.blocks.groupBy("trade_date", "n_stocks").agg(*_collect_runs())
        values = _runs_to_dense_array(lit(0), col("n_stocks"))
        return daily_runs.select("trade_date", values.alias("values"), "n_values")


def build_stock_matrix(
    series: DataFrame, column: str, block_width: int = BLOCK_WIDTH
) -> StockMatrix:
    """Build a matrix from a series with at most one row per stock-day; missing cells are null."""
    stocks = with_position(series.select("stock_id").distinct(), [], ["stock_id"])
    stock_indices = stocks.selectExpr(
        "stock_id", "position AS place", "group_size AS n_stocks"
    )
    cells = series.join(stock_indices, "stock_id").select(
        "trade_date",
        "n_stocks",
        (col("place") - col("place") % block_width).alias("block_start"),
        col("place").alias("start"),
        array(column).alias("values"),
        isnotnull(column).cast("bigint").alias("n_values"),
    )
    start = col("block_start")
    values = _runs_to_dense_array(start, least(start + block_width, "n_stocks"))
    blocks = (
        cells.groupBy("trade_date", "n_stocks", "block_start")
        .agg(*_collect_runs())
        .select(
            "trade_date",
            "n_stocks",
            start.alias("start"),
            values.alias("values"),
            "n_values",
        )
    )
    return StockMatrix(stock_indices.select("place", "stock_id"), blocks)


def _collect_runs() -> list[Column]:
    runs = sort_array(collect_list(struct("start", "values")))
    return [runs.alias("runs"), F.sum("n_values").alias("n_values")]


def _runs_to_dense_array(start: Column, end: Column) -> Column:
    """Flatten the sorted ``runs`` into one null-padded array covering indices ``[start, end)``."""

    def null_array(length: Column) -> Column:
        return array_repeat(lit(None).cast("double"), length.cast("int"))

    def pad_run(run: Column, index: Column) -> Column:
        next_start = coalesce(get("runs", index + 1)["start"], end)
        return concat(
            run["values"], null_array(next_start - run["start"] - size(run["values"]))
        )

    leading_nulls = null_array(col("runs")[0]["start"] - start)
    return concat(leading_nulls, flatten(transform("runs", pad_run)))
