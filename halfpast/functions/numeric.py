"""Numeric column expressions. Missing or undefined values are always null, never NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    lit,
    map_from_arrays,
    regexp_extract,
    sqrt,
    try_divide,
    when,
)

from halfpast.settings import BPS


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def finite_or_null_sql(name: str) -> str:
    """Return the SQL for :func:`finite_or_null`; wide projections build much faster from SQL."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return f"IF(abs({quote_identifier(name)}) < double('Infinity'), {quote_identifier(name)}, NULL)"


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in the named column with null."""
    return expr(finite_or_null_sql(name))


def double_array(names: list[str]) -> Column:
    """Combine the named columns into an ``array<double>``, preserving null elements."""
    elements = ", ".join(f"double({quote_identifier(name)})" for name in names)
    return expr(f"CAST(array({elements}) AS array<double>)")


def create_named_map(**values: Column) -> Column:
    """Build a name-to-value map column that can be exploded into one row per name."""
    return map_from_arrays(lit(list(values)), array(*values.values()))


def return_since(start_return: Column, end_return: Column) -> Column:
    """Compute the return between two cumulative returns. A null end value means no change."""
    return try_divide(1 + coalesce(end_return, start_return), 1 + start_return) - 1


def compound_returns(first: Column, second: Column) -> Column:
    """Compound the returns of two consecutive periods."""
    return (1 + first) * (1 + second) - 1


def clip(value: Column, lower: Column, upper: Column) -> Column:
    """Clip a value to the given bounds. Null values stay null, and null bounds are ignored."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def as_correlation(comoment: Column, scale: Column) -> Column:
    """Normalize a co-moment to a correlation clipped to [-1, 1]; null if either variance is 0."""
    return clip(try_divide(comoment, scale), lit(-1.0), lit(1.0))


def sqrt_liquidity(volume: Column) -> Column:
    """Return the square root of a typical volume, or null if the volume is negative."""
    return when(volume >= 0, sqrt(volume))


def from_bps(value: Column) -> Column:
    """Convert a stored target or model score from basis points to prediction units."""
    return value / BPS


def parse_regime(regime_str: Column) -> Column:
    """Parse a regime ID from a string such as ``1`` or ``1.0``; return null otherwise."""
    return regexp_extract(regime_str, r"\A([0-9]+)(\.0)?\z", 1).try_cast("int")
