"""Single-pass weighted moment aggregates that are numerically stable for large means.

Every function expects its arguments to be null on the same rows. Pass ``over`` to evaluate the
aggregates as window functions.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    lit,
    nullif,
    sqrt,
    try_divide,
    var_pop,
    when,
)


def _apply_window(aggregate: Column, over: WindowSpec | None) -> Column:
    return aggregate if over is None else aggregate.over(over)


def total(value: Column | str, over: WindowSpec | None = None) -> Column:
    """Return the unweighted sum."""
    return _apply_window(F.sum(value), over)


def _is_constant(value: Column, over: WindowSpec | None) -> Column:
    return _apply_window(F.min(value), over) == _apply_window(F.max(value), over)


def weighted_mean(
    value: Column, weight: Column, over: WindowSpec | None = None
) -> Column:
    """Return the weighted mean, with no rounding error when all values are equal."""
    mean = try_divide(total(weight * value, over), total(weight, over))
    return when(_is_constant(value, over), _apply_window(F.min(value), over)).otherwise(
        mean
    )


def weighted_comoment(
    x: Column, y: Column, weight: Column, over: WindowSpec | None = None
) -> Column:
    """Return the sum of ``weight * (x - mean x) * (y - mean y)``; exactly 0 if x or y is constant.

    Summing raw products causes catastrophic cancellation when the means are large. This uses the
    equivalent form ``n * (cov(weight * x, y) - mean x * cov(weight, y))``, since Spark accumulates
    both covariances around running means.
    """
    moment = _apply_window(covar_pop(weight * x, y), over)
    offset = weighted_mean(x, weight, over) * _apply_window(covar_pop(weight, y), over)
    is_constant = _is_constant(x, over) | _is_constant(y, over)
    return when(is_constant, 0.0).otherwise(
        _apply_window(F.count(weight), over) * (moment - offset)
    )


def pooled_comoment(
    comoment: str, mean_x: str, mean_y: str, weight: str, over: WindowSpec | None = None
) -> Column:
    """Combine per-group co-moments, means and weights into the overall co-moment."""
    between_groups = weighted_comoment(col(mean_x), col(mean_y), col(weight), over)
    return total(comoment, over) + between_groups


def sample_moments(value: Column) -> list[Column]:
    """Return the unweighted count, mean and sum of squared deviations of the non-null values."""
    is_constant = _is_constant(value, None)
    return [
        F.count(value).alias("n_values"),
        when(is_constant, F.min(value)).otherwise(avg(value)).alias("mean_value"),
        when(is_constant, 0.0)
        .otherwise(var_pop(value) * F.count(value))
        .alias("squares"),
    ]


def merge_sample_moments() -> list[Column]:
    """Merge partial aggregates from :func:`sample_moments` into overall moments."""
    mean = col("mean_value")
    count = nullif("n_values", lit(0))
    return [
        coalesce(F.sum("n_values"), lit(0)).alias("n_values"),
        weighted_mean(mean, count).alias("mean_value"),
        (F.sum("squares") + weighted_comoment(mean, mean, count)).alias("squares"),
    ]


def sample_stddev() -> Column:
    """Return the sample standard deviation from :func:`sample_moments`, or null if n < 2."""
    return when(col("n_values") > 1, sqrt(F.abs("squares") / (col("n_values") - 1)))
