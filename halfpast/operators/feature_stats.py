"""Profile the dataset's columns: ranges, correlations, drift and principal components."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    log,
    max_by,
    percentile_approx,
    posexplode,
    sequence,
    sqrt,
    when,
)

from halfpast.frames import create_local_df, union_all
from halfpast.functions.numeric import as_correlation, double_array
from halfpast.models.linear import principal_components
from halfpast.operators.comoments import collect_moments, pairwise_comoments
from halfpast.operators.quantiles import values_at_ranks
from halfpast.settings import LAGS, LagLayout

_DRIFT_BINS = 10
_NULL_BIN = _DRIFT_BINS

# Added to every bin's count, so that an empty bin still has a non-zero proportion.
_PSEUDO_COUNT = 0.5


def _unpivot(df: DataFrame, columns: list[str], *id_cols: str) -> DataFrame:
    return df.select(
        *id_cols, posexplode(double_array(columns)).alias("series", "value")
    )


def profile_columns(
    df: DataFrame, columns: list[str], accuracy: int = 2_000
) -> DataFrame:
    """Compute each column's counts, exact minimum and maximum, and approximate quantiles.

    The quantiles have a relative rank error of at most ``1 / accuracy``.
    """
    profiles = (
        _unpivot(df, columns)
        .groupBy("series")
        .agg(
            F.count("value").alias("n_values"),
            count_if(isnull("value")).alias("n_missing"),
            F.min("value").alias("min_value"),
            percentile_approx("value", [0.01, 0.5, 0.99], accuracy).alias("quantiles"),
            F.max("value").alias("max_value"),
        )
    )
    names_df = create_local_df(
        df.sparkSession, enumerate(columns), "series int, column_name string"
    )
    quantiles = [
        col("quantiles")[i].alias(name) for i, name in enumerate(["p01", "p50", "p99"])
    ]
    return (
        names_df.join(profiles, "series", "left")
        .select(
            "column_name", "n_values", "n_missing", "min_value", *quantiles, "max_value"
        )
        .fillna(0, ["n_values", "n_missing"])
    )


def compute_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair, over rows where both are non-null."""
    names = sorted(columns)
    pairs = [(a, b, names[a], names[b]) for a, b in combinations(range(len(names)), 2)]
    pairs_df = create_local_df(
        df.sparkSession, pairs, "a int, b int, name_a string, name_b string"
    )
    correlation = as_correlation(col("comoment"), sqrt("spread_a") * sqrt("spread_b"))
    return pairs_df.join(pairwise_comoments(df, names), ["a", "b"], "left").select(
        "name_a",
        "name_b",
        coalesce("n_rows", lit(0)).alias("n_pairs"),
        correlation.alias("correlation"),
    )


def compute_drift(
    baseline: DataFrame, current: DataFrame, columns: list[str]
) -> DataFrame:
    """Compute each column's population stability index over baseline deciles and a null bin."""
    is_later = col("is_later")
    combined = union_all(
        df.withColumn("is_later", lit(flag))
        for df, flag in ((baseline, False), (current, True))
    )
    counts = (
        _unpivot(combined, columns, "is_later")
        .groupBy("series", _decile_bin(baseline, columns).alias("bin"))
        .agg(count_if(~is_later).alias("earlier"), count_if(is_later).alias("later"))
    )
    names_df = create_local_df(
        baseline.sparkSession, enumerate(columns), "series int, feature string"
    )
    all_bins = names_df.withColumn("bin", explode(sequence(lit(0), lit(_NULL_BIN))))
    return _stability_index(all_bins.join(counts, ["series", "bin"], "left").fillna(0))


def _decile_bin(df: DataFrame, columns: list[str]) -> Column:
    """Bin an unpivoted value by how many of its column's exact deciles in ``df`` are below it."""
    deciles = range(1, _DRIFT_BINS)
    order_stats = values_at_ranks(
        _unpivot(df, columns),
        lambda count: [
            call_function("div", k * count - 1, lit(_DRIFT_BINS)) for k in deciles
        ],
    )

    def format_bin_edge(series: int, k: int) -> str:
        ranked = order_stats.get(series)
        return (
            f"{ranked.at[(k * ranked.count - 1) // _DRIFT_BINS]!r}D"
            if ranked
            else "NULL"
        )

    edges = (
        ", ".join(format_bin_edge(series, k) for series in range(len(columns)))
        for k in deciles
    )
    bin_sql = " + ".join(
        f"IF(array({edge_literals})[series] < value, 1, 0)" for edge_literals in edges
    )
    return when(isnull("value"), _NULL_BIN).otherwise(expr(bin_sql))


def _stability_index(bins: DataFrame) -> DataFrame:
    def to_proportion(count_col: str) -> Column:
        smoothed = col(count_col) + _PSEUDO_COUNT
        return smoothed / F.sum(smoothed).over(Window.partitionBy("feature"))

    before, after = col("before"), col("after")
    proportions = bins.withColumns(
        {"before": to_proportion("earlier"), "after": to_proportion("later")}
    )
    return proportions.groupBy("feature").agg(
        F.sum((after - before) * log(after / before)).alias("psi"),
        max_by("earlier", "bin").alias("nulls_earlier"),
        max_by("later", "bin").alias("nulls_later"),
    )


def return_components(
    dataset: DataFrame, n_components: int = 3, lags: LagLayout = LAGS
) -> DataFrame:
    """Compute the top principal components of the intraday return lags, over complete rows."""
    columns = lags.blocks["ret_t"][::-1]
    complete_df = dataset.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in columns)
    )
    moments = collect_moments(complete_df, columns)
    components = principal_components(moments[0], n_components) if moments else []
    rows = [
        (component, lag, loading, eigenvalue, variance_share)
        for component, (eigenvalue, variance_share, loadings) in enumerate(
            components, start=1
        )
        for lag, loading in enumerate(loadings.tolist(), start=1)
    ]
    schema = "component int, lag_no int, loading double, eigenvalue double, variance_share double"
    return create_local_df(dataset.sparkSession, rows, schema)
