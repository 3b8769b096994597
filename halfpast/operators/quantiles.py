"""Compute exact quantiles at any scale without sorting or collecting the values.

Spark's exact ``percentile`` merges every distinct value in one task. Instead, each pass here
builds a histogram and finds the bin containing a target rank, and the next pass refines only
that bin. The first pass uses logarithmic bins and later passes use equal-width bins, so even
trillions of values take about four passes. Each pass collects only one row per target rank.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    col,
    explode,
    floor,
    isnan,
    lead,
    lit,
    log2,
    rint,
    sequence,
    signum,
    when,
)

from halfpast.frames import collect_bounded, create_local_df, collect_trading_days

_BINS_PER_DOUBLING = 16
_FINE_BINS = 65_536
_MAX_RANKS = 1_000_000

# Exceeds the negated binary exponent of the smallest double, so every magnitude is positive.
_EXPONENT_OFFSET = 1_100
MAX_COARSE_BINS = 4 * _EXPONENT_OFFSET * _BINS_PER_DOUBLING

# Search state for the value at ``rank``. Its bin holds ``size`` values from ``low`` to ``high``;
# ``before`` counts the values below the bin and ``total`` counts all values in the series.
_SEARCH_COLUMNS = [
    "series",
    "total",
    "rank",
    "coarse_bin",
    "before",
    "size",
    "low",
    "high",
]
_SEARCH_SCHEMA = (
    "series int, total bigint, rank bigint, coarse_bin double, before bigint, size bigint, "
    "low double, high double"
)
_FINE_BIN_KEY = ["series", "total", "rank", "coarse_bin", "before", "fine_bin"]

RankRule = Callable[[Column], list[Column]]


@dataclass
class OrderStatistics:
    """Selected order statistics of a series with ``count`` values, keyed by zero-based rank."""

    count: int
    at: dict[int, float] = field(default_factory=dict)

    def quantile(self, probability: float) -> float:
        """Interpolate linearly at position ``probability * (count - 1)``."""
        position = probability * (self.count - 1)
        lower = self.at[math.floor(position)]
        upper = self.at[math.ceil(position)]
        return lower if lower == upper else lower + (upper - lower) * (position % 1)


def values_at_ranks(
    values: DataFrame, rank_rule: RankRule
) -> dict[int, OrderStatistics]:
    """Compute order statistics from ``(series int, value double)`` rows, ignoring nulls.

    ``rank_rule`` maps a series' value count to the target ranks. An optional ``multiplicity``
    column gives the number of values each row represents.
    """
    values = _with_coarse_bin(values)
    histogram = _histogram(values, ["series", "coarse_bin"])
    return _refine_bins(values, histogram, rank_rule, _series_fine_histogram)


def quantiles_by_series(
    values: DataFrame, probabilities: Sequence[float]
) -> dict[int, list[float]]:
    """Return linearly interpolated quantiles for each series that has a non-null value."""
    results = values_at_ranks(values, _neighbouring_ranks(probabilities))
    return {
        series: [stats.quantile(q) for q in probabilities]
        for series, stats in results.items()
    }


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Return linearly interpolated quantiles of a column's non-null values (all None if empty)."""
    values = df.select(lit(0).alias("series"), col(column).alias("value"))
    return quantiles_by_series(values, probabilities).get(
        0, [None] * len(probabilities)
    )


def expanding_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> dict[dt.date, list[float]]:
    """Return each day's quantiles over all strictly earlier days, omitting days with no history."""
    days = collect_trading_days(df)
    calendar = create_local_df(
        df.sparkSession, enumerate(days), "series int, trade_date date"
    )
    indexed = df.join(broadcast(calendar), "trade_date")
    values = _with_coarse_bin(indexed.select("series", col(column).alias("value")))

    bin_window = Window.partitionBy("coarse_bin").orderBy("series")
    cumulative_bins = _histogram(values, ["series", "coarse_bin"]).select(
        "coarse_bin",
        F.sum("size").over(bin_window).alias("size"),
        F.min("low").over(bin_window).alias("low"),
        F.max("high").over(bin_window).alias("high"),
        (col("series") + 1).alias("valid_from"),
        lead("series", default=len(days) - 1).over(bin_window).alias("valid_to"),
    )
    histogram = cumulative_bins.filter("valid_from <= valid_to").withColumn(
        "series", explode(sequence("valid_from", "valid_to"))
    )
    results = _refine_bins(
        values, histogram, _neighbouring_ranks(probabilities), _expanding_fine_histogram
    )
    return {
        days[day]: [stats.quantile(q) for q in probabilities]
        for day, stats in results.items()
    }


def _neighbouring_ranks(probabilities: Sequence[float]) -> RankRule:
    return lambda count: [
        round_fn(q * (count - 1)) for q in probabilities for round_fn in (floor, ceil)
    ]


def coarse_bin(value: Column) -> Column:
    """Map a value to one of fewer than :data:`MAX_COARSE_BINS` logarithmic bins; null for NaN."""
    magnitude = rint((log2(F.abs(value)) + _EXPONENT_OFFSET) * _BINS_PER_DOUBLING)
    return when(value == 0, 0.0).when(~isnan(value), signum(value) * magnitude)


def _with_coarse_bin(values: DataFrame) -> DataFrame:
    value = col("value")
    valid_values = values.filter(value.isNotNull() & ~isnan(value))
    return valid_values.withColumn("coarse_bin", coarse_bin(value))


def _histogram(values: DataFrame, bin_keys: list) -> DataFrame:
    size = F.sum("multiplicity") if "multiplicity" in values.columns else F.count("*")
    return values.groupBy(*bin_keys).agg(
        size.alias("size"), F.min("value").alias("low"), F.max("value").alias("high")
    )


def _collect_bins_containing_rank(bins: DataFrame) -> list[Row]:
    target_bins = bins.filter("rank >= before AND rank < before + size").select(
        *_SEARCH_COLUMNS
    )
    return collect_bounded(target_bins, _MAX_RANKS, "wanted ranks")


def _refine_bins(
    values: DataFrame,
    histogram: DataFrame,
    rank_rule: RankRule,
    build_fine_histogram: Callable[[DataFrame, list[Row]], DataFrame],
) -> dict[int, OrderStatistics]:
    """Subdivide bins until the value at every target rank is its bin's minimum or maximum."""
    series_window = Window.partitionBy("series")
    with_offsets = histogram.withColumns(
        {
            "total": F.sum("size").over(series_window),
            "before": F.sum("size").over(series_window.orderBy("coarse_bin"))
            - col("size"),
        }
    )
    ranks = array_distinct(array(*rank_rule(col("total"))))
    searches = _collect_bins_containing_rank(
        with_offsets.withColumn("rank", explode(ranks))
    )

    results: dict[int, OrderStatistics] = {}
    while True:
        pending = []
        for search in searches:
            stats = results.setdefault(search.series, OrderStatistics(search.total))
            if search.rank == search.before or search.low == search.high:
                stats.at[search.rank] = search.low
            elif search.rank == search.before + search.size - 1:
                stats.at[search.rank] = search.high
            else:
                pending.append(search)
        if not pending:
            return results
        search_window = Window.partitionBy("series", "rank").orderBy("fine_bin")
        offset = col("before") + F.sum("size").over(search_window) - col("size")
        bins = build_fine_histogram(values, pending).withColumn("before", offset)
        searches = _collect_bins_containing_rank(bins)


def _series_fine_histogram(values: DataFrame, searches: list[Row]) -> DataFrame:
    """Build a fine histogram for each search from the values in its own series."""
    search_bins = broadcast(
        create_local_df(values.sparkSession, searches, _SEARCH_SCHEMA)
    )
    binned = _with_fine_bin(values.join(search_bins, ["series", "coarse_bin"]))
    return _histogram(binned, _FINE_BIN_KEY)


def _expanding_fine_histogram(values: DataFrame, searches: list[Row]) -> DataFrame:
    """Build a fine histogram for each search from the values in all earlier series.

    Overlapping search ranges are merged into one grid, so each value is counted once and only
    the per-series counts are joined to the searches.
    """
    spark, ranges = values.sparkSession, []
    for search in sorted(searches, key=lambda search: search.low):
        if ranges and search.low <= ranges[-1][2]:
            ranges[-1][2] = max(ranges[-1][2], search.high)
        else:
            ranges.append([search.coarse_bin, search.low, search.high])
    grids = broadcast(
        create_local_df(spark, ranges, "coarse_bin double, low double, high double")
    )
    binned = _with_fine_bin(values.join(grids, "coarse_bin"))
    counts = binned.groupBy(
        col("series").alias("member"), "coarse_bin", "low", "fine_bin"
    ).agg(
        F.count("*").alias("n"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
    )
    search_bins = broadcast(create_local_df(spark, searches, _SEARCH_SCHEMA))
    joined = counts.drop("low").join(search_bins, "coarse_bin")
    return (
        joined.filter("member < series AND least BETWEEN low AND high")
        .groupBy(*_FINE_BIN_KEY)
        .agg(
            F.sum("n").alias("size"),
            F.min("least").alias("low"),
            F.max("most").alias("high"),
        )
    )


def _with_fine_bin(df: DataFrame) -> DataFrame:
    value = col("value")
    low = col("low")
    high = col("high")
    fine_bin = floor((value - low) / (high - low) * _FINE_BINS)
    return df.filter(value.between(low, high)).withColumn("fine_bin", fine_bin)
