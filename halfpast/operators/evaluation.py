"""Evaluate predictions against realized targets: by slice, by rank, by decile and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    var_pop,
    when,
    xxhash64,
)

from halfpast.functions.moments import weighted_mean
from halfpast.functions.numeric import as_correlation, from_bps, create_named_map
from halfpast.operators.r2 import (
    SUMMARY_COLUMNS,
    is_labelled,
    merge_summaries,
    r2_from_summary,
    summary_aggregates,
)
from halfpast.operators.ranking import with_mid_rank, with_position
from halfpast.settings import STOCK_DAY

RUN_DAY_KEYS = ["run_id", "trade_date"]


def with_outcomes(predictions: DataFrame, dataset: DataFrame) -> DataFrame:
    """Add ``target`` and ``sample_weight`` to predictions; both are null for unmatched rows."""
    labels = dataset.select(*STOCK_DAY, "target", "sample_weight")
    return predictions.join(labels, STOCK_DAY, "left")


def r2_by_slice(scored: DataFrame) -> DataFrame:
    """Compute the weighted R-squared by day, by regime, by stock and overall, in one pass."""
    slices = create_named_map(
        day=col("trade_date").cast("string"),
        regime=coalesce(col("market_regime").cast("string"), lit("none")),
        stock=col("stock_id"),
        all=lit("all"),
    )
    keys = ["slice_kind", "slice_value"]
    exploded = scored.filter(is_labelled()).select("*", explode(slices).alias(*keys))
    summaries = exploded.groupBy(*keys).agg(*summary_aggregates())
    return summaries.select(*keys, "n_used", r2_from_summary().alias("r2"))


def daily_rank_correlation(outcomes: DataFrame) -> DataFrame:
    """Compute the Spearman correlation of prediction and target per run and day.

    The correlation is null if either one is constant.
    """
    pairs = outcomes.dropna(subset="target")
    unpivot_expr = posexplode(array("pred", "target")).alias("side", "value")
    unpivoted = pairs.select(*RUN_DAY_KEYS, "stock_id", unpivot_expr)
    ranks = (
        with_mid_rank(unpivoted, [*RUN_DAY_KEYS, "side"], "value", unique="stock_id")
        .groupBy(*RUN_DAY_KEYS, "stock_id")
        .agg(
            min_by("rank", "side").alias("by_pred"),
            max_by("rank", "side").alias("by_target"),
        )
    )
    scale = sqrt(var_pop("by_pred") * var_pop("by_target"))
    correlation = as_correlation(covar_pop("by_pred", "by_target"), scale).alias(
        "rank_corr"
    )
    return ranks.groupBy(*RUN_DAY_KEYS).agg(count("*").alias("n_pairs"), correlation)


def prediction_deciles(outcomes: DataFrame) -> DataFrame:
    """Compute the weighted mean prediction and target per run and within-day prediction decile."""
    labelled = outcomes.filter(is_labelled()).drop("pred_time")
    ranked = with_position(labelled, RUN_DAY_KEYS, ["pred", "stock_id"])
    decile = expr("int(10 * position div group_size) + 1").alias("decile")
    weight = col("sample_weight")
    return ranked.groupBy("run_id", decile).agg(
        count("*").alias("n_rows"),
        weighted_mean(col("pred"), weight).alias("mean_pred"),
        weighted_mean(from_bps(col("target")), weight).alias("mean_target"),
    )


def daily_summaries(outcomes: DataFrame) -> DataFrame:
    """Compute one R-squared summary per run and day. Also supports streaming DataFrames."""
    return outcomes.groupBy(*RUN_DAY_KEYS).agg(*summary_aggregates())


def running_r2(summaries: DataFrame) -> DataFrame:
    """Compute each run's daily and cumulative R-squared for every day with labelled rows."""
    run_window = Window.partitionBy("run_id").orderBy("trade_date")
    daily = summaries.filter("n_used > 0").withColumns(
        {"n_day": col("n_used"), "day_r2": r2_from_summary()}
    )
    merged = daily.select(
        *RUN_DAY_KEYS, "n_day", "day_r2", *merge_summaries(run_window)
    )
    cumulative_r2 = r2_from_summary().alias("running_r2")
    return merged.select(
        *RUN_DAY_KEYS, col("n_day").alias("n_used"), "day_r2", cumulative_r2
    )


def bootstrap_r2(
    summaries: DataFrame,
    n_resamples: int = 4_000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute each run's R-squared with a percentile bootstrap confidence interval.

    Only daily summaries are resampled (with replacement), so the cost does not grow with the
    number of stocks. Sampling hashes the seed with the resample and draw indices, so results do
    not depend on partitioning or retries.
    """
    day_summary = when(col("n_used") > 0, struct("trade_date", *SUMMARY_COLUMNS))
    runs = summaries.groupBy("run_id").agg(
        sort_array(collect_list(day_summary)).alias("days"), *merge_summaries()
    )
    run_cols = ["run_id", "n_days", "r2"]
    run_stats = runs.withColumns(
        {"n_days": size("days").cast("bigint"), "r2": r2_from_summary()}
    )
    resample_ids = when(col("n_days") > 1, sequence(lit(1), lit(n_resamples)))
    day_index = pmod(
        xxhash64(lit(seed), "resample", "draw"), greatest("n_days", lit(1))
    )
    sampled_days = (
        run_stats.withColumn("resample", explode_outer(resample_ids))
        .repartition(
            summaries.sparkSession.sparkContext.defaultParallelism, "run_id", "resample"
        )
        .withColumn("draw", explode(sequence(lit(1), greatest("n_days", lit(1)))))
        .select(*run_cols, "resample", get("days", day_index.cast("int")).alias("day"))
        .select(*run_cols, "resample", "day.*")
    )
    resampled = sampled_days.groupBy(*run_cols, "resample").agg(*merge_summaries())
    tail_prob = (1 - confidence) / 2
    bounds = [
        expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY drawn_r2) AS {name}")
        for name, quantile in (("r2_low", tail_prob), ("r2_high", 1 - tail_prob))
    ]
    resample_r2 = when(isnotnull("resample"), r2_from_summary())
    return resampled.withColumn("drawn_r2", resample_r2).groupBy(*run_cols).agg(*bounds)
