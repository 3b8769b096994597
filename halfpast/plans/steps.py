"""Individual pipeline steps exposed as standalone queries, for tracing a value through a build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, explode, inline_outer, lit

from halfpast import frames
from halfpast.functions import clock, numeric
from halfpast.operators import (
    dataset,
    lags,
    panel,
    quantiles,
    regimes,
    scaling,
    scoring,
    targets,
)
from halfpast.operators.cleaning import clean_daily_reports, deduplicate_bars
from halfpast.operators.increments import bar_increments, bars_with_previous_measures
from halfpast.operators.returns import forward_returns, with_forward_return
from halfpast.operators.sessions import session_marks
from halfpast.operators.weights import market_returns, market_return_contribution
from halfpast.plans import inputs
from halfpast.settings import (
    BAR_KEY,
    BAR_MEASURES,
    CUTOFF,
    LAGS,
    STOCK_DAY,
    DatasetSettings,
    DateRange,
    TargetOptions,
)
from halfpast.sources import prediction_files
from halfpast.sources.dataset_files import read_dataset, write_dataset
from halfpast.sources.models import load_regime_models, load_tree_models
from halfpast.sources.tables import read_table
from halfpast.sources.vendor_files import BAR_FEED, DAILY_FEED, read_feed, write_feed
from halfpast.storage import materialize, new_shared_path

# File I/O


def scan_intraday_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows from the intraday bar CSV files."""
    path = new_shared_path(spark, "vendor-files")
    write_feed(inputs.raw_bars(spark, data_dir), path, BAR_FEED)
    return read_feed(spark, path, BAR_FEED)


def _read_daily_files(
    spark: SparkSession, data_dir: str, date_range: DateRange
) -> DataFrame:
    path = new_shared_path(spark, "vendor-files")
    write_feed(
        inputs.raw_daily(spark, data_dir), path, DAILY_FEED, omit_if_empty="venue"
    )
    return read_feed(spark, path, DAILY_FEED, date_range)


def scan_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows from the daily CSV files, with or without the venue column."""
    return _read_daily_files(spark, data_dir, DateRange())


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily files dated 2024-02-01 or later, pruning the rest by file name."""
    return _read_daily_files(spark, data_dir, DateRange.parse(start="2024-02-01"))


def date_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date from each file name in both feeds and the stored dataset."""
    tables = ("intraday_bars", "daily_attrs", "stored_features")
    files_df = frames.union_all(
        read_table(spark, data_dir, t).select("file_name") for t in tables
    )
    return files_df.distinct().withColumn(
        "file_date", clock.parse_file_name_date(col("file_name"))
    )


def scan_processed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full stored dataset from its daily CSV files, with one typed column per lag."""
    return read_dataset(spark, inputs.restore_dataset_files(spark, data_dir))


def write_dataset_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the test period in the stored dataset, then count rows for every stored date."""
    path = inputs.restore_dataset_files(spark, data_dir)
    _, test_df = inputs.train_test_split(spark, data_dir)
    write_dataset(test_df, path)
    return (
        read_dataset(spark, path).groupBy("trade_date").agg(count("*").alias("n_rows"))
    )


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main model's predictions to CSV and read them back."""
    path = new_shared_path(spark, "predictions")
    prediction_files.write_predictions(
        materialize(format_predictions(spark, data_dir)), path
    )
    return prediction_files.read_predictions(spark, path)


# Bar panel


def compose_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp and source file of each valid bar."""
    return inputs.valid_bars(spark, data_dir).select(*BAR_KEY, "file_name")


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid bar to its 15-minute slot and flag bars at the 15:30 cutoff."""
    slot_ts = clock.slot_end(clock.slot_number()).alias("slot_ts")
    is_at_cutoff = clock.is_at(CUTOFF).alias("is_at_cutoff")
    return inputs.valid_bars(spark, data_dir).select(*BAR_KEY, slot_ts, is_at_cutoff)


def project_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the keys and measures of valid bars, pruning the wide remark column from the scan."""
    return inputs.valid_bars(spark, data_dir).select(*BAR_KEY, *BAR_MEASURES)


def union_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid rows of both feeds by column name, matching the panel stream's input."""
    daily_df = clean_daily_reports(inputs.raw_daily(spark, data_dir))
    return frames.union_all([inputs.valid_bars(spark, data_dir), daily_df])


def join_bars_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid bar to every daily row with the same stock and date."""
    daily_df = clean_daily_reports(inputs.raw_daily(spark, data_dir))
    return panel.join_bars_daily(inputs.valid_bars(spark, data_dir), daily_df)


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading calendar: all dates with at least one valid bar."""
    return frames.distinct_dates(inputs.valid_bars(spark, data_dir))


def _deduplicated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_bars(inputs.valid_bars(spark, data_dir)).select(
        *BAR_KEY, *BAR_MEASURES
    )


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the deduplicated bars by stock and timestamp."""
    return _deduplicated_bars(spark, data_dir).orderBy("stock_id", "ts")


def split_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated bars, flagging those after 15:30."""
    return _deduplicated_bars(spark, data_dir).withColumn(
        "is_late", clock.is_after(CUTOFF)
    )


def snapshot_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated bars at exactly 15:30, keyed by stock and date."""
    return _deduplicated_bars(spark, data_dir).filter(clock.is_at(CUTOFF)).drop("ts")


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill null measures in the deduplicated bars within each stock-day."""
    filled_cols = [
        coalesce(name, f"earlier_{name}").alias(name) for name in BAR_MEASURES
    ]
    return bars_with_previous_measures(inputs.valid_bars(spark, data_dir)).select(
        *BAR_KEY, *filled_cols
    )


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's incremental and cumulative return."""
    return bar_increments(inputs.valid_bars(spark, data_dir)).select(
        *BAR_KEY, "cum_ret", "bar_ret"
    )


def bar_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's incremental and cumulative volume."""
    bars_df = bar_increments(inputs.valid_bars(spark, data_dir))
    return bars_df.select(*BAR_KEY, "cum_volume", "bar_volume")


# Prediction target


def _forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_forward_return(session_marks(inputs.valid_bars(spark, data_dir)))


def closing_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first return leg, from cutoff to close, along with its session marks."""
    returns_df = _forward_returns(spark, data_dir).filter("is_complete")
    return returns_df.select(*STOCK_DAY, "at_cutoff", "at_close", "close_ret")


def next_cutoff_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the second leg, the next day's return at the cutoff, keeping incomplete days."""
    returns_df = _forward_returns(spark, data_dir).filter("has_early")
    return returns_df.select(*STOCK_DAY, "at_cutoff", "next_cutoff")


def join_return_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both return legs for each complete stock-day."""
    return forward_returns(session_marks(inputs.valid_bars(spark, data_dir))).drop(
        "fwd"
    )


def _scaled_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled_df = targets.scaled_returns(
        inputs.valid_bars(spark, data_dir), inputs.daily(spark, data_dir)
    )
    return scaled_df.filter("is_complete")


def join_target_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each forward return to the volatility estimate used to scale it."""
    return _scaled_returns(spark, data_dir).select(*STOCK_DAY, "fwd", "est_vol")


def normalize_by_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility-scaled forward returns, before clipping."""
    return _scaled_returns(spark, data_dir).select(*STOCK_DAY, "scaled")


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact clip bounds and quartiles of the scaled forward returns."""
    levels = [0.01, 0.25, 0.5, 0.75, 0.99]
    scaled_df = targets.materialize_scaled_returns(
        inputs.valid_bars(spark, data_dir), inputs.daily(spark, data_dir)
    )
    rows = zip(
        levels, quantiles.exact_quantiles(scaled_df, "scaled", levels), strict=True
    )
    return frames.create_local_df(spark, rows, "share double, scaled double")


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an alternative target: unscaled and clipped at the 5% and 95% quantiles."""
    options = TargetOptions(scale_by_volatility=False, quantiles=(0.05, 0.95))
    bars_df = inputs.valid_bars(spark, data_dir)
    daily_df = inputs.daily(spark, data_dir)
    targets_df = targets.stock_day_targets(
        bars_df, daily_df, DatasetSettings(target=options)
    )
    return targets_df.filter("is_complete").selectExpr(
        *STOCK_DAY, "scaled AS fwd", "target"
    )


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop null targets, leaving those eligible for use as daily lags."""
    return (
        inputs.stock_days(spark, data_dir)
        .dropna(subset="target")
        .select(*STOCK_DAY, "target")
    )


# Features, weights and regimes


def lagged_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's previous target, where one exists."""
    return lags.daily_lags(inputs.stock_days(spark, data_dir), count=1)


def _select_lag_arrays(df: DataFrame, *prefixes: str) -> DataFrame:
    array_cols = [
        numeric.double_array(LAGS.blocks[prefix]).alias(prefix) for prefix in prefixes
    ]
    return df.select(*STOCK_DAY, *array_cols)


def daily_lag_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily lags as one array per stock-day, oldest first."""
    return _select_lag_arrays(
        lags.daily_lags(inputs.stock_days(spark, data_dir)), "ret_d"
    )


def intraday_lag_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intraday return and volume lags as two arrays per stock-day, oldest first."""
    return _select_lag_arrays(
        lags.intraday_lags(inputs.valid_bars(spark, data_dir)), "ret_t", "volume_t"
    )


def join_feature_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 72 unscaled lags for each stock-day that has daily or intraday lags."""
    stock_days_df = inputs.stock_days(spark, data_dir)
    return lags.rolling_features(inputs.valid_bars(spark, data_dir), stock_days_df)


def sqrt_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the square root of liquidity, from which each stock's weight is derived."""
    size_col = numeric.sqrt_liquidity(col("mdv_63")).alias("size")
    return inputs.daily(spark, data_dir).select(*STOCK_DAY, "mdv_63", size_col)


def join_weighted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's contribution to the daily market return."""
    weighted_df = inputs.weighted_stock_days(spark, data_dir)
    return weighted_df.select(
        *STOCK_DAY,
        "sample_weight",
        "ret_d_1",
        market_return_contribution().alias("term"),
    )


def ensemble_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's majority-vote regime and the per-model votes, ordered by model ID."""
    market_df = market_returns(inputs.weighted_stock_days(spark, data_dir))
    models = load_regime_models(spark, data_dir)
    decoded_df = regimes.decode_states(
        regimes.to_sequences(market_df, "market_ret"), models
    )
    votes_df = regimes.with_majority_vote(
        decoded_df.withColumn("ballots", col("states"))
    )
    return votes_df.select("trade_date", "ballots", "market_regime")


def _days_with_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    weighted_df = inputs.weighted_stock_days(spark, data_dir)
    return dataset.with_market_regime(weighted_df, load_regime_models(spark, data_dir))


def join_regime_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the daily market regime to each stock-day that has a bar."""
    return _days_with_regime(spark, data_dir).select(*STOCK_DAY, "market_regime")


def market_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset's day-level columns: previous target, regime, weight and target."""
    stock_days_df = _days_with_regime(spark, data_dir).filter("is_complete")
    return stock_days_df.select(
        *STOCK_DAY, "ret_d_1", "market_regime", "sample_weight", "target"
    )


def scale_to_bps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the previous and current targets to basis points, leaving the weight unchanged."""
    weighted_df = inputs.weighted_stock_days(spark, data_dir).filter("is_complete")
    return dataset.scale_to_bps(
        weighted_df.select(*STOCK_DAY, "ret_d_1", "sample_weight", "target")
    )


def _dataset(
    spark: SparkSession, data_dir: str, settings: DatasetSettings
) -> DataFrame:
    bars_df = inputs.valid_bars(spark, data_dir)
    daily_df = inputs.daily(spark, data_dir)
    return dataset.build_dataset(
        bars_df, daily_df, load_regime_models(spark, data_dir), settings
    )


def join_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modelling dataset without scaling to basis points."""
    return _dataset(spark, data_dir, DatasetSettings(in_bps=False))


def build_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modelling dataset directly from the tables, without a CSV round trip."""
    return _dataset(spark, data_dir, DatasetSettings())


# Scoring


def cast_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored row's regime as a string and as the category code used by the model."""
    regime_col = numeric.parse_regime(col("market_regime")).alias("regime_no")
    stored_df = read_table(spark, data_dir, "stored_features")
    return stored_df.select(*STOCK_DAY, "market_regime", regime_col)


def split_features_label_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each stored row into features, target and weight, with one array per ``part``."""
    parts = dataset.split_dataset(inputs.dataset(spark, data_dir))._asdict()
    return frames.union_all(
        part_df.select(
            lit(part_name).alias("part"),
            *STOCK_DAY,
            numeric.double_array(part_df.drop(*STOCK_DAY).columns).alias("numbers"),
        )
        for part_name, part_df in parts.items()
    )


def score_tree_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored row with every model, in basis points."""
    score_cols = {
        model.name: scoring.score(model) for model in load_tree_models(spark, data_dir)
    }
    scored_df = inputs.dataset(spark, data_dir).withColumn(
        "scores", numeric.create_named_map(**score_cols)
    )
    return scored_df.select(*STOCK_DAY, explode("scores").alias("model_name", "score"))


def unscale_from_bps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main model's prediction and the stored target, both in volatility units."""
    scored_df = inputs.scored_dataset(spark, data_dir)
    return scored_df.select(
        *STOCK_DAY, "pred", numeric.from_bps(col("target")).alias("target")
    )


def format_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the main model's predictions directly from the table, without a CSV round trip."""
    return scoring.format_predictions(inputs.scored_dataset(spark, data_dir))


# Standardization


def _target_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df, _ = inputs.train_test_split(spark, data_dir)
    return scaling.stock_moments(train_df, ["target"])


def entity_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-stock count, mean and standard deviation of the training targets."""
    return scaling.with_stddev(_target_moments(spark, data_dir)).drop("column_no")


def fallback_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fallback mean and standard deviation for stocks unseen in training."""
    return scaling.fallback_moments(_target_moments(spark, data_dir))


def join_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fitted mean and standard deviation to each test row."""
    train_df, test_df = inputs.train_test_split(spark, data_dir)
    stats_df = scaling.Standardizer.fit(train_df, ["target"]).with_parameters(test_df)
    return stats_df.select(*STOCK_DAY, "seen", inline_outer("fit")).drop("column_no")


def zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored target's z-score over its stock's full history."""
    targets_df = inputs.dataset(spark, data_dir).select(*STOCK_DAY, "target")
    return scaling.Standardizer.fit(targets_df, ["target"]).apply(targets_df)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the test period's lagged targets with a scaler fitted on the training targets."""
    train_df, test_df = inputs.train_test_split(spark, data_dir)
    lagged_df = test_df.selectExpr(*STOCK_DAY, "ret_d_1 AS target")
    standardized_df = scaling.Standardizer.fit(train_df, ["target"]).apply(lagged_df)
    return standardized_df.toDF(*STOCK_DAY, "ret_d_1", "z", "basis")
