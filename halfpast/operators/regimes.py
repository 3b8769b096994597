"""Decode, filter and fit hidden Markov models over daily series.

Each series is packed into one row, whose size is bounded by the number of trading days. Spark
distributes the rows across tasks, and each task vectorizes over all series in a batch. The
market is a single series; a panel has one series per stock.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_remove,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lag,
    lit,
    map_from_arrays,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from halfpast.frames import calendar_window
from halfpast.functions.moments import (
    merge_sample_moments,
    sample_stddev,
    sample_moments,
)
from halfpast.models.batches import from_matrix, from_padded, to_matrix, to_padded
from halfpast.models.hmm import (
    RegimeModel,
    expected_counts,
    filter_states,
    log_likelihood,
    build_mixture_model,
    decode_viterbi_paths,
    decode_filtered_states,
    reestimate,
    state_log_densities,
)

EM_ITERATIONS = 10

# When refitting on one series, states with fewer expected outgoing transitions are not updated.
_MIN_DEPARTURES = 1e-6


class ModelEvaluation(NamedTuple):
    """A fitted model with its training and held-out log likelihoods."""

    model: RegimeModel
    log_likelihood: float
    held_out_log_likelihood: float


def to_sequences(
    df: DataFrame, value_col: str, keys: Sequence[str] = (), carried: Sequence[str] = ()
) -> DataFrame:
    """Pack each series into one row of ``days``, ``values`` and ``carried`` column arrays.

    The arrays are sorted by date, and rows with a missing value are dropped.
    """
    steps = sort_array(collect_list(struct("trade_date", value_col, *carried))).alias(
        "steps"
    )
    packed = (
        df.dropna(subset=value_col).groupBy(*keys).agg(steps).filter(size("steps") > 0)
    )
    fields_by_alias = {
        "days": "trade_date",
        "values": value_col,
        **{name: name for name in carried},
    }
    return packed.select(
        *keys,
        *[col("steps")[field].alias(name) for name, field in fields_by_alias.items()],
    )


def decode_states(
    sequences: DataFrame,
    models: Sequence[RegimeModel],
    point_in_time: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return one row per series and day, with each model's Viterbi state in ``states``.

    With ``point_in_time``, use each model's most probable filtered state to avoid look-ahead.
    """
    decode = decode_filtered_states if point_in_time else decode_viterbi_paths

    @arrow_udf("array<array<int>>")
    def decode_batch(value_lists: pa.Array) -> pa.Array:
        values, mask = to_padded(value_lists)
        states = [decode(model, values, mask)[mask] for model in models]
        return from_padded(from_matrix(np.column_stack(states)), mask)

    steps = arrays_zip(col("days").alias("trade_date"), "states", *carried)
    decoded = sequences.withColumn("states", decode_batch("values"))
    return decoded.select(*_series_key_columns(sequences.drop(*carried)), inline(steps))


def explode_states_by_model(
    decoded: DataFrame, models: Sequence[RegimeModel]
) -> DataFrame:
    """Explode :func:`decode_states` output into one row per ``model_id``, with its ``state_no``."""
    model_ids = lit([model.model_id for model in models]).cast("array<bigint>")
    model_states = explode(map_from_arrays(model_ids, "states")).alias(
        "model_id", "state_no"
    )
    return decoded.select("*", model_states).drop("states")


def with_majority_vote(decoded: DataFrame, name: str = "market_regime") -> DataFrame:
    """Replace ``states`` with its mode and the vote counts, breaking ties by the lowest state."""
    vote_counts = transform(
        array_distinct("states"),
        lambda state: struct(
            size(array_remove("states", state)).alias("against"), state.alias("state")
        ),
    )
    vote_columns = {
        name: col("winner.state"),
        "n_votes": size("states") - col("winner.against"),
        "n_models": size("states"),
    }
    with_winner = decoded.withColumn("winner", array_min(vote_counts))
    return with_winner.withColumns(vote_columns).drop("winner", "states")


def market_regimes(
    market: DataFrame, models: Sequence[RegimeModel], point_in_time: bool = False
) -> DataFrame:
    """Decode ``market_ret`` with each model and pick the daily ``market_regime`` by vote."""
    return with_majority_vote(
        decode_states(to_sequences(market, "market_ret"), models, point_in_time)
    )


def decode_paths_with_votes(
    sequences: DataFrame, models: Sequence[RegimeModel]
) -> DataFrame:
    """Return the decoded ``state_no``, its log density and the majority vote per model and day.

    ``log_density`` is the state's emission log density at the day's value. A low density under
    every model means that no regime in the ensemble fits that day.
    """

    @arrow_udf("array<double>")
    def compute_log_densities(values: pa.Array, states: pa.Array) -> pa.Array:
        paths = to_matrix(states, len(models)).T
        day_indices = np.arange(len(values))
        log_pdfs = (state_log_densities(model, values.to_numpy()) for model in models)
        path_log_pdfs = [
            log_pdf[day_indices, path]
            for log_pdf, path in zip(log_pdfs, paths, strict=True)
        ]
        return from_matrix(np.column_stack(path_log_pdfs))

    with_values = sequences.withColumn("value", col("values"))
    decoded = decode_states(with_values, models, carried=["value"])
    per_model = {
        "model_id": lit([model.model_id for model in models]).cast("array<bigint>"),
        "state_no": col("states"),
        "log_density": compute_log_densities("value", "states"),
    }
    votes = with_majority_vote(decoded.withColumns(per_model))
    keys = _series_key_columns(sequences)
    exploded = votes.select(
        *keys, "trade_date", inline(arrays_zip(*per_model)), "market_regime"
    )
    return exploded.select(
        *keys, "model_id", "trade_date", "state_no", "log_density", "market_regime"
    )


def filter_regimes(sequences: DataFrame, models: Sequence[RegimeModel]) -> DataFrame:
    """Compute each state's filtered ``probability`` and the running ``log_likelihood`` per day."""
    return_type = "array<struct<chances: array<double>, log_likelihood: double>>"

    def build_filter_column(model: RegimeModel) -> Column:
        @arrow_udf(return_type)
        def run_forward_filter(value_lists: pa.Array) -> pa.Array:
            values, mask = to_padded(value_lists)
            log_probs, log_evidence = filter_states(model, values)
            fields = (
                from_matrix(np.exp(log_probs[mask])),
                log_evidence.cumsum(axis=1)[mask],
            )
            steps = pa.StructArray.from_arrays(fields, ["chances", "log_likelihood"])
            return from_padded(steps, mask)

        model_id = lit(model.model_id).cast("bigint").alias("model_id")
        return struct(model_id, run_forward_filter("values").alias("step"))

    keys = _series_key_columns(sequences)
    by_model = sequences.select(
        *keys, "days", inline(array(*map(build_filter_column, models)))
    )
    steps = inline(arrays_zip(col("days").alias("trade_date"), "step"))
    states = posexplode("step.chances").alias("state_no", "probability")
    by_day = by_model.select(*keys, "model_id", steps)
    return by_day.select(*keys, "model_id", "trade_date", states, "step.log_likelihood")


def refit_models(
    sequence: DataFrame, models: Sequence[RegimeModel], iterations: int = EM_ITERATIONS
) -> list[tuple[RegimeModel, float]]:
    """Refit every model to a single series using Baum-Welch, one model per task.

    Returns (model, log likelihood) pairs. The models are unchanged if ``sequence`` is empty.
    """

    @arrow_udf("struct<log_likelihood: double, parameters: array<array<double>>>")
    def fit_batch(model_indices: pa.Array, value_lists: pa.Array) -> pa.Array:
        results = []
        for row_idx, model_idx in enumerate(model_indices.to_pylist()):
            model = models[model_idx]
            series = to_padded(value_lists.slice(row_idx, 1))
            for _ in range(iterations):
                model = reestimate(
                    model, expected_counts(model, *series), _MIN_DEPARTURES
                )
            params = (
                model.start,
                model.trans,
                model.means,
                model.variances,
                *(model.components or []),
            )
            results.append(
                {
                    "log_likelihood": log_likelihood(expected_counts(model, *series)),
                    "parameters": [np.ravel(values).tolist() for values in params],
                }
            )
        return pa.array(results)

    per_model = sequence.withColumn("number", explode(lit(list(range(len(models))))))
    fits = per_model.repartition(len(models)).select(
        "number", fit_batch("number", "values")
    )
    refitted = [(model, 0.0) for model in models]
    for model_idx, fit in fits.collect():
        start, trans, means, variances, *mixtures = map(np.array, fit.parameters)
        chain_args = (
            models[model_idx].model_id,
            start,
            trans.reshape(len(start), len(start)),
        )
        if mixtures:
            model = build_mixture_model(
                *chain_args, [components.reshape(-1, 3) for components in mixtures]
            )
        else:
            model = RegimeModel(*chain_args, means, variances)
        refitted[model_idx] = model, fit.log_likelihood
    return refitted


def fit_pooled(
    sequences: DataFrame, model: RegimeModel, iterations: int = EM_ITERATIONS
) -> tuple[RegimeModel, float]:
    """Fit one model jointly to all series using Baum-Welch and return it with its log likelihood.

    Each iteration scans ``sequences`` once, so pass a materialized DataFrame.
    """
    return fit_all_pooled(sequences, [model], iterations)[0]


def fit_all_pooled(
    sequences: DataFrame, models: Sequence[RegimeModel], iterations: int = EM_ITERATIONS
) -> list[tuple[RegimeModel, float]]:
    """Fit several models as in :func:`fit_pooled`, sharing one scan per iteration.

    The models are unchanged if ``sequences`` is empty.
    """
    counts = _pooled_counts(sequences, models)
    if not counts:
        return [(model, 0.0) for model in models]
    for _ in range(iterations):
        models = list(map(reestimate, models, counts))
        counts = _pooled_counts(sequences, models)
    return list(zip(models, map(log_likelihood, counts), strict=True))


def evaluate_models(
    train_sequences: DataFrame,
    full_sequences: DataFrame,
    models: Sequence[RegimeModel],
    iterations: int = EM_ITERATIONS,
) -> list[ModelEvaluation]:
    """Fit models to the training sequences and rank them by held-out log likelihood.

    ``train_sequences`` holds prefixes of the series in ``full_sequences``. Each held-out value is
    scored conditional on all preceding values. The best model comes first; ties keep input order.
    """
    fits = fit_all_pooled(train_sequences, models, iterations)
    counts = _pooled_counts(full_sequences, [model for model, _ in fits])
    totals = list(map(log_likelihood, counts)) or [0.0] * len(fits)
    evaluations = [
        ModelEvaluation(*fit, total - fit[1])
        for fit, total in zip(fits, totals, strict=True)
    ]
    return sorted(
        evaluations, key=lambda evaluation: -evaluation.held_out_log_likelihood
    )


def _pooled_counts(
    sequences: DataFrame, models: Sequence[RegimeModel]
) -> list[np.ndarray]:
    """Sum each model's expected counts over all series. Return an empty list for empty input."""

    def compute_batch_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            series = to_padded(batch["values"])
            for model_idx, model in enumerate(models):
                counts = expected_counts(model, *series)
                keys = {
                    "number": np.full(counts.size, model_idx),
                    "place": np.arange(counts.size),
                }
                yield pa.record_batch({**keys, "expected": counts})

    schema = "number bigint, place bigint, expected double"
    partial_counts = sequences.select("values").mapInArrow(compute_batch_counts, schema)
    totals = sorted(partial_counts.groupBy("number", "place").sum("expected").collect())
    by_model = groupby(totals, key=lambda row: row.number)
    return [np.array([total for *_, total in model_rows]) for _, model_rows in by_model]


def _series_key_columns(sequences: DataFrame) -> list[str]:
    return [name for name in sequences.columns if name not in ("days", "values")]


def regime_spells(regimes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one row per run of consecutive days in the same regime, with target statistics."""
    daily_moments = targets.groupBy("trade_date").agg(*sample_moments(col("target")))
    days = regimes.select("trade_date", "market_regime").join(
        daily_moments, "trade_date", "left"
    )
    regime_changed = ~col("market_regime").eqNullSafe(
        lag("market_regime").over(calendar_window())
    )
    with_spell_id = days.withColumn(
        "spell", count_if(regime_changed).over(calendar_window())
    )
    spells = with_spell_id.groupBy("spell", "market_regime").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        count("*").alias("n_days"),
        *merge_sample_moments(),
    )
    return spells.select(
        "first_date",
        "last_date",
        "market_regime",
        "n_days",
        col("n_values").alias("n_targets"),
        col("mean_value").alias("mean_target"),
        sample_stddev().alias("std_target"),
    )
