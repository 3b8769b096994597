"""Tests for hidden Markov models, checked against brute-force enumeration of state paths."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfpast.frames import create_local_df
from halfpast.models import hmm
from halfpast.models.batches import to_padded
from halfpast.operators import regimes
from halfpast.plans import regimes as plans
from halfpast.sources.models import (
    load_regime_models,
    regime_model_to_rows,
    write_regime_models,
)
from tests.support import column, day


def make_regime_model(start, trans, means, variances, model_id=1):
    parameters = (
        np.array(values, float) for values in (start, trans, means, variances)
    )
    return hmm.RegimeModel(model_id, *parameters)


THREE_STATE_MODEL = make_regime_model(
    start=[0.6, 0.0, 0.4],
    trans=[[0.7, 0.3, 0], [0.2, 0.5, 0.3], [0.1, 0.1, 0.8]],
    means=[-1, 0.1, 1.3],
    variances=[0.3, 1, 0.5],
)
SERIES = {"A": [-1.2, 0.3, 2.0, 1.1, -0.4], "B": [0.7], "C": [1.5, -2.0, 0.1]}


def enumerate_paths(model, values):
    """Return all state paths and their joint densities with the observed values."""
    paths = np.array(list(product(range(model.n_states), repeat=len(values))))
    variances = model.variances[paths]
    residuals = values - model.means[paths]
    emissions = np.exp(-(residuals**2) / 2 / variances) / np.sqrt(2 * np.pi * variances)
    trans_probs = model.trans[paths[:, :-1], paths[:, 1:]]
    return paths, model.start[paths[:, 0]] * trans_probs.prod(axis=1) * emissions.prod(
        axis=1
    )


def refit_by_enumeration(model, series, iterations):
    for _ in range(iterations):
        posteriors, trans_counts = [], np.zeros_like(model.trans)
        for values in series:
            paths, density = enumerate_paths(model, values)
            path_probs = density / density.sum()
            posteriors.append(
                np.tensordot(path_probs, np.eye(model.n_states)[paths], 1)
            )
            np.add.at(trans_counts, (paths[:, :-1], paths[:, 1:]), path_probs[:, None])
        weights, values = np.vstack(posteriors), np.concatenate(series)[:, None]
        means = (weights * values).sum(axis=0) / weights.sum(axis=0)
        variances = (weights * (values - means) ** 2).sum(axis=0) / weights.sum(axis=0)
        start = np.mean([posterior[0] for posterior in posteriors], axis=0)
        model = make_regime_model(
            start,
            trans_counts / trans_counts.sum(axis=1)[:, None],
            means,
            variances.clip(1e-3),
        )
    return model, sum(
        np.log(enumerate_paths(model, values)[1].sum()) for values in series
    )


def assert_same_fit(actual, expected):
    assert actual[1] == pytest.approx(expected[1], abs=1e-9)
    for name in ("start", "trans", "means", "variances"):
        np.testing.assert_allclose(
            getattr(actual[0], name), getattr(expected[0], name), atol=1e-9
        )


def decode(model, *series):
    values, mask = to_padded(pa.array(series, pa.list_(pa.float64())))
    paths = hmm.decode_viterbi_paths(model, values, mask)
    return [path[row_mask].tolist() for path, row_mask in zip(paths, mask, strict=True)]


@pytest.fixture(scope="module")
def sequences(spark):
    rows = [
        (key, day(3 * n + 1), x) for key, xs in SERIES.items() for n, x in enumerate(xs)
    ]
    rows += [("A", day(2), None), ("EMPTY", day(2), None)]
    panel_df = create_local_df(
        spark, rows[::-1], "stock_id string, trade_date date, x double"
    )
    return regimes.to_sequences(panel_df, "x", ["stock_id"])


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.floats(-3, 3), min_size=1, max_size=6), min_size=1, max_size=4)
)
def test_viterbi_returns_most_probable_path(series):
    for values, path in zip(series, decode(THREE_STATE_MODEL, *series), strict=True):
        paths, density = enumerate_paths(THREE_STATE_MODEL, values)
        assert density[paths.tolist().index(path)] == pytest.approx(
            density.max(), rel=1e-9, abs=0
        )


def test_viterbi_breaks_ties_by_lowest_final_state():
    alternating_model = make_regime_model([0.5, 0.5], [[0, 1], [1, 0]], [0, 0], [1, 1])
    assert decode(alternating_model, [0.3] * 4, [0.3] * 3) == [[1, 0, 1, 0], [0, 1, 0]]


def test_long_series_with_extreme_outlier_is_numerically_stable():
    sticky_model = make_regime_model(
        [0.5, 0.5], [[0.9, 0.1], [0.1, 0.9]], [-1, 1], [0.25, 0.3]
    )
    values = [1e200] + [-1, -1, 0.2, -1, 1, 1, 1] * 500
    assert decode(sticky_model, values) == [[1] + [0, 0, 0, 0, 1, 1, 1] * 500]
    log_probs, log_evidence = hmm.filter_states(sticky_model, np.array([values]))
    assert np.isfinite(log_evidence.sum())
    np.testing.assert_allclose(np.exp(log_probs).sum(axis=2), 1)


def test_majority_vote_breaks_ties_by_lowest_state(spark):
    votes_df = create_local_df(spark, [([2, 1, 2, 1, 3],)], "states array<int>")
    assert regimes.with_majority_vote(votes_df).collect() == [(1, 2, 5)]


def test_filtering_has_no_lookahead(sequences):
    rows = regimes.filter_regimes(sequences, [THREE_STATE_MODEL]).collect()
    assert len(rows) == 3 * sum(map(len, SERIES.values()))
    for row in rows:
        history = SERIES[row.stock_id][: row.trade_date.day // 3 + 1]
        paths, density = enumerate_paths(THREE_STATE_MODEL, history)
        expected_prob = density[paths[:, -1] == row.state_no].sum() / density.sum()
        assert row.probability == pytest.approx(expected_prob)
        assert row.log_likelihood == pytest.approx(np.log(density.sum()))


def test_pooled_fit_aggregates_series_across_partitions(sequences, many_partitions):
    expected = refit_by_enumeration(THREE_STATE_MODEL, list(SERIES.values()), 3)
    assert_same_fit(regimes.fit_pooled(sequences, THREE_STATE_MODEL, 3), expected)


def test_models_are_refitted_independently(sequences):
    models = [THREE_STATE_MODEL, plans.INITIAL_TWO_STATE_MODEL]
    fits = regimes.refit_models(sequences.where("stock_id = 'A'"), models, 3)
    for model, fit in zip(models, fits, strict=True):
        assert_same_fit(fit, refit_by_enumeration(model, [SERIES["A"]], 3))


def test_refit_preserves_parameters_of_unvisited_state(sequences):
    initial_model = make_regime_model(
        [0.5, 0.5], [[0.6, 0.4], [0.3, 0.7]], [0, 50], [1, 1e-4]
    )
    ((fitted_model, _),) = regimes.refit_models(
        sequences.where("stock_id = 'A'"), [initial_model]
    )
    assert regime_model_to_rows(fitted_model)[1] == (
        1,
        1,
        0,
        50,
        1e-4,
        [0.3, 0.7],
        None,
    )


def test_models_round_trip_through_storage(spark, tmp_path):
    write_regime_models(spark, [THREE_STATE_MODEL], str(tmp_path))
    (loaded,) = load_regime_models(spark, str(tmp_path))
    assert regime_model_to_rows(loaded) == regime_model_to_rows(THREE_STATE_MODEL)


def test_refitting_stored_models_increases_likelihood(spark, data_dir):
    filtered = plans.regime_filter(spark, data_dir).toPandas().sort_values("trade_date")
    np.testing.assert_allclose(
        filtered.groupby(["model_id", "trade_date"]).probability.sum(), 1
    )
    refitted = plans.refit_regime_models(spark, data_dir).toPandas()
    np.testing.assert_allclose(
        refitted.groupby(["model_id", "state_no"]).trans_prob.sum(), 1
    )
    before = filtered.groupby("model_id").log_likelihood.last()
    after = refitted.groupby("model_id").log_likelihood.last()
    assert (after > before).all()


def test_pooled_model_has_low_and_high_variance_states(spark, data_dir):
    states_df = plans.fit_pooled_regime_model(spark, data_dir)
    low_variance, high_variance = column(states_df, "state_variance", "state_no")
    assert low_variance < high_variance
    assert sum(column(states_df, "start_prob", "state_no")) == pytest.approx(1)


MIXTURES = [
    [(0.7, -1, 0.1), (0.3, 2, 0.2)],
    [(1, 0, 1)],
    [(0.5, 1, 0.1), (0, 0, 1), (0.5, -2, 3)],
]


def test_stored_mixture_decoding_matches_exhaustive_search(spark, tmp_path):
    start = THREE_STATE_MODEL.start
    trans = THREE_STATE_MODEL.trans
    reordered = [components[::-1] for components in MIXTURES]
    mixture_models = [
        hmm.build_mixture_model(n, start, trans, mixtures)
        for n, mixtures in ((2, MIXTURES), (3, reordered))
    ]
    write_regime_models(spark, [THREE_STATE_MODEL, *mixture_models], str(tmp_path))
    models = load_regime_models(spark, str(tmp_path))

    def mixture_density(state, x):
        weights, means, variances = np.transpose(MIXTURES[state])
        return weights @ (
            np.exp(-((x - means) ** 2) / 2 / variances) / np.sqrt(2 * np.pi * variances)
        )

    values = [-1.2, 2.1, 2.0, 0.2, -4.0, 1.1, -0.9]
    emissions = np.array(
        [[mixture_density(state, value) for state in range(3)] for value in values]
    )
    paths = np.array(list(product(range(3), repeat=len(values))))
    steps = np.arange(len(values))
    trans_probs = trans[paths[:, :-1], paths[:, 1:]].prod(axis=1)
    best_path = paths[
        (
            start[paths[:, 0]] * trans_probs * emissions[steps, paths].prod(axis=1)
        ).argmax()
    ]

    rows = [(day(day_number), value) for day_number, value in enumerate(values, 1)]
    sequences_df = regimes.to_sequences(
        create_local_df(spark, rows, "trade_date date, x double"), "x"
    )
    decoded = (
        regimes.decode_paths_with_votes(sequences_df, models)
        .orderBy("trade_date")
        .toPandas()
    )
    assert decoded[decoded.model_id == 1].state_no.tolist() != best_path.tolist()
    for _, group in decoded[decoded.model_id > 1].groupby("model_id"):
        assert (
            group.state_no.tolist()
            == group.market_regime.tolist()
            == best_path.tolist()
        )
        np.testing.assert_allclose(
            group.log_density, np.log(emissions[steps, best_path])
        )


def test_mixtures_stay_finite_for_outliers_and_reject_invalid_components():
    model = hmm.build_mixture_model(
        1, THREE_STATE_MODEL.start, THREE_STATE_MODEL.trans, MIXTURES
    )
    assert np.isfinite(hmm.state_log_densities(model, np.array([1e300, -1e6]))).all()
    for components in ([], [(0.5, 0, 1)], [(1, 0, 0)], [(2, 0, 1), (-1, 0, 1)]):
        with pytest.raises(ValueError, match="no mixture"):
            hmm.build_mixture_model(1, [1.0], [[1.0]], [components])


def refit_mixtures_by_enumeration(model, series, iterations):
    """Refit a mixture model by treating each component as a state and enumerating all paths."""
    for iteration in range(iterations + 1):
        component_states = np.repeat(
            range(model.n_states), [len(mixture) for mixture in model.components]
        )
        weights, means, variances = np.vstack(model.components).T
        chain_params = (
            model.start[component_states] * weights,
            model.trans[np.ix_(component_states, component_states)] * weights,
        )
        enumerations = [
            enumerate_paths(make_regime_model(*chain_params, means, variances), values)
            for values in series
        ]
        if iteration == iterations:
            return model, sum(np.log(density.sum()) for _, density in enumerations)

        posteriors, trans_counts = [], np.zeros_like(model.trans)
        for paths, density in enumerations:
            path_probs = density / density.sum()
            posteriors.append(
                np.tensordot(path_probs, np.eye(len(component_states))[paths], 1)
            )
            np.add.at(
                trans_counts,
                (component_states[paths[:, :-1]], component_states[paths[:, 1:]]),
                path_probs[:, None],
            )
        start = np.bincount(
            component_states,
            np.mean([posterior[0] for posterior in posteriors], axis=0),
        )
        posteriors, values = np.vstack(posteriors).T, np.concatenate(series)
        mixtures = [[] for _ in start]
        for state, responsibilities, mean, variance in zip(
            component_states, posteriors, means, variances, strict=True
        ):
            if responsibilities.any():
                mean = np.average(values, weights=responsibilities)
                variance = max(
                    np.average((values - mean) ** 2, weights=responsibilities), 1e-3
                )
            mixtures[state].append(
                (
                    responsibilities.sum()
                    / posteriors[component_states == state].sum(),
                    mean,
                    variance,
                )
            )
        model = hmm.build_mixture_model(
            1, start, trans_counts / trans_counts.sum(axis=1)[:, None], mixtures
        )


def test_mixture_refit_matches_component_enumeration(sequences, many_partitions):
    mixture_model = hmm.build_mixture_model(
        1, THREE_STATE_MODEL.start, THREE_STATE_MODEL.trans, MIXTURES
    )
    gaussian_fit, pooled_fit = regimes.fit_all_pooled(
        sequences, [THREE_STATE_MODEL, mixture_model], 2
    )
    (single_stock_fit,) = regimes.refit_models(
        sequences.where("stock_id = 'A'"), [mixture_model], 2
    )
    assert_same_fit(
        gaussian_fit, refit_by_enumeration(THREE_STATE_MODEL, list(SERIES.values()), 2)
    )
    for fit, series in (
        (pooled_fit, list(SERIES.values())),
        (single_stock_fit, [SERIES["A"]]),
    ):
        expected = refit_mixtures_by_enumeration(mixture_model, series, 2)
        assert_same_fit(fit, expected)
        actual_components, expected_components = (
            np.vstack(model.components) for model, _ in (fit, expected)
        )
        np.testing.assert_allclose(actual_components, expected_components, atol=1e-9)


@settings(deadline=None, database=None)
@given(st.lists(st.floats(-1e4, 1e4), min_size=1, max_size=12), st.integers(2, 4))
def test_heavy_tails_preserve_moments_and_refit_never_decreases_likelihood(
    values, n_components
):
    model = hmm.with_heavy_tails(THREE_STATE_MODEL, n_components)
    padded = to_padded(pa.array([values]))
    assert_same_fit((model, 0), (THREE_STATE_MODEL, 0))
    log_likelihoods = []
    for _ in range(4):
        counts = hmm.expected_counts(model, *padded)
        log_likelihoods.append(hmm.log_likelihood(counts))
        model = hmm.reestimate(model, counts)
    assert (np.diff(log_likelihoods) > -1e-6).all()


def test_mixture_outperforms_gaussian_on_heavy_tailed_holdout(spark):
    values = np.random.default_rng(3).standard_t(2.5, size=(40, 60))
    full_df = create_local_df(
        spark, zip(values.tolist()), "values array<double>"
    ).repartition(3)
    train_df = full_df.selectExpr("slice(values, 1, 40) AS values")
    gaussian_model = make_regime_model([1], [[1]], [0], [1])
    initial_models = [gaussian_model, hmm.with_heavy_tails(gaussian_model)]

    best_result, gaussian_result = regimes.evaluate_models(
        train_df, full_df, initial_models, 3
    )
    train, holdout = values[:, :40], values[:, 40:]
    log_densities = (
        -((holdout - train.mean()) ** 2 / train.var() + np.log(2 * np.pi * train.var()))
        / 2
    )
    assert gaussian_result.held_out_log_likelihood == pytest.approx(log_densities.sum())
    assert (
        best_result.model.components
        and best_result.held_out_log_likelihood > log_densities.sum() + 50
    )
    assert regimes.evaluate_models(train_df.limit(0), full_df.limit(0), initial_models)[
        0
    ] == (gaussian_model, 0, 0)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize(
    "query", [plans.refit_mixture_regime_models, plans.select_regime_emissions]
)
def test_stored_mixtures_are_valid_distributions(spark, request, query, tables):
    rows = query(spark, request.getfixturevalue(tables)).toPandas()
    assert rows.component_no.max() > 0 and np.isfinite(rows.log_likelihood).all()
    np.testing.assert_allclose(rows.groupby(["model_id", "state_no"]).weight.sum(), 1)
    np.testing.assert_allclose(rows.trans.map(sum), 1)
    if "is_best" in rows:
        (best_log_likelihood,) = set(rows[rows.is_best].held_out_log_likelihood)
        assert best_log_likelihood == rows.held_out_log_likelihood.max()
