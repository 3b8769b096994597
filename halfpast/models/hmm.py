"""Batched hidden Markov models (Rabiner 1989) with Gaussian or Gaussian mixture emissions.

Each routine takes ``values`` and ``present`` of shape (sequences, steps) and is vectorized across
sequences. Probabilities are kept in log space and renormalized at every step, so long sequences
and outliers neither underflow nor cause later evidence to be lost to rounding.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

VARIANCE_FLOOR = 1e-3

# Treat log probabilities this close as tied, so floating-point error does not decide the result.
_TIE_TOLERANCE = 1e-12

# Keeps squared deviations finite for any finite observation.
_MAX_OBSERVATION = 1e100

# Initial ratio by which weight falls and variance grows across a heavy-tailed state's components.
_TAIL_RATIO = 4.0


class MixtureComponent(NamedTuple):
    """One component of a Gaussian mixture."""

    weight: float
    mean: float
    variance: float


@dataclass(frozen=True, eq=False)
class RegimeModel:
    """Start probabilities, transition matrix (from, to), and the mean and variance of each state.

    Emissions are Gaussian, unless ``components`` specifies a mixture for each state.
    """

    model_id: int
    start: np.ndarray
    trans: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    components: list[list[MixtureComponent]] | None = None

    @property
    def n_states(self) -> int:
        return len(self.start)


def build_mixture_model(
    model_id: int,
    start: Sequence[float],
    trans: Sequence[Sequence[float]],
    components: Sequence[Sequence[Sequence[float]]],
) -> RegimeModel:
    """Build a model from any number of mixture components per state, given in any order."""
    mixtures = [
        sorted(MixtureComponent(*map(float, component)) for component in mixture)
        for mixture in components
    ]
    moments = []
    for mixture in mixtures:
        weights, means, variances = parameters = np.reshape(mixture, (-1, 3)).T
        is_valid = (
            np.isfinite(parameters).all()
            and (weights >= 0).all()
            and (variances > 0).all()
        )
        if not is_valid or not np.isclose(weights.sum(), 1):
            raise ValueError(
                f"a state of regime model {model_id} is no mixture of distributions"
            )
        mean = weights @ means
        moments.append((mean, weights @ (variances + (means - mean) ** 2)))
    return RegimeModel(
        model_id, np.array(start), np.array(trans), *np.array(moments).T, mixtures
    )


def with_heavy_tails(model: RegimeModel, n_components: int = 2) -> RegimeModel:
    """Initialize a mixture fit by splitting each state into components of increasing variance.

    Every state keeps its mean and variance. A model that already has mixtures is returned as is.
    """
    if n_components < 1:
        raise ValueError("a state needs at least one component")
    if model.components or n_components == 1:
        return model
    scales = _TAIL_RATIO ** np.arange(n_components)
    weights = 1 / scales / (1 / scales).sum()
    components = [
        np.column_stack(
            np.broadcast_arrays(weights, mean, variance * scales / (weights @ scales))
        )
        for mean, variance in zip(model.means, model.variances, strict=True)
    ]
    return build_mixture_model(model.model_id, model.start, model.trans, components)


def _safe_log(probs: np.ndarray) -> np.ndarray:
    return np.log(probs, out=np.full(probs.shape, -np.inf), where=probs > 0)


def _logsumexp(log_values: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp.reduce(log_values, axis=axis)


def _argmax_lowest_state(scores: np.ndarray) -> np.ndarray:
    """Return the argmax along axis 1, breaking ties by the lowest state index."""
    return (scores >= scores.max(axis=1, keepdims=True) - _TIE_TOLERANCE).argmax(axis=1)


def _log_normal(
    values: np.ndarray, means: np.ndarray, variances: np.ndarray
) -> np.ndarray:
    deviations = values.clip(-_MAX_OBSERVATION, _MAX_OBSERVATION)[..., None] - means
    return -0.5 * (deviations**2 / variances + np.log(2 * np.pi * variances))


def state_log_densities(model: RegimeModel, values: np.ndarray) -> np.ndarray:
    """Return per-state log emission densities along a new last axis. They are always finite."""
    if model.components is None:
        return _log_normal(values, model.means, model.variances)
    mixtures = (np.transpose(mixture) for mixture in model.components)
    log_densities = [
        _logsumexp(_safe_log(weights) + _log_normal(values, *moments), -1)
        for weights, *moments in mixtures
    ]
    return np.stack(log_densities, axis=-1)


def _relative_log_densities(
    model: RegimeModel, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log densities minus their maximum over states, and that maximum."""
    log_densities = state_log_densities(model, values)
    max_log_density = log_densities.max(axis=-1)
    return log_densities - max_log_density[..., None], max_log_density


def decode_viterbi_paths(
    model: RegimeModel, values: np.ndarray, present: np.ndarray
) -> np.ndarray:
    """Return the Viterbi paths, breaking ties by the lowest state from the last step backward."""
    log_densities, _ = _relative_log_densities(model, values)
    log_trans = _safe_log(model.trans)
    backpointers = np.empty(log_densities.shape, dtype=np.int32)
    scores = _safe_log(model.start) + log_densities[:, 0]
    for step in range(1, values.shape[1]):
        active = present[:, step, None]
        candidates = (scores - scores.max(axis=1, keepdims=True))[
            :, :, None
        ] + log_trans
        backpointers[:, step] = np.where(
            active, _argmax_lowest_state(candidates), np.arange(model.n_states)
        )
        scores = np.where(
            active, candidates.max(axis=1) + log_densities[:, step], scores
        )

    paths = np.empty(values.shape, dtype=np.int32)
    paths[:, -1] = _argmax_lowest_state(scores)
    for step in range(values.shape[1] - 1, 0, -1):
        paths[:, step - 1] = backpointers[np.arange(len(paths)), step, paths[:, step]]
    return paths


def filter_states(
    model: RegimeModel, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return forward-filtered log state probabilities and each value's predictive log density."""
    log_densities, log_evidence = _relative_log_densities(model, values)
    log_trans = _safe_log(model.trans)
    log_filtered = np.empty_like(log_densities)
    log_prior = _safe_log(model.start)
    for step in range(values.shape[1]):
        log_joint = log_prior + log_densities[:, step]
        log_max = log_joint.max(axis=1, keepdims=True)
        log_norm = _logsumexp(log_joint - log_max, axis=1)
        log_filtered[:, step] = log_joint - log_max - log_norm[:, None]
        log_evidence[:, step] += log_max[:, 0] + log_norm
        log_prior = _logsumexp(log_filtered[:, step, :, None] + log_trans, axis=1)
    return log_filtered, log_evidence


def decode_filtered_states(
    model: RegimeModel, values: np.ndarray, present: np.ndarray
) -> np.ndarray:
    """Return the most probable filtered state at each step, breaking ties by the lowest state."""
    log_filtered, _ = filter_states(model, values)
    return np.where(
        present, _argmax_lowest_state(log_filtered.swapaxes(1, 2)), 0
    ).astype(np.int32)


def expected_counts(
    model: RegimeModel, values: np.ndarray, present: np.ndarray
) -> np.ndarray:
    """Run the E-step and return a vector of sufficient statistics, additive across batches.

    It holds the log likelihood, then per state the expected start counts, occupancy, and sums of
    deviations and squared deviations from the state's mean, then the expected transition counts.
    For mixtures, each component's occupancy and deviation sums follow.
    """
    log_filtered, log_evidence = filter_states(model, values)
    log_trans = _safe_log(model.trans)
    posteriors = np.exp(log_filtered) * present[..., None]
    trans_counts = np.zeros_like(model.trans)
    for step in range(values.shape[1] - 2, -1, -1):
        active = present[:, step + 1]
        log_joint = log_filtered[active, step, :, None] + log_trans
        log_predicted = np.nan_to_num(_logsumexp(log_joint, axis=1), neginf=0.0)
        pair_posteriors = (
            np.exp(log_joint - log_predicted[:, None])
            * posteriors[active, step + 1, None]
        )
        posteriors[active, step] = pair_posteriors.sum(axis=2)
        trans_counts += pair_posteriors.sum(axis=0)

    sums = _weighted_deviation_sums(values, posteriors, model.means)
    counts = [
        log_evidence[present].sum(),
        posteriors[:, 0].sum(axis=0),
        *sums,
        trans_counts.ravel(),
    ]
    for state, components in enumerate(model.components or []):
        weights, means, variances = np.transpose(components)
        log_probs = _safe_log(weights) + _log_normal(values, means, variances)
        unnormalized = np.exp(log_probs - log_probs.max(axis=-1, keepdims=True))
        responsibilities = (
            posteriors[..., state, None]
            * unnormalized
            / unnormalized.sum(axis=-1, keepdims=True)
        )
        counts.append(
            _weighted_deviation_sums(values, responsibilities, means).T.ravel()
        )
    return np.hstack(counts)


def _weighted_deviation_sums(
    values: np.ndarray, weights: np.ndarray, means: np.ndarray
) -> np.ndarray:
    """Return the total weight and weighted sums of deviations and squared deviations per mean."""
    deviations = values.clip(-_MAX_OBSERVATION, _MAX_OBSERVATION)[..., None] - means
    return np.stack(
        [(weights * deviations**power).sum(axis=(0, 1)) for power in (0, 1, 2)]
    )


def log_likelihood(counts: np.ndarray) -> float:
    """Return the total log likelihood of the sequences passed to :func:`expected_counts`."""
    return float(counts[0])


def reestimate(
    model: RegimeModel, counts: np.ndarray, min_departures: float = 0.0
) -> RegimeModel:
    """Run the M-step and return the updated model.

    Parameters with no supporting observations keep their values. If a state has fewer than
    ``min_departures`` expected outgoing transitions, only its start probability is updated.
    """
    state_stats, component_stats = np.split(
        counts[1:], [(4 + model.n_states) * model.n_states]
    )
    table = state_stats.reshape(-1, model.n_states)
    (start_counts, occupancy, dev_sums, sq_dev_sums), trans_counts = (
        table[:4],
        table[4:],
    )
    departures = trans_counts.sum(axis=1)
    active = departures >= min_departures
    update_trans = active & (departures > 0)
    update_emission = active & (occupancy > 0)

    trans = model.trans.copy()
    means = model.means.copy()
    variances = model.variances.copy()
    trans[update_trans] = trans_counts[update_trans] / departures[update_trans, None]
    if model.components:
        ends = np.cumsum([len(components) for components in model.components])
        sums_by_state = np.split(component_stats.reshape(-1, 3), ends[:-1])
        states = zip(model.components, sums_by_state, update_emission, strict=True)
        mixtures = [
            _reestimate_components(mixture, sums) if update else mixture
            for mixture, sums, update in states
        ]
        return build_mixture_model(
            model.model_id, start_counts / start_counts.sum(), trans, mixtures
        )
    shift = dev_sums[update_emission] / occupancy[update_emission]
    means[update_emission] += shift
    variances[update_emission] = np.maximum(
        sq_dev_sums[update_emission] / occupancy[update_emission] - shift**2,
        VARIANCE_FLOOR,
    )
    return RegimeModel(
        model.model_id, start_counts / start_counts.sum(), trans, means, variances
    )


def _reestimate_components(
    components: list[MixtureComponent], sums: np.ndarray
) -> list[MixtureComponent]:
    """Re-estimate one state's mixture. Components with zero occupancy get zero weight."""
    fitted, total = [], sums[:, 0].sum()
    for component, (occupancy, dev_sum, sq_dev_sum) in zip(
        components, sums, strict=True
    ):
        if occupancy > 0:
            shift = dev_sum / occupancy
            variance = max(sq_dev_sum / occupancy - shift**2, VARIANCE_FLOOR)
            fitted.append(
                MixtureComponent(occupancy / total, component.mean + shift, variance)
            )
        else:
            fitted.append(component._replace(weight=0.0))
    return fitted
