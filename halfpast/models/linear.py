"""Linear models solved from a co-moment matrix, whose size depends only on the column count."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_LASSO_TOLERANCE = 1e-9
_LASSO_MAX_SWEEPS = 100_000


@dataclass(frozen=True, eq=False)
class Moments:
    """Weighted means and co-moments of a set of rows. For a model, the last column is the label."""

    n_rows: int
    weight: float
    means: np.ndarray
    comoments: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        weight = self.weight + other.weight
        delta = other.means - self.means
        fraction = other.weight / weight
        correction = np.outer(delta, delta) * self.weight * fraction
        comoments = self.comoments + other.comoments + correction
        return Moments(
            self.n_rows + other.n_rows, weight, self.means + delta * fraction, comoments
        )


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A model that predicts ``intercept + sum(coefficients * (x - means) / deviations)``."""

    intercept: float
    coefficients: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    @property
    def slopes(self) -> np.ndarray:
        """The coefficients in the original feature units."""
        return self.coefficients / self.deviations

    def r2_on(self, moments: Moments) -> float | None:
        """Compute the weighted R-squared on an evaluation set from its moments alone."""
        if moments.n_rows < 2:
            return None
        residual_coefs = np.append(-self.slopes, 1.0)
        bias = (
            moments.means[-1]
            - self.intercept
            - self.slopes @ (moments.means[:-1] - self.means)
        )
        ss_residual = (
            residual_coefs @ moments.comoments @ residual_coefs
            + moments.weight * bias**2
        )
        ss_total = moments.comoments[-1, -1]
        return float(1 - ss_residual / ss_total if ss_total else ss_residual == 0)


def _standardize_moments(moments: Moments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return feature correlations, covariances with the label, and standard deviations.

    A constant feature gets a standard deviation of 1 and zeros elsewhere, excluding it from fits.
    """
    covariance = moments.comoments / moments.weight
    variances = covariance.diagonal()[:-1]
    stddevs = np.sqrt(np.where(variances > 0, variances, 1.0))
    correlations = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
    return correlations, covariance[:-1, -1] / stddevs, stddevs


def solve_ridge(moments: Moments, penalty: float) -> LinearModel:
    """Minimize the mean squared error plus ``penalty`` times the coefficients' squared L2 norm."""
    correlations, label_cov, stddevs = _standardize_moments(moments)
    coefficients = np.linalg.solve(
        correlations + penalty * np.eye(len(stddevs)), label_cov
    )
    return LinearModel(
        float(moments.means[-1]), coefficients, moments.means[:-1], stddevs
    )


def solve_lasso(moments: Moments, penalty: float) -> LinearModel:
    """Minimize half the mean squared error plus ``penalty`` times the coefficients' L1 norm.

    Uses coordinate descent with covariance updates (Friedman, Hastie and Tibshirani 2010).
    """
    correlations, label_cov, stddevs = _standardize_moments(moments)
    coefficients = np.zeros(len(stddevs))
    for _ in range(_LASSO_MAX_SWEEPS):
        previous = coefficients.copy()
        for j, row in enumerate(correlations):
            unpenalized = coefficients[j] + label_cov[j] - row @ coefficients
            coefficients[j] = unpenalized - np.clip(unpenalized, -penalty, penalty)
        if np.allclose(
            coefficients, previous, rtol=_LASSO_TOLERANCE, atol=_LASSO_TOLERANCE
        ):
            return LinearModel(
                float(moments.means[-1]), coefficients, moments.means[:-1], stddevs
            )
    raise ArithmeticError("the lasso did not converge")


def principal_components(
    moments: Moments, n_components: int
) -> list[tuple[float, float, np.ndarray]]:
    """Return the eigenvalue, explained variance ratio and loadings of each leading component.

    Each component is signed so that its largest-magnitude loading (the first, if tied) is positive.
    The result is empty if the total variance is zero.
    """
    if moments.comoments.trace() == 0:
        return []
    covariance = moments.comoments / (moments.n_rows - 1)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    components = []
    for eigenvalue, loadings in zip(
        eigenvalues[::-1][:n_components], eigenvectors.T[::-1], strict=False
    ):
        max_index = np.isclose(
            abs(loadings), abs(loadings).max(), rtol=0, atol=1e-12
        ).argmax()
        variance_ratio = float(eigenvalue / covariance.trace())
        components.append(
            (float(eigenvalue), variance_ratio, loadings * np.sign(loadings[max_index]))
        )
    return components
