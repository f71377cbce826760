"""A Kalman filter and smoother vectorized over many series (after Durbin and Koopman, 2012).

The state is a series' level, a *transient* AR(1) growth component, and a random-walk *drift*. Variances are
relative to a series' own transient shock variance, so one model fits series of any volatility, and each series'
scale is estimated from its forecast errors. Matrices have a row for each series and NaN for missing values.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Initial state variances: the prior on the level is diffuse, and the drift is of the order of a few shocks.
UNKNOWN_LEVEL, UNKNOWN_DRIFT = 1e6, 25.0


class StateSpaceModel(NamedTuple):
    """The AR(1) coefficient of transient growth, and the variances of drift shocks and measurement noise."""

    persistence: float
    drift_variance: float
    noise_variance: float

    @property
    def transition(self) -> np.ndarray:
        return np.array([[1, 1, 1], [0, self.persistence, 0], [0, 0, 1]])

    @property
    def shocks(self) -> np.ndarray:
        return np.diag([0, 1, self.drift_variance])

    @property
    def prior(self) -> np.ndarray:
        return np.diag([UNKNOWN_LEVEL, 1 / (1 - self.persistence**2), UNKNOWN_DRIFT])


class FitStats(NamedTuple):
    """Per-series sums over the forecasts of observed values, excluding the first observation."""

    forecasts: np.ndarray
    squared_errors: np.ndarray
    log_variances: np.ndarray


class _FilterStep(NamedTuple):
    """The predicted ``level``, its ``covariances`` with the state, and the forecast ``error`` and its ``precision``.

    The error and precision are 0 where the observation is missing.
    """

    level: np.ndarray
    covariances: np.ndarray
    error: np.ndarray
    precision: np.ndarray


def fit(values: np.ndarray, model: StateSpaceModel) -> FitStats:
    """Compute one-step-ahead forecast error statistics for each series."""
    errors, precisions = np.transpose(
        [step[2:] for step in _run_filter(values, model)], (1, 2, 0)
    )
    mask = (precisions > 0) & (np.cumsum(precisions > 0, axis=1) > 1)
    log_precisions = np.log(np.where(mask, precisions, 1))
    return FitStats(
        mask.sum(axis=1),
        np.sum(errors**2 * precisions, axis=1, where=mask),
        -log_precisions.sum(axis=1),
    )


def smooth(values: np.ndarray, model: StateSpaceModel) -> tuple[np.ndarray, np.ndarray]:
    """Return the smoothed level at every step and its variance, including measurement noise."""
    means = np.empty(values.shape)
    variances = np.empty(values.shape)
    transition = model.transition
    score = np.zeros((3, len(values)))
    information = np.zeros((3, 3, len(values)))
    for t, step in reversed(list(enumerate(_run_filter(values, model)))):
        gain = step.covariances * step.precision
        score = transition.T @ score
        information = _transform_covariance(information, transition.T)
        score[0] += step.error * step.precision - np.sum(gain * score, axis=0)
        information[0] -= np.einsum("in,ijn->jn", gain, information)
        information[:, 0] -= np.einsum("ijn,jn->in", information, gain)
        information[0, 0] += step.precision
        explained_variance = np.einsum(
            "in,ijn,jn->n", step.covariances, information, step.covariances
        )
        means[:, t] = step.level + np.sum(step.covariances * score, axis=0)
        variances[:, t] = (
            np.maximum(step.covariances[0] - explained_variance, 0)
            + model.noise_variance
        )
    return means, variances


def _run_filter(values: np.ndarray, model: StateSpaceModel) -> Iterator[_FilterStep]:
    observed = ~np.isnan(values)
    transition = model.transition
    process_cov = model.shocks[..., None]
    state = np.zeros((3, len(values)))
    cov = np.repeat(model.prior[..., None], len(values), axis=2)
    state[0] = np.nan_to_num(values[np.arange(len(values)), observed.argmax(axis=1)])
    for value, is_observed in zip(values.T, observed.T, strict=True):
        error = np.where(is_observed, value - state[0], 0)
        precision = is_observed / (cov[0, 0] + model.noise_variance)
        yield _FilterStep(state[0], cov[0], error, precision)
        state = transition @ (state + cov[0] * precision * error)
        cov = (
            _transform_covariance(
                cov - cov[0][:, None] * cov[0] * precision, transition
            )
            + process_cov
        )


def _transform_covariance(cov: np.ndarray, transform: np.ndarray) -> np.ndarray:
    """Compute ``transform @ cov @ transform.T`` for each series."""
    return (np.kron(transform, transform) @ cov.reshape(9, -1)).reshape(cov.shape)
