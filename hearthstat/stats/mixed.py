"""Linear mixed models from per-group cross products.

Coefficients and the residual variance are profiled out of the likelihood, as in Bates, Maechler, Bolker
and Walker (2015). The few remaining parameters form the Cholesky factor of the random effects' relative
covariance and are optimised with Newton's method without rescanning the data.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hearthstat.stats.cross_products import Term
from hearthstat.stats.least_squares import LeastSquares, gaussian_log_likelihood

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 200
_INITIAL_STDDEV = 0.2
_FINITE_DIFFERENCE_STEP = 1e-6
_DEVIANCE_TOLERANCE = 1e-9
# If rounding error stalls the line search, a predicted decrease below this still counts as converged.
_NOISY_TOLERANCE = 1e-4


@dataclass(frozen=True)
class MixedFit:
    """A fitted mixed model.

    ``coefficients`` and ``errors`` (standard errors) have one entry per term; ``effects`` has one row per group.
    """

    fixed: LeastSquares
    coefficients: np.ndarray
    errors: np.ndarray
    effects: np.ndarray
    covariance: np.ndarray
    residual_variance: float
    residual_squares: float
    log_likelihood: float
    converged: bool

    def coefficient(self, term: Term) -> float:
        """Return a term's fixed effect, or NaN if it is a reference level, absent or not estimable."""
        products = self.fixed.products
        column = products.index.get(term)
        is_estimable = column in self.fixed.basis.kept and self.fixed.basis.identifies(
            products.vector({term: 1.0})
        )
        return float(self.coefficients[column]) if is_estimable else math.nan


class _OptimiserState(NamedTuple):
    deviance: float
    gradient: np.ndarray
    shift: np.ndarray
    precision: np.ndarray
    effects: np.ndarray
    relative_covariance: np.ndarray
    penalised_squares: float


class _ProfiledDeviance:
    """The profiled deviance, up to a constant. Computed from OLS residuals for numerical stability."""

    def __init__(
        self, ols: LeastSquares, random_columns: Sequence[int], restricted: bool
    ):
        products = ols.products
        fixed_columns = ols.basis.kept
        z_products = np.stack(
            [
                products.times(unit)
                for unit in np.eye(len(products.terms))[random_columns]
            ],
            axis=1,
        )
        self.zz = z_products[:, :, random_columns]
        self.zx = z_products[:, :, fixed_columns]
        self.ze = z_products @ ols.basis.residual_weights(ols.outcome)
        self.xx = products.total[np.ix_(fixed_columns, fixed_columns)]
        self.ee = ols.residual_squares
        self.restricted = restricted
        self.df = products.n - len(fixed_columns) * restricted
        self.identity = np.eye(len(random_columns))
        self.triangle = np.tril_indices(len(random_columns))

    def at(self, parameters: np.ndarray) -> _OptimiserState:
        cholesky = np.zeros_like(self.identity)
        cholesky[self.triangle] = parameters
        penalised_gram = self.identity + cholesky.T @ self.zz @ cholesky
        smoother = cholesky @ np.linalg.inv(penalised_gram) @ cholesky.T
        smooth_x = smoother @ self.zx
        smooth_e = _batched_matvec(smoother, self.ze)

        precision = self.xx - np.tensordot(self.zx, smooth_x, axes=([0, 1], [0, 1]))
        rhs = -np.tensordot(smooth_e, self.zx)
        beta_shift = np.linalg.solve(precision, rhs)
        explained_fraction = min(
            (np.sum(self.ze * smooth_e) + rhs @ beta_shift) / self.ee, 1 - 1e-12
        )
        penalised_rss = self.ee * (1 - explained_fraction)
        deviance = np.linalg.slogdet(penalised_gram)[1].sum() + self.df * math.log1p(
            -explained_fraction
        )

        zr = self.ze - self.zx @ beta_shift
        effects = _batched_matvec(smoother, zr)
        z_resid = zr - _batched_matvec(self.zz, effects)
        cov_grad = (self.zz - self.zz @ smoother @ self.zz).sum(
            axis=0
        ) - self.df / penalised_rss * z_resid.T @ z_resid
        if self.restricted:
            zx_resid = self.zx - self.zz @ smooth_x
            deviance += np.linalg.slogdet(precision)[1]
            cov_grad -= (
                np.tensordot(zx_resid, np.linalg.inv(precision), 1) @ zx_resid.mT
            ).sum(axis=0)
        gradient = 2 * (cov_grad @ cholesky)[self.triangle]
        return _OptimiserState(
            deviance,
            gradient,
            beta_shift,
            precision,
            effects,
            cholesky @ cholesky.T,
            penalised_rss,
        )


def _batched_matvec(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.einsum("gij,gj->gi", matrices, vectors)


def _minimise_deviance(objective: _ProfiledDeviance) -> tuple[_OptimiserState, bool]:
    """Minimise the deviance using Newton's method with a backtracking line search.

    Uses the absolute values of the Hessian's eigenvalues to escape saddle points.
    """
    parameters = _INITIAL_STDDEV * objective.identity[objective.triangle]
    perturbations = _FINITE_DIFFERENCE_STEP * np.eye(len(parameters))
    state = objective.at(parameters)
    for _ in range(_MAX_ITERATIONS):
        grad_diffs = np.array(
            [
                objective.at(parameters + delta).gradient - state.gradient
                for delta in perturbations
            ]
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            (grad_diffs + grad_diffs.T) / (2 * _FINITE_DIFFERENCE_STEP)
        )
        step = -eigenvectors @ (
            eigenvectors.T @ state.gradient / np.abs(eigenvalues).clip(1e-6)
        )
        predicted_decrease = -step @ state.gradient
        if predicted_decrease < _DEVIANCE_TOLERANCE:
            return objective.at(parameters + step), True
        step *= min(1.0, (1 + np.abs(parameters).max()) / np.abs(step).max())
        for step_size in 0.5 ** np.arange(30):
            trial = objective.at(parameters + step_size * step)
            if trial.deviance < state.deviance:
                parameters, state = parameters + step_size * step, trial
                break
        else:
            return state, bool(predicted_decrease < _NOISY_TOLERANCE)
    return state, False


def fit_mixed(
    ols: LeastSquares, random_columns: Sequence[int], restricted: bool = True
) -> MixedFit:
    """Fit a mixed model that extends an OLS model with correlated per-group random effects for ``random_columns``.

    ``restricted`` selects REML instead of full maximum likelihood. If the fixed effects fit perfectly,
    the variances cannot be estimated: they are NaN and the fit is marked as not converged.
    """
    products = ols.products
    fixed_columns = ols.basis.kept
    std_errors = np.full(len(products.terms), np.nan)
    if ols.residual_squares == 0:
        log.warning(
            "The mixed model has no residual variation to estimate its variances from"
        )
        effects = np.zeros((len(products.groups), len(random_columns)))
        nan_cov = np.full((len(random_columns),) * 2, np.nan)
        return MixedFit(
            ols,
            ols.coefficients,
            std_errors,
            effects,
            nan_cov,
            math.nan,
            0.0,
            math.nan,
            False,
        )

    objective = _ProfiledDeviance(ols, list(random_columns), restricted)
    state, converged = _minimise_deviance(objective)
    fixed_only_state = objective.at(np.zeros_like(state.gradient))
    if fixed_only_state.deviance <= state.deviance + _DEVIANCE_TOLERANCE:
        state = fixed_only_state
    log.log(
        logging.INFO if converged else logging.WARNING,
        "Mixed model converged: %s",
        converged,
    )

    variance = state.penalised_squares / objective.df
    coefficients = ols.coefficients.copy()
    coefficients[fixed_columns] += state.shift
    std_errors[fixed_columns] = np.sqrt(
        variance * np.diag(np.linalg.inv(state.precision))
    )
    weights = np.tile(-coefficients, (len(products.groups), 1))
    weights[:, random_columns] -= state.effects
    weights[:, ols.outcome] = 1.0
    return MixedFit(
        ols,
        coefficients,
        std_errors,
        state.effects,
        covariance=variance * state.relative_covariance,
        residual_variance=variance,
        residual_squares=float(np.sum(weights * products.times(weights))),
        log_likelihood=gaussian_log_likelihood(objective.ee, objective.df)
        - state.deviance / 2,
        converged=converged,
    )
