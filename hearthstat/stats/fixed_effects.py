"""Regression with group fixed effects and inference clustered by group."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from hearthstat.stats.cross_products import (
    INTERCEPT,
    CrossProducts,
    Term,
    sum_over_rows,
)
from hearthstat.stats.group_tests import safe_divide
from hearthstat.stats.least_squares import Basis

# Some sign patterns reproduce the observed statistic. These ties must count as at least as extreme.
_TIE_TOLERANCE_FACTOR = 1 - 1e-9


class FixedEffects:
    """Estimate the effects of a factor's levels relative to ``base``, given controls and group fixed effects.

    All outcomes in the cross products share one factorisation. An effect that is collinear with the controls
    or the groups is not identified, so its estimate and standard errors are NaN.

    The highest-cardinality control is absorbed first. Its indicators are mutually exclusive, so their block of
    the cross-product matrix is diagonal and needs no dense matrix, regardless of the number of levels.
    """

    def __init__(
        self,
        products: CrossProducts,
        factor: str,
        controls: Sequence[str],
        base: Any = None,
    ):
        self._products, self._factor = products, factor
        self.n = products.n
        self.base = min(products.levels(factor), default=None) if base is None else base
        self.levels = [level for level in products.levels(factor) if level != self.base]

        self._counts = products.sums.sum(axis=0)
        control_factors = [
            name for name in controls if Term(name) not in products.index
        ]
        absorbed_factor = max(
            control_factors,
            key=lambda name: len(products.columns(name)),
            default=INTERCEPT.variable,
        )
        self._absorbed = [
            column
            for column in products.columns(absorbed_factor)
            if self._counts[column]
        ]
        self._rest = [
            column
            for name in controls
            if name != absorbed_factor
            for column in self._control_columns(name)
        ]
        self._rest += map(self._column, self.levels)

        # The reduced system has one indicator per group, followed by the non-absorbed terms.
        remaining_rows = np.vstack([products.sums, products.total_rows(self._rest)])
        group_block = np.vstack(
            [np.diag(products.sums[:, 0]), products.sums[:, self._rest].T]
        )
        gram = np.hstack([group_block, remaining_rows[:, self._rest]])
        self._links = remaining_rows[:, self._absorbed]
        schur_complement = (
            gram - self._links / self._counts[self._absorbed] @ self._links.T
        )
        self._basis = Basis.of(schur_complement, range(len(gram)), gram)

    def _solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve the within-group normal equations for each row of ``rhs``."""
        counts = self._counts[self._absorbed]
        n_groups = len(self._products.groups)
        reduced_rhs = -rhs[..., self._absorbed] / counts @ self._links.T
        reduced_rhs[..., n_groups:] += rhs[..., self._rest]
        solution = reduced_rhs @ self._basis.inverse
        weights = np.zeros_like(rhs)
        weights[..., self._rest] = solution[..., n_groups:]
        weights[..., self._absorbed] = (
            rhs[..., self._absorbed] - solution @ self._links
        ) / counts
        return weights

    def _within_times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply each group's demeaned cross-product matrix by the weights."""
        products = self._products
        return (
            products.times(weights)
            - products.sums * (products.means @ weights)[:, None]
        )

    def _control_columns(self, variable: str) -> list[int]:
        """Return a control's column indices, dropping a factor's most frequent level to limit collinearity."""
        columns = self._products.columns(variable)
        if columns and Term(variable) not in self._products.index:
            columns.remove(max(columns, key=self._counts.__getitem__))
        return columns

    def _column(self, level: Any) -> int:
        return self._products.index[Term(self._factor, level)]

    def _pull(self, level: Any) -> np.ndarray:
        """Return the weights that map a row's terms to its influence on this level's effect, per unit residual."""
        return self._solve(self._products.vector({Term(self._factor, level): 1.0}))

    def _identified(self, level: Any) -> bool:
        index = len(self._products.groups) + self._rest.index(self._column(level))
        return self._basis.identifies(np.eye(1, len(self._basis.gram), index)[0])

    def _residual_weights(self, outcome: str) -> np.ndarray:
        outcome_selector = self._products.vector({Term(outcome): 1.0})
        return outcome_selector - self._solve(
            self._within_times(outcome_selector).sum(axis=0)
        )

    @property
    def residual_df(self) -> int:
        return self.n - len(self._absorbed) - len(self._basis.kept)

    def effect(self, outcome: str, level: Any) -> float:
        return (
            -float(self._residual_weights(outcome)[self._column(level)])
            if self._identified(level)
            else math.nan
        )

    def clustered_error(
        self, outcome: str, level: Any, small_sample: bool = False
    ) -> float:
        """Return the sandwich standard error clustered by group, with optional G/(G-1) * (n-1)/(n-k) correction."""
        if not self._identified(level):
            return math.nan
        influence = self._within_times(self._residual_weights(outcome)) @ self._pull(
            level
        )
        variance = influence @ influence
        n_groups = len(influence)
        if small_sample:
            variance *= safe_divide(n_groups, n_groups - 1) * safe_divide(
                self.n - 1, self.residual_df
            )
        return math.sqrt(variance)

    def bootstrap_p_value(
        self, outcome: str, level: Any, impose_null: bool, n_draws: int, seed: int
    ) -> float:
        """Return the fraction of wild cluster bootstrap draws with |t| at least as large as observed.

        Each draw flips the residual signs of a random subset of groups. Refits are linear in those signs, so no
        rescan is needed. With ``impose_null``, residuals come from the restricted model without this effect, as in
        Cameron, Gelbach and Miller (2008); use this for hypothesis tests. Otherwise the draws are centred on
        the observed t, and the result is close to 0.5 even for a strong effect.
        """
        observed_t = safe_divide(
            abs(self.effect(outcome, level)), self.clustered_error(outcome, level)
        )
        if math.isnan(observed_t):
            return math.nan
        column = self._column(level)
        influence_weights = self._pull(level)
        weights = self._residual_weights(outcome)
        if impose_null:
            weights = (
                weights
                - influence_weights * weights[column] / influence_weights[column]
            )
        scores = self._within_times(weights)
        signs = np.random.default_rng(seed).choice(
            [-1.0, 1.0], size=(n_draws, len(scores))
        )
        coef_deltas = self._solve(scores)
        influence = signs * (scores @ influence_weights) - signs @ (
            coef_deltas @ self._within_times(influence_weights).T
        )
        effects = signs @ coef_deltas[:, column] - weights[column]
        return float(
            np.mean(
                np.abs(effects)
                >= _TIE_TOLERANCE_FACTOR
                * observed_t
                * np.linalg.norm(influence, axis=1)
            )
        )

    def robust_errors(
        self, df: DataFrame, outcomes: Sequence[str]
    ) -> dict[tuple[str, Any], float]:
        """Compute White's robust standard errors with the n/(n-k) correction (HC1). Requires a second scan."""
        levels = list(filter(self._identified, self.levels))
        std_errors = dict.fromkeys(product(outcomes, self.levels), math.nan)
        if not levels:
            return std_errors
        residual_weights = np.column_stack(
            [self._residual_weights(outcome) for outcome in outcomes]
        )
        influence_weights = np.column_stack([self._pull(level) for level in levels])
        variances = sum_over_rows(
            df,
            self._products,
            lambda x: (x @ residual_weights).T ** 2 @ (x @ influence_weights) ** 2,
            True,
        )
        return std_errors | dict(
            zip(
                product(outcomes, levels),
                np.sqrt(variances * safe_divide(self.n, self.residual_df)),
            )
        )
