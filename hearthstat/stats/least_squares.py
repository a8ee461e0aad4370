"""Ordinary least squares (OLS) from cross products, with collinear columns dropped and HC3 robust standard errors."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from hearthstat.stats.cross_products import CrossProducts, Term, sum_over_rows

# A column is collinear if the preceding columns explain all but this fraction of its sum of squares.
COLLINEARITY_TOLERANCE = 1e-10
_ROUNDING_ERROR_PER_ROW = 1e-14
_ZERO_DF_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Basis:
    """The linearly independent columns of a design matrix.

    ``inverse`` holds the inverse of their Gram matrix and is 0 for all other columns.
    """

    gram: np.ndarray
    kept: list[int]
    dropped: list[int]
    inverse: np.ndarray

    @classmethod
    def of(
        cls,
        gram: np.ndarray,
        columns: Sequence[int],
        raw_gram: np.ndarray | None = None,
    ) -> Basis:
        """Build a basis from the columns in order, dropping any that are collinear with earlier ones.

        If ``gram`` is centred, ``raw_gram`` is its uncentred form, which determines the numerical tolerance.
        """
        diagonal = np.diag(gram if raw_gram is None else raw_gram)
        residual_gram, kept, dropped = gram.copy(), [], []
        for column in columns:
            pivot = residual_gram[column, column]
            if pivot > max(
                COLLINEARITY_TOLERANCE * diagonal[column],
                _ROUNDING_ERROR_PER_ROW * diagonal[0],
            ):
                residual_gram -= np.outer(
                    residual_gram[column], residual_gram[column] / pivot
                )
                kept.append(column)
            else:
                dropped.append(column)
        block = np.ix_(kept, kept)
        inverse = np.zeros_like(gram)
        scale = np.sqrt(np.outer(gram[kept, kept], gram[kept, kept]))
        inverse[block] = np.linalg.inv(gram[block] / scale) / scale
        return cls(gram, kept, dropped, inverse)

    def identifies(self, contrast: np.ndarray) -> bool:
        """Return whether the contrast is estimable, i.e. independent of which collinear columns were dropped."""
        implied = contrast @ self.inverse @ self.gram[:, self.dropped]
        return bool(np.allclose(implied, contrast[self.dropped], rtol=1e-6, atol=1e-6))

    def coefficients(self, outcome: int) -> np.ndarray:
        return self.inverse @ self.gram[:, outcome]

    def residual_weights(self, outcome: int) -> np.ndarray:
        """Return the weights whose dot product with a row's terms, including the outcome, is its residual."""
        weights = -self.coefficients(outcome)
        weights[outcome] = 1.0
        return weights


class LeastSquares:
    """OLS regression on an intercept, factors and numeric predictors. Each factor's first level is the reference."""

    def __init__(
        self,
        products: CrossProducts,
        outcome: str,
        factors: Sequence[str],
        numbers: Sequence[str],
    ):
        self.products = products
        self.outcome = products.index[Term(outcome)]
        self.columns = products.design(*factors, *numbers)
        self.basis = Basis.of(products.total, self.columns)
        self.coefficients = self.basis.coefficients(self.outcome)

    @property
    def residual_squares(self) -> float:
        weights = self.basis.residual_weights(self.outcome)
        return self._above_noise(weights @ self.products.total @ weights)

    @property
    def total_squares(self) -> float:
        gram = self.products.total
        return self._above_noise(
            gram[self.outcome, self.outcome]
            - gram[0, self.outcome] ** 2 / max(gram[0, 0], 1)
        )

    def _above_noise(self, sum_squares: float) -> float:
        return (
            float(sum_squares)
            if sum_squares > 1e-12 * self.products.total[self.outcome, self.outcome]
            else 0.0
        )

    @property
    def log_likelihood(self) -> float:
        return gaussian_log_likelihood(self.residual_squares, self.products.n)

    def hc3_covariance(self, df: DataFrame) -> np.ndarray:
        """Compute the HC3 robust covariance of the coefficients (MacKinnon and White, 1985) in a second scan.

        Each row is weighted by its squared leave-one-out residual. That residual is undefined for rows
        with leverage 1, so they contribute nothing.
        """
        if not self.products.n:
            return self.basis.inverse
        gram_inverse = self.basis.inverse
        weights = self.basis.residual_weights(self.outcome)

        def compute_influence_products(x: np.ndarray) -> np.ndarray:
            influence = x @ gram_inverse
            row_dof = 1 - np.einsum("ij,ij->i", influence, x)
            influence *= np.divide(
                x @ weights,
                row_dof,
                out=np.zeros(len(x)),
                where=row_dof > _ZERO_DF_TOLERANCE,
            )[:, None]
            return influence.T @ influence

        return sum_over_rows(df, self.products, compute_influence_products).reshape(
            gram_inverse.shape
        )


def gaussian_log_likelihood(rss: float, dof: int) -> float:
    """Return the log-likelihood of ``dof`` independent errors at the MLE of the variance, or NaN for a perfect fit."""
    if rss <= 0 or dof <= 0:
        return math.nan
    return -dof / 2 * (1 + math.log(2 * math.pi * rss / dof))
