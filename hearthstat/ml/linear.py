"""Least squares, ridge, lasso and logistic regression, solved to convergence.

Spark ML rescales the features and target in its penalty terms, and its solvers need hundreds of passes when no
reference category is dropped. Here, the three linear models share a single pass and Newton's method needs only a few.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, exp, get, lit

from hearthstat.functions.columns import array_literal, sum_of
from hearthstat.ml.features import FACTORS, INDEXES, Encoding, to_feature_arrays
from hearthstat.operators.blocks import Block, BlockTable
from hearthstat.operators.sizing import SizedFrame, measure
from hearthstat.schema import LOG_AREA
from hearthstat.stats.cross_products import compute_cross_products

log = logging.getLogger(__name__)

_MAX_LASSO_STEPS = 200_000
_MAX_NEWTON_STEPS = 60
_ROWS_PER_CHUNK = 8_192


@dataclass(frozen=True)
class LinearModel:
    """A linear or logistic regression model. Scoring uses native Spark expressions, with no Python UDF."""

    encoding: Encoding
    intercept: float
    weights: np.ndarray
    logistic: bool = False

    def score(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        weights = array_literal(self.weights.tolist(), "double")
        indicator_sum = sum_of(
            coalesce(get(weights, col(index_col)), lit(0.0)) for index_col in INDEXES
        )
        margin = (
            indicator_sum
            + self.encoding.scaled_area() * float(self.weights[-1])
            + self.intercept
        )
        return encoded_df.withColumn(
            output_col, 1 / (1 + exp(-margin)) if self.logistic else margin
        )


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def fit_linear_models(
    rows: DataFrame,
    target_col: str,
    weight_col: str | None = None,
    ridge: float = 1.0,
    lasso: float = 0.01,
) -> dict[str, LinearModel]:
    """Fit the 'linear' (SSE), 'ridge' (SSE + ridge * L2) and 'lasso' (SSE / 2n + lasso * L1) models."""
    products = compute_cross_products(
        rows, FACTORS, [LOG_AREA, target_col], weight=weight_col
    )
    gram, n = products.total, max(products.n, 1)
    labels = [products.levels(factor) for factor in FACTORS]
    encoding = Encoding.from_sums(labels, products.n, gram[0, -2], gram[-2, -2])

    means = gram[0, 1:] / n
    scale = np.append(np.ones(encoding.size - 1), [encoding.area_scale, 1.0])
    covariance = (gram[1:, 1:] / n - np.outer(means, means)) / np.outer(scale, scale)
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    eigvals, eigvecs = np.linalg.eigh(cov_xx)
    eigvecs = eigvecs[:, eigvals > 1e-13]
    eigvals = eigvals[eigvals > 1e-13]
    solutions = {
        "linear": eigvecs @ (eigvecs.T @ cov_xy / eigvals),
        "ridge": eigvecs @ (eigvecs.T @ cov_xy / (eigvals + ridge / n)),
        "lasso": _solve_lasso(cov_xx, cov_xy, lasso),
    }
    return {
        name: LinearModel(
            encoding, float(means[-1] - means[:-2] @ weights[:-1]), weights
        )
        for name, weights in solutions.items()
    }


def _solve_lasso(cov_xx: np.ndarray, cov_xy: np.ndarray, penalty: float) -> np.ndarray:
    """Solve the lasso by accelerated proximal gradient descent with restarts (O'Donoghue and Candes, 2015)."""
    step_sizes = 1 / np.abs(cov_xx).sum(axis=1).clip(1e-12)
    weights = np.zeros(len(cov_xy))
    lookahead = np.zeros(len(cov_xy))
    momentum_steps = 0
    for _ in range(_MAX_LASSO_STEPS):
        gradient_update = lookahead + step_sizes * (cov_xy - cov_xx @ lookahead)
        new_weights = np.sign(gradient_update) * (
            np.abs(gradient_update) - step_sizes * penalty
        ).clip(0)
        if np.abs(new_weights - lookahead).max() < 1e-12:
            return new_weights
        momentum_steps = (
            0
            if ((lookahead - new_weights) / step_sizes) @ (new_weights - weights) > 0
            else momentum_steps + 1
        )
        weights, lookahead = new_weights, new_weights + momentum_steps / (
            momentum_steps + 3
        ) * (new_weights - weights)
    log.warning("The lasso did not converge")
    return weights


def fit_logistic(rows: DataFrame, target_col: str, penalty: float = 1.0) -> LinearModel:
    """Minimise the total logistic loss plus ``penalty`` / 2 times the squared weights. The intercept is not penalised.

    If only one class is present, the intercept is infinite and every probability is exactly 0 or 1.
    """
    count_exprs = [count("*").alias("n"), count_if(target_col).alias("positives")]
    counts = measure(rows.groupBy(*FACTORS, LOG_AREA).agg(*count_exprs))
    encoding = Encoding.learn(counts.frame, "n")
    if not counts.rows:
        return LinearModel(encoding, 0.0, np.zeros(encoding.size), logistic=True)
    encoded = SizedFrame(encoding.apply(counts.frame).drop(*FACTORS), counts.rows)
    blocks = BlockTable.of(encoded, _build_logistic_block)
    n, positives = blocks.total(
        lambda block: np.array([block["n"].sum(), block["positives"].sum()])
    )
    if positives in (0, n):
        return LinearModel(
            encoding,
            math.inf if positives else -math.inf,
            np.zeros(encoding.size),
            logistic=True,
        )

    l2_penalties = np.append(np.full(encoding.size, penalty), 0.0)
    weights = np.append(np.zeros(encoding.size), math.log(positives / (n - positives)))
    step, best_loss = np.zeros_like(weights), math.inf
    for _ in range(_MAX_NEWTON_STEPS):
        candidate = weights + step
        sums = blocks.total(
            partial(_logistic_hessian_and_gradient, encoding, candidate)
        )
        loss = sums[-1, -1] + l2_penalties @ candidate**2 / 2
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        weights, best_loss = candidate, loss
        step = np.linalg.solve(
            sums[:-1, :-1] + np.diag(l2_penalties),
            sums[:-1, -1] - l2_penalties * weights,
        )
        # Newton's method converges quadratically, so the next step would be below 1e-8.
        if np.abs(step).max() < 1e-4:
            break
    else:
        log.warning("The logistic regression did not converge")
    weights = weights + step
    return LinearModel(encoding, float(weights[-1]), weights[:-1], logistic=True)


def _build_logistic_block(rows: pd.DataFrame) -> Block:
    indexes, log_area = to_feature_arrays(rows)
    return {
        "indexes": indexes,
        "log_area": log_area,
        "n": rows["n"].values,
        "positives": rows["positives"].values,
    }


def _logistic_hessian_and_gradient(
    encoding: Encoding, weights: np.ndarray, block: Block
) -> np.ndarray:
    """Return the Hessian of the loss, with the negative gradient as an extra column and the loss at ``[-1, -1]``."""
    sums = np.zeros((len(weights) + 1,) * 2)
    for start in range(0, len(block["n"]), _ROWS_PER_CHUNK):
        chunk = slice(start, start + _ROWS_PER_CHUNK)
        n = block["n"][chunk]
        positives = block["positives"][chunk]
        x = np.column_stack(
            [
                encoding.matrix(block["indexes"][:, chunk], block["log_area"][chunk]),
                np.ones(len(n)),
            ]
        )
        margin = x @ weights
        prob = sigmoid(margin)
        sums[:-1, :-1] += x.T @ (x * (n * prob * (1 - prob))[:, None])
        sums[:-1, -1] += x.T @ (positives - n * prob)
        sums[-1, -1] += n @ np.logaddexp(0, margin) - positives @ margin
    return sums
