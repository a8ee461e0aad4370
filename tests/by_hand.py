"""Reference implementations on full design matrices, used to verify the statistics the jobs compute from aggregates."""

import numpy as np
import pandas as pd

from hearthstat.rules import PERIOD_LABELS

FACTOR_COLUMNS = ["property_type", "age_band_std", "tenure_std", "main_fuel_std"]


def design(df, factors=(), numeric_columns=()):
    """Build a design matrix with an intercept, dummy-encoded factors (first level dropped) and numeric columns."""
    columns = {("intercept", ""): 1.0}
    for factor in factors:
        levels = sorted(
            df[factor].unique(),
            key=PERIOD_LABELS.index if factor == "policy_period" else None,
        )
        columns |= {
            (factor, level): (df[factor] == level).astype(float) for level in levels[1:]
        }
    return pd.DataFrame(
        columns | {(name, ""): df[name].astype(float) for name in numeric_columns},
        index=df.index,
    )


def select_independent_columns(matrix):
    independent = []
    r_factor = np.linalg.qr(matrix.to_numpy(), mode="r")
    for column in range(matrix.shape[1]):
        if np.linalg.matrix_rank(r_factor[:, [*independent, column]], tol=1e-8) > len(
            independent
        ):
            independent.append(column)
    return matrix.iloc[:, independent]


class ReferenceRegression:
    def __init__(self, matrix, outcome):
        matrix = select_independent_columns(matrix)
        self.terms = list(matrix.columns)
        self.x = matrix.to_numpy()
        self.y = np.asarray(outcome, float)
        self.n, self.k = self.x.shape
        self.solver = np.linalg.pinv(self.x)
        self.beta = self.solver @ self.y
        self.residuals = self.y - self.x @ self.beta
        self.coef = self._by_term(self.beta)

    def _by_term(self, values):
        return dict(zip(self.terms, values))

    def clustered_errors(self, groups):
        influence = (
            pd.DataFrame((self.solver * self.residuals).T)
            .groupby(np.asarray(groups))
            .sum()
        )
        return self._by_term(np.sqrt((influence**2).sum()))

    def white_errors(self):
        return self._by_term(
            np.linalg.norm(self.solver * self.residuals, axis=1)
            * np.sqrt(self.n / (self.n - self.k))
        )

    def hc3_covariance(self):
        row_dof = 1 - np.einsum("ij,ji->i", self.x, self.solver)
        influence = self.solver * np.divide(
            self.residuals, row_dof, out=np.zeros(self.n), where=row_dof > 1e-9
        )
        return influence @ influence.T


class Mixed:
    """A reference mixed model at given variance components, using an explicit covariance matrix per group."""

    def __init__(self, ols, z, groups, covariance, variance):
        group_indices = {
            name: np.flatnonzero(np.asarray(groups) == name)
            for name in sorted(set(groups))
        }
        data = np.column_stack([ols.x, ols.y])
        weighted = np.empty((ols.n, ols.k + 1))
        log_determinant = 0.0
        for idx in group_indices.values():
            v = z[idx] @ covariance @ z[idx].T + variance * np.eye(len(idx))
            weighted[idx] = np.linalg.solve(v, data[idx])
            log_determinant += np.linalg.slogdet(v)[1]
        self.precision = ols.x.T @ weighted[:, :-1]
        self.beta = np.linalg.solve(self.precision, ols.x.T @ weighted[:, -1])
        weighted_residuals = weighted[:, -1] - weighted[:, :-1] @ self.beta
        self.effects = {
            name: covariance @ z[idx].T @ weighted_residuals[idx]
            for name, idx in group_indices.items()
        }
        self.residuals = variance * weighted_residuals
        self.log_likelihood = (
            -(ols.n * np.log(2 * np.pi) + log_determinant + ols.y @ weighted_residuals)
            / 2
        )
        self.restricted_log_likelihood = (
            self.log_likelihood - np.linalg.slogdet(self.precision)[1] / 2
        )


def fit_reml_by_em(ols, z, groups, steps=4_000):
    """Estimate REML variance components by expectation-maximisation on Henderson's mixed model equations."""
    group_dummies = pd.get_dummies(np.asarray(groups)).to_numpy(float)
    g, q = group_dummies.shape[1], z.shape[1]
    w = np.column_stack(
        [ols.x, (group_dummies[:, :, None] * z[:, None, :]).reshape(ols.n, -1)]
    )
    ww, wy = w.T @ w, w.T @ ols.y
    covariance = np.eye(q)
    variance = ols.residuals.var()
    for _ in range(steps):
        system = ww.copy()
        system[ols.k :, ols.k :] += variance * np.kron(
            np.eye(g), np.linalg.inv(covariance)
        )
        inverse = np.linalg.inv(system)
        solution = inverse @ wy
        effects = solution[ols.k :].reshape(g, q)
        posterior_cov = variance * np.einsum(
            "gigj->ij", inverse[ols.k :, ols.k :].reshape(g, q, g, q)
        )
        covariance = (effects.T @ effects + (posterior_cov + posterior_cov.T) / 2) / g
        variance = (ols.y @ ols.y - solution @ wy) / (ols.n - ols.k)
    return covariance, variance


def reference_silhouettes(points, labels):
    labels, scores = np.asarray(labels), []
    cluster_masks = {label: labels == label for label in set(labels)}
    for point, point_label in zip(points, labels):
        distances = np.linalg.norm(points - point, axis=1)
        n_others = cluster_masks[point_label].sum() - 1
        intra = distances[cluster_masks[point_label]].sum() / max(n_others, 1)
        inter = min(
            distances[mask].mean()
            for label, mask in cluster_masks.items()
            if label != point_label
        )
        scores.append(
            (inter - intra) / max(intra, inter)
            if n_others and max(intra, inter)
            else 0.0
        )
    return np.array(scores)


def one_hot_encode(df):
    """One-hot encode the factor columns and append the standardised log floor area."""
    area = np.log(df["total_floor_area"].to_numpy())
    return np.column_stack(
        [
            pd.get_dummies(df[FACTOR_COLUMNS]).to_numpy(float),
            (area - area.mean()) / area.std(),
        ]
    )


def least_squares_rmse(df):
    x = one_hot_encode(df)
    y = df["current_energy_efficiency"].to_numpy()
    return np.sqrt(np.mean((y - x @ np.linalg.lstsq(x, y)[0]) ** 2))


def auc(is_positive, scores):
    is_positive = np.asarray(is_positive, bool)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_positive = is_positive.sum()
    return (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~is_positive).sum()
    )


def fit_reference_boosting(x, y, n_trees=200, depth=3, learning_rate=0.05):
    """Fit gradient-boosted trees with an exact greedy split search.

    Returns each tree's split features, thresholds, gains, leaf values and leaf sizes.
    """
    values, codes = zip(*(np.unique(column, return_inverse=True) for column in x.T))
    residuals, trees = y - y.mean(), []
    for _ in range(n_trees):
        splits = np.full(2**depth - 1, -1)
        nodes = np.zeros(len(y), int)
        thresholds, gains = np.zeros((2, len(splits)))
        for width in 2 ** np.arange(depth):
            for feature, (value, code) in enumerate(zip(values, codes)):
                bins = nodes * len(value) + code
                histograms = [
                    np.bincount(bins, weights, width * len(value))
                    for weights in (residuals, None)
                ]
                total, n = np.reshape(histograms, (2, width, -1)).cumsum(axis=2)
                split_stats = [
                    (total, n),
                    (total[:, -1:] - total, n[:, -1:] - n),
                    (total[:, -1:], n[:, -1:]),
                ]
                left, right, parent = (
                    residual_sum**2 / count.clip(1)
                    for residual_sum, count in split_stats
                )
                for node, gain in enumerate(left + right - parent, width - 1):
                    if gain.max() > gains[node] + 1e-9:
                        splits[node], thresholds[node], gains[node] = (
                            feature,
                            value[gain.argmax()],
                            gain.max(),
                        )
            node_idx = nodes + width - 1
            nodes = 2 * nodes + (
                (splits[node_idx] >= 0)
                & (x[np.arange(len(y)), splits[node_idx]] > thresholds[node_idx])
            )
        leaf_sizes = np.bincount(nodes, minlength=2**depth)
        leaf_values = (
            learning_rate * np.bincount(nodes, residuals, 2**depth) / leaf_sizes.clip(1)
        )
        residuals = residuals - leaf_values[nodes]
        trees.append((splits, thresholds, gains, leaf_values, leaf_sizes))
    return map(np.array, zip(*trees))
