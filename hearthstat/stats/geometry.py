"""In-memory PCA, k-means and silhouette routines for clustering weighted points."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 300
_DISTANCES_PER_CHUNK = 1_000_000


class MicroClusters(NamedTuple):
    """Groups of nearby points, each within one cluster. A single point has size 1 and spread 0."""

    centroids: np.ndarray
    clusters: np.ndarray
    sizes: np.ndarray
    spreads: np.ndarray

    @classmethod
    def of_points(cls, points: np.ndarray, labels: np.ndarray) -> MicroClusters:
        return cls(points, labels, np.ones(len(points)), np.zeros(len(points)))


def compute_principal_axes(
    covariance: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading principal axes as unit row vectors, along with their explained variance ratios.

    Each axis is oriented so that its largest absolute loading is positive; ties go to the first loading.
    """
    variances, eigenvectors = np.linalg.eigh(covariance)
    axes = eigenvectors.T[::-1][:n_components]
    max_loading_idx = np.abs(axes).round(12).argmax(axis=1)
    signs = np.sign(axes[np.arange(n_components), max_loading_idx])
    return axes * signs[:, None], variances[::-1][:n_components].clip(0) / (
        variances.sum() or np.nan
    )


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    # A factor slightly above 2 offsets rounding error, so a point's distance to itself clips to exactly 0.
    return (
        (x**2).sum(axis=1)[:, None] - (2 + 4e-15) * x @ y.T + (y**2).sum(axis=1)
    ).clip(0)


def settled_starts(
    points: np.ndarray, weights: np.ndarray, k: int, n_init: int, seed: int
) -> list[np.ndarray]:
    """Run k-means from ``n_init`` k-means++ initialisations and return the final centres of each run."""
    rng = np.random.default_rng(seed)
    return [
        _refine_centres(points, weights, _init_centres(points, weights, k, rng))
        for _ in range(n_init)
    ]


def fit_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, n_init: int, seed: int
) -> np.ndarray:
    """Return the centres with the lowest weighted within-cluster sum of squares across ``n_init`` runs."""
    candidates = settled_starts(points, weights, k, n_init, seed)
    return min(
        candidates,
        key=lambda centres: weights @ squared_distances(points, centres).min(axis=1),
    )


def _init_centres(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centre_indices, sampling_weights = [], weights
    for _ in range(k):
        sampling_weights = sampling_weights if sampling_weights.any() else weights
        centre_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(
            points, points[centre_indices]
        ).min(axis=1)
    return points[centre_indices]


def _refine_centres(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm, applying the best single-point reassignment (a Hartigan step) whenever it stalls."""
    labels = squared_distances(points, centres).argmin(axis=1)
    for _ in range(_MAX_ITERATIONS):
        member_weights = (labels == np.arange(len(centres))[:, None]) * weights
        sizes = member_weights.sum(axis=1)
        centres = np.divide(
            member_weights @ points,
            sizes[:, None],
            out=centres.copy(),
            where=sizes[:, None] > 0,
        )
        distances = squared_distances(points, centres)
        if not np.array_equal(new_labels := distances.argmin(axis=1), labels):
            labels = new_labels
            continue
        # Reassignment shifts both centres: removal saves more than the squared distance, and insertion costs less.
        removal_gain = (
            distances.min(axis=1) * sizes[labels] / (sizes[labels] - weights).clip(1)
        )
        gains = weights[:, None] * (
            removal_gain[:, None] - distances * sizes / (sizes + weights[:, None])
        )
        gains[np.arange(len(points)), labels] = 0.0
        point_idx, target_cluster = np.unravel_index(gains.argmax(), gains.shape)
        if gains[point_idx, target_cluster] < 1e-9:
            break
        labels[point_idx] = target_cluster
    return centres


def compute_silhouettes(
    samples: MicroClusters, population: MicroClusters
) -> np.ndarray:
    """Compute each sample's Euclidean silhouette score in a population that includes it. Exact for single points."""
    population = MicroClusters(
        *(array[np.argsort(population.clusters, kind="stable")] for array in population)
    )
    cluster_ids, start_indices = np.unique(population.clusters, return_index=True)
    sizes = np.bincount(population.clusters, population.sizes)

    # Only the spread orthogonal to the line between two centroids increases the mean distance.
    orthogonal_fraction = 1 - 1 / samples.centroids.shape[1]
    chunk_size = max(1, _DISTANCES_PER_CHUNK // len(population.sizes))
    distance_sums = np.zeros((len(samples.sizes), len(sizes)))
    for start in range(0, len(distance_sums), chunk_size):
        chunk = slice(start, start + chunk_size)
        sq_distances = squared_distances(samples.centroids[chunk], population.centroids)
        distances = np.sqrt(
            sq_distances
            + orthogonal_fraction * (samples.spreads[chunk, None] + population.spreads)
        )
        distance_sums[chunk, cluster_ids] = np.add.reduceat(
            distances * population.sizes, start_indices, axis=1
        )

    is_own_cluster = samples.clusters[:, None] == np.arange(len(sizes))
    n_other_members = sizes[samples.clusters] - 1
    intra_distance = distance_sums[is_own_cluster] / n_other_members.clip(1)
    inter_distance = np.where(
        is_own_cluster | (sizes == 0), np.inf, distance_sums / sizes.clip(1)
    ).min(axis=1)
    scale = np.maximum(intra_distance, inter_distance)
    is_defined = (n_other_members > 0) & (scale > 0) & np.isfinite(scale)
    return np.divide(
        inter_distance - intra_distance,
        scale,
        out=np.zeros(len(scale)),
        where=is_defined,
    )
