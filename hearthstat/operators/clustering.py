"""Principal components, k-means and silhouette scores for low-dimensional points.

For k-means initialisation and silhouette distances, Spark first aggregates the rows into grid cells, each with a
count, centroid and variance. All rows contribute; nothing is sampled.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    covar_pop,
    element_at,
    expr,
    floor,
    lit,
    posexplode,
    var_pop,
)

from hearthstat.functions.columns import array_literal, position_in, sum_of
from hearthstat.operators.sizing import collect_bounded, create_small_df
from hearthstat.session import distribute_package
from hearthstat.stats.geometry import MicroClusters, settled_starts, compute_silhouettes

log = logging.getLogger(__name__)

# The cell widths at which occupied cells are counted, in standard deviations, from coarse to fine.
GRID_WIDTHS = (16.0, 1.0, 1 / 2, 1 / 4, 1 / 16, 1 / 256)
SEEDING_CELLS = 8_192
INITIAL_LANDMARK_CELLS = 128
PROBES_PER_LANDMARK = 8
MAX_COLLECTED_CELLS = 2_000_000
SILHOUETTE_TOLERANCE = 0.005
CENTRE_TOLERANCE = 0.01
MAX_REFINEMENTS = 50


class ColumnStats(NamedTuple):
    """Means, population standard deviations and the correlation matrix of a set of columns."""

    columns: Sequence[str]
    n: int
    mean: np.ndarray
    std: np.ndarray
    correlation: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> ColumnStats:
        covariances = array(*(covar_pop(a, b) for a in columns for b in columns))
        n, mean, covariance = rows.agg(
            count("*"), array(*map(avg, columns)), covariances
        ).first()
        covariance = np.array(covariance, dtype=float).reshape(len(columns), -1)
        std = np.sqrt(np.diag(covariance))
        scale = np.where(std > 0, std, 1.0)
        return cls(
            columns,
            n,
            np.array(mean, dtype=float),
            std,
            covariance / np.outer(scale, scale),
        )

    def standardise(self, rows: DataFrame) -> DataFrame:
        """Scale the columns to zero mean and unit variance. A constant column becomes 0."""
        return rows.withColumns(
            {
                name: (col(name) - float(mean)) / float(std) if std > 0 else lit(0.0)
                for name, mean, std in zip(self.columns, self.mean, self.std)
            }
        )


def project_onto_axis(columns: Sequence[str], axis: np.ndarray) -> Column:
    return sum_of(col(name) * float(weight) for name, weight in zip(columns, axis))


class Grid:
    """Bins the points of each ``label`` into grid cells, at the finest resolution a per-label cell budget allows."""

    def __init__(self, points: DataFrame, columns: Sequence[str], label: Column):
        self._points = points.select(label.alias("label"), *columns)
        self._columns = columns
        cell_ids = (
            ", ".join(f"floor({name} * {1 / width!r}D)" for name in columns)
            for width in GRID_WIDTHS
        )
        counts = array(
            *(
                expr(f"approx_count_distinct(xxhash64({cell}), 0.15)")
                for cell in cell_ids
            )
        )
        self._cell_counts = dict(
            collect_bounded(self._points.groupBy("label").agg(counts))
        )
        self.labels = sorted(self._cell_counts)

    def cells(self, cell_budget: int) -> DataFrame:
        """Return one row per cell: label, n, centroid and spread (the mean squared distance from the centroid)."""
        widths = [
            float(
                np.exp(
                    np.interp(
                        np.log(cell_budget),
                        np.log(np.maximum.accumulate(counts)),
                        np.log(GRID_WIDTHS),
                    )
                )
            )
            for counts in map(self._cell_counts.get, self.labels)
        ]
        width = element_at(
            array_literal(widths, "double"), position_in("label", self.labels)
        )
        return (
            self._points.withColumn("width", width)
            .groupBy(
                "label", *(floor(col(name) / col("width")) for name in self._columns)
            )
            .agg(
                count("*").alias("n"),
                array(*map(avg, self._columns)).alias("centroid"),
                sum_of(map(var_pop, self._columns)).alias("spread"),
            )
            .select("label", "n", "centroid", "spread")
        )

    def collect(self, cell_budget: int) -> MicroClusters:
        cells_df = self.cells(cell_budget)
        rows = collect_bounded(cells_df, MAX_COLLECTED_CELLS)
        rows.sort(key=lambda cell: (cell.label, [round(x, 9) for x in cell.centroid]))
        return _to_cells(pd.DataFrame(rows, columns=cells_df.columns), self.labels)


def _to_cells(rows: pd.DataFrame, labels: Sequence[str]) -> MicroClusters:
    cluster_ids = pd.Index(labels).get_indexer(rows["label"])
    return MicroClusters(
        np.stack(rows["centroid"]),
        cluster_ids,
        rows["n"].to_numpy(float),
        rows["spread"].to_numpy(),
    )


def _with_distances(
    points: DataFrame, columns: Sequence[str], centre_sets: np.ndarray
) -> DataFrame:
    """Return one row per point and set of centres (``_start``), with the squared ``_distances`` to those centres.

    The centres are passed as data because an expression that inlines every set is too large for the JVM to compile.
    """
    flat_centres = array_literal(
        centre_sets.reshape(len(centre_sets), -1).tolist(), "array<double>"
    )
    diffs_by_cluster = [
        [
            col(name) - col("_centres")[index]
            for index, name in enumerate(columns, cluster * len(columns))
        ]
        for cluster in range(centre_sets.shape[1])
    ]
    distances = array(
        *(sum_of(diff * diff for diff in diffs) for diffs in diffs_by_cluster)
    )
    exploded_df = points.select(
        "*", posexplode(flat_centres).alias("_start", "_centres")
    )
    return exploded_df.withColumn("_distances", distances).drop("_centres")


def _with_nearest_cluster(distances_df: DataFrame) -> DataFrame:
    min_distance = array_min("_distances")
    cluster_id = (array_position("_distances", min_distance) - 1).cast("int")
    return distances_df.withColumns(
        {"cluster_id": cluster_id, "squared_distance": min_distance}
    ).drop("_distances")


def with_nearest_centre(
    points: DataFrame, columns: Sequence[str], centres: np.ndarray
) -> DataFrame:
    """Add ``cluster_id`` and ``squared_distance`` for the nearest centre. Ties are broken by the lowest index."""
    return _with_nearest_cluster(_with_distances(points, columns, centres[None])).drop(
        "_start"
    )


class ClusteringResult(NamedTuple):
    centres: np.ndarray
    sizes: list[int]
    within_squares: list[float]


def k_means(
    points: DataFrame, columns: Sequence[str], k: int, num_starts: int, seed: int
) -> ClusteringResult:
    """Cluster one or more standardised points. Centres are sorted by their first coordinate, ascending.

    The grid cells are used only for initialisation. All starts are refined in shared passes over all points until
    every centre is within ``CENTRE_TOLERANCE`` of its cluster's mean. The start with the lowest within-cluster sum
    of squares over all points is returned.
    """
    cells = Grid(points, columns, lit("all")).collect(SEEDING_CELLS)
    means = np.array(settled_starts(cells.centroids, cells.sizes, k, num_starts, seed))
    for _ in range(MAX_REFINEMENTS):
        centres = np.unique(
            [start_means[np.lexsort(start_means.T[::-1])] for start_means in means],
            axis=0,
        )
        means, (sizes, within_squares) = centres.copy(), np.zeros((2, len(centres), k))
        assigned_df = _with_nearest_cluster(
            _with_distances(points.select(*columns), columns, centres)
        )
        aggregates = count("*"), F.sum("squared_distance"), array(*map(avg, columns))
        summary_df = assigned_df.groupBy("_start", "cluster_id").agg(*aggregates)
        for start, cluster, *cluster_stats in collect_bounded(
            summary_df, num_starts * k
        ):
            (
                sizes[start, cluster],
                within_squares[start, cluster],
                means[start, cluster],
            ) = cluster_stats
        if np.abs(means - centres).max() < CENTRE_TOLERANCE:
            break
    else:
        log.warning("k-means was still moving after %d passes", MAX_REFINEMENTS)
    best = within_squares.sum(axis=1).argmin()
    return ClusteringResult(
        centres[best], sizes[best].astype(int).tolist(), within_squares[best].tolist()
    )


def mean_silhouettes(
    points: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Return the size and mean Euclidean silhouette score of each cluster of standardised points.

    Distances are computed from fine cells, distributed across executors, to coarser broadcast cells, which avoids a
    cross join of the rows. Both grids are refined, for any number of clusters, until every mean changes by less than
    ``SILHOUETTE_TOLERANCE``. Spark's built-in evaluator uses squared distances, which is a different metric.
    """
    spark = points.sparkSession
    grid = Grid(points, columns, col(label))
    if len(grid.labels) < 2:
        return points.groupBy(label).agg(
            count("*").alias("n"), lit(None).cast("double").alias("mean_silhouette")
        )

    distribute_package(spark)
    cell_budget, scores = INITIAL_LANDMARK_CELLS, _compute_grid_silhouettes(
        grid, INITIAL_LANDMARK_CELLS
    )
    while True:
        cell_budget, previous_scores, scores = (
            4 * cell_budget,
            scores,
            _compute_grid_silhouettes(grid, 4 * cell_budget),
        )
        if (
            max(abs(new[-1] - old[-1]) for new, old in zip(scores, previous_scores))
            < SILHOUETTE_TOLERANCE
        ):
            return create_small_df(
                spark, scores, f"{label} string, n bigint, mean_silhouette double"
            )


def _compute_grid_silhouettes(
    grid: Grid, cell_budget: int
) -> list[tuple[str, int, float]]:
    probes_df = grid.cells(PROBES_PER_LANDMARK * cell_budget)
    labels = grid.labels
    sc = probes_df.sparkSession.sparkContext
    landmarks = sc.broadcast(grid.collect(cell_budget))

    def score_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["label", "n"]].assign(
                silhouette=compute_silhouettes(
                    _to_cells(batch, labels), landmarks.value
                )
            )

    partitioned_df = probes_df.repartition(sc.defaultParallelism, "centroid")
    grouped = partitioned_df.mapInPandas(
        score_partition, "label string, n bigint, silhouette double"
    ).groupBy("label")
    return sorted(
        collect_bounded(
            grouped.agg(F.sum("n"), F.sum(col("n") * col("silhouette")) / F.sum("n"))
        )
    )
