"""Count-based row sampling, so that trees can be trained without scanning individual rows.

A cell is a group of rows that no split can separate. Rows in a cell with the same target are interchangeable, so
Bernoulli sampling gives a binomial count and bootstrapping gives a Poisson count. Training on the cells, weighted by
these counts, produces the same tree as training on the individual sampled rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftrightunsigned

from hearthstat.functions.columns import row_hash
from hearthstat.ml.features import INDEXES, TrainingSet, to_feature_arrays
from hearthstat.operators.sizing import materialize
from hearthstat.rules import SEED
from hearthstat.schema import LOG_AREA
from hearthstat.session import EXAMPLES_PER_TASK, distribute_package

TREES_AT_ONCE = 10
_CELL_KEYS = (*INDEXES, LOG_AREA)


def tree_groups(n_trees: int, size: int | None = None) -> list[range]:
    """Split the tree indexes into groups of ``size``, which defaults to ``TREES_AT_ONCE``."""
    size = size or TREES_AT_ONCE
    return [range(n_trees)[start : start + size] for start in range(0, n_trees, size)]


def sample_counts(n: np.ndarray, chance: float | None, *seeds: int) -> np.ndarray:
    """Sample counts from groups of ``n`` rows: binomial with probability ``chance``, or a Poisson bootstrap if None."""
    rng = np.random.default_rng(seeds)
    n = n.astype(np.int64)
    return rng.poisson(n) if chance is None else rng.binomial(n, chance)


def with_seed(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "seed", shiftrightunsigned(row_hash([*_CELL_KEYS, "target"], SEED), 1)
    )


class RowSampler:
    """Applies ``sample_counts`` reproducibly to a training set, with its cells spread over ``tasks`` partitions."""

    def __init__(
        self,
        training: TrainingSet,
        thresholds: Sequence[float],
        chance: float | None = None,
    ):
        df = training.merged(thresholds, by_target=True).frame
        self._chance = chance
        distribute_package(df.sparkSession)
        self.tasks = math.ceil(
            df.select(*_CELL_KEYS).distinct().count()
            / EXAMPLES_PER_TASK.of(df.sparkSession)
        )
        self._rows = materialize(
            with_seed(df)
            .repartition(self.tasks, *_CELL_KEYS)
            .sortWithinPartitions(*_CELL_KEYS, "target")
        )

    @contextmanager
    def cells(self, trees: range) -> Iterator[DataFrame]:
        """Yield the cells with each tree's sampled row count (``weight_<tree>``) and target sum (``total_<tree>``).

        The area column holds the bin index.
        """
        chance = self._chance
        sum_columns = [
            f"{name}_{tree}" for name in ("weight", "total") for tree in trees
        ]
        groups = [trees[group.start : group.stop] for group in tree_groups(len(trees))]

        def sample_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pdf = batch.to_pandas()
                (indexes, area), seed = to_feature_arrays(pdf), pdf["seed"][0]
                n, target = (pdf[[name]].to_numpy() for name in ("weight", "target"))
                counts = np.hstack(
                    [
                        sample_counts(
                            n.repeat(len(group), axis=1), chance, seed, group.start
                        )
                        for group in groups
                    ]
                )
                cell_starts = np.flatnonzero(
                    np.append(True, np.diff([*indexes, area]).any(axis=0))
                )
                sums = np.add.reduceat(
                    np.hstack([counts, counts * target]), cell_starts
                )
                yield pa.record_batch(
                    [*indexes[:, cell_starts], area[cell_starts], *sums.T],
                    [*_CELL_KEYS, *sum_columns],
                )

        fields = [
            *(f"{name} int" for name in INDEXES),
            *(f"{name} double" for name in (LOG_AREA, *sum_columns)),
        ]
        sampled_df = self._rows.mapInArrow(
            sample_partition, ", ".join(fields)
        ).persist()
        try:
            yield sampled_df
        finally:
            sampled_df.unpersist()
