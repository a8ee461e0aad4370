"""Random forests. Small inputs use Spark ML; large inputs use bootstrap weights and train many trees per pass."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hearthstat.ml.draws import RowSampler, tree_groups
from hearthstat.ml.features import (
    INDEXES,
    Encoding,
    TrainingSet,
    with_batch_prediction,
    to_feature_arrays,
)
from hearthstat.ml.levels import NO_SPLIT, Tree, features_per_split
from hearthstat.operators.blocks import Block, BlockTable
from hearthstat.operators.sizing import SizedFrame
from hearthstat.rules import SEED
from hearthstat.schema import LOG_AREA
from hearthstat.session import BOOTSTRAPPED_ROWS, run_concurrently

_AREA_QUANTILES = 32
_TREES_PER_PASS = 50


@dataclass(frozen=True)
class Forest:
    """Predicts the mean target. For a 0/1 target this is a probability, and variance splits equal Gini splits."""

    encoding: Encoding
    trees: RandomForestRegressionModel

    def score(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        scored_df = self.trees.transform(
            encoded_df.withColumn("_vector", self.encoding.vector())
        )
        return scored_df.select(*encoded_df.columns, col("_forest").alias(output_col))


@dataclass(frozen=True)
class WeightedForest:
    """A forest trained with bootstrap counts as weights, stored as arrays with one entry per node across all trees.

    A row goes to the second of a node's ``children`` if its feature exceeds the threshold. Leaves point to themselves.
    """

    encoding: Encoding
    depth: int
    roots: np.ndarray
    splits: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray

    def predict(self, indexes: np.ndarray, log_area: np.ndarray) -> np.ndarray:
        vectors = self.encoding.unscaled().matrix(indexes, log_area)
        total = np.zeros(len(log_area))
        row_offsets = np.arange(len(total)) * self.encoding.size
        for root in self.roots:
            nodes = np.full(len(total), root)
            for _ in range(self.depth):
                goes_right = vectors.take(
                    row_offsets + self.splits.take(nodes)
                ) > self.thresholds.take(nodes)
                nodes = self.children.take(2 * nodes + goes_right)
            total += self.values.take(nodes)
        return total / len(self.roots)

    def score(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        return with_batch_prediction(encoded_df, output_col, self.predict)


def fit_forest(
    training: TrainingSet,
    n_trees: int = 200,
    max_depth: int = 12,
    min_leaf_rows: int = 5,
    features: str = "all",
) -> Forest | WeightedForest:
    """Fit a random forest, training each tree on a bootstrap sample of the rows.

    ``features`` is the feature subset strategy: typically 'all' for regression or 'sqrt' for classification.
    Each additional level of ``max_depth`` can double the model's run time and memory usage.
    """
    if training.exceeds(BOOTSTRAPPED_ROWS):
        return _fit_weighted_forest(
            training, n_trees, max_depth, min_leaf_rows, features
        )
    examples_df = training.laid_out().frame.withColumn(
        "_vector", training.encoding.vector()
    )
    estimator = RandomForestRegressor(
        featuresCol="_vector",
        labelCol="target",
        predictionCol="_forest",
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=_AREA_QUANTILES,
        minInstancesPerNode=min_leaf_rows,
        featureSubsetStrategy=features,
        cacheNodeIds=True,
        seed=SEED,
    )
    return Forest(training.encoding, estimator.fit(examples_df))


def _fit_weighted_forest(
    training: TrainingSet, n_trees: int, depth: int, min_leaf_rows: int, features: str
) -> WeightedForest:
    spark = training.rows.frame.sparkSession
    area_thresholds = training.area_thresholds(_AREA_QUANTILES)
    sampler = RowSampler(training, area_thresholds)
    encoding = training.encoding
    tree_params = depth, features_per_split(features, encoding.size), min_leaf_rows

    def fit_tree_group(tree_ids: range) -> list[Tree]:
        trees = {
            tree_id: Tree(encoding, len(area_thresholds) + 1, tree_id, *tree_params)
            for tree_id in tree_ids
        }
        with sampler.cells(tree_ids) as cells:
            table = SizedFrame(cells, training.rows.rows)
            blocks = BlockTable.of(
                table, _build_block, [*INDEXES, LOG_AREA], sampler.tasks
            )
        while active_trees := {
            tree_id: tree for tree_id, tree in trees.items() if tree.n_open
        }:
            trees |= _grow_next_level(blocks, active_trees)
        blocks.unpacked.unpersist()
        return list(trees.values())

    fit_jobs = (
        partial(fit_tree_group, tree_ids)
        for tree_ids in tree_groups(n_trees, _TREES_PER_PASS)
    )
    trees = list(chain(*run_concurrently(spark, *fit_jobs)))
    nodes = np.concatenate([tree.nodes for tree in trees])
    sizes = [len(tree.nodes) for tree in trees]
    roots = np.cumsum([0, *sizes[:-1]], dtype=np.int32)
    left_child = nodes["child"] + roots.repeat(sizes)
    children = np.column_stack([left_child, left_child + (nodes["split"] != NO_SPLIT)])
    thresholds = np.concatenate([tree.thresholds(area_thresholds) for tree in trees])
    arrays = roots, nodes["split"], thresholds, children, nodes["value"]
    return WeightedForest(encoding, depth, *map(np.ascontiguousarray, arrays))


def _build_block(cells: pd.DataFrame) -> Block:
    indexes, area_bin = to_feature_arrays(cells)
    samples = {
        name: np.ascontiguousarray(column)
        for name, column in cells.drop(columns=[*INDEXES, LOG_AREA]).items()
    }
    return {"indexes": indexes, "stretch": area_bin.astype(int)} | samples


def _grow_next_level(blocks: BlockTable, trees: dict[int, Tree]) -> dict[int, Tree]:
    """Grow each tree by one level. Deep levels have large histograms, so executors merge them and select the splits."""

    def compute_partial_sums(block: Block) -> Iterator[tuple[int, tuple]]:
        for tree_id, tree in trees.items():
            sums = tree.sums(
                block["indexes"],
                block["stretch"],
                block[f"weight_{tree_id}"],
                block[f"total_{tree_id}"],
            )
            positions = np.flatnonzero(sums)
            yield tree_id, (positions, sums[positions])

    def grow_tree(tree_id: int, partial_sums: Iterable[tuple]) -> tuple[int, Tree]:
        # Sum in a fixed order so the floating-point totals do not depend on task completion order.
        positions, sums = map(
            np.concatenate,
            zip(*sorted(partial_sums, key=lambda part: part[1].tobytes())),
        )
        return tree_id, trees[tree_id].grown(
            np.bincount(positions, sums, trees[tree_id].n_sums)
        )

    sums_by_tree = blocks.unpacked.flatMap(compute_partial_sums).groupByKey(
        blocks.count, int
    )
    return sums_by_tree.map(lambda group: grow_tree(*group)).collectAsMap()
