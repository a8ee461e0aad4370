"""Gradient-boosted trees stored as plain arrays for scoring, explanation and persistence.

Spark ML applies no shrinkage to the first tree, which inflates the Shapley values of that tree's features. Regression
models trained on all rows are therefore initialized from the mean, as in standard gradient boosting; see
``_with_dummy_rows``. Classifiers and subsampled models keep Spark ML's default initialization.

Training scans the input once per tree level, so rows that fall on the same side of every candidate split are first
aggregated into one weighted row, which yields the same trees. Subsampled models sample individual rows on small
datasets and per-cell counts on large ones; see ``draws``.

Single models are trained with Spark ML. Hyperparameter searches and trees with their own sample weights run the same
algorithm on per-partition aggregates, with one Spark job per tree level across all models; see ``levels``.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hearthstat.ml.draws import sample_counts, tree_groups, with_seed
from hearthstat.ml.features import (
    Encoding,
    TrainingSet,
    with_batch_prediction,
    to_feature_arrays,
)
from hearthstat.ml.levels import NO_SPLIT, Tree
from hearthstat.ml.linear import sigmoid
from hearthstat.operators.blocks import Block, BlockTable
from hearthstat.operators.sizing import SizedFrame, materialize, create_small_df
from hearthstat.rules import SEED
from hearthstat.schema import LOG_AREA
from hearthstat.session import (
    EXAMPLES_PER_TASK,
    SUBSAMPLED_ROWS,
    new_checkpoint_folder,
    run_concurrently,
)

# Number of floor-area quantiles used as candidate split thresholds.
AREA_QUANTILES = 128


class BoostingParams(NamedTuple):
    """Boosting hyperparameters. ``subsample`` is the fraction of both rows per tree and features per split."""

    n_trees: int
    max_depth: int
    learning_rate: float
    logistic: bool = False
    subsample: float = 1.0

    @property
    def starts_from_mean(self) -> bool:
        return not self.logistic and self.subsample == 1

    @property
    def step(self) -> float:
        """Half the learning rate, as Spark ML fits twice the residual (for classifiers, the Newton step at p = 0.5)."""
        return self.learning_rate / 2


SCORE_BOOSTING_PARAMS = BoostingParams(200, 3, 0.05)
BELOW_C_BOOSTING_PARAMS = BoostingParams(100, 3, 0.1, logistic=True)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row of each array, with nodes in breadth-first order.

    ``splits`` holds feature indexes; a row goes right if its value exceeds the threshold. ``gains`` is the reduction
    in squared error from each split, and ``cover`` is the number of training rows in each leaf.
    """

    encoding: Encoding
    logistic: bool
    start: float
    splits: np.ndarray
    thresholds: np.ndarray
    gains: np.ndarray
    leaves: np.ndarray
    cover: np.ndarray

    @property
    def depth(self) -> int:
        return self.splits.shape[1].bit_length()

    def first(self, n_trees: int) -> BoostedTrees:
        array_fields = ("splits", "thresholds", "gains", "leaves", "cover")
        return replace(
            self, **{name: getattr(self, name)[:n_trees] for name in array_fields}
        )

    def importances(self) -> np.ndarray:
        """Return each feature's fraction of the total split gain."""
        is_split = self.splits != NO_SPLIT
        gains = np.bincount(
            self.splits[is_split], self.gains[is_split], self.encoding.size
        )
        return gains / (gains.sum() or 1.0)

    def goes_right(
        self, indexes: np.ndarray, log_area: np.ndarray, feature: int, threshold: float
    ) -> np.ndarray:
        if feature == self.encoding.size - 1:
            return log_area > threshold
        return indexes[bisect_right(self.encoding.starts, feature) - 1] == feature

    def predict(self, indexes: np.ndarray, log_area: np.ndarray) -> np.ndarray:
        margin = self.margin(indexes, log_area)
        return sigmoid(margin) if self.logistic else margin

    def margin(self, indexes: np.ndarray, log_area: np.ndarray) -> np.ndarray:
        margin = np.full(len(log_area), self.start)
        for splits, thresholds, leaves in zip(
            self.splits.tolist(), self.thresholds, self.leaves
        ):
            nodes = np.zeros(len(margin), np.int32)
            for level in range(self.depth):
                right = np.zeros(len(nodes), bool)
                for node in range(2**level - 1, 2 ** (level + 1) - 1):
                    if splits[node] != NO_SPLIT:
                        right |= (nodes == node) & self.goes_right(
                            indexes, log_area, splits[node], thresholds[node]
                        )
                nodes = 2 * nodes + 1 + right
            margin += leaves.take(nodes - len(splits))
        return margin

    def score(self, encoded: DataFrame, name: str) -> DataFrame:
        return with_batch_prediction(encoded, name, self.predict)


def fit_boosted(
    training: TrainingSet, candidates: Sequence[BoostingParams]
) -> list[BoostedTrees]:
    """Fit one model per candidate concurrently. Candidates that differ only in ``n_trees`` share the longest fit."""
    if any(settings.subsample < 1 for settings in candidates) and training.exceeds(
        SUBSAMPLED_ROWS
    ):
        return fit_boosted_per_dataset([training], candidates)[0]
    longest = {
        settings._replace(n_trees=0): settings for settings in sorted(candidates)
    }
    get_thresholds = cache(lambda: training.area_thresholds(AREA_QUANTILES))
    get_aggregated_df = cache(
        lambda logistic: training.merged(get_thresholds(), by_target=logistic).frame
    )
    get_row_level_df = cache(
        lambda: training.laid_out().frame.withColumn("weight", lit(1.0))
    )

    def prepare_fit(settings: BoostingParams) -> Callable[[], BoostedTrees]:
        if settings.subsample < 1:
            return partial(
                _fit_with_spark_ml, get_row_level_df(), training.encoding, settings
            )
        fit = partial(
            _fit_with_spark_ml,
            get_aggregated_df(settings.logistic),
            training.encoding,
            settings,
        )
        return lambda: _with_real_thresholds(fit(), get_thresholds())

    models = dict(
        zip(
            longest,
            run_concurrently(
                training.rows.frame.sparkSession, *map(prepare_fit, longest.values())
            ),
        )
    )
    return [
        models[settings._replace(n_trees=0)].first(settings.n_trees)
        for settings in candidates
    ]


def fit_boosted_per_dataset(
    training_sets: Sequence[TrainingSet], candidates: Sequence[BoostingParams]
) -> list[list[BoostedTrees]]:
    """Fit one model per training set and candidate, sharing Spark jobs so the largest fit sets the job count."""
    spark = training_sets[0].rows.frame.sparkSession
    uses_subsampling = any(settings.subsample < 1 for settings in candidates)
    longest = {
        settings._replace(n_trees=0): settings for settings in sorted(candidates)
    }
    thresholds = run_concurrently(
        spark,
        *(
            partial(training.area_thresholds, AREA_QUANTILES)
            for training in training_sets
        ),
    )
    aggregated = run_concurrently(
        spark,
        *(
            partial(training.merged, bin_edges, uses_subsampling)
            for training, bin_edges in zip(training_sets, thresholds)
        ),
    )
    part_dfs = (
        table.frame.select(lit(part).alias("part"), "*")
        for part, table in enumerate(aggregated)
    )
    cells = SizedFrame(
        with_seed(reduce(DataFrame.unionByName, part_dfs)),
        sum(table.rows for table in aggregated),
    )
    n_chunks = math.ceil(cells.rows / EXAMPLES_PER_TASK.of(spark))
    # Sampling is seeded per block, so when subsampling the partitioning must not depend on the number of cores.
    min_tasks = (
        1 if uses_subsampling else min(n_chunks, spark.sparkContext.defaultParallelism)
    )
    n_tasks = max(min_tasks, math.ceil(n_chunks / len(training_sets)))
    blocks = BlockTable.of(
        cells, partial(_build_block, len(training_sets), len(longest)), count=n_tasks
    )

    fits = {
        (part, key): _FitState(
            part, place, settings, training.encoding, thresholds[part]
        )
        for part, training in enumerate(training_sets)
        for place, (key, settings) in enumerate(longest.items())
    }
    for tree_ids in tree_groups(max(fit.n_trees for fit in fits.values())):
        if tree_ids.start:
            blocks = blocks.changed(
                partial(_with_margins, [fit.handed_over() for fit in fits.values()])
            )
        for tree_id in tree_ids:
            _add_trees(blocks, [fit for fit in fits.values() if tree_id < fit.n_trees])
    return [
        [
            fits[part, settings._replace(n_trees=0)].model().first(settings.n_trees)
            for settings in candidates
        ]
        for part in range(len(training_sets))
    ]


class _FitProgress(NamedTuple):
    """A fit's dataset index (``part``), margin row (``place``) and ``recent`` trees not yet in the stored margins."""

    part: int
    place: int
    settings: BoostingParams
    recent: BoostedTrees | None

    def cells(self, block: Block) -> slice:
        return slice(*block["bounds"][self.part : self.part + 2])

    def margin(self, block: Block) -> np.ndarray:
        cells = self.cells(block)
        stored = block["margins"][self.place, cells]
        return (
            stored
            + self.recent.margin(block["indexes"][:, cells], block["stretch"][cells])
            if self.recent
            else stored
        )


class _FitState:
    """Training state of one model. As in ``_fit_with_spark_ml``, initializing from the mean takes one extra tree."""

    def __init__(
        self,
        part: int,
        place: int,
        settings: BoostingParams,
        encoding: Encoding,
        area_thresholds: list[float],
    ):
        self.n_trees = settings.n_trees + settings.starts_from_mean
        self.progress = _FitProgress(part, place, settings, None)
        self._settings = settings
        self._encoding = encoding
        self._area_thresholds = area_thresholds
        self._trees, self._recent = [], []

    def next_tree(self) -> Tree:
        settings = self._settings
        tree_id = len(self._trees)
        depth = 0 if settings.starts_from_mean and not tree_id else settings.max_depth
        n_features = math.ceil(settings.subsample * self._encoding.size)
        return Tree(
            self._encoding, len(self._area_thresholds) + 1, tree_id, depth, n_features
        )

    def add(self, tree: Tree) -> None:
        *split_arrays, leaves, cover = arrays = _to_complete_tree(
            tree, self._settings.max_depth
        )
        scale = (2 if self._settings.logistic else 1) * (
            self._settings.step if tree.number else 1
        )
        self._trees.append(arrays)
        self._recent.append([*split_arrays, leaves * scale, cover])
        recent = BoostedTrees(
            self._encoding,
            self._settings.logistic,
            0.0,
            *map(np.stack, zip(*self._recent)),
        )
        self.progress = self.progress._replace(recent=recent)

    def handed_over(self) -> _FitProgress:
        """Return the current progress and clear its recent trees, which the caller must add to the block margins."""
        progress, self.progress, self._recent = (
            self.progress,
            self.progress._replace(recent=None),
            [],
        )
        return progress

    def model(self) -> BoostedTrees:
        model = _apply_shrinkage(
            list(map(np.stack, zip(*self._trees))), self._encoding, self._settings
        )
        return _with_real_thresholds(model, self._area_thresholds)


def _add_trees(blocks: BlockTable, fits: Sequence[_FitState]) -> None:
    trees = {fit: fit.next_tree() for fit in fits}
    while growing := {fit: tree for fit, tree in trees.items() if tree.n_open}:
        totals = blocks.total(
            partial(
                _residual_sums, [(fit.progress, tree) for fit, tree in growing.items()]
            )
        )
        end_offsets = np.cumsum([tree.n_sums for tree in growing.values()])
        trees |= {
            fit: tree.grown(sums)
            for (fit, tree), sums in zip(growing.items(), np.split(totals, end_offsets))
        }
    for fit, tree in trees.items():
        fit.add(tree)


def _build_block(n_parts: int, n_fits: int, rows: pd.DataFrame) -> Block:
    """Build a training block, downcasting its integer features because every tree level rescans it."""
    indexes, area_bins = (
        array.astype(np.min_scalar_type(-2 - int(array.max())))
        for array in to_feature_arrays(rows)
    )
    bounds = rows["part"].searchsorted(range(n_parts + 1))
    margins = np.zeros((n_fits, len(rows)))
    columns = {name: rows[name].to_numpy() for name in ("target", "weight")} | {
        "seed": rows["seed"][0]
    }
    return {
        "indexes": indexes,
        "stretch": area_bins,
        "bounds": bounds,
        "margins": margins,
    } | columns


def _with_margins(fits: Sequence[_FitProgress], block: Block) -> Block:
    margins = block["margins"].copy()
    for fit in fits:
        margins[fit.place, fit.cells(block)] = fit.margin(block)
    return block | {"margins": margins}


def _residual_sums(
    work: Sequence[tuple[_FitProgress, Tree]], block: Block
) -> np.ndarray:
    """Sum a block's residuals for each growing tree. As in Spark ML, residuals are doubled after the first tree."""
    sums = []
    for fit, tree in work:
        cells = fit.cells(block)
        margin = fit.margin(block)
        target = block["target"][cells]
        weight = block["weight"][cells]
        if fit.settings.subsample < 1:
            weight = sample_counts(
                weight, fit.settings.subsample, block["seed"], tree.number
            ).astype(float)
        residual = (
            2 * target - 1 - np.tanh(margin / 2)
            if fit.settings.logistic
            else target - margin
        )
        weighted_residual = weight * residual * (2 if tree.number else 1)
        sums.append(
            tree.sums(
                block["indexes"][:, cells],
                block["stretch"][cells],
                weight,
                weighted_residual,
            )
        )
    return np.concatenate(sums)


def _to_complete_tree(tree: Tree, depth: int) -> list[np.ndarray]:
    """Convert a tree to one row of each ``BoostedTrees`` array. Leaves above ``depth`` route their rows left."""
    internal = np.zeros(0, int)
    node_ids = np.zeros(1, int)
    is_populated = np.ones(1, bool)
    for _ in range(depth):
        nodes = tree.nodes[node_ids]
        internal = np.append(internal, node_ids)
        is_split = nodes["split"] != NO_SPLIT
        node_ids = np.column_stack([nodes["child"], nodes["child"] + is_split]).ravel()
        is_populated = np.column_stack([is_populated, is_split]).ravel()
    internal = tree.nodes[internal]
    leaves = tree.nodes[node_ids]
    thresholds = (internal["stretch"] + 0.5) * (internal["split"] != NO_SPLIT)
    return [
        internal["split"].astype(int),
        thresholds,
        internal["gain"],
        leaves["value"] * is_populated,
        leaves["weight"] * is_populated,
    ]


def _with_real_thresholds(
    model: BoostedTrees, area_thresholds: list[float]
) -> BoostedTrees:
    """Map the thresholds of area splits from bin indexes back to feature values."""
    is_area_split = model.splits == model.encoding.size - 1
    thresholds = model.thresholds.copy()
    thresholds[is_area_split] = np.array(area_thresholds)[
        thresholds[is_area_split].astype(int) - 1
    ]
    return replace(model, thresholds=thresholds)


def _fit_with_spark_ml(
    examples: DataFrame, encoding: Encoding, settings: BoostingParams
) -> BoostedTrees:
    estimator = (GBTClassifier if settings.logistic else GBTRegressor)(
        labelCol="target",
        weightCol="weight",
        maxIter=settings.n_trees + settings.starts_from_mean,
        maxDepth=settings.max_depth,
        stepSize=settings.step,
        # Spark ML may reserve one bin for the value 0, even if no row has it.
        maxBins=AREA_QUANTILES + 1,
        subsamplingRate=settings.subsample,
        featureSubsetStrategy=(
            "all" if settings.subsample == 1 else str(settings.subsample)
        ),
        seed=SEED,
    )
    train_df = materialize(
        _with_dummy_rows(
            examples, encoding, settings.max_depth if settings.starts_from_mean else 0
        )
    )
    # Saving the model exposes all nodes as one table; fetching them individually would take thousands of JVM calls.
    model_dir = new_checkpoint_folder(train_df.sparkSession)
    estimator.fit(train_df).save(model_dir.location)
    nodes_df = train_df.sparkSession.read.parquet(model_dir.path("data")).select(
        "treeID", "nodeData.*"
    )
    return _apply_shrinkage(
        _to_tree_arrays(nodes_df, settings.max_depth), encoding, settings
    )


def _apply_shrinkage(
    arrays: list[np.ndarray], encoding: Encoding, settings: BoostingParams
) -> BoostedTrees:
    _, _, gains, leaves, _ = arrays
    # After shrinkage, a tree's error reduction is only this fraction of its split gains on the doubled residuals.
    gains[1:] *= settings.step * (1 - settings.step)
    leaves[1:] *= settings.step
    # Spark ML's classification margin is half the log-odds.
    leaves *= 2 if settings.logistic else 1
    if settings.starts_from_mean:
        return BoostedTrees(
            encoding, False, float(leaves[0, 0]), *(array[1:] for array in arrays)
        )
    return BoostedTrees(encoding, settings.logistic, 0.0, *arrays)


def _with_dummy_rows(examples: DataFrame, encoding: Encoding, count: int) -> DataFrame:
    """Return ``features``, ``target`` and ``weight``, adding ``count`` dummy rows so the first tree fits the mean.

    Each dummy row has its own category in an extra feature, about 1e-12 of the total weight, and a target so large
    that isolating it is the best split at one level of the first tree. All real rows therefore land in a single leaf
    that predicts their mean. The dummy rows are then fitted exactly and do not affect later trees.
    """
    df = examples.withColumn("decoy", lit(0.0))
    if not count:
        return df.withColumn("features", encoding.vector())

    target_bound, min_area, total_weight = df.agg(
        F.max(F.abs("target")) + 1, F.min(LOG_AREA), F.sum("weight")
    ).first()
    weight = 2.0 ** (int(total_weight).bit_length() - 40)
    records = [
        (min_area, target_bound * 2.0 ** (20 + 2 * category), weight, category)
        for category in range(1, count + 1)
    ]
    dummy_df = create_small_df(
        df.sparkSession,
        records,
        f"{LOG_AREA} double, target double, weight double, decoy double",
    )
    attributes = {
        "attrs": {"nominal": [{"idx": encoding.size, "num_vals": count + 1}]},
        "num_attrs": encoding.size + 1,
    }
    features = encoding.vector("decoy").alias(
        "features", metadata={"ml_attr": attributes}
    )
    combined_df = df.unionByName(dummy_df, allowMissingColumns=True).coalesce(
        df.rdd.getNumPartitions()
    )
    return combined_df.select(features, "target", "weight")


def _to_tree_arrays(nodes_df: DataFrame, depth: int) -> list[np.ndarray]:
    """Convert Spark ML's node table to ``BoostedTrees`` arrays, pruning branches that contain no real rows."""
    nodes = {(node.treeID, node.id): node for node in nodes_df.collect()}
    n_trees, n_leaves = max(nodes)[0] + 1, 2**depth
    splits = np.full((n_trees, n_leaves - 1), NO_SPLIT)
    thresholds, gains = np.zeros((2, *splits.shape))
    leaves, cover = np.zeros((2, n_trees, n_leaves))

    def count_rows(tree: int, node_id: int) -> int:
        return round(nodes[tree, node_id].impurityStats[0]) if node_id >= 0 else 0

    def copy_subtree(tree: int, node_id: int, place: int) -> None:
        node = nodes[tree, node_id]
        children = [
            child
            for child in (node.leftChild, node.rightChild)
            if count_rows(tree, child)
        ]
        if place >= n_leaves - 1:
            leaves[tree, place - n_leaves + 1], cover[tree, place - n_leaves + 1] = (
                node.prediction,
                count_rows(tree, node_id),
            )
            return
        if len(children) == 2:
            splits[tree, place], (thresholds[tree, place],) = node.split[:2]
            gains[tree, place] = node.gain * count_rows(tree, node_id)
        for side, child in enumerate(children or [node_id], 1):
            copy_subtree(tree, child, 2 * place + side)

    for tree in range(n_trees):
        copy_subtree(tree, 0, 0)
    return [splits, thresholds, gains, leaves, cover]
