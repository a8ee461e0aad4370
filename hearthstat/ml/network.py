"""A ReLU network for regression, which Spark ML lacks.

Training is synchronous and data-parallel. In each step every partition computes the gradient on its part of a
batch, Spark sums the gradients, and Adam updates a single set of weights. Rows are assigned to batches by hashing
their values, so partitioning does not affect the model. Any number of networks can train in the same Spark jobs.

For a fixed combination of labels (a "line"), a network is piecewise linear in the log floor area, with breakpoints
where a ReLU unit switches on or off. All rows between two breakpoints are compressed into two rows with the same
gradient, so the cost of a step grows little with the size of the dataset.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, pmod, when

from hearthstat.functions.columns import row_hash
from hearthstat.ml.features import (
    INDEXES,
    Encoding,
    TrainingSet,
    with_batch_prediction,
    to_feature_arrays,
)
from hearthstat.ml.lines import SortedSegments
from hearthstat.operators.blocks import Block, BlockTable
from hearthstat.operators.joins import join_lookup
from hearthstat.operators.sizing import SizedFrame, materialize, measure
from hearthstat.rules import SEED
from hearthstat.schema import LOG_AREA
from hearthstat.session import EXAMPLES_PER_TASK, ROWS_PER_TASK, run_concurrently

BATCHES_PER_EPOCH = 3
LEARNING_RATE = 5e-3
MOMENTUM_DECAY, VARIANCE_DECAY = 0.9, 0.999
# Stop early after PATIENCE consecutive epochs that improve the validation R^2 by less than TOLERANCE.
PATIENCE, TOLERANCE = 10, 1e-3
_ROWS_PER_CHUNK = 256


class NetworkParams(NamedTuple):
    hidden_layers: tuple[int, ...] = (128, 64)
    l2_penalty: float = 1e-4
    max_epochs: int = 300


@dataclass(frozen=True)
class Network:
    """A network that outputs a standardised target. ``parameters`` holds each layer's weights, then its biases."""

    encoding: Encoding
    hidden_layers: Sequence[int]
    target_mean: float
    target_scale: float
    parameters: np.ndarray

    def layers(self, flat_params: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return per-layer (weights, biases) views into an array with the same layout as ``parameters``."""
        views, start = [], 0
        for fan_in, fan_out in pairwise([self.encoding.size, *self.hidden_layers, 1]):
            layer = flat_params[start : start + (fan_in + 1) * fan_out].reshape(
                fan_in + 1, fan_out
            )
            views.append((layer[:-1], layer[-1]))
            start += layer.size
        return views

    def predict(self, indexes: np.ndarray, log_area: np.ndarray) -> np.ndarray:
        output = np.empty(len(log_area))
        for chunk in _chunk_slices(len(output)):
            output[chunk] = self._activations(indexes[:, chunk], log_area[chunk])[-1][
                :, 0
            ]
        return self.target_mean + self.target_scale * output

    def gradient(
        self,
        indexes: np.ndarray,
        log_area: np.ndarray,
        target: np.ndarray,
        n: np.ndarray,
    ) -> np.ndarray:
        """Return the gradient of half the sum of squared errors on the standardised target, weighting rows by ``n``."""
        gradient = np.zeros_like(self.parameters)
        scaled_target = (target - self.target_mean) / self.target_scale
        layers = self.layers(self.parameters)
        layer_grads = self.layers(gradient)
        for chunk in _chunk_slices(len(target)):
            *inputs, output = self._activations(indexes[:, chunk], log_area[chunk])
            error = (output - scaled_target[chunk, None]) * n[chunk, None]
            for depth in reversed(range(len(layers))):
                layer_grads[depth][0][:] += inputs[depth].T @ error
                layer_grads[depth][1][:] += error.sum(axis=0)
                if depth:
                    error = np.dot(error, layers[depth][0].T)
                    error *= inputs[depth] > 0
        return gradient

    def bends(self, indexes: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
        """Return the lines' ``endpoints`` and all breakpoints between them, where a ReLU unit switches on or off.

        ``indexes`` has one column per line. A layer's input is linear between the breakpoints of the earlier layers.
        """
        points = endpoints
        for depth, (weights, biases) in enumerate(self.layers(self.parameters)[:-1]):
            breakpoints = [points]
            for chunk in _chunk_slices(len(points)):
                knots = points[chunk.start : chunk.stop + 1]
                line_ids = knots.real.astype(int)
                z = (
                    self._activations(indexes[:, line_ids], knots.imag, depth)[-1]
                    @ weights
                    + biases
                )
                sign_changes = (
                    np.diff(z > 0, axis=0) & (np.diff(line_ids) == 0)[:, None]
                )
                left, unit = np.divmod(np.flatnonzero(sign_changes), len(biases))
                fraction = z[left, unit] / (z[left, unit] - z[left + 1, unit])
                breakpoints.append(
                    knots[left] + fraction * (knots[left + 1] - knots[left])
                )
            points = np.sort(np.concatenate(breakpoints), kind="stable")
        return points

    def score(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        return with_batch_prediction(encoded_df, output_col, self.predict)

    def _activations(
        self, indexes: np.ndarray, log_area: np.ndarray, depth: int | None = None
    ) -> list[np.ndarray]:
        activations = [self.encoding.matrix(indexes, log_area)]
        for layer_index, (weights, biases) in enumerate(
            self.layers(self.parameters)[:depth]
        ):
            z = activations[-1] @ weights
            z += biases
            activations.append(
                np.maximum(z, 0, out=z) if layer_index < len(self.hidden_layers) else z
            )
        return activations


class TrainingConfig(NamedTuple):
    """One network's hyperparameters, the encoding of its training folds, and the fold excluded from training."""

    settings: NetworkParams
    encoding: Encoding
    left_out: int | None = None


def fit_networks(
    batches: Sequence[BlockTable], encoding: Encoding, configs: Sequence[TrainingConfig]
) -> list[Network]:
    """Train one network per config and return each at its lowest validation error.

    ``encoding`` is the encoding of the batches. Configs that differ only in ``max_epochs`` take identical steps
    until one of them finishes, so they share gradients.
    """
    folds = [config.left_out for config in configs]
    sums = sum(
        batch.total(
            lambda block: np.array([_target_sums(block, fold) for fold in folds])
        )
        for batch in batches
    )
    states = [
        _TrainingState(config, encoding, *target_sums)
        for config, target_sums in zip(configs, sums)
    ]
    group_keys = [
        config._replace(settings=config.settings._replace(max_epochs=0))
        for config in configs
    ]
    for step in count():
        active_groups = defaultdict(list)
        for state, key in zip(states, group_keys):
            if not state.finished:
                active_groups[group_keys.index(key)].append(state)
        if not active_groups:
            return [state.best for state in states]
        work = [
            (state.network, state.places, state.course.left_out)
            for state, *_ in active_groups.values()
        ]
        offsets = np.cumsum([len(network.parameters) + 1 for network, _, _ in work])
        totals = np.zeros(offsets[-1]) + batches[step % BATCHES_PER_EPOCH].total(
            partial(_compute_gradients, work)
        )
        for group, group_totals in zip(
            active_groups.values(), np.split(totals, offsets)
        ):
            for state in group:
                state.advance(
                    step,
                    gradient=group_totals[:-1].copy(),
                    held_back_error=group_totals[-1],
                )


class _TrainingState:
    """One network's state between steps: its weights, Adam's moments and the best weights so far."""

    def __init__(
        self,
        config: TrainingConfig,
        batch_encoding: Encoding,
        n: float,
        total: float,
        squares: float,
        n_val: float,
    ):
        self.course, self.finished = config, False
        feature_to_index = {
            feature: index for index, feature in enumerate(config.encoding.features)
        }
        self.places = np.array(
            [feature_to_index.get(feature, -1) for feature in batch_encoding.features]
        )

        hidden_layers = config.settings.hidden_layers
        rng = np.random.default_rng(SEED)
        shapes = pairwise([config.encoding.size, *hidden_layers, 1])
        initial_params = np.concatenate(
            [
                rng.uniform(-1, 1, (a + 1) * b) * math.sqrt(6 / (a + b))
                for a, b in shapes
            ]
        )
        scale = math.sqrt(max(squares / n - (total / n) ** 2, 1e-12))
        self.network = self.best = Network(
            config.encoding, hidden_layers, float(total / n), scale, initial_params
        )
        self._batch_rows = max(n - n_val, 1) / BATCHES_PER_EPOCH
        self._held_squares = n_val * scale**2
        self._momentum, self._variance = np.zeros((2, len(initial_params)))
        self._least_error, self._stale = math.inf, 0

    def advance(self, step: int, gradient: np.ndarray, held_back_error: float) -> None:
        epoch, batch_index = divmod(step, BATCHES_PER_EPOCH)
        if batch_index == 0:
            # With too few rows for a validation set, every epoch counts as an improvement.
            error = (
                held_back_error / self._held_squares if self._held_squares else -epoch
            )
            self._stale = (
                0 if error < self._least_error - TOLERANCE else self._stale + 1
            )
            if error < self._least_error:
                self.best, self._least_error = self.network, error
            self.finished = (
                self._stale >= PATIENCE or epoch >= self.course.settings.max_epochs
            )

        parameters = self.network.parameters
        for (weight_grads, _), (weights, _) in zip(
            self.network.layers(gradient), self.network.layers(parameters)
        ):
            weight_grads += self.course.settings.l2_penalty * weights
        gradient = gradient / self._batch_rows
        self._momentum += (1 - MOMENTUM_DECAY) * (gradient - self._momentum)
        self._variance += (1 - VARIANCE_DECAY) * (gradient * gradient - self._variance)
        step_size = (
            LEARNING_RATE
            * math.sqrt(1 - VARIANCE_DECAY ** (step + 1))
            / (1 - MOMENTUM_DECAY ** (step + 1))
        )
        updated_params = parameters - step_size * self._momentum / (
            np.sqrt(self._variance) + 1e-8
        )
        self.network = replace(self.network, parameters=updated_params)


def _chunk_slices(rows: int) -> list[slice]:
    return [
        slice(start, start + _ROWS_PER_CHUNK)
        for start in range(0, rows, _ROWS_PER_CHUNK)
    ]


def split_into_batches(training_set: TrainingSet) -> list[BlockTable]:
    """Split the rows into batches, with all validation rows in the first. Rows with the same labels are co-located.

    The input must have ``fold`` and ``held_back`` columns.
    """
    (df, num_distinct), n = training_set.rows, col("n")
    spark = df.sparkSession
    rows_per_bucket = EXAMPLES_PER_TASK.of(df.sparkSession)
    first_batch = pmod(row_hash(df.columns, SEED), lit(BATCHES_PER_EPOCH))
    # Materialize so the label lookups are not re-evaluated for each reference in every batch's hashes and filters.
    hashed_df = materialize(
        df.withColumns({"batch": first_batch, "line": row_hash(INDEXES, SEED)})
    )
    # Bucket frequent label combinations by area, so that skew cannot produce an oversized block.
    split_counts = measure(
        hashed_df.groupBy("line").agg(
            floor(F.count("*") / rows_per_bucket).alias("cuts")
        )
    )
    area_bucket = floor(training_set.encoding.scaled_area() * col("cuts"))
    bucketed_df = join_lookup(hashed_df, split_counts, ["line"]).withColumn(
        "piece", area_bucket
    )
    usable_cores = min(
        math.ceil(num_distinct / rows_per_bucket), spark.sparkContext.defaultParallelism
    )
    num_partitions = max(
        usable_cores,
        math.ceil(num_distinct / BATCHES_PER_EPOCH / ROWS_PER_TASK.of(spark)),
    )

    def build_batch(batch_index: int) -> BlockTable:
        # Distribute a row's duplicates round-robin across batches, so that a frequent row cannot dominate one step.
        offset = pmod(batch_index - col("batch"), lit(BATCHES_PER_EPOCH))
        copies = when(col("held_back"), n * int(batch_index == 0)).otherwise(
            ceil((n - offset) / BATCHES_PER_EPOCH)
        )
        batch_df = bucketed_df.select(
            *INDEXES,
            LOG_AREA,
            "target",
            copies.alias("n"),
            "fold",
            "held_back",
            "piece",
        ).where(n > 0)
        return BlockTable.of(
            SizedFrame(batch_df, num_distinct),
            _build_block,
            [*INDEXES, "piece"],
            num_partitions,
        )

    return run_concurrently(
        spark,
        *(
            partial(build_batch, batch_index)
            for batch_index in range(BATCHES_PER_EPOCH)
        ),
    )


def _build_block(rows: pd.DataFrame) -> Block:
    """Convert sorted rows to a block. ``indexes`` has one column per line; the other arrays have one entry per row."""
    indexes, log_area = to_feature_arrays(rows)
    is_line_start = np.append(True, np.diff(indexes).any(axis=0))
    columns = {
        name: rows[name].to_numpy() for name in ("target", "n", "fold", "held_back")
    }
    return {
        "indexes": indexes[:, is_line_start],
        "point": is_line_start.cumsum() - 1 + 1j * log_area,
    } | columns


def _target_sums(block: Block, excluded_fold: int | None) -> list[float]:
    n = block["n"] * (block["fold"] != excluded_fold)
    target = block["target"]
    return [n.sum(), n @ target, n @ target**2, n @ block["held_back"]]


def _compute_gradients(
    work: Sequence[tuple[Network, np.ndarray, int | None]], block: Block
) -> np.ndarray:
    """Return each network's gradient on the block's training rows and its squared error on the validation rows."""

    @lru_cache(2)
    def get_segments(
        excluded_fold: int | None, target_mean: float, is_val: bool
    ) -> SortedSegments:
        selected = np.flatnonzero(
            (block["fold"] != excluded_fold) & (block["held_back"] == is_val)
        )
        return SortedSegments(
            block["point"][selected],
            block["target"][selected] - target_mean,
            block["n"][selected],
        )

    sums = []
    for network, index_map, excluded_fold in work:
        train_segments, val_segments = (
            get_segments(excluded_fold, network.target_mean, is_val)
            for is_val in (False, True)
        )
        indexes = index_map[block["indexes"]]
        centred_network = replace(network, target_mean=0.0)
        line_ids, log_area, target, n = train_segments.condensed(
            network.bends(indexes, train_segments.ends)
        )
        sums.append(centred_network.gradient(indexes[:, line_ids], log_area, target, n))
        line_ids, log_area, target, n = val_segments.condensed(
            network.bends(indexes, val_segments.ends)
        )
        predicted = centred_network.predict(indexes[:, line_ids], log_area)
        sums.append(
            [n @ (predicted * (predicted - 2 * target)) + val_segments.target_squares]
        )
    return np.concatenate(sums)
