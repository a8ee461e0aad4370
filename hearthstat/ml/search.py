"""Hyperparameter search with cross-validation."""

from __future__ import annotations

import random
import threading
from collections.abc import Sequence
from functools import partial
from itertools import product
from statistics import fmean
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from hearthstat.ml.boosting import BoostingParams, fit_boosted_per_dataset
from hearthstat.ml.features import FACTORS, NoTrainingRowsError, TrainingSet
from hearthstat.ml.network import (
    TrainingConfig,
    Network,
    NetworkParams,
    split_into_batches,
    fit_networks,
)
from hearthstat.ml.scoring import with_predictions_by_cell
from hearthstat.operators.sampling import assign_random_folds
from hearthstat.operators.sizing import SizedFrame, measure
from hearthstat.rules import SEED
from hearthstat.schema import LOG_AREA
from hearthstat.session import run_concurrently

NUM_FOLDS = 3
VALIDATION_ONE_IN = 10

BOOSTING_GRID = tuple(
    BoostingParams(*values) for values in product((150, 250, 350), (2, 3), (0.05, 0.1))
)
NETWORK_GRID = tuple(
    NetworkParams(*values)
    for values in product(((128, 64), (64, 32), (128, 32)), (1e-4, 1e-3), (300, 400))
)
SAMPLED_NETWORK_PARAMS = tuple(random.Random(SEED).sample(NETWORK_GRID, 6))


class Trial(NamedTuple):
    settings: Any
    fold_rmse: tuple[float, ...]

    @property
    def cv_rmse(self) -> float:
        return fmean(self.fold_rmse)


class SearchResult(NamedTuple):
    """All trials, sorted best first, and the model fitted on all rows with the best hyperparameters."""

    trials: list[Trial]
    model: Any


class CrossValidationFolds:
    """Equal-sized folds, with a tenth of each marked as validation data for early stopping.

    The input is scanned once. Any number of searches can then share the folds and their training sets;
    ``everything`` is the full training set, used to refit the best candidate.
    """

    def __init__(self, rows: DataFrame, target: str):
        self._spark = rows.sparkSession
        bucket = col("hand")
        examples_df = rows.select(
            *FACTORS, LOG_AREA, col(target).cast("double").alias("target")
        )
        split_cols = (bucket % NUM_FOLDS).alias("fold"), (
            bucket >= NUM_FOLDS * (VALIDATION_ONE_IN - 1)
        ).alias("held_back")
        grouped = assign_random_folds(
            examples_df, NUM_FOLDS * VALIDATION_ONE_IN, SEED
        ).groupBy(*examples_df.columns, *split_cols)
        self._rows, num_distinct = measure(grouped.agg(F.sum("n").alias("n")))
        self.n_rows: int = self._rows.agg(F.sum("n")).first()[0] or 0
        if self.n_rows < NUM_FOLDS:
            raise NoTrainingRowsError(
                f"Cross-validation needs at least {NUM_FOLDS} rows, not {self.n_rows}."
            )

        train_dfs = [
            self._rows,
            *(
                self._rows.where(col("fold") != excluded_fold)
                for excluded_fold in range(NUM_FOLDS)
            ),
        ]
        builders = (
            partial(TrainingSet.of_counted, SizedFrame(train_df, num_distinct))
            for train_df in train_dfs
        )
        self.everything, *self._without_fold = run_concurrently(self._spark, *builders)
        self._batches = None
        self._dealing = threading.Lock()

    def search_boosting(self, candidates: Sequence[BoostingParams]) -> SearchResult:
        """Cross-validate every candidate. The same passes also fit each on all rows, so no refit is needed."""
        *models_by_fold, full_models = fit_boosted_per_dataset(
            [*self._without_fold, self.everything], candidates
        )
        trials = self._trials(candidates, models_by_fold)
        return SearchResult(trials, full_models[candidates.index(trials[0].settings)])

    def search_networks(self, candidates: Sequence[NetworkParams]) -> SearchResult:
        """Cross-validate all candidates in shared passes, then refit the best one on all rows."""
        pairs = product(enumerate(self._without_fold), candidates)
        models = self._fit_networks(
            [
                TrainingConfig(params, train_set.encoding, fold)
                for (fold, train_set), params in pairs
            ]
        )
        models_by_fold = [
            models[fold * len(candidates) :][: len(candidates)]
            for fold in range(NUM_FOLDS)
        ]
        trials = self._trials(candidates, models_by_fold)
        return SearchResult(trials, self.fit_network(trials[0].settings))

    def fit_network(self, params: NetworkParams) -> Network:
        return self._fit_networks([TrainingConfig(params, self.everything.encoding)])[0]

    def _fit_networks(self, configs: Sequence[TrainingConfig]) -> list[Network]:
        with self._dealing:
            self._batches = self._batches or split_into_batches(self.everything)
        return fit_networks(self._batches, self.everything.encoding, configs)

    def _trials(
        self, candidates: Sequence, models_by_fold: Sequence[Sequence]
    ) -> list[Trial]:
        rmse_by_fold = run_concurrently(
            self._spark,
            *(partial(self._errors, *args) for args in enumerate(models_by_fold)),
        )
        return sorted(
            map(Trial, candidates, zip(*rmse_by_fold)),
            key=lambda trial: (trial.cv_rmse, trial.settings),
        )

    def _errors(self, fold: int, models: Sequence) -> Sequence[float]:
        """Return each model's RMSE on the held-out fold."""
        models_by_name = {
            f"candidate_{index}": model for index, model in enumerate(models)
        }
        scored_df = with_predictions_by_cell(
            self._rows.where(col("fold") == fold), models_by_name
        )
        n = col("n")
        squared_error_sums = [
            F.sum(n * (col(name) - col("target")) ** 2) for name in models_by_name
        ]
        return scored_df.agg(
            *(sqrt(total / F.sum(n)) for total in squared_error_sums)
        ).first()
