"""Train and rank predictive models for the study region, and write model cards for the best ones.

The 80/20 train/test split is grouped by dwelling, so no dwelling has certificates in both sets.
Data without dwelling IDs is split by row instead.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from hearthstat.ml.boosting import (
    BELOW_C_BOOSTING_PARAMS,
    SCORE_BOOSTING_PARAMS,
    BoostedTrees,
    BoostingParams,
    fit_boosted,
)
from hearthstat.ml.explain import ShapleyExplanation
from hearthstat.ml.features import FACTORS, TrainingSet
from hearthstat.ml.forest import fit_forest
from hearthstat.ml.linear import fit_linear_models, fit_logistic
from hearthstat.ml.network import NetworkParams
from hearthstat.ml.scoring import Model, with_predictions_by_cell
from hearthstat.ml.search import (
    BOOSTING_GRID,
    SAMPLED_NETWORK_PARAMS,
    CrossValidationFolds,
)
from hearthstat.ml.store import save_model
from hearthstat.operators.metrics import (
    classification_leaderboard,
    regression_leaderboard,
    roc_curve,
)
from hearthstat.operators.sampling import split_groups_by_hash, split_stratified
from hearthstat.operators.sizing import materialize, create_small_df, spread
from hearthstat.plans import job
from hearthstat.plans.model_table import model_rows
from hearthstat.plans.modelling import write_importances
from hearthstat.rules import SEED, TEST_SPLIT_MODULUS
from hearthstat.schema import BELOW_C, DWELLING_ID, LOG_AREA, PROPERTY_TYPE, SCORE
from hearthstat.session import run_concurrently
from hearthstat.sources.workspace import Workspace

log = logging.getLogger(__name__)

PROBABILITY_CUTOFF = 0.5

_COLUMNS = (DWELLING_ID, *FACTORS, LOG_AREA, SCORE, BELOW_C)
_IS_TEST = "subset = 'test'"


class RegressorConfig(NamedTuple):
    """Hyperparameters and tuning candidates for the tree and neural network regressors compared with linear models."""

    boosting: BoostingParams
    network: NetworkParams
    forest_trees: int
    boosting_candidates: Sequence[BoostingParams]
    network_candidates: Sequence[NetworkParams]


class ClassifierConfig(NamedTuple):
    """Hyperparameters for the tree classifiers compared with logistic regression."""

    boosting: BoostingParams
    subsampled: BoostingParams
    forest_trees: int
    forest_leaf_rows: int


STANDARD_REGRESSORS = RegressorConfig(
    SCORE_BOOSTING_PARAMS, NetworkParams(), 200, BOOSTING_GRID, SAMPLED_NETWORK_PARAMS
)
STANDARD_CLASSIFIERS = ClassifierConfig(
    BELOW_C_BOOSTING_PARAMS,
    BoostingParams(300, 4, 0.1, logistic=True, subsample=0.8),
    200,
    5,
)
LARGE_CLASSIFIER_CONFIG = ClassifierConfig(
    BoostingParams(200, 3, 0.05, logistic=True),
    BoostingParams(300, 6, 0.05, logistic=True, subsample=0.8),
    300,
    2,
)


class ModelCard(NamedTuple):
    """Metadata and evaluation metrics for a saved model. Paths are relative to the workspace."""

    role: str
    target: str
    result: Row
    model_path: str
    tables: Sequence[str]

    @property
    def path(self) -> str:
        return f"cards/{self.role}.md"

    @property
    def metrics(self) -> dict[str, float | None]:
        return {
            name: value
            for name, value in self.result.asDict().items()
            if name != "model"
        }

    def as_markdown(self) -> str:
        display_metrics = {
            name: "undefined" if value is None else round(value, 4)
            for name, value in self.metrics.items()
        }
        sections = [
            f"# {self.result.model} ({self.role.replace('_', ' ')})",
            f"Predicts `{self.target}` from {', '.join(f'`{name}`' for name in (*FACTORS, LOG_AREA))}. "
            f"It is saved as `{self.model_path}`.",
            "It learned from certificates of the study region and was tested on dwellings that it had not seen. "
            "It shows what goes together, not what causes what, and knows nothing of homes without a certificate.",
            "\n".join(
                [
                    "| Measure | Value |",
                    "|---|---|",
                    *(
                        f"| {name} | {display_metrics[name]} |"
                        for name in display_metrics
                    ),
                ]
            ),
            "\n".join(
                ["Supporting tables:", "", *(f"- `{path}`" for path in self.tables)]
            ),
        ]
        return "\n\n".join(sections) + "\n"


class ModelRanking(NamedTuple):
    leaderboard: DataFrame
    cards: list[ModelCard]


def _write_model_card(
    workspace: Workspace,
    role: str,
    target: str,
    result: Row,
    model_name: str,
    task: str,
) -> ModelCard:
    (model_path,) = workspace.noted_paths("model", model=model_name)
    table_paths = [
        *workspace.noted_paths("table", task=task),
        *workspace.noted_paths("table", model=model_name),
    ]
    card = ModelCard(role, target, result, model_path, table_paths)
    workspace.publish_text(
        card.path, card.as_markdown(), "model_card", model=model_name
    )
    return card


def split_examples(model: DataFrame) -> DataFrame:
    """Assign usable rows to a train or test ``subset``: by dwelling if any row has a dwelling ID, otherwise by row."""
    examples_df = model.select(
        *(name for name in _COLUMNS if name in model.columns)
    ).dropna(subset=PROPERTY_TYPE)
    if (
        DWELLING_ID in examples_df.columns
        and not examples_df.dropna(subset=DWELLING_ID).isEmpty()
    ):
        return split_groups_by_hash(examples_df, DWELLING_ID, TEST_SPLIT_MODULUS, SEED)
    log.warning(
        "No dwelling numbers, so rows are split: a dwelling can be in both sets, and test metrics optimistic"
    )
    return materialize(
        split_stratified(
            examples_df.drop(DWELLING_ID), BELOW_C, TEST_SPLIT_MODULUS, SEED
        )
    )


def rank_regressors(workspace: Workspace, model: DataFrame) -> ModelRanking:
    spark = workspace.spark
    examples_df = split_examples(model)
    train_df = examples_df.where(f"not {_IS_TEST}")
    folds = CrossValidationFolds(train_df, SCORE)
    settings = STANDARD_REGRESSORS
    fit_tasks = {
        "mlp_tuned": lambda: folds.search_networks(settings.network_candidates).model,
        "boosting_tuned": lambda: folds.search_boosting(
            settings.boosting_candidates
        ).model,
        "random_forest": lambda: fit_forest(folds.everything, settings.forest_trees),
        "mlp": lambda: folds.fit_network(settings.network),
        "boosting": lambda: fit_boosted(folds.everything, [settings.boosting])[0],
    }
    *nonlinear_models, linear_models = run_concurrently(
        spark, *fit_tasks.values(), lambda: fit_linear_models(train_df, SCORE)
    )
    models = dict(zip(fit_tasks, nonlinear_models)) | linear_models

    def write_leaderboard() -> DataFrame:
        metrics_df = regression_leaderboard(
            with_predictions_by_cell(spread(examples_df), models), SCORE, list(models)
        )
        metrics_df = metrics_df.selectExpr(
            "model", "n_train + n_test as n_rows", *metrics_df.columns[2:]
        )
        return workspace.publish_report(
            "models/regressors", metrics_df, task="regression"
        )

    def write_explanations(name: str) -> None:
        write_importances(workspace, name, models[name])
        shapley_df = ShapleyExplanation(models[name], folds.everything).summary()
        workspace.publish_report(
            f"models/{name}/shapley_summary", shapley_df, model=name
        )

    leaderboard_df, _ = run_concurrently(
        spark, write_leaderboard, lambda: write_explanations("boosting_tuned")
    )
    results = {row.model: row for row in leaderboard_df.take(len(models))}
    roles = {
        "best_regressor": next(iter(results)),
        "tuned_boosting_regressor": "boosting_tuned",
    }
    for name in sorted({*roles.values(), "mlp_tuned"}):
        save_model(workspace, name, models[name], task="regression")
    cards = [
        _write_model_card(workspace, role, SCORE, results[name], name, "regression")
        for role, name in roles.items()
    ]
    return ModelRanking(leaderboard_df, cards)


def _fit_classifiers(rows: DataFrame, settings: ClassifierConfig) -> dict[str, Model]:
    train_df = rows.where(f"not {_IS_TEST}")
    training_set = TrainingSet.of(train_df, BELOW_C)
    (boosting, subsampled), forest, logistic = run_concurrently(
        rows.sparkSession,
        lambda: fit_boosted(training_set, [settings.boosting, settings.subsampled]),
        lambda: fit_forest(
            training_set,
            settings.forest_trees,
            min_leaf_rows=settings.forest_leaf_rows,
            features="sqrt",
        ),
        lambda: fit_logistic(train_df, BELOW_C),
    )
    return {
        "logistic": logistic,
        "random_forest": forest,
        "boosting": boosting,
        "boosting_subsampled": subsampled,
    }


def _evaluate_classifiers(
    rows: DataFrame, models: Mapping[str, Model]
) -> tuple[DataFrame, DataFrame]:
    """Return per-row predicted probabilities, and each model's train and test metrics with its test set rank."""
    predictions_df = materialize(
        with_predictions_by_cell(spread(rows), models).select(
            "subset", BELOW_C, *models
        )
    )

    def evaluate_subset(subset: str) -> DataFrame:
        subset_df = predictions_df.where(col("subset") == subset)
        metrics_df = classification_leaderboard(
            subset_df, BELOW_C, dict.fromkeys(models, PROBABILITY_CUTOFF)
        )
        return metrics_df.selectExpr(
            "model",
            f"'{subset}' as subset",
            "tp + fp + fn + tn as n_rows",
            *metrics_df.columns[1:],
        )

    train_metrics_df, test_metrics_df = run_concurrently(
        rows.sparkSession,
        partial(evaluate_subset, "train"),
        lambda: materialize(evaluate_subset("test")),
    )
    all_metrics_df = test_metrics_df.unionByName(
        train_metrics_df.drop("rank_no").join(
            test_metrics_df.select("model", "rank_no"), "model"
        )
    )
    return predictions_df, all_metrics_df.orderBy("rank_no", desc("subset"))


def rank_classifiers(workspace: Workspace, model: DataFrame) -> ModelRanking:
    spark = workspace.spark
    examples_df = split_examples(model)
    models = _fit_classifiers(examples_df, STANDARD_CLASSIFIERS)
    predictions_df, subset_metrics_df = _evaluate_classifiers(examples_df, models)
    subset_metrics_df = workspace.publish_report(
        "models/classifiers_by_subset", subset_metrics_df, task="classification"
    )
    test_metrics_df = subset_metrics_df.withColumn(
        "n_rows", F.sum("n_rows").over(Window.partitionBy("model"))
    ).where(_IS_TEST)
    test_metrics_df = test_metrics_df.drop("subset").orderBy("rank_no")
    test_predictions_df = predictions_df.where(_IS_TEST)
    leaderboard_df = workspace.publish_report(
        "models/classifiers", test_metrics_df, task="classification"
    )

    name = "best_classifier"
    best = leaderboard_df.first()
    confusion_counts = [
        (True, True, best.tp),
        (False, True, best.fp),
        (True, False, best.fn),
        (False, False, best.tn),
    ]
    confusion_matrix_df = create_small_df(
        spark,
        confusion_counts,
        "below_c boolean, predicted_below_c boolean, n_rows bigint",
    )
    workspace.publish_report(
        f"models/{name}/confusion_matrix", confusion_matrix_df, model=name
    )
    workspace.publish_table(
        f"tables/{name}_roc_points",
        roc_curve(test_predictions_df, BELOW_C, best.model),
        "table",
        model=name,
    )
    if isinstance(models[best.model], BoostedTrees):
        write_importances(workspace, name, models[best.model])
    save_model(
        workspace, name, models[best.model], task="classification", method=best.model
    )
    return ModelRanking(
        leaderboard_df,
        [_write_model_card(workspace, name, BELOW_C, best, name, "classification")],
    )


def rank_all_models(workspace: Workspace, model: DataFrame) -> list[ModelCard]:
    rankings = run_concurrently(
        workspace.spark,
        lambda: rank_regressors(workspace, model),
        lambda: rank_classifiers(workspace, model),
    )
    return [card for ranking in rankings for card in ranking.cards]


@job
def train_regressors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, tune and rank eight score regressors, then save and document the best and the tuned models."""
    with Workspace(spark, output_dir) as workspace:
        return rank_regressors(
            workspace, model_rows(spark, data_dir, _COLUMNS)
        ).leaderboard


@job
def train_classifiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and rank four below-C classifiers, then save and document the best one."""
    with Workspace(spark, output_dir) as workspace:
        return rank_classifiers(
            workspace, model_rows(spark, data_dir, _COLUMNS)
        ).leaderboard


@job
def classifier_overfit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train and test metrics for four larger below-C classifiers to detect overfitting.

    Dwelling IDs are excluded, so the split is by row, stratified by the below-C label.
    """
    examples_df = split_examples(
        model_rows(spark, data_dir, [name for name in _COLUMNS if name != DWELLING_ID])
    )
    return _evaluate_classifiers(
        examples_df, _fit_classifiers(examples_df, LARGE_CLASSIFIER_CONFIG)
    )[1]


@job
def model_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train all models and write model cards for the best regressor, tuned boosting regressor and best classifier.

    Returns one row per card and metric.
    """
    with Workspace(spark, output_dir) as workspace:
        cards = rank_all_models(workspace, model_rows(spark, data_dir, _COLUMNS))
    records = [
        (
            card.role,
            card.result.model,
            metric,
            value,
            card.path,
            card.model_path,
            ", ".join(card.tables),
        )
        for card in cards
        for metric, value in card.metrics.items()
    ]
    paths_schema = "card_path string, model_path string, supporting_tables string"
    return create_small_df(
        spark,
        records,
        f"card string, model string, metric string, value double, {paths_schema}",
    )
