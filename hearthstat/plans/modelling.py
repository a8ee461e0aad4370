"""Individual predictive models on the full register: feature encoding, training, tuning and explainability."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from hearthstat.functions.certificates import in_core_years, is_plausible
from hearthstat.functions.columns import holds
from hearthstat.ml.boosting import (
    BELOW_C_BOOSTING_PARAMS,
    SCORE_BOOSTING_PARAMS,
    BoostedTrees,
    BoostingParams,
    fit_boosted,
)
from hearthstat.ml.explain import (
    ShapleyExplanation,
    explain_rows,
    importance_table,
    top_variables_by_importance,
)
from hearthstat.ml.features import FACTORS, INDEXES, Encoding, TrainingSet
from hearthstat.ml.linear import fit_linear_models, fit_logistic
from hearthstat.ml.network import NetworkParams
from hearthstat.ml.scoring import with_predictions
from hearthstat.ml.search import (
    BOOSTING_GRID,
    NUM_FOLDS,
    SAMPLED_NETWORK_PARAMS,
    CrossValidationFolds,
)
from hearthstat.ml.store import load_model, save_model
from hearthstat.operators.sizing import create_small_df, spread
from hearthstat.plans import job
from hearthstat.plans.register import with_derived_columns
from hearthstat.schema import (
    AGE_BAND,
    AREA,
    BELOW_C,
    FUEL,
    KEY,
    LOG_AREA,
    PROPERTY_TYPE,
    SCORE,
    TENURE,
    YEAR,
)
from hearthstat.session import run_concurrently
from hearthstat.sources.inputs import InputTables
from hearthstat.sources.workspace import Workspace

# Models used to score new deliveries, as {prediction column: (model name, target, hyperparameters)}.
SAVED_MODELS = {
    "predicted_score": ("score", SCORE, SCORE_BOOSTING_PARAMS),
    "below_c_probability": ("below_c", BELOW_C, BELOW_C_BOOSTING_PARAMS),
}
NUM_DEPENDENCE_CHARTS = 5

_FOLD_RMSE_SCHEMA = ", ".join(
    f"rmse_fold_{fold + 1} double" for fold in range(NUM_FOLDS)
)


def _with_features(df: DataFrame, inputs: InputTables) -> DataFrame:
    """Add the feature columns and a ``usable`` flag for rows with a property type and a plausible floor area."""
    is_usable = col(PROPERTY_TYPE).isNotNull() & is_plausible(AREA)
    return with_derived_columns(
        df, inputs, AGE_BAND, TENURE, FUEL, LOG_AREA, BELOW_C, YEAR
    ).withColumn("usable", is_usable)


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    return _with_features(inputs.certificates(), inputs).where(
        col("usable") & is_plausible(SCORE)
    )


@job
def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each certificate's feature vector indices, using an encoding fitted on the core years only."""
    df = _load_examples(spark, data_dir).withColumn("in_fit", in_core_years())
    encoding = Encoding.learn(df.where("in_fit"))
    vector_size = lit(encoding.size).alias("vector_size")
    scaled_area = encoding.scaled_area().alias("scaled_log_area")
    return encoding.apply(df).select(KEY, "in_fit", *INDEXES, vector_size, scaled_area)


@job
def linear_model_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each certificate's fitted score from least squares, ridge and lasso regression."""
    df = _load_examples(spark, data_dir)
    models = {
        f"fitted_{name}": model for name, model in fit_linear_models(df, SCORE).items()
    }
    return with_predictions(df, models).select(KEY, SCORE, *models)


@job
def logistic_below_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each certificate's probability of being below band C with regularised logistic regression."""
    df = _load_examples(spark, data_dir)
    return with_predictions(df, {"probability": fit_logistic(df, BELOW_C)}).select(
        KEY, BELOW_C, "probability"
    )


@job
def boosting_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[Sequence] = BOOSTING_GRID,
) -> DataFrame:
    """Rank the boosted score model's hyperparameters by cross-validation and save the best model, refitted on all rows.

    The default grid has twelve combinations. Pass custom ``candidates`` as (trees, depth, learning rate).
    """
    folds = CrossValidationFolds(_load_examples(spark, data_dir), SCORE)
    search = folds.search_boosting([BoostingParams(*values) for values in candidates])
    with Workspace(spark, output_dir) as workspace:
        save_model(
            workspace,
            "boosting_search_winner",
            search.model,
            **search.trials[0].settings._asdict(),
        )
    records = [
        (*trial.settings[:3], folds.n_rows, *trial.fold_rmse, trial.cv_rmse, rank)
        for rank, trial in enumerate(search.trials, 1)
    ]
    params_schema = "n_trees int, max_depth int, learning_rate double"
    return create_small_df(
        spark,
        records,
        f"{params_schema}, n_rows bigint, {_FOLD_RMSE_SCHEMA}, cv_rmse double, rank_no int",
    )


@job
def mlp_random_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[Sequence] = SAMPLED_NETWORK_PARAMS,
) -> DataFrame:
    """Rank the MLP score model's hyperparameters by cross-validation and save the best model, refitted on all rows.

    The default is six sampled combinations. Pass custom ``candidates`` as (layer sizes, L2 penalty, max epochs).
    """
    folds = CrossValidationFolds(_load_examples(spark, data_dir), SCORE)
    search = folds.search_networks([NetworkParams(*values) for values in candidates])
    with Workspace(spark, output_dir) as workspace:
        save_model(
            workspace,
            "network_search_winner",
            search.model,
            **search.trials[0].settings._asdict(),
        )
    records = []
    for rank, trial in enumerate(search.trials, 1):
        layers, *other_params = trial.settings
        records.append(
            (
                rank,
                ",".join(map(str, layers)),
                *other_params,
                folds.n_rows,
                *trial.fold_rmse,
                trial.cv_rmse,
            )
        )
    params_schema = "hidden_layers string, l2_penalty double, max_epochs int"
    return create_small_df(
        spark,
        records,
        f"rank_no int, {params_schema}, n_rows bigint, {_FOLD_RMSE_SCHEMA}, cv_rmse double",
    )


def _train_boosted_model(
    df: DataFrame, target: str, params: BoostingParams
) -> tuple[BoostedTrees, TrainingSet]:
    training_set = TrainingSet.of(df, target)
    return *fit_boosted(training_set, [params]), training_set


def write_importances(
    workspace: Workspace, model_name: str, model: BoostedTrees
) -> DataFrame:
    """Write a boosted model's per-feature and per-variable importances, and return the per-feature table."""
    importance_df = importance_table(workspace.spark, model)
    workspace.publish_report(
        f"models/{model_name}/variable_importance",
        top_variables_by_importance(importance_df),
        model=model_name,
    )
    return workspace.publish_report(
        f"models/{model_name}/feature_importance", importance_df, model=model_name
    )


@job
def feature_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each feature's and each source variable's share of the boosted score model's error reduction."""
    model, _ = _train_boosted_model(
        _load_examples(spark, data_dir), SCORE, SCORE_BOOSTING_PARAMS
    )
    with Workspace(spark, output_dir) as workspace:
        return write_importances(workspace, "score", model)


@job
def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each predicted score into a base value plus one exact Shapley value per source variable."""
    df = _load_examples(spark, data_dir)
    model, _ = _train_boosted_model(df, SCORE, SCORE_BOOSTING_PARAMS)
    return explain_rows(
        model, spread(df.select(KEY, SCORE, *FACTORS, LOG_AREA)), [KEY, SCORE]
    )


def _write_shapley_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    explanation = ShapleyExplanation(
        *_train_boosted_model(
            _load_examples(spark, data_dir), SCORE, SCORE_BOOSTING_PARAMS
        )
    )
    with Workspace(spark, output_dir) as workspace:
        summary_df = workspace.publish_report(
            "models/score/shapley_summary", explanation.summary(), model="score"
        )
        top_features = [
            tuple(row)
            for row in summary_df.select("variable", "feature_level").take(
                NUM_DEPENDENCE_CHARTS
            )
        ]
        dependence_df = explanation.dependence(top_features)
        return (
            summary_df,
            workspace.publish_table(
                "tables/shapley_dependence", dependence_df, "table", model="score"
            ).frame,
        )


@job
def shapley_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the boosted score model's features by mean absolute Shapley value, with the direction of each effect."""
    return _write_shapley_reports(spark, data_dir, output_dir)[0]


@job
def shapley_dependence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rows per (feature value, Shapley value) pair for the top five features."""
    return _write_shapley_reports(spark, data_dir, output_dir)[1]


@job
def score_deliveries(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Score the feed's deliveries with the models saved in ``output_dir`` and deduplicate. Does not train any model."""
    inputs = InputTables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    models = {
        column: load_model(workspace, name)
        for column, (name, _, _) in SAVED_MODELS.items()
    }
    is_usable = holds(col("usable"))
    feed_df = _with_features(inputs.table("certificate_feed"), inputs)
    scored_df = with_predictions(
        feed_df.select("delivery_id", KEY, "usable", *FACTORS, LOG_AREA), models
    )
    prediction_cols = [when(is_usable, col(column)).alias(column) for column in models]
    return scored_df.select(
        "delivery_id", KEY, is_usable.alias("usable"), *prediction_cols
    ).distinct()


@job
def score_with_saved_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a score model and a below-C model, then reload them and score the feed."""
    df = _load_examples(spark, data_dir)
    with Workspace(spark, output_dir) as workspace:

        def train_and_save(name: str, target: str, params: BoostingParams) -> None:
            save_model(
                workspace,
                name,
                _train_boosted_model(df, target, params)[0],
                target=target,
            )

        run_concurrently(
            spark,
            *(
                partial(train_and_save, *model_spec)
                for model_spec in SAVED_MODELS.values()
            ),
        )
    return score_deliveries(spark, data_dir, workspace.folder.location)
