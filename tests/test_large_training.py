"""Tests for training and scoring tree models on datasets too large to scan repeatedly."""

import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import coalesce, col, explode, expr, get, lit, sequence
from pytest import approx

from hearthstat.ml import boosting, draws
from hearthstat.ml.boosting import (
    BoostedTrees,
    BoostingParams,
    fit_boosted,
    fit_boosted_per_dataset,
)
from hearthstat.ml.draws import RowSampler
from hearthstat.ml.features import FACTORS, TrainingSet, to_feature_arrays
from hearthstat.ml.forest import fit_forest
from hearthstat.ml.scoring import with_predictions, with_predictions_by_cell
from hearthstat.ml.search import CrossValidationFolds
from hearthstat.ml.store import load_model, save_model
from hearthstat.plans.stages import run_all_stages
from hearthstat.plans.training import model_cards
from hearthstat.session import BOOTSTRAPPED_ROWS, SUBSAMPLED_ROWS
from hearthstat.sources.workspace import Workspace
from tests.comparing import registry, settings


@pytest.fixture(scope="module")
def rows(spark):
    rng, n = np.random.default_rng(0), 3_000
    pdf = pd.DataFrame(
        {
            name: rng.choice(list("abc"[:size]), n)
            for name, size in zip(FACTORS, (3, 2, 2, 1))
        }
    )
    pdf["log_floor_area"] = np.log(rng.choice(np.arange(30.0, 230, 20), n))
    pdf["score"] = (
        110
        + 9 * (pdf.property_type == "a")
        - 10 * pdf.log_floor_area
        + rng.normal(0, 3, n)
    ).round()
    replicated_df = spark.createDataFrame(pdf).withColumn(
        "copy", explode(sequence(lit(1), lit(40)))
    )
    return replicated_df.withColumn("below_c", col("score") < 69).checkpoint()


@pytest.fixture(scope="module")
def scores(rows):
    return TrainingSet.of(rows, "score")


@pytest.fixture
def no_single_rows(monkeypatch):
    monkeypatch.setattr(
        TrainingSet, "laid_out", lambda _: pytest.fail("Every row was written out.")
    )


@pytest.fixture
def scored_rows(monkeypatch):
    """Record the row count of each DataFrame passed to `BoostedTrees.score`."""
    row_counts = []
    original_score = BoostedTrees.score
    monkeypatch.setattr(
        BoostedTrees,
        "score",
        lambda *args: row_counts.append(args[1].count()) or original_score(*args),
    )
    return row_counts


def rmse(model, training_set):
    pdf = training_set.rows.frame.toPandas()
    return (
        np.average(
            (model.predict(*to_feature_arrays(pdf)) - pdf.target) ** 2, weights=pdf.n
        )
        ** 0.5
    )


@pytest.mark.parametrize(
    ("chance", "mean", "variance"), [(0.8, 0.8, 0.16), (None, 1, 1)]
)
def test_sampled_counts_match_row_level_mean_and_variance(
    scores, chance, mean, variance
):
    with RowSampler(scores, [4.5], chance).cells(range(200)) as cells_df:
        weights = cells_df.drop("features").toPandas().filter(like="weight_")
    assert len(weights) == 3 * 2 * 2 * 2
    assert weights.mean(axis=1).sum() == approx(120_000 * mean, rel=0.001)
    assert weights.var(axis=1).sum() == approx(120_000 * variance, rel=0.08)


@pytest.mark.parametrize("target", ["score", "below_c"])
def test_count_based_boosting_matches_row_level_on_full_sample(
    spark, rows, target, monkeypatch
):
    monkeypatch.setattr(draws, "TREES_AT_ONCE", 3)
    dataset = TrainingSet.of(rows, target)
    params = BoostingParams(4, 3, 0.3, target == "below_c", subsample=1 - 1e-12)
    (expected,), features = fit_boosted(dataset, [params]), to_feature_arrays(
        dataset.rows.frame.toPandas()
    )
    with settings(spark, {SUBSAMPLED_ROWS.setting: 1}):
        (actual,) = fit_boosted(dataset, [params])
    assert actual.predict(*features) == approx(expected.predict(*features))
    assert actual.gains.sum(axis=1) == approx(expected.gains.sum(axis=1))


def test_boosting_subsamples_without_materializing_rows(spark, scores, no_single_rows):
    with settings(spark, {SUBSAMPLED_ROWS.setting: 100_000}):
        (model,) = fit_boosted(scores, [BoostingParams(3, 4, 0.5, subsample=0.8)])
    sample_sizes = model.cover.sum(axis=1)
    assert (
        sample_sizes == approx(0.8 * 120_000, rel=0.01) and len(set(sample_sizes)) == 3
    )
    assert rmse(model, scores) < 3.1


def test_forest_bootstraps_without_materializing_rows(
    spark, scores, no_single_rows, output
):
    model = fit_forest(scores, n_trees=2)
    with Workspace(spark, output) as workspace:
        save_model(workspace, "forest", model)
    assert rmse(load_model(workspace, "forest"), scores) == rmse(model, scores) < 3
    assert len(set(model.values[model.roots])) == 2


def test_forest_min_leaf_size_counts_rows_not_cells(scores, no_single_rows):
    model = fit_forest(scores, n_trees=1, min_leaf_rows=10_000)
    pdf = scores.rows.frame.toPandas()
    leaf_sizes = pdf.groupby(model.predict(*to_feature_arrays(pdf))).n.sum()
    assert len(leaf_sizes) > 5 and leaf_sizes.min() > 9_600


def test_scores_each_cell_once_and_matches_row_level_predictions(
    rows, scores, scored_rows
):
    models = {
        "boosting": fit_boosted(scores, [BoostingParams(3, 4, 0.5)])[0],
        "forest": fit_forest(scores, 1, max_depth=5),
    }
    threshold_area = get(lit(scores.area_thresholds(128)), col("copy"))
    area = coalesce(threshold_area, col("log_floor_area") + col("copy") / 200)
    df = (
        rows.withColumn("log_floor_area", area)
        .replace("b", "never seen", "property_type")
        .distinct()
    )
    actual_df = with_predictions_by_cell(df, models)
    assert 0 < sum(scored_rows) <= 3 * 2 * 2 * 10
    comparison_df = with_predictions(
        actual_df, {f"plain_{name}": model for name, model in models.items()}
    )
    assert (
        comparison_df.where(
            "boosting = plain_boosting and forest = plain_forest"
        ).count()
        == df.count()
    )


def test_grid_search_scores_cells_not_rows(rows, scored_rows, monkeypatch):
    monkeypatch.setattr(boosting, "AREA_QUANTILES", 16)
    df = rows.withColumn("log_floor_area", col("log_floor_area") + col("copy") / 1_000)
    (trial,) = (
        CrossValidationFolds(df, "score")
        .search_boosting([BoostingParams(2, 4, 1.0)])
        .trials
    )
    assert len(scored_rows) == 3 and max(scored_rows) <= 3 * 2 * 2 * 16
    assert trial.fold_rmse == approx([3.1] * 3, abs=0.25)


def count_jobs(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_grid_search_fits_share_one_spark_job_per_tree_level(spark, rows):
    folds = CrossValidationFolds(rows, "score")
    grid = [BoostingParams(8, depth, rate) for depth in (2, 3) for rate in (0.1, 0.3)]
    assert 8 * 3 < count_jobs(spark, lambda: folds.search_boosting(grid)) < 120


def test_forest_trees_share_one_spark_job_per_tree_level(spark, scores):
    assert (
        5 < count_jobs(spark, lambda: fit_forest(scores, n_trees=60, max_depth=5)) < 60
    )


def test_batched_boosting_matches_spark_ml(rows, as_if_huge, monkeypatch):
    monkeypatch.setattr(draws, "TREES_AT_ONCE", 3)
    df = rows.where("copy < 8").withColumn(
        "log_floor_area", col("log_floor_area") + col("copy") / 200
    )
    datasets = [
        TrainingSet.of(train_df, "below_c")
        for train_df in (df, df.where("property_type != 'b' and copy > 2"))
    ]
    grid = [
        BoostingParams(4, 2, 0.3),
        BoostingParams(2, 2, 0.3),
        BoostingParams(4, 3, 0.2, logistic=True),
    ]
    for dataset, models in zip(
        datasets, fit_boosted_per_dataset(datasets, grid), strict=True
    ):
        features = to_feature_arrays(dataset.rows.frame.toPandas())
        for actual, expected in zip(models, fit_boosted(dataset, grid), strict=True):
            assert actual.predict(*features) == approx(expected.predict(*features))
            assert np.sort(actual.gains) == approx(np.sort(expected.gains), abs=1e-6)
            assert actual.cover.sum(axis=1) == approx(expected.cover.sum(axis=1))


def test_forest_tree_matches_spark_ml_on_same_bootstrap_sample(scores):
    with RowSampler(scores, scores.area_thresholds(32)).cells(range(1)) as cells_df:
        sample_df = cells_df.withColumns(
            {"features": scores.encoding.vector(), "label": expr("total_0 / weight_0")}
        )
        expected = (
            DecisionTreeRegressor(maxDepth=5, weightCol="weight_0")
            .fit(sample_df)
            .transform(sample_df)
        )
        expected = expected.drop("features").toPandas()
    (category_indices, area_bins), areas = to_feature_arrays(expected), np.log(
        np.arange(30.0, 230, 20)
    )
    actual = fit_forest(scores, n_trees=1, max_depth=5).predict(
        category_indices, areas[area_bins.astype(int) - 1]
    )
    assert actual == approx(expected.prediction.values)


@pytest.fixture
def all_by_count(spark, small_models, no_single_rows):
    with settings(spark, {BOOTSTRAPPED_ROWS.setting: 1, SUBSAMPLED_ROWS.setting: 1}):
        yield


def test_training_stage_uses_count_based_sampling(
    spark, awkward_dir, output, all_by_count
):
    run_all_stages(
        spark, awkward_dir, output, only=["merge", "clean", "features", "train"]
    )
    assert len(registry(output, "model_card")) == 3


def test_model_cards_use_count_based_sampling(spark, awkward_dir, output, all_by_count):
    cards = model_cards(spark, awkward_dir, output).collect()
    assert len({row.card for row in cards}) == 3 and all(
        (output / row.model_path).exists() for row in cards
    )
