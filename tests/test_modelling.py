"""Test the jobs that fit, tune, explain, rank and document models."""

import math
from functools import cache, partial
from itertools import product

import numpy as np
import pytest
from pytest import approx

from hearthstat.ml.boosting import BoostedTrees
from hearthstat.ml.explain import compute_shapley_values
from hearthstat.ml.features import Encoding, NoTrainingRowsError
from hearthstat.ml.scoring import with_predictions
from hearthstat.ml.store import load_model
from hearthstat.operators.sampling import split_groups_by_hash
from hearthstat.plans import modelling, training
from hearthstat.plans.model_table import model_rows
from hearthstat.rules import SEED
from hearthstat.session import run_concurrently
from hearthstat.sources.inputs import MissingInputError
from hearthstat.sources.workspace import Workspace
from tests.by_hand import (
    FACTOR_COLUMNS,
    auc,
    fit_reference_boosting,
    least_squares_rmse,
    one_hot_encode,
)
from tests.comparing import (
    assert_same_rows,
    fetch_pandas,
    registry,
    read_csv_report,
    collect_rows,
)
from tests.made_up import make_certificate

VALID_ROWS_FILTER = "property_type IS NOT NULL AND area BETWEEN 20 AND 1000"
VARIABLES = ["property_type", "age", "tenure", "fuel"]


def examples(data_dir):
    return fetch_pandas(data_dir, f"FROM scored WHERE {VALID_ROWS_FILTER}")


def coordinate_descent_lasso(x, y, penalty):
    xx = x.T @ x / len(y)
    xy = x.T @ y / len(y)
    weights = np.zeros(x.shape[1])
    for _, column in product(range(3_000), range(len(weights))):
        residual_corr = (
            xy[column] - xx[column] @ weights + xx[column, column] * weights[column]
        )
        weights[column] = (
            np.sign(residual_corr)
            * max(abs(residual_corr) - penalty, 0)
            / xx[column, column]
        )
    return weights


def test_linear_fits(spark, data_dir):
    rows = examples(data_dir)
    x, y = one_hot_encode(rows), rows.score.to_numpy()
    x -= x.mean(axis=0)
    ridge = np.linalg.solve(x.T @ x + np.eye(x.shape[1]), x.T @ y)
    solutions = (
        np.linalg.lstsq(x, y - y.mean(), rcond=1e-9)[0],
        ridge,
        coordinate_descent_lasso(x, y, 0.01),
    )
    expected = zip(rows.lmk_key, y, *(y.mean() + x @ weights for weights in solutions))
    assert_same_rows(
        collect_rows(modelling.linear_model_fits(spark, data_dir)), list(expected), 1e-8
    )


def test_logistic_probabilities(spark, data_dir):
    rows = examples(data_dir)
    x = np.column_stack([np.ones(len(rows)), one_hot_encode(rows)])
    y = (rows.score < 69).to_numpy()
    weights = np.zeros(x.shape[1])
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    for _ in range(20):
        probs = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(
            x.T * (probs - probs**2) @ x + penalty,
            x.T @ (y - probs) - penalty @ weights,
        )
    expected = list(zip(rows.lmk_key, y.tolist(), probs))
    assert_same_rows(
        collect_rows(modelling.logistic_below_c(spark, data_dir)), expected, 1e-8
    )


def test_constant_score_gives_probability_one_and_zero_importance(spark, tables):
    input_dir = tables(
        certificates=[
            make_certificate(area, total_floor_area=float(area))
            for area in (30, 60, 90)
        ]
    )
    assert [
        row.probability
        for row in modelling.logistic_below_c(spark, input_dir).collect()
    ] == [1.0] * 3
    assert [
        row.importance
        for row in modelling.feature_importance(spark, input_dir).collect()
    ] == [0.0] * 5
    assert {
        row[2:] for row in modelling.shapley_values(spark, input_dir).collect()
    } == {(60.0, 60.0, 0, 0, 0, 0, 0)}


@pytest.mark.parametrize(
    ("job", "n_settings", "saved_as"),
    [
        (modelling.boosting_grid_search, 12, "boosting_search_winner"),
        (modelling.mlp_random_search, 6, "network_search_winner"),
    ],
)
def test_hyperparameter_search_cv_rmse_is_close_to_least_squares(
    spark, sample_dir, output, job, n_settings, saved_as
):
    rows = examples(sample_dir)
    actual = job(spark, sample_dir, output).toPandas()
    param_sets = actual.drop(
        columns=["rank_no", *actual.filter(like="rmse")]
    ).drop_duplicates()
    assert len(param_sets) == n_settings and set(actual.n_rows) == {len(rows)}
    assert (
        list(actual.rank_no) == list(range(1, n_settings + 1))
        and actual.cv_rmse.is_monotonic_increasing
    )
    assert actual.cv_rmse.values == approx(
        actual.filter(like="rmse_fold").mean(axis=1).values
    )
    assert actual.cv_rmse.min() < 1.05 * least_squares_rmse(rows)
    assert actual.cv_rmse.max() < 1.2 * least_squares_rmse(rows)
    assert (
        load_model(Workspace(spark, output), saved_as).encoding.size
        == one_hot_encode(rows).shape[1]
    )


def test_feature_importance(spark, awkward_dir, output):
    rows = examples(awkward_dir)
    actual = modelling.feature_importance(spark, awkward_dir, output).toPandas()
    features = {
        (name, label)
        for name, column in zip(VARIABLES, FACTOR_COLUMNS)
        for label in rows[column]
    }
    assert set(zip(actual.variable, actual.feature_level)) == features | {
        ("log_floor_area", "")
    }
    assert (
        actual.importance.sum() == approx(1)
        and actual.importance.is_monotonic_decreasing
    )
    assert actual.variable_importance.values == approx(
        actual.groupby("variable").importance.transform("sum").values
    )
    assert len(read_csv_report(output, "models/score/variable_importance")) == 5


@cache
def explanations(spark, data_dir):
    jobs = [
        modelling.shapley_values,
        modelling.shapley_summary,
        modelling.shapley_dependence,
    ]
    jobs.append(modelling.feature_importance)
    return [
        result.toPandas()
        for result in run_concurrently(
            spark, *(partial(job, spark, data_dir) for job in jobs)
        )
    ]


def test_explanations_are_close_to_reference_boosting(spark, sample_dir):
    rows, (_, summary, _, importances) = examples(sample_dir), explanations(
        spark, sample_dir
    )
    x = one_hot_encode(rows)
    encoding = Encoding([sorted(set(rows[name])) for name in FACTOR_COLUMNS], 0.0, 1.0)
    reference_model = BoostedTrees(
        encoding,
        False,
        rows.score.mean(),
        *fit_reference_boosting(x, rows.score.to_numpy()),
    )
    mean_abs_phi = np.abs(
        compute_shapley_values(
            reference_model, np.nonzero(x[:, :-1])[1].reshape(-1, 4).T, x[:, -1]
        )
    ).mean(axis=0)
    actual = summary.merge(importances, on=["variable", "feature_level"]).set_index(
        ["variable", "feature_level"]
    )
    assert actual.importance[encoding.features].values == approx(
        reference_model.importances(), abs=0.05
    )
    assert actual.mean_abs_phi[encoding.features].values == approx(
        mean_abs_phi, abs=0.25
    )


def test_shapley_job_outputs_are_consistent(spark, data_dir):
    rows, (values, summary, dependence, _) = examples(data_dir), explanations(
        spark, data_dir
    )
    assert sorted(values.lmk_key) == sorted(rows.lmk_key)
    assert (
        values.base_value + values.filter(like="phi_").sum(axis=1)
    ).values == approx(values.prediction.values)
    assert values.base_value.values == approx(values.prediction.mean())
    assert (
        values.prediction - values.current_energy_efficiency
    ).std() < 1.1 * least_squares_rmse(rows)

    summary = summary.set_index(["variable", "feature_level"])
    area_phi = values.phi_log_floor_area
    assert tuple(summary.loc[("log_floor_area", "")])[:3] == approx(
        (len(rows), area_phi.abs().mean(), area_phi.mean())
    )
    assert (
        summary.n_active["fuel"].to_dict()
        == rows.main_fuel_std.value_counts().to_dict()
    )

    points_by_feature = dict(list(dependence.groupby(["variable", "feature_level"])))
    assert set(points_by_feature) == set(summary.index[:5])
    if ("log_floor_area", "") in points_by_feature:
        assert np.unique(
            points_by_feature["log_floor_area", ""].feature_value
        ) == approx(np.unique(np.log(rows.total_floor_area)))
    for feature, points in points_by_feature.items():
        assert points.phi.abs() @ points.n_rows / len(rows) == approx(
            summary.mean_abs_phi[feature]
        )


def test_saved_models_score_the_feed(spark, data_dir, output):
    scored_df = modelling.score_with_saved_models(spark, data_dir, output)
    feed = fetch_pandas(
        data_dir,
        f"SELECT DISTINCT delivery_id, score, ({VALID_ROWS_FILTER}) IS TRUE AS expected FROM deliveries",
    )
    joined = scored_df.toPandas().merge(
        feed, how="outer", on="delivery_id", validate="1:1"
    )
    for flag in (
        joined.usable,
        joined.predicted_score.notna(),
        joined.below_c_probability.between(0, 1),
    ):
        assert list(flag) == list(joined.expected)
    labelled = joined[joined.usable & joined.score.between(1, 100)]
    assert (
        labelled.predicted_score - labelled.score
    ).std() < 0.8 * labelled.score.std()
    assert auc(labelled.score < 69, labelled.below_c_probability) > 0.85
    assert len(registry(output, "model")) == 2
    assert_same_rows(
        collect_rows(modelling.score_deliveries(spark, data_dir, output)),
        collect_rows(scored_df),
        tolerance=0,
    )


def test_scoring_without_models_and_training_without_rows_raise(
    spark, empty_dir, output
):
    with pytest.raises(MissingInputError, match="score.json"):
        modelling.score_deliveries(spark, empty_dir, output)
    with pytest.raises(NoTrainingRowsError):
        training.train_classifiers(spark, empty_dir)


def predict_with_saved_model(spark, data_dir, output, name):
    df = model_rows(spark, data_dir).dropna(subset="property_type")
    df = split_groups_by_hash(df, "building_reference_number", 5, SEED)
    predictions = with_predictions(
        df, {"predicted": load_model(Workspace(spark, output), name)}
    ).toPandas()
    subsets_by_building = predictions.groupby("building_reference_number").subset
    assert subsets_by_building.nunique().max() == 1 and (
        subsets_by_building.first() == "test"
    ).mean() == approx(0.2, abs=0.02)
    return len(predictions), predictions[predictions.subset == "test"]


def test_regressors(spark, sample_dir, output):
    leaderboard = (
        training.train_regressors(spark, sample_dir, output)
        .toPandas()
        .set_index("model")
    )
    assert (
        list(leaderboard.rank_no) == list(range(1, 9))
        and leaderboard.rmse_test.is_monotonic_increasing
    )
    assert leaderboard.rmse_test.max() < 1.1 * leaderboard.rmse_test["linear"]
    assert (
        leaderboard.rmse_test["boosting_tuned"] < 1.05 * leaderboard.rmse_test["linear"]
    )

    n_rows, test = predict_with_saved_model(spark, sample_dir, output, "boosting_tuned")
    errors = test.predicted - test.current_energy_efficiency
    tuned = leaderboard.loc["boosting_tuned"]
    assert (tuned.n_rows, tuned.n_test) == (n_rows, len(test))
    assert (tuned.rmse_test**2, tuned.mae_test) == approx(
        ((errors**2).mean(), errors.abs().mean())
    )
    assert tuned.r2_test == approx(
        1 - (errors**2).mean() / test.current_energy_efficiency.var(ddof=0)
    )
    assert {entry["metadata"]["model"] for entry in registry(output, "model")} >= {
        "boosting_tuned",
        "mlp_tuned",
    }
    assert (
        "shapley_summary.csv"
        in (output / "cards" / "tuned_boosting_regressor.md").read_text()
    )


def test_classifiers(spark, sample_dir, output):
    leaderboard = (
        training.train_classifiers(spark, sample_dir, output)
        .toPandas()
        .set_index("model")
    )
    assert (
        list(leaderboard.rank_no) == [1, 2, 3, 4]
        and leaderboard.roc_auc.is_monotonic_decreasing
    )
    assert leaderboard.roc_auc.min() > max(0.85, leaderboard.roc_auc["logistic"] - 0.03)

    n_rows, test = predict_with_saved_model(
        spark, sample_dir, output, "best_classifier"
    )
    best = leaderboard.iloc[0]
    predicted_positive = test.predicted > 0.5
    assert (best.n_rows, best.tp, best.tn) == (
        n_rows,
        (predicted_positive & test.below_c).sum(),
        (~predicted_positive & ~test.below_c).sum(),
    )
    assert best.roc_auc == approx(auc(test.below_c, test.predicted))
    assert sum(
        int(row["n_rows"])
        for row in read_csv_report(output, "models/best_classifier/confusion_matrix")
    ) == len(test)
    roc_points_df = (
        Workspace(spark, output).read_table("tables/best_classifier_roc_points").frame
    )
    curve = roc_points_df.orderBy("point_no").toPandas()
    assert np.trapezoid(curve.tpr, curve.fpr) == approx(best.roc_auc)


def test_overfit_check_splits_by_row_and_logs_caveat(spark, sample_dir, caplog):
    metrics = (
        training.classifier_overfit_check(spark, sample_dir)
        .toPandas()
        .set_index(["subset", "model"])
    )
    below_c = fetch_pandas(
        sample_dir, "SELECT below_c FROM model_table WHERE property_type IS NOT NULL"
    ).below_c
    train = metrics.loc["train"]
    test = metrics.loc["test"]
    assert "optimistic" in caplog.text
    assert set(test.n_rows) == {math.ceil(len(below_c) / 5)} and set(
        train.n_rows + test.n_rows
    ) == {len(below_c)}
    assert (test.tp + test.fn).values == approx(
        below_c.mean() * test.n_rows.iloc[0], abs=1
    )
    assert (
        list(test.rank_no) == list(train.rank_no) == [1, 2, 3, 4]
        and test.roc_auc.is_monotonic_decreasing
    )
    assert test.roc_auc.min() > max(0.85, test.roc_auc["logistic"] - 0.05)
    auc_gap = train.roc_auc - test.roc_auc
    assert (
        train.roc_auc.min() > train.roc_auc["logistic"] - 0.02
        and auc_gap["random_forest"] > auc_gap["logistic"]
    )


def test_model_cards_reference_existing_files(spark, awkward_dir, output, small_models):
    cards = training.model_cards(spark, awkward_dir, output).collect()
    assert {row.card for row in cards} == {
        "best_regressor",
        "tuned_boosting_regressor",
        "best_classifier",
    }
    assert {row.card_path for row in cards} == {
        entry["path"] for entry in registry(output, "model_card")
    }
    for row in cards:
        assert f"| {row.metric} | " in (output / row.card_path).read_text()
        assert all(
            (output / path).exists()
            for path in (row.model_path, *row.supporting_tables.split(", "))
        )
