"""Test the learners against row-level reference implementations and optimality conditions."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import explode, lit, sequence
from pytest import approx

from hearthstat.ml import boosting, search
from hearthstat.ml import network as networks
from hearthstat.ml.boosting import NO_SPLIT, BoostingParams, fit_boosted
from hearthstat.ml.explain import base_value, compute_shapley_values
from hearthstat.ml.features import (
    FACTORS,
    INDEXES,
    Encoding,
    TrainingSet,
    to_feature_arrays,
)
from hearthstat.ml.forest import fit_forest
from hearthstat.ml.linear import fit_linear_models, fit_logistic
from hearthstat.ml.network import Network, NetworkParams
from hearthstat.ml.scoring import with_predictions
from hearthstat.ml.search import CrossValidationFolds
from hearthstat.ml.store import load_model, save_model
from hearthstat.operators import blocks
from hearthstat.sources.workspace import Workspace
from tests.by_hand import one_hot_encode


@pytest.fixture(scope="module")
def examples():
    """Generate scores with an interaction and a nonlinear term that a linear model cannot fit."""
    rng, n = np.random.default_rng(0), 2_400
    rows = pd.DataFrame(
        {
            name: rng.choice(list("abcd"[:size]), n)
            for name, size in zip(FACTORS, (3, 4, 2, 2))
        }
    )
    rows["id"], rows["total_floor_area"] = range(n), rng.choice(
        np.arange(30.0, 230, 10), n
    )
    rows["log_floor_area"] = np.log(rows.total_floor_area)
    interaction = (rows.property_type == "a") * np.where(
        rows.main_fuel_std == "a", 14, -6
    )
    rows["score"] = (
        72 + interaction - 15 * np.abs(rows.log_floor_area - 4.6) + rng.normal(0, 2, n)
    )
    return rows.assign(below_c=rows.score < 69)


@pytest.fixture(scope="module")
def frame(spark, examples):
    return spark.createDataFrame(examples).checkpoint()


def collect_predictions(frame, **models):
    return with_predictions(frame, models).toPandas().sort_values("id")


def reference_tree_predictions(x, gradient, depth):
    """Return each row's leaf value from a tree fitted by exhaustive split search."""

    def node_score(mask):
        return gradient[mask].sum() ** 2 / mask.sum()

    values = np.full(len(x), gradient.mean())
    splits = (
        [column >= value for column in x.T for value in np.unique(column)[1:]]
        if depth
        else []
    )
    right = max(
        splits, key=lambda mask: node_score(mask) + node_score(~mask), default=None
    )
    if right is not None and node_score(right) + node_score(~right) > node_score(
        right | ~right
    ):
        for mask in (right, ~right):
            values[mask] = reference_tree_predictions(
                x[mask], gradient[mask], depth - 1
            )
    return values


@pytest.mark.parametrize("logistic", [False, True])
def test_boosting_matches_exhaustive_split_search(
    frame, examples, logistic, as_if_huge
):
    target = "below_c" if logistic else "score"
    x = one_hot_encode(examples)
    y = examples[target].to_numpy(float)
    margin = reference_tree_predictions(x, 4 * y - 2, depth=3) if logistic else y.mean()
    for _ in range(8 - logistic):
        margin = margin + 0.2 * reference_tree_predictions(
            x, 4 * (y - 1 / (1 + np.exp(-margin))) if logistic else y - margin, depth=3
        )
    (model,) = fit_boosted(
        TrainingSet.of(frame, target), [BoostingParams(8, 3, 0.2, logistic)]
    )
    assert collect_predictions(frame, found=model).found.values == approx(
        1 / (1 + np.exp(-margin)) if logistic else margin
    )


def test_trees_split_on_small_floor_area_differences(spark, examples):
    area = np.random.default_rng(1).uniform(98.1, 100.9, len(examples))
    narrow_range_df = spark.createDataFrame(
        examples.assign(log_floor_area=np.log(area), score=50 + 10 * (area - 98))
    )
    (model,) = fit_boosted(
        TrainingSet.of(narrow_range_df, "score"), [BoostingParams(10, 3, 0.5)]
    )
    assert (
        holdout_rmse(narrow_range_df, boosting=model)["boosting"] < 0.5
        and model.importances()[-1] > 0.99
    )


def test_row_aggregation_preserves_trees_and_bounds_rows_scanned(
    spark, examples, monkeypatch
):
    monkeypatch.setattr(boosting, "AREA_QUANTILES", 8)
    perturbed = examples.assign(
        log_floor_area=examples.log_floor_area + np.linspace(0, 0.1, len(examples))
    )
    rows = pd.concat([perturbed, perturbed.iloc[[7] * 1_200]]).assign(id=range(3_600))
    df = spark.createDataFrame(rows).checkpoint()
    training = TrainingSet.of(df, "score")
    thresholds = training.area_thresholds(8)
    assert (
        4 < len(thresholds) < 8
        and training.merged(thresholds, by_target=False).rows <= 3 * 4 * 2 * 2 * 8
    )

    x, y = one_hot_encode(rows), rows.score.to_numpy()
    x[:, -1], margin = np.searchsorted(thresholds, rows.log_floor_area), y.mean()
    for _ in range(5):
        margin = margin + 0.3 * reference_tree_predictions(x, y - margin, depth=3)
    (model,) = fit_boosted(training, [BoostingParams(5, 3, 0.3)])
    assert collect_predictions(df, found=model).found.values == approx(margin)
    assert (model.cover.sum(axis=1) == len(rows)).all()


def test_boosting_handles_constant_floor_area(spark, examples):
    df = spark.createDataFrame(
        examples.assign(
            log_floor_area=4.0, score=50.0 + 9 * (examples.tenure_std == "a")
        )
    )
    (model,) = fit_boosted(TrainingSet.of(df, "score"), [BoostingParams(2, 2, 1.0)])
    assert holdout_rmse(df, boosting=model)["boosting"] == approx(0, abs=1e-6)


def test_forest_counts_duplicates_when_few_rows_are_distinct(spark, examples):
    low_cardinality = examples.assign(
        age_band_std="a",
        tenure_std="a",
        log_floor_area=np.where(examples.id % 2, 4.0, 5.0),
    )
    df = spark.createDataFrame(
        low_cardinality.assign(
            score=20 * low_cardinality.log_floor_area
            - 15 * (low_cardinality.main_fuel_std == "a")
        )
    )
    assert holdout_rmse(df, forest=fit_forest(TrainingSet.of(df, "score"), n_trees=5))[
        "forest"
    ] == approx(0)


def conditional_expectation(model, row, coalition):
    """Return the expected output given the row's ``coalition`` features, weighting other splits by cover."""

    def subtree_expectation(tree, node, first_leaf, n_leaves):
        if n_leaves == 1:
            return model.leaves[tree, first_leaf]
        split = model.splits[tree, node]
        half = n_leaves // 2
        if split == NO_SPLIT:
            right_weight = 0.0
        elif split in coalition:
            right_weight = float(
                model.goes_right(*row, split, model.thresholds[tree, node])
            )
        else:
            cover = model.cover[tree, first_leaf : first_leaf + n_leaves]
            right_weight = cover[half:].sum() / cover.sum()
        left_value = subtree_expectation(tree, 2 * node + 1, first_leaf, half)
        return (1 - right_weight) * left_value + right_weight * subtree_expectation(
            tree, 2 * node + 2, first_leaf + half, half
        )

    return model.start + sum(
        subtree_expectation(tree, 0, 0, 2**model.depth)
        for tree in range(len(model.splits))
    )


@pytest.mark.parametrize("depth", [1, 3, 4])
def test_shapley_values_equal_the_average_over_all_coalitions(frame, depth):
    training = TrainingSet.of(frame, "score")
    (model,) = fit_boosted(training, [BoostingParams(4, depth, 0.5)])
    indexes, log_area = arrays = to_feature_arrays(
        training.rows.frame.toPandas().iloc[::500]
    )
    values = compute_shapley_values(model, *arrays)
    used_features = set(model.splits.ravel()) - {NO_SPLIT}
    coalitions = [
        frozenset(subset)
        for size in range(len(used_features) + 1)
        for subset in combinations(used_features, size)
    ]
    for row, actual in zip(zip(indexes.T, log_area), values):
        payoffs = {
            coalition: conditional_expectation(model, row, coalition)
            for coalition in coalitions
        }
        expected = np.zeros(len(actual))
        for coalition in coalitions:
            for feature in used_features - coalition:
                normalizer = len(used_features) * math.comb(
                    len(used_features) - 1, len(coalition)
                )
                expected[feature] += (
                    payoffs[coalition | {feature}] - payoffs[coalition]
                ) / normalizer
        assert actual == approx(expected, abs=1e-9)
    assert base_value(model) + values.sum(axis=1) == approx(model.predict(*arrays))


def test_linear_models_satisfy_optimality_conditions(frame, examples):
    x = one_hot_encode(examples)
    n = len(examples)
    models = fit_linear_models(frame, "score")
    fitted = collect_predictions(frame, **models)
    neg_gradients = {
        name: x.T @ (fitted.score - fitted[name]).to_numpy() for name in models
    }
    assert [fitted[name].mean() for name in models] == approx(
        [examples.score.mean()] * 3
    )
    assert neg_gradients["linear"] == approx(0, abs=1e-6)
    assert neg_gradients["ridge"] == approx(models["ridge"].weights, abs=1e-6)
    active = models["lasso"].weights != 0
    assert neg_gradients["lasso"][active] / n == approx(
        0.01 * np.sign(models["lasso"].weights[active]), abs=1e-9
    )
    assert np.abs(neg_gradients["lasso"] / n).max() <= 0.01 + 1e-9


def test_multi_block_logistic_regression_satisfies_optimality_conditions(
    frame, examples, as_if_huge
):
    model = fit_logistic(frame, "below_c")
    errors = (
        examples.below_c.to_numpy()
        - collect_predictions(frame, chance=model).chance.to_numpy()
    )
    assert errors.sum() == approx(0, abs=1e-5)
    assert one_hot_encode(examples).T @ errors == approx(model.weights, abs=1e-5)


def holdout_rmse(frame, **models):
    predictions = collect_predictions(frame.where("id % 4 = 0"), **models)
    return {
        name: math.sqrt(((predictions[name] - predictions.score) ** 2).mean())
        for name in models
    }


def training_folds(frame):
    return CrossValidationFolds(frame.where("id % 4 > 0"), "score")


@pytest.fixture(scope="module")
def network(frame):
    return training_folds(frame).fit_network(NetworkParams())


def test_nonlinear_models_outperform_linear_and_round_trip_through_storage(
    spark, frame, network, output
):
    training = training_folds(frame).everything
    models = {
        "linear": fit_linear_models(frame.where("id % 4 > 0"), "score")["linear"],
        "boosting": fit_boosted(training, [BoostingParams(150, 3, 0.1, subsample=0.8)])[
            0
        ],
        "forest": fit_forest(training, n_trees=30),
        "network": network,
    }
    errors = holdout_rmse(frame, **models)
    assert all(
        errors[name] < 0.6 * errors["linear"]
        for name in ("boosting", "forest", "network")
    ), errors

    with Workspace(spark, output) as workspace:
        for name, model in models.items():
            save_model(workspace, name, model)
    loaded = {name: load_model(Workspace(spark, output), name) for name in models}
    unseen_category_df = frame.replace("b", "never seen", "property_type")
    before = collect_predictions(unseen_category_df, **models)
    after = collect_predictions(unseen_category_df, **loaded)
    assert np.isfinite(before[list(models)].to_numpy()).all()
    assert (
        before[list(models)].to_numpy().tolist()
        == after[list(models)].to_numpy().tolist()
    )


def test_network_is_robust_to_heavily_duplicated_row(frame, network):
    duplicates_df = frame.where("id = 2").withColumn(
        "id", explode(sequence(lit(1), lit(2_400)))
    )
    skewed_model = training_folds(frame.union(duplicates_df)).fit_network(
        NetworkParams()
    )
    errors = holdout_rmse(frame, plain=network, crowded=skewed_model)
    assert errors["crowded"] < 1.05 * errors["plain"]


def test_network_training_is_independent_of_partition_count(
    frame, request, monkeypatch
):
    folds = training_folds(frame)
    params = NetworkParams(max_epochs=6)
    single_partition_model = folds.fit_network(params)
    untrained = folds.fit_network(NetworkParams(max_epochs=0))
    request.getfixturevalue("as_if_huge")
    monkeypatch.setattr(blocks, "MAX_COLLECTED_SUMS", 2)
    predictions = collect_predictions(
        frame,
        in_one=single_partition_model,
        in_several=folds.fit_network(params),
        untrained=untrained,
    )
    assert predictions.in_several.values == approx(predictions.in_one.values, abs=1e-6)
    assert (predictions.in_one - predictions.score).std() < 0.8 * (
        predictions.untrained - predictions.score
    ).std()


def test_network_search_reuses_batches_and_shared_training_steps(frame, monkeypatch):
    calls = []
    original_total = blocks.BlockTable.total
    monkeypatch.setattr(
        blocks.BlockTable,
        "total",
        lambda *args: calls.append(args) or original_total(*args),
    )
    folds = training_folds(frame)
    base_params = NetworkParams((8, 4), max_epochs=1)
    candidates = [
        base_params,
        base_params._replace(max_epochs=3),
        base_params._replace(l2_penalty=1.0),
    ]
    rmse_by_params = dict(folds.search_networks(candidates).trials)
    assert len({id(batch) for batch, _ in calls}) == networks.BATCHES_PER_EPOCH
    assert (
        max(len(step.args[0]) for _, step in calls if hasattr(step, "args"))
        == 2 * search.NUM_FOLDS
    )
    assert len(set(rmse_by_params.values())) == 3
    for params in candidates[:2]:
        assert rmse_by_params[params] == approx(
            folds.search_networks([params]).trials[0].fold_rmse, rel=1e-12
        )


@pytest.mark.parametrize("hidden", [(16, 8), (8, 6, 4)])
def test_network_computes_full_gradient_and_error_from_few_evaluations(
    hidden, monkeypatch
):
    rng, n = np.random.default_rng(2), 60_000
    encoding = Encoding([list("abc"), ["a"], ["a"], ["a"]], 4.5, 0.4)
    rows = pd.DataFrame(
        dict(zip(INDEXES, [rng.choice(3, n, p=[0.9, 0.0995, 0.0005]), 3, 4, 5]))
    )
    rows["log_floor_area"] = rng.normal(4.5, 0.4, n).round(3) + rng.choice(
        [0, 1e-14], n
    )
    rows["target"], rows["n"] = rng.normal(60, 10, n), rng.integers(1, 4, n)
    rows = rows.assign(
        fold=rng.integers(3, size=n), held_back=rng.random(n) < 0.1
    ).sort_values(list(rows))
    n_params = sum((a + 1) * b for a, b in zip([encoding.size, *hidden], [*hidden, 1]))
    model = Network(encoding, hidden, 60.0, 10.0, rng.normal(0, 0.5, n_params))

    train = rows.query("fold != 1 and not held_back")
    validation = rows.query("fold != 1 and held_back")
    gradient = model.gradient(
        *to_feature_arrays(train), train.target.values, train.n.values
    )
    error = (
        validation.n
        @ (model.predict(*to_feature_arrays(validation)) - validation.target) ** 2
    )
    evaluated_row_counts = []
    original_matrix = Encoding.matrix
    monkeypatch.setattr(
        Encoding,
        "matrix",
        lambda *args: evaluated_row_counts.append(len(args[-1]))
        or original_matrix(*args),
    )
    actual = networks._compute_gradients(
        [(model, np.arange(encoding.size), 1)], networks._build_block(rows)
    )
    assert actual == approx([*gradient, error], rel=1e-9, abs=1e-7)
    assert sum(evaluated_row_counts) < 500
