"""Test PCA, k-means and silhouette scores against reference computations on the full dataset."""

import re
from itertools import product

import numpy as np
import pandas as pd
from pytest import approx

from hearthstat.operators import clustering
from hearthstat.operators.clustering import mean_silhouettes
from hearthstat.plans import profiles
from hearthstat.sources.workspace import Workspace
from hearthstat.stats.geometry import fit_kmeans
from tests.by_hand import reference_silhouettes
from tests.comparing import fetch_pandas, settings
from tests.made_up import make_certificate


def energy_profiles(data_dir):
    rows = fetch_pandas(
        data_dir,
        "SELECT score, ln(area), co2, ln(energy_consumption_current), property_type FROM scored "
        "WHERE area BETWEEN 20 AND 1000 AND co2 BETWEEN 0 AND 30 AND energy_consumption_current BETWEEN 50 AND 5000",
    )
    raw = rows.iloc[:, :4].to_numpy()
    return raw, (raw - raw.mean(axis=0)) / raw.std(axis=0), rows.property_type


def test_principal_components(spark, data_dir, output):
    raw, points, _ = energy_profiles(data_dir)
    _, singular_values, axes = np.linalg.svd(points, full_matrices=False)
    actual = profiles.dwelling_profile_pca(spark, data_dir, output).toPandas()
    scores = (
        Workspace(spark, output)
        .read_table(profiles.COMPONENT_SCORES_TABLE)
        .frame.toPandas()
    )
    assert actual["mean"].values == approx(raw.mean(axis=0))
    assert actual["std"].values == approx(raw.std(axis=0))
    for component_no, axis in enumerate(axes[:2], 1):
        axis = axis * np.sign(axis[np.abs(axis).argmax()])
        assert actual[f"loading_{component_no}"].values == approx(axis)
        assert actual[f"explained_{component_no}"].values == approx(
            singular_values[component_no - 1] ** 2 / np.sum(singular_values**2)
        )
        assert np.sort(scores[f"pc{component_no}"]) == approx(
            np.sort(points @ axis), abs=1e-9
        )


def squared_distances(centres, points):
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def reference_kmeans_inertia(points, seed):
    centres = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 3, replace=False
    )
    for _ in range(60):
        nearest = squared_distances(centres, points).argmin(axis=1)
        centres = np.array(
            [points[nearest == cluster].mean(axis=0) for cluster in np.unique(nearest)]
        )
    return squared_distances(centres, points).min(axis=1).sum()


def test_k_means(spark, data_dir, output):
    _, points, _ = energy_profiles(data_dir)
    actual = profiles.dwelling_profile_kmeans(spark, data_dir, output).toPandas()
    centres = actual.filter(like="center_").to_numpy()
    distances = squared_distances(centres, points)
    nearest = distances.argmin(axis=1)
    assert actual.center_score.is_monotonic_increasing
    assert list(actual.n_cert) == list(np.bincount(nearest))
    assert actual.within_ss.values == approx(
        np.bincount(nearest, distances.min(axis=1))
    )
    assert centres == approx(
        pd.DataFrame(points).groupby(nearest).mean().to_numpy(), abs=0.01
    )
    assert actual.within_ss.sum() <= 1.01 * min(
        reference_kmeans_inertia(points, seed) for seed in range(10)
    )
    assignments = (
        Workspace(spark, output)
        .read_table(profiles.CLUSTER_ASSIGNMENTS_TABLE)
        .frame.toPandas()
    )
    assert list(np.bincount(assignments.cluster_id)) == list(actual.n_cert)


def test_multi_start_k_means_codegen_stays_below_jit_method_size_limit(
    spark, monkeypatch, capsys
):
    rng = np.random.default_rng(0)
    original_collect = clustering.collect_bounded
    points_df = spark.createDataFrame(
        pd.DataFrame(rng.normal(size=(300, 4)), columns=list("abcd"))
    )

    def explain_and_collect(summary_df, *args):
        if "cluster_id" in summary_df.columns:
            summary_df.explain("codegen")
        return original_collect(summary_df, *args)

    monkeypatch.setattr(
        clustering, "settled_starts", lambda *_: rng.normal(size=(30, 3, 4))
    )
    monkeypatch.setattr(clustering, "MAX_REFINEMENTS", 1)
    monkeypatch.setattr(clustering, "collect_bounded", explain_and_collect)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            sum(clustering.k_means(points_df, list("abcd"), 3, 30, seed=0).sizes) == 300
        )
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_k_means_finds_global_optimum_on_small_inputs():
    assignments = np.eye(3)[list(product(range(3), repeat=9))]
    for points in np.random.default_rng(0).normal(size=(40, 9, 2)):
        explained_ss = ((assignments.mT @ points) ** 2).sum(axis=2) / assignments.sum(
            axis=1
        ).clip(1)
        min_inertia = (points**2).sum() - explained_ss.sum(axis=1).max()
        assert squared_distances(
            fit_kmeans(points, np.ones(9), 3, 10, seed=1), points
        ).min(axis=1).sum() == approx(min_inertia)


def test_silhouettes(spark, data_dir):
    _, points, property_types = energy_profiles(data_dir)
    has_type = property_types.notna().to_numpy()
    expected = pd.Series(
        reference_silhouettes(points[has_type], property_types[has_type])
    ).groupby(property_types[has_type].to_numpy())
    actual = profiles.silhouette_by_property_type(spark, data_dir).collect()
    assert {
        row.property_type: row.n_cert for row in actual
    } == expected.size().to_dict()
    assert {row.property_type: row.mean_silhouette for row in actual} == approx(
        expected.mean().to_dict(), abs=0.005
    )


def test_silhouettes_remain_accurate_with_hundreds_of_clusters(spark):
    rng = np.random.default_rng(0)
    labels = np.concatenate([np.arange(200).repeat(10), np.zeros(1_500, int)])
    points = rng.normal(size=(200, 4))[labels] + rng.normal(0, 0.3, (len(labels), 4))
    df = spark.createDataFrame(
        pd.DataFrame(points, columns=list("abcd")).assign(kind=labels.astype(str))
    )
    actual = {
        int(row.kind): row.mean_silhouette
        for row in mean_silhouettes(df, "abcd", "kind").collect()
    }
    expected = pd.Series(reference_silhouettes(points, labels)).groupby(labels).mean()
    assert actual == approx(expected.to_dict(), abs=0.005)


def test_identical_dwellings(spark, tables):
    input_dir = tables(certificates=[make_certificate(key) for key in range(7)])
    assert profiles.silhouette_by_property_type(spark, input_dir).collect() == [
        ("House", 7, None)
    ]
    assert [
        row.n_cert
        for row in profiles.dwelling_profile_kmeans(spark, input_dir).collect()
    ] == [7, 0, 0]
    assert [
        row.std for row in profiles.dwelling_profile_pca(spark, input_dir).collect()
    ] == [0] * 4
