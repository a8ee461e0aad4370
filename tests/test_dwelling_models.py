"""Test OLS and mixed-effects models of the EPC score against reference implementations."""

import math
import random
from itertools import product

import numpy as np
from pytest import approx

from hearthstat.plans import authority_models, regressions
from hearthstat.rules import PERIOD_LABELS
from tests.by_hand import (
    Mixed,
    ReferenceRegression,
    design,
    fit_reml_by_em,
    reference_silhouettes,
)
from tests.comparing import fetch_pandas, read_json_report, registry, read_csv_report
from tests.made_up import make_random_certificate

FACTORS = {
    "policy_period": "period",
    "property_type": "property_type",
    "tenure_std": "tenure",
    "age_band_std": "age",
}
NUMERIC_FEATURES = {"number_habitable_rooms": "rooms", "total_floor_area": "floor_area"}
MODEL_ROWS_FILTER = "policy_period IS NOT NULL AND local_authority IS NOT NULL AND property_type IS NOT NULL"


def dwelling_model(data_dir):
    range_filter = "area BETWEEN 20 AND 500 AND number_habitable_rooms BETWEEN 1 AND 20"
    pdf = fetch_pandas(
        data_dir, f"FROM scored WHERE {range_filter} AND {MODEL_ROWS_FILTER}"
    )
    return pdf, ReferenceRegression(design(pdf, FACTORS, NUMERIC_FEATURES), pdf.score)


def test_hc3_standard_errors_match_reference(spark, data_dir):
    pdf, ols = dwelling_model(data_dir)
    std_errors = dict(zip(ols.terms, np.sqrt(ols.hc3_covariance().diagonal())))
    actual = regressions.ols_hc3(spark, data_dir).collect()
    for row, term in zip(
        actual, design(pdf, FACTORS, NUMERIC_FEATURES).columns, strict=True
    ):
        assert row[:2] == ((FACTORS | NUMERIC_FEATURES).get(term[0], term[0]), term[1])
        p_value = math.erfc(abs(ols.coef[term] / std_errors[term]) / math.sqrt(2))
        assert row[2:] == approx(
            (ols.coef[term], std_errors[term], p_value), rel=1e-6, abs=1e-11
        )


def test_collinear_term_and_unseen_property_type_return_nulls(spark, tables):
    rng = random.Random(2)
    constant_fields = {"property_type": "Flat", "number_habitable_rooms": 3.0}
    folder = tables(
        certificates=[
            make_random_certificate(key, rng) | constant_fields for key in range(200)
        ]
    )
    assert [
        row.term
        for row in regressions.ols_hc3(spark, folder).collect()
        if row.coef is None
    ] == ["rooms"]
    predictions = regressions.typical_dwelling_prediction(spark, folder).collect()
    assert [(row.rooms, *row[4:]) for row in predictions] == [
        (3.0, None, None, None)
    ] * 5


def test_typical_dwelling_prediction_matches_reference(spark, data_dir):
    pdf, ols = dwelling_model(data_dir)
    modal_age = pdf.age_band_std.mode()[0]
    medians = pdf[list(NUMERIC_FEATURES)].median()
    actual = regressions.typical_dwelling_prediction(spark, data_dir).collect()
    for row, period in zip(actual, PERIOD_LABELS, strict=True):
        dummies = dict.fromkeys(
            [
                ("intercept", ""),
                *zip(FACTORS, (period, "House", "Owner-occupied", modal_age)),
            ],
            1,
        )
        x = np.array([medians.get(term[0], dummies.get(term, 0)) for term in ols.terms])
        mean = x @ ols.beta
        margin = 1.959964 * math.sqrt(x @ ols.hc3_covariance() @ x)
        assert row[:2] == (period, modal_age)
        assert row[2:] == approx(
            (*medians, mean, mean - margin, mean + margin), rel=1e-9
        )


def test_random_intercepts_match_reference(spark, data_dir, output):
    pdf, ols = dwelling_model(data_dir)
    z = np.ones((ols.n, 1))
    covariance, variance = fit_reml_by_em(ols, z, pdf.local_authority, steps=300)
    expected = Mixed(ols, z, pdf.local_authority, covariance, variance)
    actual = authority_models.mixed_random_intercept(spark, data_dir, output).collect()
    assert {
        row.local_authority: row.n_obs for row in actual
    } == pdf.local_authority.value_counts().to_dict()
    for row in actual:
        assert row.random_intercept == approx(
            expected.effects[row.local_authority][0], abs=1e-5
        )
        assert row[3:] == approx(
            (covariance[0, 0], variance, *expected.beta[1:5]), rel=1e-5
        )

    coefficients = authority_models.mixed_fixed_coefficients(spark, data_dir).toPandas()
    assert coefficients.coef.values == approx(expected.beta, abs=1e-5)
    assert coefficients.se.values == approx(
        np.sqrt(np.linalg.inv(expected.precision).diagonal()), rel=1e-5
    )
    assert len(read_csv_report(output, "effects/random_intercept_model")) == ols.k
    assert registry(output)[0]["metadata"]["converged"] is True


def test_random_slopes_match_reference(spark, awkward_dir):
    pdf, ols = dwelling_model(awkward_dir)
    z = ols.x[:, :5]
    terms = ["intercept", *PERIOD_LABELS[1:]]
    covariance, variance = fit_reml_by_em(ols, z, pdf.local_authority)
    expected = Mixed(ols, z, pdf.local_authority, covariance, variance)
    actual = authority_models.mixed_random_slopes(spark, awkward_dir).collect()
    assert {row[:2] for row in actual} == set(product(expected.effects, terms))
    for row in actual:
        term_idx = terms.index(row.term)
        assert (
            row.n_obs == z[pdf.local_authority == row.local_authority, term_idx].sum()
        )
        assert row.random_effect == approx(
            expected.effects[row.local_authority][term_idx], abs=0.02
        )
        assert row.term_sd == approx(
            math.sqrt(covariance[term_idx, term_idx]), abs=0.02
        )
        assert row.fixed_effect == (
            approx(expected.beta[term_idx], abs=0.02) if term_idx else None
        )


def test_model_fit_comparison_matches_reference(spark, awkward_dir):
    pdf, ols = dwelling_model(awkward_dir)
    ols_row, mixed_row = authority_models.model_fit_comparison(
        spark, awkward_dir
    ).collect()
    z, n = np.ones((ols.n, 1)), ols.n

    def fit_mixed(variance_ratio):
        unscaled = Mixed(ols, z, pdf.local_authority, np.array([[variance_ratio]]), 1.0)
        variance = ols.y @ unscaled.residuals / n
        return Mixed(
            ols,
            z,
            pdf.local_authority,
            np.array([[variance_ratio * variance]]),
            variance,
        )

    low, high = 0.0, 4.0
    while high - low > 1e-4:
        left = low + 0.45 * (high - low)
        right = low + 0.55 * (high - low)
        low, high = (
            (low, right)
            if fit_mixed(left).log_likelihood > fit_mixed(right).log_likelihood
            else (left, high)
        )
    for row, best_fit, k in (
        (ols_row, fit_mixed(0.0), ols.k),
        (mixed_row, fit_mixed(low), ols.k + 2),
    ):
        deviance = -2 * best_fit.log_likelihood
        r2 = 1 - np.mean(best_fit.residuals**2) / ols.y.var()
        assert row[1:] == approx(
            (n, k, -deviance / 2, deviance + 2 * k, deviance + k * math.log(n), r2),
            rel=1e-6,
        )


def test_identical_authorities_have_zero_random_intercept_variance(spark, tables):
    rng = random.Random(3)
    certificates = [make_random_certificate(key, rng) for key in range(80)]
    folder = tables(
        certificates=[
            cert | {"local_authority": code} for cert in certificates for code in "ABC"
        ]
    )
    actual = authority_models.mixed_random_intercept(spark, folder).collect()
    assert [(row.var_authority, row.random_intercept) for row in actual] == [(0, 0)] * 3
    ols_row, mixed_row = authority_models.model_fit_comparison(spark, folder).collect()
    assert mixed_row.log_likelihood == ols_row.log_likelihood


def test_authority_clusters_match_reference(spark, data_dir, output):
    pdf = fetch_pandas(data_dir, f"FROM model_table WHERE {MODEL_ROWS_FILTER}")
    ols = ReferenceRegression(
        design(pdf, FACTORS, ["log_floor_area"]), pdf.current_energy_efficiency
    )
    z = ols.x[:, :5]
    expected = Mixed(
        ols, z, pdf.local_authority, *fit_reml_by_em(ols, z, pdf.local_authority)
    )
    actual = authority_models.authority_clusters(spark, data_dir, output).toPandas()
    effects = actual.filter(like="re_").to_numpy()
    pc_scores = actual[["pc1", "pc2"]].to_numpy()
    assert list(actual.local_authority) == list(expected.effects)
    assert effects == approx(np.array(list(expected.effects.values())), abs=0.03)

    u, s, _ = np.linalg.svd((effects - effects.mean(axis=0)) / effects.std(axis=0))
    assert np.abs(pc_scores) == approx(np.abs(u[:, :2] * s[:2]), abs=1e-6)
    assert actual.silhouette.values == approx(
        reference_silhouettes(pc_scores, actual.cluster_id), abs=1e-9
    )
    centroids = actual.groupby("cluster_id")[["pc1", "pc2"]].mean().to_numpy()
    assert list(
        np.linalg.norm(pc_scores[:, None] - centroids, axis=2).argmin(axis=1)
    ) == list(actual.cluster_id)
    assert read_json_report(output, "effects/authority_clusters") == {
        "mean_silhouette": approx(actual.silhouette.mean()),
        "converged": True,
    }


def test_authority_response_profiles_match_reference(spark, awkward_dir, output):
    pdf, ols = dwelling_model(awkward_dir)
    slope_periods = ["Pre-GreenDeal", "MEES", "Post-Strategy", "GreenDeal-ECO1"]
    z = np.column_stack(
        [np.ones(ols.n), *(pdf.policy_period == period for period in slope_periods)]
    )
    expected = Mixed(
        ols, z, pdf.local_authority, *fit_reml_by_em(ols, z, pdf.local_authority)
    )
    actual = authority_models.authority_response_profiles(
        spark, awkward_dir, output
    ).toPandas()
    effects = actual.filter(like="re_").to_numpy()
    assert (
        dict(zip(actual.local_authority, actual.n_obs))
        == pdf.local_authority.value_counts().to_dict()
    )
    assert effects == approx(np.array(list(expected.effects.values()))[:, :4], abs=0.03)

    standardized = (effects - effects.mean(axis=0)) / effects.std(axis=0)
    u, s, _ = np.linalg.svd(standardized)
    assert np.abs(actual[["pc1", "pc2"]].to_numpy()) == approx(
        np.abs(u[:, :2] * s[:2]), abs=1e-6
    )
    assert actual.filter(like="explained").iloc[0].values == approx(
        s[:2] ** 2 / np.sum(s**2)
    )
    assert actual.silhouette.values == approx(
        reference_silhouettes(standardized, actual.cluster_id)
    )
    assert actual.mean_silhouette.values == approx(actual.silhouette.mean())
    assert registry(output)[0]["metadata"]["converged"] is True
