"""Test fixed-effects models against OLS with one dummy variable per local authority."""

import math
import random
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from hearthstat.plans import effects, regressions
from hearthstat.rules import OUTCOMES, PERIOD_LABELS
from tests.by_hand import FACTOR_COLUMNS, ReferenceRegression, design
from tests.comparing import fetch_pandas, read_json_report, registry, read_csv_report
from tests.made_up import make_certificate, make_random_certificate

MODEL_ROWS_FILTER = "policy_period IS NOT NULL AND local_authority IS NOT NULL AND property_type IS NOT NULL"


def panel(data_dir):
    return fetch_pandas(data_dir, f"FROM model_table WHERE {MODEL_ROWS_FILTER}")


def full_register(data_dir):
    columns = "*, ln(area) AS log_floor_area, score < 69 AS below_c"
    return fetch_pandas(
        data_dir,
        f"SELECT {columns} FROM scored WHERE area BETWEEN 20 AND 1000 AND {MODEL_ROWS_FILTER}",
    )


def fit_fixed_effects(
    pdf,
    outcome,
    time_col="policy_period",
    numbers=("log_floor_area", "new_build_share"),
):
    return ReferenceRegression(
        design(pdf, [time_col, "local_authority", *FACTOR_COLUMNS], numbers),
        pdf[OUTCOMES[outcome]],
    )


def test_policy_effects_match_reference(spark, data_dir, output):
    pdf = panel(data_dir)
    actual = effects.policy_effects(spark, data_dir, output).collect()
    assert [row[:2] for row in actual] == list(product(OUTCOMES, PERIOD_LABELS[1:]))
    fits = {outcome: fit_fixed_effects(pdf, outcome) for outcome in OUTCOMES}
    for outcome, period, *values in actual:
        fit = fits[outcome]
        term = ("policy_period", period)
        coef = fit.coef[term]
        se = fit.clustered_errors(pdf.local_authority)[term]
        p_value = math.erfc(abs(coef / se) / math.sqrt(2))
        assert values == approx(
            [coef, se, coef - 1.96 * se, coef + 1.96 * se, p_value, len(pdf)],
            rel=1e-7,
            abs=1e-10,
        )
    assert [entry["metadata"] for entry in registry(output)] == [
        {"model": "period_effects", "outcome": outcome} for outcome in OUTCOMES
    ]
    assert [
        row["policy_period"]
        for row in read_csv_report(output, "effects/period_effects_co2")
    ] == list(PERIOD_LABELS[1:])


def test_event_study_matches_reference(spark, data_dir, output):
    pdf = panel(data_dir)
    actual = effects.event_study(spark, data_dir, output).collect()
    assert [row[:2] for row in actual] == list(product(OUTCOMES, range(2008, 2026)))
    fits = {
        outcome: fit_fixed_effects(pdf, outcome, "lodgement_year")
        for outcome in OUTCOMES
    }
    for outcome, year, *values in actual:
        fit = fits[outcome]
        term = ("lodgement_year", year)
        coef, se = (
            (0, 0)
            if year == 2008
            else (fit.coef[term], fit.clustered_errors(pdf.local_authority)[term])
        )
        assert values == approx(
            [coef, se, coef - 1.96 * se, coef + 1.96 * se], rel=1e-7, abs=1e-10
        )
    assert [
        int(row["lodgement_year"])
        for row in read_csv_report(output, "effects/event_study_epc")
    ] == list(range(2008, 2026))


def test_wild_cluster_bootstrap_matches_full_sign_enumeration(spark, awkward_dir):
    pdf = panel(awkward_dir)
    cluster_dummies = pd.get_dummies(pdf.local_authority).to_numpy(float)
    signs = (
        cluster_dummies
        @ np.array(list(product((1, -1), repeat=cluster_dummies.shape[1]))).T
    )
    actual = effects.policy_effects_bootstrap(
        spark, awkward_dir, draws=50_000
    ).collect()
    assert len(actual) == 12
    for outcome, period, _, *p_values in actual:
        fit = fit_fixed_effects(pdf, outcome)
        term_idx = fit.terms.index(("policy_period", period))
        for p_value, x in zip(p_values, (fit.x, np.delete(fit.x, term_idx, axis=1))):
            fitted = x @ np.linalg.lstsq(x, fit.y)[0]
            y = fitted[:, None] + signs * (fit.y - fitted)[:, None]
            beta = fit.solver @ y
            se = np.linalg.norm(
                cluster_dummies.T
                @ (fit.solver[term_idx][:, None] * (y - fit.x @ beta)),
                axis=0,
            )
            t = np.abs(beta[term_idx] / se)
            assert p_value == approx(np.mean(t >= t[0] * (1 - 1e-9)), abs=0.007)


@pytest.mark.parametrize(
    ("job", "column", "parts", "outcomes"),
    [
        (
            effects.effects_by_gas_supply,
            "has_mains_gas",
            {"gas": True, "non_gas": False},
            ["epc", "co2"],
        ),
        (
            effects.effects_by_tenure,
            "tenure_std",
            {"owner": "Owner-occupied", "private": "Rented (private)"},
            ["co2"],
        ),
    ],
)
def test_subgroups_are_fitted_separately(spark, data_dir, job, column, parts, outcomes):
    pdf = panel(data_dir)
    actual = job(spark, data_dir).toPandas()
    for name, value in parts.items():
        subset, expected = pdf[pdf[column] == value], []
        for fit in (fit_fixed_effects(subset, outcome) for outcome in outcomes):
            std_errors = fit.clustered_errors(subset.local_authority)
            expected += [
                (fit.coef[term], std_errors[term])
                for term in product(["policy_period"], PERIOD_LABELS[1:])
            ]
        assert actual[[f"coef_{name}", f"se_{name}"]].to_numpy() == approx(
            np.array(expected), rel=1e-7
        )


def test_white_standard_errors_match_reference(spark, data_dir):
    pdf = full_register(data_dir)
    actual = regressions.fixed_effects_robust_se(spark, data_dir).collect()
    fits = {
        outcome: fit_fixed_effects(pdf, outcome, numbers=["log_floor_area"])
        for outcome in ("epc", "below_c")
    }
    assert [row[:2] for row in actual] == list(product(fits, PERIOD_LABELS[1:]))
    for outcome, period, *values in actual:
        fit = fits[outcome]
        term = ("policy_period", period)
        coef = fit.coef[term]
        se = fit.white_errors()[term]
        assert values == approx(
            [coef, se, coef - 1.96 * se, coef + 1.96 * se, len(pdf)], rel=1e-7
        )


def test_many_singleton_categories_do_not_change_coefficients(spark, tables):
    rng = random.Random(7)
    certificates = [make_random_certificate(key, rng) for key in range(7_500)]
    singletons = [
        cert | {"construction_age_band": f"note {key}"}
        for key, cert in enumerate(certificates[1_500:])
    ]
    base_dir, wide_dir = (
        tables(certificates=certificates[:1_500] + extra_rows)
        for extra_rows in ([], singletons)
    )
    expected, actual = (
        regressions.fixed_effects_robust_se(spark, path).toPandas()
        for path in (base_dir, wide_dir)
    )
    assert (
        actual.coef.values == approx(expected.coef.values)
        and min(actual.n_obs - expected.n_obs) > 5_000
    )
    assert actual.se.values == approx(
        (expected.se * np.sqrt(actual.n_obs / expected.n_obs)).values
    )


def test_pooled_standard_errors_apply_small_sample_correction(spark, data_dir):
    pdf = full_register(data_dir)
    actual = regressions.pooled_ols_by_tenure(spark, data_dir).toPandas()
    assert len(actual) == 16
    for (tenure, outcome), estimates in actual.groupby(["tenure_std", "outcome"]):
        subset = pdf[(pdf.tenure_std == tenure) & pdf.co2.between(0, 30)]
        fit = fit_fixed_effects(subset, outcome, numbers=["log_floor_area"])
        n_groups = subset.local_authority.nunique()
        correction = math.sqrt(
            n_groups / (n_groups - 1) * (fit.n - 1) / (fit.n - fit.k)
        )
        for _, _, period, *values in estimates.itertuples(index=False):
            term = ("policy_period", period)
            coef = fit.coef[term]
            se = correction * fit.clustered_errors(subset.local_authority)[term]
            assert values == approx(
                [coef, se, coef - 1.959964 * se, coef + 1.959964 * se, fit.n], rel=1e-7
            )


def test_period_collinear_with_authority_is_unidentified(spark, tables):
    rng = random.Random(1)
    rows = [
        row
        for key in range(300)
        if (row := make_random_certificate(key, rng))["lodgement_date"] < "2021"
    ]
    rows += [
        make_certificate(
            f"late{key}", local_authority="Z0", lodgement_date="2022-01-01"
        )
        for key in range(5)
    ]
    actual = effects.policy_effects(spark, tables(certificates=rows)).collect()
    assert len(actual) == 12
    for row in actual:
        assert [value is None for value in row[2:7]] == [
            row.policy_period == "Post-Strategy"
        ] * 5


def test_panel_report_matches_standalone_analyses(spark, awkward_dir, output):
    report = effects.panel_report(spark, awkward_dir, output).toPandas()

    def get_estimates(analysis, subgroup="all"):
        return report[(report.analysis == analysis) & (report.subgroup == subgroup)][
            ["estimate", "se"]
        ].values

    def run_standalone(job, suffix=""):
        return approx(
            job(spark, awkward_dir).toPandas()[[f"coef{suffix}", f"se{suffix}"]].values,
            rel=1e-7,
        )

    assert get_estimates("period_effects") == run_standalone(effects.policy_effects)
    assert get_estimates("event_study") == run_standalone(effects.event_study)
    assert get_estimates("by_gas_supply", "non_gas") == run_standalone(
        effects.effects_by_gas_supply, "_non_gas"
    )
    assert get_estimates("by_tenure", "owner") == run_standalone(
        effects.effects_by_tenure, "_owner"
    )
    assert (
        (report.analysis == "authority_clusters").sum()
        == len(read_csv_report(output, "effects/authority_clusters"))
        > 0
    )
    assert read_json_report(output, "effects/authority_clusters")["converged"]
    assert len(registry(output, "table")) == 9
