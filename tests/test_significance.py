"""Check significance tests against row-level calculations, and tail probabilities against published tables."""

import math
from itertools import combinations

import numpy as np
import pytest
from pytest import approx

from hearthstat.plans import significance
from hearthstat.stats import tails
from tests.comparing import fetch_pandas
from tests.made_up import make_certificate


@pytest.mark.parametrize(
    ("t", "df"),
    [
        (12.7062047, 1),
        (4.30265273, 2),
        (2.22813885, 10),
        (1.98397152, 100),
        (1.95996398, 1e12),
    ],
)
def test_student_t_five_percent_critical_values(t, df):
    assert (
        tails.student_two_sided(t, df)
        == tails.student_two_sided(-t, df)
        == approx(0.05, rel=1e-6)
    )


@pytest.mark.parametrize("df", [1, 7, 5_000, 10**7])
@pytest.mark.parametrize("f", [0.0, 0.01, 1.0, 4.5, 20.0])
def test_f_upper_tail_matches_closed_form_for_two_numerator_degrees_of_freedom(f, df):
    assert tails.f_upper_tail(f, 2, df) == approx(
        math.exp(-df / 2 * math.log1p(2 * f / df)), rel=1e-6
    )


@pytest.mark.parametrize(
    ("groups", "df", "point"),
    [(2, 1, 17.969), (3, 2, 8.331), (3, 10, 3.877), (5, 20, 4.232), (5, 1e9, 3.858)],
)
def test_studentized_range_five_percent_critical_values(groups, df, point):
    assert tails.studentized_range_critical(0.05, groups, df) == approx(point, abs=6e-4)


def scores_by_group(data_dir):
    pdf = fetch_pandas(data_dir, "FROM scored")
    type_counts = pdf.property_type.value_counts()
    top_types = sorted(
        type_counts.index,
        key=lambda property_type: (-type_counts[property_type], property_type),
    )[:5]
    pdf["property_type"] = pdf.property_type.where(pdf.property_type.isin(top_types))
    return {
        factor: dict(list(pdf.groupby(column).score))
        for factor, column in significance.FACTORS.items()
    }


def squares(values):
    return np.sum((values - np.mean(values)) ** 2)


def test_anova(spark, data_dir):
    actual = significance.anova_effect_sizes(spark, data_dir).collect()
    for row, (factor, groups) in zip(
        actual, scores_by_group(data_dir).items(), strict=True
    ):
        pooled = np.concatenate(list(groups.values()))
        ss_total = squares(pooled)
        ss_within = sum(map(squares, groups.values()))
        ss_between = ss_total - ss_within
        df = (len(groups) - 1, len(pooled) - len(groups))
        mse = ss_within / df[1]
        f = ss_between / df[0] / mse
        effect_sizes = ss_between / ss_total, (ss_between - df[0] * mse) / (
            ss_total + mse
        )
        assert row[:3] == (factor, *df)
        assert row[3:] == approx(
            (ss_between, ss_within, f, tails.f_upper_tail(f, *df), *effect_sizes),
            rel=1e-8,
        )


def test_tukey(spark, data_dir):
    actual = {
        row[:3]: row[3:] for row in significance.tukey_pairs(spark, data_dir).collect()
    }
    groups_by_factor = scores_by_group(data_dir)
    for factor in ("period", "property_type", "tenure"):
        groups = groups_by_factor[factor]
        df = sum(len(scores) - 1 for scores in groups.values())
        mse = sum(map(squares, groups.values())) / df
        q_crit = tails.studentized_range_critical(0.05, len(groups), df)
        for (name_a, a), (name_b, b) in combinations(groups.items(), 2):
            diff = b.mean() - a.mean()
            se = math.sqrt(mse / 2 * (1 / len(a) + 1 / len(b)))
            p_value = tails.studentized_range_upper_tail(
                abs(diff) / se, len(groups), df
            )
            expected = (
                diff,
                se,
                abs(diff) / se,
                p_value,
                diff - q_crit * se,
                diff + q_crit * se,
                bool(abs(diff) > q_crit * se),
            )
            assert actual.pop((factor, name_a, name_b)) == approx(
                expected, rel=1e-8, abs=1e-11
            )
    assert not actual


def test_welch(spark, data_dir):
    pdf = fetch_pandas(data_dir, "FROM scored")
    a, b = (pdf.score[pdf.main_fuel_std == fuel] for fuel in ("gas", "other"))
    diff = a.mean() - b.mean()
    diff_var = a.sem() ** 2 + b.sem() ** 2
    t = diff / math.sqrt(diff_var)
    df = diff_var**2 / (a.sem() ** 4 / (len(a) - 1) + b.sem() ** 4 / (len(b) - 1))
    cohens_d = diff / math.sqrt((squares(a) + squares(b)) / (len(a) + len(b) - 2))
    expected = (
        len(a),
        len(b),
        a.mean(),
        b.mean(),
        a.std(),
        b.std(),
        t,
        df,
        tails.student_two_sided(t, df),
        cohens_d,
    )
    assert tuple(significance.welch_gas_vs_other(spark, data_dir).first()) == approx(
        expected, rel=1e-9
    )


def test_pearson(spark, data_dir):
    pdf = fetch_pandas(data_dir, "FROM scored")
    actual = significance.pearson_tests(spark, data_dir).collect()
    for row, variable in zip(
        actual, ("number_habitable_rooms", "total_floor_area"), strict=True
    ):
        finite_pdf = pdf[np.isfinite(pdf[variable])]
        n = len(finite_pdf)
        r = finite_pdf.score.corr(finite_pdf[variable])
        t = r * math.sqrt((n - 2) / (1 - r * r))
        assert row[:2] == (variable, n)
        assert row[2:] == approx((r, t, tails.student_two_sided(t, n - 2)), rel=1e-8)


def test_undefined_statistics_are_null(spark, tables):
    certificates = [
        make_certificate(
            n, current_energy_efficiency=float(n), total_floor_area=0.1 * n
        )
        for n in (10, 20, 47)
    ]
    input_dir = tables(certificates=certificates)
    zero_variance, perfect_correlation = significance.pearson_tests(
        spark, input_dir
    ).collect()
    assert zero_variance[1:] == (3, None, None, None)
    assert perfect_correlation[1:] == (3, 1.0, None, 0.0)
    welch = significance.welch_gas_vs_other(spark, input_dir).first()
    assert (welch.n_gas, welch.n_other, *welch[5:]) == (
        3,
        0,
        None,
        None,
        None,
        None,
        None,
    )
    one_group = significance.anova_effect_sizes(spark, input_dir).first()
    assert (
        one_group.df_between,
        one_group.ss_between,
        one_group.f_stat,
        one_group.p_value,
    ) == (0, 0, None, None)
