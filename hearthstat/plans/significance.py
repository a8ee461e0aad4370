"""Significance tests for score differences between groups of dwellings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from hearthstat.operators.correlation import correlation
from hearthstat.operators.distribution import unpivot_columns
from hearthstat.operators.sizing import collect_bounded, materialize, create_small_df
from hearthstat.plans import job
from hearthstat.plans.register import load_register_rows
from hearthstat.rules import NUM_TOP_PROPERTY_TYPES, OTHER_FUEL
from hearthstat.schema import (
    AGE_BAND,
    AREA,
    FUEL,
    PERIOD,
    PROPERTY_TYPE,
    ROOMS,
    SCORE,
    TENURE,
    YEAR,
)
from hearthstat.stats import group_tests
from hearthstat.stats.group_tests import AnovaResult, GroupMoments

FACTORS = {
    "period": PERIOD,
    "property_type": PROPERTY_TYPE,
    "tenure": TENURE,
    "age": AGE_BAND,
}
# Pairwise tests cover only low-cardinality factors. Age bands are free text, so their cardinality is unbounded.
PAIRWISE_FACTORS = ("period", "property_type", "tenure")
MAX_PAIRWISE_GROUPS = 1_000


def _compute_score_moments(
    spark: SparkSession, data_dir: str, factors: Sequence[str]
) -> DataFrame:
    """Compute score moments per factor and group in one scan, keeping only the most common property types."""
    factor_columns = {factor: FACTORS[factor] for factor in factors}
    derived_columns = [
        name for name in factor_columns.values() if name != PROPERTY_TYPE
    ]
    df = load_register_rows(spark, data_dir, YEAR, *derived_columns, believable=[SCORE])
    keys = ["factor", "label"]
    moments_df = materialize(
        group_tests.compute_group_moments(
            unpivot_columns(df, [SCORE], factor_columns, *keys), keys, SCORE
        )
    )
    is_property_type = col("factor") == "property_type"
    top_types_df = (
        moments_df.where(is_property_type)
        .orderBy(desc("n"), "label")
        .limit(NUM_TOP_PROPERTY_TYPES)
    )
    return moments_df.where(~is_property_type).unionByName(top_types_df)


@job
def anova_effect_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA of the score for each of period, property type, tenure and age band."""
    components_df = group_tests.compute_variance_components(
        _compute_score_moments(spark, data_dir, list(FACTORS)), "factor"
    )
    anova_by_factor = {
        factor: group_tests.one_way_anova(*sums)
        for factor, *sums in collect_bounded(components_df, len(FACTORS))
    }
    return create_small_df(
        spark,
        [(factor, *anova_by_factor.get(factor, AnovaResult())) for factor in FACTORS],
        "factor string, df_between bigint, df_within bigint, ss_between double, ss_within double, "
        "f_stat double, p_value double, eta_sq double, omega_sq double",
    )


@job
def tukey_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean scores between pairs of periods, property types and tenures using Tukey's HSD test."""
    moments_by_factor = {factor: {} for factor in PAIRWISE_FACTORS}
    for factor, label, *moments in collect_bounded(
        _compute_score_moments(spark, data_dir, PAIRWISE_FACTORS), MAX_PAIRWISE_GROUPS
    ):
        moments_by_factor[factor][label] = GroupMoments(*moments)
    return create_small_df(
        spark,
        [
            (factor, *pair)
            for factor in moments_by_factor
            for pair in group_tests.tukey_kramer(moments_by_factor[factor])
        ],
        "factor string, group_a string, group_b string, mean_diff double, se double, q_stat double, "
        "p_adj double, lower_95 double, upper_95 double, reject boolean",
    )


@job
def welch_gas_vs_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores of gas-heated dwellings with the 'other' fuel class using Welch's t-test and Cohen's d."""
    fuels = ("gas", OTHER_FUEL)
    df = load_register_rows(spark, data_dir, FUEL, believable=[SCORE]).where(
        col(FUEL).isin(*fuels)
    )
    moments_by_fuel = {
        fuel: moments
        for fuel, *moments in collect_bounded(
            group_tests.compute_group_moments(df, [FUEL], SCORE)
        )
    }
    gas, other = (GroupMoments(*moments_by_fuel.get(fuel, ())) for fuel in fuels)
    summary_stats = (
        gas.n,
        other.n,
        gas.mean,
        other.mean,
        gas.variance**0.5,
        other.variance**0.5,
    )
    return create_small_df(
        spark,
        [(*summary_stats, *group_tests.welch_t_test(gas, other))],
        "n_gas bigint, n_other bigint, mean_gas double, mean_other double, std_gas double, std_other double, "
        "t_stat double, df double, p_value double, cohens_d double",
    )


@job
def pearson_tests(
    spark: SparkSession, data_dir: str, variables: Sequence[str] = (ROOMS, AREA)
) -> DataFrame:
    """Test each variable's Pearson correlation with the score. Defaults to room count and floor area."""
    names = sorted(variables)
    df = load_register_rows(spark, data_dir, believable=[SCORE])
    correlations = df.agg(*(correlation(name, SCORE) for name in names)).first()
    records = [
        (name, n, *group_tests.correlation_test(n, r))
        for name, (n, r) in zip(names, correlations)
    ]
    return create_small_df(
        spark,
        records,
        "variable string, n_pairs bigint, r double, t_stat double, p_value double",
    )
