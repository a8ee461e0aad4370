"""Panel regressions of outcomes on policy periods within the authorities of the study region.

Every model uses authority fixed effects and standard errors clustered by authority, and controls for
property type, age band, tenure, fuel, log floor area and the local new-build share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hearthstat.operators.sizing import create_small_df
from hearthstat.plans import job
from hearthstat.plans.authority_models import write_authority_clusters
from hearthstat.plans.model_table import model_rows
from hearthstat.plans.regressions import (
    INTERVAL_SCHEMA,
    compute_confidence_interval,
    select_panel_rows,
)
from hearthstat.rules import (
    OUTCOMES,
    OWNER_OCCUPIED,
    PERIOD_BY_ORDER,
    PRIVATELY_RENTED,
    SEED,
)
from hearthstat.schema import (
    AUTHORITY,
    DWELLING_FACTORS,
    HAS_GAS,
    LOG_AREA,
    NEW_BUILD_SHARE,
    PERIOD,
    PERIOD_ORDER,
    TENURE,
    YEAR,
)
from hearthstat.sources.workspace import Workspace
from hearthstat.stats import tails
from hearthstat.stats.cross_products import CrossProducts, compute_cross_products
from hearthstat.stats.fixed_effects import FixedEffects
from hearthstat.stats.group_tests import safe_divide

NUMERIC_CONTROLS = (LOG_AREA, NEW_BUILD_SHARE)
CONTROLS = (*DWELLING_FACTORS, *NUMERIC_CONTROLS)
BOOTSTRAP_DRAWS = 999

# The two subgroup comparisons, as {grouping column: {subgroup name: column value}}.
_TENURE_SUBGROUP = "tenure_part"
SUBGROUPS = {
    HAS_GAS: {"gas": True, "non_gas": False},
    _TENURE_SUBGROUP: {"owner": OWNER_OCCUPIED, "private": PRIVATELY_RENTED},
}

_COLUMNS = (AUTHORITY, YEAR, HAS_GAS, *CONTROLS, *OUTCOMES.values())


def _compute_panel_cross_products(
    model: DataFrame, time_cols: Sequence[str], subgroup_cols: Sequence[str] = ()
) -> CrossProducts:
    panel_df = select_panel_rows(model).withColumn(_TENURE_SUBGROUP, col(TENURE))
    numeric_cols = [*NUMERIC_CONTROLS, *OUTCOMES.values()]
    return compute_cross_products(
        panel_df,
        [*time_cols, *DWELLING_FACTORS],
        numeric_cols,
        group_by=[*subgroup_cols, AUTHORITY],
    )


def _estimate_period_effects(
    spark: SparkSession, products: CrossProducts, draws: int, seed: int
) -> DataFrame:
    fit = FixedEffects(products, PERIOD_ORDER, CONTROLS)
    records = []
    for name, outcome in OUTCOMES.items():
        for period in fit.levels:
            coef = fit.effect(outcome, period)
            se = fit.clustered_error(outcome, period)
            p_value = tails.normal_two_sided(safe_divide(coef, se))
            wcb_p_values = [
                fit.bootstrap_p_value(outcome, period, impose_null, draws, seed)
                for impose_null in (False, True)
            ]
            records.append(
                (
                    name,
                    PERIOD_BY_ORDER[period],
                    *compute_confidence_interval(coef, se),
                    p_value,
                    fit.n,
                    *wcb_p_values,
                )
            )
    p_value_schema = (
        "clustered_pval double, n_obs bigint, wcb_pval double, wcb_pval_null double"
    )
    return create_small_df(
        spark,
        records,
        f"outcome string, {PERIOD} string, {INTERVAL_SCHEMA}, {p_value_schema}",
    )


def _estimate_yearly_effects(spark: SparkSession, products: CrossProducts) -> DataFrame:
    fit = FixedEffects(products, YEAR, CONTROLS)

    def get_coef_and_se(outcome: str, year: int) -> tuple[float, float]:
        return (
            (0.0, 0.0)
            if year == fit.base
            else (fit.effect(outcome, year), fit.clustered_error(outcome, year))
        )

    records = [
        (name, year, *compute_confidence_interval(*get_coef_and_se(outcome, year)))
        for name, outcome in OUTCOMES.items()
        for year in products.levels(YEAR)
    ]
    return create_small_df(
        spark, records, f"outcome string, {YEAR} int, {INTERVAL_SCHEMA}"
    )


def _estimate_subgroup_effects(
    spark: SparkSession,
    products: CrossProducts,
    subgroup_col: str,
    outcomes: Sequence[str],
) -> DataFrame:
    """Estimate each subgroup's effects relative to the first policy period, in wide format, for shared periods only."""
    fits = [
        FixedEffects(
            products.pooled(AUTHORITY, **{subgroup_col: value}),
            PERIOD_ORDER,
            CONTROLS,
            min(PERIOD_BY_ORDER),
        )
        for value in SUBGROUPS[subgroup_col].values()
    ]

    def get_estimates(outcome: str, period: int) -> list[float]:
        return [
            value
            for fit in fits
            for value in (
                fit.effect(outcome, period),
                fit.clustered_error(outcome, period),
            )
        ]

    records = [
        (name, label, *get_estimates(OUTCOMES[name], period))
        for name in outcomes
        for period, label in PERIOD_BY_ORDER.items()
        if all(period in fit.levels for fit in fits)
    ]
    estimate_schema = ", ".join(
        f"coef_{subgroup} double, se_{subgroup} double"
        for subgroup in SUBGROUPS[subgroup_col]
    )
    return create_small_df(
        spark, records, f"outcome string, {PERIOD} string, {estimate_schema}"
    )


def _publish_per_outcome(
    workspace: Workspace, model: str, effects_df: DataFrame
) -> DataFrame:
    for outcome in OUTCOMES:
        outcome_df = effects_df.where(col("outcome") == outcome).drop("outcome")
        workspace.publish_report(
            f"effects/{model}_{outcome}", outcome_df, model=model, outcome=outcome
        )
    return effects_df


def _publish_period_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    draws: int = BOOTSTRAP_DRAWS,
    seed: int = SEED,
) -> DataFrame:
    products = _compute_panel_cross_products(
        model_rows(spark, data_dir, _COLUMNS), [PERIOD_ORDER]
    )
    with Workspace(spark, output_dir) as workspace:
        return _publish_per_outcome(
            workspace,
            "period_effects",
            _estimate_period_effects(spark, products, draws, seed),
        )


@job
def policy_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each policy period's effect on score, CO2 and below-C probability, relative to the earliest period."""
    return _publish_period_effects(spark, data_dir, output_dir).drop(
        "wcb_pval", "wcb_pval_null"
    )


@job
def policy_effects_bootstrap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    draws: int = BOOTSTRAP_DRAWS,
    seed: int = SEED,
) -> DataFrame:
    """Compute wild cluster bootstrap p-values for the period effects.

    There are too few authorities to rely on clustered standard errors alone. Use ``wcb_pval_null`` for
    hypothesis tests: ``wcb_pval`` resamples around the estimate, so it tends to 0.5.
    """
    effects_df = _publish_period_effects(spark, data_dir, output_dir, draws, seed)
    return effects_df.select("outcome", PERIOD, "coef", "wcb_pval", "wcb_pval_null")


@job
def event_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each year's effect relative to the earliest year, to show when a trend shifts."""
    products = _compute_panel_cross_products(
        model_rows(spark, data_dir, _COLUMNS), [YEAR]
    )
    with Workspace(spark, output_dir) as workspace:
        return _publish_per_outcome(
            workspace, "event_study", _estimate_yearly_effects(spark, products)
        )


@job
def effects_by_gas_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate period effects on score and CO2 separately for dwellings on and off the gas grid."""
    products = _compute_panel_cross_products(
        model_rows(spark, data_dir, _COLUMNS), [PERIOD_ORDER], [HAS_GAS]
    )
    return _estimate_subgroup_effects(spark, products, HAS_GAS, ["epc", "co2"])


@job
def effects_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period effects on CO2, separately for owner-occupied and privately rented dwellings."""
    products = _compute_panel_cross_products(
        model_rows(spark, data_dir, _COLUMNS), [PERIOD_ORDER], [_TENURE_SUBGROUP]
    )
    return _estimate_subgroup_effects(spark, products, _TENURE_SUBGROUP, ["co2"]).drop(
        "outcome"
    )


def _build_overview_rows(
    results_df: DataFrame, analysis: str, term: str, **columns: Column
) -> DataFrame:
    """Map an analysis's results to the panel report's overview schema. Values it does not provide are null."""
    defaults = {
        "outcome": col("outcome"),
        "subgroup": lit("all"),
        "term": col(term).cast("string"),
        "estimate": col("coef"),
        "se": col("se"),
        "p_value": lit(None).cast("double"),
    }
    aliased_cols = (column.alias(name) for name, column in (defaults | columns).items())
    return results_df.select(lit(analysis).alias("analysis"), *aliased_cols)


def write_panel_report(workspace: Workspace, model: DataFrame) -> DataFrame:
    """Write the panel report. All analyses share one aggregation, so the model table is scanned once."""
    spark = workspace.spark
    subgroup_products = _compute_panel_cross_products(
        model, [PERIOD_ORDER, YEAR], list(SUBGROUPS)
    )
    products = subgroup_products.pooled(AUTHORITY)

    period_effects_df = _estimate_period_effects(spark, products, BOOTSTRAP_DRAWS, SEED)
    _publish_per_outcome(workspace, "period_effects", period_effects_df)
    overview_df = _build_overview_rows(
        period_effects_df, "period_effects", PERIOD, p_value=col("wcb_pval_null")
    )

    yearly_effects_df = _publish_per_outcome(
        workspace, "event_study", _estimate_yearly_effects(spark, products)
    )
    overview_df = overview_df.union(
        _build_overview_rows(yearly_effects_df, "event_study", YEAR)
    )

    for name, subgroup_col, outcomes in (
        ("by_gas_supply", HAS_GAS, ["epc", "co2"]),
        ("by_tenure", _TENURE_SUBGROUP, ["co2"]),
    ):
        subgroup_effects_df = _estimate_subgroup_effects(
            spark, subgroup_products, subgroup_col, outcomes
        )
        workspace.publish_report(
            f"effects/{name}", subgroup_effects_df, model="period_effects"
        )
        for subgroup in SUBGROUPS[subgroup_col]:
            overrides = {
                "subgroup": lit(subgroup),
                "estimate": col(f"coef_{subgroup}"),
                "se": col(f"se_{subgroup}"),
            }
            overview_df = overview_df.union(
                _build_overview_rows(subgroup_effects_df, name, PERIOD, **overrides)
            )

    clusters_df = write_authority_clusters(workspace, products).selectExpr(
        AUTHORITY,
        "'epc' as outcome",
        "'cluster ' || cluster_id as label",
        "re_intercept as coef",
        "double(null) as se",
    )
    return overview_df.union(
        _build_overview_rows(
            clusters_df, "authority_clusters", AUTHORITY, subgroup=col("label")
        )
    )


@job
def panel_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and register the full effects analysis, and return one row per estimate.

    Covers the period effects with their bootstrap p-values, the event study, both subgroup
    comparisons, and each authority's cluster and random intercept.
    """
    with Workspace(spark, output_dir) as workspace:
        return write_panel_report(workspace, model_rows(spark, data_dir, _COLUMNS))
