"""Regressions on the full register with heteroskedasticity-robust or clustered standard errors."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthstat.functions.certificates import add_derived_columns
from hearthstat.functions.columns import all_of, within_bounds
from hearthstat.operators.distribution import exact_medians
from hearthstat.operators.sizing import create_small_df
from hearthstat.plans import job
from hearthstat.plans.register import load_register_rows
from hearthstat.rules import (
    OUTCOMES,
    OWNER_OCCUPIED,
    PERIOD_BY_ORDER,
    PRIVATELY_RENTED,
    STRICT_BOUNDS,
)
from hearthstat.schema import (
    AGE_BAND,
    AREA,
    AUTHORITY,
    BELOW_C,
    CO2,
    DWELLING_FACTORS,
    FUEL,
    LOG_AREA,
    PERIOD,
    PERIOD_ORDER,
    PROPERTY_TYPE,
    ROOMS,
    SCORE,
    TENURE,
    YEAR,
)
from hearthstat.session import run_concurrently
from hearthstat.stats import tails
from hearthstat.stats.cross_products import INTERCEPT, Term, compute_cross_products
from hearthstat.stats.fixed_effects import FixedEffects
from hearthstat.stats.group_tests import safe_divide
from hearthstat.stats.least_squares import LeastSquares

# The 97.5th percentile of the standard normal distribution: rounded for the panel tables, precise for the others.
ROUNDED_Z, PRECISE_Z = 1.96, 1.959964
INTERVAL_SCHEMA = "coef double, se double, lower_95 double, upper_95 double"

# Predictors in the dwelling-level score model, mapped to their report labels.
DWELLING_MODEL_FACTORS = {
    PERIOD_ORDER: "period",
    PROPERTY_TYPE: "property_type",
    TENURE: "tenure",
    AGE_BAND: "age",
}
DWELLING_MODEL_COVARIATES = {ROOMS: "rooms", AREA: "floor_area"}
TYPICAL_DWELLING = (Term(PROPERTY_TYPE, "House"), Term(TENURE, OWNER_OCCUPIED))


def compute_confidence_interval(
    coef: float, se: float, z: float = ROUNDED_Z
) -> tuple[float, float, float, float]:
    """Return the coefficient, standard error and confidence bounds in ``INTERVAL_SCHEMA`` order."""
    return coef, se, coef - z * se, coef + z * se


def select_panel_rows(df: DataFrame) -> DataFrame:
    """Add the period order column and keep rows with a non-null policy period, authority and property type."""
    not_null_conditions = (
        col(name).isNotNull() for name in (AUTHORITY, PROPERTY_TYPE, PERIOD_ORDER)
    )
    return add_derived_columns(df, PERIOD_ORDER).where(all_of(not_null_conditions))


@job
def fixed_effects_robust_se(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate period effects on score and below-C status with authority fixed effects and White standard errors."""
    derived_columns = (YEAR, AGE_BAND, TENURE, FUEL, LOG_AREA, BELOW_C)
    panel_df = select_panel_rows(
        load_register_rows(spark, data_dir, *derived_columns, believable=[SCORE, AREA])
    )
    outcomes = {name: OUTCOMES[name] for name in ("epc", "below_c")}
    cross_products = compute_cross_products(
        panel_df,
        [PERIOD_ORDER, *DWELLING_FACTORS],
        [LOG_AREA, *outcomes.values()],
        [AUTHORITY],
    )
    fit = FixedEffects(cross_products, PERIOD_ORDER, [*DWELLING_FACTORS, LOG_AREA])
    std_errors = fit.robust_errors(panel_df, list(outcomes.values()))
    records = [
        (
            name,
            PERIOD_BY_ORDER[period],
            *compute_confidence_interval(
                fit.effect(outcome, period), std_errors[outcome, period]
            ),
            fit.n,
        )
        for name, outcome in outcomes.items()
        for period in fit.levels
    ]
    return create_small_df(
        spark,
        records,
        f"outcome string, {PERIOD} string, {INTERVAL_SCHEMA}, n_obs bigint",
    )


@job
def pooled_ols_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate period effects on score and CO2 separately for owner-occupied and privately rented dwellings.

    Standard errors are clustered, with a small-sample correction. Authority fixed effects give the same
    estimates as one dummy variable per authority, so the dummies are never built.
    """
    tenures = (OWNER_OCCUPIED, PRIVATELY_RENTED)
    factors = (PROPERTY_TYPE, AGE_BAND, FUEL)
    panel_df = select_panel_rows(
        load_register_rows(
            spark,
            data_dir,
            YEAR,
            AGE_BAND,
            TENURE,
            FUEL,
            LOG_AREA,
            believable=[SCORE, AREA, CO2],
        )
    )
    cross_products = compute_cross_products(
        panel_df.where(col(TENURE).isin(*tenures)),
        [PERIOD_ORDER, *factors],
        [LOG_AREA, SCORE, CO2],
        [TENURE, AUTHORITY],
    )
    records = []
    for tenure in tenures:
        tenure_cross_products = cross_products.pooled(AUTHORITY, **{TENURE: tenure})
        fit = FixedEffects(
            tenure_cross_products,
            PERIOD_ORDER,
            [*factors, LOG_AREA],
            min(PERIOD_BY_ORDER),
        )
        for name in ("epc", "co2"):
            for period in fit.levels:
                coef = fit.effect(OUTCOMES[name], period)
                se = fit.clustered_error(OUTCOMES[name], period, small_sample=True)
                records.append(
                    (
                        tenure,
                        name,
                        PERIOD_BY_ORDER[period],
                        *compute_confidence_interval(coef, se, PRECISE_Z),
                        fit.n,
                    )
                )
    return create_small_df(
        spark,
        records,
        f"{TENURE} string, outcome string, {PERIOD} string, {INTERVAL_SCHEMA}, n_obs bigint",
    )


def load_dwelling_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    panel_df = select_panel_rows(
        load_register_rows(spark, data_dir, YEAR, TENURE, AGE_BAND)
    )
    return panel_df.where(
        within_bounds(
            {name: STRICT_BOUNDS[name] for name in (SCORE, *DWELLING_MODEL_COVARIATES)}
        )
    )


def fit_dwelling_model(df: DataFrame, per_authority: bool = False) -> LeastSquares:
    """Fit an OLS model of the score on period and dwelling features. Mixed models require ``per_authority``."""
    factors = list(DWELLING_MODEL_FACTORS)
    covariates = list(DWELLING_MODEL_COVARIATES)
    cross_products = compute_cross_products(
        df, factors, [*covariates, SCORE], [AUTHORITY] if per_authority else []
    )
    return LeastSquares(cross_products, SCORE, factors, covariates)


def get_term_labels(term: Term) -> tuple[str, str]:
    """Return the report labels for a dwelling model term and its level."""
    level = PERIOD_BY_ORDER[term.level] if term.variable == PERIOD_ORDER else term.level
    return (DWELLING_MODEL_FACTORS | DWELLING_MODEL_COVARIATES).get(
        term.variable, term.variable
    ), level or ""


@job
def ols_hc3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dwelling model's coefficients with HC3 standard errors. Collinear terms get null estimates."""
    df = load_dwelling_model_rows(spark, data_dir)
    fit, records = fit_dwelling_model(df), []
    variances = fit.hc3_covariance(df).diagonal().clip(0)
    for column in fit.columns:
        is_estimated = column in fit.basis.kept
        coef, se = (
            (fit.coefficients[column], math.sqrt(variances[column]))
            if is_estimated
            else (math.nan, math.nan)
        )
        records.append(
            (
                *get_term_labels(fit.products.terms[column]),
                coef,
                se,
                tails.normal_two_sided(safe_divide(coef, se)),
            )
        )
    return create_small_df(
        spark,
        records,
        "term string, term_level string, coef double, se double, p_value double",
    )


@job
def typical_dwelling_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the score of a typical dwelling in each policy period, with a 95% confidence interval.

    A typical dwelling is an owner-occupied house in the most common age band, with the median room count
    and floor area.
    """
    df = load_dwelling_model_rows(spark, data_dir)
    fit = fit_dwelling_model(df)
    covariance, medians = run_concurrently(
        spark,
        lambda: fit.hc3_covariance(df),
        lambda: exact_medians(df, {name: name for name in DWELLING_MODEL_COVARIATES}),
    )
    cross_products, records = fit.products, []
    for period in cross_products.levels(PERIOD_ORDER):
        modal_age_term = cross_products.terms[
            max(
                cross_products.columns(AGE_BAND),
                key=cross_products.total[0].__getitem__,
            )
        ]
        indicators = (
            INTERCEPT,
            Term(PERIOD_ORDER, period),
            *TYPICAL_DWELLING,
            modal_age_term,
        )
        features = cross_products.vector(
            dict.fromkeys(indicators, 1.0)
            | {Term(name): medians[name] for name in medians}
        )
        is_estimable = set(indicators) <= set(
            cross_products.terms
        ) and fit.basis.identifies(features)
        prediction = features @ fit.coefficients if is_estimable else math.nan
        _, _, lower, upper = compute_confidence_interval(
            prediction, math.sqrt(max(features @ covariance @ features, 0)), PRECISE_Z
        )
        records.append(
            (
                PERIOD_BY_ORDER[period],
                modal_age_term.level,
                medians[ROOMS],
                medians[AREA],
                prediction,
                lower,
                upper,
            )
        )
    dwelling_schema = (
        f"{PERIOD} string, age_band string, rooms double, floor_area double"
    )
    return create_small_df(
        spark,
        records,
        f"{dwelling_schema}, predicted double, lower_95 double, upper_95 double",
    )
