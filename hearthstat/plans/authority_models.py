"""Mixed-effects models that separate authority-level variation from dwelling-level variation."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hearthstat.operators.sizing import create_small_df
from hearthstat.plans import job
from hearthstat.plans.model_table import model_rows
from hearthstat.plans.regressions import (
    DWELLING_MODEL_FACTORS,
    load_dwelling_model_rows,
    fit_dwelling_model,
    select_panel_rows,
    get_term_labels,
)
from hearthstat.rules import CLUSTERS, K_MEANS_STARTS, PERIOD_BY_ORDER, SEED
from hearthstat.schema import (
    AGE_BAND,
    AUTHORITY,
    LOG_AREA,
    PERIOD_ORDER,
    PROPERTY_TYPE,
    SCORE,
    TENURE,
    YEAR,
    as_column_name,
)
from hearthstat.sources.inputs import InputTables
from hearthstat.sources.workspace import Workspace
from hearthstat.stats import geometry
from hearthstat.stats.cross_products import (
    INTERCEPT,
    CrossProducts,
    Term,
    compute_cross_products,
)
from hearthstat.stats.group_tests import safe_divide
from hearthstat.stats.least_squares import LeastSquares
from hearthstat.stats.mixed import MixedFit, fit_mixed

_LATER_PERIODS = [Term(PERIOD_ORDER, order) for order in PERIOD_BY_ORDER][1:]
_PROFILE_BASE = "ECO2"
_PROFILE_PERIODS = ("Pre-GreenDeal", "MEES", "Post-Strategy")


def _fit_authority_model(
    spark: SparkSession, data_dir: str, *random_factors: str, restricted: bool = True
) -> MixedFit:
    """Fit the dwelling model with a random intercept per authority and random slopes for the given factors."""
    ols_fit = fit_dwelling_model(
        load_dwelling_model_rows(spark, data_dir), per_authority=True
    )
    return fit_mixed(ols_fit, ols_fit.products.design(*random_factors), restricted)


def _build_fixed_effects_table(spark: SparkSession, fit: MixedFit) -> DataFrame:
    terms = {column: fit.fixed.products.terms[column] for column in fit.fixed.columns}
    estimated_columns = fit.fixed.basis.kept
    records = [
        (
            *get_term_labels(term),
            fit.coefficients[column] if column in estimated_columns else None,
            fit.errors[column],
        )
        for column, term in terms.items()
    ]
    return create_small_df(
        spark, records, "term string, term_level string, coef double, se double"
    )


def _publish_fit_report(
    spark: SparkSession, output_dir: str | None, model_name: str, fit: MixedFit
) -> None:
    coefficients_df = _build_fixed_effects_table(spark, fit)
    with Workspace(spark, output_dir) as workspace:
        workspace.publish_report(
            f"effects/{model_name}",
            coefficients_df,
            model=model_name,
            converged=fit.converged,
        )


@job
def mixed_random_intercept(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each authority's random intercept: its score offset after controlling for dwelling characteristics.

    Writes the fixed-effect coefficients as a report, whose registry entry records whether the fit converged.
    """
    fit = _fit_authority_model(spark, data_dir)
    _publish_fit_report(spark, output_dir, "random_intercept_model", fit)
    model_estimates = (
        fit.covariance[0, 0],
        fit.residual_variance,
        *map(fit.coefficient, _LATER_PERIODS),
    )
    products = fit.fixed.products
    return create_small_df(
        spark,
        [
            (*authority, int(sums[0]), *effects, *model_estimates)
            for authority, sums, effects in zip(
                products.groups, products.sums, fit.effects
            )
        ],
        f"{AUTHORITY} string, n_obs bigint, random_intercept double, var_authority double, var_residual double, "
        "effect_eco1 double, effect_eco2 double, effect_mees double, effect_post_strategy double",
    )


@job
def mixed_fixed_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixed-effect coefficients and standard errors of the random-intercept model."""
    return _build_fixed_effects_table(spark, _fit_authority_model(spark, data_dir))


@job
def mixed_random_slopes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each authority's random intercept and period slopes, as deviations from the fixed effects."""
    fit = _fit_authority_model(spark, data_dir, PERIOD_ORDER)
    _publish_fit_report(spark, output_dir, "random_slopes_model", fit)
    products, records = fit.fixed.products, []
    for index, column in enumerate(products.design(PERIOD_ORDER)):
        term = products.terms[column]
        term_name, fixed_effect = (
            ("intercept", None)
            if term == INTERCEPT
            else (get_term_labels(term)[1], fit.coefficient(term))
        )
        term_sd = math.sqrt(fit.covariance[index, index])
        for authority, sums, effects in zip(
            products.groups, products.sums, fit.effects
        ):
            records.append(
                (
                    *authority,
                    term_name,
                    int(sums[column]),
                    effects[index],
                    term_sd,
                    fixed_effect,
                )
            )
    schema = f"{AUTHORITY} string, term string, n_obs bigint, random_effect double, term_sd double, fixed_effect double"
    return create_small_df(spark, records, schema)


@job
def model_fit_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the dwelling model with and without random authority intercepts, using ML rather than REML fits."""
    mixed_fit = _fit_authority_model(spark, data_dir, restricted=False)
    ols_fit, records = mixed_fit.fixed, []
    n_obs = ols_fit.products.n
    for model_name, fit, n_variances in (("ols", ols_fit, 0), ("mixed", mixed_fit, 2)):
        n_params = len(ols_fit.basis.kept) + n_variances
        deviance = -2 * fit.log_likelihood
        information_criteria = (
            2 * n_params + deviance,
            n_params * math.log(max(n_obs, 1)) + deviance,
        )
        r2 = 1 - safe_divide(fit.residual_squares, ols_fit.total_squares)
        records.append(
            (model_name, n_obs, n_params, fit.log_likelihood, *information_criteria, r2)
        )
    schema = "model string, n_obs bigint, n_params int, log_likelihood double, aic double, bic double, r2 double"
    return create_small_df(spark, records, schema)


def _standardise_effects(effects: np.ndarray) -> np.ndarray:
    std_devs = effects.std(axis=0)
    return (effects - effects.mean(axis=0)) / np.where(std_devs > 0, std_devs, 1.0)


def _cluster_with_silhouettes(points: np.ndarray) -> tuple[list[int], np.ndarray]:
    centroids = geometry.fit_kmeans(
        points, np.ones(len(points)), CLUSTERS, K_MEANS_STARTS, SEED
    )
    cluster_ids = geometry.squared_distances(
        points, centroids[centroids[:, 0].argsort()]
    ).argmin(axis=1)
    micro_clusters = geometry.MicroClusters.of_points(points, cluster_ids)
    return cluster_ids.tolist(), geometry.compute_silhouettes(
        micro_clusters, micro_clusters
    )


def _project_and_cluster_authorities(
    effects: np.ndarray,
) -> list[tuple[float, float, int, float]]:
    """Return two principal component scores, the cluster ID and the silhouette for each row of random effects."""
    if not len(effects):
        return []
    standardised = _standardise_effects(effects)
    axes, _ = geometry.compute_principal_axes(standardised.T @ standardised, 2)
    pc_scores = standardised @ axes.T
    return list(zip(*pc_scores.T, *_cluster_with_silhouettes(pc_scores)))


def write_authority_clusters(
    workspace: Workspace, products: CrossProducts
) -> DataFrame:
    random_columns = products.design(PERIOD_ORDER)
    fit = fit_mixed(
        LeastSquares(products, SCORE, list(DWELLING_MODEL_FACTORS), [LOG_AREA]),
        random_columns,
    )
    effects_by_term = {
        products.terms[column]: values
        for column, values in zip(random_columns, fit.effects.T)
    }
    zero_effects = np.zeros(len(products.groups))
    effects = np.column_stack(
        [
            effects_by_term.get(term, zero_effects)
            for term in (INTERCEPT, *_LATER_PERIODS)
        ]
    )
    assignments = _project_and_cluster_authorities(effects)

    mean_silhouette = (
        float(np.mean([assignment[-1] for assignment in assignments]))
        if assignments
        else None
    )
    diagnostics = {"mean_silhouette": mean_silhouette, "converged": fit.converged}
    workspace.publish_json(
        "effects/authority_clusters",
        diagnostics,
        "fit_report",
        model="authority_clusters",
    )
    slopes_ddl = ", ".join(
        f"re_{as_column_name(PERIOD_BY_ORDER[term.level])} double"
        for term in _LATER_PERIODS
    )
    clusters_df = create_small_df(
        workspace.spark,
        [
            (*authority, int(sums[0]), *authority_effects, *assignment)
            for authority, sums, authority_effects, assignment in zip(
                products.groups, products.sums, effects, assignments
            )
        ],
        f"{AUTHORITY} string, n_obs bigint, re_intercept double, {slopes_ddl}, "
        "pc1 double, pc2 double, cluster_id int, silhouette double",
    )
    return workspace.publish_report(
        "effects/authority_clusters", clusters_df, model="authority_clusters"
    )


@job
def authority_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the study authorities by how their scores changed across policy periods.

    A mixed model predicts each authority's random intercept and period slopes, and k-means runs on their first two
    principal components. The mean silhouette and convergence status are written alongside the table.
    """
    panel_df = select_panel_rows(
        model_rows(
            spark,
            data_dir,
            [AUTHORITY, YEAR, PROPERTY_TYPE, TENURE, AGE_BAND, LOG_AREA, SCORE],
        )
    )
    products = compute_cross_products(
        panel_df, list(DWELLING_MODEL_FACTORS), [LOG_AREA, SCORE], [AUTHORITY]
    )
    with Workspace(spark, output_dir) as workspace:
        return write_authority_clusters(workspace, products)


def _compute_authority_period_effects(fit: MixedFit) -> np.ndarray:
    """Return each authority's random intercept and period slopes, rebased to the profiles' reference period.

    The random effects have an unstructured covariance, so changing the reference period only reparameterises the model.
    """
    products = fit.fixed.products
    offsets_from_earliest = np.column_stack(
        [np.zeros(len(fit.effects)), fit.effects[:, 1:]]
    )
    offsets_by_period = dict(
        zip(
            map(PERIOD_BY_ORDER.get, products.levels(PERIOD_ORDER)),
            offsets_from_earliest.T,
        )
    )
    base_offset = offsets_by_period.get(_PROFILE_BASE, offsets_from_earliest[:, 0])
    slopes = [
        offsets_by_period.get(period, base_offset) - base_offset
        for period in _PROFILE_PERIODS
    ]
    return np.column_stack([fit.effects[:, 0] + base_offset, *slopes])


@job
def authority_response_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster all authorities in the register by their standardised responses to the policy periods.

    k-means and the silhouettes use all four random effects. Two principal components are included for plotting,
    along with their explained variance ratios. The registry records whether the model converged.
    """
    fit = _fit_authority_model(spark, data_dir, PERIOD_ORDER)
    records = []
    _publish_fit_report(spark, output_dir, "response_profiles_model", fit)
    if (products := fit.fixed.products).groups:
        effects = _compute_authority_period_effects(fit)
        standardised = _standardise_effects(effects)
        axes, explained_variance = geometry.compute_principal_axes(
            standardised.T @ standardised, 2
        )
        cluster_ids, silhouettes = _cluster_with_silhouettes(standardised)
        authority_results = zip(
            products.groups,
            products.sums,
            effects,
            cluster_ids,
            silhouettes,
            standardised @ axes.T,
        )
        records = [
            (
                *authority,
                int(sums[0]),
                *authority_effects,
                cluster_id,
                silhouette,
                silhouettes.mean(),
                *pc_scores,
                *explained_variance,
            )
            for authority, sums, authority_effects, cluster_id, silhouette, pc_scores in authority_results
        ]
    slopes_ddl = ", ".join(
        f"re_{as_column_name(period)} double" for period in _PROFILE_PERIODS
    )
    profiles_df = create_small_df(
        spark,
        records,
        f"{AUTHORITY} string, n_obs bigint, re_intercept double, {slopes_ddl}, cluster_id int, silhouette double, "
        "mean_silhouette double, pc1 double, pc2 double, explained_1 double, explained_2 double",
    )
    joined_df = profiles_df.join(
        InputTables(spark, data_dir).table("authorities"), AUTHORITY, "left"
    )
    return joined_df.select(
        AUTHORITY, "authority_name", *profiles_df.columns[1:]
    ).orderBy(AUTHORITY)
