"""PCA and clustering of dwelling energy profiles: standardised score, floor area, emissions and consumption."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log

from hearthstat.operators.clustering import (
    ColumnStats,
    k_means,
    mean_silhouettes,
    project_onto_axis,
    with_nearest_centre,
)
from hearthstat.operators.sizing import create_small_df
from hearthstat.plans import job
from hearthstat.plans.register import load_register_rows
from hearthstat.rules import CLUSTERS, K_MEANS_STARTS, SEED
from hearthstat.schema import AREA, CO2, ENERGY, KEY, PROPERTY_TYPE, SCORE
from hearthstat.sources.workspace import Workspace
from hearthstat.stats.geometry import compute_principal_axes

PROFILE_FEATURES = ("score", "log_area", "co2", "log_energy")
COMPONENT_SCORES_TABLE = "tables/profile_components"
CLUSTER_ASSIGNMENTS_TABLE = "tables/profile_clusters"


def _load_standardised_profiles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ColumnStats]:
    feature_exprs = col(SCORE), log(AREA), col(CO2), log(ENERGY)
    df = load_register_rows(spark, data_dir, believable=[SCORE, AREA, CO2, ENERGY])
    df = df.select(
        KEY,
        PROPERTY_TYPE,
        *(expr.alias(name) for name, expr in zip(PROFILE_FEATURES, feature_exprs)),
    )
    stats = ColumnStats.of(df, PROFILE_FEATURES)
    return stats.standardise(df), stats


@job
def dwelling_profile_pca(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reduce the energy profile to two principal components, write each row's scores and return the loadings."""
    schema = (
        "variable string, mean double, std double, loading_1 double, loading_2 double, "
        "explained_1 double, explained_2 double"
    )
    profiles_df, stats = _load_standardised_profiles(spark, data_dir)
    axes, explained_variance = (
        compute_principal_axes(stats.correlation, 2)
        if stats.n
        else (np.full((2, 4), np.nan), [None, None])
    )
    component_cols = [
        project_onto_axis(PROFILE_FEATURES, axis).alias(f"pc{i}")
        for i, axis in enumerate(axes, 1)
    ]
    with Workspace(spark, output_dir) as workspace:
        workspace.write_table(
            COMPONENT_SCORES_TABLE, profiles_df.select(KEY, *component_cols)
        )
    return create_small_df(
        spark,
        [
            (*row, *explained_variance)
            for row in zip(PROFILE_FEATURES, stats.mean, stats.std, *axes)
        ],
        schema,
    )


@job
def dwelling_profile_kmeans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster all certificates into three energy profiles, write the assignments and return the cluster centres."""
    centre_schema = ", ".join(f"center_{name} double" for name in PROFILE_FEATURES)
    schema = f"cluster_id int, n_cert bigint, {centre_schema}, within_ss double"
    profiles_df, stats = _load_standardised_profiles(spark, data_dir)
    if not stats.n:
        return create_small_df(spark, [], schema)
    clustering = k_means(profiles_df, PROFILE_FEATURES, CLUSTERS, K_MEANS_STARTS, SEED)
    assignments_df = with_nearest_centre(
        profiles_df, PROFILE_FEATURES, clustering.centres
    ).select(KEY, "cluster_id")
    with Workspace(spark, output_dir) as workspace:
        workspace.write_table(CLUSTER_ASSIGNMENTS_TABLE, assignments_df)
    return create_small_df(
        spark,
        zip(
            range(CLUSTERS),
            clustering.sizes,
            *clustering.centres.T,
            clustering.within_squares,
        ),
        schema,
    )


@job
def silhouette_by_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score (-1 to 1) of each property type over the energy profile features."""
    profiles_df, _ = _load_standardised_profiles(spark, data_dir)
    labelled_df = profiles_df.dropna(subset=PROPERTY_TYPE)
    return mean_silhouettes(
        labelled_df, PROFILE_FEATURES, PROPERTY_TYPE
    ).withColumnRenamed("n", "n_cert")
