"""Baseline predictors, evaluated with the same exact metrics as the trained models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, try_divide, when

from hearthstat.functions.certificates import in_core_years, n_cert
from hearthstat.operators.joins import join_lookup
from hearthstat.operators.metrics import (
    classification_leaderboard,
    regression_leaderboard,
    roc_curve,
)
from hearthstat.operators.sizing import materialize, measure
from hearthstat.plans import job
from hearthstat.plans.register import load_register_rows
from hearthstat.schema import AREA, BELOW_C, CO2, ENERGY, PROPERTY_TYPE, SCORE, YEAR
from hearthstat.session import run_concurrently

GROUP_MEAN_BASELINES = {"type_mean": PROPERTY_TYPE, "age_mean": "construction_age_band"}
# Threshold classifiers: predict that a dwelling is below band C when the column exceeds this value.
CONSTANT_BASELINES = {ENERGY: 220, "co2_emiss_curr_per_floor_area": 40, CO2: 3}


@job
def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank three mean-score baselines, trained on the core years and tested on later years.

    The baselines are the overall mean, the mean by property type and the mean by age band. Null or unseen
    categories fall back to the overall mean.
    """
    dated_df = load_register_rows(spark, data_dir, YEAR, believable=[SCORE]).dropna(
        subset=YEAR
    )
    split_col = when(in_core_years(), "train").otherwise("test").alias("subset")
    counts_df = materialize(
        dated_df.groupBy(split_col, SCORE, *GROUP_MEAN_BASELINES.values()).agg(n_cert())
    )
    train_df = counts_df.where(col("subset") == "train")
    weighted_mean = F.sum(col(SCORE) * col("n_cert")) / F.sum("n_cert")

    group_means = [
        train_df.groupBy(group_col).agg(weighted_mean.alias(model))
        for model, group_col in GROUP_MEAN_BASELINES.items()
    ]
    lookups = run_concurrently(
        spark, *(partial(measure, means_df) for means_df in group_means)
    )
    predictions_df = counts_df.withColumn(
        "overall_mean", train_df.select(weighted_mean).scalar()
    )
    for (model, group_col), lookup in zip(GROUP_MEAN_BASELINES.items(), lookups):
        predictions_df = join_lookup(predictions_df, lookup, [group_col]).withColumn(
            model, coalesce(model, "overall_mean")
        )
    return regression_leaderboard(
        predictions_df, SCORE, ["overall_mean", *GROUP_MEAN_BASELINES], weight="n_cert"
    )


@job
def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank three threshold classifiers for the below-band-C label, with confusion matrix counts and exact AUC."""
    df = load_register_rows(spark, data_dir, BELOW_C, believable=[SCORE])
    return classification_leaderboard(df, BELOW_C, CONSTANT_BASELINES)


@job
def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for emissions per square metre as a predictor of the below-band-C label."""
    df = load_register_rows(spark, data_dir, BELOW_C, believable=[SCORE, AREA, CO2])
    return roc_curve(df, BELOW_C, try_divide(CO2, AREA))
