"""Housing stock composition by energy band, construction age and fuel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, try_divide, when

from hearthstat.functions.certificates import (
    BAND_SCORES,
    n_cert,
    profile_age_group,
    report_age_group,
)
from hearthstat.functions.columns import sum_of
from hearthstat.operators.joins import fill_missing_groups
from hearthstat.operators.sizing import materialize, create_small_df
from hearthstat.plans import job
from hearthstat.plans.register import build_periods_df, load_register_rows
from hearthstat.rules import PROFILE_AGE_GROUPS, RATINGS, REPORT_AGE_GROUPS
from hearthstat.schema import (
    AGE_BAND,
    AUTHORITY_LABEL,
    FUEL,
    PERIOD,
    PERIOD_ORDER,
    RATING,
    YEAR,
)
from hearthstat.sources.workspace import Workspace

_PROFILE_GROUPS = [age_range.label for age_range in PROFILE_AGE_GROUPS]


def _filter_valid_ratings(rows: DataFrame) -> DataFrame:
    return rows.where(col(RATING).isin(*RATINGS)).withColumnRenamed(RATING, "rating")


def rating_counts(rows: DataFrame) -> DataFrame:
    bands_df = create_small_df(
        rows.sparkSession, BAND_SCORES.items(), "rating string, band_score int"
    )
    counts_df = fill_missing_groups(
        bands_df,
        _filter_valid_ratings(rows).groupBy("rating").agg(n_cert()),
        ["rating"],
        ["n_cert"],
    )
    share = try_divide("n_cert", F.sum("n_cert").over(Window.partitionBy()))
    return counts_df.withColumn("share", share).orderBy("rating")


@job
def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of certificates in each energy band."""
    return rating_counts(load_register_rows(spark, data_dir))


def _count_ratings_by_age_group(
    rows: DataFrame, groups: Sequence[str], age_group: Column
) -> DataFrame:
    combinations = [
        (group, rating, order)
        for order, group in enumerate(groups, 1)
        for rating in RATINGS
    ]
    expected_df = create_small_df(
        rows.sparkSession,
        combinations,
        "age_group string, rating string, age_order int",
    )
    # Pre-aggregate by label so that keyword matching runs on only a few rows.
    label_counts_df = (
        _filter_valid_ratings(rows).groupBy(AGE_BAND, "rating").agg(n_cert())
    )
    observed_df = label_counts_df.groupBy(age_group.alias("age_group"), "rating").agg(
        F.sum("n_cert").alias("n_cert")
    )
    return fill_missing_groups(
        expected_df, observed_df, ["age_group", "rating"], ["n_cert"]
    )


def rating_counts_by_age(rows: DataFrame) -> DataFrame:
    return _count_ratings_by_age_group(rows, REPORT_AGE_GROUPS, report_age_group())


@job
def rating_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count certificates per energy band in each of the report's twelve construction age groups."""
    return rating_counts_by_age(load_register_rows(spark, data_dir, AGE_BAND))


@job
def rating_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count certificates per energy band in each of the eight broad age groups.

    This grouping treats 1900-1929 as a separate group and also parses year-only labels.
    """
    return _count_ratings_by_age_group(
        load_register_rows(spark, data_dir, AGE_BAND),
        _PROFILE_GROUPS,
        profile_age_group(),
    )


def _compute_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    rated_df = _filter_valid_ratings(load_register_rows(spark, data_dir, YEAR, PERIOD))
    percentages = [
        (count_if(col("rating") == rating) * 100.0 / count("*")).alias(
            f"pct_{rating.lower()}"
        )
        for rating in RATINGS
    ]
    observed_df = rated_df.groupBy(PERIOD).agg(n_cert(), *percentages)
    return fill_missing_groups(
        build_periods_df(spark), observed_df, [PERIOD], ["n_cert"]
    ).orderBy(PERIOD_ORDER)


def _unpivot_ratings(wide_df: DataFrame) -> DataFrame:
    band_columns = [col(f"pct_{rating.lower()}").alias(rating) for rating in RATINGS]
    return wide_df.unpivot([PERIOD, PERIOD_ORDER], band_columns, "rating", "pct")


@job
def rating_mix_by_period(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the percentage of certificates in each energy band per policy period, and write wide and long reports."""
    with Workspace(spark, output_dir) as workspace:
        wide_df = workspace.publish_report(
            "exploration/rating_mix", _compute_rating_distribution(spark, data_dir)
        )
        workspace.publish_report(
            "exploration/rating_mix_long", _unpivot_ratings(wide_df)
        )
    return wide_df


@job
def rating_mix_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating mix in long format for stacked bar charts, with one row per policy period and energy band."""
    return _unpivot_ratings(_compute_rating_distribution(spark, data_dir))


@job
def age_profile_by_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return certificate counts and shares across eight construction age groups for each authority label."""
    labelled_df = load_register_rows(spark, data_dir, AGE_BAND).dropna(
        subset=AUTHORITY_LABEL
    )
    wide_df = (
        labelled_df.groupBy(AUTHORITY_LABEL, AGE_BAND)
        .agg(n_cert())
        .withColumn("age_group", profile_age_group())
        .groupBy(AUTHORITY_LABEL)
        .pivot("age_group", _PROFILE_GROUPS)
        .sum("n_cert")
        .fillna(0)
        .withColumn("total", sum_of(map(col, _PROFILE_GROUPS)))
    )
    long_df = wide_df.where(col("total") > 0).unpivot(
        [AUTHORITY_LABEL, "total"], _PROFILE_GROUPS, "age_group", "n_cert"
    )
    return long_df.withColumn("share", col("n_cert") / col("total")).drop("total")


@job
def age_pyramid(
    spark: SparkSession, data_dir: str, labels: Sequence[str] | None = None
) -> DataFrame:
    """Return the age profiles of two authorities for a pyramid chart, with the first one's percentages negated.

    ``labels`` defaults to the two authorities with the most certificates of known construction age.
    """
    profiles_df = age_profile_by_authority(spark, data_dir)
    if labels is None:
        profiles_df = materialize(profiles_df)
        totals_df = profiles_df.groupBy(AUTHORITY_LABEL).agg(
            F.sum("n_cert").alias("size")
        )
        labels = [
            row[AUTHORITY_LABEL]
            for row in totals_df.orderBy(desc("size"), AUTHORITY_LABEL).take(2)
        ]
    elif len(set(labels)) != 2:
        raise ValueError(f"A pyramid compares two authorities, not {labels!r}.")
    label_col = col(AUTHORITY_LABEL)
    mirrored_pct = col("share") * when(label_col.isin(*labels[:1]), -100).otherwise(100)
    return profiles_df.where(label_col.isin(*labels)).select(
        label_col, "age_group", "n_cert", mirrored_pct.alias("mirrored_pct")
    )


@job
def fuel_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of certificates for each standardised fuel within each year."""
    counts_df = (
        load_register_rows(spark, data_dir, YEAR, FUEL)
        .dropna(subset=YEAR)
        .groupBy(YEAR, FUEL)
        .agg(n_cert())
    )
    return counts_df.withColumn(
        "fuel_share", col("n_cert") / F.sum("n_cert").over(Window.partitionBy(YEAR))
    )
