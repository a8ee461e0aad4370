"""Trends in scores, emissions and lodgements over time and across authorities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    first,
    inline,
    lit,
    min_by,
    month,
    struct,
    try_divide,
    when,
)

from hearthstat import rules
from hearthstat.functions.certificates import (
    below_c_share,
    mean_co2,
    mean_score,
    n_cert,
)
from hearthstat.functions.columns import array_literal
from hearthstat.operators.distribution import (
    QUARTILES,
    means_and_medians,
    summarise,
    value_counts,
)
from hearthstat.operators.joins import (
    broadcast_if_small,
    fill_missing_groups,
    join_null_safe,
)
from hearthstat.operators.running import with_row_number, with_rank
from hearthstat.operators.sizing import collect_bounded, measure
from hearthstat.plans import job
from hearthstat.plans.register import build_periods_df, load_register_rows
from hearthstat.schema import (
    AUTHORITY,
    AUTHORITY_LABEL,
    BELOW_C,
    CO2,
    LODGEMENT_DATE,
    DWELLING_ID,
    KEY,
    PERIOD_ORDER,
    PROPERTY_TYPE,
    SCORE,
    YEAR,
)
from hearthstat.sources.inputs import InputTables


@job
def yearly_median_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median of score and CO2 per lodgement year across the full register."""
    dated_df = load_register_rows(
        spark, data_dir, YEAR, believable=[SCORE, CO2]
    ).dropna(subset=YEAR)
    return means_and_medians(dated_df, [YEAR], {"epc": SCORE, "co2": CO2})


@job
def monthly_lodgements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count certificates and distinct dwellings per month. Rows without a valid date are grouped under null keys."""
    month_keys = F.year(LODGEMENT_DATE).alias(YEAR), month(LODGEMENT_DATE).alias(
        "lodgement_month"
    )
    dwelling_count = count_distinct(DWELLING_ID).alias("n_dwellings")
    return (
        load_register_rows(spark, data_dir, LODGEMENT_DATE)
        .groupBy(*month_keys)
        .agg(n_cert(), dwelling_count)
    )


def aggregate_scores_by_authority_and_year(df: DataFrame) -> DataFrame:
    keys = [AUTHORITY_LABEL, YEAR]
    below_c_pct = (below_c_share() * 100).alias("below_c_pct")
    return (
        df.dropna(subset=keys).groupBy(*keys).agg(n_cert(), mean_score(), below_c_pct)
    )


@job
def authority_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score and percentage below band C per authority label and year, for comparing cities."""
    return aggregate_scores_by_authority_and_year(
        load_register_rows(spark, data_dir, YEAR, BELOW_C, believable=[SCORE])
    )


@job
def authority_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authority codes by ascending mean score and join their names from the lookup table."""
    scores_df = load_register_rows(spark, data_dir, believable=[SCORE]).dropna(
        subset=AUTHORITY
    )
    authority_means = measure(scores_df.groupBy(AUTHORITY).agg(n_cert(), mean_score()))
    return (
        with_row_number(authority_means, "rank_no", ["mean_epc", AUTHORITY])
        .join(InputTables(spark, data_dir).table("authorities"), AUTHORITY, "left")
        .select(
            AUTHORITY,
            "authority_name",
            "n_cert",
            "mean_epc",
            col("rank_no").cast("int"),
        )
    )


@job
def top_property_type_trends(
    spark: SparkSession, data_dir: str, top: int = rules.NUM_TOP_PROPERTY_TYPES
) -> DataFrame:
    """Compute yearly mean scores for the most common property types. Undated certificates count towards the ranking."""
    df = load_register_rows(spark, data_dir, YEAR, believable=[SCORE]).dropna(
        subset=PROPERTY_TYPE
    )
    yearly_df = df.groupBy(PROPERTY_TYPE, YEAR).agg(n_cert(), mean_score())
    # Collect each type's yearly aggregates into an array to avoid a second scan. Four-digit years bound its size.
    property_types_df = yearly_df.groupBy(PROPERTY_TYPE).agg(
        F.sum("n_cert").alias("type_rows"),
        collect_list(struct(YEAR, "n_cert", "mean_epc")).alias("years"),
    )
    sort_keys = [desc("type_rows"), PROPERTY_TYPE]
    return (
        with_rank(
            property_types_df.orderBy(*sort_keys).limit(top), "type_rank", sort_keys
        )
        .select(PROPERTY_TYPE, "type_rank", inline("years"))
        .dropna(subset=YEAR)
        .select(PROPERTY_TYPE, YEAR, "type_rank", "n_cert", "mean_epc")
    )


def _map_years_to_periods(
    period_rules_df: DataFrame, years: Sequence[int | None]
) -> DataFrame:
    """Return the period label of the first matching rule for each scheme and year."""
    year = col(YEAR)
    in_range = year.between(coalesce("first_year", year), coalesce("last_year", year))
    label = coalesce(
        min_by("period_label", when(in_range, col("rule_id"))), lit(rules.OTHER_PERIOD)
    )
    candidates_df = period_rules_df.withColumn(
        YEAR, explode(array_literal(years, "int"))
    )
    return candidates_df.groupBy("scheme", YEAR).agg(label.alias("period_label"))


@job
def period_scheme_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median score per period under each scheme, to show sensitivity to period boundaries.

    The rules are joined to counts pre-aggregated by year and score, so extra schemes add no per-row cost.
    """
    counts_df = value_counts(
        load_register_rows(spark, data_dir, YEAR, believable=[SCORE]), [YEAR], SCORE
    ).frame
    years = [year for (year,) in collect_bounded(counts_df.select(YEAR).distinct())]
    period_lookup = measure(
        _map_years_to_periods(InputTables(spark, data_dir).table("period_rules"), years)
    )
    labelled_df = join_null_safe(counts_df, broadcast_if_small(period_lookup), [YEAR])
    keys = ["scheme", "period_label"]
    summary_df = summarise(value_counts(labelled_df, keys, weight="n"), keys)
    return summary_df.selectExpr(
        *keys, "n as n_cert", "mean as mean_epc", "median as median_epc"
    )


@job
def co2_reduction_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage reduction in mean CO2 for each policy period relative to the first."""
    df = load_register_rows(spark, data_dir, YEAR, PERIOD_ORDER, believable=[CO2])
    period_stats_df = df.groupBy(PERIOD_ORDER).agg(
        count("*").alias("n_rows"), count_distinct(KEY).alias("n_distinct"), mean_co2()
    )
    baseline_co2 = first("mean_co2").over(Window.orderBy(PERIOD_ORDER))
    return (
        fill_missing_groups(
            build_periods_df(spark),
            period_stats_df,
            [PERIOD_ORDER],
            ["n_rows", "n_distinct"],
        )
        .withColumn(
            "reduction_pct",
            try_divide((baseline_co2 - col("mean_co2")) * 100, baseline_co2),
        )
        .drop(PERIOD_ORDER)
    )


@job
def before_after_comparison(
    spark: SparkSession,
    data_dir: str,
    cut_years: Sequence[int] = rules.POLICY_CUT_YEARS,
) -> DataFrame:
    """Compute the mean and exact quartiles of the score before each cutoff year and from that year onwards."""
    dated_df = load_register_rows(spark, data_dir, YEAR, believable=[SCORE]).dropna(
        subset=YEAR
    )
    pre_post_df = (
        dated_df.groupBy(YEAR, SCORE)
        .agg(n_cert())
        .withColumn("cut_year", explode(array_literal(cut_years, "int")))
        .withColumn("side", when(col(YEAR) < col("cut_year"), "Pre").otherwise("Post"))
    )
    keys = ["cut_year", "side"]
    summary_df = summarise(
        value_counts(pre_post_df, keys, SCORE, weight="n_cert"), keys
    )
    return summary_df.selectExpr(*keys, "n as n_cert", "mean as mean_epc", *QUARTILES)
