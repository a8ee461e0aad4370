"""Summary statistics for box plots, histograms, density curves and the correlation heat map."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from hearthstat.functions.certificates import fuel_group, has_valid_efficiency_gap
from hearthstat.functions.columns import finite_or_null
from hearthstat.operators.correlation import correlations
from hearthstat.operators.distribution import (
    QUARTILES,
    box_statistics,
    density_curves,
    histograms,
    means_and_medians,
    unpivot_columns,
)
from hearthstat.plans import job
from hearthstat.plans.register import load_register_rows
from hearthstat.rules import OTHER_PERIOD
from hearthstat.schema import (
    AGE_BAND,
    AREA,
    AUTHORITY,
    BAND_SCORE,
    CO2,
    DWELLING_ID,
    ENERGY,
    FUEL,
    EFFICIENCY_GAP,
    HEATED_ROOMS,
    KEY,
    LOG_AREA,
    PERIOD,
    POTENTIAL_SCORE,
    PROPERTY_TYPE,
    ROOMS,
    SCORE,
    TENURE,
    YEAR,
)

CORRELATION_COLUMNS = (
    SCORE,
    POTENTIAL_SCORE,
    ENERGY,
    CO2,
    AREA,
    ROOMS,
    HEATED_ROOMS,
    EFFICIENCY_GAP,
    BAND_SCORE,
    LOG_AREA,
    YEAR,
)
HISTOGRAM_BINS = {EFFICIENCY_GAP: 40, AREA: 50}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# A sketch with 2^14 entries is exact up to that cardinality, with a relative standard error of 0.8% above it.
_SKETCH_BITS = 14


@job
def co2_boxplot_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics of CO2 emissions for each standardised fuel."""
    return box_statistics(
        load_register_rows(spark, data_dir, FUEL, believable=[CO2]), [FUEL], CO2
    )


@job
def score_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics of the score by policy period, by age band and by fuel in a single scan."""
    df = load_register_rows(
        spark, data_dir, YEAR, PERIOD, AGE_BAND, FUEL, believable=[SCORE]
    )
    long_df = unpivot_columns(
        df,
        [SCORE],
        {"period": PERIOD, "age": AGE_BAND, "fuel": FUEL},
        "factor",
        "group_label",
    )
    return box_statistics(long_df, ["factor", "group_label"], SCORE)


@job
def scores_by_dwelling_trait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median score by property type, by tenure and by age band."""
    df = load_register_rows(spark, data_dir, TENURE, AGE_BAND, believable=[SCORE])
    factor_columns = {"property_type": PROPERTY_TYPE, "tenure": TENURE, "age": AGE_BAND}
    group_keys = ["factor", "group_label"]
    return means_and_medians(
        unpivot_columns(df, [SCORE], factor_columns, *group_keys),
        group_keys,
        {"epc": SCORE},
    )


@job
def gap_and_area_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of the efficiency gap and floor area, including empty bins."""
    df = load_register_rows(
        spark, data_dir, EFFICIENCY_GAP, believable=[SCORE, POTENTIAL_SCORE, AREA]
    ).where(has_valid_efficiency_gap())
    return histograms(df, HISTOGRAM_BINS)


@job
def score_density_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score density per policy period, scaling each curve's area to the period's share of rows."""
    df = load_register_rows(spark, data_dir, YEAR, PERIOD, believable=[SCORE])
    curves_df = density_curves(
        df, [PERIOD], SCORE, points=200, margin=3, common_area=True
    )
    return curves_df.select(PERIOD, "point_no", "bandwidth", "x", "density")


@job
def co2_violin_by_fuel_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the CO2 density per fuel group, assigning groups by keyword matching on the free-text fuel label."""
    df = load_register_rows(spark, data_dir, believable=[CO2]).withColumn(
        "fuel_group", fuel_group()
    )
    curves_df = density_curves(df, ["fuel_group"], CO2, points=100, margin=0)
    return curves_df.select("fuel_group", "point_no", "n_cert", "x", "density")


def build_correlation_table(df: DataFrame) -> DataFrame:
    upper_triangle_df = correlations(
        df, list(combinations_with_replacement(CORRELATION_COLUMNS, 2))
    )
    symmetric_pairs = array(
        struct("var_a", "var_b"), expr("struct(var_b as var_a, var_a as var_b)")
    )
    return upper_triangle_df.select(
        inline(array_distinct(symmetric_pairs)), "n_pairs", "r"
    )


@job
def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between eleven numeric variables, using pairwise complete observations."""
    return build_correlation_table(
        load_register_rows(
            spark,
            data_dir,
            EFFICIENCY_GAP,
            BAND_SCORE,
            LOG_AREA,
            YEAR,
            believable=[SCORE, AREA],
        )
    )


@job
def approx_quantiles_by_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of floor area and CO2 per authority. The count, min and max are exact."""
    df = load_register_rows(spark, data_dir).dropna(subset=AUTHORITY)
    long_df = unpivot_columns(
        df, [AUTHORITY], {name: finite_or_null(name) for name in (AREA, CO2)}, "measure"
    )
    quartiles = percentile_approx("value", list(QUARTILES.values()), _QUANTILE_ACCURACY)
    return long_df.groupBy(AUTHORITY, "measure").agg(
        count("*").alias("n_present"),
        F.min("value").alias("min_value"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max("value").alias("max_value"),
    )


@job
def approx_distinct_dwellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct certificate and dwelling counts per policy period, plus an overall 'All' row.

    A theta sketch retains the smallest hashes it has seen, so row order and duplicates do not affect the estimate.
    """
    id_columns = {"approx_certificates": KEY, "approx_dwellings": DWELLING_ID}

    def build_sketch(column: str) -> Column:
        # Hash first because the sketch ignores empty strings, which should count as a distinct value here.
        return theta_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), _SKETCH_BITS
        )

    df = load_register_rows(spark, data_dir, YEAR, PERIOD).fillna(
        {PERIOD: OTHER_PERIOD}
    )
    by_period_df = df.groupBy(PERIOD).agg(
        count("*").alias("n_rows"),
        *(build_sketch(column).alias(name) for name, column in id_columns.items()),
    )
    overall_df = by_period_df.agg(
        lit("All").alias(PERIOD),
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        *(theta_union_agg(name, _SKETCH_BITS).alias(name) for name in id_columns),
    )
    return by_period_df.unionByName(overall_df).withColumns(
        {name: theta_sketch_estimate(name) for name in id_columns}
    )
