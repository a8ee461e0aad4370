"""Screen the register for statistical modelling: deduplicate, apply strict bounds and remove outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from hearthstat.functions.certificates import in_core_years
from hearthstat.functions.columns import nan_to_null, within_bounds
from hearthstat.operators.distribution import remove_outliers
from hearthstat.operators.versions import get_max_row_per_key
from hearthstat.plans import job
from hearthstat.plans.register import load_register_rows
from hearthstat.rules import STRICT_BOUNDS
from hearthstat.schema import (
    AREA,
    AUTHORITY,
    CO2,
    LODGEMENT_DATE,
    DWELLING_ID,
    ENERGY,
    HEATED_ROOMS,
    FLOOR_HEIGHT,
    KEY,
    POTENTIAL_SCORE,
    RATING,
    ROOMS,
    SCORE,
    YEAR,
)
from hearthstat.sources.workspace import Workspace

# Order matters: each column's quartiles are computed after filtering outliers in the preceding columns.
OUTLIER_COLUMNS = (SCORE, AREA, ENERGY, CO2)

# Rows with very high consumption or implausible room values count towards the quartiles and are dropped afterwards.
_BOUNDS_BEFORE_OUTLIERS = {
    name: STRICT_BOUNDS[name] for name in (SCORE, POTENTIAL_SCORE, AREA, CO2)
} | {ENERGY: (50, 50_000)}
_BOUNDS_AFTER_OUTLIERS = {
    name: STRICT_BOUNDS[name] for name in (ENERGY, ROOMS, HEATED_ROOMS, FLOOR_HEIGHT)
}


def _deduplicate_by_latest_lodgement(
    df: DataFrame, columns: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key. Null dates rank as latest; ties go to the greatest values, in column order."""
    return get_max_row_per_key(
        df.select(KEY, LODGEMENT_DATE, *columns),
        KEY,
        [col(LODGEMENT_DATE).isNull()],
        *extra_aggs,
    )


@job
def latest_per_certificate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently lodged version of each certificate, with its version count."""
    columns = [DWELLING_ID, AUTHORITY, RATING, SCORE, POTENTIAL_SCORE, CO2, AREA]
    latest_df = _deduplicate_by_latest_lodgement(
        load_register_rows(spark, data_dir, LODGEMENT_DATE),
        columns,
        count("*").alias("n_versions"),
    )
    return latest_df.select(KEY, LODGEMENT_DATE, "n_versions", *columns)


@job
def strict_plausibility_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep certificates whose eight measurements are all non-null and within the strict bounds."""
    valid_df = load_register_rows(spark, data_dir, YEAR).where(
        within_bounds(STRICT_BOUNDS)
    )
    return valid_df.select(KEY, *STRICT_BOUNDS, in_core_years().alias("in_core_years"))


@job
def sequential_iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers in score, floor area, consumption and CO2, in that order, using the IQR rule."""
    return remove_outliers(
        load_register_rows(spark, data_dir).select(KEY, *OUTLIER_COLUMNS),
        OUTLIER_COLUMNS,
    )


@job
def analysis_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the strict analysis dataset: latest versions only, within bounds and with outliers removed."""
    latest_df = _deduplicate_by_latest_lodgement(
        load_register_rows(spark, data_dir, LODGEMENT_DATE),
        [nan_to_null(name).alias(name) for name in STRICT_BOUNDS],
    )
    # Write to Parquet so that each quartile pass reads only the columns it needs and does not repeat the shuffle.
    bounded_table = Workspace(spark).write_table(
        "bounded", latest_df.where(within_bounds(_BOUNDS_BEFORE_OUTLIERS))
    )
    return remove_outliers(bounded_table.frame, OUTLIER_COLUMNS).where(
        within_bounds(_BOUNDS_AFTER_OUTLIERS)
    )
