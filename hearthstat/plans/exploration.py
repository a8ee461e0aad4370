"""Exploratory data analysis report for the study region: one summary table and the data for five charts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthstat.operators.distribution import box_statistics, means_and_medians
from hearthstat.operators.joins import fill_missing_groups
from hearthstat.plans import job
from hearthstat.plans.composition import rating_counts, rating_counts_by_age
from hearthstat.plans.distributions import CORRELATION_COLUMNS, build_correlation_table
from hearthstat.plans.model_table import load_materialized_model_rows
from hearthstat.plans.register import build_periods_df
from hearthstat.plans.trends import aggregate_scores_by_authority_and_year
from hearthstat.schema import (
    AGE_BAND,
    AUTHORITY_LABEL,
    BELOW_C,
    CO2,
    FUEL,
    PERIOD,
    PERIOD_ORDER,
    RATING,
    SCORE,
    YEAR,
)
from hearthstat.session import run_concurrently
from hearthstat.sources.workspace import Workspace


def period_summary(model: DataFrame) -> DataFrame:
    """Return means, exact medians, the below-C share and the row count per policy period, in chronological order."""
    measures = {"epc": SCORE, "co2": CO2, "below_c": col(BELOW_C).cast("double")}
    stats_df = means_and_medians(model, [PERIOD], measures).selectExpr(
        PERIOD,
        "mean_epc",
        "median_epc",
        "mean_co2",
        "median_co2",
        "mean_below_c as below_c_share",
        "n_cert",
    )
    return fill_missing_groups(
        build_periods_df(model.sparkSession), stats_df, [PERIOD], ["n_cert"]
    ).orderBy(PERIOD_ORDER)


_TABLES = {
    "period_summary": period_summary,
    "rating_counts": rating_counts,
    "rating_counts_by_age": lambda model: rating_counts_by_age(model).orderBy(
        "age_order", "rating"
    ),
    "co2_boxes_by_fuel": lambda model: box_statistics(model, [FUEL], CO2).orderBy(FUEL),
    "yearly_scores_by_authority": lambda model: aggregate_scores_by_authority_and_year(
        model
    ).orderBy(AUTHORITY_LABEL, YEAR),
    "correlations": lambda model: build_correlation_table(model).orderBy(
        "var_a", "var_b"
    ),
}


def write_exploratory_report(workspace: Workspace, model: DataFrame) -> DataFrame:
    """Write the six tables concurrently, each reading only the columns it needs, and return the period summary."""

    def publish(name: str) -> DataFrame:
        return workspace.publish_report(
            f"exploration/{name}", _TABLES[name](model), stage="eda"
        )

    return run_concurrently(
        workspace.spark, *(partial(publish, name) for name in _TABLES)
    )[0]


@job
def eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exploratory report's tables and return the policy period summary."""
    columns = [
        PERIOD,
        BELOW_C,
        RATING,
        AGE_BAND,
        FUEL,
        AUTHORITY_LABEL,
        *CORRELATION_COLUMNS,
    ]
    with Workspace(spark, output_dir) as workspace:
        return write_exploratory_report(
            workspace, load_materialized_model_rows(spark, data_dir, columns)
        )
