"""Summary views of the model table for APIs and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from hearthstat.functions.certificates import below_c_share, mean_co2, mean_score
from hearthstat.operators.sizing import create_small_df
from hearthstat.plans import job
from hearthstat.plans.model_table import model_rows, find_stored_model_table
from hearthstat.rules import PERIOD_LABELS
from hearthstat.schema import (
    AUTHORITY_LABEL,
    BELOW_C,
    CO2,
    MODEL_SCHEMA,
    PERIOD,
    SCORE,
    YEAR,
    as_column_name,
)
from hearthstat.sources.workspace import Workspace


@job
def yearly_trends_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study region's mean score and mean CO2 per lodgement year, ordered by year."""
    with_year = model_rows(spark, data_dir, [YEAR, SCORE, CO2]).dropna(subset=YEAR)
    return with_year.groupBy(YEAR).agg(mean_score(), mean_co2()).orderBy(YEAR)


@job
def period_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score, mean CO2 and share below band C for each policy period that has certificates."""
    with_period = model_rows(spark, data_dir, [PERIOD, SCORE, CO2, BELOW_C]).dropna(
        subset=PERIOD
    )
    return with_period.groupBy(PERIOD).agg(mean_score(), mean_co2(), below_c_share())


def write_manifest(workspace: Workspace, model: DataFrame) -> DataFrame:
    count_columns = {label: f"n_{as_column_name(label)}" for label in PERIOD_LABELS}
    summary = model.agg(
        count("*").alias("n_rows"),
        F.min(YEAR).alias("year_min"),
        F.max(YEAR).alias("year_max"),
        count_distinct(AUTHORITY_LABEL).alias("local_authorities"),
        *(
            count_if(col(PERIOD) == label).alias(name)
            for label, name in count_columns.items()
        ),
    )
    summary_row = summary.first()
    manifest = {
        name: value
        for name, value in summary_row.asDict().items()
        if name not in count_columns.values()
    }
    manifest |= {
        "rows_per_period": {
            label: summary_row[name] for label, name in count_columns.items()
        },
        "columns": model.columns,
    }
    workspace.publish_json("manifest", manifest, "manifest")
    return create_small_df(workspace.spark, [summary_row], summary.schema)


@job
def dataset_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and register the model table's manifest: row count, year range, authority count and rows per period."""
    if stored := find_stored_model_table(spark, data_dir):
        model = stored.frame
    else:
        # Only the names of the other columns are needed, and deriving their values would take two more passes.
        base_df = model_rows(spark, data_dir, [YEAR, AUTHORITY_LABEL, PERIOD])
        model = base_df.select(
            *(
                name if name in base_df.columns else lit(None).alias(name)
                for name in MODEL_SCHEMA
            )
        )
    with Workspace(spark, output_dir) as workspace:
        return write_manifest(workspace, model)
