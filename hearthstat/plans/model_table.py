"""The model table: cleaned certificates with missing values imputed, used as input to every regional report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from hearthstat.functions.certificates import add_derived_columns, is_new_build
from hearthstat.functions.columns import all_of, nan_to_null
from hearthstat.operators.distribution import exact_medians
from hearthstat.operators.joins import join_lookup
from hearthstat.operators.sizing import measure
from hearthstat.plans import job
from hearthstat.plans.cleaning import CLEAN_TABLE, clean, model_rules
from hearthstat.plans.register import MODEL_TABLE, find_model_table_at_path
from hearthstat.rules import UNKNOWN
from hearthstat.schema import (
    AUTHORITY,
    DWELLING_ID,
    MISSING_INDICATOR_COLUMNS,
    HEATED_ROOMS,
    KEY,
    LOG_AREA,
    MODEL_SCHEMA,
    NEW_BUILD_SHARE,
    PERIOD,
    POTENTIAL_SCORE,
    ROOMS,
    SCORE,
    YEAR,
)
from hearthstat.session import run_concurrently
from hearthstat.sources.inputs import InputTables, MissingInputError
from hearthstat.sources.workspace import StoredTable, Workspace

# Missing values are imputed with 'Unknown' in text columns and with the median in numeric columns.
IMPUTED_TEXT_COLUMNS = (
    "construction_age_band",
    "main_fuel",
    "built_form",
    "mains_gas_flag",
    "mechanical_ventilation",
    "tenure",
)
IMPUTED_NUMERIC_COLUMNS = (ROOMS, HEATED_ROOMS)
SHARE_GROUP_KEYS = (AUTHORITY, YEAR)


def with_new_build_share(df: DataFrame) -> DataFrame:
    """Add the fraction of new-build dwellings per authority and year.

    The small aggregate is joined back because a window would shuffle every row and skew on large authorities.
    """
    share = avg(is_new_build().cast("int")).alias(NEW_BUILD_SHARE)
    return join_lookup(
        df, measure(df.groupBy(*SHARE_GROUP_KEYS).agg(share)), SHARE_GROUP_KEYS
    )


def to_model_table(
    clean_df: DataFrame, columns: Sequence[str] = tuple(MODEL_SCHEMA)
) -> DataFrame:
    """Build the requested model table columns. Medians and shares each cost a scan and are computed only if needed.

    Medians are computed over all cleaned rows, and shares only over rows whose scores are within bounds.
    """
    numeric_exprs = {name: nan_to_null(name) for name in IMPUTED_NUMERIC_COLUMNS}
    valid_df = add_derived_columns(
        clean_df.where(all_of(model_rules().values())), LOG_AREA, PERIOD
    )
    medians, df = run_concurrently(
        clean_df.sparkSession,
        lambda: (
            exact_medians(clean_df, numeric_exprs)
            if set(numeric_exprs) & set(columns)
            else {}
        ),
        lambda: (
            with_new_build_share(valid_df) if NEW_BUILD_SHARE in columns else valid_df
        ),
    )
    missing_flags = {
        f"{name}_missing": col(name).isNull().cast("int")
        for name in MISSING_INDICATOR_COLUMNS
    }
    fill_values = dict.fromkeys(IMPUTED_TEXT_COLUMNS, UNKNOWN) | {
        name: value for name, value in medians.items() if value is not None
    }
    return (
        df.withColumns(numeric_exprs)
        .withColumns(missing_flags)
        .fillna(fill_values)
        .select(*columns)
    )


def _find_stored_table(
    spark: SparkSession, folder: str, table_name: str
) -> StoredTable | None:
    """Look up a table in a run's output folder. A folder that contains raw certificates is always treated as input."""
    return (
        Workspace(spark, folder).find_table(table_name)
        if InputTables(spark, folder).missing("certificates")
        else None
    )


def _load_clean_rows(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> DataFrame:
    if stored_table := _find_stored_table(spark, folder, CLEAN_TABLE):
        return stored_table.frame
    inputs = InputTables(spark, folder)
    if inputs.missing("certificates"):
        raise MissingInputError(
            f"{folder} holds no model table, no clean table and no certificates to clean."
        )
    return clean(inputs.certificates(), inputs, columns)


def model_rows(
    spark: SparkSession, folder: str, columns: Sequence[str] = tuple(MODEL_SCHEMA)
) -> DataFrame:
    """Read the requested columns from the model table stored in ``folder``, or derive them from its inputs."""
    if stored_table := find_stored_model_table(spark, folder):
        return stored_table.frame.select(*columns)
    return to_model_table(_load_clean_rows(spark, folder, columns), columns)


def find_stored_model_table(spark: SparkSession, folder: str) -> StoredTable | None:
    return find_model_table_at_path(spark, folder) or _find_stored_table(
        spark, folder, MODEL_TABLE
    )


def load_materialized_model_rows(
    spark: SparkSession, folder: str, columns: Sequence[str] = tuple(MODEL_SCHEMA)
) -> DataFrame:
    """Like ``model_rows``, but materialise derived rows so that the register is cleaned only once."""
    df = model_rows(spark, folder, columns)
    return (
        df
        if find_stored_model_table(spark, folder)
        else Workspace(spark).write_table(MODEL_TABLE, df).frame
    )


def write_model_table(workspace: Workspace, clean_df: DataFrame) -> StoredTable:
    return workspace.publish_table(
        MODEL_TABLE, to_model_table(clean_df), stage="features"
    )


@job
def build_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and register the model table, and return the columns that this step imputes or adds.

    ``data_dir`` contains either the input tables or a clean table written by an earlier job.
    """
    with Workspace(spark, output_dir) as workspace:
        stored_table = write_model_table(
            workspace, _load_clean_rows(spark, data_dir, tuple(MODEL_SCHEMA))
        )
    return stored_table.frame.select(
        *(KEY, DWELLING_ID, AUTHORITY, SCORE, POTENTIAL_SCORE),
        *IMPUTED_TEXT_COLUMNS,
        *IMPUTED_NUMERIC_COLUMNS,
        *(f"{name}_missing" for name in MISSING_INDICATOR_COLUMNS),
        *(YEAR, LOG_AREA, PERIOD, NEW_BUILD_SHARE),
    )
