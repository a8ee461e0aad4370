"""Load the register for analysis: filter implausible rows, standardise labels and add derived columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from hearthstat import rules
from hearthstat.functions.certificates import add_derived_columns, is_plausible
from hearthstat.functions.columns import strip
from hearthstat.operators.joins import LookupTable
from hearthstat.operators.sizing import create_small_df
from hearthstat.schema import (
    AGE_BAND,
    AUTHORITY_LABEL,
    FUEL,
    MODEL_SCHEMA,
    PERIOD,
    PERIOD_ORDER,
    TENURE,
)
from hearthstat.session import run_concurrently
from hearthstat.sources.inputs import InputTables
from hearthstat.sources.workspace import StoredTable, Workspace

MODEL_TABLE = "tables/model"


class LabelMapping(NamedTuple):
    """Lookup config for standardising a manually entered column. Free text is trimmed first and kept if unmatched."""

    source: str
    table: str
    default: str
    free_text: bool = False


LABEL_MAPPINGS = {
    FUEL: LabelMapping("main_fuel", "fuel_labels", rules.OTHER_FUEL),
    TENURE: LabelMapping("tenure", "tenure_labels", rules.UNKNOWN),
    AGE_BAND: LabelMapping(
        "construction_age_band", "age_labels", rules.UNKNOWN, free_text=True
    ),
}
IN_REGION = "in_study_region"


def load_study_authorities(inputs: InputTables, key_col: str) -> LookupTable:
    return LookupTable(inputs.table("authorities").where("in_study").select(key_col))


def _read_lookup(inputs: InputTables, name: str) -> LookupTable:
    if name == IN_REGION:
        return load_study_authorities(inputs, "authority_name")
    return LookupTable(inputs.table(LABEL_MAPPINGS[name].table))


def _apply_label_lookup(df: DataFrame, name: str, lookup: LookupTable) -> DataFrame:
    if name == IN_REGION:
        return lookup.with_flag(df, name, col(AUTHORITY_LABEL))
    mapping = LABEL_MAPPINGS[name]
    df = df.withColumn(
        "_raw", strip(mapping.source) if mapping.free_text else col(mapping.source)
    )
    standard_label = coalesce(
        name, *(["_raw"] if mapping.free_text else []), lit(mapping.default)
    )
    return (
        lookup.with_text(df, name, col("_raw"))
        .withColumn(name, standard_label)
        .drop("_raw")
    )


def with_derived_columns(df: DataFrame, inputs: InputTables, *names: str) -> DataFrame:
    """Add standard labels, ``IN_REGION`` and derived columns by name, reading only the lookup tables they need."""
    lookup_cols = [name for name in names if name in (*LABEL_MAPPINGS, IN_REGION)]
    lookups = run_concurrently(
        inputs.spark, *(partial(_read_lookup, inputs, name) for name in lookup_cols)
    )
    for name, lookup in zip(lookup_cols, lookups):
        df = _apply_label_lookup(df, name, lookup)
    return add_derived_columns(df, *(name for name in names if name not in lookup_cols))


def find_model_table_at_path(spark: SparkSession, folder: str) -> StoredTable | None:
    """Return a run's model table if ``folder`` points directly at it, otherwise None."""
    output_dir, separator, suffix = (
        str(folder).rstrip("/").rpartition(f"/{MODEL_TABLE}")
    )
    return (
        Workspace(spark, output_dir).read_table(MODEL_TABLE)
        if separator and not suffix
        else None
    )


def load_register_rows(
    spark: SparkSession,
    data_dir: str,
    *derived_cols: str,
    believable: Sequence[str] = (),
) -> DataFrame:
    """Load the certificates whose ``believable`` columns are within their plausible bounds, and add derived columns.

    To analyse a stored model table instead of the register, pass its path: ``<output>/tables/model``. The
    analysis then covers only the cleaned study region and is limited to that table's columns.
    """
    inputs = InputTables(spark, data_dir)
    if model_table := find_model_table_at_path(spark, data_dir):
        return add_derived_columns(
            model_table.frame.where(is_plausible(*believable)),
            *(name for name in derived_cols if name not in MODEL_SCHEMA),
        )
    return with_derived_columns(
        inputs.certificates().where(is_plausible(*believable)), inputs, *derived_cols
    )


def build_periods_df(spark: SparkSession) -> DataFrame:
    """Return one row per policy period, so that reports can include periods with no data."""
    periods = [(label, order) for order, label in rules.PERIOD_BY_ORDER.items()]
    return create_small_df(spark, periods, f"{PERIOD} string, {PERIOD_ORDER} int")
