"""Clean the certificate register for the study region."""

from __future__ import annotations

import logging
import operator
from collections.abc import Collection
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, year

from hearthstat.functions.certificates import has_valid_efficiency_gap, is_plausible
from hearthstat.functions.columns import all_of
from hearthstat.plans import job
from hearthstat.plans.register import (
    IN_REGION,
    LABEL_MAPPINGS,
    load_register_rows,
    with_derived_columns,
)
from hearthstat.schema import (
    AREA,
    BAND_SCORE,
    BELOW_C,
    CLEAN_SCHEMA,
    CO2,
    LODGEMENT_DATE,
    FUEL,
    EFFICIENCY_GAP,
    HAS_GAS,
    POTENTIAL_SCORE,
    SCORE,
    YEAR,
)
from hearthstat.session import run_concurrently
from hearthstat.sources.inputs import InputTables
from hearthstat.sources.workspace import StoredTable, Workspace

log = logging.getLogger(__name__)

CLEAN_TABLE = "tables/clean"


def cleaning_rules() -> dict[str, Column]:
    """Return the filter conditions for the clean table, keyed by rule name."""
    return {
        "region": col(IN_REGION),
        "gap": has_valid_efficiency_gap(),
        "floor_area": is_plausible(AREA),
        "co2": is_plausible(CO2),
    }


def model_rules() -> dict[str, Column]:
    """Return the additional filter conditions for the model table, keyed by rule name."""
    return {
        "current_score": is_plausible(SCORE),
        "potential_score": is_plausible(POTENTIAL_SCORE),
    }


def clean(
    certificates_df: DataFrame,
    inputs: InputTables,
    required_columns: Collection[str] = tuple(CLEAN_SCHEMA),
) -> DataFrame:
    """Filter to valid certificates in the study region and add the clean table's derived columns.

    Rows are processed independently, so this needs no shuffle and also works on streaming DataFrames. Standardised
    labels not needed for ``required_columns`` are skipped to avoid reading their lookup tables.
    """
    needed_columns = (
        {*required_columns, FUEL}
        if "is_electric_heat" in required_columns
        else required_columns
    )
    label_columns = [name for name in LABEL_MAPPINGS if name in needed_columns]
    df = with_derived_columns(
        certificates_df,
        inputs,
        IN_REGION,
        LODGEMENT_DATE,
        *label_columns,
        EFFICIENCY_GAP,
        BAND_SCORE,
        HAS_GAS,
        BELOW_C,
    )
    df = (
        df.where(all_of(cleaning_rules().values()))
        .drop(IN_REGION)
        .withColumn(YEAR, year(LODGEMENT_DATE))
    )
    return (
        df.withColumn("is_electric_heat", col(FUEL) == "electricity")
        if FUEL in label_columns
        else df
    )


def write_clean_table(
    workspace: Workspace, certificates_df: DataFrame, inputs: InputTables
) -> StoredTable:
    return workspace.write_table(
        CLEAN_TABLE, clean(certificates_df, inputs).select(*CLEAN_SCHEMA)
    )


@job
def clean_certificates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean table: valid certificates in the study region, with standardised labels and flags."""
    inputs = InputTables(spark, data_dir)
    certificates_df = inputs.certificates()
    with Workspace(spark, output_dir) as workspace:
        # A separate count reads only the file footers and lets the cleaning filters be pushed down to the scan.
        n_read, clean_table = run_concurrently(
            spark,
            certificates_df.count,
            lambda: write_clean_table(workspace, certificates_df, inputs),
        )
        log.info("Read %d certificates and wrote %d", n_read, clean_table.rows)
        workspace.register(
            "dataset", clean_table.path, None, rows_read=n_read, rows=clean_table.rows
        )
    return clean_table.frame


@job
def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the certificates dropped by each cleaning rule and model rule.

    Each dropped certificate is attributed to the first rule it fails.
    """
    df = load_register_rows(spark, data_dir, IN_REGION)
    conditions = cleaning_rules() | model_rules()
    rule_results_df = df.select(
        *(condition.alias(name) for name, condition in conditions.items())
    )
    remaining_counts = [
        count("*"),
        *map(count_if, accumulate(map(col, conditions), operator.and_)),
    ]
    steps = [
        struct(
            lit(step_no).alias("step_no"),
            lit(name).alias("rule_name"),
            rows_in.alias("rows_in"),
            (rows_in - rows_out).alias("rows_dropped"),
            rows_out.alias("rows_out"),
        )
        for step_no, (name, rows_in, rows_out) in enumerate(
            zip(conditions, remaining_counts, remaining_counts[1:]), 1
        )
    ]
    return rule_results_df.agg(array(*steps).alias("steps")).select(inline("steps"))
