"""Data quality: validation, column profiling, missing values and drift."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    try_divide,
)

from hearthstat.functions.certificates import add_derived_columns, violations
from hearthstat.operators.profiling import (
    NAME,
    describe_numeric_columns,
    compute_drift,
    missing_counts,
    numeric_columns,
    profile_table,
)
from hearthstat.operators.running import with_rank
from hearthstat.operators.sizing import create_small_df
from hearthstat.plans import job
from hearthstat.plans.model_table import model_rows, load_materialized_model_rows
from hearthstat.plans.register import load_register_rows
from hearthstat.schema import (
    AREA,
    CERTIFICATE_SCHEMA,
    CO2,
    LODGEMENT_DATE,
    EFFICIENCY_GAP,
    KEY,
    MODEL_SCHEMA,
    NUMERIC_COLUMNS,
    SCORE,
    YEAR,
)
from hearthstat.session import run_concurrently
from hearthstat.sources.inputs import InputTables
from hearthstat.sources.workspace import Workspace

log = logging.getLogger(__name__)

CHECK_NAMES = {
    YEAR: "year_range",
    SCORE: "efficiency_bounds",
    CO2: "co2_bounds",
    AREA: "floor_area_bounds",
}
MAX_VALIDATION_COLUMNS = 10
MAX_REPORT_COLUMNS = 25


@dataclass(frozen=True)
class ValidationResult:
    """Validation result for one table. An absent column is checked as if it were null in every row."""

    n_rows: int
    absent_columns: list[str]
    violations: dict[str, int]
    missing_values: dict[str, int]

    @property
    def issues(self) -> list[str]:
        schema_issues = (
            [f"Required columns are absent: {', '.join(self.absent_columns)}"]
            if self.absent_columns
            else []
        )
        return schema_issues + [
            f"{count} rows fail {check}"
            for check, count in self.violations.items()
            if count
        ]

    def as_document(self) -> dict[str, Any]:
        top_missing = sorted(
            self.missing_values.items(), key=lambda entry: (-entry[1], entry[0])
        )[:MAX_VALIDATION_COLUMNS]
        return {
            "ok": not self.issues,
            "issues": self.issues,
            "n_rows": self.n_rows,
            "n_columns": len(self.missing_values),
            "highest_null_fractions": {
                name: count / max(self.n_rows, 1) for name, count in top_missing
            },
        }


def validate(df: DataFrame, required_cols: Iterable[str]) -> ValidationResult:
    """Validate any certificate table in a single scan. Failures are reported in the result rather than raised."""
    with_year_df = (
        add_derived_columns(df, YEAR)
        if LODGEMENT_DATE in df.columns and YEAR not in df.columns
        else df
    )
    padded_df = with_year_df.withColumns(
        dict.fromkeys(
            CHECK_NAMES.keys() - with_year_df.columns, lit(None).cast("double")
        )
    )
    checks = {
        CHECK_NAMES[name]: count_if(is_invalid)
        for name, is_invalid in violations().items()
    }
    n_rows, missing_values, *violation_counts = padded_df.agg(
        F.count("*"), missing_counts(df), *checks.values()
    ).first()
    return ValidationResult(
        n_rows,
        sorted(set(required_cols) - set(df.columns)),
        dict(zip(checks, violation_counts)),
        missing_values,
    )


def write_validation_reports(
    workspace: Workspace, results: Mapping[str, ValidationResult]
) -> None:
    for dataset, result in results.items():
        document = result.as_document()
        workspace.publish_json(
            f"validation_{dataset}", document, "validation_report", ok=document["ok"]
        )
        if result.issues:
            log.warning(
                "The %s data is not valid: %s", dataset, "; ".join(result.issues)
            )


@job
def validate_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the raw register and the model table against the year and value bounds, and register the results."""
    inputs = InputTables(spark, data_dir)
    inputs.require("certificates")
    # Read with the Parquet files' own schema, because the declared schema would fill absent columns with nulls.
    raw_result, model_result = run_concurrently(
        spark,
        lambda: validate(
            spark.read.parquet(inputs.path("certificates")), CERTIFICATE_SCHEMA
        ),
        lambda: validate(model_rows(spark, data_dir), MODEL_SCHEMA),
    )
    results = {"raw": raw_result, "model": model_result}
    with Workspace(spark, output_dir) as workspace:
        write_validation_reports(workspace, results)
    records = [
        (
            dataset,
            check,
            result.n_rows,
            count,
            count == 0,
            not any(result.violations.values()),
        )
        for dataset, result in results.items()
        for check, count in result.violations.items()
    ]
    schema = "dataset string, check_name string, n_rows bigint, violations bigint, passed boolean, dataset_ok boolean"
    return create_small_df(spark, records, schema)


def write_quality_report(workspace: Workspace, model: DataFrame) -> DataFrame:
    def write_drift() -> None:
        drift_df = compute_drift(model, YEAR, numeric_columns(model)).limit(
            MAX_REPORT_COLUMNS
        )
        workspace.publish_report("quality/drift", drift_df, "quality_report")

    stats_df, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.publish_report(
            "quality/statistics", profile_table(model), "quality_report"
        ),
        write_drift,
    )
    top_missing_df = (
        stats_df.select(NAME, "missing_pct")
        .orderBy(desc("missing_pct"), NAME)
        .limit(MAX_REPORT_COLUMNS)
    )
    workspace.publish_report("quality/missing_values", top_missing_df, "quality_report")
    return stats_df


@job
def quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every column of the model table, and write the statistics, missing value and drift reports."""
    with Workspace(spark, output_dir) as workspace:
        return write_quality_report(
            workspace, load_materialized_model_rows(spark, data_dir)
        )


@job
def raw_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the register's rows, duplicate keys and missing values per column, before any cleaning."""
    df = load_register_rows(spark, data_dir)
    n_rows = col("n_rows")
    # Count distinct keys separately: a combined aggregation would shuffle all the other counters for every key.
    n_distinct_keys = df.select(count_distinct(KEY)).scalar()
    totals_df = df.agg(
        F.count("*").alias("n_rows"), missing_counts(df).alias("missing")
    )
    missing_counts_df = totals_df.select(
        n_rows, explode("missing").alias(NAME, "n_missing")
    )
    return with_rank(
        missing_counts_df, "missing_rank", [desc("n_missing"), NAME]
    ).select(
        NAME,
        "n_missing",
        try_divide(col("n_missing") * 100.0, n_rows).alias("missing_pct"),
        "missing_rank",
        n_rows,
        (n_rows - n_distinct_keys).alias("duplicate_keys"),
    )


@job
def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, dispersion, exact quartiles and mode of each numeric column and the efficiency gap."""
    return describe_numeric_columns(
        load_register_rows(spark, data_dir, EFFICIENCY_GAP),
        [*NUMERIC_COLUMNS, EFFICIENCY_GAP],
    )


@job
def drift_recent_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric columns by the drift in their mean between the last two years and all earlier years."""
    return compute_drift(
        load_register_rows(spark, data_dir, YEAR), YEAR, NUMERIC_COLUMNS
    )
