"""Ingest the publisher's bulk archives into a single typed certificates table."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    regexp_extract,
    split_part,
    when,
)

from hearthstat.functions.certificates import add_derived_columns
from hearthstat.operators.distribution import unpivot_columns
from hearthstat.operators.sizing import create_small_df
from hearthstat.plans import job
from hearthstat.plans.register import load_study_authorities
from hearthstat.schema import AUTHORITY, CERTIFICATE_SCHEMA, YEAR, to_ddl
from hearthstat.sources import csv_files, zips
from hearthstat.sources.csv_records import (
    CSV_FILE_NAME,
    read_csv_records,
    list_extracted_files,
)
from hearthstat.sources.inputs import InputTables
from hearthstat.sources.workspace import StoredTable, Workspace

log = logging.getLogger(__name__)

BY_AUTHORITY, BY_YEAR = MODES = ("la", "year")
CORE_TABLE = "tables/core"
REJECTED_LINES_TABLE = "tables/rejected_lines"
EXTRACTION_RESULTS_TABLE = "tables/unpacking_outcomes"
YEARLY_TABLE = "tables/certificates_by_year"
EXTRACTED_DIR = "unpacked"


@job
def select_archives(
    spark: SparkSession,
    data_dir: str,
    modes: Sequence[str] = MODES,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Select the domestic archives to load, by study authority ('la') or by year ('year').

    Archives are named ``domestic-<code>-<name>.zip`` or ``domestic-<year>.zip``. ``years`` filters the
    yearly archives. Logs a warning for each mode that matches no archives.
    """
    if not modes or not set(modes) <= set(MODES):
        raise ValueError(f"Choose one or more of the modes {MODES}, not {modes!r}.")
    inputs = InputTables(spark, data_dir)
    token = col("token")
    year = col("year")
    mode = col("select_mode")
    domestic_df = (
        inputs.table("archive_listing")
        .where(
            col("archive_name").startswith("domestic-")
            & col("archive_name").endswith(".zip")
        )
        .withColumn("token", split_part("archive_name", lit("-"), lit(2)))
        .withColumn(
            "year", regexp_extract(token, r"\A(\d{1,4})(\.|\z)", 1).try_cast("int")
        )
    )
    domestic_df = load_study_authorities(inputs, AUTHORITY).with_flag(
        domestic_df, "in_study", token
    )
    mode_filters = {
        BY_AUTHORITY: col("in_study"),
        BY_YEAR: (year > 0) & (years is None or year.isin(list(years))),
    }
    candidates_df = unpivot_columns(
        domestic_df,
        domestic_df.columns,
        {name: mode_filters[name] for name in modes},
        "select_mode",
        "fits",
    )
    selected_df = candidates_df.where("fits").select(
        mode,
        "archive_name",
        when(mode == BY_AUTHORITY, token).alias(AUTHORITY),
        when(mode == BY_YEAR, year).alias("archive_year"),
        "size_bytes",
    )
    for name in sorted(set(modes) - set(selected_df.agg(collect_set(mode)).first()[0])):
        log.warning("Mode '%s' selects no archive", name)
    return selected_df


def extract_downloads(workspace: Workspace, downloads_df: DataFrame) -> DataFrame:
    """Extract ``archive_name`` and ``zip_bytes`` rows into the workspace and write each archive's extraction status."""
    extraction_df = zips.unpack(downloads_df, workspace.folder.create(EXTRACTED_DIR))
    results = workspace.write_table(
        EXTRACTION_RESULTS_TABLE,
        extraction_df,
        unusable=count_if(col("status") != zips.OK),
    )
    if results.facts["unusable"]:
        log.warning(
            "%d of %d archives are unusable; see %s",
            results.facts["unusable"],
            results.rows,
            results.path,
        )
    return results.frame


@job
def extract_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each downloaded archive's certificates file into its own folder and return a status per archive.

    Corrupt downloads are reported and leave no partial output. Reruns skip archives that are already extracted.
    """
    with Workspace(spark, output_dir) as workspace:
        results_df = extract_downloads(
            workspace, InputTables(spark, data_dir).table("archive_zips")
        )
    return results_df.drop("header_line", "csv_path")


def _is_loaded() -> Column:
    return col("reason") == csv_files.LOADED


def write_core_table(
    workspace: Workspace,
    lines: DataFrame,
    listing: DataFrame,
    merged_earlier: DataFrame | None = None,
) -> StoredTable:
    """Parse CSV lines into typed certificates and write them, with any previously merged rows, to the core table.

    Lines that cannot be parsed go to the rejected lines table.
    """
    parsed_df = csv_files.with_certificate_columns(
        csv_files.classify_lines(lines, listing)
    )
    if merged_earlier is not None:
        parsed_df = parsed_df.unionByName(
            merged_earlier.withColumn("outcome", lit(csv_files.LOADED)),
            allowMissingColumns=True,
        )
    core_table, rejected_table = workspace.write_divided(
        parsed_df.withColumnRenamed("outcome", "reason").withColumn(
            "line_text", when(~_is_loaded(), col("line_text"))
        ),
        {
            CORE_TABLE: (_is_loaded(), ["archive_name", *CERTIFICATE_SCHEMA]),
            REJECTED_LINES_TABLE: (
                col("reason") != csv_files.EMPTY,
                [*lines.columns, "reason"],
            ),
        },
    )
    if rejected_table.rows:
        log.warning(
            "Set %d lines aside in %s", rejected_table.rows, rejected_table.path
        )
    return core_table


@job
def merge_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the CSV lines of all archives into one typed core table, parsing each archive with its own header."""
    inputs = InputTables(spark, data_dir)
    with Workspace(spark, output_dir) as workspace:
        return write_core_table(
            workspace, inputs.table("archive_lines"), inputs.table("archive_listing")
        ).frame


def load_downloads(workspace: Workspace, downloads_df: DataFrame) -> StoredTable:
    """Extract the downloaded archives and merge their CSV files into the core table."""
    valid_df = extract_downloads(workspace, downloads_df).where(
        col("status") == zips.OK
    )
    return write_core_table(
        workspace,
        read_csv_records(valid_df, workspace.folder.path(EXTRACTED_DIR)),
        valid_df,
    )


def merge_csv_folders(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the files ``<folder>/<name>/certificates.csv``, each under its own header, into a new core table.

    Columns may come in any order and case, and unknown ones are ignored. If there is no such file, a warning says
    so, and any earlier core table stays and is returned.
    """
    files = list_extracted_files(spark, folder)
    with Workspace(spark, output_dir) as workspace:
        if files.rows:
            return write_core_table(
                workspace, read_csv_records(files.frame, folder), files.frame
            ).frame
        log.warning(
            "No subfolder of %s holds a %s; the core table stays as it is",
            folder,
            CSV_FILE_NAME,
        )
        existing_table = workspace.find_table(CORE_TABLE)
    return (
        existing_table.frame
        if existing_table
        else create_small_df(
            spark, [], to_ddl({"archive_name": "string"} | CERTIFICATE_SCHEMA)
        )
    )


@job
def load_downloaded_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run end-to-end ingestion from downloaded zip archives to the typed core table."""
    with Workspace(spark, output_dir) as workspace:
        return load_downloads(
            workspace, InputTables(spark, data_dir).table("archive_zips")
        ).frame


@job
def archive_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each archive's CSV lines by load outcome, along with the loaded lines that have an unparseable number."""
    inputs = InputTables(spark, data_dir)
    outcome = col("outcome")
    classified_df = csv_files.classify_lines(
        inputs.table("archive_lines"), inputs.table("archive_listing")
    )
    return classified_df.groupBy("archive_name").agg(
        count("*").alias("n_lines"),
        count_if(outcome == csv_files.EMPTY).alias("n_empty"),
        count_if(outcome == csv_files.NO_HEADER).alias("n_no_header"),
        count_if(outcome.isin(csv_files.BAD_QUOTE, csv_files.FIELD_COUNT)).alias(
            "n_malformed"
        ),
        count_if(outcome == csv_files.LOADED).alias("n_loaded"),
        count_if(csv_files.has_unparseable_number()).alias("n_bad_number"),
    )


def convert_csv_parts(
    spark: SparkSession, parts_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert a folder of CSV part files, optionally compressed, to a Parquet table partitioned by lodgement year."""
    certificates_df = add_derived_columns(
        csv_files.read_csv_parts(spark, parts_dir), YEAR
    )
    with Workspace(spark, output_dir) as workspace:
        return workspace.write_table(
            YEARLY_TABLE, certificates_df, partition_by=[YEAR]
        ).frame
