"""The end-to-end report pipeline: nine stages, each reading the persisted output of upstream stages."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthstat.operators.sizing import create_small_df
from hearthstat.plans import job
from hearthstat.plans.archives import CORE_TABLE, write_core_table
from hearthstat.plans.cleaning import CLEAN_TABLE, write_clean_table
from hearthstat.plans.effects import write_panel_report
from hearthstat.plans.exploration import write_exploratory_report
from hearthstat.plans.model_table import write_model_table
from hearthstat.plans.quality import (
    validate,
    write_quality_report,
    write_validation_reports,
)
from hearthstat.plans.register import MODEL_TABLE
from hearthstat.plans.training import rank_all_models
from hearthstat.plans.views import write_manifest
from hearthstat.schema import MODEL_SCHEMA
from hearthstat.session import run_concurrently
from hearthstat.sources.inputs import InputTables
from hearthstat.sources.workspace import Workspace

log = logging.getLogger(__name__)

_RAW_TABLES = ("certificates", "archive_lines", "archive_listing")
_LOOKUP_TABLES = ("authorities", "fuel_labels", "tenure_labels", "age_labels")

RowCounts = tuple[int, int | None]


def _run_stage_if_stale(
    workspace: Workspace, stage: str, source: str, run_stage: Callable[[], RowCounts]
) -> RowCounts:
    """Run the stage unless its completion marker shows that it has already processed the same ``source``.

    The marker is written last, so an interrupted stage is rerun and its registry entries replace those
    from the earlier attempt.
    """
    marker_path = f"stages/{stage}.json"
    previous_run = (
        workspace.read_json(marker_path)
        if workspace.folder.exists(marker_path)
        else {"source": None, "run": 0}
    )
    if previous_run["source"] == source:
        log.info("Stage %s is up to date", stage)
        return previous_run["rows_in"], previous_run["rows_out"]
    rows_in, rows_out = run_stage()
    current_run = {
        "source": source,
        "run": previous_run["run"] + 1,
        "rows_in": rows_in,
        "rows_out": rows_out,
    }
    workspace.append_to_registry(f"{stage}-{current_run['run']:06d}")
    workspace.folder.write(marker_path, json.dumps(current_run).encode())
    log.info("Stage %s is done; it read %d rows", stage, rows_in)
    return rows_in, rows_out


def _run_merge_stage(workspace: Workspace, inputs: InputTables) -> RowCounts:
    def run_stage() -> RowCounts:
        certificates_df, lines_df, listing_df = map(inputs.table, _RAW_TABLES)
        write_core = partial(
            write_core_table,
            workspace,
            lines_df,
            listing_df,
            merged_earlier=certificates_df,
        )
        core_table, *input_counts = run_concurrently(
            inputs.spark, write_core, certificates_df.count, lines_df.count
        )
        workspace.register(
            "dataset", core_table.path, None, stage="merge", rows=core_table.rows
        )
        return sum(input_counts), core_table.rows

    return _run_stage_if_stale(
        workspace, "merge", inputs.fingerprint(*_RAW_TABLES), run_stage
    )


def _run_clean_stage(workspace: Workspace, inputs: InputTables) -> RowCounts:
    core_table = workspace.read_table(CORE_TABLE)

    def run_stage() -> RowCounts:
        clean_table = write_clean_table(workspace, core_table.frame, inputs)
        workspace.register(
            "dataset", clean_table.path, None, stage="clean", rows=clean_table.rows
        )
        return core_table.rows, clean_table.rows

    return _run_stage_if_stale(
        workspace,
        "clean",
        f"{workspace.relative(core_table.path)} {inputs.fingerprint(*_LOOKUP_TABLES)}",
        run_stage,
    )


def _run_features_stage(workspace: Workspace, _: InputTables) -> RowCounts:
    clean_table = workspace.read_table(CLEAN_TABLE)

    def run_stage() -> RowCounts:
        return clean_table.rows, write_model_table(workspace, clean_table.frame).rows

    return _run_stage_if_stale(
        workspace, "features", workspace.relative(clean_table.path), run_stage
    )


def _run_report_stage(workspace: Workspace, stage: str) -> RowCounts:
    model_table = workspace.read_table(MODEL_TABLE)

    def run_stage() -> RowCounts:
        _REPORT_STAGES[stage](workspace, model_table.frame)
        return model_table.rows, None

    return _run_stage_if_stale(
        workspace, stage, workspace.relative(model_table.path), run_stage
    )


_TABLE_STAGES = {
    "merge": _run_merge_stage,
    "clean": _run_clean_stage,
    "features": _run_features_stage,
}
_REPORT_STAGES = {
    "eda": write_exploratory_report,
    "fe": write_panel_report,
    "train": rank_all_models,
    "quality": write_quality_report,
    "validate": lambda workspace, model_df: write_validation_reports(
        workspace, {"model": validate(model_df, MODEL_SCHEMA)}
    ),
    "manifest": write_manifest,
}
STAGES = (*_TABLE_STAGES, *_REPORT_STAGES)


@job
def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    only: Collection[str] = STAGES,
) -> DataFrame:
    """Run the pipeline from raw files to models and manifest, or ``only`` some stages. Returns one row per stage.

    Three stages build the core, clean and model tables sequentially; the six report stages then run
    concurrently on the model table. When ``output_dir`` is reused, stages with unchanged input are skipped,
    so an interrupted run resumes where it left off.
    """
    if unknown := sorted(set(only) - set(STAGES)):
        raise ValueError(f"Unknown stages {unknown}; choose from {STAGES}.")
    inputs = InputTables(spark, data_dir)
    location = Workspace(spark, output_dir).folder.location
    counts_by_stage = {
        name: run_stage(Workspace(spark, location), inputs)
        for name, run_stage in _TABLE_STAGES.items()
        if name in only
    }
    report_tasks = {
        name: partial(_run_report_stage, Workspace(spark, location), name)
        for name in _REPORT_STAGES
        if name in only
    }
    counts_by_stage |= zip(
        report_tasks, run_concurrently(spark, *report_tasks.values())
    )
    records = [
        (name, STAGES.index(name) + 1, *row_counts, "done")
        for name, row_counts in counts_by_stage.items()
    ]
    return create_small_df(
        spark,
        records,
        "stage string, stage_order int, rows_in bigint, rows_out bigint, status string",
    )
