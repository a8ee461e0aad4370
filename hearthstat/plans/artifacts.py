"""Register output artifacts and read the registry history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from hearthstat.operators.digest import content_digest
from hearthstat.operators.sizing import collect_bounded, create_small_df
from hearthstat.plans import job
from hearthstat.plans.register import load_register_rows
from hearthstat.schema import CERTIFICATE_SCHEMA, YEAR
from hearthstat.sources.inputs import InputTables
from hearthstat.sources.registry import history
from hearthstat.sources.workspace import Workspace

DATASETS = "certificates"


@job
def register_artifacts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the certificates as one dataset per lodgement year and register each with its content digest.

    An entry's path is the dataset's stable logical name. The folder for this version is stored in its metadata.
    """
    partition_col = coalesce(col(YEAR).cast("string"), lit("unknown")).alias("dataset")
    certificates_df = load_register_rows(spark, data_dir, YEAR).select(
        *CERTIFICATE_SCHEMA, partition_col
    )
    records = []
    with Workspace(spark, output_dir) as workspace:
        table = workspace.write_table(
            DATASETS, certificates_df, partition_by=["dataset"]
        )
        digests_df = table.frame.groupBy("dataset").agg(
            count("*"), content_digest(list(CERTIFICATE_SCHEMA))
        )
        for dataset, n_rows, digest in sorted(collect_bounded(digests_df)):
            path, folder = (
                f"{DATASETS}/{dataset}",
                f"{workspace.relative(table.path)}/dataset={dataset}",
            )
            workspace.register("dataset", path, digest, rows=n_rows, folder=folder)
            records.append((path, "dataset", n_rows, digest))
    return create_small_df(
        spark, records, "path string, kind string, n_rows bigint, digest string"
    )


@job
def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the artifact log's JSON lines into a typed history table, numbered newest first."""
    return history(InputTables(spark, data_dir).table("artifact_log"))
