"""Streaming jobs that incrementally process the delivery feed.

Each job processes the files not yet checkpointed in its ``output_dir`` and returns its output table. If ``every``
is set to a trigger interval, such as '1 minute', it keeps running instead. ``files_per_batch`` limits the
micro-batch size. No job sets a watermark, because late deliveries must never be dropped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from hearthstat.functions.certificates import (
    below_c_share,
    add_derived_columns,
    mean_co2,
    mean_score,
    n_cert,
    is_plausible,
    violations,
)
from hearthstat.functions.columns import any_of, to_utc_date
from hearthstat.operators.sizing import create_small_df
from hearthstat.operators.versions import get_max_row_per_key
from hearthstat.plans import job
from hearthstat.plans.cleaning import clean
from hearthstat.schema import (
    AGE_BAND,
    AREA,
    AUTHORITY,
    AUTHORITY_LABEL,
    BELOW_C,
    CLEAN_SCHEMA,
    CO2,
    LODGEMENT_DATE,
    DELIVERY_ORDER,
    FUEL,
    EFFICIENCY_GAP,
    HAS_GAS,
    KEY,
    SCORE,
    TENURE,
    YEAR,
)
from hearthstat.sources.inputs import InputTables
from hearthstat.sources.keyed import KeyedTable
from hearthstat.sources.workspace import Workspace
from hearthstat.streaming.repeats import deduplicate_stream
from hearthstat.streaming.sinks import append_to_table, write_aggregate_batches

FEED_TABLE = "certificate_feed"
FILES_PER_BATCH = 1_000

CLEAN_DELIVERIES_TABLE = "tables/clean_deliveries"
LATEST_DELIVERIES_TABLE = "tables/latest_deliveries"
YEARLY_TRENDS_TABLE = "tables/delivered_yearly_trends"
DAILY_VIOLATIONS_TABLE = "tables/daily_violations"

_VIOLATION_COUNT_COLUMNS = {
    YEAR: "bad_year",
    SCORE: "bad_efficiency",
    CO2: "bad_co2",
    AREA: "bad_floor_area",
}


@job
def stream_clean_certificates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Clean deliveries with the batch job's rules, append them to a table and return its main columns."""
    inputs = InputTables(spark, data_dir)
    cleaned_df = clean(inputs.stream(FEED_TABLE, files_per_batch), inputs).select(
        *DELIVERY_ORDER, *CLEAN_SCHEMA
    )
    return append_to_table(
        cleaned_df, Workspace(spark, output_dir), CLEAN_DELIVERIES_TABLE, every
    ).select(
        "delivery_id",
        KEY,
        AUTHORITY,
        AUTHORITY_LABEL,
        LODGEMENT_DATE,
        SCORE,
        CO2,
        AREA,
        FUEL,
        TENURE,
        AGE_BAND,
        EFFICIENCY_GAP,
        HAS_GAS,
        BELOW_C,
    )


@job
def stream_latest_certificates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each certificate's latest delivery, first receipt time and delivery count into a table."""
    feed_df = InputTables(spark, data_dir).stream(FEED_TABLE, files_per_batch)
    deliveries_df = feed_df.select(
        KEY, "delivery_id", "received_at", AUTHORITY, LODGEMENT_DATE, SCORE, AREA
    )
    history_aggs = F.min("received_at").alias("first_received_at"), count("*").alias(
        "n_deliveries"
    )
    latest_df = get_max_row_per_key(
        deduplicate_stream(deliveries_df, "delivery_id"),
        KEY,
        DELIVERY_ORDER,
        *history_aggs,
    )

    workspace = Workspace(spark, output_dir)
    table = KeyedTable(workspace, LATEST_DELIVERIES_TABLE, KEY)
    write_aggregate_batches(
        latest_df, workspace, LATEST_DELIVERIES_TABLE, every, "update", table.put
    )
    return (
        table.read() if table.exists() else create_small_df(spark, [], latest_df.schema)
    )


def _write_summary_stream(
    summary_df: DataFrame, workspace: Workspace, table_name: str, every: str | None
) -> DataFrame:
    write_aggregate_batches(
        summary_df,
        workspace,
        table_name,
        every,
        "complete",
        partial(workspace.write_table, table_name),
    )
    table = workspace.find_table(table_name)
    return (
        table.frame
        if table
        else create_small_df(workspace.spark, [], summary_df.schema)
    )


@job
def stream_yearly_trends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain yearly score and CO2 aggregates over the deliveries, deduplicated by delivery ID."""
    feed_df = InputTables(spark, data_dir).stream(FEED_TABLE, files_per_batch)
    valid_df = add_derived_columns(
        feed_df.where(is_plausible(SCORE, CO2)), YEAR, BELOW_C
    ).dropna(subset=YEAR)
    deliveries_df = deduplicate_stream(
        valid_df.select("delivery_id", YEAR, SCORE, CO2, BELOW_C), "delivery_id"
    )
    trends_df = deliveries_df.groupBy(YEAR).agg(
        n_cert(), mean_score(), mean_co2(), below_c_share()
    )
    return _write_summary_stream(
        trends_df, Workspace(spark, output_dir), YEARLY_TRENDS_TABLE, every
    )


@job
def stream_validation_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain counts of incoming rows that violate each validation rule, per UTC day of receipt."""
    feed_df = add_derived_columns(
        InputTables(spark, data_dir).stream(FEED_TABLE, files_per_batch), YEAR
    )
    violation_exprs = violations()
    daily_counts_df = feed_df.groupBy(
        to_utc_date("received_at").alias("received_day")
    ).agg(
        count("*").alias("n_rows"),
        *(
            count_if(expr).alias(_VIOLATION_COUNT_COLUMNS[name])
            for name, expr in violation_exprs.items()
        ),
        count_if(any_of(violation_exprs.values())).alias("n_bad"),
    )
    report_df = daily_counts_df.withColumn("ok", col("n_bad") == 0)
    return _write_summary_stream(
        report_df, Workspace(spark, output_dir), DAILY_VIOLATIONS_TABLE, every
    )
