"""Streaming sinks that write to a workspace with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hearthstat.sources.workspace import Workspace

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def append_to_table(
    df: DataFrame, workspace: Workspace, table_name: str, every: str | None
) -> DataFrame:
    """Append a stream to a Parquet table and return the table. The sink's metadata log commits each batch once."""
    path = workspace.folder.path(table_name)
    _run_streaming_query(
        df.writeStream.format("parquet").option("path", path),
        workspace,
        table_name,
        every,
    )
    return workspace.spark.read.schema(df.schema).parquet(path)


def write_aggregate_batches(
    df: DataFrame,
    workspace: Workspace,
    table_name: str,
    every: str | None,
    mode: str,
    write_batch: Callable[[DataFrame], object],
) -> None:
    """Call ``write_batch`` for each micro-batch of an aggregation: all rows in 'complete' mode, else the updated rows.

    The rows are totals, not increments, so replaying a batch after a restart is idempotent.
    """
    _run_streaming_query(
        df.writeStream.outputMode(mode).foreachBatch(
            lambda batch_df, _: write_batch(batch_df)
        ),
        workspace,
        table_name,
        every,
    )


def _get_state_store_config(spark: SparkSession) -> dict[str, str]:
    """Return the default state store settings, excluding any already set on the session."""
    # There is no watermark, so state grows with the feed. RocksDB keeps it off the heap.
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if spark.sparkContext.master.startswith("local"):
        # Each partition opens a state store per micro-batch, so Spark's default of 200 is excessive in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def _run_streaming_query(
    writer: DataStreamWriter, workspace: Workspace, table_name: str, every: str | None
) -> None:
    """Process the available data and return or, if ``every`` is set, trigger at that interval until stopped."""
    writer = writer.option(
        "checkpointLocation", workspace.folder.path(f"checkpoints/{table_name}")
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )

    # A streaming query copies the session config on start, so the overrides can be unset immediately afterwards.
    conf = workspace.spark.conf
    overrides = _get_state_store_config(workspace.spark)
    try:
        for key, value in overrides.items():
            conf.set(key, value)
        query = writer.start()
    finally:
        for key in overrides:
            conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()
