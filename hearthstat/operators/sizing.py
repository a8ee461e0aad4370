"""Helpers for checking a DataFrame's size before broadcasting it, collecting it or processing it in one task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthstat.session import get_checkpoint_dir

MAX_COLLECTED_ROWS = 200_000


class TooLargeError(ValueError):
    """Raised when a summary that must fit in a single process is too large."""


class SizedFrame(NamedTuple):
    """A DataFrame that is cheap to re-read, with an upper bound on its row count."""

    frame: DataFrame
    rows: int


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and checkpoint it to the shared directory, so it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def measure(rows: DataFrame) -> SizedFrame:
    """Checkpoint the DataFrame and count its rows in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(rows.observe(observation, count("*").alias("rows")))
    return SizedFrame(checkpointed_df, observation.get["rows"])


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan only if it has fewer partitions than cores. Use before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def collect_bounded(summary: DataFrame, limit: int = MAX_COLLECTED_ROWS) -> list[Row]:
    """Collect all rows of a summary, raising ``TooLargeError`` rather than truncating if it exceeds ``limit``."""
    rows = summary.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLargeError(
            f"Expected at most {limit:,} rows of ({', '.join(summary.columns)})."
        )
    return rows


def create_small_df(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark reads it without Python workers. NaN is converted to null."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema.toNullable())
    columns = list(zip(*records)) or [()] * len(arrow_schema)
    arrays = [
        pa.array(values, field.type, from_pandas=True)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return spark.createDataFrame(pa.Table.from_arrays(arrays, schema=arrow_schema))
