"""Shared helpers for identifying, materializing and filtering document rows.

A documents table has an integer ``doc_id`` and a string ``text``. Ids should be unique, but uniqueness is not
assumed: a document is identified by a composite key of its nullable id and a hash of its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, to_json, xxhash64

from hearthstat.operators.joins import join_lookup
from hearthstat.operators.sizing import SizedFrame, measure
from hearthstat.session import new_checkpoint_folder

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
MIN_ROWS_PER_TASK = 20_000


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def identity() -> Column:
    """Return a non-null join key that matches only rows with the same id and text."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def wrap_rows_in_struct(docs_df: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct next to its ``identity``, avoiding name collisions with temporary columns."""
    return docs_df.select(identity().alias("identity"), struct("*").alias("row"))


def drop_documents(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose ``identity`` is not in ``rejected_df``, preserving all columns."""
    rejected_keys = measure(rejected_df.select("identity").distinct())
    return join_lookup(
        wrap_rows_in_struct(docs_df), rejected_keys, ["identity"], "anti"
    ).select("row.*")


def keep_documents(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Filter ``docs_df`` by the (``identity``, ``kept``) rows in ``decisions_df``, preserving all columns.

    Rows that share an identity are deduplicated to one, which is retained if any of them is marked ``kept``. Only
    dropped or duplicate keys are joined, so the documents are not shuffled as long as those keys can be broadcast.
    """
    summary_df = decisions_df.groupBy("identity").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    dropped_or_duplicate_keys = measure(
        summary_df.where(~col("kept") | (col("rows") > 1)).drop("rows")
    )
    keyed_df = wrap_rows_in_struct(docs_df)
    retained_df = join_lookup(keyed_df, dropped_or_duplicate_keys, ["identity"], "anti")
    duplicate_keys = measure(dropped_or_duplicate_keys.frame.where("kept"))
    if duplicate_keys.rows:
        row_number = F.row_number().over(
            Window.partitionBy("identity").orderBy(to_json("row"))
        )
        duplicates_df = join_lookup(
            keyed_df, duplicate_keys, ["identity"], "semi"
        ).withColumn("place", row_number)
        retained_df = retained_df.unionByName(
            duplicates_df.where("place = 1").drop("place")
        )
    return retained_df.select("row.*")


def checkpoint_and_coalesce(df: DataFrame) -> SizedFrame:
    """Checkpoint a DataFrame of small rows and coalesce it by row count to avoid many tiny downstream tasks."""
    checkpointed = measure(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return SizedFrame(
        checkpointed.frame.coalesce(
            max(parallelism, checkpointed.rows // MIN_ROWS_PER_TASK)
        ),
        checkpointed.rows,
    )


def materialize_to_parquet(df: DataFrame, path: str | None = None) -> SizedFrame:
    """Write large rows as compressed Parquet and read them back. ``path`` defaults to a new checkpoint folder."""
    spark = df.sparkSession
    path = path or new_checkpoint_folder(spark).location
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.parquet(
        path, compression="zstd"
    )
    return SizedFrame(
        spark.read.schema(df.schema).parquet(path), observation.get["rows"]
    )
