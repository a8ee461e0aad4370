"""Deduplication to one version per key, and upserts of new versions into a stored table.

The latest version is selected with an aggregation rather than a window. Each task partially aggregates its own
rows first, so a key with many versions sends only one row per task to the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from hearthstat.operators.joins import join_lookup
from hearthstat.operators.sizing import measure

CHANGE_KIND = "change_kind"
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def get_max_row_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` value for each key, along with any ``extra_aggs``.

    Nulls sort lowest. Ties are broken by comparing the row's columns from left to right, so the
    result does not depend on input order.
    """
    row = struct(*(name for name in df.columns if name != key)).alias("row")
    max_row = F.max(struct(struct(*order_by).alias("order"), row)).alias("_winner")
    grouped_df = df.groupBy(key).agg(max_row, *extra_aggs)
    return grouped_df.select(key, "_winner.row.*", *grouped_df.columns[2:])


def mark_unchanged(df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Prepare a table for its first merge: mark every row 'kept' and add the change-only columns as nulls."""
    return df.unionByName(changes_df.limit(0), allowMissingColumns=True).withColumn(
        CHANGE_KIND, lit(KEPT)
    )


def get_applicable_changes(
    target_df: DataFrame, changes_df: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest change per key by ``version_cols``, unless the target's version is at least as new.

    Target rows store their version, so merges are idempotent and batches can be applied in any order. Only the
    target's keys and versions are read. A change is 'updated' if the original table had its key, else 'inserted'.
    """
    changed_keys = measure(changes_df.select(key).distinct())
    existing_df = join_lookup(
        target_df.select(key, *version_cols, CHANGE_KIND), changed_keys, [key], "semi"
    )
    candidates_df = changes_df.unionByName(existing_df, allowMissingColumns=True)
    change_kind = col(CHANGE_KIND)
    return (
        get_max_row_per_key(
            candidates_df,
            key,
            [*version_cols, change_kind],
            bool_or(change_kind != INSERTED).alias("_was_original"),
        )
        .where(change_kind.isNull())
        .withColumn(
            CHANGE_KIND, when(col("_was_original"), UPDATED).otherwise(INSERTED)
        )
        .drop("_was_original")
    )
