"""Joins that handle key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    desc,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    xxhash64,
)

from hearthstat.functions.columns import all_of, array_literal, holds
from hearthstat.operators.sizing import SizedFrame, materialize, measure
from hearthstat.session import MAX_BROADCAST_ROWS, MAX_INLINED_ROWS, ROWS_PER_TASK

MAX_HOT_KEYS = 10_000
# Number of 64-bit words and keys per Bloom filter block. The false positive rate is about 1 in 250.
_FILTER_WORDS, _FILTER_KEYS = 4, 16


class LookupTable:
    """A table with string keys in its first column and, optionally, one string value per key in its second.

    A small table is inlined as literals, which enables Parquet data skipping and saves later passes from reading
    or broadcasting it again. A large table is joined, with skew handling for batch DataFrames.
    """

    def __init__(self, table: DataFrame):
        limit = MAX_INLINED_ROWS.of(table.sparkSession)
        entries = table.take(limit + 1)
        self._table = table
        self._constants = (
            {entry[0]: entry[-1] for entry in entries}
            if len(entries) <= limit
            else None
        )

    def with_flag(self, rows: DataFrame, name: str, key: Column) -> DataFrame:
        """Add a column that is true if the key is in the table, and false or null otherwise."""
        if self._constants is not None:
            return rows.withColumn(name, key.isin(list(self._constants)))
        return self._join(
            rows, name, key, self._table.select(self._table[0], lit(True)).distinct()
        )

    def with_text(self, rows: DataFrame, name: str, key: Column) -> DataFrame:
        """Add a column with the key's value, or null if the key is not in the table."""
        if self._constants is None:
            return self._join(rows, name, key, self._table)
        keys, values = (
            array_literal(items, "string")
            for items in (self._constants, self._constants.values())
        )
        return rows.withColumn(name, try_element_at(map_from_arrays(keys, values), key))

    @staticmethod
    def _join(
        rows: DataFrame, name: str, key: Column, mapping_df: DataFrame
    ) -> DataFrame:
        keyed_df = rows.withColumn("_listed", key).drop(name)
        lookup = measure(mapping_df.toDF("_listed", name))
        if rows.isStreaming:
            return keyed_df.join(broadcast_if_small(lookup), "_listed", "left").drop(
                "_listed"
            )
        return join_lookup(keyed_df, lookup, ["_listed"]).drop("_listed")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal, as ``groupBy`` does."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def is_broadcastable(table: SizedFrame) -> bool:
    return table.rows <= MAX_BROADCAST_ROWS.of(table.frame.sparkSession)


def broadcast_if_small(table: SizedFrame) -> DataFrame:
    return broadcast(table.frame) if is_broadcastable(table) else table.frame


def join_lookup(
    rows: DataFrame, lookup: SizedFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed rows to a lookup table with one row per key. ``how`` is left, inner, semi or anti.

    A small lookup is broadcast. For a large one, only the entries for hot keys are broadcast, so rows
    with those keys avoid the shuffle and the remaining rows are partitioned evenly.
    """
    keys = list(keys)
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup.frame), keys, how)

    sort_merge_df = lookup.frame.hint("merge")
    hot_keys = _estimate_hot_keys(rows, keys)
    if not hot_keys.rows:
        return rows.join(sort_merge_df, keys, how)
    hot_keys_df = broadcast(hot_keys.frame)
    hot_lookup_df = broadcast(lookup.frame.join(hot_keys_df, keys, "semi"))
    hot_df = join_null_safe(rows, hot_keys_df, keys, "semi").join(
        hot_lookup_df, keys, how
    )
    cold_df = join_null_safe(rows, hot_keys_df, keys, "anti").join(
        sort_merge_df, keys, how
    )
    return hot_df.unionByName(cold_df)


def anti_join(rows: DataFrame, excluded_keys: SizedFrame, key: str) -> DataFrame:
    """Anti join wide rows that are cheap to scan twice. The join key must have the same type on both sides.

    A large set of distinct keys is broadcast as a Bloom filter of bounded size. Rows that the filter rules out
    avoid the shuffle; only possible matches are shuffled for an exact comparison with the keys.
    """
    if is_broadcastable(excluded_keys):
        return join_lookup(rows, excluded_keys, [key], "anti")
    n_blocks = max(
        1,
        min(
            excluded_keys.rows // _FILTER_KEYS, MAX_BROADCAST_ROWS.of(rows.sparkSession)
        ),
    )
    block_id = pmod(xxhash64(key, lit(-1)), lit(n_blocks))
    masks = {
        f"_word_{word}": call_function(
            "shiftleft", lit(1).cast("long"), F.hash(key, lit(word)).bitwiseAND(63)
        )
        for word in range(_FILTER_WORDS)
    }
    bloom_df = excluded_keys.frame.groupBy(block_id.alias("_slot")).agg(
        *(bit_or(mask).alias(word) for word, mask in masks.items())
    )
    probe_df = rows.withColumn("_slot", block_id).join(
        broadcast(materialize(bloom_df)), "_slot", "left"
    )
    might_match = holds(
        all_of(col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    false_positives_df = join_lookup(
        probe_df.where(might_match).select(*rows.columns), excluded_keys, [key], "anti"
    )
    return (
        probe_df.where(~might_match)
        .select(*rows.columns)
        .unionByName(false_positives_df)
    )


def _estimate_hot_keys(rows: DataFrame, keys: Sequence[str]) -> SizedFrame:
    """Estimate which keys exceed a tenth of a task's rows. Errors affect only the join strategy, not the result."""
    rows_per_task = ROWS_PER_TASK.of(rows.sparkSession)
    fraction = min(1.0, 1_000 / rows_per_task)
    key_counts_df = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("_rows"))
    )
    hot_keys_df = key_counts_df.where(col("_rows") > fraction * rows_per_task / 10)
    return measure(
        hot_keys_df.orderBy(desc("_rows"), *keys).limit(MAX_HOT_KEYS).drop("_rows")
    )


def fill_missing_groups(
    expected: DataFrame,
    found: DataFrame,
    keys: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Return one row per expected group. Groups missing from ``found`` get 0 in ``count_cols`` and null elsewhere."""
    # A plain join would make Spark add a null check on the keys of every input row, evaluating them twice.
    return join_null_safe(expected, found, keys, "left").fillna(0, list(count_cols))
