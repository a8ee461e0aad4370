"""Exact-size random samples and splits that do not depend on row order or file layout.

Rows are ordered by a seeded hash of their content, so a retried task selects the same rows as the failed
attempt. No global sort is needed: a first pass counts the rows in each hash bucket to get the bucket's offset
in the ordering, and a second pass sorts only the buckets that contain a selected position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log1p,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
)

from hearthstat.functions.columns import any_of, row_hash
from hearthstat.operators.distribution import unpivot_columns
from hearthstat.operators.joins import is_broadcastable, join_null_safe
from hearthstat.operators.running import running_totals
from hearthstat.operators.sizing import SizedFrame, measure
from hearthstat.session import ROWS_PER_TASK

NUM_BUCKETS = 1 << 16
# A sample is drawn as this many contiguous runs, so it touches about as many extra buckets (0.2% of the total).
NUM_RUNS = 128

# Columns describing a range of positions (a bucket or one row's duplicates): offset, length and stratum row count.
_BEFORE = "_before"
_LENGTH = "_length"
_TOTAL = "stratum_rows"


def _count_copies(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(count("*").alias(_LENGTH))


def _with_unit_count(rows: DataFrame) -> DataFrame:
    return rows.withColumn(_LENGTH, lit(1))


def _with_random_key(rows: DataFrame, hash_cols: Sequence[str], seed: int) -> DataFrame:
    random_key = row_hash(hash_cols, seed)
    return rows.withColumns(
        {"_bucket": pmod(random_key, lit(NUM_BUCKETS)), "_ticket": random_key}
    )


class _RandomOrdering:
    """An ordering of rows by their random key. Each stratum is ordered independently, by class first."""

    def __init__(
        self,
        keyed_df: DataFrame,
        strata: Sequence[str] = (),
        classes: Sequence[str] = (),
        distinct: bool = False,
    ):
        self._rows = keyed_df
        self._bucket = ["_bucket", *strata, *classes]
        self._count = _with_unit_count if distinct else _count_copies
        bucket_sizes = measure(_count_copies(keyed_df.select(*self._bucket)))
        length = col(_LENGTH)
        ranges_df = running_totals(
            bucket_sizes, {"rows": length}, [*classes, "_bucket"], strata
        ).select(
            *self._bucket,
            length,
            (col("running_rows") - length).alias(_BEFORE),
            col("total_rows").alias(_TOTAL),
        )
        class_window = Window.partitionBy(*strata, *classes)
        class_range = F.min(_BEFORE).over(class_window), F.sum(length).over(
            class_window
        )
        class_offset, class_size = class_range if classes else (lit(0), col(_TOTAL))
        self._buckets = SizedFrame(
            ranges_df.withColumns(
                {"_class_before": class_offset, "_class_rows": class_size}
            ),
            bucket_sizes.rows,
        )

    def with_columns(self, columns: dict[str, Column]) -> _RandomOrdering:
        """Add columns derived from each bucket's stratum and class."""
        self._buckets = SizedFrame(
            self._buckets.frame.withColumns(columns), self._buckets.rows
        )
        return self

    def where(self, condition: Column) -> DataFrame:
        """Return the distinct rows whose position range satisfies ``condition``.

        The condition must hold for a bucket's range whenever it holds for any part of that range.
        Duplicates are counted before the shuffle, so a heavily duplicated row does not cause skew.
        """
        buckets = SizedFrame(
            self._buckets.frame.where(condition).drop(_LENGTH), self._buckets.rows
        )
        buckets = buckets if is_broadcastable(buckets) else measure(buckets.frame)
        if is_broadcastable(buckets):
            candidates_df = self._count(
                join_null_safe(self._rows, broadcast(buckets.frame), self._bucket)
            )
        else:
            candidates_df = join_null_safe(
                self._count(self._rows), buckets.frame, self._bucket
            )
        bucket_window = Window.partitionBy(*self._bucket).orderBy(
            "_ticket", *self._rows.columns
        )
        offset_in_bucket = F.sum(_LENGTH).over(
            bucket_window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(_LENGTH)
        return candidates_df.withColumn(_BEFORE, col(_BEFORE) + offset_in_bucket).where(
            condition
        )


def _systematic_sample_count(
    size: Column,
    seed: int,
    strata: Sequence[str] = (),
    offset_col: str = _BEFORE,
    length_col: str = _LENGTH,
) -> Column:
    """Count how many of ``size`` evenly spaced positions, from a random start, fall within a range.

    Every row has the same selection probability, and each class gets its proportional share to within one row.
    """
    total = col(_TOTAL)
    start = pmod(row_hash([*strata, _TOTAL], seed), total)

    def count_sampled_before(position: Column) -> Column:
        return call_function(
            "div", position.cast("decimal(18, 0)") * least(size, total) + start, total
        )

    return count_sampled_before(
        col(offset_col) + col(length_col)
    ) - count_sampled_before(col(offset_col))


def _block_sample_count(quota_col: str, seed: int, keys: Sequence[str]) -> Column:
    """Count how many of a class's quota of positions, laid out in evenly spaced runs, fall within a range.

    The runs wrap around the class from a random start, so every row has the same selection probability. Adjacent
    rows in the ordering are independent, except for duplicates, which tend to be sampled together.
    """
    class_size = col("_class_rows")
    start = (
        col(_BEFORE)
        - col("_class_before")
        + pmod(row_hash([*keys, "_class_rows"], seed + 1), class_size)
    )

    def count_sampled_before(position: Column) -> Column:
        def count_through_run(run: Column) -> Column:
            skipped = call_function(
                "div", run * (class_size - col(quota_col)), lit(NUM_RUNS)
            )
            return least(
                position - skipped,
                call_function("div", (run + 1) * col(quota_col), lit(NUM_RUNS)),
            )

        # Rounding shifts the start of a run by less than two rows, so one of these runs contains the position.
        first_run, last_run = (
            call_function("div", (position + slack) * NUM_RUNS, class_size)
            for slack in (0, 2)
        )
        return array_max(transform(sequence(first_run, last_run), count_through_run))

    return count_sampled_before(start + col(_LENGTH)) - count_sampled_before(start)


def _explode_copies(counts_df: DataFrame, copies: str) -> DataFrame:
    return (
        counts_df.where(col(copies) > 0)
        .withColumn(copies, explode(sequence(lit(1), copies)))
        .drop(copies)
    )


def samples(
    rows: DataFrame,
    sizes: Sequence[int],
    seed: int,
    strata: Sequence[str] = (),
    classes: Sequence[str] = (),
) -> DataFrame:
    """For each size, sample that many rows per stratum (or all, if it has fewer), preserving class proportions.

    Adds ``sample_size`` and ``stratum_rows``. Duplicate rows are sampled individually, without replacement.
    """
    quotas = {
        f"_quota_{size}": _systematic_sample_count(
            lit(size), seed, strata, "_class_before", "_class_rows"
        )
        for size in sizes
    }
    sample_counts = {
        size: _block_sample_count(f"_quota_{size}", seed, [*strata, *classes])
        for size in sizes
    }
    ordering = _RandomOrdering(
        _with_random_key(rows, rows.columns, seed), strata, classes
    ).with_columns(quotas)
    sampled_df = ordering.where(any_of(n > 0 for n in sample_counts.values()))
    return _explode_copies(
        unpivot_columns(
            sampled_df, [*rows.columns, _TOTAL], sample_counts, "sample_size", "_copies"
        ),
        "_copies",
    )


def samples_by_key(
    rows: DataFrame,
    key: str,
    sizes: Sequence[int],
    seed: int,
    strata: Sequence[str] = (),
) -> DataFrame:
    """Like ``samples``, but for rows with a unique key. Shuffles little more than the sample itself.

    Without duplicates, a prefix of the ordering is a uniform sample. Buckets are log-scaled, so the one
    in which a sample ends holds about 4% of the sample, regardless of the input size.
    """
    random_key = shiftrightunsigned(row_hash([key], seed), 1)
    keyed_df = rows.withColumns(
        {"_bucket": floor(log1p(random_key) * 25), "_ticket": random_key}
    )
    prefix_df = _RandomOrdering(keyed_df, strata, distinct=True).where(
        col(_BEFORE) < max(sizes)
    )
    exploded_df = prefix_df.withColumn("sample_size", explode(lit(list(sizes))))
    return exploded_df.where(col(_BEFORE) < col("sample_size")).select(
        *rows.columns, _TOTAL, "sample_size"
    )


def split_stratified(rows: DataFrame, label: str, one_in: int, seed: int) -> DataFrame:
    """Add a train/test ``subset`` column with exactly ceil(n / one_in) test rows, stratified by ``label``."""
    spark = rows.sparkSession
    ordering = _RandomOrdering(
        _with_random_key(rows, rows.columns, seed), classes=[label]
    )
    length = col(_LENGTH)
    chunk_start = col("_first")
    chunk_size = ROWS_PER_TASK.of(spark)
    # Split heavily duplicated rows into chunks so that exploding them is distributed across tasks.
    chunks_df = (
        ordering.where(length > chunk_size)
        .withColumn("_first", explode(sequence(lit(0), length - 1, lit(chunk_size))))
        .withColumns(
            {
                _BEFORE: col(_BEFORE) + chunk_start,
                _LENGTH: least(length - chunk_start, lit(chunk_size)),
            }
        )
        .repartition(spark.sparkContext.defaultParallelism, _BEFORE)
    )
    ranges_df = (
        ordering.where(lit(True))
        .where(length <= chunk_size)
        .unionByName(chunks_df.drop("_first"))
    )
    test_counts_df = ranges_df.withColumn(
        "_test", _systematic_sample_count(ceil(col(_TOTAL) / one_in), seed)
    )
    subset_counts = {"test": col("_test"), "train": length - col("_test")}
    return _explode_copies(
        unpivot_columns(
            test_counts_df, rows.columns, subset_counts, "subset", "_copies"
        ),
        "_copies",
    )


def _subset_label(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")


def split_groups_exactly(
    rows: DataFrame, group_col: str, one_in: int, seed: int
) -> DataFrame:
    """Add a ``subset`` column, assigning exactly one in ``one_in`` groups (at least one) entirely to 'test'.

    Rows with a null group go to 'train'. Only the last test group is collected, and each row compares its own
    sort key with that group's, which avoids a join that a large group could skew.
    """
    groups = measure(rows.select(group_col).dropna().distinct())
    if not groups.rows:
        return rows.withColumn("subset", lit("train"))
    n_test = max(1, groups.rows // one_in)
    sort_cols = ["_bucket", "_ticket", group_col]
    contains_cutoff = (col(_BEFORE) < n_test) & (col(_BEFORE) + col(_LENGTH) >= n_test)
    cutoff_row = (
        _RandomOrdering(
            _with_random_key(groups.frame, [group_col], seed), distinct=True
        )
        .where(contains_cutoff)
        .first()
    )
    is_test = col(group_col).isNotNull() & (
        struct(*sort_cols) <= struct(*(lit(cutoff_row[c]).alias(c) for c in sort_cols))
    )
    return _with_random_key(rows, [group_col], seed).select(
        *rows.columns, _subset_label(is_test).alias("subset")
    )


def split_groups_by_hash(
    rows: DataFrame, group_col: str, one_in: int, seed: int
) -> DataFrame:
    """Add a ``subset`` column, assigning about one in ``one_in`` groups entirely to 'test'.

    Rows with a null group go to 'train'. No shuffle is needed, and assignments are stable as the table grows.
    """
    in_test_bucket = pmod(row_hash([group_col], seed), lit(one_in)) == 0
    return rows.withColumn(
        "subset", _subset_label(col(group_col).isNotNull() & in_test_bucket)
    )


def assign_random_folds(rows: DataFrame, n_folds: int, seed: int) -> DataFrame:
    """Assign rows to folds round-robin in random order, returning the count ``n`` per distinct row and fold (``hand``).

    Fold sizes differ by at most 1. Only counts are assigned, so duplicate rows are never expanded.
    """
    counts_df = rows.groupBy(*rows.columns).agg(count("*").alias("n"))
    hashed_counts = measure(
        counts_df.withColumn("_order", row_hash(rows.columns, seed))
    )
    cumulative_df = running_totals(
        hashed_counts, {"n": col("n")}, ["_order", *rows.columns]
    )
    n, fold_offset = col("n"), col("_turn")
    return cumulative_df.withColumn(
        "_turn", explode(sequence(lit(0), least(n, lit(n_folds)) - 1))
    ).select(
        *rows.columns,
        ((col("running_n") - n + fold_offset) % n_folds).cast("int").alias("hand"),
        ceil((n - fold_offset) / n_folds).alias("n"),
    )
