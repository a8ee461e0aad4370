"""Pearson correlations over pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    signum,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hearthstat.functions.columns import is_finite
from hearthstat.operators.sizing import create_small_df
from hearthstat.session import distribute_package

# Correlations above this in absolute value are treated as perfect; the difference is floating-point error.
_PERFECT_CORRELATION_THRESHOLD = 1 - 1e-12
_COLUMN_STATS_TYPE = pa.struct(
    dict.fromkeys(("mean", "squares", "low", "high"), pa.float64())
)
_MOMENTS_SCHEMA = pa.schema(
    {
        "var_a": pa.string(),
        "var_b": pa.string(),
        "n": pa.int64(),
        "a": _COLUMN_STATS_TYPE,
        "b": _COLUMN_STATS_TYPE,
        "products": pa.float64(),
    }
)


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return one row per column pair: var_a, var_b, n_pairs (the number of rows where both are finite) and r.

    ``r`` is null if either column is constant. Each batch of rows is reduced to its moments, which Spark then
    combines. Dozens of ``corr`` aggregates would be too wide for Spark's code generation, and several times slower.
    """
    spark = df.sparkSession
    distribute_package(spark)
    values_df = df.select(
        *(
            col(name).cast("double")
            for name in sorted({name for pair in pairs for name in pair})
        )
    )
    moments_df = values_df.mapInArrow(
        partial(_compute_moments, pairs), from_arrow_schema(_MOMENTS_SCHEMA)
    )
    all_pairs_df = moments_df.unionByName(
        create_small_df(spark, pairs, "var_a string, var_b string"),
        allowMissingColumns=True,
    )

    def pool_comoment(within_batch_col: str, left: str, right: str) -> Column:
        n = col("n")
        x = col(f"{left}.mean")
        y = col(f"{right}.mean")
        return F.sum(within_batch_col) + (
            F.sum(n * x * y) - F.sum(n * x) * (F.sum(n * y) / F.sum(n))
        )

    both_vary = (F.min("a.low") < F.max("a.high")) & (F.min("b.low") < F.max("b.high"))
    denominator = sqrt(pool_comoment("a.squares", "a", "a")) * sqrt(
        pool_comoment("b.squares", "b", "b")
    )
    pooled_df = all_pairs_df.groupBy("var_a", "var_b").agg(
        coalesce(F.sum("n"), lit(0)).alias("n_pairs"),
        when(
            both_vary, try_divide(pool_comoment("products", "a", "b"), denominator)
        ).alias("r"),
    )
    return pooled_df.withColumn("r", _round_near_perfect(col("r")))


def correlation(a: str, b: str) -> Column:
    """Return a struct of ``n_pairs`` and ``r`` for a single column pair, using only built-in aggregates."""
    x, y = (
        when(is_finite(a) & is_finite(b), col(name).cast("double")) for name in (a, b)
    )
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
    return struct(count(x).alias("n_pairs"), _round_near_perfect(r).alias("r"))


def _round_near_perfect(r: Column) -> Column:
    return when(F.abs(r) > _PERFECT_CORRELATION_THRESHOLD, signum(r)).otherwise(r)


def _compute_moments(
    pairs: Sequence[tuple[str, str]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        finite_masks = {name: np.isfinite(column) for name, column in values.items()}
        moments = []
        for a, b in pairs:
            both_finite = finite_masks[a] & finite_masks[b]
            if both_finite.any():
                (x, stats_a), (y, stats_b) = _centred(values[a][both_finite]), _centred(
                    values[b][both_finite]
                )
                moments.append(
                    {
                        "var_a": a,
                        "var_b": b,
                        "n": len(x),
                        "a": stats_a,
                        "b": stats_b,
                        "products": x @ y,
                    }
                )
        yield pa.RecordBatch.from_pylist(moments, _MOMENTS_SCHEMA)


def _centred(values: np.ndarray) -> tuple[np.ndarray, dict[str, float]]:
    mean = values.mean()
    deviations = values - mean
    return deviations, {
        "mean": mean,
        "squares": deviations @ deviations,
        "low": values.min(),
        "high": values.max(),
    }
