"""Exact quartiles, box plots, densities and histograms.

All of them are computed from value counts. Counting is partially aggregated before the shuffle and
distributes a large group across all tasks, whereas Spark's exact ``percentile`` holds a group's distinct
values in the memory of a single task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    rint,
    sequence,
    sqrt,
    stack,
    struct,
    try_divide,
    when,
)

from hearthstat.functions.columns import as_column, first_match, is_finite
from hearthstat.operators.joins import join_lookup
from hearthstat.operators.running import running_totals
from hearthstat.operators.sizing import SizedFrame, collect_bounded, measure

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5
# Prevents floating-point error from putting a value on the wrong side of an IQR fence or bin edge.
EDGE_TOLERANCE = 1e-9
# Beyond this many bandwidths from its centre, a Gaussian kernel is below 1e-21 of its peak.
KERNEL_CUTOFF = 10


def unpivot_columns(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Mapping[str | int, Column | str],
    label_col: str,
    value_col: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and non-null entry of ``columns``, with its label in ``label_col``."""
    stack_args = [
        arg
        for label, column in columns.items()
        for arg in (lit(label), as_column(column))
    ]
    long_df = df.select(
        *id_cols, stack(lit(len(columns)), *stack_args).alias(label_col, value_col)
    )
    return long_df.where(col(value_col).isNotNull())


def value_counts(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "value",
    weight: str | None = None,
) -> SizedFrame:
    """Count the rows (``n``) per group and non-null value, optionally weighted by the ``weight`` column."""
    non_null_df = df.where(col(value_col).isNotNull())
    count = F.sum(weight) if weight else F.count("*")
    return measure(
        non_null_df.groupBy(*keys, col(value_col).cast("double").alias("value")).agg(
            count.alias("n")
        )
    )


def summarise(counts: SizedFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact n, mean, std, min_value, q1, median, q3, max_value and mode_value per group.

    Uses the sample standard deviation and linearly interpolated quartiles. Ties for the mode go to the smallest value.
    """
    value, n = col("value"), col("n")
    cumulative_df = running_totals(counts, {"n": n, "mass": value * n}, ["value"], keys)
    deviation = value - col("total_mass") / col("total_n")
    sum_of_squares = when(F.count("*") == 1, 0.0).otherwise(
        F.sum(n * deviation * deviation)
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum(n).alias("n"),
        (F.sum(value * n) / F.sum(n)).alias("mean"),
        sqrt(try_divide(sum_of_squares, F.sum(n) - 1)).alias("std"),
        F.min(value).alias("min_value"),
        *(_quantile(fraction).alias(name) for name, fraction in QUARTILES.items()),
        F.max(value).alias("max_value"),
        min_by(value, struct(-n, value)).alias("mode_value"),
    )


def _quantile(fraction: float) -> Column:
    position = (col("total_n") - 1) * fraction
    lower = F.min(when(col("running_n") > floor(position), col("value")))
    upper = F.min(when(col("running_n") > ceil(position), col("value")))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position - floor(position))
    )


def exact_medians(
    df: DataFrame, columns: Mapping[str, Column | str]
) -> dict[str, float | None]:
    """Return the exact median of each column's non-null values, using a single scan."""
    counts = value_counts(unpivot_columns(df, [], columns, "measure"), ["measure"])
    medians = collect_bounded(
        summarise(counts, ["measure"]).select("measure", "median")
    )
    return dict.fromkeys(columns) | dict(medians)


def means_and_medians(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Compute ``n_cert``, ``mean_<label>`` and ``median_<label>`` per group. The measures must not contain nulls."""
    group_cols = [*keys, "measure"]
    stats_df = summarise(
        value_counts(unpivot_columns(df, keys, measures, "measure"), group_cols),
        group_cols,
    )
    pivot_aggs = [
        F.max(when(col("measure") == label, col(statistic))).alias(
            f"{statistic}_{label}"
        )
        for label in measures
        for statistic in ("mean", "median")
    ]
    return stats_df.groupBy(*keys).agg(F.max("n").alias("n_cert"), *pivot_aggs)


def within_iqr_fences(value: Column, q1: Column | float, q3: Column | float) -> Column:
    fence_offset = (q3 - q1) * IQR_MULTIPLIER
    return value.between(
        q1 - fence_offset - EDGE_TOLERANCE, q3 + fence_offset + EDGE_TOLERANCE
    )


def box_statistics(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the quartiles, whiskers (min and max within the IQR fences) and outlier count per group."""
    counts = value_counts(df.dropna(subset=list(keys)), keys, value_col)
    quartiles = measure(summarise(counts, keys).select(*keys, *QUARTILES))
    is_inlier = within_iqr_fences(col("value"), col("q1"), col("q3"))
    return (
        join_lookup(counts.frame, quartiles, keys, "inner")
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_cert"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(when(is_inlier, col("value"))).alias("whisker_low"),
            F.max(when(is_inlier, col("value"))).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("n"))).alias("n_outliers"),
        )
    )


def remove_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove IQR outliers one column at a time, computing each column's fences from the remaining rows.

    The fences are inlined as literals in a filter, so the input rows are never shuffled.
    """
    for name in columns:
        df = df.where(is_finite(name))
        q1, q3 = summarise(value_counts(df, [], name), []).select("q1", "q3").first()
        if q1 is None:
            break
        df = df.where(within_iqr_fences(col(name), q1, q3))
    return df


def density_curves(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    points: int,
    margin: float,
    common_area: bool = False,
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth for each group with at least two distinct values.

    Each curve has ``points`` evenly spaced grid points and extends ``margin`` bandwidths beyond the data. A
    distinct value only contributes to points within the kernel cutoff, so the fan-out shrinks as the data grows.
    Each curve is normalised to an area of 1; with ``common_area``, the areas of all curves sum to 1 instead.
    Returns the keys, n_cert, bandwidth, point_no, x and density.
    """
    counts = value_counts(df.dropna(subset=list(keys)), keys, value_col)
    low = col("min_value")
    high = col("max_value")
    bandwidth = col("bandwidth")
    curve_params = measure(
        summarise(counts, keys)
        .where(low < high)
        .withColumn("bandwidth", col("std") * F.pow("n", -0.2))
        .select(
            *keys,
            col("n").alias("n_cert"),
            bandwidth,
            (low - bandwidth * margin).alias("start"),
            ((high - low + bandwidth * (2 * margin)) / (points - 1)).alias("step"),
        )
    )

    def nearest_grid_index(x: Column) -> Column:
        index = rint(try_divide(x - col("start"), "step"))
        return least(greatest(index, lit(0)), lit(points - 1)).cast("int")

    radius = bandwidth * KERNEL_CUTOFF
    grid_indices = sequence(
        nearest_grid_index(col("value") - radius),
        nearest_grid_index(col("value") + radius),
    )
    kernels_df = join_lookup(counts.frame, curve_params, keys, "inner").withColumn(
        "point_no", explode(grid_indices)
    )
    grid_df = curve_params.frame.withColumn(
        "point_no", explode(sequence(lit(0), lit(points - 1)))
    )
    distance = try_divide(col("x") - col("value"), bandwidth)
    kernel_sum = coalesce(F.sum(col("n") * exp(distance * distance * -0.5)), lit(0.0))
    total_count = (
        counts.frame.select(F.sum("n")).scalar() if common_area else col("n_cert")
    )
    return (
        kernels_df.unionByName(grid_df, allowMissingColumns=True)
        .withColumn("x", col("start") + col("step") * col("point_no"))
        .groupBy(*keys, "n_cert", "bandwidth", "point_no", "x")
        .agg(kernel_sum.alias("density"))
        .withColumn(
            "density",
            try_divide("density", total_count * bandwidth * math.sqrt(2 * math.pi)),
        )
    )


def histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute an equal-width histogram from min to max for each column in ``bins``, including empty bins."""
    counts = value_counts(
        unpivot_columns(df, [], {name: name for name in bins}, "measure"), ["measure"]
    )
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = measure(
        counts.frame.groupBy("measure")
        .agg(
            (F.min("value") - padding).alias("low"),
            (F.max("value") + padding).alias("high"),
        )
        .withColumn(
            "bins",
            first_match(
                (col("measure") == name, count) for name, count in bins.items()
            ),
        )
    )
    low = col("low")
    width = col("high") - col("low")
    n_bins = col("bins")
    bin_index = floor(n_bins * (col("value") - low) / width + EDGE_TOLERANCE)
    values_df = join_lookup(counts.frame, ranges, ["measure"], "inner")
    all_bins_df = ranges.frame.withColumn(
        "bin_no", explode(sequence(lit(0), n_bins - 1))
    )
    return (
        values_df.withColumn("bin_no", least(bin_index, n_bins - 1).cast("int"))
        .unionByName(all_bins_df.withColumn("n", lit(0)), allowMissingColumns=True)
        .groupBy(
            "measure",
            "bin_no",
            (low + col("bin_no") * width / n_bins).alias("bin_low"),
            (low + (col("bin_no") + 1) * width / n_bins).alias("bin_high"),
        )
        .agg(F.sum("n").alias("n_cert"))
    )
