"""Running totals and row numbers over groups of any size."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id, struct

from hearthstat.operators.joins import broadcast_if_small, join_null_safe
from hearthstat.operators.sizing import SizedFrame, materialize, measure
from hearthstat.session import ROWS_PER_TASK, MAX_WINDOW_ROWS


def running_totals(
    table: SizedFrame,
    sum_exprs: Mapping[str, Column],
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    use_all_cores: bool = False,
) -> DataFrame:
    """Add ``running_<name>`` (the inclusive cumulative sum) and ``total_<name>`` for each entry of ``sum_exprs``.

    ``order_by`` must be unique within a group. A plain window processes each group in a single task, so it is
    only used when the whole table is small. Otherwise the table is evenly range-partitioned, and each partition
    is summed independently and then offset by the totals of the preceding partitions. Set ``use_all_cores``,
    regardless of size, for a table that has as many rows as the input rather than being an aggregate of it.
    """
    spark = table.frame.sparkSession
    if table.rows <= MAX_WINDOW_ROWS.of(spark) and not use_all_cores:
        return _window_totals(table.frame, sum_exprs, order_by, group_by)

    n_partitions = max(
        math.ceil(table.rows / ROWS_PER_TASK.of(spark)),
        spark.sparkContext.defaultParallelism,
    )
    # Range boundaries are sampled, so checkpoint the partitions before two plans depend on their IDs.
    partitioned_df = table.frame.repartitionByRange(n_partitions, *group_by, *order_by)
    checkpointed_df = materialize(
        partitioned_df.withColumn("_slice", spark_partition_id())
    )
    partition_keys = ["_slice", *group_by]
    subtotals_df = checkpointed_df.groupBy(*partition_keys).agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
    )
    offsets_df = _window_totals(
        subtotals_df, {name: col(name) for name in sum_exprs}, ["_slice"], group_by
    ).select(
        *partition_keys,
        *(f"total_{name}" for name in sum_exprs),
        struct(
            *((col(f"running_{name}") - col(name)).alias(name) for name in sum_exprs)
        ).alias("_before"),
    )
    repartitioned_df = checkpointed_df.repartitionById(n_partitions, "_slice")
    local_sums_df = _window_totals(
        repartitioned_df, sum_exprs, order_by, partition_keys
    ).drop(*(f"total_{name}" for name in sum_exprs))
    global_sums = {
        f"running_{name}": col(f"running_{name}") + col("_before")[name]
        for name in sum_exprs
    }
    joined_df = join_null_safe(
        local_sums_df, broadcast_if_small(measure(offsets_df)), partition_keys
    )
    return joined_df.withColumns(global_sums).drop("_slice", "_before")


def _window_totals(
    df: DataFrame,
    sum_exprs: Mapping[str, Column],
    order_by: Sequence[Column | str],
    group_by: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            f"running_{name}": F.sum(expr).over(running_window)
            for name, expr in sum_exprs.items()
        }
        | {
            f"total_{name}": F.sum(expr).over(total_window)
            for name, expr in sum_exprs.items()
        }
    )


def with_row_number(
    table: SizedFrame,
    name: str,
    order_by: Sequence[Column | str],
    use_all_cores: bool = False,
) -> DataFrame:
    """Add consecutive 1-based row numbers to a table of any size. ``order_by`` must define a total order."""
    numbered_df = running_totals(
        table, {"rows": lit(1)}, order_by, use_all_cores=use_all_cores
    )
    return numbered_df.withColumnRenamed("running_rows", name).drop("total_rows")


def with_rank(
    summary_df: DataFrame, name: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Rank and sort a summary whose row count does not depend on the data, such as one row per model."""
    return summary_df.withColumn(
        name, row_number().over(Window.orderBy(*order_by))
    ).orderBy(name)
