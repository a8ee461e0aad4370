"""Column-level data profiling: missing values, summary statistics and drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import FractionalType, NumericType

from hearthstat.functions.columns import finite_or_null
from hearthstat.operators.distribution import unpivot_columns, summarise, value_counts
from hearthstat.operators.joins import fill_missing_groups
from hearthstat.operators.running import with_rank
from hearthstat.operators.sizing import materialize, create_small_df
from hearthstat.session import run_concurrently

NAME = "column_name"


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def missing_counts(df: DataFrame) -> Column:
    """Return an aggregate expression that maps each column name to its count of nulls and NaNs."""
    entries = []
    for field in df.schema:
        nan_clause = (
            f" or isnan(`{field.name}`)"
            if isinstance(field.dataType, FractionalType)
            else ""
        )
        entries += [
            lit(field.name),
            expr(f"count_if(isnull(`{field.name}`){nan_clause})"),
        ]
    return create_map(*entries)


def describe_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with n_present and the ``summarise`` statistics of its finite values."""
    values_df = unpivot_columns(
        df, [], {name: finite_or_null(name) for name in columns}, NAME
    )
    stats_df = summarise(value_counts(values_df, [NAME]), [NAME]).withColumnRenamed(
        "n", "n_present"
    )
    return fill_missing_groups(
        _column_names_df(df, columns), stats_df, [NAME], ["n_present"]
    )


def describe_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column, cast to string: n_present, n_unique, and the most frequent value and its count."""
    values_df = unpivot_columns(
        df, [], {name: col(name).cast("string") for name in columns}, NAME
    )
    counts_df = values_df.groupBy(NAME, "value").agg(count("*").alias("n"))
    stats_df = counts_df.groupBy(NAME).agg(
        F.sum("n").alias("n_present"),
        count("*").alias("n_unique"),
        F.min(struct(-col("n"), "value"))["value"].alias("top_value"),
        F.max("n").alias("top_count"),
    )
    return fill_missing_groups(
        _column_names_df(df, columns), stats_df, [NAME], ["n_present", "n_unique"]
    )


def _column_names_df(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return create_small_df(
        df.sparkSession, [(name,) for name in columns], f"{NAME} string"
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Profile every column of a table that has both numeric and text columns."""
    numeric_cols = numeric_columns(df)
    numeric_stats_df, text_stats_df, n_rows = run_concurrently(
        df.sparkSession,
        lambda: describe_numeric_columns(df, numeric_cols).drop("mode_value"),
        lambda: materialize(
            describe_text_columns(
                df, [name for name in df.columns if name not in numeric_cols]
            )
        ),
        df.count,
    )
    profile_df = numeric_stats_df.unionByName(text_stats_df, allowMissingColumns=True)
    missing_pct = try_divide((n_rows - col("n_present")) * 100.0, lit(n_rows))
    return profile_df.select(
        NAME, "n_present", missing_pct.alias("missing_pct"), *profile_df.columns[2:]
    )


def compute_drift(
    df: DataFrame, year_col: str, columns: Sequence[str], recent_years: int = 2
) -> DataFrame:
    """Compare each column's mean in the latest years present with its mean in all other rows, ranked by absolute change.

    A single scan aggregates by year; the recent years are then determined from that small result.
    """
    yearly_df = df.groupBy(col(year_col).alias("_year")).agg(
        *(
            struct(
                F.sum(finite_or_null(name)).alias("sum"),
                count(finite_or_null(name)).alias("n"),
            ).alias(name)
            for name in columns
        )
    )
    recency_rank = row_number().over(Window.orderBy(desc_nulls_last("_year")))
    flagged_df = yearly_df.withColumn(
        "_recent", col("_year").isNotNull() & (recency_rank <= recent_years)
    )

    def mean_where(condition: Column) -> Column:
        return try_divide(
            F.sum(when(condition, col("value.sum"))),
            F.sum(when(condition, col("value.n"))),
        )

    means_df = (
        flagged_df.unpivot("_recent", list(columns), NAME, "value")
        .unionByName(_column_names_df(df, columns), allowMissingColumns=True)
        .groupBy(NAME)
        .agg(
            mean_where(col("_recent")).alias("recent_mean"),
            mean_where(~col("_recent")).alias("prev_mean"),
        )
        .withColumn("mean_diff", col("recent_mean") - col("prev_mean"))
    )
    return with_rank(
        means_df, "drift_rank", [F.abs("mean_diff").desc_nulls_last(), NAME]
    )
