"""Deterministic samples and splits. A given seed selects the same rows regardless of row order or file layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthstat.operators.sampling import (
    samples,
    samples_by_key,
    split_groups_exactly,
    split_stratified,
)
from hearthstat.plans import job
from hearthstat.plans.register import load_register_rows
from hearthstat.rules import SEED, TEST_SPLIT_MODULUS
from hearthstat.schema import AUTHORITY, BELOW_C, CO2, DWELLING_ID, FUEL, KEY, SCORE
from hearthstat.sources.inputs import InputTables


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_register_rows(spark, data_dir, BELOW_C, believable=[SCORE]).select(
        KEY, SCORE, BELOW_C
    )


@job
def dwelling_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign exactly 20% of dwellings, with all their certificates, to the test set to prevent data leakage."""
    return split_groups_exactly(
        load_register_rows(spark, data_dir).select(KEY, DWELLING_ID),
        DWELLING_ID,
        TEST_SPLIT_MODULUS,
        seed,
    )


@job
def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign exactly 20% of rows to the test set, stratified by the below-C label."""
    return split_stratified(
        _load_scores(spark, data_dir), BELOW_C, TEST_SPLIT_MODULUS, seed
    )


@job
def stratified_downsample(
    spark: SparkSession,
    data_dir: str,
    budgets: Sequence[int] = (4_000, 200_000),
    seed: int = SEED,
) -> DataFrame:
    """Draw one sample for each size in ``budgets``, stratified by the below-C label."""
    sampled_df = samples(
        _load_scores(spark, data_dir), budgets, seed, classes=[BELOW_C]
    )
    return sampled_df.selectExpr("sample_size as budget", KEY, SCORE, BELOW_C)


@job
def random_sample(
    spark: SparkSession, data_dir: str, size: int = 4_000, seed: int = SEED
) -> DataFrame:
    """Sample ``size`` certificates with plausible emissions for scatter plots."""
    df = load_register_rows(spark, data_dir, believable=[CO2]).select(
        KEY, AUTHORITY, "main_fuel", CO2
    )
    return samples(df, [size], seed).select(*df.columns)


@job
def sample_per_fuel(
    spark: SparkSession, data_dir: str, size: int = 2_000, seed: int = SEED
) -> DataFrame:
    """Sample up to ``size`` certificates per fuel, so that rare fuels are represented alongside gas."""
    df = load_register_rows(spark, data_dir, FUEL, believable=[CO2]).select(
        FUEL, KEY, CO2
    )
    return samples(df, [size], seed, strata=[FUEL]).selectExpr(
        FUEL, "stratum_rows as group_rows", KEY, CO2
    )


@job
def sample_per_archive(
    spark: SparkSession,
    data_dir: str,
    line_caps: Sequence[int] = (50, 50_000),
    seed: int = SEED,
) -> DataFrame:
    """For each limit in ``line_caps``, sample up to that many non-empty raw lines per archive."""
    lines_df = (
        InputTables(spark, data_dir)
        .table("archive_lines")
        .where(col("line_text") != "")
    )
    return samples_by_key(
        lines_df, "line_id", line_caps, seed, strata=["archive_name"]
    ).selectExpr(
        "sample_size as line_cap",
        "archive_name",
        "stratum_rows as archive_rows",
        "line_id",
        "line_text",
    )
