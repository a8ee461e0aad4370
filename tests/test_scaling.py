"""Test the properties that keep jobs fast and safe on very large, skewed tables."""

import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from hearthstat.operators.joins import join_lookup
from hearthstat.operators.running import running_totals
from hearthstat.operators.sizing import TooLargeError, collect_bounded, measure
from hearthstat.plans.cleaning import clean
from hearthstat.plans.model_table import model_rows
from hearthstat.plans.modelling import encode_features
from hearthstat.plans.regressions import pooled_ols_by_tenure
from hearthstat.plans.updates import upsert_certificates
from hearthstat.plans.views import yearly_trends_view
from hearthstat.session import get_checkpoint_dir
from hearthstat.sources.inputs import InputTables
from hearthstat.sources.workspace import Workspace
from hearthstat.statements import load_sql_statement
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    settings,
)
from tests.made_up import make_random_certificate


def test_view_uses_column_pruning_and_predicate_pushdown(spark, awkward_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 5_000}):
        plan = get_executed_plan(yearly_trends_view(spark, awkward_dir))
    (columns,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(columns.split(",")) == 6
    assert (
        "In(local_authority_label, [Ashby" in plan
        and "LessThanOrEqual(total_floor_area,1000.0)" in plan
    )


@pytest.mark.parametrize(
    "table",
    [
        lambda spark, input_dir: clean(
            InputTables(spark, input_dir).certificates(), InputTables(spark, input_dir)
        ),
        model_rows,
    ],
    ids=["clean", "model"],
)
def test_model_table_pipeline_has_no_shuffle_or_python_udfs(spark, awkward_dir, table):
    assert not re.search(
        r"\bExchange|Python|Arrow|Pandas", get_executed_plan(table(spark, awkward_dir))
    )


def test_upserted_certificates_are_read_without_shuffle(spark, awkward_dir):
    assert not re.search(
        r"\bExchange", get_executed_plan(upsert_certificates(spark, awkward_dir))
    )


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame of 6,000 rows in 8 partitions, where a third have key 0 and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.range(6_000, numPartitions=8).withColumn("key", key)


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_join_on_hot_key_avoids_partition_skew(spark, skewed, as_if_huge, how):
    lookup_df = spark.range(0, 6_000, 2).selectExpr("id as key", "-id as found")
    joined_df = join_lookup(skewed, measure(lookup_df), ["key"], how)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(skewed.join(lookup_df, "key", how))
    )
    assert max_partition_size(joined_df) < 600


def test_running_totals_on_hot_key_avoid_partition_skew(skewed, as_if_huge):
    totals_df = running_totals(
        measure(skewed), {"id": col("id")}, [desc("id")], ["key"]
    )
    actual = totals_df.toPandas().sort_values("id", ascending=False)
    groups = actual.groupby("key", dropna=False).id
    assert len(actual) == 6_000
    assert list(actual.running_id) == list(groups.cumsum()) and list(
        actual.total_id
    ) == list(groups.transform("sum"))
    assert max_partition_size(totals_df) < 1_500


def test_partitioned_write_avoids_small_files(spark, output, as_if_huge):
    df = spark.range(900, numPartitions=9).withColumn("part", col("id") % 3)
    stored = Workspace(spark, output).write_table("divided", df, partition_by=["part"])
    assert_same_rows(collect_rows(stored.frame), collect_rows(df))
    assert (stored.rows, len(stored.frame.inputFiles())) == (900, 3)


def test_handles_high_cardinality_labels_and_authorities(spark, tables):
    rng = random.Random(4)
    rows = [
        make_random_certificate(key, rng)
        | {
            "construction_age_band": str(rng.randint(1600, 2025)),
            "local_authority": f"Z{key % 400}",
        }
        for key in range(5_000)
    ]
    input_dir = tables(certificates=rows)
    assert_matches_sql(
        encode_features(spark, input_dir),
        input_dir,
        load_sql_statement(encode_features),
    )
    estimates = pooled_ols_by_tenure(spark, input_dir).collect()
    assert len(estimates) == 16 and all(row.se > 0 for row in estimates)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), limit=5)) == 5
    with pytest.raises(TooLargeError):
        collect_bounded(spark.range(6), limit=5)


def test_workspace_defaults_to_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in Workspace(spark).folder.location


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
