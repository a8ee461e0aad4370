"""Tests for the external shuffle against an in-place Fisher-Yates shuffle."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql.functions import col, expr, lit, when

from hearthstat.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.made_up import documents


def test_fisher_yates_matches_in_place_shuffle(spark):
    cases_df = spark.range(1, 130).withColumn(
        "size", col("id") * when(col("id") > 120, 9).otherwise(1)
    )
    swap_indices_col = expr(
        "transform(sequence(0L, size - 1), step -> pmod(xxhash64(id, step), step + 1))"
    )
    for swap_indices, positions in cases_df.select(
        swap_indices_col, fisher_yates(col("size"), col("id"))
    ).collect():
        items = list(range(len(swap_indices)))
        for i, j in enumerate(swap_indices):
            items[i], items[j] = items[j], items[i]
        assert positions == np.argsort(items).tolist()


def test_permutations_are_uniformly_distributed(spark):
    permutation_counts = (
        spark.range(12_000)
        .groupBy(fisher_yates(lit(4).cast("long"), col("id")))
        .count()
        .collect()
    )
    assert len(permutation_counts) == 24 and all(
        420 < count < 580 for _, count in permutation_counts
    )


def assert_shards_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert np.ptp([len(slots_by_shard[shard]) for shard in range(num_shards)]) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_write_shards_preserves_rows_and_columns(odd_docs, odd_rows, tmp_path):
    written_df = write_shards(
        odd_docs.withColumn("slot", lit("replaced")), str(tmp_path / "shards"), 7
    )
    assert set(written_df.columns) == {*odd_docs.columns, "shard", "slot"}
    rows = written_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(odd_rows)
    assert_shards_balanced_and_contiguous(rows, 7)


def test_more_shards_than_rows(odd_docs, no_docs, tmp_path):
    assert_shards_balanced_and_contiguous(
        shuffle_into_shards(odd_docs, 100).collect(), 100
    )
    assert write_shards(no_docs, str(tmp_path / "shards"), 3).collect() == []


def test_shuffle_is_deterministic_per_seed_and_spreads_duplicates(spark, runs_python):
    rows = [
        (doc_id, "a third are copies" if doc_id < 1_000 else f"text {doc_id}")
        for doc_id in range(3_000)
    ]
    shuffled_dfs = [
        shuffle_into_shards(documents(spark, rows, num_partitions), 6, seed)
        for num_partitions, seed in ((1, 0), (9, 0), (9, 1))
    ]
    baseline, repartitioned, reseeded = (
        sorted(df.select("doc_id", "shard", "slot").collect()) for df in shuffled_dfs
    )
    assert baseline == repartitioned != reseeded and not runs_python(shuffled_dfs[0])
    assert all(
        125 < count < 210
        for count in Counter(row.shard for row in baseline[:1_000]).values()
    )
    assert abs(np.corrcoef(range(3_000), [row.slot for row in baseline])[0, 1]) < 0.06


def test_heavily_duplicated_row_is_spread_across_all_shards(spark, runs_python):
    docs_df = spark.range(6_000).selectExpr(
        "if(id % 3 = 0, 0, id) as doc_id", "'the same text' as text"
    )
    shuffled_df = shuffle_into_shards(docs_df, shards=6)
    rows = shuffled_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in docs_df.collect()
    )
    assert sorted((row.shard, row.slot) for row in rows) == [
        divmod(position, 1_000) for position in range(6_000)
    ]
    assert max(Counter(row.shard for row in rows if row.doc_id == 0).values()) < 400
    assert not runs_python(shuffled_df)
