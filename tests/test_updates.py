"""Test that feed processing handles duplicate deliveries, incremental batches, out-of-order data and restarts."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, pmod, raise_error, when, xxhash64

from hearthstat.operators import joins
from hearthstat.plans import updates
from hearthstat.session import MAX_BROADCAST_ROWS
from hearthstat.sources import keyed
from hearthstat.sources.keyed import KeyedTable
from hearthstat.sources.workspace import Workspace
from hearthstat.statements import load_sql_statement
from hearthstat.streaming import feed
from tests import made_up
from tests.comparing import assert_matches_sql, settings

STREAMS = [
    feed.stream_clean_certificates,
    feed.stream_latest_certificates,
    feed.stream_yearly_trends,
    feed.stream_validation_counts,
]


@pytest.fixture(scope="module")
def awkward():
    return made_up.generate_edge_case_tables()


@pytest.mark.parametrize(
    "job", [updates.upsert_certificates, updates.refresh_new_build_share]
)
@pytest.mark.parametrize("huge", [False, True])
def test_incremental_batches_match_full_feed(
    spark, awkward, awkward_dir, tables, output, request, job, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    deliveries = awkward["certificate_feed"]
    for batch in (deliveries[200:], deliveries[:200], deliveries[100:250]):
        result_df = job(
            spark,
            tables(certificates=awkward["certificates"], certificate_feed=batch),
            output,
        )
    assert_matches_sql(result_df, awkward_dir, load_sql_statement(job))


def test_share_refresh_with_replayed_feed_writes_no_new_files(
    spark, awkward_dir, output
):
    first_result = updates.refresh_new_build_share(spark, awkward_dir, output).collect()
    initial_files = set(output.rglob("*"))
    assert (
        updates.refresh_new_build_share(spark, awkward_dir, output).collect()
        == first_result
    )
    assert set(output.rglob("*")) == initial_files


def test_group_emptied_by_correction_is_removed(spark, tables):
    certificates = [
        made_up.make_certificate("moves"),
        made_up.make_certificate("stays", local_authority="Z2"),
    ]
    correction = made_up.make_delivery(
        1, 0, "moves", lodgement_date="2011-01-01", transaction_type="new dwelling"
    )
    shares_df = updates.refresh_new_build_share(
        spark, tables(certificates=certificates, certificate_feed=[correction])
    )
    assert sorted(shares_df.collect()) == [
        ("Z1", 2011, 1, 1, 1.0, True),
        ("Z2", 2010, 1, 0, 0.0, False),
    ]


def test_failed_upsert_preserves_previous_state(spark, output):
    table = KeyedTable(Workspace(spark, output), "table", "id")
    table.create(spark.range(3).withColumn("value", lit("first")))
    table.put(spark.range(2, 4).withColumn("value", lit("second")))
    fail_on_last_row = when(col("id") < 8, "third").otherwise(raise_error("stopped"))
    with pytest.raises(Exception, match="stopped"):
        table.put(spark.range(9).withColumn("value", fail_on_last_row))
    assert sorted(table.read().collect()) == [
        (0, "first"),
        (1, "first"),
        (2, "second"),
        (3, "second"),
    ]


def test_upsert_compacts_only_heavily_updated_buckets(spark, output, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_CHANGE_WRITES", 2)
    table = KeyedTable(Workspace(spark, output), "table", "id")
    base_df = spark.range(800)
    table.create(base_df.withColumn("value", lit(0)), buckets=4)
    initial_files = set(table.read().inputFiles())
    expected = dict.fromkeys(range(800), 0)
    hot_bucket_df = base_df.where(pmod(xxhash64("id"), lit(4)) == 1)
    for value, updates_df in enumerate(
        [spark.range(9), spark.range(5, 14), spark.range(795, 805), hot_bucket_df], 1
    ):
        assert set(table.read().inputFiles()) >= initial_files
        table.put(updates_df.withColumn("value", lit(value)))
        expected |= {row.id: value for row in updates_df.collect()}
        assert sorted(table.read().collect()) == sorted(expected.items())

    (replaced_file,) = initial_files - set(table.read().inputFiles())
    expired_dirs = {
        Path(path.removeprefix("file:")) for path in table.expired_folders()
    }
    assert "key_bucket=1" in replaced_file
    assert {path.name for path in expired_dirs if "v000001" in path.parts} == {
        "key_bucket=1"
    }


def test_unchanged_rows_are_written_and_read_without_shuffle(
    spark, output, monkeypatch
):
    table = KeyedTable(Workspace(spark, output), "table", "id")
    join_input_counts = []
    original_join = joins.join_lookup
    base_df = spark.range(20_000, numPartitions=2).selectExpr(
        "nullif(id % 10000, 1) as id", "0 as value"
    )
    table.create(base_df, buckets=4, gather=False)
    assert len(table.read().inputFiles()) == 2 * 4
    table.put(spark.range(0, 11_000, 10).withColumn("value", lit(1)))
    monkeypatch.setattr(
        joins,
        "join_lookup",
        lambda df, *args: join_input_counts.append(df.count())
        or original_join(df, *args),
    )
    with settings(spark, {MAX_BROADCAST_ROWS.setting: 1_000}):
        actual = table.read().collect()
    unchanged_rows = [
        (None if key == 1 else key, 0) for key in range(10_000) if key % 10
    ]
    assert Counter(map(tuple, actual)) == Counter(
        2 * unchanged_rows + [(key, 1) for key in range(0, 11_000, 10)]
    )
    assert 2_000 <= sum(join_input_counts) < 2_300


@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_sql_across_batches_restarts_and_replay(
    spark, awkward, awkward_dir, tables, output, job
):
    newest_first = sorted(
        awkward["certificate_feed"], key=lambda row: row["received_at"], reverse=True
    )
    input_dir = tables(certificate_feed=newest_first[:100:2])
    job(spark, input_dir, output)

    # Simulate a failure between the sink write and the batch commit, which makes Spark replay the batch.
    for commit in output.glob("checkpoints/*/*/commits/*"):
        commit.unlink()
    for part, batch in enumerate((newest_first[100:], newest_first[1:100:2]), 1):
        made_up.write_rows(
            Path(input_dir) / "certificate_feed.parquet" / f"part-{part}.parquet",
            feed.FEED_TABLE,
            batch,
        )
    assert_matches_sql(
        job(spark, input_dir, output, files_per_batch=1),
        awkward_dir,
        load_sql_statement(job),
    )
    assert {commit.name for commit in output.glob("checkpoints/*/*/commits/[0-9]")} == {
        "0",
        "1",
        "2",
    }
    assert_matches_sql(
        job(spark, input_dir, output), awkward_dir, load_sql_statement(job)
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("job", STREAMS)
def test_stream_without_input_files_returns_no_rows(spark, tmp_path, job):
    input_dir = made_up.write_tables(tmp_path)
    (tmp_path / "certificate_feed.parquet" / "part-0.parquet").unlink()
    assert job(spark, input_dir).collect() == []


def test_running_stream_ingests_new_files(spark, tables, output):
    input_dir = tables(certificate_feed=[made_up.make_delivery(1, 0)])

    def wait_for_row_count(expected):
        deadline, counts = time.monotonic() + 120, None
        while counts != [(expected,)]:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)
            stored = Workspace(spark, output).find_table(feed.DAILY_VIOLATIONS_TABLE)
            counts = stored and stored.frame.select("n_rows").collect()

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            feed.stream_validation_counts,
            spark,
            input_dir,
            output,
            every="200 milliseconds",
        )
        try:
            wait_for_row_count(1)
            staged_file = Path(input_dir) / "arriving.parquet"
            made_up.write_rows(
                staged_file, feed.FEED_TABLE, [made_up.make_delivery(2, 1)]
            )
            staged_file.rename(
                Path(input_dir) / "certificate_feed.parquet" / staged_file.name
            )
            wait_for_row_count(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert stream_future.result().first().n_rows == 2
