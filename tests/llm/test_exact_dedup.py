"""Tests for the extendible hash index against a dictionary-based reference implementation."""

import hashlib
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from hearthstat.llm.exact_dedup import HashIndex, find_exact_duplicates
from hearthstat.llm.queries import EXACT_DUPLICATE_TEXTS_SQL, exact_duplicate_texts
from tests.comparing import collect_rows
from tests.llm.made_up import documents, nulls_last


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append(
            (-len(text or ""), nulls_last(doc_id), doc_id)
        )
    for content, members in groups.items():
        ids = [member[-1] for member in sorted(members, key=lambda member: member[:2])]
        digest = hashlib.sha256(content.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


def four_keys(content):
    return pmod(xxhash64(content), lit(4))


@pytest.mark.parametrize(
    ("key_of", "bucket_bytes"),
    [(xxhash64, 1 << 20), (xxhash64, 2_000), (four_keys, 2_000)],
)
def test_dedup_matches_reference_with_splits_overflows_and_collisions(
    odd_docs, odd_rows, tmp_path, key_of, bucket_bytes
):
    result_df = HashIndex.build(
        odd_docs, str(tmp_path), bucket_bytes, key_of
    ).verdicts()
    assert Counter(collect_rows(result_df.drop("identity"))) == Counter(
        reference_exact_dedup(odd_rows)
    )


def test_directory_grows_and_hot_key_is_spread_across_pages(
    spark, tmp_path, runs_python
):
    rows = [
        (doc_id, f"text {doc_id}" if doc_id % 3 else "hot" + " " * (doc_id % 7))
        for doc_id in range(3_000)
    ]
    index = HashIndex.build(documents(spark, rows), str(tmp_path), bucket_bytes=8_000)
    assert Counter(collect_rows(index.verdicts().drop("identity"))) == Counter(
        reference_exact_dedup(rows)
    )
    assert not runs_python(index.verdicts())

    slots = sorted(index.directory().collect())
    assert [entry.slot for entry in slots] == list(range(2 ** slots[0].depth))
    assert all(entry.bucket == entry.slot % 2**entry.local_depth for entry in slots)
    assert len({entry.local_depth for entry in slots}) > 1 and slots[0].depth < 9
    page_counts_df = (
        spark.read.parquet(str(tmp_path / "pages")).groupBy("bucket", "page").count()
    )
    assert page_counts_df.agg(F.max("count")).first()[0] < 170

    incoming_df = documents(
        spark, [(1, "h o t"), (2, "text2999"), (3, "text 3"), (None, None)]
    )
    unseen_df = HashIndex(spark, str(tmp_path)).unseen(incoming_df)
    assert unseen_df.columns == incoming_df.columns and {
        row.doc_id for row in unseen_df.collect()
    } == {3, None}


def test_heavily_duplicated_row_is_spread_across_pages_and_deduplicated(
    spark, tmp_path
):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(2_000)] + [
        (5, "text 5")
    ] * 1_000
    index = HashIndex.build(
        documents(spark, rows, partitions=16), str(tmp_path), bucket_bytes=8_000
    )
    assert Counter(collect_rows(index.verdicts().drop("identity"))) == Counter(
        reference_exact_dedup(rows)
    )
    page_counts_df = (
        spark.read.parquet(str(tmp_path / "pages")).groupBy("bucket", "page").count()
    )
    assert page_counts_df.agg(F.max("count")).first()[0] < 500


def test_empty_input_returns_no_rows(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []


def test_sample_documents_match_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    expected = connection.execute(EXACT_DUPLICATE_TEXTS_SQL).fetchall()
    assert sorted(collect_rows(exact_duplicate_texts(spark, sample_dir))) == sorted(
        expected
    )
