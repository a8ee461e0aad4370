"""Tests for the corpus pipeline, validating each stage's output against its input."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from hearthstat.llm.queries import LANGUAGE_WEIGHTS, read_table
from hearthstat.llm.records import (
    drop_documents,
    identity,
    keep_documents,
    materialize_to_parquet,
)
from tests.llm.by_hand import (
    connected_component_ids,
    shingles,
    find_similar_pairs,
    encode_token_ids,
)


def test_each_stage_transforms_sample_documents(spark, sample_dir, tmp_path):
    segments = corpus_pipeline.run(spark, sample_dir, str(tmp_path)).collect()
    input_df = read_table(spark, sample_dir, "documents")
    stage_dfs = [
        input_df,
        *(
            spark.read.parquet(str(tmp_path / name))
            for name, _ in corpus_pipeline.STAGES[:-1]
        ),
    ]
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs)
    raw, non_toxic, exact_deduped, near_deduped, mixed = stage_rows = [
        sorted(df.collect()) for df in stage_dfs
    ]
    assert all(
        set(after) < set(before) for before, after in zip(stage_rows, stage_rows[1:])
    )

    toxicity_labels = dict(
        read_table(spark, sample_dir, "labels").select("doc_id", "toxic").collect()
    )
    dropped_by_label = Counter(
        toxicity_labels.get(row.doc_id) for row in set(raw) - set(non_toxic)
    )
    assert (
        dropped_by_label[1] > 0.85 * sum(toxicity_labels.values())
        and dropped_by_label[0] <= 2
    )

    def normalize_texts(rows):
        return [re.sub("[\x20\x09-\x0d]", "", row.text) for row in rows]

    assert sorted(normalize_texts(exact_deduped)) == sorted(
        set(normalize_texts(non_toxic))
    )
    similar_pairs = find_similar_pairs(
        [shingles(row.text) for row in exact_deduped], 0.8
    )
    assert [row.doc_id for row in near_deduped] == sorted(
        set(
            connected_component_ids(
                [row.doc_id for row in exact_deduped], similar_pairs
            )
        )
    )

    word_counts = Counter()
    for row in mixed:
        word_counts[row.lang] += len(row.text.split())
    assert {
        lang: count / word_counts.total() for lang, count in word_counts.items()
    } == pytest.approx(LANGUAGE_WEIGHTS, abs=0.06)

    packed_token_counts = Counter()
    for segment in segments:
        packed_token_counts[segment.doc_id] += segment.length
    assert packed_token_counts == {
        row.doc_id: len(encode_token_ids(row.text)) for row in mixed
    }


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_all_stages_handle_edge_case_and_empty_tables(
    spark, sample_dir, request, table
):
    docs_df = input_df = request.getfixturevalue(table)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_to_parquet(stage(spark, docs_df, sample_dir)).frame
        assert docs_df.dtypes == input_df.dtypes
    output_rows = docs_df.collect()
    assert len(set(output_rows)) == len(output_rows) >= input_df.count() // 2
    assert corpus_pipeline.pack_sequences(spark, docs_df, sample_dir).where(
        "start = 0"
    ).count() == len(output_rows)


def test_filters_correct_rows_when_flags_are_too_large_to_broadcast(
    odd_docs, odd_rows, as_if_huge
):
    keep_condition = odd_docs.text.contains("an").eqNullSafe(True)
    flags_df = odd_docs.select(
        identity().alias("identity"), keep_condition.alias("kept")
    )
    expected = [row for row in odd_rows if "an" in (row[1] or "")]
    assert Counter(
        row[:2] for row in keep_documents(odd_docs, flags_df).collect()
    ) == Counter(set(expected))
    assert Counter(
        row[:2]
        for row in drop_documents(odd_docs, flags_df.where("not kept")).collect()
    ) == Counter(expected)
