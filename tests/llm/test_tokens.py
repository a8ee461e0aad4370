"""Tests for tokenization, sequence packing and binary token files."""

from collections import Counter, defaultdict
from itertools import accumulate, pairwise, product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthstat.llm import tokens
from hearthstat.llm.elias_fano import EliasFano
from hearthstat.llm.hilbert import hilbert_keys
from hearthstat.llm.packing import assemble_sequences, pack_documents
from hearthstat.llm.token_files import (
    open_token_file,
    read_token_files,
    write_token_files,
)
from tests.llm.by_hand import (
    token_ids_crc32,
    encode_token_ids,
    tokenizer,
    get_vocabulary_path,
)
from tests.llm.made_up import SYLLABLES, documents, generate_text

EDGE_CASE_TEXTS = st.lists(
    st.text(" \n\t\r,.'stAé×ß1_\x00\x1c\x85\xa0 　́中\U0001f3e0", max_size=30),
    min_size=1,
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    return tokens.WordEncoder(
        Path(get_vocabulary_path(request.param)).read_text("utf-8")
    ), tokenizer(request.param)


def assert_encoding_matches_reference(encoder, reference_tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:])
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


@given(EDGE_CASE_TEXTS)
@settings(max_examples=300, deadline=None)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    assert_encoding_matches_reference(*encoders, texts)


def test_word_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 500)
    for seed in range(4):
        assert_encoding_matches_reference(
            *encoders, [generate_text(Random(seed), 300, "de")]
        )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 40), max_size=600).map(sorted)
)
@settings(deadline=None)
def test_elias_fano_round_trip(values):
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    assert encoded.take(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_size_is_near_optimal():
    offsets = np.random.default_rng(0).integers(1, 2_000, 50_000).cumsum()
    encoded = EliasFano.encode(offsets)
    assert encoded.take(np.arange(len(offsets))).tolist() == offsets.tolist()
    assert 8 * len(encoded.to_bytes()) / len(offsets) < np.log2(1_000) + 2.3
    with pytest.raises(IndexError):
        encoded[len(offsets)]
    with pytest.raises(ValueError, match="non-decreasing"):
        EliasFano.encode(offsets[::-1])


def test_each_token_is_packed_once_and_only_last_sequence_is_partial(
    odd_docs, odd_rows, vocabulary
):
    packed_df = pack_documents(odd_docs, vocabulary, sequence_tokens=100).checkpoint()
    segments = sorted(
        packed_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )
    token_stream, actual = [], []
    for segment in segments:
        ids = np.frombuffer(segment.ids, vocabulary.dtype).tolist()
        assert (segment.sequence_id, segment.offset) == divmod(
            len(token_stream), 100
        ) and segment.offset + segment.length <= 100
        assert (segment.length, segment.ids_crc32) == (len(ids), token_ids_crc32(ids))
        if segment.start == 0:
            actual.append((segment.doc_id, segment.doc_tokens, []))
        assert segment.start == len(actual[-1][2])
        actual[-1][2].extend(ids)
        token_stream += ids
    expected = [
        (doc_id, len(encode_token_ids(text)), encode_token_ids(text))
        for doc_id, text in odd_rows
    ]
    assert Counter(map(repr, actual)) == Counter(map(repr, expected))
    assert [segment.hilbert_key for segment in segments] == sorted(
        segment.hilbert_key for segment in segments
    )

    sequences = sorted(
        assemble_sequences(
            packed_df, vocabulary, sequence_tokens=100, pad_id=7
        ).collect()
    )
    padding = (
        []
        if (len(token_stream) % 100).bit_count() == 1
        else [7] * (-len(token_stream) % 100)
    )
    assert (
        np.frombuffer(b"".join(row.ids for row in sequences), vocabulary.dtype).tolist()
        == token_stream + padding
    )


def test_packing_groups_similar_documents_regardless_of_partitioning(
    spark, vocabulary, as_if_huge
):
    rng, langs = Random(2), list(SYLLABLES)
    rows = [
        (doc_id, generate_text(rng, 80, langs[doc_id % 3])) for doc_id in range(300)
    ]
    baseline, repartitioned = (
        sorted(
            pack_documents(documents(spark, rows, num_partitions), vocabulary).collect()
        )
        for num_partitions in (1, 11)
    )
    assert baseline == repartitioned
    langs_by_sequence = defaultdict(set)
    for segment in baseline:
        langs_by_sequence[segment.sequence_id].add(segment.doc_id % 3)
    assert (
        np.mean(
            [len(sequence_langs) == 1 for sequence_langs in langs_by_sequence.values()]
        )
        > 0.6
    )


def test_token_files_round_trip_in_doc_id_order(
    spark, odd_docs, odd_rows, vocabulary, tmp_path
):
    output_dir = tmp_path / "token files"
    write_token_files(odd_docs, str(output_dir), vocabulary)
    (output_dir / "left-by-a-lost-task.tok").write_bytes(b"half a file")
    rows = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    ids_per_doc = [np.frombuffer(row.ids, vocabulary.dtype).tolist() for row in rows]
    assert Counter(
        (row.doc_id, tuple(ids)) for row, ids in zip(rows, ids_per_doc)
    ) == Counter((doc_id, tuple(encode_token_ids(text))) for doc_id, text in odd_rows)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row[0] for row in odd_rows if row[0] is not None),
    ]
    assert [row.start for row in rows] == [0, *accumulate(map(len, ids_per_doc))][:-1]
    assert [(row.n_tokens, row.ids_crc32) for row in rows] == [
        (len(ids), token_ids_crc32(ids)) for ids in ids_per_doc
    ]
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, str(output_dir), vocabulary)


def test_document_lookup_across_multiple_token_files(spark, vocabulary, tmp_path):
    rows = [(3 * i, f"text number {i}") for i in range(9_000)]
    write_token_files(
        documents(spark, rows), str(tmp_path), vocabulary, file_tokens=1_000
    )
    manifest = spark.read.parquet(str(tmp_path / "manifest")).orderBy("start").collect()
    assert len(manifest) > 3 and all(
        a.last_doc_id < b.first_doc_id for a, b in pairwise(manifest)
    )
    start_offsets = [
        row.start
        for row in sorted(
            read_token_files(spark, str(tmp_path), with_ids=False).collect()
        )
    ]
    assert (
        start_offsets
        == [0, *accumulate(len(encode_token_ids(text)) for _, text in rows)][:-1]
    )
    with open_token_file(str(tmp_path / manifest[2].file)) as token_file:
        target_id = manifest[2].last_doc_id
        assert token_file.find(target_id).tolist() == encode_token_ids(
            f"text number {target_id // 3}"
        )
        assert [
            token_file.find(missing_id)
            for missing_id in (0, target_id - 1, target_id + 3)
        ] == [None] * 3


def test_empty_input_produces_no_sequences_or_token_files(
    spark, no_docs, vocabulary, tmp_path
):
    assert (
        assemble_sequences(pack_documents(no_docs, vocabulary), vocabulary).collect()
        == []
    )
    write_token_files(no_docs, str(tmp_path), vocabulary)
    assert read_token_files(spark, str(tmp_path)).collect() == []
