"""Tests for the toxicity model on held-out texts. The toxic words below are synthetic placeholders."""

from random import Random

import numpy as np
import pytest

from hearthstat.llm import toxicity
from hearthstat.llm.queries import read_table, toxicity_scores
from hearthstat.llm.toxicity import ngram_hashes, train_toxicity
from hearthstat.operators.sizing import create_small_df
from tests.by_hand import auc
from tests.llm.made_up import documents, words

TOXIC_WORDS = ["blorv", "zwixl", "krumf"]


def generate_labelled_texts(count, seed):
    rng = Random(seed)
    for doc_id in range(count):
        doc_words = words(rng, rng.randint(20, 200), rng.choice(["en", "de"]))
        is_toxic = doc_id % 8 == 0
        for position in rng.sample(range(len(doc_words)), 3 if is_toxic else 0):
            doc_words[position] = rng.choice([str.upper, str.lower])(
                rng.choice(TOXIC_WORDS) + doc_words[position][:2]
            )
        yield doc_id, " ".join(doc_words), int(is_toxic)


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = list(generate_labelled_texts(500, seed=0))
    label_rows = [
        *((doc_id, label) for doc_id, _, label in rows),
        (None, 1),
        (1, None),
        (2, 7),
        (8, 0),
        (9_999, 1),
    ]
    doc_rows = [*(row[:2] for row in rows), rows[0][:2], (None, "no id"), (3, None)]
    return train_toxicity(
        documents(spark, doc_rows), labels(spark, label_rows), max_examples=400
    )


def test_classifies_unseen_texts_and_word_variants(spark, model):
    rows = list(generate_labelled_texts(400, seed=1))
    scores = dict(
        model.score(documents(spark, [row[:2] for row in rows]))
        .select("doc_id", "score")
        .collect()
    )
    assert [int(scores[doc_id] >= 0.3) for doc_id, _, _ in rows] == [
        label for _, _, label in rows
    ]


def test_all_edge_case_rows_are_scored_as_non_toxic(model, odd_docs, odd_rows):
    scores = [row.score for row in model.score(odd_docs).collect()]
    assert len(scores) == len(odd_rows) and 0 <= min(scores) and max(scores) < 0.3


def test_windowing_preserves_all_ngrams_of_long_text(monkeypatch):
    text = " ".join(words(Random(5), 50, "fr"))
    (expected_hashes,) = ngram_hashes(text)
    monkeypatch.setattr(toxicity, "WINDOW_CHARACTERS", 10)
    assert sorted(np.concatenate(list(ngram_hashes(text)))) == sorted(expected_hashes)


def test_predicts_non_toxic_without_positive_training_examples(
    spark, odd_docs, no_docs
):
    for docs_df, label_rows in ((no_docs, []), (odd_docs, [(1, 0), (2, 0)])):
        no_positives_model = train_toxicity(docs_df, labels(spark, label_rows))
        assert (
            max(row.score for row in no_positives_model.score(odd_docs).collect())
            < 0.05
        )
    assert no_positives_model.score(no_docs).collect() == []


def test_predicts_held_out_sample_labels_without_leakage(spark, sample_dir, tmp_path):
    labels_df = read_table(spark, sample_dir, "labels")
    scored_df = toxicity_scores(spark, sample_dir).checkpoint()
    held_out_pdf = scored_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert (
        auc(held_out_pdf.toxic == 1, held_out_pdf.score) > 0.85
        and (held_out_pdf.predicted == held_out_pdf.toxic).mean() > 0.93
    )

    read_table(spark, sample_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_labels_df = labels_df.join(scored_df, "doc_id").selectExpr(
        "doc_id", "if(held_out, 1 - toxic, toxic) as toxic"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert sorted(toxicity_scores(spark, str(tmp_path)).collect()) == sorted(
        scored_df.collect()
    )
