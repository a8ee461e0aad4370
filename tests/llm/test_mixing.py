"""Tests for soft-membership mixing: classification of unseen texts and optimality of the sampling rates."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pytest import approx

from hearthstat.llm.mixing import DomainClassifier, fit_mixture
from hearthstat.operators.sizing import create_small_df
from tests.llm.made_up import documents, generate_text

LANGS = ["en", "en", "en", "en", "de", "fr"]


@pytest.fixture(scope="module")
def classifier(spark):
    rng = Random(0)
    rows = [
        *((generate_text(rng, 200, lang), lang) for lang in ["en", "de", "fr"] * 40),
        (None, "en"),
        ("no domain", None),
    ]
    return DomainClassifier.fit(
        create_small_df(spark, rows, "text string, lang string"), "lang"
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Return 1,200 monolingual documents followed by 300 bilingual ones."""
    rng = Random(1)
    texts = [
        generate_text(rng, rng.randint(20, 80), LANGS[i % 6]) for i in range(1_200)
    ]
    texts += [
        f"{generate_text(rng, 20, 'en')} {generate_text(rng, 20, 'fr')}"
        for _ in range(300)
    ]
    return documents(spark, list(enumerate(texts))).checkpoint()


def mixture_to_arrays(mixture):
    rows = sorted(mixture.rates.collect(), key=lambda row: row.doc_id)
    posteriors = np.array(
        [[row.posterior[domain] for domain in mixture.available] for row in rows]
    )
    return (
        rows,
        posteriors,
        np.array([row.tokens for row in rows]),
        np.array([row.rate for row in rows]),
    )


def test_expected_and_sampled_token_counts_match_targets(
    classifier, corpus, runs_python
):
    mixture = fit_mixture(corpus, classifier, {"en": 2, "de": 1, "fr": 1, "unknown": 5})
    rows, posteriors, token_counts, rates = mixture_to_arrays(mixture)
    assert [row.domain for row in rows[:1_200]] == LANGS * 200
    assert (
        posteriors.sum(axis=1) == approx(1)
        and (posteriors[1_200:].max(axis=1) < 0.9).mean() > 0.3
    )
    targets = token_counts.sum() * np.array([0.25, 0.5, 0.25])
    assert (rates * token_counts) @ posteriors == approx(targets, rel=1e-3)
    assert (rates * token_counts) @ posteriors == approx(
        list(mixture.expected.values())
    )

    mixed_df = mixture.apply(corpus)
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert [copy_counts[row.doc_id] for row in rows] == [
        row.copies for row in rows
    ] and mixed_df.columns == corpus.columns
    assert ([row.copies for row in rows] * token_counts) @ posteriors == approx(
        targets, rel=0.07
    )
    assert not runs_python(classifier.memberships(corpus)) and not runs_python(mixed_df)


def test_infeasible_targets_yield_least_squares_optimum(classifier, corpus):
    mixture = fit_mixture(
        corpus, classifier, {"en": 1, "de": 1, "fr": 8}, total_tokens=30_000, max_rate=1
    )
    _, posteriors, token_counts, rates = mixture_to_arrays(mixture)
    available, targets = (
        np.array([totals[domain] for domain in classifier.domains])
        for totals in mixture[1:3]
    )

    def compute_residuals(candidate_rates):
        return ((candidate_rates * token_counts) @ posteriors - targets) / available

    optimal_rates = np.ones(len(rates))
    for _ in range(5_000):
        optimal_rates = (
            optimal_rates - posteriors @ compute_residuals(optimal_rates)
        ).clip(0, 1)
    assert rates.min() >= 0 and rates.max() == 1 and compute_residuals(rates)[2] < -0.2
    assert compute_residuals(rates) ** 2 @ available == approx(
        compute_residuals(optimal_rates) ** 2 @ available, rel=2e-3
    )


def test_edge_case_rows_are_counted_and_preserved_without_target_weights(
    classifier, odd_docs, odd_rows
):
    mixture = fit_mixture(odd_docs, classifier, {})
    assert sum(mixture.available.values()) == approx(
        sum(len((text or "").encode().split()) for _, text in odd_rows)
    )
    assert Counter(
        (row.doc_id, row.text) for row in mixture.apply(odd_docs).collect()
    ) == Counter(odd_rows)
    (empty_doc,) = mixture.rates.where("doc_id = 40").collect()
    priors = {"de": 40 / 121, "en": 41 / 121, "fr": 40 / 121}
    assert (empty_doc.tokens, empty_doc.domain, empty_doc.posterior) == (
        0,
        "en",
        approx(priors),
    )


def test_handles_empty_input_and_classifier_without_domains(
    classifier, no_docs, odd_docs
):
    assert fit_mixture(no_docs, classifier, {"en": 1}).apply(no_docs).collect() == []
    rates_df = fit_mixture(
        odd_docs, DomainClassifier.fit(no_docs, "key"), {"en": 1}
    ).rates
    assert {(row.domain, row.rate, row.copies) for row in rates_df.collect()} == {
        (None, 1.0, 1)
    }
