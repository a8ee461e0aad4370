"""Toxicity scoring with logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and bigrams" (2012). Using character rather than word n-grams handles
inflected and compound terms in any language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    desc,
    greatest,
    lit,
    log,
    xxhash64,
)

from hearthstat.llm.batches import (
    Batches,
    map_batches,
    pack_rows,
    split_batches,
    unpack_rows,
)
from hearthstat.llm.records import identity, text_or_empty
from hearthstat.operators.sizing import materialize, spread

SHORTEST_GRAM, LONGEST_GRAM = 3, 7
HASH_BITS = 22
WINDOW_CHARACTERS = 1 << 18
# Critical value of the G-test at p = 0.01.
MIN_EVIDENCE = 6.6
# Additive smoothing: pseudo-count of texts per n-gram, split between the classes in proportion to their size.
SMOOTHING_TEXTS = 16
FEATURE_LEVELS = 255
# Soft lower bound on the L2 norm used to normalize scaled features, so that small vectors are not amplified.
MIN_FEATURE_NORM = 4.0

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ASCII_FOLDED = np.array(
    [code if chr(code).isalnum() else ord(" ") for code in range(128)], np.uint32
)


@dataclass(frozen=True)
class NgramFeatures:
    """Feature extractor for a model's selected n-gram hashes."""

    grams: np.ndarray

    def of(self, text: str) -> np.ndarray:
        """Return each n-gram's saturating frequency from 0 to 255; once per 1,000 characters is about the midpoint.

        Binary presence would make every long text look toxic, and a raw rate would let one repeated word dominate.
        """
        counts = np.zeros(len(self.grams))
        for grams in ngram_hashes(text):
            columns = self._columns[grams]
            counts += np.bincount(columns[columns >= 0], minlength=len(counts))
        return np.ceil(
            FEATURE_LEVELS * counts / (counts + (len(text) + 200) / 1000)
        ).astype(np.uint8)

    @cached_property
    def _columns(self) -> np.ndarray:
        columns = np.full(1 << HASH_BITS, -1, np.min_scalar_type(-len(self.grams) - 1))
        columns[self.grams] = np.arange(len(self.grams))
        return columns


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed n-grams, their log-count ``ratios``, and the ``weights`` fitted on the scaled features."""

    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``identity`` and a full-text toxicity ``score`` from 0 to 1 for each input row.

        The score depends only on the text, so identical texts get identical scores. Null or empty text scores the
        same as text with no known n-grams. Other columns are ignored, and no shuffle is needed.
        """
        texts = spread(
            docs.select(identity().alias("identity"), text_or_empty().alias("text"))
        )
        scored = map_batches(
            texts,
            self._score,
            "identity struct<doc_id: long, text_hash: long>, score double",
        )
        return scored.select("identity.doc_id", "identity", "score")

    def _score(self, batches: Batches):
        features = NgramFeatures(self.grams)
        scale = self.ratios / FEATURE_LEVELS
        for batch in split_batches(batches, "text"):
            vectors = (features.of(text) * scale for text in batch["text"].to_pylist())
            margins = np.array(
                [vector @ self.weights / _length(vector) for vector in vectors]
            )
            yield batch["identity"], _sigmoid(margins + self.intercept)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 4096,
    penalty: float = 0.02,
) -> ToxicityModel:
    """Train a model on the documents labeled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Up to ``max_examples`` documents are sampled by a hash of their id. Spark counts n-grams per class and selects
    the ``max_features`` most discriminative ones. Only the final feature matrix, at most ``max_examples`` times
    ``max_features`` bytes, is fitted on the driver.

    Rows with a null id or any other label are ignored, and an id with conflicting labels is treated as toxic. If
    there are no toxic examples, every score is near 0.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    n_total, n_toxic = examples.agg(F.count("*"), count_if(col("toxic") == 1)).first()
    prior_log_odds = float(np.log((n_toxic + 0.01) / (n_total - n_toxic + 1)))
    selected = (
        _select_discriminative_ngrams(examples, n_toxic, n_total - n_toxic)
        .limit(max_features)
        .collect()
        if 0 < n_toxic < n_total
        else []
    )
    grams = np.array([row.gram for row in selected], np.int64)
    ratios = np.array([row.ratio for row in selected])
    if not selected:
        return ToxicityModel(grams, ratios, np.zeros(0), prior_log_odds)

    table = map_batches(
        examples, partial(_extract_features, grams=grams), "toxic int, features binary"
    ).toArrow()
    table = table.sort_by(
        [("toxic", "ascending"), ("features", "ascending")]
    ).combine_chunks()
    features_by_class = np.split(
        unpack_rows(table["features"].chunk(0), np.uint8), [n_total - n_toxic]
    )
    # Scale by leave-one-out ratios: including an example's own count would leak its label through its rare n-grams.
    scales = np.array([row.ratios_without_one for row in selected]).T / FEATURE_LEVELS
    return ToxicityModel(
        grams, ratios, *_fit_logistic_regression(features_by_class, scales, penalty)
    )


def ngram_hashes(text: str) -> Iterator[np.ndarray]:
    """Yield the hashes of all n-grams in the lowercased text, one window at a time.

    ASCII punctuation is treated as a space. An n-gram may start or end with a space but never spans one, since
    cross-word n-grams are numerous and their correlation with the label is mostly spurious.
    """
    padded = f" {text.lower()} "
    for start in range(0, len(padded), WINDOW_CHARACTERS):
        window = padded[start : start + WINDOW_CHARACTERS + LONGEST_GRAM - 1]
        codes = np.frombuffer(window.encode("utf-32-le"), np.uint32)
        codes = np.where(codes < 128, _ASCII_FOLDED[codes & 127], codes)
        rolling_hash = codes * _HASH_MULTIPLIER
        in_word = codes != ord(" ")
        hashes = []
        is_valid = np.arange(len(codes) - 1) < WINDOW_CHARACTERS
        for length in range(2, LONGEST_GRAM + 1):
            rolling_hash = (
                (rolling_hash[:-1] ^ rolling_hash[:-1] >> 15) + codes[length - 1 :]
            ) * _HASH_MULTIPLIER
            if length >= SHORTEST_GRAM:
                hashes.append(rolling_hash[is_valid])
            is_valid = (is_valid & in_word[length - 1 :])[:-1]
        yield np.concatenate(hashes) >> 32 - HASH_BITS


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    doc_labels = (
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sampled = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    repartitioned = texts.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "doc_id"
    )
    deduplicated = repartitioned.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    return materialize(deduplicated.drop("doc_id"))


def _count_ngrams(batches: Batches):
    """Count each n-gram's document frequency in the partition's clean and toxic texts."""
    counts = np.zeros((2, 1 << HASH_BITS), np.int32)
    for batch in split_batches(batches, "text"):
        for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            # NumPy fancy indexing increments a repeated index only once.
            counts[label][reduce(np.union1d, ngram_hashes(text))] += 1
    grams = np.flatnonzero(counts[0] | counts[1])
    yield grams, counts[0][grams], counts[1][grams]


def _select_discriminative_ngrams(
    examples: DataFrame, n_toxic: int, n_clean: int
) -> DataFrame:
    """Return the n-grams whose frequency differs by class, with their log-count ratios, by descending G statistic."""
    partition_counts = map_batches(
        examples, _count_ngrams, "gram long, clean int, toxic int"
    )
    counts = partition_counts.groupBy("gram").sum("clean", "toxic")
    clean = col("sum(clean)")
    toxic = col("sum(toxic)")
    n_total = n_toxic + n_clean

    def entropy(doc_freq: Column, n_docs: int) -> Column:
        return -sum(
            count * log(greatest(count, lit(1)) / n_docs)
            for count in (doc_freq, n_docs - doc_freq)
        )

    def log_ratio(clean_count: Column, toxic_count: Column) -> Column:
        smoothing = SMOOTHING_TEXTS / n_total
        rates = [
            greatest(rate, lit(0.0)) + smoothing
            for rate in (clean_count / n_clean, toxic_count / n_toxic)
        ]
        return log(rates[1] / rates[0])

    g_statistic = 2 * (
        entropy(clean + toxic, n_total)
        - entropy(clean, n_clean)
        - entropy(toxic, n_toxic)
    )
    leave_one_out = array(
        log_ratio(clean - 1, toxic), log_ratio(clean, toxic - 1)
    ).alias("ratios_without_one")
    scored = counts.select(
        "gram",
        g_statistic.alias("evidence"),
        log_ratio(clean, toxic).alias("ratio"),
        leave_one_out,
    )
    return scored.where(col("evidence") >= MIN_EVIDENCE).orderBy(
        desc("evidence"), "gram"
    )


def _extract_features(batches: Batches, grams: np.ndarray):
    features = NgramFeatures(grams)
    for batch in split_batches(batches, "text"):
        yield batch["toxic"], pack_rows(
            np.stack([features.of(text) for text in batch["text"].to_pylist()])
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _length(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.vecdot(vectors, vectors) + MIN_FEATURE_NORM**2)


def _fit_logistic_regression(
    features_by_class: list[np.ndarray], scales: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit L2-regularized logistic regression on per-class uint8 features and scales; return weights and intercept."""
    blocks = [
        (rows, _length(rows * scales[label]), label)
        for label, matrix in enumerate(features_by_class)
        for rows in np.array_split(matrix, len(matrix) // 128 + 1)
    ]

    def loss_and_gradient(point: np.ndarray) -> tuple[float, np.ndarray]:
        weights = point[:-1]
        loss = penalty / 2 * weights @ weights
        gradient = np.append(penalty * weights, 0)
        scaled_weights = (weights * scales).astype(np.float32)
        for block, norms, label in blocks:
            rows = block.astype(np.float32)
            margins = rows @ scaled_weights[label] / norms + point[-1]
            errors = _sigmoid(margins) - label
            loss += (np.logaddexp(0, margins) - label * margins).sum()
            gradient += np.append(
                (errors / norms).astype(np.float32) @ rows * scales[label], errors.sum()
            )
        return loss, gradient

    solution = _minimise_lbfgs(loss_and_gradient, np.zeros(scales.shape[1] + 1))
    return solution[:-1], float(solution[-1])


def _minimise_lbfgs(
    objective: Callable, point: np.ndarray, steps: int = 120, history_size: int = 10
) -> np.ndarray:
    """Minimize a convex ``objective`` returning (loss, gradient), using L-BFGS with a backtracking line search."""
    (loss, gradient), history = objective(point), []
    for _ in range(steps):
        direction, alphas = gradient.copy(), []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction -= alphas[-1] * delta_grad
        delta_x, delta_grad = (
            history[-1]
            if history
            else (gradient, gradient * (1 + np.linalg.norm(gradient)))
        )
        direction *= (
            delta_x @ delta_grad / max(delta_grad @ delta_grad, np.finfo(float).tiny)
        )
        for delta_x, delta_grad in history:
            direction += delta_x * (
                alphas.pop() - delta_grad @ direction / (delta_x @ delta_grad)
            )

        for step in 0.5 ** np.arange(25):
            new_loss, new_gradient = objective(point - step * direction)
            if new_loss <= loss - 1e-4 * step * gradient @ direction:
                break
        if loss - new_loss <= 1e-6 * loss:
            break
        history = [
            *history[1 - history_size :],
            (-step * direction, new_gradient - gradient),
        ]
        point = point - step * direction
        loss = new_loss
        gradient = new_gradient
    return point
