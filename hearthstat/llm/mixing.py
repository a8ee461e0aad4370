"""Mixing domains to target weights when a document may belong to several. Uses built-in functions only.

A classifier gives each document a posterior over the domains. A document that is taken at some rate then adds
rate x tokens x posterior to each domain's expected total, and the rates are fitted so that these totals meet the
targets. A token here is a run of characters between ASCII white space.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    posexplode,
    replace,
    shiftrightunsigned,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from hearthstat.functions.columns import array_literal, sum_of
from hearthstat.llm.records import (
    ASCII_WHITESPACE,
    identity,
    text_or_empty,
    wrap_rows_in_struct,
)
from hearthstat.operators.joins import join_lookup
from hearthstat.operators.sizing import collect_bounded, materialize, measure, spread

WORD_BUCKETS = 1 << 16
MAX_DOMAINS = 64
SMOOTHING = 0.1
STEPS_PER_CHECKPOINT = 10
# Part of a scarce domain lies in documents that mostly belong to others, so not all of it can be had.
REACHABLE_FRACTION = 0.98

# Log-probabilities are summed as whole millionths, so that their order cannot change a posterior.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes on hashed words. Its table has ``WORD_BUCKETS`` rows at most, and is broadcast."""

    domains: list[str]
    log_priors: list[float]
    word_weights: DataFrame

    @classmethod
    def fit(cls, labelled: DataFrame, domain_column: str) -> DomainClassifier:
        """Learn from all rows that have a domain. More than ``MAX_DOMAINS`` domains are refused."""
        domain = col(domain_column).cast("string")
        examples = labelled.where(domain.isNotNull()).select(
            domain.alias("domain"), "text"
        )
        sizes = dict(
            sorted(collect_bounded(examples.groupBy("domain").count(), MAX_DOMAINS))
        )
        words = examples.select("domain", explode(_words()).alias("word")).where(
            "word != ''"
        )
        counts = materialize(
            words.groupBy(_bucket("word").alias("bucket"), "domain").count()
        )
        totals = dict(counts.groupBy("domain").sum("count").collect())

        def log_probability(name: str) -> Column:
            count = F.sum(when(col("domain") == name, col("count")).otherwise(0))
            share = (count + SMOOTHING) / (
                totals.get(name, 0) + SMOOTHING * WORD_BUCKETS
            )
            return (log(share) * _FIXED_POINT_SCALE).cast("long")

        weights = (
            array(*map(log_probability, sizes)).cast("array<long>").alias("weights")
        )
        priors = [math.log(size / sum(sizes.values())) for size in sizes.values()]
        return cls(
            list(sizes), priors, materialize(counts.groupBy("bucket").agg(weights))
        )

    def memberships(self, docs: DataFrame) -> DataFrame:
        """A row per ``identity``: how many ``rows`` have it, its ``tokens``, and a ``posterior`` for each domain.

        Words are far from independent, so the evidence of n words counts only as that of the root of n; that leaves
        a mixed or short document with a share in several domains. Words that were never seen say nothing, and a
        document without words gets the priors.
        """
        texts = spread(docs.select(identity().alias("identity"), "text"))
        words = texts.select("identity.*", posexplode(_words()).alias("place", "word"))
        known = words.withColumn("bucket", when(col("word") != "", _bucket("word")))
        places = range(len(self.domains))
        summed = (
            known.join(broadcast(self.word_weights), "bucket", "left")
            .groupBy("doc_id", "text_hash")
            .agg(
                count_if(col("place") == 0).alias("rows"),
                F.count("bucket").alias("words"),
                *(
                    F.sum(col("weights")[place]).alias(f"evidence_{place}")
                    for place in places
                ),
            )
            .withColumn("tokens", expr("words div rows"))
        )
        damping = col("rows") * sqrt(greatest("tokens", lit(1))) * _FIXED_POINT_SCALE
        logits = [
            coalesce(f"evidence_{place}", lit(0)) / damping + self.log_priors[place]
            for place in places
        ]
        odds = transform("logits", lambda logit: exp(logit - array_max("logits")))
        total = aggregate("odds", lit(0.0), lambda so_far, more: so_far + more)
        return (
            summed.withColumn("logits", array(*logits).cast("array<double>"))
            .withColumn("odds", odds)
            .select(
                struct("doc_id", "text_hash").alias("identity"),
                "rows",
                "tokens",
                transform("odds", lambda odd: odd / total).alias("posterior"),
            )
        )


class Mixture(NamedTuple):
    """Fitted rates, and for each domain the tokens that the corpus has, that were asked for and that the rates give."""

    rates: DataFrame
    available: dict[str, float]
    targets: dict[str, float]
    expected: dict[str, float]

    def apply(self, docs: DataFrame) -> DataFrame:
        """Each row of the documents that were fitted, with all its columns, as many times as its ``copies`` say."""
        exceptions = measure(
            self.rates.where("copies != 1").select("identity", "copies")
        )
        copies = coalesce("copies", lit(1))
        drawn = join_lookup(wrap_rows_in_struct(docs), exceptions, ["identity"])
        return drawn.withColumn("copy", explode(array_repeat(lit(0), copies))).select(
            "row.*"
        )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 60,
    seed: int = 0,
) -> Mixture:
    """Find a rate from 0 to ``max_rate`` for every document, so that the domains share the tokens by ``weights``.

    By default ``total_tokens`` is what the weighted domains hold now, or less if ``max_rate`` cannot supply that. A
    domain without a weight is not steered; a weight for a domain that has no tokens is shared among the others.

    Starting from rate 1, accelerated projected-gradient steps lower the sum of each domain's squared miss over its
    size. Every step is one aggregation over a narrow table, and only the domain totals leave the executors. It
    stops once each total is within ``tolerance`` of its target, or as near as it can come; see ``expected``.

    ``rates`` has ``doc_id``, ``identity``, ``rows``, ``tokens``, the likeliest ``domain`` (the first by name on a
    tie), the ``posterior`` by domain, the ``rate``, and ``copies``: the rate, rounded up or down by a seeded hash.
    Repeated rows share one row there and each counts in the totals. A null or empty text has no tokens and follows
    the priors. Without domains every rate stays 1, or ``max_rate`` if that is less. Other columns are ignored.
    """
    if max_rate <= 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "The largest rate must be positive, and no weight may be negative."
        )
    domains = classifier.domains
    first_rate = min(1.0, float(max_rate))
    start = struct(lit(first_rate).alias("rate"), lit(first_rate).alias("previous"))
    table = materialize(classifier.memberships(docs).withColumn("state", start))
    available = _domain_token_totals(table, lit(1.0), domains)
    targets = _domain_token_targets(available, weights, total_tokens, max_rate)

    def loss(totals: Mapping[str, float]) -> float:
        return sum(
            (totals[name] - target) ** 2 / available[name]
            for name, target in targets.items()
        )

    def near(
        totals: Mapping[str, float], others: Mapping[str, float], share: float
    ) -> bool:
        return all(
            abs(totals[name] - others[name])
            <= share * (targets[name] or available[name])
            for name in targets
        )

    expected = previous = {
        name: first_rate * tokens for name, tokens in available.items()
    }
    steps, since_restart = [], 0
    for _ in range(max_steps):
        if (
            near(expected, targets, tolerance)
            or since_restart
            and near(expected, previous, tolerance / 100)
        ):
            break
        if len(steps) == STEPS_PER_CHECKPOINT:
            table = materialize(table.withColumn("state", _state_after_steps(steps)))
            steps = []
        # Totals are linear in the rates, so those of the look-ahead point need no pass of their own.
        momentum = since_restart / (since_restart + 3)
        ahead = {
            name: expected[name] + momentum * (expected[name] - previous[name])
            for name in targets
        }
        misses = [
            (ahead[name] - targets[name]) / available[name] if name in targets else 0.0
            for name in domains
        ]
        steps.append([float(max_rate), momentum, *misses])
        previous, expected = expected, _domain_token_totals(
            table, _state_after_steps(steps).rate, domains
        )
        since_restart = since_restart + 1 if loss(expected) <= loss(previous) else 0

    names = array_literal(domains, "string")
    chance = shiftrightunsigned(xxhash64("identity", lit(seed)), 11) / float(2**53)
    rates = table.withColumn("rate", _state_after_steps(steps).rate).select(
        "identity.doc_id",
        "identity",
        "rows",
        "tokens",
        get(
            names, (array_position("posterior", array_max("posterior")) - 1).cast("int")
        ).alias("domain"),
        map_from_arrays(names, "posterior").alias("posterior"),
        "rate",
        (floor("rate") + (chance < col("rate") % 1).cast("int"))
        .cast("int")
        .alias("copies"),
    )
    return Mixture(rates, available, targets, expected)


def _words() -> Column:
    """The text cut at each white-space character, which leaves empty strings where several meet."""
    text = text_or_empty()
    for blank in ASCII_WHITESPACE.replace(" ", ""):
        text = replace(text, lit(blank), lit(" "))
    return split(text, " ")


def _bucket(word: str) -> Column:
    return F.hash(word).bitwiseAND(WORD_BUCKETS - 1)


def _domain_token_totals(
    table: DataFrame, rate: Column, domains: Sequence[str]
) -> dict[str, float]:
    if not domains:
        return {}
    taken = table.select(
        "posterior", (rate * col("tokens") * col("rows")).alias("taken")
    )
    sums = taken.agg(
        *(
            F.sum(col("taken") * col("posterior")[place])
            for place in range(len(domains))
        )
    ).first()
    return {name: total or 0.0 for name, total in zip(domains, sums)}


def _domain_token_targets(
    available: Mapping[str, float],
    weights: Mapping[str, float],
    total_tokens: float | None,
    max_rate: float,
) -> dict[str, float]:
    present = {
        name: weight for name, weight in weights.items() if available.get(name, 0) >= 1
    }
    if not any(present.values()):
        return dict.fromkeys(present, 0.0)
    shares = {name: weight / sum(present.values()) for name, weight in present.items()}
    if total_tokens is None:
        reachable = min(
            max_rate * available[name] / share
            for name, share in shares.items()
            if share
        )
        total_tokens = min(
            sum(available[name] for name in shares), REACHABLE_FRACTION * reachable
        )
    return {name: share * total_tokens for name, share in shares.items()}


def _state_after_steps(steps: Sequence[Sequence[float]]) -> Column:
    """Each document's ``state`` after these steps, each of which is its upper bound, its momentum and the misses."""

    def descend(state: Column, step: Column) -> Column:
        slope = sum_of(
            col("posterior")[place] * step[2 + place]
            for place in range(len(steps[0]) - 2)
        )
        moved = state.rate + step[1] * (state.rate - state.previous) - slope
        return struct(
            least(greatest(moved, lit(0.0)), step[0]).alias("rate"),
            state.rate.alias("previous"),
        )

    return (
        aggregate(array_literal(steps, "array<double>"), col("state"), descend)
        if steps
        else col("state")
    )
