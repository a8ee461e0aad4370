"""Small test corpora. All text is synthetic."""

import random

from hearthstat.operators.sizing import create_small_df

SYLLABLES = {
    "en": ["th", "an", "ing", "er", "ou", "st", "ly", "ed"],
    "de": ["sch", "ung", "ü", "keit", "ge", "ach", "pf", "ß"],
    "fr": ["é", "eau", "oi", "que", "ment", "è", "ier", "ç"],
}
# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "identity",
    "kept",
    "key",
    "bucket",
    "score",
    "count",
    "copies",
    "node",
    "start",
    "a.b",
]


def words(rng, n_words, lang="en"):
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(rng, n_words, lang="en"):
    return " ".join(words(rng, n_words, lang))


def edge_case_documents():
    """Return (doc_id, text) rows covering nulls, blanks, a very long text, and duplicate texts, rows and IDs."""
    rng = random.Random(1)
    base_rows = [
        (doc_id, generate_text(rng, rng.randint(1, 300), rng.choice(list(SYLLABLES))))
        for doc_id in range(40)
    ]
    return [
        *base_rows,
        (40, None),
        (41, ""),
        (42, " \t\r\n\x0b\x0c"),
        (43, generate_text(rng, 60_000, "fr")),
        (44, base_rows[3][1]),
        (45, base_rows[3][1].replace(" ", " \n")),
        (46, "<|endoftext|> \U0001f3e0 é    \x00 It's 12,5.\n\n  Done "),
        (-(2**63), "the least id"),
        (2**63 - 1, "the greatest id"),
        (None, "a text without an id"),
        (None, base_rows[5][1]),
        (7, "another text under a repeated id"),
        base_rows[9],
    ]


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame with an extra null column for each conflicting column name."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    padded_rows = [(*row, *[None] * len(CONFLICTING_COLUMN_NAMES)) for row in rows]
    return create_small_df(
        spark, padded_rows, f"doc_id long, text string, {extra_schema}"
    ).repartition(partitions)


def nulls_last(doc_id):
    return doc_id is None, doc_id or 0
