"""Pipeline from raw documents to packed training sequences, in five stages that are each persisted as Parquet.

Each stage takes (spark, docs, sf_dir); ``sf_dir`` is the data directory, whose labelled documents train the classifiers.
All stages except the last return complete input rows, including any extra columns. Handling of nulls, empty texts, ties
and duplicate rows is defined by each stage's operator, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthstat.llm.exact_dedup import find_exact_duplicates
from hearthstat.llm.lsh_forest import LshForest
from hearthstat.llm.mixing import fit_mixture
from hearthstat.llm.packing import pack_documents
from hearthstat.llm.queries import (
    LANGUAGE_WEIGHTS,
    TOXICITY_THRESHOLD,
    train_language_classifier,
    read_table,
    train_toxicity_model,
)
from hearthstat.llm.records import (
    drop_documents,
    keep_documents,
    materialize_to_parquet,
)
from hearthstat.llm.tokens import Vocabulary
from hearthstat.session import new_checkpoint_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents flagged by the toxicity model. All others are kept, including duplicate and empty ones."""
    scored = train_toxicity_model(spark, sf_dir).score(docs)
    return drop_documents(docs, scored.where(col("score") >= TOXICITY_THRESHOLD))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest row, breaking ties by smallest id."""
    return keep_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return keep_documents(docs, LshForest(threshold=0.8).near_duplicates(docs))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample languages that exceed their target weight. Never upsample, as that would undo the deduplication."""
    return fit_mixture(
        docs, train_language_classifier(spark, sf_dir), LANGUAGE_WEIGHTS, max_rate=1
    ).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks, with their ids, into sequences of 1,024 tokens."""
    return pack_documents(docs, Vocabulary.load(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each to a new ``<output_dir>/<stage>``."""
    base_dir = output_dir or new_checkpoint_folder(spark).location
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(
            stage(spark, docs, sf_dir), f"{base_dir}/{name}"
        ).frame
    return docs
