"""Queries that run the operators on the full tables in a data directory and return compact, auditable results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat,
    crc32,
    length,
    lit,
    sha2,
    transform,
)

from hearthstat.llm.chat_template import format_chats, extract_masked_texts, parse_turns
from hearthstat.llm.exact_dedup import find_exact_duplicates
from hearthstat.llm.lsh_forest import LshForest
from hearthstat.llm.mixing import DomainClassifier, fit_mixture
from hearthstat.llm.packing import pack_documents
from hearthstat.llm.pivot_index import PivotIndex
from hearthstat.llm.records import materialize_to_parquet, text_or_empty
from hearthstat.llm.sharding import record_size, write_shards
from hearthstat.llm.token_files import read_token_files, write_token_files
from hearthstat.llm.tokens import Vocabulary
from hearthstat.llm.toxicity import ToxicityModel, train_toxicity
from hearthstat.operators.joins import join_lookup
from hearthstat.operators.sizing import measure
from hearthstat.session import new_checkpoint_folder

TOXICITY_THRESHOLD = 0.3
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.175, "fr": 0.175, "es": 0.15}

# DuckDB SQL equivalent of ``exact_duplicate_texts``.
EXACT_DUPLICATE_TEXTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first(doc_id) OVER preferred AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER preferred = 1 AS kept, sha256(content) AS text_sha256
FROM texts
WINDOW preferred AS (PARTITION BY content ORDER BY code_points DESC, doc_id NULLS LAST)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate that is true for the 25% of document ids in the held-out test split."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out split."""
    train_labels_df = read_table(spark, data_dir, "labels").where(~is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels_df)


def train_language_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Train a ``lang`` classifier on the reviewed documents, i.e. those that appear in ``labels``."""
    reviewed_ids = measure(
        read_table(spark, data_dir, "labels").select("doc_id").distinct()
    )
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return DomainClassifier.fit(
        join_lookup(docs_df, reviewed_ids, ["doc_id"], "semi"), "lang"
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling rates that make each language's token share match ``LANGUAGE_WEIGHTS``."""
    docs_df = read_table(spark, data_dir, "documents")
    return fit_mixture(
        docs_df, train_language_classifier(spark, data_dir), LANGUAGE_WEIGHTS
    ).rates.drop("identity", "rows")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its predicted label, and whether it was held out of training."""
    scored_df = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_shards: int = 24,
) -> DataFrame:
    """Shuffle the documents into shards balanced by row count, and list the contents of the written shards."""
    docs_df = read_table(spark, data_dir, "documents")
    return write_shards(
        docs_df, output_dir or new_checkpoint_folder(spark).location, num_shards
    ).select(
        "doc_id",
        record_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment within the 1,024-token training sequences."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), Vocabulary.load(spark)
    ).drop("ids")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at a cosine similarity threshold of 0.95."""
    return PivotIndex(threshold=0.95).near_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard similarity threshold of 0.85 over five-word shingles."""
    return (
        LshForest(threshold=0.85)
        .near_duplicates(read_table(spark, data_dir, "documents"))
        .drop("identity")
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents' token ids to binary files, then read back one row of metadata per document."""
    folder = output_dir or new_checkpoint_folder(spark).location
    write_token_files(
        read_table(spark, data_dir, "documents"), folder, Vocabulary.load(spark)
    )
    return read_token_files(spark, folder, with_ids=False)


def exact_duplicate_texts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), output_dir
    ).drop("identity")


def formatted_chat_digests(
    records_df: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Format and write JSON chat records, then hash the turns and loss-masked text read back from the output."""
    formatted_df = materialize_to_parquet(format_chats(records_df), output_dir).frame
    parsed_df = formatted_df.withColumns(
        {
            "turns": parse_turns(col("formatted")),
            "trained": array_join(
                extract_masked_texts(col("formatted"), col("loss_mask")), ""
            ),
        }
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        array_size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "layout",
    )
