"""Sequence packing that places similar documents in the same training sequence."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from hearthstat.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    pack,
    split_batches,
    random_uint64,
    unpack,
)
from hearthstat.llm.hilbert import hilbert_keys
from hearthstat.llm.records import materialize_to_parquet, text_or_empty
from hearthstat.llm.tokens import Vocabulary, token_checksums
from hearthstat.operators.running import running_totals
from hearthstat.operators.sizing import SizedFrame, spread

HASHED_FEATURES = 1024


def pack_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    sequence_tokens: int = 1024,
    dimensions: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Concatenate all documents in Hilbert curve order and split the token stream into fixed-length sequences.

    Each document's token counts are feature-hashed into a vector and randomly projected down to ``dimensions``.
    Documents are globally sorted by the Hilbert key of that point, so only the last sequence can be partially filled.
    Only keys and lengths are sorted; the token ids are materialized once and shuffled once.

    Returns one row per document segment: ``doc_id``, ``start`` (token offset within the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, ``hilbert_key``, ``ids`` (token ids as bytes in the
    vocabulary's dtype) and their ``ids_crc32``. The result is independent of the input partitioning.

    Null or empty text encodes to just the end-of-text token, and long documents span multiple sequences. Ties on the
    key are broken by ``doc_id``, nulls first. Duplicate rows are each packed. Other columns are ignored.
    """
    if sequence_tokens < 1 or not 1 <= dimensions <= 31:
        raise ValueError(
            "Sequences need at least one token, and the curve from 1 to 31 dimensions."
        )
    texts_df = spread(
        docs_df.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    encoded_df = map_batches(
        texts_df,
        partial(
            _encode_with_hilbert_keys,
            vocabulary=vocabulary,
            dimensions=dimensions,
            seed=seed,
        ),
        "doc_id long, hilbert_key long, doc_tokens long, ids binary",
    )
    materialized = materialize_to_parquet(
        encoded_df.withColumns(
            {"content": xxhash64("ids"), "row": monotonically_increasing_id()}
        )
    )
    cumulative_df = running_totals(
        SizedFrame(materialized.frame.drop("ids"), materialized.rows),
        {"tokens": col("doc_tokens")},
        ["hilbert_key", "doc_id", "content", "row"],
        use_all_cores=True,
    )
    positions_df = cumulative_df.select(
        "row", (col("running_tokens") - col("doc_tokens")).alias("position")
    )
    return map_batches(
        materialized.frame.join(positions_df.hint("shuffle_hash"), "row").select(
            "doc_id", "hilbert_key", "position", "ids"
        ),
        partial(_cut, dtype=vocabulary.dtype, sequence_tokens=sequence_tokens),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, hilbert_key long, "
        "ids binary, ids_crc32 long",
    )


def assemble_sequences(
    packed_df: DataFrame,
    vocabulary: Vocabulary,
    sequence_tokens: int = 1024,
    pad_id: int = 0,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, its ``documents`` with their offsets, and ``ids``.

    A short sequence is padded to ``sequence_tokens`` unless its length is a power of two.
    """
    sorted_segments = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_segments.alias("parts")
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(sequence_tokens - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(
        repeat(lit(np.array(pad_id, vocabulary.dtype).tobytes().hex()), pad_length)
    )
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        transform("parts", lambda segment: segment.dropFields("ids")).alias(
            "documents"
        ),
        concat(
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)), padding
        ).alias("ids"),
    )


def document_hilbert_keys(
    token_ids: np.ndarray, offsets: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Compute each document's Hilbert key from its token ids."""
    num_docs = len(offsets) - 1
    token_to_feature = (
        random_uint64(int(token_ids.max()) + 1, seed) % HASHED_FEATURES
    ).astype(np.int64)
    flat_indices = (
        np.repeat(np.arange(num_docs) * HASHED_FEATURES, np.diff(offsets))
        + token_to_feature[token_ids]
    )
    counts = np.bincount(flat_indices, minlength=num_docs * HASHED_FEATURES).reshape(
        num_docs, HASHED_FEATURES
    )
    # Round to integers so the floating-point sums are exact and a key never depends on the other rows in the batch.
    vectors = np.rint(16 * np.sqrt(counts))
    projection = (
        random_uint64(HASHED_FEATURES * dimensions, seed + 1) % 2 * 2.0 - 1
    ).reshape(HASHED_FEATURES, dimensions)
    points = (
        vectors @ projection / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))
    )
    bits = min(63 // dimensions, 16)
    unit_cube_points = (1 + points / (1 + np.abs(points))) / 2
    return hilbert_keys((unit_cube_points * 2**bits).astype(np.int64), bits)


def _encode_with_hilbert_keys(
    batches: Batches, vocabulary: Vocabulary, dimensions: int, seed: int
):
    for batch in split_batches(batches, "text"):
        token_ids, offsets = vocabulary.encode(batch["text"])
        yield batch["doc_id"], document_hilbert_keys(
            token_ids, offsets, dimensions, seed
        ), np.diff(offsets), pack(token_ids, offsets)


def _cut(batches: Batches, dtype: np.dtype, sequence_tokens: int):
    for batch in split_batches(batches, "ids"):
        token_ids, offsets = unpack(batch["ids"], dtype)
        positions = batch["position"].to_numpy()
        doc_lengths = np.diff(offsets)
        first_sequence_ids = positions // sequence_tokens
        segment_counts = (
            (positions + doc_lengths - 1) // sequence_tokens - first_sequence_ids + 1
        )
        doc_idx = np.repeat(np.arange(len(batch)), segment_counts)
        sequence_ids = (
            first_sequence_ids[doc_idx]
            + np.arange(len(doc_idx))
            - lengths_to_offsets(segment_counts)[doc_idx]
        )
        segment_starts = np.maximum(
            sequence_ids * sequence_tokens - positions[doc_idx], 0
        )
        segment_offsets = np.append(offsets[doc_idx] + segment_starts, len(token_ids))
        yield (
            batch["doc_id"].take(doc_idx),
            segment_starts,
            np.diff(segment_offsets),
            doc_lengths[doc_idx],
            sequence_ids,
            (positions[doc_idx] + segment_starts) % sequence_tokens,
            batch["hilbert_key"].take(doc_idx),
            pack(token_ids, segment_offsets),
            token_checksums(token_ids, segment_offsets),
        )
