"""Near-duplicate detection for embeddings using a pivot-permutation index (Chavez, Figueroa and Navarro, 2008).

Similar vectors rank a set of reference points (pivots) in nearly the same order. A vector's signature is its nearest
pivots sorted by distance, and it is added to the inverted lists of the first few. Two vectors in the same list are a
candidate pair if their signatures share enough pivots, and are linked if their exact cosine similarity is high enough.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, FloatType

from hearthstat.llm.batches import (
    Batches,
    map_batches,
    split_batches,
    unpack,
    unpack_rows,
    rebatch_by_group,
)
from hearthstat.llm.components import (
    connected_components,
    deduplicate_edges,
    deduplicate_nodes,
    assign_component_ids,
    local_connected_components,
)
from hearthstat.llm.records import checkpoint_and_coalesce, materialize_to_parquet
from hearthstat.operators.joins import join_lookup
from hearthstat.operators.sizing import SizedFrame, spread

MIN_PIVOTS = 64
PIVOTS_PER_SQRT_N = 4
MAX_SCORES_PER_CHUNK = 1 << 22
# An inverted list longer than this multiple of the mean length is treated as skewed and split across tasks.
OVERSIZED_LIST_FACTOR = 3

_TILE_KEYS = ("pivot", "width", "low", "high")


@dataclass(frozen=True)
class PivotIndex:
    """Links vectors whose double-precision cosine similarity is at least ``threshold``.

    The search is approximate: it can have false negatives but no false positives. For n vectors, 4 * sqrt(n) pivots
    are sampled, capped at ``max_pivots``. A vector's signature is its ``described`` nearest pivots, and it is indexed
    under the first ``listed`` of them. A candidate pair must share at least ``min_shared`` signature pivots.

    An inverted list normally goes to a single task, so a vector is shuffled once per list. Only lists that are skewed
    or larger than ``block_bytes`` are split into blocks; each pair of blocks forms a tile that is searched separately.
    """

    threshold: float = 0.95
    described: int = 16
    listed: int = 5
    min_shared: int = 4
    max_pivots: int = 16_384
    block_bytes: int = 32 << 20
    step_vectors: int = 1024

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 1 <= self.listed <= self.described < 256:
            raise ValueError(
                f"{self} needs a threshold in (0, 1] and 1 <= listed <= described < 256."
            )

    def near_duplicates(self, embeddings_df: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

        ``n_links`` is the number of other rows directly linked to the row, and ``component_id`` is the smallest id in
        its connected component. Identical vectors are deduplicated before the search, and each tile emits only link
        counts and a spanning forest rather than all pairs. Vectors that are null, empty or all zero, or that contain a
        null or non-finite element, are never linked; nor are vectors of different lengths. Duplicate rows are linked
        to each other. A null id is kept only if its component has no non-null id. Other columns are ignored.
        """
        embedding_type = embeddings_df.schema["embedding"].dataType
        is_float32 = (
            isinstance(embedding_type, ArrayType)
            and embedding_type.elementType == FloatType()
        )
        dtype, element_type = ("<f4", "float") if is_float32 else ("<f8", "double")
        input_df = embeddings_df.select(
            col("vec_id").cast("long"), col("embedding").cast(f"array<{element_type}>")
        )
        schema = "vec_id long, fingerprint binary, vector binary"
        vectors_df = materialize_to_parquet(
            map_batches(spread(input_df), _extract_valid_vectors, schema)
        ).frame
        nodes = deduplicate_nodes(vectors_df.where("vector is not null"), "vec_id")

        matches_df = checkpoint_and_coalesce(self._search(nodes, dtype)).frame
        labels = connected_components(
            checkpoint_and_coalesce(
                deduplicate_edges(matches_df.selectExpr("node as a", "root as b"))
            )
        )
        degrees_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
        components_df = assign_component_ids(nodes.frame, labels, "vec_id").join(
            degrees_df, "node", "left"
        )
        n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
        component_lookup = checkpoint_and_coalesce(
            components_df.select("fingerprint", "component_id", n_links)
        )

        component_id = coalesce("component_id", "vec_id")
        return join_lookup(
            vectors_df.drop("vector"), component_lookup, ["fingerprint"]
        ).select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )

    def _search(self, nodes: SizedFrame, dtype: str) -> DataFrame:
        """Return one row per tile and linked ``node``, with its count of linked rows and its component ``root``."""
        tiles_df = (
            self._tiles(nodes, dtype)
            .repartition(*_TILE_KEYS)
            .sortWithinPartitions(*_TILE_KEYS, "block")
        )
        return map_batches(
            tiles_df,
            partial(self._search_tiles, dtype=dtype),
            "node long, links long, root long",
        )

    def _tiles(self, nodes: SizedFrame, dtype: str) -> DataFrame:
        """Build the inverted lists, replicating each node and its signature to every tile containing its ``block``."""
        pivot_vectors = self._choose_pivots(nodes, dtype)
        pivots = nodes.frame.sparkSession.sparkContext.broadcast(pivot_vectors)
        signatures_df = materialize_to_parquet(
            map_batches(
                spread(nodes.frame.select("node", "copies", "vector")),
                partial(self._describe, pivots=pivots, dtype=dtype),
                "node long, copies long, vector binary, nearest array<int>",
            )
        ).frame
        postings_df = signatures_df.withColumn("width", octet_length("vector"))
        postings_df = postings_df.withColumn(
            "pivot", explode(F.slice("nearest", 1, self.listed))
        )
        list_sizes_df = postings_df.groupBy("pivot", "width").count().where("count > 1")
        skew_threshold = max(
            self.step_vectors,
            OVERSIZED_LIST_FACTOR
            * nodes.rows
            * self.listed
            / max(len(pivot_vectors), 1),
        )
        max_block_rows = self.block_bytes / (col("width") + 4 * self.described)
        num_blocks = ceil(col("count") / least(lit(skew_threshold), max_block_rows))
        block_counts = checkpoint_and_coalesce(
            list_sizes_df.withColumn("blocks", num_blocks).drop("count")
        )

        blocked_df = join_lookup(postings_df, block_counts, ["pivot", "width"], "inner")
        blocked_df = blocked_df.withColumn(
            "block", pmod(xxhash64("node"), col("blocks"))
        )
        replicated_df = blocked_df.withColumn(
            "other", explode(sequence(lit(0), col("blocks") - 1))
        )
        tiles_df = replicated_df.withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        return tiles_df.drop("blocks", "other")

    def _choose_pivots(self, nodes: SizedFrame, dtype: str) -> np.ndarray:
        """Sample unit vectors as pivots, pruning them so that no two are within twice the threshold angle.

        If one cluster of near-duplicates held many pivots, its members would rank them arbitrarily and be separated.
        """
        sample_size = min(
            max(MIN_PIVOTS, PIVOTS_PER_SQRT_N * math.isqrt(nodes.rows)), self.max_pivots
        )
        sample_keys_df = (
            nodes.frame.select("fingerprint").orderBy("fingerprint").limit(sample_size)
        )
        sample = (
            nodes.frame.join(broadcast(sample_keys_df), "fingerprint")
            .select("fingerprint", "vector")
            .toArrow()
        )
        if not sample.num_rows:
            return np.zeros((0, 0), np.float32)
        unit_vectors = _to_unit_vectors(
            sample.sort_by("fingerprint")["vector"].combine_chunks(), dtype
        ).astype(np.float32)
        max_similarity = max(2 * self.threshold**2 - 1, 0.5)
        num_pivots = 0
        for candidate in unit_vectors:
            if (unit_vectors[:num_pivots] @ candidate < max_similarity).all():
                unit_vectors[num_pivots] = candidate
                num_pivots += 1
        return unit_vectors[:num_pivots]

    def _describe(self, batches: Batches, pivots: Broadcast, dtype: str):
        pivot_vectors = pivots.value.astype(np.float64)
        signature_length = min(self.described, len(pivot_vectors))
        for batch in split_batches(batches, "vector"):
            unit_vectors = _to_unit_vectors(
                batch["vector"], dtype, pivot_vectors.shape[1]
            )
            nearest = []
            for chunk in np.array_split(
                unit_vectors,
                len(unit_vectors) * len(pivot_vectors) // MAX_SCORES_PER_CHUNK + 1,
            ):
                distances = -chunk @ pivot_vectors.T
                top_k = np.argpartition(distances, signature_length - 1, axis=1)[
                    :, :signature_length
                ]
                nearest.append(
                    np.take_along_axis(
                        top_k,
                        np.take_along_axis(distances, top_k, 1).argsort(axis=1),
                        1,
                    )
                )
            signatures = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * signature_length,
                np.concatenate(nearest).ravel(),
            )
            yield *batch.columns, signatures

    def _search_tiles(self, batches: Batches, dtype: str):
        for batch, bounds in rebatch_by_group(batches, *_TILE_KEYS):
            matches = [
                self._search_tile(batch.slice(start, stop - start), dtype)
                for start, stop in pairwise(bounds)
            ]
            yield np.concatenate(matches, axis=1)

    def _search_tile(self, tile: pa.RecordBatch, dtype: str) -> np.ndarray:
        """Compare the tile's two blocks in chunks of ``step_vectors``, merging connected components incrementally."""
        pivot, _, low_block, high_block = (tile[name][0].as_py() for name in _TILE_KEYS)
        node_ids, copies, block_ids = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        signatures = tile["nearest"].flatten().to_numpy().reshape(len(tile), -1)
        vectors = _rescale_vectors(unpack_rows(tile["vector"], dtype))
        norms = np.linalg.norm(vectors, axis=1)

        def split_block(block_id: int) -> list[np.ndarray]:
            indices = np.flatnonzero(block_ids == block_id)
            return [
                indices[start : start + self.step_vectors]
                for start in range(0, len(indices), self.step_vectors)
            ]

        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left, right in product(split_block(low_block), split_block(high_block)):
            if left[0] >= right[-1]:
                continue
            is_candidate = self._candidates(
                signatures[left], signatures[right], pivot
            ) & (left[:, None] < right)
            left_mask = is_candidate.any(axis=1)
            right_mask = is_candidate.any(axis=0)
            left, right = left[left_mask], right[right_mask]
            similarities = (
                vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            )
            is_linked = is_candidate[np.ix_(left_mask, right_mask)] & (
                similarities >= self.threshold
            )
            if is_linked.any():
                link_counts[left] += is_linked @ copies[right]
                link_counts[right] += copies[left] @ is_linked
                src, dst = np.nonzero(is_linked)
                roots = local_connected_components(
                    len(tile), roots[left[src]], roots[right[dst]]
                )[roots]
        return np.stack([node_ids, link_counts, node_ids[roots]])[:, link_counts > 0]

    def _candidates(
        self, left: np.ndarray, right: np.ndarray, pivot: int
    ) -> np.ndarray:
        """Return a mask of the signature pairs that share enough pivots.

        A pair that appears in several inverted lists is counted only in the list with the lowest pivot.
        """
        lower_pivots = (
            np.where(side[:, : self.listed] < pivot, side[:, : self.listed], -1)
            for side in (left, right)
        )
        return (
            _count_shared_pivots(left, right) >= min(self.min_shared, left.shape[1])
        ) & (_count_shared_pivots(*lower_pivots) == 0)


def _extract_valid_vectors(batches: Batches):
    for batch in batches:
        vectors = [
            (
                vector.tobytes()
                if vector is not None and np.isfinite(vector).all() and vector.any()
                else None
            )
            for vector in batch["embedding"].to_numpy(zero_copy_only=False)
        ]
        yield batch["vec_id"], [
            vector and xxhash.xxh3_128_digest(vector) for vector in vectors
        ], vectors


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row so that squaring cannot overflow. Scaling by a power of two is exact."""
    vectors_f64 = vectors.astype(np.float64)
    return np.ldexp(
        vectors_f64, -np.frexp(np.abs(vectors_f64).max(axis=1, keepdims=True))[1]
    )


def _to_unit_vectors(
    vectors: pa.Array, dtype: str, dimensions: int | None = None
) -> np.ndarray:
    """Return L2-normalized vectors with ``dimensions`` elements, defaulting to the median vector length.

    Vectors of other lengths are truncated or zero-padded, which only affects their inverted list assignment.
    """
    values, offsets = unpack(vectors, dtype)
    indices = offsets[:-1, None] + np.arange(
        dimensions or int(np.median(np.diff(offsets)))
    )
    scaled = _rescale_vectors(
        np.where(
            indices < offsets[1:, None], values[np.minimum(indices, len(values) - 1)], 0
        )
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of rows from ``left`` and ``right``. Negative entries are ignored."""
    pivots, codes = np.unique(np.concatenate([left, right]), return_inverse=True)
    inverted_index = np.zeros((len(pivots), len(right)), np.uint8)
    inverted_index[codes[len(left) :], np.arange(len(right))[:, None]] = right >= 0
    return sum(inverted_index[column] for column in codes[: len(left)].T)
