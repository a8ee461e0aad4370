"""Near-duplicate detection using an LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree sorts the documents by signature, starting at a tree-specific offset. Documents that share the first
``min_depth`` digits (MinHash values) in a tree form a region, or LSH bucket. Only documents that share a region
can be linked.

1. Texts with identical shingle sets are deduplicated into one node.
2. In each tree, a node's candidate is the neighbour with the longest common prefix. The search depth therefore
   adapts to the region's density, and each node has only a few candidates regardless of its number of duplicates.
3. Candidate pairs are verified on their full shingle sets, and the resulting edges form connected components.
4. Regions that still contain multiple components are searched exhaustively, in tiles, probing from the nodes outside
   the largest component. This recovers edges missed in step 2 without comparing nodes within the same component.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    desc,
    explode,
    first,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    xxhash64,
)

from hearthstat.llm.batches import (
    Batches,
    map_batches,
    pack_rows,
    split_batches,
    run_boundaries,
    unpack_rows,
    rebatch_by_group,
)
from hearthstat.llm.components import (
    connected_components,
    deduplicate_edges,
    deduplicate_nodes,
    assign_component_ids,
    join_pair_contents,
    with_component_label,
)
from hearthstat.llm.records import (
    checkpoint_and_coalesce,
    identity,
    materialize_to_parquet,
    text_or_empty,
)
from hearthstat.llm.shingles import (
    SIGNATURE_TYPE,
    intersection_size,
    parity_bitmaps,
    shingle_sets,
    minhash_signatures,
)
from hearthstat.operators.joins import join_lookup
from hearthstat.operators.sizing import SizedFrame, spread

EXTRA_PREFIX_DIGITS = 8
NEIGHBOURS_PER_NODE = 2
FIRST_PARTNERS, PARTNER_GROWTH = 2, 16
# Probability that a pair exactly at the threshold is pruned because too few of its signature digits match.
SIGNATURE_FALSE_NEGATIVE_RATE = 1e-6

_SKETCH_SCHEMA = "n_shingles long, fingerprint binary, signature binary"
_TILE_KEYS = ("region", "row", "column")


@dataclass(frozen=True)
class LshForest:
    """Links texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    A pair with similarity s shares no region with probability (1 - s^min_depth)^trees. With the defaults, this is
    6e-5 at 0.8 and 3e-7 at 0.85. Lower thresholds need more trees or a smaller depth.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 32
    min_depth: int = 6
    tile_nodes: int = 512
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self._digits < EXTRA_PREFIX_DIGITS
            or min(self.shingle_words, self.tile_nodes) < 1
        ):
            raise ValueError(
                f"{self} needs a threshold in (0, 1], positive sizes and {EXTRA_PREFIX_DIGITS} digits or more."
            )

    def near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``identity`` for each input row.

        ``component_id`` is the lowest id in the connected component, and ``kept`` is true if it equals the row's id.
        Null, empty and whitespace-only texts have no shingles and are never linked. Texts are compared in full,
        without truncation. Identical rows get the same result. A row with a null id is kept only if its component
        has no non-null id. Other input columns are ignored.
        """
        texts = docs.select(identity().alias("identity"), text_or_empty().alias("text"))
        flattened = spread(texts.select("identity.*", "text"))
        sketches = materialize_to_parquet(
            map_batches(
                flattened,
                self._sketch,
                f"doc_id long, text_hash long, {_SKETCH_SCHEMA}",
            )
        ).frame
        nodes = deduplicate_nodes(sketches.where("n_shingles > 0"), "doc_id")

        members = self._members(nodes.frame)
        node_texts = self._involved(nodes.frame, members, texts)
        labels = connected_components(
            self._confirm(self._forest_candidates(members), node_texts)
        )
        labels = self._search_divided_regions(members, node_texts, labels)

        components = assign_component_ids(nodes.frame, labels, "doc_id").select(
            "fingerprint", "component_id"
        )
        labelled = join_lookup(
            sketches, checkpoint_and_coalesce(components), ["fingerprint"]
        )
        component_id = coalesce("component_id", "doc_id")
        return labelled.select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
            struct("doc_id", "text_hash").alias("identity"),
        )

    @property
    def _digits(self) -> int:
        return self.trees * self.min_depth

    @property
    def _least_agreement(self) -> int:
        """The minimum number of matching signature digits, chosen to meet ``SIGNATURE_FALSE_NEGATIVE_RATE``."""
        n, p = self._digits, self.threshold
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(
            cdf <= SIGNATURE_FALSE_NEGATIVE_RATE for cdf in accumulate(binomial_pmf)
        )

    def _is_enough(self, overlap, size_a, size_b):
        """Check whether sets with these sizes and this overlap meet the Jaccard threshold, in exact arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            overlap * threshold.denominator
            >= (size_a + size_b - overlap) * threshold.numerator
        )

    def _sketch(self, batches: Batches):
        for batch in split_batches(batches, "text"):
            sets = shingle_sets(batch["text"], self.shingle_words)
            yield (
                *batch.drop_columns("text").columns,
                [len(shingles) for shingles in sets],
                [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                pack_rows(minhash_signatures(sets, self._digits, self.seed)),
            )

    def _members(self, nodes: DataFrame) -> DataFrame:
        """Return one row per ``node`` and ``region``, excluding single-node regions.

        ``deeper`` holds the digits after the region prefix, and ``company`` is the total size of the node's regions.
        """
        digit_bytes = SIGNATURE_TYPE.itemsize
        leaves = nodes.select(
            "node",
            concat(
                "signature",
                substring("signature", 1, EXTRA_PREFIX_DIGITS * digit_bytes),
            ).alias("digits"),
            explode(sequence(lit(0), lit(self.trees - 1))).alias("tree"),
        )

        def slice_digits(depth: int, count: int) -> Column:
            return substring(
                "digits",
                (col("tree") * self.min_depth + depth) * digit_bytes + 1,
                count * digit_bytes,
            )

        region = xxhash64("tree", slice_digits(0, self.min_depth))
        extra_digits = slice_digits(self.min_depth, EXTRA_PREFIX_DIGITS)
        bucketed = leaves.select(
            "tree", region.alias("region"), extra_digits.alias("deeper"), "node"
        )
        region_sizes = checkpoint_and_coalesce(
            bucketed.groupBy("region").count().where("count > 1")
        )
        total_region_size = F.sum("count").over(Window.partitionBy("node"))
        members = join_lookup(bucketed, region_sizes, ["region"], "inner")
        return checkpoint_and_coalesce(
            members.withColumn("company", total_region_size).drop("count")
        ).frame

    @staticmethod
    def _involved(nodes: DataFrame, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the nodes that share a region, with their texts. Later steps need only this subset of the corpus."""
        node_identities = nodes.select(
            struct("doc_id", "text_hash").alias("identity"), "node"
        )
        matched = join_lookup(
            texts,
            checkpoint_and_coalesce(node_identities.join(members, "node", "semi")),
            ["identity"],
            "inner",
        )
        return checkpoint_and_coalesce(
            matched.groupBy("node").agg(first("text").alias("text"))
        ).frame

    @staticmethod
    def _forest_candidates(members: DataFrame) -> DataFrame:
        """Return candidate pairs (``a``, ``b``) of each node with its longest-prefix neighbours and with its hub.

        The hub is the node with the highest ``company`` across the node's regions. Independently edited copies may
        be dissimilar to each other but similar to the original, which shares the most regions with them.
        """
        sort_keys = ["region", "deeper", "shuffled"]
        with_tiebreaker = members.select(
            "region", "deeper", "node", xxhash64("region", "node").alias("shuffled")
        )
        trees = with_tiebreaker.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        neighbours = map_batches(
            trees, _longest_prefix_neighbours, "a long, b long, depth long"
        )
        pair_scores = neighbours.groupBy("a", "b").agg(
            F.sum(col("depth") + 1).alias("closeness")
        )
        rank = row_number().over(
            Window.partitionBy("a").orderBy(desc("closeness"), xxhash64("a", "b"))
        )
        top_neighbours = pair_scores.withColumn("place", rank).where(
            col("place") <= NEIGHBOURS_PER_NODE
        )

        hubs = checkpoint_and_coalesce(
            members.groupBy("region").agg(F.max(struct("company", "node")).alias("hub"))
        )
        hub_pairs = (
            join_lookup(members, hubs, ["region"], "inner")
            .groupBy("node")
            .agg(F.max("hub").node)
        )
        return top_neighbours.select("a", "b").union(hub_pairs)

    def _confirm(self, candidates: DataFrame, node_texts: DataFrame) -> SizedFrame:
        """Return the candidate pairs whose full shingle sets meet the Jaccard threshold."""
        pairs = join_pair_contents(
            checkpoint_and_coalesce(deduplicate_edges(candidates)).frame, node_texts
        )
        return checkpoint_and_coalesce(
            map_batches(pairs, self._similar, "a long, b long")
        )

    def _similar(self, batches: Batches):
        for batch in split_batches(batches, "of_a", "of_b"):
            texts = pa.concat_arrays([batch["of_a"], batch["of_b"]]).dictionary_encode()
            sets = shingle_sets(texts.dictionary, self.shingle_words)
            pairs = [
                (sets[a], sets[b]) for a, b in texts.indices.to_numpy().reshape(2, -1).T
            ]
            is_similar = [
                self._is_enough(intersection_size(a, b), len(a), len(b))
                for a, b in pairs
            ]
            yield batch.select(["a", "b"]).filter(pa.array(is_similar)).columns

    def _search_divided_regions(
        self, members: DataFrame, node_texts: DataFrame, labels: SizedFrame
    ) -> SizedFrame:
        """Find edges between different components in the same region and return the updated labels.

        Each node starts with only its top candidates, since one edge is enough to merge two components. The limit
        grows each round until every unmerged node has exhausted its candidates.
        """
        by_region = with_component_label(members, labels).groupBy("region")
        mixed_regions = checkpoint_and_coalesce(
            by_region.agg((F.min("label") < F.max("label")).alias("mixed")).where(
                "mixed"
            )
        )
        if not mixed_regions.rows:
            return labels
        members = join_lookup(
            members.select("tree", "region", "node"), mixed_regions, ["region"], "semi"
        )
        eligible_nodes = self._hopeful(node_texts.join(members, "node", "semi"))
        members = checkpoint_and_coalesce(
            members.join(eligible_nodes, "node", "semi")
        ).frame

        candidate_limit = FIRST_PARTNERS
        while (regions := _find_multi_component_regions(members, labels)).rows:
            tiles = self._tiles(with_component_label(members, labels), regions).join(
                eligible_nodes, "node"
            )
            sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(
                *_TILE_KEYS
            )
            find_candidates = partial(self._offers, partners=candidate_limit + 1)
            candidates = map_batches(
                sorted_tiles, find_candidates, "a long, b long, agreement long"
            )
            rank = row_number().over(
                Window.partitionBy("a").orderBy(desc("agreement"), "b")
            )
            ranked = checkpoint_and_coalesce(
                candidates.withColumn("place", rank).where(
                    col("place") <= candidate_limit + 1
                )
            )
            if not ranked.rows:
                break
            edges = self._confirm(
                ranked.frame.where(col("place") <= candidate_limit), node_texts
            )
            labels = connected_components(edges, labels) if edges.rows else labels
            if ranked.frame.where(col("place") > candidate_limit).isEmpty():
                break
            candidate_limit *= PARTNER_GROWTH
        return labels

    def _hopeful(self, nodes: DataFrame) -> DataFrame:
        """Return the nodes that could still match another component, with the columns required by ``_offers``.

        ``n_shared`` counts a node's shingles that also occur in another of the nodes. It is an upper bound on every
        intersection size, so it safely prunes texts that only quote a common passage.
        """
        node_ranges = map_batches(
            nodes, self._shingle_owners, "shingle long, low long, high long"
        )
        merged_ranges = node_ranges.groupBy("shingle").agg(
            F.min("low").alias("node"), F.max("high").alias("high")
        )
        unique_counts = merged_ranges.where("node = high").groupBy("node").count()
        features = map_batches(
            nodes,
            self._describe,
            "node long, n_shingles long, signature binary, parities binary",
        )
        n_shared = col("n_shingles") - coalesce("count", lit(0))
        with_bounds = (
            features.join(unique_counts, "node", "left")
            .withColumn("n_shared", n_shared)
            .drop("count")
        )
        can_meet_threshold = self._is_enough(
            col("n_shared"), col("n_shared"), col("n_shingles")
        )
        return checkpoint_and_coalesce(with_bounds.where(can_meet_threshold)).frame

    def _describe(self, batches: Batches):
        for batch in split_batches(batches, "text"):
            sets = shingle_sets(batch["text"], self.shingle_words)
            signatures = minhash_signatures(sets, self._digits, self.seed)
            yield batch["node"], list(map(len, sets)), pack_rows(signatures), pack_rows(
                parity_bitmaps(sets)
            )

    def _shingle_owners(self, batches: Batches):
        for batch in split_batches(batches, "text"):
            sets = shingle_sets(batch["text"], self.shingle_words)
            shingles = np.concatenate(sets).view(np.int64)
            nodes = np.repeat(batch["node"].to_numpy(), list(map(len, sets)))
            order = np.argsort(shingles)
            starts = run_boundaries(shingles[order])[:-1]
            yield shingles[order[starts]], *(
                ufunc.reduceat(nodes[order], starts)
                for ufunc in (np.minimum, np.maximum)
            )

    def _tiles(self, labelled: DataFrame, regions: SizedFrame) -> DataFrame:
        """Partition each region into a grid of tiles for a block nested-loop join.

        Rows are blocks of probe nodes (those outside the largest component), and columns are blocks of all nodes.
        """
        members = join_lookup(labelled, regions, ["region"], "inner")
        row_blocks, column_blocks = (
            ceil(col(name) / self.tile_nodes) for name in ("strays", "size")
        )

        def hash_to_block(num_blocks: Column) -> Column:
            return pmod(xxhash64("node"), num_blocks)

        def explode_blocks(num_blocks: Column) -> Column:
            return explode(sequence(lit(0), num_blocks - 1))

        def assign_tiles(
            nodes: DataFrame, row: Column, column: Column, is_probe: bool
        ) -> DataFrame:
            coordinates = row.alias("row"), column.alias("column")
            return nodes.select(
                "tree",
                "region",
                *coordinates,
                "node",
                "label",
                lit(is_probe).alias("asks"),
            )

        probes = assign_tiles(
            members.where("label != largest"),
            hash_to_block(row_blocks),
            explode_blocks(column_blocks),
            is_probe=True,
        )
        return probes.unionByName(
            assign_tiles(
                members,
                explode_blocks(row_blocks),
                hash_to_block(column_blocks),
                is_probe=False,
            )
        )

    def _offers(self, batches: Batches, partners: int):
        """Yield the top candidates from other components for each probe node in each tile, after pruning by bounds.

        Two nodes may share a region in many trees. The pair is emitted only for the first such tree.
        """
        min_agreement = self._least_agreement
        for batch, boundaries in rebatch_by_group(batches, *_TILE_KEYS):
            columns = "tree", "node", "label", "asks", "n_shingles", "n_shared"
            tree, node, label, is_probe, n_shingles, n_shared = (
                np.asarray(batch[name]) for name in columns
            )
            signatures = unpack_rows(batch["signature"], SIGNATURE_TYPE)
            parities = unpack_rows(batch["parities"], np.uint64)
            results = []
            for start, stop in pairwise(boundaries):
                targets = start + np.flatnonzero(~is_probe[start:stop])
                for probe in start + np.flatnonzero(is_probe[start:stop]):
                    candidates = targets[label[targets] != label[probe]]
                    max_overlap = np.minimum(n_shared[probe], n_shared[candidates])
                    candidates = candidates[
                        self._is_enough(
                            max_overlap, n_shingles[probe], n_shingles[candidates]
                        )
                    ]
                    hamming_distance = np.bitwise_count(
                        parities[candidates] ^ parities[probe]
                    ).sum(axis=1, dtype=np.int64)
                    max_overlap = (
                        n_shingles[probe] + n_shingles[candidates] - hamming_distance
                    ) // 2
                    candidates = candidates[
                        self._is_enough(
                            max_overlap, n_shingles[probe], n_shingles[candidates]
                        )
                    ]

                    matches = (signatures[candidates] == signatures[probe]).reshape(
                        -1, self.trees, self.min_depth
                    )
                    in_earlier_tree = matches[:, : tree[probe]].all(axis=2).any(axis=1)
                    agreement = np.where(in_earlier_tree, -1, matches.sum(axis=(1, 2)))
                    top_k = np.lexsort([node[candidates], -agreement])[
                        : min(partners, (agreement >= min_agreement).sum())
                    ]
                    results.append(
                        [
                            np.full(len(top_k), node[probe]),
                            node[candidates[top_k]],
                            agreement[top_k],
                        ]
                    )
            if results:
                yield np.concatenate(results, axis=1)


def _longest_prefix_neighbours(batches: Batches):
    """Pair each sorted row with the adjacent node in its region with the longer common prefix, and that length."""
    for batch in batches:
        if len(batch) < 2:
            continue
        region = batch["region"].to_numpy()
        node = batch["node"].to_numpy()
        digits = unpack_rows(batch["deeper"], SIGNATURE_TYPE)
        prefix_lengths = np.where(
            region[1:] == region[:-1],
            np.cumprod(digits[1:] == digits[:-1], axis=1).sum(axis=1),
            -1,
        )
        previous_depth = np.insert(prefix_lengths, 0, -1)
        next_depth = np.append(prefix_lengths, -1)
        depth = np.maximum(previous_depth, next_depth)
        rows = np.flatnonzero(depth >= 0)
        yield node[rows], node[
            np.where(previous_depth[rows] == depth[rows], rows - 1, rows + 1)
        ], depth[rows]


def _find_multi_component_regions(members: DataFrame, labels: SizedFrame) -> SizedFrame:
    """Return the regions that contain multiple components.

    Each has its ``size``, the label of its ``largest`` component, and the count of nodes outside it (``strays``).
    """
    component_sizes = (
        with_component_label(members, labels).groupBy("region", "label").count()
    )
    regions = component_sizes.groupBy("region").agg(
        F.sum("count").alias("size"), F.max(struct("count", "label")).alias("most")
    )
    probe_count = (col("size") - col("most.count")).alias("strays")
    largest_label = col("most.label").alias("largest")
    return checkpoint_and_coalesce(
        regions.select("region", "size", largest_label, probe_count).where("strays > 0")
    )
