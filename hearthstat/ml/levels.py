"""Level-wise tree training from per-partition histograms, so that any number of trees can share a Spark job.

Spark ML accepts one set of weights and targets per fit and runs a job for each level. Here, each partition aggregates
its cells by node and by label or area bin for all trees at once. The merged histograms determine the next splits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace

import numpy as np

from hearthstat.ml.features import Encoding
from hearthstat.rules import SEED

NO_SPLIT = -1
_NODE_DTYPE = np.dtype(
    {
        "names": ["split", "stretch", "child", "gain", "weight", "value"],
        "formats": [*"iiiddd"],
    }
)
# Gains within this relative tolerance count as ties, so that rounding error does not affect split selection.
_TIE_TOLERANCE = 1e-9


def _create_leaves(first_id: int, count: int) -> np.ndarray:
    nodes = np.zeros(count, _NODE_DTYPE)
    nodes["split"], nodes["child"] = NO_SPLIT, first_id + np.arange(count)
    return nodes


def features_per_split(strategy: str, n_features: int) -> int:
    """Return the number of candidate features per split for a single tree under a Spark ML ``featureSubsetStrategy``."""
    sizes = {
        "all": n_features,
        "auto": n_features,
        "sqrt": math.sqrt(n_features),
        "log2": math.log2(n_features),
        "onethird": n_features / 3,
    }
    return (
        int(strategy)
        if strategy.isdigit()
        else math.ceil(sizes.get(strategy.lower()) or float(strategy) * n_features)
    )


@dataclass(frozen=True)
class Tree:
    """A regression tree whose last ``n_open`` nodes can still be split. ``number`` seeds its feature sampling.

    A cell goes to the right child (``child`` + 1) if it has the label of the ``split`` feature or its area bin exceeds
    the node's ``stretch``, and otherwise to the left child (``child``). Leaves point to themselves.
    """

    encoding: Encoding
    stretches: int
    number: int
    max_depth: int
    n_features: int
    min_leaf_rows: int = 1
    depth: int = 0
    n_open: int = 1
    nodes: np.ndarray = field(default_factory=lambda: _create_leaves(0, 1))

    @property
    def n_sums(self) -> int:
        return 2 * self.n_open * (self.encoding.size + self.stretches)

    def sums(
        self,
        indexes: np.ndarray,
        area_bin: np.ndarray,
        weight: np.ndarray,
        target_sum: np.ndarray,
    ) -> np.ndarray:
        """Build weight and target histograms per open node, with bins for a missing label, each label and each area bin."""
        n_bins = self.encoding.size + self.stretches
        bins = (
            np.vstack([indexes, area_bin])
            + np.append(np.ones(len(indexes), int), self.encoding.size - 1)[:, None]
        )
        # Cells in finalised leaves are accumulated in an extra first row, which is dropped.
        row = np.maximum(self._reached(bins) - (len(self.nodes) - self.n_open - 1), 0)
        bins += row * n_bins
        size = (self.n_open + 1) * n_bins
        return np.concatenate(
            [
                sum(np.bincount(bin_ids, stat, size) for bin_ids in bins)[n_bins:]
                for stat in (weight, target_sum)
            ]
        )

    def grown(self, sums: np.ndarray) -> Tree:
        """Return the tree with one more level, given the histogram ``sums`` over all cells."""
        sums = sums.reshape(2, self.n_open, -1)
        area_idx = self.encoding.size - 1
        area_cumsum = sums[..., area_idx + 1 :].cumsum(axis=2)
        node_sums = area_cumsum[..., -1:]
        label_sums = sums[..., 1 : area_idx + 1]
        weights, totals = np.stack(
            [
                np.dstack([node_sums - label_sums, area_cumsum]),
                np.dstack([label_sums, node_sums - area_cumsum]),
            ],
            1,
        )
        means = totals / np.maximum(weights, 1)
        node_weight = np.maximum(node_sums[0], 1)
        gains = weights[0] * weights[1] / node_weight * (means[0] - means[1]) ** 2

        feature = np.minimum(np.arange(gains.shape[1]), area_idx)
        rng = np.random.default_rng([SEED, self.number, self.depth])
        feature_mask = rng.permuted(
            np.tile(np.arange(area_idx + 1) < self.n_features, (self.n_open, 1)), axis=1
        )
        gains *= (
            feature_mask[:, feature]
            & (weights.min(axis=0) >= self.min_leaf_rows)
            & (gains > node_weight * math.ulp(1))
        )
        to_split = np.flatnonzero(gains.any(axis=1) & (self.depth < self.max_depth))
        best = (
            gains >= gains.max(axis=1, keepdims=True) * (1 - _TIE_TOLERANCE)
        ).argmax(axis=1)[to_split]

        nodes = np.concatenate(
            [self.nodes, _create_leaves(len(self.nodes), 2 * len(to_split))]
        )
        _, parents, children = np.split(
            nodes, [len(self.nodes) - self.n_open, len(self.nodes)]
        )
        parents["weight"], parents["value"] = (
            node_sums[0, :, 0],
            (node_sums[1] / node_weight)[:, 0],
        )
        parents["split"][to_split], parents["stretch"][to_split] = feature[
            best
        ], np.maximum(best - area_idx + 1, 0)
        parents["child"][to_split], parents["gain"][to_split] = (
            children["child"][::2],
            gains[to_split, best],
        )
        children["weight"], children["value"] = (
            stat[:, to_split, best].T.ravel() for stat in (weights, means)
        )
        n_open = len(children) if self.depth + 1 < self.max_depth else 0
        return replace(self, depth=self.depth + 1, n_open=n_open, nodes=nodes)

    def thresholds(self, area_thresholds: list[float]) -> np.ndarray:
        """Return each node's split threshold. Rows with a greater feature value go to the right child."""
        return np.array([0.5, *area_thresholds])[self.nodes["stretch"]] * (
            self.nodes["split"] != NO_SPLIT
        )

    def _reached(self, bins: np.ndarray) -> np.ndarray:
        split = self.nodes["split"].astype(int)
        child = self.nodes["child"].astype(int)
        n_cells = bins.shape[1]
        variable_offset = (
            np.searchsorted(self.encoding.starts, split, "right") - 1
        ).clip(0) * n_cells
        min_right_bin = split + 1 + self.nodes["stretch"]
        max_right_bin = np.where(
            split == NO_SPLIT,
            -1,
            min_right_bin + self.stretches * (split == self.encoding.size - 1),
        )
        nodes = np.zeros(n_cells, int)
        cell_idx = np.arange(n_cells)
        for _ in range(self.depth):
            bin_ids = bins.take(variable_offset.take(nodes) + cell_idx)
            nodes = child.take(nodes) + (
                (bin_ids >= min_right_bin.take(nodes))
                & (bin_ids <= max_right_bin.take(nodes))
            )
        return nodes
