"""Cluster near duplicates by collapsing identical items into nodes and computing connected components."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from hearthstat.llm.batches import (
    Batches,
    coalesce_batches,
    map_batches,
    random_uint64,
    splitmix64,
)
from hearthstat.llm.records import checkpoint_and_coalesce, materialize_to_parquet
from hearthstat.operators.joins import join_lookup
from hearthstat.operators.sizing import SizedFrame
from hearthstat.session import ROWS_PER_TASK

PAIRS_PER_SALT = 256


def deduplicate_nodes(items: DataFrame, id_column: str) -> SizedFrame:
    """Return one row per ``fingerprint``: the item with the smallest id, a ``copies`` count and a unique long ``node``.

    Duplicates are aggregated before the shuffle, so a group of any size contributes only one row downstream.
    """
    columns = [
        id_column,
        *(name for name in items.columns if name not in (id_column, "fingerprint")),
    ]
    representative = F.min(
        struct(col(id_column).isNull().alias("unnamed"), *columns)
    ).alias("item")
    groups = items.groupBy("fingerprint").agg(
        representative, count("*").alias("copies")
    )
    nodes = groups.select(
        "fingerprint", "copies", "item.*", monotonically_increasing_id().alias("node")
    )
    return checkpoint_and_coalesce(nodes.drop("unnamed"))


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, ordering the endpoints so that ``a`` < ``b``."""
    return (
        edges.where("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def join_pair_contents(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Join pairs (``a``, ``b``) to the large values in ``contents`` (``node``, value), adding ``of_a`` and ``of_b``.

    A high-degree node's pairs are small before the join and large after it, so adaptive query execution cannot detect
    the skew. The join is therefore salted, and only that node's own value is replicated, once per salt.
    """
    degrees = (
        pairs.select(explode(array("a", "b")).alias("node")).groupBy("node").count()
    )
    salt_counts = degrees.select(
        "node", ceil(col("count") / PAIRS_PER_SALT).alias("shares")
    )
    skewed_nodes = checkpoint_and_coalesce(salt_counts.where("shares > 1"))
    num_salts = coalesce("shares", lit(1))
    salted_contents = join_lookup(
        contents.toDF("node", "value"), skewed_nodes, ["node"]
    )
    salted_contents = salted_contents.withColumn(
        "share", explode(sequence(lit(0), num_salts - 1))
    ).drop("shares")
    for endpoint in "ab":
        keyed_pairs = join_lookup(
            pairs.withColumn("node", col(endpoint)), skewed_nodes, ["node"]
        )
        joined = keyed_pairs.withColumn(
            "share", pmod(xxhash64("a", "b"), num_salts)
        ).join(salted_contents, ["node", "share"])
        pairs = joined.select(*pairs.columns, col("value").alias(f"of_{endpoint}"))
    return pairs


def connected_components(
    edges: SizedFrame, initial_labels: SizedFrame | None = None
) -> SizedFrame:
    """Assign each ``node`` that has an edge a ``label`` that uniquely identifies its connected component.

    ``edges`` has long columns ``a`` and ``b``, and ``initial_labels`` is a previous result to extend. A label is one
    of its component's nodes, so a node missing from the result can serve as its own label.

    The graph is contracted until no edges remain. Each task finds the components of a bounded chunk of edges, and
    each node is relabelled to the node with the smallest hash that any chunk connects it to. Hashes are reseeded on
    every iteration, so even a long chain converges in a logarithmic number of iterations. No task has to collect all
    the edges of a high-degree node, and every iteration is materialised.
    """
    labels = initial_labels
    remaining_edges = (
        edges
        if initial_labels is None
        else _contract_edges(edges.frame, initial_labels)
    )
    step = 0
    while remaining_edges.rows:
        relabeling = _compute_relabeling(remaining_edges, step)
        labels = relabeling if labels is None else _compose_labels(labels, relabeling)
        remaining_edges = _contract_edges(remaining_edges.frame, relabeling)
        step += 1
    return labels or SizedFrame(
        edges.frame.select(col("a").alias("node"), col("b").alias("label")), 0
    )


def with_component_label(
    df: DataFrame,
    labels: SizedFrame,
    node_column: str = "node",
    output_column: str = "label",
) -> DataFrame:
    """Add the component label for ``node_column``, defaulting to the node itself if it is not in ``labels``."""
    lookup = SizedFrame(
        labels.frame.select(
            col("node").alias(node_column), col("label").alias("_label")
        ),
        labels.rows,
    )
    return (
        join_lookup(df, lookup, [node_column])
        .withColumn(output_column, coalesce("_label", node_column))
        .drop("_label")
    )


def assign_component_ids(
    nodes: DataFrame, labels: SizedFrame, id_column: str
) -> DataFrame:
    """Return the nodes that have edges or duplicates, with ``component_id`` set to their component's smallest id."""
    labelled = with_component_label(
        nodes.select("node", "fingerprint", "copies", id_column), labels
    )
    components = labelled.groupBy("label").agg(
        F.min(id_column).alias("component_id"), F.sum("copies").alias("rows")
    )
    return join_lookup(
        labelled,
        checkpoint_and_coalesce(components.where("rows > 1").drop("rows")),
        ["label"],
        "inner",
    )


def local_connected_components(
    num_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph with edges from ``a`` to ``b``."""
    roots = np.arange(num_nodes)
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        a, b = roots[a], roots[b]
    return roots


def _compute_relabeling(edges: SizedFrame, step: int) -> SizedFrame:
    edges_per_task = ROWS_PER_TASK.of(edges.frame.sparkSession)
    num_tasks = math.ceil(edges.rows / edges_per_task)
    propose_roots = partial(_propose_roots, share=edges_per_task, step=step)
    candidates = map_batches(
        edges.frame.coalesce(num_tasks),
        propose_roots,
        "node long, root long, rank long",
    )
    return materialize_to_parquet(
        candidates.groupBy("node")
        .agg(min_by("root", "rank").alias("label"))
        .coalesce(num_tasks)
    )


def _propose_roots(batches: Batches, share: int, step: int):
    for edges in coalesce_batches(batches, share):
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        hashes = splitmix64(endpoints.view(np.uint64) ^ random_uint64(1, step)).view(
            np.int64
        )
        ranks, first_indices, local_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        roots = local_connected_components(len(ranks), *local_ids.reshape(2, -1))
        yield endpoints[first_indices], endpoints[first_indices[roots]], ranks[roots]


def _contract_edges(edges: DataFrame, relabeling: SizedFrame) -> SizedFrame:
    return checkpoint_and_coalesce(
        deduplicate_edges(
            with_component_label(
                with_component_label(edges, relabeling, "a", "a"), relabeling, "b", "b"
            )
        )
    )


def _compose_labels(labels: SizedFrame, relabeling: SizedFrame) -> SizedFrame:
    return checkpoint_and_coalesce(
        with_component_label(labels.frame, relabeling, "label")
        .unionByName(relabeling.frame)
        .distinct()
    )
