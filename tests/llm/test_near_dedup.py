"""Tests for the LSH forest and pivot index against brute-force pairwise comparison."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from hearthstat.llm import lsh_forest
from hearthstat.llm.components import connected_components, join_pair_contents
from hearthstat.llm.lsh_forest import LshForest
from hearthstat.llm.pivot_index import PivotIndex
from hearthstat.llm.shingles import intersection_size, shingle_sets, minhash_signatures
from hearthstat.operators.sizing import measure, create_small_df
from tests import comparing
from tests.comparing import collect_rows
from tests.llm.by_hand import connected_component_ids, shingles, find_similar_pairs
from tests.llm.made_up import documents, words


@given(st.lists(st.text("aAbÉé \n\x0b\x1c\xa0", max_size=40), min_size=2, max_size=4))
@settings(max_examples=300, deadline=None)
def test_hashed_shingle_counts_match_reference(texts):
    hashed = shingle_sets(pa.array(texts), 3)
    reference = [shingles(text, 3) for text in texts]
    assert list(map(len, hashed)) == list(map(len, reference))
    assert intersection_size(*hashed[:2]) == len(reference[0] & reference[1])


def test_minhash_values_match_independently_with_jaccard_probability():
    values = np.random.default_rng(0).integers(0, 2**64, (300, 1_500), np.uint64)
    first, second = (
        minhash_signatures(list(subset), 192, seed=0)
        for subset in (values[:, 150:], values[:, :-150])
    )
    match_rates = (first == second).mean(axis=1)
    assert (match_rates.mean(), match_rates.std()) == pytest.approx(
        (0.8, np.sqrt(0.8 * 0.2 / 192)), abs=0.005
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = [(node, node + 1) for node in range(400)]
    star = [(1_000, node) for node in range(1_001, 1_400)]
    labels = dict(
        connected_components(
            measure(create_small_df(spark, chain + star, "a long, b long"))
        ).frame.collect()
    )
    assert (
        sorted(Counter(labels.values()).values()) == [400, 401]
        and labels[0] == labels[400] != labels[1_000]
    )


def test_join_pair_contents_spreads_skewed_key_across_partitions(spark):
    pairs_df = spark.range(1, 6_000).selectExpr("id as a", "6000L as b")
    texts_df = spark.range(6_001).selectExpr(
        "id as node", "concat('text ', id) as text"
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with comparing.settings(spark, shuffle_join_conf):
        joined_rows = (
            join_pair_contents(pairs_df, texts_df)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert sorted(row[:4] for row in joined_rows) == [
        (a, 6_000, f"text {a}", "text 6000") for a in range(1, 6_000)
    ]
    assert max(Counter(row.task for row in joined_rows).values()) < len(joined_rows) / 3


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"edit{rng.random()}"
    return edited


def generate_near_duplicate_texts():
    """Generate near-threshold duplicates, variants linked only via their original, a chain, and texts sharing a passage."""
    rng = Random(3)
    cluster_base, star_centre, passage, chain_text = (
        words(rng, count) for count in (150, 200, 70, 150)
    )
    texts = [
        apply_random_edits(rng, cluster_base, rng.randint(1, 3)) for _ in range(120)
    ]
    texts += [
        *(apply_random_edits(rng, star_centre, 3) for _ in range(40)),
        star_centre,
    ]
    texts += [passage + words(rng, rng.randint(3, 60)) for _ in range(80)]
    texts += [chain_text := apply_random_edits(rng, chain_text, 2) for _ in range(25)]
    threshold_text = words(rng, 24)
    texts += [threshold_text, threshold_text[:21], ["Two", "WORDS"], ["two", "words"]]
    return [(1_000 + i, " ".join(text)) for i, text in enumerate(texts)]


def assert_components_match_reference(spark, forest, rows):
    ids = [doc_id for doc_id, _ in rows]
    doc_shingles = [shingles(text) for _, text in rows]
    component_ids = connected_component_ids(
        ids, find_similar_pairs(doc_shingles, forest.threshold)
    )
    expected = [
        (doc_id, len(shingle_set), component, doc_id == component)
        for doc_id, shingle_set, component in zip(ids, doc_shingles, component_ids)
    ]
    assert Counter(
        collect_rows(forest.near_duplicates(documents(spark, rows)).drop("identity"))
    ) == Counter(expected)


def test_text_components_match_brute_force(spark, odd_rows):
    assert_components_match_reference(
        spark, LshForest(0.85), odd_rows + generate_near_duplicate_texts()
    )


def test_split_regions_are_fully_searched_with_minimal_initial_candidates(
    spark, monkeypatch
):
    monkeypatch.setattr(lsh_forest, "NEIGHBOURS_PER_NODE", 0)
    monkeypatch.setattr(lsh_forest, "FIRST_PARTNERS", 1)
    assert_components_match_reference(
        spark, LshForest(0.8, tile_nodes=16), generate_near_duplicate_texts()
    )


def test_lsh_forest_handles_empty_input(no_docs):
    assert LshForest().near_duplicates(no_docs).collect() == []


def embeddings(spark, rows, element_type=pa.float32()):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(element_type)),
    }
    return spark.createDataFrame(
        pa.table(columns | {"node": pa.nulls(len(rows), pa.string())})
    )


def unit_vector_at_cosine(rng, vector, cosine):
    """Return a random unit vector with the given cosine similarity to the unit vector `vector`."""
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ vector * vector
    return cosine * vector + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize(
    "index", [PivotIndex(block_bytes=64_000), PivotIndex(step_vectors=70)]
)
def test_vector_matches_have_no_false_positives_and_high_recall(spark, index):
    rng = np.random.default_rng(4)
    base_vectors = rng.normal(size=(1_500, 64))
    base_vectors /= np.linalg.norm(base_vectors, axis=1, keepdims=True)
    above_threshold = [
        unit_vector_at_cosine(rng, vector, 0.951) for vector in base_vectors[:400]
    ]
    below_threshold = [
        unit_vector_at_cosine(rng, vector, 0.949) for vector in base_vectors[400:600]
    ]
    dense_cluster = [
        unit_vector_at_cosine(rng, base_vectors[600], 0.995) for _ in range(1_000)
    ]
    vectors = np.vstack(
        [
            base_vectors,
            above_threshold,
            below_threshold,
            dense_cluster,
            dense_cluster[:50],
            3 * base_vectors[700:710],
        ]
    ).astype(np.float32)
    result_df = index.near_duplicates(embeddings(spark, list(enumerate(vectors))))
    result_df = result_df.toPandas().sort_values("vec_id")

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    n_links = adjacency.sum(axis=1) - 1
    min_linked_ids = adjacency.argmax(axis=1)
    has_all_links = result_df.n_links.to_numpy() == n_links
    assert (
        (result_df.n_links <= n_links).all()
        and has_all_links[:400].mean() > 0.97
        and has_all_links[2_100:].all()
    )
    assert (
        result_df.component_id[has_all_links] == min_linked_ids[has_all_links]
    ).all()
    assert (result_df.kept == (result_df.vec_id == result_df.component_id)).all()


def test_long_unskewed_lists_are_not_replicated_across_tiles(spark):
    vectors = np.random.default_rng(5).normal(size=(4_000, 32)).astype("<f4")
    rows = [
        (node, 1, node.to_bytes(4), vector.tobytes())
        for node, vector in enumerate(vectors)
    ]
    nodes = measure(
        create_small_df(
            spark, rows, "node long, copies long, fingerprint binary, vector binary"
        )
    )
    index = PivotIndex(max_pivots=20, step_vectors=50)
    assert index._tiles(nodes, "<f4").count() == index.listed * len(vectors)


def test_pivot_index_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.nan],
        [np.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1e300, 2e300]),
        (11, [1e-300, 2e-300]),
        (None, [1.0, 2.0]),
    ]
    rows += [
        (12, [1.0, 2.0, 0.0]),
        (13, [0.0, 0.0, 5.0]),
        (13, [0.0, 0.0, 5.0]),
        (14, [0.0, 0.0, 6.0]),
    ]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 12]
    ]
    expected += [(10, 2, 10, True), (11, 2, 10, False), (None, 2, 10, False)]
    expected += [(13, 2, 13, True), (13, 2, 13, True), (14, 2, 13, False)]
    assert Counter(
        collect_rows(
            PivotIndex().near_duplicates(embeddings(spark, rows, pa.float64()))
        )
    ) == Counter(expected)


def test_pivot_index_handles_empty_input(spark):
    assert PivotIndex().near_duplicates(embeddings(spark, [])).collect() == []
