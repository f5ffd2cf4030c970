"""Tests that the graph search has high recall against brute force and never links a pair below the threshold."""

import math

import numpy as np

from clickloom.llm.embedding_dedup import near_duplicate_groups
from clickloom.llm.vector_shards import SearchConfig, Shard
from tests.llm.corpus import (
    collect_by_id,
    brute_force_components,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def generate_test_vectors():
    """Generate random vectors, neighbours on both sides of the threshold, a tight and a loose cluster, and a chain."""
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(900, 32))
    neighbours = random_vectors[:300] + rng.normal(size=(300, 32)) * rng.uniform(
        0, 0.4, (300, 1)
    )
    clusters = [
        rng.normal(size=32) + rng.normal(size=(150, 32)) * spread
        for spread in (0.01, 0.23)
    ]
    chain = rng.normal(size=32) + np.cumsum(rng.normal(size=(60, 32)) * 0.25, axis=0)
    return rng.permutation(np.vstack([random_vectors, neighbours, *clusters, chain]))


def test_links_and_components_match_brute_force(spark, split_hot_keys):
    vectors = generate_test_vectors()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    true_links = adjacency.sum(axis=1) - 1
    roots = brute_force_components(
        range(len(unit_vectors)), lambda i, j: adjacency[i, j]
    )

    rows_by_id = collect_by_id(
        near_duplicate_groups(
            create_df(spark, EMBEDDING_SCHEMA, list(enumerate(vectors.tolist())))
        )
    )
    links = np.array(
        [rows_by_id[vec_id].n_links for vec_id in range(len(unit_vectors))]
    )
    assert (links <= true_links).all() and np.mean(
        links[true_links > 0] / true_links[true_links > 0]
    ) > 0.98
    assert all(
        roots[row.component_id] == roots[vec_id] for vec_id, row in rows_by_id.items()
    )
    assert (
        np.mean(
            [row.component_id == roots[vec_id] for vec_id, row in rows_by_id.items()]
        )
        > 0.99
    )
    assert all(
        row.kept == (row.component_id == vec_id) for vec_id, row in rows_by_id.items()
    )
    assert min(row.audited_recall for row in rows_by_id.values() if row.n_links) >= 0.97


def test_beam_widens_until_target_recall_is_met():
    vectors = np.random.default_rng(1).normal(size=(3000, 48))
    config = SearchConfig(beam=2, degree=6)
    original_shard = Shard.build(np.arange(3000), vectors, config)
    shard = Shard.from_rows(
        original_shard.to_rows().sort_by([("id", "descending")]), config
    )
    assert len(shard.graph.layers) > 2 and all(
        map(np.array_equal, shard.graph.layers, original_shard.graph.layers)
    )
    beam, recall = shard.audited_beam(shard.vectors)
    assert 2 < beam < 1000 and recall >= config.recall


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (None, [1.0, 0.0]),
        (20, [1.0, 0.0, 0.0]),
        (21, [-1.0, 0.0]),
        (22, [2.0]),
    ]
    rows += [
        (30, [1e300, 0.0]),
        (31, [1e-300, 0.0]),
        (32, [1.0, 0.1]),
        (32, [1.0, 0.1]),
    ]
    groups = near_duplicate_groups(
        with_conflicting_columns(
            create_df(spark, EMBEDDING_SCHEMA, rows), "id", "kept", "shard"
        )
    )
    expected = [
        (n, 2, 30, n == 30) if n in (30, 31, 32) else (n, 0, n, True) for n, _ in rows
    ]
    assert to_multiset(
        groups, "vec_id", "n_links", "component_id", "kept"
    ) == to_multiset(expected)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_df(spark, EMBEDDING_SCHEMA, [])).collect() == []
