"""Tests for the pruned graph and the nearest-neighbour search and near-duplicate grouping built on it."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest

from farelane.llm import embedding_dedup, nearest_neighbours, queries
from farelane.llm.embedding_dedup import DedupSettings, find_near_duplicates
from farelane.llm.nearest_neighbours import VectorIndex
from farelane.llm.pruned_graph import GraphParams, PrunedGraph
from farelane.session import create_local_dataframe
from tests.llm.corpus import (
    collect_by_key,
    reference_connected_components,
    read_column_by_key,
)
from tests.support import to_sorted_tuples

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 1.0],
]


def make_embeddings_df(spark, rows):
    data = [
        (vec_id, None if vector is None else list(vector), "mine")
        for vec_id, vector in rows
    ]
    return create_local_dataframe(
        spark, data, "vec_id bigint, embedding array<double>, id string"
    )


def brute_force_neighbours(points: np.ndarray, query_id: int, k: int = 10) -> list[int]:
    order = np.argsort(np.linalg.norm(points - points[query_id], axis=1), kind="stable")
    return order[order != query_id][:k].tolist()


def brute_force_groups(points: np.ndarray, threshold: float = 0.95) -> dict:
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(points), dtype=bool
    )
    roots = reference_connected_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    return {
        vec_id: (adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in roots.items()
    }


@pytest.fixture(scope="module")
def points():
    """Return random vectors, near-threshold pairs, exact duplicates and a dense cluster holding a third of the rows."""
    rng = np.random.default_rng(13)
    base_vectors = rng.normal(size=(700, 24))
    near_duplicates = 3 * (base_vectors[:150] + 0.3 * rng.normal(size=(150, 24)))
    dense_cluster = base_vectors[200] + 0.12 * rng.normal(size=(450, 24))
    return rng.permutation(
        np.vstack(
            [
                base_vectors,
                near_duplicates,
                dense_cluster,
                base_vectors[[0] * 40 + [300] * 10],
            ]
        )
    )


def test_pruning_prefers_diverse_directions_over_nearest_neighbours():
    graph = PrunedGraph.build(
        np.array([[0.0], [1.0], [1.1], [1.2], [-5.0]]),
        GraphParams(degree=2, relaxation=1.0),
    )
    assert 4 in graph.edges[0]


def test_full_width_beam_search_reaches_every_node(points):
    graph = PrunedGraph.build(points[:300], GraphParams(degree=4, proposals=8))
    assert graph.edges.shape == (300, 4)
    assert sorted(graph.search(points[:1], 300)[0][0]) == list(range(300))


def test_recall_across_multiple_shards_and_query_blocks(
    spark, points, output, monkeypatch
):
    monkeypatch.setattr(nearest_neighbours, "BLOCK_QUERIES", 50)
    embeddings_df = make_embeddings_df(spark, enumerate(points))
    VectorIndex.build(embeddings_df, output, shard_vectors=400)
    index = VectorIndex.load(spark, output)
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    neighbours = index.search(queries_df, beam=16).collect()
    assert sorted(row[:2] for row in neighbours) == [
        (query_id, rank) for query_id in range(0, 1350, 10) for rank in range(1, 11)
    ]
    assert sorted(neighbours) == sorted(
        neighbours, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    for row in neighbours:
        assert row.score == pytest.approx(
            math.dist(points[row.query_id], points[row.vec_id]), abs=1e-12
        )
    recall = np.mean(
        [
            row.vec_id in brute_force_neighbours(points, row.query_id)
            for row in neighbours
        ]
    )
    assert recall >= 0.95
    assert index.recall(queries_df, beam=16) == pytest.approx(recall)


def test_search_handles_ties_few_candidates_and_invalid_vectors(spark, output):
    rows = [
        (9, [1, 1]),
        (7, [1, 1]),
        (7, [1, 1]),
        (8, [4, 5]),
        (6, [-2, -3]),
        (5, [1, 1, 1]),
        (None, [1, 1]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*rows, *enumerate(INVALID_VECTORS, start=10)]
    )
    neighbours_df = VectorIndex.build(embeddings_df, output).search(
        embeddings_df.filter("vec_id >= 9 OR vec_id = 5")
    )
    assert to_sorted_tuples(neighbours_df) == [
        (9, 1, 7, 0.0),
        (9, 2, 6, 5.0),
        (9, 3, 8, 5.0),
    ]


def test_low_audited_recall_retries_with_wider_search(spark, points, monkeypatch):
    embeddings_df = make_embeddings_df(spark, enumerate(points[:700]))
    narrow_settings = DedupSettings(
        shard_vectors=200, overlap=1, min_recall=0.995, centre_sample=60
    )
    assert find_near_duplicates(embeddings_df, narrow_settings).recall >= 0.995
    monkeypatch.setattr(embedding_dedup, "_ATTEMPTS", 1)
    with pytest.raises(RuntimeError, match="audited links"):
        find_near_duplicates(embeddings_df, replace(narrow_settings, min_recall=1.0))


def test_dedup_handles_exact_duplicates_extreme_magnitudes_and_invalid_vectors(spark):
    rows = [
        (3, [1, 0]),
        (2, [1, 0]),
        (2, [1, 0]),
        (4, [1e300, 0]),
        (5, [1e-300, 1e-301]),
        (6, [0, 1]),
        (7, [1, 0, 0]),
    ]
    groups_df, _ = find_near_duplicates(
        make_embeddings_df(
            spark, [*rows, (None, [1, 0]), *enumerate(INVALID_VECTORS * 2, start=10)]
        )
    )
    singletons = {vec_id: (0, vec_id, True) for vec_id in (6, 7, *range(10, 22))}
    assert (
        collect_by_key(groups_df)
        == {vec_id: (3, 2, vec_id == 2) for vec_id in (2, 3, 4, 5)} | singletons
    )


def test_empty_input(spark, output):
    embeddings_df = make_embeddings_df(spark, [])
    assert VectorIndex.build(embeddings_df, output).search(embeddings_df).isEmpty()
    assert find_near_duplicates(embeddings_df).groups.isEmpty()


def test_queries_match_brute_force(spark, small_dir):
    embeddings_by_id = read_column_by_key(
        small_dir, "embeddings", "vec_id", "embedding"
    )
    vectors = np.array(
        [embeddings_by_id[vec_id] for vec_id in range(len(embeddings_by_id))]
    )
    neighbours = queries.nearest_vectors(spark, small_dir).collect()
    assert len(neighbours) == 10 * len(vectors[::100])
    assert (
        np.mean(
            [
                row.vec_id in brute_force_neighbours(vectors, row.query_id)
                for row in neighbours
            ]
        )
        >= 0.9
    )
    assert collect_by_key(
        queries.similar_vectors(spark, small_dir).drop("audited_recall")
    ) == brute_force_groups(vectors)
