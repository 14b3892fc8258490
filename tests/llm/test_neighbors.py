"""Tests for the sharded HNSW search against brute-force nearest neighbors."""

import numpy as np
import pytest

from ripplewatch.llm import jobs
from ripplewatch.llm.hnsw import NO_NODE, Graph
from ripplewatch.llm.neighbors import HnswIndex
from tests.helpers import collect_sorted
from tests.llm.corpus import documents, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbors(vectors: np.ndarray, query_id: int, k: int = 10) -> list[int]:
    order = np.argsort(
        np.linalg.norm(vectors - vectors[query_id], axis=1), kind="stable"
    )
    return order[order != query_id][:k].tolist()


def recall(rows: list[tuple], vectors: np.ndarray, query_ids: range) -> float:
    assert [row[:2] for row in rows] == [
        (q, rank) for q in query_ids for rank in range(1, 11)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3], row[2]))
    for query, _, neighbor, distance in rows:
        assert distance == pytest.approx(
            np.linalg.norm(vectors[query] - vectors[neighbor]), 1e-12
        )
    expected = {
        (query, neighbor)
        for query in query_ids
        for neighbor in brute_force_neighbors(vectors, query)
    }
    return sum((query, neighbor) in expected for query, _, neighbor, _ in rows) / len(
        expected
    )


def test_graph_has_shrinking_layers_and_distinct_links():
    vectors = np.random.default_rng(0).normal(size=(1200, 8))
    graph = Graph.build(vectors, degree=8, beam=32)
    assert [layer.shape for layer in graph.layers] == [
        (1200, 16),
        (150, 8),
        (18, 8),
        (2, 8),
    ]
    for layer in graph.layers:
        for node, links in enumerate(layer.tolist()):
            links = [link for link in links if link != NO_NODE]
            assert links and node not in links and len(set(links)) == len(links)
    nodes, _ = Graph.from_flat(vectors, 8, graph.flat()).search(vectors[:500], 16)
    assert (nodes[:, 0] == np.arange(500)).mean() > 0.99


def test_recall_with_clustered_and_duplicate_vectors(cramped):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 32))
    centroids = 8 * rng.normal(size=(12, 32))
    vectors[1::3] = centroids[rng.integers(12, size=1000)] + vectors[1::3] / 50
    vectors[2::3] = vectors[2]
    df = documents(cramped, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    index = HnswIndex.build(df, shard_rows=1200)
    neighbors = collect_sorted(index.search(df.where("vec_id % 20 = 0"), block_rows=60))
    assert index.shards.count() == 3
    assert recall(neighbors, vectors, range(0, 3000, 20)) > 0.98
    assert [row[2] for row in neighbors if row[0] == 20] == brute_force_neighbors(
        vectors, 20
    )


def test_ignores_invalid_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (3, [5.0, 5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    df = documents(
        spark,
        [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 4)],
        EMBEDDINGS_SCHEMA,
    )
    df = with_conflicting_columns(df).selectExpr("*", "0 AS shard", "0 AS dimension")
    assert collect_sorted(HnswIndex.build(df).search(df)) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, 4.0),
        (3, 1, 1, 2.0),
        (3, 2, 2, 4.0),
    ]
    assert HnswIndex.build(df.limit(0)).search(df).collect() == []


def test_job_meets_recall_target(spark, medium_dir):
    rows = (
        jobs.read_corpus_table(spark, medium_dir, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row.embedding for row in rows])
    neighbors = collect_sorted(
        jobs.nearest_neighbors(spark, medium_dir, query_every=20)
    )
    assert recall(neighbors, vectors, range(0, len(rows), 20)) >= 0.95
