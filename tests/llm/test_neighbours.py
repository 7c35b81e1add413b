"""Tests for graph-based nearest neighbour search, compared with brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.llm.neighbours import GraphIndex
from forecourt.llm.pruned_graph import (
    NO_NODE,
    GraphConfig,
    beam_search,
    build_graph,
    robust_prune,
)
from forecourt.runtime import create_local_df


def make_embeddings_df(spark, rows):
    df = create_local_df(spark, rows, "vec_id long, embedding array<double>")
    return df.withColumns(
        dict.fromkeys(["shard", "score", "node", "block"], F.lit("extra"))
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "relaxation, expected", [(1.0, [1, 3, NO_NODE]), (1.2, [1, 3, 4])]
)
def test_robust_prune_drops_redundant_edges_and_keeps_long_edges_when_relaxed(
    relaxation, expected
):
    angles = np.radians([0, 5, 10, -8, 90])
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1).astype(np.float32)
    neighbours = robust_prune(
        vectors,
        np.array([0]),
        np.array([[4, 2, NO_NODE, 0, 1, 3]]),
        GraphConfig(3, relaxation=relaxation),
    )
    assert neighbours.tolist() == [expected]


def test_all_nodes_are_reachable_in_sparse_graph():
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(200, 16))).astype(
        np.float32
    )
    edges, entry_points = build_graph(vectors, GraphConfig(degree=2, entry_points=1))
    assert edges.shape == (200, 2)
    assert sorted(
        beam_search(vectors, edges, entry_points, vectors[:1], 200)[0][0]
    ) == list(range(200))


def test_recall_across_shards_with_dense_cluster(spark):
    vectors = np.random.default_rng(1).normal(size=(6000, 48))
    vectors[::3] = vectors[0] + 0.01 * vectors[::3]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = GraphIndex.build(embeddings_df, shard_size=2500)
    assert index.nodes.agg(
        F.sum(F.size("vec_ids")), F.count_distinct("shard")
    ).first() == (6000, 3)

    actual = index.search(
        embeddings_df.filter("vec_id % 50 = 0"), 5, block_size=70
    ).collect()
    similarities = {
        query_id: l2_normalize(vectors) @ l2_normalize(vectors[[query_id]])[0]
        for query_id in range(0, 6000, 50)
    }
    expected = {
        (query_id, vec_id)
        for query_id, scores in similarities.items()
        for vec_id in np.argsort(-scores)[1:6]
    }
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.95 * len(
        expected
    )
    assert all(
        row.score == pytest.approx(similarities[row.query_id][row.vec_id], abs=1e-14)
        for row in actual
    )


def test_search_breaks_ties_by_lowest_id_and_ignores_invalid_rows(spark):
    duplicate_rows = [(n, [3.0, 4.0]) for n in range(300, 0, -1)] + [
        (2, [3.0, 4.0]),
        (0, [3 * 2.0**1000, 4 * 2.0**1000]),
    ]
    invalid_rows = enumerate(
        [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]], -10
    )
    embeddings_df = make_embeddings_df(
        spark,
        [
            *duplicate_rows,
            *invalid_rows,
            (None, [3.0, 4.0]),
            (-1, [1.0, 0.0, 0.0]),
            (-2, [-1.0, 0.0, 0.0]),
        ],
    )
    result_df = GraphIndex.build(embeddings_df, shard_size=120).search(
        embeddings_df.filter("vec_id < 0 OR vec_id = 2"), 3
    )
    assert sorted(result_df.collect()) == [
        (-2, 1, -1, -1),
        (-1, 1, -2, -1),
        (2, 1, 0, 1),
        (2, 2, 1, 1),
        (2, 3, 3, 1),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["no row", "one row"])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert (
        GraphIndex.build(make_embeddings_df(spark, rows))
        .search(make_embeddings_df(spark, rows), 5)
        .collect()
        == []
    )
