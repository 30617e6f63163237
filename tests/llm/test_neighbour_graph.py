"""Tests for the nearest-neighbour graph, checked against brute-force search."""

import numpy as np
import pytest

from lakegrade.llm.jobs import nearest_vectors
from lakegrade.llm.neighbour_graph import NeighbourGraph
from lakegrade.llm.tables import SCHEMAS, read_corpus_table
from lakegrade.operators.frames import create_literal_df
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_tuples, values


def make_embeddings_df(spark, rows):
    return create_literal_df(spark, rows, SCHEMAS["embeddings"])


def cosine_similarities(queries, vectors):
    return (
        queries
        @ vectors.T
        / np.outer(np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1))
    )


def test_job_reaches_90_percent_recall_with_exact_scores(spark, samples):
    data_dir = str(samples / "sf0.1")
    vectors = np.array(
        values(
            read_corpus_table(spark, data_dir, "embeddings"), "embedding", by="vec_id"
        )
    )
    exact_scores = cosine_similarities(vectors, vectors) - 3 * np.eye(len(vectors))
    hits = collect_sorted_tuples(nearest_vectors(spark, data_dir))
    assert [hit[:2] for hit in hits] == [
        (query, rank) for query in range(0, len(vectors), 50) for rank in range(1, 6)
    ]
    assert [hit[3] for hit in hits] == pytest.approx(
        [exact_scores[query, vec_id] for query, _, vec_id, _ in hits], abs=1e-14
    )
    assert (
        np.mean(
            [
                score >= np.sort(exact_scores[query])[-5] - 1e-12
                for query, _, _, score in hits
            ]
        )
        >= 0.9
    )


def test_saved_graph_of_clustered_vectors_serves_unseen_queries(spark, tmp_path):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(10, 12))[rng.integers(10, size=1560)] + 0.3 * rng.normal(
        size=(1560, 12)
    )
    vectors, queries = np.split(points.astype(np.float32).astype(float), [1500])
    NeighbourGraph.build(
        make_embeddings_df(spark, enumerate(vectors.tolist())),
        degree=10,
        min_change=0.05,
    ).save(str(tmp_path))

    graph = NeighbourGraph.load(spark, str(tmp_path))
    true_edges = np.argsort(-cosine_similarities(vectors, vectors))[:, 1:11]
    adjacency_lists = values(graph.nodes, "others", by="node")
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(true_edges, adjacency_lists)
            ]
        )
        >= 0.95
    )
    assert max(map(len, adjacency_lists)) <= 20
    hits_df = graph.search(
        make_embeddings_df(spark, enumerate(queries.tolist())),
        k=3,
        beam_width=32,
        skip_own_id=False,
    )
    nearest = np.argsort(-cosine_similarities(queries, vectors))[:, :3]
    assert (
        sum(
            vec_id in nearest[query]
            for query, vec_id in collect_sorted_tuples(hits_df, "query_id", "vec_id")
        )
        >= 0.9 * nearest.size
    )


def test_breaks_ties_by_id_and_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (8, [0.0, 1.0]),
        (8, [0.0, 1.0]),
        (9, [-1.0, 1.0]),
    ]
    df = with_conflicting_columns(
        make_embeddings_df(spark, rows + [(i, [2.0, 0.0]) for i in range(10, 900)])
    )
    hits_df = NeighbourGraph.build(df).search(
        df.filter("vec_id IN (11, 500) OR vec_id < 9"), k=3
    )
    expected = {8: [9, 10, 11], 11: [10, 12, 13], 500: [10, 11, 12]}
    expected_rows = [
        (query, rank, vec_id)
        for query, ids in expected.items()
        for rank, vec_id in enumerate(ids, 1)
    ]
    assert collect_sorted_tuples(hits_df, "query_id", "rank", "vec_id") == expected_rows


@pytest.mark.parametrize("count", [1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    df = make_embeddings_df(spark, [(i, [1.0, float(i)]) for i in range(count)])
    expected_pairs = [
        (query, vec_id)
        for query in range(count)
        for vec_id in range(count)
        if vec_id != query
    ]
    assert (
        collect_sorted_tuples(NeighbourGraph.build(df).search(df), "query_id", "vec_id")
        == expected_pairs
    )
