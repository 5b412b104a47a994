import math

import numpy as np
import pytest

from lingomart.llm import graph_search, nn_descent
from lingomart.llm.graph_search import (
    measure_recall,
    find_nearest_neighbours,
    search_graph,
)
from lingomart.llm.nn_descent import build_graph
from tests.llm.support import make_vectors_df, with_conflicting_columns
from tests.support.metrics import get_shuffle_write_bytes
from tests.support.tables import to_dicts, to_sorted_tuples

# Random points; the last third are duplicates of a single point.
POINTS = (
    np.random.default_rng(3).normal(size=(3000, 12)).astype(np.float32).astype(float)
)
POINTS[2000:] = POINTS[2000]


def find_exact_neighbours(query_id, k, n_rows=len(POINTS)):
    distances = np.linalg.norm(POINTS[:n_rows] - POINTS[query_id], axis=1)
    return [i for i in np.argsort(distances, kind="stable").tolist() if i != query_id][
        :k
    ]


@pytest.fixture(scope="module")
def rows(spark):
    return make_vectors_df(spark, list(enumerate(POINTS.tolist())))


@pytest.fixture(scope="module")
def graph(rows):
    return build_graph(rows, degree=12)


def test_nn_descent_finds_most_exact_neighbours(graph):
    node_by_vec_id = dict(to_sorted_tuples(graph.members, "vec_id", "node"))
    links = dict(to_sorted_tuples(graph.nodes, "node", "links"))
    assert (len(node_by_vec_id), len(links)) == (3000, 2001)
    edges = [
        (i, j) for i in range(200) for j in find_exact_neighbours(i, 5, n_rows=2001)
    ]
    assert sum(
        node_by_vec_id[j] in links[node_by_vec_id[i]] for i, j in edges
    ) > 0.9 * len(edges)


def test_graph_is_independent_of_pivot_grouping(rows, graph, monkeypatch):
    monkeypatch.setattr(nn_descent, "_SEATS_PER_GROUP", 2000)
    regrouped = build_graph(rows, degree=12)
    links = [
        dict(to_sorted_tuples(g.nodes, "node", "links")) for g in (graph, regrouped)
    ]
    assert links[0].keys() == links[1].keys()
    assert all(set(links[0][node]) == set(links[1][node]) for node in links[0])


def test_narrow_beam_recall_is_high_and_measured_correctly(rows, graph):
    queries_df = rows.filter("vec_id % 50 = 0")
    result_df = search_graph(graph, queries_df, k=10, beam_width=32)
    results = to_sorted_tuples(result_df, "query_id", "rank", "vec_id", "score")
    hits = [
        vec_id in find_exact_neighbours(query_id, 10)
        for query_id, _, vec_id, _ in results
    ]
    assert len(hits) == 600 and np.mean(hits) > 0.95
    assert measure_recall(graph, queries_df, result_df, 10) == pytest.approx(
        np.mean(hits)
    )
    assert measure_recall(graph, queries_df, result_df.filter("rank <= 5"), 10) <= 0.5
    for query_id, _, vec_id, score in results:
        assert score == pytest.approx(
            math.dist(POINTS[query_id], POINTS[vec_id]), rel=1e-14
        )
    assert results == sorted(results, key=lambda row: (row[0], row[3], row[2]))
    assert [row[2] for row in results if row[0] == 2000] == list(range(2001, 2011))


def test_beam_widens_until_target_recall_is_reached(rows, graph, monkeypatch):
    monkeypatch.setattr(graph_search, "build_graph", lambda vectors: graph)
    monkeypatch.setattr(
        graph_search, "search_graph", lambda graph, queries, k, width: width
    )
    monkeypatch.setattr(
        graph_search, "measure_recall", lambda graph, queries, width, k: width / 50
    )
    assert find_nearest_neighbours(rows, rows, beam_width=12) == 48


def test_edge_cases_and_fewer_than_k_candidates(spark):
    valid = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (3, [1.0]),
        (4, [-2.0, 4.0]),
    ]
    invalid = [
        (5, None),
        (6, [0, 0]),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, []),
        (None, [1.0]),
    ]
    df = with_conflicting_columns(
        make_vectors_df(spark, valid + invalid), "node", "score", "query"
    )
    actual = to_dicts(find_nearest_neighbours(df, df))
    assert {row["query_id"] for row in actual} == {1, 2, 3, 4} and len(actual) == 12
    neighbours = [row for row in actual if row["query_id"] == 1]
    assert to_sorted_tuples(neighbours, "rank", "vec_id", "score") == [
        (1, 3, 0.0),
        (2, 2, 5.0),
        (3, 4, 5.0),
    ]


def test_empty_table(spark):
    assert find_nearest_neighbours(
        make_vectors_df(spark, []), make_vectors_df(spark, [])
    ).isEmpty()


def test_shuffle_write_stays_within_small_multiple_of_input_size(spark, rows):
    bytes_before = get_shuffle_write_bytes(spark)
    assert find_nearest_neighbours(rows, rows.filter("vec_id % 100 = 0")).count() == 300
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 8 * POINTS.nbytes


def test_every_query_searches_every_shard_across_batches_and_blocks(rows, monkeypatch):
    monkeypatch.setattr(nn_descent, "NODES_PER_SHARD", 120)
    sharded_graph = build_graph(rows)
    assert (sharded_graph.n_shards, sharded_graph.nodes.count()) == (17, 2001)
    result_df = search_graph(sharded_graph, rows.filter("vec_id % 20 = 0"), k=10)
    assert to_sorted_tuples(result_df, "query_id", "rank", "vec_id") == [
        (query_id, rank, vec_id)
        for query_id in range(0, len(POINTS), 20)
        for rank, vec_id in enumerate(find_exact_neighbours(query_id, 10), 1)
    ]
