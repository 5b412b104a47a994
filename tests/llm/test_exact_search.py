import math

import numpy as np

from lingomart.llm import queries, queries_sql
from lingomart.llm.ball_tree import ShardSearch
from lingomart.llm.exact_search import find_top_inner_products
from tests.llm.support import (
    run_reference_sql,
    make_vectors_df,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, to_sorted_tuples

NO_MIN_SCORE = -(2**63)


def brute_force_top_k(rows, query_ids, k):
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows
    }
    for query_id in query_ids:
        candidate_ids = (vec_id for vec_id in quantized if vec_id != query_id)
        scores = (
            (-sum(a * b for a, b in zip(quantized[query_id], quantized[i])), i)
            for i in candidate_ids
        )
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


def test_query_matches_reference_sql(spark, sample):
    expected = run_reference_sql(sample, "embeddings", queries_sql.BEST_INNER_PRODUCTS)
    assert_same_rows(queries.best_inner_products(spark, sample.path), expected)


def test_multiple_shards_and_blocks_match_brute_force_on_edge_cases(spark):
    rng = np.random.default_rng(1)
    valid = [(i, (rng.integers(-2, 3, 4) / 4).tolist()) for i in range(200)]
    valid += [(i, [0.5, 0.5, 0.5, 0.5]) for i in range(200, 300)]
    valid += [(300, []), (310, [0.75]), (320, [0.0] * 4), (-10, [-0.001953125] * 6)]
    invalid = [
        (330, None),
        (340, [1.0, None]),
        (350, [math.nan]),
        (360, [math.inf]),
        (None, [9]),
    ]
    df = with_conflicting_columns(
        make_vectors_df(spark, valid + valid[:20] + invalid), "score", "shard", "rank"
    )
    result_df = find_top_inner_products(
        df, df.filter("vec_id % 10 = 0"), shard_rows=30, block_queries=16
    )
    expected = brute_force_top_k(valid, [i for i, _ in valid if i % 10 == 0], k=5)
    assert to_sorted_tuples(result_df, *result_df.columns) == sorted(expected)


def test_fewer_than_k_candidates_and_empty_table(spark):
    df = make_vectors_df(spark, [(1, [1.0]), (2, [-1.0])])
    assert to_sorted_tuples(find_top_inner_products(df, df), "query_id", "vec_id") == [
        (1, 2),
        (2, 1),
    ]
    assert find_top_inner_products(
        make_vectors_df(spark, []), make_vectors_df(spark, [])
    ).isEmpty()


def test_bounds_and_shared_min_score_prune_most_of_clustered_shard():
    rng = np.random.default_rng(2)
    points = np.repeat(rng.integers(-999, 999, (40, 8)), 100, axis=0)
    points += rng.integers(-9, 9, points.shape)
    ids = np.arange(len(points))
    query_vectors = rng.integers(-999, 999, (50, 8))
    top_scores = np.sort(query_vectors @ points.T)[:, :-4:-1]

    baseline_search = ShardSearch(
        np.full(50, -1), query_vectors, np.full(50, NO_MIN_SCORE), k=3
    )
    assert (
        baseline_search.run(ids, points, leaf_size=16)[2].tolist()
        == top_scores.ravel().tolist()
    )
    assert baseline_search.n_scored < 50 * len(points) / 4

    thresholded_search = ShardSearch(
        np.full(50, -1), query_vectors, top_scores[:, 0] * 2, k=3
    )
    assert not len(thresholded_search.run(ids, points, leaf_size=16)[0])
    assert thresholded_search.n_scored < baseline_search.n_scored / 2


def test_scores_are_exact_beyond_double_precision_and_saturate_on_long_overflow():
    points = np.array([[2**30, 1], [2**30, 2], [2**62, 0], [-(2**62), 0]])
    search = ShardSearch(
        np.array([9]), np.array([[2**30, 1]]), np.array([NO_MIN_SCORE]), k=4
    )
    _, ids, scores = search.run(np.arange(4), points, leaf_size=1)
    assert ids.tolist() == [2, 1, 0, 3]
    assert scores.tolist() == [2**63 - 1, 2**60 + 2, 2**60 + 1, -(2**63)]
