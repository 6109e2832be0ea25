"""Tests for exact inner-product search against a brute-force reference."""

import numpy as np

from starmart.llm.pivot_search import PivotIndex, top_inner_products
from starmart.llm.queries import nearest_embeddings
from tests.compare import assert_matches_sql
from tests.rows import make_df, collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_ids, k):
    rows = []
    for query_id in sorted(query_ids):
        scores = sorted(
            (-int(np.dot(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
        )
        top_k = [(vec_id, -score) for score, vec_id in scores if vec_id != query_id][:k]
        rows += [(query_id, rank, *hit) for rank, hit in enumerate(top_k, 1)]
    return rows


def test_nearest_embeddings_matches_equivalent_sql(spark, small_data):
    assert_matches_sql(spark, nearest_embeddings, small_data)


def test_breaks_ties_by_smallest_id_across_blocks(spark):
    vectors = dict(
        enumerate(np.random.default_rng(1).integers(-2, 3, (700, 3)).tolist(), -100)
    )
    corpus_df = make_df(spark, vectors.items(), VECTOR_SCHEMA)
    result_df = top_inner_products(
        corpus_df.where("vec_id < 150"), corpus_df, k=3, block_rows=200
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        vectors, range(-100, 150), 3
    )


def test_bounds_prune_most_candidates_on_clustered_data():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-1000, 1000, (20, 32))
    vectors = centroids[rng.integers(0, 20, 4000)] + rng.integers(-30, 30, (4000, 32))
    index = PivotIndex(np.arange(4000), vectors, pivots=32)
    for query_id in range(20):
        expected = brute_force_top_k(dict(enumerate(vectors)), [query_id], 5)
        assert index.search(vectors[query_id], 5, query_id) == [
            row[2:] for row in expected
        ]
    assert index.scored < 0.1 * 20 * 4000


def test_handles_edge_case_rows(spark, tmp_path):
    invalid_vectors = [
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1e30, 1.0],
    ]
    rows = [
        (0, [1.0, -0.001]),
        *[(1, [0.5, 1.0])] * 2,
        (2, [1.0]),
        (3, []),
        (None, [9.0]),
    ]
    rows += [(50 * i, vector) for i, vector in enumerate(invalid_vectors, 1)]
    embeddings_df = make_df(spark, rows, "vec_id long, embedding array<float>")
    embeddings_df.selectExpr("*", "0 AS vector").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert collect_sorted_rows(nearest_embeddings(spark, str(tmp_path))) == [
        (0, 1, 2, 256 * 256),
        (0, 2, 1, 256 * 128 - 256),
        (0, 3, 3, 0),
    ]


def test_empty_queries_or_corpus_returns_no_rows(spark):
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    non_empty_df = make_df(spark, [(1, [1])], VECTOR_SCHEMA)
    assert top_inner_products(empty_df, non_empty_df, 5).isEmpty()
    assert top_inner_products(non_empty_df, empty_df, 5).isEmpty()
