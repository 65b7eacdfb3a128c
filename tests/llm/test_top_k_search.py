import numpy as np
import pytest

from meeplemill.llm.top_k_search import (
    VerticalVectors,
    find_candidate_pairs,
    top_inner_products,
)
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k, skip_own_id):
    expected = []
    for query_id, query in queries:
        scores = [
            (
                max(
                    -(2**63), min(2**63 - 1, sum(a * b for a, b in zip(query, vector)))
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if not (skip_own_id and vec_id == query_id)
        ]
        top_k = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        expected += [
            (query_id, rank, pair[1], pair[0]) for rank, pair in enumerate(top_k, 1)
        ]
    return sorted(expected)


@pytest.mark.parametrize(
    ("block_rows", "skip_own_id"), [(65_536, True), (25, True), (200, False)]
)
def test_search_matches_brute_force_with_ties_and_skew(spark, block_rows, skip_own_id):
    vectors = np.random.default_rng(1).integers(-4, 5, (900, 30))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), -50))
    queries_df = create_df(spark, VECTORS_SCHEMA, rows[::20])
    candidates_df = create_df(spark, VECTORS_SCHEMA, rows)
    result_df = top_inner_products(
        queries_df, candidates_df, 5, skip_own_id=skip_own_id, block_rows=block_rows
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        rows[::20], rows, 5, skip_own_id
    )


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, []),
        (3, [0] * 9 + [7]),
        (4, [2**40 + 1, 1]),
        (5, [-(2**62), 3]),
    ]
    valid_rows += [(6, [2**20 + 1, -1])]
    rows = [*valid_rows, (1, [1, 2]), (1, [9]), (7, None), (8, [1, None]), (None, [5])]
    vectors_df = with_conflicting_columns(
        create_df(spark, VECTORS_SCHEMA, rows), "score", "rank", "query_block"
    )
    result_df = top_inner_products(vectors_df, vectors_df, 10, skip_own_id=True)
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        valid_rows, valid_rows, 10, True
    )


def test_returns_no_rows_without_candidate_pairs(spark):
    single_df = create_df(spark, VECTORS_SCHEMA, [(1, [1])])
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    for queries_df, candidates_df in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert (
            top_inner_products(queries_df, candidates_df, 5, skip_own_id=True).collect()
            == []
        )


def test_bounds_prune_most_pairs_and_retain_top_k():
    vectors = np.random.default_rng(2).integers(-100, 100, (5_000, 64))
    queries = VerticalVectors(vectors[:20])
    candidates = VerticalVectors(vectors)
    rows, columns, scores = find_candidate_pairs(queries, candidates, 5)
    exact_scores = vectors[:20] @ vectors.T
    assert (
        len(rows) < exact_scores.size / 100
        and (scores == exact_scores[rows, columns]).all()
    )
    for query_index, top_k in enumerate(np.argsort(-exact_scores)[:, :5]):
        assert set(top_k) <= set(columns[rows == query_index])
