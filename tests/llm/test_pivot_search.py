from __future__ import annotations

import numpy as np
import pytest

from tallyward.llm.pivot_search import (
    VectorBlock,
    choose_pivots,
    quantize,
    search_block,
    top_inner_products,
)
from tallyward.llm.queries import nearest_embeddings
from tests.support.tables import (
    assert_matches_sql_definition,
    assert_rows_equal,
    to_tuples,
)

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = (
            (sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        top_k = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


def test_nearest_embeddings_match_sql_definition(spark, sample_dir):
    assert_matches_sql_definition(
        nearest_embeddings(spark, sample_dir), sample_dir, "nearest_embeddings"
    )


@pytest.mark.parametrize("largest", [1, 10**5, 10**9])
def test_multi_block_search_is_exact_with_ties_and_large_values(frame, largest):
    vectors = (
        np.random.default_rng(0).integers(-largest, largest + 1, (200, 4)).tolist()
    )
    rows = list(enumerate(vectors + [vectors[0]] * 100))
    result_df = top_inner_products(
        frame(VECTOR_SCHEMA, *rows[::3]), frame(VECTOR_SCHEMA, *rows), 7, block_rows=64
    )
    assert_rows_equal(result_df, brute_force_top_k(rows[::3], rows, 7))


def test_pivot_bounds_prune_most_candidates_in_low_dimensions():
    vectors = np.random.default_rng(1).integers(-500, 500, (4000, 3))
    distances = np.linalg.norm(
        vectors - choose_pivots(vectors.astype(float), 16)[:, None], axis=2
    )
    blocks = [
        VectorBlock(
            np.arange(n),
            vectors[:n],
            np.square(vectors[:n]).sum(axis=1),
            distances[:, :n].astype("f"),
        )
        for n in (40, len(vectors))
    ]
    matches, num_evaluated = search_block(*blocks, 5)
    rows = list(enumerate(vectors.tolist()))
    assert_rows_equal(
        matches,
        [
            (query_id, vec_id, score)
            for query_id, _, vec_id, score in brute_force_top_k(rows[:40], rows, 5)
        ],
    )
    assert num_evaluated < 0.1 * 40 * len(vectors)


def test_handles_edge_case_rows(frame):
    valid_rows = [(1, [2, 1]), (2, [3]), (3, []), (4, [1, 1, 9])]
    edge_case_rows = [(None, [5, 5]), (5, None), (6, [1, None]), (1, [2, 1]), (2, [4])]
    vectors_df = frame(VECTOR_SCHEMA, *valid_rows, *edge_case_rows).selectExpr(
        "*", "'x' AS distances", "'x' AS score", "'x' AS rank"
    )
    assert_rows_equal(
        top_inner_products(vectors_df, vectors_df, 20),
        brute_force_top_k(valid_rows, valid_rows, 20),
    )


def test_empty_input_or_self_match_returns_empty_result(frame):
    single_row_df = frame(VECTOR_SCHEMA, (1, [1]))
    empty_df = frame(VECTOR_SCHEMA)
    assert all(
        top_inner_products(*input_dfs, 3).isEmpty()
        for input_dfs in [
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        ]
    )


def test_quantize_floors_components_and_nulls_invalid_values(frame):
    vectors_df = frame(
        "v array<float>", ([0.5, -0.001, float("nan"), float("inf"), 1e30, None],)
    )
    assert to_tuples(vectors_df.select(quantize("v", 64))) == [
        ([32, -1, None, None, None, None],)
    ]
