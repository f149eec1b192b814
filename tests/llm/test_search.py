"""Tests for vector-approximation file (VA-file) search against brute-force scoring."""

import math

import numpy as np
import pytest

from strikewise.llm.search import (
    IndexLayout,
    Page,
    TopKResults,
    build_approximation_file,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def vectors(spark, rows):
    return spark.createDataFrame(rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS page", "1 AS score", "1 part"
    )


def brute_force_top_k(queries, rows, k):
    for query_id, query in queries:
        neg_scores = [
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def test_score_bounds_hold_and_prune_most_exact_reads():
    matrix = np.random.default_rng(7).normal(size=(4000, 32))
    page = Page.approximate(np.arange(4000), matrix, 128)
    queries = matrix[:50] + 0.5
    scores = queries @ matrix.T
    top_k = TopKResults(len(queries), 5)
    ((_, lower_bounds, upper_bounds),) = page.bounds(queries)
    page.search(queries, top_k)
    assert (lower_bounds <= scores).all() and (scores <= upper_bounds).all()
    assert (top_k.ids == np.argsort(-scores)[:, :5]).all() and top_k.reads.max() < 100


def test_skips_page_that_cannot_improve_top_k():
    matrix = np.random.default_rng(9).uniform(1, 2, (500, 8))
    top_k = TopKResults(20, 5)
    Page.approximate(np.arange(500), matrix, 128).search(matrix[:20], top_k)
    reads_before = top_k.reads.copy()
    Page.approximate(np.arange(500, 1000), matrix / 3, 128).search(matrix[:20], top_k)
    assert (top_k.reads == reads_before).all() and top_k.ids.max() < 500


def test_reads_only_first_k_duplicate_vectors():
    duplicates = np.ones((3000, 8))
    top_k = TopKResults(1, 5)
    Page.approximate(np.arange(3000)[::-1], duplicates, 128).search(
        duplicates[:1], top_k
    )
    assert top_k.ids.tolist() == [[0, 1, 2, 3, 4]] and top_k.reads.tolist() == [5]


@pytest.mark.parametrize(
    "layout",
    [
        IndexLayout(),
        IndexLayout(cells=2, page_values=150),
        IndexLayout(page_values=20, tile_pages=4),
    ],
)
def test_results_with_ties_match_brute_force_across_layouts(spark, layout):
    matrix = np.random.default_rng(8).integers(-3, 4, (300, 6)).astype(float)
    matrix[::3] = matrix[0]
    rows = [(500 - 2 * i, vector) for i, vector in enumerate(matrix.tolist())]
    rows += [(1, [0.0] * 6), (3, []), (5, [9.0]), (7, [1.0] * 9)]
    invalid_rows = [
        (11, None),
        (13, [1.0, None]),
        (15, [math.nan]),
        (17, [math.inf]),
        (None, [99.0]),
    ]
    queries = rows[::7] + rows[-4:]
    index = build_approximation_file(
        vectors(spark, rows + invalid_rows + rows[:9]), layout
    )
    result_df = index.search(
        vectors(spark, queries + invalid_rows), 5, exclude_own_id=True
    )
    assert sorted(result_df.collect()) == sorted(
        set(brute_force_top_k(queries, rows, 5))
    )


def test_returns_all_vectors_when_fewer_than_k(spark):
    index = build_approximation_file(vectors(spark, [(1, [1.0]), (2, [-2.0])]))
    assert sorted(index.search(vectors(spark, [(1, [0.5])]), 5).collect()) == [
        (1, 1, 1, 0.5),
        (1, 2, 2, -1.0),
    ]
