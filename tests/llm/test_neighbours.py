"""Tests for nearest-neighbour search against brute-force inner products."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from panelmend.llm import dimension_scan, neighbours, vector_index
from panelmend.llm.dimension_scan import ColumnBlocks
from panelmend.llm.neighbours import (
    exact_search,
    nearest_neighbours,
    estimate_probes_for_recall,
    compute_recall,
    search,
)
from panelmend.llm.vector_index import build_vector_index, select_valid_vectors


def make_vectors_df(spark, rows):
    vectors = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>"
    ).repartition(3)
    return vectors.withColumns(
        {
            name: lit(name)
            for name in ("vector", "list", "shard", "rank", "score", "query")
        }
    )


def brute_force_neighbours(rows, queries, k):
    for query_id, query in queries:
        candidates = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], start=1):
            yield query_id, rank, vec_id, -neg_score


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(vector_index, "MIN_SHARD_ROWS", 1)
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 20)
    monkeypatch.setattr(neighbours, "_SHARDS_PER_MERGE", 3)


def test_prunes_most_candidates_early_with_few_false_negatives():
    vectors = np.random.default_rng(1).standard_normal((2050, 128))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = vectors[:50] @ vectors[50:].T
    rotation = dimension_scan.random_rotation(128, seed=0)
    kth_scores = np.sort(scores, axis=1)[:, -10]
    thresholds = dimension_scan.compute_pruning_thresholds(128, 3.5)

    def get_unpruned_pairs(n_blocks):
        blocks = ColumnBlocks.of(vectors[:50], rotation), ColumnBlocks.of(
            vectors[50:], rotation
        )
        return dimension_scan.prune_candidate_pairs(
            *blocks, np.ones((50, 2000), bool), kth_scores, thresholds[:n_blocks], 2000
        )

    assert len(get_unpruned_pairs(6)[0]) < scores.size / 2
    assert 495 <= len(get_unpruned_pairs(8)[0]) <= 500
    assert (scores[get_unpruned_pairs(8)] >= kth_scores[get_unpruned_pairs(8)[0]]).all()


@pytest.mark.parametrize(("spread", "most_probes"), [(0.0, 54), (3.0, 15)])
def test_recall_is_high_and_clustered_vectors_need_few_probes(
    spark, small_tasks, spread, most_probes
):
    rng = np.random.default_rng(2)
    matrix = (
        rng.standard_normal((3000, 40))
        + spread * rng.standard_normal((30, 40))[rng.integers(30, size=3000)]
    )
    matrix = (
        (matrix * rng.uniform(0.5, 1.5, (3000, 1))).astype(np.float32).astype(float)
    )
    vectors = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    index = build_vector_index(vectors)
    queries = select_valid_vectors(vectors.where("vec_id < 400"), "vec_id", "embedding")
    n_probes = estimate_probes_for_recall(index, queries, 10, 0.97, n_trials=80)
    results = search(index, queries, 10, n_probes).collect()

    scores = matrix[:400] @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(400)
        for vec_id in np.argsort(-scores[query_id])[:10]
    }
    assert n_probes <= most_probes and len(results) == 4000
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.93 * len(ground_truth)
    assert all(
        math.isclose(row.score, scores[row.query_id, row.vec_id], rel_tol=1e-12)
        for row in results
    )


def test_exact_search_matches_brute_force_with_ties_and_skew(large_spark, small_tasks):
    matrix = np.random.default_rng(3).integers(-2, 3, (300, 20)).astype(float)
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    vectors = make_vectors_df(large_spark, rows)
    index = build_vector_index(vectors)
    exact = exact_search(
        index,
        select_valid_vectors(vectors.where("vec_id < 50"), "vec_id", "embedding"),
        5,
    ).cache()
    assert Counter(map(tuple, exact.drop("list").collect())) == Counter(
        brute_force_neighbours(rows, rows[:50], 5)
    )
    assert max(size for _, size in index.rows.groupBy("shard").count().collect()) < 75
    assert compute_recall(exact.where("rank > 1"), exact) == pytest.approx(0.8)


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [-2.0])]
    valid_rows += [(4, [0.0, 0.5, 4.0]), (4, [2.0**100, 1.0])]
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [1.0, math.nan]),
        (10, [-math.inf, 1.0]),
    ]
    vectors = make_vectors_df(spark, [*valid_rows, *invalid_rows, (None, [1.0, 1.0])])
    results = nearest_neighbours(vectors, vectors, k=20)
    assert results.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert Counter(map(tuple, results.collect())) == Counter(
        brute_force_neighbours(valid_rows, valid_rows, 20)
    )


def test_empty_vectors_or_queries_return_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    assert (
        nearest_neighbours(empty_df, single_row_df).collect()
        == nearest_neighbours(single_row_df, empty_df).collect()
        == []
    )
