"""Tests that k-d tree search matches brute-force search exactly and prunes leaves where possible."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from gatehouse.llm.vector_search import TopKScores, KDTree, VectorSearch, kd_tree_order
from tests.llm.corpus import table
from tests.support.rows import sorted_tuples
from tests.support.workload import collect_total_metrics

VECTORS_DDL = (
    "vec_id bigint, embedding array<double>, score string, vector string, shard string"
)


def brute_force(queries, candidates, k):
    def quantize_valid_rows(rows):
        for vec_id, vector in rows:
            if None not in (vec_id, vector) and all(
                x is not None and math.isfinite(x) for x in vector
            ):
                yield vec_id, [math.floor(256 * x) for x in vector]

    for query_id, query in dict(
        sorted(quantize_valid_rows(queries), reverse=True)
    ).items():
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in quantize_valid_rows(candidates)
        ]
        top_k = sorted(entry for entry in scores if entry[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


def assert_matches_brute_force(spark, queries, candidates, search):
    actual_df = search.nearest(
        table(spark, VECTORS_DDL, queries), table(spark, VECTORS_DDL, candidates)
    )
    assert sorted_tuples(actual_df) == sorted(
        brute_force(queries, candidates, search.k)
    )


@pytest.mark.parametrize(
    "search", [VectorSearch(), VectorSearch(task_values=200, leaf_rows=3)]
)
def test_matches_brute_force_with_ties_duplicates_and_edge_case_vectors(spark, search):
    rng = random.Random(7)
    rows = [
        (vec_id, [rng.randint(-4, 4) / 300 for _ in range(4)])
        for vec_id in range(-20, 300)
    ]
    rows += [(vec_id, [0.01, 0.01, 0.0, -0.01]) for vec_id in range(300, 450)]
    edge_cases = [None, [], [1.0], [0.0] * 9, [None, 1.0], [math.nan, 1.0], [math.inf]]
    edge_cases += [[3e6 + 0.01, -3e6], [-4e6, 7.7]]
    rows += [*enumerate(edge_cases, 500), (None, [1.0]), rows[0], (7, [0.5, 0.5])]
    assert_matches_brute_force(spark, rows[::7] + rows[-13:], rows, search)


def test_large_duplicate_groups_are_pruned_without_changing_results(spark):
    rows = [(vec_id, [1.0, 0.0]) for vec_id in range(10, 2_000)] + [
        (5_000, [0.0, 1.0])
    ] * 2_000
    rows += [(vec_id, [0.0, 1.0]) for vec_id in range(5_001, 5_010)] + [
        (1, [0.1, 0.2]),
        (2, [0.2, 0.1]),
    ]
    search = VectorSearch()
    assert_matches_brute_force(spark, rows[:8] + rows[-13:], rows, search)
    assert (
        search._contenders(search._quantised(table(spark, VECTORS_DDL, rows))).count()
        == 6 + (5 + 5) + 2
    )


@pytest.mark.parametrize("queries, candidates", [(0, 3), (3, 0), (3, 3)])
def test_returns_all_candidates_when_fewer_than_k(spark, queries, candidates):
    rows = [(1, [1.0]), (2, [-1.0]), (3, [0.5])]
    assert_matches_brute_force(spark, rows[:queries], rows[:candidates], VectorSearch())


def test_accepts_any_magnitude_and_raises_only_when_returned_score_overflows(spark):
    rows = [(0, [1.0, 0.0]), (50, [0.0, 1e7]), (1, [1e7, 0.0]), (2, [0.5, 0.0])]
    assert len(list(brute_force(rows[:2], rows, 5))) == 6
    huge_rows = [(3, [-1e30, -1e30, 0.0]), (4, [2**53 / 256, 1.0, 1e300])]
    assert_matches_brute_force(spark, rows[:2], rows + huge_rows, VectorSearch(k=4))
    with pytest.raises(PySparkException, match="does not fit a bigint"):
        VectorSearch().nearest(
            table(spark, VECTORS_DDL, rows[:2]),
            table(spark, VECTORS_DDL, rows + huge_rows),
        )


def test_candidates_are_not_reshuffled_per_query_block(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = list(enumerate(rng.random((20_000, 7)).tolist()))
    queries_df = table(spark, VECTORS_DDL, rows[:750])
    candidates_df = table(spark, VECTORS_DDL, rows)
    metrics = collect_total_metrics(
        spark,
        tmp_path,
        lambda: VectorSearch(k=1, task_values=2_000).nearest(queries_df, candidates_df),
    )
    assert metrics.rows_sent < 3.75 * len(rows)


def test_prunes_most_leaves_in_low_dimensions():
    vectors = (
        np.random.default_rng(8).integers(-1_000, 1_000, (20_000, 3)).astype(float)
    )
    vectors = vectors[kd_tree_order(vectors, 32)]
    tree = KDTree(vectors, 32)
    top_k = TopKScores(5, np.array([-(2**62)]))
    leaves_visited = 0
    for active_queries, rows in tree.promising_leaves(
        vectors[:1], np.array([0]), top_k.floors
    ):
        top_k.offer(
            active_queries, (vectors[:1] @ vectors[rows].T).astype(np.int64), rows
        )
        leaves_visited += 1
    assert top_k.scores[0].tolist() == sorted(vectors @ vectors[0], reverse=True)[:5]
    assert leaves_visited < len(tree.leaves()) / 50
