"""Exact search: the same as scoring all pairs, also for odd vectors; and blocks are skipped where they may be."""

from __future__ import annotations

import math

import numpy as np

from areastats.llm import vector_search
from areastats.llm.vector_search import Best, quantized, search_blocks, search_top_k


def slow_top_k(vectors, queries, k):
    found = []
    for query_id, query in queries:
        scores = [(-sum(a * b for a, b in zip(query, v)), i) for i, v in vectors if i != query_id]
        found += [(query_id, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_equal_to_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "RANGE_ROWS", 60)
    monkeypatch.setattr(vector_search, "BATCH_QUERIES", 7)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 8)
    pick = np.random.default_rng(1)
    # Clusters, a third of equal vectors, ties, other lengths, none at all, and numbers too large for floats.
    rows = [(i, (pick.integers(-50, 50, 6) + 400 * (i % 3 - 1)).tolist()) for i in range(300)]
    rows += [(i, [7, 0, -7, 1, 1, 1]) for i in range(300, 450)]
    rows += [(450, []), (451, [5]), (452, [1] * 9), (453, [2**31, 1, -(2**31)]), (454, [2**31 - 1, -1, 2**30])]
    queries = [r for r in rows if r[0] % 10 == 0 or r[0] > 448]
    frame = lambda found: spark.createDataFrame(found, "id long, vector array<long>")
    odd = frame([*rows, (500, None), (501, [1, None])]).repartition(5)
    found = search_top_k(odd, frame([*queries, (500, None)]), 5).collect()
    assert sorted(map(tuple, found)) == slow_top_k(rows, queries, 5)
    few = search_top_k(frame(rows[:3]), frame(rows[:2]), 5).collect()
    assert sorted(map(tuple, few)) == slow_top_k(rows[:3], rows[:2], 5) and len(few) == 4
    assert search_top_k(frame([]), frame(rows[:2]), 5).count() == 0 and search_top_k(frame(rows[:9]), frame([]), 5).count() == 0


def test_blocks_below_the_bound_are_not_scored():
    pick = np.random.default_rng(2)
    centres = pick.integers(-1000, 1000, (40, 16))
    blocks = [(np.arange(i * 50, i * 50 + 50), c + pick.integers(-20, 20, (50, 16))) for i, c in enumerate(centres)]
    queries = np.array([v[0] for _, v in blocks])
    best = Best(np.full(40, -1), 5, np.full(40, -(2**63)))
    assert search_blocks(queries, blocks, best) < 40 * 40 / 4
    everything = np.concatenate([v for _, v in blocks]) @ queries.T
    assert all(sorted(best.scores[best.rows == q], reverse=True) == sorted(everything[:, q], reverse=True)[:5] for q in range(40))


def test_scaled_components_are_rounded_down(spark):
    rows = [([0.5, -0.001, 1.0],), ([math.nan],), ([math.inf, 1.0],), ([None, 1.0],), (None,), ([],)]
    frame = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in frame.select(quantized("v", 256)).collect()] == [[128, -1, 256], None, None, None, None, []]
