"""Top-k search against scoring every pair."""

import random

import numpy as np
import pytest

from seawake.llm.top_k import max_score, top_k

SCHEMA = "vec_id long, vector array<long>, rank string"


def brute(queries, candidates, k):
    out = []
    for q, a in queries:
        scored = sorted((-sum(x * y for x, y in zip(a, b)), v) for v, b in candidates if v != q)
        out += [(q, i + 1, v, -s) for i, (s, v) in enumerate(scored[:k])]
    return sorted(out)


@pytest.mark.parametrize("largest", [3, 400, 10 ** 8])
def test_matches_brute_force(spark, largest):
    rng = random.Random(largest)
    rows = [(i, [rng.randint(-largest, largest) for _ in range(12)]) for i in range(400)]
    rows += [(i, rows[7][1]) for i in range(400, 600)]  # one vector under many ids
    table = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    queries = [r for r in rows if r[0] % 50 == 0]
    found = top_k(table.where("vec_id % 50 = 0"), table, 10).collect()
    assert sorted(tuple(r) for r in found) == brute(queries, rows, 10)


def test_pruning_loses_nothing_over_many_steps():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-300, 300, (9000, 32)).astype(float)
    ids = rng.permutation(9000)
    for i in range(20):
        best, scores = max_score(vectors[i], ids[i], np.ascontiguousarray(vectors.T), ids, 10)
        full = vectors @ vectors[i]
        full[i] = -np.inf
        order = np.lexsort((ids, -full))[:10]
        assert best.tolist() == ids[order].tolist() and scores.tolist() == full[order].tolist()


def test_odd_rows(spark):
    rows = [(0, [1, 2], ""), (0, [1, 2], ""), (1, None, ""), (None, [5, 5], ""), (2, [], ""), (3, [1], ""), (3, [1], "")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = top_k(table.where("vec_id = 0"), table, 10).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 3, 1), (0, 2, 3, 1), (0, 3, 2, 0)]
    assert top_k(table.limit(0), table).count() == top_k(table, table.limit(0)).count() == 0
