"""Top-k search against scoring every vector. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from changejoin.llm import impact_search

SCHEMA = "vec_id long, vector array<long>"


def brute_force(rows, asked, k):
    width = max(len(v) for v in rows.values())
    full = {i: np.array(list(v) + [0] * (width - len(v)), object) for i, v in rows.items()}
    out = []
    for q in asked:
        scores = sorted((-int(full[q] @ v), i) for i, v in full.items() if i != q)[:k]
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    return sorted(out)


def spread(rng, n, size, top):
    """Vectors around a few centres, some of them equal."""
    centres = rng.normal(size=(5, size))
    x = centres[rng.integers(0, 5, n)] + rng.normal(size=(n, size))
    x[rng.integers(0, n, n // 5)] = x[0]
    return np.floor(x / np.abs(x).max() * top).astype(np.int64)


@pytest.mark.parametrize("top,k", [(30, 20), (30, 1), (3, 7), (100_000, 20), (1 << 29, 5)])
def test_results_equal_those_of_scoring_all(spark, top, k):
    x = spread(np.random.default_rng(k), 700, 24, top)
    rows = {i * 3 - 100: v.tolist() for i, v in enumerate(x)}
    table = spark.createDataFrame(list(rows.items()), SCHEMA)
    asked = [i for i in rows if i % 5 == 0]
    found = impact_search.top_k(spark, table, table.where("vec_id % 5 = 0"), k, index_rows=200, query_rows=30).collect()
    assert sorted(tuple(r) for r in found) == brute_force(rows, asked, k)


def test_few_vectors_are_left_to_score_exactly():
    rng = np.random.default_rng(2)
    x = np.floor(rng.normal(size=(4000, 32)) * 10).astype(np.int64)
    x[1:30] = x[0] + rng.integers(-2, 3, (29, 32))
    block = impact_search.ImpactBlock(np.arange(4000), x, np.argsort(x, axis=0, kind="stable").T.astype(np.uint16))
    possible = block._possible(x[0], 10, np.arange(4000) != 0)
    best = np.argsort(-(x[1:] @ x[0]), kind="stable")[:10] + 1
    assert set(best) <= set(possible) and len(possible) < 60


def test_few_vectors_are_left_even_without_near_copies():
    x = np.floor(np.random.default_rng(3).normal(size=(4000, 64)) * 8).astype(np.int64)
    block = impact_search.ImpactBlock(np.arange(4000), x, np.argsort(x, axis=0, kind="stable").T.astype(np.uint16))
    for i in range(20):
        possible = block._possible(x[i], 20, np.arange(4000) != i)
        scores = np.delete(x @ x[i], i)
        assert set(np.flatnonzero(x @ x[i] >= np.sort(scores)[-20])) - {i} <= set(possible) and len(possible) < 400


def test_odd_rows(spark):
    rows = [(1, [1, 2]), (1, [1, 3]), (2, []), (3, None), (None, [1, 1]), (4, [-1, -1, 5]), (5, [None, 1]), (6, [0, 0])]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("x"))
    found = impact_search.top_k(spark, table, table, 20).collect()
    assert sorted(tuple(r) for r in found) == brute_force({1: [1, 2], 2: [], 4: [-1, -1, 5], 6: [0, 0]}, [1, 2, 4, 6], 20)
    assert impact_search.top_k(spark, table.limit(0), table, 20).count() == 0
    assert impact_search.top_k(spark, table, table.limit(0), 20).count() == 0


def test_components_are_rounded_down(spark):
    rows = [(1, [0.5, -0.01]), (2, [float("nan"), 1.0]), (3, [float("-inf")]), (4, None), (5, [None, 1.0]), (6, [])]
    table = spark.createDataFrame(rows, "vec_id long, x array<float>")
    found = {r.vec_id: r.v for r in table.select("vec_id", impact_search.scaled_components(F.col("x")).alias("v")).collect()}
    assert found == {1: [32, -1], 2: None, 3: None, 4: None, 5: None, 6: []}
