import random

import numpy as np
import pytest

from tidewater.llm import pivot_search


@pytest.mark.parametrize("cell", [2048, 7])
def test_results_match_all_products(spark, monkeypatch, cell):
    monkeypatch.setattr(pivot_search, "CELL_QUERIES", cell)
    monkeypatch.setattr(pivot_search, "CELL_CANDIDATES", 4 * cell)
    rng = random.Random(cell)
    rows = [(k, [rng.gauss(k % 3, 0.3) for _ in range(6)]) for k in range(150)] + [(200 + k, [1.0] * 6) for k in range(9)]
    odd = [(300, None), (301, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (302, [float("nan")] * 6), (303, [float("inf")] * 6), (None, [9.0] * 6), (304, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    vectors = pivot_search.whole_numbers(table, "vector", 16)
    got = {}
    for r in pivot_search.search(vectors, vectors.where("vec_id % 10 = 0")).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    whole = {k: [int(16 * x // 1) for x in v] for k, v in rows}
    for q in (k for k in whole if k % 10 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), k) for k, v in whole.items() if k != q)[:5]
        assert got.pop(q) == {rank: (k, -s) for rank, (s, k) in enumerate(best, 1)}
    assert not got


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert pivot_search.search(none, none).count() == 0


def test_pivots_rule_out_most_candidates_of_clustered_vectors():
    rng = np.random.default_rng(1)
    middles = rng.normal(0, 100, (20, 16))
    vectors = np.floor(middles[np.arange(3000) % 20] + rng.normal(0, 10, (3000, 16))).astype(np.int64)
    known = pivot_search.known_vectors([(k, v.tolist()) for k, v in enumerate(vectors[:500])], 60)
    cell = pivot_search.Cell(np.arange(0, 3000, 50), vectors[::50], known, 60, 5)
    for k in range(0, 3000, 1000):
        cell.meet(np.arange(k, k + 1000), vectors[k : k + 1000])
    products = vectors[::50] @ vectors.T
    for q, found in enumerate(cell.best):
        order = [k for k in np.lexsort((np.arange(3000), -products[q])) if k != 50 * q][:5]
        assert found.tolist() == [[products[q, k], k] for k in order]
    assert cell.evaluated < 0.6 * cell.met


def test_large_products_are_exact():
    vectors = np.array([[2**30 + 1, 3], [2**30, 1], [2**29 + 1, 7]], np.int64)
    assert pivot_search._products(vectors, vectors).tolist() == [[int(a[0]) * int(b[0]) + int(a[1]) * int(b[1]) for b in vectors] for a in vectors]
