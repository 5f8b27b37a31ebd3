import decimal
import random

import numpy as np

from tidewater.llm import exact_spectrum, whitening


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


def test_whitened_rows_match_the_definition(spark):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) * 50).astype(int) + 1_000_000
    x[:50] = x[0]
    n, got = len(x), {}
    for r in whitening.whiten(table(spark, [(k, v.tolist()) for k, v in enumerate(x)]).repartition(5), 8).collect():
        got[r.vec_id, r.component] = r
    assert len(got) == n * 8 and {r.n for r in got.values()} == {n}
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    for component in range(1, 9):
        expected = centred @ vectors[:, -component] / np.sqrt(values[-component])
        found = np.array([got[k, component].whitened for k in range(n)])
        assert np.allclose(found * np.sign(found @ expected), expected, atol=1e-9)
        assert abs(got[0, component].explained - values[-component] / values.sum()) < 1e-12
    assert all(got[k, 1].deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[k], x.sum(axis=0), strict=True)) for k in range(n))
    assert got[0, 1].identity_error < 1e-9


def test_equal_and_close_eigenvalues(spark):
    # Diagonal matrices turned by whole-number reflections, so that all eigenvalues are known.
    size = 7
    turn = size * np.eye(size, dtype=int) - 2 * np.ones((size, size), dtype=int)  # its square is size²
    for known in ([5, 5, 5, 3, 3, 0, 0], [10**15 + 1, 10**15, 10**15 - 1, 7, 2, 1, 0]):
        matrix = (turn.astype(object) @ np.diag(np.array(known, object)) @ turn.astype(object)).tolist()
        found = exact_spectrum.leading_eigenvectors(spark, matrix, 6)
        assert [round(value / size**2) for value, _ in found] == [v for v in known if v][:6]
        vectors = np.array([v for _, v in found])
        assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-14)
        for value, vector in found:
            exact = [sum(decimal.Decimal(m) * decimal.Decimal(v) for m, v in zip(row, vector, strict=True)) for row in matrix]
            assert all(abs(a - value * decimal.Decimal(v)) < decimal.Decimal(1e-14) * (matrix[0][0] + 1) * 10 for a, v in zip(exact, vector, strict=True))


def test_polynomial_is_exact(spark):
    rng = random.Random(2)
    half = np.array([[rng.randint(-(10**9), 10**9) for _ in range(5)] for _ in range(5)], object)
    matrix = (half @ half.T).tolist()
    polynomial = exact_spectrum.characteristic_polynomial(spark, matrix)
    powers, trace = [np.array(matrix, object)], []
    for _ in range(5):
        trace.append(int(np.trace(powers[-1])))
        powers.append(powers[-1] @ np.array(matrix, object))
    sums = [1]  # Newton's identities
    for k in range(1, 6):
        sums.append(sum((-1) ** (i - 1) * sums[k - i] * trace[i - 1] for i in range(1, k + 1)) // k)
    assert polynomial == [(-1) ** k * sums[k] for k in range(5, -1, -1)]


def test_odd_rows(spark):
    flat = [(1, [3, 3, 1]), (2, [3, 5, 1]), (2, [3, 5, 1]), (None, [3, 9, 1]), (4, None), (5, [1]), (6, [])]
    rows = whitening.whiten(table(spark, flat)).collect()
    assert sorted((r.vec_id or 0, r.component, r.n) for r in rows) == [(0, 1, 4), (1, 1, 4), (2, 1, 4), (2, 1, 4)]
    assert whitening.whiten(table(spark, [(1, [7, 7]), (2, [7, 7])])).count() == 0
    assert whitening.whiten(table(spark, [])).count() == 0
    huge = whitening.whiten(table(spark, [(k, [k * 2**40, 2**61 - k * k]) for k in range(9)])).collect()
    assert len(huge) == 18 and huge[0].identity_error < 1e-9
