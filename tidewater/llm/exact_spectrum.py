"""Eigenvalues and eigenvectors of a symmetric matrix of whole numbers, without rounding.

The characteristic polynomial is exact: modulo each of many primes the matrix is brought to
Hessenberg form, whose polynomial follows from a short recurrence, and the remainders are put
together to whole numbers. All roots of a symmetric matrix are real, so the sign changes of
the polynomial, moved by t, count its roots above t. That isolates each root, however close
the next one is, and halving the interval gives as many digits as asked for. An eigenvector
then spans the null space of the matrix less its root; inverse iteration with long decimals
finds it.

The work grows with the matrix, not with the rows it sums up. Spark deals out the primes and
the eigenvectors.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Significant bits of a root, and decimal digits of the inverse iteration.
ROOT_BITS = 160
DIGITS = 80
#: Residues stay below 2^31, so a product of two fits a 64-bit integer.
FIRST_PRIME = 2**31 - 1


def primes_below(start: int, bits: int) -> list[int]:
    """The largest primes up to ``start`` whose product has more than ``bits`` bits."""
    small = [p for p in range(2, math.isqrt(start) + 1) if all(p % q for q in range(2, math.isqrt(p) + 1))]
    found, number = [], start
    while sum(p.bit_length() - 1 for p in found) <= bits:
        if all(number % q for q in small):
            found.append(number)
        number -= 1
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of ``det(x - matrix)`` modulo ``p``, the constant first."""
    h, size = matrix % p, len(matrix)
    for k in range(1, size - 1):
        rows = np.flatnonzero(h[k:, k - 1])
        if not len(rows):
            continue
        swap = k + rows[0]
        h[[k, swap]] = h[[swap, k]]
        h[:, [k, swap]] = h[:, [swap, k]]
        factor = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factor[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factor % p).sum(axis=1)) % p
    polynomials = np.zeros((size + 1, size + 1), np.int64)
    polynomials[0, 0] = 1
    for k in range(size):
        new = np.roll(polynomials[k], 1) - h[k, k] * polynomials[k] % p
        below = 1  # product of the entries under the diagonal
        weights = np.zeros(k, np.int64)
        for i in range(k - 1, -1, -1):
            below = below * int(h[i + 1, i]) % p
            weights[i] = below * int(h[i, k]) % p
        polynomials[k + 1] = (new - (weights[:, None] * polynomials[:k] % p).sum(axis=0)) % p
    return polynomials[size]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Coefficients of ``det(x - matrix)``, the constant first, for a symmetric matrix of
    whole numbers with no negative eigenvalue."""
    size, trace = len(matrix), sum(matrix[k][k] for k in range(len(matrix)))
    # The coefficient of x^(size-k) sums products of k eigenvalues, which are largest when all are equal.
    most = max(math.comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    primes = primes_below(FIRST_PRIME, most.bit_length() + 2)

    def reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch["p"].to_pylist():
                residues = np.array([[x % p for x in row] for row in matrix], np.int64)
                yield pa.RecordBatch.from_pydict({"p": [p], "c": [polynomial_modulo(residues, p).tolist()]})

    dealt = spark.createDataFrame([(p,) for p in primes], "p long").repartition(spark.sparkContext.defaultParallelism)
    value, modulus = [0] * (size + 1), 1
    for p, remainders in dealt.mapInArrow(reduce, "p long, c array<long>").collect():
        inverse = pow(modulus, -1, p)
        value = [v + modulus * ((r - v) * inverse % p) for v, r in zip(value, remainders, strict=True)]
        modulus *= p
    return [v - modulus if 2 * v > modulus else v for v in value]


def _roots_above(polynomial: list[int], t: int) -> int:
    """How many roots, all real, are above ``t``: the sign changes of the polynomial at ``x + t``."""
    moved = list(polynomial)
    for k in range(len(moved) - 1):
        for i in range(len(moved) - 2, k - 1, -1):
            moved[i] += t * moved[i + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int, int]]:
    """The ``count`` largest positive roots as ``(a, bits, times)``: the root lies between ``a``
    and ``a + 1`` in units of ``2**-bits`` and counts ``times`` times. ``polynomial`` has whole
    coefficients and only real roots, none negative."""
    zeros = next(k for k, c in enumerate(polynomial) if c)
    polynomial = polynomial[zeros:]  # roots at 0 are the coefficients left out
    size, bits = len(polynomial) - 1, 0
    count = min(count, size)
    found: list[tuple[int, int, int]] = []
    scaled, top = polynomial, 1
    while _roots_above(scaled, top):
        top *= 2

    def isolate(low: int, above_low: int, high: int, above_high: int) -> None:
        """Intervals with one root, or with roots that no whole number parts, from the top down."""
        if above_low == above_high or above_high >= count:
            return
        if above_low - above_high == 1 or high - low == 1:
            found.append((low, high, above_low - above_high))
            return
        middle = (low + high) // 2
        above = _roots_above(scaled, middle)
        isolate(middle, above, high, above_high)
        isolate(low, above_low, middle, above)

    def narrow(low: int, high: int) -> int:
        """The unit interval that holds the one root between ``low`` and ``high``."""
        def sign(t: int) -> int:
            value = 0
            for c in reversed(scaled):
                value = value * t + c
            return (value > 0) - (value < 0)

        side = sign(high)
        if side == 0:
            return high
        while high - low > 1:
            middle = (low + high) // 2
            at = sign(middle)
            if at == 0:
                return middle
            low, high = (low, middle) if at == side else (middle, high)
        return low

    # Finer units until every root asked for has enough bits.
    while True:
        found.clear()
        isolate(0, size, top << bits, 0)
        results = [(narrow(low, high) if times == 1 else low, bits, times) for low, high, times in found]
        short = ROOT_BITS - min((a.bit_length() for a, _, _ in results), default=ROOT_BITS)
        if short <= 0:
            return results
        bits += short
        scaled = [c << bits * (size - k) for k, c in enumerate(polynomial)]


def null_vectors(matrix: list[list[int]], root: decimal.Decimal, times: int) -> list[list[float]]:
    """``times`` unit vectors, at right angles, that the matrix stretches by ``root``."""
    with decimal.localcontext(prec=DIGITS):
        size = len(matrix)
        left = np.array([[decimal.Decimal(x) for x in row] for row in matrix], object)
        left[np.diag_indices(size)] -= root
        tiny = root * decimal.Decimal(10) ** (8 - DIGITS)
        swaps = []
        for k in range(size):
            pivot = k + int(np.abs(left[k:, k]).argmax())
            swaps.append(pivot)
            left[[k, pivot]] = left[[pivot, k]]
            if abs(left[k, k]) < tiny:
                left[k, k] = tiny
            left[k + 1 :, k] = left[k + 1 :, k] / left[k, k]
            left[k + 1 :, k + 1 :] -= np.outer(left[k + 1 :, k], left[k, k + 1 :])

        def solve(b: np.ndarray) -> np.ndarray:
            b = b.copy()
            for k, pivot in enumerate(swaps):
                b[[k, pivot]] = b[[pivot, k]]
                b[k + 1 :] -= left[k + 1 :, k] * b[k]
            for k in range(size - 1, -1, -1):
                b[k] = b[k] / left[k, k]
                b[:k] -= left[:k, k] * b[k]
            return b

        def unit(b: np.ndarray) -> np.ndarray:
            for other in found:
                b = b - other * (other @ b)
            return b / (b @ b).sqrt()

        found: list[np.ndarray] = []
        starts = np.random.default_rng(1).integers(1, 1000, (times, size))
        for start in starts:
            vector = unit(np.array([decimal.Decimal(int(x)) for x in start], object))
            for _ in range(3):
                vector = unit(solve(vector))
            # Either sign is right; the largest entry is made positive so that reruns agree.
            found.append(vector * (1 if vector[np.abs(vector).argmax()] > 0 else -1))
        return [[float(x) for x in vector] for vector in found]


def leading_eigenvectors(spark: SparkSession, matrix: list[list[int]], count: int) -> list[tuple[decimal.Decimal, list[float]]]:
    """The ``count`` largest positive eigenvalues of a symmetric matrix of whole numbers with
    no negative eigenvalue, falling, each with a unit eigenvector. Fewer if there are fewer."""
    if not any(matrix[k][k] for k in range(len(matrix))):
        return []
    roots = largest_roots(characteristic_polynomial(spark, matrix), count)
    with decimal.localcontext(prec=DIGITS):
        values = [decimal.Decimal(2 * a + 1) / decimal.Decimal(2 ** (bits + 1)) for a, bits, _ in roots]

    def directions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch["k"].to_pylist():
                yield pa.RecordBatch.from_pydict({"k": [k], "v": [null_vectors(matrix, values[k], roots[k][2])]})

    dealt = spark.createDataFrame([(k,) for k in range(len(roots))], "k long").repartition(spark.sparkContext.defaultParallelism)
    vectors = dict(map(tuple, dealt.mapInArrow(directions, "k long, v array<array<double>>").collect()))
    return [(values[k], vector) for k in range(len(roots)) for vector in vectors[k]][:count]
