"""Whitened embeddings: uncorrelated components of variance one, from an exact spectrum.

The covariance is summed up in whole numbers, so neither the order of the rows nor their
number costs a digit: each task adds up its own products, and Spark adds the tasks' sums,
one number per pair of dimensions. The eigenvalues and eigenvectors come from
:mod:`tidewater.llm.exact_spectrum`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.exact_spectrum import leading_eigenvectors
from tidewater.llm.pivot_search import whole_numbers

COMPONENTS = 32

WHITENED = "vec_id long, deviation decimal(38,0), whitened array<double>"


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _exact(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A matrix product of whole numbers without rounding, in doubles where all sums fit."""
    most = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * left.shape[1]
    if most < 2**53:
        return (left.astype(float) @ right.astype(float)).astype(np.int64).astype(object)
    return left.astype(object) @ right.astype(object)


def scatter(vectors: DataFrame, size: int) -> tuple[int, list[int], list[list[int]]]:
    """The number n of rows of whole numbers x, their sum S, and n² times their covariance:
    ``n * sum(x xᵀ) - S Sᵀ``, which is whole too. What the driver gets depends on ``size`` alone."""
    start = vectors.select("vector").first()
    origin = np.array(start[0] if start else [0] * size, np.int64)  # keeps the products small
    pairs = np.triu_indices(size)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, products = 0, np.zeros(size, object), np.zeros((size, size), object)
        for batch in batches:
            moved = _matrix(batch, size) - origin
            n, total, products = n + len(moved), total + moved.sum(axis=0), products + _exact(moved.T, moved)
        values = [n, *total, *products[pairs]]
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(values), dtype=np.int32), "value": pa.array([int(v) for v in values], pa.decimal128(38, 0))})

    sums = vectors.select("vector").mapInArrow(add_up, "cell int, value decimal(38,0)").groupBy("cell").agg(F.sum("value").alias("value"))
    found = dict(map(tuple, sums.collect()))
    n, *rest = (int(found.get(k, 0)) for k in range(1 + size + len(pairs[0])))
    total = rest[:size]
    matrix = [[0] * size for _ in range(size)]
    for i, j, value in zip(*pairs, rest[size:], strict=True):
        matrix[i][j] = matrix[j][i] = n * value - total[i] * total[j]
    return n, [s + n * int(o) for s, o in zip(total, origin, strict=True)], matrix


def _identity_error(whitened: DataFrame, count: int) -> float:
    """The largest absolute entry of the rows' covariance, less the identity."""

    def summed(centre: np.ndarray, power: int) -> np.ndarray:
        def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((count, count if power == 2 else 1))
            for batch in batches:
                rows = batch["whitened"].flatten().to_numpy().reshape(-1, count) - centre
                total += rows.T @ rows if power == 2 else rows.sum(axis=0)[:, None]
            yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

        cells = whitened.select("whitened").mapInArrow(add_up, "cell int, value double").groupBy("cell").agg(F.sum("value")).orderBy("cell")
        return np.array([value for _, value in cells.collect()])

    n = whitened.count()
    covariance = summed(summed(np.zeros(count), 1) / n, 2).reshape(count, count) / n
    return float(np.abs(covariance - np.eye(count)).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``, one row per row
    of ``vectors`` and component.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; other columns are
    not read. ``whitened`` is the row less the mean, projected on a unit eigenvector of the
    covariance, over the root of its eigenvalue. Components count from 1 by falling
    eigenvalue; one without variance cannot be whitened and is left out, so rows that are all
    equal, and an empty table, give no rows. ``deviation`` is the squared distance of n times
    the row from the sum of all n rows, ``explained`` the component's share of all variance and
    ``identity_error`` the largest entry by which the covariance of the results differs from
    the identity. Repeated rows and null ids count like any others. Null vectors take no part.
    All vectors must have the length that most have; others are left out too.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
    lengths = vectors.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 1
    vectors = vectors.where(F.size("vector") == size)
    n, total, matrix = scatter(vectors, size)
    spectrum = leading_eigenvectors(spark, matrix, components)
    count, trace = len(spectrum), sum(matrix[k][k] for k in range(size))
    values = np.array([float(value) for value, _ in spectrum])  # n² times the variances
    project = np.array([vector for _, vector in spectrum]).reshape(count, size).T / np.sqrt(values)
    sums = np.array(total, object)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch, size)
            fits = n * (int(np.abs(rows).max(initial=0)) + 1) * 2 < 2**63
            apart = n * rows - sums.astype(np.int64) if fits else n * rows.astype(object) - sums
            far = int(np.abs(apart).max(initial=0)) ** 2 * size
            squares = (apart**2 if far < 2**63 else apart.astype(object) ** 2).sum(axis=1)
            whitened = pa.array((apart.astype(float) @ project).ravel())
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * count, whitened)
            squares = pa.array([int(s) for s in squares], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], squares, lists], ["vec_id", "deviation", "whitened"])

    whitened = vectors.mapInArrow(apply, WHITENED)
    error = _identity_error(whitened, count) if count else 0.0
    shares = F.array(*[F.lit(float(value / trace)) for value, _ in spectrum]).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("k")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 32 whitened components of every embedding, in steps of 1/64."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    steps = whole_numbers(rows, "vector", 64).withColumn("vector", F.transform("vector", lambda x: x + 1_000_000))
    return whiten(steps).withColumn("deviation", F.col("deviation").cast("long"))
