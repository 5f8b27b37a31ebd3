"""Exact search for the vectors with the highest inner products, with a table of pivots.

Distances to several hundred pivot vectors, computed once per vector, bound the distance between any
two vectors from below: no two can be closer than their distances to a pivot differ. With
the lengths of both, that bounds their inner product from above. A query evaluates its
candidates in the order of that bound and stops when the next bound is below the worst of
its best results, so the answer is exact. A sample of the vectors gives each query a first
score that its results have to reach, so that even the first candidates can be ruled out.

Queries and candidates are dealt into a grid: each cell holds one block of queries and
streams one share of the candidates past them, so its memory depends on neither table.
Each cell answers with its best results per query, which are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOP = 5
N_PIVOTS = 480
#: Vectors that pivots are chosen from and that give queries their first least scores.
SAMPLE = 4096
#: Queries in a cell of the grid, and candidates, about.
CELL_QUERIES = 2048
CELL_CANDIDATES = 8192
#: Candidates evaluated between two looks at the bounds.
STEP = 256
#: Doubles hold inner products exactly where the squared lengths multiply to less than this.
EXACT = 2.0**104

RESULT = "query_id long, vec_id long, score long"


def whole_numbers(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """``column`` as ``floor(scale * x)`` of each component; rows with a null vector, or one
    with a null, infinite or undefined component, are left out."""
    real = F.transform(column, lambda x: x.cast("double"))
    fit = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.coalesce(fit, F.lit(False))).withColumn(column, F.transform(real, lambda x: F.floor(x * scale)))


def known_vectors(rows: list[tuple[int, list[int]]], n_pivots: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the rows as long as the first. The pivots come first: each is the one
    farthest from those before it."""
    rows = [r for r in rows if len(r[1]) == len(rows[0][1])]
    ids, vectors = np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.int64).reshape(len(rows), -1 if rows else 0)
    real, near, chosen = vectors.astype(float), np.full(len(rows), np.inf), [0] if rows else []
    while chosen and len(chosen) < min(n_pivots, len(rows)):
        near = np.minimum(near, ((real - real[chosen[-1]]) ** 2).sum(axis=1))
        near[chosen[-1]] = -1
        chosen.append(int(near.argmax()))
    order = np.concatenate([np.array(chosen, int), np.setdiff1d(np.arange(len(rows)), chosen)])
    return ids[order], vectors[order]


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0)).astype(np.float32)


def _products(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; doubles, which are faster, hold them up to 2^53."""
    longest = [float((x.astype(float) ** 2).sum(axis=1).max(initial=0)) for x in (vectors, others)]
    if longest[0] * longest[1] < EXACT:
        return (vectors.astype(float) @ others.T.astype(float)).astype(np.int64)
    return vectors @ others.T


class Cell:
    """A block of queries, their pivot distances and the best results so far.

    ``known`` are ids and vectors of some candidates, the first of them the pivots.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, known: tuple[np.ndarray, np.ndarray], n_pivots: int, top: int) -> None:
        self.ids, self.vectors, self.top = ids, vectors, top
        others, known = known if known[1].shape[1:] == vectors.shape[1:] else (ids[:0], vectors[:0])
        self.pivots = known[:n_pivots].astype(float)
        self.slack = (self.pivots**2).sum(axis=1).max(initial=0)
        self.to_pivots, self.length = _distances(vectors.astype(float), self.pivots), (vectors.astype(float) ** 2).sum(axis=1)
        self.best = [np.zeros((0, 2), np.int64)] * len(ids)
        self.met = self.evaluated = 0
        # The results are at least as good as the best among the known candidates.
        self.least = np.full(len(ids), np.iinfo(np.int64).min)
        if len(known) > top:
            scores = np.where(others == ids[:, None], self.least[:, None], _products(vectors, known))
            self.least = np.partition(scores, -top, axis=1)[:, -top]

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Evaluate candidates for every query, in the order of their bounds."""
        real = vectors.astype(float)
        # A row for each pivot, so that numpy takes the greatest of whole rows at once.
        to_pivots, length = np.ascontiguousarray(_distances(real, self.pivots).T), (real**2).sum(axis=1)
        differ = np.empty_like(to_pivots)
        self.met += len(ids) * len(self.ids)
        small, real_query = length.max(initial=0) * self.length.max(initial=0) < EXACT, self.vectors.astype(float)
        for q, query in enumerate(self.vectors):
            np.abs(np.subtract(to_pivots, self.to_pivots[q][:, None], out=differ), out=differ)
            apart = differ.max(axis=0, initial=0).astype(float)
            # Distances are rounded, so a bound leaves room for that.
            bound = (length + self.length[q] - apart**2) / 2 + 0.5 + 1e-6 * (length + self.length[q] + self.slack)
            fit, best = np.flatnonzero(bound >= self.least[q]), self.best[q]
            order, at = fit[np.argsort(-bound[fit], kind="stable")], 0
            while at < len(order) and (len(best) < self.top or bound[order[at]] >= best[-1, 0]):
                some = order[at : at + STEP]
                self.evaluated += len(some)
                scores = (real[some] @ real_query[q]).astype(np.int64) if small else vectors[some] @ query
                good = np.flatnonzero(scores >= (self.least[q] if len(best) < self.top else best[-1, 0]))
                good = good[ids[some[good]] != self.ids[q]]
                if len(good):
                    best = np.concatenate([best, np.stack([scores[good], ids[some[good]]], axis=1)])
                    best = best[np.lexsort((best[:, 1], -best[:, 0]))[: self.top]]
                at += STEP
            self.best[q] = best

    def results(self) -> pa.RecordBatch:
        rows = np.concatenate([np.zeros((0, 2), np.int64), *self.best])
        query = np.repeat(self.ids, [len(b) for b in self.best])
        return pa.RecordBatch.from_arrays([pa.array(query), pa.array(rows[:, 1]), pa.array(rows[:, 0])], ["query_id", "vec_id", "score"])


def search(vectors: DataFrame, queries: DataFrame, top: int = TOP, n_pivots: int = N_PIVOTS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``top`` rows of ``vectors`` with the highest
    inner product for each row of ``queries``, but those with the query's own id.

    Both have ``vec_id`` and ``vector``, an array of whole numbers; other columns are not
    read. Vectors meet only those of their own length. Equal scores rank by ``vec_id``. A
    row with a null id takes no part. A query finds all there are if those are fewer than
    ``top``. Repeated queries count once; repeated vectors take a rank each.
    """
    vectors, queries = (x.where("vec_id is not null").select("vec_id", "vector") for x in (vectors, queries))
    # Any vectors do as pivots and for first scores, so the sample need not be a fair one.
    known = vectors.sparkSession.sparkContext.broadcast(known_vectors(vectors.limit(SAMPLE).collect(), n_pivots))
    across, down = (max(1, math.ceil(x.count() / most)) for x, most in ((queries, CELL_QUERIES), (vectors, CELL_CANDIDATES)))

    queries = queries.dropDuplicates(["vec_id"]).withColumn("row", F.pmod(F.xxhash64("vec_id"), F.lit(across)))
    queries = queries.withColumn("column", F.explode(F.sequence(F.lit(0), F.lit(down - 1)))).withColumn("kind", F.lit(0))
    vectors = vectors.withColumn("column", F.pmod(F.monotonically_increasing_id(), F.lit(down)))
    vectors = vectors.withColumn("row", F.explode(F.sequence(F.lit(0), F.lit(across - 1)))).withColumn("kind", F.lit(1))
    cells = queries.unionByName(vectors).select("vec_id", "vector", "kind", (F.col("row") * down + F.col("column")).alias("cell"), F.size("vector").alias("size"))

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, cell, waiting = None, None, []
        for batch in batches:
            keys = np.stack([batch["cell"].to_numpy(), batch["size"].to_numpy(), batch["kind"].to_numpy()], axis=1)
            starts = np.flatnonzero(np.append(True, (np.diff(keys, axis=0) != 0).any(axis=1))[: len(keys)])
            for a, b in zip(starts, [*starts[1:], len(keys)], strict=True):
                part, (*new, kind) = batch.slice(a, b - a), keys[a].tolist()
                if new != key:
                    if cell:
                        yield cell.results()
                    key, cell, waiting = new, None, []
                own = part["vec_id"].to_numpy(), part["vector"].flatten().to_numpy().reshape(b - a, new[1])
                if kind == 0:
                    waiting.append(own)
                elif waiting:
                    cell = cell or Cell(*map(np.concatenate, zip(*waiting, strict=True)), known.value, n_pivots, top)
                    cell.meet(*own)
        if cell:
            yield cell.results()

    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = cells.repartition(tasks, "cell").sortWithinPartitions("cell", "size", "kind").mapInArrow(meet, RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    vectors = whole_numbers(rows, "vector", 256)
    return search(vectors, vectors.where(F.col("vec_id") % 50 == 0))
