"""Packed token ids as fixed-length matrix rows, ready to be read by a trainer.

Documents that are too long for a row are split without loss. Pieces are packed longest
first, each into the row with the least room that still takes it; a segment tree over the
possible gaps finds that row in a few steps. Beside its ids, a row tells where its segments
end and holds positions that start at zero again in each segment, so attention and
positions can be kept apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.token_ids import document_pieces

ROW_TOKENS = 2048
#: Documents that are packed together; a task holds the ids of those that share rows.
LOT_ROWS = 10_000
#: Rows of an output batch.
BATCH = 256

SEGMENTS = pa.list_(pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64())]))
ROWS = (
    "row_id long, n_tokens int, ids binary, positions binary, cumulative_lengths array<int>, "
    "segments array<struct<doc_id:long,piece:int,start:long>>"
)


class GapTree:
    """How many open rows have each gap, as a segment tree: a node holds the sum of its two children."""

    def __init__(self, most: int) -> None:
        self.size = 1 << most.bit_length()
        self.count = [0] * (2 * self.size)

    def add(self, gap: int, change: int) -> None:
        node = gap + self.size
        while node:
            self.count[node] += change
            node >>= 1

    def least(self, length: int) -> int:
        """The smallest gap of at least ``length`` that an open row has, or -1."""
        node = length + self.size
        while not self.count[node]:
            # Up until there is something to the right, then down to its leftmost gap.
            while node & 1:
                node >>= 1
            if not node:
                return -1
            node += 1
        while node < self.size:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        return node - self.size


def best_fit(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Rows as lists of places in ``lengths``, which must not grow; none is over ``capacity``."""
    tree, open_rows, rows = GapTree(capacity), {}, []
    for place, length in enumerate(lengths):
        gap = tree.least(length)
        if gap < 0:
            row, gap = len(rows), capacity
            rows.append([])
        else:
            row = open_rows[gap].pop()
            tree.add(gap, -1)
        rows[row].append(place)
        if gap > length:
            open_rows.setdefault(gap - length, []).append(row)
            tree.add(gap - length, 1)
    return rows


def _batch(rows: list[list[dict]], first_id: int, capacity: int) -> pa.RecordBatch:
    matrix, positions = np.zeros((len(rows), capacity), "<u4"), np.zeros((len(rows), capacity), "<u4")
    ends = []
    for r, pieces in enumerate(rows):
        ends.append([0])
        for piece in pieces:
            a = ends[-1][-1]
            matrix[r, a : a + piece["length"]] = np.frombuffer(piece["ids"], "<u4")
            positions[r, a : a + piece["length"]] = np.arange(piece["length"])
            ends[-1].append(a + piece["length"])
    segments = [[{k: p[k] for k in ("doc_id", "piece", "start")} for p in pieces] for pieces in rows]
    columns = [
        pa.array(range(first_id, first_id + len(rows)), pa.int64()), pa.array([e[-1] for e in ends], pa.int32()),
        pa.array([x.tobytes() for x in matrix], pa.binary()), pa.array([x.tobytes() for x in positions], pa.binary()),
        pa.array(ends, pa.list_(pa.int32())), pa.array(segments, SEGMENTS),
    ]
    return pa.RecordBatch.from_arrays(columns, ["row_id", "n_tokens", "ids", "positions", "cumulative_lengths", "segments"])


def packed_rows(docs: DataFrame, capacity: int = ROW_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """Rows of ``capacity`` little-endian 32-bit ids that hold every token of ``docs``.

    Unused places at a row's end are zero; ``n_tokens`` tells how many are used, and
    ``cumulative_lengths`` starts with 0 and has the end of each segment. ``segments``
    says which piece of which document each one is, and how many of its ids come before.
    A null or empty text is its end mark alone; repeated documents are packed each.
    """
    pieces = document_pieces(docs, capacity, vocabulary).withColumn("deal", F.monotonically_increasing_id())

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id, shorter = TaskContext.get().partitionId() << 33, []
        for batch in batches:
            pieces = batch.to_pylist()
            full = [[p] for p in pieces if p["length"] == capacity]
            shorter += [p for p in pieces if p["length"] < capacity]
            for k in range(0, len(full), BATCH):
                yield _batch(full[k : k + BATCH], next_id, capacity)
                next_id += len(full[k : k + BATCH])
        rows = best_fit([p["length"] for p in shorter], capacity)
        for k in range(0, len(rows), BATCH):
            yield _batch([[shorter[i] for i in row] for row in rows[k : k + BATCH]], next_id, capacity)
            next_id += len(rows[k : k + BATCH])

    lots = max(1, math.ceil(docs.count() / LOT_ROWS))
    return pieces.repartition(lots, "deal").sortWithinPartitions(F.desc("length"), "deal").drop("deal").mapInArrow(fill, ROWS)


def write_packed(docs: DataFrame, path: str, capacity: int = ROW_TOKENS, vocabulary: str | None = None) -> None:
    """Write the rows as Parquet files to ``path``, which must not exist yet."""
    packed_rows(docs, capacity, vocabulary).write.parquet(path)


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return packed_rows(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
