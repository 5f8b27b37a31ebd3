"""Pack documents into training sequences of fixed length with the sum-of-squares rule.

A document goes where the squared counts of open sequences per remaining gap become
smallest. That keeps gaps of many sizes on offer, so later documents find one that fits.
Documents come longest first and a sequence is opened only when none has room, which
leaves nearly no gap in the end.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.llm.token_ids import document_pieces

SEQUENCE_TOKENS = 2048
#: Documents that are packed together. Each such lot ends with at most a few open sequences.
LOT_ROWS = 50_000
#: The same where the ids travel along, so that a task's share fits into memory.
LOT_ROWS_WITH_IDS = 10_000


class OpenSequences:
    """Sequences with room, by gap."""

    def __init__(self, capacity: int, first_id: int) -> None:
        self.capacity, self.next_id = capacity, first_id
        self.counts = np.zeros(capacity + 1, np.int64)
        self.ids: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``length`` tokens."""
        before = self.counts[length : self.capacity]
        # Moving a sequence from one gap to a smaller one changes the sum of squares by
        # twice this, plus a constant; a sequence that gets full leaves the sum.
        change = 2 * (self.counts[: self.capacity - length] - before) + 2
        change[:1] -= 1
        change[before == 0] = np.iinfo(np.int64).max
        best = int(change.argmin()) if len(change) else -1
        if best < 0 or before[best] == 0:
            gap, sequence = self.capacity, self.next_id
            self.next_id += 1
        else:
            gap = best + length
            sequence = self.ids[gap].pop()
            self.counts[gap] -= 1
        if gap > length:
            self.ids[gap - length].append(sequence)
            self.counts[gap - length] += 1
        return sequence, self.capacity - gap


def pack(pieces: DataFrame, capacity: int, lots: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, replacing columns of those names.

    ``length`` is from 1 to ``capacity`` and never null; all other columns pass through.
    Pieces are dealt evenly into ``lots``, whatever their ids, and each lot is packed as a
    stream, so a task holds counts and open sequences but no pieces. Sequence ids say
    nothing but which pieces belong together. Equal pieces are packed one by one.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_sequences = OpenSequences(capacity, TaskContext.get().partitionId() << 33)
        for batch in batches:
            places = [open_sequences.place(n) for n in batch["length"].to_pylist()]
            sequence, offset = np.array(places, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sequence), pa.array(offset)], schema.names)

    dealt = pieces.withColumn("_deal", F.monotonically_increasing_id()).repartition(lots, "_deal")
    return dealt.sortWithinPartitions(F.desc("length"), "_deal").drop("_deal").mapInArrow(place, schema)


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """The token ids of every document, cut only where it is too long, and placed in sequences."""
    return pack(document_pieces(docs, capacity, vocabulary), capacity, max(1, math.ceil(docs.count() / LOT_ROWS_WITH_IDS)))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    pieces = document_pieces(docs, SEQUENCE_TOKENS).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces, SEQUENCE_TOKENS, max(1, math.ceil(docs.count() / LOT_ROWS)))
