"""The documents that rank highest for each of a set of short texts, by their shared terms.

The search is reversed: an inverted index is built over the few items, not over the many
documents. Spark hands it to the tasks, and each document's term counts stream through it
once. A task keeps one bounded heap of documents for every item, and Spark merges the heaps.

Items are taken up in blocks of a bounded number of bytes, so the index stays small however
many items there are. Per block, documents are read once: their counts of the items' terms
are stored, from which the frequency of each term follows before anything is scored.
"""

from __future__ import annotations

import functools
import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import stored

TOP = 20
#: Bytes of item texts in one index.
BLOCK_BYTES = 16 * 2**20
#: Scores, of so many documents times all items of a block, that a task holds at once.
CELLS = 2**21

#: How quickly repeats of a term stop counting, how much long texts are marked down, and the
#: unit of scores: all scores are whole numbers.
SATURATION, LENGTH_SHARE, UNIT = 12, 25, 1000

COUNTS = "doc_id long, n_terms long, term array<int>, times array<int>"
FOUND = "item int, doc_id long, score long"

#: Bytes as terms see them: ASCII letters and digits, in lower case, and all bytes beyond ASCII.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """Maximal runs of ASCII letters and digits and of characters beyond ASCII."""
    return (text or b"").translate(_PLAIN).split()


class ItemIndex:
    """For each term of a block of items: the items that hold it, and how often."""

    def __init__(self, texts: list[bytes | None]) -> None:
        self.size = len(texts)
        held: dict[bytes, list[tuple[int, int]]] = {}
        for item, text in enumerate(texts):
            for term, times in Counter(terms(text)).items():
                held.setdefault(term, []).append((item, times))
        self.number = {term: k for k, term in enumerate(held)}
        self.length = np.array([len(p) for p in held.values()], np.int64)
        self.start = np.cumsum(self.length) - self.length
        postings = np.array([pair for p in held.values() for pair in p], np.int64).reshape(-1, 2)
        self.item, self.times = postings[:, 0], postings[:, 1]

    def scores(self, row: np.ndarray, term: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
        """A table of ``rows`` documents by items, from what each term of a document is worth."""
        length = self.length[term]
        entry = np.repeat(np.arange(len(term)), length)
        at = np.arange(len(entry)) - np.repeat(np.cumsum(length) - length, length) + self.start[term][entry]
        table = np.zeros(rows * self.size, np.int64)
        np.add.at(table, row[entry] * self.size + self.item[at], value[entry] * self.times[at])
        return table.reshape(rows, self.size)


def _term_counts(docs: DataFrame, index) -> DataFrame:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = index.value.number
        for batch in batches:
            found, lengths = [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                lengths.append(len(words))
                counts = Counter(map(number.get, words))
                counts.pop(None, None)
                found.append(counts)
            sides = [pa.array([list(side(c)) for c in found], pa.list_(pa.int32())) for side in (dict.keys, dict.values)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths, pa.int64()), *sides], COUNTS.replace(",", " ").split()[::2])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as binary) text").mapInArrow(count, COUNTS)


def _offer(heap: list[tuple[int, int]], scores: np.ndarray, ids: np.ndarray, top: int) -> None:
    """Keep the ``top`` best of a heap and more documents; of equal scores the smaller ids."""
    for score, doc_id in zip(scores.tolist(), ids.tolist(), strict=True):
        if len(heap) < top:
            heapq.heappush(heap, (score, -doc_id))
        elif (score, -doc_id) > heap[0]:
            heapq.heapreplace(heap, (score, -doc_id))


def _rank_block(texts: list[bytes | None], docs: DataFrame, top: int) -> DataFrame:
    """``item, rank, doc_id, score`` for the items numbered by their place in ``texts``."""
    session = docs.sparkSession
    index = session.sparkContext.broadcast(ItemIndex(texts))
    counts = stored(_term_counts(docs, index))
    n_docs, n_terms = counts.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weight = np.zeros(len(index.value.number), np.int64)
    for number, holders in counts.select(F.explode("term").alias("t")).groupBy("t").count().collect():
        weight[number] = math.floor(UNIT * math.log((2 * n_docs + 2) / (2 * holders + 1)))
    weights = session.sparkContext.broadcast(weight)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, worth = index.value, weights.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(items.size)]
        least = np.ones(items.size, np.int64)
        step = max(1, CELLS // max(1, items.size))
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                ids = batch["doc_id"].to_numpy()
                long = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * n_docs // n_terms for n in batch["n_terms"].to_pylist()])
                row = np.repeat(np.arange(len(ids)), batch["term"].value_lengths().to_numpy())
                term, times = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("term", "times"))
                value = worth[term] * (UNIT**3 * times // (UNIT * times + SATURATION * long[row]))
                table = items.scores(row, term, value, len(ids))
                better = table >= least
                for item in np.flatnonzero(better.any(axis=0)):
                    rows = np.flatnonzero(better[:, item])
                    _offer(heaps[item], table[rows, item], ids[rows], top)
                    if len(heaps[item]) == top:
                        least[item] = heaps[item][0][0]
        best = [(item, -doc_id, score) for item, heap in enumerate(heaps) for score, doc_id in heap]
        if best:
            columns = zip(*best, strict=True)
            kinds = (pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["item", "doc_id", "score"])

    found = counts.where("doc_id is not null and size(term) > 0").mapInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top)


def _blocks(items: DataFrame) -> Iterator[list[tuple[int | None, bytes | None]]]:
    """The items in blocks of about ``BLOCK_BYTES``; the driver holds two blocks at most."""
    block, size = [], 0
    for row in items.selectExpr("cast(item_id as long) item_id", "cast(text as binary) text").toLocalIterator():
        block.append((row["item_id"], None if row["text"] is None else bytes(row["text"])))
        size += len(block[-1][1] or b"") + 64
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def rank_documents(items: DataFrame, docs: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents with the highest scores above
    0 for each row of ``items``, equal scores by ascending ``doc_id``.

    A term counts by its rarity among the documents that have terms, by its repeats in the
    document, each less than the one before, and less in long documents; a term repeated in
    the item counts as often. Null, empty and unmatched texts find nothing. Rows of
    ``items`` with the same id are ranked each for itself. Repeated documents take a rank
    each; one with a null id counts for the rarity of terms but takes no rank. Other columns
    are not read.
    """
    results = []
    for block in _blocks(items):
        ranked = _rank_block([text for _, text in block], docs, top)
        names = docs.sparkSession.createDataFrame([(k, item_id) for k, (item_id, _) in enumerate(block)], "item int, item_id long")
        results.append(ranked.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return functools.reduce(DataFrame.unionByName, results)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents closest to each benchmark item, by shared terms."""
    items, docs = (spark.read.parquet(f"{data_dir}/{table}.parquet") for table in ("benchmark", "documents"))
    return rank_documents(items, docs)
