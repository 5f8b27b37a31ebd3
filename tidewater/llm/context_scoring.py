"""How likely a text is under a byte model of the corpus: prediction by partial matching.

The model is a trie of byte contexts. Each byte is predicted from the longest context, of up
to ``ORDER`` bytes before it, in which it was seen. For every longer context in which it was
not, the model pays for an escape, whose price follows from the number of different bytes
seen there; those bytes are then excluded from the shorter context.

The trie grows with the corpus, so no task holds it. Its nodes are rows: one table per
context length, each joined with the next shorter one. Texts are read once, in blocks. A
block brings the contexts that occur in it, gets back their prices and adds them up for each
of its documents. A context is thus sent once per block, not once per document, and a task
needs memory for one block only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import stored

#: Bytes of context, 6 at most: with the byte that follows they are one whole number.
ORDER = 5
#: Bytes of text in one block, and in one of the compressed lots in which its texts travel.
BLOCK_BYTES = 64 * 2**20
LOT_BYTES = 2**20
#: Lots whose words are looked up together.
LOTS_AT_ONCE = 16

#: Ends a text, and stands for what is before it. No word holds it.
END = b"\n"

#: A block's rows: a lot of texts, or a context or word with its number in the texts learned from.
PARTS = "block long, texts binary, gram long, word binary, times long"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, count_score double, score double"


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts and their ends with the ``ORDER`` bytes before it, as whole
    numbers, and where each text starts among them."""
    joined = b"".join(END * ORDER + text + END for text in texts)
    size = len(joined) - ORDER
    # Eight bytes from every place on, of which the first ORDER + 1 are kept.
    eight = np.ndarray(size, ">u8", joined + bytes(7 - ORDER), strides=(1,)).astype(np.uint64)
    grams = (eight >> np.uint64(8 * (7 - ORDER))).view(np.int64)
    lengths = np.array([len(text) + 1 for text in texts])
    gaps = np.cumsum(lengths[:-1] + ORDER)[:, None] - np.arange(1, ORDER + 1)
    inside = np.ones(size, bool)
    inside[gaps.ravel()] = False
    return grams[inside], np.cumsum(lengths) - lengths


def _words(texts: list[bytes]) -> pa.ListArray:
    """The words and the end of each text; texts have one space between words."""
    return pc.split_pattern(pa.array([text + b" " + END if text else END for text in texts], pa.large_binary()), " ")


class PriceTable:
    """Prices by gram, found through a table of slots rather than by search."""

    def __init__(self, grams: np.ndarray, prices: np.ndarray) -> None:
        self.bits = max(4, (2 * len(grams)).bit_length())
        self.grams, self.prices = np.full(1 << self.bits, -1, np.int64), np.zeros(1 << self.bits)
        slot, rest = self._slot(grams), np.arange(len(grams))
        while len(rest):  # a gram whose slot is taken moves on to the next one
            free = rest[self.grams[slot[rest]] == -1]
            self.grams[slot[free]] = grams[free]
            placed = self.grams[slot[rest]] == grams[rest]
            self.prices[slot[rest[placed]]] = prices[rest[placed]]
            rest = rest[~placed]
            slot[rest] = (slot[rest] + 1) % len(self.grams)

    def _slot(self, grams: np.ndarray) -> np.ndarray:
        return (grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).view(np.int64)

    def of(self, grams: np.ndarray) -> np.ndarray:
        slot = self._slot(grams)
        rest = np.flatnonzero(self.grams[slot] != grams)
        while len(rest):
            slot[rest] = (slot[rest] + 1) % len(self.grams)
            rest = rest[self.grams[slot[rest]] != grams[rest]]
        return self.prices[slot]


class _Block:
    """Counts of contexts and words while a block's texts are read."""

    def __init__(self, number: int) -> None:
        self.number, self.size = number, 0
        self.grams: list[pa.Table] = []
        self.words: list[pa.Table] = []

    def lot(self, rows: list[tuple[int | None, bool, bytes]]) -> pa.RecordBatch:
        """Count a lot of texts and pack them."""
        for held_out in (True, False):
            texts = [text for _, other, text in rows if other == held_out]
            if texts:
                grams, times = np.unique(_windows(texts)[0], return_counts=True)
                self.grams.append(pa.table({"key": grams, "times": times * (not held_out)}))
                words = pc.value_counts(_words(texts).flatten())
                self.words.append(pa.table({"key": words.field("values"), "times": words.field("counts").to_numpy() * (not held_out)}))
        if len(self.grams) > 16:
            self.grams, self.words = [self._merged(self.grams)], [self._merged(self.words)]
            pa.default_memory_pool().release_unused()
        self.size += sum(len(text) for *_, text in rows)
        lot = pa.table([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int64(), pa.bool_(), pa.binary()), strict=True)], ["id", "held_out", "text"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, lot.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(lot)
        return self._part(1, texts=[sink.getvalue().to_pybytes()])

    @staticmethod
    def _merged(counts: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(counts).group_by("key").aggregate([("times", "sum")]).rename_columns(["key", "times"])

    def _part(self, rows: int, **columns) -> pa.RecordBatch:
        kinds = {"texts": pa.binary(), "gram": pa.int64(), "word": pa.binary(), "times": pa.int64()}
        values = [pa.array(columns[c], k) if c in columns else pa.nulls(rows, k) for c, k in kinds.items()]
        return pa.RecordBatch.from_arrays([pa.array(np.full(rows, self.number)), *values], ["block", *kinds])

    def counts(self) -> Iterator[pa.RecordBatch]:
        for name, counts in (("gram", self.grams), ("word", self.words)):
            for batch in self._merged(counts).sort_by("key").to_batches(2**15):
                key = batch["key"] if name == "gram" else batch["key"].cast(pa.binary())
                yield self._part(batch.num_rows, **{name: key, "times": batch["times"]})


def _blocks(batches: Iterable[pa.RecordBatch], block_bytes: int, lot_bytes: int) -> Iterator[pa.RecordBatch]:
    """Read texts into blocks, each with its lots, contexts and words."""
    pa.set_cpu_count(1)  # a task has one core, and each thread would hold memory of its own
    number, rows, size = TaskContext.get().partitionId() << 32, [], 0
    block = _Block(number)
    for batch in batches:
        for doc_id, held_out, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "held_out", "text")), strict=True):
            rows.append((doc_id, held_out, b" ".join((text or b"").lower().split())))
            size += len(rows[-1][-1]) + 64
            if size >= lot_bytes:
                yield block.lot(rows)
                rows, size = [], 0
                if block.size >= block_bytes:
                    yield from block.counts()
                    number += 1
                    block = _Block(number)
    if rows:
        yield block.lot(rows)
    if block.grams:
        yield from block.counts()


def context_prices(grams: DataFrame) -> DataFrame:
    """``gram, price``: the model's log10 probability of each gram's last byte after the others.

    ``grams`` has each gram that occurs once, with its number of ``times`` in the texts learned
    from, which may be 0. There is one trie level per context length. With e for a context,
    p for the one a byte shorter, and a byte that e has not seen: the bytes seen after e are
    excluded from p, which leaves p ``left`` occurrences of ``kinds`` different bytes.
    """
    escape = lambda kinds, total: F.when(kinds > 0, F.log10(kinds) - F.log10(total + kinds)).otherwise(0.0)
    shorter = None
    for length in range(ORDER + 1):
        gram = F.col("gram").bitwiseAND(256 ** (length + 1) - 1)
        level = grams if length == ORDER else grams.groupBy(gram.alias("gram")).agg(F.sum("times").alias("times"))
        context = Window.partitionBy(F.shiftright("gram", 8))
        seen = F.col("times") > 0
        stats = {"total": F.sum("times").over(context), "kinds": F.count_if(seen).over(context)}
        if shorter is None:
            # Bytes that occur nowhere share what is left of the alphabet.
            level = level.withColumns(stats).withColumn("unseen", -F.log10(F.greatest(256 - F.col("kinds"), F.lit(1))))
        else:
            level = level.withColumn("p_gram", F.col("gram").bitwiseAND(256**length - 1)).join(shorter, "p_gram")
            level = level.withColumns(stats | {"excluded": F.sum(F.when(seen, F.col("p_times")).otherwise(0)).over(context)})
            left, kinds = F.col("p_total") - F.col("excluded"), F.col("p_kinds") - F.col("kinds")
            found = F.log10("p_times") - F.log10(left + kinds)
            level = level.withColumn("unseen", F.when(F.col("p_times") > 0, found).otherwise(escape(kinds, left) + F.col("p_unseen")))
        level = level.select("gram", "times", "total", "kinds", "unseen")
        shorter = level.select(*[F.col(c).alias(f"p_{c}") for c in level.columns])
    direct = F.log10("times") - F.log10(F.col("total") + F.col("kinds"))
    return level.select("gram", F.when(F.col("times") > 0, direct).otherwise(escape(F.col("kinds"), F.col("total")) + F.col("unseen")).alias("price"))


def _score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up prices and counts for each text; a block's contexts and words come before its lots."""
    pa.set_cpu_count(1)
    number, contexts, tokens, lots, ready = None, [], [], [], None
    for batch in batches:
        blocks = batch["block"].to_numpy()
        starts = np.flatnonzero(np.append(True, np.diff(blocks) != 0)) if len(blocks) else []
        for a, b in zip(starts, [*starts[1:], len(blocks)], strict=True):
            part = batch.slice(a, b - a)
            if blocks[a] != number:
                if lots:
                    yield from _score_lots(lots, *ready)
                number, contexts, tokens, lots, ready = blocks[a], [], [], [], None
            kind = part["kind"].to_numpy()
            contexts.append(part.filter(pa.array(kind == 0)).select(["gram", "value"]))
            tokens.append(part.filter(pa.array(kind == 1)).select(["bytes", "value"]))
            for lot in part["bytes"].filter(pa.array(kind == 2)):
                if ready is None:
                    grams, words = pa.Table.from_batches(contexts), pa.Table.from_batches(tokens)
                    table = PriceTable(*(grams[c].to_numpy() for c in ("gram", "value")))
                    ready = table, words["bytes"].cast(pa.large_binary()).combine_chunks(), words["value"].to_numpy()
                    contexts, tokens = [], []
                    pa.default_memory_pool().release_unused()
                lots.append(lot.as_py())
                if len(lots) == LOTS_AT_ONCE:
                    yield from _score_lots(lots, *ready)
                    lots = []
    if lots:
        yield from _score_lots(lots, *ready)


def _score_lots(lots: list[bytes], prices: PriceTable, words: pa.Array, times: np.ndarray) -> Iterator[pa.RecordBatch]:
    tables = [pa.ipc.open_stream(lot).read_all() for lot in lots]
    tokens = [_words(table["text"].to_pylist()) for table in tables]
    # Looking words up takes a hash table of all the block's words, so it is done for many lots at once.
    found = times[pc.index_in(pa.chunked_array([t.flatten() for t in tokens]), value_set=words).to_numpy()]
    for table, lengths in zip(tables, (t.value_lengths().to_numpy() for t in tokens), strict=True):
        own, found = np.split(found, [lengths.sum()])
        grams, starts = _windows(table["text"].to_pylist())
        first = np.cumsum(lengths) - lengths
        sums = np.add.reduceat(own > 0, first, dtype=np.int64), np.add.reduceat(np.log10(own + 1), first), np.add.reduceat(prices.of(grams), starts)
        ids, held_out = (table[c].combine_chunks() for c in ("id", "held_out"))
        yield pa.RecordBatch.from_arrays([ids, held_out, *map(pa.array, (lengths.astype(np.int64), *sums))], [c.split()[0] for c in SCORES.split(", ")])


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of each row.

    The model learns from the rows for which ``held_out`` is not true. Texts are taken as
    words between single spaces, A-Z in lower case; ``score`` is the log10 probability of all
    their bytes and their end. ``base_score`` is that of their words, and an end, by their
    counts alone, one added to each: a yardstick for the model. A null text is an empty one,
    of which only the end is left. Repeated rows and null ids count like any others; other
    columns are not read. Without a text to learn from, all bytes are equally likely.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("binary").alias("text")
    )
    sizes = BLOCK_BYTES, LOT_BYTES
    parts = stored(texts.mapInArrow(lambda batches: _blocks(batches, *sizes), PARTS))
    by_gram, by_word = (parts.where(F.col(c).isNotNull()).select("block", c, "times") for c in ("gram", "word"))
    grams = stored(by_gram.groupBy("gram").agg(F.sum("times").alias("times")))
    # Each block has a word once, so its counts are added up in place, without a join.
    word = Window.partitionBy("word")
    words = stored(by_word.withColumns({"total": F.sum("times").over(word), "first": F.row_number().over(word.orderBy("block")) == 1}))
    n_train, n_distinct = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count_if(F.col("first") & (F.col("total") > 0))).first()

    no_bytes, no_number = F.lit(None).cast("binary"), F.lit(None).cast("long")
    priced = by_gram.join(context_prices(grams), "gram").select("block", F.lit(0).alias("kind"), "gram", no_bytes.alias("bytes"), F.col("price").alias("value"))
    counted = words.select("block", F.lit(1), no_number, "word", F.col("total").cast("double"))
    lots = parts.where(F.col("texts").isNotNull()).select("block", F.lit(2), no_number, "texts", F.lit(None).cast("double"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = priced.union(counted).union(lots).repartition(tasks, "block").sortWithinPartitions("block", "kind")
    unit = F.log10(F.lit(float(n_train + n_distinct + 1)))
    return blocks.mapInArrow(_score, SCORES).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("count_score") - F.col("n_tokens") * unit).alias("base_score"), "score",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model of six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
