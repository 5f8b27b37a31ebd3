"""Remove every passage that occurs more than once, within or across documents.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere else.

Equal strings must meet in one task. So each string is dealt by its anchor: the least hash
of a short run of bytes inside it, which depends on nothing but its content. Strings that
start side by side mostly share an anchor, so a text becomes a few segments per ``length``
bytes. A first pass counts the anchors. Most occur once in the whole corpus, and a filter of
fixed size tells the second pass which do not, so only segments that may repeat are shuffled.
Those of an anchor are reduced to one of each content, which are sorted as suffixes, by
comparisons of prefix hashes; equal neighbours are verified byte by byte.

An anchor that very many segments share, as in a popular passage, would crowd one task. Its
segments are first reduced in several parts, and only one of each content goes on. If even
those are too many to sort, they are dealt by their bytes, and then so are their strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewater.llm.storage import stored
from tidewater.llm.suffix_sort import Suffixes, repeated

LENGTH = 200
#: Bytes that an anchor hashes; less than ``length``.
ANCHOR_BYTES = 64
#: Anchors with more segments than this are reduced in parts of about this size.
CROWD = 1000
#: Anchors with more segments than this after that are spread over tasks by their bytes.
SORTED = 25_000
#: Bytes of segments that a task sorts at once, about.
SORT_BYTES = 8_000_000

#: Bits of the filter on anchors, a power of two. An anchor that passes by chance costs a needless comparison.
ANCHOR_SLOTS = 1 << 28
#: Slots of the filter on texts, a power of two.
SLOTS = 1 << 20

SEGMENT = "id long, version long, anchor long, low int, n int, piece binary"


def gram_hashes(text: np.ndarray, size: int = ANCHOR_BYTES) -> np.ndarray:
    """A well-mixed hash of the ``size`` bytes at each place; ``size`` is a power of two."""
    h, base, step = text.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while step < size:
        h = h[:-step] * np.uint64(base) + h[step:]
        base, step = base * base % 2**64, 2 * step
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Least or greatest of each ``width`` neighbouring values."""
    step = 1
    while 2 * step <= width:
        values = best(values[:-step], values[step:])
        step *= 2
    return best(values[: len(values) - (width - step)], values[width - step :]) if width > step else values


def segments(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of the strings that start at each place, as runs: anchor, first start, number
    of starts, and whether the anchor occurs again in the text."""
    grams, width = gram_hashes(np.frombuffer(text, np.uint8)), length - ANCHOR_BYTES + 1
    least = _sliding(np.minimum, grams, width)
    low = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    anchor = least[low]
    # A place holds an anchor if its hash is the least of some string around it.
    padded = np.zeros(len(least) + 2 * (width - 1), np.uint64)
    padded[width - 1 : width - 1 + len(least)] = least
    held = np.sort(grams[grams == _sliding(np.maximum, padded, width)])
    twice = np.unique(held[1:][held[1:] == held[:-1]])
    return anchor, low, np.diff(np.append(low, len(least))), np.isin(anchor, twice)


def shared_anchors(docs: DataFrame, length: int) -> DataFrame:
    """``anchor, count`` of the anchors that occur more than once in all texts."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                found = [segments(text, length) for text in whole["text"].slice(at, 1000).to_pylist()]
                anchor, again = (np.concatenate([f[k] for f in found]) for k in (0, 3))
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(again)], ["anchor", "again"])

    found = docs.where(F.octet_length("text") >= length).select("text").mapInArrow(split, "anchor long, again boolean")
    counts = found.groupBy("anchor").agg(F.count("*").alias("count"), F.max("again").alias("again"))
    return counts.where("count > 1 or again").select("anchor", "count")


def anchor_filter(anchors: DataFrame) -> np.ndarray:
    """A bit for each slot that one of the anchors falls into, 64 to a number.

    An anchor has two slots, from bits of its own each, so few others find both set. The
    highest bits are not used: anchors are least hashes, so these are mostly zero.
    """
    bits = ANCHOR_SLOTS.bit_length() - 1
    slots = F.array(*[F.pmod(F.shiftrightunsigned("anchor", k), F.lit(ANCHOR_SLOTS)) for k in (0, bits)])
    bit = F.expr("shiftleft(1L, cast(pmod(slot, 64) as int))")
    held = anchors.select(F.explode(slots).alias("slot")).groupBy(F.shiftright("slot", 6).cast("int").alias("word"))
    found = held.agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(ANCHOR_SLOTS // 64, np.uint64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return words


def passes(words: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Whether each anchor may be among those that the filter was made of."""
    slots, found = len(words) * 64, np.ones(len(anchor), bool)
    for k in (0, slots.bit_length() - 1):
        slot = (anchor >> np.uint64(k)) & np.uint64(slots - 1)
        found &= (words[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def shared_segments(docs: DataFrame, anchors: DataFrame, length: int) -> DataFrame:
    """The segments of all texts whose anchor is among ``anchors``, and a few others, with
    their bytes as ``piece``."""
    words = docs.sparkSession.sparkContext.broadcast(anchor_filter(anchors))

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made() -> pa.RecordBatch:
            rows, anchor, low, n = (np.concatenate(c) for c in zip(*found, strict=True))
            keys = [batch[c].take(pa.array(rows)) for c in ("id", "version")]
            rest = [anchor.view(np.int64), low.astype(np.int32), n.astype(np.int32)]
            return pa.RecordBatch.from_arrays([*keys, *map(pa.array, rest), pa.array(pieces, pa.binary())], SEGMENT.replace(",", "").split()[::2])

        for batch in batches:
            found, pieces, size = [], [], 0
            for row, value in enumerate(batch["text"]):
                text = value.as_py()
                anchor, low, n, _ = segments(text, length)
                held = passes(words.value, anchor)
                anchor, low, n = anchor[held], low[held], n[held]
                found.append((np.full(len(low), row), anchor, low, n))
                pieces += [text[a:b] for a, b in zip(low.tolist(), (low + n + length - 1).tolist(), strict=True)]
                size += int(n.sum()) + len(n) * (length - 1)
                if size > SORT_BYTES:
                    yield made()
                    found, pieces, size = [], [], 0
            if pieces:
                yield made()

    return docs.where(F.octet_length("text") >= length).select("id", "version", "text").mapInArrow(split, SEGMENT)


def _sorted_runs(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]], length: int) -> pa.RecordBatch:
    """Repeated strings of whole anchors: the segment's row and the place in its text."""
    keys, anchor, low = (np.concatenate(c) for c in list(zip(*parts, strict=True))[:3])
    # Equal segments of an anchor repeat each other as a whole; one of them is sorted for all.
    first: dict[tuple[int, bytes], int] = {}
    every = [first.setdefault(key, len(first)) for key in zip(anchor.tolist(), (p for part in parts for p in part[3]), strict=True)]
    copies = np.bincount(every)
    lone = np.flatnonzero(copies[every] == 1)
    equal = np.flatnonzero(copies[every] > 1)
    pieces, anchor = [piece for _, piece in first], np.array([a for a, _ in first], np.int64)
    member = np.zeros(len(pieces), np.int64)
    member[np.array(every)[lone]] = lone
    whole = np.array([len(piece) for piece in pieces])[np.array(every)[equal]] - length + 1
    # A content that repeats as a whole is sorted only for others to be compared with.
    _, of, contents = np.unique(anchor, return_inverse=True, return_counts=True)
    needed = np.flatnonzero((copies == 1) | (contents[of] > 1))
    pieces, anchor, member, copies = [pieces[k] for k in needed.tolist()], anchor[needed], member[needed], copies[needed]
    at, count, row = _repeated_starts(pieces, anchor, length)
    new = copies[row] == 1
    at, count, row = at[new], count[new], row[new]
    segment = np.concatenate([member[row], equal])
    start = np.concatenate([at, np.zeros(len(equal), np.int64)]) + low[segment]
    columns = [*keys[segment].T, start.astype(np.int32), np.concatenate([count, whole]).astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "version", "low", "n"])


def _repeated_starts(pieces: list[bytes], anchor: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings that start elsewhere in pieces of the same anchor too: first start in
    the piece, number of starts, and the piece's number."""
    if not pieces:
        return (np.zeros(0, np.int64),) * 3
    size = np.array([len(piece) for piece in pieces])
    text = np.frombuffer(b"".join(pieces), np.uint8)
    begin = np.cumsum(size) - size
    n = size - length + 1
    row = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + begin[row]
    # Equal strings have their anchor at the same distance, so only those are compared.
    is_anchor = gram_hashes(text) == np.repeat(anchor.view(np.uint64), size)[: len(text) - ANCHOR_BYTES + 1]
    places = np.flatnonzero(is_anchor)
    distance = places[np.searchsorted(places, at)] - at
    group = anchor.view(np.uint64)[row] * np.uint64(0x9E3779B97F4A7C15) + distance.astype(np.uint64)
    twins = repeated(Suffixes(text, length), at, group)
    # Neighbouring starts become one run.
    row = np.searchsorted(begin, twins, side="right") - 1
    starts = np.flatnonzero(np.append(True, (np.diff(twins) != 1) | (np.diff(row) != 0))[: len(twins)])
    row = row[starts]
    return twins[starts] - begin[row], np.diff(np.append(starts, len(twins))), row


def _one_of_each(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """One segment of each content with its bytes, and those that have an equal one without."""
    first: dict[tuple[int, bytes], int] = {}
    keys = zip(batch["anchor"].to_pylist(), batch["piece"].to_pylist(), strict=True)
    of = np.array([first.setdefault(key, row) for row, key in enumerate(keys)], np.int64)
    batch = batch.select(SEGMENT.replace(",", "").split()[::2])
    yield batch.take(pa.array(np.unique(of)))
    equal = batch.take(pa.array(np.flatnonzero(np.bincount(of, minlength=len(of))[of] > 1)))
    yield equal.set_column(5, "piece", pa.nulls(equal.num_rows, pa.binary()))


def _sort_segments(pieces: DataFrame, length: int) -> DataFrame:
    """Runs of starts whose strings occur again among the pieces of the anchor, without ``piece``.

    Where ``shares``, the parts of an anchor, are more than one, the result also has one
    segment of each content of a part, with its ``piece``, still to be compared.
    """

    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made() -> pa.RecordBatch:
            runs = _sorted_runs(held, length)
            none = [pa.nulls(runs.num_rows, pa.int64()), pa.nulls(runs.num_rows, pa.binary())]
            columns = [runs["id"], runs["version"], none[0], runs["low"], runs["n"], none[1]]
            return pa.RecordBatch.from_arrays(columns, SEGMENT.replace(",", "").split()[::2])

        held, size = [], 0
        for whole in batches:
            crowded = pc.greater(whole["shares"], 1)
            if pc.any(crowded).as_py():
                yield from _one_of_each(whole.filter(crowded))
            batch = whole.filter(pc.invert(crowded))
            if not batch.num_rows:
                continue
            anchor = batch["anchor"].to_numpy()
            columns = np.stack([batch["id"].to_numpy(), batch["version"].to_numpy()], axis=1), anchor, batch["low"].to_numpy(), batch["piece"].to_pylist()
            starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[: len(anchor)]).tolist()
            for a, b in zip(starts, [*starts[1:], len(anchor)], strict=True):
                if size > SORT_BYTES and held[-1][1][-1] != anchor[a]:
                    yield made()
                    held, size = [], 0
                held.append(tuple(c[a:b] for c in columns))
                size += sum(map(len, held[-1][3]))
        if held:
            yield made()

    tasks = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("id", "version", "low"), F.col("shares")).alias("part")
    dealt = pieces.select("*", part).repartition(tasks, "anchor", "part").sortWithinPartitions("anchor", "part")
    return dealt.mapInArrow(sort, SEGMENT)


def _with_shares(pieces: DataFrame, counts: DataFrame, most: int) -> DataFrame:
    """``pieces`` with the number of parts for its anchor: one up to a ``count`` of ``most``."""
    # At most one anchor in ``most`` segments is crowded, so these can be sent to every task.
    crowded = counts.where(F.col("count") > most).select("anchor", F.ceil(F.col("count") / CROWD).cast("int").alias("_shares"))
    return pieces.join(F.broadcast(crowded), "anchor", "left").withColumn("shares", F.coalesce("_shares", F.lit(1))).drop("_shares")


def _compared(rows: DataFrame) -> DataFrame:
    """``rows`` with ``alike``, whether another row of the anchor has the same ``piece``, and
    ``first``, true for one row of each piece.

    The copies of a piece are compared in ``shares`` parts, and then one row of each part.
    """
    part = F.pmod(F.xxhash64("id", "version", "low"), F.col("shares"))
    place = ["id", "version", "low"]
    here = Window.partitionBy("anchor", "piece", "part")
    rows = rows.withColumn("part", part).withColumns(
        {"lead": F.row_number().over(here.orderBy(*place)) == 1, "more": F.count("*").over(here) > 1}
    )
    # Rows that do not lead their part are settled; each stands alone in the second step.
    other = F.when(~F.col("lead"), F.struct(*place))
    rows = rows.withColumns({"piece": F.when(F.col("lead"), F.col("piece")), "other": other})
    all_ = Window.partitionBy("anchor", "piece", "other")
    return rows.withColumns(
        {"alike": F.col("more") | (F.count("*").over(all_) > 1), "first": F.col("lead") & (F.row_number().over(all_.orderBy(*place)) == 1)}
    ).drop("part", "lead", "more", "other")


def _compare_crowds(pieces: DataFrame, length: int) -> DataFrame:
    """The same as :func:`_sort_segments` for anchors with very many segments."""
    whole = stored(_compared(pieces).withColumn("piece", F.when(F.col("first"), F.col("piece"))))
    strings = whole.where("first").withColumn("at", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    strings = strings.select(
        "id", "version", "anchor", "shares", (F.col("low") + F.col("at")).alias("low"), F.col("alike").alias("known"),
        F.expr(f"substring(piece, at + 1, {length})").alias("piece"),
    )
    single = _compared(strings).where("alike and not known").select("id", "version", "low", F.lit(1).alias("n"))
    return whole.where("alike").select("id", "version", "low", "n").unionAll(single)


def _cut(text: bytes, runs: list[dict[str, int]], length: int) -> tuple[bytes, list[dict[str, int]]]:
    """The text without the covered bytes, and the removed spans."""
    spans: list[dict[str, int]] = []
    for low, n in sorted((r["low"], r["n"]) for r in runs):
        if spans and low <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], low + n + length - 1)
        else:
            spans.append({"start": low, "end": low + n + length - 1})
    edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), spans


def row_key(doc_id: Column, text: Column) -> list[Column]:
    """Two longs, never null, that tell documents apart unless they are equal."""
    return [F.coalesce(doc_id.cast("long"), F.lit(-(2**63))).alias("id"), F.xxhash64(text, doc_id).alias("version")]


def repeated_runs(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``id, version, runs`` of each document that holds a repeated string.

    ``docs`` has ``id`` and ``version``, which together are never shared by different
    texts, and ``text`` as binary, not null. Each of ``runs`` has the place ``low`` where
    the first of ``n`` repeated strings starts; the others start at the next places. Rows
    equal in all three are documents of their own that repeat each other, and give one row.
    """
    anchors = stored(shared_anchors(docs, length))
    dealt = stored(_sort_segments(_with_shares(shared_segments(docs, anchors, length), anchors, CROWD), length))
    left = dealt.where("piece is not null")
    left = _with_shares(left, left.groupBy("anchor").count(), SORTED)
    place = ["id", "version", "low", "n"]
    runs = dealt.where("piece is null").select(place).unionAll(_sort_segments(left.where("shares = 1"), length).select(place))
    runs = runs.unionAll(_compare_crowds(left.where("shares > 1"), length))
    return stored(runs.groupBy("id", "version").agg(F.collect_list(F.struct("low", "n")).alias("runs")))


def repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``id, version, kept, spans`` of each document that holds a repeated string.

    ``docs`` and the rows are as in :func:`repeated_runs`. ``kept`` is what is left of the
    text and ``spans`` are the removed ranges of bytes, from ``start`` up to ``end``.
    """
    runs = repeated_runs(docs, length)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [_cut(t, r, length) for t, r in zip(batch["text"].to_pylist(), batch["runs"].to_pylist(), strict=True)]
            kept = pa.array([k for k, _ in results], pa.binary())
            spans = pa.array([s for _, s in results], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["version"], kept, spans], ["id", "version", "kept", "spans"])

    # Texts whose key falls into no slot of a listed one need not be shuffled. There are
    # at most SLOTS slots, so they can be sent to every task.
    slot = F.pmod("version", F.lit(SLOTS)).alias("slot")
    slots = F.broadcast(runs.select(slot).distinct())
    texts = docs.select("id", "version", "text", slot).join(slots, "slot", "left_semi").drop("slot").dropDuplicates(["id", "version"])
    return texts.join(runs, ["id", "version"]).mapInArrow(cut, "id long, version long, kept binary, spans array<struct<start:int,end:int>>")


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``n_chars``, if there, set anew.

    A character that is cut in part goes as a whole. Null and short texts stay as they are.
    Texts are shuffled once, to meet their repeated strings, and are cut where they are then.
    """

    @F.pandas_udf(StringType())
    def cut(text: pd.Series, low: pd.Series, n: pd.Series) -> pd.Series:
        def left(t: bytes | None, low: np.ndarray, n: np.ndarray) -> str | None:
            if t is None:
                return None
            return _cut(t, [{"low": a, "n": b} for a, b in zip(low, n, strict=True)], length)[0].decode("utf-8", "ignore")

        return pd.Series(map(left, text, low, n), dtype=object)

    text = F.coalesce("text", F.lit("")).cast("binary")
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), *row_key(F.col("doc_id"), F.col("text")))
    runs = repeated_runs(docs.select(*row_key(F.col("doc_id"), F.col("text")), text.alias("text")), length)
    repeats = F.when(F.col("runs").isNotNull(), F.col("_row.text").cast("binary"))
    joined = keyed.join(runs, ["id", "version"], "left").select("_row.*", cut(repeats, "runs.low", "runs.n").alias("_kept"))
    new = {"text": F.coalesce("_kept", "text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("_kept").isNull(), F.col("n_chars")).otherwise(F.length("_kept")).cast(docs.schema["n_chars"].dataType)
    return joined.withColumns(new).select(*[F.col(f"`{c}`") for c in docs.columns])


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document, as sizes and a checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    keyed = docs.select("doc_id", *row_key(F.col("doc_id"), F.col("text")), "text")
    cuts = repeated_passages(keyed.drop("doc_id")).select(
        "id", "version", F.octet_length("kept").alias("left"), F.size("spans").alias("spans"), F.sha2("kept", 256).alias("sha")
    )
    sizes = keyed.select("doc_id", "id", "version", F.octet_length("text").alias("n_bytes"), F.sha2("text", 256).alias("full"))
    return sizes.join(cuts, ["id", "version"], "left").select(
        "doc_id", F.col("n_bytes").cast("long"), (F.col("n_bytes") - F.coalesce("left", "n_bytes")).cast("long").alias("n_removed"),
        F.coalesce("spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("sha", "full").alias("kept_sha256"),
    )
