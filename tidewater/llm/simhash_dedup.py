"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two fingerprints at most ``max_bits`` apart have a number between them that is at most
half as far from each. So each fingerprint stands for all its variants within that half
radius, and those with a variant in common are linked. Variants are dealt to tasks by
their first bits, so only a few dozen rows per fingerprint travel; a task makes the rest
of the variants itself. Texts with equal fingerprints are one node from the start, and
fingerprints that share a variant are linked to one of them rather than in pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Variants that a task makes at once, about.
VARIANTS_AT_ONCE = 4_000_000


def simhash(text: bytes, shingle_words: int) -> int:
    """Bits that are set in more than half of the hashes of a text's word shingles.

    Only A to Z are lower-cased. A text shorter than a shingle is hashed whole, and one
    without words gives zero.
    """
    words = b" ".join(text.lower().split())
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(words)]
    shingles = map(words.__getitem__, map(slice, starts, ends[min(shingle_words, len(ends)) - 1 :]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype(">u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``fingerprint``, a signed long, in place of ``text``; null texts are empty."""
    docs = docs.drop("fingerprint").withColumn("text", F.col("text").cast("binary"))
    rest = [c for c in docs.columns if c != "text"]

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(text.as_py() or b"", shingle_words) for text in batch["text"]]
            column = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), column], [*rest, "fingerprint"])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return docs.select(*[f"`{c}`" for c in rest], "text").mapInArrow(hashed, ", ".join([*kinds, "fingerprint long"]))


def flips(first: int, end: int, most: int) -> list[int]:
    """Numbers with at most ``most`` bits set, all of them from bit ``first`` up to bit ``end``."""
    return [sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(first, end), n)]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``n`` nodes is connected to by the links ``a, b``."""
    root = np.arange(n)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if np.array_equal(low, high):
            return root
        np.minimum.at(root, high, low)
        while not np.array_equal(root, up := root[root]):
            root = up


def _variants(tails: np.ndarray, left: np.ndarray, masks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Every variant of each tail with up to ``left`` bits flipped, and whose it is."""
    made, owner = [], []
    for n, mask in enumerate(masks):
        of = np.flatnonzero(left == n)
        made.append((tails[of, None] ^ mask).ravel())
        owner.append(np.repeat(of, len(mask)))
    return np.concatenate(made), np.concatenate(owner)


def _shared(tails: np.ndarray, left: np.ndarray, masks: list[np.ndarray]) -> np.ndarray:
    """Pairs of owners that join all those with a variant in common.

    A first pass sorts short hashes of the variants, each with its owner in the low bits,
    to see which owners may share one. Only these have their variants compared in full.
    """
    bits = np.uint64(len(tails).bit_length())
    variants, owner = _variants(tails, left, masks)
    short = (variants * np.uint64(0x9E3779B97F4A7C15)) >> bits << bits | owner.astype(np.uint64)
    short.sort()
    same = np.flatnonzero(short[1:] >> bits == short[:-1] >> bits)
    low = (np.uint64(1) << bits) - np.uint64(1)
    some = np.unique(np.concatenate([short[same] & low, short[same + 1] & low])).astype(np.int64)
    variants, owner = _variants(tails[some], left[some], masks)
    order = np.lexsort((owner, variants))
    variants, owner = variants[order], some[owner[order]]
    new = np.append(True, variants[1:] != variants[:-1])[: len(variants)]
    first = owner[np.maximum.accumulate(np.where(new, np.arange(len(owner)), 0))]
    return np.unique(np.stack([first, owner])[:, first != owner], axis=1)


def bucket_links(prints: np.ndarray, left: np.ndarray, head: int, max_bits: int, at_once: int = VARIANTS_AT_ONCE) -> np.ndarray:
    """Pairs of places in ``prints`` that join all fingerprints of a bucket with a variant in common.

    All variants here agree in their first ``head`` bits. ``left`` says how many of the
    other bits may still be flipped. A crowded bucket is split by its next bits, in the
    way in which the buckets were made, so memory stays bounded.
    """
    per_row = np.array([len(flips(0, 64 - head, n)) for n in range(max_bits // 2 + 1)])
    if per_row[left].sum() <= at_once or head >= 60:
        tails = prints & np.uint64((1 << (64 - head)) - 1)
        masks = [np.array(flips(0, 64 - head, n), np.uint64) for n in range(max_bits // 2 + 1)]
        pairs = _shared(tails, left, masks)
        return pairs[:, np.bitwise_count(prints[pairs[0]] ^ prints[pairs[1]]) <= max_bits]
    step, found = 4, []
    own = (prints >> np.uint64(64 - head - step)) & np.uint64((1 << step) - 1)
    costs = np.bitwise_count(np.arange(1 << step, dtype=np.uint64))
    for bucket in range(1 << step):
        rest = left - costs[own ^ np.uint64(bucket)].astype(np.int64)
        some = np.flatnonzero(rest >= 0)
        if len(some) > 1:
            found.append(some[bucket_links(prints[some], rest[some], head + step, max_bits, at_once)])
    return np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: links that connect all distinct values of ``fingerprint`` that lie at most
    ``max_bits`` apart, directly or through others that do."""
    half, odd = divmod(max_bits, 2)
    if odd:
        raise ValueError("max_bits must be even: both sides flip half of it")
    variants = max(1, prints.count()) * len(flips(0, 64, half))
    head = min(24, max(8, math.ceil(math.log2(variants / VARIANTS_AT_ONCE))))
    heads = F.array(*[F.struct(F.lit(m).alias("mask"), F.lit(half - m.bit_count()).alias("left")) for m in flips(0, head, half)])
    own_head = F.shiftrightunsigned("fingerprint", 64 - head).cast("int")
    dealt = prints.select("fingerprint", F.explode(heads).alias("h")).select(
        "fingerprint", F.col("h.left").cast("byte").alias("left"), own_head.bitwiseXOR(F.col("h.mask")).alias("bucket")
    )

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prints, left in _buckets(batches):
            pairs = bucket_links(prints, left, head, max_bits)
            root = _roots(len(prints), *pairs)
            moved = np.flatnonzero(root != np.arange(len(prints)))
            ends = prints[moved], prints[root[moved]]
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in ends], ["a", "b"])

    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(tasks, "bucket").sortWithinPartitions("bucket").mapInArrow(link, "a long, b long")


def _buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fingerprints and left flips of one bucket after another, from rows in bucket order."""
    last, rows = None, []
    for batch in batches:
        bucket = batch["bucket"].to_numpy()
        prints, left = batch["fingerprint"].to_numpy().view(np.uint64), batch["left"].to_numpy().astype(np.int64)
        starts = np.flatnonzero(np.append(True, np.diff(bucket) != 0)[: len(bucket)])
        for a, b in zip(starts, [*starts[1:], len(bucket)], strict=True):
            if rows and bucket[a] != last:
                yield tuple(map(np.concatenate, zip(*rows, strict=True)))
                rows = []
            last = bucket[a]
            rows.append((prints[a:b], left[a:b]))
    if rows:
        yield tuple(map(np.concatenate, zip(*rows, strict=True)))


def near_duplicates(docs: DataFrame, keys: list[str], shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``keys``, ``fingerprint`` and ``component``: the least keys that a document is linked to.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component`` is a struct of ``keys``, and documents with the same one are connected.
    Documents without words are alike. Null keys come first in order. There is a row for
    each row of ``docs``, repeated rows included; columns other than ``keys`` and ``text``
    are not read.
    """
    hashed = fingerprints(docs.select(*keys, "text"), shingle_words).checkpoint()
    prints = hashed.groupBy("fingerprint").agg(F.min(F.struct(*keys)).alias("least")).checkpoint()
    nodes = connected_components(near_links(prints.select("fingerprint"), max_bits))
    joined = prints.join(nodes, prints["fingerprint"] == nodes["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    least = joined.groupBy("root").agg(F.min("least").alias("component"))
    return hashed.join(joined.select("fingerprint", "root").join(least, "root").drop("root"), "fingerprint")


def hex_digits(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near duplicates, with the columns it came with.

    The one with the least ``doc_id`` stays; of rows equal in id and text, one stays.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    keyed = docs.select(
        F.struct(*columns).alias("_row"), "text", F.coalesce("doc_id", F.lit(-(2**63))).alias("_id"), F.xxhash64("text", F.lit(1)).alias("_text")
    )
    groups = near_duplicates(keyed, ["_id", "_text"], shingle_words, max_bits)
    chosen = groups.select("component.*").distinct()
    return keyed.drop("text").join(chosen, ["_id", "_text"], "left_semi").dropDuplicates(["_id", "_text"]).select("_row.*")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, ["doc_id"]).select("doc_id", hex_digits(F.col("fingerprint")).alias("fingerprint"), F.col("component.doc_id").alias("component_id"))
