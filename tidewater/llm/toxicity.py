"""Toxicity scores from two class-conditional Kneser-Ney language models.

One model of the letters in words is counted on toxic and one on ordinary labelled texts,
so a stem is known in all its endings. Both back off to the same counts, pooled from both
classes: an expression that is rare in both then says little, and what neither has seen
says nothing. A word is counted once per text, so one that repeats itself has no more weight.
A text's score rises with its length-normalised log-likelihood ratio; a rising curve,
fitted on texts that the models had not seen, turns that into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled texts of each class that the models are fitted on, about. The counts stay on
#: the driver and every executor, so this bounds their size whatever the corpus.
SAMPLE_DOCS = 3000
#: Longest text of the sample, so that the driver holds a bounded number of bytes.
SAMPLE_BYTES = 2**16
#: Letters (bytes) that a model looks at: the one it predicts and those before it.
ORDER = 4
DISCOUNT = 0.75
#: A word speaks against a text only if the models' log-likelihoods differ by more than
#: this. The small differences of all other words are noise that grows with the text.
LEAST_RATIO = 1.5
#: Ratios are divided by this power of the number of words.
LENGTH_POWER = 0.75
FOLDS = 4
#: Words whose ratio a task remembers; beyond that it starts anew.
KNOWN_WORDS = 300_000

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def text_words(text: bytes) -> list[bytes]:
    return _WORD.findall(text.lower())


def _grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each letter of each word and its end: the last ``ORDER`` letters as a number, and the word's place.

    A word starts with byte 1 and ends with byte 2; letters of the word before never count.
    """
    letters = np.frombuffer(b"".join(b"\x01" + w + b"\x02" for w in words), np.uint8).astype(np.uint64)
    size = np.fromiter(map(len, words), np.int64, len(words)) + 2
    at = np.arange(len(letters)) - np.repeat(np.cumsum(size) - size, size)
    grams = letters.copy()
    for back in range(1, ORDER):
        grams[back:] |= np.where(at[back:] >= back, letters[:-back], 0).astype(np.uint64) << np.uint64(8 * back)
    return grams[at > 0], np.repeat(np.arange(len(words)), size)[at > 0]


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of the sorted ``keys``: its context's place, and each context's total and kinds."""
    _, place = np.unique(keys >> np.uint64(8), return_inverse=True)
    return place, np.bincount(place, weights=counts), np.bincount(place, weights=counts > 0)


def _pooled(keys: np.ndarray, counts: np.ndarray, order: int) -> np.ndarray:
    """Kneser-Ney chance of each gram's last letter. Shorter grams count in how many longer ones they end."""
    if order == 0:
        return np.full(len(keys), 1 / 256)
    shorter, place, kinds = np.unique(keys & np.uint64(256 ** (order - 1) - 1), return_inverse=True, return_counts=True)
    lower = _pooled(shorter, kinds, order - 1)[place]
    context, total, types = _sums(keys, counts)
    return (np.maximum(counts - DISCOUNT, 0) + DISCOUNT * types[context] * lower) / total[context]


@dataclass
class WordRatios:
    """How much likelier the toxic model makes a letter, by gram, and by context for unseen grams."""

    grams: np.ndarray
    gram_ratio: np.ndarray
    contexts: np.ndarray
    context_ratio: np.ndarray

    @classmethod
    def fit(cls, texts: list[list[bytes]], toxic: np.ndarray) -> WordRatios:
        of_class = []
        for label in (0, 1):
            words = Counter(w for text, t in zip(texts, toxic, strict=True) if t == label for w in set(text))
            grams, word = _grams(list(words))
            keys, place = np.unique(grams, return_inverse=True)
            of_class.append((keys, np.bincount(place, np.fromiter(words.values(), float, len(words))[word], len(keys))))
        keys = np.unique(np.concatenate([of_class[0][0], of_class[1][0]]))
        counts = np.zeros((2, len(keys)))
        for c, (own, n) in enumerate(of_class):
            counts[c, np.searchsorted(keys, own)] = n
        shared = _pooled(keys, counts.sum(axis=0), ORDER)
        chance, left = [], []
        for n in counts:
            context, total, kinds = _sums(keys, n)
            # A context that a class has never seen leaves all to the pooled counts.
            spare = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            chance.append(np.maximum(n - DISCOUNT, 0) / np.maximum(total, 1)[context] + spare[context] * shared)
            left.append(spare)
        return cls(keys, np.log(chance[1] / chance[0]), np.unique(keys >> np.uint64(8)), np.log(left[1] / left[0]))

    def of_words(self, words: list[bytes]) -> np.ndarray:
        """Log-likelihood ratio of each word."""
        if not len(self.grams):
            return np.zeros(len(words))
        grams, word = _grams(words)
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        ratio, seen = self.gram_ratio[at], self.grams[at] == grams
        new = grams[~seen] >> np.uint64(8)
        at = np.minimum(np.searchsorted(self.contexts, new), len(self.contexts) - 1)
        ratio[~seen] = np.where(self.contexts[at] == new, self.context_ratio[at], 0)
        return np.bincount(word, ratio, len(words))

    def evidence(self, texts: list[list[bytes]], known: dict[bytes, float]) -> np.ndarray:
        """Length-normalised ratio of each text. ``known`` is filled with words' ratios."""
        if len(known) > KNOWN_WORDS:
            known.clear()
        new = list(set().union(*texts) - known.keys())
        known.update(zip(new, np.maximum(self.of_words(new) - LEAST_RATIO, 0).tolist(), strict=True))
        sums = np.array([sum(map(known.__getitem__, t)) for t in texts])
        return sums / np.maximum([len(t) for t in texts], 1) ** LENGTH_POWER


def _rising(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising curve closest to ``y`` over ``x``: neighbours that fall are averaged."""
    blocks: list[list[float]] = []
    for at, value in sorted(zip(x.tolist(), y.tolist(), strict=True)):
        blocks.append([at, value, 1.0])
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            (a, v, n), (b, w, m) = blocks[-2:]
            blocks[-2:] = [[(a * n + b * m) / (n + m), (v * n + w * m) / (n + m), n + m]]
    return np.array([b[0] for b in blocks]), np.array([b[1] for b in blocks])


@dataclass
class ToxicityModel:
    ratios: WordRatios
    at: np.ndarray
    chance: np.ndarray

    @classmethod
    def fit(cls, texts: list[bytes], toxic: np.ndarray, odds: float = 1.0) -> ToxicityModel:
        """``odds``: those of a toxic text among all labelled ones, as a share of those in the sample."""
        split = [text_words(t) for t in texts]
        if not split:
            return cls(WordRatios.fit([], toxic), np.zeros(1), np.zeros(1))
        fold = np.arange(len(split)) % FOLDS
        evidence = np.zeros(len(split))
        for k in range(FOLDS):
            fitted = WordRatios.fit([t for t, f in zip(split, fold, strict=True) if f != k], toxic[fold != k])
            evidence[fold == k] = fitted.evidence([t for t, f in zip(split, fold, strict=True) if f == k], {})
        at, chance = _rising(evidence, toxic.astype(float))
        return cls(WordRatios.fit(split, toxic), at, chance * odds / (chance * odds + 1 - chance))

    def score(self, texts: list[bytes], known: dict[bytes, float]) -> np.ndarray:
        found = self.ratios.evidence([text_words(t) for t in texts], known)
        # The curve is level at both ends; a hundredth of the score keeps the order there.
        return 0.99 * np.interp(found, self.at, self.chance) + 0.01 * found / (1 + found)


def fit_model(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """A model from the texts of ``docs`` that ``labels`` (``doc_id, toxic``) calls 1 or 0.

    Of each class, about ``sample_docs`` texts chosen by a hash of their id are used, of up to
    ``SAMPLE_BYTES`` each. Of several texts with one id the smallest counts.
    Labels that are null, or that contradict each other for an id, are left out.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("other"))
    known = known.where("toxic = other").select("doc_id", "toxic")
    count = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = [min(1.0, sample_docs / count.get(c, 1)) for c in (0, 1)]
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    chosen = known.where(place < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]))
    # At most about twice sample_docs ids, so they fit into every task.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.octet_length("text") <= SAMPLE_BYTES)
    texts = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").cast("binary").alias("text"))
    rows = texts.toArrow()
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
    texts, toxic = rows["text"].to_pylist(), rows["toxic"].to_numpy()
    return ToxicityModel.fit([texts[k] or b"" for k in order], toxic[order].astype(np.int64), share[0] / share[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` in place of ``text``: the chance that a text is toxic.

    A null or empty text holds no evidence and gets the score of an average text without
    any. Equal texts get equal scores; columns other than ``text`` pass through.
    """
    docs = docs.drop("score")
    rest = [c for c in docs.columns if c != "text"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, float] = {}
        for whole in batches:
            for k in range(0, whole.num_rows, 200):
                batch = whole.slice(k, 200)
                found = shared.value.score([t or b"" for t in batch["text"].to_pylist()], known)
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), pa.array(found)], [*rest, "score"])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(score, ", ".join([*kinds, "score double"]))


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from models that never saw the held-out labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, fit_model(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
