import random
from collections import Counter

import numpy as np
import pytest
from made_up import ODD_TEXTS, prose
from pyspark.sql import functions as F

from tidewater.llm import suffix_dedup
from tidewater.llm.suffix_sort import Suffixes, merge_sort, repeated


def _spans(texts, length):
    """Removed ranges of each text, from counts of all its strings."""
    count = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    found = []
    for t in texts:
        gone = {j for i in range(len(t) - length + 1) if count[t[i : i + length]] > 1 for j in range(i, i + length)}
        starts, ends = sorted(j for j in gone if j - 1 not in gone), sorted(j + 1 for j in gone if j + 1 not in gone)
        found.append(list(zip(starts, ends, strict=True)))
    return found


def test_suffix_sort_matches_direct_sort():
    rng = np.random.default_rng(0)
    for _ in range(60):
        length, text = int(rng.integers(2, 9)), rng.integers(97, 100, int(rng.integers(10, 300))).astype(np.uint8)
        places = np.arange(len(text) - length + 1)
        group = np.sort(rng.integers(0, 3, len(places)))
        strings = [(int(g), text[i : i + length].tobytes()) for g, i in zip(group, places, strict=True)]
        suffixes = Suffixes(text, length)
        order = merge_sort(suffixes, places, group)
        assert [(int(g), text[i : i + length].tobytes()) for g, i in zip(group, order, strict=True)] == sorted(strings)
        count = Counter(strings)
        assert repeated(suffixes, places, group).tolist() == [i for i, s in enumerate(strings) if count[s] > 1]


@pytest.mark.parametrize(("crowd", "most"), [(1000, 25_000), (2, 25_000), (2, 2)])
def test_spans_match_all_strings(spark, monkeypatch, crowd, most):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    monkeypatch.setattr(suffix_dedup, "SORTED", most)
    rng = random.Random(crowd)
    shared = [prose(rng, 60) for _ in range(3)]
    texts = [t or "" for t in ODD_TEXTS] + ["ab" * 150, "ab" * 400, shared[0], shared[0]]
    for _ in range(25):
        a, n = rng.randint(0, 150), rng.randint(80, 260)
        texts.append(f"{prose(rng, 20)} {rng.choice(shared)[a : a + n]} é {prose(rng, 20)} {rng.choice(shared)[: n + 30]}")
    texts = [t.encode() for t in texts]
    docs = spark.createDataFrame([(k, 0, t) for k, t in enumerate(texts)], "id long, version long, text binary")
    got = {r.id: ([(s.start, s.end) for s in r.spans], bytes(r.kept)) for r in suffix_dedup.repeated_passages(docs, 100).collect()}
    want = dict(enumerate(_spans(texts, 100)))
    assert {k: s for k, (s, _) in got.items()} == {k: s for k, s in want.items() if s}
    for k, (spans, kept) in got.items():
        assert kept == b"".join(texts[k][a:b] for a, b in zip([0, *(e for _, e in spans)], [*(s for s, _ in spans), len(texts[k])], strict=True))


def test_popular_passage_is_sorted_not_written_out_string_by_string(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWD", 5)
    compare, written_out = suffix_dedup._compare_crowds, []

    def watched(pieces, length):
        written_out.append(pieces.count())
        return compare(pieces, length)

    monkeypatch.setattr(suffix_dedup, "_compare_crowds", watched)
    rng = random.Random(11)
    passage = prose(rng, 80)
    docs = spark.createDataFrame([(k, f"{prose(rng, 30)}|{passage}|{prose(rng, 30)}") for k in range(40)], "doc_id long, text string")
    left = suffix_dedup.drop_repeated_passages(docs).collect()
    assert written_out == [0] and len(left) == 40 and not any(passage[10:-10] in r.text for r in left)


def test_texts_without_the_passages(spark):
    rng = random.Random(7)
    passage, first, second = prose(rng, 80), prose(rng, 30), prose(rng, 30)
    rows = [(1, f"{first}é{passage}", 5), (2, f"{second}è{passage}", 6), (3, first[:50], 7), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = {r.doc_id: r for r in suffix_dedup.drop_repeated_passages(docs).collect()}
    # Both letters end with different bytes, so the passage starts behind them.
    assert got[1].text == f"{first}é" and got[2].text == f"{second}è" and got[1].n_chars == len(first) + 1
    assert got[3].text == first[:50] and got[3].n_chars == 7 and got[4].text is None


def test_texts_are_read_and_shuffled_once_to_be_cut(spark, tmp_path):
    rng = random.Random(5)
    passage = prose(rng, 80)
    rows = [(k, f"{prose(rng, 30)}|{passage}") for k in range(4)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    left = suffix_dedup.drop_repeated_passages(spark.read.parquet(f"{tmp_path}/docs"))
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert plan.count("text:string") == 1
    assert {r.doc_id: r.text for r in left.collect()} == {k: t.partition("|")[0] for k, t in rows}


def test_filter_passes_its_anchors_and_few_others(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "ANCHOR_SLOTS", 1 << 13)
    hashes = np.random.default_rng(2).integers(0, 2**57, 21_000).astype(np.uint64)
    held, others = hashes[:1000], hashes[1000:]
    words = suffix_dedup.anchor_filter(spark.createDataFrame([(int(a),) for a in held], "anchor long"))
    assert suffix_dedup.passes(words, held).all()
    assert suffix_dedup.passes(words, others).mean() < 0.07  # one slot for each would let 0.11 pass


def test_odd_and_empty_tables(odd_docs, no_docs):
    assert suffix_dedup.drop_repeated_passages(odd_docs).count() == odd_docs.count()
    assert suffix_dedup.drop_repeated_passages(no_docs).where(F.length("text") > 0).count() == 0


def test_clashing_hashes_remove_nothing_that_does_not_repeat():
    rng = np.random.default_rng(3)
    text = rng.integers(97, 100, 400).astype(np.uint8)
    suffixes, places = Suffixes(text, 6), np.arange(395)
    strings = [text[i : i + 6].tobytes() for i in places]
    count = Counter(strings)
    suffixes.whole = suffixes.whole & np.uint64(7)  # many different strings now share a hash
    found = repeated(suffixes, places, np.zeros(395, np.int64))
    assert len(found) and all(count[strings[i]] > 1 for i in found)
