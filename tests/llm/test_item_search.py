import math
import random
import re
from collections import Counter

from made_up import ODD_TEXTS

from tidewater.llm import item_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = {c: c + 32 for c in range(65, 91)}


def direct(items, docs, top=20):
    """Every document scored for every item, one after the other."""
    counts = [(k, Counter(TERM.findall((text or "").translate(A_TO_Z)))) for k, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = set()
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            m = c and 75 + 25 * c.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in TERM.findall((text or "").translate(A_TO_Z)) if c[t]
            )
            scored += [(-score, doc_id)] if score > 0 and doc_id is not None else []
        out |= {(item_id, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scored)[:top], 1)}
    return out


def test_ranks_equal_direct_scores(spark, monkeypatch):
    rng = random.Random(3)
    # Made-up words, some frequent, with capitals, digits, accents and marks between them.
    words = ["the", "The", "été", "x1", "42", "ß", "日本"] + [f"w{k}" for k in range(60)]
    text = lambda most: "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "-", "_"]) for _ in range(rng.randint(0, most)))
    docs = [(k, text(80)) for k in range(300)] + [(300 + k, "the same text w1 w2") for k in range(30)] + [(400 + k, t) for k, t in enumerate(ODD_TEXTS)]
    items = [(k, text(30)) for k in range(25)] + [(50, None), (51, ""), (52, "nowhere"), (53, "the same text"), (None, "w3 W3")]
    tables = spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    for block, cells in ((2**24, 2**21), (600, 64)):
        monkeypatch.setattr(item_search, "BLOCK_BYTES", block)
        monkeypatch.setattr(item_search, "CELLS", cells)
        got = [tuple(r) for r in item_search.rank_documents(*tables).collect()]
        assert len(got) == len(set(got)) and set(got) == direct(items, docs)


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "words here"), (2, None)], "item_id long, text string")
    assert {(r.item_id, r.doc_id) for r in item_search.rank_documents(items, odd_docs).collect()} == set()
    assert {r.doc_id for r in item_search.rank_documents(spark.createDataFrame([(1, "WORD another")], "item_id long, text string"), odd_docs).collect()} == {3}
    assert item_search.rank_documents(items, no_docs).count() == 0
    assert item_search.rank_documents(items.limit(0), odd_docs).count() == 0
