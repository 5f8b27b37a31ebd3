import math
import random
from collections import Counter, defaultdict

import pytest
from made_up import ODD_TEXTS
from pyspark.sql import functions as F

from tidewater.llm import context_scoring

ORDER = context_scoring.ORDER


def plain(text):
    return b" ".join((text or "").encode().lower().split())


class Trie:
    """The model as usually written: walk from the longest context down, excluding bytes."""

    def __init__(self, texts):
        self.seen = defaultdict(Counter)
        for text in texts:
            whole = b"\n" * ORDER + text + b"\n"
            for at in range(ORDER, len(whole)):
                for length in range(ORDER + 1):
                    self.seen[whole[at - length : at]][whole[at]] += 1

    def chance(self, context, byte):
        excluded, chance = set(), 1.0
        for length in range(ORDER, -1, -1):
            counts = {b: n for b, n in self.seen.get(context[ORDER - length :], {}).items() if b not in excluded}
            if counts:
                total = sum(counts.values()) + len(counts)
                if byte in counts:
                    return chance * counts[byte] / total
                chance *= len(counts) / total
                excluded |= set(counts)
        return chance / (256 - len(excluded))

    def score(self, text):
        whole = b"\n" * ORDER + text + b"\n"
        return sum(math.log10(self.chance(whole[at - ORDER : at], whole[at])) for at in range(ORDER, len(whole)))


@pytest.mark.parametrize("block, lot", [(2**26, 2**20), (3000, 700)])
def test_scores_match_a_plain_trie(spark, monkeypatch, block, lot):
    monkeypatch.setattr(context_scoring, "BLOCK_BYTES", block)
    monkeypatch.setattr(context_scoring, "LOT_BYTES", lot)
    rng = random.Random(4)
    # Made-up words over few letters, so that contexts repeat.
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 40))).title() for _ in range(120)] + ODD_TEXTS
    rows = list(enumerate(texts)) + [(1, texts[1]), (None, "a null id"), (None, None)]
    got = context_scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), F.col("doc_id") % 7 == 2)
    learned = [plain(text) for k, text in rows if k is None or k % 7 != 2]
    trie, counts = Trie(learned), Counter(w for text in learned for w in [*text.split(), b"\n"])
    expected = []
    for k, text in rows:
        tokens = [*plain(text).split(), b"\n"]
        base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in tokens)
        expected.append((k or -1, k is not None and k % 7 == 2, len(tokens), sum(w in counts for w in tokens), counts.total(), base, trie.score(plain(text))))
    found = sorted((r.doc_id or -1, *r[1:]) for r in got.collect())
    for a, b in zip(found, sorted(expected), strict=True):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:], rel=1e-9)


def test_chances_add_up_to_one():
    trie = Trie([b"abracadabra", b"abba"])
    assert sum(trie.chance(b"\nabra", byte) for byte in range(256)) == pytest.approx(1)


def test_no_texts_to_learn_from(spark, no_docs):
    assert context_scoring.score_texts(no_docs, F.lit(False)).count() == 0
    row = context_scoring.score_texts(spark.createDataFrame([(1, "ab")], "doc_id long, text string"), F.lit(True)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (2, 0, 0, 0)
    assert row.score == pytest.approx(-3 * math.log10(256))
