import random

import numpy as np
import xxhash
from made_up import ODD_TEXTS, prose

from tidewater.llm import simhash_dedup
from tidewater.operators.components import connected_components


def _groups(links, nodes):
    """Least node of each component, by walking all links."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(k, k + 1) for k in range(0, 60)] + [(100, k) for k in range(101, 160)] + [(200, 201), (201, 200), (300, 300)]
    links += [(rng.randint(400, 480), rng.randint(400, 480)) for _ in range(50)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    links = [x for x in links if x[0] != x[1]]
    want = _groups(links, {n for x in links for n in x})
    assert set(got) == set(want)
    assert len({(got[n], want[n]) for n in got}) == len(set(got.values())) == len(set(want.values()))


def test_links_match_all_pairs(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for center in list(prints)[:12]:
        for _ in range(12):
            center ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            prints.add(center)
    prints = sorted(prints)
    pairs = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4]
    table = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "fingerprint long")
    links = [(r.a % 2**64, r.b % 2**64) for r in simhash_dedup.near_links(table).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links) or _groups(links, prints) == _groups(pairs, prints)
    assert _groups(links, prints) == _groups(pairs, prints)


def test_crowded_buckets_are_split_without_loss():
    rng = np.random.default_rng(3)
    flipped = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 50, (300, 3)).astype(np.uint64), axis=1)
    prints = np.unique(np.uint64(0x0123456789ABCDEF) ^ flipped)
    left = np.full(len(prints), 2)
    whole, split = (simhash_dedup.bucket_links(prints, left, 8, 4, at_once=n) for n in (10**7, 2000))
    roots = [simhash_dedup._roots(len(prints), *pairs) for pairs in (whole, split)]
    assert (roots[0] == roots[1]).all()


def test_fingerprint_counts_bits_of_all_shingles():
    def direct(text):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for text in [*ODD_TEXTS, prose(random.Random(4), 50), "a b c", "a b c d", "A É b c d"]:
        assert simhash_dedup.simhash((text or "").encode(), 4) == direct(text or "")


def test_one_of_each_group_stays(spark):
    rng = random.Random(5)
    texts = [prose(rng, 400) for _ in range(4)]
    rows = [(k, t) for k, t in enumerate(texts)] + [(10, texts[0]), (11, texts[0] + " end"), (12, texts[2]), (2, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in simhash_dedup.keep_one_of_each(docs).collect()) == [0, 1, 2, 3]


def test_odd_and_empty_tables(odd_docs, no_docs):
    found = simhash_dedup.near_duplicates(odd_docs, ["doc_id"])
    assert found.count() == odd_docs.count()
    assert simhash_dedup.keep_one_of_each(odd_docs).columns == odd_docs.columns
    assert simhash_dedup.keep_one_of_each(no_docs).count() == 0
