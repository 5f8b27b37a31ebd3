import random

from pyspark.sql import functions as F

from tidewater.llm import source_mixing


def _targets(sizes, weights, share, most):
    """Reshare the excess over the caps until none is left."""
    weight = {k: weights[i % len(weights)] for i, k in enumerate(sorted(sizes))}
    left, found, open_ = share * sum(sizes.values()), {}, set(sizes)
    while open_:
        rate = left / sum(weight[k] for k in open_)
        full = {k for k in open_ if rate * weight[k] > most * sizes[k]}
        if not full:
            return found | {k: rate * weight[k] for k in open_}
        found |= {k: float(most * sizes[k]) for k in full}
        left -= sum(found[k] for k in full)
        open_ -= full
    return found


def test_targets_and_amounts(spark):
    rng = random.Random(3)
    rows = [(k, f"s{min(9, int(rng.expovariate(0.4)))}", "w " * rng.randint(0, 60)) for k in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sized = source_mixing.with_sizes(docs)
    got = source_mixing.assign_shards(sized, shard_words=9000).cache()
    sizes = {r.source: r.n for r in sized.groupBy("source").agg(F.sum("_size").alias("n")).collect()}
    want = _targets(sizes, source_mixing.WEIGHTS, source_mixing.SHARE, 2)
    taken = got.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("_size") * F.size("shards")).alias("taken"))
    for r in taken.collect():
        assert abs(r.target - want[r.source]) < 1e-6 * max(1, r.target)
        assert abs(r.taken - r.target) <= 30
    assert got.count() == 1500 and got.where(F.size("shards") > 2).isEmpty()
    again = source_mixing.assign_shards(sized, shard_words=9000)
    assert sorted(map(str, again.collect())) == sorted(map(str, got.collect()))
    assert got.select(F.explode("shards").alias("s")).distinct().count() == 8


def test_one_very_long_document(spark):
    # In each source, one document is as long as all others together.
    rows = [(100 * s + k, f"s{s:02}", 1200 if k == 60 else 20) for s in range(12) for k in range(61)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, _size long")
    got = source_mixing.assign_shards(sized, weights=[1.0], share=0.75, shard_words=4000)
    taken = got.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("_size") * F.size("shards")).alias("taken")).collect()
    assert len(taken) == 12 and {(round(r.target), r.taken) for r in taken} == {(1800, 1800)}


def test_documents_without_ids_are_taken_one_by_one(spark):
    # Made-up sources: one has only null ids, and half of its texts are the same.
    rows = [(None, "nameless", "w " * 9 + (str(k) if k % 2 else "same")) for k in range(400)]
    rows += [(k, "named", "w " * 10) for k in range(400)]
    docs = source_mixing.with_sizes(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    got = source_mixing.assign_shards(docs, weights=[1.0], share=0.75).groupBy("source")
    taken = got.agg(F.count("*").alias("n"), F.sum(F.col("_size") * F.size("shards")).alias("taken")).collect()
    assert {(r.source, r.n, r.taken) for r in taken} == {("nameless", 400, 3000), ("named", 400, 3000)}


def test_fill_leaves_nothing_that_fits(spark):
    rng = random.Random(5)
    rows = []
    for k in range(200):
        sizes = sorted({int(rng.expovariate(0.02)) + 1 for _ in range(rng.randint(1, 12))}, reverse=True)
        rows.append((k, [(s, rng.randint(1, 5)) for s in sizes], rng.randint(1, 600)))
    table = spark.createDataFrame(rows, "k long, sizes array<struct<size:long,n:long>>, need long")
    for r in table.withColumn("drawn", source_mixing.fill(F.col("sizes"), F.col("need"))).collect():
        drawn = {x["size"]: x["n"] for x in r.drawn}
        gap = r.need - sum(s * n for s, n in drawn.items())
        assert gap >= 0 and all(drawn.get(x["size"], 0) == x["n"] or (drawn.get(x["size"], 0) < x["n"] and x["size"] > gap) for x in r.sizes)


def test_splitting_tree_spreads_every_copy(spark):
    copies = spark.createDataFrame([("a", 40), ("b", 7), ("c", 0), ("d", 300)], "_key string, copies long")
    rows = source_mixing.shard_quotas(copies, 7, seed=1).collect()
    assert {k: sum(r.quota for r in rows if r._key == k) for k in "abcd"} == {"a": 40, "b": 7, "c": 0, "d": 300}
    by_shard = [sum(r.quota for r in rows if r.shard == s) for s in range(7)]
    assert max(by_shard) - min(by_shard) <= 3


def test_odd_and_empty_tables(odd_docs, no_docs):
    mixed = source_mixing.mix_sources(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() > 0
    assert source_mixing.mix_sources(no_docs).count() == 0
