"""Mix sources to target weights, in exact amounts.

Each source gets a share of the mix by weight, but never more than its documents read
``max_repeats`` times. The documents of a source are dealt into blocks by hash. A source's
target becomes a number of whole block copies plus a few open blocks that are taken in
part. From those, as many documents of each size are drawn as add up to the rest of the
target: no document left would still fit, however uneven the sizes are.

A splitting tree then spreads the block copies over the output shards: at each node the
copies of all sources are split between the left and the right half by an exact
multivariate hypergeometric draw, so each shard is a fair sample of the whole mix. A shard
takes the next blocks in its source's permuted order, so no copy is drawn twice, and its
rows are shuffled within the shard. Only block counts travel through the tree. All draws
are hashes of keys and a seed: a rerun gives the same mix.

Everything here is a DataFrame expression that runs inside Spark's JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.words import let, words

#: Weights of the sources in code-point order, repeated as often as needed.
WEIGHTS = (5.0, 2.0, 1.0)
#: Size of the mix as a share of all words.
SHARE = 1.5
MAX_REPEATS = 2
#: Words that an output shard holds, about.
SHARD_WORDS = 20_000_000
#: Rows that a block holds at most, about; each source has four blocks or more.
BLOCK_ROWS = 5_000
#: The open blocks of a source have to give this many times its longest document, or more.
OPEN_LONGEST = 2


def with_sizes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_size``, the number of words; a null text has none."""
    return docs.withColumn("_size", F.size(words(F.col("text"))).cast("long"))


def _keyed(sized: DataFrame, n_blocks: int, seed: int) -> DataFrame:
    """Adds the source as a key that is never null, the block, and a random order within it."""
    # Rows without an id are told apart by content, and equal ones by a count.
    nameless = sized.where("doc_id is null").withColumn("_content", F.xxhash64(F.to_json(F.struct(*[F.col(f"`{c}`") for c in sized.columns]))))
    count = F.row_number().over(Window.partitionBy("_content").orderBy("_content"))
    nameless = nameless.withColumn("_own", F.xxhash64("_content", count)).drop("_content")
    sized = sized.where("doc_id is not null").withColumn("_own", F.lit(0).cast("long")).unionAll(nameless)
    row = [F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.col("_size"), F.col("_own")]
    return sized.withColumns(
        {
            "_key": F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null")),
            "_block": F.pmod(F.xxhash64(*row, F.lit(seed)), F.lit(n_blocks)),
            "_order": F.xxhash64(*row, F.lit(seed + 1)),
        }
    ).drop("_own")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """``_key, source_size, target`` from ``_key, source_size``: there is a row for each source.

    Sources are capped in the order in which a growing common rate would reach their caps;
    the rate that is left when the next cap is out of reach holds for all others. This is
    where sharing the excess again and again ends.
    """
    by_name = Window.orderBy((F.col("_key") == "null"), "_key")
    cap = F.col("source_size") * F.lit(float(max_repeats))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "_key")
    before, onward = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    return (
        sizes.withColumns({"weight": F.get(F.array(*map(F.lit, weights)), place), "cap": cap})
        .withColumn("mix", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("rate", (F.col("mix") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("open_rate", F.when(F.col("cap") > F.col("rate") * F.col("weight"), F.col("rate")))
        .withColumn("rate", F.first("open_rate", ignorenulls=True).over(everything))
        .select("_key", "source_size", F.least("cap", F.coalesce(F.col("rate") * F.col("weight"), F.col("cap"))).alias("target"))
    )


def fill(sizes: Column, need: Column) -> Column:
    """How many documents of each size make up ``need`` words: an array of ``size, n``.

    ``sizes`` has the same fields for all documents there are, longest first. Each size
    gives about its share. More of it is taken only where all shorter documents together
    could not fill the gap, so the sum stays below ``need`` only if nothing left fits.
    """
    zero = F.lit(0).cast("long")
    total = F.aggregate(sizes, zero, lambda a, x: a + x["size"] * x["n"])

    def state(gap: Column, due: Column, rest: Column, share: Column, drawn: Column) -> Column:
        return F.struct(gap.alias("gap"), due.alias("due"), rest.alias("rest"), share.alias("share"), drawn.alias("drawn"))

    def one_size(a: Column, x: Column) -> Column:
        size, rest = x["size"], a["rest"] - x["size"] * x["n"]
        due = a["due"] + a["share"] * size * x["n"]
        least = F.greatest(F.floor(due / size), F.ceil((a["gap"] - rest) / size), zero)

        def taken(n: Column) -> Column:
            more = F.concat(a["drawn"], F.array(F.struct(size.alias("size"), n.alias("n"))))
            return state(a["gap"] - n * size, due - n * size, rest, a["share"], F.when(n > 0, more).otherwise(a["drawn"]))

        return let(F.least(x["n"], F.floor(a["gap"] / size), least), taken)

    none = F.array().cast("array<struct<size:long,n:long>>")
    start = let(total, lambda t: state(need, F.lit(0.0), t, F.least(need / t, F.lit(1.0)), none))
    return F.aggregate(sizes, start, one_size, lambda a: a["drawn"])


def _drawn_documents(keyed: DataFrame, blocks: DataFrame) -> DataFrame:
    """``_key, _block, drawn``: the random orders of the documents that the open blocks give."""
    wanted = blocks.where("open").select("_key", "_block", "place")
    units = keyed.where("_size > 0").join(wanted, ["_key", "_block"]).groupBy("_key", "_block", "place", "_order").agg(F.sum("_size").alias("size")).checkpoint()
    counts = units.groupBy("_key", "size", "_block", "place").agg(F.count("*").alias("n"))
    sizes = counts.groupBy("_key", "size").agg(F.sum("n").alias("n")).groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("size", "n")), asc=False).alias("sizes"))
    need = blocks.where("open").groupBy("_key").agg(F.max("need").cast("long").alias("need"))
    picks = sizes.join(need, "_key").select("_key", F.explode(fill(F.col("sizes"), F.col("need"))).alias("x")).select("_key", "x.size", F.col("x.n").alias("wanted"))
    # The first blocks in line give theirs first; only counts are summed over a whole source.
    earlier = Window.partitionBy("_key", "size").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    here = (
        counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(picks, ["_key", "size"])
        .where("before < wanted")
        .select("_key", "_block", "size", (F.col("wanted") - F.col("before")).alias("here"))
    )
    rank = F.row_number().over(Window.partitionBy("_key", "_block", "size").orderBy("_order"))
    ranked = units.join(here, ["_key", "_block", "size"]).withColumn("rank", rank)
    return ranked.where("rank <= here").groupBy("_key", "_block").agg(F.collect_list("_order").alias("drawn"))


def _split(quotas: Column, left: Column, total: Column, node: Column, seed: int) -> Column:
    """How many of each source's copies go left: ``left`` of all ``total`` copies do.

    Copies are asked one after another, and each goes left with the chance that places on
    the left have among the places that are still open. That is an exact multivariate
    hypergeometric draw.
    """

    def state(free: Column, open_: Column, went: Column, name: str) -> Column:
        return F.struct(free.cast("long").alias("free"), open_.cast("long").alias("open"), went.alias(name))

    def one_source(acc: Column, quota: Column) -> Column:
        def one_copy(a: Column, i: Column) -> Column:
            chance = F.pmod(F.xxhash64(node, F.size(acc["all"]), i, F.lit(seed)), F.lit(2**52)) / F.lit(float(2**52))
            goes = (chance * a["open"] < a["free"]).cast("long")
            return state(a["free"] - goes, a["open"] - 1, a["went"] + goes, "went")

        copies = F.when(quota > 0, F.sequence(F.lit(1).cast("long"), quota)).otherwise(F.array().cast("array<long>"))
        drawn = F.aggregate(copies, state(acc["free"], acc["open"], F.lit(0).cast("long"), "went"), one_copy)
        return let(drawn, lambda d: state(d["free"], d["open"], F.concat(acc["all"], F.array(d["went"])), "all"))

    start = state(left, total, F.array().cast("array<long>"), "all")
    return F.aggregate(quotas, start, one_source, lambda acc: acc["all"])


def shard_quotas(copies: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """``_key, shard, quota`` from ``_key, copies``: the leaves of the splitting tree."""
    listed = F.sort_array(F.collect_list(F.struct("_key", F.col("copies").cast("long").alias("copies"))))
    node = copies.agg(listed.alias("all")).select(
        F.col("all._key").alias("keys"), F.col("all.copies").alias("quotas"), F.lit(0).alias("first"), F.lit(n_shards).alias("shards")
    )
    for _ in range(math.ceil(math.log2(n_shards)) if n_shards > 1 else 0):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q)
        half = F.floor(F.col("shards") / 2).cast("int")
        node = node.withColumns({"total": total, "half": half}).withColumn(
            "went", _split(F.col("quotas"), F.round(F.col("total") * F.col("half") / F.col("shards")), F.col("total"), F.col("first") * n_shards + F.col("shards"), seed)
        )
        stay = F.zip_with("quotas", "went", lambda q, w: q - w)
        sides = F.array(
            F.struct(F.col("went").alias("quotas"), F.col("first"), F.col("half").alias("shards")),
            F.struct(stay.alias("quotas"), (F.col("first") + F.col("half")).alias("first"), (F.col("shards") - F.col("half")).alias("shards")),
        )
        node = node.select("keys", F.explode(sides).alias("side")).select("keys", "side.*").where("shards > 0")
    return node.select(F.col("first").alias("shard"), F.explode(F.arrays_zip("keys", "quotas")).alias("x")).select(
        F.col("x.keys").alias("_key"), "shard", F.col("x.quotas").alias("quota")
    )


def mixing_plan(keyed: DataFrame, weights: Sequence[float], share: float, max_repeats: int, shard_words: int, seed: int) -> DataFrame:
    """For each source and block: the shards that take a whole copy (``taken``), the documents
    drawn besides, and the shard that takes those (``last``)."""
    words_of = keyed.groupBy("_key", "_block").agg(F.sum("_size").alias("words"), F.max("_size").alias("longest")).checkpoint()
    targets = source_targets(words_of.groupBy("_key").agg(F.sum("words").alias("source_size")), weights, share, max_repeats).checkpoint()
    mix_words = targets.agg(F.sum("target")).first()[0] or 0
    order = Window.partitionBy("_key").orderBy(F.xxhash64("_key", "_block", F.lit(seed + 2)), "_block")
    before = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    blocks = (
        words_of.join(targets, "_key")
        .withColumns({"full": full.cast("int"), "before": before, "place": F.row_number().over(order)})
        .withColumn("need", F.round(F.col("target") - F.col("full") * F.col("source_size")) - F.col("before"))
        .withColumns({"whole": (F.col("words") > 0) & (F.col("words") <= F.col("need")), "part": (F.col("need") > 0) & (F.col("words") > F.col("need"))})
        .withColumn("copies", F.col("full") + (F.col("whole") | F.col("part")).cast("int"))
        # Blocks stay open while the longest document would not find room behind them.
        .withColumn("longest", F.max("longest").over(Window.partitionBy("_key")))
        .withColumn("open", (F.col("need") + F.col("before") > 0) & (F.col("need") - F.col("words") < OPEN_LONGEST * F.col("longest")))
        .checkpoint()
    )
    # Copies of a source stand in line by pass and permuted block; shards take the next ones.
    line = Window.partitionBy("_key").orderBy("copy", "place")
    copies = blocks.where("copies > 0").select("_key", "_block", "place", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    copies = copies.withColumn("at", F.row_number().over(line).cast("long"))
    quotas = shard_quotas(copies.groupBy("_key").agg(F.count("*").alias("copies")), max(1, math.ceil(mix_words / shard_words)), seed + 3)
    upto = F.sum("quota").over(Window.partitionBy("_key").orderBy("shard"))
    places = quotas.withColumn("upto", upto).where("quota > 0").select(
        "_key", "shard", F.explode(F.sequence(F.col("upto") - F.col("quota") + 1, F.col("upto"))).alias("at")
    )
    taken = copies.join(places, ["_key", "at"]).groupBy("_key", "_block").agg(F.sort_array(F.collect_list(F.struct("copy", "shard"))).alias("taken"))
    shards = F.col("taken.shard")
    partly = F.col("open") & (F.col("copies") > F.col("full"))
    # Documents from blocks behind the last copy in line go where that copy goes.
    end = F.max(F.when(partly, F.struct("place", F.element_at(shards, -1).alias("shard")))).over(Window.partitionBy("_key"))
    return (
        blocks.join(taken, ["_key", "_block"], "left")
        .withColumn("last", F.when(partly, F.element_at(shards, -1)).otherwise(end["shard"]))
        .withColumn("taken", F.when(partly, F.slice(shards, 1, F.size(shards) - 1)).otherwise(shards))
        .join(_drawn_documents(keyed, blocks), ["_key", "_block"], "left")
        .select("_key", "_block", "source_size", "target", "taken", "drawn", "last")
        .checkpoint()
    )


def assign_shards(
    sized: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_repeats: int = MAX_REPEATS,
    shard_words: int = SHARD_WORDS,
    seed: int = 7,
) -> DataFrame:
    """``sized`` with its source's ``source_size`` and ``target``, and ``shards``: one entry
    for each time the mix takes the row.

    ``sized`` needs ``doc_id``, ``source`` and ``_size``. A null source is a source of its
    own and the last in order. Rows that share an id and a size are taken alike;
    each row without an id is a document of its own. Documents without
    words come with whole copies of their block only. An empty table gives an empty result.
    """
    keyed = _keyed(sized, max(4, math.ceil(sized.count() / BLOCK_ROWS)), seed)
    plan = mixing_plan(keyed.select("_key", "_block", "_order", "_size"), weights, share, max_repeats, shard_words, seed)
    none = F.array().cast("array<int>")
    taken = F.coalesce("taken", none)
    shards = F.when(F.array_contains("drawn", F.col("_order")), F.concat(taken, F.array("last"))).otherwise(taken)
    clash = [c for c in ("source_size", "target", "shards", "taken", "drawn", "last") if c in sized.columns]
    return (
        keyed.drop(*clash)
        .join(plan, ["_key", "_block"], "left")
        .withColumn("shards", shards)
        .drop("_key", "_block", "taken", "drawn", "last")
    )


def mix_sources(docs: DataFrame, **settings: object) -> DataFrame:
    """The mix itself: each document as often as it is taken, shuffled within its shard.

    Returns the columns of ``docs``; settings are those of ``assign_shards``.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    needed = with_sizes(docs).select(F.struct(*columns).alias("_row"), "doc_id", "source", "_size")
    drawn = assign_shards(needed, **settings).select("_row", "_order", F.posexplode("shards").alias("_copy", "_shard"))
    placed = drawn.withColumn("_at", F.xxhash64("_order", "_copy", "_shard"))
    return placed.repartition("_shard", F.pmod("_at", F.lit(16))).sortWithinPartitions("_shard", "_at").select("_row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    sized = with_sizes(docs).drop("text").checkpoint()
    return assign_shards(sized).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target", (F.col("_size") * F.size("shards")).alias("taken"), "source", "shards"
    )
