"""Connected components of a link table, without gathering links on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links``; nodes with the same root are connected.

    ``links`` has the columns ``a`` and ``b``, in either direction. In each round, every
    node moves to the neighbour that comes first in a random order, and the links move
    along; a constant share of the nodes goes, so the rounds grow with the logarithm of
    the largest component. A node with very many links is no burden: its links are
    reduced to one row before the shuffle. Afterwards the moves are followed backwards.
    """
    moves = []
    links = links.where("a != b").select("a", "b")
    while True:
        links = links.distinct().checkpoint()
        if links.isEmpty():
            break
        rank = F.xxhash64("to", F.lit(len(moves)))
        ends = links.select(F.explode(F.array(*[F.struct(F.col(x).alias("node"), F.col(y).alias("to")) for x in "ab" for y in "ab"])).alias("e"))
        move = ends.select("e.*").groupBy("node").agg(F.min(F.struct(rank.alias("rank"), "to"))["to"].alias("to")).checkpoint()
        moves.append(move)
        moved_a = links.join(move, links["a"] == move["node"]).select(F.col("to").alias("a"), "b")
        links = moved_a.join(move, moved_a["b"] == move["node"]).select("a", F.col("to").alias("b")).where("a != b")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = moves.pop().withColumnRenamed("to", "root")
    while moves:
        later = found.select(F.col("node").alias("to"), F.col("root"))
        found = moves.pop().join(later, "to", "left").select("node", F.coalesce("root", "to").alias("root"))
    return found.checkpoint()
