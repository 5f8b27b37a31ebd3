"""Insert-ignore semantics against a target with unique keys, as DataFrame plans.

A batch is walked in a given order; a row is kept unless one of its unique-key values
(nulls never clash) equals that of a target row or of an earlier *kept* row. A skipped
row blocks nothing. With one key this is an anti join plus keep-first. With several keys
the outcome depends on the walk, which is computed in steps:

1. rows clashing with the target are dropped (one anti join per key);
2. a row that is the earliest one left for each of its key values is kept, and the rows
   it clashes with are dropped. This is exact however often it is repeated. One round
   settles a key that a large share of the batch has, and most other rows too;
3. when a round no longer settles most of what is left, there are long chains of rows that
   wait for each other. A row that clashes with a single earlier row is kept if that one is
   not, so its fate follows from the start of its chain and its place in it. Pointers that
   double their reach find both, in rounds that grow with the logarithm of the chain;
4. rows that wait for several others are left. If they are still most of the rows, they are
   grouped into connected components of shared key values, and each is walked in order.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.operators.components import connected_components
from tidewater.operators.relational import keep_first

_ROW_ID = "_row_id"
_LABEL = "_label"


def without_target_clashes(batch: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose non-null key values match no target row, one anti join per key."""
    out = batch
    for k in keys:
        t = target.select(F.col(k).alias("_t")).where(F.col("_t").isNotNull())
        out = out.join(t, out[k] == t["_t"], "left_anti")
    return out


def new_rows_single_key(batch: DataFrame, target: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Rows an insert-ignore keeps under one unique key: null keys are all kept, others
    when the key is in no target row and in no earlier batch row."""
    fresh = without_target_clashes(batch, target, [key])
    nulls = fresh.where(F.col(key).isNull())
    firsts = keep_first(fresh.where(F.col(key).isNotNull()), [key], order)
    return nulls.unionByName(firsts)


def _walk_component(keys: list[str], order: list[str]):
    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable")
        used: list[set] = [set() for _ in keys]
        kept = []
        cols = [pdf[k].tolist() for k in keys]
        for i, rid in enumerate(pdf[_ROW_ID].tolist()):
            vals = [c[i] for c in cols]
            if any(v is not None and v == v and v in used[j] for j, v in enumerate(vals)):
                continue
            for j, v in enumerate(vals):
                if v is not None and v == v:
                    used[j].add(v)
            kept.append(rid)
        return pd.DataFrame({_ROW_ID: pd.Series(kept, dtype="int64")})

    return walk


def _components(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``_row_id, _label``: rows that share key values, directly or through others, get
    the same label. Each row is linked to one row of each of its key values."""
    links = None
    for k in keys:
        one = rows.where(F.col(k).isNotNull()).groupBy(k).agg(F.min(_ROW_ID).alias("b"))
        new = rows.join(one, k).select(F.col(_ROW_ID).alias("a"), "b")
        links = new if links is None else links.unionByName(new)
    return connected_components(links).select(F.col("node").alias(_ROW_ID), F.col("root").alias(_LABEL))


def _settle(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Ids of rows that come first for all of their keys, and the rows that clash with none of those."""
    marked, first = rows, F.lit(True)
    for n, k in enumerate(keys):
        earliest = rows.where(F.col(k).isNotNull()).groupBy(k).agg(F.min("_at").alias(f"_first{n}"))
        marked = marked.join(earliest, k, "left")
        first = first & (F.col(k).isNull() | (F.col(f"_first{n}") == F.col("_at")))
    marked = marked.select(_ROW_ID, *keys, "_at", first.alias("_wins")).checkpoint()
    won = marked.where("_wins")
    return won.select(_ROW_ID), without_target_clashes(marked.where("not _wins").drop("_wins"), won, keys).checkpoint()


def _settle_chains(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The same for rows that wait for one other row, which may itself wait for one, and so on."""
    marked, waits = rows, []
    for n, k in enumerate(keys):
        first, second = f"_first{n}", f"_second{n}"
        earliest = rows.where(F.col(k).isNotNull()).groupBy(k).agg(F.min("_at").alias(first))
        marked = marked.join(earliest, k, "left")
        later = marked.where(F.col(first) < F.col("_at")).groupBy(k).agg(F.min("_at").alias(second))
        marked = marked.join(later, k, "left")
        # Null: waits for none; -1: for several.
        one = F.when(F.col("_at") == F.col(second), F.col(first)[_ROW_ID]).otherwise(F.lit(-1))
        waits.append(F.when(F.col(first) < F.col("_at"), one))
    waits = F.array_distinct(F.array_compact(F.array(*waits)))
    marked = marked.select(_ROW_ID, *keys, "_at", waits.alias("waits"))
    several = (F.size("waits") > 1) | F.array_contains("waits", F.lit(-1).cast("long"))
    start = several | (F.size("waits") == 0)
    # ``done`` rows point to the start of their chain; ``odd`` is whether their distance is.
    chains = marked.select(
        F.col(_ROW_ID).alias("row"), F.when(start, F.col(_ROW_ID)).otherwise(F.get("waits", F.lit(0))).alias("to"),
        (~start).alias("odd"), start.alias("done"), several.alias("open"),
    ).checkpoint()
    while not (going := chains.where("not done")).isEmpty():
        ahead = chains.select(F.col("row").alias("to"), *[F.col(c).alias(f"{c}_ahead") for c in ("to", "odd", "done", "open")])
        moved = going.select("row", "to", "odd").join(ahead, "to").select(
            "row", F.col("to_ahead").alias("to"), (F.col("odd") != F.col("odd_ahead")).alias("odd"),
            F.col("done_ahead").alias("done"), F.col("open_ahead").alias("open"),
        )
        chains = chains.where("done").unionAll(moved).checkpoint()
    fates = marked.drop("waits").join(chains.select(F.col("row").alias(_ROW_ID), "odd", "open"), _ROW_ID).checkpoint()
    won, left = fates.where("not open and not odd"), fates.where("open").select(_ROW_ID, *keys, "_at")
    return won.select(_ROW_ID), without_target_clashes(left, won, keys).checkpoint()


def kept_rows(batch: DataFrame, target: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Batch rows an insert-ignore keeps against ``target`` under several unique keys,
    walking the batch in ``order`` (columns forming a total order)."""
    keys, cols = list(keys), batch.columns
    # Materialise the surviving rows once, with stable row ids, so the steps below never
    # recompute the batch's own lineage.
    fresh = without_target_clashes(batch, target, keys).withColumn(_ROW_ID, F.monotonically_increasing_id()).checkpoint()
    left = fresh.select(_ROW_ID, *keys, F.struct(*order, _ROW_ID).alias("_at"))
    before, kept = fresh.count(), None
    while before:
        won, left = _settle(left, keys)
        kept = won if kept is None else kept.unionByName(won)
        now = left.count()
        if 2 * now > before:
            won, left = _settle_chains(left, keys)
            kept, now = kept.unionByName(won), left.count()
        if 2 * now > before:
            walk_in = left.join(_components(left, keys), _ROW_ID)
            walk = _walk_component(keys, ["_place"])
            place = F.row_number().over(Window.partitionBy(_LABEL).orderBy("_at"))
            walked = walk_in.withColumn("_place", place).drop("_at").groupBy(_LABEL)
            kept = kept.unionByName(walked.applyInPandas(walk, StructType([StructField(_ROW_ID, LongType())])))
            break
        before = now
    return fresh.select(*cols) if kept is None else fresh.join(kept, _ROW_ID, "left_semi").select(*cols)
