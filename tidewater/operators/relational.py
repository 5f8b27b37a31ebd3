"""Relational building blocks shared by the ingestion jobs.

All are plain DataFrame plans: unions by name, whole-row distinct, keep-first
de-duplication in an explicit arrival order and joins with lookup tables.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType


def union_drifting(frames: Sequence[DataFrame]) -> DataFrame:
    """Union-all by column name; a column missing from one input is null there.

    Columns keep the order in which they are first seen. When the same column has two
    different types, both sides are cast to string first so that text such as ``007``
    or ``TH`` is never forced through a numeric cast.
    """
    frames = [f for f in frames if f is not None]
    if not frames:
        raise ValueError("nothing to union")
    types: dict[str, DataType] = {}
    clash: set[str] = set()
    for f in frames:
        for field in f.schema.fields:
            key = field.name.lower()
            if key in types and types[key] != field.dataType:
                clash.add(key)
            types.setdefault(key, field.dataType)
    if clash:
        frames = [
            f.withColumns({c: F.col(c).cast(StringType()) for c in f.columns if c.lower() in clash})
            for f in frames
        ]
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def distinct_rows(df: DataFrame, drop: Sequence[str] = ()) -> DataFrame:
    """Whole-row distinct, nulls equal, after dropping helper columns such as ordinals.

    Planned as a partial (map-side) and a final hash aggregate, so repeated rows
    collapse before the shuffle.
    """
    return df.drop(*drop).distinct()


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the first in ``order``. Null keys are equal, so all rows with a
    null key collapse into one.

    ``order`` names columns that form a total order (ordinals assigned at the source).
    Planned as a grouped ``min`` over (order, row) structs: partial aggregation keeps one
    row per key and partition before the shuffle, so a key holding a large share of the
    rows never lands whole in one task.
    """
    if not keys:
        raise ValueError("keep_first needs at least one key column")
    missing = [k for k in list(keys) + list(order) if k not in df.columns]
    if missing:
        raise ValueError(f"columns {missing} are not in the frame")
    payload = [c for c in df.columns if c not in keys]
    best = F.min(F.struct(*[F.col(f"`{o}`").alias(f"_o{i}") for i, o in enumerate(order)],
                          F.struct(*[F.col(f"`{c}`") for c in payload]).alias("_row")))
    kept = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(best.alias("_first"))
    return kept.select(*[F.col(f"`{k}`") for k in keys], "_first._row.*").select(*[F.col(f"`{c}`") for c in df.columns])


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``big`` with a lookup table. The planner broadcasts the lookup only when its
    size estimate is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive
    execution re-checks the real size at run time; a larger lookup is shuffled instead.
    No broadcast is forced, so a lookup that grows is never shipped whole to every task."""
    return big.join(small, on, how)
