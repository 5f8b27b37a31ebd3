"""Type inference for text columns, as one distributed aggregation.

For every column the narrowest type that every non-null value converts to is chosen, in
the order integer, long, double, date, timestamp, boolean, then text, the same ladder a
CSV reader's schema inference climbs. One pass counts, per column and candidate type,
the values that fail to convert; only those counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CANDIDATES = ["int", "bigint", "double", "date", "timestamp", "boolean"]


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """The inferred type name of each text column (``string`` when nothing narrower fits,
    or when the column holds no value at all)."""
    aggs = []
    for c in columns:
        v = F.col(f"`{c}`")
        aggs.append(F.count(v).alias(f"{c}\0n"))
        for t in CANDIDATES:
            aggs.append(F.count_if(v.isNotNull() & v.try_cast(t).isNull()).alias(f"{c}\0{t}"))
    if not aggs:
        return {}
    row = df.agg(*aggs).first().asDict()
    out = {}
    for c in columns:
        if not row[f"{c}\0n"]:
            out[c] = "string"
            continue
        out[c] = next((t for t in CANDIDATES if row[f"{c}\0{t}"] == 0), "string")
    return out
