"""The warehouse as Spark tables: catalog listings, SQL over its tables, and insert-ignore
loads into Parquet tables with unique keys, all or nothing.

A table is its base Parquet data, if any, plus the parts appended by loads. A load writes
its rows in full to a new part folder and then creates the next numbered version file
naming every part; creating a file that must not exist yet is the commit, so a reader sees
the table before or after the load, never half of it, and a failed load adds nothing.
Existing rows are never rewritten.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions import iso_instant
from tidewater.operators.insert_ignore import kept_rows, new_rows_single_key
from tidewater.sources import snapshots


class LoadRejected(ValueError):
    """A load that would break a not-null constraint; nothing was inserted."""


class WarehouseTable:
    """A Parquet table with unique keys: ``base_path``, if given, plus parts below ``root``.

    ``schema`` has its columns as a DDL string, ``keys`` the columns that are each unique
    (nulls never clash) and ``not_null`` those that a load must fill. ``loaded_at`` names
    a column that takes the time of the load.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: Sequence[str], not_null: Sequence[str] = (),
                 base_path: str | None = None, loaded_at: str | None = None):
        self.spark, self.root, self.base_path = spark, root.rstrip("/"), base_path
        self.schema = StructType.fromDDL(schema)
        self.keys, self.not_null, self.loaded_at = list(keys), list(not_null), loaded_at

    def _state(self) -> tuple[int, dict]:
        cur = snapshots.current_version(self.spark, self.root)
        if cur is None:
            return 0, {"parts": [], "batches": []}
        return cur[0], json.loads(cur[1])

    def _typed(self, df: DataFrame) -> DataFrame:
        """``df`` with the table's columns, matched by name: others are left out, missing
        ones null. Text becomes a timestamp when it is an ISO instant."""
        types = dict(df.dtypes)

        def value(name: str, kind) -> Column:
            if name not in types:
                return F.lit(None).cast(kind)
            instant = types[name] == "string" and kind.typeName() == "timestamp_ntz"
            return iso_instant(F.col(name)) if instant else F.col(name).cast(kind)

        return df.select(*[value(f.name, f.dataType).alias(f.name) for f in self.schema])

    def _parts(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        parts = self._state()[1]["parts"]
        loaded = self._parts(parts) if parts else self.spark.createDataFrame([], self.schema)
        if self.base_path is None:
            return loaded
        base = self._typed(self.spark.read.parquet(self.base_path))
        return base.unionByName(loaded) if parts else base

    def insert_ignore(self, batch: DataFrame, order: Sequence[str], batch_id: int | None = None) -> DataFrame:
        """Insert the batch rows that clash with no target row and no earlier kept row on
        any unique key, matched by column name; returns the inserted rows.

        A batch row with a null in a not-null column rejects the whole load. The rows
        are written first and committed by one version file, so the load is all or
        nothing and never updates existing rows. A load tagged with ``batch_id`` that
        already committed inserts nothing again and returns the rows it inserted then.
        """
        version, state = self._state()
        if batch_id is not None and batch_id in state["batches"]:
            return self._parts([state["parts"][state["batches"].index(batch_id)]])
        batch = batch.checkpoint()
        for c in self.not_null:
            if not batch.where(F.col(c).isNull()).isEmpty():
                raise LoadRejected(f"batch has a null {c}; nothing inserted")
        if len(self.keys) == 1:
            rows = new_rows_single_key(batch, self.read(), self.keys[0], order)
        else:
            rows = kept_rows(batch, self.read(), self.keys, order)
        if self.loaded_at:
            rows = rows.withColumn(self.loaded_at, F.localtimestamp())
        part = f"{self.root}/parts/{uuid.uuid4().hex}"
        self._typed(rows).write.mode("errorifexists").parquet(part)
        new_state = {"parts": state["parts"] + [part], "batches": state["batches"] + [batch_id]}
        if not snapshots.write_text(self.spark, f"{self.root}/_versions/{version + 1:09d}", json.dumps(new_state)):
            raise RuntimeError("another load committed first; nothing inserted")
        return self._parts([part])


class TransactionTable(WarehouseTable):
    """The inventory transactions: ``base_path`` plus parts appended below ``root``."""

    def __init__(self, spark: SparkSession, base_path: str, root: str):
        schema = (
            "Voucher STRING, InventTransId STRING, ItemId STRING, Qty DOUBLE, TransDate TIMESTAMP_NTZ, "
            "Country STRING, FetchDate TIMESTAMP_NTZ, LoadedAt TIMESTAMP_NTZ"
        )
        super().__init__(spark, root, schema, ["Voucher", "InventTransId"], ["Voucher"], base_path, "LoadedAt")


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose the warehouse tables to SQL under their names (session-scoped views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_query(spark: SparkSession, sql_text: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run caller-supplied SQL over the warehouse tables; the result keeps the column
    names the statement gives."""
    register_views(spark, tables)
    return spark.sql(sql_text)
