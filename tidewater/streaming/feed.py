"""Continuous de-duplication of the inventory feed, and its continuous warehouse load.

Responses arrive as a stream. Spark's keyed state holds the responses of each slice until its
page chain is complete, then releases its rows; see :mod:`tidewater.streaming.slices`. Released
rows are ordered by (arrival of the slice's last page, endpoint, chain position, record
position), and by country and day where slices tie. A batch appends its released rows without
looking at stored ones, and readers keep the first per transaction id, so the result does not
depend on batch boundaries. ``WarehouseStream`` inserts each batch's released rows into the
transaction table with the insert-ignore rule, one all-or-nothing commit per batch; it looks
back only at the ids that earlier batches released.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructField, StructType

from tidewater.operators.relational import join_small, keep_first
from tidewater.sources import feed as fd
from tidewater.sources.warehouse import TransactionTable
from tidewater.streaming.ledger import BatchTable
from tidewater.streaming.slices import follow_slices

ROW = ["InventTransId", "Voucher", "ItemId", "Qty", "TransDate", "Country", "FetchDate"]
ORDER = ["released_at", "endpoint", "page_no", "record_no", "position", "Country", "FetchDate"]

#: A slice that hears nothing for so long is given up; responses land up to two weeks late.
PATIENCE = dt.timedelta(days=15)


class FeedStream:
    def __init__(self, spark: SparkSession, root: str, accounts: DataFrame, patience: dt.timedelta = PATIENCE):
        self.spark, self.accounts, self.patience = spark, accounts, patience
        self.slices = BatchTable(spark, f"{root}/slices")

    def decided(self, source: DataFrame) -> DataFrame:
        """The records of every slice that becomes complete, and a row for each that fails."""
        slices = follow_slices(source, self.accounts, self.patience, with_bodies=True).where("outcome <> 'open'")
        pages = slices.select("*", F.posexplode_outer("bodies").alias("_page", "_body"))
        value = F.from_json("_body", StructType([StructField("value", ArrayType(fd.RECORD))]))["value"]
        records = pages.select("*", F.posexplode_outer(value).alias("_record", "rec"))
        records = records.where("outcome <> 'complete' or rec is not null")
        position = self.accounts.select("country", F.col("position").cast("int").alias("position"))
        return join_small(records, position, "country").select(
            "outcome", "stage", "status", "n_pages", "endpoint", "request_day", "position",
            *[F.col("rec")[c].alias(c) for c in fd.DEFAULT_FIELDS], F.col("country").alias("Country"),
            F.col("request_day").cast("timestamp_ntz").alias("FetchDate"), F.col("last_page_at").alias("released_at"),
            (F.col("_page") + 1).alias("page_no"), (F.col("_record") + 1).alias("record_no"),
        )

    def released(self, decided: DataFrame, batch_id: int) -> DataFrame:
        """Commit this batch's decided slices (once) and return their first row per id."""
        return self._first(self.spark.read.parquet(self.slices.commit_stateful(batch_id, decided)))

    @staticmethod
    def _first(stored: DataFrame) -> DataFrame:
        rows = stored.where("outcome = 'complete'").select(*dict.fromkeys([*ROW, *ORDER]))
        return keep_first(rows, ["InventTransId"], ORDER)

    def earlier(self, batch_id: int) -> DataFrame | None:
        """Ids that earlier batches released."""
        stored = self.slices.read(before=batch_id)
        return None if stored is None else stored.where("outcome = 'complete'").select("InventTransId")

    def process(self, decided: DataFrame, batch_id: int) -> None:
        self.released(decided, batch_id)

    def read(self) -> DataFrame:
        """The first row per transaction id over every released slice so far."""
        stored = self.slices.read()
        if stored is None:
            return self.spark.createDataFrame(
                [], "InventTransId STRING, Voucher STRING, ItemId STRING, Qty DOUBLE, TransDate STRING, "
                "Country STRING, FetchDate TIMESTAMP_NTZ",
            )
        return self._first(stored).select(*ROW)

    def rejects(self) -> DataFrame | None:
        """The slices that failed, and those given up as ``timed_out``, with the failing step
        and its status and the good pages before it."""
        stored = self.slices.read()
        if stored is None:
            return None
        return stored.where("outcome <> 'complete'").select(
            "endpoint", F.col("Country").alias("country"), "request_day", "outcome", "stage", "status", F.col("n_pages").alias("pages_before")
        )

    def start_query(self, source: DataFrame, checkpoint: str, available_now: bool = True, process=None) -> StreamingQuery:
        writer = self.decided(source).writeStream.outputMode("update").foreachBatch(process or self.process)
        writer = writer.option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()


class WarehouseStream:
    """Insert the rows each feed batch releases into the transaction table; a replayed
    batch finds its commit and inserts nothing twice."""

    def __init__(self, feed: FeedStream, table: TransactionTable):
        self.feed = feed
        self.table = table

    def process(self, decided: DataFrame, batch_id: int) -> None:
        rows = self.feed.released(decided, batch_id)
        earlier = self.feed.earlier(batch_id)
        if earlier is not None:
            seen = earlier.select(F.col("InventTransId").alias("_seen")).distinct()
            rows = rows.join(seen, rows["InventTransId"].eqNullSafe(seen["_seen"]), "left_anti")
        self.table.insert_ignore(rows, ORDER, batch_id=batch_id)

    def start_query(self, source: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return self.feed.start_query(source, checkpoint, available_now, self.process)
