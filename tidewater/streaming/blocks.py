"""Continuous tag split of point-of-sale drop files as they arrive in the folder.

Each micro-batch selects the dated drop files, quarantines unreadable ones and appends
the tagged lines of the rest. A tag's header is the first line of that tag in arrival
order (mtime, file_name, line_no); once chosen it is kept in a small state table and
never changes. The per-tag rows are formed when the table is read, from the stored lines
and the chosen headers, so the result does not depend on batch boundaries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions import split_fields
from tidewater.plans.blocks import TAGS, column_names, split_rows, tag_profile
from tidewater.sources import drops
from tidewater.streaming.ledger import BatchTable, StateTable

_HEADER_STATE = "tag STRING, header ARRAY<STRING>, first_at STRUCT<file_name: STRING, line_no: INT>"


class BlockStream:
    def __init__(self, spark: SparkSession, root: str, folder: str | None, prefix: str,
                 start: dt.date, end: dt.date, tags: Sequence[str] = TAGS):
        self.spark = spark
        self.folder, self.prefix, self.start, self.end = folder, prefix, start, end
        self.tags = list(tags)
        self.lines = BatchTable(spark, f"{root}/lines")
        self.rejects = BatchTable(spark, f"{root}/rejects")
        self.headers = StateTable(spark, f"{root}/headers")
        self._last = -1

    def process(self, files: DataFrame, batch_id: int) -> None:
        picked = drops.select_files(files, self.folder, self.prefix, self.start, self.end).cache()
        try:
            self.rejects.commit(batch_id, drops.rejects(picked))
            lines = drops.tagged_lines(picked, extra=("mtime",)).withColumn("fields", split_fields(F.col("line")))
            lines = lines.where(F.col("datablock").isin(*self.tags)).cache()
            known = self.headers.read_before(batch_id, _HEADER_STATE)
            firsts = tag_profile(lines, self.tags, order=("mtime", "file_name"))
            firsts = firsts.select("tag", F.col("first_record").alias("header"), "first_at")
            fresh = firsts.join(known.select("tag"), "tag", "left_anti")
            self.lines.commit(batch_id, lines.drop("mtime"))
            self.headers.write_after(batch_id, known.unionByName(fresh))
            lines.unpersist()
        finally:
            picked.unpersist()

    def read(self) -> DataFrame:
        """One row per data line so far: tag, file, line number and column -> value."""
        lines = self.lines.read()
        last = max([int(n) for n in _names(self.spark, self.headers.root)] or [0]) + 1
        heads = self.headers.read_before(last, _HEADER_STATE)
        if lines is None:
            return self.spark.createDataFrame([], "tag STRING, file_name STRING, line_no INT, fields MAP<STRING,STRING>")
        widths = lines.groupBy(F.col("datablock").alias("tag")).agg(F.max(F.size("fields")).alias("w"))
        width = F.greatest(F.col("w"), F.size("header"))
        table = heads.join(widths, "tag").select(
            "tag", "header", "first_at", width.alias("table_width"),
            column_names(F.col("header"), width).alias("names"),
        )
        return split_rows(lines, self.tags, table)

    def start_query(self, source: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()


def _names(spark: SparkSession, root: str) -> list[str]:
    from tidewater.sources import snapshots

    return [n for n in snapshots.list_names(spark, f"{root}/_versions") if n.isdigit()]
