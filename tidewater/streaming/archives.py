"""Continuous members-data merge: export objects are merged as they land.

The source is any streaming DataFrame of export objects (the object-store listing with
contents, e.g. a file stream over landed listing records). Each micro-batch selects the
members-data objects whose key day lies in the range, however late they land, parses them
on the executors and appends their distinct rows, with all columns that they have. Stored
rows are not read again: readers take the distinct union of the history and all parts, so
the table does not depend on batch boundaries. What cannot be read goes to a quarantine
table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.relational import distinct_rows, union_drifting
from tidewater.plans.archives import header_order
from tidewater.sources.exports import MEMBERS, archive_table, list_exports, table_records, table_rejects
from tidewater.streaming.ledger import BatchTable


class ArchiveStream:
    """The merged members-data table fed by a stream of export objects; ``history`` is the
    starting state and ``bucket_map`` the configured buckets."""

    def __init__(self, spark: SparkSession, root: str, history: DataFrame, bucket_map: DataFrame,
                 start: dt.date, end: dt.date):
        self.history = history
        self.bucket_map = bucket_map
        self.start, self.end = start, end
        self.rows = BatchTable(spark, f"{root}/rows")
        self.rejects = BatchTable(spark, f"{root}/rejects")

    def read(self) -> DataFrame:
        """The merged table as it stands after the last committed batch."""
        return distinct_rows(union_drifting([self.history, self.rows.read(merge_columns=True)]))

    def quarantine(self) -> DataFrame | None:
        return self.rejects.read()

    def process(self, objects: DataFrame, batch_id: int) -> None:
        listed = list_exports(objects, self.bucket_map, [MEMBERS], self.start, self.end, True).cache()
        columns = header_order(listed)
        parsed = archive_table(listed, columns).cache()
        self.rejects.commit(batch_id, table_rejects(parsed))
        self.rows.commit(batch_id, distinct_rows(table_records(parsed, columns)))
        parsed.unpersist()
        listed.unpersist()

    def start_query(self, source: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()
