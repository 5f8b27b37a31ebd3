"""The member history as a table that grows by a part a day, and the versions it holds.

A day's exports are compared with fingerprints that are stored with every row, so a merge
neither rewrites nor fully reads what is there. Equal fingerprints are only a hint: the rows
behind them are compared in full.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import export_key_day
from tidewater.plans import archives
from tidewater.session import new_run_dir
from tidewater.sources import snapshots
from tidewater.sources.exports import MEMBERS, archive_table, table_records, table_rejects
from tidewater.streaming.ledger import BatchTable

PRINT = "_fingerprint"


def _fingerprint(columns: list[str]) -> Column:
    """Nulls do not change it, so rows keep theirs when a column is added to the table."""
    return F.xxhash64(*[F.col(f"`{c}`").cast("string") for c in sorted(columns)])


class GrowingHistory:
    """Rows of ``base``, never touched, and one part for each merged day below ``root``.

    A day counts from the moment its marker file is written, so readers see the table before
    or after a day and never between; a day that has its marker is not merged again.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame):
        self.spark, self.root, self.base = spark, root.rstrip("/"), base
        self.days = BatchTable(spark, f"{self.root}/days")

    def merged(self, day: dt.date) -> bool:
        return self.days.committed(day.toordinal()) is not None

    def added(self) -> DataFrame | None:
        """The rows that the merged days added, with ``added_on``."""
        parts = self.days.read(merge_columns=True)
        return None if parts is None else parts.drop(PRINT)

    def read(self) -> DataFrame:
        added = self.added()
        return self.base if added is None else self.base.unionByName(added.drop("added_on"), allowMissingColumns=True)

    def _base_prints(self) -> DataFrame:
        path = f"{self.root}/base_fingerprints"
        if not snapshots.exists(self.spark, f"{path}/_SUCCESS"):
            self.base.select(_fingerprint(self.base.columns).alias(PRINT)).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """The ``rows``, each with its fingerprint, that the table does not hold yet."""
        stored, prints = self.days.read(merge_columns=True), self._base_prints()
        if stored is not None:
            prints = prints.unionByName(stored.select(PRINT))
        known = prints.distinct().withColumn("_known", F.lit(True))
        rows = rows.join(known, PRINT, "left").checkpoint()
        suspects = rows.where("_known").drop("_known")
        table = self.read().withColumn(PRINT, _fingerprint(self.read().columns)).join(suspects.select(PRINT).distinct(), PRINT, "left_semi")
        held = suspects.columns
        for missing in set(held) - set(table.columns):
            table = table.withColumn(missing, F.lit(None).cast("string"))
        same = [suspects[f"`{c}`"].eqNullSafe(table[f"`{c}`"]) for c in held if c not in (PRINT, "added_on")]
        other = suspects.join(table, [suspects[PRINT] == table[PRINT], *same], "left_anti")
        return rows.where("_known is null").drop("_known").unionByName(other)

    def append(self, rows: DataFrame, days: list[dt.date]) -> None:
        """Add the distinct ``rows``, each under the first day that brings it (``added_on``),
        and mark the ``days`` as merged, one after the other."""
        rows = self.base.limit(0).unionByName(rows, allowMissingColumns=True)
        columns = [c for c in rows.columns if c != "added_on"]
        first = rows.groupBy(*[F.col(f"`{c}`") for c in columns]).agg(F.min("added_on").alias("added_on"))
        path = f"{self.root}/written/{new_run_dir(self.spark, 'x').rpartition('/')[2]}"
        self.unseen(first.withColumn(PRINT, _fingerprint(columns))).withColumn("day", F.col("added_on")).write.partitionBy("day").parquet(path)
        for day in sorted(days):
            part = f"{path}/day={day}"
            if snapshots.exists(self.spark, part):
                self.days.commit_written(day.toordinal(), part)
            else:
                self.days.commit(day.toordinal(), self.spark.createDataFrame([], "added_on date, " + PRINT + " long"))


def history_daily_append(
    spark: SparkSession, data_dir: str, start: dt.date = archives.START, end: dt.date = archives.END, root: str | None = None
) -> DataFrame:
    """Merge the member exports of each day into the history and return the rows they added,
    with the day that ``added_on`` names.

    Only added rows are written, below ``root``; the history itself stays as it is. Days that
    an earlier run merged are skipped. Several days that are due are read in one pass, and a
    row counts for the first day that has it. Objects, members and records that cannot be
    read are listed in ``{root}/rejects``.
    """
    root = root or new_run_dir(spark, "history_daily_append")
    base = archives.stored_history(spark, data_dir)
    table = GrowingHistory(spark, root, base)
    due = [day for day in archives.days_between(start, end) if not table.merged(day)]
    if due:
        listed = archives.listed_members(spark, data_dir, due[0], due[-1]).where(F.col("export_day").isin(due))
        columns = archives.header_order(listed)
        run = f"{root}/parsed/{due[0]}-{due[-1]}-{new_run_dir(spark, 'x').rpartition('/')[2]}"
        archive_table(listed, columns).write.parquet(run)
        parsed = spark.read.parquet(run)
        day = export_key_day(F.col("object_key"), [MEMBERS])[1].alias("added_on")
        table.append(table_records(parsed, columns, day), due)
        table_rejects(parsed).write.mode("append").parquet(f"{root}/rejects")
    return table.added().select(*base.columns, "added_on")


def member_version_timeline(spark: SparkSession, data_dir: str, tasks: int | None = None) -> DataFrame:
    """Every version of every member in the merged history, with its number, the visit of the
    next version, up to which it holds, and whether it is the current one.

    Versions are ordered by ``last_visit`` and then by their other columns, all as text, null
    lowest. The rows are sorted over all tasks at once, so a card that many members share is
    split among them; what a task needs of the others is one row per member and task.
    """
    merged = archives.merged_members(spark, data_dir).where(F.col("member_id").isNotNull())
    keys, columns = ["Country", "member_id"], merged.columns
    order = ["last_visit", *[c for c in columns if c not in [*keys, "last_visit"]]]
    tasks = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_run_dir(spark, "member_versions")
    merged.repartitionByRange(tasks, *keys, *order).withColumn("_slice", F.spark_partition_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    within = Window.partitionBy(*keys, "_slice").orderBy(*order)
    slices = rows.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct("last_visit")).alias("_first"))
    across = Window.partitionBy(*keys).orderBy("_slice")
    slices = slices.select(
        *keys, "_slice", F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("_first").over(across).alias("_next_slice"),
    )
    numbered = rows.withColumn("_at", F.row_number().over(within)).withColumn("_next", F.lead(F.struct("last_visit")).over(within))
    same = [numbered[k].eqNullSafe(slices[k]) for k in keys] + [numbered["_slice"] == slices["_slice"]]
    following = F.coalesce("_next", "_next_slice")
    return numbered.join(slices, same).select(
        *[numbered[c] for c in columns], (F.col("_before") + F.col("_at")).alias("version_no"),
        following["last_visit"].alias("valid_to"), following.isNull().alias("is_current"),
    )
