"""Warehouse jobs: insert-ignore loads of the de-duplicated feed, their conflicts and
audit, and catalog and SQL access to the warehouse tables."""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import iso_instant
from tidewater.operators.insert_ignore import kept_rows, new_rows_single_key
from tidewater.plans import blocks, feed
from tidewater.session import new_run_dir
from tidewater.sources import snapshots
from tidewater.sources.feed import fetch_rows, page_places, records
from tidewater.sources.tables import read_table
from tidewater.sources.warehouse import LoadRejected, TransactionTable, WarehouseTable, run_query

BATCH_ROW = feed.ROW + ["seq"]

# Example statement for the SQL scan: rows, null ids and last load per country, with
# the number of relations in the public schema.
DEFAULT_SQL = """
SELECT Country, COUNT(*) AS n_rows, COUNT(*) - COUNT(InventTransId) AS n_null_ids,
       MAX(LoadedAt) AS last_loaded,
       (SELECT COUNT(*) FROM db_catalog WHERE table_schema = 'public') AS public_relations
FROM loaded_transactions
GROUP BY Country
"""


def _target(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loaded_transactions")


def _range_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The de-duplicated range fetch with its arrival ordinals (the load's batch)."""
    return feed._first_per_id(feed.fetch(spark, data_dir))


def new_rows_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rows an insert-ignore keeps under the transaction-id key alone."""
    rows = feed.batch(spark, data_dir).select(*BATCH_ROW)
    return new_rows_single_key(rows, _target(spark, data_dir), "InventTransId", ["seq"])


def multi_key_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rows an insert-ignore keeps when Voucher and InventTransId are both unique."""
    rows = feed.batch(spark, data_dir).select(*BATCH_ROW)
    return kept_rows(rows, _target(spark, data_dir), ["Voucher", "InventTransId"], ["seq"])


def _table(spark: SparkSession, data_dir: str, root: str | None) -> TransactionTable:
    base = f"{data_dir.rstrip('/')}/loaded_transactions.parquet"
    return TransactionTable(spark, base, root or new_run_dir(spark, "warehouse"))


def insert_ignore(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Load the full batch into the transaction table, skipping key clashes; returns the
    table after the load (existing rows unchanged, kept rows added)."""
    table = _table(spark, data_dir, table_root)
    rows = feed.batch(spark, data_dir).select(*BATCH_ROW)
    table.insert_ignore(rows, ["seq"])
    return table.read()


def feed_to_warehouse(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Load the de-duplicated range fetch into the transaction table, skipping rows that
    clash on either unique key; returns the inserted rows."""
    table = _table(spark, data_dir, table_root)
    batch = _range_batch(spark, data_dir)
    inserted = table.insert_ignore(batch, feed.ORDER)
    return inserted


def warehouse_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each de-duplicated feed row the load skips, with the first reason that holds and
    the clashing target row's load time."""
    batch = _range_batch(spark, data_dir).checkpoint()
    target = _target(spark, data_dir)
    kept = kept_rows(batch, target, ["Voucher", "InventTransId"], feed.ORDER)
    order = F.struct(*feed.ORDER)
    skipped = batch.join(kept.select(*feed.ORDER), feed.ORDER, "left_anti").withColumn("_o", order)
    by_v = target.select(F.col("Voucher").alias("_tv"), F.col("LoadedAt").alias("_v_at"))
    by_i = target.where(F.col("InventTransId").isNotNull()).select(
        F.col("InventTransId").alias("_ti"), F.col("LoadedAt").alias("_i_at")
    )
    kept_v = kept.groupBy(F.col("Voucher").alias("_kv")).agg(F.min(order).alias("_kv_o"))
    s = (
        skipped.join(by_v, skipped["Voucher"] == by_v["_tv"], "left")
        .join(by_i, skipped["InventTransId"] == by_i["_ti"], "left")
        .join(kept_v, skipped["Voucher"] == kept_v["_kv"], "left")
    )
    reason = (
        F.when(F.col("_tv").isNotNull(), F.lit("voucher_in_target"))
        .when(F.col("_ti").isNotNull(), F.lit("id_in_target"))
        .when(F.col("_kv_o") < F.col("_o"), F.lit("voucher_in_batch"))
        .otherwise(F.lit("id_in_batch"))
    )
    at = F.when(F.col("_tv").isNotNull(), F.col("_v_at")).when(F.col("_ti").isNotNull(), F.col("_i_at"))
    return s.select(
        "InventTransId", "Voucher", "Country", "FetchDate",
        reason.alias("reason"), at.cast("timestamp_ntz").alias("target_loaded_at"),
    )


def load_audit(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """One audit row for a range fetch and load: slices, failures, records, batch size,
    rows inserted and skipped, and the target's size before and after."""
    log = feed.feed_log(spark, data_dir, feed.START, feed.END)
    pages, slices = feed.chain_tables(log)
    status = slices.groupBy().agg(
        F.count(F.lit(1)).alias("n_slices"), F.count_if(~F.col("slice_ok")).alias("n_failed")
    ).first()
    n_records = page_places(pages, slices).where("slice_ok").agg(F.sum("n_records")).first()[0] or 0
    batch = feed._first_per_id(fetch_rows(records(log, pages, slices))).checkpoint()
    n_batch = batch.count()
    table = _table(spark, data_dir, table_root)
    before = table.read().count()
    inserted = table.insert_ignore(batch, feed.ORDER).count()
    row = (status["n_slices"], status["n_failed"], n_records, n_batch, inserted, n_batch - inserted, before, before + inserted)
    schema = ", ".join(
        f"{c} bigint"
        for c in ("n_slices", "n_failed", "n_records", "n_batch", "n_inserted", "n_skipped", "n_target_before", "n_target_after")
    )
    return spark.createDataFrame([tuple(int(v) for v in row)], schema)


def catalog_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every schema of the warehouse as stored, system and empty ones included, sorted."""
    return read_table(spark, data_dir, "db_schemas").select("schema_name").orderBy("schema_name")


def catalog_tables(spark: SparkSession, data_dir: str, schema: str = "public") -> DataFrame:
    """Tables, views, foreign and temporary tables of one schema (exact, case-sensitive)."""
    cat = read_table(spark, data_dir, "db_catalog")
    return cat.where(F.col("table_schema") == F.lit(schema)).select("table_name", "table_type")


def sql_query_scan(spark: SparkSession, data_dir: str, sql_text: str = DEFAULT_SQL) -> DataFrame:
    """Run SQL text over the warehouse tables (transactions and catalog)."""
    tables = {
        "loaded_transactions": _target(spark, data_dir),
        "db_catalog": read_table(spark, data_dir, "db_catalog"),
        "db_schemas": read_table(spark, data_dir, "db_schemas"),
    }
    return run_query(spark, sql_text, tables)


CHECK_COLUMNS = ("store", "business_date", "guestcheckid", "net", "tax", "covers", "closed_at")


def pos_checks_to_warehouse(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Load the guest checks of the split drop files into the warehouse's check summary;
    returns the inserted rows.

    Values go to the columns of the same name, as text. A check that is already there is
    skipped, so copies of a file add nothing. Rows without a check id are not loaded but
    listed in ``rejects`` below ``table_root``.
    """
    root = table_root or new_run_dir(spark, "check_summary")
    table = WarehouseTable(spark, root, ", ".join(f"{c} STRING" for c in CHECK_COLUMNS), ["guestcheckid"], ["guestcheckid"])
    checks = blocks.split_rows(blocks.pos_lines(spark, data_dir)).where(F.col("tag") == "SUM")
    rows = checks.select("file_name", "line_no", *[F.try_element_at("fields", F.lit(c)).alias(c) for c in CHECK_COLUMNS])
    has_id = F.coalesce(F.col("guestcheckid").rlike(r"\S"), F.lit(False))
    rows.where(~has_id).write.parquet(f"{root}/rejects/{uuid.uuid4().hex}")
    return table.insert_ignore(rows.where(has_id), ["file_name", "line_no"])


def stale_warehouse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse transactions whose values differ from what the feed now sends for the same
    transaction id, with the names of the differing columns and the feed's values."""
    compared = ["Voucher", "ItemId", "Qty", "TransDate", "Country"]
    sent = feed.feed_range(spark, data_dir).where(F.col("InventTransId").isNotNull())
    sent = sent.withColumn("TransDate", iso_instant(F.col("TransDate")))
    sent = sent.select("InventTransId", *[F.col(c).alias(f"feed_{c}") for c in compared])
    stored = _target(spark, data_dir)
    stored = stored.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("TransDate", "LoadedAt")})
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"feed_{c}")), F.lit(c)) for c in compared]
    return (
        stored.join(sent, "InventTransId")
        .withColumn("changed", F.array_compact(F.array(*differs)))
        .where(F.size("changed") > 0)
        .select("Voucher", "InventTransId", "LoadedAt", "changed", *[f"feed_{c}" for c in compared])
    )


def warehouse_refresh(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Bring the transaction table up to date with the range fetch and return it, with what was
    done to each row in ``action``: ``updated``, ``inserted`` or ``unchanged``.

    A row whose transaction id the feed sends with other values takes them over, but keeps its
    voucher. New rows are added as :func:`feed_to_warehouse` would. The whole table is written
    as a new snapshot below ``table_root`` and counts once it is published, so a stop leaves the
    one before; the next run starts from it. Failed slices are listed in ``failed_slices``. A
    batch row without a voucher rejects the refresh.
    """
    root = table_root or new_run_dir(spark, "warehouse_refresh")
    run = f"{root}/failed_slices/{uuid.uuid4().hex}"
    batch = feed._first_per_id(feed.fetch(spark, data_dir, rejects_path=run)).checkpoint()
    if not batch.where(F.col("Voucher").isNull()).isEmpty():
        raise LoadRejected("batch has a null Voucher; nothing refreshed")
    current = snapshots.read_current(spark, root)
    target = _target(spark, data_dir) if current is None else current.drop("action")
    times = ("TransDate", "FetchDate", "LoadedAt")
    target = target.withColumns({c: F.col(c).cast("timestamp_ntz") for c in times})
    now = F.localtimestamp()
    batch = batch.withColumns({"TransDate": iso_instant(F.col("TransDate")), "LoadedAt": now})

    compared = ["ItemId", "Qty", "TransDate", "Country"]
    taken = [*compared, "FetchDate", "LoadedAt"]
    sent = batch.where(F.col("InventTransId").isNotNull()).select("InventTransId", F.struct(*taken).alias("sent"))
    differs = [~F.col(c).eqNullSafe(F.col("sent")[c]) for c in compared]
    stale = F.col("sent").isNotNull() & functools.reduce(Column.__or__, differs)
    kept = target.join(sent, "InventTransId", "left").withColumn("stale", stale).select(
        *[F.when(F.col("stale"), F.col("sent")[c]).otherwise(F.col(c)).alias(c) if c in taken else F.col(c) for c in target.columns],
        F.when(F.col("stale"), "updated").otherwise("unchanged").alias("action"),
    )
    new = kept_rows(batch, target, ["Voucher", "InventTransId"], feed.ORDER).select(*target.columns, F.lit("inserted").alias("action"))
    path = snapshots.write_snapshot(kept.unionByName(new), root)
    snapshots.publish(spark, root, path)
    return spark.read.parquet(path)
