"""Member export jobs: list, unzip, clean and merge daily exports into Parquet history.

The merge reads every export object of the configured buckets whose key names a day of
the range, parses the CSV members on the executors, turns missing-value tokens into
nulls, stamps the bucket's country, aligns columns by name with the history snapshot and
keeps each distinct row once. The result is written as a new snapshot; the history it
read is never overwritten.
"""

from __future__ import annotations

import datetime as dt
import functools
import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import date_series, map_na_to_null, plain_number
from tidewater.operators.relational import distinct_rows, union_drifting
from tidewater.plans.resumable import RunStopped, WaveRun
from tidewater.session import new_run_dir, work_root
from tidewater.sources import snapshots
from tidewater.sources.exports import (
    DATASETS,
    MEMBERS,
    VOUCHERS,
    archive_members,
    archive_records,
    archive_table,
    list_exports,
    read_history,
    table_records,
    table_rejects,
)
from tidewater.sources.tables import read_table

# The activity span of the workload: every day of January and February 2024.
START = dt.date(2024, 1, 1)
END = dt.date(2024, 2, 29)

# The stored history of members-data rows, a table of the data folder.
MEMBER_HISTORY = "member_history.parquet"
HISTORY_SCHEMA = (
    "member_id STRING, display_name STRING, tier STRING, points STRING, joined_on STRING, last_visit STRING, "
    "home_store STRING, email STRING, phone STRING, opt_in STRING, note STRING, Country INT, city STRING"
)


def _listing(spark: SparkSession, data_dir: str, datasets, start, end, with_body=False) -> DataFrame:
    exports, buckets = read_table(spark, data_dir, "member_exports"), read_table(spark, data_dir, "bucket_map")
    return list_exports(exports, buckets, datasets, start, end, with_body)


def _history(spark: SparkSession, data_dir: str, path: str | None) -> DataFrame | None:
    """The history at ``path``; a plain name is a table of the data folder."""
    return read_history(spark, path if not path or "/" in path else f"{data_dir.rstrip('/')}/{path}")


def stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored member history; without one, an empty table with its columns."""
    found = _history(spark, data_dir, MEMBER_HISTORY)
    return spark.createDataFrame([], HISTORY_SCHEMA) if found is None else found


def listed_members(spark: SparkSession, data_dir: str, start: dt.date, end: dt.date) -> DataFrame:
    """The members-data exports of a day range, with their contents."""
    return _listing(spark, data_dir, [MEMBERS], start, end, with_body=True)


def export_listing(spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Every export object of the configured buckets for both datasets and every day of
    the range, with the day from its key and the bucket's country. No cap per day."""
    return _listing(spark, data_dir, DATASETS, start, end).select(
        "bucket", "object_key", "dataset", "export_day", "country", "size"
    )


def zip_member_listing(spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Every member of every listed archive that opens, with its uncompressed size and
    whether the merge reads it (name ends in '.csv', case-sensitive)."""
    members = archive_members(_listing(spark, data_dir, DATASETS, start, end, with_body=True), "names")
    return members.where(F.col("member").isNotNull()).select("bucket", "object_key", "member", "bytes", "is_csv")


def zip_csv_scan(spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Every CSV data record of the listed archives as header-name -> raw text pairs."""
    recs = archive_records(_listing(spark, data_dir, DATASETS, start, end, with_body=True))
    return recs.select("bucket", "object_key", "member", "record_no", "fields")


def na_to_null_scan(spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """The raw CSV records with every missing-value token turned into null."""
    return zip_csv_scan(spark, data_dir, start, end).withColumn("fields", map_na_to_null(F.col("fields")))


def archive_rejects(spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Quarantine list: objects that do not open as ZIP archives (member null) and CSV
    members that cannot be read: no header, not UTF-8, broken CSV or damaged. Members are
    read to their end, since a fault may come late."""
    members = archive_members(_listing(spark, data_dir, DATASETS, start, end, with_body=True))
    return members.where(
        (F.col("status") == "not_zip") | (F.col("is_csv") & (F.col("status") != "ok"))
    ).select("bucket", "object_key", "member", F.col("status").alias("reason"))


def header_order(listed: DataFrame) -> list[str]:
    """Distinct header names of the CSV members in order of first appearance, with
    ``Country`` placed right after the names of the first member read (where the stamp is
    added to each frame).

    Aggregated on the executors to one row per name; only names reach the driver.
    """
    members = archive_members(listed, "headers")
    first = F.struct("export_day", "bucket", "object_key", "member", "pos")
    names = (
        members.where(F.col("header").isNotNull())
        .select("export_day", "bucket", "object_key", "member", F.posexplode("header").alias("pos", "name"))
        .groupBy("name")
        .agg(F.min(first).alias("first"))
    )
    rows = sorted(names.collect(), key=lambda r: tuple(r["first"]))
    if not rows:
        return ["Country"]
    lead = tuple(rows[0]["first"])[:4]
    head = [r["name"] for r in rows if tuple(r["first"])[:4] == lead]
    rest = [r["name"] for r in rows if tuple(r["first"])[:4] != lead]
    return [n for n in head if n != "Country"] + ["Country"] + [n for n in rest if n != "Country"]


def merged_members(
    spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END, history: str | None = MEMBER_HISTORY
) -> DataFrame:
    """History and new members-data rows aligned by name, each distinct row once. Nothing
    is written, which is what summaries of the merge need."""
    listed = _listing(spark, data_dir, [MEMBERS], start, end, with_body=True)
    columns = header_order(listed)
    new = table_records(archive_table(listed, columns), columns)
    return distinct_rows(union_drifting([_history(spark, data_dir, history), new]))


def _write_merge(
    spark: SparkSession, data_dir: str, dataset: str, history: DataFrame | None, start: dt.date, end: dt.date, root: str
) -> str:
    """Merge one dataset's exports into ``history`` and write a new snapshot below ``root``;
    returns its path.

    Each archive is unpacked once for its records: they are written as parsed, and the
    snapshot and the list of rejects come from there. The rejects lie in
    ``{root}/rejects/`` under the snapshot's name.
    """
    listed = _listing(spark, data_dir, [dataset], start, end, with_body=True)
    columns = header_order(listed)
    parsed_path = f"{new_run_dir(spark, 'parsed_exports')}"
    archive_table(listed, columns).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    merged = distinct_rows(union_drifting([history, table_records(parsed, columns)]))
    path = snapshots.write_snapshot(merged, root)
    table_rejects(parsed).write.parquet(f"{root}/rejects/{path.rpartition('/')[2]}")
    return path


def archive_ingest(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = START,
    end: dt.date = END,
    history: str | None = MEMBER_HISTORY,
    root: str | None = None,
) -> DataFrame:
    """Merge every members-data export of the range into the member history.

    ``history`` is a path or a table of the data folder; with None, or where it does not
    exist, the merge runs on new rows alone. The merged table is written as a new Parquet
    snapshot below ``root`` (by default, below the session's checkpoint folder) and
    returned from there, so the history being read is never touched. Objects, members and
    records that cannot be read are listed in ``{root}/rejects``.
    """
    root = root or f"{work_root(spark)}/archives/{MEMBERS}"
    return spark.read.parquet(_write_merge(spark, data_dir, MEMBERS, _history(spark, data_dir, history), start, end, root))


def voucher_ingest(
    spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END, root: str | None = None
) -> DataFrame:
    """Merge every member-vouchers export of the range into one distinct table (no history),
    written and with its rejects as in :func:`archive_ingest`."""
    root = root or f"{work_root(spark)}/archives/{VOUCHERS}"
    return spark.read.parquet(_write_merge(spark, data_dir, VOUCHERS, None, start, end, root))


def history_scan(spark: SparkSession, data_dir: str, history: str | None = MEMBER_HISTORY) -> DataFrame:
    """The members-data history as stored; no rows where it is missing or None is given."""
    found = _history(spark, data_dir, history)
    return spark.createDataFrame([], HISTORY_SCHEMA) if found is None else found


def members_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged member rows per country and tier (tiers compared exactly, null its own group)."""
    merged = merged_members(spark, data_dir)
    return merged.groupBy("Country", "tier").agg(F.count(F.lit(1)).alias("n_rows"))


def merged_member_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each member per country in the merged history."""
    merged = merged_members(spark, data_dir)
    return merged.groupBy("Country", "member_id").agg(F.count(F.lit(1)).alias("versions"))


# The loyalty tier ladder, lowest first, as the exports write the tiers in lower case.
TIER_LADDER = ("basic", "silver", "gold", "platinum")


def member_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose tier changed between versions in the merged history.

    Tiers compare case- and space-insensitively; versions without a member id or a tier
    are left out. Versions are ordered by ``last_visit`` (a version whose visit time is
    missing or unreadable comes after the dated ones in ``first_tier`` and before them in
    ``last_tier``; equal times are broken by tier text). ``direction`` compares the first
    and last tier on the ladder: ``up``, ``down`` or ``back`` (left and returned), null when
    either tier is off the ladder.

    One aggregation per member, combined map-side before the shuffle, so a member with a
    very large share of the history (a shared card) reaches the reducer as a few rows.
    """
    merged = merged_members(spark, data_dir)
    tier = F.lower(F.trim("tier"))
    visit = F.try_to_timestamp(F.col("last_visit"))
    versions = merged.where(F.col("member_id").isNotNull() & tier.isNotNull() & (tier != "")).select(
        "Country", "member_id", tier.alias("tier"), visit.alias("visit")
    )
    per_member = versions.groupBy("Country", "member_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("tier").alias("_lo"),
        F.max("tier").alias("_hi"),
        F.min(F.struct(F.col("visit").isNull(), "visit", "tier")).alias("_first"),
        F.max(F.struct(F.col("visit").isNotNull(), "visit", "tier")).alias("_last"),
    )
    ranks = F.create_map(*[F.lit(x) for i, t in enumerate(TIER_LADDER) for x in (t, i + 1)])
    first_rank = F.element_at(ranks, F.col("first_tier"))
    last_rank = F.element_at(ranks, F.col("last_tier"))
    return (
        per_member.where(F.col("_lo") != F.col("_hi"))
        .select(
            "Country",
            "member_id",
            "n_versions",
            F.col("_first.tier").alias("first_tier"),
            F.col("_last.tier").alias("last_tier"),
            F.col("_first.visit").alias("first_visit"),
            F.col("_last.visit").alias("last_visit"),
        )
        .withColumn(
            "direction",
            F.when(last_rank > first_rank, "up")
            .when(last_rank < first_rank, "down")
            .when(last_rank == first_rank, "back"),
        )
    )


def distinct_member_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null member ids per country.

    A relative standard deviation of 0.5% keeps estimates well inside 2% of the exact
    count, with a fixed sketch size per country whatever the data volume. Repeated rows
    don't change it, so the rows are not de-duplicated first.
    """
    columns = ["Country", "member_id"]
    listed = _listing(spark, data_dir, [MEMBERS], START, END, with_body=True)
    new = table_records(archive_table(listed, columns), columns)
    history = _history(spark, data_dir, MEMBER_HISTORY)
    rows = union_drifting([history.select(*columns) if history is not None else None, new])
    return rows.groupBy("Country").agg(
        F.approx_count_distinct("member_id", rsd=0.005).cast("double").alias("est_members")
    )


def member_schema_drift(spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """When each export header name appears, per dataset: first and last day, members and
    distinct positions."""
    members = archive_members(_listing(spark, data_dir, DATASETS, start, end, with_body=True), "headers")
    names = members.where(F.col("is_csv") & F.col("header").isNotNull()).select(
        "dataset", "export_day", "bucket", "object_key", "member",
        F.posexplode("header").alias("pos", "column_name"),
    )
    return names.groupBy("dataset", "column_name").agg(
        F.min("export_day").alias("first_day"),
        F.max("export_day").alias("last_day"),
        F.count_distinct("bucket", "object_key", "member").alias("n_members"),
        F.count_distinct("pos").alias("n_positions"),
    )


def _grid(bucket_map: DataFrame, datasets, start: dt.date, end: dt.date) -> DataFrame:
    """Bucket x dataset x day units of a run: each bucket generates its own (no join)."""
    return bucket_map.select(
        "bucket",
        F.explode(F.array(*[F.lit(d) for d in datasets])).alias("dataset"),
        F.explode(date_series(start, end)).alias("export_day"),
    )


def ingest_counts(spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Audit of an export run per bucket, dataset and day: objects listed, CSV members of
    the objects that open, and their data records; days without objects give zeros."""
    buckets = read_table(spark, data_dir, "bucket_map")
    listed = list_exports(read_table(spark, data_dir, "member_exports"), buckets, DATASETS, start, end, True)
    per_object = (
        archive_members(listed)
        .groupBy("bucket", "dataset", "export_day", "object_key")
        .agg(
            F.count_if(F.col("is_csv")).alias("n_members"),
            F.sum(F.when(F.col("is_csv"), F.col("n_records")).otherwise(0)).alias("n_records"),
        )
    )
    per_day = per_object.groupBy("bucket", "dataset", "export_day").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.sum("n_members").alias("n_members"),
        F.sum("n_records").alias("n_records"),
    )
    grid = _grid(buckets, DATASETS, start, end)
    return grid.join(per_day, ["bucket", "dataset", "export_day"], "left").select(
        "bucket", "dataset", "export_day",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_objects", "n_members", "n_records")],
    )


def export_coverage(spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Per bucket and dataset: days of the range with no export, one, or several, and the
    first missing day."""
    buckets = read_table(spark, data_dir, "bucket_map")
    listed = list_exports(read_table(spark, data_dir, "member_exports"), buckets, DATASETS, start, end)
    per_day = listed.groupBy("bucket", "dataset", "export_day").agg(F.count(F.lit(1)).alias("n"))
    days = _grid(buckets, DATASETS, start, end).join(
        per_day, ["bucket", "dataset", "export_day"], "left"
    )
    n = F.coalesce(F.col("n"), F.lit(0))
    return days.groupBy("bucket", "dataset").agg(
        F.count_if(n == 0).alias("days_missing"),
        F.count_if(n == 1).alias("days_single"),
        F.count_if(n > 1).alias("days_multi"),
        F.min(F.when(n == 0, F.col("export_day"))).alias("first_missing"),
    )


def late_exports(
    spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END, min_days: int = 2
) -> DataFrame:
    """Export objects whose upload date is ``min_days`` or more after their key's day."""
    listed = _listing(spark, data_dir, DATASETS, start, end)
    late = F.datediff(F.to_date("last_modified"), F.col("export_day"))
    return listed.select(
        "bucket", "object_key", "export_day",
        F.col("last_modified").cast("timestamp_ntz").alias("last_modified"),
        late.cast("int").alias("days_late"),
    ).where(F.col("days_late") >= min_days)


def work_grid(spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """The units of work of a run: bucket x dataset x day for exports and day x country
    (with its configured position) for the feed."""
    buckets = read_table(spark, data_dir, "bucket_map")
    exports = _grid(buckets, DATASETS, start, end).select(
        F.lit("exports").alias("source"),
        F.col("bucket").alias("unit_key"),
        "dataset",
        F.col("export_day").alias("day"),
        F.lit(None).cast("int").alias("position"),
    )
    accounts = read_table(spark, data_dir, "feed_accounts").select("country", "position")
    # Each configured country generates its own days: a generator, not a join.
    feed = accounts.select("country", "position", F.explode(date_series(start, end)).alias("day")).select(
        F.lit("feed").alias("source"),
        F.col("country").alias("unit_key"),
        F.lit(None).cast("string").alias("dataset"),
        "day",
        F.col("position").cast("int"),
    )
    return exports.unionByName(feed)


def archive_snapshot_publish(
    spark: SparkSession,
    data_dir: str,
    table_root: str | None = None,
    start: dt.date = START,
    end: dt.date = END,
) -> DataFrame:
    """Merge members-data exports into the current history and publish the result as the
    next snapshot of ``table_root``.

    The history read is the published snapshot of ``table_root`` when there is one, else
    the folder's ``member_history`` table. Without ``table_root`` the run publishes to a
    fresh table below the work root, so it starts from the folder's history. The new
    snapshot is written in full first and only then published; a failure before the switch
    leaves the old history current.
    """
    table_root = table_root or new_run_dir(spark, "archive_snapshot_publish")
    cur = snapshots.current_version(spark, table_root)
    history = _history(spark, data_dir, cur[1] if cur else MEMBER_HISTORY)
    path = _write_merge(spark, data_dir, MEMBERS, history, start, end, table_root)
    snapshots.publish(spark, table_root, path)
    return spark.read.parquet(path)


def archive_resume(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    start: dt.date = START,
    end: dt.date = END,
    history: str | None = MEMBER_HISTORY,
    days_per_wave: int = 15,
    stop_after_waves: int | None = None,
) -> DataFrame:
    """The members-data merge as a restartable run, some days of exports at a time.

    Each wave's parsed rows are written to their own folder, beside the list of its objects,
    and its buckets and days are recorded as done only after that write commits. A restart
    with the same ``run_dir`` skips the listed objects, so a stop at any point loses no row and
    repeats none, and an object that lands late for a finished day is still merged. A wave
    reads only objects whose keys name its days. The snapshot is published once every day is merged;
    running again after completion returns the published snapshot unchanged.

    ``stop_after_waves`` stops the run (raising ``RunStopped``) after that many waves,
    which is how a scheduler's pre-emption is rehearsed.
    """
    run = WaveRun(spark, run_dir or new_run_dir(spark, "archive_resume"))
    done = run.published()
    if done is not None:
        return spark.read.parquet(done)

    buckets = read_table(spark, data_dir, "bucket_map")
    exports = read_table(spark, data_dir, "member_exports")
    columns = run.columns()
    if columns is None:
        columns = header_order(list_exports(exports, buckets, [MEMBERS], start, end, True))
        run.save_columns(columns)
    finished = run.staged_paths("objects")

    def unfinished(listed: DataFrame) -> DataFrame:
        return listed.join(spark.read.parquet(*finished), ["bucket", "object_key"], "left_anti") if finished else listed

    done_days = run.done_units()
    units = unfinished(list_exports(exports, buckets, [MEMBERS], start, end)).select("bucket", "export_day").distinct().collect()
    with_new = {u["export_day"] for u in units}
    todo = [d for d in days_between(start, end) if (d,) not in done_days or d in with_new]
    for n, wave in enumerate(itertools.batched(todo, days_per_wave)):
        if n == stop_after_waves:
            raise RunStopped(f"stopped after {n} waves")
        named = functools.reduce(Column.__or__, [F.col("object_key").startswith(f"{MEMBERS}-export-{d:%d-%m-%Y}") for d in wave])
        listed = unfinished(list_exports(exports.where(named), buckets, [MEMBERS], start, end, True))
        rows = distinct_rows(table_records(archive_table(listed, columns), columns))
        done = [(d,) for d in wave] + [tuple(u) for u in units if u["export_day"] in wave]
        run.commit_wave(rows, done, objects=listed.select("bucket", "object_key"))
    merged = distinct_rows(union_drifting([_history(spark, data_dir, history), run.staged(columns)]))
    return spark.read.parquet(run.publish(merged))


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def voucher_redemption_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vouchers issued and redeemed per country and campaign from the merged vouchers.

    A voucher (country, code) appears once per changed export row, sometimes under several
    campaigns. It counts once, for the campaign of its earliest ``issued_at`` (ties and
    unreadable times: the first campaign name), as redeemed when any of its versions has
    status 'redeemed' (case and outer spaces ignored), with its largest plain-number value.
    """
    rows = voucher_ingest(spark, data_dir)
    issued = F.try_to_timestamp("issued_at")
    per_voucher = rows.groupBy("Country", "voucher_code").agg(
        F.min(F.struct(issued.isNull().alias("undated"), issued.alias("issued"), F.col("campaign").isNull().alias("unnamed"), "campaign"))["campaign"].alias("campaign"),
        F.bool_or(F.lower(F.trim("status")) == "redeemed").alias("redeemed"),
        F.max(plain_number(F.col("value"))).alias("value"),
    )
    return per_voucher.groupBy("Country", "campaign").agg(
        F.count(F.lit(1)).alias("n_vouchers"),
        F.count_if(F.coalesce("redeemed", F.lit(False))).alias("n_redeemed"),
        F.sum("value").alias("issued_value"),
        F.sum(F.when(F.col("redeemed"), F.col("value"))).alias("redeemed_value"),
    )


def members_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current record of every member: of the merged versions of a country and member
    id, the one with the greatest ``last_visit``, taken whole.

    Equal visits go to the version that is greatest in its other columns, in table order.
    All compare as text, null lowest. Rows without a member id are left out. The greatest
    row is found with a grouped ``max``, so a card that many members share reaches the
    reducers as one row per task.
    """
    merged = merged_members(spark, data_dir)
    keys = ["Country", "member_id"]
    rest = ["last_visit"] + [c for c in merged.columns if c not in [*keys, "last_visit"]]
    best = merged.where(F.col("member_id").isNotNull()).groupBy(*keys).agg(F.max(F.struct(*rest)).alias("latest"))
    return best.select(*[F.col(c) if c in keys else F.col("latest")[c].alias(c) for c in merged.columns])
