"""Inventory feed jobs: fetch slices of the paged transaction feed, skip failed slices,
and shape the records into fetch rows (de-duplicated or not).

Every job replays the feed from its response log (``feed_responses``) for the countries
configured in ``feed_accounts``. A fetch row carries the caller's fields, then
``Country`` and ``FetchDate`` (the requested day at 00:00). Arrival order is (day,
country position, endpoint, chain position, record position); jobs that keep the first
row per key use that order and nothing else.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import iso_instant
from tidewater.operators.relational import distinct_rows, keep_first, union_drifting
from tidewater.plans.resumable import RunStopped, WaveRun
from tidewater.session import new_run_dir
from tidewater.sources import feed as fd
from tidewater.sources.feed_reader import Fetch, Slice, read_feed
from tidewater.sources.tables import read_table

START = dt.date(2024, 1, 1)
END = dt.date(2024, 2, 29)

ORDER = ["request_day", "position", "endpoint", "page_no", "record_no"]
ROW = ["InventTransId", "Voucher", "ItemId", "Qty", "TransDate", "Country", "FetchDate"]


def feed_log(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """The response log of configured countries, limited to a day range and countries.

    The range and country filters reach the Parquet scan as pushed filters.
    """
    responses = read_table(spark, data_dir, "feed_responses")
    if start is not None:
        responses = responses.where(F.col("request_day") >= F.lit(start))
    if end is not None:
        responses = responses.where(F.col("request_day") <= F.lit(end))
    if countries is not None:
        responses = responses.where(F.col("country").isin(list(countries)))
    return fd.feed_log(responses, read_table(spark, data_dir, "feed_accounts"))


def fetch(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = START,
    end: dt.date | None = END,
    countries: Sequence[str] | None = None,
    rejects_path: str | None = None,
) -> DataFrame:
    """Fetch rows of every slice of the range that did not fail, repeats kept, numbered
    ``seq`` in arrival order, with the slice and ordinal columns after the row columns.
    The slices that failed are written to ``rejects_path`` when it is given."""
    log = feed_log(spark, data_dir, start, end, countries)
    pages, status = chain_tables(log)
    if rejects_path:
        _failed(status).write.parquet(rejects_path)
    return fd.fetch_rows(fd.records(log, pages, status))


def _failed(status: DataFrame) -> DataFrame:
    return status.where(~F.col("slice_ok")).select(*fd.SLICE, "stage", "status", "pages_before")


def chain_tables(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The per-page chain table and per-slice status, each written once below the
    checkpoint folder: one row per page or slice, so small next to the records, and
    every later step reads them instead of re-walking the chains."""
    pages = fd.chain_pages(log).checkpoint()
    status = fd.slice_status(log, pages).checkpoint()
    return pages, status


def paged_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every page chain with its slice, position, all record fields and
    whether its slice failed."""
    log = feed_log(spark, data_dir)
    pages, status = chain_tables(log)
    recs = fd.records(log, pages, status)
    return recs.select(
        *fd.SLICE, "page_no", "record_no", "etag", "dataAreaId", "InventTransId", "Voucher", "ItemId",
        "Qty", "CostAmount", "TransDate", "InventLocationId", "InventSiteId", "InventBatchId", "slice_ok",
    )


def feed_slice_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slices dropped whole: the failing step ('token' or 'page'), its status, and the
    good chain pages fetched before it."""
    _, status = chain_tables(feed_log(spark, data_dir))
    return _failed(status)


def page_chain_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page response's position in its slice's chain (null when unreached), its
    next link and whether it is the last page the chain reaches."""
    pages = fd.chain_pages(feed_log(spark, data_dir))
    return pages.select(
        "response_id", *fd.SLICE, "page_no", "next_url", F.coalesce("is_last", F.lit(False)).alias("is_last")
    )


def _first_per_id(rows: DataFrame) -> DataFrame:
    return keep_first(rows.select(*ROW, *ORDER), ["InventTransId"], ORDER)


def feed_range(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = START,
    end: dt.date = END,
    output_path: str | None = None,
) -> DataFrame:
    """All configured countries over a day range: failed slices skipped, the first row per
    transaction id kept (all null ids collapse into one row). Written as a table below
    ``output_path``, in ``rows``, and returned from it; ``failed_slices`` beside it lists
    what was skipped."""
    path = output_path or new_run_dir(spark, "feed_range")
    kept = _first_per_id(fetch(spark, data_dir, start, end, rejects_path=f"{path}/failed_slices")).select(*ROW)
    kept.write.mode("errorifexists").parquet(f"{path}/rows")
    return spark.read.parquet(f"{path}/rows")


def feed_day(spark: SparkSession, data_dir: str, day: dt.date | None = None, output_path: str | None = None) -> DataFrame:
    """One day of all configured countries, failed slices skipped, no de-duplication,
    numbered ``seq`` in arrival order. The day defaults to the log's earliest. The failed
    slices are listed in ``failed_slices`` below ``output_path``."""
    if day is None:
        day = read_table(spark, data_dir, "feed_responses").agg(F.min("request_day")).first()[0]
    path = output_path or new_run_dir(spark, "feed_day")
    return fetch(spark, data_dir, day, day, rejects_path=f"{path}/failed_slices").select(*ROW, "seq")


def feed_country_range(
    spark: SparkSession, data_dir: str, country: str = "TH", start: dt.date = START, end: dt.date = END
) -> DataFrame:
    """One country over a day range, whole-row distinct; the fetch day is part of the row,
    so only same-day copies collapse."""
    rows = fetch(spark, data_dir, start, end, countries=[country])
    return distinct_rows(rows.select(*ROW))


def batch(spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Every fetch row of the range, repeats kept, numbered ``seq`` in arrival order."""
    return fetch(spark, data_dir, start, end)


def slice_limit(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` records of each slice that did not fail, in chain then list order,
    as the page-size setting caps a request."""
    rows = fetch(spark, data_dir, None, None)
    return rows.where(F.col("rank") <= n).select(*ROW, "endpoint", "request_day", "rank")


def date_field(address: str, configured: Sequence[tuple[str, str]]) -> str:
    """The date field that requests to an entity's address filter on: that of the first
    configured text that occurs in the address, else TransDate."""
    return next((field for text, field in configured if text in address), "TransDate")


def in_day(at: Column, day: Column) -> Column:
    """Whether an instant lies in a requested day, with the bounds 00:00:00 and 23:59:59 as
    the request filter states them."""
    day0 = day.cast("timestamp_ntz")
    return (at >= day0) & (at <= day0 + F.expr("INTERVAL 23 HOURS 59 MINUTES 59 SECONDS"))


def day_window_filter(spark: SparkSession, data_dir: str, date_fields: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Records whose date field lies in their requested day; null or unreadable dates are
    dropped. ``date_fields`` gives the field by endpoint, as in :func:`date_field`."""
    log = feed_log(spark, data_dir)
    name = F.lit("TransDate")
    for text, field in reversed(date_fields):
        name = F.when(F.col("endpoint").contains(text), F.lit(field)).otherwise(name)
    rows = fd.raw_records(log, *chain_tables(log)).where("slice_ok")
    rows = rows.where(in_day(iso_instant(F.try_element_at("rec", name)), F.col("request_day")))
    return rows.select(*_projected(fd.DEFAULT_FIELDS), "endpoint", "request_day", "page_no", "record_no")


def _projected(fields: Sequence[str]) -> list[Column]:
    return [fd.record_field(f).alias(f) for f in fields] + [
        F.col("country").alias("Country"),
        F.col("request_day").cast("timestamp_ntz").alias("FetchDate"),
    ]


def select_fields(
    spark: SparkSession, data_dir: str, fields: Sequence[str] | None = ("ItemId", "Qty", "BatchNo")
) -> DataFrame:
    """Fetch rows projected onto ``fields`` in list order, then Country and FetchDate.

    Fields are top-level ones, read by exact name; one that no record has is null. With
    None, every field that some record has is kept, in the order of the names.
    """
    log = feed_log(spark, data_dir)
    rows = fd.raw_records(log, *chain_tables(log)).where("slice_ok")
    if fields is None:
        names = rows.select(F.explode(F.map_keys("rec")).alias("name")).distinct().collect()
        fields = sorted({r["name"] for r in names} - {"Country", "FetchDate"})
    return rows.select(*_projected(fields))


def feed_pushdown_read(
    spark: SparkSession,
    fetch: Fetch,
    slices: Sequence[Slice],
    fields: Sequence[str] = ("InventTransId", "ItemId", "Qty", "TransDate"),
    limit: int = 100_000,
    start: dt.date = START,
    end: dt.date = END,
    output_path: str | None = None,
) -> DataFrame:
    """The wanted fields of at most ``limit`` records of each slice in the day range, fetched
    from the feed by requests that ask for just that.

    The feed is asked once: what it sends is written to ``fetched`` below ``output_path``, and
    the slices that failed are listed in ``failed_slices`` beside it."""
    path = output_path or new_run_dir(spark, "feed_pushdown_read")
    wanted = F.col("FetchDate").between(F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz"), F.lit(dt.datetime.combine(end, dt.time())).cast("timestamp_ntz"))
    read_feed(spark, fetch, slices, fields, limit).where(wanted).write.mode("errorifexists").parquet(f"{path}/fetched")
    fetched = spark.read.parquet(f"{path}/fetched")
    failed = F.col("failed_stage").isNotNull()
    fetched.where(failed).select("endpoint", "Country", "FetchDate", "failed_stage", "failed_status").write.parquet(f"{path}/failed_slices")
    return fetched.where(~failed).drop("failed_stage", "failed_status")


# Two sales entities by address, with the table that holds each one's records, and the
# date field by text in the address.
SALES_ENTITIES = (("/data/SalesOrders", "orders"), ("/data/SalesOrderLines", "lineitem"))
SALES_DATE_FIELDS = (("OrderLines", "l_shipdate"), ("Sales", "o_orderdate"))


def multi_entity_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of both sales entities over the whole range of their dates, each fetched
    for the day of its entity's date field, in one table.

    A record without a date, or with one in the last fraction of a second of its day, is
    never fetched. Fields that an entity lacks are null.
    """
    frames = []
    for address, table in SALES_ENTITIES:
        field = date_field(address, SALES_DATE_FIELDS)
        rows = read_table(spark, data_dir, table)
        rows = rows.withColumns({c: F.col(c).cast("timestamp_ntz") for c, t in rows.dtypes if t in ("date", "timestamp")})
        day = F.to_date(field)
        frames.append(rows.where(in_day(F.col(field), day)).select(
            F.lit(address).alias("entity"), F.lit(field).alias("date_field"), day.cast("timestamp_ntz").alias("FetchDate"), "*"
        ))
    return union_drifting(frames)


def dedup_keep_first(spark: SparkSession, data_dir: str, key: str = "Voucher") -> DataFrame:
    """The first batch row per ``key`` value in arrival order; null keys form one group."""
    rows = batch(spark, data_dir).select(*ROW, "seq")
    return keep_first(rows, [key], ["seq"])


def distinct_fetch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row distinct of the range's fetch rows; Country and FetchDate count, so a
    record fetched for two countries or days stays twice."""
    return distinct_rows(fetch(spark, data_dir).select(*ROW))


def feed_qty_by_country_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity moved per country and transaction day (UTC date of TransDate, null when
    unreadable) over the de-duplicated range fetch."""
    rows = feed_range(spark, data_dir)
    return rows.groupBy("Country", F.to_date(iso_instant(F.col("TransDate"))).alias("trans_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("Qty").isNull()).alias("n_null_qty"),
        F.sum("Qty").alias("total_qty"),
    )


def feed_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids sent more than once across pages, days or countries, with how many
    copies, days, countries and distinct value combinations they have."""
    rows = fetch(spark, data_dir).where(F.col("InventTransId").isNotNull())
    return (
        rows.groupBy("InventTransId")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.count_distinct("FetchDate").alias("n_days"),
            F.count_distinct("Country").alias("n_countries"),
            F.count_distinct(F.struct("Voucher", "ItemId", "Qty", "TransDate")).alias("n_variants"),
        )
        .where(F.col("n_copies") > 1)
    )


def feed_range_resume(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    start: dt.date = START,
    end: dt.date = END,
    slices_per_wave: int = 20,
    stop_after_waves: int | None = None,
) -> DataFrame:
    """The all-country range fetch as a restartable run over (day, country) slices.

    Each wave fetches its slices and writes their rows with arrival ordinals; the slices
    are recorded as done only after that write commits, and a restart skips them. The
    first row per transaction id is chosen once every slice is staged, over the whole
    range, so a restart never lets a later day's row win. The result is published once;
    a rerun after completion returns it unchanged.
    """
    run = WaveRun(spark, run_dir or new_run_dir(spark, "feed_range_resume"))
    done = run.published()
    if done is not None:
        return spark.read.parquet(done)
    units_df = feed_log(spark, data_dir, start, end).select("request_day", "country", "position").distinct()
    units = sorted((r["request_day"], r["position"], r["country"]) for r in units_df.collect())
    finished = run.done_units()
    todo = [(d, c) for d, _, c in units if (d, c) not in finished]
    waves = 0
    for i in range(0, len(todo), slices_per_wave):
        if stop_after_waves is not None and waves >= stop_after_waves:
            raise RunStopped(f"stopped after {waves} waves")
        wave = todo[i : i + slices_per_wave]
        days = sorted({d for d, _ in wave})
        log = feed_log(spark, data_dir, days[0], days[-1]).where(
            F.struct("request_day", "country").isin([F.struct(F.lit(d), F.lit(c)) for d, c in wave])
        )
        pages, status = chain_tables(log)
        rows = fd.fetch_rows(fd.records(log, pages, status)).select(*ROW, *ORDER)
        run.commit_wave(rows, wave)
        waves += 1
    paths = run.staged_paths()
    if paths:
        staged = spark.read.parquet(*paths)
    else:
        staged = fetch(spark, data_dir, start, end).select(*ROW, *ORDER).limit(0)
    return spark.read.parquet(run.publish(_first_per_id(staged).select(*ROW)))
