"""Point-of-sale drop-file jobs: select dated files, tag their lines, split by record tag.

A drop file mixes record types line by line; the first three characters of a line are
its tag. Each tag's block starts with a header line, repeated in every file. The split
takes, per tag, the first line over all selected files in ``(file_name, line_no)`` order
as the header that names the columns, and every later line of the tag as a row whose
field ``i`` belongs to column ``i``.

Plan shape: one narrow, code-generated scan turns file bodies into tagged lines. Each
task counts them down to one row of numbers per file and tag, from which each tag's first
line and width follow; the few first lines are then read from their files. That table, of
one row per known tag, is broadcast back onto the lines, so the split itself is a single
narrow projection with no sort or shuffle of line data and no Python.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import file_name_date, file_name_tail, plain_number, split_fields
from tidewater.operators.types import infer_types
from tidewater.plans.resumable import RunStopped, WaveRun
from tidewater.session import new_run_dir
from tidewater.sources import drops, snapshots
from tidewater.sources.tables import read_table

# The record tags the split knows; lines of any other tag are not routed to a table.
TAGS = ("SUM", "OTS", "CHR", "CMI", "CTD", "CDC", "MID", "KDS")

# Marker columns whose value equals their own name on a repeated header line. KDS marks
# repeats by guestcheckid; any tag with an ``index`` column marks them by index.
TAG_MARKERS = {"KDS": ("guestcheckid",)}
INDEX_MARKER = "index"

# The drop folder, file prefixes and business-day range of a standard run.
FOLDER = "db"
POS_PREFIX = "pos"
TENDER_PREFIX = "tender"
START = dt.date(2024, 1, 1)
END = dt.date(2024, 2, 29)


# ---------------------------------------------------------------------------------------
# Selection and lines
# ---------------------------------------------------------------------------------------


def selected_files(
    spark: SparkSession,
    data_dir: str,
    prefix: str = POS_PREFIX,
    start: dt.date = START,
    end: dt.date = END,
    folder: str | None = FOLDER,
    with_body: bool = True,
) -> DataFrame:
    """The drop files a run for ``prefix`` and the inclusive day range picks up."""
    return drops.select_files(read_table(spark, data_dir, "pos_drops"), folder, prefix, start, end, with_body)


def scanned_lines(files: DataFrame) -> DataFrame:
    """Tagged non-blank lines of the readable files, with their ``|``-separated fields."""
    return drops.tagged_lines(files).withColumn("fields", split_fields(F.col("line")))


def _first_line_order() -> Column:
    return F.struct("file_name", "line_no")


def tag_profile(lines: DataFrame, tags: Sequence[str] = TAGS, order: Sequence[str] = ("file_name",)) -> DataFrame:
    """One row per known tag with lines: its line count, widest record and first record.

    Files come in ``order``, columns of ``lines`` that end with the file's name. The
    places of the first lines, one per tag, pass through the driver, so that only the
    files that hold them are read for their text.
    """
    known = lines.where(F.col("datablock").isin(*tags))
    per_file = known.groupBy(F.col("datablock").alias("tag"), *order).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.size("fields")).alias("width"), F.min("line_no").alias("line_no")
    )
    places = per_file.groupBy("tag").agg(
        F.sum("n").alias("n_lines"),
        F.max("width").cast("int").alias("width"),
        F.min(F.struct(*order, "line_no")).alias("at"),
    ).collect()
    profile = "tag STRING, n_lines BIGINT, width INT, file_name STRING, line_no INT"
    found = lines.sparkSession.createDataFrame(
        [(p["tag"], p["n_lines"], p["width"], p["at"]["file_name"], p["at"]["line_no"]) for p in places], profile
    )
    firsts = known.where(F.col("file_name").isin([p["at"]["file_name"] for p in places]))
    firsts = firsts.select("file_name", "line_no", F.col("datablock").alias("tag"), F.col("fields").alias("first_record"))
    return firsts.join(F.broadcast(found), ["tag", "file_name", "line_no"]).select(
        "tag", "n_lines", "width", "first_record", F.struct("file_name", "line_no").alias("first_at")
    )


def column_names(header: Column, width: Column) -> Column:
    """Column names for a table of ``width`` fields from its header fields.

    Name ``i`` is header field ``i``; a field past the header, blank, or equal to an
    earlier field's name is named ``_c{i}`` instead.
    """

    def name(i: Column) -> Column:
        h = F.get(header, i)
        earlier = F.slice(header, 1, i)
        generated = F.concat(F.lit("_c"), i.cast("string"))
        bad = h.isNull() | (F.trim(h) == "") | F.array_contains(earlier, h)
        return F.when(bad, generated).otherwise(h)

    return F.transform(F.sequence(F.lit(0), width - 1), name)


def header_table(lines: DataFrame, tags: Sequence[str] = TAGS) -> DataFrame:
    """Per tag: header fields, column names and table width. Bounded by ``len(tags)`` rows,
    so it is broadcast onto the lines."""
    prof = tag_profile(lines, tags)
    width = F.greatest(F.col("width"), F.size("first_record"))
    return prof.select(
        "tag",
        F.col("first_record").alias("header"),
        F.col("first_at"),
        width.alias("table_width"),
        column_names(F.col("first_record"), width).alias("names"),
    )


def classified_lines(lines: DataFrame, tags: Sequence[str] = TAGS, headers: DataFrame | None = None) -> DataFrame:
    """Every tagged line with its ``role``: ``data`` (a row of its tag's table),
    ``header`` (the tag's first line or a repeated header the split drops) or
    ``unknown`` (a tag the split does not route). Known-tag lines also carry ``cells``,
    the column-name -> value map of their row.

    ``headers`` (from :func:`header_table`) may be given to reuse headers fixed earlier.
    """
    if headers is None:
        headers = header_table(lines, tags)
    joined = lines.join(F.broadcast(headers), lines["datablock"] == headers["tag"], "left")
    names = F.col("names")
    cells = F.map_from_arrays(
        names, F.transform(F.sequence(F.lit(0), F.col("table_width") - 1), lambda i: F.get("fields", i))
    )
    is_first = F.struct("file_name", "line_no") == F.col("first_at")

    def marker_hit(name: str) -> Column:
        pos = F.array_position(names, name)
        value = F.get(F.col("fields"), (pos - 1).cast("int"))
        return (pos > 0) & value.eqNullSafe(F.lit(name))

    repeated = marker_hit(INDEX_MARKER)
    for tag, marks in TAG_MARKERS.items():
        for m in marks:
            repeated = repeated | ((F.col("datablock") == tag) & marker_hit(m))
    role = (
        F.when(F.col("tag").isNull(), F.lit("unknown"))
        .when(is_first | repeated, F.lit("header"))
        .otherwise(F.lit("data"))
    )
    return joined.select(
        "file_name", "line_no", "line", "datablock", "fields",
        role.alias("role"),
        F.when(F.col("tag").isNotNull(), cells).alias("cells"),
    )


def split_rows(lines: DataFrame, tags: Sequence[str] = TAGS, headers: DataFrame | None = None) -> DataFrame:
    """The rows of every tag's table in long form: ``tag, file_name, line_no, fields``
    where ``fields`` maps each column name of the tag's table to the row's value."""
    c = classified_lines(lines, tags, headers)
    return c.where(F.col("role") == "data").select(
        F.col("datablock").alias("tag"), "file_name", "line_no", F.col("cells").alias("fields")
    )


def write_block_tables(rows: DataFrame, headers: DataFrame, root: str) -> dict[str, str]:
    """Write one table per tag that has lines, with the header's column names as columns,
    below ``root``; returns the path of each tag's table.

    ``rows`` are those of :func:`split_rows`, best stored by tag, so that each table is made
    from its own part. A name that differs from an earlier one only
    in case is written as ``_c{i}``, since table columns ignore case.
    """
    paths = {}
    for h in headers.select("tag", "names").collect():
        lower = [n.lower() for n in h["names"]]
        names = [f"_c{i}" if n.lower() in lower[:i] else n for i, n in enumerate(h["names"])]
        cells = [F.col("fields")[field].alias(n) for field, n in zip(h["names"], names)]
        paths[h["tag"]] = f"{root}/{h['tag']}"
        rows.where(F.col("tag") == h["tag"]).select(*cells).write.parquet(paths[h["tag"]])
    return paths


# ---------------------------------------------------------------------------------------
# Jobs of a standard run: folder 'db', prefix 'pos', January and February 2024
# ---------------------------------------------------------------------------------------


def pos_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return scanned_lines(selected_files(spark, data_dir))


def dated_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The files a standard run picks up, with the date read from each name. The body
    column is never read."""
    return selected_files(spark, data_dir, with_body=False).select("file_name", "file_date", "size")


def file_name_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every drop file with the text after the last '_' and the date it encodes, if any."""
    drops_df = read_table(spark, data_dir, "pos_drops").select("folder", "file_name")
    return drops_df.select(
        "folder",
        "file_name",
        file_name_tail(F.col("file_name")).alias("tail"),
        file_name_date(F.col("file_name")).alias("file_date"),
    )


def tagged_line_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-blank line of every readable selected file, unknown tags included."""
    return drops.tagged_lines(selected_files(spark, data_dir)).select(
        "file_name", "line_no", "line", "datablock"
    )


def pos_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected files that cannot be read: ``not_utf8`` or ``empty``."""
    return drops.rejects(selected_files(spark, data_dir))


def route_by_tag(spark: SparkSession, data_dir: str, tags: Sequence[str] = TAGS) -> DataFrame:
    """Lines of the known tags (exact, case-sensitive), header lines included."""
    lines = drops.tagged_lines(selected_files(spark, data_dir))
    return lines.where(F.col("datablock").isin(*tags)).select(
        F.col("datablock").alias("tag"), "file_name", "line_no", "line"
    )


def unknown_tag_lines(spark: SparkSession, data_dir: str, tags: Sequence[str] = TAGS) -> DataFrame:
    """Per tag the split does not know: lines, files, first file and first line's text."""
    lines = drops.tagged_lines(selected_files(spark, data_dir))
    return (
        lines.where(~F.col("datablock").isin(*tags))
        .groupBy("datablock")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("file_name").alias("n_files"),
            F.min("file_name").alias("first_file"),
            F.min_by("line", _first_line_order()).alias("sample"),
        )
    )


def block_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known tag with lines: line count (headers included), widest record, first record."""
    return tag_profile(pos_lines(spark, data_dir)).select("tag", "n_lines", "width", "first_record")


def block_split(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every row of every tag's table: the header-named fields of each data line.

    The rows are written below ``root``: in ``rows`` all of them, which are returned, in
    ``tables/{tag}`` each tag's own table with real columns, and in ``rejects`` the files
    that cannot be read."""
    root = root or new_run_dir(spark, "block_split")
    lines = pos_lines(spark, data_dir)
    headers = header_table(lines).checkpoint()
    split_rows(lines, headers=headers).write.partitionBy("tag").parquet(f"{root}/rows")
    pos_file_rejects(spark, data_dir).write.parquet(f"{root}/rejects")
    rows = spark.read.schema("tag string, file_name string, line_no int, fields map<string,string>").parquet(f"{root}/rows")
    rows = rows.select("tag", "file_name", "line_no", "fields")
    write_block_tables(rows, headers, f"{root}/tables")
    return rows


def positional_blocks(spark: SparkSession, data_dir: str, tags: Sequence[str] = TAGS) -> DataFrame:
    """Known-tag lines as ``col_0..col_{n-1}`` arrays, ``n`` the width of the tag's first
    line; header lines stay, shorter lines are padded with null and longer ones cut."""
    lines = pos_lines(spark, data_dir).where(F.col("datablock").isin(*tags))
    widths = F.broadcast(
        tag_profile(lines, tags).select("tag", F.size("first_record").alias("n"))
    )
    j = lines.join(widths, lines["datablock"] == widths["tag"])
    cols = F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.get("fields", i))
    return j.select("tag", "file_name", "line_no", cols.alias("cols"))


def line_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per readable file: non-blank lines as data, header or unknown-tag lines."""
    c = classified_lines(pos_lines(spark, data_dir))
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("role") == "data").alias("n_data"),
        F.count_if(F.col("role") == "header").alias("n_headers"),
        F.count_if(F.col("role") == "unknown").alias("n_unknown"),
    )


def block_header_drift(spark: SparkSession, data_dir: str, tags: Sequence[str] = TAGS) -> DataFrame:
    """Files whose header line for a tag differs from the tag's first header.

    A header line is a line of the tag whose second field equals the second field of the
    tag's first line.
    """
    lines = pos_lines(spark, data_dir).where(F.col("datablock").isin(*tags))
    heads = F.broadcast(header_table(lines, tags).select("tag", "header"))
    j = lines.join(heads, lines["datablock"] == heads["tag"])
    is_header = F.get("fields", 1).eqNullSafe(F.get("header", 1))
    drift = j.where(is_header & (F.col("fields") != F.col("header")))
    return drift.groupBy("tag", "file_name").agg(
        F.min_by("fields", F.col("line_no")).alias("header"),
        F.first("header").alias("first_header"),
    )


# ---------------------------------------------------------------------------------------
# Reports over the split tables
# ---------------------------------------------------------------------------------------


def store_of(file_name: Column) -> Column:
    """The text between the first 'pos_' of a file name and the next '_'."""
    after = F.expr("substr(file_name, instr(file_name, 'pos_') + 4)")
    return F.when(F.instr(file_name, "pos_") > 0, F.substring_index(after, "_", 1))


def kitchen_records_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kitchen display records per store and station: rows, timed rows, mean and longest
    bump time."""
    kds = split_rows(pos_lines(spark, data_dir)).where(F.col("tag") == "KDS")
    secs = plain_number(F.col("fields")["bump_secs"])
    return (
        kds.select(
            store_of(F.col("file_name")).alias("store"),
            F.col("fields")["station"].alias("station"),
            secs.alias("secs"),
        )
        .groupBy("store", "station")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count("secs").alias("n_timed"),
            F.avg("secs").alias("avg_bump_secs"),
            F.max("secs").alias("max_bump_secs"),
        )
    )


def check_totals_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guest-check totals per store and business day from the SUM table."""
    sums = split_rows(pos_lines(spark, data_dir)).where(F.col("tag") == "SUM")
    f = F.col("fields")
    return (
        sums.select(
            f["store"].alias("store"),
            f["business_date"].alias("business_date"),
            f["guestcheckid"].alias("guestcheckid"),
            plain_number(f["net"]).alias("net"),
            plain_number(f["tax"]).alias("tax"),
            plain_number(f["covers"]).alias("covers"),
        )
        .groupBy("store", "business_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("guestcheckid").alias("n_checks"),
            F.sum("net").alias("net_total"),
            F.sum("tax").alias("tax_total"),
            F.sum("covers").alias("covers_total"),
        )
    )


# ---------------------------------------------------------------------------------------
# Restartable split
# ---------------------------------------------------------------------------------------


def block_split_resume(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    days_per_wave: int = 7,
    stop_after_waves: int | None = None,
) -> DataFrame:
    """The tag split as a run that survives a stop between files.

    The headers (each tag's first line over all selected files, with its width) are fixed
    at the first start and stored in the run folder, so a restart names columns exactly as
    an uninterrupted run, even when the file holding a header finished before the stop.
    Files are split in waves by the business day in their names, ``days_per_wave`` days
    at a time. A wave's rows and the names of its files are written in full before it
    counts as finished. A restart skips finished files, but not one that landed late for a
    day whose other files are finished; a rerun after completion returns the finished rows
    unchanged.
    """
    run_dir = run_dir or new_run_dir(spark, "block_split_resume")
    run = WaveRun(spark, run_dir)
    done = run.published()
    if done is not None:
        return spark.read.parquet(done)

    headers_path = f"{run_dir.rstrip('/')}/headers"
    if not snapshots.exists(spark, f"{headers_path}/_SUCCESS"):
        header_table(pos_lines(spark, data_dir), TAGS).write.mode("overwrite").parquet(headers_path)
    headers = spark.read.parquet(headers_path)

    finished = run.staged_paths("files")
    files = selected_files(spark, data_dir)
    if finished:
        files = files.join(spark.read.parquet(*finished), "file_name", "left_anti")
    todo = sorted(r["file_date"] for r in files.select("file_date").distinct().collect())
    for n, wave in enumerate(itertools.batched(todo, days_per_wave)):
        if n == stop_after_waves:
            raise RunStopped(f"stopped after {n} waves")
        some = files.where(F.col("file_date").isin(*wave))
        run.commit_wave(split_rows(scanned_lines(some), TAGS, headers), [(d,) for d in wave], files=some.select("file_name"))
    staged = run.staged_paths()
    if staged:
        result = spark.read.parquet(*staged)
    else:
        result = spark.createDataFrame([], "tag string, file_name string, line_no int, fields map<string,string>")
    return spark.read.parquet(run.publish(result))


# ---------------------------------------------------------------------------------------
# Dated tender CSV files
# ---------------------------------------------------------------------------------------

# The types of the columns that tender files are known to have; others are inferred.
TENDER_TYPES = {"store": "string", "business_date": "date", "tender": "string", "amount": "double", "checks": "int"}


def union_strict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct column set among the readable dated tender files, with how many files
    have it and the first of them; a strict union by name needs exactly one row."""
    headers = drops.written_headers(selected_files(spark, data_dir, prefix=TENDER_PREFIX))
    sets = headers.select("file_name", F.array_sort("header").alias("columns"))
    return sets.groupBy("columns").agg(
        F.count(F.lit(1)).alias("n_files"), F.min("file_name").alias("first_file")
    )


def _tender_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The tender records as text, columns matched by header name, and the column names in
    the order that most files write them (ties: the first file's order)."""
    files = selected_files(spark, data_dir, prefix=TENDER_PREFIX)
    orders = drops.csv_headers(files).groupBy("header").agg(F.count(F.lit(1)).alias("n"), F.min("file_name").alias("f")).checkpoint()
    if orders.select(F.array_sort("header").alias("columns")).distinct().limit(2).count() > 1:
        raise ValueError("tender files have different column sets; see union_strict_check")
    first = orders.orderBy(F.desc("n"), "f").select("header").first()
    names = list(first["header"]) if first else list(TENDER_TYPES)
    if len(set(names)) != len(names):
        raise ValueError("the tender header has repeated names")
    recs = drops.csv_records(files)
    return recs.select("file_name", "line_no", *[F.col("fields").getItem(n).alias(n) for n in names]), names


def inferred_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dated tender CSV files as one table with ``file_name`` for provenance.

    Known columns have their fixed types, whatever the values look like; other columns get
    the narrowest type that fits all their values. A value that does not fit its column's
    type is null here and listed by :func:`tender_value_rejects`. Fails, before reading any
    record, when the files do not all share one column set.
    """
    table, names = _tender_table(spark, data_dir)
    types = TENDER_TYPES | infer_types(table, [n for n in names if n not in TENDER_TYPES])
    return table.select("file_name", *[F.col(f"`{n}`").try_cast(types[n]).alias(n) for n in names])


def tender_value_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the dated tender files that do not fit their column's type: file, line,
    column and the text as written."""
    table, names = _tender_table(spark, data_dir)
    bad = [
        F.when(F.col(n).isNotNull() & F.col(n).try_cast(t).isNull(), F.struct(F.lit(n).alias("column_name"), F.col(n).alias("value")))
        for n, t in TENDER_TYPES.items() if n in names
    ]
    return table.select("file_name", "line_no", F.explode(F.array_compact(F.array(*bad))).alias("bad")).select(
        "file_name", "line_no", "bad.*"
    )


def tender_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated tender files to hold back before the tender table is read, with the reason
    (``not_utf8``, ``empty``, ``bad_header`` or ``column_set``; see
    ``drops.csv_file_rejects``). The files not listed are exactly those a strict union by
    column name can read."""
    return drops.csv_file_rejects(selected_files(spark, data_dir, prefix=TENDER_PREFIX))


def tender_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tendered amount and checks per store and tender type from the tender files."""
    rows = inferred_csv_scan(spark, data_dir)
    return rows.groupBy("store", "tender").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("amount").cast("double").alias("amount_total"),
        F.sum("checks").cast("bigint").alias("checks_total"),
        F.min("business_date").alias("first_day"),
        F.max("business_date").alias("last_day"),
    )


def menu_item_sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and amount sold per store and menu item from the CMI rows of the split
    drop files; qty and price count only when they are plain numbers."""
    cmi = split_rows(pos_lines(spark, data_dir)).where(F.col("tag") == "CMI")
    qty = plain_number(F.col("fields")["qty"])
    price = plain_number(F.col("fields")["price"])
    return (
        cmi.select(
            store_of(F.col("file_name")).alias("store"),
            F.col("fields")["menu_item"].alias("menu_item"),
            qty.alias("qty"),
            (qty * price).alias("amount"),
        )
        .groupBy("store", "menu_item")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("qty").alias("qty_total"),
            F.sum("amount").alias("amount_total"),
        )
    )


def guest_check_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per guest check, put together again from the record types it was split into.

    A check counts in the first file, by name, that has a SUM record of it, so copies of a
    file add nothing. Amounts count only when they are plain numbers. Records are first
    summed per check and file, map-side too, so neither a join nor a large group is needed.
    """
    f = F.col("fields")
    tag = F.col("tag")

    def of(kind: str, value: Column) -> Column:
        return F.when(tag == kind, value)

    number = {c: plain_number(F.try_element_at("fields", F.lit(c))) for c in ("net", "tax", "qty", "price", "amount", "bump_secs")}
    text = {c: F.try_element_at("fields", F.lit(c)).alias(c) for c in ("store", "business_date", "order_type")}
    rows = split_rows(pos_lines(spark, data_dir)).withColumn("guestcheckid", F.try_element_at(f, F.lit("guestcheckid")))
    per_file = rows.where(F.col("guestcheckid") != "").groupBy("guestcheckid", "file_name").agg(
        F.min(of("SUM", F.struct("line_no", text["store"], text["business_date"], number["net"].alias("net"), number["tax"].alias("tax")))).alias("head"),
        F.min(of("OTS", F.struct("line_no", text["order_type"]))).alias("order"),
        F.count_if(tag == "CMI").alias("n_items"),
        F.sum(of("CMI", number["qty"] * number["price"])).alias("item_total"),
        F.sum(of("CDC", number["amount"])).alias("discount_total"),
        F.sum(of("CHR", number["amount"])).alias("charge_total"),
        F.sum(of("CTD", number["amount"])).alias("tender_total"),
        F.max(of("KDS", number["bump_secs"])).alias("kitchen_secs"),
    )
    sums = ["n_items", "item_total", "discount_total", "charge_total", "tender_total", "kitchen_secs"]
    home = per_file.where(F.col("head").isNotNull()).groupBy("guestcheckid").agg(
        F.min(F.struct("file_name", "head", "order", *sums)).alias("c")
    )
    return home.select(
        "guestcheckid", "c.head.store", "c.head.business_date", "c.order.order_type", "c.head.net", "c.head.tax", *[f"c.{x}" for x in sums]
    )
