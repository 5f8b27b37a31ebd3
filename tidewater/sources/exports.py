"""Daily member exports held in per-country buckets.

An export object is one row of an object-store listing: ``bucket``, ``object_key``,
``last_modified``, ``size`` and the ZIP bytes in ``body``. Keys look like
``{dataset}-export-{dd-mm-YYYY}{suffix}``; a day may have no object or several.

Listing jobs never touch ``body``, so the Parquet scan prunes it. Opening archives and
parsing their CSV members runs on the executors in ``mapInArrow``: each task unzips the
objects of its own input split and streams bounded Arrow batches back to the JVM, so no
archive ever passes through the driver.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import itertools
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import export_key_day, na_to_null
from tidewater.operators.relational import join_small
from tidewater.sources.csv_text import records

MEMBERS = "members-data"
VOUCHERS = "member-vouchers"
DATASETS = (MEMBERS, VOUCHERS)

# Rows per Arrow batch handed back from the unzip tasks.
_OUT_BATCH = 4096

# What zipfile and its decompressors raise for damaged, encrypted or unsupported data.
_DAMAGED = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error, EOFError, OSError, RuntimeError, ValueError)


def list_exports(
    exports: DataFrame,
    bucket_map: DataFrame,
    datasets: tuple[str, ...] | list[str],
    start: dt.date,
    end: dt.date,
    with_body: bool = False,
) -> DataFrame:
    """The export objects of the configured buckets for the datasets and days of a range.

    One row per object whose bucket is configured and whose key starts with
    ``{dataset}-export-{dd-mm-YYYY}`` for a listed dataset and a day of the inclusive
    range; any suffix after the day is allowed. Adds ``dataset``, ``export_day`` and
    ``country``. The key prefixes are pushed into the scan; ``bucket_map`` (``bucket`` and
    ``country``) is joined.
    """
    datasets = list(datasets)
    prefix_ok = F.lit(False)
    for d in datasets:
        prefix_ok = prefix_ok | F.col("object_key").startswith(f"{d}-export-")
    cols = ["bucket", "object_key", "last_modified", "size"] + (["body"] if with_body else [])
    dataset, day = export_key_day(F.col("object_key"), datasets)
    listed = (
        exports.select(*cols)
        .where(prefix_ok)
        .withColumns({"dataset": dataset, "export_day": day})
        .where(F.col("export_day").between(F.lit(start), F.lit(end)))
    )
    countries = bucket_map.select("bucket", F.col("country").cast("int").alias("country"))
    return join_small(listed, countries, "bucket")


# ---------------------------------------------------------------------------------------
# Executor-side archive readers
# ---------------------------------------------------------------------------------------

# Listing columns carried through the archive scan next to each object's rows.
_CARRIED = "dataset string, export_day date, country int"
_CARRIED_ARROW = [("dataset", pa.string()), ("export_day", pa.date32()), ("country", pa.int32())]

MEMBER_SCHEMA = (
    "bucket string, object_key string, member string, bytes bigint, is_csv boolean, "
    "status string, header array<string>, n_records bigint, " + _CARRIED
)

RECORD_SCHEMA = (
    "bucket string, object_key string, member string, record_no bigint, "
    "fields map<string,string>, " + _CARRIED
)


def _open_zip(body: bytes | None) -> zipfile.ZipFile | None:
    if not body:
        return None
    try:
        return zipfile.ZipFile(io.BytesIO(body))
    except _DAMAGED:
        return None


def _first_record(z: zipfile.ZipFile, info: zipfile.ZipInfo) -> tuple[str, list[str] | None]:
    """(status, header) of a CSV member from its beginning; the rest is not unpacked."""
    try:
        with z.open(info) as raw:
            header = next(records(io.TextIOWrapper(raw, "utf-8-sig", newline="")), None)
    except UnicodeDecodeError:
        return "not_utf8", None
    except csv.Error:
        return "bad_csv", None
    except _DAMAGED:
        return "damaged", None
    return ("empty_member", None) if header is None else ("ok", header)


def _whole_member(z: zipfile.ZipFile, info: zipfile.ZipInfo) -> tuple[str, str, int]:
    """(status, text, number of records with the header) of a CSV member read to its end."""
    try:
        text = z.read(info).decode("utf-8-sig")
        n = sum(1 for _ in records(io.StringIO(text, newline="")))
    except UnicodeDecodeError:
        return "not_utf8", "", 0
    except csv.Error:
        return "bad_csv", "", 0
    except _DAMAGED:
        return "damaged", "", 0
    return ("ok", text, n) if n else ("empty_member", "", 0)


def _csv_members(z: zipfile.ZipFile) -> Iterator[zipfile.ZipInfo]:
    return (info for info in z.infolist() if not info.is_dir() and info.filename.endswith(".csv"))


def _unique_names(header: list[str]) -> list[str]:
    """Header names with repeats made unique as ``name.1``, ``name.2`` ..."""
    seen: dict[str, int] = {}
    out = []
    for name in header:
        if name in seen:
            seen[name] += 1
            new = f"{name}.{seen[name]}"
            while new in seen:
                seen[name] += 1
                new = f"{name}.{seen[name]}"
            seen[new] = 0
            out.append(new)
        else:
            seen[name] = 0
            out.append(name)
    return out


def _objects(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(bucket, key, opened archive or None, carried columns) of every object."""
    for batch in batches:
        cols = [batch.column(c) for c in _SCAN_COLUMNS]
        for i in range(batch.num_rows):
            bucket, key, body, *carried = (c[i].as_py() for c in cols)
            yield bucket, key, _open_zip(body), carried


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in itertools.batched(rows, _OUT_BATCH):
        yield _to_batch(some, schema)


def _member_rows(depth: str):
    schema = pa.schema(
        [
            ("bucket", pa.string()),
            ("object_key", pa.string()),
            ("member", pa.string()),
            ("bytes", pa.int64()),
            ("is_csv", pa.bool_()),
            ("status", pa.string()),
            ("header", pa.list_(pa.string())),
            ("n_records", pa.int64()),
            *_CARRIED_ARROW,
        ]
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for bucket, key, z, carried in _objects(batches):
            if z is None:
                yield bucket, key, None, None, None, "not_zip", None, None, *carried
                continue
            for info in z.infolist():
                if info.is_dir():
                    continue
                is_csv = info.filename.endswith(".csv")
                status, header, n_records = "ok", None, None
                if is_csv and depth != "names":
                    status, header = _first_record(z, info)
                if is_csv and depth == "records":
                    status, _, n = _whole_member(z, info)
                    n_records = max(n - 1, 0)
                yield bucket, key, info.filename, info.file_size, is_csv, status, header, n_records, *carried

    return lambda batches: _in_batches(rows(batches), schema)


def _record_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [
            ("bucket", pa.string()),
            ("object_key", pa.string()),
            ("member", pa.string()),
            ("record_no", pa.int64()),
            ("fields", pa.map_(pa.string(), pa.string())),
            *_CARRIED_ARROW,
        ]
    )

    def rows() -> Iterator[tuple]:
        for bucket, key, z, carried in _objects(batches):
            for info in _csv_members(z) if z else ():
                status, text, _ = _whole_member(z, info)
                if status != "ok":
                    continue
                recs = records(io.StringIO(text, newline=""))
                names = _unique_names(next(recs))
                for no, rec in enumerate(recs, start=1):
                    rec += [None] * (len(names) - len(rec))
                    yield bucket, key, info.filename, no, list(zip(names, rec)), *carried

    return _in_batches(rows(), schema)


def _table_rows(columns: list[str]):
    """Parsed members with one Arrow column per name of ``columns``, and what was rejected."""
    schema = pa.schema(
        [(c, pa.string()) for c in ("bucket", "object_key", "member")]
        + [("record_no", pa.int64()), ("reason", pa.string()), ("country", pa.int32())]
        + [(f"c{i}", pa.string()) for i in range(len(columns))]
    )

    def batch(place: tuple, numbers: list[int | None], reason: str | None, country: int, values: list) -> pa.RecordBatch:
        n = len(numbers)
        lead = [pa.array([p] * n, pa.string()) for p in place]
        lead += [pa.array(numbers, pa.int64()), pa.array([reason] * n, pa.string()), pa.array([country] * n, pa.int32())]
        texts = [pa.nulls(n, pa.string()) if v is None else pa.array(v, pa.string()) for v in values]
        return pa.RecordBatch.from_arrays(lead + texts, schema=schema)

    nothing = [None] * len(columns)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, key, z, (_, _, country) in _objects(batches):
            if z is None:
                yield batch((bucket, key, None), [None], "not_zip", country, nothing)
                continue
            for info in _csv_members(z):
                place = (bucket, key, info.filename)
                status, text, _ = _whole_member(z, info)
                if status != "ok":
                    yield batch(place, [None], status, country, nothing)
                    continue
                recs = records(io.StringIO(text, newline=""))
                names = _unique_names(next(recs))
                at = [names.index(c) if c in names else len(names) for c in columns]
                for some in itertools.batched(enumerate(recs, start=1), _OUT_BATCH):
                    fields = list(itertools.zip_longest(*(rec for _, rec in some)))[: len(names)]
                    values = [fields[i] if i < len(fields) else None for i in at]
                    yield batch(place, [no for no, _ in some], None, country, values)
                    if extra := [no for no, rec in some if len(rec) > len(names)]:
                        yield batch(place, extra, "extra_values", country, nothing)

    return read


def _to_batch(rows: tuple[tuple, ...], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows))
    arrays = [pa.array(list(col), type=f.type) for col, f in zip(columns, schema)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


_SCAN_COLUMNS = ("bucket", "object_key", "body", "dataset", "export_day", "country")


def archive_members(listed: DataFrame, depth: str = "records") -> DataFrame:
    """One row per member of every listed object, plus one ``not_zip`` row (member null)
    per object that does not open as a ZIP archive.

    ``listed`` comes from :func:`list_exports` with ``with_body=True``. ``depth`` says how
    far members are read: ``names`` only lists the archive; ``headers`` also unpacks the
    beginning of each CSV member for its ``header``; ``records`` reads CSV members to
    their end, counts the data records in ``n_records`` and finds every fault. ``status``
    is ``ok``, ``not_zip``, ``empty_member`` (a CSV member with no header), ``not_utf8``,
    ``bad_csv`` or ``damaged``, as far as the depth shows it.
    """
    return listed.select(*_SCAN_COLUMNS).mapInArrow(_member_rows(depth), MEMBER_SCHEMA)


def archive_table(listed: DataFrame, columns: list[str]) -> DataFrame:
    """The CSV members of the listed objects in one pass: their data records, and what
    cannot be read.

    A data record has a null ``reason``, its object's ``country`` and the text of column
    ``i`` of ``columns`` in ``c{i}``. A row with a ``reason`` names an object, a member or,
    with ``record_no``, a record that has more values than its header (``extra_values``;
    the values under a header are kept as a record of their own).
    """
    schema = "bucket string, object_key string, member string, record_no bigint, reason string, country int"
    schema += "".join(f", c{i} string" for i in range(len(columns)))
    return listed.select(*_SCAN_COLUMNS).mapInArrow(_table_rows(columns), schema)


def table_records(table: DataFrame, columns: list[str], *more: Column) -> DataFrame:
    """The data records of :func:`archive_table` under their column names, missing-value
    tokens null; a column named ``Country`` holds the country of the object's bucket.
    ``more`` are further columns, made of those that say where a record is from."""
    cols = [F.col("country") if c == "Country" else na_to_null(F.col(f"c{i}")) for i, c in enumerate(columns)]
    return table.where(F.col("reason").isNull()).select(*[v.alias(c) for v, c in zip(cols, columns)], *more)


def table_rejects(table: DataFrame) -> DataFrame:
    """What :func:`archive_table` could not read, with the reason."""
    return table.where(F.col("reason").isNotNull()).select("bucket", "object_key", "member", "record_no", "reason")


def archive_records(listed: DataFrame) -> DataFrame:
    """Every data record of every readable CSV member (name ends in ``.csv``) of the
    listed objects, as a ``map<string,string>`` from header name to the text as written.

    ``record_no`` counts data records from 1 in each member; a record shorter than the
    header maps the missing names to null. Repeated header names become ``name.1`` ...
    """
    return listed.select(*_SCAN_COLUMNS).mapInArrow(_record_rows, RECORD_SCHEMA)


def read_history(spark: SparkSession, path: str | None, columns: list[str] | None = None) -> DataFrame | None:
    """The Parquet history snapshot at ``path``, or None when none is configured or the
    path does not exist (the merge then runs on new rows alone)."""
    if not path:
        return None
    try:
        df = spark.read.parquet(path)
    except Exception as exc:  # missing snapshot: no history
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return df.select(*columns) if columns else df
