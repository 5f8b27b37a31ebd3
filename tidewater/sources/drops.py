"""Point-of-sale drop files: one remote folder listed with contents.

A drop file is one row of the folder listing: ``folder``, ``file_name``, ``mtime``,
``size`` and the file bytes in ``body``. A run picks the files whose name contains a
prefix and ends in a business date of its range, turns each readable file into one row
per non-blank line and tags each line with its first three characters.

Lines are tagged by built-in column expressions, so that scan is one narrow, code-generated
stage: no Python worker touches a line. Comma CSV files are read in Python workers, since a
quoted value may hold a line break.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import file_name_date, record_tag
from tidewater.sources.csv_text import file_records

# White space as Python's str.strip() removes it (ASCII and Unicode spaces).
_WS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def select_files(
    drops: DataFrame,
    folder: str | None,
    prefix: str,
    start: dt.date,
    end: dt.date,
    with_body: bool = True,
) -> DataFrame:
    """Files of ``folder`` whose name contains ``prefix`` (a substring test) and whose
    name ends in a valid date of the inclusive range; adds ``file_date``."""
    cols = ["folder", "file_name", "mtime", "size"] + (["body"] if with_body else [])
    out = drops.select(*cols).where(F.col("file_name").contains(prefix))
    if folder is not None:
        out = out.where(F.col("folder") == folder)
    return out.withColumn("file_date", file_name_date(F.col("file_name"))).where(
        F.col("file_date").between(F.lit(start), F.lit(end))
    )


def _file_status(text: Column) -> Column:
    return (
        F.when(text.isNull(), F.lit("not_utf8"))
        .when(text.rlike(rf"^{_WS}*$"), F.lit("empty"))
        .otherwise(F.lit("ok"))
    )


def with_text(files: DataFrame) -> DataFrame:
    """Adds ``text`` (the body as UTF-8, null when it is not valid) and ``status``:
    ``not_utf8``, ``empty`` (nothing but white space) or ``ok``."""
    raw = F.col("body").cast("string")
    text = F.when(F.is_valid_utf8(raw), raw)
    return files.withColumn("text", text).withColumn("status", _file_status(F.col("text")))


def rejects(files: DataFrame) -> DataFrame:
    """One row per selected file that cannot be read, with the reason."""
    return with_text(files).where(F.col("status") != "ok").select(
        "file_name", F.col("status").alias("reason"), "size"
    )


def _newlines(text: Column) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, "\n", ""))


def tagged_lines(files: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-blank line of every readable file: ``file_name``, ``line_no``
    (from 1, counted in the body), ``line`` and its tag ``datablock``.

    White space stripped from the two ends of the whole file comes off the first and last
    non-blank lines only; the lines in between are kept exactly as written.
    """
    t = with_text(files).where(F.col("status") == "ok")
    lead = F.regexp_extract("text", rf"^({_WS}*)", 1)
    trail = F.regexp_extract("text", rf"({_WS}*)$", 1)
    # Line numbers of the first and last non-blank lines, computed once per file before
    # the body is exploded into lines (not once per line).
    t = t.select(
        "file_name",
        *extra,
        "text",
        (_newlines(lead) + 1).alias("_first"),
        (_newlines(F.col("text")) + 1 - _newlines(trail)).alias("_last"),
    ).select(
        "file_name",
        *extra,
        "_first",
        "_last",
        F.posexplode(F.split("text", "\n", -1)).alias("_pos", "_raw"),
    )
    line_no = (F.col("_pos") + 1).cast("int")
    line = F.col("_raw")
    line = F.when(line_no == F.col("_first"), F.regexp_replace(line, rf"^{_WS}+", "")).otherwise(line)
    line = F.when(line_no == F.col("_last"), F.regexp_replace(line, rf"{_WS}+$", "")).otherwise(line)
    return (
        t.where(~F.col("_raw").rlike(rf"^{_WS}*$"))
        .select("file_name", *extra, line_no.alias("line_no"), line.alias("line"))
        .withColumn("datablock", record_tag(F.col("line")))
    )


def written_headers(files: DataFrame) -> DataFrame:
    """The readable files with ``header``, the first non-blank line split on commas, names
    kept exactly as written. Read from the start of each file, without Python."""
    readable = with_text(files).where(F.col("status") == "ok")
    first = F.substring_index(F.regexp_replace("text", rf"^{_WS}+|{_WS}+$", ""), "\n", 1)
    return readable.select(*files.columns, F.split(first, ",", -1).alias("header"))


def _csv_rows(batches: Iterator[pa.RecordBatch], last: int | None) -> Iterator[pa.RecordBatch]:
    """Header and records of each file, its first ``last`` ones or all."""
    for batch in batches:
        for name, size, body in zip(*(batch[c].to_pylist() for c in ("file_name", "size", "body")), strict=True):
            found = itertools.islice(file_records(body), last)
            header = next(found, (0, []))[1]
            for some in itertools.batched(itertools.chain([(None, None)], found), 4096):
                lines, fields = zip(*some, strict=True)
                n = len(some)
                columns = [pa.array([name] * n, pa.string()), pa.array([size] * n, pa.int64()), pa.array([header] * n, pa.list_(pa.string()))]
                columns += [pa.array(lines, pa.int32()), pa.array(fields, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, ["file_name", "size", "header", "line_no", "record"])


_CSV_SCHEMA = "file_name string, size long, header array<string>, line_no int, record array<string>"


def _readable(files: DataFrame) -> DataFrame:
    return with_text(files).where(F.col("status") == "ok").select("file_name", "size", "body")


def csv_headers(files: DataFrame) -> DataFrame:
    """``file_name``, ``size`` and ``header`` of the readable comma CSV files: the names of the
    first record, read by the rules of :func:`csv_records`. Only that record is parsed."""
    return _readable(files).mapInArrow(lambda b: _csv_rows(b, 1), _CSV_SCHEMA).select("file_name", "size", "header")


def csv_records(files: DataFrame) -> DataFrame:
    """The records of the readable comma CSV files: ``file_name``, ``header``, ``line_no`` (the
    line on which the record starts) and ``fields``, a map from column name to text.

    Names and values may be quoted and then hold commas and line breaks. A byte order mark,
    line ends of any system, and blank lines are no part of them. Empty text is null, as is a
    value that a short record lacks; values beyond the header are left out. Of columns with
    the same name the first counts.
    """
    rows = _readable(files).mapInArrow(lambda b: _csv_rows(b, None), _CSV_SCHEMA).where(F.col("line_no").isNotNull())
    names = F.array_distinct("header")
    value = F.transform(names, lambda n: F.get("record", (F.array_position(F.col("header"), n) - 1).cast("int")))
    return rows.select("file_name", "header", "line_no", F.map_from_arrays(names, F.transform(value, lambda v: F.when(v != "", v))).alias("fields"))


def csv_file_rejects(files: DataFrame) -> DataFrame:
    """Comma CSV drop files to hold back, one row each: ``file_name``, ``reason`` and
    ``size``. Reasons: ``not_utf8`` or ``empty`` (the file cannot be read),
    ``bad_header`` (none, or a blank or repeated column name) or ``column_set`` (its columns
    differ from the set most files with a good header share; a tie goes to the set
    whose first file name sorts first).

    Plan shape: one scan reads each file's header; the column-set vote is a small aggregate
    with one row per distinct set, and its single winner (a top-1, so of bounded size) is
    broadcast back onto the per-file headers. No file body reaches the driver.
    """
    heads = csv_headers(files)
    bad = (F.size("header") == 0) | F.exists("header", lambda name: F.trim(name) == "") | (
        F.size(F.array_distinct("header")) != F.size("header")
    )
    heads = heads.withColumn("_bad", bad).withColumn("columns", F.array_sort("header"))
    good = heads.where(~F.col("_bad"))
    winner = (
        good.groupBy("columns")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("file_name").alias("_first"))
        .orderBy(F.desc("_n"), "_first")
        .limit(1)
        .select("columns", F.lit(True).alias("_kept"))
    )
    off_set = (
        good.join(F.broadcast(winner), "columns", "left")
        .where(F.col("_kept").isNull())
        .select("file_name", F.lit("column_set").alias("reason"), "size")
    )
    bad_header = heads.where(F.col("_bad")).select("file_name", F.lit("bad_header").alias("reason"), "size")
    return rejects(files).unionByName(bad_header).unionByName(off_set)
