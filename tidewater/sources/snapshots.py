"""Versioned Parquet snapshots with an atomic switch.

A snapshot is written in full to a fresh folder. It is published by the next numbered
pointer file below ``{table_root}/_versions``. That file is written under another name and
then renamed, which never replaces an existing file, so readers see either the previous
snapshot or the complete new one and a failed run publishes nothing.
Old snapshots are kept, so a reader that resolved the previous version keeps working.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSIONS = "_versions"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file holding ``text``, whole or not at all; False when it exists."""
    fs, target = _fs(spark, path)
    if fs.exists(target):
        return False
    jvm = spark.sparkContext._jvm
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.NONE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(fs.makeQualified(draft), fs.makeQualified(target), options)
    except Exception:
        fs.delete(draft, False)
        if fs.exists(target):
            return False
        raise
    return True


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names directly below ``folder`` (empty when it does not exist), without hidden ones
    such as drafts that a stop left behind."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return [n for n in names if not n.startswith(".")]


def current_version(spark: SparkSession, table_root: str) -> tuple[int, str] | None:
    """(version, snapshot path) of the published snapshot, or None when none is."""
    versions = [n for n in list_names(spark, f"{table_root}/{_VERSIONS}") if n.isdigit()]
    if not versions:
        return None
    v = max(int(n) for n in versions)
    return v, read_text(spark, f"{table_root}/{_VERSIONS}/{v:09d}").strip()


def write_snapshot(df: DataFrame, table_root: str) -> str:
    """Write ``df`` in full to a new snapshot folder below ``table_root``; returns it."""
    path = f"{table_root}/snapshots/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def publish(spark: SparkSession, table_root: str, snapshot_path: str) -> int:
    """Make ``snapshot_path`` the current snapshot; returns the new version number.

    Raises when another writer published the same version first.
    """
    cur = current_version(spark, table_root)
    v = (cur[0] if cur else 0) + 1
    if not write_text(spark, f"{table_root}/{_VERSIONS}/{v:09d}", snapshot_path):
        raise RuntimeError(f"version {v} of {table_root} was published concurrently")
    return v


def read_current(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The published snapshot of ``table_root``, or None when there is none."""
    cur = current_version(spark, table_root)
    return spark.read.parquet(cur[1]) if cur else None
