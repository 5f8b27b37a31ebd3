"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import new_run_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet below the checkpoint folder and read back.

    Like a checkpoint it cuts the plan and survives lost executors, but it is compressed,
    which matters for texts, and lets later steps read single columns.
    """
    path = new_run_dir(df.sparkSession, "corpus")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
