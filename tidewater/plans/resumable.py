"""Bookkeeping for runs that survive a stop: waves of work units with commit markers.

Layout below ``run_dir``:

- ``waves/{id}/``: the rows one wave produced (Parquet, written in full first);
- ``done/{id}``: the wave's units, one per line, created only after its rows committed;
- ``columns``: the output columns, fixed at the first start so every wave agrees;
- ``result``: the path of the published result once the run finished.

A wave whose marker is missing is ignored and redone under a new id, so a stop in the
middle of a write never leaves half a wave in the result.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources import snapshots


class RunStopped(RuntimeError):
    """Raised when a run is stopped on purpose between waves."""


def _unit_text(unit: tuple) -> str:
    return json.dumps([v.isoformat() if isinstance(v, dt.date) else v for v in unit])


def _unit_from(text: str, like: tuple | None = None) -> tuple:
    vals = json.loads(text)
    out = []
    for v in vals:
        if isinstance(v, str) and len(v) == 10 and v[4] == "-" and v[7] == "-":
            try:
                out.append(dt.date.fromisoformat(v))
                continue
            except ValueError:
                pass
        out.append(v)
    return tuple(out)


class WaveRun:
    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.run_dir = run_dir.rstrip("/")

    def _done_ids(self) -> list[str]:
        return sorted(snapshots.list_names(self.spark, f"{self.run_dir}/done"))

    def done_units(self) -> set[tuple]:
        units: set[tuple] = set()
        for wid in self._done_ids():
            text = snapshots.read_text(self.spark, f"{self.run_dir}/done/{wid}")
            units.update(_unit_from(line) for line in text.splitlines() if line.strip())
        return units

    def columns(self) -> list[str] | None:
        path = f"{self.run_dir}/columns"
        if not snapshots.exists(self.spark, path):
            return None
        return json.loads(snapshots.read_text(self.spark, path))

    def save_columns(self, columns: list[str]) -> None:
        snapshots.write_text(self.spark, f"{self.run_dir}/columns", json.dumps(columns))

    def commit_wave(self, rows: DataFrame, units: list[tuple], **beside: DataFrame) -> str:
        """Write a wave's rows, and further tables under their names, then record its units."""
        wid = uuid.uuid4().hex
        for name, table in beside.items():
            table.write.parquet(f"{self.run_dir}/{name}/{wid}")
        rows.write.mode("errorifexists").parquet(f"{self.run_dir}/waves/{wid}")
        snapshots.write_text(
            self.spark, f"{self.run_dir}/done/{wid}", "\n".join(_unit_text(u) for u in units)
        )
        return wid

    def staged_paths(self, name: str = "waves") -> list[str]:
        """Folders of the committed waves' rows, or of a table written beside them."""
        return [f"{self.run_dir}/{name}/{wid}" for wid in self._done_ids()]

    def staged(self, columns: list[str]) -> DataFrame:
        """Rows of every committed wave (an empty, typed frame when there is none)."""
        paths = self.staged_paths()
        if paths:
            return self.spark.read.parquet(*paths)
        schema = ", ".join(f"`{c}` {'int' if c == 'Country' else 'string'}" for c in columns)
        return self.spark.createDataFrame([], schema)

    def published(self) -> str | None:
        path = f"{self.run_dir}/result"
        if not snapshots.exists(self.spark, path):
            return None
        return snapshots.read_text(self.spark, path).strip()

    def publish(self, result: DataFrame) -> str:
        path = f"{self.run_dir}/snapshots/{uuid.uuid4().hex}"
        result.write.mode("errorifexists").parquet(path)
        if not snapshots.write_text(self.spark, f"{self.run_dir}/result", path):
            return self.published()
        return path
