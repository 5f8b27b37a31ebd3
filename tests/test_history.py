"""The history that grows by days, and the versions in it, against the merge in one go."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.plans import archives, history


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_parts_add_up_to_the_merge(spark, data_root, tmp_path, folder):
    path, root = f"{data_root}/{folder}", str(tmp_path / "table")
    base = archives.stored_history(spark, path)
    first = history.history_daily_append(spark, path, end=dt.date(2024, 1, 20), root=root)
    kept = {f: f.stat().st_mtime_ns for f in (tmp_path / "table/written").rglob("*.parquet")}
    added = history.history_daily_append(spark, path, root=root)
    assert first.exceptAll(added).count() == 0
    assert all(f.stat().st_mtime_ns == t for f, t in kept.items())  # nothing is rewritten
    merged = archives.merged_members(spark, path)
    rows = added.drop("added_on")
    assert same(base.distinct().unionByName(rows).select(merged.columns), merged)
    assert history.history_daily_append(spark, path, root=root).count() == added.count()
    assert same(history.history_daily_append(spark, path), added)  # one day at a time or all at once


def test_equal_fingerprints_are_compared_in_full(spark, tmp_path, monkeypatch):
    # Made-up rows that all have the same fingerprint, as if the hash had failed.
    monkeypatch.setattr(history, "_fingerprint", lambda columns: F.lit(7).cast("long"))
    table = history.GrowingHistory(spark, str(tmp_path), spark.createDataFrame([("a", None), ("b", "1")], "x string, y string"))
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    rows = [("a", None, days[0]), ("b", "2", days[1]), ("b", "2", days[0]), (None, None, days[1])]
    table.append(spark.createDataFrame(rows, "x string, y string, added_on date"), days)
    assert {tuple(r) for r in table.added().select("x", "y", "added_on").collect()} == {("b", "2", days[0]), (None, None, days[1])}
    later = dt.date(2024, 1, 3)
    table.append(spark.createDataFrame([("b", "2", "new", later), ("b", "2", None, later)], "x string, y string, z string, added_on date"), [later])
    rows = [(r["x"], r["y"], r["z"]) for r in table.read().collect()]
    assert len(rows) == 5 and set(rows) == {(None, None, None), ("a", None, None), ("b", "1", None), ("b", "2", None), ("b", "2", "new")}


@pytest.mark.parametrize("tasks", [1, 40])
def test_versions_hold_until_the_next(spark, data_root, tasks):
    path = f"{data_root}/sf0.001"
    got = history.member_version_timeline(spark, path, tasks)
    columns = [c for c in got.columns if c not in ("version_no", "valid_to", "is_current")]
    order = ["last_visit", *[c for c in columns if c not in ("Country", "member_id", "last_visit")]]
    versions = {}
    for r in archives.merged_members(spark, path).where("member_id is not null").collect():
        versions.setdefault((r["Country"], r["member_id"]), []).append(r)
    expected = []
    for rows in versions.values():
        rows.sort(key=lambda r: [(r[c] is not None, r[c] or "") for c in order])
        for n, (r, after) in enumerate(zip(rows, [*rows[1:], None]), 1):
            expected.append((*[r[c] for c in columns], n, after and after["last_visit"], after is None))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
    assert same(got.where("is_current").select(columns), archives.members_latest(spark, path).select(columns))
