"""The members-data merge against the merge rules applied directly with ``zipfile`` and
``csv`` over the same tables, and snapshot publishing."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
import zipfile

import pyarrow.parquet as pq
import pytest

from tidewater.functions import NA_TOKENS
from tidewater.plans import archives

COLUMNS = ["member_id", "display_name", "tier", "points", "joined_on", "last_visit", "home_store",
           "email", "phone", "opt_in", "note", "Country", "city"]


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def merge_directly(folder, start=dt.date(2024, 1, 1), end=dt.date(2024, 2, 29), dataset="members-data",
                   columns=COLUMNS, history=True):
    buckets = {r["bucket"]: r["country"] for r in _table(folder, "bucket_map")}
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    prefixes = tuple(f"{dataset}-export-{d:%d-%m-%Y}" for d in days)
    rows = set()
    for h in _table(folder, "member_history") if history else []:
        rows.add(tuple(h.get(c) for c in columns))
    na = set(NA_TOKENS)
    for obj in _table(folder, "member_exports"):
        if obj["bucket"] not in buckets or not obj["object_key"].startswith(prefixes):
            continue
        try:
            z = zipfile.ZipFile(io.BytesIO(obj["body"]))
        except zipfile.BadZipFile:
            continue
        for info in z.infolist():
            if info.is_dir() or not info.filename.endswith(".csv"):
                continue
            try:
                text = z.read(info).decode("utf-8")
            except (UnicodeDecodeError, zipfile.BadZipFile):
                continue
            text = text.removeprefix("\ufeff")
            records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
            if not records:
                continue
            header, data = records[0], records[1:]
            for rec in data:
                rec = rec + [None] * (len(header) - len(rec))
                values = {h: (None if v is None or v in na else v) for h, v in zip(header, rec)}
                values["Country"] = buckets[obj["bucket"]]
                rows.add(tuple(values.get(c) for c in columns))
    return rows


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_merge_matches_direct_rules(spark, data_root, name):
    folder = os.path.join(data_root, name)
    got = archives.archive_ingest(spark, folder).select(*COLUMNS).collect()
    got_rows = [tuple(r) for r in got]
    assert len(got_rows) == len(set(got_rows))
    assert set(got_rows) == merge_directly(folder)


def test_counts_over_the_merge(spark, sf0001):
    from collections import Counter

    rows = merge_directly(sf0001)
    tiers = Counter((r[COLUMNS.index("Country")], r[COLUMNS.index("tier")]) for r in rows)
    got = {(r["Country"], r["tier"]): r["n_rows"] for r in archives.members_by_tier(spark, sf0001).collect()}
    assert got == dict(tiers)
    versions = Counter((r[COLUMNS.index("Country")], r[COLUMNS.index("member_id")]) for r in rows)
    got = {(r["Country"], r["member_id"]): r["versions"] for r in archives.merged_member_versions(spark, sf0001).collect()}
    assert got == dict(versions)
    exact = Counter(c for c, m in {(r[COLUMNS.index("Country")], r[0]) for r in rows} if m is not None)
    for r in archives.distinct_member_estimate(spark, sf0001).collect():
        assert abs(r["est_members"] - exact[r["Country"]]) <= 0.02 * exact[r["Country"]] + 1


def test_publish_then_rerun_is_idempotent(spark, sf0001, tmp_path):
    root = str(tmp_path / "members")
    first = archives.archive_snapshot_publish(spark, sf0001, table_root=root)
    second = archives.archive_snapshot_publish(spark, sf0001, table_root=root)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    assert first.exceptAll(archives.archive_ingest(spark, sf0001)).count() == 0


def _listed_objects(folder):
    """Objects of configured buckets whose key starts with a dataset's export prefix."""
    buckets = {r["bucket"]: r["country"] for r in _table(folder, "bucket_map")}
    start = dt.date(2024, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(60)]
    for obj in _table(folder, "member_exports"):
        if obj["bucket"] not in buckets:
            continue
        for ds in ("members-data", "member-vouchers"):
            for d in days:
                if obj["object_key"].startswith(f"{ds}-export-{d:%d-%m-%Y}"):
                    yield obj, ds, d


def _open(body):
    try:
        return zipfile.ZipFile(io.BytesIO(body))
    except zipfile.BadZipFile:
        return None


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_members_and_rejects(spark, data_root, name):
    folder = os.path.join(data_root, name)
    members, rejects = set(), set()
    for obj, _, _ in _listed_objects(folder):
        z = _open(obj["body"])
        if z is None:
            rejects.add((obj["bucket"], obj["object_key"], None, "not_zip"))
            continue
        for info in z.infolist():
            if info.is_dir():
                continue
            members.add((obj["bucket"], obj["object_key"], info.filename, info.file_size, info.filename.endswith(".csv")))
            if info.filename.endswith(".csv") and info.file_size == 0:
                rejects.add((obj["bucket"], obj["object_key"], info.filename, "empty_member"))
    got = {tuple(r) for r in archives.zip_member_listing(spark, folder).collect()}
    assert got == members
    assert {tuple(r) for r in archives.archive_rejects(spark, folder).collect()} == rejects


def test_header_drift_and_counts(spark, sf0001):
    from collections import defaultdict

    drift = defaultdict(lambda: {"days": [], "members": set(), "pos": set()})
    counts = defaultdict(lambda: [0, 0, 0])
    for obj, ds, day in _listed_objects(sf0001):
        counts[(obj["bucket"], ds, day)][0] += 1
        z = _open(obj["body"])
        if z is None:
            continue
        for info in z.infolist():
            if info.is_dir() or not info.filename.endswith(".csv"):
                continue
            counts[(obj["bucket"], ds, day)][1] += 1
            try:
                text = z.read(info).decode("utf-8").removeprefix("\ufeff")
            except UnicodeDecodeError:
                continue
            records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
            if not records:
                continue
            counts[(obj["bucket"], ds, day)][2] += len(records) - 1
            for pos, col in enumerate(records[0]):
                d = drift[(ds, col)]
                d["days"].append(day)
                d["members"].add((obj["bucket"], obj["object_key"], info.filename))
                d["pos"].add(pos)
    got = {(r["dataset"], r["column_name"]): r for r in archives.member_schema_drift(spark, sf0001).collect()}
    assert set(got) == set(drift)
    for k, d in drift.items():
        assert (got[k]["first_day"], got[k]["last_day"]) == (min(d["days"]), max(d["days"]))
        assert (got[k]["n_members"], got[k]["n_positions"]) == (len(d["members"]), len(d["pos"]))
    audit = {(r["bucket"], r["dataset"], r["export_day"]): [r["n_objects"], r["n_members"], r["n_records"]]
             for r in archives.ingest_counts(spark, sf0001).collect()}
    assert len(audit) == 4 * 2 * 60
    for k, v in audit.items():
        assert v == counts.get(k, [0, 0, 0])


def test_raw_records_and_null_tokens(spark, sf0001):
    from tidewater.functions import NA_TOKENS as tokens

    expected = {}
    for obj, _, _ in _listed_objects(sf0001):
        z = _open(obj["body"])
        if z is None:
            continue
        for info in z.infolist():
            if info.is_dir() or not info.filename.endswith(".csv"):
                continue
            try:
                text = z.read(info).decode("utf-8").removeprefix("\ufeff")
            except UnicodeDecodeError:
                continue
            records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
            if not records:
                continue
            header = records[0]
            for no, rec in enumerate(records[1:], start=1):
                rec = rec + [None] * (len(header) - len(rec))
                expected[(obj["bucket"], obj["object_key"], info.filename, no)] = dict(zip(header, rec))
    raw = {(r["bucket"], r["object_key"], r["member"], r["record_no"]): dict(r["fields"])
           for r in archives.zip_csv_scan(spark, sf0001).collect()}
    assert raw == expected
    cleaned = {(r["bucket"], r["object_key"], r["member"], r["record_no"]): dict(r["fields"])
               for r in archives.na_to_null_scan(spark, sf0001).collect()}
    na = set(tokens)
    assert cleaned == {k: {n: (None if v is None or v in na else v) for n, v in f.items()} for k, f in expected.items()}


VOUCHER_COLUMNS = ["voucher_code", "member_id", "campaign", "issued_at", "value", "redeemed_at", "status", "Country"]


def test_vouchers_and_campaigns(spark, sf0001):
    from collections import defaultdict

    expected = merge_directly(sf0001, dataset="member-vouchers", columns=VOUCHER_COLUMNS, history=False)
    got = {tuple(r) for r in archives.voucher_ingest(spark, sf0001).select(*VOUCHER_COLUMNS).collect()}
    assert got == expected

    versions = defaultdict(list)
    for code, _, campaign, issued, value, _, status, country in expected:
        plain = value is not None and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value.strip())
        at = _visit_time(issued)
        first = (at is None, at or dt.datetime.min, campaign is None, campaign or "")
        versions[(country, code)].append((first, (status or "").strip().lower() == "redeemed", float(value) if plain else None))
    summary = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for (country, _), seen in versions.items():
        campaign = min(v[0] for v in seen)[3] or None
        redeemed, worth = any(v[1] for v in seen), max((v[2] for v in seen if v[2] is not None), default=0.0)
        total = summary[(country, campaign)]
        for i, x in enumerate((1, int(redeemed), worth, worth * redeemed)):
            total[i] += x
    rows = archives.voucher_redemption_by_campaign(spark, sf0001).collect()
    got = {(r["Country"], r["campaign"]): [r["n_vouchers"], r["n_redeemed"], r["issued_value"] or 0.0, r["redeemed_value"] or 0.0] for r in rows}
    assert got.keys() == summary.keys()
    for k, v in summary.items():
        assert got[k] == pytest.approx(v)


def _visit_time(text):
    try:
        return dt.datetime.fromisoformat(text) if text is not None else None
    except ValueError:
        return None


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_member_tier_changes(spark, data_root, name):
    from collections import defaultdict

    folder = os.path.join(data_root, name)
    versions = defaultdict(list)
    for r in merge_directly(folder):
        row = dict(zip(COLUMNS, r))
        tier = (row["tier"] or "").strip().lower()
        if row["member_id"] is None or not tier:
            continue
        versions[(row["Country"], row["member_id"])].append((_visit_time(row["last_visit"]), tier))
    ladder = {t: i for i, t in enumerate(archives.TIER_LADDER)}
    expected = {}
    for key, vs in versions.items():
        if len({t for _, t in vs}) < 2:
            continue
        dated = sorted(v for v in vs if v[0] is not None)
        undated = sorted(t for v, t in vs if v is None)
        first = dated[0][1] if dated else undated[0]
        last = dated[-1][1] if dated else undated[-1]
        if first in ladder and last in ladder:
            a, b = ladder[first], ladder[last]
            direction = "up" if b > a else "down" if b < a else "back"
        else:
            direction = None
        expected[key] = (len(vs), first, last, direction)
    got = {
        (r["Country"], r["member_id"]): (r["n_versions"], r["first_tier"], r["last_tier"], r["direction"])
        for r in archives.member_tier_changes(spark, folder).collect()
    }
    assert got == expected
    assert expected, "the merged history should hold tier changes"


def test_latest_version_of_each_member(spark, sf0001):
    best = {}
    order = ["last_visit"] + [c for c in COLUMNS if c not in ("member_id", "Country", "last_visit")]
    for r in merge_directly(sf0001):
        row = dict(zip(COLUMNS, r))
        key, rank = (row["Country"], row["member_id"]), [(row[c] is not None, row[c] or "") for c in order]
        if row["member_id"] is not None and (key not in best or rank > best[key][0]):
            best[key] = rank, r
    got = [tuple(r) for r in archives.members_latest(spark, sf0001).select(*COLUMNS).collect()]
    assert sorted(got, key=repr) == sorted((r for _, r in best.values()), key=repr)


def test_history_may_be_missing(spark, sf0001, tmp_path):
    for history in (None, str(tmp_path / "none.parquet")):
        found = archives.history_scan(spark, sf0001, history)
        assert found.columns == COLUMNS and found.count() == 0
    assert archives.history_scan(spark, sf0001).count() == len(_table(sf0001, "member_history"))


def _zipped(**members):
    body = io.BytesIO()
    with zipfile.ZipFile(body, "w") as z:
        for name, text in members.items():
            z.writestr(f"{name}.csv", text)
    return body.getvalue()


def test_long_fields_and_rejects(spark, tmp_path):
    # Made-up exports: a note of a million characters, a record with too many values, a
    # member that is not UTF-8, one without content and an object that is no archive.
    note = "x" * 1_000_000
    day = dt.datetime(2024, 1, 2)
    objects = [
        ("b1", "members-data-export-02-01-2024", day, _zipped(a=f"member_id,note\n1,{note}\n2,NA\n3,c,extra\n", b=b"\xff\xfe", c="")),
        ("b1", "members-data-export-03-01-2024", day, b"no archive"),
    ]
    rows = [(b, k, t, len(x), bytearray(x)) for b, k, t, x in objects]
    spark.createDataFrame(rows, "bucket STRING, object_key STRING, last_modified TIMESTAMP, size BIGINT, body BINARY").write.parquet(f"{tmp_path}/member_exports.parquet")
    spark.createDataFrame([("b1", 7)], "bucket STRING, country INT").write.parquet(f"{tmp_path}/bucket_map.parquet")
    got = archives.archive_ingest(spark, str(tmp_path), history=None, root=f"{tmp_path}/out").select("member_id", "note", "Country")
    assert sorted(map(tuple, got.collect())) == [("1", note, 7), ("2", None, 7), ("3", "c", 7)]
    rejects = spark.read.parquet(f"{tmp_path}/out/rejects/*")
    assert sorted((r["member"] or "", r["record_no"] or 0, r["reason"]) for r in rejects.collect()) == [
        ("", 0, "not_zip"), ("a.csv", 3, "extra_values"), ("b.csv", 0, "not_utf8"), ("c.csv", 0, "empty_member"),
    ]
