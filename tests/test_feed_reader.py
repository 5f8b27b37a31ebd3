"""The feed as a data source: what it asks for, and what becomes of failed slices."""

import datetime as dt
import json

from tidewater.plans import feed
from tidewater.sources.feed_reader import Slice, read_feed

FIELDS = ["InventTransId", "Qty", "Other"]


def answers(log):
    """A made-up feed that notes every request in a file: two pages a slice, an error on a
    second page for country B, a refused token for C and none at all for D."""

    def fetch(part, url):
        with open(log, "a") as file:
            file.write(f"{part.country} {part.day} {url}\n")
        if url is None:
            return (401 if part.country == "C" else 200), ""
        if url.startswith("next"):
            return (503, "") if part.country == "B" else (200, json.dumps({"value": [{"InventTransId": None, "Qty": 2}]}))
        if part.country == "D":
            return 200, "{}"
        return 200, json.dumps({"value": [{"InventTransId": "T1", "Qty": 1.5, "Other": 7}], "@odata.nextLink": "next"})

    return fetch


def test_requests_name_day_fields_and_limit(spark, tmp_path):
    slices = [Slice("https://feed.invalid/data/Trans", c, dt.date(2024, 1, d)) for c in "ABCD" for d in (1, 2)]
    log = str(tmp_path / "requests")
    rows = read_feed(spark, answers(log), slices, FIELDS, 50).where("Country in ('A', 'B', 'C', 'D') and FetchDate < timestamp_ntz'2024-01-02'")
    got = {(r["Country"], r["record_no"]): tuple(r[f] for f in [*FIELDS, "failed_stage", "failed_status"]) for r in rows.collect()}
    assert got == {
        ("A", 1): ("T1", 1.5, "7", None, None), ("A", 2): (None, 2.0, None, None, None),
        ("B", None): (None, None, None, "page", 503), ("C", None): (None, None, None, "token", 401),
    }
    asked = (tmp_path / "requests").read_text().splitlines()
    assert all(" 2024-01-01 " in line for line in asked)  # the other day was never requested
    first = "https://feed.invalid/data/Trans?$filter=TransDate ge 2024-01-01T00:00:00Z and TransDate le 2024-01-01T23:59:59Z&$top=50&$select=InventTransId,Qty,Other"
    assert f"A 2024-01-01 {first}" in asked
    none = read_feed(spark, answers(log), slices, FIELDS).where("Country = 'Z'")
    assert none.count() == 0 and len((tmp_path / "requests").read_text().splitlines()) == len(asked)


def test_failed_slices_are_listed(spark, tmp_path):
    slices = [Slice("feed", c, dt.date(2024, 1, 1)) for c in "ABC"] + [Slice("feed", "A", dt.date(2023, 1, 1))]
    rows = feed.feed_pushdown_read(spark, answers(str(tmp_path / "log")), slices, FIELDS, output_path=f"{tmp_path}/out")
    assert sorted((r["Country"], r["record_no"]) for r in rows.collect()) == [("A", 1), ("A", 2)]
    failed = spark.read.parquet(f"{tmp_path}/out/failed_slices").collect()
    assert sorted((r["Country"], r["failed_stage"], r["failed_status"]) for r in failed) == [("B", "page", 503), ("C", "token", 401)]


def test_reads_in_a_session_with_default_settings(spark, tmp_path):
    spark.conf.unset("spark.sql.python.filterPushdown.enabled")
    slices = [Slice("feed", c, dt.date(2024, 1, 1)) for c in "AB"]
    rows = read_feed(spark, answers(str(tmp_path / "log")), slices, FIELDS).where("Country = 'A'")
    assert [r["record_no"] for r in rows.collect()] == [1, 2]
    assert all(line.startswith("A ") for line in (tmp_path / "log").read_text().splitlines())
