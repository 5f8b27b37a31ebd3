"""Page-chain rebuilding, slice failures and record ordinals on made-up response logs."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tidewater.plans import feed
from tidewater.sources import feed as fd

DAY = dt.date(2024, 1, 5)
EP = "https://erp.example/data/Trans"
BASE = EP + "?$filter=TransDate ge 2024-01-05T00:00:00Z&$top=100000"


def page(next_token=None, records=(), with_value=True):
    body = {"@odata.context": "ctx"}
    if with_value:
        body["value"] = [
            {"InventTransId": r, "Voucher": "V" + r, "ItemId": "I", "Qty": 1.5, "TransDate": "2024-01-05T01:00:00Z",
             "InventDim": {"InventSiteId": "S1", "InventBatchId": None}}
            for r in records
        ]
    if next_token is not None:
        body["@odata.nextLink"] = f"{BASE}&$skiptoken={next_token}"
    return json.dumps(body)


def url(token=None):
    return BASE if token is None else f"{BASE}&$skiptoken={token}"


# Made-up response log. TH: three pages whose ids are not in chain order, plus a page no
# link reaches. MY: token refused. SG: second page fails. VN: a page without 'value'.
# PH: two pages that link to each other after the first (a loop).
ROWS = [
    (1, EP, "TH", DAY, "token", "tok", 200, "{}"),
    (5, EP, "TH", DAY, "page", url(2), 200, page(None, ["c1"])),
    (3, EP, "TH", DAY, "page", url(), 200, page(1, ["a1", "a2"])),
    (4, EP, "TH", DAY, "page", url(1), 200, page(2, ["b1"])),
    (6, EP, "TH", DAY, "page", url(9), 200, page(None, ["zz"])),
    (10, EP, "MY", DAY, "token", "tok", 401, "{}"),
    (20, EP, "SG", DAY, "token", "tok", 200, "{}"),
    (21, EP, "SG", DAY, "page", url(), 200, page(1, ["s1"])),
    (22, EP, "SG", DAY, "page", url(1), 503, '{"error": "busy"}'),
    (30, EP, "VN", DAY, "token", "tok", 200, "{}"),
    (31, EP, "VN", DAY, "page", url(), 200, page(None, with_value=False)),
    (40, EP, "PH", DAY, "token", "tok", 200, "{}"),
    (41, EP, "PH", DAY, "page", url(), 200, page(1, ["p1"])),
    (42, EP, "PH", DAY, "page", url(1), 200, page(2, ["p2"])),
    (43, EP, "PH", DAY, "page", url(2), 200, page(1, ["p3"])),
]
SCHEMA = (
    "response_id BIGINT, endpoint STRING, country STRING, request_day DATE, kind STRING, "
    "request_url STRING, status INT, body STRING"
)


@pytest.fixture(scope="module")
def log(spark):
    responses = spark.createDataFrame(ROWS, SCHEMA)
    accounts = spark.createDataFrame(
        [("TH", 1, "a"), ("MY", 2, "b"), ("SG", 3, "c"), ("VN", 4, "d"), ("PH", 5, "e")],
        "country STRING, position INT, client_ref STRING",
    )
    return fd.feed_log(responses, accounts).cache()


def test_chain_positions(log):
    got = {r["response_id"]: (r["page_no"], r["is_last"]) for r in fd.chain_pages(log).collect()}
    assert got[3] == (1, False) and got[4] == (2, False) and got[5] == (3, True)
    assert got[6] == (None, False)
    assert got[21] == (1, False) and got[22] == (2, True)
    assert got[31] == (1, True)
    assert got[41] == (1, False) and got[42] == (2, False) and got[43] == (3, True)


def test_slice_outcomes(log):
    status = {r["country"]: r for r in fd.slice_status(log, fd.chain_pages(log)).collect()}
    assert status["TH"]["slice_ok"] and status["VN"]["slice_ok"] and status["PH"]["slice_ok"]
    assert (status["MY"]["stage"], status["MY"]["status"], status["MY"]["pages_before"]) == ("token", 401, 0)
    assert (status["SG"]["stage"], status["SG"]["status"], status["SG"]["pages_before"]) == ("page", 503, 1)


def test_records_in_chain_order(log):
    recs = fd.records(log).collect()
    th = sorted((r["rank"], r["InventTransId"]) for r in recs if r["country"] == "TH")
    assert th == [(1, "a1"), (2, "a2"), (3, "b1"), (4, "c1")]
    sg = [r for r in recs if r["country"] == "SG"]
    assert [r["slice_ok"] for r in sg] == [False]
    assert not [r for r in recs if r["country"] == "VN"]
    ph = sorted((r["rank"], r["InventTransId"]) for r in recs if r["country"] == "PH")
    assert ph == [(1, "p1"), (2, "p2"), (3, "p3")]
    one = next(r for r in recs if r["InventTransId"] == "a1")
    assert one["InventSiteId"] == "S1" and one["InventBatchId"] is None and one["Qty"] == 1.5


def test_fetch_rows_number_whole_slices(log):
    rows = fd.fetch_rows(fd.records(log)).collect()
    order = [r["InventTransId"] for r in sorted(rows, key=lambda r: r["seq"])]
    assert order == ["a1", "a2", "b1", "c1", "p1", "p2", "p3"]
    assert sorted(r["seq"] for r in rows) == list(range(1, 8))


def test_bodies_are_read_once_and_records_never_shuffled(spark, log):
    pages = fd.chain_pages(log).checkpoint()
    rows = fd.fetch_rows(fd.records(log, pages, fd.slice_status(log, pages).checkpoint()))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    above = plan[: plan.index("Generate posexplode")]
    assert plan.count("Generate posexplode") == 1 and "Join" not in above and "Aggregate" not in above


def test_fields_by_exact_name(spark, tmp_path):
    columns = SCHEMA.replace("status INT", "status INT, received_at TIMESTAMP")
    rows = [(*r[:7], dt.datetime(2024, 1, 6), r[7]) for r in ROWS]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/feed_responses.parquet")
    spark.createDataFrame([("TH", 1, "a")], "country STRING, position INT, client_ref STRING").write.parquet(f"{tmp_path}/feed_accounts.parquet")
    some = feed.select_fields(spark, str(tmp_path), ["Qty", "InventBatchId", "itemid", "ItemId"]).collect()
    assert [tuple(r)[:5] for r in some] == [(1.5, None, None, "I", "TH")] * 4
    every = feed.select_fields(spark, str(tmp_path), None)
    assert every.columns == ["InventDim", "InventTransId", "ItemId", "Qty", "TransDate", "Voucher", "Country", "FetchDate"]
    assert sorted(r["InventTransId"] for r in every.collect()) == ["a1", "a2", "b1", "c1"]
    failed = feed.feed_day(spark, str(tmp_path), output_path=f"{tmp_path}/out")
    assert failed.count() == 4 and spark.read.parquet(f"{tmp_path}/out/failed_slices").count() == 0
    assert feed.day_window_filter(spark, str(tmp_path), [("Trans", "Voucher")]).count() == 0


def test_date_field_is_that_of_the_first_text_in_the_address():
    configured = [("OrderLines", "shipped"), ("Sales", "ordered")]
    assert [feed.date_field(a, configured) for a in ("/SalesOrderLines", "/SalesOrders", "/Trans")] == ["shipped", "ordered", "TransDate"]
