"""The refreshed table against the jobs that find stale rows and insert new ones."""

from pyspark.sql import functions as F

from tidewater.plans import warehouse
from tidewater.sources.tables import read_table


def test_refresh_corrects_adds_and_keeps(spark, sf001, tmp_path):
    root = str(tmp_path / "table")
    rows = {r["Voucher"]: r.asDict() for r in warehouse.warehouse_refresh(spark, sf001, root).collect()}
    old = {r["Voucher"]: r.asDict() for r in read_table(spark, sf001, "loaded_transactions").collect()}
    stale = {r["Voucher"]: r for r in warehouse.stale_warehouse_rows(spark, sf001).collect() if set(r["changed"]) - {"Voucher"}}
    new = {r["Voucher"] for r in warehouse.feed_to_warehouse(spark, sf001).collect()}
    assert {v for v, r in rows.items() if r["action"] == "updated"} == set(stale) and stale
    assert {v for v, r in rows.items() if r["action"] == "inserted"} == new and new
    assert set(rows) == set(old) | new
    for voucher, r in rows.items():
        values = {c: r[c] for c in ("ItemId", "Qty", "TransDate", "Country")}
        if r["action"] == "updated":
            assert values == {c: stale[voucher][f"feed_{c}"] for c in values} and r["InventTransId"] == old[voucher]["InventTransId"]
        elif r["action"] == "unchanged":
            assert {c: v for c, v in r.items() if c != "action"} == old[voucher]
    again = warehouse.warehouse_refresh(spark, sf001, root)
    assert again.where(F.col("action") != "unchanged").count() == 0 and again.count() == len(rows)
