"""Insert-ignore with several unique keys against a brute-force walk of the batch."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators import insert_ignore
from tidewater.operators.insert_ignore import kept_rows, new_rows_single_key
from tidewater.plans import feed, warehouse
from tidewater.sources import snapshots
from tidewater.sources.tables import read_table
from tidewater.sources.warehouse import LoadRejected, TransactionTable, WarehouseTable

SCHEMA = "seq INT, v STRING, i STRING, note STRING"


def walk(batch, target, keys):
    """The rule stated directly: walk in seq order, keep a row unless a non-null key value
    was seen in the target or in an earlier kept row."""
    used = {k: {t[k] for t in target if t[k] is not None} for k in keys}
    kept = []
    for row in sorted(batch, key=lambda r: r["seq"]):
        if any(row[k] is not None and row[k] in used[k] for k in keys):
            continue
        for k in keys:
            if row[k] is not None:
                used[k].add(row[k])
        kept.append(row["seq"])
    return sorted(kept)


# Made-up rows with the awkward cases: repeats of a whole key pair, a voucher shared by
# two ids, an id under two vouchers, null ids, a chain where a skipped row must not
# block a later one, and clashes with the target on either key.
BATCH = [
    (1, "V1", "I1", "first"),
    (2, "V1", "I1", "exact repeat"),
    (3, "V2", "I1", "id clashes with kept row 1"),
    (4, "V3", None, "null id"),
    (5, "V3", None, "voucher clashes with row 4"),
    (6, "V4", None, "null id, new voucher"),
    (7, "V5", "I2", "kept"),
    (8, "V5", "I3", "voucher clashes with 7"),
    (9, "V6", "I3", "clashes only with skipped 8: kept"),
    (10, "V7", "T1", "id in target"),
    (11, "T2", "I9", "voucher in target"),
    (12, "V8", "I9", "clashes only with skipped 11: kept"),
    (13, "V9", "I4", "component head"),
    (14, "V10", "I4", "skipped"),
    (15, "V10", "I5", "kept: 14 was skipped"),
    (16, "V9", "I5", "skipped: both keys taken"),
]
TARGET = [("T1x", "T1"), ("T2", "T2i")]


@pytest.fixture()
def frames(spark):
    batch = spark.createDataFrame(BATCH, SCHEMA)
    target = spark.createDataFrame(TARGET, "v STRING, i STRING")
    return batch, target


def test_two_keys_match_walk(spark, frames):
    batch, target = frames
    got = sorted(r["seq"] for r in kept_rows(batch, target, ["v", "i"], ["seq"]).collect())
    assert got == walk(batch.collect(), target.collect(), ["v", "i"])
    assert got == [1, 4, 6, 7, 9, 12, 13, 15]


def test_single_key_keeps_every_null(spark, frames):
    batch, target = frames
    got = sorted(r["seq"] for r in new_rows_single_key(batch, target, "i", ["seq"]).collect())
    assert got == walk(batch.collect(), target.collect(), ["i"])


def test_feed_batch_matches_walk(spark, sf001):
    got = warehouse.multi_key_insert_ignore(spark, sf001)
    batch = feed.batch(spark, sf001).select(*warehouse.BATCH_ROW).collect()
    target = read_table(spark, sf001, "loaded_transactions").select("Voucher", "InventTransId").collect()
    expected = walk(
        [{"seq": r["seq"], "Voucher": r["Voucher"], "InventTransId": r["InventTransId"]} for r in batch],
        [t.asDict() for t in target],
        ["Voucher", "InventTransId"],
    )
    assert sorted(r["seq"] for r in got.collect()) == expected


def test_null_voucher_rejects_whole_load(spark, sf001, tmp_path):
    table = TransactionTable(spark, f"{sf001}/loaded_transactions.parquet", str(tmp_path / "wh"))
    before = table.read().count()
    bad = spark.createDataFrame(
        [(1, None, "I1", "ITM", 1.0, "2024-01-01T00:00:00Z", "TH", None)],
        "seq INT, Voucher STRING, InventTransId STRING, ItemId STRING, Qty DOUBLE, TransDate STRING, "
        "Country STRING, FetchDate TIMESTAMP_NTZ",
    )
    with pytest.raises(LoadRejected):
        table.insert_ignore(bad, ["seq"])
    assert table.read().count() == before


def test_replayed_batch_inserts_nothing_twice(spark, sf001, tmp_path):
    table = TransactionTable(spark, f"{sf001}/loaded_transactions.parquet", str(tmp_path / "wh"))
    rows = spark.createDataFrame(
        [(1, "NEW-V1", "NEW-I1", "ITM", 1.0, "2024-01-01T10:00:00.250Z", "TH", None)],
        "seq INT, Voucher STRING, InventTransId STRING, ItemId STRING, Qty DOUBLE, TransDate STRING, "
        "Country STRING, FetchDate TIMESTAMP_NTZ",
    )
    before = table.read().count()
    first = table.insert_ignore(rows, ["seq"], batch_id=7).collect()
    again = table.insert_ignore(rows, ["seq"], batch_id=7).collect()
    assert len(first) == 1 and len(again) == 1
    assert table.read().count() == before + 1
    assert str(first[0]["TransDate"]) == "2024-01-01 10:00:00.250000"


def test_range_load_conflicts_and_audit(spark, sf001, tmp_path):
    """The range load keeps what the ordered walk keeps; every skipped row gets the first
    reason that holds; the audit row adds up."""
    ordered = sorted(
        feed._first_per_id(feed.fetch(spark, sf001)).collect(),
        key=lambda r: tuple(r[c] for c in feed.ORDER),
    )
    target = read_table(spark, sf001, "loaded_transactions").select("Voucher", "InventTransId", "LoadedAt").collect()
    keys = ["Voucher", "InventTransId"]
    batch = [{"seq": i, "Voucher": r["Voucher"], "InventTransId": r["InventTransId"]} for i, r in enumerate(ordered)]
    kept = set(walk(batch, [t.asDict() for t in target], keys))
    inserted = warehouse.feed_to_warehouse(spark, sf001, table_root=str(tmp_path / "wh1"))
    assert sorted(r["Voucher"] for r in inserted.collect()) == sorted(ordered[i]["Voucher"] for i in kept)

    t_v = {t["Voucher"]: t["LoadedAt"] for t in target}
    t_i = {t["InventTransId"]: t["LoadedAt"] for t in target if t["InventTransId"] is not None}
    expected = {}
    kept_v = set()
    for i, r in enumerate(ordered):
        if i in kept:
            kept_v.add(r["Voucher"])
            continue
        if r["Voucher"] in t_v:
            why, at = "voucher_in_target", t_v[r["Voucher"]]
        elif r["InventTransId"] is not None and r["InventTransId"] in t_i:
            why, at = "id_in_target", t_i[r["InventTransId"]]
        elif r["Voucher"] in kept_v:
            why, at = "voucher_in_batch", None
        else:
            why, at = "id_in_batch", None
        expected[(r["InventTransId"], r["Voucher"])] = (why, at)
    got = {(r["InventTransId"], r["Voucher"]): (r["reason"], r["target_loaded_at"])
           for r in warehouse.warehouse_conflicts(spark, sf001).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in expected.items()}
    assert all((v[1] is None) == (expected[k][1] is None) for k, v in got.items())

    audit = warehouse.load_audit(spark, sf001, table_root=str(tmp_path / "wh2")).first()
    assert audit["n_batch"] == len(ordered) and audit["n_inserted"] == len(kept)
    assert audit["n_skipped"] == len(ordered) - len(kept)
    assert audit["n_target_after"] == audit["n_target_before"] + audit["n_inserted"] == len(target) + len(kept)


def test_long_chain_and_shared_voucher(spark):
    # Made-up keys: a chain in which each row shares a key with the next, and one voucher
    # that many ids have.
    chain = [(n, f"V{(n + 1) // 2}", f"I{n // 2}", "") for n in range(3000)]
    shared = [(3000 + n, "SHARED", f"S{n}", "") for n in range(20_000)]
    batch = spark.createDataFrame(chain + shared, SCHEMA)
    target = spark.createDataFrame([], "v STRING, i STRING")
    got = sorted(r["seq"] for r in kept_rows(batch, target, ["v", "i"], ["seq"]).collect())
    rows = [dict(zip(("seq", "v", "i"), r)) for r in chain + shared]
    assert got == walk(rows, [], ["v", "i"])


def test_chain_of_a_million_rows_is_not_walked(spark, monkeypatch):
    # Made-up keys: each row shares one with the row before it, so every second row is kept.
    monkeypatch.setattr(insert_ignore, "_components", lambda *a: pytest.fail("rows were put into one group"))
    n = F.col("id")
    batch = spark.range(1_000_000).select(n.alias("seq"), F.floor((n + 1) / 2).alias("v"), F.floor(n / 2).alias("i"))
    target = spark.createDataFrame([], "v LONG, i LONG")
    got = kept_rows(batch, target, ["v", "i"], ["seq"]).agg(F.count("*"), F.sum(F.col("seq") % 2)).first()
    assert tuple(got) == (500_000, 0)


def test_made_up_batches_match_walk(spark):
    # Many small groups of keys at once, each in its own order: chains, forks and shared keys.
    rng, rows = random.Random(4), []
    for g in range(300):
        n = rng.randint(2, 14)
        rows += [(rng.random(), rng.choice([None, *[f"V{g}.{k}" for k in range(n)]]), rng.choice([None, *[f"I{g}.{k}" for k in range(n)]])) for _ in range(2 * n)]
    rows = [(seq, v, i, "") for seq, (_, v, i) in enumerate(sorted(rows, key=lambda r: r[0]))]
    marked = spark.createDataFrame(rows, SCHEMA).withColumn(insert_ignore._ROW_ID, F.col("seq").cast("long"))
    marked = marked.select(insert_ignore._ROW_ID, "v", "i", F.struct("seq", insert_ignore._ROW_ID).alias("_at"))
    kept = []
    while not marked.isEmpty():
        won, marked = insert_ignore._settle_chains(marked, ["v", "i"])
        kept += [r[0] for r in won.collect()]
    assert sorted(kept) == walk([dict(zip(("seq", "v", "i"), r)) for r in rows], [], ["v", "i"])


def test_timestamps_are_loaded_as_they_are(spark, tmp_path):
    at = dt.datetime(2024, 1, 2, 3, 4, 5, 600)
    rows = spark.createDataFrame([("V1", at)], "Voucher STRING, TransDate TIMESTAMP_NTZ")
    table = WarehouseTable(spark, f"{tmp_path}/t", "TransDate TIMESTAMP_NTZ, Voucher STRING, Note STRING", ["Voucher"])
    table.insert_ignore(rows, ["Voucher"])
    assert [tuple(r) for r in table.read().collect()] == [(at, "V1", None)]


def test_table_stays_readable_when_a_commit_stops(spark, tmp_path, monkeypatch):
    table = WarehouseTable(spark, f"{tmp_path}/t", "v STRING", ["v"])
    table.insert_ignore(spark.createDataFrame([("a",)], "v STRING"), ["v"])
    with monkeypatch.context() as m:
        m.setattr(snapshots, "write_text", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            table.insert_ignore(spark.createDataFrame([("b",)], "v STRING"), ["v"])
    (tmp_path / "t/_versions/.draft-left-behind").write_text("")
    assert [r["v"] for r in table.read().collect()] == ["a"]
    table.insert_ignore(spark.createDataFrame([("b",), ("a",)], "v STRING"), ["v"])
    assert sorted(r["v"] for r in table.read().collect()) == ["a", "b"]
