"""Drop-file selection, line tagging, the per-tag split and tender CSV reading on
made-up files."""

from __future__ import annotations

import datetime as dt

import pytest

from tidewater.plans import blocks, warehouse
from tidewater.plans.resumable import RunStopped
from tidewater.sources import drops

SCHEMA = "folder STRING, file_name STRING, mtime TIMESTAMP, size BIGINT, body BINARY"
T0 = dt.datetime(2024, 1, 3, 2, 0, 0)

# Made-up drop files: two POS days, a file with an unknown tag and a trailer line, a
# blank file, a file that is not UTF-8, names without a date or with an impossible one.
POS_A = (
    "  SUM|index|guestcheckid|store|net\n"
    "SUM|1|G1|ST1|10.5\n"
    "\n"
    "KDS|guestcheckid|station|bump_secs\n"
    "KDS|G1|grill|30\n"
    "SUMMARY|2 lines\n"
    "XXX|junk  \n"
)
POS_B = (
    "SUM|index|guestcheckid|store|net\n"
    "SUM|index|guestcheckid|store|net\n"
    "SUM|2|G2|ST1|\n"
    "SUM|3|G3|ST1|7.0|extra\n"
    "KDS|guestcheckid|station|bump_secs\n"
    "KDS|G2|fry\n"
)
FILES = [
    ("db", "pos_ST1_T1_2024-01-02", POS_A.encode()),
    ("db", "pos_ST1_T1_2024-1-3", POS_B.encode()),
    ("db", "pos_ST1_T1_2024-02-30", b"SUM|x\n"),
    ("db", "pos_ST1_T1_nodate", b"SUM|x\n"),
    ("db", "pos_ST1_T2_2024-01-04", b"  \n\t\n"),
    ("db", "pos_ST1_T3_2024-01-05", b"SUM|\xff\xfe\n"),
    ("db", "tender_ST1_T1_2024-01-02", b"store,business_date,tender,amount,checks\nST1,2024-01-02,cash,10.50,3\nST1,2024-01-02,card,,1\n"),
    ("db", "tender_ST1_T1_2024-01-03", b"tender,store,business_date,checks,amount\nqr,ST1,2024-01-03,2,4.25\n"),
]


@pytest.fixture(scope="module")
def files(spark):
    rows = [(f, n, T0 + dt.timedelta(hours=i), len(b), bytearray(b)) for i, (f, n, b) in enumerate(FILES)]
    return spark.createDataFrame(rows, SCHEMA)


def test_selection_by_name_and_date(files):
    picked = drops.select_files(files, "db", "pos", dt.date(2024, 1, 1), dt.date(2024, 2, 29))
    assert sorted(r["file_name"] for r in picked.collect()) == [
        "pos_ST1_T1_2024-01-02", "pos_ST1_T1_2024-1-3", "pos_ST1_T2_2024-01-04", "pos_ST1_T3_2024-01-05",
    ]


def test_rejects_and_lines(files):
    picked = drops.select_files(files, "db", "pos", dt.date(2024, 1, 1), dt.date(2024, 2, 29))
    reasons = {r["file_name"]: r["reason"] for r in drops.rejects(picked).collect()}
    assert reasons == {"pos_ST1_T2_2024-01-04": "empty", "pos_ST1_T3_2024-01-05": "not_utf8"}
    lines = {(r["file_name"], r["line_no"]): (r["line"], r["datablock"]) for r in drops.tagged_lines(picked).collect()}
    assert lines[("pos_ST1_T1_2024-01-02", 1)] == ("SUM|index|guestcheckid|store|net", "SUM")
    assert lines[("pos_ST1_T1_2024-01-02", 6)] == ("SUMMARY|2 lines", "SUM")
    assert lines[("pos_ST1_T1_2024-01-02", 7)] == ("XXX|junk", "XXX")
    assert ("pos_ST1_T1_2024-01-02", 3) not in lines


def test_split_names_columns_by_first_header(files):
    picked = drops.select_files(files, "db", "pos", dt.date(2024, 1, 1), dt.date(2024, 2, 29))
    rows = blocks.split_rows(blocks.scanned_lines(picked)).collect()
    got = {(r["tag"], r["file_name"][11:], r["line_no"]): dict(r["fields"]) for r in rows}
    # Repeated header lines are dropped; short rows get nulls; the extra field is _c5.
    assert ("SUM", "2024-1-3", 1) not in got and ("SUM", "2024-1-3", 2) not in got
    assert got[("SUM", "2024-1-3", 3)] == {"SUM": "SUM", "index": "2", "guestcheckid": "G2", "store": "ST1", "net": "", "_c5": None}
    assert got[("SUM", "2024-1-3", 4)]["_c5"] == "extra"
    assert got[("KDS", "2024-1-3", 6)] == {"KDS": "KDS", "guestcheckid": "G2", "station": "fry", "bump_secs": None}
    assert got[("SUM", "2024-01-02", 6)]["index"] == "2 lines"
    assert not [k for k in got if k[0] == "XXX"]


def _as_table(spark, folder, made_up):
    rows = [("db", n, T0, len(b), bytearray(b)) for n, b in made_up]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/pos_drops.parquet")
    return str(folder)


def test_tender_types_do_not_follow_the_values(spark, tmp_path):
    # Made-up tender files: whole amounts only, columns in two orders and one bad value.
    made_up = [
        ("tender_ST1_T1_2024-01-02", b"store,business_date,tender,amount,checks,rank\nST1,2024-01-02,cash,10,3,1\nST1,2024-01-02,card,,1,2\n"),
        ("tender_ST1_T1_2024-01-03", b"\n tender,store,business_date,checks,amount,rank\nqr,ST1,2024-01-03,two,20,3\n"),
    ]
    folder = _as_table(spark, tmp_path, made_up)
    table = blocks.inferred_csv_scan(spark, folder)
    types = {"store": "string", "business_date": "date", "tender": "string", "amount": "double", "checks": "int"}
    assert dict(table.dtypes) == types | {"file_name": "string", "rank": "int"}
    got = sorted((r["tender"], r["amount"], r["checks"], r["rank"]) for r in table.collect())
    assert got == [("card", None, 1, 2), ("cash", 10.0, 3, 1), ("qr", 20.0, None, 3)]
    bad = [tuple(r) for r in blocks.tender_value_rejects(spark, folder).collect()]
    assert bad == [("tender_ST1_T1_2024-01-03", 3, "checks", "two")]


def test_split_writes_a_table_per_tag(spark, tmp_path):
    folder = _as_table(spark, tmp_path, [(n, b) for _, n, b in FILES])
    rows = blocks.block_split(spark, folder, root=f"{tmp_path}/split")
    kds = spark.read.parquet(f"{tmp_path}/split/tables/KDS")
    assert kds.columns == ["KDS", "guestcheckid", "station", "bump_secs"]
    assert sorted(tuple(r)[1:] for r in kds.collect()) == [("G1", "grill", "30"), ("G2", "fry", None)]
    tables = {p.name for p in (tmp_path / "split/tables").iterdir()}
    assert tables == {"SUM", "KDS"} == {r["tag"] for r in rows.collect()}
    assert spark.read.parquet(f"{tmp_path}/split/rejects").count() == 2


def test_late_file_of_a_finished_day_is_split(spark, tmp_path):
    # Made-up files; the third lands after the run finished its day and stopped.
    body = b"SUM|index|guestcheckid\nSUM|1|G1\n"
    names = ["pos_ST1_T1_2024-01-02", "pos_ST1_T1_2024-01-03", "pos_ST1_T2_2024-01-02"]
    folder = _as_table(spark, tmp_path, [(n, body) for n in names[:2]])
    run = f"{tmp_path}/run"
    with pytest.raises(RunStopped):
        blocks.block_split_resume(spark, folder, run_dir=run, days_per_wave=1, stop_after_waves=1)
    late = [("db", names[2], T0, len(body), bytearray(body))]
    spark.createDataFrame(late, SCHEMA).write.mode("append").parquet(f"{folder}/pos_drops.parquet")
    done = blocks.block_split_resume(spark, folder, run_dir=run, days_per_wave=1)
    assert sorted(r["file_name"] for r in done.collect()) == sorted(names)


def test_guest_checks_are_put_together_again(spark, tmp_path):
    # Made-up records of two checks; the second file is a copy of the first.
    body = (
        b"SUM|index|guestcheckid|store|business_date|net|tax\nSUM|1|G1|ST1|2024-01-02|10.5|x\nSUM|2|G2|ST1|2024-01-02|3|1\n"
        b"CMI|index|guestcheckid|menu_item|qty|price\nCMI|1|G1|tea|2|1.5\nCMI|2|G1|pie|one|4\n"
        b"CTD|index|guestcheckid|tender|amount\nCTD|1|G1|cash|4\nCTD|2|G1|card|6.5\n"
        b"OTS|index|guestcheckid|order_type\nOTS|1|G1|dine-in\nKDS|guestcheckid|station|bump_secs\nKDS|G1|grill|30\nKDS|G1|fry|45\n"
    )
    folder = _as_table(spark, tmp_path, [("pos_ST1_T1_2024-01-02", body), ("old_pos_ST1_T1_2024-01-02", body)])
    got = {r["guestcheckid"]: tuple(r)[1:] for r in blocks.guest_check_facts(spark, folder).collect()}
    assert got == {
        "G1": ("ST1", "2024-01-02", "dine-in", 10.5, None, 2, 3.0, None, None, 10.5, 45.0),
        "G2": ("ST1", "2024-01-02", None, 3.0, 1.0, 0, None, None, None, None, None),
    }
    root = f"{tmp_path}/checks"
    assert sorted(r["guestcheckid"] for r in warehouse.pos_checks_to_warehouse(spark, folder, root).collect()) == ["G1", "G2"]
    assert warehouse.pos_checks_to_warehouse(spark, folder, root).count() == 0


def test_csv_file_rejects(spark):
    # Made-up tender files: three share one column set (in any order), one has another
    # set, one repeats a name, one has a blank name, one is blank and one is not UTF-8.
    head = "store,business_date,tender,amount,checks"
    made_up = [
        ("db", "tender_ST1_T1_2024-01-02", f"{head}\nST1,2024-01-02,cash,1,1\n".encode()),
        ("db", "tender_ST1_T1_2024-01-03", b"  \n tender,store,business_date,checks,amount\nqr,ST1,2024-01-03,2,4\n"),
        ("db", "tender_ST1_T1_2024-01-04", f"{head}\n".encode()),
        ("db", "tender_ST1_T1_2024-01-05", b"store,business_date,tender,amount\nST1,2024-01-05,cash,1\n"),
        ("db", "tender_ST1_T1_2024-01-06", b"store,store,tender,amount,checks\n"),
        ("db", "tender_ST1_T1_2024-01-07", b"store,,tender,amount,checks\n"),
        ("db", "tender_ST1_T1_2024-01-08", b"\n \n"),
        ("db", "tender_ST1_T1_2024-01-09", b"store\xff\n"),
    ]
    rows = [(f, n, T0, len(b), bytearray(b)) for f, n, b in made_up]
    picked = drops.select_files(spark.createDataFrame(rows, SCHEMA), "db", "tender", dt.date(2024, 1, 1), dt.date(2024, 2, 29))
    got = sorted((r["file_name"][-2:], r["reason"]) for r in drops.csv_file_rejects(picked).collect())
    assert got == [("05", "column_set"), ("06", "bad_header"), ("07", "bad_header"), ("08", "empty"), ("09", "not_utf8")]


def test_csv_file_rejects_tie_goes_to_first_file(spark):
    # Made-up files: two column sets with one file each; the set of the first name wins.
    made_up = [
        ("db", "tender_ST1_T1_2024-01-03", b"a,b\n1,2\n"),
        ("db", "tender_ST1_T1_2024-01-02", b"a,c\n1,2\n"),
    ]
    rows = [(f, n, T0, len(b), bytearray(b)) for f, n, b in made_up]
    picked = drops.select_files(spark.createDataFrame(rows, SCHEMA), "db", "tender", dt.date(2024, 1, 1), dt.date(2024, 2, 29))
    got = [(r["file_name"], r["reason"]) for r in drops.csv_file_rejects(picked).collect()]
    assert got == [("tender_ST1_T1_2024-01-03", "column_set")]


def test_csv_files_read_like_csv(spark, tmp_path):
    # Made-up tender files: Windows line ends, quoted names, a byte order mark, and a line
    # break, a comma and a quote inside quoted values.
    names = ["tender_ST1_T1_2024-01-02", "tender_ST1_T1_2024-01-03", "tender_ST1_T1_2024-01-04", "tender_ST1_T1_2024-01-05"]
    bodies = [
        b"store,business_date,tender,amount,checks\r\nST1,2024-01-02,cash,1.5,1\r\n\r\nST1,2024-01-02,card,2,2\r\n",
        b'"store","business_date","tender","amount","checks"\n"ST1","2024-01-03","qr, ""new""","3","3"\n',
        b"\xef\xbb\xbf\n  store,business_date,tender,amount,checks\nST1,2024-01-04,cash,4,4\n",
        b'checks,amount,tender,business_date,store\n5,5,"gift\ncard",2024-01-05,"ST1"\n6,6,tab,2024-01-05\n',
    ]
    folder = _as_table(spark, tmp_path, list(zip(names, bodies, strict=True)))
    rows = {(r["tender"], r["store"], str(r["business_date"]), r["amount"], r["checks"]) for r in blocks.inferred_csv_scan(spark, folder).collect()}
    assert rows == {
        ("cash", "ST1", "2024-01-02", 1.5, 1), ("card", "ST1", "2024-01-02", 2.0, 2), ('qr, "new"', "ST1", "2024-01-03", 3.0, 3),
        ("cash", "ST1", "2024-01-04", 4.0, 4), ("gift\ncard", "ST1", "2024-01-05", 5.0, 5), ("tab", None, "2024-01-05", 6.0, 6),
    }
    assert blocks.tender_totals(spark, folder).count() == 5
    assert blocks.tender_file_rejects(spark, folder).count() == 0
    lines = drops.csv_records(blocks.selected_files(spark, folder, prefix="tender")).select("file_name", "line_no").collect()
    assert sorted((r["file_name"][-1], r["line_no"]) for r in lines) == [("2", 2), ("2", 4), ("3", 2), ("4", 3), ("5", 2), ("5", 4)]
