"""Outcomes of feed slices whose responses arrive late, twice, out of order or never."""

import datetime as dt

from tidewater.streaming.feed import FeedStream

SCHEMA = "response_id long, endpoint string, country string, request_day date, kind string, request_url string, status int, received_at timestamp, body string"
DAY = dt.date(2024, 1, 1)
LAST, MORE = '{"value": [{"InventTransId": "T1"}]}', '{"value": [{"InventTransId": "T0"}], "@odata.nextLink": "u?$skiptoken=1"}'


def landings(spark, root, *batches):
    """Made-up responses ``(country, minute, kind, url, status, body)``, one file a batch."""
    number = 0
    for batch in batches:
        rows = []
        for country, minute, kind, url, status, body in batch:
            number += 1
            at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
            rows.append((number, "e", country, DAY, kind, url, status, at, body))
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/landing")


def test_repeated_pages_and_stalled_slices_of_the_feed(spark, tmp_path):
    accounts = spark.createDataFrame([("A", 0), ("B", 1), ("C", 2)], "country string, position int")
    whole = [("A", 0, "token", "t", 200, ""), ("A", 1, "page", "u", 200, LAST), ("B", 1, "token", "t", 200, "")]
    again = [("A", 2, "page", "u", 200, LAST)]
    source = landings(spark, tmp_path / "b", whole, again, [("C", 100, "token", "t", 200, "")])
    job = FeedStream(spark, f"{tmp_path}/b/feed", accounts, patience=dt.timedelta(hours=1))
    job.start_query(source, f"{tmp_path}/b/checkpoint").awaitTermination()
    assert [r["InventTransId"] for r in job.read().collect()] == ["T1"]
    assert [(r["country"], r["outcome"]) for r in job.rejects().collect()] == [("B", "timed_out")]
