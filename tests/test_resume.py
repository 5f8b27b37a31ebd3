"""Restartable runs: stopped part way and restarted, they finish with the table one
uninterrupted run gives, and a rerun after completion changes nothing."""

from __future__ import annotations

import pytest

from tidewater.plans import archives, blocks, feed
from tidewater.plans.resumable import RunStopped


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_feed_range_resume(spark, sf001, tmp_path):
    run = str(tmp_path / "feed")
    with pytest.raises(RunStopped):
        feed.feed_range_resume(spark, sf001, run_dir=run, slices_per_wave=2, stop_after_waves=1)
    done = feed.feed_range_resume(spark, sf001, run_dir=run, slices_per_wave=2)
    assert _same(done, feed.feed_range(spark, sf001))
    assert _same(feed.feed_range_resume(spark, sf001, run_dir=run), done)


def test_archive_resume(spark, sf0001, tmp_path):
    run = str(tmp_path / "arch")
    with pytest.raises(RunStopped):
        archives.archive_resume(spark, sf0001, run_dir=run, days_per_wave=40, stop_after_waves=1)
    done = archives.archive_resume(spark, sf0001, run_dir=run, days_per_wave=40)
    assert _same(done, archives.archive_ingest(spark, sf0001))


def test_late_object_of_a_finished_day_is_merged(spark, sf0001, tmp_path):
    folder, run = str(tmp_path / "data"), str(tmp_path / "run")
    for table in ("bucket_map", "member_history"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    exports = spark.read.parquet(f"{sf0001}/member_exports.parquet")
    keys = archives.export_listing(spark, sf0001).where("dataset = 'members-data'").orderBy("export_day", "bucket", "object_key")
    late = keys.select("bucket", "object_key").limit(1)
    exports.join(late, ["bucket", "object_key"], "left_anti").select(exports.columns).write.parquet(f"{folder}/member_exports.parquet")
    with pytest.raises(RunStopped):
        archives.archive_resume(spark, folder, run_dir=run, days_per_wave=40, stop_after_waves=1)
    exports.join(late, ["bucket", "object_key"], "left_semi").select(exports.columns).write.mode("append").parquet(f"{folder}/member_exports.parquet")
    assert _same(archives.archive_resume(spark, folder, run_dir=run), archives.archive_ingest(spark, sf0001))


def test_block_split_resume(spark, sf0001, tmp_path):
    run = str(tmp_path / "blocks")
    with pytest.raises(RunStopped):
        blocks.block_split_resume(spark, sf0001, run_dir=run, days_per_wave=2, stop_after_waves=1)
    done = blocks.block_split_resume(spark, sf0001, run_dir=run, days_per_wave=2)
    as_text = ["tag", "file_name", "line_no", "to_json(map_entries(fields)) AS f"]
    assert _same(done.selectExpr(*as_text), blocks.block_split(spark, sf0001).selectExpr(*as_text))
