"""The streaming mean against the batch mean over the same lines."""

from __future__ import annotations

import os

from recordframe.plans import jobs
from recordframe.sources import scan_text_lines
from recordframe.sources.snapshots import latest_snapshot
from recordframe.streaming import start_record_average, start_selection, start_text_average
from tests.helpers import CENSUS_CSV


def test_streaming_mean_matches_batch(spark, scratch):
    inbox, means = os.path.join(scratch, "inbox"), os.path.join(scratch, "means")
    os.mkdir(inbox)
    with open(os.path.join(inbox, "part1.csv"), "w", encoding="utf-8") as handle:
        handle.write(CENSUS_CSV)
    query = start_text_average(spark, inbox, means, os.path.join(scratch, "ckpt"))
    try:
        query.processAllAvailable()
        first = {r[0]: r[1] for r in latest_snapshot(spark, means).collect()}
        with open(os.path.join(inbox, "part2.csv"), "w", encoding="utf-8") as handle:
            handle.write("age,workclass,relationship,capital_gain,native_country\n30,Private,Wife,3000,India\n")
        query.processAllAvailable()
        second = {r[0]: r[1] for r in latest_snapshot(spark, means).collect()}
    finally:
        query.stop()
    batch = {r[0]: r[1] for r in jobs.text_average_job(scan_text_lines(spark, os.path.join(inbox, "part1.csv"))).collect()}
    assert first == batch
    assert second["India"] == 1500.0
    assert second["Cuba"] == first["Cuba"]


def test_streaming_selection_appends_kept_records(spark, scratch):
    inbox = os.path.join(scratch, "records")
    out = os.path.join(scratch, "kept")
    batch1 = [("1", "50,Private,Husband,0,Peru"), ("2", "50,private,Husband,0,Peru")]
    spark.createDataFrame(batch1, "key string, value string").write.parquet(os.path.join(inbox, "b1"))
    query = start_selection(spark, inbox + "/*", out, os.path.join(scratch, "ckpt"))
    try:
        query.processAllAvailable()
        batch2 = [("3", "28,Private,Wife,500,Cuba,,"), ("0", "1,Private ,x,0,y")]
        spark.createDataFrame(batch2, "key string, value string").write.parquet(os.path.join(inbox, "b2"))
        query.processAllAvailable()
    finally:
        query.stop()
    lines = sorted(r[0] for r in spark.read.text(out).collect())
    assert lines == ["1\t50,Private,Husband,0,Peru", "3\t28,Private,Wife,500,Cuba,,"]


def test_streaming_record_mean_matches_batch(spark, scratch):
    inbox, means = os.path.join(scratch, "records"), os.path.join(scratch, "means")
    rows = [(str(5 + i), line) for i, line in enumerate(CENSUS_CSV.splitlines()[1:])]
    schema = "key string, value string"
    frame = spark.createDataFrame(rows, schema)
    spark.createDataFrame(rows[:4], schema).write.parquet(os.path.join(inbox, "b1"))
    query = start_record_average(spark, inbox + "/*", means, os.path.join(scratch, "ckpt"))
    try:
        query.processAllAvailable()
        spark.createDataFrame(rows[4:], schema).write.parquet(os.path.join(inbox, "b2"))
        query.processAllAvailable()
        streamed = {r[0]: r[1] for r in latest_snapshot(spark, means).collect()}
    finally:
        query.stop()
    assert streamed == {r[0]: r[1] for r in jobs.average_job(frame).collect()}
