"""The census jobs end to end on the census fixture, and the laws linking them."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from recordframe.operators import select_equals
from recordframe.plans import jobs
from recordframe.sources import (
    read_table,
    scan_sequence_file,
    scan_text_lines,
    write_kv_text,
    write_sequence_file,
)
from tests.helpers import CENSUS_CSV, part_lines


@pytest.fixture
def census_text(scratch):
    path = os.path.join(scratch, "census.csv")
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(CENSUS_CSV)
    return path


@pytest.fixture
def census_seq(spark, scratch):
    rows = [(str(5 + i), line) for i, line in enumerate(CENSUS_CSV.splitlines()[1:])]
    path = os.path.join(scratch, "census.seq")
    write_sequence_file(spark.createDataFrame(rows, "key string, value string"), path)
    return path


def test_projection_job_golden(spark, scratch, census_text):
    result = jobs.projection_job(scan_text_lines(spark, census_text), ordered=True)
    out = os.path.join(scratch, "j1")
    write_kv_text(result, out, order=False)
    assert part_lines(out) == [
        "101\t50,Husband,United-States",
        "136\t28,Wife,Cuba",
        "161\t28,Wife,Cuba",
        "186\t37,Wife,Cuba",
        "209\t45,Unmarried,?",
        "232\t31,Own-child,United-States",
        "272\t52,Husband,India",
        "55\t39,Not-in-family,United-States",
    ]


def test_selection_job_golden(spark, scratch, census_seq):
    result = jobs.selection_job(scan_sequence_file(spark, census_seq), ordered=True)
    out = os.path.join(scratch, "j2")
    write_kv_text(result, out, order=False)
    assert part_lines(out) == [
        "11\t31,Private,Own-child,1000,United-States",
        "6\t50,Private,Husband,0,United-States",
        "7\t28,Private,Wife,500,Cuba",
        "8\t28,Private,Wife,500,Cuba",
    ]


def test_average_job_golden(spark, scratch, census_seq):
    result = jobs.average_job(scan_sequence_file(spark, census_seq))
    out = os.path.join(scratch, "j3")
    write_kv_text(result, out, "native_country", "avg_capital_gain")
    assert part_lines(out) == [
        "?\t99999.0",
        "Cuba\t333.3333333333333",
        "India\t0.0",
        "United-States\t1000.0",
    ]


def test_sum_and_private_average(spark, census_seq):
    records = scan_sequence_file(spark, census_seq)
    sums = {r[0]: r[1] for r in jobs.sum_job(records).collect()}
    assert sums == {"?": 99999.0, "Cuba": 1000.0, "India": 0.0, "United-States": 3000.0}
    private = {r[0]: r[1] for r in jobs.private_average_job(records).collect()}
    assert private == {"Cuba": 500.0, "United-States": 500.0}


def test_header_rows_break_the_mean_but_not_the_projection(spark):
    lines = spark.createDataFrame(
        [(0, "age,workclass,relationship,capital_gain,native_country"), (55, "39,a,b,10,X")],
        "byte_offset long, line string",
    )
    assert jobs.projection_job(lines).count() == 1
    records = lines.select(F.col("byte_offset").cast("string").alias("key"), F.col("line").alias("value"))
    with pytest.raises(PySparkException, match="not a number"):
        jobs.average_job(records).collect()


def test_selection_ignores_short_rows_and_spaces(spark):
    values = ["50,Private", "50, Private,Husband,0,Peru", "50,Private,Husband,0,Peru,extra,,", "x", ",,"]
    records = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "key string, value string")
    kept = jobs.selection_job(records).collect()
    assert [r["value"] for r in kept] == ["50,Private", "50,Private,Husband,0,Peru,extra,,"]


def test_selection_is_idempotent(spark, census_seq):
    records = scan_sequence_file(spark, census_seq)
    once = jobs.selection_job(records)
    twice = jobs.selection_job(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_record_projection_and_key_selection(spark, census_seq):
    records = scan_sequence_file(spark, census_seq)
    projected = jobs.record_projection_job(records, ordered=True).collect()
    assert projected[0]["key"] == "10" and projected[0]["value"] == "45,Unmarried,?"
    assert records.count() == len(projected)
    assert [r["key"] for r in jobs.key_selection_job(records, "9").collect()] == ["9"]
    assert jobs.key_selection_job(records, "09").count() == 0


def test_text_jobs_match_record_jobs(spark, scratch, census_text):
    lines = scan_text_lines(spark, census_text)
    selected = jobs.text_selection_job(lines, ordered=True).collect()
    assert [r["key"] for r in selected] == ["101", "136", "161", "232"]
    assert selected[0]["value"] == "50,Private,Husband,0,United-States"
    by_text = {r[0]: r[1] for r in jobs.text_average_job(lines).collect()}
    records = jobs.lines_to_records(lines)
    by_records = {r[0]: r[1] for r in jobs.average_job(records).collect()}
    assert by_text == by_records
    assert sorted(r["value"] for r in records.collect()) == sorted(CENSUS_CSV.splitlines()[1:])


def test_lines_to_records_round_trip_through_sequence_files(spark, scratch, census_text):
    lines = scan_text_lines(spark, census_text)
    path = os.path.join(scratch, "records")
    write_sequence_file(jobs.lines_to_records(lines), path)
    back = scan_sequence_file(spark, path)
    assert sorted(r["value"] for r in back.collect()) == sorted(CENSUS_CSV.splitlines()[1:])


def test_records_to_table_feeds_the_mean(spark, census_seq):
    records = scan_sequence_file(spark, census_seq)
    table = jobs.records_to_table(records)
    assert dict(table.dtypes)["capital_gain"] == "double"
    grouped = {r[0]: r[1] for r in table.groupBy("native_country").avg("capital_gain").collect()}
    assert grouped == {r[0]: r[1] for r in jobs.average_job(records).collect()}


def test_jobs_fail_on_a_kept_row_lacking_a_field(spark):
    lines = spark.createDataFrame([(0, "1,a,b,2,c"), (10, "50,Private")], "byte_offset long, line string")
    with pytest.raises(PySparkException, match="lacks field"):
        jobs.projection_job(lines).collect()


def test_results_do_not_depend_on_partitioning(spark, scratch, census_text):
    whole = scan_text_lines(spark, census_text)
    pieces = scan_text_lines(spark, census_text, split_size=16)
    assert sorted(whole.collect()) == sorted(pieces.collect())
    for partitions in (1, 3, 7):
        lines = pieces.repartition(partitions)
        assert jobs.projection_job(lines, ordered=True).collect() == jobs.projection_job(
            whole, ordered=True
        ).collect()
        means = sorted(jobs.text_average_job(lines).collect())
        assert means == sorted(jobs.text_average_job(whole).collect())


def test_projection_keeps_one_row_per_kept_line(spark, census_text):
    lines = scan_text_lines(spark, census_text)
    kept = lines.where(~F.col("line").contains("workclass")).count()
    assert jobs.projection_job(lines).count() == kept == 8


def test_parameters_are_taken_literally(spark):
    records = spark.createDataFrame([("1", "x,a,b,0,P"), ("2", "x,a,b,0,P")], "key string, value string")
    assert jobs.selection_job(records, value="a,b").count() == 0
    assert jobs.selection_job(records, value="a").count() == 2
    table = spark.createDataFrame([("a,b",), ("a",)], "workclass string")
    assert [r[0] for r in select_equals(table, "workclass", "a,b").collect()] == ["a,b"]


@pytest.mark.parametrize("short", ["50,Private", "50,Private,Husband,0,", ""])
def test_the_mean_fails_on_rows_lacking_its_fields(spark, short):
    records = spark.createDataFrame([("1", "1,a,b,2,c"), ("2", short)], "key string, value string")
    with pytest.raises(PySparkException, match="lacks field"):
        jobs.average_job(records).collect()
    kept = jobs.selection_job(records).collect()
    assert [r["value"] for r in kept] == (["50,Private", "50,Private,Husband,0,"].count(short) * [short])


def test_sorted_output_is_the_same_on_every_run(spark, scratch, data_dir):
    records = read_table(spark, os.path.join(data_dir, "sf0.001"), "census_records")
    outputs = []
    for n in range(2):
        out = os.path.join(scratch, f"run{n}")
        write_kv_text(jobs.selection_job(records, ordered=True), out, order=False)
        outputs.append(part_lines(out))
    assert outputs[0] == outputs[1]
    keys = [line.split("\t", 1)[0] for line in outputs[0]]
    assert keys == sorted(keys, key=str.encode)
