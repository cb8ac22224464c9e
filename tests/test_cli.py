"""The command line on the census fixture."""

from __future__ import annotations

import os

import pytest

from recordframe.cli import main, run
from recordframe.sources import scan_sequence_file, write_sequence_file
from tests.helpers import CENSUS_CSV, part_lines


@pytest.fixture
def inputs(spark, scratch):
    text = os.path.join(scratch, "census.csv")
    with open(text, "w", encoding="utf-8", newline="") as handle:
        handle.write(CENSUS_CSV)
    seq = os.path.join(scratch, "census.seq")
    rows = [(str(5 + i), line) for i, line in enumerate(CENSUS_CSV.splitlines()[1:])]
    write_sequence_file(spark.createDataFrame(rows, "key string, value string"), seq)
    return text, seq


def test_cli_runs_the_three_jobs(spark, scratch, inputs):
    text, seq = inputs
    run(spark, ["projection", text, os.path.join(scratch, "j1")])
    run(spark, ["selection", seq, os.path.join(scratch, "j2")])
    run(spark, ["average", seq, os.path.join(scratch, "j3")])
    assert part_lines(os.path.join(scratch, "j1"))[-1] == "55\t39,Not-in-family,United-States"
    assert part_lines(os.path.join(scratch, "j2"))[0] == "11\t31,Private,Own-child,1000,United-States"
    assert part_lines(os.path.join(scratch, "j3")) == [
        "?\t99999.0",
        "Cuba\t333.3333333333333",
        "India\t0.0",
        "United-States\t1000.0",
    ]


def test_cli_parameters_and_existing_output(spark, scratch, inputs):
    text, seq = inputs
    out = os.path.join(scratch, "p")
    run(spark, ["record-projection", seq, out, "--attributes", "native_country,age,age"])
    assert part_lines(out)[0] == "10\t?,45,45"
    with pytest.raises(Exception):
        run(spark, ["record-projection", seq, out])
    sums = os.path.join(scratch, "s")
    run(spark, ["sum", seq, sums, "--by", "relationship"])
    assert "Wife\t1000.0" in part_lines(sums)


def test_cli_text_average_reads_lines_without_offsets(spark, scratch, inputs):
    text, _ = inputs
    out = os.path.join(scratch, "m")
    run(spark, ["text-average", text, out])
    assert part_lines(out)[1] == "Cuba\t333.3333333333333"


def test_cli_remaining_jobs(spark, scratch, inputs):
    text, seq = inputs

    def out(name):
        return os.path.join(scratch, name)

    run(spark, ["key-selection", seq, out("k"), "--key", "9"])
    assert part_lines(out("k")) == ["9\t37,private,Wife,0,Cuba"]
    run(spark, ["text-selection", text, out("t")])
    assert [line.split("\t")[0] for line in part_lines(out("t"))] == ["101", "136", "161", "232"]
    run(spark, ["private-average", seq, out("p")])
    assert part_lines(out("p")) == ["Cuba\t500.0", "United-States\t500.0"]
    run(spark, ["lines-to-records", text, out("r")])
    back = scan_sequence_file(spark, out("r"))
    assert sorted(r["value"] for r in back.collect()) == sorted(CENSUS_CSV.splitlines()[1:])
    run(spark, ["records-to-table", seq, out("table")])
    table = spark.read.parquet(out("table"))
    assert table.count() == 8 and dict(table.dtypes)["capital_gain"] == "double"


def test_cli_reads_parquet_tables(spark, scratch, inputs):
    _, seq = inputs
    table = os.path.join(scratch, "records.parquet")
    scan_sequence_file(spark, seq).write.parquet(table)
    out = os.path.join(scratch, "m")
    run(spark, ["average", table, out, "--input-format", "parquet"])
    assert part_lines(out)[0] == "?\t99999.0"


def test_cli_main_reports_failure(spark, scratch, inputs, capsys):
    _, seq = inputs
    out = os.path.join(scratch, "once")
    assert main(["selection", seq, out]) == 0
    assert main(["selection", seq, out]) == 1
    assert "recordframe:" in capsys.readouterr().err


def test_cli_ends_lines_at_a_lone_cr_on_request(spark, scratch):
    path = os.path.join(scratch, "cr.csv")
    with open(path, "wb") as handle:
        handle.write(b"age,workclass,relationship,capital_gain,native_country\r39,a,Wife,0,Peru\r")
    out = os.path.join(scratch, "cr")
    run(spark, ["projection", path, out, "--lone-cr"])
    assert part_lines(out) == ["55\t39,Wife,Peru"]
