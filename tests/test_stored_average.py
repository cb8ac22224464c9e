"""Means kept up to date over arriving files against the mean over all files at once."""

import os

import pytest

from recordframe.cli import run
from recordframe.plans.jobs import text_average_job
from recordframe.plans.stored_average import read_stored_average, update_stored_average
from recordframe.sources import scan_text_lines
from tests.helpers import CENSUS_CSV


def arrive(folder: str, name: str, text: str) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def means(df) -> dict:
    return {row["native_country"]: row["avg_capital_gain"] for row in df.collect()}


def test_each_run_reads_only_new_files(spark, scratch):
    inbox, store = os.path.join(scratch, "inbox"), os.path.join(scratch, "store")
    arrive(inbox, "a.csv", CENSUS_CSV)
    assert read_stored_average(spark, store).isEmpty()
    assert update_stored_average(spark, inbox, store) == 1
    # The first file changes after it was read: a run that read it again would show it, or fail.
    arrive(inbox, "a.csv", "not a census row\n")
    arrive(inbox, "more/b [1]{x}*.csv", "30,Private,Wife,3000,India\r\n30,Private,Wife,1,Åland\r\n")
    arrive(inbox, "more/empty.csv", "")
    assert update_stored_average(spark, inbox, store) == 1
    assert update_stored_average(spark, inbox, store) == 0
    arrive(inbox, "a.csv", CENSUS_CSV)
    stored = read_stored_average(spark, store)
    assert stored.columns == ["native_country", "line_count", "sum_capital_gain", "avg_capital_gain"]
    assert means(stored) == means(text_average_job(scan_text_lines(spark, inbox, offsets=False)))
    counts = {r["native_country"]: (r["line_count"], r["sum_capital_gain"]) for r in stored.collect()}
    assert counts["India"] == (2, 3000.0) and counts["Åland"] == (1, 1.0)


@pytest.mark.parametrize("bad", ["30,Private,Wife,many,India\n", "30,Private\n"])
def test_a_failed_run_leaves_the_store_as_it_was(spark, scratch, bad):
    inbox, store = os.path.join(scratch, "inbox"), os.path.join(scratch, "store")
    arrive(inbox, "a.csv", CENSUS_CSV)
    update_stored_average(spark, inbox, store)
    before = means(read_stored_average(spark, store))
    arrive(inbox, "b.csv", "30,Private,Wife,3000,India\n" + bad)
    with pytest.raises(Exception, match="not a number|lacks field"):
        update_stored_average(spark, inbox, store)
    assert means(read_stored_average(spark, store)) == before
    arrive(inbox, "b.csv", "30,Private,Wife,3000,India\n")
    assert update_stored_average(spark, inbox, store) == 1
    assert means(read_stored_average(spark, store))["India"] == 1500.0


def test_from_the_command_line(spark, scratch):
    inbox, store = os.path.join(scratch, "inbox"), os.path.join(scratch, "store")
    arrive(inbox, "a.csv", CENSUS_CSV)
    for _ in range(2):
        run(spark, ["update-average", inbox, store, "--by", "workclass"])
    assert read_stored_average(spark, store, "workclass").where("workclass = 'Private'").first()["line_count"] == 4
