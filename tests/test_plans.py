"""Physical plans: no Python in the relational jobs, no needless shuffles, partial
aggregation before the exchange, pruned and pushed-down scans."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from recordframe.operators import project, select_equals
from recordframe.operators.profiles import attribute_dependence
from recordframe.plans import jobs, profile_jobs
from recordframe.sources import read_table, scan_text_lines


def plan_of(df, mode: str = "simple") -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_unsorted_projection_and_selection_do_not_shuffle(spark, tables):
    lines = read_table(spark, tables, "census_lines")
    records = read_table(spark, tables, "census_records")
    for df in (jobs.projection_job(lines), jobs.selection_job(records), jobs.text_selection_job(lines)):
        plan = plan_of(df)
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_sorted_jobs_range_partition_once(spark, tables):
    records = read_table(spark, tables, "census_records")
    plan = plan_of(jobs.selection_job(records, ordered=True))
    assert plan.count("Exchange rangepartitioning") == 1
    assert "hashpartitioning" not in plan


def test_projection_sorts_before_decoding(spark, tables):
    lines = read_table(spark, tables, "census_lines")
    plan = plan_of(jobs.projection_job(lines, ordered=True), "extended")
    optimized = plan[plan.index("== Optimized Logical Plan ==") : plan.index("== Physical Plan ==")]
    sort_at = optimized.index("Sort [")
    split_at = optimized.index("substring_index")
    assert split_at < sort_at, "the decode sits above (after) the sort in the plan text"


def test_mean_is_combined_before_the_shuffle(spark, tables):
    records = read_table(spark, tables, "census_records")
    plan = plan_of(jobs.average_job(records))
    assert "partial_avg" in plan
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_typed_scans_prune_columns_and_push_filters(spark, tables):
    people = read_table(spark, tables, "census_people")
    plan = plan_of(project(people, ["native_country", "age"]))
    assert "ReadSchema: struct<age:int,native_country:string>" in plan
    plan = plan_of(select_equals(people, "workclass", "Private").select("person_id"))
    assert "PushedFilters: [IsNotNull(workclass), EqualTo(workclass,Private)]" in plan


def test_text_reader_does_not_shuffle_the_lines(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "wb") as handle:
        handle.write(b"x,1\r\ny,2\n")
    plan = plan_of(scan_text_lines(spark, scratch))
    assert "MapInArrow" in plan
    assert "Exchange" not in plan


def test_dependence_shuffles_only_values_of_several_rows_to_compare_them(spark, tables):
    people = read_table(spark, tables, "census_people")
    plan = plan_of(attribute_dependence(people, ["age", "workclass", "capital_gain"]))
    assert re.search(r"Filter .*rows#\d+L > 1", plan)
    assert "Window" not in plan


def test_sampled_records_are_shuffled_without_their_country(spark, tables):
    plan = plan_of(profile_jobs.country_sample_job(read_table(spark, tables, "census_records")))
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert sorted(re.sub(r"#\d+", "", keys) for keys in shuffles) == ["native_country", "value, key"]
