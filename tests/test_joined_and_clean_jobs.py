"""Jobs that join, compare, cross-tabulate and clean census rows; and what must fail. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from recordframe.operators.relational import sort_by_text_key
from recordframe.plans import jobs
from recordframe.sources.tables import write_table


def records(spark, *values):
    return spark.createDataFrame([(str(i), value) for i, value in enumerate(values)], "key string, value string")


def lines(spark, *texts):
    rows = [("f", i * 100, text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, byte_offset long, line string")


def test_country_join_repeats_a_record_for_each_entry(spark):
    people = records(spark, "1,a,b,0,Cuba", "2,a,b,0,?", "3,a,b,0,Peru", "4,a,b,0,cuba")
    countries = spark.createDataFrame(
        [("Cuba", "Cuba,Americas"), ("Cuba", "Cuba,Caribbean,x"), ("?", "?,?"), ("India", "India,Asia")],
        "key string, value string",
    )
    found = jobs.country_join_job(people, countries)
    assert found.columns == ["key", "value", "native_country", "continent"]
    assert sorted((r["key"], r["continent"] or "none") for r in found.collect()) == [
        ("0", "Americas"), ("0", "Caribbean"), ("1", "?"), ("2", "none"), ("3", "none"),
    ]


def test_cross_tabulation_has_all_subtotals(spark):
    found = jobs.cross_tabulation_job(records(spark, "1,a,x,10,C", "2,a,y,20,C", "3,b,x,60,D")).collect()
    by = {(r["workclass"], r["relationship"], r["native_country"]): (r["record_count"], r["avg_capital_gain"]) for r in found}
    assert len(found) == len(by)
    assert by[None, None, None] == (3, 30.0)
    assert by["a", None, None] == (2, 15.0)
    assert by[None, None, "D"] == (1, 60.0)
    assert by["a", "x", "C"] == (1, 10.0)


def test_compared_inputs(spark):
    text = lines(spark, "age,workclass", "1,a", "1,a", "2,b", "3,c")
    found = jobs.compare_inputs_job(text, records(spark, "1,a", "2,b", "4,d")).collect()
    assert sorted(map(tuple, found)) == [("1,a", 2, 1), ("3,c", 1, 0), ("4,d", 0, 1)]
    assert jobs.compare_inputs_job(text, jobs.lines_to_records(text)).count() == 0


def test_clean_rows_and_lines_set_aside(spark):
    clean, aside = jobs.clean_census_job(
        lines(
            spark, "age,workclass,relationship,capital_gain,native_country", '039, PRIVATE ,Wife,2.174e3, "Korea, South"',
            "?,?,,,Cuba,extra", "x,a,b,1,c", "1,a,b,c", "1,a,b,many,c", '3,"a" ,b"c,1, " x" ',
        )
    )
    assert [tuple(r)[2:] for r in clean.orderBy("byte_offset").collect()] == [
        (39, "private", "wife", 2174.0, "korea, south"),
        (None, None, None, None, "cuba"),
        (3, "a", 'b"c', 1.0, " x"),
    ]
    assert sorted(r["line"] for r in aside.collect()) == ["1,a,b,c", "1,a,b,many,c", "x,a,b,1,c"]


def test_lines_are_split_once(spark):
    for result in jobs.clean_census_job(lines(spark, "1,a,b,0,c")):
        assert result._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1


def test_a_table_is_never_overwritten(spark, scratch):
    table = jobs.records_to_table(records(spark, "1,a,b,0,c"))
    write_table(table, f"{scratch}/table")
    with pytest.raises(Exception, match="already exists"):
        write_table(table, f"{scratch}/table")


@pytest.mark.parametrize("row", ["1,Private,b", "1,Private,b,none,c"])
def test_means_and_totals_fail_on_rows_they_cannot_read(spark, row):
    some = records(spark, "1,Private,b,0,c", row)
    text = some.select(F.lit(0).cast("long").alias("byte_offset"), F.col("value").alias("line"))
    for result in (jobs.sum_job(some), jobs.text_average_job(text), jobs.private_average_job(some)):
        with pytest.raises(Exception, match="lacks field|not a number"):
            result.collect()


def test_projection_fails_on_a_missing_field(spark):
    with pytest.raises(Exception, match="lacks field"):
        jobs.record_projection_job(records(spark, "1,a,b")).collect()


def test_a_dropped_record_may_be_malformed(spark):
    found = jobs.private_average_job(records(spark, "1,Private,b,4,c", "1,State,b,none", "x")).collect()
    assert [tuple(r) for r in found] == [("c", 4.0)]


def test_sorted_rows_keep_their_partition_when_the_input_is_reordered(spark):
    rows = spark.range(4_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("0")).otherwise(F.col("id").cast("string")).alias("key"),
        F.col("id").cast("string").alias("value"),
    )

    def order(df):
        return [tuple(r) for r in sort_by_text_key(df).collect()]

    assert order(rows.repartition(1)) == order(rows.repartition(1).orderBy(F.rand(3)))
