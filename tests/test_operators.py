"""Decoding, header dropping, measure casting, encoding and the relational operators."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from recordframe.operators import (
    cast_measure,
    decode_records,
    drop_lines_containing,
    encode_records,
    group_avg,
    group_sum,
    project,
    select_equals,
    sort_by_text_key,
)

LAYOUT = ("age", "workclass", "relationship", "capital_gain", "native_country")


def records(spark, values, keys=None):
    keys = keys or [str(i) for i in range(len(values))]
    return spark.createDataFrame(list(zip(keys, values)), "key string, value string")


def test_decode_keeps_text_exactly(spark):
    df = records(spark, ["039, Private,Wife,0,\"Korea, South\"", "50,Private,Husband,0,Peru,extra,,"])
    got = decode_records(df).collect()
    assert got[0].asDict() == {
        "key": "0",
        "age": "039",
        "workclass": " Private",
        "relationship": "Wife",
        "capital_gain": "0",
        "native_country": '"Korea',
    }
    assert got[1]["native_country"] == "Peru"


def test_decode_keeps_interior_empty_fields(spark):
    got = decode_records(records(spark, ["a,,b,c,d"])).collect()[0]
    assert got["workclass"] == ""


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("short", ["50,Private", "50,Private,Husband,0,", "", ",,,,,"])
def test_decode_fails_on_short_rows(spark, ansi, short):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(PySparkException, match="lacks field"):
            decode_records(records(spark, ["1,a,b,2,c", short])).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_decode_needs_only_the_fields_used(spark):
    df = decode_records(records(spark, ["50,Private"]))
    assert [r["workclass"] for r in df.select("workclass").collect()] == ["Private"]


def test_drop_lines_containing_is_case_sensitive(spark):
    lines = ["age,workclass,x", "40,no-workclass,Wife,0,Peru", "40,Workclass,Wife,0,Peru", "1,a,b,2,c"]
    df = spark.createDataFrame(list(enumerate(lines)), "byte_offset long, line string")
    kept = [r["line"] for r in drop_lines_containing(df, "workclass").collect()]
    assert kept == ["40,Workclass,Wife,0,Peru", "1,a,b,2,c"]
    dropped = df.count() - len(kept)
    assert dropped == 2


def test_drop_lines_keeps_null_text(spark):
    df = spark.createDataFrame([(0, None)], "byte_offset long, line string")
    assert drop_lines_containing(df).count() == 1


def test_cast_measure(spark):
    df = records(spark, ["1,a,b, 2174,c", "1,a,b,2.174e3,c", "1,a,b,002174,c"])
    got = cast_measure(df).collect()
    assert [r["capital_gain"] for r in got] == [2174.0, 2174.0, 2174.0]
    assert cast_measure(df).columns == ["key", "capital_gain"]


def test_cast_measure_fails_on_question_mark(spark):
    with pytest.raises(PySparkException, match="not a number"):
        cast_measure(records(spark, ["1,a,b,?,c"])).collect()


def test_encode_keeps_every_position(spark):
    # person rows made up for the test
    df = spark.createDataFrame(
        [(7, 39, None, "Wife", 2174.0, '"Korea, South"'), (8, None, "Private", None, None, None)],
        "person_id long, age int, workclass string, relationship string, "
        "capital_gain double, native_country string",
    )
    got = encode_records(df, "person_id", list(LAYOUT)).collect()
    assert [tuple(r) for r in got] == [
        ("7", '39,,Wife,2174.0,"Korea, South"'),
        ("8", ",Private,,,"),
    ]


def test_encode_then_decode_round_trip(spark):
    df = spark.createDataFrame([(1, "a", "b c", "?")], "id long, x string, y string, z string")
    encoded = encode_records(df, "id", ["x", "y", "z"])
    decoded = decode_records(encoded, "value", ("x", "y", "z"))
    assert decoded.collect()[0].asDict() == {"key": "1", "x": "a", "y": "b c", "z": "?"}


def test_project_keeps_duplicates_and_order(spark):
    df = decode_records(records(spark, ["039,Private,Wife,0,Peru", "039,Private,Wife,0,Peru"]))
    got = project(df, ["native_country", "age", "age"]).collect()
    assert [tuple(r) for r in got] == [("Peru", "039", "039")] * 2
    with pytest.raises(ValueError):
        project(df, [])


def test_select_equals_is_exact(spark):
    df = spark.createDataFrame(
        [("Private",), ("private",), ("Private ",), (" Private",), (None,), ("?",)], "workclass string"
    )
    kept = select_equals(df, "workclass", "Private")
    assert [r[0] for r in kept.collect()] == ["Private"]
    assert select_equals(kept, "workclass", "Private").count() == 1
    with pytest.raises(TypeError):
        select_equals(df, "workclass", 39)


def test_group_avg_semantics(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", float("nan")), ("b", 4.0), ("b", None), (None, 2.0), (None, 4.0), ("c", None)],
        "g string, m double",
    )
    got = {r["g"]: r["avg_m"] for r in group_avg(df, "g", "m").collect()}
    assert math.isnan(got["a"])
    assert got["b"] == 4.0
    assert got[None] == 3.0
    assert got["c"] is None
    assert group_avg(df.where(F.lit(False)), "g", "m").count() == 0


def test_group_sum(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("c", None)], "g string, m double")
    got = {r["g"]: r["sum_m"] for r in group_sum(df, "g", "m").collect()}
    assert got == {"a": 3.0, "c": None}


def test_sort_by_text_key_orders_bytes(spark):
    keys = ["9", "100", "20", "Z", "a", "é"]
    df = records(spark, ["v"] * len(keys), keys)
    assert [r["key"] for r in sort_by_text_key(df).collect()] == ["100", "20", "9", "Z", "a", "é"]


def test_sort_splits_a_hot_key_across_partitions(spark):
    rows = [("0", f"r{i}") for i in range(3000)] + [(str(i), "x") for i in range(1, 1000)]
    df = spark.createDataFrame(rows, "key string, value string").repartition(4)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ordered = sort_by_text_key(df)
        sizes = ordered.rdd.glom().map(len).collect()
        keys = [r["key"] for r in ordered.collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert keys == sorted(keys)
    assert len(keys) == 3999
    # the hot key '0' holds three quarters of the rows, yet no partition gets it all
    assert max(sizes) < 3000


FIELD = st.text(alphabet=["a", " ", '"', "é", "?", "0", "-"], max_size=5)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(FIELD, FIELD, FIELD.filter(lambda t: t != "")), min_size=1, max_size=20))
def test_decode_undoes_encode(spark, rows):
    df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], "id long, x string, y string, z string"
    )
    encoded = encode_records(df, "id", ["x", "y", "z"])
    decoded = decode_records(encoded, "value", ("x", "y", "z"))
    got = sorted((int(r["key"]), r["x"], r["y"], r["z"]) for r in decoded.collect())
    assert got == [(i, *row) for i, row in enumerate(rows)]
