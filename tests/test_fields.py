"""Field splitting, strict number reading and value printing."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from recordframe.functions.fields import (
    field_at,
    field_equals,
    has_field,
    split_fields,
    strict_double,
    text_of,
    trimmed_text,
)
from tests.helpers import java_split

ROWS = st.lists(
    st.text(alphabet=["a", "é", ",", " ", '"', "?", "1"], max_size=12), min_size=1, max_size=40
)


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_fields_follow_java_split(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    t = F.col("t")
    trimmed = trimmed_text(t)
    cols = [split_fields(t).alias("arr")]
    probes = ["a", "", " a", "a,"]
    for p in range(1, 8):
        cols.append(F.when(has_field(t, trimmed, p), field_at(trimmed, p)).alias(f"f{p}"))
        for i, v in enumerate(probes):
            cols.append(field_equals(t, p, v).alias(f"eq{p}_{i}"))
    got = df.select("t", *cols).collect()
    for row in got:
        expected = java_split(row["t"])
        assert list(row["arr"]) == expected
        for p in range(1, 8):
            want = expected[p - 1] if len(expected) >= p else None
            assert row[f"f{p}"] == want, (row["t"], p)
            for i, v in enumerate(probes):
                assert row[f"eq{p}_{i}"] == (want == v), (row["t"], p, v)


def test_split_edge_cases(spark):
    rows = ["a,,b", "a,b,,", ",,", "", '"x,y",z', " a, b "]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = {r["t"]: list(r["f"]) for r in df.select("t", split_fields("t").alias("f")).collect()}
    assert got["a,,b"] == ["a", "", "b"]
    assert got["a,b,,"] == ["a", "b"]
    assert got[",,"] == []
    assert got[""] == [""]
    assert got['"x,y",z'] == ['"x', 'y"', "z"]
    assert got[" a, b "] == [" a", " b "]


def test_strict_double_accepts_number_forms(spark):
    texts = [" 2174", "002174", "2174.0", "2.174e3", "0e3", "12 ", "1d", "0x1p3", "-Infinity", "1e400"]
    df = spark.createDataFrame([(t,) for t in texts + ["NaN", " +NaN "]], "t string")
    got = [r[0] for r in df.select(strict_double("t")).collect()]
    assert got[:10] == [2174.0, 2174.0, 2174.0, 2174.0, 0.0, 12.0, 1.0, 8.0, float("-inf"), float("inf")]
    assert all(math.isnan(v) for v in got[10:])


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("bad", ["?", "", "12x", "nan", "inf", "infinity", "NaNd", "1e"])
def test_strict_double_fails_on_non_numbers(spark, ansi, bad):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("1",), (bad,)], "t string")
        with pytest.raises(PySparkException, match="not a number"):
            df.select(strict_double("t", "capital_gain")).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_strict_double_keeps_null(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(strict_double("t")).collect()[0][0] is None


def test_text_of_prints_java_doubles_and_empty_null(spark):
    df = spark.createDataFrame([(1000.0,), (1e7,), (1e-4,), (0.0,), (None,)], "d double")
    assert [r[0] for r in df.select(text_of("d")).collect()] == [
        "1000.0",
        "1.0E7",
        "1.0E-4",
        "0.0",
        "",
    ]
