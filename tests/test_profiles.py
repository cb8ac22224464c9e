"""Percentiles, spellings, samples, frequent values, dependences, frontiers and stores by value on small made-up rows."""

import glob
import math
import os
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from recordframe.operators.profiles import attribute_dependence, frequent_values, frontier, sample_per_group
from recordframe.operators.quantiles import group_quantiles
from recordframe.operators.spelling import nearest_spellings
from recordframe.plans import profile_jobs as jobs
from recordframe.sources.by_value import read_value, write_by_value

RECORDS = "key string, value string"


def test_percentiles_are_values_that_occur(spark):
    random = np.random.default_rng(2)
    rows = [("big", float(v)) for v in random.integers(0, 400, 5_000)] + [("big", 0.0)] * 3_000
    rows += [(None, 3.5), (None, -1.0), ("one", 7.0), ("none", None), ("nan", math.nan), ("nan", 1.0), ("four", 1.0), ("four", None)]
    rows += [("four", float(v)) for v in (2, 3, 4)]
    percents = {"first": 1, "q1": 25, "median": 50, "last": 100}
    df = spark.createDataFrame(rows, "name string, gain double").repartition(5)
    found = {row["name"]: row for row in group_quantiles(df, "name", "gain", percents).collect()}
    values = defaultdict(list)
    for name, value in rows:
        values[name] += [] if value is None else [value]
    assert set(found) == set(values)
    for name, of in values.items():
        of.sort(key=lambda v: (math.isnan(v), v))
        for column, percent in percents.items():
            expected = of[-(-percent * len(of) // 100) - 1] if of else None
            assert found[name][column] == expected or math.isnan(found[name][column]), (name, column)
    with pytest.raises(ValueError, match="1 to 100"):
        group_quantiles(df, "name", "gain", {"least": 0})


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
        row = new
    return row[-1]


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_nearest_spellings_against_all_pairs(spark, edits):
    random = np.random.default_rng(5)
    known = ["United-States", "Cuba", "Curaçao", "Peru", "A", "", "x" * 40, "Trinadad&Tobago-and-more"]
    known += ["".join(random.choice(list("abc"), random.integers(1, 6))) for _ in range(12)]
    texts = ["Untied-States", " cuba", "curacao", "PERU", "Pe", "", "?", "y" + "x" * 39, "Trinadad&Tobago-and-mroe", "z" * 3_000, None]
    for word in known * 4:
        letters = list(word)
        for _ in range(random.integers(0, 4)):
            at = int(random.integers(0, len(letters) + 1))
            letters[at : at + int(random.integers(0, 2))] = list("abX")[: int(random.integers(0, 2))]
        texts.append("".join(letters))
    found = nearest_spellings(
        spark.createDataFrame([(t,) for t in texts], "word string"), spark.createDataFrame([(k,) for k in known + known], "word string"), edits
    ).collect()
    expected = set()
    for text in set(texts) - {None}:
        near = {k: distance(text.lower(), k.lower()) for k in known if abs(len(k) - len(text)) <= edits}
        least = min(near.values(), default=9)
        expected |= {(text, k, d) for k, d in near.items() if d == least <= edits} or {(text, None, None)}
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def test_sample_is_repeatable_and_fair(spark):
    rows = [("big", f"k{i % 900}") for i in range(1_000)] + [("copies", "same")] * 70 + [("small", "a"), (None, "b"), (None, None)]
    df = spark.createDataFrame(rows, "name string, key string")
    first = Counter(tuple(r) for r in sample_per_group(df, "name", 50, seed=1).collect())
    again = Counter(tuple(r) for r in sample_per_group(df.repartition(7), "name", 50, seed=1).collect())
    other = Counter(tuple(r) for r in sample_per_group(df, "name", 50, seed=2).collect())
    assert first == again != other
    assert not first - Counter(rows) and first["copies", "same"] == 50
    assert Counter(name for name, _ in first.elements()) == {"big": 50, "copies": 50, "small": 1, None: 2}
    # Over many seeds every row is drawn about equally often, repeated ones included.
    drawn = Counter()
    few = spark.createDataFrame([("g", "twice"), ("g", "twice"), ("g", "a"), ("g", "b")], df.schema)
    for seed in range(60):
        drawn.update(r["key"] for r in sample_per_group(few, "name", 2, seed).collect())
    assert sum(drawn.values()) == 120 and 40 <= drawn["twice"] <= 80


def test_sample_of_counted_records_is_the_sample_of_all(spark):
    rows = [(f"{i % 40}", f"3{i % 7},Private,Wife,{i % 11},{'Cuba' if i % 3 else ' cuba'}") for i in range(900)]
    rows += [("0", "1,a,b,0,Peru,,")] * 30 + [(None, "1,a,b,0,Peru")] * 3 + [("", "1,a,b,0,?")]
    records = spark.createDataFrame(rows, RECORDS).repartition(4)
    for seed in (0, 1):
        found = jobs.country_sample_job(records, size=20, seed=seed)
        assert found.columns == ["native_country", "key", "value"]
        expected = sample_per_group(jobs.with_country(records), "native_country", 20, seed).collect()
        assert Counter(map(tuple, found.collect())) == Counter(map(tuple, expected))
    assert jobs.country_sample_job(records.limit(0)).isEmpty()


def test_frequent_values_are_never_missed(spark):
    rows = [(f"unique{i}", "x" if i % 10 else "rare", None if i % 2 else "half") for i in range(2_000)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    found = {tuple(r) for r in frequent_values(df, one_in=10).collect()}
    assert found == {("b", "x", 1_800), ("b", "rare", 200), ("c", "half", 1_000)}
    assert frequent_values(df.limit(0)).isEmpty()


def test_dependence_of_attributes(spark):
    rows = [(1, "a", None), (1, "a", None), (2, "b", None), (3, "b", 7), (3, "b", None)]
    found = {(r[0], r[1]): (r[2], r[3]) for r in attribute_dependence(spark.createDataFrame(rows, "x int, y string, z int"), ["x", "y", "z"]).collect()}
    assert len(found) == 12
    assert found["y", "x"] == (5, True) and found["x", "y"] == (4, False) and found["z", ""] == (4, False)
    assert found["z", "x,y"] == (4, False) and found["x", "y,z"] == (4, False) and found["y", "x,z"] == (5, True)


def test_dependence_against_direct_counts(spark):
    random = np.random.default_rng(4)
    pick = lambda values: values[random.integers(len(values))]
    rows = [(pick([1, 2, None]), pick(["", "a", None]), int(random.integers(40)), pick([0.0, 1.5, math.inf, None])) for _ in range(150)]
    rows += [(None, None, None, None)] * 3 + rows[:20]
    names = ["x", "y", "often_single", "w"]
    df = spark.createDataFrame(rows, "x int, y string, often_single int, w double").repartition(3)
    expected = set()
    for d, dependent in enumerate(names):
        others = [i for i in range(4) if i != d]
        for chosen in (c for size in range(4) for c in combinations(others, size)):
            groups = defaultdict(Counter)
            for row in rows:
                groups[tuple(row[i] for i in chosen)][row[d]] += 1
            explained = sum(max(values.values()) for values in groups.values())
            expected.add((dependent, ",".join(names[i] for i in chosen), explained, explained == len(rows)))
    found = attribute_dependence(df, names).collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected) == 32
    assert [tuple(row) for row in attribute_dependence(df, ["x"]).collect()] == [("x", "", max(Counter(r[0] for r in rows).values()), False)]
    assert attribute_dependence(df.limit(0), names).isEmpty()


def test_frontier_against_all_pairs(spark):
    random = np.random.default_rng(9)
    rows = [(i, "ab"[i % 2] if i % 7 else None, int(random.integers(30)), float(random.integers(30))) for i in range(300)]
    rows += [(400, "a", None, 99.0), (401, "a", 99, None), (402, "only", 1, 1.0), *[(500 + i, "b", 29, 29.0) for i in range(3)]]
    df = spark.createDataFrame(rows, "id int, name string, age int, gain double")
    found = frontier(df, "name", "age", "gain").collect()
    full = [r for r in rows if None not in r[2:]]
    beaten = {r for r in full for q in full if q[1] == r[1] and q[2] >= r[2] and q[3] >= r[3] and q[2:] != r[2:]}
    assert {tuple(r) for r in found} == set(full) - beaten and len(found) == len(set(full) - beaten)
    again = frontier(spark.createDataFrame(found, df.schema), "name", "age", "gain")
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in found}


def test_one_value_is_read_without_the_others(spark, scratch):
    path = os.path.join(scratch, "store")
    values = ["Cuba", "cuba", " Cuba", "", "?", "a/b=c%20", "é", "12", "x" * 400, None]
    rows = [(value, f"{i}") for value in values for i in range(3)] + [("Cuba", "0")]
    df = spark.createDataFrame(rows, "country string, key string")
    write_by_value(df, path, "country")
    assert Counter(tuple(r) for r in spark.read.parquet(path).select("country", "key").collect()) == Counter(rows)
    for value in values:
        read = read_value(spark, path, "country", value)
        assert Counter(tuple(r) for r in read.collect()) == Counter(r for r in rows if r[0] == value)
        plan = read._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(folder" in plan
    assert len(glob.glob(os.path.join(path, "folder=*"))) == len(values)
    assert read_value(spark, path, "country", "Peru").isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_by_value(df, path, "country")


def test_households(spark):
    rows = [("1", "1,a,Wife,5,x"), ("1", "1,a,Husband,1,x"), ("1", "1,a,Wife,5,x"), ("2", "1,a,Wife,2,x"), ("3", "1,a,Wife,4,x"), ("0", "1,a,Wife,4,x")]
    found = {tuple(r) for r in jobs.household_types_job(spark.createDataFrame(rows, RECORDS)).collect()}
    assert found == {("Husband,Wife,Wife", 1, 11.0), ("Wife", 2, 3.0)}


def test_countries_meant(spark):
    rows = [("1", "1,a,b,0,Untied-States"), ("2", "1,a,b,0,Untied-States,,"), ("3", "1,a,b,0,Cuba"), ("4", "1,a,b,0,Atlantis")]
    countries = spark.createDataFrame([("United-States", ""), ("United-States", "x"), ("Cuba", "")], RECORDS)
    found = {tuple(r) for r in jobs.country_spelling_job(spark.createDataFrame(rows, RECORDS), countries).collect()}
    assert found == {("Untied-States", "United-States", 2, 2), ("Atlantis", None, None, 1)}


@pytest.mark.parametrize("value", ["1,a,b,0", "1,a,b,0,,", "1,a,b,many,x"])
def test_records_without_a_needed_field_fail_the_jobs(spark, value):
    records = spark.createDataFrame([("1", "1,a,b,0,x"), ("2", value)], RECORDS)
    with pytest.raises(Exception, match="lacks field|not a number"):
        jobs.gain_quantiles_job(records).collect()
    if "many" not in value:
        for job in (jobs.frequent_values_job, jobs.country_sample_job, jobs.with_country):
            with pytest.raises(Exception, match="lacks field"):
                job(records).collect()
