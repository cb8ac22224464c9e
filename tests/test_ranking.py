"""Rank by key as text, checked against a brute-force count."""

from __future__ import annotations

import random

from recordframe.operators import with_text_key_rank


def order(key):
    """Sort position of a key: NULL first, then by UTF-8 bytes."""
    return (0, b"") if key is None else (1, key.encode())


def brute_force(rows):
    keys = [order(k) for k, _ in rows]
    return sorted(
        ((k, v, 1 + sum(1 for other in keys if other < order(k))) for k, v in rows), key=repr
    )


def check(spark, rows, partitions):
    df = spark.createDataFrame(rows, "key string, value string").repartition(partitions)
    ranked = with_text_key_rank(df)
    got = ranked.collect()
    assert ranked.columns == ["key", "value", "key_rank"]
    ranks = [r["key_rank"] for r in got]
    assert ranks == sorted(ranks), "rows come in rank order"
    assert [order(r["key"]) for r in got] == sorted(order(r["key"]) for r in got)
    assert sorted((tuple(r) for r in got), key=repr) == brute_force(rows)


def test_rank_matches_brute_force(spark):
    rng = random.Random(7)
    keys = ["0", "9", "100", "20", "Z", "a", "é", "00", " 0"] + [str(rng.randint(1, 500)) for _ in range(60)]
    rows = [(rng.choice(keys), f"v{i}") for i in range(400)]
    check(spark, rows, 5)


def test_hot_key_spanning_partitions_keeps_one_rank(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    try:
        # the placeholder key holds most rows, with exact copies among them
        rows = [("0", "same")] * 1500 + [("0", f"x{i}") for i in range(500)]
        rows += [(str(i), "y") for i in range(1, 300)] + [("1", "y")] * 50
        check(spark, rows, 4)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_rank_of_empty_input(spark):
    df = spark.createDataFrame([], "key string, value string")
    assert with_text_key_rank(df).collect() == []


def test_null_keys_share_the_first_rank(spark):
    rows = [(None, "n1"), ("b", "x"), (None, "n2"), ("a", "y"), ("a", "z")]
    df = spark.createDataFrame(rows, "key string, value string").repartition(3)
    got = sorted((r["value"], r["key_rank"]) for r in with_text_key_rank(df).collect())
    assert got == [("n1", 1), ("n2", 1), ("x", 5), ("y", 3), ("z", 3)]


def test_rank_across_small_arrow_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = [("0", f"z{i}") for i in range(60)] + [(None, "n")] * 9
        rows += [(str(i % 13), f"v{i}") for i in range(200)]
        check(spark, rows, 3)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
