"""Periodic runs, hard negatives and shuffled shards against direct computations on made-up rows."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordframe.llm import periodic_runs as runs_module
from recordframe.llm.hard_negatives import hard_negatives
from recordframe.llm.periodic_runs import periodic_runs, word_runs
from recordframe.llm.shuffled_shards import shuffle_into_shards, write_shards


def every_run(words: list, least: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs, period by period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("pairs", [1 << 19, 40])
def test_runs_of_random_words(monkeypatch, pairs):
    monkeypatch.setattr(runs_module, "GRID_PAIRS", pairs)
    random = np.random.default_rng(3)
    for _ in range(60):
        texts = []
        for _ in range(random.integers(1, 6)):
            words = random.integers(0, random.integers(1, 5), random.integers(0, 120))
            if len(words) > 3 and random.random() < 0.5:
                start = random.integers(len(words))
                period = 1 + random.integers(max(1, (len(words) - start) // 2))
                words = np.concatenate([words[:start], np.resize(words[start : start + period], len(words) - start)])
            texts.append(words)
        edges = np.concatenate([[0], np.cumsum([len(words) for words in texts])]).astype(np.int64)
        least = int(random.choice([4, 5, 12]))
        expected = [[i, *run] for i, words in enumerate(texts) for run in every_run(words.tolist(), least)]
        assert word_runs(np.concatenate(texts).astype(np.int32), edges, least).tolist() == expected


def test_runs_of_odd_texts(spark):
    chorus = "la la la la la la la la la la la la la"
    texts = [None, "", " \n\t", "one", chorus, f"so\n{chorus}  end", "a b " * 5_000, "日本 x y " * 7, " ".join(map(str, range(90)))]
    rows = [(i, text, 1, 2) for i, text in enumerate(texts)] + [(None, chorus, 1, 2), (4, chorus, 1, 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs int, start int")
    found = periodic_runs(df).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in rows)
    for row in found:
        words = (chorus if row["doc_id"] is None else texts[row["doc_id"]] or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [word for word in words if word]
        if len(words) < 1_000:
            assert [tuple(run) for run in row["runs"]] == every_run(words, 12)
        assert row["n_words"] == len(words)
    told = {r["doc_id"]: r["collapsed"] for r in found}
    assert [told[i] for i in range(7)] == ["", "", "", "one", "la", "so la end", "a b"]
    assert periodic_runs(df.limit(0)).isEmpty()


def vector_rows() -> list[tuple]:
    random = np.random.default_rng(7)
    vectors = random.integers(-9, 10, (300, 4)).astype(float).tolist()
    vectors[40:90] = [vectors[1]] * 50
    rows = [(i, vector, int(random.integers(3))) for i, vector in enumerate(vectors)]
    odd = [None, [], [None] * 4, [float("nan")] * 4, [float("inf")] * 4, [1.0]]
    return rows + [(1_000 + i, vector, 1) for i, vector in enumerate(odd)] + [(2_000, vectors[0], None), (None, vectors[0], 1), rows[7]]


@pytest.mark.parametrize("group", [32_768, 37])
def test_hard_negatives_against_all_rows(spark, monkeypatch, group):
    monkeypatch.setattr("recordframe.llm.hard_negatives.GROUP_ROWS", group)
    rows = vector_rows()
    df = spark.createDataFrame([(*row, 1, 2) for row in rows], "vec_id long, embedding array<double>, label long, score int, slot int")
    usable = {i: (np.array(v), label) for i, v, label in rows[:300]}
    expected = set()
    for i in range(0, 300, 10):
        vector, label = usable[i]
        ranked = sorted((-float(vector @ v), j, other == label) for j, (v, other) in usable.items() if j != i)
        for less, j, _ in [r for r in ranked if r[2]][:4]:
            fitting = [r for r in ranked if not r[2] and -less * 60 <= -r[0] * 100 <= -less * 100][:3]
            expected |= {(i, j, k + 1, r[1], -less, -r[0]) for k, r in enumerate(fitting)}
    found = hard_negatives(df, F.col("vec_id") % 10 == 0, positives=4, negatives=3, percent=60).collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected
    assert hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).isEmpty()


def test_shards_hold_every_record_once_in_random_order(spark, scratch):
    rows = [(i, "x" * (i % 50), i % 3) for i in range(500)] + [(None, None, 0), (7, "same", 1)] + [(8, "", 2)] * 300
    path = os.path.join(scratch, "records")
    spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(3).write.parquet(path)
    df = spark.read.parquet(path)
    order = {}
    for seed in (1, 1, 2):
        found = shuffle_into_shards(df, shards=7, seed=seed, bucket_bytes=1_000).collect()
        assert Counter(tuple(r["record"]) for r in found) == Counter(rows)
        slots = defaultdict(list)
        for row in found:
            slots[row["shard"]].append(row["slot"])
        assert {len(s) for s in slots.values()} <= {len(rows) // 7, len(rows) // 7 + 1} and len(slots) == 7
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        now = [r["record"] for r in sorted(found, key=lambda r: (r["shard"], r["slot"]))]
        assert order.setdefault(seed, now) == now
    assert order[1] != order[2]
    # Equal records are spread over all shards about evenly.
    copies = Counter(at * 7 // len(rows) for at, record in enumerate(order[1]) if tuple(record) == (8, "", 2))
    assert len(copies) == 7 and max(copies.values()) < 80
    assert shuffle_into_shards(df.limit(0)).isEmpty()


def test_written_shards_are_in_order(spark, scratch):
    source, path = os.path.join(scratch, "records"), os.path.join(scratch, "shards")
    spark.createDataFrame([(i, "text " * i) for i in range(90)], "doc_id long, text string").write.parquet(source)
    write_shards(shuffle_into_shards(spark.read.parquet(source), shards=3, bucket_bytes=500), path)
    files = spark.read.parquet(path).select("doc_id", "shard", "slot", F.col("_metadata.file_name").alias("file")).collect()
    assert {r["doc_id"] for r in files} == set(range(90)) and len(files) == 90
    by_file = defaultdict(list)
    for row in files:
        by_file[row["shard"], row["file"]].append(row["slot"])
    assert all(slots == sorted(slots) for slots in by_file.values())
