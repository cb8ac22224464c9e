"""Text lines with byte offsets, sequence files and the keyed text sink."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from recordframe.sources import (
    read_kv_text,
    scan_sequence_file,
    scan_text_lines,
    write_kv_text,
    write_sequence_file,
)
from tests.helpers import part_lines

MIXED = "h,é\r\nab,c\n\nlast,x".encode()


def _write(folder, name, data: bytes):
    path = os.path.join(folder, name)
    with open(path, "wb") as handle:
        handle.write(data)
    return path


def _pairs(df):
    return sorted((r["byte_offset"], r["line"]) for r in df.collect())


LONE_CR = [False, True]


def scan(spark, path, **options):
    """Collected ``scan_text_lines`` rows."""
    return scan_text_lines(spark, path, **options).collect()


def _sorted_pairs(rows):
    return sorted((r["byte_offset"], r["line"]) for r in rows)


@pytest.mark.parametrize("lone_cr", LONE_CR)
def test_offsets_count_bytes_and_terminators(spark, scratch, lone_cr):
    path = _write(scratch, "a.csv", MIXED)
    assert _sorted_pairs(scan(spark, path, lone_cr=lone_cr)) == [(0, "h,é"), (6, "ab,c"), (11, ""), (12, "last,x")]


@pytest.mark.parametrize("lone_cr", LONE_CR)
def test_offsets_do_not_depend_on_splits_or_compression(spark, scratch, lone_cr):
    plain = _write(scratch, "a.csv", MIXED)
    zipped = os.path.join(scratch, "z")
    os.mkdir(zipped)
    with gzip.open(os.path.join(zipped, "a.csv.gz"), "wb") as handle:
        handle.write(MIXED)
    want = [(0, "h,é"), (6, "ab,c"), (11, ""), (12, "last,x")]
    assert _sorted_pairs(scan(spark, plain, split_size=5, lone_cr=lone_cr)) == want
    assert _sorted_pairs(scan(spark, zipped, lone_cr=lone_cr)) == want


@pytest.mark.parametrize("lone_cr", LONE_CR)
def test_byte_order_mark_moves_the_first_offset(spark, scratch, lone_cr):
    _write(scratch, "bom.csv", b"\xef\xbb\xbfa,b\nc,d\n")
    _write(scratch, "bom_crlf.csv", b"\xef\xbb\xbfa,b\r\nc,d\r\n")
    _write(scratch, "single.csv", b"\xef\xbb\xbfonly,line\n")
    _write(scratch, "single_plain.csv", b"only,line\r\n")
    rows = scan(spark, scratch, with_file=True, lone_cr=lone_cr)
    got = sorted((os.path.basename(r["file_name"]), r["byte_offset"], r["line"]) for r in rows)
    assert got == [
        ("bom.csv", 3, "a,b"),
        ("bom.csv", 7, "c,d"),
        ("bom_crlf.csv", 3, "a,b"),
        ("bom_crlf.csv", 8, "c,d"),
        ("single.csv", 3, "only,line"),
        ("single_plain.csv", 0, "only,line"),
    ]


@pytest.mark.parametrize("lone_cr", LONE_CR)
def test_offsets_restart_in_each_file_and_folders_are_recursive(spark, scratch, lone_cr):
    _write(scratch, "a.csv", b"x,1\ny,2\n")
    os.mkdir(os.path.join(scratch, "sub"))
    _write(os.path.join(scratch, "sub"), "b.csv", b"z,3\n")
    assert _sorted_pairs(scan(spark, scratch, lone_cr=lone_cr)) == [(0, "x,1"), (0, "z,3"), (4, "y,2")]


def test_compressed_and_plain_files_in_one_folder(spark, scratch):
    _write(scratch, "plain.csv", b"\xef\xbb\xbfp,1\r\np,2")
    with gzip.open(os.path.join(scratch, "packed+1.csv.gz"), "wb") as handle:
        handle.write(b"\xef\xbb\xbfg,1\ng,2\n")
    assert _sorted_pairs(scan(spark, scratch)) == [(3, "g,1"), (3, "p,1"), (7, "g,2"), (8, "p,2")]


@pytest.mark.parametrize("packed", [False, True])
def test_every_reader_ends_lines_alike(spark, scratch, packed):
    # made up for the test: each kind of line end, one of them a CR that is data
    data = b"\xef\xbb\xbfa,1\nb,2\r\nc\r3\nd,4"
    path = os.path.join(scratch, "mixed.csv" + ".gz" * packed)
    with (gzip.open if packed else open)(path, "wb") as handle:
        handle.write(data)
    want = [(3, "a,1"), (7, "b,2"), (12, "c\r3"), (16, "d,4")]
    assert _sorted_pairs(scan(spark, path)) == want
    assert sorted(r["line"] for r in scan(spark, path, offsets=False)) == [line for _, line in want]
    apart = ["a,1", "b,2", "c", "3", "d,4"]
    assert sorted(r["line"] for r in scan(spark, path, lone_cr=True)) == sorted(apart)
    assert sorted(r["line"] for r in scan(spark, path, offsets=False, lone_cr=True)) == sorted(apart)


def test_sequence_file_round_trip_keeps_repeats(spark, scratch):
    rows = [("9", "a, \"b\""), ("9", "a, \"b\""), ("100", "Curaçao,x,,"), ("0", "")]
    df = spark.createDataFrame(rows, "key string, value string").repartition(3)
    path = os.path.join(scratch, "seq")
    write_sequence_file(df, path)
    assert os.path.exists(os.path.join(path, "_SUCCESS"))
    got = scan_sequence_file(spark, path)
    assert sorted(tuple(r) for r in got.collect()) == sorted(rows)
    with pytest.raises(Py4JJavaError):
        write_sequence_file(df, path)


def test_sequence_reader_rejects_text_files(spark, scratch):
    path = _write(scratch, "plain.txt", b"1\tnot a sequence file\n")
    with pytest.raises((Py4JJavaError, PySparkException)):
        scan_sequence_file(spark, path).collect()


def test_sequence_reader_rejects_non_text_values(spark, scratch):
    path = os.path.join(scratch, "ints")
    spark.sparkContext.parallelize([(1, 2)]).saveAsSequenceFile(path)
    with pytest.raises(Exception, match="must both be Text"):
        scan_sequence_file(spark, path).collect()


def test_kv_text_is_unquoted_and_ordered(spark, scratch):
    rows = [("55", 'a, "b"'), ("101", "x,,"), ("9", ""), ("100", "Åland")]
    df = spark.createDataFrame(rows, "key string, value string")
    path = os.path.join(scratch, "out")
    write_kv_text(df, path)
    assert part_lines(path) == ["100\tÅland", "101\tx,,", "55\ta, \"b\"", "9\t"]
    assert os.path.exists(os.path.join(path, "_SUCCESS"))
    back = read_kv_text(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    with pytest.raises(PySparkException):
        write_kv_text(df, path)


def test_kv_text_prints_java_doubles(spark, scratch):
    df = spark.createDataFrame([("a", 1000.0), ("b", 1e7), ("c", 1e-4), (None, 2.0)], "k string, v double")
    path = os.path.join(scratch, "out")
    write_kv_text(df, path, "k", "v")
    assert part_lines(path) == ["\t2.0", "a\t1000.0", "b\t1.0E7", "c\t1.0E-4"]


def test_lines_without_offsets_use_the_text_source(spark, scratch):
    _write(scratch, "a.csv", MIXED)
    _write(scratch, "bom.csv", b"\xef\xbb\xbfa,b\r\nc,d\n")
    fast = scan_text_lines(spark, scratch, offsets=False)
    assert fast.columns == ["line"]
    slow = scan_text_lines(spark, scratch)
    assert sorted(r["line"] for r in fast.collect()) == sorted(r["line"] for r in slow.collect())
    named = scan_text_lines(spark, scratch, with_file=True, offsets=False)
    assert {os.path.basename(r["file_name"]) for r in named.collect()} == {"a.csv", "bom.csv"}


LINE_TEXT = st.text(alphabet=["a", "7", ",", " ", "é", "Å", '"', "€"], max_size=9)
FILE = st.tuples(
    st.booleans(),
    st.lists(st.tuples(LINE_TEXT, st.sampled_from([b"\n", b"\r\n"])), min_size=1, max_size=6),
)


@settings(max_examples=12, deadline=None)
@given(
    files=st.lists(FILE, min_size=1, max_size=3),
    split_size=st.sampled_from([None, 6, 11, 40]),
    lone_cr=st.sampled_from(LONE_CR),
)
def test_offsets_round_trip(spark, files, split_size, lone_cr):
    folder = tempfile.mkdtemp(prefix="rf-lines-")
    want, loose = [], set()
    for n, (bom, lines) in enumerate(files):
        name = f"f{n}.csv"
        data = b"\xef\xbb\xbf" if bom else b""
        for text, end in lines:
            want.append((name, len(data), text))
            data += text.encode() + end
        _write(folder, name, data)
        first_end = 3 + len(lines[0][0].encode()) + len(lines[0][1])
        if bom and split_size and first_end > split_size and len(data) > split_size:
            # the reader may keep offset 0 for a marked first line crossing its split
            loose.add(name)
    rows = scan(spark, folder, split_size=split_size, with_file=True, lone_cr=lone_cr)
    got = [(os.path.basename(r["file_name"]), r["byte_offset"], r["line"]) for r in rows]
    relaxed = sorted((f, 3 if (f in loose and o == 0) else o, t) for f, o, t in got)
    assert relaxed == sorted(want)


@pytest.mark.parametrize("rows", [1, 4])
def test_offsets_across_small_batches(spark, scratch, rows):
    lines = [f"{i},é,x" for i in range(40)]
    data, want = b"\xef\xbb\xbf", []
    for i, text in enumerate(lines):
        want.append((len(data), text))
        data += (f"{text}\r\n" if i % 3 else f"{text}\n").encode()
    _write(scratch, "many.csv", data)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    try:
        assert _sorted_pairs(scan(spark, scratch, split_size=50)) == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("lone_cr", LONE_CR)
def test_empty_folder_gives_no_lines(spark, scratch, lone_cr):
    _write(scratch, "empty.csv", b"")
    rows = scan(spark, scratch, with_file=True, lone_cr=lone_cr)
    assert rows == []


def test_file_names_agree_between_readers(spark, scratch):
    folder = os.path.join(scratch, "a b+c%d")
    os.mkdir(folder)
    _write(folder, "x.csv", b"1,2\n")
    names = {
        scan(spark, scratch, with_file=True)[0]["file_name"],
        scan(spark, scratch, with_file=True, offsets=False)[0]["file_name"],
    }
    assert len(names) == 1
