"""The mean per group, kept up to date as text files arrive.

The store holds a count and a sum per group, and the names of the files that they
cover. A run lists the files of the input folder, reads those it has not seen, and adds their
counts and sums to the stored ones. Counts, sums and file names are written together, so
a run that fails leaves the store as it was, and its files are read by the next run.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordframe.functions.fields import CENSUS_LAYOUT
from recordframe.operators.records import drop_lines_containing
from recordframe.plans.jobs import HEADER_MARKER, group_and_measure
from recordframe.sources.snapshots import latest_snapshot, write_snapshot
from recordframe.sources.text_lines import scan_text_lines

# One table holds both kinds of rows: files with a name, and groups without.
STATE = "file string, of string, line_count bigint, total double"


def _text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Names of all files under ``folder``; none is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(F.col("path").alias("file"))


def _literal(path: str) -> str:
    """The path with the characters escaped that a reader would take for a pattern."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def update_stored_average(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    by: str = "native_country",
    measure: str = "capital_gain",
    header_marker: str = HEADER_MARKER,
    layout: Sequence[str] = CENSUS_LAYOUT,
) -> int:
    """Add the new text files under ``input_dir`` to the store; returns how many there were, empty ones aside.

    Header lines are dropped; a line that lacks a field, or whose measure is not a number, fails the
    run. A file is known by its path, so one that was read stays read whatever happens
    to it. Runs on one store must follow each other.
    """
    state = latest_snapshot(spark, store_dir)
    if state is None:
        state = spark.createDataFrame([], STATE)
    new = _text_files(spark, input_dir).join(state.where("file is not null").select("file"), "file", "left_anti")
    # Spark plans a scan from the list of its files, so the names of one run's arrivals pass through here.
    paths = [row["file"] for row in new.collect()]
    if not paths:
        return 0
    lines = drop_lines_containing(scan_text_lines(spark, [_literal(p) for p in paths], offsets=False), header_marker)
    added = (
        group_and_measure(lines, "line", by, measure, layout)
        .groupBy(F.col(by).alias("of"))
        .agg(F.count("*").alias("line_count"), F.sum(measure).alias("total"))
    )
    groups = (
        state.where("file is null")
        .select("of", "line_count", "total")
        .unionByName(added)
        .groupBy("of")
        .agg(F.sum("line_count").alias("line_count"), F.sum("total").alias("total"))
    )
    files = state.where("file is not null").select("file").union(spark.createDataFrame([(p,) for p in paths], "file string"))
    write_snapshot(files.unionByName(groups, allowMissingColumns=True), store_dir)
    return len(paths)


def read_stored_average(
    spark: SparkSession, store_dir: str, by: str = "native_country", measure: str = "capital_gain"
) -> DataFrame:
    """Count, sum and mean per group as of the last successful run; no rows before the first."""
    state = latest_snapshot(spark, store_dir)
    if state is None:
        state = spark.createDataFrame([], STATE)
    return state.where("file is null").select(
        F.col("of").alias(by),
        "line_count",
        F.col("total").alias(f"sum_{measure}"),
        (F.col("total") / F.col("line_count")).alias(f"avg_{measure}"),
    )
