"""The keyed text sink: one unquoted ``key<TAB>value`` line per row.

Spark's text writer is used rather than the CSV writer, because the CSV writer
trims, quotes and escapes. Nothing is changed on the way out: quotes, leading
spaces, trailing commas and non-ASCII text are written as they are, and a NULL
prints as the empty string. The folder must not exist yet. Spark's file
committer publishes the part files and writes the ``_SUCCESS`` marker only
when every task has finished, so a reader never sees a half-written result.

When ``order`` is set the lines are sorted by key as text, then by value. The
sort is a range partitioning, so the part files, taken in name order, hold the
lines in key order, each written by its own task. Ordering by the value too
makes each line's partition a function of its text alone, so a retried task
sends every line where the first attempt did, whatever order its input rows
arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordframe.functions.fields import text_of
from recordframe.operators.relational import sort_by_text_key


def kv_lines(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """One ``line`` column holding ``key<TAB>value`` for each row."""
    return df.select(F.concat(text_of(key), F.lit("\t"), text_of(value)).alias("line"))


def write_kv_text(
    df: DataFrame,
    path: str,
    key: str = "key",
    value: str = "value",
    order: bool = True,
) -> None:
    """Write ``df`` as ``key<TAB>value`` text lines into the new folder ``path``.

    Fails if ``path`` already exists. Text is never escaped, so a key holding
    a tab, or a key or value holding a line break, is written as it is and
    does not read back as the same pair.
    """
    source = df.select(text_of(key).alias("key"), text_of(value).alias("value"))
    if order:
        source = sort_by_text_key(source, "key", tiebreak=F.col("value"))
    kv_lines(source).write.mode("errorifexists").text(path)


def read_kv_text(
    spark: SparkSession,
    path: str,
    key_name: str = "key",
    value_name: str = "value",
    value_type: str = "string",
) -> DataFrame:
    """Read ``key<TAB>value`` lines back, splitting each at its first tab."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path, lineSep="\n").select(
        parts[0].alias(key_name), parts[1].cast(value_type).alias(value_name)
    )
