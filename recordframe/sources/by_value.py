"""Parquet tables that keep the rows of each value of one text column in a folder of their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FOLDER = "folder"


def _folder_of(value: Column) -> Column:
    """A name for the value's folder: its checksum, since a text may be empty, very long, or hold any character."""
    return F.coalesce(F.md5(value.cast("binary")), F.lit("null"))


def write_by_value(df: DataFrame, path: str, by: str) -> None:
    """Write ``df`` as a new table under ``path``, sorted and stored by the text column ``by``.

    The rows are dealt by value and content, so that several tasks share those of a very
    frequent value while one task writes many rare ones. Fails if ``path`` exists.
    """
    columns = [F.col(f"`{name}`") for name in df.columns]
    (
        df.withColumn(FOLDER, _folder_of(F.col(by)))
        .repartitionByRange(FOLDER, F.xxhash64(*columns))
        .write.mode("errorifexists")
        .partitionBy(FOLDER)
        .parquet(path)
    )


def read_value(spark: SparkSession, path: str, by: str, value: str | None) -> DataFrame:
    """The rows of one value of a table written by :func:`write_by_value`; no other folder is read."""
    # Folder names are given as text, or Spark could take them for numbers.
    stored = StructType([f for f in spark.read.parquet(path).schema if f.name != FOLDER]).add(FOLDER, "string")
    rows = spark.read.schema(stored).parquet(path)
    here = (F.col(FOLDER) == _folder_of(F.lit(value).cast("string"))) & F.col(by).eqNullSafe(F.lit(value))
    return rows.where(here).drop(FOLDER)

