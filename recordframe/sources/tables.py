"""Typed tables stored as Parquet, one ``NAME.parquet`` per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``tables_dir``.

    Filters and column selections applied later reach the Parquet scan.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str) -> None:
    """Store ``df`` as a new Parquet table at ``path``; fails if it already exists."""
    df.write.mode("errorifexists").parquet(path)
