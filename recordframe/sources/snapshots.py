"""Successive states of a table in one folder, of which the latest complete one counts.

A state is written into a subfolder of its own and becomes visible when the write
has succeeded as a whole. A write that fails, or is run again, thus never changes what
readers see. Old states are left in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _complete(spark: SparkSession, folder: str) -> list[str]:
    """Names of the subfolders whose write has succeeded, in order."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(conf)
    if not files.exists(path):
        return []
    names = [status.getPath().getName() for status in files.listStatus(path) if status.isDirectory()]
    return sorted(n for n in names if files.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{n}/_SUCCESS")))


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame | None:
    """The latest complete state, or None if there is none yet."""
    names = _complete(spark, folder)
    return spark.read.parquet(f"{folder}/{names[-1]}") if names else None


def write_snapshot(df: DataFrame, folder: str, number: int | None = None) -> None:
    """Store ``df`` as the state ``number``, by default the one after the latest."""
    if number is None:
        names = _complete(df.sparkSession, folder)
        number = int(names[-1].split("-")[0]) + 1 if names else 0
    df.write.parquet(f"{folder}/{number:010d}-{uuid.uuid4().hex}")
